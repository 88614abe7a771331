"""View totals of random date ranges against direct counts."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from storepulse.plans import ranges
from storepulse.sources.lake import read_parquet_table


def test_blocks_make_up_the_range():
    rng = random.Random(1)
    for _ in range(300):
        start = dt.date(1969, 12, 1) + dt.timedelta(days=rng.randrange(20_000))
        end = start + dt.timedelta(days=rng.randrange(-1, 5000))
        days = [block * 2 ** level + i for level, block in ranges.range_blocks(start, end) for i in range(2 ** level)]
        first = (start - dt.date(1970, 1, 1)).days
        assert sorted(days) == list(range(first, first + (end - start).days + 1))


@pytest.mark.parametrize("lake", ["sf001", "odd"])
def test_equals_direct_counts(spark, request, lake, tmp_path):
    lake = request.getfixturevalue(lake)
    views, shops = read_parquet_table(spark, lake, "user_view"), read_parquet_table(spark, lake, "shop_info")
    rng, path = random.Random(2), str(tmp_path / "totals")
    # New days are added later.
    ranges.add_views(views.where("time_stamp < '2016-05-01'"), path)
    ranges.add_views(views.where("time_stamp >= '2016-05-01'"), path)
    asked = [*ranges.USUAL_RANGES, (dt.date(1970, 1, 1), dt.date(2016, 10, 31))]
    for _ in range(4):
        start = dt.date(2015, 6, 1) + dt.timedelta(days=rng.randrange(400))
        asked.append((start, start + dt.timedelta(days=rng.randrange(100))))
    found = {(r.shop_id, r.range_start, r.range_end): r for r in
             ranges.views_in_date_ranges(spark, path, shops, asked + asked[:2]).collect()}
    spans = spark.createDataFrame(asked, "range_start date, range_end date").distinct()
    known = views.join(shops.select("shop_id"), "shop_id", "left_semi")
    direct = (known.join(F.broadcast(spans), F.to_date("time_stamp").between(F.col("range_start"), F.col("range_end")))
                   .groupBy("shop_id", "range_start", "range_end")
                   .agg(F.count(F.lit(1)).alias("views"), F.countDistinct("user_id").alias("viewers"))).collect()
    assert len(found) == len(direct)
    for r in direct:
        mine = found[r.shop_id, r.range_start, r.range_end]
        assert mine.views == r.views
        assert abs(mine.viewers_estimate - r.viewers) <= (0.05 * r.viewers if r.viewers >= 100 else 0)


def test_few_totals_are_stored(spark, tmp_path):
    # A shop viewed on each of 64 days that start with a block of the longest length.
    days = spark.range(64).selectExpr("1L as user_id", "1L as shop_id",
                                      "cast(date_add(date'1970-01-01', cast(16384 + id as int)) as timestamp_ntz) as time_stamp")
    ranges.add_views(days, str(tmp_path / "totals"))
    stored = spark.read.parquet(str(tmp_path / "totals"))
    assert {r.level: r["count"] for r in stored.groupBy("level").count().collect()} == {0: 64, 2: 16, 4: 4, 6: 1, 8: 1, 10: 1}
    assert stored.groupBy("level").sum("views").where("`sum(views)` <> 64").isEmpty()

"""Views and viewers in any date range, from totals that are stored once.

The calendar is cut into blocks of 1, 4, 16, ... days.  For each shop and block the
views and a sketch of the viewers are stored.  Any range consists of at most six
blocks of each length, so a year takes about a dozen rows a shop.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.session import spread

# Blocks of level n have 2 ** n days.
LEVELS = (0, 2, 4, 6, 8, 10)
# The sketches' relative standard error is 0.8 %; small numbers are exact.
SKETCH_SIZE = 14
TOTALS = "shop_id bigint, block bigint, views bigint, viewers binary, level int"

_END = dt.date(2016, 10, 31)
USUAL_RANGES = (*((_END - dt.timedelta(days=days - 1), _END) for days in (7, 30, 90, 365)), (dt.date(2015, 6, 1), _END))
_EPOCH = dt.date(1970, 1, 1)


def add_views(views: DataFrame, path: str) -> None:
    """Add the totals of new ``views`` to those in ``path``.

    Only the new views are read.  A block may have a row from each addition; they are
    added up when they are read.
    """
    timed = views.where(F.col("shop_id").isNotNull() & F.col("time_stamp").isNotNull())
    daily = (timed.groupBy("shop_id", F.unix_date(F.to_date("time_stamp")).cast("long").alias("block"))
                  .agg(F.count(F.lit(1)).alias("views"), F.hll_sketch_agg("user_id", SKETCH_SIZE).alias("viewers")))
    # A shop's days are few next to its views, and make all its blocks.
    daily = spread(daily, "shop_id")
    longer = F.explode(F.array(*(F.struct(F.lit(level).alias("level"), F.floor(F.col("block") / 2 ** level).alias("block"))
                                 for level in LEVELS[1:])))
    blocks = (daily.select("shop_id", "views", "viewers", longer.alias("b")).groupBy("shop_id", "b.level", "b.block")
                   .agg(F.sum("views").alias("views"), F.hll_union_agg("viewers").alias("viewers")))
    totals = daily.withColumn("level", F.lit(LEVELS[0])).unionByName(blocks)
    totals.select("shop_id", "block", "views", "viewers", "level").write.mode("append").partitionBy("level").parquet(path)


def range_blocks(start: dt.date, end: dt.date) -> Iterator[tuple[int, int]]:
    """(level, block) of the fewest blocks that make up the days from ``start`` to ``end``."""
    first, stop = (start - _EPOCH).days, (end - _EPOCH).days + 1
    for level in LEVELS[:-1]:
        while first < stop and first % 4:
            yield level, first
            first += 1
        while first < stop and stop % 4:
            stop -= 1
            yield level, stop
        first, stop = first // 4, stop // 4
    yield from ((LEVELS[-1], block) for block in range(first, stop))


def views_in_date_ranges(spark: SparkSession, path: str, shops: DataFrame,
                         ranges: Iterable[tuple[dt.date, dt.date]] = USUAL_RANGES) -> DataFrame:
    """Per known shop and date range with views: their number, and about how many different users they had.

    Both ends of a range belong to it; a range given twice counts once.
    """
    wanted = [(start, end, level, block) for start, end in sorted(set(ranges)) for level, block in range_blocks(start, end)]
    parts = spark.createDataFrame(wanted, "range_start date, range_end date, level int, block bigint")
    totals = spark.read.schema(TOTALS).parquet(path).join(shops.select("shop_id"), "shop_id", "left_semi")
    # A few rows for each range asked for.
    return (totals.join(F.broadcast(parts), ["level", "block"]).groupBy("shop_id", "range_start", "range_end")
                  .agg(F.sum("views").alias("views"),
                       F.hll_sketch_estimate(F.hll_union_agg("viewers")).cast("double").alias("viewers_estimate")))

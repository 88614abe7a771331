"""Customer scores against brute force and later events, price changes of no effect, and totals in order."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from storepulse.operators.ranking import with_total_before
from storepulse.plans.activity import payment_anomaly_days
from storepulse.plans.feed import valid_events
from storepulse.plans.shops import conform_shop_dimension
from storepulse.sources.lake import read_parquet_table
from storepulse.sources.schemas import EVENT_LOG, SHOP_INFO
from tests.compare import multiset


def test_total_before_equals_a_running_sum(spark):
    random.seed(3)
    rows = [(random.choice("abc"), i, random.randrange(9)) for i in range(500)]
    df = spark.createDataFrame(rows, "k string, i int, n int").repartition(7)
    found = with_total_before(df, [F.col("k"), F.col("i")], F.col("n"), "before").collect()
    total, expected = 0, []
    for k, i, n in sorted(rows):
        expected.append((k, i, n, total))
        total += n
    assert sorted(map(tuple, found)) == expected
    assert with_total_before(df.limit(0), [F.col("k")], F.col("n"), "before").collect() == []


def test_exactly_three_deviations_are_no_anomaly(spark):
    """Days of 1 and 3 payments in turn have a mean of 2 and a deviation of 1; equal days have no deviation."""
    shops = spark.createDataFrame([(s, None, None, None, None, None, None) for s in (1, 2)], SHOP_INFO)
    start = dt.datetime(2016, 9, 1)

    def found(last):
        counts = {1: [1, 3] * 14 + [last], 2: [5] * 28 + [50]}
        rows = [(1, s, start + dt.timedelta(days=d, seconds=i)) for s, days in counts.items()
                for d, n in enumerate(days) for i in range(n)]
        return payment_anomaly_days(spark.createDataFrame(rows, EVENT_LOG), shops, end="2016-09-29").collect()

    assert found(5) == []
    (surge,) = found(6)
    assert (surge.shop_id, surge.payments, surge.expected, surge.deviation) == (1, 6, 2.0, 4.0)


@pytest.mark.parametrize("lake", ["sf001", "odd"])
def test_conforming_twice_changes_nothing(spark, request, lake):
    lake = request.getfixturevalue(lake)
    shops, cities, categories = (read_parquet_table(spark, lake, t) for t in ("shop_info", "city_ref", "category_ref"))
    once = conform_shop_dimension(shops, cities, categories)
    twice = conform_shop_dimension(once.select(shops.columns), cities, categories)
    assert multiset(once.collect()) == multiset(twice.collect())
    assert once.count() == shops.count()

"""Sketch-based queries stay within their error bounds of the exact answers."""

from __future__ import annotations

import math
import random

import pytest

from pyspark.sql import functions as F

from storepulse.operators.sketches import heavy_hitters
from storepulse.plans import activity, approx
from storepulse.sources.lake import read_parquet_table


def _within(estimate, exact):
    if exact < 100:
        return estimate == exact
    return abs(estimate - exact) <= 0.05 * exact


@pytest.mark.parametrize("lake", ["sf001", "odd"])
def test_distinct_payers_close_to_exact(spark, request, lake):
    sf001 = request.getfixturevalue(lake)
    pay = read_parquet_table(spark, sf001, "user_pay")
    est = approx.approx_distinct_payers(pay)
    exact = pay.where("shop_id is not null").groupBy("shop_id").agg(F.countDistinct("user_id").alias("x"))
    rows = est.join(exact, "shop_id", "full").collect()
    assert rows and all(_within(r.payers_estimate, r.x) for r in rows)


@pytest.mark.parametrize("lake", ["sf001", "odd"])
def test_daily_active_users_close_to_exact(spark, request, lake):
    sf001 = request.getfixturevalue(lake)
    pay = read_parquet_table(spark, sf001, "user_pay")
    views = read_parquet_table(spark, sf001, "user_view")
    both = pay.unionByName(views).where("user_id is not null and time_stamp is not null")
    exact = both.groupBy(F.to_date("time_stamp").alias("day")).agg(F.countDistinct("user_id").alias("x"))
    rows = approx.approx_daily_active_users(pay, views).join(exact, "day", "full").collect()
    assert rows and all(_within(r.users_estimate, r.x) for r in rows)


@pytest.mark.parametrize("lake", ["sf001", "odd"])
def test_median_ranks_within_tolerance(spark, request, lake):
    sf001 = request.getfixturevalue(lake)
    pay = read_parquet_table(spark, sf001, "user_pay")
    daily = {}
    for r in activity.daily_payment_counts(pay).collect():
        daily.setdefault(r.shop_id, []).append(r.payments)
    for r in approx.approx_median_daily_payments(pay).collect():
        counts = sorted(daily[r.shop_id])
        n = len(counts)
        assert r.days == n
        for q, value in ((0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, c in enumerate(counts) if c == value]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1


@pytest.mark.parametrize("lake", ["sf001", "odd"])
def test_heavy_hitters_bounds_on_views(spark, request, lake):
    sf001 = request.getfixturevalue(lake)
    views = read_parquet_table(spark, sf001, "user_view")
    counts = {r.shop_id: r["count"] for r in views.where("shop_id is not null").groupBy("shop_id").count().collect()}
    n = sum(counts.values())
    got = {r.shop_id: r.views_estimate for r in approx.approx_heavy_hitter_shops(views).collect()}
    for shop, c in counts.items():
        if c >= 0.01 * n:
            assert shop in got
        if c < 0.008 * n:
            assert shop not in got
    for shop, est in got.items():
        assert abs(est - counts[shop]) <= 0.002 * n


def test_heavy_hitters_with_one_dominant_key_across_partitions(spark):
    rng = random.Random(3)
    # Made-up stream: key 7 holds a third of the rows, spread over all partitions.
    keys = [7 if i % 3 == 0 else rng.randrange(1000) for i in range(30000)]
    df = spark.createDataFrame([(k,) for k in keys], "k long").repartition(6)
    got = {r.k: r.estimate for r in heavy_hitters(df, "k", 0.01, 0.002).collect()}
    assert 7 in got and abs(got[7] - 10000) <= 0.002 * 30000
    exact = {k: keys.count(k) for k in set(keys)}
    assert all(exact[k] >= 0.008 * 30000 for k in got)


def test_shop_with_only_anonymous_payers_has_zero_estimate(spark):
    # Made-up rows: shop 1 has only NULL users.
    df = spark.createDataFrame([(None, 1, None), (None, 1, None), (5, 2, None)],
                               "user_id long, shop_id long, time_stamp timestamp_ntz")
    got = {r.shop_id: r.payers_estimate for r in approx.approx_distinct_payers(df).collect()}
    assert got == {1: 0.0, 2: 1.0}

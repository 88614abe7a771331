"""Known answers on the hand-built fixture, including row order where it is part of the result."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from storepulse.plans import customers, retention, traffic, turnover
from tests.fixtures import frames

D = dt.date


@pytest.fixture(scope="module")
def inputs(spark):
    return frames(spark)


def test_top_daily_turnover_order_and_values(inputs):
    pay, _, shops = inputs
    rows = [tuple(r) for r in turnover.top_daily_turnover(pay, shops).collect()]
    assert rows == [(2, 40, 1, 40.0), (3, 60, 2, 30.0), (4, 16, 1, 16.0), (1, 60, 4, 15.0), (5, 12, 1, 12.0)]


def test_spend_per_payer(inputs):
    pay, _, shops = inputs
    got = {r.shop_id: (r.payments, r.payers, r.spend_per_payer)
           for r in customers.spend_per_payer(pay, shops).collect()}
    assert got == {1: (6, 3, 20.0), 2: (2, 2, 20.0), 3: (4, 1, 60.0), 4: (2, 1, 16.0), 5: (1, 1, 12.0)}


def test_top_spend_over_all_cities(inputs):
    pay, _, shops = inputs
    got = {r.shop_id: r.top_spend
           for r in customers.max_customer_spend(pay, shops, cities=(10, 20, 21, 755, 571), category=1).collect()}
    assert got == {1: 30, 2: 20, 4: 16, 5: 12}
    got2 = {r.shop_id: r.top_spend
            for r in customers.max_customer_spend(pay, shops, cities=(755,), category=2).collect()}
    assert got2 == {3: 45}


def test_popularity_both_categories(inputs):
    pay, _, shops = inputs
    cat1 = [(r.shop_id, r.popularity) for r in customers.popularity_ranking(pay, shops, category=1).collect()]
    assert cat1 == [(1, 0.9), (2, 0.72), (5, None)]
    cat2 = [(r.shop_id, r.popularity) for r in customers.popularity_ranking(pay, shops, category=2).collect()]
    assert cat2 == [(3, 0.96)]


def test_turnover_per_view_day(inputs):
    pay, views, shops = inputs
    rows = [tuple(r) for r in turnover.top_turnover_per_view_day(pay, views, shops).collect()]
    assert rows == [(2, 40, 1, 40.0), (3, 60, 2, 30.0), (1, 60, 3, 20.0)]


def test_retention_report_text_and_missing_baseline(inputs):
    pay, views, shops = inputs
    rows = sorted(tuple(r) for r in retention.retention_report(pay, views, shops).collect())
    assert rows == [(1, D(2016, 10, 1), 3, "100.0%"), (1, D(2016, 10, 2), 1, "33.33333333333333%"),
                    (1, D(2016, 10, 31), 1, "33.33333333333333%"), (3, D(2016, 10, 1), 1, "100.0%"),
                    (3, D(2016, 10, 3), 3, "300.0%")]


def test_retention_text_uses_exponent_for_large_values(spark):
    daily = spark.createDataFrame([(1, D(2016, 10, 1), 1), (1, D(2016, 10, 2), 100000)],
                                  "shop_id long, day date, events long")
    rates = {r.day: r.retention_rate for r in retention.retention_index(daily).collect()}
    assert rates[D(2016, 10, 2)] == "1.0E7%"


def test_calendar_labels(inputs):
    _, views, shops = inputs
    cal = traffic.calendar_views(views, shops)
    got = {(r.grain, r.shop_id, r.period): r.views for r in cal.collect()}
    month = {k[1:]: v for k, v in got.items() if k[0] == "month"}
    week = {k[1:]: v for k, v in got.items() if k[0] == "week"}
    day = {k[1:]: v for k, v in got.items() if k[0] == "day"}
    assert month == {(1, "2015-10"): 1, (1, "2016-10"): 5, (2, "2016-1"): 2, (3, ""): 1, (3, "2016-10"): 1,
                     (3, "2016-2"): 1}
    assert week == {(1, "2015-40"): 1, (1, "2016-39"): 5, (2, "2016-53"): 2, (3, ""): 1, (3, "2016-39"): 1,
                    (3, "2016-5"): 1}
    assert day == {(1, "10-1"): 3, (1, "10-2"): 3, (2, "1-1"): 2, (3, ""): 1, (3, "10-1"): 1, (3, "2-1"): 1}


def test_calendar_grains_have_equal_totals(spark, sf001):
    from storepulse import jobs
    cal = jobs.calendar_views_report(spark, sf001)
    totals = cal.groupBy("grain", "shop_id").agg(F.sum("views").alias("v")).groupBy("shop_id") \
                .agg(F.countDistinct("v").alias("distinct_totals"), F.count("*").alias("grains"))
    assert totals.where("distinct_totals != 1 or grains != 3").count() == 0


def test_labels_sort_as_text(inputs):
    _, views, shops = inputs
    ordered = [r.period for r in traffic.monthly_views(views, shops).where("shop_id = 3")
               .orderBy("shop_id", "period").collect()]
    assert ordered == ["", "2016-10", "2016-2"]


def test_most_viewed(inputs):
    pay, views, shops = inputs
    assert [tuple(r) for r in traffic.most_viewed_shops(views, shops).collect()] == [(1, 6), (3, 3), (2, 2)]
    profile = {r.shop_id for r in traffic.most_viewed_profile(views, pay, shops).collect()}
    assert profile == {1, 2, 3}


def test_edge_cases_all_null_users_null_times_zero_per_pay(spark):
    from storepulse.sources.schemas import EVENT_LOG, SHOP_INFO
    # Made-up rows: shop 1 has only anonymous payers, shop 2 only NULL times,
    # shop 3 a zero price level.
    shops = spark.createDataFrame([(1, "北京", 10, "x", 1, 10, 5), (2, "北京", 10, "x", 1, 10, 5),
                                   (3, "北京", 10, "x", 1, 0, 5)], SHOP_INFO)
    t = dt.datetime(2016, 10, 1, 9)
    pay = spark.createDataFrame([(None, 1, t), (None, 1, t), (7, 2, None), (8, 3, t), (8, 3, t)], EVENT_LOG)
    spend = {r.shop_id: r.spend_per_payer for r in customers.spend_per_payer(pay, shops).collect()}
    assert spend[1] is None
    assert 2 not in {r.shop_id for r in turnover.top_daily_turnover(pay, shops).collect()}
    pop = {r.shop_id: r.popularity for r in customers.popularity_ranking(pay, shops, cities=(10,)).collect()}
    assert pop[3] is None and pop[1] is None

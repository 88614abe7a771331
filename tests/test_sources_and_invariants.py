"""Readers and sinks beyond Parquet, and invariants that hold for any input."""

from __future__ import annotations

import uuid

from pyspark.sql import functions as F

from storepulse import jobs
from storepulse.plans import retention, traffic
from storepulse.sources.lake import Lake, catalog_scan, jdbc_scan, named_view, read_parquet_table
from storepulse.sources.sinks import CatalogSink, jdbc_overwrite
from tests.compare import multiset


def test_partitioned_jdbc_read_returns_every_row(spark, sf001):
    url = f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"
    shops = read_parquet_table(spark, sf001, "shop_info")
    jdbc_overwrite(shops, url, "shop_info")
    bounds = shops.agg(F.min("shop_id"), F.max("shop_id")).first()
    parallel = jdbc_scan(spark, url, "shop_info", partition_column="shop_id", lower_bound=bounds[0],
                         upper_bound=bounds[1], num_partitions=4)
    assert parallel.rdd.getNumPartitions() == 4
    assert multiset(parallel.collect()) == multiset(shops.collect())


def test_catalog_sink_and_catalog_lake(spark, sf001):
    db = f"lake_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {db}")
    for name in ("shop_info", "user_pay", "user_view"):
        read_parquet_table(spark, sf001, name).write.saveAsTable(f"{db}.{name}")
    lake = Lake(database=db)
    from_catalog = traffic.most_viewed_shops(lake.read(spark, "user_view"), lake.read(spark, "shop_info"))
    assert multiset(from_catalog.collect()) == multiset(jobs.most_viewed_shops(spark, sf001).collect())
    sink = CatalogSink(db)
    sink.replace("top50", from_catalog)
    sink.replace("top50", from_catalog)
    assert sink.read(spark, "top50").count() == 50
    named_view(catalog_scan(spark, "shop_info", db), "shops_view")
    assert spark.sql("SELECT count(*) FROM shops_view").first()[0] == lake.read(spark, "shop_info").count()


def test_views_by_period_start_for_one_shop(spark, sf001):
    views = read_parquet_table(spark, sf001, "user_view")
    shops = read_parquet_table(spark, sf001, "shop_info")
    one = traffic.views_by_period_start(views, shops, shop_id=7)
    everything = traffic.views_by_period_start(views, shops).where("shop_id = 7")
    assert one.count() > 0 and multiset(one.collect()) == multiset(everything.collect())
    totals = {r.grain: r.v for r in one.groupBy("grain").agg(F.sum("views").alias("v")).collect()}
    assert len(set(totals.values())) == 1


def test_cohort_retention_bounds(spark, sf001):
    out = retention.cohort_retention(read_parquet_table(spark, sf001, "user_view"))
    assert out.where("retention > 1.0").count() == 0
    first = out.where(F.col("day") == F.lit("2016-10-01").cast("date"))
    assert first.count() > 0 and first.where("retention != 1.0").count() == 0
    assert out.groupBy("shop_id").count().where("count != 31").count() == 0


def test_retention_report_is_100_percent_on_day_one(spark, sf001):
    out = jobs.retention_report(spark, sf001)
    day_one = out.where(F.col("day") == F.lit("2016-10-01").cast("date")).collect()
    assert day_one and all(r.retention_rate == "100.0%" for r in day_one)


def test_repartitioning_the_input_changes_nothing(spark, sf001):
    from storepulse.plans import customers, sessions, turnover
    pay = read_parquet_table(spark, sf001, "user_pay")
    views = read_parquet_table(spark, sf001, "user_view")
    shops = read_parquet_table(spark, sf001, "shop_info")
    shuffled_pay = pay.repartition(13, "user_id")
    shuffled_views = views.repartition(7)
    for fn in (lambda p, v: turnover.top_daily_turnover(p, shops),
               lambda p, v: customers.popularity_ranking(p, shops),
               lambda p, v: sessions.last_view_before_payment(p, v),
               lambda p, v: sessions.user_view_sessions(v)):
        assert multiset(fn(pay, views).collect()) == multiset(fn(shuffled_pay, shuffled_views).collect())


def test_overall_cohort(spark, sf001):
    views = read_parquet_table(spark, sf001, "user_view")
    overall = retention.cohort_retention(views, by=()).collect()
    assert len(overall) == 31 and overall[0].cohort_size > 0
    first_day = [r for r in overall if r.day.isoformat() == "2016-10-01"][0]
    assert first_day.retention == 1.0 and all(r.retention <= 1.0 for r in overall)


def test_period_start_single_grain(spark, sf001):
    views = read_parquet_table(spark, sf001, "user_view")
    shops = read_parquet_table(spark, sf001, "shop_info")
    weeks = traffic.views_by_period_start(views, shops, grains=("week",))
    everything = traffic.views_by_period_start(views, shops).where("grain = 'week'")
    assert multiset(weeks.collect()) == multiset(everything.collect())
    assert weeks.where(F.dayofweek("period_start") != 2).count() == 0

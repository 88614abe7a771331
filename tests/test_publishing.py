"""Reports published to an operational database (in-memory Derby) and rerun safely."""

from __future__ import annotations

import uuid

import pytest

from storepulse.plans import reports
from storepulse.plans.quality import DimensionKeyError, load_shop_dimension
from storepulse.sources.lake import Lake, ShopDatabase
from storepulse.sources.sinks import JdbcSink, ParquetSink, jdbc_overwrite
from tests.compare import multiset
from tests.fixtures import SHOPS


@pytest.fixture()
def derby_url():
    return f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"


def test_suite_reads_shops_from_database_and_publishes_seven_tables(spark, sf001, derby_url):
    lake = Lake(location=sf001)
    shops = lake.read(spark, "shop_info")
    jdbc_overwrite(shops, derby_url, "shop_info")
    sink = JdbcSink(derby_url)
    summary = reports.run_report_suite(spark, lake, sink, ShopDatabase(derby_url))
    counts = {r.report: r.rows_written for r in summary.collect()}
    assert set(counts) == set(reports.REPORT_TABLES)
    expected = reports.build_reports(reports.snapshot_inputs(spark, lake))
    for name, df in expected.items():
        assert counts[name] == df.count()
    published = sink.read(spark, "topPopFood")
    assert multiset(published.collect()) == multiset(expected["topPopFood"].collect())
    again = {r.report: r.rows_written for r in reports.run_report_suite(spark, lake, sink, ShopDatabase(derby_url))
             .collect()}
    assert again == counts


def test_parquet_sink_rerun_replaces_whole_tables(spark, sf001, tmp_path):
    sink = ParquetSink(str(tmp_path / "reports"))
    lake = Lake(location=sf001)
    first = {r.report: r.rows_written for r in reports.run_report_suite(spark, lake, sink).collect()}
    second = {r.report: r.rows_written for r in reports.run_report_suite(spark, lake, sink).collect()}
    assert first == second and first["month_view"] > 0


def test_chinese_labels_survive_the_database(spark, derby_url):
    from storepulse.sources.schemas import SHOP_INFO
    df = spark.createDataFrame(SHOPS, SHOP_INFO)
    jdbc_overwrite(df, derby_url, "shops_copy")
    back = ShopDatabase(derby_url, "shops_copy").read(spark)
    assert multiset(back.collect()) == multiset(df.collect())


def test_load_shop_dimension_rejects_bad_keys(spark):
    from storepulse.sources.schemas import SHOP_INFO
    from pyspark.sql import types as T
    loose = T.StructType([T.StructField(f.name, f.dataType, True) for f in SHOP_INFO.fields])
    good = spark.createDataFrame(SHOPS, loose)
    assert load_shop_dimension(good).count() == len(SHOPS)
    with pytest.raises(DimensionKeyError):
        load_shop_dimension(spark.createDataFrame(SHOPS + [SHOPS[0]], loose)).count()
    with pytest.raises(DimensionKeyError):
        load_shop_dimension(spark.createDataFrame(SHOPS + [(None,) + SHOPS[0][1:]], loose)).count()


def test_publish_one_report(spark, sf001, derby_url):
    summary = reports.publish_report(spark, "top10avgpay", Lake(location=sf001), JdbcSink(derby_url))
    assert [tuple(r) for r in summary.collect()] == [("top10avgpay", 10)]
    with pytest.raises(ValueError):
        reports.publish_report(spark, "nope", Lake(location=sf001), JdbcSink(derby_url))


def test_copy_shop_dimension_from_database_to_lake(spark, sf001, derby_url, tmp_path):
    from storepulse.plans.quality import copy_shop_dimension
    shops = Lake(location=sf001).read(spark, "shop_info")
    jdbc_overwrite(shops, derby_url, "shop_info")
    copied = copy_shop_dimension(spark, ShopDatabase(derby_url), ParquetSink(str(tmp_path / "lake")))
    assert multiset(copied.collect()) == multiset(shops.collect())
    jdbc_overwrite(shops.unionByName(shops.limit(1)), derby_url, "shop_info")
    with pytest.raises(DimensionKeyError):
        copy_shop_dimension(spark, ShopDatabase(derby_url), ParquetSink(str(tmp_path / "lake")))
    assert multiset(ParquetSink(str(tmp_path / "lake")).read(spark, "shop_info").collect()) == \
        multiset(shops.collect())

"""The seven published reports and the suite that publishes them together.

Report tables and their contents:

* ``top10avgpay``  - shops with the highest average daily turnover
* ``topPopFood``   - most popular tea-drink shops of the first-tier cities
* ``retentionRate``- daily payments of three shops relative to October 1
* ``month_view``, ``week_view``, ``day_view`` - view calendars per shop
* ``top50views``   - spending profile of the most viewed shops

The suite reads each input once: the event logs are bound to their current
file listing when read, and the shop table (from the operational database)
is checkpointed, so all seven reports see one snapshot even if the sources
change while it runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from storepulse.plans import customers, retention, traffic, turnover
from storepulse.session import checkpoint_root
from storepulse.sources.lake import Inputs, Lake, ShopDatabase, load_inputs

REPORT_TABLES = ("top10avgpay", "topPopFood", "retentionRate", "month_view", "week_view", "day_view",
                 "top50views")


def build_reports(inputs: Inputs, calendar: DataFrame | None = None) -> dict[str, DataFrame]:
    """The seven report DataFrames (lazy), keyed by table name.

    The three calendar tables are grains of one view calendar; pass a cached
    ``calendar`` to compute it once for all three.
    """
    pay, views, shops = inputs.user_pay, inputs.user_view, inputs.shop_info
    if calendar is None:
        calendar = traffic.calendar_views(views, shops)
    return {
        "top10avgpay": turnover.top_daily_turnover(pay, shops),
        "topPopFood": customers.popularity_ranking(pay, shops),
        "retentionRate": retention.retention_report(pay, views, shops),
        "month_view": traffic.views_for_grain(calendar, "month"),
        "week_view": traffic.views_for_grain(calendar, "week"),
        "day_view": traffic.views_for_grain(calendar, "day"),
        "top50views": traffic.most_viewed_profile(views, pay, shops),
    }


def snapshot_inputs(spark: SparkSession, lake: Lake, shops_db: ShopDatabase | None = None) -> Inputs:
    """Bind the inputs once; the shop table is checkpointed to freeze it."""
    inputs = load_inputs(spark, lake, shops_db)
    if shops_db is not None:
        checkpoint_root(spark)
        inputs.shop_info = inputs.shop_info.checkpoint(eager=True)
    return inputs


def publish_reports(spark: SparkSession, inputs: Inputs, sink, tables=REPORT_TABLES) -> DataFrame:
    """Replace each report table in ``sink`` and return (report, rows_written).

    ``rows_written`` is counted from the published table after the write.
    """
    calendar = traffic.calendar_views(inputs.user_view, inputs.shop_info)
    if {"month_view", "week_view", "day_view"} & set(tables):
        calendar = calendar.persist()
    reports = build_reports(inputs, calendar)
    written = []
    try:
        for name in tables:
            sink.replace(name, reports[name])
            written.append((name, sink.read(spark, name).count()))
    finally:
        calendar.unpersist()
    schema = T.StructType([T.StructField("report", T.StringType(), False),
                           T.StructField("rows_written", T.LongType(), False)])
    return spark.createDataFrame(written, schema)


def run_report_suite(spark: SparkSession, lake: Lake, sink, shops_db: ShopDatabase | None = None) -> DataFrame:
    """Build and publish all seven reports from one snapshot of the inputs.

    Safe to rerun after a stop: every table is replaced whole, so a rerun
    leaves each one holding exactly its complete result.
    """
    return publish_reports(spark, snapshot_inputs(spark, lake, shops_db), sink)


def publish_report(spark: SparkSession, tables, lake: Lake, sink, shops_db: ShopDatabase | None = None) -> DataFrame:
    """Publish some of the report tables (e.g. ``("top10avgpay",)``) from one input snapshot."""
    names = (tables,) if isinstance(tables, str) else tuple(tables)
    unknown = set(names) - set(REPORT_TABLES)
    if unknown:
        raise ValueError(f"unknown report tables: {sorted(unknown)}")
    return publish_reports(spark, snapshot_inputs(spark, lake, shops_db), sink, names)

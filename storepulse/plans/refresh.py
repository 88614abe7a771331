"""The nightly refresh: new feed messages and shops into the lake, then all reports.

The lake is a catalog database with the two event logs (see ``sources.catalog``).
A refresh takes the feed messages that no earlier one has taken, freezes them in
the table ``feed_messages``, and adds from there the payments, the views and the
rejected lines, each as one load of its table.  The shop table and the reports
are replaced as a whole.  A journal keeps what is done, and every step can be
repeated, so a refresh that was stopped at any point is simply started again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.functions.feed import MESSAGE_KEY
from storepulse.plans.feed import EVENT_COLUMNS, QUARANTINE_COLUMNS, parsed_feed
from storepulse.plans.quality import copy_shop_dimension
from storepulse.plans.reports import REPORT_TABLES, run_report_suite
from storepulse.session import stored
from storepulse.sources.catalog import LOGS, replace_load
from storepulse.sources.journal import RunJournal
from storepulse.sources.lake import Lake
from storepulse.sources.sinks import CatalogSink, VersionedSink

MESSAGES = ("topic string, slot int, seq bigint, arrived_at timestamp_ntz, value string, user_id bigint, "
            "shop_id bigint, time_stamp timestamp_ntz, reason string, load string")
QUARANTINE = "topic string, slot int, seq bigint, arrived_at timestamp_ntz, value string, reason string, load string"

# The column that each report is about, and the one with its calendar label, if any.
REPORT_VALUES = {
    "top10avgpay": ("avg_daily_turnover", None),
    "topPopFood": ("popularity", None),
    "retentionRate": ("events", "day"),
    "month_view": ("views", "period"),
    "week_view": ("views", "period"),
    "day_view": ("views", "period"),
    "top50views": ("spend_per_payer", None),
}


def _load_table(spark: SparkSession, table: str, schema: str) -> None:
    """Create an empty table partitioned by load, unless it exists."""
    if not spark.catalog.tableExists(table):
        spark.createDataFrame([], schema).write.partitionBy("load").format("parquet").saveAsTable(table)


def take_new_messages(spark: SparkSession, feed: DataFrame, database: str, load: str) -> None:
    """Store each message that no earlier load has, parsed, as one load of ``feed_messages``."""
    table = f"`{database}`.`feed_messages`"
    _load_table(spark, table, MESSAGES)
    earlier = spark.table(table).where(F.col("load") != load).select(*MESSAGE_KEY)
    new = stored(parsed_feed(feed).join(earlier, list(MESSAGE_KEY), "left_anti"), "feed_messages")
    replace_load(new, table, load)


def append_messages(spark: SparkSession, database: str, load: str, target: str) -> None:
    """Add the frozen messages of one load to a log, or the rejected ones to ``quarantine``."""
    messages = spark.table(f"`{database}`.`feed_messages`").where(F.col("load") == load)
    table = f"`{database}`.`{target}`"
    if target == "quarantine":
        _load_table(spark, table, QUARANTINE)
        rows = messages.where(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)
    else:
        valid = messages.where(F.col("reason").isNull() & (F.col("topic") == target)).select(*EVENT_COLUMNS)
        rows = valid.select("user_id", "shop_id", "time_stamp")
    replace_load(rows, table, load)


def refresh_lake(spark: SparkSession, feed: DataFrame, shops_db, database: str, journal_dir: str,
                 sink=None) -> DataFrame:
    """Bring the lake in ``database`` up to date, publish the seven reports to ``sink`` and return their rows.

    ``shops_db`` is the operational database (``ShopDatabase``, its driver among
    the properties).  ``sink`` defaults to the lake's own database.  The journal in
    ``journal_dir`` belongs to this one lake; its runs give the loads their
    names.  Do not run two refreshes of a lake at once.
    """
    sink = sink or CatalogSink(database)
    journal = RunJournal(spark, journal_dir)
    load = f"feed-{journal.run}"
    journal.once("feed_messages", lambda: take_new_messages(spark, feed, database, load))
    for target in (*LOGS, "quarantine"):
        journal.once(target, lambda: append_messages(spark, database, load, target))
    journal.once("shop_info", lambda: copy_shop_dimension(spark, shops_db, CatalogSink(database)))
    journal.once("reports", lambda: run_report_suite(spark, Lake(database=database), sink))
    journal.close()
    return published_rows(spark, sink)


def published_rows(spark: SparkSession, sink) -> DataFrame:
    """(report, shop_id, period, value) of every row of the seven published tables."""
    rows = None
    for name in REPORT_TABLES:
        value, period = REPORT_VALUES[name]
        label = F.col(period).cast("string") if period else F.lit("")
        one = sink.read(spark, name).select(F.lit(name).alias("report"), "shop_id", label.alias("period"),
                                            F.col(value).cast("double").alias("value"))
        rows = one if rows is None else rows.unionByName(one)
    return rows


def report_changes(spark: SparkSession, sink: VersionedSink) -> DataFrame:
    """What the sink's version of the seven tables adds, removes or changes.

    (report, shop_id, period, change, old_value, new_value); the values are equal where
    only another column of the report has changed.
    """
    rows = None
    for name in REPORT_TABLES:
        value, period = REPORT_VALUES[name]
        changes = sink.changes(spark, name).withColumn("row", F.coalesce("new", "old"))
        label = F.col(f"row.{period}").cast("string") if period else F.lit("")
        one = changes.select(F.lit(name).alias("report"), "row.shop_id", label.alias("period"), "change",
                             F.col(f"old.{value}").cast("double").alias("old_value"),
                             F.col(f"new.{value}").cast("double").alias("new_value"))
        rows = one if rows is None else rows.unionByName(one)
    return rows

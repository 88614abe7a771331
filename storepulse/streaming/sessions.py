"""Browsing sessions kept as a per-user session table, merged batch by batch.

The state of a user is the list of their sessions: start, end, number of
views and the distinct shops.  Each micro-batch merges the new views of the
users it touches into those users' latest sessions: sessions and new views
are intervals, sorted by start per user, and an interval opens a new session
when it starts more than the gap after the furthest end seen before it.  A
late view can extend a session or join two, so the result never depends on
arrival order.  The work per batch follows the touched users' numbers of
sessions, not their whole view history, and runs as Spark SQL windows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storepulse.streaming.sinks import read_batches, write_batch_partition
from storepulse.streaming.source import is_directory

SESSION_SCHEMA = ("user_id long, session_start timestamp_ntz, session_end timestamp_ntz, views long, "
                  "shop_ids array<long>, batch_id long")
SESSION_COLUMNS = ("user_id", "session_start", "session_end", "views", "shops")


def merge_intervals(intervals: DataFrame, gap_minutes: int) -> DataFrame:
    """Merge (user_id, start, end, views, shop_ids) intervals into sessions.

    Returns user_id, session_start, session_end, views, shop_ids.
    """
    gap = gap_minutes * 60 * 1_000_000
    order = Window.partitionBy("user_id").orderBy("start", "end")
    reach = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    pause = F.timestamp_diff("MICROSECOND", reach, F.col("start"))
    flagged = intervals.withColumn("_new", F.when(reach.isNull() | (pause > gap), 1).otherwise(0))
    numbered = flagged.withColumn("_sid", F.sum("_new").over(
        order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return (numbered.groupBy("user_id", "_sid")
                    .agg(F.min("start").alias("session_start"), F.max("end").alias("session_end"),
                         F.sum("views").cast("long").alias("views"),
                         F.array_distinct(F.flatten(F.collect_list("shop_ids"))).alias("shop_ids"))
                    .drop("_sid"))


def latest_sessions(spark: SparkSession, path: str) -> DataFrame:
    """For every user, the session list written by the latest batch that touched the user."""
    sessions = read_batches(spark, path, SESSION_SCHEMA)
    latest = F.max("batch_id").over(Window.partitionBy("user_id"))
    return sessions.withColumn("_latest", latest).where(F.col("batch_id") == F.col("_latest")) \
                   .drop("_latest", "batch_id")


def merge_session_batch(views: DataFrame, batch_id: int, path: str, gap_minutes: int = 30) -> None:
    """Merge one batch of views (user_id, shop_id, time_stamp) into the session table at ``path``.

    Writes the complete session lists of the touched users as partition
    ``batch_id``; replaying a batch id rewrites the same partition.
    """
    spark = views.sparkSession
    new = (views.where(F.col("user_id").isNotNull() & F.col("time_stamp").isNotNull())
                .select("user_id", F.col("time_stamp").alias("start"), F.col("time_stamp").alias("end"),
                        F.lit(1).cast("long").alias("views"),
                        F.when(F.col("shop_id").isNotNull(), F.array("shop_id"))
                         .otherwise(F.array().cast("array<bigint>")).alias("shop_ids")))
    if is_directory(spark, path):
        earlier = read_batches(spark, path, SESSION_SCHEMA).where(F.col("batch_id") < batch_id)
        latest = F.max("batch_id").over(Window.partitionBy("user_id"))
        stored = (earlier.join(new.select("user_id").distinct(), "user_id", "left_semi")
                         .withColumn("_latest", latest).where(F.col("batch_id") == F.col("_latest"))
                         .select("user_id", F.col("session_start").alias("start"),
                                 F.col("session_end").alias("end"), "views", "shop_ids"))
        new = new.unionByName(stored)
    write_batch_partition(merge_intervals(new, gap_minutes), path, batch_id)


def read_sessions(spark: SparkSession, path: str) -> DataFrame:
    """The current sessions with their distinct-shop counts."""
    return latest_sessions(spark, path).select("user_id", "session_start", "session_end", "views",
                                               F.size("shop_ids").cast("long").alias("shops"))

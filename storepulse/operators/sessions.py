"""Sessionization: runs of a user's events with no pause longer than a gap.

A heavy user must not put all of their rows into one task, so the work is
split by day.  Sessions are first found inside each (user, day) partition,
then the per-day session summaries (a few rows per user and day) are
stitched across midnight with a second, much smaller window.  Distinct shops
are counted after stitching from the distinct (session, shop) pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def sessionize(views: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """One row per session: user_id, session_start, session_end, views, shops.

    A view more than ``gap_minutes`` after the previous one starts a new
    session (exactly ``gap_minutes`` stays in the session).  Rows without a
    user or a time are ignored; the shop may be NULL.
    """
    gap = gap_minutes * 60 * 1_000_000
    rows = (views.where(F.col("user_id").isNotNull() & F.col("time_stamp").isNotNull())
                 .select("user_id", "shop_id", "time_stamp",
                         F.to_date("time_stamp").alias("day")))
    in_day = Window.partitionBy("user_id", "day").orderBy("time_stamp")
    pause = F.timestamp_diff("MICROSECOND", F.lag("time_stamp").over(in_day), F.col("time_stamp"))
    local = (rows.withColumn("_new", F.when(pause.isNull() | (pause > gap), 1).otherwise(0))
                 .withColumn("local_sid", F.sum("_new").over(
                     in_day.rowsBetween(Window.unboundedPreceding, Window.currentRow))))
    pieces = (local.groupBy("user_id", "day", "local_sid")
                   .agg(F.min("time_stamp").alias("start"), F.max("time_stamp").alias("end"),
                        F.count(F.lit(1)).alias("views")))
    across = Window.partitionBy("user_id").orderBy("start", "day", "local_sid")
    pause2 = F.timestamp_diff("MICROSECOND", F.lag("end").over(across), F.col("start"))
    pieces = (pieces.withColumn("_new", F.when(pause2.isNull() | (pause2 > gap), 1).otherwise(0))
                    .withColumn("sid", F.sum("_new").over(
                        across.rowsBetween(Window.unboundedPreceding, Window.currentRow))))
    sessions = (pieces.groupBy("user_id", "sid")
                      .agg(F.min("start").alias("session_start"), F.max("end").alias("session_end"),
                           F.sum("views").cast("long").alias("views")))
    shops = (local.where(F.col("shop_id").isNotNull())
                  .select("user_id", "day", "local_sid", "shop_id").distinct()
                  .join(pieces.select("user_id", "day", "local_sid", "sid"),
                        ["user_id", "day", "local_sid"])
                  .groupBy("user_id", "sid").agg(F.countDistinct("shop_id").alias("shops")))
    return (sessions.join(shops, ["user_id", "sid"], "left")
                    .select("user_id", "session_start", "session_end", "views",
                            F.coalesce("shops", F.lit(0)).cast("long").alias("shops")))

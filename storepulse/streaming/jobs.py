"""Streaming jobs: ingest, windowed counts, running totals, progress and sessions.

Each ``start_*`` function builds and starts one streaming query from a feed
stream (see :func:`storepulse.streaming.source.feed_stream`), writing under
``out_dir`` with its checkpoint in ``checkpoint``.  Restarting with the same
``out_dir`` and ``checkpoint`` resumes where the last run stopped.  The
matching ``read_*`` function returns the current result from ``out_dir``.

Counts are kept as per-batch partial rows (one partition per batch id), and
the result sums them; a batch replayed after a failure overwrites its own
partition, so nothing is counted twice.  Sessions are per-user streaming
tables merged batch by batch (``streaming.sessions``), and the daily rollup is merged into day
partitions with a commit marker per batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from storepulse.functions.feed import MESSAGE_KEY, parse_messages
from storepulse.plans.feed import EVENT_COLUMNS, QUARANTINE_COLUMNS
from storepulse.streaming.sinks import committed_batches, partition_writer, read_batches, write_batch_partition
from storepulse.streaming.source import is_directory

TRIGGER_AVAILABLE_NOW = {"availableNow": True}


def _start(df: DataFrame, run, checkpoint: str, trigger: dict | None,
           output_mode: str = "append") -> StreamingQuery:
    writer = (df.writeStream.foreachBatch(run).outputMode(output_mode)
                .option("checkpointLocation", checkpoint))
    return writer.trigger(**(trigger or TRIGGER_AVAILABLE_NOW)).start()


def distinct_parsed(feed: DataFrame) -> DataFrame:
    """Each message once across all batches (streaming state on the key), parsed."""
    return parse_messages(feed.dropDuplicates(list(MESSAGE_KEY)))


def valid_stream(feed: DataFrame, topic: str | None = None) -> DataFrame:
    events = distinct_parsed(feed).where(F.col("reason").isNull())
    if topic is not None:
        events = events.where(F.col("topic") == topic)
    return events.select(*EVENT_COLUMNS)


# --- ingest ---------------------------------------------------------------------

def start_ingest(feed: DataFrame, out_dir: str, checkpoint: str,
                 trigger: dict | None = None) -> StreamingQuery:
    """Append valid payments and views, and rejected lines, exactly once.

    Output goes to Spark's file sink partitioned by ``target`` (``user_pay``,
    ``user_view`` or ``quarantine``); the sink's commit log makes every batch
    visible once, even when a batch is retried.
    """
    parsed = distinct_parsed(feed).withColumn(
        "target", F.when(F.col("reason").isNull(), F.col("topic")).otherwise(F.lit("quarantine")))
    return (parsed.writeStream.format("parquet").partitionBy("target")
                  .option("path", out_dir).option("checkpointLocation", checkpoint)
                  .trigger(**(trigger or TRIGGER_AVAILABLE_NOW)).start())


def read_ingested(spark: SparkSession, out_dir: str) -> DataFrame:
    """The ingested valid messages (both topics), one row per message."""
    return (spark.read.parquet(out_dir).where(F.col("target") != "quarantine")
                 .select(*EVENT_COLUMNS))


def read_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(out_dir).where(F.col("target") == "quarantine") \
                .select(*QUARANTINE_COLUMNS)


def read_ingested_log(spark: SparkSession, out_dir: str, topic: str) -> DataFrame:
    """An event log (``user_pay`` or ``user_view``) appended by the ingest stream."""
    return (spark.read.parquet(out_dir).where(F.col("target") == topic)
                 .select("user_id", "shop_id", "time_stamp"))


# Columns of the stream tables; a table whose batches all were empty has no file to take them from.
DAILY_SCHEMA = "topic string, shop_id long, day date, events long, dropped long, last_arrival timestamp_ntz"
PROGRESS_SCHEMA = ("topic string, slot int, rows long, min_seq long, max_seq long, last_arrival timestamp_ntz, "
                   "messages long")
PAIRS_SCHEMA = "topic string, shop_id long, user_id long, day date, batch_id long"
ROLLUP_SCHEMA = "topic string, shop_id long, day date, events long, users long, last_arrival timestamp_ntz"


# --- daily counts with a lateness limit ------------------------------------------

def daily_counts_partial(events: DataFrame, lateness_hours: int = 24) -> DataFrame:
    """Counted and too-late messages per (topic, shop_id, day) of one batch.

    A message of event date d counts only if it arrived before the day's end
    plus ``lateness_hours``.  ``last_arrival`` records how far the feed had
    got, which decides later which days are closed.
    """
    day = F.to_date("time_stamp")
    closes = F.to_timestamp_ntz(F.date_add(day, 1)) + F.make_dt_interval(F.lit(0), F.lit(lateness_hours))
    counted = F.col("arrived_at") < closes
    return (events.where(F.col("shop_id").isNotNull())
                  .groupBy("topic", "shop_id", day.alias("day"))
                  .agg(F.count(F.when(counted, 1)).alias("events"),
                       F.count(F.when(~counted, 1)).alias("dropped"),
                       F.max("arrived_at").alias("last_arrival")))


def start_daily_shop_counts(feed: DataFrame, out_dir: str, checkpoint: str, lateness_hours: int = 24,
                            trigger: dict | None = None) -> StreamingQuery:
    run = partition_writer(out_dir, lambda b: daily_counts_partial(b, lateness_hours))
    return _start(valid_stream(feed), run, checkpoint, trigger)


def read_daily_shop_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    return (read_batches(spark, out_dir, DAILY_SCHEMA).groupBy("topic", "shop_id", "day")
                 .agg(F.sum("events").cast("long").alias("events"),
                      F.sum("dropped").cast("long").alias("dropped")))


def closed_days(counts: DataFrame, as_of, lateness_hours: int = 24) -> DataFrame:
    """The rows of days whose lateness limit has passed at ``as_of``: their events are final."""
    limit = F.lit(as_of) - F.make_dt_interval(F.lit(0), F.lit(lateness_hours))
    return counts.where(F.to_timestamp_ntz(F.date_add("day", 1)) <= limit)


def write_closed_days(spark: SparkSession, out_dir: str, table_path: str, lateness_hours: int = 24) -> DataFrame:
    """Publish the days closed by the feed's progress so far as a Parquet table (replaced whole)."""
    progress = read_batches(spark, out_dir, DAILY_SCHEMA).agg(F.max("last_arrival")).first()[0]
    closed = closed_days(read_daily_shop_counts(spark, out_dir), progress, lateness_hours) if progress \
        else read_daily_shop_counts(spark, out_dir).limit(0)
    closed.write.mode("overwrite").parquet(table_path)
    return spark.read.parquet(table_path)


# --- hourly and sliding window view counts ----------------------------------------

def hourly_views_partial(events: DataFrame, lateness_hours: int = 1) -> DataFrame:
    """Views counted per (shop, hour window) in one batch, late ones left out."""
    return sliding_views_partial(events, 60, 60, lateness_hours)


def sliding_views_partial(events: DataFrame, length_minutes: int = 60, slide_minutes: int = 15,
                          lateness_hours: int = 2) -> DataFrame:
    """Views counted per (shop, sliding window) in one batch; each view is in several windows."""
    w = F.window("time_stamp", f"{length_minutes} minutes", f"{slide_minutes} minutes")
    counted = F.col("w.end") + F.make_dt_interval(F.lit(0), F.lit(lateness_hours)) > F.col("arrived_at")
    return (events.where(F.col("shop_id").isNotNull())
                  .select("shop_id", "arrived_at", w.alias("w"))
                  .where(counted)
                  .groupBy("shop_id", F.col("w.start").alias("window_start"))
                  .agg(F.count(F.lit(1)).alias("views")))


def start_hourly_views(feed: DataFrame, out_dir: str, checkpoint: str, lateness_hours: int = 1,
                       trigger: dict | None = None) -> StreamingQuery:
    run = partition_writer(out_dir, lambda b: hourly_views_partial(b, lateness_hours))
    return _start(valid_stream(feed, "user_view"), run, checkpoint, trigger)


def start_sliding_views(feed: DataFrame, out_dir: str, checkpoint: str, lateness_hours: int = 2,
                        trigger: dict | None = None) -> StreamingQuery:
    run = partition_writer(out_dir, lambda b: sliding_views_partial(b, lateness_hours=lateness_hours))
    return _start(valid_stream(feed, "user_view"), run, checkpoint, trigger)


def read_window_views(spark: SparkSession, out_dir: str) -> DataFrame:
    return (read_batches(spark, out_dir, "shop_id long, window_start timestamp_ntz, views long")
                 .groupBy("shop_id", "window_start")
                 .agg(F.sum("views").cast("long").alias("views")))


# --- running turnover --------------------------------------------------------------

def start_running_turnover(feed: DataFrame, shops: DataFrame, out_dir: str, checkpoint: str,
                           trigger: dict | None = None) -> StreamingQuery:
    """Payments per known shop, joined batch by batch to the static shop table."""
    known = shops.select("shop_id")

    def partial(batch: DataFrame) -> DataFrame:
        return (batch.join(known, "shop_id", "left_semi")
                     .groupBy("shop_id").agg(F.count(F.lit(1)).alias("payments")))

    return _start(valid_stream(feed, "user_pay"), partition_writer(out_dir, partial), checkpoint, trigger)


def read_running_turnover(spark: SparkSession, out_dir: str, shops: DataFrame) -> DataFrame:
    totals = read_batches(spark, out_dir, "shop_id long, payments long").groupBy("shop_id").agg(
        F.sum("payments").cast("long").alias("payments"))
    return (totals.join(shops.select("shop_id", "per_pay"), "shop_id")
                  .select("shop_id", "payments",
                          (F.col("per_pay").cast("long") * F.col("payments")).alias("turnover")))


# --- feed progress -------------------------------------------------------------------

def start_feed_progress(feed: DataFrame, out_dir: str, checkpoint: str,
                        trigger: dict | None = None) -> list[StreamingQuery]:
    """Two queries: raw deliveries per partition, and first deliveries per partition."""
    def raw(batch: DataFrame) -> DataFrame:
        return (batch.groupBy("topic", "slot")
                     .agg(F.count(F.lit(1)).alias("rows"), F.min("seq").alias("min_seq"),
                          F.max("seq").alias("max_seq"), F.max("arrived_at").alias("last_arrival"),
                          F.lit(0).cast("long").alias("messages")))

    def first(batch: DataFrame) -> DataFrame:
        return (batch.groupBy("topic", "slot")
                     .agg(F.lit(0).cast("long").alias("rows"), F.min("seq").alias("min_seq"),
                          F.max("seq").alias("max_seq"), F.max("arrived_at").alias("last_arrival"),
                          F.count(F.lit(1)).alias("messages")))

    return [_start(feed, partition_writer(f"{out_dir}/raw", raw), f"{checkpoint}/raw", trigger),
            _start(feed.dropDuplicates(list(MESSAGE_KEY)), partition_writer(f"{out_dir}/first", first),
                   f"{checkpoint}/first", trigger)]


def read_feed_progress(spark: SparkSession, out_dir: str) -> DataFrame:
    parts = (read_batches(spark, f"{out_dir}/raw", PROGRESS_SCHEMA)
             .unionByName(read_batches(spark, f"{out_dir}/first", PROGRESS_SCHEMA)))
    agg = parts.groupBy("topic", "slot").agg(
        F.sum("messages").cast("long").alias("messages"), F.sum("rows").cast("long").alias("rows"),
        F.min("min_seq").alias("min_seq"), F.max("max_seq").alias("max_seq"),
        F.max("last_arrival").alias("last_arrival"))
    return agg.select("topic", "slot", "messages", (F.col("rows") - F.col("messages")).alias("redeliveries"),
                      "min_seq", "max_seq",
                      (F.col("max_seq") - F.col("min_seq") + 1 - F.col("messages")).alias("missing"),
                      "last_arrival")


# --- view sessions -------------------------------------------------------------------

def start_view_sessions(feed: DataFrame, out_dir: str, checkpoint: str, gap_minutes: int = 30,
                        trigger: dict | None = None) -> StreamingQuery:
    """Sessions per user, merged batch by batch into a session table (see ``streaming.sessions``)."""
    from storepulse.streaming.sessions import merge_session_batch
    path = f"{out_dir}/sessions"
    return _start(valid_stream(feed, "user_view"),
                  lambda batch, batch_id: merge_session_batch(batch, batch_id, path, gap_minutes),
                  checkpoint, trigger)


def read_view_sessions(spark: SparkSession, out_dir: str) -> DataFrame:
    """For every user, the sessions written by the latest batch that touched the user."""
    from storepulse.streaming.sessions import read_sessions
    return read_sessions(spark, f"{out_dir}/sessions")


# --- daily rollup merge --------------------------------------------------------------

def _write_day_partitions(df: DataFrame, path: str, batch_id: int) -> None:
    """Write ``df`` as partitions (day, batch_id); a replay replaces only its own partitions.

    Rows are first grouped by day so that each day is written by one task
    (one file per day and batch instead of one per task and day).
    """
    (df.repartition("day").withColumn("batch_id", F.lit(batch_id).cast("long"))
       .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy("day", "batch_id").parquet(path))


def _latest_per_day(rows: DataFrame) -> DataFrame:
    latest = F.max("batch_id").over(Window.partitionBy("day"))
    return rows.withColumn("_latest", latest).where(F.col("batch_id") == F.col("_latest")).drop("_latest")


def start_daily_rollup(feed: DataFrame, out_dir: str, checkpoint: str,
                       trigger: dict | None = None) -> StreamingQuery:
    """Merge each batch of new messages into the (topic, shop_id, day) rollup.

    The rollup is stored by event day: partition (day, batch_id=n) holds the
    complete rows of that day after batch n.  A batch reads only the days it
    touches (partition pruning), merges its counts into their latest rows by
    key, and writes new partitions for those days; untouched days are not
    rewritten.  Distinct users stay exact with a table of (key, user) pairs,
    also by day, of which each batch adds only unseen pairs.  A batch ends by
    writing its commit marker; a batch with a marker is skipped, and a batch
    interrupted before its marker is redone over its own partitions.
    """
    return _start(valid_stream(feed), lambda batch, batch_id: merge_into_rollup(batch, batch_id, out_dir),
                  checkpoint, trigger)


def merge_into_rollup(batch: DataFrame, batch_id: int, out_dir: str) -> None:
    """Merge one batch of valid messages into the rollup under ``out_dir`` (idempotent per batch id)."""
    rollup_path, pairs_path, commits_path = f"{out_dir}/rollup", f"{out_dir}/pairs", f"{out_dir}/commits"
    key = ["topic", "shop_id", "day"]
    spark = batch.sparkSession
    if batch_id in committed_batches(spark, commits_path):
        return
    done = committed_batches(spark, commits_path)
    events = (batch.where(F.col("shop_id").isNotNull())
                   .withColumn("day", F.to_date("time_stamp")).persist())
    days = [r.day for r in events.select("day").distinct().collect()]
    if days:
        pairs = events.where(F.col("user_id").isNotNull()).select(*key, "user_id").distinct()
        if is_directory(spark, pairs_path):
            seen = (read_batches(spark, pairs_path, PAIRS_SCHEMA)
                         .where(F.col("day").isin(days) & F.col("batch_id").isin(done or [-1]))
                         .select(*key, "user_id"))
            pairs = pairs.join(seen, [*key, "user_id"], "left_anti")
        new_users = pairs.groupBy(*key).agg(F.count(F.lit(1)).alias("new_users"))
        delta = (events.groupBy(*key).agg(F.count(F.lit(1)).alias("d_events"),
                                          F.max("arrived_at").alias("d_last"))
                       .join(new_users, key, "left"))
        if is_directory(spark, rollup_path):
            prev = _latest_per_day(read_batches(spark, rollup_path, ROLLUP_SCHEMA + ", batch_id long")
                                        .where(F.col("day").isin(days) & F.col("batch_id").isin(done or [-1])))
            prev = prev.drop("batch_id")
        else:
            prev = spark.createDataFrame([], ROLLUP_SCHEMA)
        merged = (prev.join(delta, key, "full")
                      .select(*key,
                              (F.coalesce("events", F.lit(0)) + F.coalesce("d_events", F.lit(0)))
                              .cast("long").alias("events"),
                              (F.coalesce("users", F.lit(0)) + F.coalesce("new_users", F.lit(0)))
                              .cast("long").alias("users"),
                              F.greatest("last_arrival", "d_last").alias("last_arrival")))
        _write_day_partitions(pairs, pairs_path, batch_id)
        _write_day_partitions(merged, rollup_path, batch_id)
    events.unpersist()
    write_batch_partition(spark.createDataFrame([(len(days),)], "days_touched int"), commits_path, batch_id)


def read_daily_rollup(spark: SparkSession, out_dir: str) -> DataFrame:
    """The rollup after the latest committed batch: for each day, its newest rows."""
    done = committed_batches(spark, f"{out_dir}/commits")
    if not done or not is_directory(spark, f"{out_dir}/rollup"):
        return spark.createDataFrame([], ROLLUP_SCHEMA)
    rollup = read_batches(spark, f"{out_dir}/rollup", ROLLUP_SCHEMA + ", batch_id long").where(F.col("batch_id").isin(done))
    return _latest_per_day(rollup).select("topic", "shop_id", "day", "events", "users", "last_arrival")

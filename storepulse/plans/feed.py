"""Batch processing of the raw message feed.

The feed delivers each message at least once: a redelivery is an identical
row with the same (topic, slot, seq).  Messages are deduplicated on that key
(a shuffle on the key, no ordering needed), parsed with Spark SQL
expressions, and split into valid events and rejected lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.functions.feed import MESSAGE_KEY, parse_messages

EVENT_COLUMNS = ("topic", "slot", "seq", "user_id", "shop_id", "time_stamp", "arrived_at")
QUARANTINE_COLUMNS = ("topic", "slot", "seq", "arrived_at", "value", "reason")


def distinct_messages(feed: DataFrame) -> DataFrame:
    """One row per (topic, slot, seq); copies are identical, so any one is kept."""
    return feed.dropDuplicates(list(MESSAGE_KEY))


def parsed_feed(feed: DataFrame) -> DataFrame:
    """Distinct messages with their parsed fields and rejection reason."""
    return parse_messages(distinct_messages(feed))


def valid_events(feed: DataFrame) -> DataFrame:
    """The valid messages as typed events (shop ids missing from the dimension kept)."""
    return parsed_feed(feed).where(F.col("reason").isNull()).select(*EVENT_COLUMNS)


def rejected_messages(feed: DataFrame) -> DataFrame:
    """Every invalid message once, unchanged, with the first rule it breaks."""
    return parsed_feed(feed).where(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)


def as_log(events: DataFrame, topic: str) -> DataFrame:
    """The events of one topic in the event-log layout (user_id, shop_id, time_stamp)."""
    return events.where(F.col("topic") == topic).select("user_id", "shop_id", "time_stamp")


def late_arrival_report(feed: DataFrame) -> DataFrame:
    """Per topic and event date: messages and how many arrived 1 h / 1 d late or early."""
    delay = F.timestamp_diff("MICROSECOND", F.col("time_stamp"), F.col("arrived_at"))
    events = valid_events(feed).withColumn("delay", delay)
    second = 1_000_000
    return (events.groupBy("topic", F.to_date("time_stamp").alias("day"))
                  .agg(F.count(F.lit(1)).alias("messages"),
                       F.count(F.when(F.col("delay") > 3600 * second, 1)).alias("late_1h"),
                       F.count(F.when(F.col("delay") > 86400 * second, 1)).alias("late_1d"),
                       F.count(F.when(F.col("delay") < 0, 1)).alias("early"),
                       (F.max("delay") / second).cast("long").alias("max_delay_seconds")))


# Reference SQL (DuckDB) for the feed: the same rules written with string
# functions.  Copies of a message are identical rows, so DISTINCT keeps one.
PARSED_FEED_SQL = """
WITH m AS (SELECT DISTINCT topic, slot, seq, arrived_at, value FROM log_lines),
f AS (SELECT *, string_split(value, ',') AS parts FROM m),
t AS (SELECT *, len(parts) AS nf,
             regexp_replace(parts[1], '^[ \\t\\r\\n]+|[ \\t\\r\\n]+$', '', 'g') AS u,
             regexp_replace(parts[2], '^[ \\t\\r\\n]+|[ \\t\\r\\n]+$', '', 'g') AS s,
             regexp_replace(parts[3], '^[ \\t\\r\\n]+|[ \\t\\r\\n]+$', '', 'g') AS ts FROM f),
c AS (SELECT *,
             CASE WHEN regexp_full_match(u, '[0-9]+') THEN TRY_CAST(u AS BIGINT) END AS user_id,
             CASE WHEN regexp_full_match(s, '[0-9]+') THEN TRY_CAST(s AS BIGINT) END AS shop_id,
             CASE WHEN regexp_full_match(ts, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                  THEN CAST(try_strptime(ts, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) END AS time_stamp FROM t),
parsed AS (
  SELECT topic, slot, seq, arrived_at, value, user_id, shop_id, time_stamp,
         CASE WHEN value IS NULL THEN 'null' WHEN nf <> 3 THEN 'fields'
              WHEN u <> '' AND user_id IS NULL THEN 'user' WHEN shop_id IS NULL THEN 'shop'
              WHEN time_stamp IS NULL THEN 'time' END AS reason
  FROM c)
"""

INGEST_LOG_LINES_SQL = PARSED_FEED_SQL + """
SELECT topic, slot, seq, user_id, shop_id, time_stamp, arrived_at FROM parsed WHERE reason IS NULL
"""

QUARANTINE_LOG_LINES_SQL = PARSED_FEED_SQL + """
SELECT topic, slot, seq, arrived_at, value, reason FROM parsed WHERE reason IS NOT NULL
"""

_VALID = PARSED_FEED_SQL + ", valid AS (SELECT * FROM parsed WHERE reason IS NULL)"

LATE_ARRIVAL_REPORT_SQL = _VALID + """,
d AS (SELECT *, epoch_us(arrived_at) - epoch_us(time_stamp) AS delay FROM valid)
SELECT topic, CAST(time_stamp AS DATE) AS day, CAST(count(*) AS BIGINT) AS messages,
       CAST(count(*) FILTER (WHERE delay > 3600000000) AS BIGINT) AS late_1h,
       CAST(count(*) FILTER (WHERE delay > 86400000000) AS BIGINT) AS late_1d,
       CAST(count(*) FILTER (WHERE delay < 0) AS BIGINT) AS early,
       CAST(trunc(max(delay) / 1000000) AS BIGINT) AS max_delay_seconds
FROM d GROUP BY 1, 2
"""

STREAM_DAILY_SHOP_COUNTS_SQL = _VALID + """
SELECT topic, shop_id, CAST(time_stamp AS DATE) AS day,
       CAST(count(*) FILTER (WHERE arrived_at < CAST(CAST(time_stamp AS DATE) + 1 AS TIMESTAMP) + INTERVAL 24 HOUR)
            AS BIGINT) AS events,
       CAST(count(*) FILTER (WHERE arrived_at >= CAST(CAST(time_stamp AS DATE) + 1 AS TIMESTAMP) + INTERVAL 24 HOUR)
            AS BIGINT) AS dropped
FROM valid WHERE shop_id IS NOT NULL GROUP BY 1, 2, 3
"""

STREAM_HOURLY_VIEWS_SQL = _VALID + """
SELECT shop_id, date_trunc('hour', time_stamp) AS window_start, CAST(count(*) AS BIGINT) AS views
FROM valid WHERE topic = 'user_view' AND shop_id IS NOT NULL
  AND arrived_at < date_trunc('hour', time_stamp) + INTERVAL 2 HOUR
GROUP BY 1, 2
"""

STREAM_SLIDING_VIEW_COUNTS_SQL = _VALID + """,
w AS (SELECT shop_id, arrived_at,
             time_bucket(INTERVAL 15 MINUTE, time_stamp) - INTERVAL 15 MINUTE * k AS window_start
      FROM valid, (SELECT unnest([0, 1, 2, 3]) AS k)
      WHERE topic = 'user_view' AND shop_id IS NOT NULL)
SELECT shop_id, CAST(window_start AS TIMESTAMP) AS window_start, CAST(count(*) AS BIGINT) AS views
FROM w WHERE arrived_at < window_start + INTERVAL 60 MINUTE + INTERVAL 2 HOUR GROUP BY 1, 2
"""

STREAM_RUNNING_TURNOVER_SQL = _VALID + """
SELECT v.shop_id, CAST(count(*) AS BIGINT) AS payments, CAST(s.per_pay AS BIGINT) * count(*) AS turnover
FROM valid v JOIN shop_info s ON v.shop_id = s.shop_id WHERE v.topic = 'user_pay'
GROUP BY v.shop_id, s.per_pay
"""

STREAM_FEED_PROGRESS_SQL = """
SELECT topic, slot, CAST(count(DISTINCT seq) AS BIGINT) AS messages,
       CAST(count(*) - count(DISTINCT seq) AS BIGINT) AS redeliveries,
       min(seq) AS min_seq, max(seq) AS max_seq,
       CAST(max(seq) - min(seq) + 1 - count(DISTINCT seq) AS BIGINT) AS missing,
       max(arrived_at) AS last_arrival
FROM log_lines GROUP BY topic, slot
"""

DAILY_ROLLUP_MERGE_SQL = _VALID + """
SELECT topic, shop_id, CAST(time_stamp AS DATE) AS day, CAST(count(*) AS BIGINT) AS events,
       CAST(count(DISTINCT user_id) AS BIGINT) AS users, max(arrived_at) AS last_arrival
FROM valid WHERE shop_id IS NOT NULL GROUP BY 1, 2, 3
"""

STREAM_VIEW_SESSIONS_SQL = _VALID + """,
vv AS (SELECT user_id, shop_id, time_stamp FROM valid WHERE topic = 'user_view' AND user_id IS NOT NULL),
flagged AS (SELECT *, CASE WHEN lag(time_stamp) OVER w IS NULL
                       OR time_stamp - lag(time_stamp) OVER w > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS new
      FROM vv WINDOW w AS (PARTITION BY user_id ORDER BY time_stamp)),
numbered AS (SELECT *, sum(new) OVER (PARTITION BY user_id ORDER BY time_stamp, new DESC
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM flagged)
SELECT user_id, min(time_stamp) AS session_start, max(time_stamp) AS session_end,
       CAST(count(*) AS BIGINT) AS views, CAST(count(DISTINCT shop_id) AS BIGINT) AS shops
FROM numbered GROUP BY user_id, sid
"""

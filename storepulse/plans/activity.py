"""Daily, hourly and weekly series of shop activity.

Each series is built from a per-(shop, period) aggregate.  Windows that
follow are partitioned by shop and ordered by date, so a window partition
holds at most one row per day of history, whatever the event volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storepulse.functions import calendar as cal
from storepulse.session import spread

HISTORY = ("2015-06-01", "2016-10-31")


def _timed(events: DataFrame) -> DataFrame:
    return events.where(F.col("shop_id").isNotNull() & F.col("time_stamp").isNotNull())


def daily_shop_counts(events: DataFrame, count_name: str, distinct_name: str) -> DataFrame:
    """Rows and distinct non-NULL users per (shop_id, day)."""
    dated = _timed(events).select("shop_id", cal.event_date("time_stamp").alias("day"), "user_id")
    return (spread(dated, "shop_id", "day")
            .groupBy("shop_id", "day")
            .agg(F.count(F.lit(1)).alias(count_name),
                 F.countDistinct("user_id").alias(distinct_name)))


def daily_shop_payments(pay: DataFrame) -> DataFrame:
    """The daily payment series: payments and distinct payers per (shop, date)."""
    return daily_shop_counts(pay, "payments", "payers")


def daily_shop_views(views: DataFrame) -> DataFrame:
    """The daily view series: views and distinct viewers per (shop, date)."""
    return daily_shop_counts(views, "views", "viewers")


def daily_payment_counts(pay: DataFrame) -> DataFrame:
    """Payments per (shop_id, day) for rows with a shop and a time."""
    return (_timed(pay).groupBy("shop_id", cal.event_date("time_stamp").alias("day"))
                       .agg(F.count(F.lit(1)).alias("payments")))


def dense_daily_payment_series(pay: DataFrame, shops: DataFrame, start=HISTORY[0],
                               end=HISTORY[1]) -> DataFrame:
    """Zero-filled daily payments per known shop from its first payment date to ``end``.

    The calendar of each shop is generated with ``sequence`` + ``explode``
    (one row per shop and date, no cross join), then joined to the counts.
    """
    counts = (daily_payment_counts(pay.where(cal.in_date_range("time_stamp", start, end)))
              .join(shops.select("shop_id"), "shop_id", "left_semi"))
    firsts = counts.groupBy("shop_id").agg(F.min("day").alias("first_day"))
    grid = firsts.select("shop_id", F.explode(F.sequence("first_day", cal.date_lit(end))).alias("day"))
    return (grid.join(counts, ["shop_id", "day"], "left")
                .select("shop_id", "day", F.coalesce("payments", F.lit(0)).cast("long").alias("payments")))


def payment_anomaly_days(pay: DataFrame, shops: DataFrame, start=HISTORY[0], end=HISTORY[1],
                         baseline_days: int = 28, deviations: int = 3) -> DataFrame:
    """Days with payments far above or below those of the shop's preceding days.

    A day stands out if it lies more than ``deviations`` standard deviations from
    the mean of its ``baseline_days`` predecessors, whose mean is at least 1.  With
    n days of sum s and sum of squares q, n times the deviation is ``n * payments -
    s`` and its variance ``n * q - s * s``; whole numbers compare without rounding.
    """
    before = Window.partitionBy("shop_id").orderBy("day").rowsBetween(-baseline_days, -1)
    payments = F.col("payments").cast("decimal(19,0)")
    judged = dense_daily_payment_series(pay, shops, start, end).select(
        "*", F.count(F.lit(1)).over(before).alias("_days"), F.sum("payments").over(before).alias("_sum"),
        F.sum((payments * payments).cast("decimal(28,0)")).over(before).alias("_squares"))
    total = F.col("_sum").cast("decimal(19,0)")
    spread = (baseline_days * F.col("_squares") - total * total).cast("decimal(38,0)")
    apart = (baseline_days * payments - total).cast("decimal(19,0)")
    return (judged.where((F.col("_days") == baseline_days) & (F.col("_sum") >= baseline_days))
                  .select("shop_id", "day", "payments", "_sum", apart.alias("_apart"), spread.alias("_spread"))
                  .where((F.col("_spread") > 0)
                         & (F.col("_apart") * F.col("_apart") > deviations ** 2 * F.col("_spread")))
                  .select("shop_id", "day", "payments", (F.col("_sum") / baseline_days).alias("expected"),
                          (F.col("_apart").cast("double") / F.sqrt(F.col("_spread").cast("double"))).alias("deviation")))


def rolling_7day_payments(pay: DataFrame) -> DataFrame:
    """Payments per shop and day, and in the seven calendar days ending that day."""
    counts = daily_payment_counts(pay).withColumn("_d", F.unix_date("day"))
    w = Window.partitionBy("shop_id").orderBy("_d").rangeBetween(-6, 0)
    return counts.select("shop_id", "day", "payments",
                         F.sum("payments").over(w).cast("long").alias("payments_7d"))


def week_over_week_growth(pay: DataFrame) -> DataFrame:
    """Weekly payments per shop and their change against the previous calendar week."""
    weekly = (_timed(pay).groupBy("shop_id", cal.week_start("time_stamp").alias("week_start"))
                         .agg(F.count(F.lit(1)).alias("payments")))
    prev = weekly.select("shop_id", F.date_add("week_start", 7).alias("week_start"),
                         F.col("payments").alias("prev_payments"))
    return (weekly.join(prev, ["shop_id", "week_start"], "left")
                  .select("shop_id", "week_start", "payments",
                          F.coalesce("prev_payments", F.lit(0)).cast("long").alias("prev_payments"))
                  .withColumn("growth", F.try_divide(F.col("payments") - F.col("prev_payments"),
                                                     F.col("prev_payments")).cast("double")))


def hourly_payment_profile(pay: DataFrame) -> DataFrame:
    """Payments per shop and hour of day, with each hour's share of the shop's total."""
    hourly = (_timed(pay).groupBy("shop_id", F.hour("time_stamp").cast("int").alias("hour"))
                         .agg(F.count(F.lit(1)).alias("payments")))
    total = F.sum("payments").over(Window.partitionBy("shop_id"))
    return hourly.withColumn("share", F.col("payments") / total)


def peak_hour_per_shop(pay: DataFrame) -> DataFrame:
    """The hour of day with the most payments per shop (ties: the earlier hour)."""
    hourly = (_timed(pay).groupBy("shop_id", F.hour("time_stamp").cast("int").alias("hour"))
                         .agg(F.count(F.lit(1)).alias("payments")))
    best = F.max(F.struct(F.col("payments"), (-F.col("hour")).alias("neg_hour")))
    return (hourly.groupBy("shop_id").agg(best.alias("b"))
                  .select("shop_id", (-F.col("b.neg_hour")).cast("int").alias("peak_hour"),
                          F.col("b.payments").alias("peak_payments")))


def weekday_payment_profile(pay: DataFrame, views: DataFrame, shops: DataFrame) -> DataFrame:
    """Payments and views per city code and ISO weekday (1 Monday .. 7 Sunday).

    Both logs are reduced to (shop, weekday) counts before the join to the
    shop dimension, so the join sees shops x 7 rows per log.
    """
    def per_shop(events: DataFrame, name: str) -> DataFrame:
        return (_timed(events).groupBy("shop_id", cal.iso_weekday("time_stamp").alias("weekday"))
                              .agg(F.count(F.lit(1)).alias(name)))

    both = per_shop(pay, "payments").join(per_shop(views, "views"), ["shop_id", "weekday"], "full")
    cities = shops.where(F.col("city_code").isNotNull()).select("shop_id", "city_code")
    return (both.join(cities, "shop_id")
                .groupBy("city_code", "weekday")
                .agg(F.coalesce(F.sum("payments"), F.lit(0)).cast("long").alias("payments"),
                     F.coalesce(F.sum("views"), F.lit(0)).cast("long").alias("views")))


def longest_inactive_gap(pay: DataFrame, start=HISTORY[0], end=HISTORY[1]) -> DataFrame:
    """Per shop, the longest run of days without payments between its first and last.

    The gap before each payment date is found with ``lag`` over the shop's
    distinct dates; the earliest of equally long gaps wins.
    """
    days = (_timed(pay).where(cal.in_date_range("time_stamp", start, end))
                       .select("shop_id", cal.event_date("time_stamp").alias("day")).distinct())
    w = Window.partitionBy("shop_id").orderBy("day")
    gaps = (days.withColumn("prev", F.lag("day").over(w))
                .withColumn("gap", F.coalesce(F.datediff("day", "prev") - 1, F.lit(0)))
                .withColumn("gap_start", F.date_add("prev", 1)))
    best = F.max(F.struct(F.col("gap"), (-F.unix_date("gap_start")).alias("neg_start")))
    agg = gaps.groupBy("shop_id").agg(F.min("day").alias("first_day"), F.max("day").alias("last_day"),
                                      best.alias("b"))
    gap_days = F.col("b.gap").cast("int")
    return agg.select("shop_id", "first_day", "last_day", gap_days.alias("gap_days"),
                      F.when(gap_days > 0, F.date_from_unix_date(-F.col("b.neg_start")))
                       .alias("gap_start"))


def dormant_shops(pay: DataFrame, shops: DataFrame, end=HISTORY[1], quiet_days: int = 30) -> DataFrame:
    """Known shops whose last payment is older than the last ``quiet_days`` dates."""
    end_date = cal.date_lit(end)
    last = (pay.where(F.col("time_stamp").isNotNull() & (cal.event_date("time_stamp") <= end_date))
               .groupBy("shop_id").agg(F.max(cal.event_date("time_stamp")).alias("last_day"),
                                       F.count(F.lit(1)).alias("payments"))
               .join(shops.select("shop_id"), "shop_id", "left_semi"))
    return (last.where(F.col("last_day") < F.date_sub(end_date, quiet_days - 1))
                .select("shop_id", "last_day",
                        F.datediff(end_date, "last_day").cast("int").alias("days_since"), "payments"))


# Reference SQL (DuckDB) for the functions above.
DAILY_SHOP_PAYMENTS_SQL = """
SELECT shop_id, CAST(time_stamp AS DATE) AS day, CAST(count(*) AS BIGINT) AS payments,
       CAST(count(DISTINCT user_id) AS BIGINT) AS payers
FROM user_pay WHERE shop_id IS NOT NULL AND time_stamp IS NOT NULL GROUP BY 1, 2
"""

DAILY_SHOP_VIEWS_SQL = """
SELECT shop_id, CAST(time_stamp AS DATE) AS day, CAST(count(*) AS BIGINT) AS views,
       CAST(count(DISTINCT user_id) AS BIGINT) AS viewers
FROM user_view WHERE shop_id IS NOT NULL AND time_stamp IS NOT NULL GROUP BY 1, 2
"""

DENSE_DAILY_PAYMENT_SERIES_SQL = """
WITH c AS (
  SELECT shop_id, CAST(time_stamp AS DATE) AS day, count(*) AS payments FROM user_pay
  WHERE CAST(time_stamp AS DATE) BETWEEN DATE '2015-06-01' AND DATE '2016-10-31'
    AND shop_id IN (SELECT shop_id FROM shop_info)
  GROUP BY 1, 2),
f AS (SELECT shop_id, min(day) AS first_day FROM c GROUP BY shop_id),
g AS (SELECT shop_id, CAST(unnest(generate_series(first_day, DATE '2016-10-31', INTERVAL 1 DAY)) AS DATE) AS day
      FROM f)
SELECT g.shop_id, g.day, CAST(coalesce(c.payments, 0) AS BIGINT) AS payments
FROM g LEFT JOIN c ON g.shop_id = c.shop_id AND g.day = c.day
"""

ROLLING_7DAY_PAYMENTS_SQL = """
WITH c AS (SELECT shop_id, CAST(time_stamp AS DATE) AS day, CAST(count(*) AS BIGINT) AS payments FROM user_pay
           WHERE shop_id IS NOT NULL AND time_stamp IS NOT NULL GROUP BY 1, 2)
SELECT a.shop_id, a.day, a.payments, CAST(sum(b.payments) AS BIGINT) AS payments_7d
FROM c a JOIN c b ON a.shop_id = b.shop_id AND b.day BETWEEN a.day - 6 AND a.day
GROUP BY a.shop_id, a.day, a.payments
"""

WEEK_OVER_WEEK_GROWTH_SQL = """
WITH w AS (SELECT shop_id, CAST(date_trunc('week', time_stamp) AS DATE) AS week_start,
                  CAST(count(*) AS BIGINT) AS payments
           FROM user_pay WHERE shop_id IS NOT NULL AND time_stamp IS NOT NULL GROUP BY 1, 2)
SELECT a.shop_id, a.week_start, a.payments, CAST(coalesce(b.payments, 0) AS BIGINT) AS prev_payments,
       (a.payments - coalesce(b.payments, 0)) / NULLIF(coalesce(b.payments, 0), 0) AS growth
FROM w a LEFT JOIN w b ON a.shop_id = b.shop_id AND b.week_start = a.week_start - 7
"""

HOURLY_PAYMENT_PROFILE_SQL = """
WITH h AS (SELECT shop_id, CAST(hour(time_stamp) AS INTEGER) AS hour, CAST(count(*) AS BIGINT) AS payments
           FROM user_pay WHERE shop_id IS NOT NULL AND time_stamp IS NOT NULL GROUP BY 1, 2)
SELECT shop_id, hour, payments, payments / sum(payments) OVER (PARTITION BY shop_id) AS share FROM h
"""

PEAK_HOUR_PER_SHOP_SQL = """
WITH h AS (SELECT shop_id, CAST(hour(time_stamp) AS INTEGER) AS hour, CAST(count(*) AS BIGINT) AS payments
           FROM user_pay WHERE shop_id IS NOT NULL AND time_stamp IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY shop_id ORDER BY payments DESC, hour) AS rk FROM h)
SELECT shop_id, hour AS peak_hour, payments AS peak_payments FROM r WHERE rk = 1
"""

WEEKDAY_PAYMENT_PROFILE_SQL = """
WITH e AS (
  SELECT s.city_code, isodow(p.time_stamp) AS weekday, 1 AS is_pay FROM user_pay p
  JOIN shop_info s ON p.shop_id = s.shop_id WHERE p.time_stamp IS NOT NULL AND s.city_code IS NOT NULL
  UNION ALL
  SELECT s.city_code, isodow(v.time_stamp), 0 FROM user_view v
  JOIN shop_info s ON v.shop_id = s.shop_id WHERE v.time_stamp IS NOT NULL AND s.city_code IS NOT NULL)
SELECT CAST(city_code AS INTEGER) AS city_code, CAST(weekday AS INTEGER) AS weekday,
       CAST(count(*) FILTER (WHERE is_pay = 1) AS BIGINT) AS payments,
       CAST(count(*) FILTER (WHERE is_pay = 0) AS BIGINT) AS views
FROM e GROUP BY 1, 2
"""

LONGEST_INACTIVE_GAP_SQL = """
WITH d AS (SELECT DISTINCT shop_id, CAST(time_stamp AS DATE) AS day FROM user_pay
           WHERE shop_id IS NOT NULL AND CAST(time_stamp AS DATE) BETWEEN DATE '2015-06-01' AND DATE '2016-10-31'),
g AS (SELECT shop_id, day, lag(day) OVER (PARTITION BY shop_id ORDER BY day) AS prev FROM d),
gg AS (SELECT shop_id, day, coalesce(day - prev - 1, 0) AS gap, prev + 1 AS gap_start FROM g),
best AS (SELECT *, row_number() OVER (PARTITION BY shop_id ORDER BY gap DESC, gap_start) AS rk FROM gg),
span AS (SELECT shop_id, min(day) AS first_day, max(day) AS last_day FROM d GROUP BY shop_id)
SELECT span.shop_id, first_day, last_day, CAST(gap AS INTEGER) AS gap_days,
       CASE WHEN gap > 0 THEN CAST(gap_start AS DATE) END AS gap_start
FROM span JOIN best ON span.shop_id = best.shop_id AND best.rk = 1
"""

DORMANT_SHOPS_SQL = """
WITH p AS (SELECT shop_id, max(CAST(time_stamp AS DATE)) AS last_day, CAST(count(*) AS BIGINT) AS payments
           FROM user_pay WHERE time_stamp IS NOT NULL AND CAST(time_stamp AS DATE) <= DATE '2016-10-31'
             AND shop_id IN (SELECT shop_id FROM shop_info)
           GROUP BY shop_id)
SELECT shop_id, last_day, CAST(DATE '2016-10-31' - last_day AS INTEGER) AS days_since, payments
FROM p WHERE last_day < DATE '2016-10-31' - 29
"""

PAYMENT_ANOMALY_DAYS_SQL = """
WITH d AS (SELECT shop_id, CAST(time_stamp AS DATE) AS day, count(*) AS payments FROM user_pay
           WHERE CAST(time_stamp AS DATE) BETWEEN DATE '2015-06-01' AND DATE '2016-10-31'
             AND shop_id IN (SELECT shop_id FROM shop_info) GROUP BY 1, 2),
g AS (SELECT shop_id, CAST(unnest(generate_series(min(day), DATE '2016-10-31', INTERVAL 1 DAY)) AS DATE) AS day
      FROM d GROUP BY shop_id),
s AS (SELECT g.shop_id, g.day, coalesce(d.payments, 0) AS payments
      FROM g LEFT JOIN d ON g.shop_id = d.shop_id AND g.day = d.day),
w AS (SELECT *, count(*) OVER b AS days, CAST(sum(payments) OVER b AS HUGEINT) AS total,
             CAST(sum(payments * payments) OVER b AS HUGEINT) AS squares
      FROM s WINDOW b AS (PARTITION BY shop_id ORDER BY day ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING))
SELECT shop_id, day, payments, total / 28 AS expected,
       (28 * payments - total) / sqrt(28 * squares - total * total) AS deviation
FROM w WHERE days = 28 AND total >= 28 AND 28 * squares > total * total
  AND (28 * payments - total) * (28 * payments - total) > 9 * (28 * squares - total * total)
"""

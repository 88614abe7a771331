"""Browsing sessions and the link from views to payments."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storepulse.operators.asof import latest_event_at_or_before
from storepulse.operators.sessions import sessionize


def user_view_sessions(views: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Sessions per user: runs of views with no pause longer than ``gap_minutes``."""
    return sessionize(views, gap_minutes)


def _complete(df: DataFrame) -> DataFrame:
    return df.where(F.col("user_id").isNotNull() & F.col("shop_id").isNotNull()
                    & F.col("time_stamp").isNotNull())


def last_view_before_payment(pay: DataFrame, views: DataFrame) -> DataFrame:
    """For each distinct payment, the latest view of the same shop by the same user at or before it.

    Identical payment rows are collapsed into one with ``pay_rows``; there is
    no lookback limit.
    """
    payments = (_complete(pay).groupBy("user_id", "shop_id", F.col("time_stamp").alias("paid_at"))
                              .agg(F.count(F.lit(1)).alias("pay_rows")))
    matched = latest_event_at_or_before(payments, _complete(views), ["user_id", "shop_id"],
                                        "paid_at", "time_stamp", "last_view_at")
    gap = (F.timestamp_diff("MICROSECOND", F.col("last_view_at"), F.col("paid_at")) / 1_000_000)
    return matched.select("user_id", "shop_id", "paid_at", "pay_rows", "last_view_at",
                          gap.cast("long").alias("gap_seconds"))


def view_pay_attribution(pay: DataFrame, views: DataFrame, window_minutes: int = 120) -> DataFrame:
    """Per shop: payments, those preceded by a same-user view within the window, and the share."""
    linked = last_view_before_payment(pay, views)
    earliest = F.col("paid_at") - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(window_minutes))
    hit = F.col("last_view_at") >= earliest
    return (linked.groupBy("shop_id")
                  .agg(F.sum("pay_rows").cast("long").alias("payments"),
                       F.sum(F.when(hit, F.col("pay_rows")).otherwise(0)).cast("long").alias("attributed"))
                  .withColumn("share", F.col("attributed") / F.col("payments")))


def view_payment_paths(pay: DataFrame, views: DataFrame, shops: DataFrame, most_days: int = 30) -> DataFrame:
    """(path, paid_category, payments): the categories customers look at, in order, before they pay.

    A view leads to its user's next payment, at any shop, if that comes within
    ``most_days`` times 24 hours.  Payments of one user at the same time share their
    views.  A path has the category codes of the viewed shops by time, then shop;
    neighbours with equal codes count once.  It is empty for payments without views.
    Events without a user, a time or a shop of known category are left out.
    """
    categories = shops.where(F.col("cate_3_code").isNotNull()).select("shop_id", F.col("cate_3_code").alias("category"))
    paid = (_complete(pay).groupBy("user_id", "shop_id", F.col("time_stamp").alias("paid_at"))
                          .agg(F.count(F.lit(1)).alias("n")).join(categories, "shop_id"))
    seen = _complete(views).select("user_id", "shop_id", "time_stamp").distinct().join(categories, "shop_id")

    def mirrored(time: str) -> Column:
        # Time runs backwards, so that the next payment becomes the latest one.
        middle = F.lit("2000-01-01").cast("timestamp_ntz")
        return middle + (middle - F.col(time))

    found = latest_event_at_or_before(seen.withColumn("back", mirrored("time_stamp")),
                                      paid.select("user_id", mirrored("paid_at").alias("back_paid")),
                                      ["user_id"], "back", "back_paid", "next_paid")
    found = found.withColumn("paid_at", mirrored("next_paid"))
    found = found.where(F.col("paid_at") <= F.col("time_stamp") + F.make_dt_interval(F.lit(most_days)))
    # Only changes of category are gathered: what the path will hold.
    in_order = Window.partitionBy("user_id", "paid_at").orderBy("time_stamp", "shop_id")
    steps = (found.withColumn("previous", F.lag("category").over(in_order))
                  .where(~F.col("category").eqNullSafe(F.col("previous"))))
    ordered = F.array_sort(F.collect_list(F.struct("time_stamp", "shop_id", "category")))
    paths = (steps.groupBy("user_id", "paid_at").agg(ordered.alias("steps"))
                  .select("user_id", "paid_at", F.array_join("steps.category", ">").alias("path")))
    return (paid.join(paths, ["user_id", "paid_at"], "left")
                .groupBy(F.coalesce("path", F.lit("")).alias("path"), F.col("category").alias("paid_category"))
                .agg(F.sum("n").cast("long").alias("payments")))


# Reference SQL (DuckDB) for the functions above.
USER_VIEW_SESSIONS_SQL = """
WITH v AS (SELECT user_id, shop_id, time_stamp FROM user_view WHERE user_id IS NOT NULL AND time_stamp IS NOT NULL),
f AS (SELECT *, CASE WHEN lag(time_stamp) OVER w IS NULL
                       OR time_stamp - lag(time_stamp) OVER w > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS new
      FROM v WINDOW w AS (PARTITION BY user_id ORDER BY time_stamp)),
s AS (SELECT *, sum(new) OVER (PARTITION BY user_id ORDER BY time_stamp, new DESC
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM f)
SELECT user_id, min(time_stamp) AS session_start, max(time_stamp) AS session_end,
       CAST(count(*) AS BIGINT) AS views, CAST(count(DISTINCT shop_id) AS BIGINT) AS shops
FROM s GROUP BY user_id, sid
"""

LAST_VIEW_BEFORE_PAYMENT_SQL = """
WITH p AS (SELECT user_id, shop_id, time_stamp AS paid_at, CAST(count(*) AS BIGINT) AS pay_rows FROM user_pay
           WHERE user_id IS NOT NULL AND shop_id IS NOT NULL AND time_stamp IS NOT NULL GROUP BY 1, 2, 3),
v AS (SELECT DISTINCT user_id, shop_id, time_stamp FROM user_view
      WHERE user_id IS NOT NULL AND shop_id IS NOT NULL AND time_stamp IS NOT NULL)
SELECT p.user_id, p.shop_id, p.paid_at, p.pay_rows, v.time_stamp AS last_view_at,
       CAST(trunc((epoch_us(p.paid_at) - epoch_us(v.time_stamp)) / 1000000) AS BIGINT) AS gap_seconds
FROM p ASOF LEFT JOIN v ON p.user_id = v.user_id AND p.shop_id = v.shop_id AND p.paid_at >= v.time_stamp
"""

VIEW_PAY_ATTRIBUTION_SQL = """
WITH l AS (""" + LAST_VIEW_BEFORE_PAYMENT_SQL + """)
SELECT shop_id, CAST(sum(pay_rows) AS BIGINT) AS payments,
       CAST(coalesce(sum(pay_rows) FILTER (WHERE gap_seconds <= 7200), 0) AS BIGINT) AS attributed,
       coalesce(sum(pay_rows) FILTER (WHERE gap_seconds <= 7200), 0) / sum(pay_rows) AS share
FROM l GROUP BY shop_id
"""

VIEW_PAYMENT_PATHS_SQL = """
WITH c AS (SELECT shop_id, cate_3_code AS category FROM shop_info WHERE cate_3_code IS NOT NULL),
v AS (SELECT DISTINCT user_id, time_stamp AS seen_at, shop_id, category FROM user_view JOIN c USING (shop_id)
      WHERE user_id IS NOT NULL AND time_stamp IS NOT NULL),
p AS (SELECT user_id, time_stamp AS paid_at, category AS paid_category, count(*) AS n FROM user_pay JOIN c USING (shop_id)
      WHERE user_id IS NOT NULL AND time_stamp IS NOT NULL GROUP BY ALL),
m AS (SELECT v.*, q.paid_at FROM v ASOF JOIN (SELECT DISTINCT user_id, paid_at FROM p) q
      ON v.user_id = q.user_id AND v.seen_at <= q.paid_at),
r AS (SELECT *, lag(category) OVER (PARTITION BY user_id, paid_at ORDER BY seen_at, shop_id) AS previous
      FROM m WHERE paid_at <= seen_at + INTERVAL 720 HOUR),
j AS (SELECT user_id, paid_at, string_agg(CAST(category AS VARCHAR), '>' ORDER BY seen_at, shop_id) AS path
      FROM r WHERE previous IS DISTINCT FROM category GROUP BY ALL)
SELECT coalesce(path, '') AS path, paid_category, CAST(sum(n) AS BIGINT) AS payments
FROM p LEFT JOIN j USING (user_id, paid_at) GROUP BY ALL
"""

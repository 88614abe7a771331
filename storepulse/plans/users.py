"""Per-user views of the payment log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.operators.ranking import top_k, with_rank
from storepulse.session import spread


def user_payment_profile(pay: DataFrame) -> DataFrame:
    """Per user: payments, distinct shops, active dates, first and last payment."""
    return (spread(pay.where(F.col("user_id").isNotNull()), "user_id")
               .groupBy("user_id")
               .agg(F.count(F.lit(1)).alias("payments"),
                    # Two distinct counts would copy every row and shuffle the copies.
                    F.size(F.collect_set("shop_id")).cast("long").alias("shops"),
                    F.size(F.collect_set(F.to_date("time_stamp"))).cast("long").alias("active_days"),
                    F.min("time_stamp").alias("first_paid_at"),
                    F.max("time_stamp").alias("last_paid_at")))


def user_favorite_shop(pay: DataFrame) -> DataFrame:
    """For each user, the shop with most of their payments (ties: smaller shop_id)."""
    known = pay.where(F.col("user_id").isNotNull() & F.col("shop_id").isNotNull()).select("user_id", "shop_id")
    per_shop = (spread(known, "user_id")
                   .groupBy("user_id", "shop_id").agg(F.count(F.lit(1)).alias("n")))
    best = F.max(F.struct(F.col("n"), (-F.col("shop_id")).alias("neg_shop")))
    agg = per_shop.groupBy("user_id").agg(best.alias("best"), F.sum("n").alias("total"))
    return agg.select("user_id", (-F.col("best.neg_shop")).alias("favorite_shop"),
                      F.col("best.n").alias("favorite_payments"),
                      (F.col("best.n") / F.col("total")).alias("share"))


def top_users_by_payments(pay: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` users with the most payments, ranked 1..k (ties: smaller user_id)."""
    counts = (pay.where(F.col("user_id").isNotNull())
                 .groupBy("user_id").agg(F.count(F.lit(1)).alias("payments")))
    order = [F.col("payments").desc(), F.col("user_id")]
    return with_rank(top_k(counts, order, k), order).select("rank", "user_id", "payments")


def city_daily_active_users(pay: DataFrame, views: DataFrame, shops: DataFrame) -> DataFrame:
    """Distinct payers, viewers and active users per city code and date.

    Rows are first reduced to one per (city, date, user) with two flags, so a
    user active in both logs counts once in ``active_users``.
    """
    def timed(events: DataFrame, paid: int) -> DataFrame:
        return (events.where(F.col("user_id").isNotNull() & F.col("time_stamp").isNotNull())
                      .select("shop_id", "user_id", F.to_date("time_stamp").alias("day"),
                              F.lit(paid).alias("paid"), F.lit(1 - paid).alias("viewed")))

    cities = shops.where(F.col("city_code").isNotNull()).select("shop_id", "city_code")
    per_user = (timed(pay, 1).unionByName(timed(views, 0))
                .join(cities, "shop_id")
                .groupBy("city_code", "day", "user_id")
                .agg(F.max("paid").alias("paid"), F.max("viewed").alias("viewed")))
    return (per_user.groupBy("city_code", "day")
                    .agg(F.sum("paid").cast("long").alias("payers"),
                         F.sum("viewed").cast("long").alias("viewers"),
                         F.count(F.lit(1)).alias("active_users")))


# Reference SQL (DuckDB) for the functions above.
USER_PAYMENT_PROFILE_SQL = """
SELECT user_id, CAST(count(*) AS BIGINT) AS payments, CAST(count(DISTINCT shop_id) AS BIGINT) AS shops,
       CAST(count(DISTINCT CAST(time_stamp AS DATE)) AS BIGINT) AS active_days,
       min(time_stamp) AS first_paid_at, max(time_stamp) AS last_paid_at
FROM user_pay WHERE user_id IS NOT NULL GROUP BY user_id
"""

USER_FAVORITE_SHOP_SQL = """
WITH c AS (SELECT user_id, shop_id, CAST(count(*) AS BIGINT) AS n FROM user_pay
           WHERE user_id IS NOT NULL AND shop_id IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY n DESC, shop_id) AS rk,
             sum(n) OVER (PARTITION BY user_id) AS total FROM c)
SELECT user_id, shop_id AS favorite_shop, n AS favorite_payments, n / total AS share FROM r WHERE rk = 1
"""

TOP_USERS_BY_PAYMENTS_SQL = """
WITH c AS (SELECT user_id, CAST(count(*) AS BIGINT) AS payments FROM user_pay WHERE user_id IS NOT NULL
           GROUP BY user_id)
SELECT CAST(row_number() OVER (ORDER BY payments DESC, user_id) AS INTEGER) AS rank, user_id, payments
FROM c ORDER BY payments DESC, user_id LIMIT 100
"""

CITY_DAILY_ACTIVE_USERS_SQL = """
WITH e AS (
  SELECT s.city_code, CAST(p.time_stamp AS DATE) AS day, p.user_id, 1 AS paid, 0 AS viewed
  FROM user_pay p JOIN shop_info s ON p.shop_id = s.shop_id
  WHERE p.user_id IS NOT NULL AND p.time_stamp IS NOT NULL AND s.city_code IS NOT NULL
  UNION ALL
  SELECT s.city_code, CAST(v.time_stamp AS DATE), v.user_id, 0, 1
  FROM user_view v JOIN shop_info s ON v.shop_id = s.shop_id
  WHERE v.user_id IS NOT NULL AND v.time_stamp IS NOT NULL AND s.city_code IS NOT NULL)
SELECT CAST(city_code AS INTEGER) AS city_code, day,
       CAST(count(DISTINCT user_id) FILTER (WHERE paid = 1) AS BIGINT) AS payers,
       CAST(count(DISTINCT user_id) FILTER (WHERE viewed = 1) AS BIGINT) AS viewers,
       CAST(count(DISTINCT user_id) AS BIGINT) AS active_users
FROM e GROUP BY 1, 2
"""

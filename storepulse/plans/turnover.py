"""Turnover leaderboards and rollups.

No amount is recorded per payment, so every money figure is an estimate:
``per_pay`` (the typical spend of one payment at the shop) times a number of
payment rows.  Aggregates are computed per shop first and joined to the shop
dimension afterwards, so the join sees one row per shop instead of one per
event.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.functions.calendar import event_date, month_start
from storepulse.functions.numeric import round_half_up, safe_divide
from storepulse.operators.ranking import desc_nulls_last, top_k, top_k_per_group


def active_days(events: DataFrame) -> DataFrame:
    """Per shop, the number of distinct calendar dates with at least one event.

    Works on either log.  Rows with a NULL time do not count, so a shop whose
    times are all NULL is absent; shops missing from the dimension are kept.
    """
    return (events.where(F.col("shop_id").isNotNull() & F.col("time_stamp").isNotNull())
                  .groupBy("shop_id")
                  .agg(F.countDistinct(event_date("time_stamp")).alias("active_days")))


def payment_counts(pay: DataFrame) -> DataFrame:
    """Payment rows per shop (NULL users and times included)."""
    return (pay.where(F.col("shop_id").isNotNull())
               .groupBy("shop_id").agg(F.count(F.lit(1)).alias("payments")))


def estimated_turnover(pay: DataFrame, shops: DataFrame) -> DataFrame:
    """Per known shop with payments: payments and ``per_pay * payments``."""
    return (payment_counts(pay)
            .join(shops.select("shop_id", "per_pay"), "shop_id")
            .select("shop_id", "payments",
                    (F.col("per_pay").cast("long") * F.col("payments")).alias("turnover")))


def daily_turnover_stats(pay: DataFrame, shops: DataFrame) -> DataFrame:
    """Turnover, active days and rounded average daily turnover per shop.

    One scan of the payments computes both the row count and the distinct
    dates; shops whose payment times are all NULL drop out.
    """
    stats = (pay.where(F.col("shop_id").isNotNull())
                .groupBy("shop_id")
                .agg(F.count(F.lit(1)).alias("payments"),
                     F.countDistinct(event_date("time_stamp")).alias("active_days"))
                .where(F.col("active_days") > 0))
    turnover = F.col("per_pay").cast("long") * F.col("payments")
    return (stats.join(shops.select("shop_id", "per_pay"), "shop_id")
                 .select("shop_id", turnover.alias("turnover"), "active_days")
                 .withColumn("avg_daily_turnover",
                             round_half_up(safe_divide(F.col("turnover"), F.col("active_days")), 2)))


def top_daily_turnover(pay: DataFrame, shops: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` shops with the highest rounded average daily turnover.

    Ties on the rounded value are broken by the smaller ``shop_id``; NULL
    averages (unknown ``per_pay``) rank last.
    """
    return top_k(daily_turnover_stats(pay, shops),
                 [desc_nulls_last("avg_daily_turnover"), F.col("shop_id")], k)


def top_turnover_per_view_day(pay: DataFrame, views: DataFrame, shops: DataFrame,
                              k: int = 3) -> DataFrame:
    """The ``k`` shops with the highest turnover per distinct viewed date, unrounded.

    Turnover counts all payment rows; the divisor counts dates with a view,
    so a shop needs both a payment and a timed view to qualify.
    """
    turnover = estimated_turnover(pay, shops).select("shop_id", "turnover")
    ranked = (turnover.join(active_days(views).withColumnRenamed("active_days", "view_days"),
                            "shop_id")
                      .withColumn("turnover_per_view_day",
                                  safe_divide(F.col("turnover"), F.col("view_days"))))
    return top_k(ranked, [desc_nulls_last("turnover_per_view_day"), F.col("shop_id")], k)


def top_shops_per_city_category(pay: DataFrame, shops: DataFrame, k: int = 3) -> DataFrame:
    """Within each (city_code, cate_3_code), the ``k`` shops with the most turnover."""
    known = shops.where(F.col("per_pay").isNotNull() & F.col("city_code").isNotNull()
                        & F.col("cate_3_code").isNotNull())
    turnover = (payment_counts(pay)
                .join(known.select("shop_id", "city_code", "cate_3_code", "per_pay"), "shop_id")
                .withColumn("turnover", F.col("per_pay").cast("long") * F.col("payments")))
    ranked = top_k_per_group(turnover, ["city_code", "cate_3_code"],
                             [F.col("turnover").desc(), F.col("shop_id")], k)
    return ranked.select("city_code", "cate_3_code", "rank", "shop_id", "turnover")


def city_category_turnover_cube(pay: DataFrame, shops: DataFrame) -> DataFrame:
    """Shops, payments and turnover by city, category, both and overall.

    Payments are reduced to one row per shop before the cube, so the cube's
    ``Expand`` multiplies shops, not events.  ``level`` tells a subtotal from
    a group whose code is NULL in the data.
    """
    per_shop = (payment_counts(pay)
                .join(shops.select("shop_id", "city_code", "cate_3_code", "per_pay"), "shop_id")
                .withColumn("turnover", F.col("per_pay").cast("long") * F.col("payments")))
    cube = (per_shop.cube("city_code", "cate_3_code")
                    .agg(F.grouping_id().alias("gid"),
                         F.count(F.lit(1)).alias("shops"),
                         F.sum("payments").cast("long").alias("payments"),
                         F.sum("turnover").cast("long").alias("turnover")))
    level = (F.when(F.col("gid") == 0, "city_category").when(F.col("gid") == 1, "city")
              .when(F.col("gid") == 2, "category").otherwise("all"))
    return cube.select(level.alias("level"), F.col("city_code").cast("int"),
                       F.col("cate_3_code").cast("int"), "shops", "payments", "turnover")


def monthly_turnover_by_city(pay: DataFrame, shops: DataFrame) -> DataFrame:
    """Payments, distinct payers and turnover per city code and calendar month."""
    cities = shops.where(F.col("city_code").isNotNull()).select("shop_id", "city_code", "per_pay")
    return (pay.where(F.col("time_stamp").isNotNull() & F.col("shop_id").isNotNull())
               .join(cities, "shop_id")
               .groupBy("city_code", month_start("time_stamp").alias("month_start"))
               .agg(F.count(F.lit(1)).alias("payments"),
                    F.countDistinct("user_id").alias("payers"),
                    F.sum("per_pay").cast("long").alias("turnover")))


def shop_rank_within_city(pay: DataFrame, shops: DataFrame) -> DataFrame:
    """Rank of each paid shop in its city by payments; equal counts share a rank."""
    from pyspark.sql import Window
    per_shop = (payment_counts(pay)
                .join(shops.where(F.col("city_code").isNotNull())
                           .select("shop_id", "city_code"), "shop_id"))
    w = Window.partitionBy("city_code").orderBy(F.col("payments").desc())
    return per_shop.select("shop_id", "city_code", "payments",
                           F.rank().over(w).cast("int").alias("city_rank"))


# Reference SQL (DuckDB) stating the results of the functions above over the
# raw tables.  ROUND goes through the double's shortest decimal text so that
# halves round like Spark's ROUND on doubles.
ACTIVE_DAYS_SQL = """
SELECT shop_id, CAST(count(DISTINCT CAST(time_stamp AS DATE)) AS BIGINT) AS active_days
FROM user_pay WHERE shop_id IS NOT NULL AND time_stamp IS NOT NULL GROUP BY shop_id
"""

ESTIMATED_TURNOVER_SQL = """
SELECT p.shop_id, CAST(p.payments AS BIGINT) AS payments,
       CAST(s.per_pay AS BIGINT) * p.payments AS turnover
FROM (SELECT shop_id, count(*) AS payments FROM user_pay GROUP BY shop_id) p
JOIN shop_info s ON p.shop_id = s.shop_id
"""

TOP_DAILY_TURNOVER_SQL = """
WITH stats AS (
  SELECT shop_id, count(*) AS payments, count(DISTINCT CAST(time_stamp AS DATE)) AS active_days
  FROM user_pay WHERE shop_id IS NOT NULL GROUP BY shop_id),
t AS (
  SELECT st.shop_id, CAST(s.per_pay AS BIGINT) * st.payments AS turnover,
         CAST(st.active_days AS BIGINT) AS active_days
  FROM stats st JOIN shop_info s ON st.shop_id = s.shop_id WHERE st.active_days > 0)
SELECT shop_id, turnover, active_days,
       CAST(round(CAST(CAST(turnover / active_days AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE)
         AS avg_daily_turnover
FROM t ORDER BY avg_daily_turnover DESC NULLS LAST, shop_id LIMIT 10
"""

TOP_TURNOVER_PER_VIEW_DAY_SQL = """
WITH t AS (
  SELECT p.shop_id, CAST(s.per_pay AS BIGINT) * p.payments AS turnover, v.view_days
  FROM (SELECT shop_id, count(*) AS payments FROM user_pay GROUP BY shop_id) p
  JOIN shop_info s ON p.shop_id = s.shop_id
  JOIN (SELECT shop_id, CAST(count(DISTINCT CAST(time_stamp AS DATE)) AS BIGINT) AS view_days
        FROM user_view WHERE time_stamp IS NOT NULL AND shop_id IS NOT NULL GROUP BY shop_id) v
    ON p.shop_id = v.shop_id)
SELECT shop_id, turnover, view_days, turnover / view_days AS turnover_per_view_day
FROM t ORDER BY turnover_per_view_day DESC NULLS LAST, shop_id LIMIT 3
"""

TOP_SHOPS_PER_CITY_CATEGORY_SQL = """
WITH t AS (
  SELECT s.city_code, s.cate_3_code, p.shop_id, CAST(s.per_pay AS BIGINT) * p.payments AS turnover
  FROM (SELECT shop_id, count(*) AS payments FROM user_pay GROUP BY shop_id) p
  JOIN shop_info s ON p.shop_id = s.shop_id
  WHERE s.per_pay IS NOT NULL AND s.city_code IS NOT NULL AND s.cate_3_code IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY city_code, cate_3_code ORDER BY turnover DESC, shop_id) AS rk
      FROM t)
SELECT CAST(city_code AS INTEGER) AS city_code, CAST(cate_3_code AS INTEGER) AS cate_3_code,
       CAST(rk AS INTEGER) AS rank, shop_id, turnover
FROM r WHERE rk <= 3
"""

CITY_CATEGORY_TURNOVER_CUBE_SQL = """
WITH j AS (
  SELECT s.city_code, s.cate_3_code, p.shop_id, s.per_pay
  FROM user_pay p JOIN shop_info s ON p.shop_id = s.shop_id)
SELECT CASE WHEN grouping(city_code) = 0 AND grouping(cate_3_code) = 0 THEN 'city_category'
            WHEN grouping(city_code) = 0 THEN 'city'
            WHEN grouping(cate_3_code) = 0 THEN 'category' ELSE 'all' END AS level,
       CAST(city_code AS INTEGER) AS city_code, CAST(cate_3_code AS INTEGER) AS cate_3_code,
       CAST(count(DISTINCT shop_id) AS BIGINT) AS shops, CAST(count(*) AS BIGINT) AS payments,
       CAST(sum(per_pay) AS BIGINT) AS turnover
FROM j GROUP BY CUBE (city_code, cate_3_code)
"""

MONTHLY_TURNOVER_BY_CITY_SQL = """
SELECT CAST(s.city_code AS INTEGER) AS city_code, CAST(date_trunc('month', p.time_stamp) AS DATE) AS month_start,
       CAST(count(*) AS BIGINT) AS payments, CAST(count(DISTINCT p.user_id) AS BIGINT) AS payers,
       CAST(sum(s.per_pay) AS BIGINT) AS turnover
FROM user_pay p JOIN shop_info s ON p.shop_id = s.shop_id
WHERE p.time_stamp IS NOT NULL AND s.city_code IS NOT NULL
GROUP BY 1, 2
"""

SHOP_RANK_WITHIN_CITY_SQL = """
WITH t AS (
  SELECT p.shop_id, s.city_code, p.payments
  FROM (SELECT shop_id, CAST(count(*) AS BIGINT) AS payments FROM user_pay GROUP BY shop_id) p
  JOIN shop_info s ON p.shop_id = s.shop_id WHERE s.city_code IS NOT NULL)
SELECT shop_id, CAST(city_code AS INTEGER) AS city_code, payments,
       CAST(rank() OVER (PARTITION BY city_code ORDER BY payments DESC) AS INTEGER) AS city_rank
FROM t
"""

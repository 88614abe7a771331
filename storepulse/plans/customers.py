"""Customer spread per shop: payers, spend per payer and the popularity index.

The popularity index weighs a shop's rating against how evenly its spend is
spread over customers: ``0.7 * (score / 5) + 0.3 * (spend_per_payer /
top_spend)``, rounded to two places.  All per-shop figures come from one
two-level aggregation of the payments: first per (shop, user), then per shop.
The first level also spreads a very busy shop over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.functions.numeric import round_half_up, safe_divide
from storepulse.operators.ranking import desc_nulls_last, top_k, top_k_per_group
from storepulse.session import spread

# City codes of the four first-tier cities (Beijing, Guangzhou, Shanghai,
# Shenzhen) and the category code of tea drinks: the default ranked segment.
FIRST_TIER_CITIES = (10, 20, 21, 755)
TEA_DRINKS = 1
# Weights of rating and customer spread in the popularity index, and the
# top of the rating scale.
POPULARITY_WEIGHTS = (0.7, 0.3)
MAX_SCORE = 5


def spend_per_payer(pay: DataFrame, shops: DataFrame) -> DataFrame:
    """Per known shop with payments: payments, payers, attributes, spend per payer.

    ``spend_per_payer = per_pay * payments / payers`` is unrounded and NULL
    when no payer is known or ``per_pay`` is NULL.
    """
    stats = (pay.where(F.col("shop_id").isNotNull())
                .groupBy("shop_id")
                .agg(F.count(F.lit(1)).alias("payments"),
                     F.countDistinct("user_id").alias("payers")))
    return (stats.join(shops, "shop_id")
                 .select("shop_id", "payments", "payers",
                         F.col("cate_3_name").alias("category"), "city_name", "per_pay", "score",
                         safe_divide(F.col("per_pay").cast("long") * F.col("payments"),
                                     F.col("payers")).alias("spend_per_payer")))


def shop_segment(shops: DataFrame, cities: Sequence[int] = FIRST_TIER_CITIES,
                 category: int | None = TEA_DRINKS) -> DataFrame:
    """Shops of one category code in any of the given city codes (labels unused)."""
    cond = F.col("city_code").isin(list(cities))
    if category is not None:
        cond = cond & (F.col("cate_3_code") == F.lit(category))
    return shops.where(cond)


def customer_spend(pay: DataFrame, shops: DataFrame, cities: Sequence[int] = FIRST_TIER_CITIES,
                   category: int = TEA_DRINKS) -> DataFrame:
    """Per segment shop and paying user: payment count and estimated spend.

    Payments with a NULL user form one row with ``user_payments = 0``.
    """
    segment = shop_segment(shops, cities, category).select("shop_id", "per_pay")
    per_user = (pay.join(segment.select("shop_id"), "shop_id", "left_semi")
                   .groupBy("shop_id", "user_id")
                   .agg(F.count("user_id").alias("user_payments")))
    return (per_user.join(segment, "shop_id")
                    .select("shop_id", "user_id", "user_payments",
                            (F.col("per_pay").cast("long") * F.col("user_payments"))
                            .alias("user_spend")))


def max_customer_spend(pay: DataFrame, shops: DataFrame, cities: Sequence[int] = FIRST_TIER_CITIES,
                       category: int = TEA_DRINKS) -> DataFrame:
    """Per segment shop with payments: its score and the largest single-customer spend."""
    spend = customer_spend(pay, shops, cities, category)
    scores = shop_segment(shops, cities, category).select("shop_id", "score")
    return (spend.groupBy("shop_id").agg(F.max("user_spend").alias("top_spend"))
                 .join(scores, "shop_id")
                 .select("shop_id", "score", "top_spend"))


def customer_spread(pay: DataFrame, shop_ids: DataFrame) -> DataFrame:
    """Payments, payers and the busiest payer's payment count per shop.

    ``shop_ids`` restricts the shops (a semi join, planned as a broadcast
    when the dimension is small).  A NULL user adds to payments only.
    """
    per_user = (pay.join(shop_ids.select("shop_id"), "shop_id", "left_semi")
                   .groupBy("shop_id", "user_id")
                   .agg(F.count(F.lit(1)).alias("n"), F.count("user_id").alias("c")))
    return (per_user.groupBy("shop_id")
                    .agg(F.sum("n").cast("long").alias("payments"),
                         F.count("user_id").alias("payers"),
                         F.max("c").alias("top_count")))


def popularity_index(pay: DataFrame, segment: DataFrame,
                     weights: tuple[float, float] = POPULARITY_WEIGHTS,
                     max_score: int = MAX_SCORE) -> DataFrame:
    """Popularity of every shop of ``segment`` that has at least one payment."""
    spread = customer_spread(pay, segment)
    per_pay = F.col("per_pay").cast("long")
    avg_spend = safe_divide(per_pay * F.col("payments"), F.col("payers"))
    top_spend = per_pay * F.col("top_count")
    rating = F.lit(weights[0]) * (F.col("score") / F.lit(max_score))
    spread_term = F.lit(weights[1]) * safe_divide(avg_spend, top_spend)
    return (spread.join(segment.select("shop_id", "city_name", "cate_3_name", "city_code",
                                       "cate_3_code", "per_pay", "score"), "shop_id")
                  .select("shop_id", "city_name", F.col("cate_3_name").alias("category"),
                          "city_code", "cate_3_code",
                          round_half_up(rating + spread_term, 2).alias("popularity")))


def popularity_ranking(pay: DataFrame, shops: DataFrame, cities: Sequence[int] = FIRST_TIER_CITIES,
                       category: int = TEA_DRINKS, weights: tuple[float, float] = POPULARITY_WEIGHTS,
                       max_score: int = MAX_SCORE, k: int = 5) -> DataFrame:
    """The ``k`` most popular shops of the segment, all cities pooled.

    Ranks on the rounded index, NULLs last, ties by the smaller ``shop_id``.
    """
    scored = popularity_index(pay, shop_segment(shops, cities, category), weights, max_score)
    return top_k(scored, [desc_nulls_last("popularity"), F.col("shop_id")], k) \
        .select("shop_id", "city_name", "category", "popularity")


def popularity_by_group(pay: DataFrame, shops: DataFrame, by: str = "cate_3_code",
                        cities: Sequence[int] = FIRST_TIER_CITIES, k: int = 5,
                        weights: tuple[float, float] = POPULARITY_WEIGHTS,
                        max_score: int = MAX_SCORE) -> DataFrame:
    """The popularity ranking within each category (or each city) of the cities."""
    if by not in ("cate_3_code", "city_code"):
        raise ValueError("by must be 'cate_3_code' or 'city_code'")
    scored = popularity_index(pay, shop_segment(shops, cities, None), weights, max_score)
    ranked = top_k_per_group(scored.where(F.col(by).isNotNull()), by,
                             [desc_nulls_last("popularity"), F.col("shop_id")], k)
    return ranked.select(F.col(by).cast("int").alias("group_value"), "rank", "shop_id",
                         "city_name", "category", "popularity")


def repeat_payer_rate(pay: DataFrame, shops: DataFrame) -> DataFrame:
    """Share of a shop's payers who paid on at least two different dates."""
    dated = (pay.where(F.col("user_id").isNotNull() & F.col("time_stamp").isNotNull())
                .select("shop_id", "user_id", F.to_date("time_stamp").alias("day")))
    per_user = (spread(dated, "shop_id", "user_id")
                .groupBy("shop_id", "user_id").agg(F.min("day").alias("first"), F.max("day").alias("last")))
    per_user = per_user.join(shops.select("shop_id"), "shop_id", "left_semi")
    return (per_user.groupBy("shop_id")
                    .agg(F.count(F.lit(1)).alias("payers"),
                         F.count(F.when(F.col("first") < F.col("last"), 1)).alias("repeat_payers"))
                    .withColumn("repeat_rate", F.col("repeat_payers") / F.col("payers")))


def new_vs_returning_payers(pay: DataFrame) -> DataFrame:
    """Per shop and date: payers, first-time payers and returning payers.

    A user's first date at a shop comes from a window over that user's
    distinct payment dates there (at most one row per day of history).
    """
    from pyspark.sql import Window
    days = (pay.where(F.col("user_id").isNotNull() & F.col("shop_id").isNotNull()
                      & F.col("time_stamp").isNotNull())
               .select("shop_id", "user_id", F.to_date("time_stamp").alias("day"))
               .distinct())
    first_day = F.min("day").over(Window.partitionBy("shop_id", "user_id"))
    return (days.withColumn("first_day", first_day)
                .groupBy("shop_id", "day")
                .agg(F.count(F.lit(1)).alias("payers"),
                     F.count(F.when(F.col("day") == F.col("first_day"), 1)).alias("new_payers"))
                .withColumn("returning_payers", F.col("payers") - F.col("new_payers")))


def payments_per_payer_histogram(pay: DataFrame) -> DataFrame:
    """Per shop, how many payers made exactly n payments there."""
    per_user = (pay.where(F.col("user_id").isNotNull() & F.col("shop_id").isNotNull())
                   .groupBy("shop_id", "user_id").agg(F.count(F.lit(1)).alias("n")))
    return (per_user.groupBy("shop_id", F.col("n").alias("payments_per_payer"))
                    .agg(F.count(F.lit(1)).alias("payers")))


# Reference SQL (DuckDB) for the functions above, with the default segment.
SPEND_PER_PAYER_SQL = """
SELECT a.shop_id, CAST(a.payments AS BIGINT) AS payments, CAST(a.payers AS BIGINT) AS payers,
       s.cate_3_name AS category, s.city_name, s.per_pay, s.score,
       (CAST(s.per_pay AS BIGINT) * a.payments) / NULLIF(a.payers, 0) AS spend_per_payer
FROM (SELECT shop_id, count(*) AS payments, count(DISTINCT user_id) AS payers FROM user_pay GROUP BY shop_id) a
JOIN shop_info s ON a.shop_id = s.shop_id
"""

CUSTOMER_SPEND_SQL = """
SELECT p.shop_id, p.user_id, CAST(count(p.user_id) AS BIGINT) AS user_payments,
       CAST(s.per_pay AS BIGINT) * count(p.user_id) AS user_spend
FROM user_pay p JOIN shop_info s ON p.shop_id = s.shop_id
WHERE s.city_code IN (10, 20, 21, 755) AND s.cate_3_code = 1
GROUP BY p.shop_id, p.user_id, s.per_pay
"""

MAX_CUSTOMER_SPEND_SQL = """
SELECT c.shop_id, s.score, max(c.user_spend) AS top_spend
FROM (""" + CUSTOMER_SPEND_SQL + """) c JOIN shop_info s ON c.shop_id = s.shop_id
GROUP BY c.shop_id, s.score
"""

_POPULARITY_CTE = """
WITH seg AS (SELECT * FROM shop_info WHERE city_code IN (10, 20, 21, 755) {category}),
per_user AS (
  SELECT p.shop_id, p.user_id, count(*) AS n, count(p.user_id) AS c
  FROM user_pay p WHERE p.shop_id IN (SELECT shop_id FROM seg) GROUP BY p.shop_id, p.user_id),
spread AS (
  SELECT shop_id, sum(n) AS payments, count(user_id) AS payers, max(c) AS top_count
  FROM per_user GROUP BY shop_id),
scored AS (
  SELECT s.shop_id, s.city_name, s.cate_3_name AS category, s.city_code, s.cate_3_code,
         0.7 * (s.score / 5) + 0.3 * (((CAST(s.per_pay AS BIGINT) * sp.payments) / NULLIF(sp.payers, 0))
                                       / NULLIF(CAST(s.per_pay AS BIGINT) * sp.top_count, 0)) AS raw
  FROM spread sp JOIN seg s ON sp.shop_id = s.shop_id),
rounded AS (
  SELECT *, CAST(round(CAST(CAST(raw AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE) AS popularity FROM scored)
"""

POPULAR_SHOPS_SQL = _POPULARITY_CTE.format(category="AND cate_3_code = 1") + """
SELECT shop_id, city_name, category, popularity
FROM rounded ORDER BY popularity DESC NULLS LAST, shop_id LIMIT 5
"""

POPULARITY_BY_CATEGORY_SQL = _POPULARITY_CTE.format(category="") + """,
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY cate_3_code ORDER BY popularity DESC NULLS LAST, shop_id) AS rk
  FROM rounded WHERE cate_3_code IS NOT NULL)
SELECT CAST(cate_3_code AS INTEGER) AS group_value, CAST(rk AS INTEGER) AS rank, shop_id, city_name, category,
       popularity
FROM ranked WHERE rk <= 5
"""

REPEAT_PAYER_RATE_SQL = """
WITH u AS (
  SELECT shop_id, user_id, count(DISTINCT CAST(time_stamp AS DATE)) AS days
  FROM user_pay WHERE user_id IS NOT NULL AND time_stamp IS NOT NULL
    AND shop_id IN (SELECT shop_id FROM shop_info)
  GROUP BY shop_id, user_id)
SELECT shop_id, CAST(count(*) AS BIGINT) AS payers, CAST(count(*) FILTER (WHERE days >= 2) AS BIGINT) AS repeat_payers,
       count(*) FILTER (WHERE days >= 2) / count(*) AS repeat_rate
FROM u GROUP BY shop_id
"""

NEW_VS_RETURNING_PAYERS_SQL = """
WITH d AS (
  SELECT DISTINCT shop_id, user_id, CAST(time_stamp AS DATE) AS day FROM user_pay
  WHERE user_id IS NOT NULL AND shop_id IS NOT NULL AND time_stamp IS NOT NULL),
f AS (SELECT shop_id, user_id, min(day) AS first_day FROM d GROUP BY shop_id, user_id)
SELECT d.shop_id, d.day, CAST(count(*) AS BIGINT) AS payers,
       CAST(count(*) FILTER (WHERE d.day = f.first_day) AS BIGINT) AS new_payers,
       CAST(count(*) FILTER (WHERE d.day > f.first_day) AS BIGINT) AS returning_payers
FROM d JOIN f ON d.shop_id = f.shop_id AND d.user_id = f.user_id
GROUP BY d.shop_id, d.day
"""

PAYMENTS_PER_PAYER_HISTOGRAM_SQL = """
SELECT shop_id, n AS payments_per_payer, CAST(count(*) AS BIGINT) AS payers
FROM (SELECT shop_id, user_id, CAST(count(*) AS BIGINT) AS n FROM user_pay
      WHERE user_id IS NOT NULL AND shop_id IS NOT NULL GROUP BY shop_id, user_id)
GROUP BY shop_id, n
"""

SHOP_SEGMENT_SQL = """
SELECT * FROM shop_info WHERE city_code IN (10, 20, 21, 755) AND cate_3_code = 1
"""

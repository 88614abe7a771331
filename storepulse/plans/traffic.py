"""Page-view traffic: calendars, most viewed shops and view-to-pay links.

The calendar reports share one daily aggregate: views are reduced to
(shop, date) counts once, and the month, week and day labels are summed from
those rows.  A view with a NULL time keeps a NULL date and gets the empty
label in every grain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.functions import calendar as cal
from storepulse.operators.ranking import top_k
from storepulse.plans.customers import spend_per_payer
from storepulse.session import spread

GRAINS = ("month", "week", "day")


def of_known_shops(counts: DataFrame, shops: DataFrame) -> DataFrame:
    """Rows of shops present in the dimension; logs are aggregated before they come here."""
    return counts.join(shops.select("shop_id"), "shop_id", "left_semi")


def daily_view_counts(views: DataFrame, shops: DataFrame) -> DataFrame:
    """(shop_id, date, views) for known shops; the NULL-time views keep date NULL."""
    daily = (views.groupBy("shop_id", cal.event_date("time_stamp").alias("day"))
                  .agg(F.count(F.lit(1)).alias("views")))
    return of_known_shops(daily, shops)


def calendar_views(views: DataFrame, shops: DataFrame) -> DataFrame:
    """Views per (grain, shop_id, period) for the month, ISO-week and month-day labels.

    Labels are unpadded integers joined by ``-`` and sort as text.  The week
    label pairs the calendar year with the ISO week, and the day label has no
    year, so equal dates of different years share one row.
    """
    daily = daily_view_counts(views, shops)
    labels = F.explode(F.array(
        F.struct(F.lit("month").alias("grain"), cal.month_label("day").alias("period")),
        F.struct(F.lit("week").alias("grain"), cal.week_label("day").alias("period")),
        F.struct(F.lit("day").alias("grain"), cal.day_label("day").alias("period")),
    ))
    return (daily.select("shop_id", "views", labels.alias("p"))
                 .groupBy(F.col("p.grain").alias("grain"), "shop_id",
                          F.col("p.period").alias("period"))
                 .agg(F.sum("views").cast("long").alias("views")))


def views_for_grain(calendar: DataFrame, grain: str) -> DataFrame:
    """One grain of :func:`calendar_views`, as the report table ``<grain>_view``."""
    if grain not in GRAINS:
        raise ValueError(f"grain must be one of {GRAINS}")
    return (calendar.where(F.col("grain") == grain)
                    .select("shop_id", "views", "period"))


def monthly_views(views: DataFrame, shops: DataFrame) -> DataFrame:
    return views_for_grain(calendar_views(views, shops), "month")


def weekly_views(views: DataFrame, shops: DataFrame) -> DataFrame:
    return views_for_grain(calendar_views(views, shops), "week")


def day_of_year_views(views: DataFrame, shops: DataFrame) -> DataFrame:
    return views_for_grain(calendar_views(views, shops), "day")


def views_by_period_start(views: DataFrame, shops: DataFrame, shop_id: int | None = None,
                          grains=GRAINS) -> DataFrame:
    """Views per (grain, shop_id, period_start): month start, ISO Monday, or the date.

    Keyed by dates, years never merge.  Views with a NULL time are dropped.
    ``grains`` picks any of month, week and day; ``shop_id`` restricts the
    result to one shop (the filter reaches the scan).
    """
    unknown = set(grains) - set(GRAINS)
    if unknown:
        raise ValueError(f"unknown grains: {sorted(unknown)}")
    timed = views.where(F.col("time_stamp").isNotNull())
    if shop_id is not None:
        timed = timed.where(F.col("shop_id") == F.lit(shop_id))
    daily = daily_view_counts(timed, shops)
    start_of = {"month": cal.month_start("day"), "week": cal.week_start("day"), "day": F.col("day")}
    starts = F.explode(F.array(*[F.struct(F.lit(g).alias("grain"), start_of[g].alias("period_start"))
                                 for g in GRAINS if g in grains]))
    return (daily.select("shop_id", "views", starts.alias("p"))
                 .groupBy(F.col("p.grain").alias("grain"), "shop_id",
                          F.col("p.period_start").alias("period_start"))
                 .agg(F.sum("views").cast("long").alias("views")))


def most_viewed_shops(views: DataFrame, shops: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` known shops with the most view rows (ties: smaller shop_id)."""
    counts = views.groupBy("shop_id").agg(F.count(F.lit(1)).alias("views"))
    return top_k(of_known_shops(counts, shops), [F.col("views").desc(), F.col("shop_id")], k)


def most_viewed_profile(views: DataFrame, pay: DataFrame, shops: DataFrame, k: int = 50) -> DataFrame:
    """Spending profile of the ``k`` most viewed shops that have payments."""
    top = most_viewed_shops(views, shops, k).select("shop_id")
    return spend_per_payer(pay.join(top, "shop_id", "left_semi"), shops)


def view_to_pay_conversion(views: DataFrame, pay: DataFrame, shops: DataFrame) -> DataFrame:
    """Per viewed known shop: views, viewers, payments, buyers and the two ratios."""
    view_counts = of_known_shops(views.groupBy("shop_id").agg(F.count(F.lit(1)).alias("views")), shops)

    def visitors(events: DataFrame) -> DataFrame:
        known = events.where(F.col("user_id").isNotNull() & F.col("shop_id").isNotNull()).select("shop_id", "user_id")
        return spread(known, "shop_id", "user_id").distinct()

    viewers, payers = visitors(views), visitors(pay)
    viewer_stats = (viewers.join(payers.withColumn("paid", F.lit(1)), ["shop_id", "user_id"], "left")
                           .groupBy("shop_id")
                           .agg(F.count(F.lit(1)).alias("viewers"),
                                F.count("paid").alias("buyers")))
    pay_counts = (pay.where(F.col("shop_id").isNotNull())
                     .groupBy("shop_id").agg(F.count(F.lit(1)).alias("payments")))
    return (view_counts.join(viewer_stats, "shop_id", "left")
                       .join(pay_counts, "shop_id", "left")
                       .select("shop_id", "views",
                               F.coalesce("viewers", F.lit(0)).alias("viewers"),
                               F.coalesce("payments", F.lit(0)).alias("payments"),
                               F.coalesce("buyers", F.lit(0)).alias("buyers"))
                       .withColumn("payments_per_view", F.col("payments") / F.col("views"))
                       .withColumn("viewer_conversion",
                                   F.try_divide(F.col("buyers"), F.col("viewers"))))


# Reference SQL (DuckDB) for the functions above.
_KNOWN_VIEWS = "(SELECT * FROM user_view WHERE shop_id IN (SELECT shop_id FROM shop_info))"

CALENDAR_VIEWS_SQL = f"""
WITH v AS (SELECT shop_id, time_stamp AS t FROM {_KNOWN_VIEWS}),
l AS (
  SELECT 'month' AS grain, shop_id, concat_ws('-', year(t), month(t)) AS period FROM v
  UNION ALL SELECT 'week', shop_id, concat_ws('-', year(t), weekofyear(t)) FROM v
  UNION ALL SELECT 'day', shop_id, concat_ws('-', month(t), day(t)) FROM v)
SELECT grain, shop_id, period, CAST(count(*) AS BIGINT) AS views FROM l GROUP BY grain, shop_id, period
"""

VIEWS_BY_PERIOD_START_SQL = f"""
WITH v AS (SELECT shop_id, CAST(time_stamp AS DATE) AS d FROM {_KNOWN_VIEWS} WHERE time_stamp IS NOT NULL),
l AS (
  SELECT 'month' AS grain, shop_id, CAST(date_trunc('month', d) AS DATE) AS period_start FROM v
  UNION ALL SELECT 'week', shop_id, CAST(date_trunc('week', d) AS DATE) FROM v
  UNION ALL SELECT 'day', shop_id, d FROM v)
SELECT grain, shop_id, period_start, CAST(count(*) AS BIGINT) AS views FROM l GROUP BY ALL
"""

MOST_VIEWED_SHOPS_SQL = f"""
SELECT shop_id, CAST(count(*) AS BIGINT) AS views FROM {_KNOWN_VIEWS}
GROUP BY shop_id ORDER BY views DESC, shop_id LIMIT 50
"""

MOST_VIEWED_PROFILE_SQL = """
SELECT a.shop_id, CAST(a.payments AS BIGINT) AS payments, CAST(a.payers AS BIGINT) AS payers,
       s.cate_3_name AS category, s.city_name, s.per_pay, s.score,
       (CAST(s.per_pay AS BIGINT) * a.payments) / NULLIF(a.payers, 0) AS spend_per_payer
FROM (SELECT shop_id, count(*) AS payments, count(DISTINCT user_id) AS payers FROM user_pay GROUP BY shop_id) a
JOIN shop_info s ON a.shop_id = s.shop_id
WHERE a.shop_id IN (SELECT shop_id FROM (""" + MOST_VIEWED_SHOPS_SQL + """))
"""

VIEW_TO_PAY_CONVERSION_SQL = f"""
WITH v AS (SELECT shop_id, count(*) AS views, count(DISTINCT user_id) AS viewers
           FROM {_KNOWN_VIEWS} GROUP BY shop_id),
p AS (SELECT shop_id, count(*) AS payments FROM user_pay GROUP BY shop_id),
b AS (SELECT shop_id, count(*) AS buyers FROM (
        SELECT DISTINCT shop_id, user_id FROM user_view WHERE user_id IS NOT NULL
        INTERSECT SELECT DISTINCT shop_id, user_id FROM user_pay WHERE user_id IS NOT NULL) GROUP BY shop_id)
SELECT v.shop_id, CAST(v.views AS BIGINT) AS views, CAST(v.viewers AS BIGINT) AS viewers,
       CAST(coalesce(p.payments, 0) AS BIGINT) AS payments, CAST(coalesce(b.buyers, 0) AS BIGINT) AS buyers,
       coalesce(p.payments, 0) / v.views AS payments_per_view,
       coalesce(b.buyers, 0) / NULLIF(v.viewers, 0) AS viewer_conversion
FROM v LEFT JOIN p ON v.shop_id = p.shop_id LEFT JOIN b ON v.shop_id = b.shop_id
"""

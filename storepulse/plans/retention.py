"""Day-by-day activity of selected shops relative to a baseline day.

``retention_index`` reproduces the published report: a ratio of row counts
on each day to the row count on the baseline day, so it tracks no users and
can exceed 100%.  ``cohort_retention`` is the user-level measure: the share
of a shop's first-day viewers who come back on each later day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storepulse.functions.calendar import date_lit, event_date, in_date_range
from storepulse.functions.numeric import percent_text
from storepulse.plans.turnover import top_daily_turnover, top_turnover_per_view_day

OCTOBER_2016 = ("2016-10-01", "2016-10-31")


def daily_activity(events: DataFrame, selected: DataFrame, start=OCTOBER_2016[0],
                   end=OCTOBER_2016[1]) -> DataFrame:
    """Event rows per (selected shop, date) in an inclusive date range."""
    return (events.where(in_date_range("time_stamp", start, end))
                  .join(selected.select("shop_id"), "shop_id", "left_semi")
                  .groupBy("shop_id", event_date("time_stamp").alias("day"))
                  .agg(F.count(F.lit(1)).alias("events")))


def _relative_to_baseline(daily: DataFrame, value: str, baseline) -> DataFrame:
    base = F.max(F.when(F.col("day") == date_lit(baseline), F.col(value))) \
        .over(Window.partitionBy("shop_id"))
    return daily.withColumn("_base", base).where(F.col("_base").isNotNull())


def retention_index(daily: DataFrame, baseline=OCTOBER_2016[0]) -> DataFrame:
    """``events / events on the baseline day * 100`` as text ending in ``%``.

    Shops without a baseline row vanish; the window has one partition per
    selected shop and at most one row per day.
    """
    rel = _relative_to_baseline(daily, "events", baseline)
    rate = (F.col("events") / F.col("_base")) * F.lit(100)
    return rel.select("shop_id", "day", "events", percent_text(rate).alias("retention_rate"))


def retention_report(pay: DataFrame, views: DataFrame, shops: DataFrame, k: int = 3,
                     start=OCTOBER_2016[0], end=OCTOBER_2016[1], baseline=None) -> DataFrame:
    """Daily payments of the top-k shops by turnover per viewed day, relative to day one."""
    selected = top_turnover_per_view_day(pay, views, shops, k)
    return retention_index(daily_activity(pay, selected, start, end), baseline or start)


def view_index_for_top_shops(pay: DataFrame, views: DataFrame, shops: DataFrame, k: int = 3,
                             start=OCTOBER_2016[0], end=OCTOBER_2016[1]) -> DataFrame:
    """Daily views of the top-k shops by average daily turnover, as a percentage of day one."""
    selected = top_daily_turnover(pay, shops, k)
    daily = daily_activity(views, selected, start, end).withColumnRenamed("events", "views")
    rel = _relative_to_baseline(daily, "views", start)
    return rel.select("shop_id", "day", "views",
                      ((F.col("views") / F.col("_base")) * F.lit(100.0)).alias("view_index"))


def cohort_retention(views: DataFrame, start=OCTOBER_2016[0], end=OCTOBER_2016[1],
                     by: tuple[str, ...] = ("shop_id",)) -> DataFrame:
    """Share of each group's first-day viewers who view it again on every day of the range.

    Groups are the ``by`` columns (per shop by default; ``by=()`` gives one
    cohort over all shops).  All dates of the range are listed (zero-filled)
    for every group with a non-empty cohort.  The cohort is joined on the
    group and the user, so the work is a semi join and a count of distinct
    visits, never a per-user loop.
    """
    keys = list(by)
    visits = (views.where(F.col("user_id").isNotNull() & F.col("shop_id").isNotNull()
                          & in_date_range("time_stamp", start, end))
                   .select(*keys, "user_id", event_date("time_stamp").alias("day"))
                   .distinct())
    cohort = visits.where(F.col("day") == date_lit(start)).select(*keys, "user_id")
    sizes = cohort.groupBy(*keys).agg(F.count(F.lit(1)).alias("cohort_size"))
    active = (visits.join(cohort, [*keys, "user_id"], "left_semi")
                    .groupBy(*keys, "day").agg(F.count(F.lit(1)).alias("active")))
    days = F.explode(F.sequence(date_lit(start), date_lit(end))).alias("day")
    grid = sizes.select(*keys, "cohort_size", days)
    return (grid.join(active, [*keys, "day"], "left")
                .select(*keys, "day", "cohort_size", F.coalesce("active", F.lit(0)).alias("active"))
                .withColumn("retention", F.col("active") / F.col("cohort_size")))


# Reference SQL (DuckDB).  The percentage text of retention_report follows
# Java's double formatting, so that report is checked in tests instead.
_TOP_PER_VIEW_DAY_IDS = """
  SELECT p.shop_id FROM (SELECT shop_id, count(*) AS payments FROM user_pay GROUP BY shop_id) p
  JOIN shop_info s ON p.shop_id = s.shop_id
  JOIN (SELECT shop_id, count(DISTINCT CAST(time_stamp AS DATE)) AS view_days
        FROM user_view WHERE time_stamp IS NOT NULL AND shop_id IS NOT NULL GROUP BY shop_id) v
    ON p.shop_id = v.shop_id
  ORDER BY (CAST(s.per_pay AS BIGINT) * p.payments) / v.view_days DESC NULLS LAST, p.shop_id LIMIT 3"""

DAILY_ACTIVITY_SQL = f"""
SELECT shop_id, CAST(time_stamp AS DATE) AS day, CAST(count(*) AS BIGINT) AS events
FROM user_pay
WHERE CAST(time_stamp AS DATE) BETWEEN DATE '2016-10-01' AND DATE '2016-10-31'
  AND shop_id IN ({_TOP_PER_VIEW_DAY_IDS})
GROUP BY 1, 2
"""

_TOP_DAILY_TURNOVER_IDS = """
  SELECT st.shop_id FROM (
    SELECT shop_id, count(*) AS payments, count(DISTINCT CAST(time_stamp AS DATE)) AS active_days
    FROM user_pay WHERE shop_id IS NOT NULL GROUP BY shop_id) st
  JOIN shop_info s ON st.shop_id = s.shop_id WHERE st.active_days > 0
  ORDER BY CAST(round(CAST(CAST((CAST(s.per_pay AS BIGINT) * st.payments) / st.active_days AS VARCHAR)
                     AS DECIMAL(38, 20)), 2) AS DOUBLE) DESC NULLS LAST, st.shop_id LIMIT 3"""

VIEW_INDEX_FOR_TOP_SHOPS_SQL = f"""
WITH d AS (
  SELECT shop_id, CAST(time_stamp AS DATE) AS day, CAST(count(*) AS BIGINT) AS views FROM user_view
  WHERE CAST(time_stamp AS DATE) BETWEEN DATE '2016-10-01' AND DATE '2016-10-31'
    AND shop_id IN ({_TOP_DAILY_TURNOVER_IDS})
  GROUP BY 1, 2),
b AS (SELECT shop_id, views AS base FROM d WHERE day = DATE '2016-10-01')
SELECT d.shop_id, d.day, d.views, (d.views / b.base) * 100.0 AS view_index FROM d JOIN b ON d.shop_id = b.shop_id
"""

COHORT_RETENTION_SQL = """
WITH v AS (
  SELECT DISTINCT shop_id, user_id, CAST(time_stamp AS DATE) AS day FROM user_view
  WHERE user_id IS NOT NULL AND shop_id IS NOT NULL
    AND CAST(time_stamp AS DATE) BETWEEN DATE '2016-10-01' AND DATE '2016-10-31'),
c AS (SELECT shop_id, user_id FROM v WHERE day = DATE '2016-10-01'),
sz AS (SELECT shop_id, count(*) AS cohort_size FROM c GROUP BY shop_id),
days AS (SELECT CAST(unnest(generate_series(DATE '2016-10-01', DATE '2016-10-31', INTERVAL 1 DAY)) AS DATE) AS day),
act AS (SELECT v.shop_id, v.day, count(*) AS active FROM v JOIN c ON v.shop_id = c.shop_id AND v.user_id = c.user_id
        GROUP BY 1, 2)
SELECT sz.shop_id, days.day, CAST(sz.cohort_size AS BIGINT) AS cohort_size,
       CAST(coalesce(act.active, 0) AS BIGINT) AS active, coalesce(act.active, 0) / sz.cohort_size AS retention
FROM sz CROSS JOIN days LEFT JOIN act ON act.shop_id = sz.shop_id AND act.day = days.day
"""

"""Monthly statements for shop owners: their month in numbers, beside shops like theirs.

The peers of a shop are the other shops of its city and category with payments in
the same month.  The statement table is partitioned by month, so that late events
can be taken in by writing their month again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storepulse.functions.calendar import month_start
from storepulse.sources.lake import Inputs

COLUMNS = ("shop_id", "month_start", "payments", "payers", "new_payers", "views", "turnover", "peers",
           "peer_median_payments")
STATEMENT = ("shop_id bigint, payments bigint, payers bigint, new_payers bigint, views bigint, turnover bigint, "
             "peers bigint, peer_median_payments double, month_start date")
PEER_GROUP = ("month_start", "city_code", "cate_3_code")


def monthly_statements(inputs: Inputs, month: dt.date | None = None) -> DataFrame:
    """One row for each known shop and month with payments, or for one ``month`` (its first day) only.

    A payer is new in the month of the first payment at this shop.  Events without a
    time are left out; those without a user count, but not as payers.
    """
    pay = inputs.user_pay.where(F.col("time_stamp").isNotNull())
    views = inputs.user_view.where(F.col("time_stamp").isNotNull())
    if month:
        end = F.add_months(F.lit(month), 1)
        pay = pay.where(F.col("time_stamp") < end)
        views = views.where((F.col("time_stamp") >= F.lit(month)) & (F.col("time_stamp") < end))
    event_month = month_start("time_stamp").alias("month_start")
    first_month = F.min("month_start").over(Window.partitionBy("shop_id", "user_id"))
    customers = (pay.groupBy("shop_id", "user_id", event_month).agg(F.count(F.lit(1)).alias("payments"))
                    .withColumn("is_new", F.col("user_id").isNotNull() & (F.col("month_start") == first_month)))
    if month:
        customers = customers.where(F.col("month_start") == F.lit(month))
    payments = customers.groupBy("shop_id", "month_start").agg(
        F.sum("payments").alias("payments"), F.count("user_id").alias("payers"),
        F.count_if("is_new").alias("new_payers"))
    viewed = views.groupBy("shop_id", event_month).agg(F.count(F.lit(1)).alias("views"))
    months = (payments.join(viewed, ["shop_id", "month_start"], "left")
                      .join(inputs.shop_info.select("shop_id", "city_code", "cate_3_code", "per_pay"), "shop_id")
                      .withColumn("views", F.coalesce("views", F.lit(0)))
                      .withColumn("turnover", F.col("per_pay") * F.col("payments")))
    return _beside_peers(months).select(*COLUMNS)


def _beside_peers(months: DataFrame) -> DataFrame:
    """Add the number of peers and the median of their payments.

    The median without a shop itself lies next to the middle of the whole group.  So
    each group needs only the payments at a few places around its middle, found from
    the number of shops with each number of payments.
    """
    grouped = months.where(F.col("city_code").isNotNull() & F.col("cate_3_code").isNotNull())
    counts = grouped.groupBy(*PEER_GROUP, "payments").agg(F.count(F.lit(1)).alias("shops"))
    group = Window.partitionBy(*PEER_GROUP)
    places = (counts.withColumn("size", F.sum("shops").over(group))
                    .withColumn("place", F.sum("shops").over(group.orderBy("payments"))))

    def payments_at(place: str):
        return F.min(F.when(F.col("place") >= F.expr(place), F.col("payments")))

    middle = places.groupBy(*PEER_GROUP, "size").agg(
        payments_at("size div 2").alias("low"), payments_at("size div 2 + 1").alias("after_low"),
        payments_at("(size + 1) div 2").alias("high"), payments_at("(size + 1) div 2 + 1").alias("after_high"))
    own = F.col("payments")
    median = (F.when(own > F.col("low"), F.col("low")).otherwise(F.col("after_low"))
              + F.when(own > F.col("high"), F.col("high")).otherwise(F.col("after_high"))) / 2
    return (months.join(middle, list(PEER_GROUP), "left")
                  .withColumn("peers", F.coalesce(F.col("size") - 1, F.lit(0)))
                  .withColumn("peer_median_payments", F.when(F.col("peers") > 0, median)))


def write_statements(inputs: Inputs, path: str, month: dt.date | None = None) -> None:
    """Write the statements of all months to ``path``, or replace those of one ``month`` and leave the others."""
    rows = monthly_statements(inputs, month)
    if month:
        rows.drop("month_start").write.mode("overwrite").parquet(f"{path.rstrip('/')}/month_start={month}")
    else:
        rows.write.mode("overwrite").partitionBy("month_start").parquet(path)


def read_statements(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(STATEMENT).parquet(path).select(*COLUMNS)


# Reference SQL (DuckDB).
MERCHANT_MONTHLY_STATEMENT_SQL = """
WITH p AS (SELECT shop_id, user_id, CAST(date_trunc('month', time_stamp) AS DATE) AS month_start FROM user_pay
           WHERE time_stamp IS NOT NULL),
f AS (SELECT shop_id, user_id, min(month_start) AS first_month FROM p WHERE user_id IS NOT NULL GROUP BY ALL),
m AS (SELECT p.shop_id, p.month_start, count(*) AS payments, count(DISTINCT p.user_id) AS payers,
             count(DISTINCT CASE WHEN first_month = month_start THEN p.user_id END) AS new_payers
      FROM p LEFT JOIN f ON f.shop_id = p.shop_id AND f.user_id = p.user_id GROUP BY ALL),
v AS (SELECT shop_id, CAST(date_trunc('month', time_stamp) AS DATE) AS month_start, count(*) AS views
      FROM user_view GROUP BY ALL),
s AS (SELECT m.*, coalesce(views, 0) AS views, per_pay * payments AS turnover, city_code, cate_3_code
      FROM m JOIN shop_info USING (shop_id) LEFT JOIN v USING (shop_id, month_start))
SELECT s.shop_id, s.month_start, s.payments, s.payers, s.new_payers, s.views, s.turnover, count(o.shop_id) AS peers,
       median(o.payments) AS peer_median_payments
FROM s LEFT JOIN s o ON o.month_start = s.month_start AND o.city_code = s.city_code
     AND o.cate_3_code = s.cate_3_code AND o.shop_id <> s.shop_id
GROUP BY ALL
"""

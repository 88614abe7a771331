"""Approximate answers in bounded memory per group."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.operators.sketches import approx_distinct, heavy_hitters, hll_estimate, hll_sketch
from storepulse.plans.activity import daily_payment_counts

# Relative rank error 1/1000: ten times tighter than the 1% the quantiles need,
# with summaries a tenth the size of the 1/10000 setting.
PERCENTILE_ACCURACY = 1_000


def approx_distinct_payers(pay: DataFrame) -> DataFrame:
    """Approximate distinct non-NULL payers per shop (an HLL sketch per shop)."""
    return (pay.where(F.col("shop_id").isNotNull())
               .groupBy("shop_id").agg(approx_distinct("user_id").alias("payers_estimate")))


def approx_daily_active_users(pay: DataFrame, views: DataFrame) -> DataFrame:
    """Approximate distinct users per date across both logs.

    One sketch per (log, date) is built from each log, then the two sketches
    of a date are unioned, so neither log is shuffled row by row.
    """
    def daily(events: DataFrame) -> DataFrame:
        return (events.where(F.col("user_id").isNotNull() & F.col("time_stamp").isNotNull())
                      .groupBy(F.to_date("time_stamp").alias("day"))
                      .agg(hll_sketch("user_id").alias("sketch")))

    both = daily(pay).unionByName(daily(views))
    return both.groupBy("day").agg(hll_estimate(F.hll_union_agg("sketch")).alias("users_estimate"))


def approx_median_daily_payments(pay: DataFrame, accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Approximate median and 90th percentile of each shop's daily payment counts."""
    q = F.percentile_approx("payments", [0.5, 0.9], accuracy)
    return (daily_payment_counts(pay).groupBy("shop_id")
            .agg(F.count(F.lit(1)).alias("days"), q.alias("q"))
            .select("shop_id", "days", F.col("q")[0].cast("long").alias("p50"),
                    F.col("q")[1].cast("long").alias("p90")))


def approx_heavy_hitter_shops(views: DataFrame, threshold: float = 0.01, error: float = 0.002) -> DataFrame:
    """Shops with at least ``threshold`` of all views (one pass, Misra-Gries)."""
    return heavy_hitters(views, "shop_id", threshold, error).withColumnRenamed("estimate", "views_estimate")

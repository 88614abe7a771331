"""Bounded-memory summaries: distinct-count sketches and heavy hitters.

Distinct counts use Spark's DataSketches HLL functions: a sketch per group is
built map-side, merged in the shuffle and estimated at the end; sketches of
different groups or logs can be unioned later without rereading the rows.

Heavy hitters use the Misra-Gries summary.  Each task keeps at most k
counters over its rows (exact counts per Arrow batch are folded in, then all
counters are lowered by the (k+1)-th largest), so its error is at most
rows/(k+1).  Summaries of all tasks are added in one small aggregation, and
the errors add up to at most N/(k+1) for N rows in total.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The task-side functions below travel with the tasks (pickled by value), so
# executors need numpy and pandas but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# log2 of the number of HLL buckets: 2^14 buckets give about 0.8% relative
# standard error while a sketch stays a few kilobytes.
HLL_LG_K = 14


def hll_sketch(col: str, lg_k: int = HLL_LG_K) -> Column:
    return F.hll_sketch_agg(F.col(col), lg_k)


def hll_estimate(sketch: Column) -> Column:
    return F.hll_sketch_estimate(sketch).cast("double")


def approx_distinct(col: str, lg_k: int = HLL_LG_K) -> Column:
    """Approximate distinct count of ``col`` as an aggregate expression."""
    return hll_estimate(hll_sketch(col, lg_k))


def _misra_gries(batches: Iterator[pd.DataFrame], k: int) -> Iterator[pd.DataFrame]:
    counters = pd.Series(dtype="int64")
    total = 0
    for pdf in batches:
        keys = pdf["key"].dropna()
        total += len(keys)
        counters = counters.add(keys.value_counts(), fill_value=0).astype("int64")
        if len(counters) > k:
            cut = counters.nlargest(k + 1).iloc[-1]
            counters = counters[counters > cut] - cut
    out = pd.DataFrame({"key": counters.index.astype("int64"), "count": counters.values.astype("int64"),
                        "total": 0})
    yield pd.concat([out, pd.DataFrame({"key": [None], "count": [0], "total": [total]})],
                    ignore_index=True).astype({"key": "Int64", "count": "int64", "total": "int64"})


def heavy_hitters(df: DataFrame, key: str, threshold: float, error: float) -> DataFrame:
    """Keys holding at least ``threshold`` of the non-NULL rows, in one pass.

    Every key with share >= threshold is returned; no key with share below
    ``threshold - error`` is; ``estimate`` undercounts by at most error * N.
    """
    k = math.ceil(1.0 / error)
    summaries = df.select(F.col(key).cast("long").alias("key")).mapInPandas(
        lambda it: _misra_gries(it, k), "key long, count long, total long")
    merged = (summaries.groupBy("key").agg(F.sum("count").alias("estimate"), F.sum("total").alias("total"))
                       .persist())
    n = merged.where(F.col("key").isNull()).agg(F.sum("total")).first()[0] or 0
    result = (merged.where(F.col("key").isNotNull())
                    .where(F.col("estimate") >= F.lit(threshold - error) * F.lit(n))
                    .select(F.col("key").alias(key), F.col("estimate").cast("long").alias("estimate")))
    return result

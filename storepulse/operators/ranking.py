"""Deterministic top-k, globally and per group.

Every ranking breaks ties on a key so that a run is reproducible.  A global
top-k is planned as ``TakeOrderedAndProject`` (each task keeps k rows, no
full sort).  A per-group top-k uses ``row_number`` under a filter, which
Spark turns into a ``WindowGroupLimit`` applied before and after the shuffle,
so a group holding a large share of the rows is cut down map-side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storepulse.session import stored


def desc_nulls_last(col: str) -> Column:
    return F.col(col).desc_nulls_last()


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows of ``df`` in ``order`` (a limit is the feature here)."""
    return df.orderBy(*order).limit(k)


def with_rank(df: DataFrame, order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """Number the rows of an already bounded result 1..n in ``order``.

    Only for inputs of known small size (a top-k result): the window has no
    partition key.
    """
    return df.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_k_per_group(df: DataFrame, by: str | Sequence[str], order: Sequence[Column], k: int,
                    rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of every group in ``order``, numbered 1..k."""
    keys = [by] if isinstance(by, str) else list(by)
    w = Window.partitionBy(*keys).orderBy(*order)
    return (df.withColumn(rank_col, F.row_number().over(w).cast("int"))
              .where(F.col(rank_col) <= k))


def with_total_before(df: DataFrame, order: Sequence[Column], amount: Column, name: str) -> DataFrame:
    """``df`` with the sum of ``amount`` over all rows that stand before each row in ``order``.

    With an amount of 1 that is the row's place, from 0.  No task sees all rows:
    they are dealt out by ranges of ``order``, each range adds up its own rows,
    and the totals of earlier ranges are added to those.  Rows that ``order``
    does not tell apart stand in any sequence.  The dealt rows are stored, as the
    ranges are drawn from a sample that may differ in a second run.
    """
    given, part, place = df.columns, f"_part_{name}", f"_place_{name}"
    dealt = (df.withColumn(name, amount.cast("long")).repartitionByRange(*order).sortWithinPartitions(*order)
               .withColumn(part, F.spark_partition_id()).withColumn(place, F.monotonically_increasing_id()))
    dealt = stored(dealt, "ranges")
    # One row for each range.
    totals = dealt.groupBy(part).agg(F.sum(name).alias("total"))
    earlier = Window.orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select(part, F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("start"))
    own = Window.partitionBy(part).orderBy(place).rowsBetween(Window.unboundedPreceding, -1)
    return (dealt.withColumn(name, F.coalesce(F.sum(name).over(own), F.lit(0)))
                 .join(F.broadcast(starts), part)
                 .select(*given, (F.col(name) + F.col("start")).alias(name)))

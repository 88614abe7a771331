"""As-of join: for each probe row, the latest earlier event of the same key.

Spark has no as-of join, and a range join on time would pair every probe
with every earlier event.  Instead probes and events are interleaved in one
sorted window per (key, day), which finds the latest same-day event; the
latest event of an earlier day comes from a per-day summary (one row per key
and day), carried forward with a running max.  A key holding a large share of
the rows is thereby split over its days.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_event_at_or_before(probes: DataFrame, events: DataFrame, keys: Sequence[str],
                              probe_time: str, event_time: str, out: str = "last_event_at") -> DataFrame:
    """Add ``out`` = max event time <= probe time with equal ``keys`` (NULL when none).

    ``probes`` rows are returned unchanged apart from the new column; keys
    and times must be non-NULL (rows with NULLs never match).
    """
    keys = list(keys)
    probe_cols = probes.columns
    p = probes.select(*[F.col(c) for c in probe_cols],
                      F.col(probe_time).alias("_t"), F.lit(1).alias("_kind"))
    e = (events.select(*keys, F.col(event_time).alias("_t"))
               .where(F.col("_t").isNotNull()).distinct())
    others = [c for c in probe_cols if c not in keys]
    e_full = e.select(*keys, *[F.lit(None).cast(p.schema[c].dataType).alias(c) for c in others],
                      "_t", F.lit(0).alias("_kind"))
    both = p.unionByName(e_full).withColumn("_day", F.to_date("_t"))
    # Same day: events sort before probes at equal times, so v <= t matches.
    w_day = (Window.partitionBy(*keys, "_day").orderBy("_t", "_kind")
                   .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    same_day = both.withColumn("_same", F.max(F.when(F.col("_kind") == 0, F.col("_t"))).over(w_day)) \
                   .where(F.col("_kind") == 1)
    # Earlier days: running max over per-day event summaries, strictly before the probe's day.
    day_max = e.groupBy(*keys, F.to_date("_t").alias("_day")).agg(F.max("_t").alias("_m"))
    probe_days = same_day.select(*keys, "_day").distinct()
    marks = (day_max.select(*keys, "_day", "_m", F.lit(1).alias("_o"))
                    .unionByName(probe_days.select(*keys, "_day", F.lit(None).cast(day_max.schema["_m"].dataType)
                                                   .alias("_m"), F.lit(0).alias("_o"))))
    w_keys = (Window.partitionBy(*keys).orderBy("_day", "_o")
                    .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    carry = (marks.withColumn("_carry", F.max("_m").over(w_keys))
                  .where(F.col("_o") == 0).select(*keys, "_day", "_carry"))
    joined = same_day.join(carry, [*keys, "_day"], "left")
    return joined.select(*probe_cols, F.coalesce("_same", "_carry").alias(out))

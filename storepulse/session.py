"""Session settings and the shared work folder.

Jobs that cut lineage, keep streaming checkpoints or stage report tables need
a folder every executor can reach.  On a cluster that folder is the one named
by ``spark.checkpoint.dir``; it is read from the session and only filled in
when it is unset (a local run or a test).
"""

from __future__ import annotations

import os
import uuid
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"

# Settings the analytics rely on; callers building their own session should
# keep them.  Naive timestamps are read as TIMESTAMP_NTZ, so the session zone
# only matters for zoned input.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    "spark.ui.enabled": "false",
    # Streams keep every message key for exact deduplication; RocksDB keeps
    # that state on local disk instead of the executor heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(app_name: str = "storepulse", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and staged tables.

    Reads ``spark.checkpoint.dir``.  When it is unset, a folder under the
    SQL warehouse is used instead.  Either way the folder is registered as
    the context's checkpoint dir (if none is), so ``DataFrame.checkpoint``
    works too.  The setting itself is never changed: it is a core config
    that a running session cannot modify.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = warehouse.rstrip("/") + "/_storepulse_work"
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/{purpose}/{uuid.uuid4().hex}"


def spread(rows: DataFrame, *keys) -> DataFrame:
    """``rows`` dealt out by ``keys`` over all of a shuffle's parts, to keep what one task holds small.

    Adaptive execution merges parts by their compressed size.  The groups made of
    them can take many times that in memory, so the parts made here are not merged.
    """
    return rows.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


# The folders that ``stored`` wrote in this run.
_stored_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to a fresh work folder and read back.

    Cuts the lineage like a checkpoint, but computes every row once.
    """
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    found = df.sparkSession.read.schema(df.schema).parquet(path)
    _stored_paths[found] = path
    return found


def discard(df: DataFrame) -> None:
    """Delete the files behind a result of ``stored`` that nothing will read again."""
    path = df.sparkSession.sparkContext._jvm.org.apache.hadoop.fs.Path(_stored_paths.pop(df))
    path.getFileSystem(df.sparkSession.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so local paths can be used by Python code."""
    if path.startswith("file:"):
        path = path[5:]
        while path.startswith("//"):
            path = path[1:]
    return os.path.abspath(path)

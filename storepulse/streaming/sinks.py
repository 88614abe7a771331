"""Idempotent micro-batch output.

``foreachBatch`` may run a batch again after a failure, always with the same
batch id and the same rows.  Each batch therefore writes into its own
``batch_id=<n>`` partition with dynamic partition overwrite: a replay
replaces exactly that batch's earlier output and nothing else, so a result
read over all partitions never holds a batch twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.streaming.source import is_directory


def write_batch_partition(df: DataFrame, path: str, batch_id: int) -> None:
    """Write ``df`` as partition ``batch_id`` of the Parquet table at ``path``."""
    (df.withColumn("batch_id", F.lit(batch_id).cast("long"))
       .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy("batch_id").parquet(path))


def partition_writer(path: str, transform: Callable[[DataFrame], DataFrame]):
    """A ``foreachBatch`` function writing ``transform(batch)`` to its own partition."""
    def run(batch: DataFrame, batch_id: int) -> None:
        write_batch_partition(transform(batch), path, batch_id)
    return run


def read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The rows of all batches under ``path``; none if no batch had any, or none was written."""
    if not is_directory(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def committed_batches(spark, path: str) -> list[int]:
    """Batch ids with a partition under ``path``.

    With dynamic partition overwrite Spark writes a batch into a staging
    folder and moves the ``batch_id=<n>`` folder into place when the job
    commits, so a listed folder is a committed batch.  Only file-system
    metadata is read.
    """
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return []
    done = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("batch_id="):
            done.append(int(name.split("=", 1)[1]))
    return sorted(done)

"""The feed as a streaming source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storepulse.sources.schemas import LOG_LINES


def is_directory(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` names a directory, on any Hadoop-compatible file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def feed_stream(spark: SparkSession, location: str, table: str = "log_lines",
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Read ``<location>/<table>.parquet`` as a stream with the declared feed schema.

    A table stored as a folder is streamed file by file as files land in it;
    a table stored as a single file is picked out of ``location`` by name.
    """
    path = f"{location.rstrip('/')}/{table}.parquet"
    reader = spark.readStream.schema(LOG_LINES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{table}.parquet").parquet(location)

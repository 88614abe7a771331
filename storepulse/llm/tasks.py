"""Running Python on Arrow batches inside tasks."""

from __future__ import annotations

import os
import tempfile
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

import storepulse

_shipped: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Send this package to the executors, once for each application.

    Spark serves the archive from the driver, so executors need only the
    third-party libraries.
    """
    context = spark.sparkContext
    if context.applicationId in _shipped:
        return
    root = Path(storepulse.__file__).parent
    archive = os.path.join(tempfile.mkdtemp(prefix="storepulse-"), "storepulse-tasks.zip")
    with zipfile.ZipFile(archive, "w") as out:
        for source in sorted(root.rglob("*.py")):
            out.write(source, source.relative_to(root.parent))
    context.addPyFile(archive)
    _shipped.add(context.applicationId)


def map_batches(df: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
                schema) -> DataFrame:
    """``df.mapInArrow`` with this package at hand in the tasks."""
    ship_package(df.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from function(batches)
        # Workers outlive their tasks; what they hold is missing in later ones.
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(run, schema)

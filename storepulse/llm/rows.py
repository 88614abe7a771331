"""Telling rows apart that share a key, and naming helper columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storepulse.session import stored


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until ``df`` has no column of that name in any case."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def place_in_files() -> Column:
    """A number for each row of a table read straight from Parquet files, the same whenever it is read."""
    return F.xxhash64("_metadata.file_path", "_metadata.row_index")


def told_apart(docs: DataFrame, key: str, row: Column | None, purpose: str) -> tuple[DataFrame, str]:
    """``docs`` with a struct of the key and a number that no two rows share, and that column's name.

    ``row`` computes the number, alike each time.  Without it rows are numbered as
    they come and stored once.
    """
    name = unused_name(docs, "_row")
    number = F.monotonically_increasing_id() if row is None else row
    rows = docs.withColumn(name, F.struct(F.col(key).alias("key"), number.alias("number")))
    return (stored(rows, purpose) if row is None else rows), name

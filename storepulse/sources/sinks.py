"""Where reports are published: an operational database, a catalog, or Parquet.

Every sink replaces a table as a whole (``mode("overwrite")``); only
``VersionedSink`` writes no more than what changed.  Rerunning a publication
always ends with the complete result, whatever a stopped run left behind.  For JDBC, ``truncate=True`` keeps the table
definition (indexes, grants) and only replaces the rows.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def jdbc_overwrite(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
                   truncate: bool = False, column_types: str | None = None) -> None:
    """Drop-and-create (or truncate) ``table`` and fill it with ``df``.

    ``column_types`` is passed as ``createTableColumnTypes`` (e.g.
    ``"city_name VARCHAR(256)"``) for databases without a text default.
    Chinese labels need a UTF-8 connection, which for MySQL means
    ``useUnicode=true&characterEncoding=UTF-8`` in the URL.
    """
    writer = df.write.mode("overwrite").option("truncate", str(truncate).lower())
    if column_types:
        writer = writer.option("createTableColumnTypes", column_types)
    writer.jdbc(url, table, properties=dict(properties or {}))


@dataclass
class JdbcSink:
    url: str
    properties: dict = field(default_factory=dict)
    truncate: bool = False
    text_type: str | None = None

    def replace(self, name: str, df: DataFrame) -> None:
        types = None
        if self.text_type:
            text_cols = [f.name for f in df.schema.fields if f.dataType.typeName() == "string"]
            types = ", ".join(f"{c} {self.text_type}" for c in text_cols) or None
        jdbc_overwrite(df, self.url, name, self.properties, self.truncate, types)

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        return spark.read.jdbc(self.url, name, properties=dict(self.properties))


@dataclass
class CatalogSink:
    database: str | None = None

    def _name(self, name: str) -> str:
        return f"{self.database}.{name}" if self.database else name

    def replace(self, name: str, df: DataFrame) -> None:
        df.write.mode("overwrite").saveAsTable(self._name(name))

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        return spark.table(self._name(name))


@dataclass
class ParquetSink:
    root: str
    suffix: str = ""  # ".parquet" for the tables of a lake

    def _path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}{self.suffix}"

    def replace(self, name: str, df: DataFrame) -> None:
        df.write.mode("overwrite").parquet(self._path(name))

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        return spark.read.parquet(self._path(name))


@dataclass
class VersionedSink:
    """Parquet tables that keep each publication as its changes to the one before.

    Publications have version numbers from 1.  A version adds one row for each key
    whose row is new, gone or different, with the row before (``old``) and after
    (``new``).  The last version may be written again after a stop.  ``keys`` names
    the columns that tell the rows of a table apart, as far as a table has them.
    """

    root: str
    version: int
    keys: tuple[str, ...] = ("shop_id", "period", "day")

    def _path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    def _read(self, spark: SparkSession, name: str, version: int) -> DataFrame:
        written = spark.read.parquet(self._path(name)).where(F.col("version") <= version)
        keys = [c for c in written.columns if c not in ("old", "new", "version")]
        return written.groupBy(*keys).agg(F.max_by("new", "version").alias("new")).where("new is not null").select("new.*")

    def replace(self, name: str, df: DataFrame) -> None:
        before = self._read(df.sparkSession, name, self.version - 1) if self.version > 1 else df.limit(0)
        keys = [c for c in df.columns if c in self.keys]
        row = F.struct(*df.columns)
        both = (before.select(*keys, row.alias("old")).unionByName(df.select(*keys, row.alias("new")), True)
                      .groupBy(*keys).agg(F.any_value("old", True).alias("old"), F.any_value("new", True).alias("new")))
        changes = both.where(~F.col("old").eqNullSafe(F.col("new")))
        changes.write.mode("overwrite").parquet(f"{self._path(name)}/version={self.version}")

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        """The table as this version left it."""
        return self._read(spark, name, self.version)

    def changes(self, spark: SparkSession, name: str) -> DataFrame:
        """(change, old, new) of each row that this version ``added``, ``removed`` or ``changed``."""
        change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
        return (spark.read.parquet(self._path(name)).where(F.col("version") == self.version)
                     .select(change.alias("change"), "old", "new"))

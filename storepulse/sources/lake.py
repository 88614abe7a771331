"""Readers for the lake (Parquet folders or catalog tables) and the shop database.

A lake is either a folder holding one Parquet dataset per table
(``<location>/<name>.parquet``) or a catalog database (Hive metastore or the
session catalog).  The shop dimension may instead live in an operational
database reached over JDBC.  Reading once and passing the DataFrames on keeps
one file listing per table, which is what makes a multi-report run see one
snapshot of the inputs.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.sources import schemas


def _conform(df: DataFrame, schema) -> DataFrame:
    """Select the declared columns in order, cast to the declared types."""
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_parquet_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Read ``<location>/<name>.parquet`` with the table's declared schema."""
    schema = schemas.TABLES[name]
    path = f"{location.rstrip('/')}/{name}.parquet"
    return spark.read.schema(schema).parquet(path)


def catalog_scan(spark: SparkSession, table: str, database: str | None = None) -> DataFrame:
    """Read a catalog (Hive or session) table, optionally database-qualified."""
    qualified = f"{database}.{table}" if database else table
    df = spark.table(qualified)
    if table in schemas.TABLES:
        df = _conform(df, schemas.TABLES[table])
    return df


def jdbc_scan(spark: SparkSession, url: str, table: str, properties: dict[str, str] | None = None,
              partition_column: str | None = None, lower_bound: int | None = None,
              upper_bound: int | None = None, num_partitions: int | None = None) -> DataFrame:
    """Read a whole table from an operational database.

    Pass ``partition_column`` with bounds and ``num_partitions`` to read a
    large table with parallel range queries instead of one connection.
    """
    props = dict(properties or {})
    if partition_column:
        df = spark.read.jdbc(url, table, column=partition_column, lowerBound=lower_bound,
                             upperBound=upper_bound, numPartitions=num_partitions,
                             properties=props)
    else:
        df = spark.read.jdbc(url, table, properties=props)
    if table in schemas.TABLES:
        df = _conform(df, schemas.TABLES[table])
    return df


@dataclass(frozen=True)
class Lake:
    """Where the event logs live: a Parquet folder or a catalog database."""

    location: str | None = None
    database: str | None = None

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        if self.location is not None:
            return read_parquet_table(spark, self.location, name)
        return catalog_scan(spark, name, self.database)


@dataclass(frozen=True)
class ShopDatabase:
    """The operational database that owns the shop dimension."""

    url: str
    table: str = "shop_info"
    properties: dict = field(default_factory=dict)

    def read(self, spark: SparkSession) -> DataFrame:
        return jdbc_scan(spark, self.url, self.table, self.properties)


@dataclass(frozen=True)
class LakeTable:
    """A Parquet table of a lake folder, where no operational database is at hand."""

    location: str
    table: str

    def read(self, spark: SparkSession) -> DataFrame:
        return read_parquet_table(spark, self.location, self.table)


@dataclass
class Inputs:
    """One snapshot of the three inputs every report reads."""

    user_pay: DataFrame
    user_view: DataFrame
    shop_info: DataFrame

    def until(self, last_day: dt.date) -> Inputs:
        """The logs as they were after ``last_day``; events without a time belong to every day."""
        known = F.col("time_stamp").isNull() | (F.col("time_stamp") < F.date_add(F.lit(last_day), 1))
        return Inputs(self.user_pay.where(known), self.user_view.where(known), self.shop_info)


def load_inputs(spark: SparkSession, lake: Lake, shops: ShopDatabase | None = None) -> Inputs:
    """Bind the logs from the lake and the shops from the database (or the lake)."""
    shop_info = shops.read(spark) if shops is not None else lake.read(spark, "shop_info")
    return Inputs(user_pay=lake.read(spark, "user_pay"),
                  user_view=lake.read(spark, "user_view"),
                  shop_info=shop_info)


def named_view(df: DataFrame, name: str) -> DataFrame:
    """Register ``df`` as a temp view so SQL text can join it with other sources."""
    df.createOrReplaceTempView(name)
    return df

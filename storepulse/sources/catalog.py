"""The event logs as tables of a named catalog database.

Both log tables are partitioned by ``load``, the name of the load that brought the
rows: ``history`` for the first one.  A load that is written again replaces its own
partition, so repeating it adds nothing twice.  Readers that go by the declared
columns never see ``load``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.sources.lake import Inputs, catalog_scan

LOGS = ("user_pay", "user_view")
SAVE_MODES = ("overwrite", "append", "ignore", "error")
HISTORY_LOAD = "history"


def load_event_catalog(spark: SparkSession, inputs: Inputs, database: str, mode: str = "overwrite") -> DataFrame:
    """Write both logs to tables of ``database`` and return the rows of both, read back by name.

    The database is created if it is missing.  Where a table exists, ``overwrite``
    replaces its content as a whole, ``append`` adds the rows as a new load,
    ``ignore`` leaves it as it is, and ``error`` raises before either table is
    touched.
    """
    if mode not in SAVE_MODES:
        raise ValueError(f"mode must be one of {SAVE_MODES}")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    present = [name for name in LOGS if spark.catalog.tableExists(f"`{database}`.`{name}`")]
    if mode == "error" and present:
        raise ValueError(f"tables of {database} exist already: {', '.join(present)}")
    for name in LOGS:
        rows, table = getattr(inputs, name), f"`{database}`.`{name}`"
        if name not in present or mode == "overwrite":
            (rows.withColumn("load", F.lit(HISTORY_LOAD)).write.partitionBy("load").mode("overwrite")
                 .format("parquet").saveAsTable(table))
        elif mode == "append":
            replace_load(rows, table, f"added-{uuid.uuid4().hex}")
    return read_event_catalog(spark, database)


def read_event_catalog(spark: SparkSession, database: str) -> DataFrame:
    """One row for each event of both logs, with the name of its ``log``."""
    logs = [catalog_scan(spark, name, database).select(F.lit(name).alias("log"), "user_id", "shop_id", "time_stamp")
            for name in LOGS]
    return logs[0].unionByName(logs[1])


def replace_load(rows: DataFrame, table: str, load: str) -> None:
    """Write ``rows`` as partition ``load`` of a catalog table; what the partition held before is gone.

    Other partitions stay.  ``rows`` may not be read from the same table.
    """
    spark = rows.sparkSession
    if not any(c.name == "load" and c.isPartition for c in spark.catalog.listColumns(table)):
        raise ValueError(f"{table} is not partitioned by load; write it with load_event_catalog first")
    columns = [c for c in spark.table(table).columns if c != "load"]
    spark.sql(f"INSERT OVERWRITE TABLE {table} PARTITION (load = '{load}') SELECT * FROM {{rows}}",
              rows=rows.select(*columns))


# Reference SQL (DuckDB).
LOAD_EVENT_CATALOG_SQL = """
SELECT 'user_pay' AS log, * FROM user_pay UNION ALL SELECT 'user_view', * FROM user_view
"""

"""Remove the identity of users who asked for it, from every table of a lake that names users.

Their events stay and keep counting for the shops; only the user is gone.  The lake
is a catalog database whose tables are partitioned by ``load`` (see
``sources.catalog``).  Only loads with events of a listed user are written again.
A cleaned copy of them is complete before the table itself is touched, and a journal
keeps what is done, so an erasure that was stopped at any point is simply started again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.sources.catalog import LOGS, replace_load
from storepulse.sources.journal import RunJournal

# The logs, the raw feed, and what a refresh keeps of it.
NAMING_TABLES = (*LOGS, "log_lines", "feed_messages", "quarantine")
# Up to this many listed users are sent to every executor (8 MB of ids).
BROADCAST_USERS = 1 << 20

# A message begins with its user, up to the first comma.
USER_FIELD = r"^[^,]*"
USER_NUMBER = r"^[ \t\r\n]*0*([0-9]+)[ \t\r\n]*(?:,|\z)"


def _marked(rows: DataFrame, users: DataFrame) -> DataFrame:
    """``rows`` with ``_named_<column>``: true where that column names a listed user, otherwise null."""
    named = {"user_id": F.col("user_id"), "value": F.regexp_extract("value", USER_NUMBER, 1).try_cast("bigint")}
    for column, user in named.items():
        if column in rows.columns:
            listed = users.select(F.col("user_id").alias("_user"), F.lit(True).alias(f"_named_{column}"))
            rows = rows.withColumn("_user", user).join(listed, "_user", "left").drop("_user")
        else:
            rows = rows.withColumn(f"_named_{column}", F.lit(None).cast("boolean"))
    return rows


def without_users(rows: DataFrame, users: DataFrame) -> DataFrame:
    """``rows`` without the identity of ``users`` (distinct, not null ``user_id``).

    ``user_id`` becomes null, and in raw messages (``value``) the user field becomes
    empty, also if the rest of the message is broken.  All else stays as it is.
    """
    cleaned = {"user_id": F.when(F.col("_named_user_id").isNull(), F.col("user_id")),
               "value": F.when(F.col("_named_value"), F.regexp_replace("value", USER_FIELD, ""))
                         .otherwise(F.col("value"))}
    return _marked(rows, users).select(*(cleaned.get(c, F.col(c)).alias(c) for c in rows.columns))


def _write_cleaned_loads(table: DataFrame, users: DataFrame, path: str) -> None:
    named = _marked(table, users).where("_named_user_id or _named_value")
    loads = [r.load for r in named.select("load").distinct().collect()]  # one name for each load
    cleaned = without_users(table.where(F.col("load").isin(loads)), users)
    cleaned.write.mode("overwrite").partitionBy("load").parquet(path)


def _replace_loads(cleaned: DataFrame, table: str) -> None:
    for row in cleaned.select("load").distinct().collect():
        replace_load(cleaned.where(F.col("load") == row.load), table, row.load)


def erase_users(spark: SparkSession, users: DataFrame, database: str, journal_dir: str) -> None:
    """Remove the identity of ``users`` (``user_id``) from all tables of ``database`` that name users.

    The journal in ``journal_dir`` belongs to the erasures of this one lake.  It also
    keeps each list: a run that was stopped is first finished with its own list, then
    the given one follows.  Don't let an erasure and a refresh of a lake run at once.
    """
    resumed = True
    while resumed:
        journal = RunJournal(spark, journal_dir)
        resumed = journal.finished("users")
        work = f"{journal_dir.rstrip('/')}/work/{journal.run}"
        journal.once("users", lambda: users.select(F.col("user_id").cast("bigint")).dropna().distinct()
                                           .write.mode("overwrite").parquet(f"{work}/users"))
        listed = spark.read.schema("user_id bigint").parquet(f"{work}/users")
        if listed.count() <= BROADCAST_USERS:
            listed = F.broadcast(listed)
        for name in NAMING_TABLES:
            table, path = f"`{database}`.`{name}`", f"{work}/{name}"
            if spark.catalog.tableExists(table):
                rows = spark.table(table)
                journal.once(f"{name}.cleaned", lambda: _write_cleaned_loads(rows, listed, path))
                journal.once(name, lambda: _replace_loads(spark.read.schema(rows.schema).parquet(path), table))
        journal.close()


def read_naming_rows(spark: SparkSession, database: str) -> DataFrame:
    """The rows of both logs and the raw feed, each with the name of its table as ``source``."""
    rows = None
    for name in (*LOGS, "log_lines"):
        one = spark.table(f"`{database}`.`{name}`").drop("load").withColumn("source", F.lit(name))
        rows = one if rows is None else rows.unionByName(one, allowMissingColumns=True)
    return rows.select("source", "user_id", "shop_id", "time_stamp", "topic", "slot", "seq", "arrived_at", "value")

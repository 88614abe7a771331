"""Parsing and validation of raw feed messages.

A message value is the text ``user_id,shop_id,yyyy-MM-dd HH:mm:ss``.  It is
valid when it is not NULL, splits on ``,`` into exactly three fields, and,
after trimming spaces, tabs, CR and LF from each field: the user field is
empty (unknown user) or ASCII digits, the shop field is ASCII digits, both
fit a signed 64-bit integer, and the time field is exactly
``yyyy-MM-dd HH:mm:ss`` naming a real calendar time (read as local time).
Everything is a Spark SQL expression, so parsing runs inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Characters trimmed from both ends of each field: space, tab, CR, LF.
FIELD_EDGE = " \t\r\n"
DIGITS = "^[0-9]+\\z"
TIME_TEXT = "^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\\z"
# Reasons a message is rejected, in the order the checks are applied.
REASONS = ("null", "fields", "user", "shop", "time")
MESSAGE_KEY = ("topic", "slot", "seq")


def _id(text: Column) -> Column:
    """ASCII digits fitting a signed 64-bit integer, else NULL."""
    return F.when(text.rlike(DIGITS), text.try_cast("bigint"))


def _time(text: Column) -> Column:
    """A real calendar time written exactly ``yyyy-MM-dd HH:mm:ss``, else NULL.

    The shape is checked once; the parts are then taken by position.
    """
    def part(pos: int, length: int) -> Column:
        return F.substring(text, pos, length).try_cast("int")

    year, second = part(1, 4), part(18, 2)
    plausible = text.rlike(TIME_TEXT) & (year >= 1) & (second < 60)
    return F.when(plausible, F.try_make_timestamp_ntz(year, part(6, 2), part(9, 2), part(12, 2), part(15, 2),
                                                      second))


def parse_messages(feed: DataFrame) -> DataFrame:
    """Add ``user_id``, ``shop_id``, ``time_stamp`` and ``reason`` to feed rows.

    ``reason`` is NULL for a valid message and otherwise names the first
    failing check (see ``REASONS``).  The value is split and trimmed once in
    a lower projection, and each field is converted once; the checks then
    only compare columns.
    """
    parts = F.split(F.col("value"), ",", -1)
    fields = feed.select("topic", "slot", "seq", "arrived_at", "value",
                         F.size(parts).alias("_n"),
                         *[F.btrim(F.get(parts, i), F.lit(FIELD_EDGE)).alias(f"_f{i}") for i in range(3)])
    typed = fields.select("topic", "slot", "seq", "arrived_at", "value", "_n", "_f0",
                          _id(F.col("_f0")).alias("user_id"), _id(F.col("_f1")).alias("shop_id"),
                          _time(F.col("_f2")).alias("time_stamp"))
    reason = (F.when(F.col("value").isNull(), "null")
               .when(F.col("_n") != 3, "fields")
               .when((F.col("_f0") != "") & F.col("user_id").isNull(), "user")
               .when(F.col("shop_id").isNull(), "shop")
               .when(F.col("time_stamp").isNull(), "time"))
    return typed.select("topic", "slot", "seq", "arrived_at", "value", "user_id", "shop_id", "time_stamp",
                        reason.alias("reason"))

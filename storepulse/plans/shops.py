"""The shop table made clean, and the history of shop prices."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.functions.calendar import date_lit
from storepulse.functions.text import strip_city_suffix, trim_label
from storepulse.plans.activity import daily_payment_counts
from storepulse.session import stored


def _known_code(rows: DataFrame, ref: DataFrame, code: str, name: str, spellings: list[Column]) -> DataFrame:
    """``rows`` with ``code`` replaced by one that ``ref`` has: the stored one, or else the one its name stands for."""
    codes = ref.select(F.col(code).alias("_known"))
    by_name = ref.groupBy(F.col(name).alias("_name")).agg(F.min(code).alias("_code"))
    found = rows.join(codes, rows[code] == codes["_known"], "left")
    for i, spelling in enumerate(spellings):
        named = by_name.select(F.col("_name").alias(f"_name{i}"), F.col("_code").alias(f"_code{i}"))
        found = found.join(named, spelling == F.col(f"_name{i}"), "left")
    fits = F.least(*(F.col(f"_code{i}") for i in range(len(spellings)))) if len(spellings) > 1 else F.col("_code0")
    return found.select(*(c for c in rows.columns if c != code), F.coalesce("_known", fits).alias(code))


def conform_shop_dimension(shops: DataFrame, city_ref: DataFrame, category_ref: DataFrame) -> DataFrame:
    """Every shop with codes and labels as in the reference tables.

    A code that the reference lacks is looked up by the trimmed label, city labels
    also without one trailing ``市``; the smallest of several codes counts.  Labels
    follow the code, and both are NULL where nothing fits.  Conformed shops stay
    as they are when they are conformed again.
    """
    city, category = trim_label(F.col("city_name")), trim_label(F.col("cate_3_name"))
    coded = _known_code(shops, city_ref, "city_code", "city_name", [city, strip_city_suffix(city)])
    coded = _known_code(coded, category_ref, "cate_3_code", "cate_3_name", [category])
    labelled = (coded.drop("city_name", "cate_3_name").join(city_ref, "city_code", "left")
                     .join(category_ref, "cate_3_code", "left"))
    return labelled.select("shop_id", "city_code", "city_name", "province", "cate_3_code", "cate_3_name", "cate_2_name",
                           "cate_1_name", "per_pay", "score")


def publish_clean_shops(spark: SparkSession, shops: DataFrame, city_ref: DataFrame, category_ref: DataFrame, sink,
                        table: str = "clean_shop_info") -> DataFrame:
    """Replace the clean shop table in ``sink`` as a whole and return it."""
    sink.replace(table, conform_shop_dimension(shops, city_ref, category_ref))
    return sink.read(spark, table)


PRICE_VERSIONS = "shop_id bigint, valid_from date, valid_to date, price bigint"


def add_price_export(versions: DataFrame, export: DataFrame, day) -> DataFrame:
    """The price ``versions`` after the export (shop_id, price) of ``day``.

    A shop's last version stays open until an export has another price; NULL equals
    NULL.  Then it ends on the day before, and a new one begins.  Exports are added
    in order of their days.  One that was added before changes nothing, so earlier
    payments keep their value.
    """
    day = date_lit(day)
    new = export.select(F.col("shop_id").alias("_shop"), F.col("price").cast("long").alias("_price"))
    open_ones = versions.where("valid_to is null")
    both = open_ones.join(new, open_ones["shop_id"] == new["_shop"], "full")
    begins = F.col("shop_id").isNull() | ((F.col("valid_from") < day) & ~F.col("price").eqNullSafe(F.col("_price")))
    changed = F.col("_shop").isNotNull() & begins
    old = F.when(F.col("shop_id").isNotNull(), F.struct(
        "shop_id", "valid_from", F.when(changed, F.date_sub(day, 1)).alias("valid_to"), "price"))
    latest = F.when(changed, F.struct(F.col("_shop").alias("shop_id"), day.alias("valid_from"),
                                      F.lit(None).cast("date").alias("valid_to"), F.col("_price").alias("price")))
    now = both.select(F.explode(F.array(old, latest)).alias("v")).where("v is not null").select("v.*")
    return versions.where("valid_to is not null").unionByName(now)


def record_price_export(spark: SparkSession, export: DataFrame, day, sink, first: bool = False,
                        table: str = "shop_prices") -> DataFrame:
    """Add an export to the stored price versions and return them; ``first`` begins a new table."""
    versions = spark.createDataFrame([], PRICE_VERSIONS) if first else sink.read(spark, table)
    # The table is read and replaced, so the new versions are written elsewhere first.
    sink.replace(table, stored(add_price_export(versions, export, day), table))
    return sink.read(spark, table)


def turnover_at_payment_price(pay: DataFrame, versions: DataFrame) -> DataFrame:
    """Payments and turnover of every price version, each payment at the price of its day.

    Payments are counted per shop and day before they meet the versions, of which a
    shop has few.
    """
    daily = daily_payment_counts(pay).select(F.col("shop_id").alias("_shop"), "day", F.col("payments").alias("_n"))
    within = (F.col("shop_id") == F.col("_shop")) & (F.col("day") >= F.col("valid_from")) & (
        F.col("valid_to").isNull() | (F.col("day") <= F.col("valid_to")))
    counted = (versions.join(daily, within, "left").groupBy("shop_id", "valid_from", "valid_to", "price")
                       .agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("payments")))
    return counted.withColumn("turnover", F.col("price") * F.col("payments"))


# Reference SQL (DuckDB).
CONFORM_SHOP_DIMENSION_SQL = """
WITH t AS (
  SELECT *, regexp_replace(city_name, '^[ \\t\\n\\x0B\\f\\r　]+|[ \\t\\n\\x0B\\f\\r　]+$', '', 'g') AS city,
         regexp_replace(cate_3_name, '^[ \\t\\n\\x0B\\f\\r　]+|[ \\t\\n\\x0B\\f\\r　]+$', '', 'g') AS category
  FROM shop_info),
c AS (
  SELECT shop_id, per_pay, score,
         coalesce((SELECT max(r.city_code) FROM city_ref r WHERE r.city_code = t.city_code),
                  (SELECT min(r.city_code) FROM city_ref r
                   WHERE r.city_name = t.city OR r.city_name = regexp_replace(t.city, '市$', ''))) AS city_code,
         coalesce((SELECT max(r.cate_3_code) FROM category_ref r WHERE r.cate_3_code = t.cate_3_code),
                  (SELECT min(r.cate_3_code) FROM category_ref r WHERE r.cate_3_name = t.category)) AS cate_3_code
  FROM t)
SELECT shop_id, c.city_code, city_name, province, c.cate_3_code, cate_3_name, cate_2_name, cate_1_name, per_pay, score
FROM c LEFT JOIN city_ref r ON c.city_code = r.city_code LEFT JOIN category_ref k ON c.cate_3_code = k.cate_3_code
"""

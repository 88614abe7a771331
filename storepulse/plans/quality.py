"""Data-quality checks on the dimension and the event logs.

These are monitoring jobs: they never change data, they count or list what
breaks the rules (unknown shops, repeated rows, missing fields, labels that
disagree with the reference tables).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.functions.text import strip_city_suffix, trim_label

LOGS = ("user_pay", "user_view")


class DimensionKeyError(ValueError):
    """The shop dimension has a NULL or repeated ``shop_id``."""


def check_shop_key(shops: DataFrame) -> DataFrame:
    """Fail unless ``shop_id`` is present and unique; return ``shops`` unchanged.

    One aggregation over the dimension counts NULL keys and keys seen more
    than once; only two numbers reach the driver.
    """
    dup = (shops.groupBy("shop_id").agg(F.count(F.lit(1)).alias("n"))
                .agg(F.sum(F.when(F.col("shop_id").isNull(), F.col("n")).otherwise(0)).alias("nulls"),
                     F.sum(F.when(F.col("shop_id").isNotNull() & (F.col("n") > 1), 1).otherwise(0))
                      .alias("repeated"))
                .first())
    if (dup["nulls"] or 0) > 0 or (dup["repeated"] or 0) > 0:
        raise DimensionKeyError(f"shop_id check failed: {dup['nulls'] or 0} NULL rows, "
                                f"{dup['repeated'] or 0} repeated keys")
    return shops


def load_shop_dimension(shops: DataFrame) -> DataFrame:
    """The shop table as stored, after checking its key (no trimming, NULLs kept)."""
    from storepulse.sources.schemas import SHOP_INFO
    checked = check_shop_key(shops)
    return checked.select([F.col(f.name).cast(f.dataType) for f in SHOP_INFO.fields])


def copy_shop_dimension(spark, shops_db, sink, table: str = "shop_info") -> DataFrame:
    """Copy the shop table from the operational database into the lake.

    The rows are read once and checkpointed, the key is checked on that
    copy, and only then is the lake table replaced as a whole; a failed
    check raises before anything is written.
    """
    from storepulse.session import checkpoint_root
    checkpoint_root(spark)
    snapshot = shops_db.read(spark).checkpoint(eager=True)
    checked = load_shop_dimension(snapshot)
    sink.replace(table, checked)
    return sink.read(spark, table)


def tagged_logs(pay: DataFrame, views: DataFrame) -> DataFrame:
    """Both logs in one relation with a ``log`` column."""
    return (pay.select(F.lit("user_pay").alias("log"), "user_id", "shop_id", "time_stamp")
               .unionByName(views.select(F.lit("user_view").alias("log"), "user_id", "shop_id",
                                         "time_stamp")))


def shops_without_activity(shops: DataFrame, pay: DataFrame, views: DataFrame) -> DataFrame:
    """Shops of the dimension whose id appears in neither log.

    The logs are first reduced to their distinct shop ids (a map-side
    aggregation), so the anti join compares two per-shop relations.
    """
    seen = (pay.select("shop_id").unionByName(views.select("shop_id"))
               .where(F.col("shop_id").isNotNull()).distinct())
    return shops.join(seen, "shop_id", "left_anti").select("shop_id", "city_code", "cate_3_code")


def orphan_shop_events(pay: DataFrame, views: DataFrame, shops: DataFrame) -> DataFrame:
    """Shop ids in the logs that the dimension lacks, with volumes and time span."""
    per_log = (tagged_logs(pay, views).where(F.col("shop_id").isNotNull())
               .groupBy("shop_id")
               .agg(F.count(F.when(F.col("log") == "user_pay", 1)).alias("payments"),
                    F.count(F.when(F.col("log") == "user_view", 1)).alias("views"),
                    F.min("time_stamp").alias("first_seen"),
                    F.max("time_stamp").alias("last_seen")))
    return per_log.join(shops.select("shop_id"), "shop_id", "left_anti")


def duplicate_event_groups(pay: DataFrame, views: DataFrame) -> DataFrame:
    """Groups of identical rows (NULLs equal) occurring at least twice, per log."""
    return (tagged_logs(pay, views)
            .groupBy("log", "user_id", "shop_id", "time_stamp")
            .agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") >= 2))


def event_quality_summary(pay: DataFrame, views: DataFrame, shops: DataFrame) -> DataFrame:
    """Per log and date: rows, NULL users, NULL shops, unknown shops and repeats.

    Identical rows are first collapsed with their multiplicity, so the later
    steps (the shop lookup included) work on distinct rows only.
    """
    groups = (tagged_logs(pay, views)
              .groupBy("log", F.to_date("time_stamp").alias("day"), "user_id", "shop_id", "time_stamp")
              .agg(F.count(F.lit(1)).alias("n")))
    known = shops.select("shop_id", F.lit(True).alias("known"))
    flagged = groups.join(known, "shop_id", "left")
    n = F.col("n")
    return (flagged.groupBy("log", "day")
                   .agg(F.sum(n).cast("long").alias("rows"),
                        F.sum(F.when(F.col("user_id").isNull(), n).otherwise(0)).cast("long").alias("null_user"),
                        F.sum(F.when(F.col("shop_id").isNull(), n).otherwise(0)).cast("long").alias("null_shop"),
                        F.sum(F.when(F.col("shop_id").isNotNull() & F.col("known").isNull(), n)
                               .otherwise(0)).cast("long").alias("unknown_shop"),
                        (F.sum(n) - F.count(F.lit(1))).cast("long").alias("repeated")))


def shop_info_violations(shops: DataFrame, city_ref: DataFrame, category_ref: DataFrame) -> DataFrame:
    """One row per (shop_id, problem) for every rule a shop breaks.

    Rules: unknown or NULL city code; city name (trimmed, one trailing ``市``
    removed) differing from the reference; unknown or NULL category code;
    category name (trimmed) differing; ``per_pay`` NULL or below 1; score
    outside 0..5.  The reference tables are tiny, so
    Spark broadcasts them.
    """
    cities = city_ref.select("city_code", F.col("city_name").alias("ref_city"))
    cats = category_ref.select("cate_3_code", F.col("cate_3_name").alias("ref_cate"))
    s = (shops.join(cities, "city_code", "left")
              .join(cats, "cate_3_code", "left"))
    city_known = F.col("ref_city").isNotNull()
    cate_known = F.col("ref_cate").isNotNull()
    city_name = strip_city_suffix(trim_label(F.col("city_name")))
    cate_name = trim_label(F.col("cate_3_name"))
    rules = [
        ("city_code", ~city_known),
        ("city_name", city_known & (F.col("city_name").isNull() | (city_name != F.col("ref_city")))),
        ("cate_3_code", ~cate_known),
        ("cate_3_name", cate_known & (F.col("cate_3_name").isNull() | (cate_name != F.col("ref_cate")))),
        ("per_pay", F.col("per_pay").isNull() | (F.col("per_pay") < 1)),
        ("score", F.col("score").isNotNull() & ~F.col("score").between(0, 5)),
    ]
    problems = F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules]),
                        lambda x: x.isNotNull())
    return s.select("shop_id", F.explode(problems).alias("problem"))


# Reference SQL (DuckDB) for the functions above.
LOAD_SHOP_DIMENSION_SQL = """
SELECT shop_id, city_name, city_code, cate_3_name, cate_3_code, per_pay, score FROM shop_info
"""

SHOPS_WITHOUT_ACTIVITY_SQL = """
SELECT shop_id, city_code, cate_3_code FROM shop_info
WHERE shop_id NOT IN (SELECT shop_id FROM user_pay WHERE shop_id IS NOT NULL
                      UNION SELECT shop_id FROM user_view WHERE shop_id IS NOT NULL)
"""

ORPHAN_SHOP_EVENTS_SQL = """
WITH e AS (SELECT shop_id, time_stamp, 1 AS is_pay FROM user_pay
           UNION ALL SELECT shop_id, time_stamp, 0 FROM user_view)
SELECT shop_id, CAST(count(*) FILTER (WHERE is_pay = 1) AS BIGINT) AS payments,
       CAST(count(*) FILTER (WHERE is_pay = 0) AS BIGINT) AS views,
       min(time_stamp) AS first_seen, max(time_stamp) AS last_seen
FROM e WHERE shop_id IS NOT NULL AND shop_id NOT IN (SELECT shop_id FROM shop_info)
GROUP BY shop_id
"""

DUPLICATE_EVENT_GROUPS_SQL = """
SELECT * FROM (
  SELECT 'user_pay' AS log, user_id, shop_id, time_stamp, CAST(count(*) AS BIGINT) AS copies
  FROM user_pay GROUP BY ALL
  UNION ALL
  SELECT 'user_view', user_id, shop_id, time_stamp, CAST(count(*) AS BIGINT) FROM user_view GROUP BY ALL)
WHERE copies >= 2
"""

EVENT_QUALITY_SUMMARY_SQL = """
WITH e AS (SELECT 'user_pay' AS log, * FROM user_pay UNION ALL SELECT 'user_view', * FROM user_view),
r AS (SELECT e.*, CAST(e.time_stamp AS DATE) AS day, s.shop_id IS NOT NULL AS known
      FROM e LEFT JOIN shop_info s ON e.shop_id = s.shop_id),
g AS (SELECT log, day, user_id, shop_id, time_stamp, bool_or(known) AS known, count(*) AS n FROM r GROUP BY ALL)
SELECT log, day, CAST(sum(n) AS BIGINT) AS rows,
       CAST(coalesce(sum(n) FILTER (WHERE user_id IS NULL), 0) AS BIGINT) AS null_user,
       CAST(coalesce(sum(n) FILTER (WHERE shop_id IS NULL), 0) AS BIGINT) AS null_shop,
       CAST(coalesce(sum(n) FILTER (WHERE shop_id IS NOT NULL AND NOT known), 0) AS BIGINT) AS unknown_shop,
       CAST(sum(n) - count(*) AS BIGINT) AS repeated
FROM g GROUP BY log, day
"""

SHOP_INFO_VIOLATIONS_SQL = """
WITH s AS (
  SELECT s.*, c.city_name AS ref_city, k.cate_3_name AS ref_cate,
         regexp_replace(regexp_replace(s.city_name, '^[ \\t\\n\\x0B\\f\\r　]+|[ \\t\\n\\x0B\\f\\r　]+$', '', 'g'),
                        '市$', '') AS city_clean,
         regexp_replace(s.cate_3_name, '^[ \\t\\n\\x0B\\f\\r　]+|[ \\t\\n\\x0B\\f\\r　]+$', '', 'g') AS cate_clean
  FROM shop_info s LEFT JOIN city_ref c ON s.city_code = c.city_code
  LEFT JOIN category_ref k ON s.cate_3_code = k.cate_3_code)
SELECT shop_id, 'city_code' AS problem FROM s WHERE ref_city IS NULL
UNION ALL SELECT shop_id, 'city_name' FROM s
  WHERE ref_city IS NOT NULL AND (city_name IS NULL OR city_clean <> ref_city)
UNION ALL SELECT shop_id, 'cate_3_code' FROM s WHERE ref_cate IS NULL
UNION ALL SELECT shop_id, 'cate_3_name' FROM s
  WHERE ref_cate IS NOT NULL AND (cate_3_name IS NULL OR cate_clean <> ref_cate)
UNION ALL SELECT shop_id, 'per_pay' FROM s WHERE per_pay IS NULL OR per_pay < 1
UNION ALL SELECT shop_id, 'score' FROM s WHERE score IS NOT NULL AND (score < 0 OR score > 5)
"""

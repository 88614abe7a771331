"""Declared schemas of the input tables.

Every reader passes one of these, so no job depends on schema inference or
on merging the footers of many files at scale.
"""

from pyspark.sql import types as T

SHOP_INFO = T.StructType([
    T.StructField("shop_id", T.LongType(), False),
    T.StructField("city_name", T.StringType()),
    T.StructField("city_code", T.IntegerType()),
    T.StructField("cate_3_name", T.StringType()),
    T.StructField("cate_3_code", T.IntegerType()),
    T.StructField("per_pay", T.IntegerType()),
    T.StructField("score", T.IntegerType()),
])

# user_pay and user_view share one layout: one row per event.
EVENT_LOG = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("shop_id", T.LongType()),
    T.StructField("time_stamp", T.TimestampNTZType()),
])

LOG_LINES = T.StructType([
    T.StructField("topic", T.StringType(), False),
    T.StructField("slot", T.IntegerType(), False),
    T.StructField("seq", T.LongType(), False),
    T.StructField("arrived_at", T.TimestampNTZType(), False),
    T.StructField("value", T.StringType()),
])

CITY_REF = T.StructType([
    T.StructField("city_code", T.IntegerType(), False),
    T.StructField("city_name", T.StringType(), False),
    T.StructField("province", T.StringType(), False),
])

CATEGORY_REF = T.StructType([
    T.StructField("cate_3_code", T.IntegerType(), False),
    T.StructField("cate_3_name", T.StringType(), False),
    T.StructField("cate_2_name", T.StringType(), False),
    T.StructField("cate_1_name", T.StringType(), False),
])

TABLES = {
    "shop_info": SHOP_INFO,
    "user_pay": EVENT_LOG,
    "user_view": EVENT_LOG,
    "log_lines": LOG_LINES,
    "city_ref": CITY_REF,
    "category_ref": CATEGORY_REF,
}

"""Explicit schemas of the input tables.

Reading with a declared schema keeps ``time_stamp`` as text (``0511`` would
otherwise become the number 511) and lets the Parquet reader prune columns.
"""

from __future__ import annotations

from pyspark.sql import types as T

USER_LOG = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("item_id", T.LongType()),
    T.StructField("cat_id", T.LongType()),
    T.StructField("seller_id", T.LongType()),
    T.StructField("brand_id", T.LongType()),
    T.StructField("time_stamp", T.StringType()),
    T.StructField("action_type", T.IntegerType()),
])

USER_INFO = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("age_range", T.IntegerType()),
    T.StructField("gender", T.IntegerType()),
])

TRAIN_PAIRS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("merchant_id", T.LongType()),
    T.StructField("label", T.IntegerType()),
])

TEST_PAIRS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("merchant_id", T.LongType()),
])

RAW_LINES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("line", T.StringType()),
])

TABLES = {
    "user_log": USER_LOG,
    "user_info": USER_INFO,
    "train_pairs": TRAIN_PAIRS,
    "test_pairs": TEST_PAIRS,
    "raw_lines": RAW_LINES,
}

# Header lines of the delivered comma-separated files, in field order.
USER_LOG_HEADER = "user_id,item_id,cat_id,seller_id,brand_id,time_stamp,action_type"
USER_INFO_HEADER = "user_id,age_range,gender"

# The ten pair features, in output order.
FEATURE_COLUMNS = [
    "age_range", "gender", "total_logs", "unique_item_ids", "categories",
    "browse_days", "one_clicks", "shopping_carts", "purchase_times", "favourite_times",
]

# Action codes of user_log.action_type.
CLICK, CART, PURCHASE, FAVOURITE = 0, 1, 2, 3
ENGAGEMENT_ACTIONS = (CART, PURCHASE, FAVOURITE)

# The yearly sale day as MMdd text, and the first day of the six months before it.
SALE_DAY = "1111"
SPAN_START = "0511"

"""The building blocks of the jobs, each applied on its own to the tables.

Every function here runs one operator of the library over a data set folder,
so each can be checked and timed by itself: projections and filters,
joins, counts and shares, orderings and rankings, the scalar text functions,
the report and table writers (written, then read back), and feature packing.
The bigger jobs in ``reports``, ``features`` and ``model`` are compositions
of these blocks.
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salelens import schemas
from salelens.functions.columns import field, format_line, full_match, split_fields, split_fields_dropping_trailing_empty
from salelens.operators import aggregates as A
from salelens.operators import filters as FL
from salelens.operators import joins as J
from salelens.operators.ranking import rank_all, sort_by_count
from salelens.plans import features, reports
from salelens.session import scratch_path
from salelens.sources import sinks, tables, text

# --------------------------------------------------------------------------
# Projections and filters
# --------------------------------------------------------------------------


def project_columns_at(spark: SparkSession, base: str) -> DataFrame:
    """The log with ``seller_id`` renamed to ``merchant_id`` and ``brand_id`` dropped."""
    return J.seller_as_merchant(tables.user_log(spark, base)).drop("brand_id")


def filter_engagement_at(spark: SparkSession, base: str) -> DataFrame:
    """Sale-day cart, purchase and favourite rows."""
    return FL.filter_engagement(tables.user_log(spark, base))


def filter_action_at(spark: SparkSession, base: str) -> DataFrame:
    """Sale-day purchase rows."""
    return FL.filter_action(tables.user_log(spark, base), schemas.PURCHASE, schemas.SALE_DAY)


def filter_field_count_at(spark: SparkSession, base: str) -> DataFrame:
    """Profile lines with exactly three fields once trailing empty fields are dropped."""
    raw = tables.raw_lines(spark, base).where(F.col("file_name").startswith(text.INFO_PREFIX))
    return raw.where(F.size(split_fields_dropping_trailing_empty(F.col("line"))) == 3).select("line_id", "line")


def filter_not_young_at(spark: SparkSession, base: str) -> DataFrame:
    return FL.filter_not_young(tables.user_info(spark, base))


def filter_valid_profile_at(spark: SparkSession, base: str) -> DataFrame:
    return FL.filter_valid_profile(tables.user_info(spark, base))


def drop_null_rows_at(spark: SparkSession, base: str) -> DataFrame:
    return FL.drop_null_rows(tables.user_log(spark, base))


def fill_zero_at(spark: SparkSession, base: str) -> DataFrame:
    """Labelled pairs with their four action counts, 0 where the pair has no log rows."""
    counts = J.seller_as_merchant(A.count_by_action(tables.user_log(spark, base), ["user_id", "seller_id"]))
    joined = J.join_left_pair(tables.train_pairs(spark, base), counts)
    return FL.fill_zero(joined, list(A.ACTION_COUNT_COLUMNS))


# --------------------------------------------------------------------------
# Joins
# --------------------------------------------------------------------------


def join_semi_at(spark: SparkSession, base: str) -> DataFrame:
    """Profile rows of sale-day buyers; a buyer's repeated log rows don't multiply profile rows."""
    return J.join_semi(tables.user_info(spark, base), reports.sale_day_buyers(tables.user_log(spark, base)))


def join_anti_at(spark: SparkSession, base: str) -> DataFrame:
    """Sale-day engagement rows of users not known to be 30 or older, duplicates kept."""
    log = FL.filter_engagement(tables.user_log(spark, base))
    return J.join_anti(log, FL.filter_not_young(tables.user_info(spark, base)).select("user_id"))


def join_left_profile_at(spark: SparkSession, base: str) -> DataFrame:
    return J.join_left_profile(tables.train_pairs(spark, base), tables.user_info(spark, base))


def join_left_pair_at(spark: SparkSession, base: str) -> DataFrame:
    """Labelled pairs with their log row count (null when the pair has no rows)."""
    counts = J.seller_as_merchant(A.count_by_key(tables.user_log(spark, base), ["user_id", "seller_id"], "total_logs"))
    return J.join_left_pair(tables.train_pairs(spark, base), counts)


# --------------------------------------------------------------------------
# Aggregations
# --------------------------------------------------------------------------


def _engagement_per_item(spark: SparkSession, base: str) -> DataFrame:
    return A.count_by_key(FL.filter_engagement(tables.user_log(spark, base)).select("item_id"), ["item_id"])


def count_by_key_at(spark: SparkSession, base: str) -> DataFrame:
    """Sale-day engagement rows per item, every item."""
    return _engagement_per_item(spark, base)


def distinct_keys_at(spark: SparkSession, base: str) -> DataFrame:
    """Distinct sale-day buyers."""
    return reports.sale_day_buyers(tables.user_log(spark, base))


def count_all_at(spark: SparkSession, base: str) -> DataFrame:
    return A.count_all(tables.user_log(spark, base))


def value_counts_at(spark: SparkSession, base: str) -> DataFrame:
    """Rows per action code, null its own value."""
    return A.value_counts(tables.user_log(spark, base), "action_type")


def union_all_at(spark: SparkSession, base: str) -> DataFrame:
    """Labelled and unlabelled pairs in one table, repeated rows kept."""
    return tables.train_pairs(spark, base).select("user_id", "merchant_id").union(tables.test_pairs(spark, base).select("user_id", "merchant_id"))


def share_of_total_at(spark: SparkSession, base: str) -> DataFrame:
    """Share of log rows per action code."""
    return A.with_share_of_total(value_counts_at(spark, base))


def count_distinct_by_key_at(spark: SparkSession, base: str) -> DataFrame:
    """Distinct items per (user, merchant)."""
    log = J.seller_as_merchant(tables.user_log(spark, base))
    return A.count_distinct_by_key(log, ["user_id", "merchant_id"], "item_id", "unique_item_ids")


def count_by_action_at(spark: SparkSession, base: str) -> DataFrame:
    return J.seller_as_merchant(A.count_by_action(tables.user_log(spark, base), ["user_id", "seller_id"]))


# --------------------------------------------------------------------------
# Orderings and rankings
# --------------------------------------------------------------------------


def rank_rows_at(spark: SparkSession, base: str) -> DataFrame:
    """Every item numbered 1, 2, 3, ... by engagement rows descending, then item id."""
    return rank_all(_engagement_per_item(spark, base), "n", ["item_id"]).select("rank", "item_id", "n")


def sort_by_count_at(spark: SparkSession, base: str) -> DataFrame:
    return sort_by_count(_engagement_per_item(spark, base), "n", ["item_id"])


# --------------------------------------------------------------------------
# Scalar functions
# --------------------------------------------------------------------------


def _log_lines(spark: SparkSession, base: str) -> DataFrame:
    return tables.raw_lines(spark, base).where(F.col("file_name").startswith(text.LOG_PREFIX))


def split_field_at(spark: SparkSession, base: str) -> DataFrame:
    """Field 2 (the item) of every log line, as text; null when the line is shorter."""
    return _log_lines(spark, base).select("line_id", field(split_fields(F.col("line")), 2).alias("item_text"))


def regex_full_match_at(spark: SparkSession, base: str) -> DataFrame:
    """Whether field 7 of each log line is exactly one of 1, 2, 3."""
    return _log_lines(spark, base).select(
        "line_id", full_match(field(split_fields(F.col("line")), 7), "[123]").alias("is_engagement_code"))


def format_line_at(spark: SparkSession, base: str) -> DataFrame:
    """Top-item report lines ``{rank}:{item_id},{n}`` with their rank."""
    ranked = reports.top_items_at(spark, base)
    return ranked.select("rank", format_line(F.col("rank"), ":", F.col("item_id"), ",", F.col("n")).alias("line"))


# --------------------------------------------------------------------------
# Writers, each written to a fresh folder and read back
# --------------------------------------------------------------------------


def sink_text_at(spark: SparkSession, base: str) -> DataFrame:
    """Demographics report lines written as text, read back with their position."""
    path = scratch_path(spark, "report-lines")
    sinks.write_lines(reports.demographics_report_lines(reports.buyer_demographics_at(spark, base)), path,
                      ["section", "bucket"])
    return spark.read.text(path).select(F.col("value").alias("line"))


def sink_ranked_report_at(spark: SparkSession, base: str) -> DataFrame:
    """The top-item report written gzip-compressed, read back and parsed into (rank, item_id, n)."""
    path = scratch_path(spark, "top-items-report")
    sinks.write_ranked_report(reports.top_items_at(spark, base), path)
    parts = F.split(F.col("value"), "[:,]")
    return spark.read.text(path).select(
        parts[0].cast("long").alias("rank"), parts[1].cast("long").alias("item_id"), parts[2].cast("long").alias("n"))


def sink_csv_single_at(spark: SparkSession, base: str) -> DataFrame:
    """Pair features written as one CSV file with a header, read back with the feature schema."""
    path = scratch_path(spark, "pair-features-csv")
    pf = features.pair_features_at(spark, base)
    sinks.write_single_csv(pf, path)
    return spark.read.schema(pf.schema).option("header", True).csv(path)


def stage_table_at(spark: SparkSession, base: str) -> DataFrame:
    """The training rows saved as Parquet and read back."""
    return sinks.stage_table(features.training_matrix_at(spark, base), scratch_path(spark, "staged-matrix"))


# --------------------------------------------------------------------------
# Feature packing
# --------------------------------------------------------------------------


def assemble_features(pair_features: DataFrame) -> DataFrame:
    """Complete rows with the ten features packed into an MLlib vector (ids kept, not packed)."""
    complete = FL.drop_null_rows(pair_features)
    assembler = VectorAssembler(inputCols=schemas.FEATURE_COLUMNS, outputCol="vector")
    return assembler.transform(complete).select("user_id", "merchant_id", "label", "vector")


def assemble_features_at(spark: SparkSession, base: str) -> DataFrame:
    """Packed feature vectors, unpacked to arrays so they can be compared."""
    packed = assemble_features(features.pair_features_at(spark, base))
    return packed.select("user_id", "merchant_id", "label", vector_to_array("vector").alias("features"))


def binarize_label_at(spark: SparkSession, base: str) -> DataFrame:
    """The class of each complete labelled row: 1.0 for any non-zero label, else 0.0."""
    complete = FL.drop_null_rows(features.pair_features_at(spark, base))
    return complete.select("user_id", "merchant_id", (F.col("label") != 0).cast("double").alias("label"))


# --------------------------------------------------------------------------
# The same results as DuckDB SQL over tables registered under their names
# --------------------------------------------------------------------------

PROJECT_COLUMNS_SQL = "SELECT user_id, item_id, cat_id, seller_id AS merchant_id, time_stamp, action_type FROM user_log"
FILTER_ENGAGEMENT_SQL = "SELECT * FROM user_log WHERE time_stamp = '1111' AND action_type IN (1, 2, 3)"
FILTER_ACTION_SQL = "SELECT * FROM user_log WHERE time_stamp = '1111' AND action_type = 2"
FILTER_FIELD_COUNT_SQL = """
SELECT line_id, line FROM raw_lines
WHERE starts_with(file_name, 'user_info') AND len(string_split(regexp_replace(line, ',+\\z', ''), ',')) = 3
"""
FILTER_NOT_YOUNG_SQL = """
SELECT * FROM user_info WHERE gender IS NOT NULL AND age_range IS NOT NULL AND age_range NOT IN (1, 2, 3)
"""
FILTER_VALID_PROFILE_SQL = """
SELECT * FROM user_info WHERE age_range IS NOT NULL AND age_range <> 0 AND gender IS NOT NULL AND gender <> 2
"""
DROP_NULL_ROWS_SQL = """
SELECT * FROM user_log WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND cat_id IS NOT NULL
  AND seller_id IS NOT NULL AND brand_id IS NOT NULL AND time_stamp IS NOT NULL AND action_type IS NOT NULL
"""
_PAIR_ACTIONS = """
SELECT user_id, seller_id AS merchant_id,
       count(*) FILTER (WHERE action_type = 0) AS one_clicks, count(*) FILTER (WHERE action_type = 1) AS shopping_carts,
       count(*) FILTER (WHERE action_type = 2) AS purchase_times, count(*) FILTER (WHERE action_type = 3) AS favourite_times
FROM user_log GROUP BY user_id, seller_id
"""
FILL_ZERO_SQL = f"""
SELECT t.user_id, t.merchant_id, t.label,
       CAST(coalesce(c.one_clicks, 0) AS BIGINT) AS one_clicks, CAST(coalesce(c.shopping_carts, 0) AS BIGINT) AS shopping_carts,
       CAST(coalesce(c.purchase_times, 0) AS BIGINT) AS purchase_times,
       CAST(coalesce(c.favourite_times, 0) AS BIGINT) AS favourite_times
FROM train_pairs t LEFT JOIN ({_PAIR_ACTIONS}) c ON t.user_id = c.user_id AND t.merchant_id = c.merchant_id
"""
JOIN_SEMI_SQL = """
SELECT * FROM user_info
WHERE user_id IN (SELECT user_id FROM user_log WHERE time_stamp = '1111' AND action_type = 2)
"""
JOIN_ANTI_SQL = """
SELECT * FROM user_log l
WHERE time_stamp = '1111' AND action_type IN (1, 2, 3)
  AND NOT EXISTS (SELECT 1 FROM user_info i WHERE i.user_id = l.user_id AND i.gender IS NOT NULL
                  AND i.age_range IS NOT NULL AND i.age_range NOT IN (1, 2, 3))
"""
JOIN_LEFT_PROFILE_SQL = """
SELECT t.user_id, t.merchant_id, t.label, i.age_range, i.gender FROM train_pairs t LEFT JOIN user_info i ON t.user_id = i.user_id
"""
JOIN_LEFT_PAIR_SQL = """
SELECT t.user_id, t.merchant_id, t.label, CAST(c.total_logs AS BIGINT) AS total_logs
FROM train_pairs t LEFT JOIN (SELECT user_id, seller_id, count(*) AS total_logs FROM user_log GROUP BY user_id, seller_id) c
  ON t.user_id = c.user_id AND t.merchant_id = c.seller_id
"""
COUNT_BY_KEY_SQL = """
SELECT item_id, CAST(count(*) AS BIGINT) AS n FROM user_log
WHERE time_stamp = '1111' AND action_type IN (1, 2, 3) GROUP BY item_id
"""
DISTINCT_KEYS_SQL = "SELECT DISTINCT user_id FROM user_log WHERE time_stamp = '1111' AND action_type = 2"
COUNT_ALL_SQL = "SELECT CAST(count(*) AS BIGINT) AS n FROM user_log"
UNION_ALL_SQL = "SELECT user_id, merchant_id FROM train_pairs UNION ALL SELECT user_id, merchant_id FROM test_pairs"
VALUE_COUNTS_SQL = "SELECT action_type, CAST(count(*) AS BIGINT) AS n FROM user_log GROUP BY action_type"
SHARE_OF_TOTAL_SQL = """
SELECT action_type, CAST(count(*) AS BIGINT) AS n, CAST(count(*) AS DOUBLE) / (SELECT count(*) FROM user_log) AS ratio
FROM user_log GROUP BY action_type
"""
COUNT_DISTINCT_BY_KEY_SQL = """
SELECT user_id, seller_id AS merchant_id, CAST(count(DISTINCT item_id) AS BIGINT) AS unique_item_ids
FROM user_log GROUP BY user_id, seller_id
"""
COUNT_BY_ACTION_SQL = f"""
SELECT user_id, merchant_id, CAST(one_clicks AS BIGINT) AS one_clicks, CAST(shopping_carts AS BIGINT) AS shopping_carts,
       CAST(purchase_times AS BIGINT) AS purchase_times, CAST(favourite_times AS BIGINT) AS favourite_times
FROM ({_PAIR_ACTIONS})
"""
RANK_ROWS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY n DESC, item_id) AS BIGINT) AS rank, item_id, n FROM ({COUNT_BY_KEY_SQL})
"""
SORT_BY_COUNT_SQL = COUNT_BY_KEY_SQL
SPLIT_FIELD_SQL = """
SELECT line_id, string_split(line, ',')[2] AS item_text FROM raw_lines WHERE starts_with(file_name, 'user_log')
"""
REGEX_FULL_MATCH_SQL = """
SELECT line_id, regexp_full_match(string_split(line, ',')[7], '[123]') AS is_engagement_code
FROM raw_lines WHERE starts_with(file_name, 'user_log')
"""
FORMAT_LINE_SQL = f"""
SELECT rank, CAST(rank AS VARCHAR) || ':' || CAST(item_id AS VARCHAR) || ',' || CAST(n AS VARCHAR) AS line
FROM ({reports.TOP_ITEMS_SQL})
"""
SINK_RANKED_REPORT_SQL = reports.TOP_ITEMS_SQL
SINK_CSV_SINGLE_SQL = features.PAIR_FEATURES_SQL
STAGE_TABLE_SQL = features.TRAINING_MATRIX_SQL
_COMPLETE_FEATURES_SQL = "SELECT * FROM (" + features.PAIR_FEATURES_SQL + ") WHERE " + " AND ".join(
    f"{c} IS NOT NULL" for c in ["user_id", "merchant_id", "label"] + schemas.FEATURE_COLUMNS)
ASSEMBLE_FEATURES_SQL = (
    "SELECT user_id, merchant_id, label, ["
    + ", ".join(f"CAST({c} AS DOUBLE)" for c in schemas.FEATURE_COLUMNS) + "] AS features FROM ("
    + _COMPLETE_FEATURES_SQL + ")"
)
BINARIZE_LABEL_SQL = (
    "SELECT user_id, merchant_id, CASE WHEN label <> 0 THEN 1.0 ELSE 0.0 END::DOUBLE AS label FROM ("
    + _COMPLETE_FEATURES_SQL + ")"
)


"""The ten behavioural and profile features of each user-merchant pair.

Features, in output order: ``age_range``, ``gender`` (from the profile),
``total_logs`` (log rows), ``unique_item_ids``, ``categories`` and
``browse_days`` (distinct items, categories and days), and ``one_clicks``,
``shopping_carts``, ``purchase_times`` and ``favourite_times`` (rows per
action).  Log features cover the whole log, sale day included.

Plan: when the pair list is small enough to broadcast (its distinct keys are
counted first), the log is filtered to those pairs map-side, without a
shuffle.  The kept log rows are aggregated once per (user, merchant) in a
single ``groupBy().agg()`` carrying all eight log features, so the log is
scanned once.  Spark expands the three distinct counts and aggregates them
partially in every map task, so a hot pair, merchant or user is collapsed
before the shuffle.  The per-pair result has one row per key, so the
following join to the pair list cannot be skewed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salelens.operators.aggregates import action_count_exprs
from salelens.operators.filters import drop_null_rows, fill_zero
from salelens.operators.joins import PAIR_KEYS, join_left_pair, join_left_profile, restrict_to_keys
from salelens.schemas import FEATURE_COLUMNS
from salelens.sources import tables

LOG_FEATURES = FEATURE_COLUMNS[2:]
ACTION_FEATURES = ["one_clicks", "shopping_carts", "purchase_times", "favourite_times"]
# Features that are 0, not null, when a pair has no log rows.
ZERO_WHEN_NO_LOG = ["categories"] + ACTION_FEATURES


def pair_log_features(log: DataFrame) -> DataFrame:
    """The eight log features of every (user, merchant) pair with log rows."""
    return log.groupBy("user_id", F.col("seller_id").alias("merchant_id")).agg(
        F.count(F.lit(1)).alias("total_logs"),
        F.count_distinct("item_id").alias("unique_item_ids"),
        F.count_distinct("cat_id").alias("categories"),
        F.count_distinct("time_stamp").alias("browse_days"),
        *action_count_exprs(),
    )


def pair_features(train: DataFrame, log: DataFrame, info: DataFrame) -> DataFrame:
    """Features of every labelled pair.

    Rows with a null in any column are dropped from all three tables first.
    A user with k complete profile rows gives k rows; with none, the profile
    fields are null.  Pairs without log rows get null ``total_logs``,
    ``unique_item_ids`` and ``browse_days`` and 0 for the other five.
    """
    complete_train = drop_null_rows(train)
    kept = restrict_to_keys(drop_null_rows(log).withColumnRenamed("seller_id", "merchant_id"), complete_train,
                            PAIR_KEYS).withColumnRenamed("merchant_id", "seller_id")
    return assemble_pair_features(complete_train, info, pair_log_features(kept))


def assemble_pair_features(train: DataFrame, info: DataFrame, log_features: DataFrame) -> DataFrame:
    """Join complete train and profile rows with per-pair log features and fill the count gaps."""
    pairs = join_left_profile(drop_null_rows(train), drop_null_rows(info))
    joined = join_left_pair(pairs, log_features)
    return fill_zero(joined, ZERO_WHEN_NO_LOG).select("user_id", "merchant_id", "label", *FEATURE_COLUMNS)


def pair_features_at(spark: SparkSession, base: str) -> DataFrame:
    return pair_features(tables.train_pairs(spark, base), tables.user_log(spark, base), tables.user_info(spark, base))


def agreed_complete_profile(info: DataFrame) -> DataFrame:
    """Per user, the profile of its complete rows when they are all identical; else 0 and 2 (unknown)."""
    complete = drop_null_rows(info)
    agreed = (F.min("age_range") == F.max("age_range")) & (F.min("gender") == F.max("gender"))
    return complete.groupBy("user_id").agg(
        F.when(agreed, F.min("age_range")).otherwise(F.lit(0)).alias("age_range"),
        F.when(agreed, F.min("gender")).otherwise(F.lit(2)).alias("gender"),
    )


def scoring_features(test: DataFrame, log: DataFrame, info: DataFrame) -> DataFrame:
    """Features of every distinct pair to score, with every gap filled so no pair is dropped."""
    pairs = test.select(*PAIR_KEYS).distinct()
    with_profile = pairs.join(agreed_complete_profile(info), "user_id", "left")
    kept = restrict_to_keys(drop_null_rows(log).withColumnRenamed("seller_id", "merchant_id"), pairs,
                            PAIR_KEYS).withColumnRenamed("merchant_id", "seller_id")
    joined = join_left_pair(with_profile, pair_log_features(kept))
    filled = joined.fillna(0, subset=LOG_FEATURES).fillna({"age_range": 0, "gender": 2})
    return filled.select("user_id", "merchant_id", *FEATURE_COLUMNS)


def scoring_features_at(spark: SparkSession, base: str) -> DataFrame:
    return scoring_features(tables.test_pairs(spark, base), tables.user_log(spark, base), tables.user_info(spark, base))


def training_matrix(features: DataFrame) -> DataFrame:
    """Complete feature rows with a binary double label and a ten-value double array.

    Any non-zero label is positive.
    """
    complete = drop_null_rows(features)
    return complete.select(
        "user_id", "merchant_id",
        (F.col("label") != 0).cast("double").alias("label"),
        F.array(*[F.col(c).cast("double") for c in FEATURE_COLUMNS]).alias("features"),
    )


def training_matrix_at(spark: SparkSession, base: str) -> DataFrame:
    return training_matrix(pair_features_at(spark, base))


def feature_summary_stats(features: DataFrame) -> DataFrame:
    """Per feature: rows, nulls, and min, max and mean of the non-null values."""
    rows = F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).cast("long").alias("value")) for c in FEATURE_COLUMNS
    ])
    return features.select(F.inline(rows)).groupBy("feature").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("value").isNull()).alias("n_null"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.avg("value").alias("mean_value"),
    )


def feature_summary_stats_at(spark: SparkSession, base: str) -> DataFrame:
    return feature_summary_stats(pair_features_at(spark, base))


PAIR_FEATURES_SQL = """
WITH t AS (SELECT * FROM train_pairs WHERE user_id IS NOT NULL AND merchant_id IS NOT NULL AND label IS NOT NULL),
i AS (SELECT * FROM user_info WHERE user_id IS NOT NULL AND age_range IS NOT NULL AND gender IS NOT NULL),
l AS (SELECT * FROM user_log WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND cat_id IS NOT NULL
        AND seller_id IS NOT NULL AND brand_id IS NOT NULL AND time_stamp IS NOT NULL AND action_type IS NOT NULL),
f AS (
  SELECT user_id, seller_id AS merchant_id, count(*) AS total_logs, count(DISTINCT item_id) AS unique_item_ids,
         count(DISTINCT cat_id) AS categories, count(DISTINCT time_stamp) AS browse_days,
         count(*) FILTER (WHERE action_type = 0) AS one_clicks, count(*) FILTER (WHERE action_type = 1) AS shopping_carts,
         count(*) FILTER (WHERE action_type = 2) AS purchase_times, count(*) FILTER (WHERE action_type = 3) AS favourite_times
  FROM l GROUP BY user_id, seller_id
)
SELECT t.user_id, t.merchant_id, t.label, i.age_range, i.gender,
       CAST(f.total_logs AS BIGINT) AS total_logs, CAST(f.unique_item_ids AS BIGINT) AS unique_item_ids,
       CAST(coalesce(f.categories, 0) AS BIGINT) AS categories, CAST(f.browse_days AS BIGINT) AS browse_days,
       CAST(coalesce(f.one_clicks, 0) AS BIGINT) AS one_clicks, CAST(coalesce(f.shopping_carts, 0) AS BIGINT) AS shopping_carts,
       CAST(coalesce(f.purchase_times, 0) AS BIGINT) AS purchase_times,
       CAST(coalesce(f.favourite_times, 0) AS BIGINT) AS favourite_times
FROM t LEFT JOIN i ON t.user_id = i.user_id
LEFT JOIN f ON t.user_id = f.user_id AND t.merchant_id = f.merchant_id
"""

SCORING_FEATURES_SQL = """
WITH p AS (SELECT DISTINCT user_id, merchant_id FROM test_pairs),
i AS (
  SELECT user_id,
         CASE WHEN count(DISTINCT (age_range, gender)) = 1 THEN min(age_range) ELSE 0 END AS age_range,
         CASE WHEN count(DISTINCT (age_range, gender)) = 1 THEN min(gender) ELSE 2 END AS gender
  FROM user_info WHERE user_id IS NOT NULL AND age_range IS NOT NULL AND gender IS NOT NULL GROUP BY user_id
),
l AS (SELECT * FROM user_log WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND cat_id IS NOT NULL
        AND seller_id IS NOT NULL AND brand_id IS NOT NULL AND time_stamp IS NOT NULL AND action_type IS NOT NULL),
f AS (
  SELECT user_id, seller_id AS merchant_id, count(*) AS total_logs, count(DISTINCT item_id) AS unique_item_ids,
         count(DISTINCT cat_id) AS categories, count(DISTINCT time_stamp) AS browse_days,
         count(*) FILTER (WHERE action_type = 0) AS one_clicks, count(*) FILTER (WHERE action_type = 1) AS shopping_carts,
         count(*) FILTER (WHERE action_type = 2) AS purchase_times, count(*) FILTER (WHERE action_type = 3) AS favourite_times
  FROM l GROUP BY user_id, seller_id
)
SELECT p.user_id, p.merchant_id, CAST(coalesce(i.age_range, 0) AS INTEGER) AS age_range,
       CAST(coalesce(i.gender, 2) AS INTEGER) AS gender,
       CAST(coalesce(f.total_logs, 0) AS BIGINT) AS total_logs, CAST(coalesce(f.unique_item_ids, 0) AS BIGINT) AS unique_item_ids,
       CAST(coalesce(f.categories, 0) AS BIGINT) AS categories, CAST(coalesce(f.browse_days, 0) AS BIGINT) AS browse_days,
       CAST(coalesce(f.one_clicks, 0) AS BIGINT) AS one_clicks, CAST(coalesce(f.shopping_carts, 0) AS BIGINT) AS shopping_carts,
       CAST(coalesce(f.purchase_times, 0) AS BIGINT) AS purchase_times,
       CAST(coalesce(f.favourite_times, 0) AS BIGINT) AS favourite_times
FROM p LEFT JOIN i ON p.user_id = i.user_id
LEFT JOIN f ON p.user_id = f.user_id AND p.merchant_id = f.merchant_id
"""

_COMPLETE_FEATURES = "SELECT * FROM (" + PAIR_FEATURES_SQL + ") WHERE " + " AND ".join(
    f"{c} IS NOT NULL" for c in ["user_id", "merchant_id", "label"] + FEATURE_COLUMNS)

TRAINING_MATRIX_SQL = (
    "SELECT user_id, merchant_id, CASE WHEN label <> 0 THEN 1.0 ELSE 0.0 END::DOUBLE AS label, "
    "[" + ", ".join(f"CAST({c} AS DOUBLE)" for c in FEATURE_COLUMNS) + "] AS features FROM ("
    + _COMPLETE_FEATURES + ")"
)

FEATURE_SUMMARY_STATS_SQL = "WITH pf AS (" + PAIR_FEATURES_SQL + ")\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS feature, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS n_null, "
    f"CAST(min({c}) AS BIGINT) AS min_value, CAST(max({c}) AS BIGINT) AS max_value, avg({c})::DOUBLE AS mean_value FROM pf"
    for c in FEATURE_COLUMNS
)

"""Data-quality checks, profile cleaning and label statistics.

The check tables have exactly one row per check, so a run can be stopped or
flagged on them before the reports.  Each check family is a single
aggregation; families are stacked with ``unionByName``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salelens.functions.columns import is_real_mmdd, ratio
from salelens.schemas import SALE_DAY, SPAN_START
from salelens.sources import tables


def _stack(counts: DataFrame, names: list[str], key: str = "check", value: str = "n") -> DataFrame:
    """Turn a one-row table of counts into one (name, count) row per column."""
    pairs = ", ".join(f"'{n}', CAST(`{n}` AS BIGINT)" for n in names)
    return counts.selectExpr(f"stack({len(names)}, {pairs}) AS (`{key}`, `{value}`)")


# --------------------------------------------------------------------------
# Log checks
# --------------------------------------------------------------------------


def validate_user_log(log: DataFrame, span_start: str = SPAN_START, span_end: str = SALE_DAY) -> DataFrame:
    """Rows breaking each log rule: null brand/action, bad action or day, outside the span,
    items with conflicting merchant or category, and repeated rows.

    One scan: the log is first reduced to its distinct rows with their copy
    counts (partial aggregation collapses repeats map-side), then to one row
    per item, and every check is a sum weighted by the copy counts.
    """
    real_day = is_real_mmdd(F.col("time_stamp"))
    copies = log.groupBy(*log.columns).agg(F.count(F.lit(1)).alias("copies"))

    def weighted(cond) -> Column:
        return F.sum(F.when(cond, F.col("copies")).otherwise(F.lit(0)))

    per_item = copies.groupBy("item_id").agg(
        F.sum("copies").alias("rows"),
        ((F.min("seller_id") < F.max("seller_id")) | (F.min("cat_id") < F.max("cat_id"))).alias("conflict"),
        weighted(F.col("brand_id").isNull()).alias("null_brand"),
        weighted(F.col("action_type").isNull()).alias("null_action"),
        weighted(F.col("action_type").isNotNull() & ~F.col("action_type").between(0, 3)).alias("bad_action"),
        weighted(~real_day).alias("bad_day"),
        weighted(real_day & ((F.col("time_stamp") < span_start) | (F.col("time_stamp") > span_end))).alias("outside_span"),
        F.sum(F.col("copies") - 1).alias("repeated_row"),
    )
    checks = ["null_brand", "null_action", "bad_action", "bad_day", "outside_span"]
    totals = per_item.agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in checks],
        F.coalesce(F.sum(F.when(F.col("conflict"), F.col("rows"))), F.lit(0)).alias("item_conflict"),
        F.coalesce(F.sum("repeated_row"), F.lit(0)).alias("repeated_row"),
    )
    return _stack(totals, checks + ["item_conflict", "repeated_row"], value="n_rows")


def validate_user_log_at(spark: SparkSession, base: str) -> DataFrame:
    return validate_user_log(tables.user_log(spark, base))


VALIDATE_USER_LOG_SQL = """
WITH d AS (
  SELECT *, regexp_full_match(time_stamp, '[0-9]{4}')
            AND TRY_CAST('2000-' || substr(time_stamp, 1, 2) || '-' || substr(time_stamp, 3, 2) AS DATE) IS NOT NULL
            AS real_day
  FROM user_log
), items AS (
  SELECT item_id, count(*) AS rows, count(DISTINCT seller_id) > 1 OR count(DISTINCT cat_id) > 1 AS conflict
  FROM user_log GROUP BY item_id
), copies AS (
  SELECT count(*) AS c FROM user_log
  GROUP BY user_id, item_id, cat_id, seller_id, brand_id, time_stamp, action_type
)
SELECT 'null_brand' AS "check", CAST(count(*) FILTER (WHERE brand_id IS NULL) AS BIGINT) AS n_rows FROM d
UNION ALL SELECT 'null_action', CAST(count(*) FILTER (WHERE action_type IS NULL) AS BIGINT) FROM d
UNION ALL SELECT 'bad_action', CAST(count(*) FILTER (WHERE action_type NOT BETWEEN 0 AND 3) AS BIGINT) FROM d
UNION ALL SELECT 'bad_day', CAST(count(*) FILTER (WHERE NOT coalesce(real_day, false)) AS BIGINT) FROM d
UNION ALL SELECT 'outside_span', CAST(count(*) FILTER (WHERE real_day AND (time_stamp < '0511' OR time_stamp > '1111')) AS BIGINT) FROM d
UNION ALL SELECT 'item_conflict', CAST(coalesce(sum(rows) FILTER (WHERE conflict), 0) AS BIGINT) FROM items
UNION ALL SELECT 'repeated_row', CAST(coalesce(sum(c - 1), 0) AS BIGINT) FROM copies
"""

# --------------------------------------------------------------------------
# Pair checks
# --------------------------------------------------------------------------


def _log_pairs_of(pairs: DataFrame, log: DataFrame) -> DataFrame:
    """Distinct log (user, merchant) pairs among ``pairs``.

    The log is cut to the listed pairs map-side when the list is small enough
    to broadcast, and reduced to distinct pairs with partial aggregation, so a
    hot pair never reaches a join as raw rows.
    """
    from salelens.operators.joins import restrict_to_keys

    keys = ["user_id", "merchant_id"]
    return restrict_to_keys(log.select("user_id", F.col("seller_id").alias("merchant_id")), pairs, keys).distinct()


def _distinct_pairs_without_log(pairs: DataFrame, log_pairs: DataFrame) -> DataFrame:
    """Distinct pairs with no log row for that user and merchant."""
    distinct_pairs = pairs.select("user_id", "merchant_id").distinct()
    return distinct_pairs.join(log_pairs, ["user_id", "merchant_id"], "left_anti").agg(F.count(F.lit(1)).alias("n"))


def _distinct_users_without_profile(pairs: DataFrame, info: DataFrame) -> DataFrame:
    users = pairs.select("user_id").distinct()
    return users.join(info.select("user_id"), "user_id", "left_anti").agg(F.count(F.lit(1)).alias("n"))


def validate_pairs(train: DataFrame, test: DataFrame, log: DataFrame, info: DataFrame) -> DataFrame:
    """Problems in the pair tables that affect training and scoring, one row per check."""
    train_counts = train.agg(
        F.count_if(F.col("label").isNull()).alias("train_null_label"),
        F.count_if(F.col("label").isNotNull() & ~F.col("label").isin(0, 1)).alias("train_bad_label"),
        (F.count(F.lit(1)) - F.count_distinct("user_id", "merchant_id")).alias("train_repeated_rows"),
    )
    test_counts = test.agg(
        (F.count(F.lit(1)) - F.count_distinct("user_id", "merchant_id")).alias("test_repeated_rows"))
    both_pairs = (
        train.select("user_id", "merchant_id").distinct()
        .join(test.select("user_id", "merchant_id").distinct(), ["user_id", "merchant_id"], "left_semi")
        .agg(F.count(F.lit(1)).alias("pair_in_both"))
    )
    both_users = (
        train.select("user_id").distinct().join(test.select("user_id").distinct(), "user_id", "left_semi")
        .agg(F.count(F.lit(1)).alias("user_in_both"))
    )

    def named(df: DataFrame, name: str) -> DataFrame:
        return df.select(F.lit(name).alias("check"), F.col("n").cast("long").alias("n"))

    listed = train.select("user_id", "merchant_id").unionByName(test.select("user_id", "merchant_id"))
    log_pairs = _log_pairs_of(listed, log)

    return (
        _stack(train_counts, ["train_null_label", "train_bad_label", "train_repeated_rows"])
        .unionByName(_stack(test_counts, ["test_repeated_rows"]))
        .unionByName(_stack(both_pairs, ["pair_in_both"]))
        .unionByName(_stack(both_users, ["user_in_both"]))
        .unionByName(named(_distinct_pairs_without_log(train, log_pairs), "train_pair_no_log"))
        .unionByName(named(_distinct_pairs_without_log(test, log_pairs), "test_pair_no_log"))
        .unionByName(named(_distinct_users_without_profile(train, info), "train_user_no_profile"))
        .unionByName(named(_distinct_users_without_profile(test, info), "test_user_no_profile"))
    )


def validate_pairs_at(spark: SparkSession, base: str) -> DataFrame:
    return validate_pairs(tables.train_pairs(spark, base), tables.test_pairs(spark, base),
                          tables.user_log(spark, base), tables.user_info(spark, base))


VALIDATE_PAIRS_SQL = """
WITH tp AS (SELECT DISTINCT user_id, merchant_id FROM train_pairs),
sp AS (SELECT DISTINCT user_id, merchant_id FROM test_pairs),
lp AS (SELECT DISTINCT user_id, seller_id AS merchant_id FROM user_log),
iu AS (SELECT DISTINCT user_id FROM user_info)
SELECT 'train_null_label' AS "check", CAST(count(*) FILTER (WHERE label IS NULL) AS BIGINT) AS n FROM train_pairs
UNION ALL SELECT 'train_bad_label', CAST(count(*) FILTER (WHERE label NOT IN (0, 1)) AS BIGINT) FROM train_pairs
UNION ALL SELECT 'train_repeated_rows', CAST((SELECT count(*) FROM train_pairs) - (SELECT count(*) FROM tp) AS BIGINT)
UNION ALL SELECT 'test_repeated_rows', CAST((SELECT count(*) FROM test_pairs) - (SELECT count(*) FROM sp) AS BIGINT)
UNION ALL SELECT 'pair_in_both', CAST(count(*) AS BIGINT) FROM (SELECT * FROM tp INTERSECT SELECT * FROM sp)
UNION ALL SELECT 'user_in_both', CAST(count(*) AS BIGINT)
  FROM (SELECT user_id FROM tp INTERSECT SELECT user_id FROM sp)
UNION ALL SELECT 'train_pair_no_log', CAST(count(*) AS BIGINT) FROM (SELECT * FROM tp EXCEPT SELECT * FROM lp)
UNION ALL SELECT 'test_pair_no_log', CAST(count(*) AS BIGINT) FROM (SELECT * FROM sp EXCEPT SELECT * FROM lp)
UNION ALL SELECT 'train_user_no_profile', CAST(count(*) AS BIGINT)
  FROM (SELECT DISTINCT user_id FROM tp EXCEPT SELECT user_id FROM iu)
UNION ALL SELECT 'test_user_no_profile', CAST(count(*) AS BIGINT)
  FROM (SELECT DISTINCT user_id FROM sp EXCEPT SELECT user_id FROM iu)
"""

# --------------------------------------------------------------------------
# Profiles
# --------------------------------------------------------------------------


def profile_validity_counts(info: DataFrame) -> DataFrame:
    """Profile rows by how usable their age band and gender are."""
    age = F.col("age_range")
    gender = F.col("gender")
    age_state = (F.when(age.isNull(), "null").when(age == 0, "unknown")
                 .when(age.isin(1, 2, 3), "young").otherwise("other"))
    gender_state = F.when(gender.isNull(), "null").when(gender == 2, "unknown").otherwise("known")
    return info.groupBy(age_state.alias("age_state"), gender_state.alias("gender_state")).agg(
        F.count(F.lit(1)).alias("n"))


def profile_validity_counts_at(spark: SparkSession, base: str) -> DataFrame:
    return profile_validity_counts(tables.user_info(spark, base))


PROFILE_VALIDITY_COUNTS_SQL = """
SELECT CASE WHEN age_range IS NULL THEN 'null' WHEN age_range = 0 THEN 'unknown'
            WHEN age_range IN (1, 2, 3) THEN 'young' ELSE 'other' END AS age_state,
       CASE WHEN gender IS NULL THEN 'null' WHEN gender = 2 THEN 'unknown' ELSE 'known' END AS gender_state,
       CAST(count(*) AS BIGINT) AS n
FROM user_info GROUP BY 1, 2
"""


def _sole_value(c: str) -> Column:
    """The only distinct non-null value of ``c`` in the group, else null."""
    return F.when(F.min(c) == F.max(c), F.min(c))


def dedupe_user_info(info: DataFrame) -> DataFrame:
    """One profile row per user: each field keeps its only distinct non-null value, else null."""
    return info.groupBy("user_id").agg(
        _sole_value("age_range").alias("age_range"),
        _sole_value("gender").alias("gender"),
        F.count(F.lit(1)).alias("n_rows"),
        ((F.min("age_range") != F.max("age_range")) | (F.min("gender") != F.max("gender"))).alias("_c"),
    ).select("user_id", "age_range", "gender", "n_rows", F.coalesce(F.col("_c"), F.lit(False)).alias("conflict"))


def dedupe_user_info_at(spark: SparkSession, base: str) -> DataFrame:
    return dedupe_user_info(tables.user_info(spark, base))


DEDUPE_USER_INFO_SQL = """
SELECT user_id,
       CASE WHEN count(DISTINCT age_range) = 1 THEN min(age_range) END AS age_range,
       CASE WHEN count(DISTINCT gender) = 1 THEN min(gender) END AS gender,
       CAST(count(*) AS BIGINT) AS n_rows,
       count(DISTINCT age_range) > 1 OR count(DISTINCT gender) > 1 AS conflict
FROM user_info GROUP BY user_id
"""


def agreed_profile(info: DataFrame) -> DataFrame:
    """Per user, each field's value when all the user's rows hold the same non-null value, else null."""
    def agreed(c: str) -> Column:
        return F.when((F.count(F.lit(1)) == F.count(c)) & (F.min(c) == F.max(c)), F.min(c))

    return info.groupBy("user_id").agg(agreed("gender").alias("gender"), agreed("age_range").alias("age_range"))


# --------------------------------------------------------------------------
# Labels
# --------------------------------------------------------------------------


def label_balance(train: DataFrame) -> DataFrame:
    """Labelled pairs per label value (null its own value), with distinct pairs and share of rows."""
    counts = train.groupBy("label").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("user_id", "merchant_id").alias("n_distinct_pairs"),
    )
    from salelens.operators.aggregates import with_share_of_total

    return with_share_of_total(counts, "n_rows", name="share").select("label", "n_rows", "n_distinct_pairs", "share")


def label_balance_at(spark: SparkSession, base: str) -> DataFrame:
    return label_balance(tables.train_pairs(spark, base))


LABEL_BALANCE_SQL = """
SELECT label, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(DISTINCT (user_id, merchant_id)) AS BIGINT) AS n_distinct_pairs,
       CAST(count(*) AS DOUBLE) / (SELECT count(*) FROM train_pairs) AS share
FROM train_pairs GROUP BY label
"""


def merchant_repeat_rate(train: DataFrame) -> DataFrame:
    """Per merchant: labelled pairs, repeat buyers among them and their share."""
    return (
        train.where(F.col("label").isNotNull())
        .groupBy("merchant_id")
        .agg(F.count(F.lit(1)).alias("n_pairs"), F.count_if(F.col("label") != 0).alias("n_positive"))
        .withColumn("rate", ratio("n_positive", "n_pairs"))
    )


def merchant_repeat_rate_at(spark: SparkSession, base: str) -> DataFrame:
    return merchant_repeat_rate(tables.train_pairs(spark, base))


MERCHANT_REPEAT_RATE_SQL = """
SELECT merchant_id, CAST(count(*) AS BIGINT) AS n_pairs, CAST(count(*) FILTER (WHERE label <> 0) AS BIGINT) AS n_positive,
       CAST(count(*) FILTER (WHERE label <> 0) AS DOUBLE) / count(*) AS rate
FROM train_pairs WHERE label IS NOT NULL GROUP BY merchant_id
"""


def label_rate_by_demographic(train: DataFrame, info: DataFrame) -> DataFrame:
    """Repeat-buyer rate of labelled pairs by the user's agreed gender and by agreed age band."""
    labelled = train.where(F.col("label").isNotNull()).select("user_id", "label")
    joined = labelled.join(agreed_profile(info), "user_id", "left")
    dims = F.array(
        F.struct(F.lit("gender").alias("dimension"), F.col("gender").alias("bucket")),
        F.struct(F.lit("age_range").alias("dimension"), F.col("age_range").alias("bucket")),
    )
    rows = joined.select("label", F.inline(dims))
    return (
        rows.groupBy("dimension", "bucket")
        .agg(F.count(F.lit(1)).alias("n_pairs"), F.count_if(F.col("label") != 0).alias("n_positive"))
        .withColumn("rate", ratio("n_positive", "n_pairs"))
    )


def label_rate_by_demographic_at(spark: SparkSession, base: str) -> DataFrame:
    return label_rate_by_demographic(tables.train_pairs(spark, base), tables.user_info(spark, base))


LABEL_RATE_BY_DEMOGRAPHIC_SQL = """
WITH prof AS (
  SELECT user_id,
         CASE WHEN count(*) = count(gender) AND min(gender) = max(gender) THEN min(gender) END AS gender,
         CASE WHEN count(*) = count(age_range) AND min(age_range) = max(age_range) THEN min(age_range) END AS age_range
  FROM user_info GROUP BY user_id
), j AS (
  SELECT t.label, p.gender, p.age_range FROM train_pairs t LEFT JOIN prof p ON t.user_id = p.user_id
  WHERE t.label IS NOT NULL
), rows AS (
  SELECT 'gender' AS dimension, gender AS bucket, label FROM j
  UNION ALL SELECT 'age_range', age_range, label FROM j
)
SELECT dimension, CAST(bucket AS INTEGER) AS bucket, CAST(count(*) AS BIGINT) AS n_pairs,
       CAST(count(*) FILTER (WHERE label <> 0) AS BIGINT) AS n_positive,
       CAST(count(*) FILTER (WHERE label <> 0) AS DOUBLE) / count(*) AS rate
FROM rows GROUP BY dimension, bucket
"""

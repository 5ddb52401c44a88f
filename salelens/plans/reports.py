"""Sale-day rankings and buyer demographics.

Each job is a function of DataFrames, plus a ``*_at(spark, base)`` form that
reads the tables of a data set folder.  The ``*_SQL`` constants state the same
results as DuckDB SQL over tables registered under their names; the tests
compare both.

Plans, in short:

* rankings count per key with partial aggregation (a hot merchant or item is
  collapsed in every map task), then cut with ``TakeOrderedAndProject``;
* the young-user ranking counts the exclusion list and broadcasts it when it
  is small (rows are filtered map-side); a larger list is joined to the
  engagement already summed per (user, merchant), so a hot user reaches the
  shuffle as one row per task;
* demographics dedupe buyers with a partial ``distinct`` and semi-join the
  profiles, so repeated buyer rows never multiply profile rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salelens.functions.columns import ratio
from salelens.operators.aggregates import count_by_key, with_share_of_total
from salelens.operators.filters import (
    filter_action,
    filter_engagement,
    filter_not_young,
    filter_valid_profile,
    filter_young,
)
from salelens.operators.joins import filter_by_key_set, join_semi
from salelens.operators.ranking import top_k, top_k_per_group
from salelens.schemas import ENGAGEMENT_ACTIONS, PURCHASE, SALE_DAY
from salelens.sources import tables

# --------------------------------------------------------------------------
# Rankings
# --------------------------------------------------------------------------


def top_items(log: DataFrame, day: str = SALE_DAY, k: int = 100, actions=ENGAGEMENT_ACTIONS) -> DataFrame:
    """The k items with the most cart, purchase and favourite rows on ``day``."""
    counts = count_by_key(filter_engagement(log, day, actions).select("item_id"), ["item_id"])
    return top_k(counts, k, "n", ["item_id"]).select("rank", "item_id", "n")


def top_items_at(spark: SparkSession, base: str) -> DataFrame:
    return top_items(tables.user_log(spark, base))


TOP_ITEMS_SQL = """
SELECT CAST(rank AS BIGINT) AS rank, item_id, CAST(n AS BIGINT) AS n
FROM (
  SELECT row_number() OVER (ORDER BY n DESC, item_id) AS rank, item_id, n
  FROM (SELECT item_id, count(*) AS n FROM user_log
        WHERE time_stamp = '1111' AND action_type IN (1, 2, 3) GROUP BY item_id)
)
WHERE rank <= 100
"""


def _engagement_per_user_merchant(log: DataFrame, day: str) -> DataFrame:
    """Engagement rows summed per (user, merchant) before any join."""
    return (
        filter_engagement(log, day)
        .groupBy("user_id", "seller_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def _rank_merchants(per_pair: DataFrame, k: int) -> DataFrame:
    counts = per_pair.groupBy(F.col("seller_id").alias("merchant_id")).agg(F.sum("n").cast("long").alias("n"))
    return top_k(counts, k, "n", ["merchant_id"]).select("rank", "merchant_id", "n")


def top_merchants_young(log: DataFrame, info: DataFrame, day: str = SALE_DAY, k: int = 100, strict: bool = False) -> DataFrame:
    """The k merchants with the most sale-day engagement by young users.

    By default a user is young unless a profile row says otherwise: users
    with a present gender and a present age other than 1, 2 or 3 are
    excluded, and everyone else counts, including users with no profile or a
    missing field.  ``strict=True`` keeps only users with a profile row
    saying age 1, 2 or 3.
    """
    per_pair = _engagement_per_user_merchant(log, day)
    users = filter_young(info) if strict else filter_not_young(info)
    kept = filter_by_key_set(per_pair, users, ["user_id"], keep=strict)
    return _rank_merchants(kept, k)


def top_merchants_young_at(spark: SparkSession, base: str) -> DataFrame:
    return top_merchants_young(tables.user_log(spark, base), tables.user_info(spark, base))


def top_merchants_young_strict_at(spark: SparkSession, base: str) -> DataFrame:
    return top_merchants_young(tables.user_log(spark, base), tables.user_info(spark, base), strict=True)


TOP_MERCHANTS_YOUNG_SQL = """
WITH excluded AS (
  SELECT DISTINCT user_id FROM user_info
  WHERE gender IS NOT NULL AND age_range IS NOT NULL AND age_range NOT IN (1, 2, 3)
), counts AS (
  SELECT seller_id AS merchant_id, count(*) AS n FROM user_log l
  WHERE time_stamp = '1111' AND action_type IN (1, 2, 3)
    AND NOT EXISTS (SELECT 1 FROM excluded e WHERE e.user_id = l.user_id)
  GROUP BY seller_id
)
SELECT CAST(rank AS BIGINT) AS rank, merchant_id, CAST(n AS BIGINT) AS n
FROM (SELECT row_number() OVER (ORDER BY n DESC, merchant_id) AS rank, merchant_id, n FROM counts)
WHERE rank <= 100
"""

TOP_MERCHANTS_YOUNG_STRICT_SQL = """
WITH young AS (SELECT DISTINCT user_id FROM user_info WHERE age_range IN (1, 2, 3)),
counts AS (
  SELECT seller_id AS merchant_id, count(*) AS n FROM user_log l
  WHERE time_stamp = '1111' AND action_type IN (1, 2, 3)
    AND EXISTS (SELECT 1 FROM young y WHERE y.user_id = l.user_id)
  GROUP BY seller_id
)
SELECT CAST(rank AS BIGINT) AS rank, merchant_id, CAST(n AS BIGINT) AS n
FROM (SELECT row_number() OVER (ORDER BY n DESC, merchant_id) AS rank, merchant_id, n FROM counts)
WHERE rank <= 100
"""


def top_brands(log: DataFrame, day: str = SALE_DAY, k: int = 100) -> DataFrame:
    """The k brands with the most engagement rows on ``day``; rows without a brand are left out."""
    rows = filter_engagement(log, day).where(F.col("brand_id").isNotNull()).select("brand_id")
    return top_k(count_by_key(rows, ["brand_id"]), k, "n", ["brand_id"]).select("rank", "brand_id", "n")


def top_brands_at(spark: SparkSession, base: str) -> DataFrame:
    return top_brands(tables.user_log(spark, base))


TOP_BRANDS_SQL = """
SELECT CAST(rank AS BIGINT) AS rank, brand_id, CAST(n AS BIGINT) AS n
FROM (
  SELECT row_number() OVER (ORDER BY n DESC, brand_id) AS rank, brand_id, n
  FROM (SELECT brand_id, count(*) AS n FROM user_log
        WHERE time_stamp = '1111' AND action_type IN (1, 2, 3) AND brand_id IS NOT NULL
        GROUP BY brand_id)
)
WHERE rank <= 100
"""


def top_items_per_category(log: DataFrame, day: str = SALE_DAY, k: int = 10) -> DataFrame:
    """For every category, its k items with the most engagement rows on ``day``."""
    counts = count_by_key(filter_engagement(log, day).select("cat_id", "item_id"), ["cat_id", "item_id"])
    return top_k_per_group(counts, ["cat_id"], k, "n", ["item_id"]).select("cat_id", "rank", "item_id", "n")


def top_items_per_category_at(spark: SparkSession, base: str) -> DataFrame:
    return top_items_per_category(tables.user_log(spark, base))


TOP_ITEMS_PER_CATEGORY_SQL = """
SELECT cat_id, CAST(rank AS BIGINT) AS rank, item_id, CAST(n AS BIGINT) AS n
FROM (
  SELECT cat_id, item_id, n, row_number() OVER (PARTITION BY cat_id ORDER BY n DESC, item_id) AS rank
  FROM (SELECT cat_id, item_id, count(*) AS n FROM user_log
        WHERE time_stamp = '1111' AND action_type IN (1, 2, 3) GROUP BY cat_id, item_id)
)
WHERE rank <= 10
"""


def top_items_by_action(log: DataFrame, day: str = SALE_DAY, k: int = 100) -> DataFrame:
    """For each of cart, purchase and favourite, the k items with the most such rows on ``day``."""
    counts = count_by_key(filter_engagement(log, day).select("action_type", "item_id"), ["action_type", "item_id"])
    return top_k_per_group(counts, ["action_type"], k, "n", ["item_id"]).select("action_type", "rank", "item_id", "n")


def top_items_by_action_at(spark: SparkSession, base: str) -> DataFrame:
    return top_items_by_action(tables.user_log(spark, base))


TOP_ITEMS_BY_ACTION_SQL = """
SELECT action_type, CAST(rank AS BIGINT) AS rank, item_id, CAST(n AS BIGINT) AS n
FROM (
  SELECT action_type, item_id, n, row_number() OVER (PARTITION BY action_type ORDER BY n DESC, item_id) AS rank
  FROM (SELECT action_type, item_id, count(*) AS n FROM user_log
        WHERE time_stamp = '1111' AND action_type IN (1, 2, 3) GROUP BY action_type, item_id)
)
WHERE rank <= 100
"""


def merchant_daily_rank(log: DataFrame, k: int = 10) -> DataFrame:
    """For every day, the k merchants with the most purchase rows."""
    rows = filter_action(log, PURCHASE).select("time_stamp", F.col("seller_id").alias("merchant_id"))
    counts = count_by_key(rows, ["time_stamp", "merchant_id"])
    return top_k_per_group(counts, ["time_stamp"], k, "n", ["merchant_id"]).select("time_stamp", "rank", "merchant_id", "n")


def merchant_daily_rank_at(spark: SparkSession, base: str) -> DataFrame:
    return merchant_daily_rank(tables.user_log(spark, base))


MERCHANT_DAILY_RANK_SQL = """
SELECT time_stamp, CAST(rank AS BIGINT) AS rank, merchant_id, CAST(n AS BIGINT) AS n
FROM (
  SELECT time_stamp, merchant_id, n,
         row_number() OVER (PARTITION BY time_stamp ORDER BY n DESC, merchant_id) AS rank
  FROM (SELECT time_stamp, seller_id AS merchant_id, count(*) AS n FROM user_log
        WHERE action_type = 2 GROUP BY time_stamp, seller_id)
)
WHERE rank <= 10
"""

# --------------------------------------------------------------------------
# Buyer demographics
# --------------------------------------------------------------------------


def sale_day_buyers(log: DataFrame, day: str = SALE_DAY) -> DataFrame:
    """Distinct users with a purchase row on ``day``."""
    return filter_action(log, PURCHASE, day).select("user_id").distinct()


def buyer_population(log: DataFrame, info: DataFrame, day: str = SALE_DAY) -> DataFrame:
    """Valid profile rows of sale-day buyers; a repeated profile row counts each time."""
    return join_semi(filter_valid_profile(info), sale_day_buyers(log, day), "user_id")


def buyer_gender_share(log: DataFrame, info: DataFrame, day: str = SALE_DAY) -> DataFrame:
    """Share of each gender code among sale-day buyers with a valid profile."""
    counts = count_by_key(buyer_population(log, info, day).select("gender"), ["gender"])
    return with_share_of_total(counts).select("gender", "n", "ratio")


def buyer_age_share(log: DataFrame, info: DataFrame, day: str = SALE_DAY) -> DataFrame:
    """Share of each age-band code among the same buyers."""
    counts = count_by_key(buyer_population(log, info, day).select("age_range"), ["age_range"])
    return with_share_of_total(counts).select("age_range", "n", "ratio")


def buyer_gender_share_at(spark: SparkSession, base: str) -> DataFrame:
    return buyer_gender_share(tables.user_log(spark, base), tables.user_info(spark, base))


def buyer_age_share_at(spark: SparkSession, base: str) -> DataFrame:
    return buyer_age_share(tables.user_log(spark, base), tables.user_info(spark, base))


def demographic_rows(population: DataFrame, extra_keys: tuple[str, ...] = ()) -> DataFrame:
    """One (dimension, bucket) row per gender and per age band of each population row."""
    dims = F.array(
        F.struct(F.lit("gender").alias("dimension"), F.col("gender").alias("bucket")),
        F.struct(F.lit("age_range").alias("dimension"), F.col("age_range").alias("bucket")),
    )
    return population.select(*extra_keys, F.inline(dims))


def buyer_demographics(log: DataFrame, info: DataFrame, day: str = SALE_DAY) -> DataFrame:
    """Gender shares and age-band shares of sale-day buyers in one table."""
    rows = demographic_rows(buyer_population(log, info, day).select("gender", "age_range"))
    counts = count_by_key(rows, ["dimension", "bucket"])
    return with_share_of_total(counts, within=["dimension"]).select("dimension", "bucket", "n", "ratio")


def buyer_demographics_at(spark: SparkSession, base: str) -> DataFrame:
    return buyer_demographics(tables.user_log(spark, base), tables.user_info(spark, base))


def demographics_report_lines(demographics: DataFrame) -> DataFrame:
    """Report lines, gender section first and codes ascending, with an ``order`` column.

    Lines read ``性别:{code},比例:{ratio}`` ("gender", "share") and
    ``年龄段:{code},比例:{ratio}`` ("age band", "share").
    """
    label = F.when(F.col("dimension") == "gender", F.lit("性别:")).otherwise(F.lit("年龄段:"))
    section = F.when(F.col("dimension") == "gender", F.lit(0)).otherwise(F.lit(1))
    return demographics.select(
        section.alias("section"),
        F.col("bucket"),
        F.concat(label, F.col("bucket").cast("string"), F.lit(",比例:"), F.col("ratio").cast("string")).alias("line"),
    )


BUYER_DEMOGRAPHICS_SQL = """
WITH buyers AS (
  SELECT DISTINCT user_id FROM user_log WHERE time_stamp = '1111' AND action_type = 2
), pop AS (
  SELECT gender, age_range FROM user_info
  WHERE age_range IS NOT NULL AND age_range <> 0 AND gender IS NOT NULL AND gender <> 2
    AND user_id IN (SELECT user_id FROM buyers)
), counts AS (
  SELECT 'gender' AS dimension, gender AS bucket, count(*) AS n FROM pop GROUP BY gender
  UNION ALL
  SELECT 'age_range' AS dimension, age_range AS bucket, count(*) AS n FROM pop GROUP BY age_range
)
SELECT dimension, CAST(bucket AS INTEGER) AS bucket, CAST(n AS BIGINT) AS n,
       CAST(n AS DOUBLE) / CAST(sum(n) OVER (PARTITION BY dimension) AS DOUBLE) AS ratio
FROM counts
"""

BUYER_GENDER_SHARE_SQL = """
SELECT CAST(bucket AS INTEGER) AS gender, n, ratio FROM (""" + BUYER_DEMOGRAPHICS_SQL + """)
WHERE dimension = 'gender'
"""

BUYER_AGE_SHARE_SQL = """
SELECT CAST(bucket AS INTEGER) AS age_range, n, ratio FROM (""" + BUYER_DEMOGRAPHICS_SQL + """)
WHERE dimension = 'age_range'
"""

# Spark SQL form of the demographics report, over views named user_log and user_info.
DEMOGRAPHICS_SPARK_SQL = """
WITH buyers AS (
  SELECT DISTINCT user_id FROM {log} WHERE time_stamp = '1111' AND action_type = 2
), pop AS (
  SELECT i.gender, i.age_range FROM {info} i LEFT SEMI JOIN buyers b ON i.user_id = b.user_id
  WHERE i.age_range IS NOT NULL AND i.age_range <> 0 AND i.gender IS NOT NULL AND i.gender <> 2
), counts AS (
  SELECT CASE WHEN grouping(gender) = 0 THEN 'gender' ELSE 'age_range' END AS dimension,
         CAST(coalesce(gender, age_range) AS INT) AS bucket,
         count(*) AS n
  FROM pop
  GROUP BY GROUPING SETS ((gender), (age_range))
)
SELECT dimension, bucket, n, CAST(n AS DOUBLE) / sum(n) OVER (PARTITION BY dimension) AS ratio
FROM counts
"""


def buyer_demographics_sql(spark: SparkSession, log: DataFrame, info: DataFrame,
                           log_view: str = "user_log", info_view: str = "user_info") -> DataFrame:
    """The demographics report answered as one Spark SQL statement over named views."""
    log.createOrReplaceTempView(log_view)
    info.createOrReplaceTempView(info_view)
    return spark.sql(DEMOGRAPHICS_SPARK_SQL.format(log=log_view, info=info_view))


def buyer_demographics_sql_at(spark: SparkSession, base: str) -> DataFrame:
    return buyer_demographics_sql(spark, tables.user_log(spark, base), tables.user_info(spark, base))


def demographics_by_merchant(log: DataFrame, info: DataFrame, day: str = SALE_DAY) -> DataFrame:
    """Gender and age-band shares of each merchant's sale-day buyers with a valid profile."""
    buyers = (
        filter_action(log, PURCHASE, day)
        .select(F.col("seller_id").alias("merchant_id"), "user_id")
        .distinct()
    )
    profiles = filter_valid_profile(info).select("user_id", "gender", "age_range")
    population = buyers.join(profiles, "user_id", "inner")
    rows = demographic_rows(population, ("merchant_id",))
    counts = count_by_key(rows, ["merchant_id", "dimension", "bucket"])
    return with_share_of_total(counts, within=["merchant_id", "dimension"]).select(
        "merchant_id", "dimension", "bucket", "n", "ratio")


def demographics_by_merchant_at(spark: SparkSession, base: str) -> DataFrame:
    return demographics_by_merchant(tables.user_log(spark, base), tables.user_info(spark, base))


DEMOGRAPHICS_BY_MERCHANT_SQL = """
WITH buyers AS (
  SELECT DISTINCT seller_id AS merchant_id, user_id FROM user_log
  WHERE time_stamp = '1111' AND action_type = 2
), pop AS (
  SELECT b.merchant_id, i.gender, i.age_range FROM buyers b JOIN user_info i ON b.user_id = i.user_id
  WHERE i.age_range IS NOT NULL AND i.age_range <> 0 AND i.gender IS NOT NULL AND i.gender <> 2
), counts AS (
  SELECT merchant_id, 'gender' AS dimension, gender AS bucket, count(*) AS n FROM pop GROUP BY merchant_id, gender
  UNION ALL
  SELECT merchant_id, 'age_range', age_range, count(*) FROM pop GROUP BY merchant_id, age_range
)
SELECT merchant_id, dimension, CAST(bucket AS INTEGER) AS bucket, CAST(n AS BIGINT) AS n,
       CAST(n AS DOUBLE) / CAST(sum(n) OVER (PARTITION BY merchant_id, dimension) AS DOUBLE) AS ratio
FROM counts
"""


def young_engagement_share_by_merchant(log: DataFrame, info: DataFrame, day: str = SALE_DAY) -> DataFrame:
    """Per merchant, the share of sale-day engagement rows from users whose profile says under 30."""
    per_pair = _engagement_per_user_merchant(log, day)
    young = filter_young(info).select("user_id").distinct().withColumn("is_young", F.lit(True))
    flagged = per_pair.join(young, "user_id", "left")
    return (
        flagged.groupBy(F.col("seller_id").alias("merchant_id"))
        .agg(
            F.sum("n").cast("long").alias("n_all"),
            F.coalesce(F.sum(F.when(F.col("is_young"), F.col("n"))), F.lit(0)).cast("long").alias("n_young"),
        )
        .withColumn("share", ratio("n_young", "n_all"))
    )


def young_engagement_share_by_merchant_at(spark: SparkSession, base: str) -> DataFrame:
    return young_engagement_share_by_merchant(tables.user_log(spark, base), tables.user_info(spark, base))


YOUNG_ENGAGEMENT_SHARE_SQL = """
WITH young AS (SELECT DISTINCT user_id FROM user_info WHERE age_range IN (1, 2, 3))
SELECT seller_id AS merchant_id, CAST(count(*) AS BIGINT) AS n_all,
       CAST(count(*) FILTER (WHERE user_id IN (SELECT user_id FROM young)) AS BIGINT) AS n_young,
       CAST(count(*) FILTER (WHERE user_id IN (SELECT user_id FROM young)) AS DOUBLE) / count(*) AS share
FROM user_log
WHERE time_stamp = '1111' AND action_type IN (1, 2, 3)
GROUP BY seller_id
"""


def category_purchase_share(log: DataFrame, day: str = SALE_DAY) -> DataFrame:
    """Share of ``day``'s purchase rows falling in each category."""
    counts = count_by_key(filter_action(log, PURCHASE, day).select("cat_id"), ["cat_id"])
    return with_share_of_total(counts).select("cat_id", "n", "ratio")


def category_purchase_share_at(spark: SparkSession, base: str) -> DataFrame:
    return category_purchase_share(tables.user_log(spark, base))


CATEGORY_PURCHASE_SHARE_SQL = """
SELECT cat_id, CAST(n AS BIGINT) AS n, CAST(n AS DOUBLE) / CAST(sum(n) OVER () AS DOUBLE) AS ratio
FROM (SELECT cat_id, count(*) AS n FROM user_log WHERE time_stamp = '1111' AND action_type = 2 GROUP BY cat_id)
"""

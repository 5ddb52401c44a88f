"""Reports computed straight from delivered text lines.

These follow the original text jobs field by field: ids stay unparsed text
(``007`` and ``7`` differ), nothing is trimmed, and profile lines are split the
way Java's ``String.split`` splits, dropping trailing empty fields.  A line
that is too short simply doesn't count, where the original job would crash.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salelens.functions.columns import field, split_fields, split_fields_dropping_trailing_empty
from salelens.operators.aggregates import count_by_key, with_share_of_total
from salelens.operators.joins import filter_by_key_set
from salelens.operators.ranking import top_k
from salelens.schemas import SALE_DAY
from salelens.sources import tables
from salelens.sources.text import INFO_PREFIX, LOG_PREFIX

ENGAGEMENT_CODES = ("1", "2", "3")


def _log_fields(lines: DataFrame) -> DataFrame:
    return lines.where(F.col("file_name").startswith(LOG_PREFIX)).select(split_fields(F.col("line")).alias("f"))


def _counted_log_fields(lines: DataFrame, day: str, codes) -> DataFrame:
    """Log lines with at least 7 fields, field 6 equal to ``day`` and field 7 one of ``codes``."""
    f = F.col("f")
    return _log_fields(lines).where((F.size(f) >= 7) & (field(f, 6) == day) & field(f, 7).isin(list(codes)))


def _profile_fields(lines: DataFrame) -> DataFrame:
    return lines.where(F.col("file_name").startswith(INFO_PREFIX)).select(
        split_fields_dropping_trailing_empty(F.col("line")).alias("f"))


def top_items_from_text(lines: DataFrame, day: str = SALE_DAY, k: int = 100) -> DataFrame:
    """Top k sale-day engagement items from raw log lines, items as text."""
    items = _counted_log_fields(lines, day, ENGAGEMENT_CODES).select(field(F.col("f"), 2).alias("item_id"))
    return top_k(count_by_key(items, ["item_id"]), k, "n", ["item_id"]).select("rank", "item_id", "n")


def unusable_log_line_counts(lines: DataFrame, day: str = SALE_DAY) -> DataFrame:
    """How many log-file lines a text ranking skipped, and why (instead of failing on them)."""
    f = F.col("f")
    reason = (
        F.when(F.size(f) < 7, F.lit("too_few_fields"))
        .when(field(f, 6) != day, F.lit("other_day"))
        .when(~field(f, 7).isin(list(ENGAGEMENT_CODES)), F.lit("not_engagement"))
    )
    return (
        _log_fields(lines).select(reason.alias("reason"))
        .where(F.col("reason").isNotNull())
        .groupBy("reason").agg(F.count(F.lit(1)).alias("n"))
    )


def read_log_text_files(spark: SparkSession, path: str) -> DataFrame:
    """Read raw text files without a schema of fields, as (file_name, line)."""
    return spark.read.option("lineSep", "\n").text(path).select(
        F.regexp_extract(F.input_file_name(), r"([^/]+)\z", 1).alias("file_name"),
        F.col("value").alias("line"),
    )


def excluded_user_texts(lines: DataFrame) -> DataFrame:
    """User texts of profile lines with exactly 3 fields whose age is one character other than 1, 2, 3."""
    f = F.col("f")
    return _profile_fields(lines).where(
        (F.size(f) == 3) & (F.length(field(f, 2)) == 1) & ~field(f, 2).isin("1", "2", "3")
    ).select(field(f, 1).alias("user"))


def top_merchants_young_from_text(lines: DataFrame, day: str = SALE_DAY, k: int = 100) -> DataFrame:
    """Top k merchants of young users' sale-day engagement, from raw log and profile lines."""
    f = F.col("f")
    counted = _counted_log_fields(lines, day, ENGAGEMENT_CODES).select(
        field(f, 1).alias("user"), field(f, 4).alias("merchant_id"))
    per_pair = counted.groupBy("user", "merchant_id").agg(F.count(F.lit(1)).alias("n"))
    kept = filter_by_key_set(per_pair, excluded_user_texts(lines), ["user"], keep=False)
    counts = kept.groupBy("merchant_id").agg(F.sum("n").cast("long").alias("n"))
    return top_k(counts, k, "n", ["merchant_id"]).select("rank", "merchant_id", "n")


def buyer_demographics_from_text(lines: DataFrame, day: str = SALE_DAY) -> DataFrame:
    """Gender and age-band shares of sale-day buyers, from raw lines, buckets as text."""
    f = F.col("f")
    buyers = _counted_log_fields(lines, day, ("2",)).select(field(f, 1).alias("user")).distinct()
    profiles = _profile_fields(lines).where(
        (F.size(f) == 3) & (field(f, 2) != "") & (field(f, 2) != "0") & (field(f, 3) != "2")
    ).select(field(f, 1).alias("user"), field(f, 2).alias("age"), field(f, 3).alias("gender"))
    population = profiles.join(buyers, "user", "left_semi")
    dims = F.array(
        F.struct(F.lit("gender").alias("dimension"), F.col("gender").alias("bucket")),
        F.struct(F.lit("age_range").alias("dimension"), F.col("age").alias("bucket")),
    )
    counts = count_by_key(population.select(F.inline(dims)), ["dimension", "bucket"])
    return with_share_of_total(counts, within=["dimension"]).select("dimension", "bucket", "n", "ratio")


def top_items_from_text_at(spark: SparkSession, base: str) -> DataFrame:
    return top_items_from_text(tables.raw_lines(spark, base))


def top_merchants_young_from_text_at(spark: SparkSession, base: str) -> DataFrame:
    return top_merchants_young_from_text(tables.raw_lines(spark, base))


def buyer_demographics_from_text_at(spark: SparkSession, base: str) -> DataFrame:
    return buyer_demographics_from_text(tables.raw_lines(spark, base))


TOP_ITEMS_FROM_TEXT_SQL = """
WITH f AS (SELECT string_split(line, ',') AS f FROM raw_lines WHERE starts_with(file_name, 'user_log')),
c AS (SELECT f[2] AS item_id, count(*) AS n FROM f
      WHERE len(f) >= 7 AND f[6] = '1111' AND f[7] IN ('1', '2', '3') GROUP BY f[2])
SELECT CAST(rank AS BIGINT) AS rank, item_id, CAST(n AS BIGINT) AS n
FROM (SELECT row_number() OVER (ORDER BY n DESC, item_id) AS rank, item_id, n FROM c)
WHERE rank <= 100
"""

TOP_MERCHANTS_YOUNG_FROM_TEXT_SQL = """
WITH lf AS (SELECT string_split(line, ',') AS f FROM raw_lines WHERE starts_with(file_name, 'user_log')),
counted AS (SELECT f[1] AS u, f[4] AS m FROM lf WHERE len(f) >= 7 AND f[6] = '1111' AND f[7] IN ('1', '2', '3')),
pf AS (SELECT string_split(regexp_replace(line, ',+\\z', ''), ',') AS f FROM raw_lines
       WHERE starts_with(file_name, 'user_info')),
excl AS (SELECT DISTINCT f[1] AS u FROM pf WHERE len(f) = 3 AND length(f[2]) = 1 AND f[2] NOT IN ('1', '2', '3')),
c AS (SELECT m AS merchant_id, count(*) AS n FROM counted
      WHERE NOT EXISTS (SELECT 1 FROM excl WHERE excl.u = counted.u) GROUP BY m)
SELECT CAST(rank AS BIGINT) AS rank, merchant_id, CAST(n AS BIGINT) AS n
FROM (SELECT row_number() OVER (ORDER BY n DESC, merchant_id) AS rank, merchant_id, n FROM c)
WHERE rank <= 100
"""

BUYER_DEMOGRAPHICS_FROM_TEXT_SQL = """
WITH lf AS (SELECT string_split(line, ',') AS f FROM raw_lines WHERE starts_with(file_name, 'user_log')),
buyers AS (SELECT DISTINCT f[1] AS u FROM lf WHERE len(f) >= 7 AND f[6] = '1111' AND f[7] = '2'),
pf AS (SELECT string_split(regexp_replace(line, ',+\\z', ''), ',') AS f FROM raw_lines
       WHERE starts_with(file_name, 'user_info')),
pop AS (SELECT f[1] AS u, f[2] AS age, f[3] AS gender FROM pf
        WHERE len(f) = 3 AND f[2] <> '' AND f[2] <> '0' AND f[3] <> '2'
          AND f[1] IN (SELECT u FROM buyers)),
counts AS (
  SELECT 'gender' AS dimension, gender AS bucket, count(*) AS n FROM pop GROUP BY gender
  UNION ALL
  SELECT 'age_range' AS dimension, age AS bucket, count(*) AS n FROM pop GROUP BY age
)
SELECT dimension, bucket, CAST(n AS BIGINT) AS n,
       CAST(n AS DOUBLE) / CAST(sum(n) OVER (PARTITION BY dimension) AS DOUBLE) AS ratio
FROM counts
"""

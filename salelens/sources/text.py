"""Parsing of delivered comma-separated text lines.

Deliveries arrive as text files; the ``raw_lines`` table holds one row per
line with its file name and a line id that grows in file order.  This module
sorts every line into exactly one of three places:

* a header line of its file (skipped),
* a valid line, typed into the ``user_log`` or ``user_info`` schema,
* a quarantined line, with the first rule it breaks.

All checks are built-in column expressions, so parsing runs inside
whole-stage codegen and scales with the number of input splits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salelens.functions.columns import field, full_match, is_long_text, is_real_mmdd, split_fields
from salelens.schemas import USER_INFO_HEADER, USER_LOG_HEADER

LOG_PREFIX = "user_log"
INFO_PREFIX = "user_info"

# Quarantine reasons, in the order the checks run.
REASONS = ("field_count", "bad_id", "bad_day", "bad_action", "bad_code", "unknown_file")


def strip_one_cr(line: Column) -> Column:
    """Remove one trailing carriage return."""
    return F.regexp_replace(line, r"\r\z", "")


def _optional_long(value: Column) -> Column:
    return (value == F.lit("")) | is_long_text(value)


def _log_reason(f: Column) -> Column:
    ids_ok = is_long_text(field(f, 1)) & is_long_text(field(f, 2)) & is_long_text(field(f, 3)) \
        & is_long_text(field(f, 4)) & _optional_long(field(f, 5))
    return (
        F.when(F.size(f) != 7, F.lit("field_count"))
        .when(~ids_ok, F.lit("bad_id"))
        .when(~is_real_mmdd(field(f, 6)), F.lit("bad_day"))
        .when(~field(f, 7).isin("0", "1", "2", "3"), F.lit("bad_action"))
    )


def _info_reason(f: Column) -> Column:
    age_ok = (field(f, 2) == F.lit("")) | full_match(field(f, 2), "[0-8]")
    gender_ok = field(f, 3).isin("", "0", "1", "2")
    return (
        F.when(F.size(f) != 3, F.lit("field_count"))
        .when(~is_long_text(field(f, 1)), F.lit("bad_id"))
        .when(~(age_ok & gender_ok), F.lit("bad_code"))
    )


def classify_lines(raw: DataFrame) -> DataFrame:
    """Add ``kind`` ('log', 'info' or null), ``is_header``, ``fields`` and ``reason``.

    ``reason`` is null for valid lines and header lines.

    The stripped text and its fields come out of a one-row generator: filters
    on the parse result cannot be pushed below it, so every line is split
    once instead of once per field check.
    """
    text = strip_one_cr(F.col("line"))
    kind = (
        F.when(F.col("file_name").startswith(LOG_PREFIX), F.lit("log"))
        .when(F.col("file_name").startswith(INFO_PREFIX), F.lit("info"))
    )
    header = F.when(F.col("kind") == "log", F.lit(USER_LOG_HEADER)).when(F.col("kind") == "info", F.lit(USER_INFO_HEADER))
    parsed = raw.select(
        "line_id", "file_name", "line", kind.alias("kind"),
        F.inline(F.array(F.struct(text.alias("text"), split_fields(text).alias("fields")))),
    )
    classified = parsed.select(
        "line_id", "file_name", "line", "kind",
        F.coalesce(F.col("text") == header, F.lit(False)).alias("is_header"),
        "fields",
    )
    reason = (
        F.when(F.col("kind").isNull(), F.lit("unknown_file"))
        .when(F.col("is_header"), F.lit(None).cast("string"))
        .when(F.col("kind") == "log", _log_reason(F.col("fields")))
        .otherwise(_info_reason(F.col("fields")))
    )
    return classified.withColumn("reason", reason)


def _long(c: Column) -> Column:
    return F.when(c == F.lit(""), F.lit(None).cast("long")).otherwise(c.try_cast("long"))


def typed_log_rows(classified: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Valid log lines typed like ``user_log``, with their ``line_id`` (and any ``extra`` columns)."""
    f = F.col("fields")
    return classified.where((F.col("kind") == "log") & ~F.col("is_header") & F.col("reason").isNull()).select(
        "line_id", *extra,
        _long(field(f, 1)).alias("user_id"),
        _long(field(f, 2)).alias("item_id"),
        _long(field(f, 3)).alias("cat_id"),
        _long(field(f, 4)).alias("seller_id"),
        _long(field(f, 5)).alias("brand_id"),
        field(f, 6).alias("time_stamp"),
        field(f, 7).try_cast("int").alias("action_type"),
    )


def typed_info_rows(classified: DataFrame) -> DataFrame:
    """Valid profile lines typed like ``user_info``, with their ``line_id``."""
    f = F.col("fields")
    return classified.where((F.col("kind") == "info") & ~F.col("is_header") & F.col("reason").isNull()).select(
        "line_id",
        _long(field(f, 1)).alias("user_id"),
        F.when(field(f, 2) == "", F.lit(None).cast("int")).otherwise(field(f, 2).try_cast("int")).alias("age_range"),
        F.when(field(f, 3) == "", F.lit(None).cast("int")).otherwise(field(f, 3).try_cast("int")).alias("gender"),
    )


def quarantined(classified: DataFrame) -> DataFrame:
    """Lines that are neither valid nor a header, with the first rule they break."""
    return classified.where(F.col("reason").isNotNull()).select("line_id", "file_name", "reason")


def load_user_log_text(raw: DataFrame) -> DataFrame:
    """Typed log rows of the valid ``user_log*`` lines."""
    return typed_log_rows(classify_lines(raw.where(F.col("file_name").startswith(LOG_PREFIX))))


def load_user_info_text(raw: DataFrame) -> DataFrame:
    """Typed profile rows of the valid ``user_info*`` lines."""
    return typed_info_rows(classify_lines(raw.where(F.col("file_name").startswith(INFO_PREFIX))))


def quarantine_raw_lines(raw: DataFrame) -> DataFrame:
    """Every malformed line with its reason."""
    return quarantined(classify_lines(raw))


TEXT_LINE_SCHEMA = T.StructType([T.StructField("value", T.StringType())])


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read delivered text files into the ``raw_lines`` shape.

    Reads with an explicit one-column schema and no CSV parsing, so no line can
    fail the read.  ``line_id`` is unique and grows within each file.
    """
    lines = spark.read.schema(TEXT_LINE_SCHEMA).option("lineSep", "\n").text(path)
    return lines.select(
        F.monotonically_increasing_id().alias("line_id"),
        F.regexp_extract(F.input_file_name(), r"([^/]+)\z", 1).alias("file_name"),
        F.col("value").alias("line"),
    )


def write_parsed(classified: DataFrame, rows_path: str, quarantine_path: str, mode: str = "overwrite") -> None:
    """Write typed rows and quarantined lines of one delivery as two Parquet tables."""
    kinds = [r[0] for r in classified.select("kind").distinct().collect()]
    if "log" in kinds:
        typed_log_rows(classified).write.mode(mode).parquet(rows_path + "/user_log")
    if "info" in kinds:
        typed_info_rows(classified).write.mode(mode).parquet(rows_path + "/user_info")
    quarantined(classified).write.mode(mode).parquet(quarantine_path)


def load_user_log_text_at(spark: SparkSession, base: str) -> DataFrame:
    from salelens.sources import tables

    return load_user_log_text(tables.raw_lines(spark, base))


def load_user_info_text_at(spark: SparkSession, base: str) -> DataFrame:
    from salelens.sources import tables

    return load_user_info_text(tables.raw_lines(spark, base))


def quarantine_raw_lines_at(spark: SparkSession, base: str) -> DataFrame:
    from salelens.sources import tables

    return quarantine_raw_lines(tables.raw_lines(spark, base))


# DuckDB statements of the same rules, over a table named raw_lines.
_DUCK_FIELDS = """
  SELECT line_id, file_name, line,
         regexp_replace(line, '\\r\\z', '') AS text,
         string_split(regexp_replace(line, '\\r\\z', ''), ',') AS f
  FROM raw_lines
"""

_DUCK_ID = "(regexp_full_match({x}, '[0-9]+') AND TRY_CAST({x} AS BIGINT) IS NOT NULL)"


def _duck_id(x: str) -> str:
    return _DUCK_ID.format(x=x)


_DUCK_DAY = ("(regexp_full_match(f[6], '[0-9]{4}') AND "
             "TRY_CAST('2000-' || substr(f[6], 1, 2) || '-' || substr(f[6], 3, 2) AS DATE) IS NOT NULL)")

_DUCK_CLASSIFIED = f"""
WITH x AS ({_DUCK_FIELDS}),
k AS (
  SELECT *, CASE WHEN starts_with(file_name, 'user_log') THEN 'log'
                 WHEN starts_with(file_name, 'user_info') THEN 'info' END AS kind
  FROM x
)
SELECT line_id, file_name, f, kind,
  CASE
    WHEN kind IS NULL THEN 'unknown_file'
    WHEN kind = 'log' AND text = '{USER_LOG_HEADER}' THEN NULL
    WHEN kind = 'info' AND text = '{USER_INFO_HEADER}' THEN NULL
    WHEN kind = 'log' AND len(f) <> 7 THEN 'field_count'
    WHEN kind = 'log' AND NOT ({_duck_id('f[1]')} AND {_duck_id('f[2]')} AND {_duck_id('f[3]')}
                             AND {_duck_id('f[4]')} AND (f[5] = '' OR {_duck_id('f[5]')})) THEN 'bad_id'
    WHEN kind = 'log' AND NOT {_DUCK_DAY} THEN 'bad_day'
    WHEN kind = 'log' AND f[7] NOT IN ('0', '1', '2', '3') THEN 'bad_action'
    WHEN kind = 'info' AND len(f) <> 3 THEN 'field_count'
    WHEN kind = 'info' AND NOT {_duck_id('f[1]')} THEN 'bad_id'
    WHEN kind = 'info' AND NOT ((f[2] = '' OR regexp_full_match(f[2], '[0-8]'))
                                AND f[3] IN ('', '0', '1', '2')) THEN 'bad_code'
  END AS reason,
  (kind = 'log' AND text = '{USER_LOG_HEADER}') OR (kind = 'info' AND text = '{USER_INFO_HEADER}') AS is_header
FROM k
"""

QUARANTINE_RAW_LINES_SQL = f"""
SELECT line_id, file_name, reason FROM ({_DUCK_CLASSIFIED}) WHERE reason IS NOT NULL
"""

LOAD_USER_LOG_TEXT_SQL = f"""
SELECT line_id,
       CAST(f[1] AS BIGINT) AS user_id, CAST(f[2] AS BIGINT) AS item_id, CAST(f[3] AS BIGINT) AS cat_id,
       CAST(f[4] AS BIGINT) AS seller_id, CAST(nullif(f[5], '') AS BIGINT) AS brand_id,
       f[6] AS time_stamp, CAST(f[7] AS INTEGER) AS action_type
FROM ({_DUCK_CLASSIFIED})
WHERE kind = 'log' AND NOT is_header AND reason IS NULL
"""

LOAD_USER_INFO_TEXT_SQL = f"""
SELECT line_id, CAST(f[1] AS BIGINT) AS user_id,
       CAST(nullif(f[2], '') AS INTEGER) AS age_range, CAST(nullif(f[3], '') AS INTEGER) AS gender
FROM ({_DUCK_CLASSIFIED})
WHERE kind = 'info' AND NOT is_header AND reason IS NULL
"""

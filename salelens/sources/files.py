"""Readers for delivered comma-separated files.

``read_delimited`` reads fields by position with a declared schema and no
quote handling, as the delivered files are written.  In ``PERMISSIVE`` mode a
line that does not fit the schema keeps its text in ``_corrupt_record`` and
can be filtered out or set aside; ``FAILFAST`` stops at the first such line.

Spark parses only the fields that a query uses, so a line could count as good
or bad depending on the query.  Reads that keep bad lines therefore count the
values of every field on the way: each line is parsed whole, and every query
over a file sees the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salelens import schemas

CORRUPT = "_corrupt_record"


def read_delimited(spark: SparkSession, path: str, schema: T.StructType, header: bool = True,
                   mode: str = "PERMISSIVE", keep_corrupt: bool = False, counts: Observation | None = None) -> DataFrame:
    """Read comma-separated text with ``schema``; an empty field reads as null.

    With ``keep_corrupt`` the result has a ``_corrupt_record`` column holding
    the text of lines that failed to parse (null for good lines).  ``counts``
    then holds, once the table has been read, its ``lines`` and ``bad_lines``
    and how many ``filled_<column>`` values there are.
    """
    read_schema = T.StructType(schema.fields + [T.StructField(CORRUPT, T.StringType())]) if keep_corrupt else schema
    reader = (
        spark.read.schema(read_schema)
        .option("header", header)
        .option("quote", "")
        .option("escape", "")
        .option("mode", mode)
        .option("enforceSchema", True)
    )
    if not keep_corrupt:
        return reader.csv(path)
    filled = [F.count(name).alias(f"filled_{name}") for name in schema.fieldNames()]
    return reader.option("columnNameOfCorruptRecord", CORRUPT).csv(path).observe(
        counts or Observation(), F.count(F.lit(1)).alias("lines"), F.count(CORRUPT).alias("bad_lines"), *filled)


def good_rows(df: DataFrame) -> DataFrame:
    """Rows that parsed, without the corrupt-record column."""
    return df.where(F.col(CORRUPT).isNull()).drop(CORRUPT)


def bad_rows(df: DataFrame) -> DataFrame:
    """Lines that failed to parse, with their text in ``_corrupt_record``."""
    return df.where(F.col(CORRUPT).isNotNull())


def is_delimited(path: str) -> bool:
    return path.rstrip("/").endswith((".csv", ".csv.gz", ".txt"))


def read_table_file(spark: SparkSession, path: str, name: str, fmt: str | None = None, counts: Observation | None = None) -> DataFrame:
    """Read table ``name`` from a Parquet folder/file or the good lines of a comma-separated file with a header.

    ``counts`` tells how many lines were bad, see ``read_delimited``.
    """
    schema = schemas.TABLES[name]
    fmt = fmt or ("csv" if is_delimited(path) else "parquet")
    if fmt == "csv":
        return good_rows(read_delimited(spark, path, schema, keep_corrupt=True, counts=counts))
    return spark.read.schema(schema).parquet(path)

"""Typed readers for the tables of a data set folder.

A data set folder holds one Parquet table per name (``user_log.parquet`` and
so on).  Each reader applies the declared schema, so Catalyst can push column
pruning and filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salelens import schemas


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read table ``name`` of folder ``base`` with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(base, name))


def user_log(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "user_log")


def user_info(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "user_info")


def train_pairs(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "train_pairs")


def test_pairs(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "test_pairs")


def raw_lines(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "raw_lines")

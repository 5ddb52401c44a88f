"""Columns that belong to the caller's documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def own_columns(docs: DataFrame) -> list[Column]:
    """All columns of ``docs`` in their order, also those with a dot in their name."""
    return [F.col(f"`{c}`") for c in docs.columns]


def with_plain_names(docs: DataFrame) -> DataFrame:
    """``docs`` with numbers for column names, but for ``text``: Arrow functions need names without dots."""
    return docs.toDF(*["text" if c == "text" else f"c{i}" for i, c in enumerate(docs.columns)])

"""Exact counting building blocks.

Every grouping here is a plain ``groupBy().agg()``, which Spark runs as a
partial aggregate in each map task before the shuffle, so a hot key (one
merchant with a large share of the log) is collapsed map-side and never lands
in one task as raw rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salelens.functions.columns import ratio
from salelens.schemas import CART, CLICK, FAVOURITE, PURCHASE

ACTION_COUNT_COLUMNS = {
    "one_clicks": CLICK,
    "shopping_carts": CART,
    "purchase_times": PURCHASE,
    "favourite_times": FAVOURITE,
}


def count_by_key(df: DataFrame, keys: Sequence[str], name: str = "n") -> DataFrame:
    """Rows per key."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def distinct_keys(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Distinct values or key tuples."""
    return df.select(*cols).distinct()


def count_all(df: DataFrame, name: str = "n") -> DataFrame:
    """One row with the number of rows."""
    return df.agg(F.count(F.lit(1)).alias(name))


def value_counts(df: DataFrame, col: str, name: str = "n") -> DataFrame:
    """Frequency of each value of ``col`` (null included as its own value)."""
    return count_by_key(df, [col], name)


def with_share_of_total(counts: DataFrame, n_col: str = "n", within: Sequence[str] = (), name: str = "ratio") -> DataFrame:
    """Add ``n / sum(n)`` per ``within`` group as a double.

    Use it only on already grouped rows: a window gathers each ``within``
    group into one task.  Without ``within`` the total is a subquery, which
    shares the shuffle of ``counts``, and the rows stay where they are.
    """
    total = F.sum(n_col).over(Window.partitionBy(*within)) if within else counts.agg(F.sum(n_col)).scalar()
    return counts.withColumn(name, ratio(F.col(n_col), total))


def count_distinct_by_key(df: DataFrame, keys: Sequence[str], col: str, name: str) -> DataFrame:
    """Distinct non-null values of ``col`` per key."""
    return df.groupBy(*keys).agg(F.count_distinct(col).alias(name))


def action_count_exprs() -> list:
    """``count_if`` expressions for the four per-action counts, in feature order."""
    return [F.count_if(F.col("action_type") == a).alias(name) for name, a in ACTION_COUNT_COLUMNS.items()]


def count_by_action(log: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows per key for each of the four actions, in one aggregation."""
    return log.groupBy(*keys).agg(*action_count_exprs())

"""Equi-joins used by the jobs.

Only ``restrict_to_keys`` asks for a broadcast, and only after counting the
side it broadcasts.  Elsewhere Catalyst broadcasts a side only when its
estimated size is under ``spark.sql.autoBroadcastJoinThreshold``, and adaptive
execution converts a sort-merge join to a broadcast join once the real
shuffle size of a side is known to be small.  Beyond that bound the joins
stay sort-merge joins, and adaptive skew handling splits hot partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PAIR_KEYS = ["user_id", "merchant_id"]


def join_semi(left: DataFrame, keys: DataFrame, on: str | Sequence[str] = "user_id") -> DataFrame:
    """Rows of ``left`` whose key appears in ``keys``; repeated keys don't multiply rows."""
    return left.join(keys, on=on, how="left_semi")


def join_anti(left: DataFrame, keys: DataFrame, on: str | Sequence[str] = "user_id") -> DataFrame:
    """Rows of ``left`` whose key is absent from ``keys``, duplicates kept."""
    return left.join(keys, on=on, how="left_anti")


def join_left_profile(pairs: DataFrame, info: DataFrame) -> DataFrame:
    """Add profile fields to each pair; a user with k profile rows gives k rows."""
    return pairs.join(info, on="user_id", how="left")


def join_left_pair(pairs: DataFrame, agg: DataFrame, keys: Sequence[str] = PAIR_KEYS) -> DataFrame:
    """Add a per-pair aggregate to each pair row."""
    return pairs.join(agg, on=list(keys), how="left")


def seller_as_merchant(df: DataFrame) -> DataFrame:
    """Rename the log's ``seller_id`` to the pair tables' ``merchant_id``."""
    return df.withColumnRenamed("seller_id", "merchant_id")


# Largest key set ``restrict_to_keys`` broadcasts: 2 million keys of two longs
# is about 32 MB on every executor.
MAX_BROADCAST_KEYS = 2_000_000


def restrict_to_keys(big: DataFrame, keys: DataFrame, on: Sequence[str],
                     max_broadcast_rows: int = MAX_BROADCAST_KEYS) -> DataFrame:
    """Keep the rows of ``big`` whose key is in ``keys``, at any size.

    Up to ``max_broadcast_rows`` rows of ``keys`` (counted first), the distinct
    keys are broadcast and ``big`` is filtered without a shuffle.  Beyond that
    the semi join shuffles, and adaptive execution splits hot keys.
    """
    distinct = keys.select(*on).distinct()
    return big.join(F.broadcast(distinct) if keys.count() <= max_broadcast_rows else distinct, list(on), "left_semi")


def filter_by_key_set(rows: DataFrame, keys: DataFrame, on: Sequence[str], keep: bool,
                      max_broadcast_rows: int = MAX_BROADCAST_KEYS) -> DataFrame:
    """Semi (``keep=True``) or anti join of ``rows`` with a key set, without a hot-key task.

    When ``keys`` has at most ``max_broadcast_rows`` rows (counted first, an
    upper bound on its distinct keys), the distinct keys are broadcast and
    ``rows`` is filtered map-side.  Beyond that bound the join shuffles;
    pass ``rows`` already aggregated per key (one row per key and task at
    most).  It is then written to the shared folder first, so the optimizer
    cannot move the join back below that aggregation and shuffle raw rows of
    a hot key.
    """
    how = "left_semi" if keep else "left_anti"
    distinct = keys.select(*on).distinct()
    if keys.count() <= max_broadcast_rows:
        return rows.join(F.broadcast(distinct), list(on), how)
    from salelens.session import materialize

    return materialize(rows, "pre-aggregated-rows").join(distinct, list(on), how)


def broadcast_if_small(keys: DataFrame, on: Sequence[str], max_broadcast_rows: int = MAX_BROADCAST_KEYS) -> DataFrame:
    """The distinct ``on`` keys of ``keys``, marked for broadcast when ``keys`` has at most that many rows.

    Used for fixed tables joined to every micro-batch of a stream: under the
    bound each batch is filtered map-side; above it the join shuffles.
    """
    distinct = keys.select(*on).distinct()
    return F.broadcast(distinct) if keys.count() <= max_broadcast_rows else distinct

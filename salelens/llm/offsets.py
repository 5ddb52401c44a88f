"""Global positions from per-partition totals.

A running sum over all rows of a table needs no single task: the rows are
range-partitioned and sorted by document, every task keeps a running sum of
its own, and the totals of the tasks before it are added afterwards.  Those
totals are one row per partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def in_document_order(docs: DataFrame, *ties: str) -> DataFrame:
    """Partitions that follow each other in doc_id order, sorted; rows that repeat a doc_id are sorted by ``ties``."""
    return docs.repartitionByRange("doc_id").sortWithinPartitions("doc_id", *ties)


def add_offsets(stored: DataFrame, **totals: str) -> DataFrame:
    """Turn running sums within each ``part`` into global ones.

    ``stored`` must be a written table, so that both of its uses see the same
    parts.  ``totals`` maps each running column to the column it sums.
    """
    sums = stored.groupBy("part").agg(*[F.sum(value).alias(f"{name}_total") for name, value in totals.items()])
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select("part", *[F.coalesce(F.sum(f"{name}_total").over(earlier), F.lit(0)).alias(f"{name}_offset") for name in totals])
    placed = stored.join(F.broadcast(offsets), "part")
    return placed.withColumns({name: F.col(name) + F.col(f"{name}_offset") for name in totals}).drop("part", *[f"{name}_offset" for name in totals])

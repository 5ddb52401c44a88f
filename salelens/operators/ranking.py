"""Top-k rankings.

``top_k`` sorts by count descending and key ascending, so ties and the cut
at k are deterministic, and numbers rows 1, 2, 3, ... with no gaps.  The
``orderBy().limit()`` pair plans as ``TakeOrderedAndProject``: each task keeps
only its best k rows, so only k rows per task reach the final merge and the
numbering window runs over k rows.

``top_k_per_group`` ranks within groups.  Spark keeps each task's best k
rows per group before shuffling by group, so one huge group never ships more
than k rows per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _order(n_col: str, key_cols: Sequence[str]) -> list:
    return [F.col(n_col).desc()] + [F.col(k).asc() for k in key_cols]


def sort_by_count(df: DataFrame, n_col: str = "n", key_cols: Sequence[str] = ()) -> DataFrame:
    """Global sort by count descending, then keys ascending."""
    return df.orderBy(*_order(n_col, key_cols))


def top_k(df: DataFrame, k: int, n_col: str = "n", key_cols: Sequence[str] = (), rank_col: str = "rank") -> DataFrame:
    """The k rows with the largest ``n_col``, numbered from 1 in order."""
    best = df.orderBy(*_order(n_col, key_cols)).limit(k)
    w = Window.orderBy(*_order(n_col, key_cols))
    return best.withColumn(rank_col, F.row_number().over(w).cast("long"))


def top_k_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    k: int,
    n_col: str = "n",
    key_cols: Sequence[str] = (),
    rank_col: str = "rank",
) -> DataFrame:
    """The k best rows of every group, numbered from 1 within the group.

    ``df`` holds one row per (group, key).  For ``row_number() <= k`` Spark
    plans a partial ``WindowGroupLimit`` in every task before the shuffle by
    group and a final one after it, so a group ships at most k rows per task.
    """
    order = _order(n_col, key_cols)
    w = Window.partitionBy(*group_cols).orderBy(*order)
    return (
        df.withColumn(rank_col, F.row_number().over(w))
        .where(F.col(rank_col) <= k)
        .withColumn(rank_col, F.col(rank_col).cast("long"))
    )


def rank_all(df: DataFrame, n_col: str = "n", key_cols: Sequence[str] = (), rank_col: str = "rank",
             partitions: int | None = None) -> DataFrame:
    """Number every row 1, 2, 3, ... by ``n_col`` descending, then keys ascending.

    No task sees all rows: rows are range-partitioned on the order and sorted
    within each partition, the placed rows are written to the shared folder
    (so both uses below read the same positions), and each partition's first
    rank is the running sum of the row counts of the partitions before it, a
    table of one row per partition.  The keys must make the order total.
    """
    order = _order(n_col, key_cols)
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    placed = (
        df.repartitionByRange(n, *order).sortWithinPartitions(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id())
    )
    from salelens.session import materialize

    placed = materialize(placed, "ranked-rows")
    sizes = placed.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    local = F.col("_pos") - F.shiftleft(F.col("_part").cast("long"), 33)
    return (
        placed.join(F.broadcast(offsets), "_part")
        .withColumn(rank_col, (F.col("_offset") + local + F.lit(1)).cast("long"))
        .drop("_part", "_pos", "_offset")
    )

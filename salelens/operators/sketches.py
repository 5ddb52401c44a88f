"""Bounded-memory estimates: distinct counts, quantiles and heavy hitters.

* Distinct counts use HyperLogLog++ (``approx_count_distinct``): a fixed
  register array per group (about 3 KB at 2% relative error), merged by
  taking register maxima, so the estimate depends only on the set of values,
  not on repeats or on how rows are split across tasks.
* Quantiles use ``percentile_approx`` (a Greenwald-Khanna summary per group),
  whose result is always a value of the data.
* Heavy hitters use Spark's frequent-items sketch (``approx_top_k``), a fixed
  number of counters per task that are merged without a shuffle of the rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A sketch of m counters is off by at most 2.7 N / m, so this many for each k keep the error within N / (k + 1).
COUNTERS_PER_K = 3


def approx_distinct(df: DataFrame, keys: Sequence[str], col: str, name: str, rsd: float = 0.02) -> DataFrame:
    """Estimated distinct non-null values of ``col`` per key, with relative standard error at most ``rsd``.

    Spark sizes the register array from ``rsd``: 2^12 registers at 0.02 (1.7%
    actual), 2^14 at 0.01 (0.9% actual).
    """
    return df.groupBy(*keys).agg(F.approx_count_distinct(F.col(col), rsd).alias(name))


def approx_quantiles(df: DataFrame, keys: Sequence[str], col: str, probabilities: Sequence[float],
                     names: Sequence[str], accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of ``col`` per key; rank error at most 1 / ``accuracy`` of the group size."""
    q = F.percentile_approx(F.col(col), list(probabilities), accuracy)
    return df.groupBy(*keys).agg(q.alias("_q")).select(
        *keys, *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def heavy_hitters(df: DataFrame, col: str, top: int = 100, min_share: float = 0.0075, k: int = 10000,
                  est_name: str = "est_n") -> DataFrame:
    """Keys of ``col`` whose estimated row count is at least ``min_share`` of all rows, at most ``top`` of them.

    An estimate is at most N / (k + 1) from the true count, so keys above
    ``min_share + 1/(k+1)`` of the rows always appear and keys below
    ``min_share - 1/(k+1)`` never do.  Null keys do not count.
    """
    tracked = COUNTERS_PER_K * k
    summary = df.where(F.col(col).isNotNull()).agg(
        F.count(F.lit(1)).alias("_n"), F.expr(f"approx_top_k(`{col}`, {top}, {tracked})").alias("_top"))
    return summary.select("_n", F.inline("_top")).where(F.col("count") >= F.lit(min_share) * F.col("_n")).select(
        F.col("item").alias(col), F.col("count").cast("long").alias(est_name))

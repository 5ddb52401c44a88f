"""Bounded samples of document ids to fit models on, the same for the same rows.

Rows are taken in the order of a hash of their id.  Where a sample ends in that
order is known roughly from a count, so rows far behind it are dropped where
they are read, and what is sorted does not grow with the table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def among_first(size: int, total: Column) -> Column:
    """True for the rows that may be among the first ``size`` of ``total``: about twice as many."""
    place = F.xxhash64("doc_id") / F.lit(2.0**64) + 0.5
    return place * total <= 2 * size + 100


def sample_ids(rows: DataFrame, size: int) -> DataFrame:
    """The ``doc_id`` of at most ``size`` rows, each id once."""
    near = rows.where(among_first(size, F.lit(rows.count()))).select("doc_id")
    return near.orderBy(F.xxhash64("doc_id"), "doc_id").limit(size).distinct()

"""Exact top-k search of many query vectors in a table of vectors.

Vectors and queries are dealt into blocks of bounded size.  Every task takes
one block of each, builds a cover tree over both and finds the best k of the
block for each query; a ranking per query merges them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salelens.llm.cover_tree import LOWEST, TopK
from salelens.sources.tables import table_path

VECTORS_PER_BLOCK = 8192
QUERIES_PER_BLOCK = 1024


def _search(k: int):
    def points(ids: pa.Scalar, values: pa.Scalar) -> tuple[np.ndarray, np.ndarray]:
        ids = ids.values.to_numpy()
        return values.values.flatten().to_numpy().reshape(len(ids), -1).astype(np.float64), ids

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for query_ids, queries, vector_ids, vectors in zip(*batch.columns):
                found = TopK(*points(query_ids, queries), *points(vector_ids, vectors), k).search()
                row, place = np.nonzero(found.scores > LOWEST)
                yield pa.record_batch([pa.array(found.query_ids[row]), pa.array(found.ids[row, place]), pa.array(found.scores[row, place])], ["query_id", "vec_id", "score"])

    return run


def _blocks(vectors: DataFrame, size: int, prefix: str) -> tuple[DataFrame, int]:
    """Vectors of one length in blocks of about ``size`` rows, one row per block, and how many numbers blocks have."""
    parts = max(1, -(-vectors.count() // size))
    blocks = (
        vectors.groupBy(F.size("vector").alias("width"), F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int").alias(f"{prefix}_block"))
        .agg(F.collect_list(F.struct("vec_id", "vector")).alias("rows"))
        .select("width", f"{prefix}_block", F.col("rows.vec_id").alias(f"{prefix}_ids"), F.col("rows.vector").alias(f"{prefix}_vectors"))
    )
    return blocks, parts


def _for_each(blocks: DataFrame, column: str, parts: int) -> DataFrame:
    """Every block once for each block number ``column`` of the other table."""
    return blocks.withColumn(column, F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))


def integer_vectors(vectors: DataFrame, scale: int = 1024) -> DataFrame:
    """``vec_id`` and ``vector``: each component x as floor(scale * x), as a double.

    Rows without an id and vectors that are null, empty or hold a null or
    non-finite component are left out.
    """
    finite = F.expr("forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('infinity'))")
    usable = vectors.where(F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & finite)
    return usable.select(F.col("vec_id").cast("long"), F.expr(f"transform(embedding, x -> cast(floor({scale} * cast(x as double)) as double))").alias("vector"))


def top_matches(queries: DataFrame, vectors: DataFrame, k: int = 10, query_block: int = QUERIES_PER_BLOCK, data_block: int = VECTORS_PER_BLOCK) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``: the k largest inner products of each query.

    Both tables have ``vec_id`` and ``vector``.  A query's own id is no
    candidate, equal scores go to the smaller vec_id, and only vectors of the
    query's length count.  Scores are exact while they stay below 2**53.  Two
    blocks meet under a key of their own, so any number of tasks share the work.
    """
    queries, query_parts = _blocks(queries, query_block, "query")
    vectors, data_parts = _blocks(vectors, data_block, "data")
    key = ["width", "query_block", "data_block"]
    found = (
        _for_each(queries, "data_block", data_parts).join(_for_each(vectors, "query_block", query_parts).repartition(*key), key)
        .select("query_ids", "query_vectors", "data_ids", "data_vectors").mapInArrow(_search(k), "query_id long, vec_id long, score long")
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors_at(spark: SparkSession, base: str) -> DataFrame:
    """The ten best matches of every hundredth vector among all vectors of the folder ``base``."""
    vectors = integer_vectors(spark.read.parquet(table_path(base, "embeddings")))
    return top_matches(vectors.where("vec_id % 100 = 0"), vectors)

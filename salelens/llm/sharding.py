"""Contiguous shards of nearly equal size.

The documents' sizes are summed in doc_id order, first within each partition,
then over the totals of the partitions before it.  The stream of bytes is cut
at equal targets, and each document goes where its middle byte lies.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salelens.llm.offsets import add_offsets, in_document_order
from salelens.session import ScratchTables
from salelens.sources.tables import table_path


def _run_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add the partition, and the rows and bytes before each row in it."""
    part, rows, size = TaskContext.get().partitionId(), 0, 0
    for batch in batches:
        sizes = batch.column("size").to_numpy()
        ends = size + np.cumsum(sizes)
        yield pa.record_batch(
            [*batch.columns, pa.array(np.full(len(sizes), part, np.int32)), pa.array(np.ones(len(sizes), np.int64)), pa.array(rows + np.arange(len(sizes))), pa.array(ends - sizes)],
            [*batch.schema.names, "part", "one", "row", "before"],
        )
        rows, size = rows + len(sizes), int(ends[-1]) if len(ends) else size


def assign_shards(docs: DataFrame, shards: int = 40, overhead: int = 16) -> DataFrame:
    """``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot`` (place in the shard) of every document.

    A document's size is the UTF-8 length of its text (null: 0) plus
    ``overhead``.  Shards differ from an equal share by no more than the
    largest document.  Rows that repeat a doc_id are ordered by size and
    checksum and all placed; rows without one come first.  An empty table
    gives no rows.
    """
    tables = ScratchTables(docs.sparkSession, "sharding")
    sized = docs.select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + overhead).cast("long").alias("size"),
        F.crc32(F.encode(F.coalesce("text", F.lit("")), "UTF-8")).alias("text_crc32"),
    )
    summed = in_document_order(sized, "size", "text_crc32").mapInArrow(_run_sums, "doc_id long, size long, text_crc32 long, part int, one long, row long, before long")
    placed = add_offsets(tables.write(summed, "sizes"), row="one", before="size").drop("one")
    total = placed.agg(F.sum("size")).first()[0] or 1
    placed = placed.withColumn("shard", F.expr(f"cast((2 * before + size) * {shards} div (2 * {total}) as int)"))
    first = placed.groupBy("shard").agg(F.min("row").alias("first"))
    return placed.join(F.broadcast(first), "shard").select("doc_id", "size", "text_crc32", "shard", (F.col("row") - F.col("first")).alias("slot"))


def write_shards(docs: DataFrame, path: str, shards: int = 40) -> None:
    """Write all columns of ``docs`` to a new folder, one subfolder ``shard=<n>`` for each shard, in doc_id order.

    Rows that repeat a doc_id go to one shard, rows without one to the first.
    """
    starts = assign_shards(docs, shards).where("doc_id IS NOT NULL").groupBy("shard").agg(F.min("doc_id").alias("start")).orderBy("shard").collect()
    shard = F.lit(0)
    for row in starts:
        shard = F.when(F.col("doc_id") >= row.start, row.shard).otherwise(shard)
    placed = docs.withColumn("shard", shard)
    placed.repartitionByRange("shard", "doc_id").sortWithinPartitions("shard", "doc_id").write.partitionBy("shard").parquet(path)


def balanced_shards_at(spark: SparkSession, base: str) -> DataFrame:
    """Forty shards of nearly equal bytes over all documents of the folder ``base``."""
    placed = assign_shards(spark.read.parquet(table_path(base, "documents")))
    return placed.withColumns({"law": F.lit("bytes"), "grown_shard": F.lit(None).cast("int")})

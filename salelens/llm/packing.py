"""Packing: join all documents' tokens end to end and cut them into windows.

Two passes: the first encodes the documents in doc_id order and keeps a
running token count per partition; the totals of the partitions before give
every document its place in the whole stream.  The second cuts the stream at
fixed distances.  Only the last sequence is shorter, and each piece records
which part of which document it holds.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salelens.llm.encoding import word_encoder
from salelens.llm.hashing import text_slices
from salelens.llm.offsets import add_offsets, in_document_order
from salelens.session import ScratchTables
from salelens.sources.tables import table_path

ENCODED = "part int, doc_id long, before long, n_tokens long, ids binary"
PIECE = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


def _encode(folder: str, end_id: int):
    """Ids as little-endian 16-bit numbers; the vocabulary has fewer than 65,536."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, before = word_encoder(folder), TaskContext.get().partitionId(), 0
        for batch in batches:
            for piece in text_slices(batch):
                ids, lengths = encoder.encode(piece.column(1), end_id)
                ends = np.cumsum(lengths)
                stored = pa.Array.from_buffers(pa.binary(), len(ends), [None, pa.py_buffer((np.insert(ends, 0, 0) * 2).astype(np.int32)), pa.py_buffer(ids.astype("<u2"))])
                yield pa.record_batch([pa.array(np.full(len(ends), part, np.int32)), piece.column(0), pa.array(before + ends - lengths), pa.array(lengths), stored], ["part", "doc_id", "before", "n_tokens", "ids"])
                before += int(ends[-1])

    return run


def _cut(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            before, total = batch.column(1).to_numpy(), batch.column(2).to_numpy()
            first = before // size
            pieces = (before + total - 1) // size - first + 1
            doc = np.repeat(np.arange(len(pieces)), pieces)
            sequence = np.repeat(first - np.cumsum(pieces) + pieces, pieces) + np.arange(len(doc))
            at = np.maximum(sequence * size, before[doc])
            length = np.minimum((sequence + 1) * size, (before + total)[doc]) - at
            ids = batch.column(3)
            # Pieces follow each other without gaps, so they share the documents' bytes.
            start = int(np.frombuffer(ids.buffers()[1], np.int32)[ids.offset]) if len(ids) else 0
            bounds = (start + 2 * np.insert(np.cumsum(length), 0, 0)).astype(np.int32)
            cut = pa.Array.from_buffers(pa.binary(), len(doc), [None, pa.py_buffer(bounds), ids.buffers()[2]])
            yield pa.record_batch([batch.column(0).take(pa.array(doc)), *map(pa.array, (at - before[doc], length, total[doc], sequence, at - sequence * size)), cut], PIECE.replace(",", "").split()[::2])

    return run


def cut_windows(docs: DataFrame, tokenizer_folder: str, size: int = 2048, end_id: int = 1) -> DataFrame:
    """The pieces of all documents in sequences of ``size`` tokens, with their ids.

    ``docs`` has ``doc_id`` and ``text`` (null: empty); every document ends
    with ``end_id``, so an empty one is a single token.  Rows that repeat a
    doc_id all stay, ordered by text; rows without one come first.  An empty
    table gives no pieces.
    """
    tables = ScratchTables(docs.sparkSession, "packing")
    ordered = in_document_order(docs.select("doc_id", "text"), "text")
    encoded = tables.write(ordered.mapInArrow(_encode(tokenizer_folder, end_id), ENCODED), "encoded")
    placed = add_offsets(encoded, before="n_tokens").select("doc_id", "before", "n_tokens", "ids")
    return placed.mapInArrow(_cut(size), PIECE)


def pack_sequences(docs: DataFrame, tokenizer_folder: str, size: int = 2048, end_id: int = 1) -> DataFrame:
    """One row per sequence: its ids (16-bit little-endian) and the document pieces in it, in order.

    The last sequence may hold fewer than ``size`` ids; readers pad it.
    """
    pieces = cut_windows(docs, tokenizer_folder, size, end_id)
    joined = pieces.groupBy("sequence_id").agg(F.array_sort(F.collect_list(F.struct("offset", "length", "doc_id", "start", "ids"))).alias("pieces"))
    return joined.select(
        "sequence_id",
        F.expr("aggregate(pieces, 0L, (n, p) -> n + p.length)").alias("n_tokens"),
        F.expr("transform(pieces, p -> struct(p.doc_id, p.start, p.offset, p.length))").alias("documents"),
        F.expr("aggregate(pieces, X'', (all, p) -> concat(all, p.ids))").alias("ids"),
    )


def _checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sums = [zlib.crc32(np.frombuffer(x.as_buffer(), "<u2").astype("<u4")) for x in batch.column("ids")]
        yield pa.record_batch([*batch.columns[:-1], pa.array(sums, pa.int64())], [*batch.schema.names[:-1], "ids_crc32"])


def packed_pieces_at(spark: SparkSession, base: str) -> DataFrame:
    """Pack all documents of the folder ``base``: each piece with the CRC-32 of its 32-bit ids."""
    pieces = cut_windows(spark.read.parquet(table_path(base, "documents")), os.environ["TOKENIZER_DIR"])
    return pieces.mapInArrow(_checksums, PIECE.replace("ids binary", "ids_crc32 long"))

"""Token-id files: documents encoded and stored as one wavelet matrix per shard.

The files are Parquet, so any store that Spark reaches can hold them.  A row
is one shard: consecutive documents, their lengths in tokens, and the wavelet
matrix of all their ids.  Shards follow each other in doc_id order.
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

from salelens.llm.encoding import byte_level_encoder
from salelens.llm.hashing import text_slices
from salelens.llm.offsets import add_offsets, in_document_order
from salelens.llm.wavelet import WaveletMatrix
from salelens.session import scratch_path
from salelens.sources.tables import table_path

SHARD = "part int, before long, n_tokens long, doc_ids array<bigint>, lengths array<bigint>, matrix binary"


def _encode_shards(folder: str, end_id: int, shard_tokens: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, before = byte_level_encoder(folder), TaskContext.get().partitionId(), 0
        held: list[tuple] = []

        def shard() -> pa.RecordBatch:
            nonlocal before, held
            ids = np.concatenate([x[0] for x in held])
            row = {
                "part": pa.array([part], pa.int32()), "before": pa.array([before]), "n_tokens": pa.array([len(ids)]),
                "doc_ids": pa.array([[d for x in held for d in x[1]]], pa.list_(pa.int64())),
                "lengths": pa.array([np.concatenate([x[2] for x in held])], pa.list_(pa.int64())),
                "matrix": pa.array([WaveletMatrix.of(ids).to_bytes()], pa.binary()),
            }
            before, held = before + len(ids), []
            return pa.record_batch(row)

        for batch in batches:
            for piece in text_slices(batch):
                ids, lengths = encoder.encode(piece.column(1), end_id)
                held.append((ids, piece.column(0).to_pylist(), lengths))
                if sum(len(x[0]) for x in held) >= shard_tokens:
                    yield shard()
        if held:
            yield shard()

    return run


def write_token_files(docs: DataFrame, path: str, tokenizer_folder: str, end_id: int = 0, shard_tokens: int = 1 << 20) -> None:
    """Encode every text (null: empty), end it with ``end_id`` and write the ids to a new folder ``path``.

    A shard is closed once it has ``shard_tokens`` ids, at the end of a block
    of whole documents.  Rows that repeat a doc_id all stay, ordered by text;
    rows without a doc_id come first.  An empty table gives empty files.
    """
    ordered = in_document_order(docs.select("doc_id", "text"), "text")
    ordered.mapInArrow(_encode_shards(tokenizer_folder, end_id, shard_tokens), SHARD).write.option("compression", "zstd").parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per stored shard, with ``before`` as its position among the ids of all files."""
    return add_offsets(spark.read.schema(SHARD).parquet(path), before="n_tokens")


def _decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            ids, lengths = WaveletMatrix.from_bytes(row["matrix"]).ids().astype("<u4"), np.array(row["lengths"], np.int64)
            ends = np.cumsum(lengths)
            sums = [zlib.crc32(ids[end - n:end]) for end, n in zip(ends, lengths)]
            yield pa.record_batch([pa.array(row["doc_ids"], pa.int64()), pa.array(row["before"] + ends - lengths), pa.array(lengths), pa.array(sums, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])


def stored_documents(shards: DataFrame) -> DataFrame:
    """Position, length and CRC-32 (of little-endian 32-bit ids) of each document, decoded from its shard."""
    return shards.select("doc_ids", "before", "lengths", "matrix").mapInArrow(_decode, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_files_at(spark: SparkSession, base: str) -> DataFrame:
    """Write the token files of all documents of the folder ``base`` and describe what they hold."""
    path = scratch_path(spark, "token-files")
    write_token_files(spark.read.parquet(table_path(base, "documents")), path, os.environ["TOKENIZER_DIR"])
    return stored_documents(read_token_files(spark, path))

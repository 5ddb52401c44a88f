"""Toxicity scores learned from confirmed toxic texts and unlabelled text.

Labelled harmless texts are not needed: most texts are unlabelled, and some of
those are toxic too.  A non-negative positive-unlabelled risk estimate
corrects for them with the share of toxic texts (``prior``).

A text is described by which words, and which word beginnings, it has.  The
features that toxic texts have much more often than others are chosen from
hashed document counts; the classifier weighs those.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salelens.llm.hashing import text_slices
from salelens.llm.linear import fit_positive_unlabelled, sigmoid
from salelens.llm.sampling import sample_ids
from salelens.session import ScratchTables
from salelens.sources.tables import table_path

BUCKETS = 1 << 20
#: Lengths in bytes of the word beginnings that count as features, besides the whole word.
STEMS = (4, 5, 6)
#: Twice the log-likelihood ratio a feature must reach, so that chance alone gives none of ``BUCKETS``.
LEAST_EVIDENCE = 30.0
#: The estimated share of toxic texts among those that have the feature must reach this.
LEAST_PURITY = 0.35
NOT_LETTERS = r"[^\pL]+"


def _word_features(word: str) -> list[int]:
    data = word.encode()
    return [xxhash.xxh32_intdigest(data) % BUCKETS, *(xxhash.xxh32_intdigest(data[:n], n) % BUCKETS for n in STEMS)]


def _present(texts: pa.Array, chosen: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Row and feature of every distinct feature of every text; with ``chosen``, only features it numbers."""
    lists = pc.split_pattern_regex(pc.utf8_lower(pc.fill_null(texts, "")), NOT_LETTERS)
    words = lists.flatten().dictionary_encode()
    table = np.array([_word_features(w) for w in words.dictionary.to_pylist()], np.int64).reshape(-1, 1 + len(STEMS))
    rows = np.repeat(np.arange(len(texts)), np.diff(lists.offsets.to_numpy()))
    used = words.indices.to_numpy()
    if chosen is not None:
        table = chosen[table]
        some = (table >= 0).any(axis=1)[used]
        rows, used = rows[some], used[some]
    both = np.unique((rows[:, None] * BUCKETS + table[used])[table[used] >= 0])
    return both // BUCKETS, both % BUCKETS


def _document_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many toxic and how many other texts of the task have each feature."""
    counts = np.zeros((2, BUCKETS), np.int32)
    for batch in batches:
        for part in text_slices(batch, 2_000_000):
            toxic = part.column(0).to_numpy(zero_copy_only=False).astype(np.int64)
            rows, features = _present(part.column(1))
            np.add.at(counts, (toxic[rows], features), 1)
    yield pa.record_batch([pa.array([counts.tobytes()], pa.binary())], ["counts"])


def _rows(chosen: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, 2_000_000):
                x = np.zeros((part.num_rows, int(chosen.max()) + 1), np.uint8)
                x[_present(part.column(1), chosen)] = 1
                yield pa.record_batch([part.column(0), pa.array([r.tobytes() for r in np.packbits(x, axis=1)], pa.binary())], ["toxic", "features"])

    return run


class ToxicityModel:
    """The numbers of the chosen features (-1: not chosen) and their weights, bias last."""

    def __init__(self, chosen: np.ndarray, weights: np.ndarray):
        self.chosen, self.weights = chosen, weights

    def score(self, texts: pa.Array) -> np.ndarray:
        rows, features = _present(texts, self.chosen)
        return sigmoid(self.weights[-1] + np.bincount(rows, self.weights[features], len(texts)))


def fit_toxicity_model(docs: DataFrame, labels: DataFrame, features: int = 512, max_toxic: int = 4000, max_unlabelled: int = 12000) -> ToxicityModel | None:
    """Learn from at most ``max_toxic`` toxic texts and ``max_unlabelled`` texts of ``docs``.

    ``labels`` has ``doc_id`` and ``toxic``; its toxic share is the prior.
    Rows are taken in the order of a hash of their id, so the same tables give
    the same model.  None without a toxic text.
    """
    tables = ScratchTables(docs.sparkSession, "toxicity")
    labels = labels.where("toxic IS NOT NULL")
    prior = labels.agg(F.avg((F.col("toxic") > 0).cast("double"))).first()[0]
    toxic, other = sample_ids(labels.where("toxic > 0"), max_toxic), sample_ids(docs, max_unlabelled)
    texts = docs.where("text IS NOT NULL").select("doc_id", "text")
    sample = tables.write(
        texts.join(F.broadcast(toxic), "doc_id", "left_semi").select(F.lit(True).alias("toxic"), "text")
        .union(texts.join(F.broadcast(other), "doc_id", "left_semi").select(F.lit(False), "text")), "sample",
    )
    counts = np.zeros((2, BUCKETS), np.int64)
    for row in sample.mapInArrow(_document_counts, "counts binary").toLocalIterator():
        counts += np.frombuffer(row.counts, np.int32).reshape(2, BUCKETS)
    sizes = {r.toxic: r["count"] for r in sample.groupBy("toxic").count().collect()}
    if not sizes.get(True) or not sizes.get(False):
        return None
    other_share, toxic_share = (counts[0] + 0.5) / (sizes[False] + 1), (counts[1] + 0.5) / (sizes[True] + 1)
    evidence = 2 * counts[1] * np.log(toxic_share / other_share)
    evidence[prior * toxic_share < LEAST_PURITY * other_share] = 0
    best = np.argsort(-evidence, kind="stable")[:features]
    best = np.sort(best[evidence[best] > LEAST_EVIDENCE])
    if not len(best):
        return None
    chosen = np.full(BUCKETS, -1, np.int64)
    chosen[best] = np.arange(len(best))
    rows = sorted(sample.mapInArrow(_rows(chosen), "toxic boolean, features binary").collect())
    x = np.unpackbits(np.frombuffer(b"".join(r.features for r in rows), np.uint8).reshape(len(rows), -1), axis=1, count=len(best)).astype(np.float32)
    known = np.array([r.toxic for r in rows])
    return ToxicityModel(chosen, fit_positive_unlabelled(x[known], x[~known], min(max(prior, 0.001), 0.9)))


def _score(model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                score = model.value.score(part.column(1)) if model.value else np.zeros(part.num_rows)
                yield pa.record_batch([part.column(0), pa.array(score)], ["doc_id", "score"])

    return run


def toxicity_scores(docs: DataFrame, known: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every row of ``docs``, from the text alone.

    ``known`` and ``labels`` are the documents and labels to learn from.  A
    null or empty text gets the score of a text without any chosen feature;
    without a toxic example every score is 0.
    """
    model = docs.sparkSession.sparkContext.broadcast(fit_toxicity_model(known, labels))
    return docs.select("doc_id", "text").mapInArrow(_score(model), "doc_id long, score double")


def toxicity_at(spark: SparkSession, base: str, threshold: float = 0.3) -> DataFrame:
    """Toxicity of every document of the folder ``base``; a quarter of the documents is held out from learning."""
    docs, labels = (spark.read.parquet(table_path(base, name)) for name in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    found = toxicity_scores(docs, docs.where(~held_out), labels.where(~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))

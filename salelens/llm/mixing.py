"""Mixing a corpus to target weights by iterative proportional fitting.

The words of the corpus are counted per source, language and topic.  Raking
scales that table until its totals match the wanted share of every source,
language and topic at once, staying as close to the corpus as the shares
allow.  No cell can give more words than it has, so cells that are kept whole
are held there and the others raked on.  A document is then kept with the probability of its cell, decided by a
hash of its id, so the same corpus always gives the same mix.

Topics come from the words: texts are grouped around centres fitted on a
bounded sample.
"""

from __future__ import annotations

import warnings
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salelens.llm.hashing import text_slices, word_hashes
from salelens.llm.sampling import sample_ids
from salelens.session import ScratchTables
from salelens.sources.tables import table_path

BUCKETS = 512
MARGINS = ["source", "lang", "topic"]
#: Share of the words whose values may miss their targets in a margin, rather than cost the others words.
TAIL = 0.05


def _word_shares(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Square roots of the shares of hashed words in each text, and its number of words."""
    hashes, starts = word_hashes(texts, lower=True)
    buckets = (hashes >> np.uint64(55)).astype(np.int64)
    counts = np.stack([np.bincount(buckets[a:b], minlength=BUCKETS) for a, b in zip(starts[:-1], starts[1:])])
    words = np.diff(starts)
    return np.sqrt(counts / np.maximum(1, words)[:, None]).astype(np.float32), words


def _share_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in text_slices(batch):
            yield pa.record_batch([pa.array([x.tobytes() for x in _word_shares(part.column(0))[0]], pa.binary())], ["shares"])


def fit_topics(docs: DataFrame, topics: int = 8, max_rows: int = 2000, rounds: int = 15) -> np.ndarray:
    """Topic centres from at most ``max_rows`` texts, taken in the order of a hash of their ids."""
    chosen = sample_ids(docs.where("doc_id IS NOT NULL"), max_rows)
    sample = docs.where("text IS NOT NULL").join(F.broadcast(chosen), "doc_id", "left_semi").select("text")
    rows = sorted(r.shares for r in sample.mapInArrow(_share_rows, "shares binary").collect())
    if not rows:
        return np.zeros((1, BUCKETS), np.float32)
    x = np.stack([np.frombuffer(r, np.float32) for r in rows])
    centres = x[:1]
    while len(centres) < min(topics, len(x)):  # next, the text least like any centre so far
        centres = np.vstack([centres, x[(x @ centres.T).max(axis=1).argmin()]])
    for _ in range(rounds):
        nearest = (x @ centres.T).argmax(axis=1)
        sums = np.stack([x[nearest == i].sum(axis=0) if (nearest == i).any() else c for i, c in enumerate(centres)])
        centres = sums / np.maximum(1e-9, np.linalg.norm(sums, axis=1, keepdims=True))
    return centres.astype(np.float32)


def _describe(centres):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                shares, words = _word_shares(part.column(3))
                topic = (shares @ centres.value.T).argmax(axis=1).astype(np.int32)
                yield pa.record_batch([*part.columns[:3], pa.array(topic), pa.array(words.astype(np.int64))], ["doc_id", "source", "lang", "topic", "n_words"])

    return run


def flattened_shares(totals: dict, power: float) -> dict:
    """Target shares proportional to each total to the ``power``: 1 keeps the corpus, 0 makes all equal."""
    weights = {k: v**power for k, v in totals.items() if v}
    return {k: v / sum(weights.values()) for k, v in weights.items()}


def rake(cells: np.ndarray, labels: list[np.ndarray], targets: list[np.ndarray], rounds: int = 200, tolerance: float = 1e-9) -> np.ndarray:
    """Scale ``cells`` until, for every margin, the cells of each label sum to its target.

    ``labels`` numbers each cell's value in every margin.
    """
    weights = cells.astype(float)
    for _ in range(rounds):
        worst = 0.0
        for label, target in zip(labels, targets):
            now = np.bincount(label, weights, len(target))
            factor = np.divide(target, now, out=np.zeros(len(target)), where=now > 0)
            worst = max(worst, np.abs(factor[now > 0] - 1).max(initial=0))
            weights *= factor[label]
        if worst < tolerance:
            break
    return weights


def keep_probabilities(cells: np.ndarray, wanted: np.ndarray, keep_share: float) -> np.ndarray:
    """Probabilities in proportion to wanted over present words, with the share ``keep_share`` of all words kept on average.

    A cell cannot give more than it has; what is missing then comes from the
    others, and the wanted shares are missed.
    """
    ratio = np.divide(wanted, cells, out=np.zeros(len(cells)), where=cells > 0)
    low, high = 0.0, 1.0 / max(ratio[ratio > 0].min(initial=1.0), 1e-12)
    for _ in range(100):
        middle = (low + high) / 2
        enough = (np.minimum(1, middle * ratio) * cells).sum() >= keep_share * cells.sum()
        low, high = (low, middle) if enough else (middle, high)
    return np.minimum(1, high * ratio)


def reachable_words(words: np.ndarray, labels: list[np.ndarray], targets: list[np.ndarray], tail: float = TAIL) -> float:
    """The most words that can be kept if every value gives its target share.

    In each margin the values that are scarcest for their targets, up to the
    share ``tail`` of the words, do not count: they cannot hold back the rest.
    """
    most = words.sum()
    for label, target in zip(labels, targets):
        have = np.bincount(label, words, len(target))
        limit = np.divide(have, target, out=np.full(len(have), np.inf), where=target > 0)
        order = np.argsort(limit, kind="stable")
        most = min(most, limit[order[np.cumsum(have[order]) > tail * words.sum()][0]])
    return most


def bounded_rake(words: np.ndarray, labels: list[np.ndarray], targets: list[np.ndarray], total: float, rounds: int = 100) -> np.ndarray:
    """Probabilities for the cells, so that each value keeps its target share of ``total`` words.

    Raking with a bound: a cell that is kept whole stays at 1, and the others of
    its value make up for it.  A value with fewer words than its target is kept whole.
    """
    scale = np.ones(len(words))
    for _ in range(rounds):
        before = np.minimum(1, scale)
        for label, target in zip(labels, targets):
            low, high = np.full(len(target), 1e-9), np.full(len(target), 1e9)
            for _ in range(60):
                middle = np.sqrt(low * high)
                short = np.bincount(label, words * np.minimum(1, scale * middle[label]), len(target)) < target * total
                low, high = np.where(short, middle, low), np.where(short, high, middle)
            scale = np.clip(scale * high[label], 1e-9, 1e9)
        if np.abs(np.minimum(1, scale) - before).max(initial=0) < 1e-7:
            break
    return np.minimum(1, scale)


def missed_shares(kept: np.ndarray, labels: list[np.ndarray], targets: list[np.ndarray], values: list, tolerance: float = 0.001) -> list[str]:
    """The margins of the ``kept`` words that are off their target, in words."""
    missed = []
    for margin, label, target, names in zip(MARGINS, labels, targets, values):
        reached = np.bincount(label, kept, len(target)) / max(kept.sum(), 1e-300)
        missed += [f"{margin} {names[i]}: {reached[i]:.3f} instead of {target[i]:.3f}" for i in np.flatnonzero(np.abs(reached - target) > tolerance)]
    return missed


def mix_to_targets(docs: DataFrame, keep_share: float | None = None, power: float = 0.7, targets: dict[str, dict] | None = None) -> DataFrame:
    """``doc_id``, ``source``, ``lang``, ``topic``, ``n_words``, ``probability`` and ``kept`` for every row of ``docs``.

    ``targets`` gives the wanted word shares by margin (``source``, ``lang``,
    ``topic``) and value; a margin that is not given takes the corpus shares
    flattened by ``power``.  As many words are kept as the targets allow; a value
    too rare for its target is kept whole, and a warning names it with the share
    it reached.  With ``keep_share`` that share of the words is kept instead,
    and given targets that this rules out raise a ValueError.  A null source or
    language is a value of its own.
    Texts without words have no weight and are kept; so are rows without a
    doc_id if their probability is 1.  The driver holds one number for each
    combination of source, language and topic that occurs, never documents.
    """
    spark = docs.sparkSession
    tables = ScratchTables(spark, "mixing")
    centres = spark.sparkContext.broadcast(fit_topics(docs))
    columns = docs.select("doc_id", F.col("source").cast("string"), F.col("lang").cast("string"), "text")
    described = tables.write(columns.mapInArrow(_describe(centres), "doc_id long, source string, lang string, topic int, n_words long"), "described")
    cells = described.groupBy(*MARGINS).agg(F.sum("n_words").alias("words")).where("words > 0").toPandas()
    words = cells["words"].to_numpy(float)
    labels, wanted, names = [], [], []
    for margin in MARGINS:
        code, values = cells[margin].astype(object).where(cells[margin].notna(), None).factorize(use_na_sentinel=False)
        totals = dict(enumerate(np.bincount(code, words, len(values))))
        given = (targets or {}).get(margin)
        share = {i: given.get(v, 0.0) for i, v in enumerate(values)} if given else flattened_shares(totals, power)
        labels.append(code)
        names.append(values)
        wanted.append(np.array([share.get(i, 0.0) for i in range(len(values))]) / (sum(share.values()) or 1))
    if not len(cells):
        cells["probability"] = []
    elif keep_share is None:
        cells["probability"] = bounded_rake(words, labels, wanted, reachable_words(words, labels, wanted))
    else:
        cells["probability"] = keep_probabilities(words, rake(words, labels, wanted), keep_share)
    missed = missed_shares(words * cells["probability"].to_numpy(float), labels, wanted, names)
    if missed:
        message = "the mix cannot reach its targets: " + "; ".join(missed)
        if targets and keep_share is not None:
            raise ValueError(message)
        warnings.warn(message, stacklevel=2)
    rows = [(None if r.source is None or r.source != r.source else r.source, None if r.lang is None or r.lang != r.lang else r.lang, int(r.topic), float(r.probability)) for r in cells.itertuples()]
    chances = spark.createDataFrame(rows, "s string, l string, t int, probability double")
    same = F.col("source").eqNullSafe(F.col("s")) & F.col("lang").eqNullSafe(F.col("l")) & (F.col("topic") == F.col("t"))
    drawn = F.pmod(F.xxhash64(F.lit(17), "doc_id"), F.lit(1 << 30)) / (1 << 30)
    return (
        described.join(F.broadcast(chances), same, "left").drop("s", "l", "t")
        .withColumn("probability", F.when(F.col("n_words") > 0, F.col("probability")).otherwise(1.0))
        .withColumn("kept", drawn < F.col("probability"))
    )


def sample_mix(docs: DataFrame, keep_share: float | None = None) -> DataFrame:
    """The rows of ``docs`` that the mix keeps, with their own columns."""
    kept = mix_to_targets(docs, keep_share).where("kept").select("doc_id").distinct()
    return docs.join(kept, "doc_id", "left_semi")


def mixture_at(spark: SparkSession, base: str) -> DataFrame:
    """Sampling probability and decision for every document of the folder ``base``."""
    return mix_to_targets(spark.read.parquet(table_path(base, "documents")))

"""Quality rules whose cutoffs keep a promise about good documents.

Each rule drops documents with too much of something: symbols, repeated lines
or repeated words.  Its cutoff is not fixed by hand.  From labelled documents
of each stratum (here: language) the rule takes the cutoff that separates good
from bad best, among those for which an exact binomial bound shows that hardly
any good document is lost.

The bound holds for all strata and rules together: the error chance is split
evenly between them (Bonferroni), and within a rule the cutoffs are tested from
the mildest on until the first one fails, which needs no further correction.
Where labels are too few to show anything, a rule drops nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import lgamma

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salelens.llm.hashing import text_slices, window_hashes, word_hashes
from salelens.session import ScratchTables
from salelens.sources.tables import table_path

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines"]
#: What each rule measures, as a share.
RULES = {
    "symbols": "try_divide(n_symbols, n_words)",
    "lines": "try_divide(n_dup_lines, n_lines)",
    "repeats": "try_divide(n_repeat_words, n_words)",
}
#: A share of s falls in step ceil(STEPS * s), at most STEPS; a cutoff at step c drops steps above c.
STEPS = 40
SPACES = [9, 10, 11, 12, 13, 32]
SYMBOLS = [ord(c) for c in "#*$%&|<>"]


def _repeated(words: np.ndarray, window: int = 3) -> int:
    """Words inside a run of ``window`` words that the text has twice or more."""
    runs = window_hashes(words, window)
    _, place, count = np.unique(runs, return_inverse=True, return_counts=True)
    again = np.flatnonzero(count[place] > 1)
    covered = np.zeros(len(words), bool)
    for i in range(window):
        covered[again + i] = True
    return int(covered.sum())


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in text_slices(batch):
            hashes, starts = word_hashes(part.column(1))
            rows = []
            for text, start, end in zip(part.column(1).to_pylist(), starts[:-1], starts[1:]):
                text = text or ""
                data = np.bincount(np.frombuffer(text.encode("utf-8", "replace"), np.uint8), minlength=256)
                lines = [x for x in text.split("\n") if x.strip(" \t\v\f\r")]
                rows.append((end - start, len(text) - data[SPACES].sum(), data[SYMBOLS].sum(), len(lines) - len(set(lines)), _repeated(hashes[start:end]), len(lines)))
            yield pa.record_batch([part.column(0), part.column(2), *(pa.array(np.array(x, np.int64)) for x in zip(*rows))], ["doc_id", "stratum", *COUNTS])


def measure(docs: DataFrame, stratum: str = "lang") -> DataFrame:
    """The counts behind the rules for every row of ``docs``; a null text has zeros."""
    columns = docs.select("doc_id", "text", F.col(stratum).cast("string"))
    return columns.mapInArrow(_measure, "doc_id long, stratum string, " + ", ".join(f"{c} long" for c in COUNTS))


def false_rejection_bound(rejected: int, total: int, error: float) -> float:
    """The exact (Clopper-Pearson) upper bound, at confidence 1 - ``error``, on a share of which ``rejected`` of ``total`` were seen."""
    if rejected >= total:
        return 1.0
    i = np.arange(rejected + 1)
    ways = np.array([lgamma(total + 1) - lgamma(j + 1) - lgamma(total - j + 1) for j in i])
    low, high = rejected / total, 1.0
    for _ in range(50):
        p = (low + high) / 2
        chance = np.exp(ways + i * np.log(p) + (total - i) * np.log1p(-p)).sum() if p < 1 else 0.0
        low, high = (p, high) if chance > error else (low, p)
    return high


def choose_cutoff(good: np.ndarray, bad: np.ndarray, limit: float, error: float) -> int:
    """The certified cutoff with the best separation; ``STEPS`` drops nothing.

    ``good`` and ``bad`` count labelled documents by step.
    """
    best, gain = STEPS, 0.0
    for cutoff in range(STEPS - 1, -1, -1):
        lost = int(good[cutoff + 1:].sum())
        if false_rejection_bound(lost, int(good.sum()), error) > limit:
            break
        now = bad[cutoff + 1:].sum() / max(1, bad.sum()) - lost / max(1, good.sum())
        if now > gain:
            best, gain = cutoff, now
    return best


def _step(rule: str) -> Column:
    return F.expr(f"cast(least({STEPS}, ceil({STEPS} * coalesce({RULES[rule]}, 0))) as int)")


def fit_cutoffs(measured: DataFrame, labels: DataFrame, limit: float = 0.01, error: float = 0.05) -> dict[tuple[str | None, str], int]:
    """The cutoff step of each stratum and rule.

    In every stratum, with confidence 1 - ``error`` for all of them together,
    at most the share ``limit`` of good documents is dropped.  Labels are
    counted in Spark; what reaches the driver is one row per stratum, rule and step.
    """
    steps = F.explode(F.array(*[F.struct(F.lit(rule).alias("rule"), _step(rule).alias("step")) for rule in RULES]))
    known = measured.where("NOT base_failed").join(labels.where("quality IS NOT NULL").select("doc_id", "quality"), "doc_id")
    rows = known.select("stratum", "quality", steps.alias("at")).groupBy("stratum", "at.rule", "at.step").agg(
        F.sum((F.col("quality") > 0).cast("long")).alias("good"), F.sum((F.col("quality") <= 0).cast("long")).alias("bad"),
    ).collect()
    counts: dict[tuple, np.ndarray] = {}
    for r in rows:
        counts.setdefault((r.stratum, r.rule), np.zeros((2, STEPS + 1), np.int64))[:, r.step] = r.good, r.bad
    return {key: choose_cutoff(good, bad, limit / len(RULES), error / len(counts)) for key, (good, bad) in counts.items()}


def apply_quality_rules(docs: DataFrame, labels: DataFrame, stratum: str = "lang") -> DataFrame:
    """Every row of ``docs`` with its counts, ``base_failed`` and ``kept``.

    ``base_failed``: fewer than 50 words, or over half of the words repeat.
    Texts that pass are kept unless a rule's cutoff for their stratum drops
    them; a stratum without labels drops none.  Null strata form one stratum.
    """
    tables = ScratchTables(docs.sparkSession, "quality")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    measured = tables.write(measure(docs, stratum).withColumn("base_failed", failed), "measured")
    dropped = F.lit(False)
    for (name, rule), cutoff in fit_cutoffs(measured, labels).items():
        if cutoff < STEPS:
            dropped = dropped | (F.col("stratum").eqNullSafe(F.lit(name)) & (_step(rule) > cutoff))
    return measured.withColumn("kept", ~F.col("base_failed") & ~dropped)


def quality_at(spark: SparkSession, base: str) -> DataFrame:
    """Counts and verdict for every document of the folder ``base``, with cutoffs fitted on its labels."""
    docs, labels = (spark.read.parquet(table_path(base, name)) for name in ("documents", "labels"))
    return apply_quality_rules(docs, labels).drop("n_lines", "stratum")

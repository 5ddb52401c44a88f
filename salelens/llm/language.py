"""Language identification in two steps: the family first, then the language in it.

A text becomes a histogram of hashed three-byte sequences.  Linear support
vector machines decide between each pair of families, and within the chosen
family between each pair of its languages, so closely related languages get
classifiers of their own.  The model is fitted on a bounded sample of rows
with a known language; every whole text is then classified inside Spark tasks.

The classifiers always name a language they know.  Letter noise and other
languages get low scores, so a cutoff from held-out texts tells them apart.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from itertools import combinations, count
from statistics import NormalDist

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salelens.llm.columns import own_columns, with_plain_names
from salelens.llm.hashing import text_slices
from salelens.llm.linear import fit_svm, sigmoid
from salelens.llm.sampling import among_first
from salelens.sources.tables import table_path

BUCKETS = 2048
#: Texts judged together: short ones take more room as features than as text.
SLICE_BYTES = 2_000_000
UNKNOWN = "und"
#: Share of recognised held-out texts that may score below the cutoff.
LOST = 0.001
#: Families of common languages; a language that is not listed is a family of its own.
FAMILIES = {
    "da": "germanic", "de": "germanic", "en": "germanic", "nl": "germanic", "no": "germanic", "sv": "germanic",
    "ca": "romance", "es": "romance", "fr": "romance", "it": "romance", "pt": "romance", "ro": "romance",
    "bg": "slavic", "cs": "slavic", "pl": "slavic", "ru": "slavic", "sk": "slavic", "uk": "slavic",
}
#: Bytes as the features see them: small letters, and one space for ASCII that is no letter.
FOLDED = np.array([b if b > 127 or 97 <= b <= 122 else b + 32 if 65 <= b <= 90 else 32 for b in range(256)], np.uint32)


def text_features(text: str | None) -> np.ndarray:
    """Square roots of the shares of hashed three-byte sequences; a vector of length 1."""
    letters = FOLDED[np.frombuffer(f" {text or ''} ".encode("utf-8", "replace"), np.uint8)]
    codes = ((letters[:-2] << 16 | letters[1:-1] << 8 | letters[2:]) * np.uint32(2654435761)) >> np.uint32(21)
    counts = np.bincount(codes, minlength=BUCKETS)
    counts[int((np.uint32(0x202020) * np.uint64(2654435761) & np.uint64(0xFFFFFFFF)) >> np.uint64(21))] = 0
    return np.sqrt(counts / max(1, counts.sum())).astype(np.float32)


class PairwiseVote:
    """One linear machine for each pair of classes; the class with most votes wins, then the larger margins."""

    def __init__(self, x: np.ndarray, labels: np.ndarray):
        self.classes = sorted(set(labels))
        self.pairs = list(combinations(range(len(self.classes)), 2))
        rows = []
        for a, b in self.pairs:
            known = np.isin(labels, [self.classes[a], self.classes[b]])
            rows.append(fit_svm(x[known], np.where(labels[known] == self.classes[a], 1, -1).astype(np.float32)))
        self.weights = np.array(rows, np.float32).reshape(len(rows), x.shape[1] + 1)

    def predict(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The class index and a confidence from 0 to 1 for each row."""
        margins = x @ self.weights[:, :-1].T + self.weights[:, -1]
        votes = np.zeros((len(x), len(self.classes)))
        least = np.full(votes.shape, np.inf)
        for (a, b), margin in zip(self.pairs, margins.T):
            votes[:, a] += (margin >= 0) + 0.1 * np.tanh(margin)
            votes[:, b] += (margin < 0) - 0.1 * np.tanh(margin)
            least[:, a], least[:, b] = np.minimum(least[:, a], margin), np.minimum(least[:, b], -margin)
        best = votes.argmax(axis=1)
        return best, sigmoid(4 * least[np.arange(len(x)), best])


class LanguageModel:
    """A vote between families and one vote within each family.

    ``cutoff`` is the score that nearly all texts of a known language reach.
    """

    cutoff = 0.0

    def __init__(self, x: np.ndarray, languages: np.ndarray, families: dict[str, str] = FAMILIES):
        family = np.array([families.get(lang, lang) for lang in languages])
        self.families = PairwiseVote(x, family)
        self.languages = [PairwiseVote(x[family == f], languages[family == f]) for f in self.families.classes]

    def predict(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        family, score = self.families.predict(x)
        found = np.full(len(x), UNKNOWN, object)
        for i, vote in enumerate(self.languages):
            rows = np.flatnonzero(family == i)
            if len(rows):
                best, certain = vote.predict(x[rows])
                found[rows] = np.array(vote.classes, object)[best]
                score[rows] *= certain
        return found, score


def held_out_cutoff(x: np.ndarray, languages: np.ndarray, folds: int = 5) -> float:
    """The score that all but the share ``LOST`` of rightly recognised texts reach when they are held out from fitting.

    A small sample has no text that far down, so the cutoff is also no higher
    than the one-sided 95% tolerance limit of the scores' log-odds, taken as
    normal.  With fewer than ten such texts nothing is cut off.
    """
    fold, scores = np.arange(len(x)) % folds, []
    for i in range(folds):
        if (fold == i).any() and (fold != i).any():
            found, score = LanguageModel(x[fold != i], languages[fold != i]).predict(x[fold == i])
            scores.append(score[found == languages[fold == i]])
    scores = np.concatenate(scores) if scores else np.zeros(0)
    if len(scores) < 10:
        return 0.0
    inside = np.clip(scores.astype(float), 1e-9, 1 - 1e-9)
    odds = np.log(inside / (1 - inside))
    far, sure = -NormalDist().inv_cdf(LOST), NormalDist().inv_cdf(0.95) ** 2
    a, b = 1 - sure / (2 * len(odds) - 2), far**2 - sure / len(odds)
    limit = odds.mean() - (far + np.sqrt(far**2 - a * b)) / a * odds.std(ddof=1)
    return float(min(np.quantile(scores, LOST), sigmoid(limit)))


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [text_features(t).tobytes() for t in batch.column(1).to_pylist()]
        yield pa.record_batch([batch.column(0), pa.array(rows, pa.binary())], ["lang", "features"])


def _fit(calibrate: bool):
    """One task fits the model on the bounded sample, which so never reaches the driver."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = sorted(row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        if rows:
            np.random.default_rng(0).shuffle(rows)
            x, languages = np.stack([np.frombuffer(features, np.float32) for _, features in rows]), np.array([lang for lang, _ in rows], object)
            model = LanguageModel(x, languages)
            model.cutoff = held_out_cutoff(x, languages) if calibrate else 0.0
            yield pa.record_batch([pa.array([pickle.dumps(model)], pa.binary())], ["model"])

    return run


def fit_language_model(known: DataFrame, max_rows: int = 4000, per_language: int = 1000, calibrate: bool = False) -> LanguageModel | None:
    """Fit on at most ``max_rows`` rows of ``known`` (``doc_id``, ``text``, ``lang``), spread evenly over the languages.

    No language gives more than ``per_language`` rows, and only the
    ``max_rows`` most common languages count.  Rows without a text or language
    are left out.  None if nothing remains.  ``calibrate`` also finds the cutoff.
    """
    known = known.where("text IS NOT NULL AND lang IS NOT NULL")
    languages = known.groupBy("lang").agg(F.count("*").alias("total")).orderBy(F.desc("total"), "lang").limit(max_rows)
    near = known.select("doc_id", "lang").join(F.broadcast(languages), "lang").where(among_first(per_language, F.col("total")))
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = (
        near.withColumn("turn", F.row_number().over(order)).where(F.col("turn") <= per_language)
        .orderBy("turn", "lang").limit(max_rows).select("doc_id").distinct()
    )
    sample = known.join(F.broadcast(chosen), "doc_id", "left_semi").select("lang", "text").mapInArrow(_features, "lang string, features binary")
    fitted = sample.repartition(1).mapInArrow(_fit(calibrate), "model binary").collect()
    return pickle.loads(fitted[0].model) if fitted else None


def _predict(model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, SLICE_BYTES):
                texts = part.column(part.num_columns - 1)
                readable = pc.fill_null(pc.match_substring_regex(texts, r"\pL"), False).to_numpy(zero_copy_only=False)
                if model.value is None:
                    found, score = np.full(part.num_rows, UNKNOWN, object), np.zeros(part.num_rows)
                else:
                    found, score = model.value.predict(np.stack([text_features(t) for t in texts.to_pylist()]))
                    readable &= score >= model.value.cutoff
                found, score = np.where(readable, found, UNKNOWN), np.where(readable, score, 0.0)
                yield pa.record_batch([*part.columns, pa.array(found, pa.string()), pa.array(score, pa.float64())], [*part.schema.names, "lang_pred", "score"])

    return run


def add_language(docs: DataFrame, known: DataFrame, max_rows: int = 4000, reject: bool = False, names: tuple[str, str] = ("lang_pred", "score")) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1), or what ``names`` calls them, to every row of ``docs``, predicted from ``text`` alone.

    ``known`` has the rows to learn from.  A null text, a text without a
    letter, and every text if nothing could be learned get ``und`` and 0.  With
    ``reject`` so do texts that score lower than nearly all held-out texts of
    the known languages.
    Columns of ``docs`` with the two new names are replaced.
    """
    model = docs.sparkSession.sparkContext.broadcast(fit_language_model(known, max_rows, calibrate=reject))
    rest = [F.col(f"`{c}`") for c in docs.columns if c not in ("text", *names)]
    docs = docs.select(*rest, "text")
    plain = with_plain_names(docs)
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in plain.schema)
    return plain.mapInArrow(_predict(model), f"{schema}, lang_pred string, score double").toDF(*docs.columns, *names)


def keep_known_languages(docs: DataFrame, known: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text has a recognisable language, with their own columns."""
    free = (f"_language{i}" for i in count() if f"_language{i}" not in docs.columns)
    names = next(free), next(free)
    return add_language(docs, known, reject=True, names=names).where(F.col(names[0]) != UNKNOWN).select(own_columns(docs))


def language_at(spark: SparkSession, base: str) -> DataFrame:
    """Language of every document of the folder ``base``; a third of the documents is held out from learning."""
    docs = spark.read.parquet(table_path(base, "documents")).select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    found = add_language(docs.select("doc_id", "text"), docs.where(~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")

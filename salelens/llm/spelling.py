"""Spelling variants: words that are one edit away from a far more common word.

Two words are near if one inserted, deleted or replaced character turns one
into the other.  Near words are found with pivotal grams (Deng, Li and Feng,
"A Pivotal Prefix Based Filtering Algorithm for String Similarity Search",
2014).  The two-letter grams of a word are ordered from rare to common; the
three rarest are its prefix, and two of them that do not overlap, with the
least total count, are its pivots.  One edit spoils only one pivot, so of two
near words one has a pivot in the other's prefix, moved by the difference in
length at most.  One edit also leaves a half of the word whole, and the join
asks for that half as well, which keeps the candidates near the real pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salelens.session import ScratchTables

#: Runs of Latin letters, with and without accents.
RUN = r"([A-Za-zÀ-ÿ]+)"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
GRAM = 2
PIVOTS = 2
PREFIX = GRAM + 1


def words_in(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``word`` for every run of letters in ``docs``, with A-Z in lower case; a null text has none."""
    runs = F.regexp_extract_all(F.translate("text", UPPER, LOWER), F.lit(RUN), 1)
    return docs.select("doc_id", F.explode(runs).alias("word"))


def cheapest_disjoint(places: list[int], costs: list[int], count: int = PIVOTS) -> list[int]:
    """The ``count`` grams that do not overlap and cost least together, by dynamic programming.

    ``places`` are their starts in ascending order.  ``best[k]`` holds, for the
    grams seen so far, the cheapest choice of ``k`` of them.
    """
    best = [[(0, [])] + [None] * count]
    for i, (place, cost) in enumerate(zip(places, costs)):
        free = i
        while free and place - places[free - 1] < GRAM:
            free -= 1
        row = list(best[i])
        for k in range(1, count + 1):
            if best[free][k - 1]:
                total, chosen = best[free][k - 1]
                row[k] = min(filter(None, [row[k], (total + cost, [*chosen, place])]))
        best.append(row)
    return best[-1][count][1]


def _choose_grams(counts):
    """Add the places of each word's rarest grams (``prefix``) and of its pivots."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prefixes, pivots = [], []
            for word in batch.column("word").to_pylist():
                grams = sorted((counts.value[word[i:i + GRAM]], word[i:i + GRAM], i) for i in range(len(word) - GRAM + 1))
                rare = sorted((place, count) for count, _, place in grams[:PREFIX])
                prefixes.append([place for place, _ in rare])
                pivots.append(cheapest_disjoint([place for place, _ in rare], [count for _, count in rare]))
            added = [pa.array(c, pa.list_(pa.int32())) for c in (prefixes, pivots)]
            yield pa.record_batch([*batch.columns, *added], [*batch.schema.names, "prefix", "pivots"])

    return run


def _keys(places: str, moves: list[int]) -> Column:
    """What two near words have in common: a gram, and the first or the last half of the word it is looked up in.

    ``moves`` are the differences in length between that word and this one.
    """
    size = F.length("word")
    keys = []
    for move in moves:
        other = size + F.lit(move)
        first = F.floor(other / 2).cast("int")
        for side, half in enumerate([F.substring("word", F.lit(1), first), F.substring("word", size - (other - first) + 1, other - first)]):
            keys.append(F.transform(places, lambda at: F.xxhash64(F.substring("word", at + 1, F.lit(GRAM)), other, F.lit(side), half)))
    return F.explode(F.array_distinct(F.flatten(F.array(*keys)))).alias("key")


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of ``words`` (``word``, distinct, four letters or more) that one edit apart, in both orders: ``word`` and ``near``."""
    spark = words.sparkSession
    gram = F.explode(F.transform(F.sequence(F.lit(1), F.length("word") - GRAM + 1), lambda at: F.substring("word", at, F.lit(GRAM))))
    # One row for each pair of letters that occurs: bounded by the alphabet, not by the data.
    counts = {r.gram: r["count"] for r in words.select(gram.alias("gram")).groupBy("gram").count().collect()}
    chosen = words.select("word").mapInArrow(_choose_grams(spark.sparkContext.broadcast(counts)), "word string, prefix array<int>, pivots array<int>")
    probes = chosen.select("word", _keys("pivots", [-1, 0, 1]))
    index = chosen.select(F.col("word").alias("near"), _keys("prefix", [0]).alias("key"))
    found = probes.join(index, "key").where("word != near AND levenshtein(word, near, 1) = 1").select("word", "near")
    return found.union(found.select("near", "word")).distinct()


def spelling_variants(words: DataFrame, min_count: int = 5, min_letters: int = 6, ratio: int = 5) -> DataFrame:
    """The common spelling of every word.

    ``words`` has one row for each occurrence of a ``word``; nulls are ignored.
    Words with fewer than ``min_letters`` letters or ``min_count`` occurrences
    are left out.  ``form`` is the most common near word (ties: the smallest in
    code-point order) if it occurs at least ``ratio`` times as often, else null;
    ``root`` is where the forms lead in the end.  ``n`` and ``form_n`` are
    counts of occurrences, ``n_near`` the number of near words.
    """
    tables = ScratchTables(words.sparkSession, "spelling")
    counted = words.where(F.length("word") >= min_letters).groupBy("word").agg(F.count("*").alias("n"))
    counted = tables.write(counted.where(F.col("n") >= min_count), "words")
    pairs = near_words(counted).join(counted.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    best = pairs.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct(-F.col("near_n"), "near")).alias("best"))
    judged = counted.join(best, "word", "left").withColumn("form_n", F.when(-F.col("best.col1") >= ratio * F.col("n"), -F.col("best.col1")))
    judged = tables.write(judged.select("word", F.when(F.col("form_n").isNotNull(), F.col("best.near")).alias("form"), "n",
                                        F.coalesce("n_near", F.lit(0)).alias("n_near"), "form_n"), "forms")
    roots = follow(judged.where("form IS NOT NULL").select("word", F.col("form").alias("root")), tables)
    return judged.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def follow(links: DataFrame, tables: ScratchTables) -> DataFrame:
    """Replace each ``root`` by the last word that the links lead to; every round doubles the steps taken."""
    links, step = tables.write(links, "roots-0"), 0
    while True:
        ahead = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if links.join(ahead, "root", "left_semi").isEmpty():
            return links
        step += 1
        links = tables.write(links.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root")), f"roots-{step}")
        tables.drop(f"roots-{step - 1}")

"""Licence notices in documents, found by an exact set-similarity join with notice templates.

A block of text is a run of as many words as a template has.  It meets the
template if it holds at least a given share of the template's distinct words.
All such blocks are found without comparing every block:

* *Prefix filter.*  A template's words are ordered from rare to common by how
  often they occur in all documents.  A block with enough of them has one of
  the rarest few, so only the surroundings of those are looked at.
* *Length filter.*  A text with fewer words than a template needs has no block.
* *Positional filter.*  The words needed must lie within one block's length.

What is left is counted exactly.  Phrases must also stand word for word.
Texts are read once: the places of template words are stored, and the join
works on those.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salelens.llm.hashing import text_slices, word_hashes
from salelens.session import ScratchTables
from salelens.sources.tables import table_path


@dataclass(frozen=True)
class Template:
    """A notice in small letters without punctuation, and the share of its distinct words that a block must hold.

    With ``phrase`` the words must stand as given, one after the other.
    """

    label: str
    text: str
    share: float = 0.8
    phrase: bool = False

    @property
    def words(self) -> list[str]:
        return self.text.split()

    @property
    def needed(self) -> int:
        distinct = len(set(self.words))
        return distinct if self.phrase else math.ceil(self.share * distinct - 1e-9)


PHRASES = (
    Template("mit", "mit license", phrase=True),
    Template("apache", "apache license", phrase=True),
    Template("gpl", "general public license", phrase=True),
)
#: The usual notices of common licences.
NOTICES = (
    Template("apache", "licensed under the apache license version 2 0 you may not use this file except in compliance with the license"),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"),
    Template("cc", "licensed under cc by nc 4 0"),
    Template("cc", "this work is licensed under a creative commons attribution 4 0 international license"),
    Template("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license"),
    Template("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"),
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"),
    Template("mpl", "this source code form is subject to the terms of the mozilla public license"),
    Template("unlicense", "this is free and unencumbered software released into the public domain"),
)
#: Bytes as words see them: small letters, digits and everything beyond ASCII; the rest is a space.
WORD_BYTES = np.array([b if b > 127 or 48 <= b <= 57 or 97 <= b <= 122 else b + 32 if 65 <= b <= 90 else 32 for b in range(256)], np.uint8)


def plain_words(texts: pa.Array) -> pa.Array:
    """The texts with A-Z in lower case and a space for every other ASCII character that is no digit."""
    texts = texts.fill_null("").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    own = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    mapped = WORD_BYTES[np.frombuffer(data, np.uint8)[own[0]:own[-1]]] if data else np.zeros(0, np.uint8)
    return pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(own - own[0]), pa.py_buffer(mapped))


def _find_words(vocabulary: list[str]):
    """For each text its number of words, and the places and numbers of those in ``vocabulary``."""
    hashes = np.array([xxhash.xxh3_64_intdigest(w) for w in vocabulary], np.uint64)
    order = np.argsort(hashes)
    known = hashes[order]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                words, starts = word_hashes(plain_words(part.column("text")))
                at = np.minimum(np.searchsorted(known, words), len(known) - 1)
                hits = np.flatnonzero(known[at] == words)
                ends = np.searchsorted(hits, starts).astype(np.int32)
                places = hits - np.repeat(starts[:-1], np.diff(ends))
                lists = [pa.ListArray.from_arrays(ends, pa.array(v, t)) for v, t in ((places, pa.int64()), (order[at[hits]], pa.int32()))]
                yield pa.record_batch([part.column("doc_id"), pa.array(np.diff(starts), pa.int64()), *lists], ["doc_id", "n_words", "places", "words"])

    return run


def meeting_blocks(template: Template, numbers: dict[str, int], counts: dict[int, int], places: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts of the blocks that meet ``template``, each at one of its words, and the share of its words in each.

    ``places`` are ascending positions of template words, ``words`` their
    numbers.  A block that holds enough words can be moved to start at the
    first of them without losing any.
    """
    wanted = [numbers[w] for w in template.words]
    rare_first = sorted(set(wanted), key=lambda w: (counts.get(w, 0), w))
    size, needed = len(wanted), template.needed
    mine = np.isin(words, rare_first)
    places, words = places[mine], words[mine]
    if len(places) < needed:
        return places[:0], places[:0].astype(float)
    last = places[needed - 1:]
    starts = places[:len(last)][last - places[:len(last)] < size]
    rare = places[np.isin(words, rare_first[:len(rare_first) - needed + 1])]
    starts = starts[np.searchsorted(rare, starts + size) > np.searchsorted(rare, starts)]
    held = np.zeros(len(starts), int)
    for w in rare_first:
        own = places[words == w]
        held += np.searchsorted(own, starts + size) > np.searchsorted(own, starts)
    good = held >= needed
    if template.phrase:
        at = np.searchsorted(places, starts)
        for i, w in enumerate(wanted):
            there = np.minimum(at + i, len(places) - 1)
            good &= (places[there] == starts + i) & (words[there] == w)
    return starts[good], held[good] / len(rare_first)


def one_of_overlapping(starts: np.ndarray, shares: np.ndarray, size: int) -> list[int]:
    """Of blocks that overlap the one before, only the fullest (ties: the first)."""
    runs = np.split(np.arange(len(starts)), np.flatnonzero(np.diff(starts) >= size) + 1)
    return [int(r[np.argmax(shares[r])]) for r in runs if len(r)]


FOUND = "array<struct<label:string,first_word:long,n_words:long,share:double,phrase:boolean>>"


def _join_templates(templates: tuple[Template, ...], numbers: dict[str, int], counts: dict[int, int]):
    gap = max(len(t.words) for t in templates)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("n_words").to_numpy()
            firsts = np.cumsum(sizes + gap) - sizes - gap  # texts end to end, with room between them
            places, words = batch.column("places"), batch.column("words").flatten().to_numpy()
            at = places.flatten().to_numpy() + np.repeat(firsts, np.diff(places.offsets.to_numpy()))
            found = [[] for _ in sizes]
            for t in templates:
                starts, shares = meeting_blocks(t, numbers, counts, at, words)
                for i in range(len(starts)) if t.phrase else one_of_overlapping(starts, shares, len(t.words)):
                    row = int(np.searchsorted(firsts, starts[i], "right")) - 1
                    found[row].append({"label": t.label, "first_word": int(starts[i] - firsts[row]), "n_words": len(t.words), "share": float(shares[i]), "phrase": t.phrase})
            kind = pa.list_(pa.struct([("label", pa.string()), ("first_word", pa.int64()), ("n_words", pa.int64()), ("share", pa.float64()), ("phrase", pa.bool_())]))
            yield pa.record_batch([batch.column("doc_id"), batch.column("n_words"), pa.array(found, kind)], ["doc_id", "n_words", "found"])

    return run


def find_notices(docs: DataFrame, templates: tuple[Template, ...] = PHRASES + NOTICES) -> DataFrame:
    """``doc_id``, ``n_words`` and the blocks ``found`` for every row of ``docs`` (``doc_id``, ``text``).

    A block has the template's ``label``, its ``first_word`` (from 0), its
    ``n_words`` and the ``share`` of the template's words that it holds.  Of
    overlapping blocks for one notice the fullest is given; a ``phrase`` is
    given at every place.  A null or empty text has no words and no blocks.
    Rows that repeat a ``doc_id`` are judged one by one.
    """
    tables = ScratchTables(docs.sparkSession, "licences")
    vocabulary = sorted({w for t in templates for w in t.words})
    stored = tables.write(docs.select("doc_id", "text").mapInArrow(_find_words(vocabulary), "doc_id long, n_words long, places array<long>, words array<int>"), "places")
    # One row for each template word, however large the corpus.
    counts = {r.word: r["count"] for r in stored.select(F.explode("words").alias("word")).groupBy("word").count().collect()}
    numbers = {w: i for i, w in enumerate(vocabulary)}
    return stored.mapInArrow(_join_templates(tuple(templates), numbers, counts), f"doc_id long, n_words long, found {FOUND}")


def licences_at(spark: SparkSession, base: str) -> DataFrame:
    """The licence phrases and labels of every document of the folder ``base``."""
    found = find_notices(spark.read.parquet(table_path(base, "documents")))
    phrases, starts = F.filter("found", lambda f: f.phrase), "transform(phrases, f -> f.first_word)"
    names = "array_join(array_sort(array_distinct(transform({}, f -> f.label))), ',')"
    return found.withColumn("phrases", phrases).select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"),
        F.expr(f"array_min({starts})").alias("first_word"), F.expr(f"array_max({starts})").alias("last_word"),
        F.expr(names.format("phrases")).alias("base_labels"), F.expr(names.format("found")).alias("labels"),
        F.coalesce(F.expr("array_max(transform(found, f -> f.share))"), F.lit(0.0)).alias("score"),
    )

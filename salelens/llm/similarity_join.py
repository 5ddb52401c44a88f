"""Exact Jaccard join of documents on word shingles, by rare-first prefixes.

Two documents link when the Jaccard similarity of their sets of five-word
shingles reaches a threshold.  The join follows the prefix-filter family
(Chaudhuri et al. 2006, Xiao et al. 2008):

1. Every set is sorted by one global order, rarest shingle first.  Rarity
   comes from a table of ``BUCKETS`` hashed counters over all documents; its
   size is fixed, and any order gives exact results, so collisions only cost
   time.
2. Similar sets must share a shingle within their prefixes, a quarter of each
   set at 0.75.  Only prefix shingles are shuffled, and those that a single
   document has are dropped at once.
3. Documents that share a prefix shingle are candidates if their set sizes
   (length filter) and the places of the shingle in both orders (positional
   filter) still allow the threshold, and if the histograms of both whole sets
   do (suffix filter).
4. Each remaining pair is verified once, on the full sets.

A group of n near copies has about n * n / 2 pairs, but its component needs
only n - 1 links.  So candidates are taken in two passes: the first compares
each document with one central document of its shingle's list; the second
compares all documents that still lie in different components.  No pair of
documents in different components goes unchecked, so the components are
exact, and long lists are split into blocks so that no task holds a whole one.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salelens.llm.columns import own_columns
from salelens.llm.components import connected_components
from salelens.llm.hashing import shingles, text_slices, word_hashes
from salelens.session import ScratchTables
from salelens.sources.tables import table_path

BUCKETS = 1 << 20
SHIFT = np.uint64(44)
BINS = 256
#: Most bits of the table that tells tasks which documents' sets are needed: 32 MB.
MOST_BITS = 1 << 28
BLOCK = 4096
POSTING = "shingle long, doc_id long, size int, place int"


def _texts(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[tuple]:
    """doc_id, sorted shingle set and digest of the words of each document."""
    for batch in batches:
        for part in text_slices(batch):
            hashes, starts = word_hashes(part.column(1), lower=True)
            for doc_id, start, end in zip(part.column(0).to_pylist(), starts[:-1], starts[1:]):
                words = hashes[start:end]
                yield doc_id, shingles(words, k), xxhash.xxh3_128_digest(words.tobytes())


def _chunks(rows: Iterator[tuple], size: int = 5_000) -> Iterator[list[tuple]]:
    while part := list(islice(rows, size)):
        yield part


def _describe(k: int):
    """Per document the set size, a digest of its words and a histogram of its set; per task the counts of hashed shingles."""
    names = ["doc_id", "n_shingles", "content", "bins", "counts"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(BUCKETS, np.uint32)
        for part in _chunks(_texts(batches, k)):
            for _, found, _ in part:
                np.add.at(counts, (found >> SHIFT).astype(np.int64), np.uint32(1))
            ids, sets, contents = zip(*part)
            bins = [np.minimum(np.bincount((x % np.uint64(BINS)).astype(np.int64), minlength=BINS), 255).astype(np.uint8).tobytes() for x in sets]
            sizes = [len(x) for x in sets]
            contents = [x if n else None for x, n in zip(contents, sizes)]
            yield pa.record_batch([pa.array(ids, pa.int64()), pa.array(sizes, pa.int64()), pa.array(contents, pa.binary()), pa.array(bins, pa.binary()), pa.nulls(len(ids), pa.binary())], names)
        yield pa.record_batch([pa.nulls(1, pa.int64()), pa.nulls(1, pa.int64()), pa.nulls(1, pa.binary()), pa.nulls(1, pa.binary()), pa.array([counts.tobytes()], pa.binary())], names)

    return run


def _add_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(BUCKETS, np.uint32)
    for batch in batches:
        for part in batch.column(0):
            total += np.frombuffer(part.as_buffer(), np.uint32)
    yield pa.record_batch([pa.array([total.tobytes()], pa.binary())], ["counts"])


def _bucket_counts(described: DataFrame) -> np.ndarray:
    """The hashed shingle counts of all documents: 4 MB, whatever the input."""
    parts = described.where("counts IS NOT NULL").select("counts")
    sums = parts.repartition(max(1, int(parts.count() ** 0.5))).mapInArrow(_add_counts, "counts binary")
    total = np.zeros(BUCKETS, np.uint32)
    for row in sums.toLocalIterator():
        total += np.frombuffer(row.counts, np.uint32)
    return total


def _prefixes(k: int, percent: int, counts):
    """The rarest shingles of each document; copies within a task are taken once."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, rarity = set(), counts.value
        for part in _chunks(_texts(batches, k)):
            out: list[tuple] = []
            for doc_id, found, content in part:
                n = len(found)
                if doc_id is None or not n or content in seen:
                    continue
                seen.add(content)
                keep = n - -(-percent * n // 100) + 1
                first = np.argsort(rarity[(found >> SHIFT).astype(np.int64)], kind="stable")[:keep]
                out.append((found[first].view(np.int64), np.full(keep, doc_id), np.full(keep, n, np.int32), np.arange(keep, dtype=np.int32)))
            if out:
                yield pa.record_batch([pa.array(np.concatenate(x)) for x in zip(*out)], ["shingle", "doc_id", "size", "place"])

    return run


def _drop_unshared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From rows sorted by shingle, drop those whose shingle no other row has."""
    held, shared = None, False
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches(([held] if held else []) + [batch]).combine_chunks()
        keys = table.column(0).to_numpy()
        same = keys[1:] == keys[:-1]
        keep = np.append(same, False) | np.insert(same, 0, shared)
        held, shared = table.slice(len(keys) - 1).to_batches()[0], bool(keep[-1])
        yield from table.slice(0, len(keys) - 1).filter(pa.array(keep[:-1])).to_batches()
    if held and shared:
        yield held


def _central_pairs(postings: DataFrame, percent: int) -> DataFrame:
    """Each document of a list with the central one of similar size: the one with fewest rarer shingles.

    Lists are cut into size levels a threshold apart; the first document of a
    level is also compared with that of the next level.
    """
    level = F.floor(F.log(F.col("size").cast("double")) / F.log(F.lit(100.0 / percent)))
    listed = postings.withColumn("level", level)
    centre = listed.groupBy("shingle", "level").agg(F.min(F.struct("place", "doc_id", "size")).alias("centre"))
    next_level = centre.select("shingle", (F.col("level") - 1).alias("level"), "centre.*")
    pairs = listed.unionByName(next_level).join(centre, ["shingle", "level"])
    needed = F.ceil(percent * (F.col("size") + F.col("centre.size")) / F.lit(100 + percent))
    possible = F.least(F.col("size") - F.col("place"), F.col("centre.size") - F.col("centre.place"))
    return pairs.where(possible >= needed).select("doc_id", F.col("centre.doc_id").alias("other"))


def _cross_pairs(percent: int):
    """All pairs of a block of one shingle's list that lie in different components and pass the filters."""

    def pairs(rows: dict[str, np.ndarray]) -> pa.RecordBatch:
        found, n, k = [], len(rows["doc_id"]), 1
        start = np.arange(n)
        while True:
            i = start[start < n - k]
            i = i[rows["run"][i] == rows["run"][i + k]]
            if not len(i):
                break
            start, j = i, i + k
            a, b = rows["size"][i], rows["size"][j]
            needed = -(-percent * (a + b) // (100 + percent))
            possible = np.minimum(a - rows["place"][i], b - rows["place"][j])
            ok = (possible >= needed) & (rows["component"][i] != rows["component"][j]) & ((rows["lo"][i] == rows["hi"][i]) | (rows["part"][i] != rows["part"][j]))
            x, y = rows["doc_id"][i[ok]], rows["doc_id"][j[ok]]
            found.append(np.stack([np.minimum(x, y), np.maximum(x, y)], axis=1))
            k += 1
        both = np.unique(np.concatenate(found), axis=0) if found else np.zeros((0, 2), np.int64)
        return pa.record_batch([pa.array(both[:, 0]), pa.array(both[:, 1])], ["doc_id", "other"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: pa.Table | None = None
        for batch in batches:
            if not batch.num_rows:
                continue
            table = pa.concat_tables([held, pa.Table.from_batches([batch])]) if held else pa.Table.from_batches([batch])
            rows = {c: table.column(c).to_numpy() for c in table.column_names}
            new = np.flatnonzero((rows["shingle"][1:] != rows["shingle"][:-1]) | (rows["lo"][1:] != rows["lo"][:-1]) | (rows["hi"][1:] != rows["hi"][:-1])) + 1
            if not len(new):
                held = table
                continue
            done, held = table.slice(0, new[-1]), table.slice(new[-1])
            yield pairs(numbered(done))
        if held:
            yield pairs(numbered(held))

    def numbered(table: pa.Table) -> dict[str, np.ndarray]:
        rows = {c: table.column(c).to_numpy() for c in table.column_names}
        new = (rows["shingle"][1:] != rows["shingle"][:-1]) | (rows["lo"][1:] != rows["lo"][:-1]) | (rows["hi"][1:] != rows["hi"][:-1])
        return rows | {"run": np.insert(np.cumsum(new), 0, 0), "size": rows["size"].astype(np.int64), "place": rows["place"].astype(np.int64)}

    return run


def _remaining_pairs(postings: DataFrame, labels: DataFrame, percent: int) -> DataFrame:
    """Candidates among documents that still lie in different components."""
    labelled = postings.join(labels.withColumnRenamed("node", "doc_id"), "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
    mixed = (
        labelled.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count("doc_id").alias("n"))
        .where("low != high").select("shingle", F.ceil(F.col("n") / BLOCK).cast("int").alias("parts"))
    )
    parts = labelled.join(mixed, "shingle").withColumn("part", F.pmod(F.xxhash64("doc_id"), F.col("parts")).cast("int"))
    blocks = (
        parts.withColumn("with", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .select("shingle", F.least("part", "with").alias("lo"), F.greatest("part", "with").alias("hi"), "part", "doc_id", "size", "place", "component")
    )
    return (
        blocks.repartition("shingle", "lo", "hi").sortWithinPartitions("shingle", "lo", "hi")
        .mapInArrow(_cross_pairs(percent), "doc_id long, other long")
    )


def _within_reach(percent: int):
    """Drop pairs whose histograms show that their sets cannot overlap enough."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = [batch.column(i).to_numpy() for i in (2, 3)]
            bins = [np.frombuffer(b"".join(batch.column(i).to_pylist()), np.uint8).reshape(-1, BINS).astype(np.int16) for i in (4, 5)]
            apart = np.abs(bins[0] - bins[1]).sum(axis=1)
            needed = -(-percent * (sizes[0] + sizes[1]) // (100 + percent))
            yield batch.select(["doc_id", "other"]).filter(pa.array(sizes[0] + sizes[1] - apart >= 2 * needed))

    return run


def _marked(ids: DataFrame) -> tuple[bytes, int]:
    """A bitmap over hashed ``doc_id`` with at least 32 bits for each id, up to ``MOST_BITS``, and its length."""
    size = min(MOST_BITS, max(1 << 15, 1 << (32 * ids.count()).bit_length()))
    bit = F.pmod(F.xxhash64("doc_id"), F.lit(size))
    rows = ids.select(bit.alias("bit")).groupBy(F.expr("bitmap_bucket_number(bit + 1)").alias("bucket")).agg(F.expr("bitmap_construct_agg(bitmap_bit_position(bit + 1))").alias("bits"))
    marks = bytearray(size // 8)
    for row in rows.toLocalIterator():
        marks[(row.bucket - 1) * 4096:row.bucket * 4096] = row.bits
    return bytes(marks), size


def _sets(k: int, marks):
    """The sorted shingle set of each marked document (column 2: its bit)."""

    def wanted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.frombuffer(marks.value, np.uint8)
        for batch in batches:
            bit = batch.column(2).to_numpy()
            yield batch.filter(pa.array(table[bit // 8] >> (bit % 8).astype(np.uint8) & 1 == 1))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _chunks(_texts(wanted(batches), k)):
            yield pa.record_batch([pa.array([x[0] for x in part], pa.int64()), pa.array([x[1].tobytes() for x in part], pa.binary())], ["doc_id", "shingles"])

    return run


def _verified(percent: int):
    """The pairs whose full sets reach the threshold."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for left, right in zip(batch.column(2), batch.column(3)):
                x, y = (np.frombuffer(s.as_buffer(), np.uint64) for s in (left, right))
                common = len(x) + len(y) - len(np.unique(np.concatenate([x, y])))
                keep.append(100 * common >= percent * (len(x) + len(y) - common))
            yield batch.select(["doc_id", "other"]).filter(pa.array(keep, pa.bool_()))

    return run


def link_similar(docs: DataFrame, k: int = 5, percent: int = 75) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` for every row of ``docs`` (columns ``doc_id``, ``text``).

    Documents link when ``100 * intersection >= percent * union`` of their
    ``k``-word shingle sets, with A-Z in lower case; ``component_id`` is the
    smallest doc_id reachable by links.  A text of fewer than ``k`` words is
    one shingle.  A null or blank text has no shingles and links with
    nothing.  Rows that repeat a doc_id stay and count as one node; a row
    without a doc_id gets a null component.  An empty table gives an empty
    result.
    """
    spark = docs.sparkSession
    tables = ScratchTables(spark, "similar")
    docs = docs.select("doc_id", "text")
    described = tables.write(docs.mapInArrow(_describe(k), "doc_id long, n_shingles long, content binary, bins binary, counts binary"), "described")
    counts = spark.sparkContext.broadcast(_bucket_counts(described))
    histograms = described.where("counts IS NULL AND n_shingles > 0").select("doc_id", "n_shingles", "bins")
    contents = described.where("counts IS NULL").select("doc_id", "n_shingles", "content")
    classes = tables.write(contents.where("content IS NOT NULL").groupBy("content").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies")), "classes")
    copies = contents.join(classes.where("copies > 1"), "content").where("doc_id != first_id").select("doc_id", "first_id").distinct()

    prefixes = docs.mapInArrow(_prefixes(k, percent, counts), POSTING)
    shared = prefixes.repartition("shingle").sortWithinPartitions("shingle").mapInArrow(_drop_unshared, POSTING)
    shared = tables.write(shared, "shared")
    postings = tables.write(
        shared.join(copies, "doc_id", "left").select("shingle", F.coalesce("first_id", "doc_id").alias("doc_id"), "size", "place").distinct(), "postings"
    )
    tables.drop("shared")

    def verified(pairs: DataFrame, name: str) -> DataFrame:
        pairs = pairs.where("doc_id != other").select(F.least("doc_id", "other").alias("doc_id"), F.greatest("doc_id", "other").alias("other")).distinct()
        sized = pairs.join(histograms, "doc_id").join(histograms.select(F.col("doc_id").alias("other"), F.col("n_shingles").alias("size"), F.col("bins").alias("others")), "other")
        pairs = tables.write(sized.select("doc_id", "other", "n_shingles", "size", "bins", "others").mapInArrow(_within_reach(percent), "doc_id long, other long"), f"pairs-{name}")
        marks, size = _marked(pairs.select("doc_id").union(pairs.select("other")).distinct())
        marked = docs.where("doc_id IS NOT NULL").select("doc_id", "text", F.pmod(F.xxhash64("doc_id"), F.lit(size)).alias("bit"))
        sets = tables.write(marked.mapInArrow(_sets(k, spark.sparkContext.broadcast(marks)), "doc_id long, shingles binary"), f"sets-{name}")
        both = pairs.join(sets, "doc_id").join(sets.select(F.col("doc_id").alias("other"), F.col("shingles").alias("others")), "other").select("doc_id", "other", "shingles", "others")
        links = tables.write(both.mapInArrow(_verified(percent), "doc_id long, other long").distinct(), f"links-{name}")
        tables.drop(f"pairs-{name}", f"sets-{name}")
        return links

    links = verified(_central_pairs(postings, percent), "central")
    labels = connected_components(links, tables, "central")
    rest = verified(_remaining_pairs(postings, labels, percent), "rest")
    labels = connected_components(links.union(rest), tables, "all")
    components = classes.join(labels, F.col("first_id") == F.col("node"), "left").select("content", F.coalesce("component", "first_id").alias("component_id"))
    return contents.join(components, "content", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def similar_documents_at(spark: SparkSession, base: str) -> DataFrame:
    """The near-copy component of every document of the folder ``base``."""
    return link_similar(spark.read.parquet(table_path(base, "documents")))


def keep_one_of_similar(docs: DataFrame, k: int = 5, percent: int = 75) -> DataFrame:
    """The rows of ``docs`` that have the smallest doc_id of their component, with their own columns."""
    dropped = link_similar(docs, k, percent).where("doc_id != component_id").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(own_columns(docs))

"""Word and shingle hashes shared by the text operators.

Words are the runs of characters between ASCII white space (space, tab, line
feed, vertical tab, form feed, carriage return).  A word's hash is a 64-bit
xxHash of its UTF-8 bytes, so it is the same in every process and on every
machine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from salelens.llm.memory import release_memory

MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def word_hashes(texts: pa.Array, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """The word hashes of all ``texts``, end to end, and where each text starts (plus the end of the last).

    Each distinct word of the array is hashed once.  ``lower`` first turns A-Z
    into a-z.  A null text has no words.
    """
    texts = pc.fill_null(texts, "")
    lists = pc.ascii_split_whitespace(pc.ascii_lower(texts) if lower else texts)
    words = lists.flatten().dictionary_encode()
    distinct = words.dictionary.to_pylist()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct))
    used = words.indices.to_numpy()
    starts = lists.offsets.to_numpy() - lists.offsets[0].as_py()
    if "" in distinct:  # before leading and after trailing white space
        real = used != distinct.index("")
        return hashes[used[real]], np.insert(np.cumsum(real), 0, 0)[starts]
    return hashes[used], starts


def text_slices(batch: pa.RecordBatch, size: int = 8_000_000) -> Iterator[pa.RecordBatch]:
    """Consecutive parts of a batch of about ``size`` bytes each, at least one row.

    What was needed for the batch is given back to the system after its last part.
    """
    rows = max(1, int(size * batch.num_rows / max(1, batch.nbytes)))
    for start in range(0, batch.num_rows, rows):
        yield batch.slice(start, rows)
    release_memory()


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of each hash, so that any part of it can pick a bucket."""
    x = (x ^ (x >> np.uint64(31))) * MULTIPLIER
    return x ^ (x >> np.uint64(29))


def window_hashes(words: np.ndarray, k: int) -> np.ndarray:
    """One hash for each run of ``k`` consecutive word hashes, in order; none if there are fewer words."""
    n = len(words) - k + 1
    if n <= 0:
        return words[:0]
    total = np.full(n, k, np.uint64)
    for i in range(k):
        total = mix(total ^ words[i:i + n])
    return total


def shingles(words: np.ndarray, k: int) -> np.ndarray:
    """The distinct ``k``-word shingle hashes, sorted; a shorter text is one shingle, an empty one has none."""
    return np.unique(window_hashes(words, min(k, len(words)))) if len(words) else words

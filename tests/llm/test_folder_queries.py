"""The queries over a folder of documents, column by column against plain versions; all texts are made up."""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from salelens.llm import language, packing, quality, sharding, toxicity

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LETTERS = {"en": "etaoinshr", "de": "enisratßü"}


def checksum(doc_id: int) -> int:
    return zlib.crc32(str(doc_id).encode())


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    rng = random.Random(1)

    def prose(lang: str, n: int) -> str:
        return " ".join("".join(rng.choices(LETTERS[lang], k=rng.randint(2, 7))) for _ in range(n))

    out = [prose("en" if i % 2 else "de", rng.randint(60, 120)) for i in range(200)]
    odd = [None, "", " \n\t", "a b c a b c", "## x\n## x\n\n été|", "same line\n" * 40, "one two three " * 60, "a <|endoftext|> b", prose("en", 5000)]
    return {3 * i: t for i, t in enumerate(out + odd)}


@pytest.fixture(scope="module")
def folder(spark, texts, tmp_path_factory) -> str:
    base = str(tmp_path_factory.mktemp("corpus"))
    rows = [(d, t, ["de", "en"][d // 3 % 2], "ab"[d % 2], len(t or "")) for d, t in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").repartition(3).write.parquet(f"{base}/documents.parquet")
    labels = [(d, int(d % 5 > 0), int(d % 6 == 0)) for d in texts if d % 4]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{base}/labels.parquet")
    return base


def test_language_rows(spark, folder, texts):
    got = {r.doc_id: r for r in language.language_at(spark, folder).collect()}
    assert got.keys() == texts.keys()
    for d, t in texts.items():
        assert got[d].held_out == (checksum(d) % 3 == 1) and 0 <= got[d].score <= 1
        assert got[d].lang_pred == (["de", "en"][d // 3 % 2] if d < 600 else got[d].lang_pred if re.search(r"[^\W\d_]", t or "") else "und")


def test_shard_rows(spark, folder, texts):
    got = {r.doc_id: r for r in sharding.balanced_shards_at(spark, folder).collect()}
    assert got.keys() == texts.keys() and {r.law for r in got.values()} == {"bytes"} and {r.grown_shard for r in got.values()} == {None}
    for d, t in texts.items():
        data = (t or "").encode()
        assert (got[d].size, got[d].text_crc32) == (len(data) + 16, zlib.crc32(data)) and 0 <= got[d].shard < 40
    order = [(got[d].shard, got[d].slot) for d in sorted(texts)]
    assert order == sorted(order) and all(s == 0 or (shard, s - 1) in order for shard, s in order)


def test_packed_pieces(spark, folder, texts):
    encoder = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")
    ids = {d: np.array([*encoder.encode(t or "", add_special_tokens=False).ids, 1], "<u4") for d, t in texts.items()}
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in packing.packed_pieces_at(spark, folder).collect():
        assert r.doc_tokens == len(ids[r.doc_id]) and r.ids_crc32 == zlib.crc32(ids[r.doc_id][r.start:r.start + r.length])
        pieces[r.doc_id].append((r.start, r.length))
        sequences[r.sequence_id].append((r.offset, r.length))
    for d, own in pieces.items():
        assert [s for s, _ in sorted(own)] == [sum(n for _, n in sorted(own)[:i]) for i in range(len(own))] and sum(n for _, n in own) == len(ids[d])
    sizes = []
    for own in sequences.values():
        assert [o for o, _ in sorted(own)] == [sum(n for _, n in sorted(own)[:i]) for i in range(len(own))]
        sizes.append(sum(n for _, n in own))
    assert pieces.keys() == texts.keys() and max(sizes) <= 2048 and len(sizes) == -(-sum(map(len, ids.values())) // 2048)


def test_quality_rows(spark, folder, texts):
    got = {r.doc_id: r for r in quality.quality_at(spark, folder).collect()}
    assert got.keys() == texts.keys()
    for d, t in texts.items():
        words, seen, repeated = WORD.findall(t or ""), set(), set()
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        often = {w for w, n in Counter(windows).items() if n > 1}
        for i, w in enumerate(windows):
            repeated |= {i, i + 1, i + 2} if w in often else set()
        copies = 0
        for line in (t or "").split("\n"):
            if WORD.search(line):
                copies += line in seen
                seen.add(line)
        failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
        r = got[d]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", t or "")), copies, len(repeated), failed)
        assert not (r.base_failed and r.kept)


def test_toxicity_rows(spark, folder, texts):
    got = {r.doc_id: r for r in toxicity.toxicity_at(spark, folder).collect()}
    assert got.keys() == texts.keys()
    for d, r in got.items():
        assert r.held_out == (checksum(d) % 4 == 2) and 0 <= r.score <= 1 and r.predicted == int(r.score >= 0.3)

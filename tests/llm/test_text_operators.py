"""Document operators on small hand-made tables (all texts are made up), against brute force."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from salelens.llm import language, mixing, packing, quality, sharding, similarity_join, token_files, toxicity
from salelens.session import scratch_path

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long, score string, part int"
ODD_TEXTS = [None, "", "  \n ", "one", "two words", "a  b\n\nc\t d e 　f", "\n", "12 ### $$$", "été é 中文 'll <|endoftext|>", "x" * 3000]


def words(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdefgh", k=rng.randint(2, 6))) for _ in range(n)]


def changed(text: list[str], places: list[int]) -> list[str]:
    return [f"changed{i}" if i in places else w for i, w in enumerate(text)]


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    base, other, shared = words(1, 120), words(2, 300), words(3, 60)
    texts = [
        *ODD_TEXTS, " ".join(base), " ".join(base).upper(), " ".join(changed(base, [60])), " ".join(changed(base, [20, 90])), " ".join(changed(base, [5, 30, 55, 80, 105])),
        " ".join(other), " ".join(words(4, 80) + shared + words(5, 80)), " ".join(words(6, 50) + changed(shared, [30]) + words(7, 90)), " ".join(words(8, 20_000)), "one",
    ]
    return [(i * 3, t, ["en", "de", None][i % 3], ["a", "a", "b", None][i % 4], len(t or ""), "kept", 7) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCUMENT)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCUMENT)


def shingle_set(text: str | None) -> set:
    w = (text or "").encode().lower().split()
    return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def test_similar_documents_match_brute_force(docs, rows, empty):
    sets = {r[0]: shingle_set(r[1]) for r in rows}
    component = {d: d for d in sets}
    for _ in sets:
        for a, x in sets.items():
            for b, y in sets.items():
                if x and y and 100 * len(x & y) >= 75 * len(x | y):
                    component[a] = component[b] = min(component[a], component[b])
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similarity_join.link_similar(docs).collect()}
    assert got == {d: (len(s), component[d]) for d, s in sets.items()}
    assert len(set(component.values())) < len(sets) - 3
    kept = similarity_join.keep_one_of_similar(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == set(component.values())
    assert similarity_join.link_similar(empty).count() == 0


def test_a_large_group_of_near_copies_stays_one_component(spark):
    base = words(9, 150)
    texts = [(i, " ".join(changed(base, random.Random(i).sample(range(150), i % 12)))) for i in range(400)]
    sets = {i: shingle_set(t) for i, t in texts}
    near = {i for i, s in sets.items() if 100 * len(s & sets[0]) >= 75 * len(s | sets[0])}
    got = {r.doc_id: r.component_id for r in similarity_join.link_similar(spark.createDataFrame(texts, "doc_id long, text string")).collect()}
    assert {got[i] for i in near} == {0}


def test_shards_are_contiguous_and_balanced(docs, rows, empty, spark):
    got = sorted(sharding.assign_shards(docs, 4).collect())
    assert [(r.doc_id, r.size, r.text_crc32) for r in got] == [(i, len((t or "").encode()) + 16, zlib.crc32((t or "").encode())) for i, t, *_ in rows]
    assert [r.shard for r in got] == sorted(r.shard for r in got)
    slots: dict[int, list] = {}
    for r in got:
        slots.setdefault(r.shard, []).append(r.slot)
    assert all(s == list(range(len(s))) for s in slots.values())
    even = sharding.assign_shards(spark.range(1000).selectExpr("id AS doc_id", "repeat('x', 84) AS text"), 40).groupBy("shard").count().collect()
    assert {r["count"] for r in even} == {25} and len(even) == 40
    path = scratch_path(spark, "shards-test")
    sharding.write_shards(docs, path, 4)
    stored = spark.read.parquet(path)
    assert {(r.doc_id, r.shard) for r in stored.collect()} == {(r.doc_id, r.shard) for r in got}
    assert sharding.assign_shards(empty).count() == 0


def test_token_files_hold_the_ids_of_every_text(spark, docs, rows, empty):
    folder = os.environ["TOKENIZER_DIR"]
    encoder = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    path = scratch_path(spark, "tokens-test")
    token_files.write_token_files(docs, path, folder, shard_tokens=500)
    got = {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in token_files.stored_documents(token_files.read_token_files(spark, path)).collect()}
    at = 0
    for doc_id, text, *_ in rows:
        ids = np.array([*encoder.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        assert got[doc_id] == (at, len(ids), zlib.crc32(ids))
        at += len(ids)
    path = scratch_path(spark, "tokens-test")
    token_files.write_token_files(empty, path, folder)
    assert token_files.stored_documents(token_files.read_token_files(spark, path)).count() == 0


def test_packed_sequences_hold_every_id_once(docs, rows, empty):
    folder = os.environ["TOKENIZER_DIR"]
    encoder = Tokenizer.from_file(f"{folder}/word_bpe_49k.json")
    ids = [i for _, text, *_ in rows for i in [*encoder.encode(text or "", add_special_tokens=False).ids, 1]]
    sequences = sorted(packing.pack_sequences(docs, folder, size=64).collect())
    assert [i for s in sequences for i in np.frombuffer(s.ids, "<u2").tolist()] == ids
    assert {s.n_tokens for s in sequences[:-1]} == {64}
    assert sum(d.length for s in sequences for d in s.documents) == len(ids)
    assert packing.pack_sequences(empty, folder).count() == 0


def test_quality_counts_match_their_definitions(docs, spark, empty):
    text = "a b c a b c\n## x\n## x\n\n été|"
    got = quality.measure(spark.createDataFrame([(1, text, None)], "doc_id long, text string, lang string")).first()
    assert (got.n_words, got.word_chars, got.n_symbols, got.n_dup_lines, got.n_repeat_words) == (11, 16, 5, 1, 6)
    labels = spark.createDataFrame([(0, 1)], "doc_id long, quality int")
    ruled = quality.apply_quality_rules(docs, labels).collect()
    assert len(ruled) == docs.count() and all(r.kept == (not r.base_failed) for r in ruled)
    assert quality.apply_quality_rules(empty, labels).count() == 0


def test_cutoffs_keep_their_promise():
    assert quality.false_rejection_bound(0, 100, 0.05) == pytest.approx(1 - 0.05 ** 0.01, abs=1e-6)
    assert quality.false_rejection_bound(3, 3, 0.05) == 1
    good, bad = np.zeros(quality.STEPS + 1, int), np.zeros(quality.STEPS + 1, int)
    good[2], bad[20] = 5000, 300
    assert quality.choose_cutoff(good, bad, 0.01, 0.01) == 19
    assert quality.choose_cutoff(good // 100, bad, 0.01, 0.01) == quality.STEPS


def test_language_is_told_from_the_text(spark, empty):
    samples = {"en": "the quick thing with that which", "de": "der schnelle und nicht auch eine", "fr": "le rapide avec une dans les", "es": "el rápido con una para los"}
    rows = [(i, " ".join(random.Random(i).choices(text.split(), k=30)), lang) for i, (lang, text) in enumerate(list(samples.items()) * 30)]
    known = spark.createDataFrame(rows[:80], "doc_id long, text string, lang string")
    asked = spark.createDataFrame([*rows[80:], (900, None, "en"), (901, "123 ...", "en")], "doc_id long, text string, lang string")
    got = {r.doc_id: r for r in language.add_language(asked, known).collect()}
    assert all(got[i].lang_pred == lang and 0 <= got[i].score <= 1 for i, _, lang in rows[80:])
    assert got[900].lang_pred == got[901].lang_pred == "und"
    assert {r.lang_pred for r in language.add_language(asked, empty).collect()} == {"und"}
    assert language.keep_known_languages(asked, known).count() == 40


def test_noise_and_unseen_languages_are_dropped(spark):
    """The noise and all texts are made up."""
    samples = {"en": "the quick thing with that which", "de": "der schnelle und nicht auch eine", "fr": "le rapide avec une dans les", "es": "el rápido con una para los"}
    rows = [(i, " ".join(random.Random(i).choices(text.split(), k=30)), lang) for i, (lang, text) in enumerate(list(samples.items()) * 60)]
    rng = random.Random(1)
    noise = [(1000 + i, " ".join("".join(rng.choices("bcdfghjklmnpqrstvwxyz", k=7)) for _ in range(40)), None) for i in range(20)]
    finnish = [(2000 + i, " ".join(rng.choices("talo ja metsä ovat kaukana mutta järvi on lähellä kun aurinko nousee".split(), k=40)), None) for i in range(20)]
    schema = "doc_id long, text string, lang string"
    kept = {r.doc_id for r in language.keep_known_languages(spark.createDataFrame(rows + noise + finnish, schema), spark.createDataFrame(rows, schema)).collect()}
    assert len(kept & set(range(240))) >= 238 and not kept - set(range(240))


def test_toxicity_is_learned_without_harmless_labels(spark, empty):
    rows = [(i, " ".join(words(i, 60) + (["nastyword", "uglyword"] if i % 5 == 0 else []))) for i in range(600)]
    docs = spark.createDataFrame([*rows, (900, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(300)], "doc_id long, toxic int")
    got = {r.doc_id: r.score for r in toxicity.toxicity_scores(docs, docs, labels).collect()}
    assert len(got) == 601 and all((got[i] >= 0.3) == (i % 5 == 0) for i in range(300, 600)) and got[900] < 0.3
    assert toxicity.toxicity_scores(empty, docs, labels).count() == 0
    assert {r.score for r in toxicity.toxicity_scores(docs, empty, labels).collect()} == {0.0}


def test_raking_reaches_every_margin():
    cells, labels = np.array([10.0, 20, 30, 40]), [np.array([0, 0, 1, 1]), np.array([0, 1, 0, 1])]
    fitted = mixing.rake(cells, labels, [np.array([0.5, 0.5]), np.array([0.3, 0.7])])
    assert np.bincount(labels[0], fitted) == pytest.approx([0.5, 0.5]) and np.bincount(labels[1], fitted) == pytest.approx([0.3, 0.7])
    chance = mixing.keep_probabilities(cells, fitted, 0.5)
    assert (chance * cells).sum() == pytest.approx(50) and chance.max() <= 1


def test_the_mix_reaches_its_targets_or_says_that_it_cannot(spark):
    texts = [(i, " ".join(words(i % 7, 40)), "en" if i % 10 else "es", "a" if i % 3 else "b") for i in range(600)]
    docs = spark.createDataFrame(texts, "doc_id long, text string, lang string, source string")
    equal = {"lang": {"en": 0.5, "es": 0.5}}
    got = mixing.mix_to_targets(docs, power=1, targets=equal).groupBy("lang").agg({"probability": "sum"}).collect()
    assert len(got) == 2 and got[0][1] == pytest.approx(got[1][1], rel=0.01)
    with pytest.raises(ValueError, match="lang es"):
        mixing.mix_to_targets(docs, keep_share=0.8, power=1, targets=equal)


def test_mixture_covers_every_document(docs, empty):
    got = mixing.mix_to_targets(docs, keep_share=1.0).collect()
    assert len(got) == docs.count() and all(r.kept for r in got)
    assert mixing.sample_mix(docs).columns == docs.columns
    assert mixing.mix_to_targets(empty).count() == 0

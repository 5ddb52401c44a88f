"""The corpus steps on documents with columns of their own, and the mixture's promises; all texts are made up."""

from __future__ import annotations

import random

import numpy as np
import pytest

from salelens.llm import encoding, mixing

SCHEMA = "doc_id long, text string, lang string, source string, score string, lang_pred string, part int, shard string, `a.b` string, _language0 int"
LETTERS = {"en": "etaoinshr", "de": "enisratßü", "fr": "esaitnéèç"}


def prose(lang: str, seed: int, n: int = 80) -> str:
    rng = random.Random(f"{lang}{seed}")
    return " ".join("".join(rng.choices(LETTERS[lang], k=rng.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    texts = [(prose(lang, i), lang) for i in range(40) for lang in LETTERS]
    texts += [(f"{prose('en', 100)} {prose('en', i)}", "en") for i in range(200, 204)] + [(texts[0][0], "en"), (None, "en"), ("123", None)]
    return spark.createDataFrame([(i, t, lang, "ab"[i % 2], "own", "mine", 7, "s", "dotted", 1) for i, (t, lang) in enumerate(texts)], SCHEMA)


def words_kept(docs):
    found = mixing.mix_to_targets(docs).toPandas()
    return found, (found.probability * found.n_words).sum() / found.n_words.sum()


@pytest.mark.filterwarnings("ignore:the mix cannot reach")
def test_a_rare_value_does_not_cost_the_rest(spark):
    rng = random.Random(3)
    rows = [(i, prose(lang := rng.choices(["en", "de", "fr"], [6, 2, 2])[0], i % 50), lang, rng.choice("aaab")) for i in range(1500)]
    schema = "doc_id long, text string, lang string, source string"
    found, share = words_kept(spark.createDataFrame(rows, schema))
    more, share_with_rare = words_kept(spark.createDataFrame([*rows, (9999, prose("en", 9), "xx", "c")], schema))
    assert share > 0.5 and abs(share - share_with_rare) < 0.01
    assert more[more.doc_id == 9999].probability.tolist() == [1.0]
    for margin in ("lang", "source"):
        words = found.groupby(margin).n_words.sum()
        kept = (found.probability * found.n_words).groupby(found[margin]).sum()
        assert kept.to_numpy() / kept.sum() == pytest.approx((words**0.7 / (words**0.7).sum()).to_numpy(), abs=0.005)


def test_bounded_raking_holds_full_cells():
    words, labels = np.array([10.0, 90, 100, 100]), [np.array([0, 0, 1, 1]), np.array([0, 1, 0, 1])]
    targets = [np.array([0.4, 0.6]), np.array([0.5, 0.5])]
    total = mixing.reachable_words(words, labels, targets)
    chance = mixing.bounded_rake(words, labels, targets, 0.7 * total)
    assert total == pytest.approx(220) and chance.max() <= 1
    for label, target in zip(labels, targets):
        assert np.bincount(label, words * chance) == pytest.approx(target * 0.7 * total, rel=1e-4)


def test_added_tokens_are_found_in_texts():
    import os

    import pyarrow as pa
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    texts = ["a <|endoftext|> b", "plain words", "<|ENDOFTEXT|><|startoftext|>x", "", None, "so <|endoftext|>"]
    for file, encoder in (("byte_bpe_50k.json", encoding.byte_level_encoder), ("word_bpe_49k.json", encoding.word_encoder)):
        plain = Tokenizer.from_file(f"{folder}/{file}")
        ids, sizes = encoder(folder).encode(pa.array(texts), 0)
        expected = [[*plain.encode(t or "", add_special_tokens=False).ids, 0] for t in texts]
        assert sizes.tolist() == [len(e) for e in expected] and ids.tolist() == sum(expected, [])

"""Conversation repair, spelling variants and licence notices against brute force; all rows are made up."""

from __future__ import annotations

import hashlib
import heapq
import random
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from salelens.llm import conversations, licences, spelling

TURNS = "conv_id long, turn long, role string, text string, audit string, extra int"
STEP = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}


def cheapest_repair(rows: list[tuple]) -> tuple:
    """Shortest path over all edits, by cost and then by audit."""
    rows = sorted(((t, r or "", x or "") for t, r, x in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    seen, faults = set(), []
    for _, role, text in rows:
        end = text.rstrip(" \t\n\x0b\f\r")[-1:]
        faults.append("blank" if not end else "duplicate" if (role, text) in seen else "" if end in ".!?" else "truncated")
        seen.add((role, text))
    turns = [t for t, *_ in rows if t is not None]
    gaps = max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    heap, done = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, i, state, lines = heapq.heappop(heap)
        if i == len(rows) and state in ("", "a"):
            break
        if (i, state) in done:
            continue
        done.add((i, state))

        def go(letter, price, role, text, took):
            if (state, role[:1]) in STEP:
                heapq.heappush(heap, (cost + price, audit + letter, i + took, STEP[state, role[:1]], (*lines, f"{role}:{text}")))

        for role in ("user", "assistant"):
            go("I", 3, role, "", 0)
        if i < len(rows):
            heapq.heappush(heap, (cost + 4, audit + "D", i + 1, state, lines))
            if faults[i] not in ("blank", "duplicate"):
                more = 3 * (faults[i] == "truncated")
                go("K", more, rows[i][1], rows[i][2], 1)
                for role in ("user", "assistant"):
                    go("R", more + 3, role, rows[i][2], 1)
    return gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest()


@pytest.fixture(scope="module")
def turns() -> list[tuple]:
    rng = random.Random(1)
    texts = ["Yes.", "No!", "And then", "", " \n", "Why?  ", "é.", None]
    rows = [(c, rng.choice([None, *range(8)]), rng.choice(["system", "user", "user", "assistant", "assistant", "tool", "", None]), rng.choice(texts)) for c in range(150) for _ in range(rng.randint(1, 9))]
    rows += [(200, i, rng.choice(["user", "assistant", "system"]), f"Turn {i}" + "." * rng.randint(0, 1)) for i in range(2000)]
    return rows + rows[:40]


def test_repairs_are_the_cheapest_ones(spark, turns):
    table = spark.createDataFrame([(*r, "own", 1) for r in [*turns, (None, 1, "user", "Lost.")]], TURNS)
    by_conversation = defaultdict(list)
    for conv, *row in turns:
        by_conversation[conv].append(row)
    got = {r.conv_id: tuple(r[c] for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256")) for r in conversations.repair_conversations(table).collect()}
    assert got == {c: cheapest_repair(rows) for c, rows in by_conversation.items()}
    assert conversations.repair_conversations(table.limit(0)).count() == 0


def test_long_conversations_are_repaired_in_parts(monkeypatch):
    rng = random.Random(2)
    rows = [(conv, i, rng.randrange(4), rng.random() < 0.1, rng.random() < 0.2, rng.randrange(99), 0) for conv in range(5) for i in range(rng.randint(1, 300))]
    names = ["conv_id", "turn", "role", "blank", "cut", "key", "key2"]
    table = pa.Table.from_pydict({n: list(c) for n, c in zip(names, zip(*rows))})

    def audits():
        return [r for b in conversations._judge_all(iter(table.to_batches(max_chunksize=70))) for r in b.to_pylist()]

    whole = audits()
    for block, chunk in ((1, 50_000), (7, 10), (64, 100)):
        monkeypatch.setattr(conversations, "BLOCK", block)
        monkeypatch.setattr(conversations, "CHUNK", chunk)
        assert audits() == whole


def one_edit_apart(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    return a != b and len(b) - len(a) < 2 and any(a[:i] + b[i] + a[i + len(a) + 1 - len(b):] == b for i in range(len(b)))


def test_variants_match_all_pairs(spark):
    rng = random.Random(3)
    roots = ["".join(rng.choices("abcdeé", k=rng.randint(6, 11))) for _ in range(40)]
    bag = Counter({w: 5 * rng.randint(1, 40) for w in roots})
    for _ in range(250):
        word = list(rng.choice(list(bag)))
        at = rng.randrange(len(word))
        word[at:at + rng.randint(0, 1)] = rng.choices("abé", k=rng.randint(0, 1))
        bag["".join(word)] += rng.choice([1, 5, 6, 30])
    rows = [(w,) for w, n in bag.items() for _ in range(n)] + [(None,), ("",)]
    known = {w: n for w, n in bag.items() if n >= 5 and len(w) >= 6}
    near = {w: [v for v in known if one_edit_apart(w, v)] for w in known}
    best = {w: min(v, key=lambda x: (-known[x], x)) for w, v in near.items() if v}
    form = {w: b for w, b in best.items() if known[b] >= 5 * known[w]}

    def root(w):
        return root(form[w]) if w in form else w

    got = {tuple(r) for r in spelling.spelling_variants(spark.createDataFrame(rows, "word string")).collect()}
    assert got == {(w, form.get(w), root(w), n, len(near[w]), known.get(form.get(w))) for w, n in known.items()}
    assert any(form.get(f) for f in form.values())
    assert spelling.spelling_variants(spark.createDataFrame([], "word string")).count() == 0


def test_words_are_runs_of_latin_letters(spark):
    docs = spark.createDataFrame([(1, "Été-ÉTÉ don't\n x9y 中文"), (2, None), (3, "")], "doc_id long, text string")
    assert [tuple(r) for r in spelling.words_in(docs).collect()] == [(1, w) for w in ["Été", "ÉtÉ", "don", "t", "x", "y"]]


def test_the_cheapest_disjoint_grams_are_chosen():
    rng = random.Random(4)
    for _ in range(200):
        places = sorted(rng.sample(range(12), 5))
        costs = [rng.randint(1, 9) for _ in places]
        chosen = spelling.cheapest_disjoint(places, costs)
        price = dict(zip(places, costs))
        assert sum(price[p] for p in chosen) == min(price[a] + price[b] for a in places for b in places if b - a >= 2)


def licence_facts(text: str | None) -> tuple:
    """Every block of every template, one by one."""
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    places = [(i, t.label) for t in licences.PHRASES for i in range(len(words)) if words[i:i + len(t.words)] == t.words]
    labels = {t.label for t in licences.NOTICES for i in range(len(words)) if len(set(t.words) & set(words[i:i + len(t.words)])) >= t.needed}
    starts, base = [i for i, _ in places], {label for _, label in places}
    return len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted(base)), ",".join(sorted(base | labels))


def test_notices_match_every_block(spark, tmp_path):
    rng = random.Random(5)
    vocabulary = sorted({w for t in licences.NOTICES for w in t.words})
    texts = [None, "", " ", "MIT License", "the MIT\n\nLicense, apache-license; GNU General Public License. mit license", "mitlicense license mit", "é" * 50]
    for t in licences.NOTICES * 12:
        words = [w for w in t.words if rng.random() > 0.12]
        for _ in range(rng.randint(0, 3)):
            words.insert(rng.randint(0, len(words)), rng.choice(vocabulary + ["other"]))
        texts.append(" ".join(rng.choices(vocabulary, k=rng.randint(0, 30)) + words + rng.choices(["x", "y"], k=rng.randint(0, 30))).title())
    rows = [(i, t, 1) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, found int").write.parquet(str(tmp_path / "documents.parquet"))
    got = {r.doc_id: tuple(r)[1:] for r in licences.licences_at(spark, str(tmp_path)).collect()}
    assert {i: g[:6] for i, g in got.items()} == {i: licence_facts(t) for i, t, _ in rows}
    assert all((g[6] > 0) == bool(g[5]) and g[6] <= 1 for g in got.values())
    assert len({g[5] for g in got.values()}) > 8

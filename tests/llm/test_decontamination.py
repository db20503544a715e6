"""Benchmark overlap against a search of every window at every word."""

import random
import re

import numpy as np
import pytest

from tracelens.llm.decontamination import benchmark_overlap
from tracelens.llm.fm_index import PhraseIndex


def _words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _expected(docs, items, window):
    out = []
    for doc_id, text, *_ in docs:
        words, hit, names = _words(text), set(), set()
        for item_id, item, *_ in items:
            told = _words(item)
            for start in range(max(1, len(told) - window + 1) if told else 0):
                phrase = told[start : start + window]
                for at in range(len(words) - len(phrase) + 1):
                    if words[at : at + len(phrase)] == phrase:
                        hit.update(range(at, at + len(phrase)))
                        names.add(str(item_id))
        out.append((doc_id, len(words), sorted(hit), sorted(names)))
    return sorted(out, key=str)


def _found(df):
    rows = []
    for r in df.collect():
        spans = [(s["first"], s["last"]) for s in r["spans"]]
        assert all(a[1] + 1 < b[0] for a, b in zip(spans, spans[1:]))
        rows.append((r["doc_id"], r["n_words"], [w for first, last in spans for w in range(first, last + 1)], r["items"]))
    return sorted(rows, key=str)


def _tables(spark, docs, items):
    return (
        spark.createDataFrame(docs, "doc_id long, text string, items string, spans int").repartition(3),
        spark.createDataFrame(items, "item_id long, text string, words string"),
    )


@pytest.mark.parametrize("settings", [{}, {"shard_words": 40}, {"block_bytes": 60}])
def test_equals_search_at_every_word(spark, settings):
    chance = random.Random(5)
    vocabulary = ["Ab", "c1", "é", "Ünd", "x", "７"]
    items = [(i, " ".join(chance.choices(vocabulary, k=chance.choice([2, 3, 5, 6, 9])))) for i in range(12)]
    items += [(20, None), (21, "... !"), (22, items[0][1]), (3, "x"), items[1]]
    docs = []
    for i in range(60):
        words = chance.choices([*vocabulary, "other", "word"], k=chance.randrange(60))
        if i % 3 == 0:
            words += items[i % 12][1].upper().replace("É", "é").split() * 2
        docs.append((i, chance.choice([" ", ", ", "\n"]).join(words)))
    docs += [(100, None), (101, ""), (None, items[2][1]), docs[0]]
    docs, items = [(*d, "clash", 1) for d in docs], [(*i, "clash") for i in items]
    assert _found(benchmark_overlap(*_tables(spark, docs, items), window=4, **settings)) == _expected(docs, items, 4)


def test_long_item_and_long_text(spark):
    chance = random.Random(6)
    long_item = " ".join(f"w{chance.randrange(500)}" for _ in range(12_000))
    words = long_item.split()
    text = " ".join(["filler"] * 2_000_000 + words[4_990:5_020] + ["filler"] + words[11_990:])
    docs, items = _tables(spark, [(1, text, "", 0), (2, " ".join(words[:9]), "", 0)], [(7, long_item, "")])
    found = {r["doc_id"]: r for r in benchmark_overlap(docs, items).collect()}
    assert [tuple(s) for s in found[1]["spans"]] == [(2_000_000, 2_000_029), (2_000_031, 2_000_040)]
    assert found[1]["items"] == ["7"] and found[2]["spans"] == []


def test_empty_tables(spark):
    docs, items = _tables(spark, [(1, "a b", "", 0)], [(1, "a b", "")])
    assert benchmark_overlap(docs.limit(0), items).count() == 0
    assert _found(benchmark_overlap(docs, items.limit(0))) == [(1, 2, [], [])]


def test_index_finds_every_occurrence():
    random = np.random.default_rng(2)
    words = np.append(random.integers(0, 4, 3000), 0)
    phrases = np.array([[1, 2, 0], [3, 3, 3], [2, 0, 0], [1, 1, 2]])
    got = sorted(zip(*(x.tolist() for x in PhraseIndex(words, 4).search(phrases))))
    assert got == sorted(
        (i, at) for i, p in enumerate(phrases) for at in range(3000) if (told := p[p > 0][::-1]).tolist() == words[at : at + len(told)].tolist()
    )

"""Quality and toxicity models on made-up texts."""

import random
import zlib

import pytest
from pyspark.sql import functions as F

from tracelens.llm import quality, toxicity
from tracelens.llm.training import collect_features, held_out, labelled_texts

WORDS = "river stone cloud table green walks quiet under seven paper lamp north field bread glass".split()
DOCUMENTS = "doc_id long, text string, target string, score double"


def _texts(mark, n=400, seed=1):
    """Made-up texts; ``mark`` turns every fifth one into a bad one."""
    random_ = random.Random(seed)
    rows = []
    for i in range(n):
        words = random_.choices(WORDS, k=random_.randint(20, 80))
        bad = i % 5 == 0
        rows.append((i, " ".join(mark(words, random_) if bad else words), int(bad)))
    return rows


def _insult(words, random_):
    # Made-up insults share a stem and take many endings.
    for _ in range(3):
        words.insert(random_.randrange(len(words)), "blorp" + random_.choice(["an", "ish", "ed", "er", "ster", "ly"]) + ".")
    return words


def _junk(words, random_):
    return [w + random_.choice(["###", "***", "%%%"]) for w in words]


CASES = [(toxicity.train, toxicity.toxicity_score, _insult, False), (quality.train, quality.quality_score, _junk, True)]


@pytest.mark.parametrize("train, score, mark, good", CASES)
def test_held_out_texts_are_told_apart(spark, train, score, mark, good):
    rows = _texts(mark)
    odd = [(1000, None), (1001, ""), (1002, " \n\t"), (1003, "word " * 200_000), (None, "no id"), (1, rows[1][1])]
    documents = spark.createDataFrame([(i, t, "other", 0.5) for i, t, _ in rows] + [(i, t, None, None) for i, t in odd], DOCUMENTS)
    labels = spark.createDataFrame([(i, bad != good) for i, _, bad in rows], "doc_id long, mark boolean")
    labels = labels.select("doc_id", F.col("mark").cast("int").alias("toxic"), F.col("mark").cast("int").alias("quality"))
    model = train(documents, labels)
    scored = documents.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score(F.col("text"), model).alias("score")).collect()
    assert len(scored) == len(rows) + len(odd)
    assert all(0 <= r["score"] <= 1 for r in scored)
    bad = {i: b for i, _, b in rows}
    unseen = [r for r in scored if r["held_out"] and r["doc_id"] in bad]
    assert len(unseen) > 40
    assert all((r["score"] >= 0.5) == (bool(bad[r["doc_id"]]) != good) for r in unseen)
    assert {r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % 5 == 0) for r in scored if r["doc_id"] is not None} == {True}


@pytest.mark.parametrize("labels", [[], [(i, 1, 1) for i in range(30)], [(i, 0, 0) for i in range(30)]])
def test_without_both_labels_every_text_is_kept(spark, labels):
    documents = spark.createDataFrame([(i, f"some text {i}", None, None) for i in range(30)], DOCUMENTS)
    labels = spark.createDataFrame(labels, "doc_id long, toxic int, quality int")
    toxic = toxicity.toxicity_score(F.col("text"), toxicity.train(documents, labels))
    good = quality.quality_score(F.col("text"), quality.train(documents, labels))
    assert documents.where(toxic < 0.01).where(good == 0.5).count() == 30
    assert documents.limit(0).select(toxic, good).count() == 0


def test_features_stay_within_their_limit(spark):
    features = spark.createDataFrame([(i, bytes(10), bytes(i)) for i in range(20)], "doc_id long, a binary, b binary")
    got = collect_features(features, ["a", "b"], 200)
    assert 5 < len(got) < 20 and sum(len(r["a"]) + len(r["b"]) for r in got) <= 200
    assert got == collect_features(features.repartition(3), ["a", "b"], 200) == sorted(got)
    assert len(collect_features(features, ["a", "b"], 1000)) == 20


def test_sample_is_bounded_and_leaves_out_what_cannot_be_learned(spark):
    documents = spark.createDataFrame([(i, "x" * (i + 1), None, None) for i in range(200)] + [(7, "again", None, None), (8, None, None, None)], DOCUMENTS)
    # Document 3 has contradicting labels, document 4 none.
    labels = spark.createDataFrame([(i, 1) for i in range(200)] + [(3, 0), (4, None), (None, 1)], "doc_id long, toxic int")
    got = labelled_texts(documents, labels.where("doc_id <> 4 or toxic is null"), "toxic", 1000, 150).collect()
    ids = [r["doc_id"] for r in got]
    assert len(ids) == len(set(ids)) and not {3, 4} & set(ids) and max(ids) < 150
    assert all(zlib.crc32(str(i).encode()) % 5 for i in ids)
    assert labelled_texts(documents, labels, "toxic", 20, 1000).count() <= 20


def test_toxic_phrase_of_ordinary_words_is_learned():
    """Made-up texts that all hold the same two words; only their order makes a text toxic."""
    import pandas as pd

    from tracelens.llm.words import WordTable

    random_ = random.Random(3)
    texts, labels = [], []
    for i in range(1300):
        words = random_.choices([w for w in WORDS if w not in ("paper", "lamp")], k=random_.randint(10, 30))
        at = random_.randrange(len(words))
        words[at:at] = ["paper", "lamp"] if i % 2 else ["lamp", "paper"]
        texts.append(" ".join(words))
        labels.append(i % 2)
    model = toxicity.fit([(toxicity._buckets(t.split()), label) for t, label in zip(texts[:1000], labels)])
    scores = model.scores(pd.Series(texts[1000:]), WordTable(model.word_rows))
    assert sum((s >= 0.5) == bool(label) for s, label in zip(scores, labels[1000:])) > 270


def test_cut_lies_in_the_widest_gap():
    import numpy as np

    assert toxicity._cut(np.array([0.0, 1.0, 5.0, 6.0]), np.array([0, 0, 1, 1])) == 3.0

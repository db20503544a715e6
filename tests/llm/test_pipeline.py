"""The corpus pipeline on made-up documents."""

import random

import pytest

import corpus_pipeline
from tests.llm.test_classifiers import _insult, _junk, _texts

from tracelens.session import fresh_work_dir


def test_each_stage_drops_what_it_should(spark):
    toxic, junk = _texts(_insult, 300), _texts(_junk, 300, seed=2)
    rows = [(i, t) for i, t, _ in toxic] + [(1000 + i, t) for i, t, _ in junk]
    words = random.Random(9).choices([f"w{i}" for i in range(500)], k=300)
    copies = [(3000 + i, " ".join(words)) for i in range(5)]
    odd = [(4000, None), (4001, "")]
    tables = fresh_work_dir(spark, "pipeline-test")
    documents = spark.createDataFrame([(i, t, "en", "s", 1) for i, t in rows + copies + odd], "doc_id long, text string, lang string, source string, n_chars long")
    documents.write.parquet(f"{tables}/documents.parquet")
    labels = [(i, 1, bad) for i, _, bad in toxic] + [(1000 + i, 1 - bad, 0) for i, _, bad in junk]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tables}/labels.parquet")

    docs, kept = documents, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, tables)
        assert docs.columns == documents.columns
        docs = spark.createDataFrame(docs.collect(), documents.schema)
        kept.append({r["doc_id"] for r in docs.collect()})
    assert not kept[0] & {i for i, _, bad in toxic if bad} and kept[0] >= {i for i, _, bad in toxic if not bad}
    assert not kept[1] & {1000 + i for i, _, bad in junk if bad} and kept[1] >= {1000 + i for i, _, bad in junk if not bad}
    assert {i for i, _ in copies} & kept[2] == {3000}
    assert {r["doc_id"] for r in corpus_pipeline.run(spark, tables).collect()} == kept[2]


def test_one_row_of_each_group_stays(spark):
    def text(seed):
        return " ".join(random.Random(seed).choices([f"w{i}" for i in range(500)], k=300))

    rows = [(2, text(1)), (1, text(1)), (1, text(1)), (1, text(2)), (None, text(1)), (None, text(3)), (None, text(3)), (4, text(2)), (5, None), (6, "")]
    docs = spark.createDataFrame([(i, t, "clash", "clash") for i, t in rows], "doc_id long, text string, content string, id string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    expected = [(1, text(1)), (1, text(2)), (None, text(3)), (5, None)]
    assert sorted(map(repr, ((r["doc_id"], r["text"]) for r in kept.collect()))) == sorted(map(repr, expected))
    assert corpus_pipeline.drop_near_duplicates(spark, docs.limit(0), "").count() == 0


@pytest.mark.parametrize("labels", [[], [(i, 0, 0) for i in range(50)], [(i, 1, 1) for i in range(50)]])
def test_documents_stay_without_labels_of_both_kinds(spark, labels):
    tables = fresh_work_dir(spark, "pipeline-labels")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tables}/labels.parquet")
    docs = spark.createDataFrame([(i, f"text {i}") for i in range(50)], "doc_id long, text string")
    for stage in (corpus_pipeline.drop_toxic, corpus_pipeline.keep_good_quality):
        assert stage(spark, docs, tables).count() == 50

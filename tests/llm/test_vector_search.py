"""Top-k search against brute force."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tracelens.llm.vector_search import top_k


def _expected(rows, k, asks):
    out = {}
    usable = [(i, [int(np.floor(256 * x)) for x in v]) for i, v in rows if v and all(x is not None and np.isfinite(x) for x in v)]
    for q, a in usable:
        if asks(q):
            scores = sorted((-sum(x * y for x, y in zip(a, b)), i) for i, b in usable if i != q and len(a) == len(b))
            out[q] = [(i, -s) for s, i in scores[:k]]
    return {q: found for q, found in out.items() if found}


@pytest.mark.parametrize("row_block, query_block", [(32_768, 8192), (50, 7)])
def test_equals_brute_force(spark, row_block, query_block):
    random = np.random.default_rng(1)
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(random.normal(size=(300, 16)).astype(np.float32))]
    rows += [(i, rows[10][1]) for i in range(300, 320)]  # ties
    rows += [(400, None), (410, []), (420, [None] * 16), (430, [float("nan")] * 16), (440, [0.0] * 16), (450, [0.5] * 3), (460, [0.25] * 3)]
    df = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<float>, score string")
    got = {}
    found = top_k(df, F.col("vec_id") % 10 == 0, 5, row_block=row_block, query_block=query_block)
    for r in found.orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
        assert r["rank"] == len(got[r["query_id"]])
    assert got == _expected(rows, 5, lambda q: q % 10 == 0)


def test_repeated_rows_ask_once_and_few_rows_are_all_returned(spark):
    df = spark.createDataFrame([(0, [1.0, 2.0]), (0, [1.0, 2.0]), (1, [-1.0, 0.5]), (2, [3.0, 0.0])], "vec_id long, embedding array<double>")
    got = [(r["rank"], r["vec_id"]) for r in top_k(df, F.col("vec_id") == 0).orderBy("rank").collect()]
    assert got == [(1, 2), (2, 1)]


def test_empty_table(spark):
    assert top_k(spark.createDataFrame([], "vec_id long, embedding array<float>"), F.lit(True)).count() == 0

"""Connected components against union-find."""

import random

import pytest

from tracelens.functions.components import connected_components


def _expected(edges):
    root = {}

    def find(x):
        while root.setdefault(x, x) != x:
            x = root[x]
        return x

    for a, b in edges:
        if a is not None and b is not None:
            x, y = sorted((find(a), find(b)))
            root[y] = x
    return {x: find(x) for x in list(root)}


CHAIN = [(i, i + 1) for i in range(200)]
STAR = [(500, i) for i in range(501, 1200)]
RANDOM = [(random.Random(1).randrange(400) + i % 7, random.Random(i).randrange(400)) for i in range(150)]


@pytest.mark.parametrize("edges", [CHAIN, CHAIN[::-1] + STAR, RANDOM, [(3, 3), (None, 4), (5, None)], []])
def test_components(spark, edges):
    df = spark.createDataFrame(edges, "x long, y long")
    got = {r["node"]: r["component"] for r in connected_components(df, "x", "y").collect()}
    assert got == _expected(edges)

"""Packing keeps every unit of every document and wastes little."""

from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tracelens.llm.packing import CAPACITIES, best_fit, pack


def test_best_fit_downsizes_and_fills():
    bins, offsets, capacity = best_fit([5, 3, 8, 2, 1], {4: 4.2, 8: 8.0})
    used = defaultdict(int)
    for b, n in zip(bins, [5, 3, 8, 2, 1]):
        used[b] += n
    assert sorted(used.values()) == [3, 8, 8]
    assert {int(b): int(c) for b, c in zip(bins, capacity)} == {b: 4 if n <= 4 else 8 for b, n in used.items()}


def test_size_is_chosen_by_what_fills_it():
    # Two pieces of 1,100 do not fit into the smallest size, which would stay almost half empty.
    lengths = np.array([1100] * 1000 + [300] * 20)
    bins, _, capacity = best_fit(lengths, CAPACITIES)
    sizes = dict(zip(bins.tolist(), capacity.tolist()))
    assert lengths.sum() > 0.93 * sum(sizes.values())
    assert sum(CAPACITIES[size] for size in sizes.values()) < 1.2 * lengths.sum()
    # A few short pieces alone still take the smallest size.
    assert best_fit([900, 500], CAPACITIES)[2].tolist() == [2048, 2048]


def _plain_best_fit(lengths, size):
    """Each piece, from long to short, goes to the open bin with the least room that holds it."""
    rooms = []
    for length in sorted(lengths, reverse=True):
        fitting = [r for r in rooms if r >= length]
        if fitting:
            rooms.remove(min(fitting))
        rooms.append((min(fitting) if fitting else size) - length)
    return sorted(size - r for r in rooms)


def test_equals_a_plain_best_fit():
    random = np.random.default_rng(8)
    for _ in range(300):
        lengths = random.integers(1, 60, random.integers(1, 60))
        bins, _, capacity = best_fit(lengths, {20: 21.0, 60: 60.0})
        # The large size costs less per unit and can always be filled as well, or shrinks at the end.
        loads = np.bincount(bins, lengths)
        if lengths.min() > 20:
            assert sorted(loads) == _plain_best_fit(lengths, 60)
        assert sorted(np.bincount(best_fit(lengths, {60: 1.0})[0], lengths)) == _plain_best_fit(lengths, 60)
        assert all(size == (20 if loads[b] <= 20 else 60) for b, size in zip(bins, capacity))


def test_large_ids_stay_exact_beside_a_missing_one(spark):
    ids = [2**60 + 1, 2**60 + 3, None]
    got = pack(spark.createDataFrame([(i, 10) for i in ids], "doc_id long, size long"), F.col("size")).collect()
    assert {r["doc_id"] for r in got} == set(ids)


@pytest.mark.parametrize("group_rows", [50_000, 300])
def test_all_pieces_are_placed_without_overlap(spark, group_rows):
    lengths = np.random.default_rng(1).lognormal(7, 1.5, 2000).astype(int).tolist()
    rows = [(i, n, "x") for i, n in enumerate(lengths)] + [(5000, 0, "x"), (5001, None, "x"), (5002, 100_000, "x"), (5003, 16384, "x"), (7, 100, "x"), (7, 100, "x")]
    df = spark.createDataFrame(rows, "doc_id long, size long, capacity string")
    got = pack(df, F.col("size"), group_rows=group_rows).toPandas()
    whole = defaultdict(int)
    for i, n, _ in rows:
        whole[i] += n or 0
    assert got.groupby("doc_id")["length"].sum().to_dict() == dict(whole)
    full = 0
    for _, s in got.groupby("sequence_id"):
        s = s.sort_values(["offset", "length"])
        assert (s["offset"].to_numpy() == np.concatenate([[0], s["length"].cumsum()[:-1]])).all()
        assert s["length"].sum() <= s["capacity"].iloc[0] and s["capacity"].nunique() == 1 and s["capacity"].iloc[0] in CAPACITIES
        full += s["capacity"].iloc[0]
    assert got["length"].sum() > 0.97 * full


def test_empty_table(spark):
    assert pack(spark.createDataFrame([], "doc_id long, size long"), F.col("size")).count() == 0

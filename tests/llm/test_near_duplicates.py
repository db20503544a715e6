"""SimHash and embedding groups against brute force."""

import numpy as np
import pytest
import xxhash

from tracelens.llm.embedding_dedup import near_duplicate_vectors
from tracelens.llm.simhash import GrayIndex, fingerprint_of, gray_rank, near_duplicate_components, simhash


def _components(n, linked):
    """Smallest number reachable over an n x n matrix of links."""
    label = np.arange(n)
    while True:
        new = np.minimum(label, np.where(linked, label, n).min(axis=1, initial=n))
        if (new == label).all():
            return label
        label = new


def _slow_fingerprint(text):
    words = [w.decode() for w in (text or "").encode().lower().split()]
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


TEXTS = [None, "", " \t\n", "One", "one", "two words", "a b c d e f g", "Ä É x\x0by ü", "a b a b a b a b", "w " * 3000, "no break stays one word"]


def test_fingerprints_equal_a_plain_count_of_bits(spark):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(TEXTS)], "id int, text string").select("id", simhash("text").alias("f"))
    for r in df.collect():
        assert r["f"] % (1 << 64) == _slow_fingerprint(TEXTS[r["id"]])
    assert fingerprint_of("") == 0


def test_gray_rank_orders_the_reflected_sequence():
    n = np.arange(5000, dtype=np.uint64)
    assert (gray_rank(n ^ (n >> np.uint64(1))) == n).all()


def _families(random, n, most=5):
    """Random fingerprints, each with near ones."""
    base = random.integers(0, 1 << 63, n, dtype=np.uint64) * np.uint64(2)
    near = base[random.integers(0, n, 3 * n)]
    for _ in range(most):
        near ^= np.where(random.random(3 * n) < 0.4, np.uint64(1) << random.integers(0, 64, 3 * n).astype(np.uint64), np.uint64(0))
    return np.unique(np.concatenate([base, near]))


@pytest.mark.parametrize("distance", [0, 1, 2, 4])
def test_index_finds_exactly_the_near_fingerprints(distance):
    values = _families(np.random.default_rng(distance), 300)
    a, b = GrayIndex(values).within(values, distance)
    got = np.zeros((len(values), len(values)), bool)
    got[a, b] = True
    assert (got == (np.bitwise_count(values[:, None] ^ values) <= distance)).all()


@pytest.mark.parametrize("cell_rows", [32_768, 400])
def test_components_equal_brute_force(spark, monkeypatch, cell_rows):
    from tracelens.llm import simhash as module

    monkeypatch.setattr(module.fingerprint_links, "__defaults__", (cell_rows,))
    random = np.random.default_rng(3)
    # A crowd that differs in eleven bits spread over the word.
    dense = np.uint64(0xABCD << 40) ^ sum(random.integers(0, 2, 1500, dtype=np.uint64) << np.uint64(6 * i) for i in range(11))
    values = np.concatenate([_families(random, 200), dense, np.zeros(30, np.uint64)])
    rows = [(i * 3, int(v.astype(np.int64))) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows + [(None, 0)], "doc_id long, fingerprint long")
    got = {r["doc_id"]: r["component_id"] for r in near_duplicate_components(df, 2).collect()}
    expected = _components(len(values), np.bitwise_count(values[:, None] ^ values) <= 2)
    assert got.pop(None) == got[rows[-1][0]]
    assert got == {i * 3: c * 3 for i, c in enumerate(expected)}


def test_rows_that_share_or_lack_an_id_are_grouped_by_fingerprint(spark):
    far = 0xFFFF << 20
    rows = [(3, 0), (5, 1), (5, far), (9, far + 1), (None, 0b111), (7, 0b11111), (None, far << 20), (8, 0xFF << 50)]
    df = spark.createDataFrame(rows, "doc_id long, fingerprint long").selectExpr("*", "'clash' AS group", "0 AS component_id")
    got = near_duplicate_components(df, 2).collect()
    # The row without an id links 7 to 3; the two texts named 5 stay apart.
    assert {(r["doc_id"], r["fingerprint"]): r["component_id"] for r in got} == dict(zip(rows, [3, 3, 5, 5, 3, 3, None, 8]))


def test_no_fingerprints(spark):
    assert near_duplicate_components(spark.createDataFrame([], "doc_id long, fingerprint long")).count() == 0


@pytest.mark.parametrize("block_rows", [4096, 16])
def test_vector_groups_equal_brute_force(spark, block_rows):
    random = np.random.default_rng(2)
    base = random.normal(size=(150, 24))
    near = base[random.integers(0, 150, 250)] + random.normal(size=(250, 24)) * 0.12
    vectors = np.concatenate([base, near, np.repeat(base[:1], 40, axis=0), 3 * base[1:2]]).astype(np.float32)
    labels = np.concatenate([np.arange(len(vectors) - 41) % 3, np.zeros(40, int), [1]])
    rows = [(i + 1, [float(x) for x in v], int(c)) for i, (v, c) in enumerate(zip(vectors, labels))]
    # Rows that link with nothing: missing, empty, zero, NULL or non-finite components, no label, another length.
    v = rows[0][1]
    odd = [None, [], [0.0] * 24, [None, *v[1:]], [float("nan"), *v[1:]], [float("inf"), *v[1:]]]
    odd_rows = [(900 + i, e, 0) for i, e in enumerate(odd)] + [(950, v, None), (951, v[:5], 0)]
    df = spark.createDataFrame(rows + odd_rows, "vec_id long, embedding array<float>, label int")
    got = {r["vec_id"]: r for r in near_duplicate_vectors(df, 0.98, border=24**0.5, block_rows=block_rows).collect()}
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.98) & (labels[:, None] == labels)
    np.fill_diagonal(linked, False)
    components = _components(len(vectors), linked)
    assert len(got) == len(rows) + len(odd_rows)
    for i in range(len(vectors)):
        r = got[i + 1]
        assert (r["n_links"], r["component_id"], r["kept"]) == (linked[i].sum(), components[i] + 1, components[i] == i)
    for i, *_ in odd_rows:
        assert (got[i]["n_links"], got[i]["component_id"], got[i]["kept"]) == (0, i, True)


def test_default_border_finds_nearly_all_links(spark):
    random = np.random.default_rng(4)
    base = random.normal(size=(1500, 64))
    vectors = np.concatenate([base, base + random.normal(size=base.shape) * 0.19])
    df = spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>, label int")
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.98).sum() - len(vectors)
    assert links > 1000
    for flat_cells in (1024, 4):
        assert near_duplicate_vectors(df, flat_cells=flat_cells).groupBy().sum("n_links").first()[0] >= 0.99 * links


def test_no_vectors(spark):
    assert near_duplicate_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0

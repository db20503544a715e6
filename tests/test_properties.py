"""Properties of the building blocks on generated inputs, against brute force."""

import math

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tracelens.functions.intervals import interval_join
from tracelens.functions.stats import density_histogram, exact_percentiles

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))

intervals = st.lists(
    st.tuples(st.integers(0, 3), st.integers(0, 4000), st.integers(-50, 2000)),
    min_size=0,
    max_size=40,
)
points = st.lists(st.tuples(st.integers(0, 3), st.integers(0, 5000)), min_size=0, max_size=60)


@SETTINGS
@given(intervals, points, st.integers(1, 400))
def test_interval_join_equals_brute_force(spark, ivs, pts, bucket):
    iv_rows = [(k, s, s + d) for k, s, d in ivs]
    left = spark.createDataFrame(iv_rows, "k long, s long, e long")
    right = spark.createDataFrame(pts, "k long, t long")
    got = sorted(
        tuple(r) for r in interval_join(left, right, ["k"], "s", "e", "t", bucket_us=bucket)
        .select("k", "s", "e", "t").collect()
    )
    expected = sorted((k, s, e, t) for k, s, e in iv_rows for k2, t in pts if k == k2 and s < t < e)
    assert got == expected
    left = interval_join(left, right, ["k"], "s", "e", "t", bucket_us=bucket, how="left")
    matched = sorted(tuple(r) for r in left.where("t IS NOT NULL").select("k", "s", "e", "t").collect())
    assert matched == expected
    assert {tuple(r) for r in left.select("k", "s", "e").collect()} == set(iv_rows)


@SETTINGS
@given(
    st.sampled_from(["long", "double"]),
    st.lists(st.tuples(st.sampled_from([None, 0, 1]), st.integers(-10**12, 10**12) | st.integers(0, 5)), min_size=1, max_size=80),
    st.lists(st.floats(0.01, 1.0), min_size=1, max_size=3),
)
def test_exact_percentiles_equal_nearest_rank(spark, kind, rows, qs):
    rows = [(g, v if kind == "long" else v / 8) for g, v in rows]
    df = spark.createDataFrame(rows, f"g int, v {kind}")
    got = {r["g"]: r for r in exact_percentiles(df, ["g"], "v", qs).collect()}
    groups = {}
    for g, v in rows:
        groups.setdefault(g, []).append(v)
    assert set(got) == set(groups)
    for g, vals in groups.items():
        vals = sorted(vals)
        assert got[g]["n"] == len(vals)
        assert math.isclose(got[g]["mean"], sum(vals) / len(vals), rel_tol=1e-9, abs_tol=1e-6)
        for i, q in enumerate(qs):
            k = max(math.ceil(q * len(vals)), 1)
            assert got[g][f"p{i}"] == vals[k - 1]


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.integers(1, 64).map(float), st.floats(0, 100)), min_size=0, max_size=60))
def test_density_histogram_integrates_to_one(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    rows = density_histogram(df, "x", 10).orderBy("bin").collect()
    present = [v for v in values if v is not None]
    if not present:
        assert rows == []
        return
    assert len(rows) == 10
    assert sum(r["n"] for r in rows) == len(present)
    assert math.isclose(sum(r["density"] * (r["bin_hi"] - r["bin_lo"]) for r in rows), 1.0, rel_tol=1e-9)
    lo, hi = min(present), max(present)
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    edges = np.linspace(lo, hi, 11)
    counts, _ = np.histogram(present, bins=edges)
    assert [r["n"] for r in rows] == list(counts)


machine_rows = st.lists(
    st.tuples(
        st.integers(1, 4),
        st.integers(0, 6).map(lambda h: h * 1000),
        st.sampled_from([0, 0, 1, 2]),
        st.one_of(st.none(), st.sampled_from([0.25, 0.5, 1.0])),
    ),
    min_size=0,
    max_size=25,
)


def _timeline_brute_force(rows, step):
    last = max((t for _, t, _, _ in rows), default=None)
    if last is None:
        return []
    out = []
    for h in range(last // step + 1):
        t = h * step
        n = cpu = 0
        for m in {r[0] for r in rows}:
            mine = [r for r in rows if r[0] == m and r[1] <= t]
            ups = [r for r in mine if r[2] in (0, 1)]
            if not ups:
                continue
            # REMOVE applies before ADD at equal time.
            up = max(ups, key=lambda r: (r[1], r[2] == 0))[2] == 0
            caps = [r for r in mine if r[3] is not None]
            if up:
                n += 1
                if caps:
                    cpu += max(caps, key=lambda r: (r[1], r[3]))[3]
        out.append((h, n, cpu))
    return out

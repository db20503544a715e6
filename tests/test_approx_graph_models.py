"""Approximate, graph and model analyses against brute-force answers and held-out checks."""

import math
from collections import defaultdict, deque

import numpy as np

from tests.helpers import duckdb_result
from tracelens.operators import approx, graph
from tracelens.operators.usage import request_vs_usage
from tracelens.sources.tables import read_table


def test_distinct_tasks_per_user_within_bounds(spark, mid_dir):
    got = approx.approx_distinct_tasks_per_user(read_table(spark, mid_dir, "task_events")).toPandas()
    exact = duckdb_result(
        "SELECT user_name, count(DISTINCT (job_id, task_index)) AS t, count(DISTINCT job_id) AS j "
        "FROM task_events GROUP BY user_name",
        mid_dir,
    )
    merged = exact.merge(got, on="user_name", how="outer")
    assert len(merged) == len(exact) == len(got)
    for _, r in merged.iterrows():
        for e, a in ((r["t"], r["approx_tasks"]), (r["j"], r["approx_jobs"])):
            if e < 100:
                assert a == e
            else:
                assert abs(a - e) <= 0.05 * e


def test_usage_quantile_ranks_within_one_percent(spark, mid_dir):
    got = approx.approx_usage_quantiles_by_class(
        read_table(spark, mid_dir, "task_usage"), read_table(spark, mid_dir, "task_events")
    ).toPandas()
    rows = duckdb_result(
        "WITH f AS (SELECT job_id, task_index, arg_min(scheduling_class, (time_us, scheduling_class)) AS c "
        "FROM task_events GROUP BY ALL) "
        "SELECT f.c AS scheduling_class, u.mean_cpu FROM task_usage u LEFT JOIN f USING (job_id, task_index) "
        "WHERE u.mean_cpu IS NOT NULL",
        mid_dir,
    )
    for _, r in got.iterrows():
        cls = r["scheduling_class"]
        vals = np.sort(rows[rows["scheduling_class"].isna() if cls != cls else rows["scheduling_class"] == cls]["mean_cpu"].to_numpy())
        assert r["rows"] == len(vals)
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            target = math.ceil(q * len(vals))
            lo = np.searchsorted(vals, v, side="left") + 1
            hi = np.searchsorted(vals, v, side="right")
            slack = 0.01 * len(vals)
            assert lo - slack <= target <= hi + slack


def test_heavy_jobs_rules(spark, mid_dir):
    got = approx.heavy_jobs_by_usage_rows(read_table(spark, mid_dir, "task_usage")).toPandas()
    exact = duckdb_result("SELECT job_id, count(*) AS n FROM task_usage GROUP BY job_id", mid_dir)
    total = exact["n"].sum()
    reported = dict(zip(got["job_id"], got["approx_rows"]))
    for _, r in exact.iterrows():
        if r["n"] > 0.01 * total:
            assert abs(reported[r["job_id"]] - r["n"]) <= 0.001 * total
        if r["n"] < 0.005 * total:
            assert r["job_id"] not in reported


def test_sampled_correlation_is_repeatable_and_exact_at_full_fraction(spark, mid_dir):
    usage = read_table(spark, mid_dir, "task_usage")
    a = approx.sampled_cpu_memory_correlation(usage, 0.3, seed=5).orderBy("pair").collect()
    split = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100k")
    b = approx.sampled_cpu_memory_correlation(usage, 0.3, seed=5).orderBy("pair").collect()
    spark.conf.set("spark.sql.files.maxPartitionBytes", split)
    assert [(r["pair"], r["sampled_rows"]) for r in a] == [(r["pair"], r["sampled_rows"]) for r in b]
    full = {r["pair"]: r["corr"] for r in approx.sampled_cpu_memory_correlation(usage, 1.0).collect()}
    exact = duckdb_result(
        "SELECT corr(mean_cpu, assigned_mem) AS m, corr(max_cpu, max_mem) AS x FROM task_usage", mid_dir
    ).iloc[0]
    assert math.isclose(full["mean"], exact["m"], rel_tol=1e-9)
    assert math.isclose(full["max"], exact["x"], rel_tol=1e-9)


def _components(pairs):
    by_machine = defaultdict(set)
    jobs = set()
    for j, m in pairs:
        by_machine[m].add(j)
        jobs.add(j)
    parent = {j: j for j in jobs}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for group in by_machine.values():
        g = list(group)
        for other in g[1:]:
            ra, rb = find(g[0]), find(other)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    members = defaultdict(list)
    for j in jobs:
        members[find(j)].append(j)
    return {j: (min(ms), len(ms)) for ms in members.values() for j in ms}


def test_colocation_components_match_union_find(spark, odd_dir):
    usage = read_table(spark, odd_dir, "task_usage")
    got = {r["job_id"]: (r["component"], r["component_jobs"]) for r in graph.colocation_components(usage).collect()}
    pairs = duckdb_result(
        "SELECT DISTINCT job_id, machine_id FROM task_usage WHERE job_id IS NOT NULL AND machine_id IS NOT NULL", odd_dir
    )
    assert got == _components(zip(pairs["job_id"], pairs["machine_id"]))


def test_failure_propagation_matches_breadth_first_search(spark, mid_dir):
    got = {r["job_id"]: r["hops"] for r in graph.failure_propagation(
        read_table(spark, mid_dir, "machine_events"), read_table(spark, mid_dir, "task_usage")).collect()}
    direct = duckdb_result(
        "SELECT DISTINCT u.job_id FROM task_usage u JOIN machine_events m ON m.machine_id = u.machine_id "
        "AND m.event_type = 1 AND m.time_us > 0 AND m.time_us <> 9223372036854775807 "
        "AND u.start_us < m.time_us AND m.time_us < u.end_us",
        mid_dir,
    )["job_id"].tolist()
    pairs = duckdb_result("SELECT DISTINCT job_id, machine_id FROM task_usage", mid_dir)
    jobs_of, machines_of = defaultdict(set), defaultdict(set)
    for j, m in zip(pairs["job_id"], pairs["machine_id"]):
        jobs_of[m].add(j)
        machines_of[j].add(m)
    hops = {j: 1 for j in direct}
    queue = deque(direct)
    while queue:
        j = queue.popleft()
        for m in machines_of[j]:
            for k in jobs_of[m]:
                if k not in hops:
                    hops[k] = hops[j] + 1
                    queue.append(k)
    assert got == hops


def test_components_of_a_long_chain(spark):
    # Made-up links: job i shares machine i with job i + 1, a chain of 60 jobs.
    rows = [(j, m) for m in range(60) for j in (m, m + 1)]
    usage = spark.createDataFrame(rows, "job_id long, machine_id long")
    got = {r["job_id"]: (r["component"], r["component_jobs"]) for r in graph.colocation_components(usage).collect()}
    assert got == {j: (0, 61) for j in range(61)}

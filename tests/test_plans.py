"""Physical plans: JVM-only expressions, no cartesian products, pushdown into the scans."""

import contextlib
import inspect
import io
import re

import pytest

from tracelens.plans import jobs

# Jobs that write or fit something before returning are checked elsewhere.
EAGER = {
    "ingest_machine_events", "ingest_job_events", "ingest_task_events", "ingest_task_usage",
    "ingest_machine_meta", "compact_trace_shards", "machine_state_upsert", "run_named_analysis",
    "colocation_job_components", "machine_failure_propagation", "eviction_risk_classifier",
    "machine_load_profile_clusters", "task_usage_forecast",
    "task_usage_hourly_archive", "task_history",
}
# Jobs that read a checkpointed intermediate, which shows as an RDD scan.
CHECKPOINTED = {
    "approx_distinct_tasks_per_user", "user_cpu_usage_share", "scheduling_delay_percentiles_by_class",
    "recurring_job_request_advice", "eviction_causes", "eviction_recovery_by_class",
}
LAZY = sorted(
    n for n, f in inspect.getmembers(jobs, inspect.isfunction)
    if f.__module__ == jobs.__name__ and not n.startswith("_") and n not in EAGER
)


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", LAZY)
def test_plan_stays_in_the_jvm(spark, small_dir, name):
    plan = plan_text(getattr(jobs, name)(spark, small_dir))
    markers = ["BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"]
    if name not in CHECKPOINTED:
        markers.append("Scan ExistingRDD")
    for marker in markers:
        assert marker not in plan, f"{name}: {marker}"
    assert "CartesianProduct" not in plan, name


def test_filters_reach_the_scan(spark, small_dir):
    plan = plan_text(jobs.daily_eviction_pivot(spark, small_dir))
    pushed = re.findall(r"PushedFilters: \[([^\]]*)\]", plan)
    assert any("event_type" in p for p in pushed), plan


def test_columns_are_pruned_at_the_scan(spark, small_dir):
    plan = plan_text(jobs.request_vs_usage(spark, small_dir))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    usage = [s for s in schemas if "mean_cpu" in s]
    assert usage and all("cpi" not in s and "sampled_cpu" not in s for s in usage), schemas


def test_repeats_and_task_sums_share_one_shuffle(spark, small_dir):
    plan = plan_text(jobs.job_resource_usage(spark, small_dir))
    assert len(re.findall(r"hashpartitioning\(job_id#\d+L?, task_index#\d+, \d+\)", plan)) == 1
    # Distinct counts expand sums per task and machine: in the tree they stand above the first shuffle and aggregate.
    tree = plan.split("\n(1) ")[0]
    assert tree.index("Expand") < tree.rindex("HashAggregate") < tree.rindex("Exchange")


def test_repeats_collapse_in_the_sort_that_cuts_attempts(spark, small_dir):
    # A hash aggregate over whole rows would hold every row of a task's partition once more.
    assert "HashAggregate" not in plan_text(jobs.task_attempts(spark, small_dir))


def test_hourly_allocation_cuts_attempts_once(spark, small_dir):
    tree = plan_text(jobs.hourly_allocation_vs_capacity(spark, small_dir)).split("\n(1) ")[0]
    assert "Union" not in tree and "ReusedExchange" not in tree


def test_only_constrained_jobs_are_cut_into_attempts(spark, small_dir):
    plan = plan_text(jobs.distinct_machine_constraint_violations(spark, small_dir)).split("\n(1) ")[0]
    # Read from the top of the tree, windows (attempts) stand above the semi-join.
    assert 0 < plan.index("Window") < plan.index("LeftSemi")


def test_interval_join_is_an_equi_join_on_machine_and_bucket(spark, small_dir):
    plan = plan_text(jobs.usage_event_interval_pairs(spark, small_dir))
    assert "BroadcastNestedLoopJoin" not in plan
    assert re.search(r"(SortMergeJoin|BroadcastHashJoin|ShuffledHashJoin)", plan)

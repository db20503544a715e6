"""Demand, evictions and credited usage on made-up logs with known answers."""

import random

import pytest
from pyspark.sql import functions as F

from tracelens import schemas
from tracelens.operators.archive import task_usage_hourly, write_hourly_archive
from tracelens.operators.attempt_usage import cpu_spent_by_attempt_outcome
from tracelens.operators.evictions import eviction_causes
from tracelens.operators.lifecycle import task_attempts
from tracelens.operators.neighbours import noisy_neighbour_jobs
from tracelens.sources.tables import read_table
from tracelens.session import fresh_work_dir

PERIOD, HOUR, DAY = 300_000_000, 3_600_000_000, 86_400_000_000


def _table(spark, name, rows):
    """Rows given as dicts; columns left out are NULL."""
    schema = schemas.TABLES[name]
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def _event(time_us, task, event_type, **more):
    return {"time_us": time_us, "job_id": 1, "task_index": task, "event_type": event_type, "machine_id": 5, "scheduling_class": 0, "priority": 1, "user_name": "u", **more}


@pytest.mark.parametrize("distance, near", [(-PERIOD - 1, False), (-PERIOD, True), (0, True), (PERIOD, True), (PERIOD + 1, False)])
def test_causes_count_up_to_one_period_before_and_after(spark, distance, near):
    evicted = 10 * PERIOD + 17
    other = evicted + distance
    events = [_event(evicted, 0, 2), _event(evicted, 0, 2), _event(evicted, 0, 1, priority=9), _event(other, 1, 1, priority=2), _event(other, 2, 1, machine_id=6, priority=9)]
    machine = [{"time_us": other, "machine_id": 5, "event_type": 1, "platform_id": "p"}]
    slots = spark.createDataFrame([(5, other // PERIOD)], "machine_id long, slot long")
    got = eviction_causes(_table(spark, "task_events", events), _table(spark, "machine_events", machine), slots).collect()
    assert [tuple(r) for r in got] == [(1, 0, evicted, 5, 1, near, near, other // PERIOD == 10)]


def test_a_task_does_not_preempt_itself_or_its_equals(spark):
    events = [_event(PERIOD, 0, 2), _event(PERIOD, 0, 1, priority=9), _event(PERIOD, 1, 1, priority=1)]
    none = spark.createDataFrame([], "machine_id long, slot long")
    got = eviction_causes(_table(spark, "task_events", events), _table(spark, "machine_events", []), none).collect()
    assert [tuple(r)[5:] for r in got] == [(False, False, False)]


def test_credited_usage_adds_up(spark, odd_dir):
    usage, events = read_table(spark, odd_dir, "task_usage"), read_table(spark, odd_dir, "task_events")
    got = cpu_spent_by_attempt_outcome(usage, task_attempts(events)).agg(F.sum("core_seconds")).first()[0]
    whole = usage.distinct().where("start_us < end_us").agg(F.sum(F.expr("mean_cpu * (end_us - start_us) / 1e6"))).first()[0]
    assert got == pytest.approx(whole)


def test_neighbours_are_never_joined(spark, small_dir):
    plan = noisy_neighbour_jobs(read_table(spark, small_dir, "task_usage"))._jdf.queryExecution().optimizedPlan().toString()
    # One join gives each job its usual figure; the others at a place come from totals.
    assert plan.count("Join") == 1


def test_archive_is_replaced_day_by_day(spark, mid_dir):
    usage = read_table(spark, mid_dir, "task_usage")
    path = fresh_work_dir(spark, "archive-test")
    write_hourly_archive(usage, path)
    stored = spark.read.parquet(path)
    expected = sorted(map(tuple, task_usage_hourly(usage).groupBy("day").agg(F.count("hour"), F.sum("measured_us")).collect()))

    def days():
        return sorted(map(tuple, spark.read.parquet(path).groupBy("day").agg(F.count("hour"), F.sum("measured_us")).collect()))

    assert days() == expected
    assert "PartitionFilters: [isnotnull(day" in stored.where("day = 3")._jdf.queryExecution().executedPlan().toString()
    # A second run over some days, and one over all, leave the same figures.
    write_hourly_archive(usage, path, first_day=2, last_day=4)
    assert days() == expected
    # Only the day asked for changes.
    write_hourly_archive(usage.where(F.col("start_us") < 3 * DAY + 6 * HOUR), path, first_day=3, last_day=3)
    changed = dict((d, n) for d, n, _ in days())
    assert changed[3] < dict((d, n) for d, n, _ in expected)[3]
    assert {d: n for d, n in changed.items() if d != 3} == {d: n for d, n, _ in expected if d != 3}
    write_hourly_archive(usage, path)
    assert days() == expected

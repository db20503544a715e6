"""Streaming jobs: replays split into several micro-batches equal the whole-table results.

Each table is cut into contiguous shards that arrive one per micro-batch, in
the table's own (roughly time) order, so late rows stay as late as they are.
"""

import os
import tempfile

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.helpers import assert_same_rows, duckdb_result, result_sql
from tracelens.streaming import jobs as sj
from tracelens.streaming.common import run_to_end


def _shards(table_dir, name, parts, first=None, shuffled=False):
    """Write ``name`` as ``parts`` contiguous Parquet shards, its rows in random order if ``shuffled``; return the folder."""
    table = pq.read_table(os.path.join(table_dir, f"{name}.parquet"))
    if shuffled:
        table = table.take(np.random.default_rng(1).permutation(table.num_rows))
    folder = tempfile.mkdtemp(prefix=f"{name}-shards-")
    size = -(-table.num_rows // parts)
    for i in range(parts if first is None else first):
        _add_shard(folder, table, size, i)
    return folder, table, size


def _add_shard(folder, table, size, i):
    """Write shard ``i``; shards arrive in the order of their modification times, a second apart."""
    path = os.path.join(folder, f"part-{i:05d}.parquet")
    pq.write_table(table.slice(i * size, size), path)
    os.utime(path, (1_600_000_000 + i, 1_600_000_000 + i))


def _dirs():
    work = tempfile.mkdtemp(prefix="stream-")
    return f"{work}/out", f"{work}/checkpoint"


def _machine_shards(spark, shards):
    """Made-up machine events ``(time_us, machine_id, event_type)``, one shard per batch."""
    folder = tempfile.mkdtemp(prefix="late-")
    for i, rows in enumerate(shards):
        part = spark.createDataFrame([(*r, "p", 0.5, 0.5) for r in rows], "time_us long, machine_id long, event_type int, platform_id string, cpu double, memory double")
        _add_shard(folder, pa.Table.from_pandas(part.toPandas().astype({"event_type": "int32"}), preserve_index=False), len(rows), 0)
        os.rename(f"{folder}/part-00000.parquet", f"{folder}/shard-{i}.parquet")
        os.utime(f"{folder}/shard-{i}.parquet", (1_600_000_000 + i, 1_600_000_000 + i))
    return folder


DAY = 24 * 3_600_000_000


@pytest.mark.parametrize("late, counted", [(DAY, 0), (DAY + 1, 1)])
def test_rows_count_as_too_late_after_exactly_24_hours(spark, late, counted):
    """The latest time is that of an UPDATE; the removal that comes after it changes machine 1 either way."""
    folder = _machine_shards(spark, [[(DAY, 1, 1), (2 * DAY + 5, 1, 0), (4 * DAY, 2, 2)], [(4 * DAY - late, 1, 1)], [(4 * DAY - 1, 1, 0)]])
    root, ckpt = _dirs()
    run_to_end(sj.start_machine_downtime(spark, folder, root, ckpt, max_files_per_trigger=1))
    assert sj.machine_downtime_too_late(spark, root).first()["too_late"] == counted
    sj.drain_machine_downtime(spark, root)
    got = {(r["down_us"], r["up_us"]) for r in sj.machine_downtime_result(spark, root).collect()}
    assert got == {(DAY, 2 * DAY + 5), (4 * DAY - late, 4 * DAY - 1)}


def test_rows_in_time_change_no_emitted_interval(spark):
    folder = _machine_shards(spark, [[(DAY, 1, 1), (DAY + 9, 1, 0), (3 * DAY, 2, 0)], [(2 * DAY, 1, 1), (2 * DAY + 7, 1, 0), (5 * DAY, 2, 0)]])
    root, ckpt = _dirs()
    run_to_end(sj.start_machine_downtime(spark, folder, root, ckpt, max_files_per_trigger=1))
    emitted = [[(r["down_us"], r["up_us"]) for r in spark.read.parquet(f"{root}/intervals/version={v}").collect()] for v in (0, 1)]
    assert emitted == [[(DAY, DAY + 9)], [(2 * DAY, 2 * DAY + 7)]]


def test_load_slots_are_emitted_once_they_close(spark, mid_dir):
    """Made-up usage: slot 0 closes 12 hours after its end, takes a late row, and stays one row."""
    row = pq.read_table(os.path.join(mid_dir, "task_usage.parquet")).slice(0, 1)
    slot, half_day = 300_000_000, 12 * 3_600_000_000

    def shard(*starts):
        data = row.to_pandas().loc[[0] * len(starts)].assign(machine_id=1, start_us=starts, mean_cpu=0.25, max_cpu=0.5)
        return pa.Table.from_pandas(data, schema=row.schema, preserve_index=False)

    folder = tempfile.mkdtemp(prefix="load-")
    root, ckpt = _dirs()
    expected = [{}, {0: 2}, {0: 3, 1: 1}]
    for i, table in enumerate([shard(1, 2, slot + half_day - 1), shard(slot, slot + half_day), shard(5, 2 * slot + half_day)]):
        pq.write_table(table, f"{folder}/{i}.parquet")
        run_to_end(sj.start_machine_load_5min(spark, folder, root, ckpt))
        got = sj.machine_load_5min_result(spark, root).collect()
        assert {r["slot"]: r["rows"] for r in got} == expected[i] and len(got) == len(expected[i])
        assert all(r["cpu_used"] == 0.25 * r["rows"] for r in got)


WINDOWED = [
    (sj.start_user_submit_sessions, "job_events", ["user_name", "session_start_us"], "stream_user_submit_sessions", lambda r: r["session_end_us"] + sj.SESSION_GAP_US + 1),
]


def test_eviction_bursts(spark, mid_dir):
    """Made-up evictions on top of a real task event's columns: one burst of three tasks, one pair, one repeat."""
    row = pq.read_table(os.path.join(mid_dir, "task_events.parquet")).slice(0, 1).to_pandas()
    minute = 60_000_000
    events = [(1, 10 * minute, 0), (1, 11 * minute, 1), (1, 12 * minute, 2), (2, 10 * minute, 0), (2, 11 * minute, 1), (2, 11 * minute, 1), (1, 16 * minute, 0)]
    rows = [row.assign(machine_id=m, time_us=t, task_index=i, event_type=2, job_id=7) for m, t, i in events]
    last = row.assign(machine_id=3, time_us=24 * 60 * minute, event_type=2)
    schema = pq.read_schema(os.path.join(mid_dir, "task_events.parquet"))
    table = pa.Table.from_pandas(pd.concat([*rows, last, last.assign(task_index=9)]), schema=schema, preserve_index=False)
    folder = tempfile.mkdtemp(prefix="bursts-")
    _add_shard(folder, table, len(rows) + 1, 0)
    _add_shard(folder, table, len(rows) + 1, 1)
    out, ckpt = _dirs()
    run_to_end(sj.start_eviction_bursts(spark, folder, out, ckpt, max_files_per_trigger=1))
    got = sj.read_all_versions_inferred(spark, out).collect()
    assert [(r["machine_id"], r["slot"], r["evictions"], r["tasks"]) for r in got] == [(1, 2, 3, 3)]


@pytest.mark.parametrize("parts", [1, 5])
def test_overdue_tasks_in_any_order(spark, odd_dir, parts):
    """Half of the shuffled shards arrive before a stop, the others after it."""
    folder, table, size = _shards(odd_dir, "task_events", parts, first=(parts + 1) // 2, shuffled=True)
    out, ckpt = _dirs()
    run_to_end(sj.start_overdue_tasks(spark, folder, out, ckpt, max_files_per_trigger=1))
    for i in range((parts + 1) // 2, parts):
        _add_shard(folder, table, size, i)
    run_to_end(sj.start_overdue_tasks(spark, folder, out, ckpt, max_files_per_trigger=1))
    assert_same_rows(sj.overdue_tasks_result(spark, out), duckdb_result(result_sql("stream_overdue_tasks"), odd_dir))


def test_overdue_tasks_are_reported_corrected_and_withdrawn(spark, mid_dir):
    """Made-up events of one job, a batch at a time, with the alerts after each; the deadline is 300 s after a submission."""
    schema = pq.read_schema(os.path.join(mid_dir, "task_events.parquet"))
    row = pq.read_table(os.path.join(mid_dir, "task_events.parquet")).slice(0, 1).to_pandas()
    wait = 300_000_000
    batches = [
        # Nobody knows yet: the latest event is just before the deadline of task 0.
        ([(0, 10, 0), (1, 10 + wait - 1, 8)], set()),
        # An event of another task reaches the deadline.
        ([(1, 10 + wait, 8)], {(0, 10, None)}),
        # An end at the instant of a submission does not answer it, a placement does.
        ([(2, 20, 0), (2, 20, 2), (3, 20, 0), (3, 20, 1), (1, 20 + wait, 7)], {(0, 10, None), (2, 20, None)}),
        # Answered too late, and exactly at the deadline.
        ([(0, 11 + wait, 1), (2, 20 + wait, 4)], {(0, 10, 11 + wait)}),
        # A placement arrives late and withdraws the alert; the sentinel time moves nothing.
        ([(0, 12, 1), (4, 2 * wait, 0), (1, 2**63 - 1, 8)], set()),
    ]
    folder = tempfile.mkdtemp(prefix="overdue-")
    out, ckpt = _dirs()
    for i, (events, expected) in enumerate(batches):
        rows = pd.concat([row.assign(job_id=7, task_index=t, time_us=us, event_type=e) for t, us, e in events])
        pq.write_table(pa.Table.from_pandas(rows, schema=schema, preserve_index=False), f"{folder}/{i}.parquet")
        run_to_end(sj.start_overdue_tasks(spark, folder, out, ckpt))
        assert {(r["task_index"], r["submit_us"], r["answered_us"]) for r in sj.overdue_tasks_result(spark, out).collect()} == expected


def test_job_state_is_merged_after_every_batch(spark, mid_dir):
    """Made-up events: each batch stores the merged state of its jobs and leaves other partitions alone."""
    schema = pq.read_schema(os.path.join(mid_dir, "job_events.parquet"))
    row = pq.read_table(os.path.join(mid_dir, "job_events.parquet")).slice(0, 1).to_pandas()
    events = [(1, 100, 0), (2, 100, 0), (1, 300, 4), (1, 50, 0)]
    table = pa.Table.from_pandas(pd.concat([row.assign(job_id=j, time_us=t, event_type=e) for j, t, e in events]), schema=schema, preserve_index=False)
    folder = tempfile.mkdtemp(prefix="job-state-")
    root, ckpt = _dirs()
    expected = [{(1, 100, None), (2, 100, None)}, {(1, 100, 300), (2, 100, None)}, {(1, 50, 300), (2, 100, None)}]
    for batch, (start, size) in enumerate([(0, 2), (2, 1), (3, 1)]):
        pq.write_table(table.slice(start, size), f"{folder}/{batch}.parquet")
        run_to_end(sj.start_job_state_upsert(spark, folder, root, ckpt))
        assert {(r["job_id"], r["submit_us"], r["final_us"]) for r in sj.job_state_result(spark, root).collect()} == expected[batch]
        stored = spark.read.parquet(f"{root}/jobs/version={batch}").collect()
        assert {(r["job_id"], r["submit_us"]) for r in stored} == {(j, s) for j, s, _ in expected[batch] if batch == 0 or j == 1}

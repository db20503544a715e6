"""Every analysis runs on empty tables; one-row figures stay one row."""

import inspect
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tracelens import schemas
from tracelens.plans import jobs

ARROW = {"LongType()": pa.int64(), "IntegerType()": pa.int32(), "DoubleType()": pa.float64(), "StringType()": pa.string()}
# Jobs that fit a model need rows to fit on.
NEEDS_ROWS = {"eviction_risk_classifier", "machine_load_profile_clusters"}
NAMES = sorted(
    n for n, f in inspect.getmembers(jobs, inspect.isfunction)
    if f.__module__ == jobs.__name__ and not n.startswith("_") and n not in NEEDS_ROWS
)


@pytest.fixture(scope="module")
def empty_dir():
    folder = tempfile.mkdtemp(prefix="empty-tables-")
    for name, schema in schemas.TABLES.items():
        arrow = pa.schema([(f.name, ARROW[repr(f.dataType)]) for f in schema.fields])
        pq.write_table(arrow.empty_table(), os.path.join(folder, f"{name}.parquet"))
    return folder


@pytest.mark.parametrize("name", NAMES)
def test_runs_on_empty_tables(spark, empty_dir, name):
    getattr(jobs, name)(spark, empty_dir).collect()


def test_one_row_figures_on_empty_tables(spark, empty_dir):
    lost = jobs.capacity_lost_to_maintenance(spark, empty_dir).collect()
    assert len(lost) == 1 and lost[0]["lost_cpu_us"] == 0.0 and lost[0]["horizon_us"] is None
    assert lost[0]["lost_pct"] is None
    hist = jobs.machine_cpu_capacity_histogram(spark, empty_dir).collect()
    assert [r["machines"] for r in hist] == [0] * 5
    for name in ("multi_machine_job_share", "task_disruption_rate", "finished_task_share", "usage_from_request_regression"):
        rows = getattr(jobs, name)(spark, empty_dir).collect()
        assert len(rows) == 1, name
    assert jobs.meta_cpu_count_density(spark, empty_dir).count() == 0


STREAMS = [
    "stream_task_eviction_rate_by_class",
    "stream_machine_downtime",
    "stream_machine_load_5min",
    "stream_eviction_bursts",
    "stream_user_submit_sessions",
    "stream_ingest_task_usage",
    "stream_job_state_upsert",
]


@pytest.mark.parametrize("name", STREAMS)
def test_stream_replays_of_empty_tables(spark, empty_dir, name):
    from tracelens.plans import streams

    assert getattr(streams, name)(spark, empty_dir).count() == 0

"""Bounded replays of the streaming jobs over stored tables.

Each job streams a stored table (as shards of a file source) through its
streaming query until everything available is processed, drains windows the
watermark has not yet closed, and returns the result table. Checkpoints and
outputs go to a fresh folder under the session's checkpoint root.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracelens.session import fresh_work_dir
from tracelens.sources.tables import read_table
from tracelens.streaming import jobs as sj
from tracelens.functions.joins import join_keys
from tracelens.schemas import SUBMIT, US_PER_5_MIN
from tracelens.streaming.common import run_to_end, table_glob


def _tail(df: DataFrame, time_col: str, watermark_us: int | None) -> DataFrame:
    """Rows that can still belong to a slot the watermark has not closed (all when no watermark)."""
    if watermark_us is None:
        return df
    return df.where(F.col(time_col) >= F.lit(watermark_us - US_PER_5_MIN))


def _dirs(spark: SparkSession, name: str) -> tuple[str, str]:
    work = fresh_work_dir(spark, f"streams/{name}")
    return f"{work}/out", f"{work}/checkpoint"


def stream_task_eviction_rate_by_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-class task event and eviction counts kept current over a task event stream."""
    out, ckpt = _dirs(spark, "task_eviction_rate")
    run_to_end(sj.start_task_eviction_rate(spark, table_glob(tables_dir, "task_events"), out, ckpt))
    return sj.task_eviction_rate_result(spark, out)


def stream_machine_downtime(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Downtime intervals emitted from a machine event stream with a 24-hour lateness allowance."""
    root, ckpt = _dirs(spark, "machine_downtime")
    run_to_end(sj.start_machine_downtime(spark, table_glob(tables_dir, "machine_events"), root, ckpt))
    sj.drain_machine_downtime(spark, root)
    return sj.machine_downtime_result(spark, root)


def stream_machine_load_5min(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tumbling 5-minute CPU load per machine from the usage stream, late rows included."""
    root, ckpt = _dirs(spark, "machine_load_5min")
    run_to_end(sj.start_machine_load_5min(spark, table_glob(tables_dir, "task_usage"), root, ckpt))
    sj.drain_machine_load_5min(spark, root)
    return sj.machine_load_5min_result(spark, root)


def stream_eviction_bursts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Machines with three or more task evictions in one 5-minute slot, from the event stream."""
    out, ckpt = _dirs(spark, "eviction_bursts")
    query = sj.start_eviction_bursts(spark, table_glob(tables_dir, "task_events"), out, ckpt)
    run_to_end(query)
    tail = _tail(read_table(spark, tables_dir, "task_events"), "time_us", sj.final_watermark_us(query))
    return sj.drain_windows(spark, out, sj.eviction_bursts_batch(tail), ["machine_id", "slot"])


def stream_overdue_tasks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tasks still waiting for a machine 5 minutes after they were submitted, from the event stream."""
    out, ckpt = _dirs(spark, "overdue_tasks")
    run_to_end(sj.start_overdue_tasks(spark, table_glob(tables_dir, "task_events"), out, ckpt))
    return sj.overdue_tasks_result(spark, out)


def stream_user_submit_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bursts of each user's job submissions separated by quiet spells, from the event stream."""
    out, ckpt = _dirs(spark, "user_submit_sessions")
    query = sj.start_user_submit_sessions(spark, table_glob(tables_dir, "job_events"), out, ckpt)
    run_to_end(query)
    events = read_table(spark, tables_dir, "job_events")
    mark = sj.final_watermark_us(query)
    if mark is not None:
        # A session still open at the end holds a submission within one gap of
        # the watermark; only its user's submissions need the batch pass.
        recent = events.where(
            (F.col("event_type") == SUBMIT) & (F.col("time_us") >= F.lit(mark - sj.SESSION_GAP_US - 1))
        ).select("user_name").distinct()
        events = join_keys(events, recent, ["user_name"], "left_semi")
    whole = sj.user_submit_sessions_batch(events)
    return sj.drain_windows(spark, out, whole, ["user_name", "session_start_us"])


def stream_ingest_task_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validated usage rows appended exactly once as usage shards arrive."""
    out, ckpt = _dirs(spark, "ingest_task_usage")
    run_to_end(sj.start_ingest_task_usage(spark, table_glob(tables_dir, "task_usage"), out, ckpt))
    return sj.ingested_usage(spark, out)


def stream_job_state_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current state of every job, upserted after each batch of the job event stream."""
    root, ckpt = _dirs(spark, "job_state")
    run_to_end(sj.start_job_state_upsert(spark, table_glob(tables_dir, "job_events"), root, ckpt))
    return sj.job_state_result(spark, root)



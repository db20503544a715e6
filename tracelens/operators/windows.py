"""Machine measurement windows and the task events that fall inside them.

A window is a distinct (machine, start, end) of ``task_usage``. Usage is
reduced to one row per window *before* meeting the events: every usage row of
a window matches the same events, so means are unchanged and the number of
usage-event pairs is usage_rows * events. The reduced windows are matched to
events with the bucketed interval join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracelens.functions.intervals import interval_join
from tracelens.functions.stats import pearson
from tracelens.schemas import EVICT, TIME_AFTER_TRACE

WINDOW_KEY = ("machine_id", "start_us", "end_us")


def usage_windows(task_usage: DataFrame) -> DataFrame:
    """One row per (machine, start, end) with its usage rows and peak sums."""
    return task_usage.where(F.col("machine_id").isNotNull()).groupBy(*WINDOW_KEY).agg(
        F.count(F.lit(1)).alias("usage_rows"),
        F.avg("max_cpu").alias("avg_max_cpu"),
        F.avg("max_mem").alias("avg_max_mem"),
        F.max("max_cpu").alias("peak_cpu"),
    )


def placed_events(task_events: DataFrame) -> DataFrame:
    """Task events that can fall in a window: placed on a machine, not at the sentinel."""
    return task_events.where(
        F.col("machine_id").isNotNull()
        & F.col("time_us").isNotNull()
        & (F.col("time_us") != F.lit(TIME_AFTER_TRACE))
    )


def window_event_counts(task_usage: DataFrame, task_events: DataFrame) -> DataFrame:
    """Per window with at least one event strictly inside: usage rows, events, evictions."""
    ev = placed_events(task_events).select(
        "machine_id", F.col("time_us").alias("ev_time"), (F.col("event_type") == EVICT).alias("is_evict")
    )
    # Count events per (machine, time) first: repeated rows and bursts at one
    # instant then cost one candidate in the range join.
    counted = ev.groupBy("machine_id", "ev_time").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("is_evict").alias("n_evict")
    )
    matched = interval_join(usage_windows(task_usage), counted, ["machine_id"], "start_us", "end_us", "ev_time", times=ev)
    return matched.groupBy(*WINDOW_KEY).agg(
        F.max("usage_rows").alias("usage_rows"),
        F.sum("n").alias("events"),
        F.sum("n_evict").alias("evictions"),
        F.max("avg_max_cpu").alias("avg_max_cpu"),
        F.max("avg_max_mem").alias("avg_max_mem"),
    )


def window_event_load(task_usage: DataFrame, task_events: DataFrame) -> DataFrame:
    """Per window with events inside: usage rows, events, evictions, pairs and mean peaks."""
    return window_event_counts(task_usage, task_events).select(
        *WINDOW_KEY,
        "usage_rows",
        "events",
        "evictions",
        (F.col("usage_rows") * F.col("events")).alias("joined_rows"),
        "avg_max_cpu",
        "avg_max_mem",
    )


BY_CHOICES = ("joined_rows", "events", "evictions")


def usage_by_event_count(load: DataFrame, by: str = "joined_rows") -> DataFrame:
    """Mean window peaks grouped by how many events (or pairs, or evictions) a window holds."""
    if by not in BY_CHOICES:
        raise ValueError(f"by must be one of {BY_CHOICES}, not {by!r}")
    return load.groupBy(F.col(by).cast("long").alias("event_count")).agg(
        F.count(F.lit(1)).alias("windows"),
        F.avg("avg_max_cpu").alias("avg_max_cpu"),
        F.avg("avg_max_mem").alias("avg_max_mem"),
    )


def peak_usage_eviction_correlation(task_usage: DataFrame, task_events: DataFrame) -> DataFrame:
    """Do windows with higher CPU peaks see more evictions? Over all windows, with and without events.

    One left interval join keeps every window, with or without evictions, in
    a single pass over usage.
    """
    windows = usage_windows(task_usage).where(F.col("start_us") < F.col("end_us")).select(*WINDOW_KEY, "peak_cpu")
    ev = placed_events(task_events).where(F.col("event_type") == EVICT).select("machine_id", F.col("time_us").alias("ev_time"))
    counted = ev.groupBy("machine_id", "ev_time").agg(F.count(F.lit(1)).alias("n"))
    matched = interval_join(windows, counted, ["machine_id"], "start_us", "end_us", "ev_time", how="left", times=ev)
    allw = matched.groupBy(*WINDOW_KEY).agg(
        F.max("peak_cpu").alias("peak_cpu"), F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("evictions")
    )
    with_ev = F.col("evictions") > 0
    return allw.agg(
        F.count(F.lit(1)).alias("windows"),
        F.count_if(with_ev).alias("windows_with_eviction"),
        pearson(F.col("peak_cpu"), F.col("evictions").cast("double")).alias("corr"),
        F.avg(F.when(with_ev, F.col("peak_cpu"))).alias("mean_peak_with"),
        F.avg(F.when(~with_ev, F.col("peak_cpu"))).alias("mean_peak_without"),
    )


def usage_event_interval_pairs(task_usage: DataFrame, task_events: DataFrame) -> DataFrame:
    """Every pairing of a usage row with a task event on its machine strictly inside its period."""
    u = task_usage.where(F.col("machine_id").isNotNull()).select(
        "machine_id",
        "start_us",
        "end_us",
        F.col("job_id").alias("usage_job_id"),
        F.col("task_index").alias("usage_task_index"),
        "max_cpu",
        "max_mem",
    )
    e = placed_events(task_events).select(
        "machine_id",
        F.col("time_us").alias("event_time_us"),
        F.col("job_id").alias("event_job_id"),
        F.col("task_index").alias("event_task_index"),
        "event_type",
    )
    return interval_join(u, e, ["machine_id"], "start_us", "end_us", "event_time_us").select(
        "machine_id", "start_us", "end_us", "usage_job_id", "usage_task_index", "max_cpu", "max_mem",
        "event_time_us", "event_job_id", "event_task_index", "event_type",
    )

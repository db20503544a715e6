"""Smaller tables made from the raw logs, so that later analyses need not read or join those."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracelens.operators.lifecycle import TASK_KEY, task_attempts
from tracelens.operators.usage import core_seconds, task_request_profile, valid_periods
from tracelens.schemas import EVICT, TIME_AFTER_TRACE, US_PER_DAY, US_PER_HOUR, US_PER_SECOND

HOURLY = (*TASK_KEY, "machine_id", "hour")


def task_usage_hourly(task_usage: DataFrame) -> DataFrame:
    """Usage per task, machine and hour, each measured period counted in every hour it overlaps."""
    periods = valid_periods(task_usage.where(F.col("end_us") < F.lit(TIME_AFTER_TRACE)), *TASK_KEY)
    hour = F.sequence(F.floor(F.col("start_us") / F.lit(US_PER_HOUR)), F.floor((F.col("end_us") - 1) / F.lit(US_PER_HOUR)))
    start = F.col("hour") * F.lit(US_PER_HOUR)
    overlap = F.least("end_us", start + US_PER_HOUR) - F.greatest("start_us", start)
    periods = periods.withColumn("hour", F.explode(hour)).withColumn("overlap_us", overlap)

    def worth(c: str) -> F.Column:
        return F.coalesce(F.sum(F.col(c) * F.col("overlap_us") / F.lit(US_PER_SECOND)), F.lit(0.0))

    return (
        periods.groupBy(*HOURLY)
        .agg(
            F.sum("overlap_us").alias("measured_us"),
            worth("mean_cpu").alias("cpu_core_seconds"),
            worth("assigned_mem").alias("mem_seconds"),
            F.max("max_cpu").alias("peak_cpu"),
            F.max("max_mem").alias("peak_mem"),
        )
        .withColumn("day", F.floor(F.col("hour") / 24).cast("long"))
    )


def write_hourly_archive(task_usage: DataFrame, path: str, first_day: int | None = None, last_day: int | None = None) -> None:
    """Write the hourly usage to ``path``, one folder per day.

    Without days the archive is replaced as a whole. With them only the usage
    of ``first_day`` to ``last_day`` (both included) is read, and only those
    days with usage are replaced, so a rerun never counts anything twice.
    """
    days = F.lit(True)
    if first_day is not None:
        task_usage, days = task_usage.where(F.col("end_us") > first_day * US_PER_DAY), days & (F.col("day") >= first_day)
    if last_day is not None:
        task_usage, days = task_usage.where(F.col("start_us") < (last_day + 1) * US_PER_DAY), days & (F.col("day") <= last_day)
    mode = "static" if first_day is None and last_day is None else "dynamic"
    # Spark splits the rows of a large day over several files and keeps those of a small one together.
    hourly = task_usage_hourly(task_usage).where(days).hint("rebalance", "day")
    hourly.write.mode("overwrite").option("partitionOverwriteMode", mode).partitionBy("day").parquet(path)


def task_history(job_events: DataFrame, task_events: DataFrame, task_usage: DataFrame) -> DataFrame:
    """One row per task that any log mentions: who ran it, what it asked for, how its attempts went and what it used.

    Each log is reduced to one row per task before they are joined.
    """
    key = list(TASK_KEY)
    events = task_events.groupBy(*key).agg(
        F.min("user_name").alias("user_name"), F.min(F.struct("time_us", "scheduling_class", "priority")).alias("first")
    )
    attempts = task_attempts(task_events).groupBy(*key).agg(
        F.count(F.lit(1)).alias("attempts"), F.count_if(F.col("end_type") == EVICT).alias("evictions"), F.max_by("end_type", "attempt").alias("last_end_type")
    )
    usage = task_usage.repartition(*key).distinct().groupBy(*key).agg(
        F.sum(F.when(F.col("start_us") < F.col("end_us"), core_seconds())).alias("core_seconds"),
        F.max("max_cpu").alias("peak_cpu"),
        F.max("max_mem").alias("peak_mem"),
    )
    names = job_events.groupBy("job_id").agg(F.min("logical_job_name").alias("logical_job_name"))
    tasks = events.join(task_request_profile(task_events), key, "left").join(attempts, key, "left").join(usage, key, "full").join(names, "job_id", "left")
    return tasks.select(
        *key,
        "user_name",
        "logical_job_name",
        F.col("first.scheduling_class").alias("scheduling_class"),
        F.col("first.priority").alias("priority"),
        "avg_cpu_request",
        "avg_ram_request",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("attempts", "evictions")],
        "last_end_type",
        F.coalesce("core_seconds", F.lit(0.0)).alias("core_seconds"),
        "peak_cpu",
        "peak_mem",
    )

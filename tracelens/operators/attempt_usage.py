"""Measured use credited to the task attempt that caused it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracelens.functions.stats import pearson
from tracelens.operators.lifecycle import TASK_KEY
from tracelens.operators.usage import core_seconds, valid_periods
from tracelens.schemas import EVICT, FAIL, FINISH, KILL, LOST, US_PER_HOUR

OUTCOMES = {EVICT: "evicted", FAIL: "failed", FINISH: "finished", KILL: "killed", LOST: "lost"}


def with_attempt(periods: DataFrame, attempts: DataFrame) -> DataFrame:
    """Adds ``found`` to usage periods: the attempt (number, class, end) each belongs to, or NULL.

    That is the task's last attempt scheduled at or before the period's start,
    unless it had ended by then. Attempts and periods of a task are put in one
    order and the last attempt is carried forward, so no pair is formed.
    """
    found = F.struct("attempt", "scheduling_class", "end_us", "end_type")
    starts = attempts.select(*TASK_KEY, F.col("schedule_us").alias("at"), F.lit(0).alias("order"), F.col("attempt").alias("nth"), found.alias("last"))
    rows = periods.withColumns({"at": F.col("start_us"), "order": F.lit(1), "nth": F.lit(None).cast("int")})
    before = Window.partitionBy(*TASK_KEY).orderBy("at", "order", "nth").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    both = rows.unionByName(starts, allowMissingColumns=True).withColumn("last", F.last("last", ignorenulls=True).over(before))
    runs = F.col("last.end_us").isNull() | (F.col("last.end_us") > F.col("start_us"))
    return both.where(F.col("order") == 1).withColumn("found", F.when(runs, F.col("last"))).drop("at", "order", "nth", "last")


def _outcome(end_type: Column) -> Column:
    named = F.lit("open")
    for code, name in OUTCOMES.items():
        named = F.when(end_type == code, name).otherwise(named)
    return named


def cpu_spent_by_attempt_outcome(task_usage: DataFrame, attempts: DataFrame) -> DataFrame:
    """Per scheduling class and outcome: attempts with usage, their core-seconds and the share of the class.

    Usage that no attempt explains is ``unmatched``, without a class, so the
    core-seconds add up to the whole usage.
    """
    periods = valid_periods(task_usage, *TASK_KEY).where(F.col("mean_cpu").isNotNull())
    periods = periods.select(*TASK_KEY, "start_us", core_seconds().alias("core_seconds"))
    spent = with_attempt(periods, attempts).groupBy(*TASK_KEY, "found").agg(F.sum("core_seconds").alias("core_seconds"))
    outcome = F.when(F.col("found").isNull(), "unmatched").otherwise(_outcome(F.col("found.end_type")))
    rows = spent.groupBy(F.col("found.scheduling_class").alias("scheduling_class"), outcome.alias("outcome")).agg(
        F.count("found").alias("attempts"), F.sum("core_seconds").alias("core_seconds")
    )
    # A handful of rows: one per class and outcome.
    whole = F.sum("core_seconds").over(Window.partitionBy("scheduling_class"))
    return rows.withColumn("class_share", F.try_divide("core_seconds", whole))


def attempt_memory_growth(task_usage: DataFrame, attempts: DataFrame) -> DataFrame:
    """Per attempt measured at two or more times: how fast its memory grows per hour, and how steadily.

    ``growth_per_hour`` is the slope of the least-squares line and
    ``steadiness`` the correlation of memory with time; memory that never
    changes has growth 0 and no steadiness.
    """
    periods = valid_periods(task_usage, *TASK_KEY).where(F.col("assigned_mem").isNotNull()).select(*TASK_KEY, "start_us", "assigned_mem")
    hours, memory = F.col("start_us") / F.lit(US_PER_HOUR), F.col("assigned_mem")
    level = F.min("assigned_mem") == F.max("assigned_mem")
    return (
        with_attempt(periods, attempts)
        .where(F.col("found").isNotNull())
        .groupBy(*TASK_KEY, F.col("found.attempt").alias("attempt"), F.col("found.end_type").alias("end_type"))
        .agg(
            F.count(F.lit(1)).alias("periods"),
            F.when(level, 0.0).otherwise(F.try_divide(F.covar_pop(hours, memory), F.var_pop(hours))).alias("growth_per_hour"),
            F.when(~level, pearson(hours, memory)).alias("steadiness"),
            (F.min("start_us") < F.max("start_us")).alias("grows"),
        )
        .where("grows")
        .drop("grows")
    )

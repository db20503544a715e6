"""Approximate figures that stay cheap at full trace scale.

Sketches (HyperLogLog++ for distinct counts, Greenwald-Khanna for quantiles)
are built per partition and merged, so no value list ever travels whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracelens.functions.joins import join_keys
from tracelens.functions.stats import pearson
from tracelens.operators.usage import task_first_attributes
from tracelens.session import settle

TASK_KEY = ("job_id", "task_index")


def approx_distinct_tasks_per_user(
    task_events: DataFrame, rsd: float = 0.015, exact_below: int = 100, margin: float = 1.2
) -> DataFrame:
    """Estimated distinct tasks and jobs per user (NULL user is a group).

    HyperLogLog++ with relative standard deviation ``rsd`` gives the
    estimates (the default keeps a 5% error beyond four standard deviations).
    A task is sketched by a 64-bit hash of its key, far cheaper than hashing a
    struct. A count whose estimate is below ``margin * exact_below`` is taken
    exactly in a second, small pass, so small counts are never off: tasks only
    for users with few tasks, jobs only for users with few jobs.
    """
    has_task = F.col("job_id").isNotNull() & F.col("task_index").isNotNull()
    task = F.when(has_task, F.struct(*TASK_KEY))
    task_hash = F.when(has_task, F.xxhash64(*TASK_KEY))
    est = task_events.groupBy("user_name").agg(
        F.approx_count_distinct(task_hash, rsd).alias("approx_tasks"),
        F.approx_count_distinct("job_id", rsd).alias("approx_jobs"),
    )
    # One row per user, read twice below.
    est = settle(est)
    limit = exact_below * margin

    def exact(estimate: str, counted: F.Column, name: str) -> DataFrame:
        small = est.where(F.col(estimate) < limit).select("user_name")
        rows = task_events.select("user_name", counted.alias("counted")).where(F.col("counted").isNotNull())
        return join_keys(rows, small, ["user_name"], "left_semi").distinct().groupBy("user_name").agg(F.count(F.lit(1)).alias(name))

    both = join_keys(est, exact("approx_tasks", task, "exact_tasks"), ["user_name"], "left")
    both = join_keys(both, exact("approx_jobs", F.col("job_id"), "exact_jobs"), ["user_name"], "left")

    def pick(exact: str, estimate: str) -> F.Column:
        return F.when(F.col(exact) < limit, F.col(exact)).otherwise(F.col(estimate)).cast("double").alias(estimate)

    return both.select("user_name", pick("exact_tasks", "approx_tasks"), pick("exact_jobs", "approx_jobs"))


def approx_usage_quantiles_by_class(
    task_usage: DataFrame, task_events: DataFrame, accuracy: int = 10_000
) -> DataFrame:
    """Approximate median, p90 and p99 of per-row mean CPU per scheduling class.

    Each task's class is that of its earliest event row; tasks without events
    form the NULL class. ``accuracy`` bounds the rank error to rows/accuracy.
    """
    classes = task_first_attributes(task_events).select(*TASK_KEY, "scheduling_class")
    rows = task_usage.where(F.col("mean_cpu").isNotNull()).select(*TASK_KEY, "mean_cpu")
    tagged = rows.join(classes, list(TASK_KEY), "left")
    q = F.percentile_approx("mean_cpu", [0.5, 0.9, 0.99], accuracy)
    return tagged.groupBy("scheduling_class").agg(F.count(F.lit(1)).alias("rows"), q.alias("q")).select(
        "scheduling_class", "rows", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")
    )


def heavy_jobs_by_usage_rows(task_usage: DataFrame, report_share: float = 0.0075) -> DataFrame:
    """Jobs holding more than ``report_share`` of all usage rows, with their row counts.

    Row counts per job are combined map-side before the shuffle, so only one
    partial count per job and partition moves; the reported counts are exact,
    which is within any approximation bound. With the default threshold every
    job above 1% of rows is reported and none below 0.5%.
    """
    per_job = task_usage.groupBy("job_id").agg(F.count(F.lit(1)).alias("rows"))
    total = per_job.agg(F.sum("rows").alias("n"))
    return (
        per_job.crossJoin(F.broadcast(total))
        .where(F.col("rows") > F.col("n") * F.lit(report_share))
        .select("job_id", F.col("rows").cast("double").alias("approx_rows"))
    )


def sampled_cpu_memory_correlation(task_usage: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """CPU-memory Pearson coefficients over a repeatable Bernoulli sample of usage rows.

    Every row is kept with probability ``fraction``, decided by a hash of the
    seed, the row's file and its place in it, so repeated rows are sampled
    independently and the same seed keeps the same rows however the files are
    split.
    """
    place = task_usage.select("*", F.col("_metadata.file_name").alias("__file"), F.col("_metadata.row_index").alias("__row"))
    draw = F.pmod(F.xxhash64(F.lit(seed), "__file", "__row"), F.lit(1 << 40))
    sample = place.where(draw < F.lit(int(fraction * (1 << 40))))
    agg = sample.agg(
        F.count(F.lit(1)).alias("sampled_rows"),
        pearson(F.col("mean_cpu"), F.col("assigned_mem")).alias("mean"),
        pearson(F.col("max_cpu"), F.col("max_mem")).alias("max"),
    )
    pairs = F.array(
        F.struct(F.lit("mean").alias("pair"), F.col("mean").alias("corr")),
        F.struct(F.lit("max").alias("pair"), F.col("max").alias("corr")),
    )
    return agg.select("sampled_rows", F.inline(pairs)).select("pair", "sampled_rows", "corr")

"""Why tasks are evicted, what becomes of them, and which machines fail them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracelens.functions.joins import join_keys
from tracelens.functions.stats import exact_percentiles
from tracelens.operators.lifecycle import TASK_KEY
from tracelens.schemas import EVICT, FAIL, FINISH, LOST, MACHINE_REMOVE, SCHEDULE, TIME_AFTER_TRACE, US_PER_5_MIN
from tracelens.session import settle

EVICTION_KEY = (*TASK_KEY, "time_us", "machine_id")


def _with_near(evictions: DataFrame, others: DataFrame, distance_us: int, condition: Column | None = None) -> DataFrame:
    """Keys of evictions with a row of ``others`` (machine_id, at_us, ...) on their machine at most ``distance_us`` away.

    Times are cut into buckets twice as long as the distance: an eviction looks
    into two of them at most, and a hot machine spreads over its buckets.
    """
    width = F.lit(2 * distance_us)
    around = [F.floor((F.col("time_us") + sign * distance_us) / width) for sign in (-1, 1)]
    left = evictions.withColumn("bucket", F.explode(F.sequence(*around))).alias("e")
    right = others.withColumn("bucket", F.floor(F.col("at_us") / width)).alias("o")
    near = (F.col("e.machine_id") == F.col("o.machine_id")) & (F.col("e.bucket") == F.col("o.bucket"))
    near &= F.abs(F.col("e.time_us") - F.col("o.at_us")) <= distance_us
    return left.join(right, near if condition is None else near & condition, "left_semi").select(*EVICTION_KEY)


def eviction_causes(
    task_events: DataFrame, machine_events: DataFrame, overcommitted_slots: DataFrame, distance_us: int = US_PER_5_MIN
) -> DataFrame:
    """Every task eviction with three flags for what can explain it.

    ``machine_removed``: its machine was removed near it; ``preempted``:
    another task of higher priority was scheduled there near it;
    ``overcommitted``: the machine's tasks used more CPU than it has in that
    5-minute slot. Near is at most ``distance_us`` before or after.
    """
    placed = task_events.where(F.col("machine_id").isNotNull() & (F.col("time_us") != F.lit(TIME_AFTER_TRACE)))
    evictions = placed.where((F.col("event_type") == EVICT) & (F.col("time_us") != 0))
    evictions = settle(evictions.groupBy(*EVICTION_KEY).agg(F.min("priority").alias("priority")))
    removed = machine_events.where((F.col("event_type") == MACHINE_REMOVE) & (F.col("time_us") != F.lit(TIME_AFTER_TRACE)))
    started = placed.where(F.col("event_type") == SCHEDULE).groupBy("machine_id", F.col("time_us").alias("at_us"), *TASK_KEY)
    other = (F.col("e.job_id") != F.col("o.job_id")) | (F.col("e.task_index") != F.col("o.task_index"))
    slot = F.floor(F.col("time_us") / F.lit(US_PER_5_MIN)) == F.col("slot")
    causes = {
        "machine_removed": _with_near(evictions, removed.select("machine_id", F.col("time_us").alias("at_us")).distinct(), distance_us),
        "preempted": _with_near(
            evictions, started.agg(F.max("priority").alias("priority")), distance_us, other & (F.col("o.priority") > F.col("e.priority"))
        ),
        "overcommitted": evictions.alias("e")
        .join(overcommitted_slots.alias("o"), (F.col("e.machine_id") == F.col("o.machine_id")) & slot, "left_semi")
        .select(*EVICTION_KEY),
    }
    marked = evictions
    for name, keys in causes.items():
        marked = marked.unionByName(keys.withColumn(name, F.lit(True)), allowMissingColumns=True)
    flags = [F.coalesce(F.bool_or(name), F.lit(False)).alias(name) for name in causes]
    return marked.groupBy(*EVICTION_KEY).agg(F.max("priority").alias("priority"), *flags)


def eviction_recovery_by_class(attempts: DataFrame) -> DataFrame:
    """Per scheduling class: evictions, those restarted, moved to another machine and finished later, and how long a restart takes."""
    attempt = Window.partitionBy(*TASK_KEY).orderBy("attempt")
    later = attempt.rowsBetween(1, Window.unboundedFollowing)
    evicted = (
        attempts.withColumns(
            {
                "restart_us": F.lead("schedule_us").over(attempt) - F.col("end_us"),
                "next_machine": F.lead("machine_id").over(attempt),
                "finishes": F.coalesce(F.bool_or(F.col("end_type") == FINISH).over(later), F.lit(False)),
            }
        )
        .where((F.col("end_type") == EVICT) & (F.col("end_us") > 0))
        .select("scheduling_class", "restart_us", (F.col("machine_id") != F.col("next_machine")).alias("moves"), "finishes")
    )
    evicted = settle(evicted)
    counts = evicted.groupBy("scheduling_class").agg(
        F.count(F.lit(1)).alias("evictions"),
        F.count("restart_us").alias("restarted"),
        F.count_if("moves").alias("moved"),
        F.count_if("finishes").alias("finished"),
    )
    times = exact_percentiles(evicted, ["scheduling_class"], "restart_us", [0.5, 0.9])
    times = times.select("scheduling_class", F.col("p0").alias("p50_restart_us"), F.col("p1").alias("p90_restart_us"))
    return join_keys(counts, times, ["scheduling_class"], "left")


def failure_prone_machines(attempts: DataFrame) -> DataFrame:
    """Per machine, failed and lost attempts beside the number that the classes it ran would lead one to expect.

    Attempts are first counted per machine, class and job, so that the few
    classes meet counts, not attempts.
    """
    ended = attempts.where(F.col("machine_id").isNotNull() & F.col("end_type").isNotNull())
    counts = ended.groupBy("machine_id", "scheduling_class", "job_id").agg(
        F.count(F.lit(1)).alias("attempts"), F.count_if(F.col("end_type").isin(FAIL, LOST)).alias("failures")
    )
    rates = counts.groupBy("scheduling_class").agg((F.sum("failures") / F.sum("attempts")).alias("rate"))
    per_job = join_keys(counts, rates, ["scheduling_class"]).groupBy("machine_id", "job_id").agg(
        F.sum("attempts").alias("attempts"), F.sum("failures").alias("failures"), F.sum(F.col("attempts") * F.col("rate")).alias("expected_failures")
    )
    machines = per_job.groupBy("machine_id").agg(
        F.sum("attempts").alias("attempts"),
        F.sum("failures").alias("failures"),
        F.count_if(F.col("failures") > 0).alias("failed_jobs"),
        F.sum("expected_failures").alias("expected_failures"),
    )
    return machines.withColumn("failure_ratio", F.try_divide("failures", "expected_failures"))

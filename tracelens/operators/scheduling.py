"""Scheduling-class, eviction and placement figures from job and task events.

Counts of event rows are plain partial aggregates. Counts of distinct jobs or
tasks first group by the entity (together with the class or priority), which
spreads a hot job over all its tasks, and then add the per-entity flags up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracelens.functions.joins import join_keys
from tracelens.operators.quality import collapse_repeats_by
from tracelens.schemas import DISRUPTING_EVENTS, EVICT, FINISH, TIME_AFTER_TRACE, US_PER_DAY

TASK_KEY = ("job_id", "task_index")


def _has_key(cols) -> F.Column:
    cond = None
    for c in cols:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    return cond


def events_by_class(events: DataFrame, entity_cols, entity_name: str) -> DataFrame:
    """Event rows and distinct entities (jobs or tasks) per scheduling class.

    Every row counts, whatever its type or time; NULL is a class of its own.
    An entity counts when all its key parts are non-NULL; an entity whose
    rows carry several classes counts under each.
    """
    return events.groupBy("scheduling_class").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct(*[F.col(c) for c in entity_cols]).alias(entity_name),
    )


def eviction_rate_by_class(events: DataFrame) -> DataFrame:
    """Per scheduling class: event rows, EVICT rows and their ratio (per row)."""
    return events.groupBy("scheduling_class").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("event_type") == EVICT).alias("evictions"),
    ).withColumn("eviction_rate", F.col("evictions") / F.col("events"))


def job_machine_spread(task_events: DataFrame) -> DataFrame:
    """Per job: distinct tasks, distinct machines, and machines counting "unplaced" as one.

    ``machines_incl_unplaced`` adds one when any of the job's rows has no
    machine (an unplaced SUBMIT), the way the original analysis counted.
    """
    return (
        task_events.where(F.col("job_id").isNotNull())
        .groupBy("job_id")
        .agg(
            F.count_distinct("task_index").alias("tasks"),
            F.count_distinct("machine_id").alias("machines"),
            F.max(F.col("machine_id").isNull().cast("long")).alias("unplaced"),
        )
        .select("job_id", "tasks", "machines", (F.col("machines") + F.col("unplaced")).alias("machines_incl_unplaced"))
    )


def _pct(part: str, whole: str) -> F.Column:
    return F.try_divide(100.0 * F.col(part), F.col(whole).cast("double"))


def _zero(c: str) -> F.Column:
    return F.coalesce(F.col(c), F.lit(0)).cast("long")


def multi_machine_job_share(spread: DataFrame) -> DataFrame:
    """Share of jobs, and of multi-task jobs, whose tasks fall on more than one machine."""
    multi = F.col("tasks") > 1
    agg = spread.agg(
        F.count(F.lit(1)).alias("jobs"),
        F.count_if(multi).alias("multi_task_jobs"),
        F.count_if(multi & (F.col("machines") > 1)).alias("spread_jobs"),
        F.count_if(multi & (F.col("machines_incl_unplaced") > 1)).alias("spread_jobs_incl_unplaced"),
    )
    return agg.select(
        "jobs",
        "multi_task_jobs",
        "spread_jobs",
        "spread_jobs_incl_unplaced",
        _pct("spread_jobs", "jobs").alias("pct_of_jobs"),
        _pct("spread_jobs", "multi_task_jobs").alias("pct_of_multi_task"),
        _pct("spread_jobs_incl_unplaced", "jobs").alias("pct_of_jobs_incl_unplaced"),
        _pct("spread_jobs_incl_unplaced", "multi_task_jobs").alias("pct_of_multi_task_incl_unplaced"),
    )


def first_jobs(spread: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` jobs with the smallest ids, compared as numbers (a top-k, not a sort)."""
    return spread.orderBy("job_id").limit(n)


def task_flags(task_events: DataFrame) -> DataFrame:
    """Per task: whether it ever finished and whether it was ever disrupted."""
    return (
        task_events.where(_has_key(TASK_KEY))
        .groupBy(*TASK_KEY)
        .agg(
            F.bool_or(F.col("event_type") == FINISH).alias("finished"),
            F.bool_or(F.col("event_type").isin(*DISRUPTING_EVENTS)).alias("disrupted"),
        )
    )


def task_disruption_rate(task_events: DataFrame) -> DataFrame:
    """Tasks ever evicted, failed, killed or lost, out of all tasks."""
    return task_flags(task_events).agg(
        F.count(F.lit(1)).alias("tasks"), F.count_if("disrupted").alias("disrupted_tasks")
    ).withColumn("disrupted_pct", F.try_divide(100.0 * F.col("disrupted_tasks"), F.col("tasks").cast("double")))


def finished_task_share(task_events: DataFrame) -> DataFrame:
    """Tasks that finished, and that finished without ever being disrupted."""
    return task_flags(task_events).agg(
        F.count(F.lit(1)).alias("tasks"),
        F.count_if("finished").alias("finished_tasks"),
        F.count_if(F.col("finished") & ~F.col("disrupted")).alias("clean_finished_tasks"),
    ).withColumn(
        "clean_finished_pct", F.try_divide(100.0 * F.col("clean_finished_tasks"), F.col("tasks").cast("double"))
    )


def _evicted_entities(events: DataFrame, key_cols, prefix: str) -> DataFrame:
    per_entity = (
        events.where(_has_key(key_cols))
        .groupBy("scheduling_class", *key_cols)
        .agg(F.bool_or(F.col("event_type") == EVICT).alias("evicted"))
    )
    return per_entity.groupBy("scheduling_class").agg(
        F.count(F.lit(1)).alias(f"{prefix}s"), F.count_if("evicted").alias(f"evicted_{prefix}s")
    )


def evicted_share_by_class(job_events: DataFrame, task_events: DataFrame) -> DataFrame:
    """Per class, the share of jobs and of tasks ever evicted (entities, not rows)."""
    jobs = _evicted_entities(job_events, ("job_id",), "job")
    tasks = _evicted_entities(task_events, TASK_KEY, "task")
    both = join_keys(jobs, tasks, ["scheduling_class"], "full")
    return both.select(
        "scheduling_class",
        _zero("jobs").alias("jobs"),
        _zero("evicted_jobs").alias("evicted_jobs"),
        F.try_divide(_zero("evicted_jobs").cast("double"), _zero("jobs")).alias("job_share"),
        _zero("tasks").alias("tasks"),
        _zero("evicted_tasks").alias("evicted_tasks"),
        F.try_divide(_zero("evicted_tasks").cast("double"), _zero("tasks")).alias("task_share"),
    )


def eviction_rate_by_priority(task_events: DataFrame) -> DataFrame:
    """Per priority: event rows, evictions, tasks, tasks ever evicted, and both rates.

    Rows are first reduced per (priority, task), so a task's repeated rows count
    in the row figures but once in the task figures.
    """
    has_task = _has_key(TASK_KEY)
    per_task = task_events.groupBy("priority", *TASK_KEY).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("event_type") == EVICT).alias("evictions"),
    )
    return per_task.groupBy("priority").agg(
        F.sum("rows").alias("events"),
        F.sum("evictions").alias("evictions"),
        F.count_if(has_task).alias("tasks"),
        F.count_if(has_task & (F.col("evictions") > 0)).alias("evicted_tasks"),
    ).select(
        "priority",
        "events",
        "evictions",
        "tasks",
        "evicted_tasks",
        F.try_divide(F.col("evicted_tasks").cast("double"), F.col("tasks")).alias("task_eviction_rate"),
        F.try_divide(F.col("evictions").cast("double"), F.col("events")).alias("event_eviction_rate"),
    )


def tasks_per_job_histogram(task_events: DataFrame) -> DataFrame:
    """How many jobs have each number of distinct tasks."""
    sizes = (
        task_events.where(F.col("job_id").isNotNull())
        .groupBy("job_id")
        .agg(F.count_distinct("task_index").alias("tasks_per_job"))
    )
    return sizes.groupBy("tasks_per_job").agg(F.count(F.lit(1)).alias("jobs"))


def task_resubmission_counts(task_events: DataFrame) -> DataFrame:
    """Per task, rows of each kind (repeats collapsed) and whether it was resubmitted."""
    counts = {"submits": 0, "schedules": 1, "evictions": 2, "failures": 3, "kills": 5, "losses": 6}
    return (
        collapse_repeats_by(task_events.where(_has_key(TASK_KEY)), *TASK_KEY)
        .groupBy(*TASK_KEY)
        .agg(*[F.count_if(F.col("event_type") == code).alias(name) for name, code in counts.items()])
        .withColumn("resubmitted", F.col("submits") > 1)
    )


def daily_eviction_pivot(task_events: DataFrame) -> DataFrame:
    """Task evictions per day, one column per scheduling class.

    The class columns are conditional counts in one aggregate, which needs no
    pass to discover the pivot values.
    """
    ev = task_events.where(
        (F.col("event_type") == EVICT) & (F.col("time_us") > 0) & (F.col("time_us") < F.lit(TIME_AFTER_TRACE))
    ).withColumn("day", F.floor(F.col("time_us") / F.lit(US_PER_DAY)).cast("long"))
    cls = F.col("scheduling_class")
    return ev.groupBy("day").agg(
        *[F.count_if(cls == i).alias(f"class_{i}") for i in range(4)],
        F.count_if(cls.isNull() | ~cls.isin(0, 1, 2, 3)).alias("other_class"),
        F.count(F.lit(1)).alias("total"),
    )


EVENT_NAMES = ("submit", "schedule", "evict", "fail", "finish", "kill", "lost", "update_pending", "update_running")


def task_event_mix_by_class(task_events: DataFrame) -> DataFrame:
    """Task event rows per scheduling class, one column per event kind (codes 0 to 8, then others)."""
    et = F.col("event_type")
    return task_events.groupBy("scheduling_class").agg(
        F.count(F.lit(1)).alias("events"),
        *[F.count_if(et == code).alias(name) for code, name in enumerate(EVENT_NAMES)],
        F.count_if(et.isNull() | ~et.between(0, 8)).alias("other"),
    )




def eviction_share_by_job_size(task_events: DataFrame) -> DataFrame:
    """How eviction varies with job size: jobs bucketed by their number of tasks.

    Buckets by distinct tasks: 1, 2-10, 11-100, 101-1000, over 1000. Per
    bucket: jobs, tasks, tasks ever evicted and their share, and jobs with
    any evicted task.
    """
    flags = (
        task_events.where(_has_key(TASK_KEY))
        .groupBy(*TASK_KEY)
        .agg(F.bool_or(F.col("event_type") == EVICT).alias("evicted"))
    )
    per_job = flags.groupBy("job_id").agg(
        F.count(F.lit(1)).alias("tasks"), F.count_if("evicted").alias("evicted_tasks")
    )
    size = F.col("tasks")
    bucket = (
        F.when(size < 2, "1")
        .when(size < 11, "2-10")
        .when(size < 101, "11-100")
        .when(size < 1001, "101-1000")
        .otherwise("over 1000")
    )
    lower = F.when(size < 2, 1).when(size < 11, 2).when(size < 101, 11).when(size < 1001, 101).otherwise(1001)
    return (
        per_job.groupBy(bucket.alias("job_size"), lower.alias("min_tasks"))
        .agg(
            F.count(F.lit(1)).alias("jobs"),
            F.sum("tasks").cast("long").alias("tasks"),
            F.sum("evicted_tasks").cast("long").alias("evicted_tasks"),
            F.count_if(F.col("evicted_tasks") > 0).alias("jobs_with_eviction"),
        )
        .withColumn("evicted_task_share", F.col("evicted_tasks") / F.col("tasks"))
    )

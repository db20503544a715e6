"""Task attempts and job lifecycles rebuilt from their event logs.

A task's rows are few (a handful per attempt), so ordering them per task in a
window is cheap and spreads evenly: even the hottest job is split over its
many tasks. Cluster-wide sweeps over time (running attempts per hour) use
+/- deltas per hour instead of expanding attempts over hours.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracelens.functions.joins import join_keys
from tracelens.functions.stats import exact_percentiles
from tracelens.schemas import (
    FAIL,
    FINISH,
    KILL,
    SCHEDULE,
    SUBMIT,
    TIME_AFTER_TRACE,
    US_PER_DAY,
    US_PER_HOUR,
    US_PER_SECOND,
)

TASK_KEY = ("job_id", "task_index")
_ENDING = (2, 3, 4, 5, 6)
_EXACT = "decimal(38,18)"


def _known_event() -> Column:
    """Neither a sentinel time nor an unknown event code."""
    return (F.col("time_us") != F.lit(TIME_AFTER_TRACE)) & F.col("event_type").between(0, 8)


def attempt_segments(task_events: DataFrame) -> DataFrame:
    """Each task's rows cut into segments, one per SCHEDULE.

    Rows are ordered per task by time then event code (remaining columns break
    ties so the order is total). Segment k holds SCHEDULE number k and the rows
    after it up to the next SCHEDULE; segment 0 holds rows before the first.
    Per segment: the SCHEDULE row's fields, the first ending row (EVICT, FAIL,
    FINISH, KILL or LOST) and the latest SUBMIT time.
    """
    ev = task_events.where(F.col("job_id").isNotNull() & F.col("task_index").isNotNull() & _known_event())
    order = [
        "time_us", "event_type", "machine_id", "scheduling_class", "priority",
        "cpu_request", "ram_request", "disk_request", "missing_info", "user_name", "different_machine",
    ]
    w = Window.partitionBy(*TASK_KEY).orderBy(*order)
    # The order takes in every column, so only repeats tie in rank: the sort that
    # cuts attempts also collapses them, without a table of all rows seen.
    ev = ev.withColumns({"rank": F.rank().over(w), "row": F.row_number().over(w)})
    ev = ev.where(F.col("rank") == F.col("row")).drop("rank", "row")
    so_far = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ev = ev.withColumn("attempt", F.sum((F.col("event_type") == SCHEDULE).cast("int")).over(so_far))
    is_sched = F.col("event_type") == SCHEDULE
    return ev.groupBy(*TASK_KEY, "attempt").agg(
        F.min(
            F.when(
                is_sched,
                F.struct(
                    F.col("time_us").alias("schedule_us"),
                    "machine_id",
                    "scheduling_class",
                    "priority",
                    "cpu_request",
                    "ram_request",
                ),
            )
        ).alias("s"),
        F.min(F.when(F.col("event_type").isin(*_ENDING), F.struct("time_us", "event_type"))).alias("e"),
        F.max(F.when(F.col("event_type") == SUBMIT, F.col("time_us"))).alias("last_submit_us"),
    )


def attempts_detail(task_events: DataFrame) -> DataFrame:
    """Attempts with the SCHEDULE row's request and priority and the preceding SUBMIT."""
    seg = attempt_segments(task_events)
    w = Window.partitionBy(*TASK_KEY).orderBy("attempt")
    seg = seg.withColumn("submit_us", F.lag("last_submit_us").over(w))
    return seg.where(F.col("attempt") >= 1).select(
        *TASK_KEY,
        F.col("attempt").cast("int").alias("attempt"),
        F.col("s.machine_id").alias("machine_id"),
        F.col("s.scheduling_class").alias("scheduling_class"),
        F.col("s.schedule_us").alias("schedule_us"),
        F.col("e.time_us").alias("end_us"),
        F.col("e.event_type").alias("end_type"),
        (F.col("e.time_us") - F.col("s.schedule_us")).alias("runtime_us"),
        F.col("s.priority").alias("priority"),
        F.col("s.cpu_request").alias("cpu_request"),
        F.col("s.ram_request").alias("ram_request"),
        "submit_us",
    )


ATTEMPT_COLUMNS = (
    "job_id", "task_index", "attempt", "machine_id", "scheduling_class",
    "schedule_us", "end_us", "end_type", "runtime_us",
)


def task_attempts(task_events: DataFrame) -> DataFrame:
    """Each task's scheduling attempts: machine, start, and how and when it ended.

    An attempt starts at a SCHEDULE and ends at the task's first later EVICT,
    FAIL, FINISH, KILL or LOST before its next SCHEDULE; open attempts have NULL
    end, end type and runtime.
    """
    return attempts_detail(task_events).select(*ATTEMPT_COLUMNS)


def task_scheduling_delay(task_events: DataFrame) -> DataFrame:
    """How long each attempt waited between its task's SUBMIT and the SCHEDULE.

    The SUBMIT is the latest one after the previous attempt's SCHEDULE (any
    earlier one for the first attempt) and at or before this one; attempts
    whose SUBMIT is missing or at time 0 (task older than the trace) are left out.
    """
    return (
        attempts_detail(task_events)
        .where(F.col("submit_us") > 0)
        .select(
            *TASK_KEY,
            "attempt",
            "scheduling_class",
            "submit_us",
            "schedule_us",
            (F.col("schedule_us") - F.col("submit_us")).alias("delay_us"),
        )
    )


def scheduling_delay_percentiles(delays: DataFrame) -> DataFrame:
    """Per class: attempts, mean delay in seconds, and exact p50/p90/p99 in microseconds."""
    pct = exact_percentiles(delays, ["scheduling_class"], "delay_us", [0.5, 0.9, 0.99])
    return pct.select(
        "scheduling_class",
        F.col("n").alias("attempts"),
        (F.col("mean") / F.lit(US_PER_SECOND)).alias("avg_delay_s"),
        F.col("p0").alias("p50_us"),
        F.col("p1").alias("p90_us"),
        F.col("p2").alias("p99_us"),
    )


def task_runtime_by_outcome(attempts: DataFrame) -> DataFrame:
    """Per ending kind (NULL for open attempts): attempts and mean/max runtime in seconds."""
    runtime_s = F.col("runtime_us") / F.lit(US_PER_SECOND)
    return (
        attempts.where(F.col("schedule_us") > 0)
        .groupBy("end_type")
        .agg(
            F.count(F.lit(1)).alias("attempts"),
            F.avg(runtime_s).alias("avg_runtime_s"),
            F.max(runtime_s).alias("max_runtime_s"),
        )
    )


JOB_STATE_COLUMNS = ("job_id", "first", "submit_us", "last")


def job_final_state_fold(job_events: DataFrame, previous_state: DataFrame | None = None) -> DataFrame:
    """Reduce job events to a mergeable state per job, optionally merged into a previous one.

    Per job: the earliest row (time, class), the first SUBMIT time and the last
    SUBMIT-or-ending row (time, code; larger code on equal time). Each is a
    minimum or maximum, so repeats change nothing and states of any batch
    split merge to the same result.
    """
    ev = job_events.where(
        (F.col("time_us") != F.lit(TIME_AFTER_TRACE)) & F.col("event_type").between(0, 8) & F.col("job_id").isNotNull()
    )
    decisive = F.col("event_type").isin(SUBMIT, *_ENDING)
    state = ev.groupBy("job_id").agg(
        F.min(F.struct("time_us", "scheduling_class")).alias("first"),
        F.min(F.when(F.col("event_type") == SUBMIT, F.col("time_us"))).alias("submit_us"),
        F.max(F.when(decisive, F.struct("time_us", "event_type"))).alias("last"),
    )
    if previous_state is not None:
        state = (
            state.unionByName(previous_state.select(*JOB_STATE_COLUMNS))
            .groupBy("job_id")
            .agg(F.min("first").alias("first"), F.min("submit_us").alias("submit_us"), F.max("last").alias("last"))
        )
    return state


def job_final_state_view(state: DataFrame) -> DataFrame:
    """Per job: class, first SUBMIT, and the ending (time and code) if the job ended.

    The last SUBMIT-or-ending row decides: an ending means the job ended
    there, a SUBMIT means it was still pending or running when the trace stopped.
    """
    ended = F.col("last.event_type").isin(*_ENDING)
    return state.select(
        "job_id",
        F.col("first.scheduling_class").alias("scheduling_class"),
        "submit_us",
        F.when(ended, F.col("last.time_us")).alias("final_us"),
        F.when(ended, F.col("last.event_type")).alias("final_type"),
    )


def job_final_state(job_events: DataFrame) -> DataFrame:
    """Per job: class of its earliest row, first SUBMIT, and how and when it ended."""
    return job_final_state_view(job_final_state_fold(job_events))


def job_makespan_by_class(final_state: DataFrame) -> DataFrame:
    """Per class: finished jobs and their mean and longest submit-to-finish time in seconds."""
    span_s = (F.col("final_us") - F.col("submit_us")) / F.lit(US_PER_SECOND)
    return (
        final_state.where(
            (F.col("final_type") == FINISH) & (F.col("submit_us") > 0) & (F.col("final_us") >= F.col("submit_us"))
        )
        .groupBy("scheduling_class")
        .agg(
            F.count(F.lit(1)).alias("finished_jobs"),
            F.avg(span_s).alias("avg_makespan_s"),
            F.max(span_s).alias("max_makespan_s"),
        )
    )


def logical_job_recurrence(job_events: DataFrame, final_state: DataFrame) -> DataFrame:
    """For logical names shared by two or more jobs: outcomes, finish rate and submit span."""
    names = (
        job_events.where(F.col("job_id").isNotNull() & F.col("logical_job_name").isNotNull())
        .groupBy("job_id")
        .agg(F.min("logical_job_name").alias("logical_job_name"))
    )
    jobs = names.join(final_state.select("job_id", "submit_us", "final_type"), "job_id", "left")
    return (
        jobs.groupBy("logical_job_name")
        .agg(
            F.count(F.lit(1)).alias("jobs"),
            F.count_if(F.col("final_type") == FINISH).alias("finished_jobs"),
            F.count_if(F.col("final_type") == FAIL).alias("failed_jobs"),
            F.count_if(F.col("final_type") == KILL).alias("killed_jobs"),
            F.count_if(F.col("final_type").isNull()).alias("open_jobs"),
            F.min("submit_us").alias("first_submit_us"),
            F.max("submit_us").alias("last_submit_us"),
        )
        .where(F.col("jobs") >= 2)
        .select(
            "logical_job_name", "jobs", "finished_jobs", "failed_jobs", "killed_jobs", "open_jobs",
            (F.col("finished_jobs") / F.col("jobs")).alias("finish_rate"),
            "first_submit_us", "last_submit_us",
        )
    )


def distinct_machine_violations(task_events: DataFrame, bucket_us: int = US_PER_DAY) -> DataFrame:
    """Pairs of tasks of a distinct-machine job that ran on one machine at the same time.

    Attempts are matched on (job, machine, time bucket): the later-starting
    attempt is looked up in the bucket of its start among the attempts that
    cover that bucket, so only overlapping candidates meet and each
    overlapping pair is found exactly once. Open attempts run until the latest
    non-sentinel time of the log.
    """
    constrained = (
        task_events.where(F.col("job_id").isNotNull())
        .groupBy("job_id")
        .agg(F.bool_or(F.col("different_machine") == 1).alias("c"))
        .where("c")
        .select("job_id")
    )
    horizon = task_events.where(F.col("time_us") != F.lit(TIME_AFTER_TRACE)).agg(
        F.max("time_us").alias("horizon_us")
    )
    att = (
        task_attempts(task_events.join(constrained, "job_id", "left_semi"))
        .where(F.col("machine_id").isNotNull())
        .crossJoin(F.broadcast(horizon))
        .select(
            "job_id", "machine_id", "task_index",
            F.col("schedule_us").alias("start"),
            F.coalesce(F.col("end_us"), F.col("horizon_us")).alias("end"),
        )
        .where(F.col("end") > F.col("start"))
    )
    later = att.withColumn("bucket", F.floor(F.col("start") / F.lit(bucket_us)))
    covering = att.withColumn(
        "bucket",
        F.explode(
            F.sequence(
                F.floor(F.col("start") / F.lit(bucket_us)), F.floor((F.col("end") - 1) / F.lit(bucket_us))
            )
        ),
    )
    a = later.alias("a")
    b = covering.alias("b")
    pairs = a.join(
        b,
        (F.col("a.job_id") == F.col("b.job_id"))
        & (F.col("a.machine_id") == F.col("b.machine_id"))
        & (F.col("a.bucket") == F.col("b.bucket"))
        & (F.col("a.task_index") != F.col("b.task_index"))
        & (F.col("b.start") <= F.col("a.start"))
        & (F.col("a.start") < F.col("b.end"))
        # Equal starts would be found from both sides; keep one.
        & ((F.col("b.start") < F.col("a.start")) | (F.col("b.task_index") < F.col("a.task_index"))),
    )
    return pairs.select(
        F.col("a.job_id").alias("job_id"),
        F.col("a.machine_id").alias("machine_id"),
        F.least("a.task_index", "b.task_index").alias("task_a"),
        F.greatest("a.task_index", "b.task_index").alias("task_b"),
        F.col("a.start").alias("overlap_start_us"),
    ).distinct()


def hourly_allocation(attempts: DataFrame, timeline: DataFrame, step_us: int = US_PER_HOUR) -> DataFrame:
    """Per hour of the capacity timeline: running attempts, CPU they requested, and the ratio to capacity.

    An attempt runs at instant t when it was scheduled at or before t and had
    not ended by t. Each attempt adds +1 and its request at the first hour it
    runs and takes them away at the first hour it no longer runs; a running
    sum over hours adds the changes up (requests as exact decimals).
    """
    first = F.ceil(F.col("schedule_us") / F.lit(step_us)).cast("long")
    stop = F.ceil(F.col("end_us") / F.lit(step_us)).cast("long")
    req = F.coalesce(F.col("cpu_request"), F.lit(0.0)).cast(_EXACT)
    a = attempts.select(first.alias("h0"), stop.alias("h1"), req.alias("req")).where(
        F.col("h1").isNull() | (F.col("h1") > F.col("h0"))
    )
    start = F.struct(F.col("h0").alias("hour"), F.lit(1).alias("dn"), F.col("req").alias("dr"))
    end = F.struct(F.col("h1").alias("hour"), F.lit(-1).alias("dn"), (-F.col("req")).alias("dr"))
    # Both changes come from one pass over the attempts; an open attempt has no end.
    changes = a.select(F.inline(F.array(start, end))).where(F.col("hour").isNotNull())
    per_hour = changes.groupBy("hour").agg(F.sum("dn").alias("dn"), F.sum("dr").alias("dr"))
    # Starts before hour 0 cannot happen (times are >= 0); fold any earlier
    # change into hour 0 to be safe.
    per_hour = per_hour.withColumn("hour", F.greatest(F.col("hour"), F.lit(0).cast("long"))).groupBy("hour").agg(
        F.sum("dn").alias("dn"), F.sum("dr").alias("dr")
    )
    hours = timeline.select("hour", "cpu_up")
    joined = hours.join(per_hour, "hour", "left")
    running = Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = joined.select(
        "hour",
        F.coalesce(F.sum("dn").over(running), F.lit(0)).cast("long").alias("running_attempts"),
        F.coalesce(F.sum("dr").over(running), F.lit(0)).cast("double").alias("cpu_requested"),
        "cpu_up",
    )
    return out.withColumn(
        "allocation",
        F.when(F.col("cpu_up") != 0, F.col("cpu_requested") / F.col("cpu_up")),
    )


def user_submit_sessions(job_events: DataFrame, gap_us: int = 1_800_000_000, bucket_us: int = US_PER_HOUR) -> DataFrame:
    """Each user's job submissions cut into sessions by quiet spells longer than ``gap_us``.

    SUBMIT rows strictly inside the trace, repeats collapsed. Users are very
    skewed, so no user is ordered whole in one task: rows are ordered within
    (user, hour) buckets, and what a bucket needs from earlier ones (the last
    submission before it and the start of the session still open) comes from
    a small per-(user, bucket) summary ordered per user.
    """
    s = (
        job_events.where(
            (F.col("event_type") == SUBMIT) & (F.col("time_us") > 0) & (F.col("time_us") < F.lit(TIME_AFTER_TRACE))
        )
        .distinct()
        .select("user_name", "job_id", "time_us")
        .withColumn("bucket", F.floor(F.col("time_us") / F.lit(bucket_us)))
    )
    in_bucket = Window.partitionBy("user_name", "bucket").orderBy("time_us")
    s = s.withColumn("prev_in_bucket", F.lag("time_us").over(in_bucket))
    summary = s.groupBy("user_name", "bucket").agg(
        F.min("time_us").alias("first_us"), F.max("time_us").alias("last_us")
    )
    by_user = Window.partitionBy("user_name").orderBy("bucket")
    summary = summary.withColumn("prev_last_us", F.lag("last_us").over(by_user))
    # A bucket's first row starts a session when the gap to the previous
    # bucket's last row is too long; the session open at a bucket's end is the
    # latest such start so far.
    s = join_keys(s, summary.select("user_name", "bucket", "prev_last_us"), ["user_name", "bucket"])
    prev = F.coalesce(F.col("prev_in_bucket"), F.col("prev_last_us"))
    s = s.withColumn("starts", prev.isNull() | (F.col("time_us") - prev > F.lit(gap_us)))
    starts_per_bucket = s.groupBy("user_name", "bucket").agg(
        F.max(F.when(F.col("starts"), F.col("time_us"))).alias("last_start_us")
    )
    carried = starts_per_bucket.withColumn(
        "open_start_us",
        F.last("last_start_us", ignorenulls=True).over(by_user.rowsBetween(Window.unboundedPreceding, -1)),
    ).select("user_name", "bucket", "open_start_us")
    s = join_keys(s, carried, ["user_name", "bucket"])
    running = in_bucket.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    s = s.withColumn(
        "session_start_us",
        F.coalesce(F.max(F.when(F.col("starts"), F.col("time_us"))).over(running), F.col("open_start_us")),
    )
    return s.groupBy("user_name", "session_start_us").agg(
        F.max("time_us").alias("session_end_us"),
        F.count(F.lit(1)).alias("submits"),
        F.count_distinct("job_id").alias("jobs"),
    )

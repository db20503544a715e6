"""Measured resource use (``task_usage``) and how it compares with requests.

``task_usage`` is by far the largest table (one row per task and 5-minute
period), and one long-running service job holds a large share of it. Every
analysis here aggregates usage per task, job, machine or slot *before* it
meets another table, so joins see one row per task (or machine slot) and a
hot job's rows are combined map-side rather than shuffled one by one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracelens.functions.stats import pearson, pearson_zero_filled
from tracelens.operators.quality import collapse_repeats_by
from tracelens.schemas import TIME_AFTER_TRACE, US_PER_5_MIN, US_PER_DAY, US_PER_HOUR, US_PER_SECOND
from tracelens.session import settle

TASK_KEY = ("job_id", "task_index")


def valid_periods(task_usage: DataFrame, *keys: str) -> DataFrame:
    """Usage with exact repeats collapsed and only periods that end after they start.

    With ``keys`` the rows come out partitioned by them, so a following
    per-key aggregate or window needs no second shuffle.
    """
    ok = task_usage.where(F.col("start_us") < F.col("end_us"))
    return collapse_repeats_by(ok, *keys) if keys else ok.distinct()


def seconds() -> F.Column:
    return (F.col("end_us") - F.col("start_us")) / F.lit(US_PER_SECOND)


def core_seconds() -> F.Column:
    """CPU core-seconds of one usage row: mean CPU times period length."""
    return F.col("mean_cpu") * seconds()


def task_request_profile(task_events: DataFrame) -> DataFrame:
    """Per task, mean requested CPU and memory over its rows that state both."""
    return (
        task_events.where(F.col("cpu_request").isNotNull() & F.col("ram_request").isNotNull())
        .groupBy(*TASK_KEY)
        .agg(F.avg("cpu_request").alias("avg_cpu_request"), F.avg("ram_request").alias("avg_ram_request"))
    )


def task_usage_profile(task_usage: DataFrame) -> DataFrame:
    """Per task, unweighted means of mean CPU, assigned memory, peak CPU and peak memory."""
    return task_usage.groupBy(*TASK_KEY).agg(
        F.avg("mean_cpu").alias("avg_mean_cpu"),
        F.avg("assigned_mem").alias("avg_assigned_mem"),
        F.avg("max_cpu").alias("avg_max_cpu"),
        F.avg("max_mem").alias("avg_max_mem"),
    )


def request_vs_usage(task_events: DataFrame, task_usage: DataFrame) -> DataFrame:
    """Each task's mean request beside its mean use (tasks present on both sides).

    Both sides are reduced to one row per task first, so the join is
    one-to-one and no hot job is shuffled row by row.
    """
    return task_request_profile(task_events).join(task_usage_profile(task_usage), list(TASK_KEY), "inner")


def cpu_memory_correlation(task_usage: DataFrame) -> DataFrame:
    """Pearson coefficients of CPU and memory use over raw usage rows, two ways.

    ``corr`` skips rows where either value is NULL; ``corr_zero_filled`` reads
    NULL as 0, the original figure.
    """
    agg = task_usage.agg(
        pearson(F.col("mean_cpu"), F.col("assigned_mem")).alias("mean_corr"),
        pearson_zero_filled(F.col("mean_cpu"), F.col("assigned_mem")).alias("mean_zero"),
        pearson(F.col("max_cpu"), F.col("max_mem")).alias("max_corr"),
        pearson_zero_filled(F.col("max_cpu"), F.col("max_mem")).alias("max_zero"),
    )
    rows = F.array(
        *[
            F.struct(
                F.lit(pair).alias("pair"),
                F.col(f"{pair}_corr").alias("corr"),
                F.col(f"{pair}_zero").alias("corr_zero_filled"),
            )
            for pair in ("mean", "max")
        ]
    )
    return agg.select(F.inline(rows))


def task_first_attributes(task_events: DataFrame) -> DataFrame:
    """Per task: class and priority of its earliest event row (smallest class, then priority, on ties)."""
    return (
        task_events.where(F.col("job_id").isNotNull() & F.col("task_index").isNotNull())
        .groupBy(*TASK_KEY)
        .agg(F.min(F.struct("time_us", "scheduling_class", "priority")).alias("f"))
        .select(*TASK_KEY, F.col("f.scheduling_class").alias("scheduling_class"), F.col("f.priority").alias("priority"))
    )


def task_users(task_events: DataFrame) -> DataFrame:
    """Per task, its user: the smallest user name among its rows."""
    return task_events.groupBy(*TASK_KEY).agg(F.min("user_name").alias("user_name"))


def user_cpu_usage_share(task_usage: DataFrame, task_events: DataFrame) -> DataFrame:
    """CPU core-seconds per user and share of the cluster total.

    Usage is summed per task first, then attributed to the task's user;
    tasks without events form the NULL user.
    """
    per_task = (
        valid_periods(task_usage.where(F.col("mean_cpu").isNotNull()), *TASK_KEY)
        .groupBy(*TASK_KEY)
        .agg(F.sum(core_seconds()).alias("core_seconds"))
    )
    per_user = (
        per_task.join(task_users(task_events), list(TASK_KEY), "left")
        .groupBy("user_name")
        .agg(F.count(F.lit(1)).alias("tasks"), F.sum("core_seconds").alias("core_seconds"))
    )
    # One row per user, read twice: for the shares and for their total.
    per_user = settle(per_user)
    total = per_user.agg(F.sum("core_seconds").alias("total"))
    return per_user.crossJoin(F.broadcast(total)).select(
        "user_name",
        "tasks",
        "core_seconds",
        F.when(F.col("total") != 0, F.col("core_seconds") / F.col("total")).alias("share"),
    )


def job_resource_usage(task_usage: DataFrame) -> DataFrame:
    """Per job: usage rows, tasks, machines, CPU core-seconds, memory-seconds and peak CPU."""
    used = ["start_us", "end_us", "mean_cpu", "assigned_mem", "max_cpu"]
    ok = F.col("start_us") < F.col("end_us")
    # Repeats and sums per task and machine share one shuffle on the task; the
    # distinct counts then run over that much smaller table.
    per_task = (
        collapse_repeats_by(task_usage, *TASK_KEY)
        .select(*TASK_KEY, "machine_id", *used)
        .groupBy(*TASK_KEY, "machine_id")
        .agg(
            F.count(F.lit(1)).alias("usage_rows"),
            F.sum(F.when(ok, core_seconds())).alias("cpu_core_seconds"),
            F.sum(F.when(ok, F.col("assigned_mem") * seconds())).alias("mem_seconds"),
            F.max("max_cpu").alias("peak_max_cpu"),
        )
    )
    return per_task.groupBy("job_id").agg(
        F.sum("usage_rows").alias("usage_rows"),
        F.count_distinct("task_index").alias("tasks"),
        F.count_distinct("machine_id").alias("machines"),
        F.sum("cpu_core_seconds").alias("cpu_core_seconds"),
        F.sum("mem_seconds").alias("mem_seconds"),
        F.max("peak_max_cpu").alias("peak_max_cpu"),
    )


def capacity_intervals(machine_events: DataFrame) -> DataFrame:
    """Per machine, each known CPU capacity and the time range it holds for.

    A capacity holds from its row's time (the larger cpu among rows at one
    time) until the next row with a cpu; sentinel rows are ignored.
    """
    caps = (
        machine_events.where((F.col("time_us") != F.lit(TIME_AFTER_TRACE)) & F.col("cpu").isNotNull())
        .groupBy("machine_id", "time_us")
        .agg(F.max("cpu").alias("cpu"))
    )
    w = Window.partitionBy("machine_id").orderBy("time_us")
    return caps.select(
        "machine_id",
        F.col("time_us").alias("valid_from"),
        F.lead("time_us").over(w).alias("valid_to"),
        "cpu",
    )


def machine_window_utilization(task_usage: DataFrame, machine_events: DataFrame) -> DataFrame:
    """Per machine and 5-minute slot: tasks, CPU used, the machine's capacity and the ratio.

    The capacity is an as-of lookup: the machine's capacity in force at the
    slot start, found by joining each slot to the capacity interval that
    contains it. A machine has only a few capacity changes, so the range
    condition checks a handful of candidates per slot.
    """
    slots = (
        valid_periods(
            task_usage.withColumn("slot", F.floor(F.col("start_us") / F.lit(US_PER_5_MIN)).cast("long")),
            "machine_id",
            "slot",
        )
        .groupBy("machine_id", "slot")
        .agg(
            F.count_distinct(*[F.col(c) for c in TASK_KEY]).alias("tasks"),
            F.sum("mean_cpu").alias("cpu_used"),
        )
    )
    caps = capacity_intervals(machine_events).alias("c")
    s = slots.alias("s")
    t0 = F.col("s.slot") * F.lit(US_PER_5_MIN)
    joined = s.join(
        caps,
        (F.col("s.machine_id") == F.col("c.machine_id"))
        & (F.col("c.valid_from") <= t0)
        & (F.col("c.valid_to").isNull() | (t0 < F.col("c.valid_to"))),
        "left",
    )
    return joined.select(
        F.col("s.machine_id").alias("machine_id"),
        F.col("s.slot").alias("slot"),
        F.col("s.tasks").alias("tasks"),
        F.col("s.cpu_used").alias("cpu_used"),
        F.col("c.cpu").alias("capacity"),
        F.when(F.col("c.cpu") != 0, F.col("s.cpu_used") / F.col("c.cpu")).alias("utilization"),
    )


def overcommitted_machine_slots(utilization: DataFrame) -> DataFrame:
    """Machine slots whose tasks used more CPU than the machine has."""
    return utilization.where(F.col("capacity").isNotNull() & (F.col("cpu_used") > F.col("capacity"))).select(
        "machine_id", "slot", "tasks", "cpu_used", "capacity", (F.col("cpu_used") - F.col("capacity")).alias("excess")
    )


def top_machines_by_daily_cpu(task_usage: DataFrame, k: int = 10) -> DataFrame:
    """For each day, the ``k`` machines whose tasks used the most CPU core-seconds."""
    per_day = (
        valid_periods(
            task_usage.where(F.col("mean_cpu").isNotNull()).withColumn(
                "day", F.floor(F.col("start_us") / F.lit(US_PER_DAY)).cast("long")
            ),
            "day",
            "machine_id",
        )
        .groupBy("day", "machine_id")
        .agg(F.sum(core_seconds()).alias("core_seconds"))
    )
    w = Window.partitionBy("day").orderBy(F.col("core_seconds").desc(), F.col("machine_id").asc())
    return (
        per_day.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("day", "rank", "machine_id", "core_seconds")
    )


def memory_overuse_tasks(task_usage: DataFrame, task_events: DataFrame) -> DataFrame:
    """Tasks whose peak memory use exceeded the largest memory they requested."""
    req = task_events.groupBy(*TASK_KEY).agg(F.max("ram_request").alias("ram_request"))
    peak = task_usage.groupBy(*TASK_KEY).agg(F.max("max_mem").alias("peak_mem"))
    return (
        req.join(peak, list(TASK_KEY), "inner")
        .where((F.col("ram_request") > 0) & (F.col("peak_mem") > F.col("ram_request")))
        .select(*TASK_KEY, "ram_request", "peak_mem", (F.col("peak_mem") / F.col("ram_request")).alias("ratio"))
    )


def cpi_by_machine(task_usage: DataFrame) -> DataFrame:
    """Per machine: rows with a CPI figure, mean CPI and MAI, and tasks measured."""
    has = F.col("cpi").isNotNull()
    return (
        task_usage.distinct()
        .groupBy("machine_id")
        .agg(
            F.count_if(has).alias("rows_with_cpi"),
            F.avg("cpi").alias("avg_cpi"),
            F.avg("mai").alias("avg_mai"),
            F.count_distinct(F.when(has, F.struct(*TASK_KEY))).alias("tasks"),
        )
        .where(F.col("rows_with_cpi") > 0)
    )


def usage_rollup_by_class_priority(task_usage: DataFrame, task_events: DataFrame) -> DataFrame:
    """CPU core-seconds by class and priority, with class subtotals and a grand total.

    Usage is summed per task, each task takes the class and priority of its
    earliest event row, and one ROLLUP produces the three levels.
    """
    per_task = valid_periods(task_usage, *TASK_KEY).groupBy(*TASK_KEY).agg(F.sum(core_seconds()).alias("core_seconds"))
    tagged = per_task.join(task_first_attributes(task_events), list(TASK_KEY), "left")
    rolled = tagged.rollup("scheduling_class", "priority").agg(
        F.grouping_id().alias("gid"),
        F.count(F.lit(1)).alias("tasks"),
        F.sum("core_seconds").alias("core_seconds"),
    )
    level = F.when(F.col("gid") == 0, "detail").when(F.col("gid") == 1, "class").otherwise("all")
    return rolled.select(level.alias("level"), "scheduling_class", "priority", "tasks", "core_seconds")


def hourly_cluster_usage(task_usage: DataFrame, step_us: int = US_PER_HOUR) -> DataFrame:
    """Average CPU cores in use per hour, each period spread evenly over the hours it overlaps."""
    u = valid_periods(task_usage).where(F.col("mean_cpu").isNotNull()).select("start_us", "end_us", "mean_cpu")
    u = u.withColumn(
        "hour",
        F.explode(
            F.sequence(F.floor(F.col("start_us") / F.lit(step_us)), F.floor((F.col("end_us") - 1) / F.lit(step_us)))
        ),
    )
    h0 = F.col("hour") * F.lit(step_us)
    overlap = F.least(F.col("end_us"), h0 + F.lit(step_us)) - F.greatest(F.col("start_us"), h0)
    return u.groupBy("hour").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.col("mean_cpu") * overlap / F.lit(step_us)).alias("avg_cores_used"),
    ).select(F.col("hour").cast("long").alias("hour"), "rows", "avg_cores_used")


def usage_gaps_per_task(task_usage: DataFrame) -> DataFrame:
    """Per task: periods, gaps in its usage record and their total length.

    Periods are ordered by start then end; a gap opens when a period starts
    after the latest end seen so far. A task's periods are bounded by the trace
    length over the period size, so one window per task stays small.
    """
    u = valid_periods(task_usage, *TASK_KEY).select(*TASK_KEY, "start_us", "end_us")
    w = Window.partitionBy(*TASK_KEY).orderBy("start_us", "end_us")
    seen = F.max("end_us").over(w.rowsBetween(Window.unboundedPreceding, -1))
    u = u.withColumn("seen_end", seen)
    gap = F.when(F.col("start_us") > F.col("seen_end"), F.col("start_us") - F.col("seen_end"))
    return u.groupBy(*TASK_KEY).agg(
        F.count(F.lit(1)).alias("periods"),
        F.count(gap).alias("gaps"),
        F.coalesce(F.sum(gap), F.lit(0)).cast("long").alias("gap_us"),
        F.min("start_us").alias("first_start_us"),
        F.max("end_us").alias("last_end_us"),
    )


def request_slack_by_class(request_usage: DataFrame, task_events: DataFrame) -> DataFrame:
    """Per class: tasks, mean unused CPU and memory request, tasks using more CPU than requested.

    Every task counts; one without a figure is left out of the means that need it.
    """
    tagged = request_usage.join(
        task_first_attributes(task_events).select(*TASK_KEY, "scheduling_class"), list(TASK_KEY), "left"
    )
    return tagged.groupBy("scheduling_class").agg(
        F.count(F.lit(1)).alias("tasks"),
        F.avg(F.col("avg_cpu_request") - F.col("avg_mean_cpu")).alias("cpu_slack"),
        F.avg(F.col("avg_ram_request") - F.col("avg_assigned_mem")).alias("ram_slack"),
        F.count_if(F.col("avg_mean_cpu") > F.col("avg_cpu_request")).alias("over_cpu_tasks"),
    )



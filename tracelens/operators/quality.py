"""Load checks: exact repeats and unusual times per trace table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracelens.schemas import TIME_AFTER_TRACE, TIME_BEFORE_TRACE, TIME_COLUMNS


def collapse_repeats(df: DataFrame, count_col: str = "copies") -> DataFrame:
    """One row per distinct row (NULL equal to NULL) with how often it occurs."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(count_col))


def table_quality(df: DataFrame, table_name: str, time_col: str | None = None) -> DataFrame:
    """Row count, distinct rows, and zero, sentinel and NULL times of one table, plus its time range.

    One pass: rows are first grouped by all their columns (which collapses
    repeats map-side), and every figure is then a sum or count over the groups.
    """
    t = F.col(time_col or TIME_COLUMNS[table_name])
    normal = (t != TIME_BEFORE_TRACE) & (t != F.lit(TIME_AFTER_TRACE))
    groups = collapse_repeats(df, "__n")
    n = F.col("__n")
    return groups.agg(
        F.coalesce(F.sum(n), F.lit(0)).cast("long").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.coalesce(F.sum(F.when(t == TIME_BEFORE_TRACE, n)), F.lit(0)).cast("long").alias("zero_time_rows"),
        F.coalesce(F.sum(F.when(t == F.lit(TIME_AFTER_TRACE), n)), F.lit(0)).cast("long").alias("sentinel_rows"),
        F.coalesce(F.sum(F.when(t.isNull(), n)), F.lit(0)).cast("long").alias("null_time_rows"),
        F.min(F.when(normal, t)).cast("long").alias("min_time"),
        F.max(F.when(normal, t)).cast("long").alias("max_time"),
    ).select(
        F.lit(table_name).alias("table_name"),
        "rows",
        "distinct_rows",
        "zero_time_rows",
        "sentinel_rows",
        "null_time_rows",
        "min_time",
        "max_time",
    )


def trace_quality_report(tables: dict[str, DataFrame]) -> DataFrame:
    """One quality row per table in ``tables`` (name to DataFrame)."""
    parts = [table_quality(df, name) for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def collapse_repeats_by(df: DataFrame, *keys: str) -> DataFrame:
    """Exact repeats collapsed, with rows left hash-partitioned by ``keys``.

    Copies of a row agree on every column, so partitioning by a few of them
    already brings all copies together: the distinct needs no shuffle of its
    own, and a following aggregate or window on ``keys`` reuses the same
    partitioning. Pick keys that spread well (a task, a machine slot), not a
    hot job alone.
    """
    return df.repartition(*keys).distinct()


def machine_up_intervals(machine_events: DataFrame) -> DataFrame:
    """Per machine, the periods over which it was up or down, from its ADD and REMOVE rows.

    At one time REMOVE applies before ADD, so the state after that instant is
    up when any ADD is among its rows. Sentinel rows are ignored.
    """
    changes = (
        machine_events.where(F.col("event_type").isin(0, 1) & (F.col("time_us") != F.lit(TIME_AFTER_TRACE)))
        .groupBy("machine_id", "time_us")
        .agg(F.bool_or(F.col("event_type") == 0).alias("up"))
    )
    w = Window.partitionBy("machine_id").orderBy("time_us")
    return changes.select(
        "machine_id", F.col("time_us").alias("valid_from"), F.lead("time_us").over(w).alias("valid_to"), "up"
    )


def schedules_on_absent_machines(task_events: DataFrame, machine_events: DataFrame) -> DataFrame:
    """Task placements onto machines that were not in the cluster at that moment.

    Each distinct SCHEDULE (job, task, time, machine) is looked up in its
    machine's up/down periods (an as-of join on the machine: a machine has
    only a few such periods). ``reason`` is 'unknown' for a machine the
    machine log never mentions, else 'down'.
    """
    sched = (
        task_events.where(
            (F.col("event_type") == 1) & F.col("machine_id").isNotNull() & (F.col("time_us") < F.lit(TIME_AFTER_TRACE))
        )
        .select("job_id", "task_index", "time_us", "machine_id")
        .distinct()
        .alias("s")
    )
    iv = machine_up_intervals(machine_events).alias("i")
    at = sched.join(
        iv,
        (F.col("s.machine_id") == F.col("i.machine_id"))
        & (F.col("i.valid_from") <= F.col("s.time_us"))
        & (F.col("i.valid_to").isNull() | (F.col("s.time_us") < F.col("i.valid_to"))),
        "left",
    ).select("s.job_id", "s.task_index", "s.time_us", "s.machine_id", F.coalesce(F.col("i.up"), F.lit(False)).alias("up"))
    known = machine_events.select("machine_id").distinct().withColumn("known", F.lit(True))
    return (
        at.where(~F.col("up"))
        .join(known, "machine_id", "left")
        .select(
            "job_id",
            "task_index",
            "time_us",
            "machine_id",
            F.when(F.col("known"), F.lit("down")).otherwise(F.lit("unknown")).alias("reason"),
        )
    )


# How the tables refer to each other: from, to, and the kind of key.
LINKS = (
    ("task_usage", "task_events", "task"),
    ("task_events", "task_usage", "task"),
    ("task_events", "job_events", "job"),
    ("job_events", "task_events", "job"),
    ("task_usage", "machine_events", "machine"),
    ("task_events", "machine_events", "machine"),
)
_KEYS = {"task": ("job_id", "task_index"), "job": ("job_id", None), "machine": ("machine_id", None)}


def trace_link_coverage(tables: dict[str, DataFrame]) -> DataFrame:
    """For each link between two tables: rows and keys, and how many of them the other table lacks.

    Every table is read once. Its rows are counted per key, map-side, for all
    its links together; the counts of all tables then meet in one shuffle.
    """
    counts = []
    for name, df in tables.items():
        kinds = {kind for a, b, kind in LINKS if name in (a, b)}
        keys = [F.struct(F.lit(kind).alias("kind"), *[(F.col(c) if c else F.lit(0)).cast("long").alias(k) for k, c in zip("ab", _KEYS[kind])]) for kind in sorted(kinds)]
        rows = df.select(F.inline(F.array(*keys))).where(F.col("a").isNotNull() & F.col("b").isNotNull())
        counts.append(rows.groupBy("kind", "a", "b").agg(F.count(F.lit(1)).alias(name)))
    every = counts[0]
    for more in counts[1:]:
        every = every.unionByName(more, allowMissingColumns=True)
    every = every.groupBy("kind", "a", "b").agg(*[F.sum(name).alias(name) for name in tables])
    figures = []
    for i, (origin, target, kind) in enumerate(LINKS):
        here = (F.col("kind") == kind) & F.col(origin).isNotNull()
        missing = here & F.col(target).isNull()
        figures += [
            F.coalesce(F.sum(F.when(here, F.col(origin))), F.lit(0)).alias(f"key_rows{i}"),
            F.count_if(here).alias(f"keys{i}"),
            F.count_if(missing).alias(f"missing_keys{i}"),
            F.coalesce(F.sum(F.when(missing, F.col(origin))), F.lit(0)).alias(f"missing_rows{i}"),
        ]
    names = ("key_rows", "keys", "missing_keys", "missing_rows")
    links = [
        F.struct(F.lit(origin).alias("from_table"), F.lit(target).alias("to_table"), *[F.col(f"{name}{i}").alias(name) for name in names])
        for i, (origin, target, _) in enumerate(LINKS)
    ]
    return every.agg(*figures).select(F.inline(F.array(*links)))

"""Jobs linked through the machines they share.

The job-machine graph is bipartite: a job is linked to every machine it has
usage on. Both analyses run until nothing is left to find; each step is
checkpointed to the shared checkpoint folder, so the lineage stays short and a
lost executor recomputes one step, not all of them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracelens.functions.components import connected_components
from tracelens.functions.intervals import interval_join
from tracelens.schemas import MACHINE_REMOVE, TIME_AFTER_TRACE
from tracelens.session import settle as _settle


def job_machine_edges(task_usage: DataFrame) -> DataFrame:
    """Distinct (job, machine) links."""
    return task_usage.where(F.col("job_id").isNotNull() & F.col("machine_id").isNotNull()).select(
        "job_id", "machine_id"
    ).distinct()


def colocation_components(task_usage: DataFrame) -> DataFrame:
    """Per job: its component (smallest job id in it) and the component's size.

    Every job is linked to the smallest job on each of its machines, which
    connects the same jobs as linking all pairs.
    """
    edges = _settle(job_machine_edges(task_usage))
    first = edges.groupBy("machine_id").agg(F.min("job_id").alias("first_job"))
    labels = connected_components(edges.join(first, "machine_id"), "job_id", "first_job")
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_jobs"))
    return labels.join(sizes, "component").select(F.col("node").alias("job_id"), "component", "component_jobs")


def failure_propagation(machine_events: DataFrame, task_usage: DataFrame) -> DataFrame:
    """Jobs touched by machine removals, directly or through shared machines.

    A job is touched directly (``hops`` = 1) when one of its usage periods on a
    machine strictly contains a REMOVE of that machine. From there the
    touch spreads over the job-machine graph: jobs sharing a machine with a
    job at ``hops`` = h are at h + 1, breadth first, to a fixed point.
    ``removals`` counts the removals a job saw directly (0 for indirect ones).
    """
    removals = machine_events.where(
        (F.col("event_type") == MACHINE_REMOVE) & (F.col("time_us") > 0) & (F.col("time_us") != F.lit(TIME_AFTER_TRACE))
    ).select("machine_id", F.col("time_us").alias("removed_us")).distinct()
    periods = task_usage.select("job_id", "machine_id", "start_us", "end_us")
    direct = (
        interval_join(periods, removals, ["machine_id"], "start_us", "end_us", "removed_us")
        .groupBy("job_id")
        .agg(F.count_distinct("machine_id", "removed_us").alias("removals"))
    )
    edges = _settle(job_machine_edges(task_usage))
    frontier = _settle(direct.select("job_id", F.lit(1).alias("hops")))
    levels, before, hops = [frontier], frontier.limit(0), 1
    while not frontier.isEmpty():
        hops += 1
        machines = edges.join(frontier, "job_id").select("machine_id").distinct()
        near = edges.join(machines, "machine_id").select("job_id").distinct()
        # Neighbours of a level are in it, in the one before it or new.
        new = near.join(frontier, "job_id", "left_anti").join(before, "job_id", "left_anti")
        before, frontier = frontier, _settle(new.select("job_id", F.lit(hops).alias("hops")))
        levels.append(frontier)
        if len(levels) > 50:
            levels = [_settle(reduce(DataFrame.unionByName, levels))]
    reached = reduce(DataFrame.unionByName, levels)
    return reached.join(direct, "job_id", "left").select(
        "job_id", "hops", F.coalesce(F.col("removals"), F.lit(0)).cast("long").alias("removals")
    )

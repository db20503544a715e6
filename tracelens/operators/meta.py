"""The second provider's machine table (``machine_meta``): cores, memory, failure domains."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracelens.functions.stats import density_histogram
from tracelens.functions.text import strip


def cpu_count_density(machine_meta: DataFrame, bins: int = 100) -> DataFrame:
    """Density histogram of core counts over all rows (repeated machines count each time)."""
    return density_histogram(machine_meta, "cpu_count", bins)


def memory_size_density(machine_meta: DataFrame, bins: int = 100) -> DataFrame:
    """Density histogram of memory sizes over all rows (NULL and NaN skipped)."""
    return density_histogram(machine_meta, "memory_size", bins)


def latest_machine_record(machine_meta: DataFrame) -> DataFrame:
    """Each machine's latest record with a core count (largest cores, then memory, on ties)."""
    return (
        machine_meta.where(F.col("cpu_count").isNotNull())
        .groupBy("machine_id")
        .agg(F.max(F.struct("time_s", "cpu_count", "memory_size", strip(F.col("failure_domain_1")).alias("fd"))).alias("r"))
        .select(
            "machine_id",
            F.col("r.cpu_count").alias("cpu_count"),
            F.col("r.memory_size").alias("memory_size"),
            F.col("r.fd").alias("failure_domain_1"),
        )
    )


def machine_mean_cores_memory(machine_meta: DataFrame) -> DataFrame:
    """Average cores and memory per distinct machine, from each machine's latest record."""
    machines = machine_meta.agg(F.count_distinct("machine_id").alias("machines"))
    per = latest_machine_record(machine_meta).agg(
        F.count(F.lit(1)).alias("machines_with_values"),
        F.avg("cpu_count").alias("avg_cpu_count"),
        F.avg("memory_size").alias("avg_memory_size"),
    )
    return machines.crossJoin(per)


def failure_domain_capacity(machine_meta: DataFrame) -> DataFrame:
    """Machines, cores and memory per failure domain, and each domain's share of all cores."""
    per = latest_machine_record(machine_meta)
    per_domain = per.groupBy("failure_domain_1").agg(
        F.count(F.lit(1)).alias("machines"),
        F.sum("cpu_count").cast("long").alias("cores"),
        F.sum("memory_size").alias("memory"),
    )
    total = per.agg(F.sum("cpu_count").alias("all_cores"))
    return per_domain.crossJoin(F.broadcast(total)).select(
        "failure_domain_1",
        "machines",
        "cores",
        "memory",
        F.when(F.col("all_cores") != 0, F.col("cores") / F.col("all_cores")).alias("core_share"),
    )

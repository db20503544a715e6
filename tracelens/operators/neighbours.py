"""How jobs affect others on the machines they share."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracelens.schemas import US_PER_5_MIN

PLACE = ("machine_id", "slot")


def noisy_neighbour_jobs(task_usage: DataFrame) -> DataFrame:
    """Per job: places shared with measured rows of other jobs, those rows, and their mean slowdown.

    A place is a machine in a 5-minute slot; a row's slowdown is its cycles
    per instruction against the mean of its job. Figures of all others at a
    place are the place's totals minus the job's own share, so jobs are never
    paired.
    """
    slot = F.floor(F.col("start_us") / F.lit(US_PER_5_MIN)).alias("slot")
    measured = F.when(F.col("cpi") > 0, F.col("cpi"))
    own = task_usage.distinct().groupBy("machine_id", slot, "job_id").agg(F.count(measured).alias("rows"), F.sum(measured).alias("cpi"))
    usual = own.groupBy("job_id").agg((F.sum("cpi") / F.sum("rows")).alias("usual")).where(F.col("usual").isNotNull())
    own = own.join(usual, "job_id", "left").select(*PLACE, "job_id", "rows", F.coalesce(F.col("cpi") / F.col("usual"), F.lit(0.0)).alias("slowdown"))
    place = Window.partitionBy(*PLACE)
    others = own.select(
        "job_id", (F.sum("rows").over(place) - F.col("rows")).alias("rows"), (F.sum("slowdown").over(place) - F.col("slowdown")).alias("slowdown")
    ).where(F.col("rows") > 0)
    return others.groupBy("job_id").agg(
        F.count(F.lit(1)).alias("shared_places"),
        F.sum("rows").alias("neighbour_rows"),
        (F.sum("slowdown") / F.sum("rows")).alias("neighbour_slowdown"),
    )

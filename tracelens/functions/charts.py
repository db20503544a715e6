"""Bounded, repeatable point sets and ordered series behind charts.

Charts are drawn elsewhere; these return the data, capped by a top-k that
runs distributed: each slice of the data keeps its best ``n`` rows before the
partial results are merged.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def scatter_points(
    df: DataFrame,
    series: Sequence[tuple[str, str, str]],
    keys: Sequence[str] = ("job_id", "task_index"),
    max_points: int = 1000,
    salt_buckets: int = 64,
) -> DataFrame:
    """Up to ``max_points`` (x, y) points per series, chosen repeatably.

    ``series`` lists (name, x column, y column). Rows with NULL x or y are
    dropped; the kept rows are those whose MD5 of ``"k1:k2"`` (decimal keys)
    is smallest, ties broken by the keys, so the same input always gives the
    same points, spread evenly over the key space.

    One pass stacks all series; the top ``max_points`` per series are found in
    two steps, first within ``salt_buckets`` hash slices of each series and
    then over the slices' winners, so no series is ordered whole in one task.
    """
    keys = list(keys)
    digest = F.md5(F.concat_ws(":", *[F.col(k).cast("string") for k in keys]))
    stacked = df.select(
        *keys,
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(name).alias("series"), F.col(x).cast("double").alias("x"), F.col(y).cast("double").alias("y")
                    )
                    for name, x, y in series
                ]
            )
        ),
    ).where(F.col("x").isNotNull() & F.col("y").isNotNull())
    stacked = stacked.withColumn("_d", digest).withColumn("_salt", F.pmod(F.xxhash64(*keys), F.lit(salt_buckets)))
    order = [F.col("_d")] + [F.col(k) for k in keys]
    first = stacked.withColumn("_r", F.row_number().over(Window.partitionBy("series", "_salt").orderBy(*order)))
    first = first.where(F.col("_r") <= max_points)
    final = first.withColumn("_r", F.row_number().over(Window.partitionBy("series").orderBy(*order)))
    return final.where(F.col("_r") <= max_points).select("series", *keys, "x", "y")


def line_series(df: DataFrame, x: str, ys: Sequence[str], max_points: int = 1000) -> DataFrame:
    """The ``max_points`` smallest x values with one row per (x, series), ordered by x."""
    top = df.orderBy(x).limit(max_points)
    stacked = top.select(
        F.col(x).alias("x"),
        F.inline(F.array(*[F.struct(F.lit(y).alias("series"), F.col(y).cast("double").alias("y")) for y in ys])),
    )
    return stacked.orderBy("x", "series")

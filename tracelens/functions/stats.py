"""Histograms, correlation and exact percentiles as distributed aggregates.

None of these collects values on the driver: each is a handful of partial
aggregates that Spark combines map-side before a shuffle, and any per-value
step runs only on a bounded slice of the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracelens.functions.joins import join_keys
from tracelens.session import settle


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def histogram(df: DataFrame, col: str | Column, edges: Sequence[float]) -> DataFrame:
    """Counts of ``col`` per bin ``[edges[i], edges[i+1])``, the last bin closed.

    NULL, NaN and values outside the edges fall in no bin. Every bin is
    present, empty ones with 0. One pass: one conditional count per bin in a
    single global aggregate, then the counts are turned into rows.

    Columns: bin int, bin_lo double, bin_hi double, n long.
    """
    x = _col(col)
    last = len(edges) - 2
    counts = []
    for i in range(last + 1):
        lo, hi = float(edges[i]), float(edges[i + 1])
        upper = (x <= F.lit(hi)) if i == last else (x < F.lit(hi))
        counts.append(F.count_if((x >= F.lit(lo)) & upper).alias(f"n{i}"))
    agg = df.agg(*counts)
    rows = F.array(
        *[
            F.struct(
                F.lit(i).cast("int").alias("bin"),
                F.lit(float(edges[i])).alias("bin_lo"),
                F.lit(float(edges[i + 1])).alias("bin_hi"),
                F.col(f"n{i}").cast("long").alias("n"),
            )
            for i in range(last + 1)
        ]
    )
    return agg.select(F.inline(rows))


def density_histogram(df: DataFrame, col: str | Column, bins: int = 100) -> DataFrame:
    """Equal-width density histogram of ``col`` from its smallest to largest value.

    NULL and NaN values are skipped. When all values are equal the range is
    widened by 0.5 each way. Bin ``i`` spans ``[lo + i*w, lo + (i+1)*w)`` with
    ``w = (hi - lo) / bins``; the last bin includes ``hi``. A value is placed by
    comparing it with those edges, so values on an edge land where the edge
    says. ``density = n / (total * w)``. No input values give no rows.

    Columns: bin int, bin_lo double, bin_hi double, n long, density double.
    """
    x = _col(col).cast("double")
    values = df.select(x.alias("x")).where(F.col("x").isNotNull() & ~F.isnan("x"))
    stats = values.agg(
        F.min("x").alias("lo0"), F.max("x").alias("hi0"), F.count(F.lit(1)).alias("total")
    ).where(F.col("total") > 0)
    stats = stats.select(
        F.when(F.col("lo0") == F.col("hi0"), F.col("lo0") - 0.5).otherwise(F.col("lo0")).alias("lo"),
        F.when(F.col("lo0") == F.col("hi0"), F.col("hi0") + 0.5).otherwise(F.col("hi0")).alias("hi"),
        "total",
    ).withColumn("w", (F.col("hi") - F.col("lo")) / F.lit(float(bins)))

    def edge(i: Column) -> Column:
        return F.when(i >= F.lit(bins), F.col("hi")).otherwise(F.col("lo") + i * F.col("w"))

    # First guess from arithmetic, then one step of correction against the
    # actual edges (floating point can put the guess one bin off).
    guess = F.least(
        F.greatest(F.floor((F.col("x") - F.col("lo")) / F.col("w")), F.lit(0)), F.lit(bins - 1)
    ).cast("int")
    placed = values.crossJoin(F.broadcast(stats)).withColumn("g", guess)
    placed = placed.withColumn(
        "bin",
        F.when(F.col("x") < edge(F.col("g")), F.col("g") - 1)
        .when((F.col("g") < bins - 1) & (F.col("x") >= edge(F.col("g") + 1)), F.col("g") + 1)
        .otherwise(F.col("g")),
    )
    counts = placed.groupBy("bin").agg(F.count(F.lit(1)).alias("n"))
    spark = df.sparkSession
    all_bins = spark.range(bins).select(F.col("id").cast("int").alias("bin")).crossJoin(F.broadcast(stats))
    return (
        all_bins.join(counts, "bin", "left")
        .select(
            "bin",
            edge(F.col("bin")).alias("bin_lo"),
            edge(F.col("bin") + 1).alias("bin_hi"),
            F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
            "total",
            "w",
        )
        .select(
            "bin",
            "bin_lo",
            "bin_hi",
            "n",
            (F.col("n") / (F.col("total") * F.col("w"))).alias("density"),
        )
    )


def pearson(x: Column, y: Column) -> Column:
    """Sample Pearson coefficient of ``x`` and ``y`` over rows where both are non-NULL.

    NULL when fewer than two rows take part or either side has zero variance
    (the built-in ``corr`` raises on a constant column under ANSI mode).
    """
    both = x.isNotNull() & y.isNotNull()
    xs = F.when(both, x)
    ys = F.when(both, y)
    return F.try_divide(F.covar_samp(xs, ys), F.stddev_samp(xs) * F.stddev_samp(ys))


def pearson_zero_filled(x: Column, y: Column) -> Column:
    """Pearson coefficient over all rows, reading NULL as 0."""
    return pearson(F.coalesce(x, F.lit(0.0)), F.coalesce(y, F.lit(0.0)))


def exact_percentiles(df: DataFrame, group_cols: Sequence[str], value_col: str, quantiles: Sequence[float]) -> DataFrame:
    """Exact nearest-rank percentiles of a numeric column per group, and the mean.

    The q-percentile of a group of n values is its k-th smallest value with
    k = ceil(q * n): the smallest v such that at least q * n values are <= v.

    Values are counted, map-side, per (group, value) and then partitioned by
    ranges of both. Totals per partition tell which one holds each wanted
    rank, and only that one is put in order. So no task orders a whole group,
    even one with most of the rows.

    Columns: the group columns, ``n``, ``mean`` and one column ``p{i}`` per
    quantile, in the order given.
    """
    g, c = list(group_cols), F.col("c")
    whole = df.schema[value_col].dataType.typeName() in ("byte", "short", "integer", "long")
    values = df.select(*g, F.col(value_col).alias("v")).where(F.col("v").isNotNull()).groupBy(*g, "v").agg(F.count(F.lit(1)).alias("c"))
    # Kept, because the ranges come from a sample and must not change between the two reads.
    values = settle(values.repartitionByRange(*g, "v").withColumn("part", F.spark_partition_id()))
    total = F.sum((F.col("v").cast("decimal(38,0)") if whole else F.col("v")) * c)
    upto = Window.partitionBy(*g).orderBy("part").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    group = Window.partitionBy(*g)
    parts = (
        values.groupBy(*g, "part")
        .agg(F.sum(c).alias("c"), total.alias("total"))
        .select(*g, "part", (F.sum(c).over(upto) - c).alias("below"), c, F.sum(c).over(group).alias("n"), F.sum("total").over(group).alias("total"))
    )
    ranks = F.array(*[F.struct(F.lit(i).alias("quantile"), F.greatest(F.ceil(F.lit(float(q)) * F.col("n")), F.lit(1)).alias("k")) for i, q in enumerate(quantiles)])
    wanted = parts.select("*", F.inline(ranks)).where((F.col("below") < F.col("k")) & (F.col("k") <= F.col("below") + c)).drop("c")
    inside = Window.partitionBy(*g, "part", "quantile").orderBy("v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    picked = join_keys(values, wanted, [*g, "part"]).withColumn("upto", F.col("below") + F.sum(c).over(inside))
    picked = picked.where((F.col("upto") >= F.col("k")) & (F.col("upto") - c < F.col("k")))
    return picked.groupBy(*g).agg(
        F.coalesce(F.max("n"), F.lit(0)).alias("n"),
        (F.max("total") / F.max("n")).cast("double").alias("mean"),
        *[F.max(F.when(F.col("quantile") == i, F.col("v"))).alias(f"p{i}") for i in range(len(quantiles))],
    )

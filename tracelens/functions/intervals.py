"""Interval joins: match points to the open time intervals that contain them.

Spark has no range join; an equi-join on the machine alone would test every
event of a machine against every measurement window of that machine. Here
each interval is cut into fixed time buckets and each point falls in exactly
one bucket, so the equi-join runs on (key, bucket) and only nearby candidates
meet. Only buckets in the time range of the points are made, so an interval of
any length costs at most the buckets between the first and the last point. No
match is ever dropped, and hot keys spread over their buckets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracelens.schemas import TIME_AFTER_TRACE

DEFAULT_BUCKET_US = 300_000_000


def interval_join(
    intervals: DataFrame,
    points: DataFrame,
    keys: Sequence[str],
    start: str,
    end: str,
    at: str,
    bucket_us: int = DEFAULT_BUCKET_US,
    how: str = "inner",
    times: DataFrame | None = None,
) -> DataFrame:
    """Join of intervals and points on equal ``keys`` and ``start < at < end``.

    Both bounds are open; intervals with ``end <= start`` match nothing. Keys
    must be non-NULL to match. Each matching pair appears exactly once,
    carrying the columns of both sides (the keys once). Column names other
    than the keys must differ between the two sides.

    ``times`` may give rows that hold the same points under the same column
    name and cost less to read, if ``points`` are an aggregate; only their
    smallest and largest time are looked up.

    With ``how="left"`` intervals without a match are kept too (inverted ones
    included), with NULL point columns, once per bucket they span; aggregate
    per interval to count them once.
    """
    keys = list(keys)
    b = F.lit(bucket_us)
    # No interval ends after the largest long, so a point there matches nothing.
    in_trace = F.col(at) < F.lit(TIME_AFTER_TRACE)
    pts = points.where(in_trace)
    first = F.floor(F.col(start) / b)
    last = F.floor((F.col(end) - 1) / b)
    # Both ends of the points' time range come from one subquery.
    span = (points if times is None else times).where(in_trace).agg(F.struct(F.min(at).alias("earliest"), F.max(at).alias("latest"))).scalar()
    earliest, latest = span["earliest"], span["latest"]
    low, high = F.greatest(first, F.col("__low")), F.least(last, F.col("__high"))
    meets = (F.col(end) > F.col(start)) & F.col("__low").isNotNull() & (low <= high)
    iv = intervals if how == "left" else intervals.where(F.col(end) > F.col(start))
    iv = iv.withColumn("__low", F.floor(earliest / b)).withColumn("__high", F.floor(latest / b))
    if how != "left":
        iv = iv.where(meets)
    iv = iv.withColumn("__bucket", F.explode(F.when(meets, F.sequence(low, high)).otherwise(F.array(first)))).alias("__i")
    pts = pts.withColumn("__bucket", F.floor(F.col(at) / b)).alias("__p")
    cond = F.col("__i.__bucket") == F.col("__p.__bucket")
    for k in keys:
        cond = cond & (F.col(f"__i.{k}") == F.col(f"__p.{k}"))
    cond = cond & (F.col(f"__i.{start}") < F.col(f"__p.{at}")) & (F.col(f"__p.{at}") < F.col(f"__i.{end}"))
    joined = iv.join(pts, cond, how)
    left_cols = [F.col(f"__i.{c}").alias(c) for c in intervals.columns]
    right_cols = [F.col(f"__p.{c}").alias(c) for c in points.columns if c not in keys]
    return joined.select(*left_cols, *right_cols)

"""Repeatable samples of bounded size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bounded_sample(rows: DataFrame, keys: list[str], most: int, total: int) -> DataFrame:
    """At most ``most`` of ``total`` rows, chosen by a hash of ``keys``; the same rows on every run.

    A threshold on the hash leaves about twice as many rows as wanted before
    the exact limit, so no task gathers more, however many partitions there
    are.
    """
    place = F.xxhash64(*keys)
    if total > 2 * most:
        rows = rows.where(F.pmod(place, F.lit(1 << 40)) < int(2 * most / total * (1 << 40)))
    return rows.orderBy(place, *keys).limit(most)

"""Joins on keys where NULL is a value of its own, and the interval join."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_keys(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` treating NULL as equal to NULL, keys kept once.

    Catalyst still plans this as a hash or sort-merge equi-join: a null-safe
    equality is an equi-join key. For ``left_semi`` and ``left_anti`` only the
    left columns remain.
    """
    keys = list(keys)
    if not keys:
        return left.crossJoin(right)
    tag = "__r_"
    lft = left.alias("__l")
    r = right.select(*[F.col(c).alias(tag + c) if c in keys else F.col(c) for c in right.columns]).alias("__r")
    cond = None
    for k in keys:
        c = F.col(f"__l.{k}").eqNullSafe(F.col(f"__r.{tag}{k}"))
        cond = c if cond is None else cond & c
    joined = lft.join(r, cond, how)
    if how in ("left_semi", "leftsemi", "semi", "left_anti", "leftanti", "anti"):
        return joined.select(*[F.col(f"__l.{c}").alias(c) for c in left.columns])
    out = []
    for k in keys:
        lk, rk = F.col(f"__l.{k}"), F.col(f"__r.{tag}{k}")
        if how in ("full", "outer", "full_outer", "fullouter"):
            out.append(F.coalesce(lk, rk).alias(k))
        elif how in ("right", "right_outer", "rightouter"):
            out.append(rk.alias(k))
        else:
            out.append(lk.alias(k))
    rest_left = [F.col(f"__l.{c}").alias(c) for c in left.columns if c not in keys]
    rest_right = [F.col(f"__r.{c}").alias(c) for c in right.columns if c not in keys]
    return joined.select(*out, *rest_left, *rest_right)

"""Helpers for text columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def strip(text: Column) -> Column:
    """``text`` without white space of any kind (tabs and line breaks too) at either end."""
    return F.regexp_replace(text, r"(?U)^\s+|\s+$", "")

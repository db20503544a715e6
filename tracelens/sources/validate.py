"""The trace's rules for a valid row, as one ``reason`` column per table.

``reason`` is NULL for a valid row and otherwise names the first rule the row
breaks. Keeping the rules as column expressions lets one pass over the input
both tag and split it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracelens.sources.text import CORRUPT


def _missing(*names: str) -> list[tuple[str, Column]]:
    return [(f"missing {n}", F.col(n).isNull()) for n in names]


def _outside(name: str, lo, hi) -> tuple[str, Column]:
    v = F.col(name)
    return (f"{name} out of range", v.isNotNull() & ~v.between(lo, hi))


def _negative(name: str) -> tuple[str, Column]:
    v = F.col(name)
    return (f"negative {name}", v.isNotNull() & (v < 0))


def _negative_or_nan(name: str) -> tuple[str, Column]:
    v = F.col(name)
    return (f"invalid {name}", v.isNotNull() & ((v < 0) | F.isnan(v)))


RULES = {
    "machine_events": lambda: _missing("time_us", "machine_id", "event_type")
    + [_negative("time_us"), _outside("event_type", 0, 2), _outside("cpu", 0.0, 1.0), _outside("memory", 0.0, 1.0)],
    "job_events": lambda: _missing("time_us", "job_id", "event_type")
    + [_negative("time_us"), _outside("event_type", 0, 8), _outside("scheduling_class", 0, 3)],
    "task_events": lambda: _missing("time_us", "job_id", "task_index", "event_type")
    + [
        _negative("time_us"),
        _negative("task_index"),
        _outside("event_type", 0, 8),
        _outside("scheduling_class", 0, 3),
        _outside("priority", 0, 11),
        _negative("cpu_request"),
        _negative("ram_request"),
        _negative("disk_request"),
    ],
    "task_usage": lambda: _missing("start_us", "end_us", "job_id", "task_index", "machine_id")
    + [
        _negative("start_us"),
        ("period does not end after it starts", F.col("end_us") <= F.col("start_us")),
    ]
    + [_negative_or_nan(n) for n in ("mean_cpu", "canonical_mem", "assigned_mem", "max_mem", "max_cpu", "sample_portion")],
    "machine_meta": lambda: _missing("machine_id", "time_s") + [_negative("time_s")],
}


def rejection_reason(df: DataFrame, table: str) -> Column:
    """The first rule ``df``'s row breaks, or NULL when it is valid.

    Rows read from raw text are also rejected when the line did not parse.
    """
    rules: list[tuple[str, Column]] = []
    if CORRUPT in df.columns:
        rules.append(("unparsable line", F.col(CORRUPT).isNotNull()))
    rules += RULES[table]()
    reason = F.lit(None).cast("string")
    for text, broken in reversed(rules):
        reason = F.when(broken, F.lit(text)).otherwise(reason)
    return reason

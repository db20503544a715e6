"""Readers, validation with quarantine, and compaction of trace tables."""

from tracelens.sources.tables import read_table, table_path
from tracelens.sources.text import (
    read_job_events,
    read_machine_events,
    read_machine_meta,
    read_raw_shards,
    read_task_events,
    read_task_usage,
)

__all__ = [
    "read_table",
    "table_path",
    "read_raw_shards",
    "read_machine_events",
    "read_job_events",
    "read_task_events",
    "read_task_usage",
    "read_machine_meta",
]

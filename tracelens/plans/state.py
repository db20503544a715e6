"""Current-state tables merged from batches of events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tracelens.operators.machines import machine_state_fold, machine_state_view
from tracelens.sources.versioned import latest_version, write_version


def upsert_machine_state(spark: SparkSession, batch: DataFrame, state_root: str) -> DataFrame:
    """Merge a batch of machine events into the stored machine state; returns the new state view.

    The merge is a per-machine maximum of ordering keys, so re-applying a
    batch changes nothing and late rows land by event time, not arrival.
    """
    current = latest_version(spark, state_root)
    previous = None
    if current is not None:
        previous = spark.read.parquet(f"{state_root.rstrip('/')}/version={current}")
    folded = machine_state_fold(batch, previous)
    new_version = 0 if current is None else current + 1
    write_version(folded, state_root, new_version)
    stored = spark.read.parquet(f"{state_root.rstrip('/')}/version={new_version}")
    return machine_state_view(stored)



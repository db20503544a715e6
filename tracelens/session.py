"""Where jobs keep intermediate tables, checkpoints and streaming progress.

Everything goes under the shared folder the cluster names in
``spark.checkpoint.dir``; a machine-local temporary folder would vanish with
the executor that wrote it.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session: ``spark.checkpoint.dir``.

    A session with a local master may leave it unset; a folder under its
    warehouse directory serves then. On a cluster that directory may be local
    to one machine, so the setting is required.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
            raise RuntimeError("set spark.checkpoint.dir to a folder that every executor can reach")
        root = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_tracelens_checkpoints"
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/tracelens/{purpose}/{uuid.uuid4().hex}"


def settle(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    Used for a compact intermediate result that several branches of a plan
    read: it is computed once, and a lost executor re-reads it instead of
    recomputing everything before it.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)

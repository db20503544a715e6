"""Read stored (columnar) trace tables by name.

A stored table lives at ``{tables_dir}/{name}.parquet``, a single Parquet file
or a folder of part files. The declared schema is applied on read, so a job
never depends on what the writer inferred, and Catalyst can push filters and
column pruning into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tracelens import schemas


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The stored table ``name`` with its declared column names and types."""
    schema = schemas.TABLES[name]
    return spark.read.schema(schema).parquet(table_path(tables_dir, name))

"""Merge the many part files of one trace table into one columnar table.

The published trace ships each large table as hundreds of shards. Compacting
them once into Parquet lets every later job prune columns and push filters
into the scan instead of parsing text again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracelens import schemas
from tracelens.sources.text import read_typed_shards


def read_shards(spark: SparkSession, table: str, paths: str | Sequence[str], fmt: str = "csv") -> DataFrame:
    """All shards of ``table`` with the declared columns; ``fmt`` is ``csv`` or ``parquet``.

    An unparsable text line stops the job.
    """
    if fmt == "csv":
        return read_typed_shards(spark, table, paths)
    return spark.read.schema(schemas.TABLES[table]).parquet(*([paths] if isinstance(paths, str) else list(paths)))


def shard_row_counts(shards: DataFrame) -> DataFrame:
    """Rows read per shard file (for Parquet, answered from row-group metadata)."""
    return shards.select(F.input_file_name().alias("shard")).groupBy("shard").agg(F.count(F.lit(1)).alias("rows"))


def compact_shards(
    spark: SparkSession,
    table: str,
    paths: str | Sequence[str],
    out: str,
    fmt: str = "csv",
    max_records_per_file: int = 20_000_000,
    report_out: str | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Write every shard row once into one Parquet table at ``out``.

    Returns the compacted table and the per-shard row report (also written to
    ``report_out`` when given). The output is replaced as a whole, so a rerun
    after a stop neither loses nor doubles rows. No shuffle is needed: each
    input split becomes output files of at most ``max_records_per_file`` rows.
    """
    shards = read_shards(spark, table, paths, fmt)
    shards.write.mode("overwrite").option("maxRecordsPerFile", max_records_per_file).parquet(out)
    compacted = spark.read.schema(schemas.TABLES[table]).parquet(out)
    report = shard_row_counts(read_shards(spark, table, paths, fmt))
    if report_out is not None:
        report.write.mode("overwrite").parquet(report_out)
        report = spark.read.parquet(report_out)
    return compacted, report

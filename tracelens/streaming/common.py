"""Stream sources, versioned sinks and bounded-replay helpers."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tracelens import schemas
from tracelens.functions.joins import join_keys
from tracelens.sources.versioned import VERSION, write_version


def table_glob(tables_dir: str, name: str) -> str:
    """A glob matching exactly the stored table ``name`` (a file or a folder).

    A file stream source needs a folder or a pattern; this pattern matches
    only the table itself.
    """
    return f"{tables_dir.rstrip('/')}/[{name[0]}]{name[1:]}.parquet"


def read_stream(
    spark: SparkSession, path: str, table: str, fmt: str = "parquet", max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream the shards of ``table`` under ``path`` with the declared schema."""
    reader = spark.readStream.schema(schemas.TABLES[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if fmt == "csv":
        from tracelens.sources.text import CORRUPT, raw_schema

        reader = (
            spark.readStream.schema(raw_schema(table))
            .option("header", "false")
            .option("quote", "\u0000")
            .option("mode", "PERMISSIVE")
            .option("columnNameOfCorruptRecord", CORRUPT)
            .option("nullValue", "")
            .option("ignoreLeadingWhiteSpace", "false")
            .option("ignoreTrailingWhiteSpace", "false")
        )
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        return reader.csv(path)
    return reader.format(fmt).load(path)


def event_time(col: str) -> F.Column:
    """Microsecond trace time as a timestamp, for watermarks and windows."""
    return F.timestamp_micros(F.col(col))


def versioned_sink(root: str, transform: Callable[[DataFrame], DataFrame] | None = None):
    """A foreachBatch function writing each batch as version ``batch_id`` under ``root``."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_version(transform(batch) if transform else batch, root, batch_id)

    return sink


def run_to_end(query: StreamingQuery) -> None:
    """Wait until an ``availableNow`` query has processed everything available."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def read_all_versions_inferred(spark: SparkSession, root: str) -> DataFrame | None:
    try:
        return spark.read.parquet(root).drop(VERSION)
    except AnalysisException:
        return None


def missing_keys(batch_result: DataFrame, emitted: DataFrame | None, keys: Sequence[str]) -> DataFrame:
    """Rows of ``batch_result`` whose key the stream has not emitted."""
    if emitted is None:
        return batch_result
    return join_keys(batch_result, emitted.select(*keys).distinct(), list(keys), "left_anti")

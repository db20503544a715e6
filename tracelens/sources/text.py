"""Read raw trace shards: headerless, comma-separated, unquoted text.

The published trace ships each large table as hundreds of part files, plain or
gzip-compressed. Fields are bound to names by position and an empty field
means "missing". Lines that do not fit the declared schema are kept, flagged
with their raw text in ``_corrupt_record``, so validation can quarantine them
instead of failing the load.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tracelens import schemas

CORRUPT = "_corrupt_record"


def raw_schema(name: str) -> StructType:
    """The declared schema plus the column that keeps unparsable lines.

    A line is unparsable when a field does not convert to its type or the line
    has more or fewer fields than the table.
    """
    return StructType(list(schemas.TABLES[name].fields) + [StructField(CORRUPT, StringType(), True)])


def read_raw_shards(
    spark: SparkSession, name: str, paths: str | Sequence[str], with_source: bool = False
) -> DataFrame:
    """All shards of table ``name`` at ``paths`` (files, folders or globs).

    Compressed shards (``.gz`` and others Hadoop knows) are decompressed by the
    reader. With ``with_source`` a ``source_file`` column names the shard of
    each row.
    """
    reader = (
        spark.read.schema(raw_schema(name))
        .option("header", "false")
        .option("sep", ",")
        .option("quote", "\u0000")
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", CORRUPT)
        .option("nullValue", "")
        .option("emptyValue", "")
        .option("enforceSchema", "true")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
    )
    df = reader.csv(list(paths) if not isinstance(paths, str) else paths)
    if with_source:
        df = df.withColumn("source_file", F.input_file_name())
    return df


def read_typed_shards(spark: SparkSession, name: str, paths: str | Sequence[str]) -> DataFrame:
    """The declared columns of every line of table ``name``.

    A line that does not parse stops the job and is named in the error,
    whichever columns the job reads, so no row is lost unseen.
    ``tracelens.sources.ingest`` loads shards with such lines and keeps them,
    with a reason, in its quarantine.
    """
    names = [f.name for f in schemas.TABLES[name].fields]
    # Spark only parses the columns a query needs. The error quotes all of them, so every field is always checked.
    understood = F.concat_ws(",", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in names])
    problem = F.concat(F.lit(f"unparsable line in {name}: "), F.col(CORRUPT), F.lit(" was read as "), understood)
    parsed = F.col(CORRUPT).isNull() | F.raise_error(problem).cast("boolean")
    return read_raw_shards(spark, name, paths).where(parsed).select(*names)


def read_machine_events(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Machine events from headerless text: time, machine, event type, platform, cpu, memory."""
    return read_typed_shards(spark, "machine_events", paths)


def read_job_events(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Job events from headerless text (8 fields)."""
    return read_typed_shards(spark, "job_events", paths)


def read_task_events(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Task events with their requests from headerless text (13 fields)."""
    return read_typed_shards(spark, "task_events", paths)


def read_task_usage(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Task usage periods from headerless text (20 fields)."""
    return read_typed_shards(spark, "task_usage", paths)


def read_machine_meta(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """The second provider's machine records from headerless text (7 fields)."""
    return read_typed_shards(spark, "machine_meta", paths)

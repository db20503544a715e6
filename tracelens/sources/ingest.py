"""Load raw trace shards into typed tables, setting aside rows that break the rules.

One pass over the input tags every row with its rejection reason (NULL when
valid) and writes both outcomes at once, partitioned by ``outcome``:

    {out}/outcome=valid/        the typed table, declared columns only
    {out}/outcome=quarantined/  rejected rows with their ``reason``

The write replaces whatever a previous, possibly interrupted, run left at
``out``; Spark's commit protocol publishes files only when the job succeeds,
so a rerun yields the same table and never doubles rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tracelens import schemas
from tracelens.functions.text import strip
from tracelens.sources.text import CORRUPT, read_raw_shards
from tracelens.sources.validate import rejection_reason

VALID = "valid"
QUARANTINED = "quarantined"


def tag_rows(df: DataFrame, table: str) -> DataFrame:
    """The declared columns plus ``reason`` (NULL when valid) and ``outcome``.

    Machine metadata also gets its status cleaned: trimmed and upper-cased.
    """
    reason = rejection_reason(df, table)
    cols = [F.col(f.name) for f in schemas.TABLES[table].fields]
    if table == "machine_meta":
        cols = [
            F.upper(strip(F.col("status"))).alias("status") if f.name == "status" else F.col(f.name)
            for f in schemas.TABLES[table].fields
        ]
    raw = [F.col(CORRUPT)] if CORRUPT in df.columns else [F.lit(None).cast("string").alias(CORRUPT)]
    tagged = df.select(*cols, reason.alias("reason"), *raw)
    return tagged.withColumn("outcome", F.when(F.col("reason").isNull(), VALID).otherwise(QUARANTINED))


def write_tagged(tagged: DataFrame, out: str) -> None:
    tagged.write.mode("overwrite").partitionBy("outcome").parquet(out)


def tagged_schema(table: str) -> StructType:
    """Columns an ingest writes: the declared ones, the reason, the raw line and the outcome."""
    extra = [
        StructField("reason", StringType(), True),
        StructField(CORRUPT, StringType(), True),
        StructField("outcome", StringType(), True),
    ]
    return StructType(list(schemas.TABLES[table].fields) + extra)


def read_valid(spark: SparkSession, out: str, table: str) -> DataFrame:
    """The typed table of valid rows written by an ingest to ``out`` (empty input reads as empty)."""
    names = [f.name for f in schemas.TABLES[table].fields]
    return spark.read.schema(tagged_schema(table)).parquet(out).where(F.col("outcome") == VALID).select(*names)


def read_quarantine(spark: SparkSession, out: str, table: str | None = None) -> DataFrame:
    """Rejected rows with their reason (and raw line when it did not parse)."""
    reader = spark.read.schema(tagged_schema(table)) if table else spark.read
    return reader.parquet(out).where(F.col("outcome") == QUARANTINED).drop("outcome")


def ingest_raw(spark: SparkSession, table: str, paths: str | Sequence[str], out: str) -> DataFrame:
    """Validate and load raw text shards of ``table``; returns the typed table."""
    write_tagged(tag_rows(read_raw_shards(spark, table, paths), table), out)
    return read_valid(spark, out, table)


def ingest_table(spark: SparkSession, df: DataFrame, table: str, out: str) -> DataFrame:
    """Validate and load an already columnar copy of ``table``; returns the typed table."""
    typed = df.select(*[F.col(f.name).cast(f.dataType) for f in schemas.TABLES[table].fields])
    write_tagged(tag_rows(typed, table), out)
    return read_valid(spark, out, table)




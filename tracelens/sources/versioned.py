"""Tables kept as numbered versions: ``{root}/version=N/``.

Each merge writes the complete new state as the next version and never
touches earlier ones, so a reader always sees a whole version. A version
counts once Spark has committed it, which leaves a ``_SUCCESS`` marker in its
folder; a merge interrupted half-way leaves the previous version in force, and
repeating the merge for the same version number replaces only that version.
Streaming jobs use their micro-batch id as the version number, which makes a
replayed batch overwrite exactly what its first attempt wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

VERSION = "version"


def _folders(spark: SparkSession, root: str):
    """The file system of ``root`` and a function from a name in it to its path."""
    hadoop = spark._jvm.org.apache.hadoop.fs
    path = hadoop.Path(root)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path, lambda name: hadoop.Path(path, name)


def committed(spark: SparkSession, root: str, version: int) -> bool:
    """Whether ``version`` was written to its end."""
    files, _, at = _folders(spark, root)
    return files.exists(at(f"{VERSION}={version}/_SUCCESS"))


def latest_version(spark: SparkSession, root: str, before: int | None = None) -> int | None:
    """The largest committed version number at ``root`` (below ``before`` if given), or None.

    A micro-batch asks for the one before its own, which takes one look; only
    if that is missing are the names of the version folders listed.
    """
    if before and committed(spark, root, before - 1):
        return before - 1
    files, path, _ = _folders(spark, root)
    if not files.exists(path):
        return None
    names = (status.getPath().getName() for status in files.listStatus(path))
    numbers = (int(n.removeprefix(f"{VERSION}=")) for n in names if n.startswith(f"{VERSION}="))
    older = sorted((v for v in numbers if before is None or v < before), reverse=True)
    return next((v for v in older if committed(spark, root, v)), None)


def read_version(spark: SparkSession, root: str, version: int, schema: StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(f"{root.rstrip('/')}/{VERSION}={version}")


def read_latest(spark: SparkSession, root: str, schema: StructType, before: int | None = None) -> DataFrame | None:
    """The latest complete version (below ``before`` if given), or None when there is none."""
    v = latest_version(spark, root, before)
    return None if v is None else read_version(spark, root, v, schema)


def write_version(df: DataFrame, root: str, version: int) -> None:
    df.write.mode("overwrite").parquet(f"{root.rstrip('/')}/{VERSION}={version}")

"""Run one named analysis over stored trace tables and write its result.

Usage as a program::

    spark-submit -m tracelens.plans.runner NAME TABLES_DIR OUT [--format parquet|csv|json]

``TABLES_DIR`` holds the stored tables (``machine_events.parquet`` and so on),
``OUT`` receives the result, replaced as a whole. ``--list`` prints the names;
``stream_*`` names replay a stored table through the streaming job.
"""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tracelens.plans import jobs, streams


def named_analyses() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every job of ``tracelens.plans.jobs`` and every stream replay of ``tracelens.plans.streams``."""
    return {
        name: fn
        for module in (jobs, streams)
        for name, fn in inspect.getmembers(module, inspect.isfunction)
        if fn.__module__ == module.__name__ and not name.startswith("_")
    }


def run_named_analysis(
    spark: SparkSession, name: str, tables_dir: str, out: str, fmt: str = "parquet"
) -> DataFrame:
    """Run analysis ``name`` over ``tables_dir``, write it to ``out`` and return what was written."""
    analyses = named_analyses()
    if name not in analyses:
        raise KeyError(f"unknown analysis {name!r}; known: {', '.join(sorted(analyses))}")
    result = analyses[name](spark, tables_dir)
    writer = result.write.mode("overwrite")
    if fmt == "csv":
        writer.option("header", "true").csv(out)
        return spark.read.schema(result.schema).option("header", "true").csv(out)
    getattr(writer, fmt)(out)
    return getattr(spark.read.schema(result.schema), fmt)(out)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Run one named trace analysis and write its result.")
    parser.add_argument("name", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("out", nargs="?")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json", "orc"])
    parser.add_argument("--list", action="store_true", help="print the analysis names and exit")
    args = parser.parse_args(argv)
    if args.list:
        print("\n".join(sorted(named_analyses())))
        return
    if not (args.name and args.tables_dir and args.out):
        parser.error("name, tables_dir and out are required")
    spark = SparkSession.builder.appName(f"tracelens-{args.name}").getOrCreate()
    run_named_analysis(spark, args.name, args.tables_dir, args.out, args.format)


if __name__ == "__main__":
    main()

"""Compare Spark results with DuckDB result SQL over the same tables."""

from __future__ import annotations

import math
import os
from pathlib import Path

import duckdb
import pandas as pd

import tracelens

TABLES = ("machine_events", "job_events", "task_events", "task_usage", "machine_meta")
SQL_DIR = Path(tracelens.__file__).parent / "operators"
STREAM_SQL_DIR = Path(tracelens.__file__).parent / "streaming"


def result_sql(name: str) -> str:
    for folder in (SQL_DIR, STREAM_SQL_DIR):
        path = folder / f"{name}.sql"
        if path.exists():
            return path.read_text()
    raise FileNotFoundError(name)


def duckdb_result(sql: str, tables_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if hasattr(v, "item"):
        return v.item()
    return v


def _rows(df: pd.DataFrame, cols):
    rows = [tuple(_norm(v) for v in r) for r in df[list(cols)].itertuples(index=False, name=None)]
    return sorted(rows, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def _close(a, b, rel=1e-7, abs_=1e-9):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def assert_same_rows(spark_df, expected: pd.DataFrame, rel=1e-7):
    """Same columns and the same multiset of rows, doubles within ``rel``."""
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    g, e = _rows(got, got.columns), _rows(expected, expected.columns)
    assert len(g) == len(e), f"{len(g)} rows, expected {len(e)}"
    for rg, re_ in zip(g, e):
        assert all(_close(a, b, rel) for a, b in zip(rg, re_)), f"{rg} != {re_}"


def check_against_sql(spark_df, name: str, tables_dir: str, rel=1e-7):
    assert_same_rows(spark_df, duckdb_result(result_sql(name), tables_dir), rel)

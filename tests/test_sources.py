"""Readers, validation with quarantine, compaction and the stored machine state."""

import gzip
import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_same_rows, duckdb_result, result_sql
from tracelens import schemas
from tracelens.plans.state import upsert_machine_state
from tracelens.sources.compact import compact_shards
from tracelens.sources.ingest import ingest_raw, read_quarantine
from tracelens.sources.tables import read_table


def _csv_text(rows):
    """Headerless, unquoted text with empty fields for NULL, as the raw trace is shipped."""
    lines = []
    for row in rows:
        lines.append(",".join("" if v is None else repr(v) if isinstance(v, float) else str(v) for v in row.values()))
    return "\n".join(lines) + "\n"


def _write_shards(folder, name, table_dir, parts=3, bad_lines=()):
    rows = pq.read_table(os.path.join(table_dir, f"{name}.parquet")).to_pylist()
    chunks = [rows[i::parts] for i in range(parts)]
    for i, chunk in enumerate(chunks):
        text = _csv_text(chunk)
        if i == 0:
            text += "".join(line + "\n" for line in bad_lines)
        path = os.path.join(folder, f"part-{i:05d}-of-{parts:05d}.csv")
        if i % 2 == 1:
            with gzip.open(path + ".gz", "wt") as f:
                f.write(text)
        else:
            with open(path, "w") as f:
                f.write(text)
    return len(rows)


# Made-up broken lines: a non-numeric time, too many fields, too few fields.
BAD_MACHINE_LINES = ("notatime,1,0,p,0.5,0.5", "5,1,0,p,0.5,0.5,extra", "7,1")


def test_ingest_raw_machine_events_matches_rules(spark, odd_dir):
    folder = tempfile.mkdtemp(prefix="shards-")
    n = _write_shards(folder, "machine_events", odd_dir, bad_lines=BAD_MACHINE_LINES)
    out = tempfile.mkdtemp(prefix="ingest-")
    valid = ingest_raw(spark, "machine_events", folder, out)
    expected = duckdb_result(result_sql("ingest_machine_events"), odd_dir)
    assert_same_rows(valid, expected)
    quarantined = read_quarantine(spark, out)
    n_valid = valid.count()
    assert n_valid + quarantined.count() == n + len(BAD_MACHINE_LINES)
    reasons = {r["reason"] for r in quarantined.select("reason").distinct().collect()}
    assert "unparsable line" in reasons
    # A rerun replaces the output instead of adding to it.
    again = ingest_raw(spark, "machine_events", folder, out)
    assert again.count() == n_valid
    assert read_quarantine(spark, out).count() == n + len(BAD_MACHINE_LINES) - n_valid


def test_ingest_raw_task_usage_all_columns(spark, odd_dir):
    folder = tempfile.mkdtemp(prefix="shards-")
    n = _write_shards(folder, "task_usage", odd_dir, parts=4)
    out = tempfile.mkdtemp(prefix="ingest-")
    valid = ingest_raw(spark, "task_usage", folder, out)
    assert valid.columns == [f.name for f in schemas.TASK_USAGE.fields]
    assert_same_rows(valid, duckdb_result(result_sql("ingest_task_usage"), odd_dir))
    assert valid.count() + read_quarantine(spark, out).count() == n


def test_machine_meta_status_is_cleaned(spark, odd_dir):
    folder = tempfile.mkdtemp(prefix="shards-")
    _write_shards(folder, "machine_meta", odd_dir, parts=2)
    out = tempfile.mkdtemp(prefix="ingest-")
    valid = ingest_raw(spark, "machine_meta", folder, out)
    statuses = {r["status"] for r in valid.select("status").distinct().collect()}
    assert statuses <= {"USING", "IDLE", "OFFLINE", None}


def test_compaction_keeps_every_row_once(spark, odd_dir):
    folder = tempfile.mkdtemp(prefix="shards-")
    n = _write_shards(folder, "task_events", odd_dir, parts=5)
    out = tempfile.mkdtemp(prefix="compact-")
    compacted, report = compact_shards(spark, "task_events", folder, out + "/table", report_out=out + "/report")
    assert compacted.count() == n
    assert report.agg(F.sum("rows")).first()[0] == n
    assert report.count() == 5
    assert_same_rows(compacted, duckdb_result("SELECT * FROM task_events", odd_dir))
    # A rerun over the same output neither loses nor doubles rows.
    again, _ = compact_shards(spark, "task_events", folder, out + "/table")
    assert again.count() == n


def test_machine_state_is_independent_of_batches(spark, odd_dir):
    events = read_table(spark, odd_dir, "machine_events")
    expected = duckdb_result(result_sql("machine_state_upsert"), odd_dir)
    root = tempfile.mkdtemp(prefix="state-")
    late_first = events.where(F.col("time_us") > 1_000_000_000_000)
    early_second = events.where(~(F.col("time_us") > 1_000_000_000_000))
    upsert_machine_state(spark, late_first, root)
    upsert_machine_state(spark, early_second, root)
    # Re-applying a batch changes nothing.
    state = upsert_machine_state(spark, late_first, root)
    assert_same_rows(state, expected)


def test_plain_reader_and_compaction_stop_at_an_unparsable_line(spark, odd_dir):
    from tracelens.sources.text import read_machine_events

    folder = tempfile.mkdtemp(prefix="shards-")
    _write_shards(folder, "machine_events", odd_dir)
    assert_same_rows(read_machine_events(spark, folder), duckdb_result("SELECT * FROM machine_events", odd_dir))
    for bad in BAD_MACHINE_LINES:
        folder = tempfile.mkdtemp(prefix="shards-")
        _write_shards(folder, "machine_events", odd_dir, bad_lines=[bad])
        with pytest.raises(Exception, match="unparsable line in machine_events"):
            read_machine_events(spark, folder).collect()
        with pytest.raises(Exception, match="unparsable line in machine_events"):
            compact_shards(spark, "machine_events", folder, tempfile.mkdtemp(prefix="compact-") + "/table")


@pytest.mark.parametrize("table", ["machine_events", "job_events", "task_events", "task_usage", "machine_meta"])
def test_a_broken_line_stops_every_query(spark, odd_dir, table):
    """Made-up broken lines: one short, one long, one with text in the last numeric field."""
    from tracelens.sources import text

    read, fields = getattr(text, f"read_{table}"), schemas.TABLES[table].fields
    good = pq.read_table(os.path.join(odd_dir, f"{table}.parquet")).slice(0, 1).to_pylist()
    line = _csv_text(good).strip("\n").split(",")
    last = max(i for i, f in enumerate(fields) if f.dataType.simpleString() != "string")
    for bad in (line[:2], [*line, "extra"], [*line[:last], "many", *line[last + 1 :]]):
        folder = tempfile.mkdtemp(prefix="shards-")
        with open(f"{folder}/part-0.csv", "w") as f:
            f.write(",".join(line) + "\n" + ",".join(bad) + "\n")
        queries = [read(spark, folder).select(c) for c in (fields[0].name, fields[1].name, fields[-1].name)]
        for query in (*queries, read(spark, folder).groupBy().count()):
            with pytest.raises(Exception, match=f"unparsable line in {table}"):
                query.collect()
        with pytest.raises(Exception, match=f"unparsable line in {table}"):
            read(spark, folder).count()


def test_white_space_of_any_kind_is_stripped(spark):
    from tracelens.functions.text import strip

    df = spark.createDataFrame([("\t IDLE\r\n",), ("a\tb\u00a0",), (None,), (" \t",)], "s string").select(strip(F.col("s")).alias("s"))
    assert [r["s"] for r in df.collect()] == ["IDLE", "a\tb", None, ""]


def test_half_written_version_is_ignored(spark, odd_dir):
    from tracelens.sources.versioned import latest_version

    root = tempfile.mkdtemp(prefix="state-")
    events = read_table(spark, odd_dir, "machine_events")
    upsert_machine_state(spark, events, root)
    # A write that stopped before its commit leaves files but no marker.
    events.limit(2).write.parquet(f"{root}/version=1")
    os.remove(f"{root}/version=1/_SUCCESS")
    assert latest_version(spark, root) == 0
    assert latest_version(spark, root, before=2) == 0
    state = upsert_machine_state(spark, events.limit(0), root)
    assert_same_rows(state, duckdb_result(result_sql("machine_state_upsert"), odd_dir))

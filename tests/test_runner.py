"""The named-analysis runner writes what the job returns."""

import contextlib
import io
import tempfile

from tests.helpers import assert_same_rows
from tracelens.plans import jobs
from tracelens.plans.runner import main, named_analyses, run_named_analysis


def test_runner_writes_the_job_result(spark, small_dir):
    expected = jobs.task_eviction_rate_by_class(spark, small_dir).toPandas()
    for fmt in ("parquet", "csv"):
        out = tempfile.mkdtemp(prefix="result-") + "/out"
        written = run_named_analysis(spark, "task_eviction_rate_by_class", small_dir, out, fmt)
        assert_same_rows(written, expected)


def test_runner_lists_every_analysis():
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        main(["--list"])
    listed = buf.getvalue().split()
    assert listed == sorted(named_analyses())
    assert "capacity_lost_to_maintenance" in listed and "schedules_on_absent_machines" in listed
    assert "stream_machine_downtime" in listed

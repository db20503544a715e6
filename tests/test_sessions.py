"""Submission sessions do not depend on the time bucket used to split hot users."""

import pytest

from tests.helpers import check_against_sql
from tracelens.operators.lifecycle import user_submit_sessions
from tracelens.sources.tables import read_table


@pytest.mark.parametrize("bucket_us", [60_000_000, 3_600_000_000, 86_400_000_000])
@pytest.mark.parametrize("which", ["odd_dir", "mid_dir"])
def test_sessions_equal_whole_user_ordering(spark, request, bucket_us, which):
    tables = request.getfixturevalue(which)
    got = user_submit_sessions(read_table(spark, tables, "job_events"), bucket_us=bucket_us)
    check_against_sql(got.select("user_name", "session_start_us", "session_end_us", "submits", "jobs"), "user_submit_sessions", tables)

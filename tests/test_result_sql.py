"""Every analysis that has result SQL matches it, on small clean tables and on dirty ones.

The dirty set holds NULLs, repeated rows and repeated keys in every table.
"""

import pytest

from tests.helpers import SQL_DIR, check_against_sql
from tracelens.plans import jobs

NAMES = sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def test_every_result_sql_has_a_job():
    assert NAMES and all(hasattr(jobs, n) for n in NAMES)


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_job_matches_result_sql(spark, request, name, which):
    tables = request.getfixturevalue(which)
    check_against_sql(getattr(jobs, name)(spark, tables), name, tables)

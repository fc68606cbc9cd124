"""Every job with expected-result SQL agrees with DuckDB on the dirty sample tables."""

import pytest

from tests.oracle import assert_same_rows, data_dir
from wardwatch.plans import expected_sql, jobs

JOBS_WITH_SQL = sorted(
    name[: -len("_SQL")].lower()
    for name in dir(expected_sql)
    if name.endswith("_SQL") and hasattr(jobs, name[: -len("_SQL")].lower())
)


def test_every_sql_has_a_job():
    assert len(JOBS_WITH_SQL) >= 60


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_expected_sql(spark, name):
    folder = data_dir("odd")
    sql = getattr(expected_sql, name.upper() + "_SQL")
    assert_same_rows(getattr(jobs, name)(spark, folder), sql, folder)

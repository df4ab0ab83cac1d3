import os

import pytest

from lodgeflow.plans import audits, availability, bookings, reports, shopping, steps
from lodgeflow.plans.expected_sql import expected_sql

from duckdb_check import duck, rows_of_df, rows_of_sql

JOBS = {}
for module in (availability, bookings, reports, audits, steps, shopping):
    for name in dir(module):
        JOBS.setdefault(name, getattr(module, name))

SQL = expected_sql()
FOLDERS = ["sf0.01", "odd"]


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


@pytest.fixture(scope="module")
def con(folder):
    return duck(folder)


@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_expected_sql(spark, folder, con, name):
    cols, expected = rows_of_sql(con, SQL[name])
    df = JOBS[name](spark, folder)
    assert df.columns == cols
    assert rows_of_df(df, cols) == expected

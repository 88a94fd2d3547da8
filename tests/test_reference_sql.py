"""Every job with reference SQL returns the same rows as DuckDB running that SQL."""

import os

import pytest

from termtally.cli import jobs
from termtally.plans import reference_sql, reference_sql_names
from tests.helpers import assert_same_rows, data_dir

JOBS = jobs()
FOLDERS = ["sf0.001", "odd"]


def test_every_reference_sql_names_a_job():
    assert set(reference_sql_names()) <= set(JOBS)


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", reference_sql_names())
def test_job_matches_reference_sql(spark, name, folder):
    tables = data_dir(folder)
    if not os.path.isdir(tables):
        pytest.skip(f"no {folder} tables")
    assert_same_rows(JOBS[name](spark, tables), tables, reference_sql(name))

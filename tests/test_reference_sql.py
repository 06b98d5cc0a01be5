"""Every job against its DuckDB statement over the shipped tables.

Runs on the smallest scale and on the copy with nulls, repeated rows and
repeated keys.  The folder comes from TEST_DATA_DIR.
"""

import os

import pytest

from friendmesh.plans import jobs
from friendmesh.plans.reference_sql import all_reference_sql
from tests.compare import rows_of_duckdb, rows_of_spark

NAMES = sorted(all_reference_sql())


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables_dir(request, test_data_dir):
    path = os.path.join(test_data_dir, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{path} is missing")
    return path


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference_sql(spark, tables_dir, name):
    expected = rows_of_duckdb(all_reference_sql()[name], tables_dir)
    got = rows_of_spark(getattr(jobs, name)(spark, tables_dir))
    assert got == expected

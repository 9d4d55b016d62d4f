"""Verify that every job with an exact result matches its reference SQL query."""

import pytest

from biotally.plans.catalog import JOBS
from biotally.plans.sql import list_sql_jobs, load_job_sql
from tests.helpers import assert_matches_sql
from tests.odd_tables import write_edge_case_tables

ORDERED_JOBS = {
    "messages_to_window_report",
    "pages_to_window_report",
    "per_source_counts",
    "per_source_window_counts",
}


@pytest.fixture(scope="module")
def odd_tables(spark, tmp_path_factory):
    input_dir = str(tmp_path_factory.mktemp("odd"))
    write_edge_case_tables(spark, input_dir)
    return input_dir


@pytest.mark.parametrize("name", list_sql_jobs())
@pytest.mark.parametrize("tables", ["data_dir", "odd_tables"])
def test_job_matches_reference_sql(spark, request, tables, name):
    input_dir = request.getfixturevalue(tables)
    assert_matches_sql(
        JOBS[name](spark, input_dir),
        input_dir,
        load_job_sql(name),
        name in ORDERED_JOBS,
    )

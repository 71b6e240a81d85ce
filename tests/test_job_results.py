"""Compare every job that has an exact result with its SQL or Python reference implementation."""

import pytest

from reelfold.jobs.registry import discover_jobs
from reelfold.jobs.sql import load_sql, list_sql_names
from tests.by_hand import dumps, graph, search
from tests.compare import assert_same_rows, run_sql

JOBS = discover_jobs()
REFERENCE_IMPLEMENTATIONS = {
    name: function
    for module in (dumps, graph, search)
    for name, function in vars(module).items()
    if name in JOBS
}


@pytest.mark.parametrize("name", [name for name in list_sql_names() if name in JOBS])
def test_job_matches_reference_sql(spark, tables, name):
    result_df = JOBS[name](spark, tables)
    expected = run_sql(load_sql(name), tables)
    assert result_df.columns == expected.column_names
    assert_same_rows(result_df, expected)


@pytest.mark.parametrize("name", sorted(REFERENCE_IMPLEMENTATIONS))
def test_job_matches_reference_implementation(spark, tables, name):
    assert_same_rows(JOBS[name](spark, tables), REFERENCE_IMPLEMENTATIONS[name](tables))


@pytest.mark.parametrize(
    "name",
    [
        *["full_load", "sync_films", "sync_persons", "sync_stream", "api_film_list"],
        *["admin_film_list", "apply_film_edits", "delete_cascade", "match_documents"],
    ],
)
def test_large_input_plan_matches_reference(spark, rough_dir, as_if_large, name):
    expected = (
        REFERENCE_IMPLEMENTATIONS[name](rough_dir)
        if name in REFERENCE_IMPLEMENTATIONS
        else run_sql(load_sql(name), rough_dir)
    )
    assert_same_rows(JOBS[name](spark, rough_dir), expected)

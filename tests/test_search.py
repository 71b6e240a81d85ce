"""Test search jobs with small and large request batches and with a persisted term table."""

import random

import pytest

from reelfold.jobs.registry import discover_jobs
from reelfold.jobs.search.terms import term_frequencies
from tests.by_hand import search
from tests.compare import assert_same_rows


@pytest.fixture(scope="module")
def terms_dir(spark, data_dir, tmp_path_factory) -> str:
    output_dir = str(tmp_path_factory.mktemp("terms"))
    term_frequencies(spark, data_dir("sf0.001"), output_dir)
    return output_dir


@pytest.mark.parametrize(
    "name, pushed_filter",
    [
        ("match_documents", "In(bucket"),
        ("filtered_search", "In(bucket"),
        ("search_facets", "In(bucket"),
        ("related_films", "EqualTo(field,description)"),
    ],
)
def test_search_pushes_filters_to_persisted_term_table_and_matches_reference(
    spark, data_dir, terms_dir, plan_of, written_plans, name, pushed_filter
):
    result_df = discover_jobs()[name](spark, data_dir("sf0.001"), terms_dir)
    plan_lines = "".join([*written_plans, plan_of(result_df)]).splitlines()
    postings_scans = [
        line for line in plan_lines if "FileScan" in line and "/postings/" in line
    ]
    assert postings_scans and all(pushed_filter in scan for scan in postings_scans)
    assert_same_rows(result_df, getattr(search, name)(data_dir("sf0.001")))

"""Check the physical plan properties that determine job performance at scale."""

import re

import pytest
from reelfold.jobs.registry import discover_jobs
from reelfold.jobs.sql import load_sql
from reelfold.operators.cascade import delete_cascade
from reelfold.plans.joins import repeated_join
from reelfold.plans.scratch import materialize
from reelfold.sources.tables import read_catalog
from tests.by_hand import search
from tests.compare import assert_same_rows, run_sql
from tests.made_up import credits, film, person, write_tables

JOBS = discover_jobs()


def test_build_documents_uses_one_pruned_scan_per_table_and_no_python_udfs(
    spark, rough_dir, plan_of
):
    plan = plan_of(JOBS["build_documents"](spark, rough_dir))
    assert plan.count("FileScan") == 5
    assert not re.search("Python|Expand|created|modified", plan)


def test_cursor_predicate_is_pushed_down_to_scan(spark, rough_dir, plan_of):
    plan = plan_of(JOBS["film_patch"](spark, rough_dir))
    assert "PushedFilters: [Or(GreaterThan(modified" in plan


def test_term_frequencies_uses_single_pass_without_shuffle(
    spark, rough_dir, written_plans
):
    JOBS["term_frequencies"](spark, rough_dir)
    (udf_plan,) = [plan for plan in written_plans if "Python" in plan]
    assert udf_plan.count("ArrowEvalPython") == 1 and "Exchange" not in udf_plan


def test_full_load_scans_link_table_once_regardless_of_batch_size(
    spark, rough_dir, tmp_path, written_plans
):
    def count_link_scans(batch_size: int) -> int:
        written_plans.clear()
        JOBS["full_load"](spark, rough_dir, str(tmp_path / str(batch_size)), batch_size)
        return "".join(written_plans).count("person_film_work.parquet")

    assert count_link_scans(100) == count_link_scans(30) == 1


@pytest.mark.parametrize("sources", [3, 300], ids=["hot keys", "no hot key"])
def test_repeated_join_shuffles_only_uncached_side(
    spark, as_if_large, plan_of, sources
):
    edges_df = materialize(
        spark.range(300).selectExpr(f"id % {sources} AS source", "id AS target")
    )
    with repeated_join(edges_df, "source") as join:
        joined_df = join(
            spark.range(sources).selectExpr("id AS source", "-id AS score")
        )
        # The edges are shuffled once inside their cached plan, with a different shuffle origin.
        assert plan_of(joined_df).count("ENSURE_REQUIREMENTS") == 1
        assert joined_df.count() == 300


def test_large_sync_filters_links_by_film_without_shuffle(
    spark, rough_dir, as_if_large, written_plans
):
    result_df = JOBS["sync_then_search"](spark, rough_dir)
    assert not re.search(r"Join \[film_work_id.*LeftSemi", "".join(written_plans))
    assert_same_rows(result_df, search.sync_then_search(rough_dir))


def test_large_cascade_delete_prefilters_before_shuffle(
    spark, rough_dir, as_if_large, plan_of
):
    catalog = read_catalog(spark, rough_dir)
    deletes_df = catalog.person.selectExpr("'person' AS table_name", "id")
    remaining = delete_cascade(catalog, deletes_df).remaining
    assert "bit_or" in plan_of(remaining.person_film_work)
    person_ids_df = catalog.person.selectExpr("id AS person_id")
    orphans_df = catalog.person_film_work.join(person_ids_df, "person_id", "left_anti")
    assert_same_rows(remaining.person_film_work.select(*orphans_df.columns), orphans_df)


def test_large_sync_then_dump_does_not_range_repartition_index(
    spark, rough_dir, as_if_large, written_plans
):
    result_df = JOBS["sync_then_dump"](spark, rough_dir)
    assert "rangepartitioning" not in "".join(written_plans)
    assert_same_rows(result_df, run_sql(load_sql("sync_then_dump"), rough_dir))


def test_large_dump_adds_feeds_and_drift_without_shuffle(
    spark, rough_dir, configure, plan_of
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "1k"})
    result_df = JOBS["sync_then_dump"](spark, rough_dir)
    assert "hashpartitioning" not in plan_of(result_df)
    assert_same_rows(result_df, run_sql(load_sql("sync_then_dump"), rough_dir))


def test_large_drift_report_does_not_reshuffle_built_documents(
    spark, rough_dir, as_if_large, plan_of
):
    build_exchange_count = plan_of(JOBS["build_documents"](spark, rough_dir)).count(
        "Exchange"
    )
    result_df = JOBS["index_drift_report"](spark, rough_dir)
    assert plan_of(result_df).count("Exchange") == build_exchange_count + 1
    assert_same_rows(result_df, run_sql(load_sql("index_drift_report"), rough_dir))

import os
import random
from itertools import accumulate
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, collect_list, desc, spark_partition_id

from reelfold.plans import joins, ordering
from reelfold.plans.components import connected_components
from reelfold.plans.frames import run_concurrently
from reelfold.plans.scratch import (
    loop_scratch,
    materialize,
    scratch_scope,
    get_checkpoint_dir,
)
from reelfold.plans.sizes import fits_broadcast, repartition_if_needed
from tests.compare import assert_same_rows
from tests.made_up import make_dataframe


def max_partition_share(df) -> float:
    partition_sizes = [
        row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.fixture(scope="module")
def lopsided(spark):
    """Return a skewed DataFrame in which about 90% of the rows have key 0."""
    return materialize(
        spark.range(3000).selectExpr("id", "if(id % 10 = 0, id % 7, 0) AS key")
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_regular_join(spark, as_if_large, lopsided, how):
    left_df = lopsided.replace(5, None, "key")
    right_df = make_dataframe(
        spark, "key long, name string", [(0, "a"), (0, "b"), (1, "c"), (None, "d")]
    )
    assert_same_rows(
        joins.skew_join(left_df, right_df, "key", how),
        left_df.join(right_df, "key", how),
    )


@pytest.mark.parametrize("hot_key", [0, None])
def test_skew_join_spreads_hot_key_across_partitions(
    spark, as_if_large, lopsided, hot_key
):
    left_df = lopsided.replace(0, hot_key, "key")
    right_df = make_dataframe(spark, "key long, name string", [(0, "a"), (1, "b")])
    assert max_partition_share(left_df.join(right_df, "key", "left")) > 0.9
    assert max_partition_share(joins.skew_join(left_df, right_df, "key", "left")) < 0.6


def test_small_left_side_prefilters_large_side_before_shuffle(
    spark, configure, lopsided
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "1k"})
    small_df = make_dataframe(spark, "id long", [(1,), (1,), (-1,), (None,)])
    assert fits_broadcast(small_df) and not fits_broadcast(lopsided)
    assert_same_rows(
        joins.skew_join(small_df, lopsided, "id", "left"),
        small_df.join(lopsided, "id", "left"),
    )


def test_repartitions_only_when_input_has_too_few_splits(
    as_if_large, configure, lopsided
):
    assert max_partition_share(repartition_if_needed(lopsided.coalesce(1), "id")) < 0.3
    configure({"spark.sql.files.maxPartitionBytes": "1kb"})
    assert repartition_if_needed(lopsided, "id") is lopsided


def test_skew_join_rejects_full_join_and_mismatched_key_types(lopsided):
    with pytest.raises(ValueError):
        joins.skew_join(lopsided, lopsided, "key", "full")
    with pytest.raises(ValueError):
        joins.skew_join(lopsided, lopsided.selectExpr("int(key) AS key"), "key")


def test_number_rows_matches_window_functions_across_partitions(as_if_large, lopsided):
    expected_df = lopsided.selectExpr(
        "*",
        "row_number() OVER (PARTITION BY key ORDER BY id DESC) AS row_no",
        "count(*) OVER (PARTITION BY key) AS group_rows",
    )
    assert_same_rows(ordering.number_rows(lopsided, ["key"], [desc("id")]), expected_df)


def test_running_aggregates_span_partitions_and_ignore_nulls(spark, as_if_large):
    values = [3, 9, *[None] * 40, 4, 11, None, 1]
    df = make_dataframe(
        spark, "key int, at int, value int", [(0, *pair) for pair in enumerate(values)]
    )
    df = ordering.preceding_max(df, ["key"], ["at"], most=col("value"))
    result_rows = (
        ordering.preceding_sum(df, ["key"], ["at"], total=col("value"))
        .sort("at")
        .collect()
    )
    preceding_values = [value or 0 for value in values[:-1]]
    assert [row.most for row in result_rows] == [
        None,
        *accumulate(preceding_values, max),
    ]
    assert [row.total for row in result_rows] == [0, *accumulate(preceding_values)]


def test_top_k_pushes_down_limit_or_falls_back_to_row_numbering(
    configure, lopsided, capsys
):
    pushdown_df = ordering.top_k(lopsided, ["key"], ["id"], 5)
    pushdown_df.explain()
    assert "row_number(), 5, Partial" in capsys.readouterr().out
    configure({"spark.sql.optimizer.windowGroupLimitThreshold": "4"})
    assert_same_rows(ordering.top_k(lopsided, ["key"], ["id"], 5), pushdown_df)


def test_connected_components_finds_one_component_per_long_chain(spark):
    nodes = random.Random(1).sample(range(2000), 2000)
    chains = [nodes[:1500], nodes[1500:1998], nodes[1998:]]
    edges_df = make_dataframe(
        spark,
        "a long, b long",
        [edge for chain in chains for edge in zip(chain, chain[1:])],
    )
    components = (
        connected_components(edges_df)
        .groupBy("label")
        .agg(collect_list("node"))
        .collect()
    )
    assert sorted(sorted(members) for _, members in components) == sorted(
        map(sorted, chains)
    )


def test_scratch_scope_removes_only_its_own_tables(spark, lopsided):
    initial_entries = set(os.listdir(get_checkpoint_dir(spark)))
    with scratch_scope(spark):
        run_concurrently(spark, lambda size: materialize(spark.range(size)), [1, 2])
        assert len(os.listdir(get_checkpoint_dir(spark))) == len(initial_entries) + 2
    assert set(os.listdir(get_checkpoint_dir(spark))) == initial_entries
    assert lopsided.count() == 3000


def test_loop_scratch_retains_only_tables_still_in_use(spark, lopsided):
    initial_count = len(os.listdir(get_checkpoint_dir(spark)))
    df = lopsided
    with loop_scratch(spark) as keep_only:
        for _ in range(3):
            df = materialize(df)
            keep_only(df)
    assert len(os.listdir(get_checkpoint_dir(spark))) == initial_count + 1
    assert df.count() == lopsided.count() == 3000


def test_detects_all_hot_keys_regardless_of_count(spark, as_if_large, configure):
    configure({"spark.sql.shuffle.partitions": "200"})
    assert (
        len(
            joins.detect_hot_keys(
                spark.range(3000).selectExpr("id % 300 AS key"), ["key"]
            )
        )
        == 300
    )


def test_checkpoint_dir_is_required_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=spark_context))

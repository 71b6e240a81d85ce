from math import inf, nan

import numpy as np
import pytest
from pyspark.sql.functions import col

from reelfold.llm.cover_tree import CoverTree, build_tree, find_linked_node_pairs
from reelfold.llm.pivot_search import PivotTable, search_top_k
from reelfold.llm.similar_vectors import find_near_duplicate_vectors
from tests.compare import assert_same_rows
from tests.llm.corpus import with_conflicting_columns
from tests.made_up import make_dataframe

EMBEDDING_SCHEMA = "vec_id long, embedding array<double>, label int"
INTEGER_VECTOR_SCHEMA = "vec_id long, embedding array<long>"


def make_cover_tree(vectors: np.ndarray) -> CoverTree:
    order, nodes = build_tree(vectors)
    return CoverTree(
        nodes | {"vectors": vectors[order], "weights": np.ones(len(order), int)}
    )


def pairwise_cosine_similarity(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (
        left
        @ right.T
        / np.outer(np.linalg.norm(left, axis=1), np.linalg.norm(right, axis=1))
    )


@pytest.mark.parametrize(
    "dimensions, min_cosine", [(2, 0.99), (3, 0.93), (8, 0.5), (40, -0.1)]
)
def test_dual_tree_traversal_emits_each_linked_pair_exactly_once(
    dimensions, min_cosine
):
    rng = np.random.default_rng(dimensions)
    left, right = (
        make_cover_tree(rng.normal(size=(count, dimensions))) for count in (300, 200)
    )
    pair_counts = np.zeros((300, 200), int)
    for left_nodes, right_nodes in find_linked_node_pairs(left, right, min_cosine):
        for a, b in zip(left_nodes[:, None], right_nodes[:, None]):
            pair_counts[np.ix_(left.points_of(a)[0], right.points_of(b)[0])] += 1
    assert (
        pair_counts
        == (pairwise_cosine_similarity(left.vectors, right.vectors) >= min_cosine)
    ).all()


def test_tight_clusters_are_linked_or_pruned_at_node_level():
    noise = np.random.default_rng(1).normal(scale=0.002, size=(900, 3))
    tree = make_cover_tree(np.tile(np.eye(3), (300, 1)) + noise)
    assert (
        sum(
            len(left_nodes)
            for left_nodes, _ in find_linked_node_pairs(tree, tree, 0.93)
        )
        == 3
    )


def test_links_and_components_match_brute_force(spark, as_if_large):
    rng = np.random.default_rng(1)
    random_vectors = rng.normal(size=(150, 4))
    cluster = random_vectors[0] + rng.normal(scale=0.1, size=(60, 4))
    vectors = np.concatenate([random_vectors, cluster, np.tile(cluster[0], (40, 1))])
    ids = rng.permutation(250)
    labels = rng.choice([1, 1, 1, 2], 250)
    adjacency = (pairwise_cosine_similarity(vectors, vectors) >= 0.93) & (
        labels[:, None] == labels
    )
    component_ids = ids
    for _ in ids:
        component_ids = np.where(adjacency, component_ids, 250).min(axis=1)
    expected = list(
        zip(ids.tolist(), (adjacency.sum(axis=1) - 1).tolist(), component_ids.tolist())
    )

    vectors[1:3] *= [[1e300], [1e-300]]
    rows = list(zip(ids.tolist(), vectors.tolist(), labels.tolist()))
    invalid_cases = [
        (vector, 1)
        for vector in (None, [], [0.0] * 4, [nan] * 4, [inf] * 4, [1.0, None])
    ]
    for vec_id, (vector, label) in enumerate(
        [*invalid_cases, ([1.0] * 4, None)] * 2, 300
    ):
        rows.append((vec_id, vector, label))
        expected.append((vec_id, 0, vec_id))
    rows += [(400, [1.0, 2.0], 1), (400, [1.0, 2.0], 1), (None, [1.0, 2.1], 1)]
    expected += [(400, 2, 400), (400, 2, 400), (None, 2, 400)]

    embeddings_df = with_conflicting_columns(
        make_dataframe(spark, EMBEDDING_SCHEMA, rows)
    )
    assert_same_rows(
        find_near_duplicate_vectors(embeddings_df, 0.93, col("label"), cell_rows=25),
        [
            dict(
                vec_id=vec_id,
                n_links=n_links,
                component_id=component_id,
                kept=vec_id == component_id,
            )
            for vec_id, n_links, component_id in expected
        ],
    )


def test_empty_input_returns_no_duplicates_or_matches(spark):
    assert (
        find_near_duplicate_vectors(
            make_dataframe(spark, EMBEDDING_SCHEMA, []), 0.9
        ).collect()
        == []
    )
    empty_df = make_dataframe(spark, INTEGER_VECTOR_SCHEMA, [])
    single_row_df = make_dataframe(spark, INTEGER_VECTOR_SCHEMA, [(1, [1])])
    for queries_df, vectors_df in (
        (empty_df, single_row_df),
        (single_row_df, empty_df),
        (single_row_df, single_row_df),
    ):
        assert search_top_k(queries_df, vectors_df, 3).collect() == []


@pytest.mark.parametrize("k", [5, 500])
def test_top_k_matches_brute_force(spark, k):
    vectors = np.random.default_rng(1).integers(-3, 4, size=(300, 3)).tolist()
    vectors += [
        [],
        [0, 0, 0],
        [1],
        [1, 1, 1, 9],
        [2**30 + 1, 0, 1],
        [2**62, -(2**62), 1],
    ]
    rows = list(enumerate(vectors))
    queries = rows[::15] + rows[-6:]
    expected = []
    for query_id, query in dict(queries).items():
        exact_scores = {
            vec_id: sum(x * y for x, y in zip(query, vector)) for vec_id, vector in rows
        }
        scores = {
            vec_id: max(-(2**63), min(score, 2**63 - 1))
            for vec_id, score in exact_scores.items()
        }
        top_ids = sorted(
            scores.keys() - {query_id}, key=lambda vec_id: (-scores[vec_id], vec_id)
        )[:k]
        expected += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, 1)
        ]

    edge_case_rows = [rows[0], (None, [1]), (900, None), (901, [1, None])]
    queries_df, vectors_df = (
        with_conflicting_columns(
            make_dataframe(spark, INTEGER_VECTOR_SCHEMA, base_rows + edge_case_rows)
        )
        for base_rows in (queries, rows)
    )
    actual_df = search_top_k(
        queries_df, vectors_df, k, pivots=4, block_rows=100, block_queries=10
    )
    assert sorted(actual_df.collect()) == sorted(expected)


def test_pivot_bounds_prune_most_inner_products_in_low_dimensions():
    vectors = np.random.default_rng(1).integers(-1000, 1000, size=(4000, 4))
    table = PivotTable.of(np.arange(4000), vectors, pivots=16)
    for query in vectors[:20]:
        assert (
            table.search(query, -1, 10)[1].tolist() == sorted(vectors @ query)[:-11:-1]
        )
    assert table.evaluated < 0.05 * 20 * 4000

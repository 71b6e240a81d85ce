"""Exact near-duplicate detection for embeddings by cosine similarity, using cover trees.

The distinct vectors of each group are partitioned into bounded cells of neighbours, and a cover
tree is built for each cell. Spark performs the first step of the dual-tree traversal by pruning
pairs of roots, and a task traverses each remaining pair. Matches are counted and connected per
subtree and are never materialized as rows. Uniformly distributed high-dimensional vectors cannot
be pruned: such a group has quadratic cost, balanced evenly across tasks.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    exists,
    explode,
    expr,
    first,
    forall,
    lit,
    monotonically_increasing_id,
    sequence,
    size,
    when,
)

from reelfold.llm.arrays import arrays_to_struct, flatten_lists, struct_to_arrays
from reelfold.llm.cover_tree import (
    TOLERANCE,
    CoverTree,
    build_tree,
    chord_distance,
    find_linked_node_pairs,
)
from reelfold.llm.layout import (
    checkpoint_and_release_shuffles,
    assign_connected_components,
)
from reelfold.plans.joins import skew_join
from reelfold.plans.ordering import number_rows

_TREE_SCHEMA = """
    space string, cell long, last_cell long, centre array<double>, radius double,
    tree struct<
        ids: array<long>, weights: array<long>, vectors: array<double>,
        centre: array<long>, radius: array<double>, first: array<long>, count: array<long>,
        first_child: array<long>, children: array<long>>
"""


def is_finite(vector: Column) -> Column:
    """Return whether a vector is non-null and has no null, NaN or infinite component."""
    return forall(vector, lambda x: F.abs(x.cast("double")) < float("inf")).eqNullSafe(
        True
    )


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    min_cosine: float,
    within: Column | None = None,
    cell_rows: int = 2048,
) -> DataFrame:
    """Match rows of `embeddings (vec_id, embedding)` with cosine similarity at least `min_cosine`.

    Returns for each row `vec_id`, `n_links` (the number of other rows it matches), `component_id`
    (the smallest id in its connected component) and `kept` (whether that id is its own). Rows are
    compared only if they have the same dimension and, if given, the same non-null `within` value.

    Null, zero and non-finite vectors match nothing. Duplicate rows match each other. A row with a
    null id can match, but never provides the `component_id` and is never kept. Other columns are
    ignored, and empty input gives empty output. `cell_rows` limits the size of each tree and does
    not affect the result.
    """
    if not -1 <= min_cosine <= 1:
        raise ValueError("A cosine lies between -1 and 1.")
    vector = col("embedding").cast("array<double>")
    group_key = lit("") if within is None else within.cast("string")
    is_valid = is_finite(vector) & exists(vector, lambda x: x != 0)
    blocking_key = when(
        is_valid, concat(size(vector).cast("string"), lit(" "), group_key)
    )
    hashed_vectors = embeddings.select(
        "vec_id", blocking_key.alias("space"), vector.alias("vector")
    ).withColumn(
        "digest",
        expr(
            "if(space IS NULL, NULL, (xxhash64(space, vector), xxhash64(vector, space)))"
        ),
    )
    points = checkpoint_and_release_shuffles(
        hashed_vectors.filter("space IS NOT NULL")
        .groupBy("digest", "space")
        .agg(
            first("vector").alias("vector"),
            count("*").alias("copies"),
            F.min("vec_id").alias("first_id"),
        )
        .withColumn("node", monotonically_increasing_id())
    )

    matches = checkpoint_and_release_shuffles(
        _candidate_tree_pairs(
            _build_cell_trees(points, cell_rows), min_cosine
        ).mapInArrow(
            lambda batches: _traverse_tree_pairs(batches, min_cosine),
            "node long, reached long, root long",
        )
    )
    components = assign_connected_components(
        points.select("node", "digest", "first_id"),
        matches.selectExpr("node AS a", "root AS b"),
    )
    # Subtract 1 to exclude each point's self-match.
    link_counts = matches.groupBy("node").agg((F.sum("reached") - 1).alias("n_links"))
    results = checkpoint_and_release_shuffles(components.join(link_counts, "node"))
    return (
        skew_join(hashed_vectors.select("vec_id", "digest"), results, "digest", "left")
        .withColumn("component_id", coalesce("component_id", "vec_id"))
        .selectExpr(
            "vec_id",
            "zeroifnull(n_links) AS n_links",
            "component_id",
            "(vec_id = component_id) IS TRUE AS kept",
        )
    )


def _build_cell_trees(points: DataFrame, cell_rows: int) -> DataFrame:
    """Build one cover tree row per cell. Sorting by a coarse grid co-locates neighbours."""
    quantized = points.withColumn(
        "scale", expr("greatest(array_max(vector), -array_min(vector))")
    ).selectExpr(
        *["space", "node", "copies", "vector", "digest"],
        "transform(slice(vector, 1, 16), x -> TINYINT(round(x / scale * 2))) AS grid",
    )
    cells = number_rows(quantized, ["space"], ["grid", "digest"]).selectExpr(
        *["space", "node", "copies", "vector"],
        f"(row_no - 1) DIV {cell_rows} AS cell",
        f"(group_rows - 1) DIV {cell_rows} AS last_cell",
    )
    return checkpoint_and_release_shuffles(
        cells.groupBy("space", "cell").applyInArrow(_build_cell_tree, _TREE_SCHEMA)
    )


def _build_cell_tree(cell: pa.Table) -> pa.Table:
    vectors = flatten_lists(cell["vector"])[0].reshape(len(cell), -1)
    # Scaling by a power of two is exact, and avoids overflow and underflow when squaring.
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    order, nodes = build_tree(vectors)
    ids, duplicate_counts = (
        cell[name].to_numpy()[order] for name in ("node", "copies")
    )
    centre = vectors[order[nodes["centre"][0]]]
    return pa.table(
        {
            **{name: cell[name][:1] for name in ("space", "cell", "last_cell")},
            "centre": [centre / np.linalg.norm(centre)],
            "radius": nodes["radius"][:1],
            "tree": arrays_to_struct(
                ids=ids, weights=duplicate_counts, vectors=vectors[order], **nodes
            ),
        }
    )


def _candidate_tree_pairs(trees: DataFrame, min_cosine: float) -> DataFrame:
    """Return tree pairs whose root balls are close enough to match. Self-pairs have null `other`."""
    other_roots = trees.selectExpr(
        "space",
        "cell AS other_cell",
        "centre AS other_centre",
        "radius AS other_radius",
    )
    squared_diffs_sql = "zip_with(centre, other_centre, (x, y) -> (x - y) * (x - y))"
    distance = expr(
        f"sqrt(aggregate({squared_diffs_sql}, 0D, (sum, square) -> sum + square))"
    )
    candidate_pairs = (
        trees.drop("tree")
        .withColumn("other_cell", explode(sequence("cell", "last_cell")))
        .join(other_roots, ["space", "other_cell"])
        .filter(
            distance - expr("radius + other_radius")
            <= float(chord_distance(min_cosine)) + TOLERANCE
        )
        .select("space", "cell", "other_cell")
    )
    return (
        candidate_pairs.join(trees.select("space", "cell", "tree"), ["space", "cell"])
        .join(
            trees.selectExpr("space", "cell AS other_cell", "tree AS other"),
            ["space", "other_cell"],
        )
        .selectExpr("tree", "if(cell = other_cell, NULL, other) AS other")
    )


def _traverse_tree_pairs(
    batches: Iterator[pa.RecordBatch], min_cosine: float
) -> Iterator[pa.RecordBatch]:
    """Yield each matched point's match count (`reached`) and component `root`, per tree pair."""
    for batch in batches:
        for tree, other_tree in zip(batch["tree"], batch["other"]):
            left = CoverTree(struct_to_arrays(tree))
            right = (
                CoverTree(struct_to_arrays(other_tree)) if other_tree.is_valid else left
            )
            left_nodes, right_nodes = map(
                np.concatenate, zip(*find_linked_node_pairs(left, right, min_cosine))
            )
            ids, right_offset = left.nodes["ids"], 0
            sides = [(left, 0, left_nodes, right.node_weights[right_nodes])]
            if right is not left:
                ids, right_offset = np.concatenate([ids, right.nodes["ids"]]), len(ids)
                sides.append(
                    (right, right_offset, right_nodes, left.node_weights[left_nodes])
                )

            match_counts = np.zeros(len(ids), np.int64)
            edges = [
                (
                    left.nodes["centre"][left_nodes],
                    right_offset + right.nodes["centre"][right_nodes],
                )
            ]
            for side, offset, nodes, match_weights in sides:
                node_match_counts = np.bincount(nodes, match_weights).astype(np.int64)
                point_indices, owner_nodes = side.points_of(
                    np.flatnonzero(node_match_counts)
                )
                np.add.at(
                    match_counts, offset + point_indices, node_match_counts[owner_nodes]
                )
                # All points under a matched node share a neighbour, so they are in one component.
                edges.append(
                    (offset + point_indices, offset + side.nodes["centre"][owner_nodes])
                )
            roots = _find_component_roots(len(ids), *map(np.concatenate, zip(*edges)))
            has_match = match_counts > 0
            yield pa.record_batch(
                {
                    "node": ids[has_match],
                    "reached": match_counts[has_match],
                    "root": ids[roots[has_match]],
                }
            )


def _find_component_roots(
    num_points: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the smallest index in each point's component, using hooking and pointer jumping."""
    roots = np.arange(num_points)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        is_unmerged = roots[src] != roots[dst]
        src = roots[src[is_unmerged]]
        dst = roots[dst[is_unmerged]]
    return roots

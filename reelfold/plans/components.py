"""Connected components by iterative graph contraction.

Based on Boegeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020). Nodes
are reordered by a reseeded hash in every iteration, so even a long chain shrinks by a constant
factor and the iteration count grows with the logarithm of the graph size, not with its diameter.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from reelfold.plans.joins import skew_join
from reelfold.plans.scratch import loop_scratch, materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return `(node, label)` for each node of the undirected graph `edges (a, b)`.

    Two nodes share a label if and only if they are connected; labels are otherwise arbitrary.
    `edges` is read several times, so it should be materialized.
    """
    label_history: list[DataFrame] = []
    with loop_scratch(edges.sparkSession) as keep_only:
        while not label_history or not edges.isEmpty():
            labels = materialize(_merge_neighbours(edges, seed=len(label_history)))
            label_history.append(labels)
            edges = materialize(_contract_edges(edges, labels))
            keep_only(edges, *label_history)

    resolved = label_history.pop()
    for labels in reversed(label_history):
        final_labels = resolved.selectExpr("node AS label", "label AS final")
        resolved = skew_join(labels, final_labels, "label", "left").selectExpr(
            "node", "coalesce(final, label) AS label"
        )
    return resolved


def _merge_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    """Follow min-hash neighbours for two hops and label each node with the lower-hashing hop."""
    directed_edges = edges.selectExpr("stack(2, a, b, b, a) AS (node, neighbour)")
    first_hop = materialize(
        directed_edges.groupBy("node").agg(
            expr(f"min_by(neighbour, xxhash64({seed}, neighbour)) AS near")
        )
    )
    second_hop = first_hop.selectExpr("node AS near", "near AS far")
    return skew_join(first_hop, second_hop, "near").selectExpr(
        "node",
        f"if(xxhash64({seed}, near) < xxhash64({seed}, far), near, far) AS label",
    )


def _contract_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Replace edge endpoints with their labels, dropping self-loops and duplicate edges."""
    relabelled = edges
    for endpoint in ("a", "b"):
        endpoint_labels = labels.selectExpr(
            f"node AS {endpoint}", f"label AS {endpoint}_label"
        )
        relabelled = skew_join(relabelled, endpoint_labels, endpoint, sample_from=edges)
    return (
        relabelled.filter("a_label != b_label")
        .selectExpr("least(a_label, b_label) AS a", "greatest(a_label, b_label) AS b")
        .distinct()
    )

"""Community detection on the credit graph by bipartite modularity maximization.

Modularity is the fraction of edges within communities minus the fraction expected under a random
null model (Barber, 2007). Two steps increase it. Label propagation assigns each film its best
community given the person labels, then each person given the film labels; nodes on one side are
independent, so they are updated in parallel. Merging then moves small communities into the
neighbor with the highest gain. The null model term stops a high-degree person from collapsing
the whole graph into one community.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, xxhash64

from reelfold.operators.graph import CreditGraph, assign_group_ids
from reelfold.plans.frames import union_all
from reelfold.plans.joins import repeated_join, skew_join
from reelfold.plans.scratch import loop_scratch, materialize

EdgeJoin = Callable[[DataFrame], DataFrame]


class CommunityResult(NamedTuple):
    """Assignments as `members (id, community, people, films, films_inside)`, and the modularity."""

    members: DataFrame
    modularity: float


def find_communities(graph: CreditGraph, min_gain: float = 0.02) -> CommunityResult:
    """Assign each person to one community, identified by its smallest person id.

    `films_inside` counts the person's films in the same community. Merging continues while each
    level improves modularity (which is at most 1) by at least `min_gain`.
    """
    edges = graph.edges
    for side in ("person", "film"):
        degrees = graph.edges.groupBy(side).agg(count("*").alias(f"{side}_degree"))
        edges = skew_join(edges, degrees, side, sample_from=graph.edges)
    edges = materialize(edges)
    num_edges = max(1, edges.count())

    with (
        repeated_join(edges, "person") as join_on_person,
        repeated_join(edges, "film") as join_on_film,
        loop_scratch(edges.sparkSession) as retain_only,
    ):

        def propagate_labels(person_labels: DataFrame) -> tuple[DataFrame, DataFrame]:
            film_labels = _assign_communities(
                join_on_person, person_labels, "film", num_edges
            )
            return (
                _assign_communities(join_on_film, film_labels, "person", num_edges),
                film_labels,
            )

        # Seed labels from ids, not node numbers, so results do not depend on input partitioning.
        person_degrees = edges.selectExpr(
            "person", "person_degree AS degree"
        ).distinct()
        person_labels, _ = propagate_labels(
            person_degrees.join(graph.people, "person").withColumn(
                "label", xxhash64("id")
            )
        )
        person_labels, film_labels = propagate_labels(person_labels)
        volumes = _compute_community_volumes(person_labels, film_labels)
        modularity = _compute_modularity(volumes, num_edges)
        best_labels = person_labels
        while True:
            merges = _find_community_merges(
                join_on_person, person_labels, film_labels, volumes, num_edges
            )
            merged = skew_join(person_labels, merges, "label", "left")
            person_labels, film_labels = propagate_labels(
                merged.withColumn("label", coalesce("target", "label"))
            )
            volumes = _compute_community_volumes(person_labels, film_labels)
            gain = _compute_modularity(volumes, num_edges) - modularity
            if gain > 0:
                best_labels, modularity = person_labels, modularity + gain
            retain_only(best_labels, person_labels, film_labels, volumes)
            if gain <= 0 or gain < min_gain:
                break

    assignments = best_labels.selectExpr(
        "person", "label", "degree AS films", "inside AS films_inside"
    )
    members = assign_group_ids(graph.people, assignments, "community").fillna(0)
    columns = ["id", "community", "people", "films", "films_inside"]
    return CommunityResult(members.select(*columns), modularity)


def _assign_communities(
    join_edges: EdgeJoin, fixed_labels: DataFrame, side: str, num_edges: int
) -> DataFrame:
    """Assign each `side` node the label that maximizes modularity, holding the other side fixed."""
    volumes = fixed_labels.groupBy("label").agg(F.sum("degree").alias("volume"))
    label_counts = (
        join_edges(
            fixed_labels.select("film" if side == "person" else "person", "label")
        )
        .groupBy(side, col(f"{side}_degree").alias("degree"), "label")
        .agg(count("*").alias("inside"))
    )
    candidate_expr = f"struct(inside - degree * (volume / {num_edges}), label, inside)"
    candidates_by_node = skew_join(
        label_counts, volumes, "label", sample_from=fixed_labels
    ).groupBy(side, "degree")
    best_labels = candidates_by_node.agg(expr(f"max({candidate_expr}) AS best"))
    return materialize(best_labels.select(side, "degree", "best.label", "best.inside"))


def _compute_community_volumes(
    person_labels: DataFrame, film_labels: DataFrame
) -> DataFrame:
    """Sum the person degrees, film degrees and internal edges of each community."""
    sides = [
        person_labels.selectExpr("label", "degree AS own", "inside"),
        film_labels.select("label", "degree"),
    ]
    sum_columns = {"of_people": "own", "of_films": "degree", "inside": "inside"}
    agg_exprs = [
        expr(f"double(nvl(sum({column}), 0)) AS {alias}")
        for alias, column in sum_columns.items()
    ]
    return materialize(union_all(sides).groupBy("label").agg(*agg_exprs))


def _compute_modularity(volumes: DataFrame, num_edges: int) -> float:
    modularity_expr = expr(
        f"nvl(sum(inside - of_people * of_films / {num_edges}), 0) / {num_edges}"
    )
    return volumes.agg(modularity_expr).first()[0]


def _find_community_merges(
    join_on_person: EdgeJoin,
    person_labels: DataFrame,
    film_labels: DataFrame,
    volumes: DataFrame,
    num_edges: int,
) -> DataFrame:
    """Return `(label, target)` merges. The target must be larger, which prevents label swaps."""
    cut_edges = skew_join(
        join_on_person(person_labels.selectExpr("person", "label AS near")).select(
            "film", "near"
        ),
        film_labels.selectExpr("film", "label AS far"),
        "film",
    ).filter("near != far")
    community_edges = (
        cut_edges.selectExpr("stack(2, near, far, far, near) AS (label, target)")
        .groupBy("label", "target")
        .count()
    )
    for join_key, alias in (("label", "a"), ("target", "b")):
        endpoint_volumes = volumes.selectExpr(
            f"label AS {join_key}", f"struct(of_people, of_films) AS {alias}"
        )
        community_edges = skew_join(
            community_edges,
            endpoint_volumes,
            join_key,
            sample_from=person_labels.withColumnRenamed("label", join_key),
        )
    candidate_expr = f"""struct(
        count - (a.of_people * b.of_films + a.of_films * b.of_people) / {num_edges} AS gain,
        target,
        a < b OR (a = b AND label < target) AS is_larger)"""
    best_candidates = community_edges.groupBy("label").agg(
        expr(f"max({candidate_expr}) AS best")
    )
    accepted = best_candidates.filter("best.gain > 0 AND best.is_larger")
    merges = materialize(accepted.select("label", "best.target"))
    next_hops = merges.selectExpr("label AS target", "target AS onward")
    chained_merges = skew_join(merges, next_hops, "target", "left")
    return chained_merges.selectExpr("label", "coalesce(onward, target) AS target")

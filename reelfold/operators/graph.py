"""Algorithms on the bipartite credit graph of people and films.

The person-to-person projection is never built. Every algorithm traverses person-film-person
edges, so its cost scales with the number of credits rather than quadratically with cast size.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit

from reelfold.operators.relations import keyed
from reelfold.plans.components import connected_components
from reelfold.plans.frames import run_concurrently, union_all
from reelfold.plans.joins import repeated_join, skew_join
from reelfold.plans.scratch import loop_scratch, materialize, new_scratch_dir
from reelfold.plans.sizes import with_size_stats
from reelfold.sources.tables import Catalog

# Number of iterations between checkpoints, which truncate the lineage.
CHECKPOINT_INTERVAL = 5


class CreditGraph(NamedTuple):
    """`people (id, person)` maps ids to node ids; `edges (person, film)` holds distinct credits.

    Numeric node ids are a fifth the size of the UUIDs that every iteration would otherwise shuffle.
    Person and film node ids never collide.
    """

    people: DataFrame
    edges: DataFrame


def build_credit_graph(catalog: Catalog) -> CreditGraph:
    """Build the graph from credits in any role whose person and film both exist."""
    node_id_exprs = {
        "person": "2 * monotonically_increasing_id() AS person",
        "film_work": "2 * monotonically_increasing_id() + 1 AS film",
    }
    nodes = run_concurrently(
        catalog.person.sparkSession,
        lambda table: materialize(
            catalog[table].selectExpr("id", node_id_exprs[table])
        ),
        node_id_exprs,
    )
    edges = credits = catalog.person_film_work.select("person_id", "film_work_id")
    for table, node_col in (("person", "person"), ("film_work", "film")):
        join_key = f"{table}_id"
        node_ids = keyed(nodes[table], table, node_col)
        edges = skew_join(edges, node_ids, join_key, sample_from=credits).drop(join_key)
    return CreditGraph(nodes["person"], materialize(edges.distinct()))


def find_collaboration_components(graph: CreditGraph) -> DataFrame:
    """Return each person's connected `component` (its smallest id) and its size in `people`."""
    components = connected_components(
        graph.edges.selectExpr("person AS a", "film AS b")
    )
    return assign_group_ids(
        graph.people, components.withColumnRenamed("node", "person"), "component"
    )


def assign_group_ids(people: DataFrame, labels: DataFrame, group_col: str) -> DataFrame:
    """Map `(person, label)` to `(id, <group_col>, people)`. Unlabeled people form singletons."""
    members = materialize(people.join(labels, "person", "left"))
    labeled = members.filter("label IS NOT NULL")
    groups = labeled.groupBy("label").agg(
        F.min("id").alias(group_col), count("*").alias("people")
    )
    singletons = members.filter("label IS NULL").selectExpr(
        "*", f"id AS {group_col}", "1L AS people"
    )
    return (
        skew_join(labeled, with_size_stats(groups), "label")
        .unionByName(singletons)
        .drop("person", "label")
    )


def compute_collaboration_distances(
    graph: CreditGraph, sources: DataFrame
) -> DataFrame:
    """Compute shortest distances, in films, from each `(request_id, id)` to every reachable person.

    Runs a breadth-first search for all requests at once, one level per job, until the frontier
    is empty.
    """
    spark = sources.sparkSession
    scratch_dir = new_scratch_dir(sources.sparkSession)
    key_columns = ["request_id", "person"]

    def checkpoint_level(level: DataFrame, distance: int) -> DataFrame:
        level.write.parquet(f"{scratch_dir}/distance={distance}")
        return spark.read.schema(level.schema).parquet(
            f"{scratch_dir}/distance={distance}"
        )

    distance = 0
    previous = frontier = checkpoint_level(
        sources.join(graph.people, "id").select(*key_columns), distance
    )
    with (
        repeated_join(graph.edges, "person") as join_on_person,
        repeated_join(graph.edges, "film") as join_on_film,
    ):
        while not frontier.isEmpty():
            films = join_on_person(frontier).select("request_id", "film").distinct()
            neighbors = join_on_film(films).select(*key_columns).distinct()
            # The graph is undirected, so any visited neighbor is in one of the last two levels.
            unvisited = neighbors.join(
                previous.unionByName(frontier), key_columns, "left_anti"
            )
            distance += 1
            previous, frontier = frontier, checkpoint_level(unvisited, distance)
    distances = spark.read.schema("request_id long, person long, distance int").parquet(
        scratch_dir
    )
    return distances.join(graph.people, "person").select("request_id", "id", "distance")


def compute_person_pagerank(
    graph: CreditGraph, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute the PageRank `score` and number of `films` for each person with a credit.

    Person scores depend only on the previous iteration's film scores, and vice versa. Each
    iteration therefore computes only the side that the final result needs, halving the work.
    """
    if iterations < 1:
        raise ValueError("PageRank needs at least one iteration.")
    degrees = {side: graph.edges.groupBy(side).count() for side in ("person", "film")}
    num_nodes = max(1, union_all(degrees.values()).count())
    source, target = ("film", "person") if iterations % 2 else ("person", "film")
    scores = degrees[source].withColumn("score", lit(1 / num_nodes))
    score_expr = expr(
        f"{(1 - damping) / num_nodes!r}D + {damping!r}D * sum(share) AS score"
    )
    with (
        repeated_join(graph.edges, "person") as join_on_person,
        repeated_join(graph.edges, "film") as join_on_film,
        loop_scratch(graph.edges.sparkSession) as retain_only,
    ):
        edge_joins = {"person": join_on_person, "film": join_on_film}
        for iteration in range(1, iterations + 1):
            messages = edge_joins[source](
                scores.selectExpr(source, "score / count AS share")
            )
            # A node gets one message per edge, so counting them gives its degree without a join.
            scores = messages.groupBy(target).agg(score_expr, count("*").alias("count"))
            source, target = target, source
            if iteration % CHECKPOINT_INTERVAL == 0 or iteration == iterations:
                scores = materialize(scores)
                retain_only(scores)
    return scores.join(graph.people, "person").selectExpr(
        "id", "count AS films", "score"
    )

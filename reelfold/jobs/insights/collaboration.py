"""Jobs that analyze collaboration between people based on film credits."""

from pyspark.sql import DataFrame, SparkSession

from reelfold.operators import graph, pairs
from reelfold.operators.communities import find_communities
from reelfold.sources.output import Output
from reelfold.sources.tables import read_catalog, read_requests


def frequent_collaborators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find director-actor pairs who have made at least two films together."""
    return pairs.find_frequent_collaborators(read_catalog(spark, data_dir))


def similar_cast_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of films with nearly identical cast and crew, such as sequels and duplicates."""
    return pairs.find_similar_cast_films(read_catalog(spark, data_dir))


def collaboration_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of people linked through shared films."""
    return graph.find_collaboration_components(_read_credit_graph(spark, data_dir))


def collaboration_communities(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    min_gain: float = 0.02,
) -> DataFrame:
    """Detect communities of frequent collaborators and measure how much of their work is internal.

    Merging continues while a pass improves modularity by `min_gain`, or by any amount if it is 0.
    """
    communities = find_communities(_read_credit_graph(spark, data_dir), min_gain)
    Output(spark, out_dir).report({"modularity": communities.modularity})
    return communities.members


def collaboration_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each person's degrees of separation from each requested person."""
    source_vertices = read_requests(spark, data_dir, "distance").selectExpr(
        "request_id", "target_id AS id"
    )
    return graph.compute_collaboration_distances(
        _read_credit_graph(spark, data_dir), source_vertices
    )


def person_rank(spark: SparkSession, data_dir: str, iterations: int = 20) -> DataFrame:
    """Compute each person's PageRank in the credit graph, for use as a ranking signal."""
    return graph.compute_person_pagerank(
        _read_credit_graph(spark, data_dir), iterations
    )


def _read_credit_graph(spark: SparkSession, data_dir: str) -> graph.CreditGraph:
    return graph.build_credit_graph(read_catalog(spark, data_dir))

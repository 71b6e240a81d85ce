"""Deduplication of link and person records."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, expr, struct

from reelfold.operators.relations import films_linked_to, keyed
from reelfold.plans.components import connected_components
from reelfold.plans.joins import skew_join
from reelfold.plans.scratch import materialize
from reelfold.plans.sizes import with_size_stats
from reelfold.sources.tables import Catalog


class PersonMergeResult(NamedTuple):
    """The merged person and credit tables, and the ids of films whose credits were reassigned."""

    persons: DataFrame
    credits: DataFrame
    film_ids: DataFrame


def remove_duplicate_links(links: DataFrame) -> DataFrame:
    """Keep the oldest link per natural key, with the number of dropped duplicates in `removed`."""
    key_columns = [name for name in links.columns if name not in ("id", "created")]
    deduplicated = links.groupBy(*key_columns).agg(
        F.min(struct("created", "id")).alias("oldest"), expr("count(*) - 1 AS removed")
    )
    return deduplicated.select("*", "oldest.*").select(*links.columns, "removed")


def find_duplicate_persons(catalog: Catalog) -> DataFrame:
    """Return `(id, survivor_id, group_size)` for each person record in a duplicate group.

    Two records match if their names are equal after normalizing case and spaces and they are
    credited on the same film. Matches are transitive. The oldest record is the survivor.
    """
    normalized_name_expr = "trim(regexp_replace(lower(full_name), ' +', ' ')) AS name"
    names = keyed(catalog.person, "person", normalized_name_expr).filter("name != ''")
    duplicate_names = with_size_stats(
        names.groupBy("name").count().filter("count > 1").select("name")
    )
    candidates = with_size_stats(skew_join(names, duplicate_names, "name", "left_semi"))
    credits = catalog.person_film_work.select("film_work_id", "person_id")
    candidate_credits = materialize(skew_join(credits, candidates, "person_id"))
    # Link each candidate to the smallest id for its film and name, to avoid generating all pairs.
    representatives = (
        candidate_credits.groupBy("film_work_id", "name")
        .agg(F.min("person_id").alias("a"), F.max("person_id").alias("last"))
        .filter("a != last")
    )
    edges = skew_join(
        candidate_credits, with_size_stats(representatives), ["film_work_id", "name"]
    ).filter("a != person_id")
    components = connected_components(
        materialize(edges.selectExpr("a", "person_id AS b").distinct())
    )
    members = materialize(
        components.withColumnRenamed("node", "id").join(
            catalog.person.select("id", "created"), "id"
        )
    )
    survivors = members.groupBy("label").agg(
        expr("min(struct(created, id)).id AS survivor_id"),
        count("*").alias("group_size"),
    )
    return skew_join(members, survivors, "label").select(
        "id", "survivor_id", "group_size"
    )


def merge_persons(catalog: Catalog, duplicate_groups: DataFrame) -> PersonMergeResult:
    """Drop the duplicates in `(id, survivor_id)` and reassign their credits to the survivor."""
    duplicates = duplicate_groups.filter("id != survivor_id")
    original_credits = catalog.person_film_work
    joined = skew_join(
        original_credits,
        keyed(duplicates, "person", "survivor_id"),
        "person_id",
        "left",
    )
    credits = joined.withColumn("person_id", coalesce("survivor_id", "person_id"))
    return PersonMergeResult(
        persons=catalog.person.join(duplicates, "id", "left_anti"),
        credits=credits.select(*original_credits.columns),
        film_ids=films_linked_to(catalog, "person", duplicates),
    )

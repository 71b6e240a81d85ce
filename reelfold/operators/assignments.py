"""Bulk-replace film genres by genre name."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, explode, expr, lit, struct

from reelfold.functions.values import derived_uuid, labels_where
from reelfold.operators.edits import accepted
from reelfold.operators.relations import keyed
from reelfold.plans.frames import union_all
from reelfold.plans.joins import flag_matches, skew_join
from reelfold.plans.scratch import materialize
from reelfold.sources.tables import Catalog


class GenreAssignmentResult(NamedTuple):
    """The updated genre `links` with an `added` flag, rejected assignments and assigned film ids."""

    links: DataFrame
    rejected: DataFrame
    film_ids: DataFrame


def set_film_genres(catalog: Catalog, assignments: DataFrame) -> GenreAssignmentResult:
    """Replace films' genres by name, from `(seq, submitted, film_work_id, genres)` rows.

    An assignment is rejected if its film is unknown or a name does not match exactly one genre.
    The latest valid assignment for each film is applied. Retained links keep their ids.
    """
    validated = materialize(_resolve_genres(catalog, assignments))
    latest = (
        accepted(validated)
        .groupBy("film_work_id")
        .agg(F.max(struct("seq", "submitted", "genre_ids")).alias("last"))
        .select("film_work_id", "last.*")
    )
    existing_links = catalog.genre_film_work
    joined = skew_join(
        existing_links,
        latest.select("film_work_id", "genre_ids"),
        "film_work_id",
        "left",
    )
    retained_links = joined.filter(
        "genre_ids IS NULL OR array_contains(genre_ids, genre_id)"
    )
    join_keys = ["film_work_id", "genre_id"]
    new_links = (
        latest.withColumn("genre_id", explode("genre_ids"))
        .join(
            retained_links.filter("genre_ids IS NOT NULL")
            .select(*join_keys)
            .distinct(),
            join_keys,
            "left_anti",
        )
        .select(
            derived_uuid("seq", *join_keys).alias("id"),
            *join_keys,
            col("submitted").alias("created")
        )
    )
    links = union_all(
        df.select(*existing_links.columns, lit(is_new).alias("added"))
        for df, is_new in ((retained_links, False), (new_links, True))
    )
    rejected = validated.filter("size(reasons) > 0").select(
        "seq", "film_work_id", "reasons"
    )
    return GenreAssignmentResult(
        links, rejected, latest.selectExpr("film_work_id AS id")
    )


def _resolve_genres(catalog: Catalog, assignments: DataFrame) -> DataFrame:
    """Return one row per distinct assignment, with its `genre_ids` and rejection `reasons`."""
    genre_lookup = catalog.genre.groupBy("name").agg(
        count("*").alias("namesakes"), F.min("id").alias("genre_id")
    )
    assignment_keys = ["seq", "submitted", "film_work_id"]
    exploded = assignments.selectExpr(
        *assignment_keys,
        "genres IS NULL AS no_list",
        "posexplode_outer(genres) AS (item, name)"
    )
    resolved = (
        skew_join(exploded, genre_lookup, "name", "left")
        .groupBy(*assignment_keys, "no_list")
        .agg(
            collect_set("genre_id").alias("genre_ids"),
            expr("any(item IS NOT NULL AND namesakes IS NULL) AS has_unknown"),
            expr("any(namesakes > 1) AS has_ambiguous"),
        )
    )
    films = keyed(catalog.film_work, "film_work")
    flagged = flag_matches(resolved, films, "has_film", sample_from=assignments)
    error_conditions = {
        "id:unknown": ~col("has_film"),
        "genres:missing": col("no_list"),
        "genres:unknown": col("has_unknown"),
        "genres:ambiguous": col("has_ambiguous"),
    }
    return flagged.select(
        *assignment_keys, "genre_ids", labels_where(error_conditions).alias("reasons")
    )

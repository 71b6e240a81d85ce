"""Catalog summary statistics per person, per genre and per word."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    lower,
    xxhash64,
)

from reelfold.functions.analysis import words
from reelfold.functions.values import or_empty
from reelfold.operators.quality import VALID_RATING_CONDITION
from reelfold.operators.relations import keyed, labels
from reelfold.plans.joins import skew_join
from reelfold.plans.ordering import preceding_sum, top_k
from reelfold.plans.scratch import materialize
from reelfold.plans.sizes import with_size_stats
from reelfold.schemas import ROLES
from reelfold.sources.tables import Catalog

ROLE_COUNT_COLUMNS = {"directed": "director", "acted": "actor", "wrote": "writer"}

_VALID_RATING_EXPR = f"if({VALID_RATING_CONDITION}, rating, NULL) AS rating"


def summarize_persons(catalog: Catalog, num_top_films: int = 5) -> DataFrame:
    """Return each person's film counts (total and by role), mean rating and top-rated films."""
    credits = catalog.person_film_work.select("person_id", "film_work_id", "role")
    person_films = materialize(
        skew_join(
            credits,
            keyed(catalog.film_work, "film_work", _VALID_RATING_EXPR),
            "film_work_id",
        )
        .groupBy(expr("person_id AS id"), "film_work_id", "rating")
        .agg(
            *[
                expr(f"any(role = '{role}') AS {name}")
                for name, role in ROLE_COUNT_COLUMNS.items()
            ]
        )
    )
    totals = person_films.groupBy("id").agg(
        count("*").alias("films"),
        *[count_if(name).alias(name) for name in ROLE_COUNT_COLUMNS],
        avg("rating").alias("mean_rating"),
    )
    rated_films = person_films.filter("rating IS NOT NULL")
    top_films = (
        top_k(rated_films, ["id"], [desc("rating"), "film_work_id"], num_top_films)
        .groupBy("id")
        .agg(
            expr(
                "sort_array(collect_list(struct(rank, film_work_id))).film_work_id AS best"
            )
        )
    )
    count_cols = ["films", *ROLE_COUNT_COLUMNS]
    return (
        catalog.person.join(totals, "id", "left")
        .join(top_films, "id", "left")
        .select(
            "id",
            "full_name",
            *count_cols,
            "mean_rating",
            or_empty("best").alias("known_for"),
        )
        .fillna(0, count_cols)
    )


def summarize_genres(catalog: Catalog) -> DataFrame:
    """Return the film count, mean and exact median rating, and top film per genre and film type.

    All metrics come from a rating histogram, so no task has to process all of a genre's films.
    """
    group_cols = ["genre_id", "type"]
    links = catalog.genre_film_work.select("film_work_id", "genre_id").distinct()
    histogram = materialize(
        links.join(
            keyed(catalog.film_work, "film_work", "type", _VALID_RATING_EXPR),
            "film_work_id",
        )
        .groupBy(*group_cols, "rating")
        .agg(count("*").alias("tied"), F.min("film_work_id").alias("first_id"))
    )
    totals = with_size_stats(
        histogram.groupBy(*group_cols).agg(
            expr("sum(tied) AS films"),
            expr("sum(if(rating IS NULL, 0, tied)) AS rated"),
            expr("sum(rating * tied) AS rating_sum"),
            expr("max_by(first_id, rating) AS best_film_id"),
        )
    )
    bins = histogram.filter("rating IS NOT NULL").select(*group_cols, "rating", "tied")
    cumulative_bins = preceding_sum(bins, group_cols, ["rating"], below=col("tied"))
    medians = (
        skew_join(
            cumulative_bins,
            totals.select(*group_cols, "rated"),
            group_cols,
            sample_from=bins,
        )
        .filter("2 * below <= rated AND rated <= 2 * (below + tied)")
        .groupBy(*group_cols)
        .agg(avg("rating").alias("median_rating"))
    )
    summary = totals.join(medians, group_cols, "left").join(
        labels(catalog, "genre"), "genre_id"
    )
    return summary.selectExpr(
        *group_cols,
        "name",
        "films",
        "rated",
        "try_divide(rating_sum, rated) AS mean_rating",
        "median_rating",
        "best_film_id",
    )


def estimate_people_per_genre(catalog: Catalog, precision_bits: int = 15) -> DataFrame:
    """Estimate the number of distinct people per genre and role using HyperLogLog sketches.

    The standard error is about `2 ** (-precision_bits / 2)`: 0.6% by default.
    """
    credits = catalog.person_film_work.select("film_work_id", "person_id", "role")
    links = catalog.genre_film_work.select("film_work_id", "genre_id").distinct()
    approx_people = hll_sketch_estimate(hll_sketch_agg("person", precision_bits))
    valid_credits = credits.filter(col("role").isin(*ROLES))
    hashed_credits = valid_credits.select(
        "film_work_id", "role", xxhash64("person_id").alias("person")
    )
    estimates = (
        skew_join(hashed_credits, links, "film_work_id")
        .groupBy("genre_id", "role")
        .agg(approx_people.alias("people"))
    )
    with_genre_names = estimates.join(labels(catalog, "genre"), "genre_id")
    return with_genre_names.select("genre_id", "role", "name", "people")


def find_frequent_words(
    documents: DataFrame, field: str, min_share: float = 0.002
) -> DataFrame:
    """Return the lowercased words that make up at least `min_share` of all words in a field.

    With map-side aggregation, exact counts shuffle only one vocabulary per task. A mergeable
    sketch would save little, and would send every task's sketch to a single reducer.
    """
    tokens = documents.select(explode(words(field)).alias("word"))
    word_counts = materialize(
        tokens.groupBy(lower("word").alias("word")).agg(count("*").alias("occurrences"))
    )
    (total,) = word_counts.agg(F.sum("occurrences")).first()
    return word_counts.filter(
        col("occurrences") >= min_share * (total or 0) * (1 - 1e-12)
    )

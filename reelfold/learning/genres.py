"""Predict a film's genre from its title and description using naive Bayes over stemmed terms.

The model is a table with one row per co-occurring term and genre, so the vocabulary is not capped.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    collect_list,
    concat_ws,
    desc,
    lit,
    struct,
)

from reelfold.functions.analysis import distinct_terms
from reelfold.learning.holdout import (
    FitResult,
    build_holdout_report,
    hit_rate,
    split_by_film,
)
from reelfold.operators.documents import genre_names
from reelfold.plans.joins import skew_join
from reelfold.plans.scratch import materialize
from reelfold.plans.sizes import repartition_if_needed
from reelfold.sources.tables import Catalog

SMOOTHING = 0.1


def suggest_genres(catalog: Catalog) -> FitResult:
    """Predict `(id, split, genre)` for every film. The baseline predicts the most common genre."""
    text = concat_ws(" ", "title", "description")
    films = materialize(
        repartition_if_needed(catalog.film_work, "id")
        .select("id", distinct_terms(text).alias("terms"))
        .join(genre_names(catalog), "id", "left")
        .withColumn("split", split_by_film("id", "genres IS NOT NULL"))
    )
    train = films.filter("split = 'train'")
    most_common_genre = None
    predictions = films.withColumn("genre", lit(None).cast("string"))
    if not train.isEmpty():
        most_common_genre, predictions = _fit_and_predict(train, films)
    report = build_holdout_report(
        predictions,
        "accuracy",
        model=hit_rate(array_contains("genres", col("genre"))),
        baseline=hit_rate(
            array_contains("genres", lit(most_common_genre).cast("string"))
        ),
    )
    return FitResult(predictions.select("id", "split", "genre"), report)


def _fit_and_predict(train: DataFrame, films: DataFrame) -> tuple[str, DataFrame]:
    # A multi-genre film yields one example per genre, with its weight split evenly among them.
    examples = train.selectExpr(
        "terms", "explode(genres) AS name", "1 / size(genres) AS weight"
    )
    genre_stats = materialize(
        examples.groupBy("name").agg(
            F.expr(f"{_deterministic_sum('weight')} AS films"),
            F.expr(f"{_deterministic_sum('weight * size(terms)')} AS uses"),
        )
    )
    (most_common_genre,) = (
        genre_stats.orderBy(desc("films"), "name").select("name").first()
    )
    term_gains = materialize(
        examples.selectExpr("explode(terms) AS term", "name", "weight")
        .groupBy("term", "name")
        .agg(F.expr(f"ln(1 + {_deterministic_sum('weight')} / {SMOOTHING}) AS gain"))
        .groupBy("term")
        .agg(collect_list(struct("name", "gain")).alias("gains"))
    )
    matched_terms = skew_join(
        films.selectExpr("id", "explode(terms) AS term"), term_gains, "term"
    )

    # Each in-vocabulary term contributes the log probability of an unseen term, plus a gain in the
    # genres where it was observed. So only genres that share a term with a film need to be scored.
    unseen_log_prob = f"ln({SMOOTHING} / (uses + {SMOOTHING}D * {term_gains.count()}))"
    genre_gains = (
        matched_terms.selectExpr("id", "posexplode(gains) AS (place, found)")
        .groupBy("id", "found.name")
        .agg(
            F.expr(f"{_deterministic_sum('found.gain')} AS gain"),
            F.expr("count_if(place = 0) AS firsts"),
        )
        .withColumn("known_terms", F.expr("sum(firsts) OVER (PARTITION BY id)"))
    )
    top_genres = (
        skew_join(genre_gains, genre_stats, "name")
        .groupBy("id")
        .agg(
            F.expr(
                f"max((ln(films) + known_terms * {unseen_log_prob} + gain, name)).name AS genre"
            )
        )
    )
    predictions = (
        films.drop("terms")
        .join(top_genres, "id", "left")
        .fillna({"genre": most_common_genre})
    )
    return most_common_genre, materialize(predictions)


def _deterministic_sum(expr: str) -> str:
    """Build a SQL sum that is independent of row order, so ties always break the same way."""
    return f"double(sum(CAST({expr} AS DECIMAL(18, 9))))"

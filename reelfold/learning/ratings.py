"""Predict a film's rating from its type and genres, adjusted for cast and crew effects."""

from pyspark.ml import Pipeline
from pyspark.ml.feature import HashingTF
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_set,
    count,
    expr,
    lit,
    sqrt,
    stddev_pop,
)

from reelfold.learning.holdout import FitResult, build_holdout_report, split_by_film
from reelfold.operators.quality import VALID_RATING_CONDITION
from reelfold.plans.joins import skew_join
from reelfold.plans.scratch import materialize
from reelfold.sources.tables import Catalog

# Genres and types are hashed into few enough features to solve the regression in one pass with the
# normal equations. Each is hashed twice, so one collision does not make two indistinguishable.
NUM_FEATURES = 1024
RIDGE_PENALTY = 0.01
# Shrink each person's effect towards zero by adding this many pseudo-films with zero residual.
PRIOR_FILMS = 5


def predict_ratings(catalog: Catalog) -> FitResult:
    """Predict `(id, split, predicted)` for every film. The baseline is the mean training rating."""
    genres = catalog.genre_film_work.groupBy(expr("film_work_id AS id")).agg(
        collect_set("genre_id").alias("genres")
    )
    films = materialize(
        catalog.film_work.join(genres, "id", "left")
        .withColumn("split", split_by_film("id", VALID_RATING_CONDITION))
        .selectExpr(
            "id",
            "split",
            "rating",
            "array_append(nvl(genres, array()), 'type:' || type) AS traits",
        )
        .withColumn(
            "traits", expr("traits || transform(traits, trait -> 'again:' || trait)")
        )
    )
    train = films.filter("split = 'train'")
    mean, stddev = train.agg(avg("rating"), stddev_pop("rating")).first()
    baseline = lit(mean).cast("double")
    if stddev:
        model = Pipeline(
            stages=[
                HashingTF(
                    inputCol="traits", outputCol="features", numFeatures=NUM_FEATURES
                ),
                LinearRegression(
                    labelCol="rating", regParam=RIDGE_PENALTY, solver="normal"
                ),
            ]
        ).fit(train)
        base_predictions = model.transform(films).select(
            "id", "split", "rating", "prediction"
        )
        predictions = _add_person_effects(
            materialize(base_predictions), catalog.person_film_work
        )
    else:
        predictions = films.withColumn("predicted", baseline)
    report = build_holdout_report(
        predictions, "rmse", _rmse(col("predicted")), _rmse(baseline)
    )
    return FitResult(predictions.select("id", "split", "predicted"), report)


def _add_person_effects(base_predictions: DataFrame, credits: DataFrame) -> DataFrame:
    """Add `predicted`: `prediction` adjusted by the residuals of the cast and crew's other films.

    There are too many people to use as regression features, so their effects are kept in a table.
    Effects are computed leave-one-out for training films; otherwise target leakage would inflate
    the fitted slope.
    """
    films = base_predictions.selectExpr(
        "*", "if(split = 'train', rating - prediction, NULL) AS surprise"
    )
    film_people = credits.selectExpr("film_work_id AS id", "person_id")
    credit_residuals = materialize(
        skew_join(film_people, films.select("id", "surprise"), "id").distinct()
    )
    person_stats = credit_residuals.groupBy("person_id").agg(
        expr("nvl(sum(surprise), 0) AS total"), count("surprise").alias("made")
    )
    person_effect = f"(total - nvl(surprise, 0)) / (made - int(surprise IS NOT NULL) + {PRIOR_FILMS})"
    mean_effect = expr(f"avg({person_effect}) AS record")
    film_effects = (
        skew_join(credit_residuals, person_stats, "person_id")
        .groupBy("id")
        .agg(mean_effect)
    )
    scored = materialize(films.join(film_effects, "id", "left").fillna({"record": 0.0}))
    (slope,) = scored.agg(expr("nvl(regr_slope(surprise, record), 0)")).first()
    adjusted_rating = f"prediction + {max(slope, 0.0)!r}D * record"
    return scored.withColumn(
        "predicted", expr(f"least(10D, greatest(0D, {adjusted_rating}))")
    )


def _rmse(predicted: Column) -> Column:
    return sqrt(avg(F.pow(predicted - col("rating"), 2)))

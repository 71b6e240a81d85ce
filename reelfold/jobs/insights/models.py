"""Jobs that train models on the catalog. Predictors write a test score and baseline to `report`."""

from pyspark.sql import DataFrame, SparkSession

from reelfold.learning import genres, ratings, roles, topics
from reelfold.learning.holdout import FitResult
from reelfold.sources.output import Output
from reelfold.sources.tables import read_catalog, read_table


def suggest_genres(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict each film's genre from its title and description, mainly for unlabeled films."""
    return _publish_report(
        genres.suggest_genres(read_catalog(spark, data_dir)), Output(spark, out_dir)
    )


def predict_ratings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict each film's rating from its type, genres and people, mainly for unrated films."""
    return _publish_report(
        ratings.predict_ratings(read_catalog(spark, data_dir)), Output(spark, out_dir)
    )


def predict_credit_roles(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict director, actor or writer for credits with no role, which documents would omit."""
    credits = read_table(spark, data_dir, "person_film_work")
    return _publish_report(roles.predict_credit_roles(credits), Output(spark, out_dir))


def description_topics(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    themes: int = 30,
    passes: int = 8,
) -> DataFrame:
    """Return each film's dominant topic, weight and top terms. Write the topic list to `themes`."""
    result = topics.description_topics(
        read_table(spark, data_dir, "film_work"), themes, passes
    )
    Output(spark, out_dir).publish("themes", result.themes)
    return result.films


def _publish_report(fit_result: FitResult, out: Output) -> DataFrame:
    out.report(fit_result.report)
    return fit_result.predictions

"""Jobs that build summary tables of people and genres."""

from pyspark.sql import DataFrame, SparkSession

from reelfold.operators import summaries
from reelfold.sources.tables import read_catalog


def person_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one record per person for a people index: films by role, mean rating, top 5 films."""
    return summaries.summarize_persons(read_catalog(spark, data_dir))


def genre_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the film count, mean and median rating, and top film per genre and film type."""
    return summaries.summarize_genres(read_catalog(spark, data_dir))


def approx_people_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct people per genre and role."""
    return summaries.estimate_people_per_genre(read_catalog(spark, data_dir))

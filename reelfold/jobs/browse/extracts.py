"""Full-catalogue extracts: snapshots, denormalized tables and film cards."""

from pyspark.sql import DataFrame, SparkSession

from reelfold.operators import documents, relations
from reelfold.operators.quality import count_nulls
from reelfold.plans.frames import union_all
from reelfold.schemas import CATALOG_TABLES
from reelfold.sources.output import Output
from reelfold.sources.snapshot import write_snapshot
from reelfold.sources.tables import (
    CatalogSource,
    read_catalog,
    read_table,
    scan_catalog,
)


def snapshot_catalog(
    spark: SparkSession, data_dir: str | CatalogSource, out_dir: str | None = None
) -> DataFrame:
    """Snapshot the catalogue from a directory or `jdbc:` URL, and count rows and nulls per column.

    The new version of `snapshot` can be used as the `data_dir` of later jobs. Nothing is copied if
    a column is missing or has the wrong type.
    """
    snapshot_dir = Output(spark, out_dir).new_version("snapshot")
    snapshot = write_snapshot(scan_catalog(spark, data_dir), snapshot_dir)
    return union_all(count_nulls(snapshot[name], name) for name in CATALOG_TABLES)


def film_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the public card for every film, with one name per genre link and per credit."""
    return documents.film_cards(read_catalog(spark, data_dir))


def film_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join films, credits and people into a flat table, including films without credits."""
    return relations.film_credits(read_catalog(spark, data_dir))


def film_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join films, genre links and genres into a flat table, including films without genres."""
    return relations.film_genres(read_catalog(spark, data_dir))


def person_filmography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the films and roles of every person referenced by a change notice."""
    notices_df = read_table(spark, data_dir, "change_notices").filter("feed = 'person'")
    catalog = read_catalog(spark, data_dir)
    return relations.linked_rows(
        catalog, "person_film_work", "person", notices_df
    ).selectExpr(
        "id AS credit_id", "person_id", "full_name", "film_work_id", "title", "role"
    )


def linked_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the genre links of every film in a change notice, as listed on its edit page."""
    notices_df = read_table(spark, data_dir, "change_notices").filter(
        "feed = 'film_work'"
    )
    catalog = read_catalog(spark, data_dir)
    return relations.linked_rows(
        catalog, "genre_film_work", "film_work", notices_df
    ).selectExpr("id AS link_id", "film_work_id", "title", "genre_id", "name")

"""Bulk edit jobs for the catalog.

Each job leaves its input unchanged and writes the updated tables, along with the `rejected` edits
and the `affected_films` that `sync_affected` uses to update the index.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from reelfold.operators import assignments, cascade, duplicates
from reelfold.operators.changes import find_stale_film_ids
from reelfold.operators.edits import EditedTable, apply_edits, relinked_films
from reelfold.plans.frames import run_concurrently, union_all
from reelfold.schemas import CATALOG_TABLES, LINK_TABLES
from reelfold.sources.output import Output
from reelfold.sources.tables import read_catalog, read_table

_LINK_COLUMNS = ("id", "film_work_id", "other_id", "role", "created")


def apply_film_edits(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply the valid inserts, updates and deletes in the edit log and return the film table."""
    edited = _apply_table_edits(spark, data_dir, ["film_work"])
    return _publish_edits(
        edited, edited["film_work"].change.touched, Output(spark, out_dir)
    )["film_work"]


def apply_name_edits(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply the valid genre and person edits and return the union of both tables."""
    edited = _apply_table_edits(spark, data_dir, ["genre", "person"])
    changed_ids = {name: result.change.touched for name, result in edited.items()}
    film_ids = find_stale_film_ids(read_catalog(spark, data_dir), changed_ids)
    published = _publish_edits(edited, film_ids, Output(spark, out_dir))
    names_df = union_all(
        published[name]
        .withColumnRenamed("full_name", "name")
        .withColumn("entity", lit(name))
        for name in edited
    )
    return names_df.select("entity", "id", "name", "description", "created", "modified")


def apply_link_edits(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply link edits and return both link tables. Links to missing rows are rejected."""
    edited = _apply_table_edits(spark, data_dir, LINK_TABLES)
    film_ids = union_all(
        relinked_films(read_table(spark, data_dir, name), edited[name].accepted)
        for name in LINK_TABLES
    )
    published = _publish_edits(edited, film_ids.distinct(), Output(spark, out_dir))
    return _union_link_tables(published, "entity").select("entity", *_LINK_COLUMNS)


def set_film_genres(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Replace film genres by name and return the genre links. New links have a null `stored_id`."""
    genre_updates = (
        read_table(spark, data_dir, "catalog_edits")
        .filter(
            "entity = 'film_work' AND op = 'update' AND array_contains(set_fields, 'genres')"
        )
        .selectExpr("seq", "submitted", "target_id AS film_work_id", "genres")
    )
    result = assignments.set_film_genres(read_catalog(spark, data_dir), genre_updates)
    published = Output(spark, out_dir).publish_all(
        {
            "genre_film_work": result.links,
            "rejected": result.rejected,
            "affected_films": result.film_ids,
        }
    )
    return published["genre_film_work"].selectExpr(
        "film_work_id", "genre_id", "if(added, NULL, id) AS stored_id", "created"
    )


def delete_cascade(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply the deletes in the edit log, cascading to link tables. Return the deleted rows."""
    deletes = cascade.get_delete_requests(read_table(spark, data_dir, "catalog_edits"))
    deletion = cascade.delete_cascade(read_catalog(spark, data_dir), deletes)
    tables = {name: deletion.remaining[name] for name in CATALOG_TABLES}
    Output(spark, out_dir).publish_all({**tables, "affected_films": deletion.film_ids})
    return deletion.removed


def remove_duplicate_links(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate both link tables. `removed` counts the duplicates dropped for each link."""
    deduplicated = {
        name: duplicates.remove_duplicate_links(read_table(spark, data_dir, name))
        for name in LINK_TABLES
    }
    published = Output(spark, out_dir).publish_all(deduplicated)
    return _union_link_tables(published, "table_name").select(
        "table_name", *_LINK_COLUMNS, "removed"
    )


def merge_duplicate_persons(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge duplicate persons into their oldest record and return the duplicate groups."""
    out = Output(spark, out_dir)
    catalog = read_catalog(spark, data_dir)
    duplicate_groups = out.publish(
        "duplicates", duplicates.find_duplicate_persons(catalog)
    )
    merged = duplicates.merge_persons(catalog, duplicate_groups)
    tables = {"person": merged.persons, "person_film_work": merged.credits}
    out.publish_all({**tables, "affected_films": merged.film_ids})
    return duplicate_groups


def _apply_table_edits(
    spark: SparkSession, data_dir: str, tables: Iterable[str]
) -> dict[str, EditedTable]:
    catalog = read_catalog(spark, data_dir)
    edits = read_table(spark, data_dir, "catalog_edits")
    return run_concurrently(
        spark, lambda table: apply_edits(catalog, edits, table), tables
    )


def _publish_edits(
    edited: dict[str, EditedTable], film_ids: DataFrame, out: Output
) -> dict[str, DataFrame]:
    tables = {name: result.table for name, result in edited.items()}
    rejected = union_all(result.rejected for result in edited.values())
    return out.publish_all({**tables, "rejected": rejected, "affected_films": film_ids})


def _union_link_tables(tables: dict[str, DataFrame], name_column: str) -> DataFrame:
    return union_all(
        tables[name].selectExpr(
            "*", f"{entity}_id AS other_id", f"'{name}' AS {name_column}"
        )
        for name, entity in LINK_TABLES.items()
    )

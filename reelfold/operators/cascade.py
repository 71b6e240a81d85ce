"""Bulk-delete catalog rows, cascading to the links that reference them."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from reelfold.operators.relations import keyed
from reelfold.plans.frames import union_all
from reelfold.plans.scratch import materialize
from reelfold.plans.screens import matching_any, with_keys, without_keys
from reelfold.plans.sizes import with_size_stats
from reelfold.schemas import CATALOG_TABLES, FEEDS, LINK_TABLES
from reelfold.sources.tables import Catalog


class DeletionResult(NamedTuple):
    """The remaining catalog, the `removed` rows with their cause, and the affected film ids."""

    remaining: Catalog
    removed: DataFrame
    film_ids: DataFrame


def get_delete_requests(edits: DataFrame) -> DataFrame:
    """Return the `(table_name, id)` of each delete in an edit log."""
    return edits.filter("op = 'delete'").selectExpr(
        "entity AS table_name", "target_id AS id"
    )


def delete_cascade(catalog: Catalog, deletes: DataFrame) -> DeletionResult:
    """Delete the rows identified by `(table_name, id)`, and every link that references them.

    Deleting a row that does not exist is a no-op, even if links reference its id.
    """
    delete_keys = with_size_stats(deletes.select("table_name", "id").distinct())
    deleted_entities = materialize(
        union_all(
            with_keys(catalog[table], _get_table_ids(table, delete_keys)).selectExpr(
                f"'{table}' AS table_name", "id", "'direct' AS cause"
            )
            for table in FEEDS
        ).selectExpr("*", "if(table_name = 'film_work', id, NULL) AS film_work_id")
    )
    deleted_links = [
        _find_links_to_delete(catalog, table, delete_keys, deleted_entities)
        for table in LINK_TABLES
    ]
    removed = materialize(union_all([deleted_entities, *deleted_links]))
    remaining = {
        table: without_keys(catalog[table], _get_table_ids(table, removed))
        for table in CATALOG_TABLES
    }
    film_ids = removed.selectExpr("film_work_id AS id").dropna().distinct()
    return DeletionResult(Catalog(**remaining), removed, film_ids)


def _find_links_to_delete(
    catalog: Catalog, table: str, delete_keys: DataFrame, deleted_entities: DataFrame
) -> DataFrame:
    """Return the links in `table` that are in `delete_keys` or reference a deleted entity."""
    related_table = LINK_TABLES[table]
    links = catalog[table].select("id", "film_work_id", f"{related_table}_id")
    keys_by_cause = {"named": _get_table_ids(table, delete_keys)}
    for parent in ("film_work", related_table):
        keys_by_cause[f"{parent}_gone"] = keyed(
            _get_table_ids(parent, deleted_entities), parent
        )
    return matching_any(links, keys_by_cause).selectExpr(
        f"'{table}' AS table_name",
        "id",
        "if(named, 'direct', 'cascade') AS cause",
        "film_work_id",
    )


def _get_table_ids(table: str, df: DataFrame) -> DataFrame:
    return df.filter(col("table_name") == table).select("id")

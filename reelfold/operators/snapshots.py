"""Diff two catalog snapshots, detecting even changes that cursor-based extraction misses."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    explode,
    expr,
    sort_array,
    struct,
)

from reelfold.functions.values import labels_where
from reelfold.operators.relations import films_linked_to
from reelfold.plans.frames import union_all
from reelfold.schemas import LINK_TABLES
from reelfold.sources.tables import Catalog


def diff_table(old_catalog: Catalog, new_catalog: Catalog, table: str) -> DataFrame:
    """Return the ids of changed rows, with the `change` type, `changed_columns` and `new` row.

    `film_ids` holds a film's own id, or the film ids that a link referenced before and after.
    """
    old_df, new_df = (
        catalog[table].select("id", struct("*").alias(side))
        for catalog, side in ((old_catalog, "old"), (new_catalog, "new"))
    )
    change_type_sql = "CASE WHEN old IS NULL THEN 'insert' WHEN new IS NULL THEN 'delete' ELSE 'update' END"
    changed_flags = {
        name: expr(f"change = 'update' AND NOT old.{name} <=> new.{name}")
        for name in new_catalog[table].columns
    }
    film_key = "id" if table == "film_work" else "film_work_id"
    film_id_cols = (
        [f"old.{film_key}", f"new.{film_key}"]
        if film_key in new_catalog[table].columns
        else []
    )
    film_ids = sort_array(
        array_distinct(array_compact(array(*film_id_cols).cast("array<string>")))
    )
    return (
        old_df.join(new_df, "id", "full")
        .filter("NOT old <=> new")
        .withColumn("change", expr(change_type_sql))
        .withColumns(
            {"changed_columns": labels_where(changed_flags), "film_ids": film_ids}
        )
        .drop("old")
    )


def find_affected_film_ids(
    diffs: Mapping[str, DataFrame], new_catalog: Catalog
) -> DataFrame:
    """Return the distinct `id`s of films with stale documents, given each table's `diff_table`.

    Only the new snapshot's links are needed, since a removed link appears in the diff itself.
    """
    direct_ids = [
        diff.select(explode("film_ids").alias("id")) for diff in diffs.values()
    ]
    linked_ids = [
        films_linked_to(new_catalog, table, diffs[table])
        for table in LINK_TABLES.values()
    ]
    return union_all([*direct_ids, *linked_ids]).distinct()

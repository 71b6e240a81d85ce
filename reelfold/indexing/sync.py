"""Incremental sync of catalogue changes into a stored index, starting from the saved cursors.

Each sync captures its high-water marks, writes the documents, and then saves its cursors.
Documents are built from the current catalogue state rather than from deltas, so rerunning a sync
that was interrupted between the last two steps is idempotent.
"""

from collections.abc import Mapping
from datetime import timedelta
from typing import Literal, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from reelfold.indexing.index import PROPAGATED, DocumentIndex, WriteCounts
from reelfold.indexing.load import next_cursors
from reelfold.indexing.staging import staged_steps
from reelfold.operators.changes import (
    filter_changed_since,
    build_change_feed,
    find_stale_film_ids,
)
from reelfold.operators.documents import (
    PATCH_BUILDERS,
    build_documents,
    film_patch,
    validate_ids,
)
from reelfold.operators.drift import detect_catalog_drift
from reelfold.operators.relations import around_films, films_linked_to, lookup_by_key
from reelfold.plans.frames import union_all
from reelfold.plans.joins import flag_matches, skew_join
from reelfold.plans.scratch import materialize, scratch_scope
from reelfold.plans.screens import with_keys
from reelfold.plans.sizes import with_size_stats
from reelfold.schemas import (
    DOCUMENT_SCHEMA,
    FEEDS,
    LINK_TABLES,
    NAME_FIELDS,
    PEOPLE_FIELDS,
    STRING,
    struct,
)
from reelfold.sources.cursors import Cursor, CursorStore
from reelfold.sources.stored import StoredTable
from reelfold.sources.tables import Catalog

UNINDEXED_SCHEMA = struct(id=STRING)


class _LinkSpec(NamedTuple):
    action: str
    fields: tuple[str, ...]


_LINK_SPECS = {
    "genre_film_work": _LinkSpec("genres", ("genres",)),
    "person_film_work": _LinkSpec("people", (*NAME_FIELDS, *PEOPLE_FIELDS)),
}


def sync_films(
    catalog: Catalog, index: DocumentIndex, cursors: CursorStore
) -> WriteCounts:
    """Patch the title, description and rating of changed films, and insert new films' documents."""
    high_water_marks = next_cursors(catalog, {"film_work": cursors["film_work"]})
    if not high_water_marks:
        return WriteCounts()
    changed_df = filter_changed_since(
        catalog.film_work, cursors["film_work"], high_water_marks["film_work"]
    )
    changed_catalog = catalog.with_tables({"film_work": changed_df})
    existing_df, _, new_ids = _lookup_documents(changed_df.select("id"), index)
    documents_by_action = {
        "patched": _apply_patches(
            existing_df, validate_ids(film_patch(changed_catalog))
        ),
        "inserted": validate_ids(
            build_documents(around_films(changed_catalog, new_ids))
        ),
    }
    write_counts = index.write_documents(
        union_all(
            df.withColumn("action", lit(action))
            for action, df in documents_by_action.items()
        )
    )
    cursors.save(high_water_marks)
    return write_counts


def sync_linked(
    catalog: Catalog,
    index: DocumentIndex,
    cursors: CursorStore,
    feed: Literal["genre", "person"],
    unindexed: StoredTable,
) -> WriteCounts:
    """Refresh the genre or people fields of stored documents that reference changed rows.

    The fields are rebuilt from all of a film's links, which preserves unchanged genres and people.
    Affected films that have no document are recorded in `unindexed` instead of being indexed.
    """
    high_water_marks = next_cursors(catalog, {feed: cursors[feed]})
    if not high_water_marks:
        return WriteCounts()
    changed_df = filter_changed_since(
        catalog[feed], cursors[feed], high_water_marks[feed]
    )
    linked_ids = films_linked_to(catalog, feed, changed_df)
    film_ids = lookup_by_key(catalog.film_work.select("id"), linked_ids)
    existing_df, existing_ids, missing_ids = _lookup_documents(film_ids, index)
    patches_df = validate_ids(PATCH_BUILDERS[feed](around_films(catalog, existing_ids)))
    patched_df = _apply_patches(existing_df, patches_df).withColumn(
        "action", lit("patched")
    )
    write_counts = index.write_documents(patched_df)
    unindexed.merge(missing_ids)
    cursors.save(high_water_marks)
    return write_counts


def sync_links(
    catalog: Catalog, index: DocumentIndex, cursors: CursorStore
) -> WriteCounts:
    """Refresh the genre and people fields of stored documents whose film has a new link.

    Adding a link does not update any `modified` column. A document's `action` names the refreshed
    field groups: `genres`, `people` or `genres+people`.
    """
    high_water_marks = next_cursors(
        catalog, {table: cursors[table] for table in LINK_TABLES}
    )
    if not high_water_marks:
        return WriteCounts()
    new_links_df = union_all(
        filter_changed_since(
            catalog[table].withColumnRenamed("created", "modified"),
            cursors[table],
            end_cursor,
        ).selectExpr("film_work_id AS id", f"'{_LINK_SPECS[table].action}' AS part")
        for table, end_cursor in high_water_marks.items()
    )
    action_expr = expr("array_join(sort_array(collect_set(part)), '+') AS action")
    existing_df, affected_df, _ = _lookup_documents(
        new_links_df.groupBy("id").agg(action_expr), index
    )
    rebuilt_df = validate_ids(build_documents(around_films(catalog, affected_df)))
    nested_df = rebuilt_df.select("id", "reasons", F.struct("*").alias("fresh"))
    joined_df = existing_df.join(nested_df, "id").join(affected_df, "id")
    refreshed_cols = {
        field: expr(f"if(contains(action, '{spec.action}'), fresh.{field}, {field})")
        for spec in _LINK_SPECS.values()
        for field in spec.fields
    }
    documents = joined_df.withColumns(refreshed_cols).select(
        *DOCUMENT_SCHEMA.names, "action", "reasons"
    )
    write_counts = index.write_documents(documents)
    cursors.save(high_water_marks)
    return write_counts


def sync_all(
    catalog: Catalog,
    index: DocumentIndex,
    cursors: CursorStore,
    batch_size: int | None = None,
    high_water_marks: Mapping[str, Cursor] | None = None,
) -> WriteCounts:
    """Apply several change feeds together so that each document is rebuilt only once.

    `high_water_marks` maps each feed to sync, including link tables, to its end cursor. By default
    the film, genre and person feeds are read to the end. With `batch_size`, the cursors are saved
    after each batch of that many rows per feed.
    """
    if high_water_marks is None:
        high_water_marks = next_cursors(
            catalog, {feed: cursors[feed] for feed in FEEDS}
        )
    changes_by_feed = {
        feed: filter_changed_since(
            build_change_feed(catalog, feed), cursors[feed], high_water_marks[feed]
        )
        for feed in high_water_marks
    }
    write_counts = WriteCounts()
    if not changes_by_feed:
        return write_counts
    with scratch_scope(index.spark):
        if batch_size is None:
            write_counts = index.rebuild(
                catalog, materialize(find_stale_film_ids(catalog, changes_by_feed))
            )
        else:
            for batch in staged_steps(catalog, changes_by_feed, batch_size):
                documents = batch.documents.withColumn("action", lit("rebuilt"))
                write_counts = write_counts.plus(
                    index.write_documents(documents, batch.film_ids)
                )
                cursors.save(batch.cursors)
    cursors.save(high_water_marks)
    return write_counts


def sync_late_arrivals(
    catalog: Catalog, index: DocumentIndex, cursors: CursorStore, look_back: timedelta
) -> WriteCounts:
    """Apply changes that became visible up to `look_back` after the cursor passed their timestamp.

    A single genre update can affect a fifth of the index, so each change is recorded in
    `index.propagated` and applied only once.
    """
    key_cols = PROPAGATED.names
    changes_df = union_all(
        filter_changed_since(
            build_change_feed(catalog, feed), cursors[feed], cursors[feed], look_back
        )
        for feed in FEEDS
    )
    pending_df = materialize(
        skew_join(
            changes_df.select(*key_cols), index.propagated.read(), key_cols, "left_anti"
        )
    )
    if pending_df.isEmpty():
        return WriteCounts()
    write_counts = propagate_changes(catalog, index, pending_df)
    index.propagated.merge(pending_df)
    return write_counts


def propagate_changes(
    catalog: Catalog, index: DocumentIndex, changes_df: DataFrame
) -> WriteCounts:
    """Rebuild or delete the documents affected by a materialized table of `(feed, id)` changes."""
    changes_by_feed = {feed: changes_df.filter(col("feed") == feed) for feed in FEEDS}
    return index.rebuild(
        catalog, materialize(find_stale_film_ids(catalog, changes_by_feed))
    )


def reconcile(catalog: Catalog, index: DocumentIndex) -> WriteCounts:
    """Repair documents that drifted from the catalogue, e.g. after a delete no feed captures."""
    drifted_ids = materialize(detect_catalog_drift(index.read(), catalog).select("id"))
    return (
        WriteCounts() if drifted_ids.isEmpty() else index.rebuild(catalog, drifted_ids)
    )


def _lookup_documents(
    films: DataFrame, index: DocumentIndex
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the stored documents for `films`, the films with a document, and those without."""
    documents = index.read()
    flagged_df = materialize(
        flag_matches(with_size_stats(films), documents.select("id"), "found")
    )
    matched_df = flagged_df.filter("found")
    unmatched_df = flagged_df.filter("NOT found")
    return (
        with_keys(documents, matched_df.select("id")),
        matched_df.drop("found"),
        unmatched_df.drop("found"),
    )


def _apply_patches(existing_df: DataFrame, patches_df: DataFrame) -> DataFrame:
    """Return the existing documents that have a patch, with the patched columns overwritten."""
    return existing_df.drop(
        *[name for name in patches_df.columns if name != "id"]
    ).join(patches_df, "id")

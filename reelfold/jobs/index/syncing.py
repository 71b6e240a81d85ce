"""Jobs that sync changed rows, new links, patches, renames and deletes to a stored index."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from reelfold.indexing import load, sync
from reelfold.indexing.index import DocumentIndex
from reelfold.jobs.state import (
    LAST_SYNCED,
    open_or_seed_index,
    open_cursors,
    open_index,
)
from reelfold.operators import cascade, patches
from reelfold.operators.changes import find_stale_film_ids
from reelfold.operators.edits import rename_rows
from reelfold.operators.replay import replay_edits
from reelfold.plans.frames import union_all
from reelfold.plans.joins import skew_join
from reelfold.plans.scratch import materialize
from reelfold.schemas import CATALOG_TABLES, DOCUMENT_SCHEMA, INDEX_NAME
from reelfold.sources.cursors import Cursor
from reelfold.sources.output import Output
from reelfold.sources.tables import Catalog, read_catalog, read_table

LINKS_LAST_SYNCED = Cursor.end_of(LAST_SYNCED.modified)


def sync_films(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    since: Cursor = LAST_SYNCED,
    index_name: str = INDEX_NAME,
) -> DataFrame:
    """Upsert changed and new films into the index. `outcome` is `patched`, `inserted` or `kept`."""
    out = Output(spark, out_dir)
    index = open_or_seed_index(out, data_dir, "sync_films", index_name)
    sync.sync_films(
        read_catalog(spark, data_dir), index, open_cursors(out, since, index_name)
    )
    return index.read_own_notes().selectExpr(
        *DOCUMENT_SCHEMA.names, "nvl(action, 'kept') AS outcome"
    )


def sync_genres(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    since: Cursor = LAST_SYNCED,
    index_name: str = INDEX_NAME,
) -> DataFrame:
    """Refresh `genres` in stored documents linked to a changed genre and flag them `patched`."""
    return _sync_linked("genre", Output(spark, out_dir), data_dir, since, index_name)


def sync_persons(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    since: Cursor = LAST_SYNCED,
    index_name: str = INDEX_NAME,
) -> DataFrame:
    """Refresh the people in stored documents linked to a changed person and flag them `patched`."""
    return _sync_linked("person", Output(spark, out_dir), data_dir, since, index_name)


def sync_links(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    since: Cursor = LINKS_LAST_SYNCED,
    index_name: str = INDEX_NAME,
) -> DataFrame:
    """Refresh the genres or people in stored documents whose film has a new link."""
    out = Output(spark, out_dir)
    index = open_or_seed_index(out, data_dir, "sync_links", index_name)
    sync.sync_links(
        read_catalog(spark, data_dir), index, open_cursors(out, since, index_name)
    )
    field_groups = ("genres", "people")
    flag_exprs = [
        f"contains(action, '{group}') IS TRUE AS {group}_patched"
        for group in field_groups
    ]
    return index.read_own_notes().selectExpr(*DOCUMENT_SCHEMA.names, *flag_exprs)


def sync_affected(
    spark: SparkSession,
    data_dir: str,
    edited_dir: str,
    out_dir: str | None = None,
    index_name: str = INDEX_NAME,
) -> DataFrame:
    """Refresh or delete the documents for the `affected_films` written by editing jobs.

    `edited_dir` is an editing job's output directory, or a comma-separated list of them. Their
    tables take precedence over those in `data_dir`.
    """
    index = open_or_seed_index(
        Output(spark, out_dir), data_dir, "sync_affected", index_name
    )
    affected_dfs = [
        Output(spark, path).read("affected_films") for path in edited_dir.split(",")
    ]
    affected_ids = materialize(union_all(affected_dfs).select("id").dropna().distinct())
    index.rebuild(read_catalog(spark, f"{edited_dir},{data_dir}"), affected_ids)
    return index.read_own_notes().selectExpr(
        *DOCUMENT_SCHEMA.names, "action <=> 'rebuilt' AS rebuilt"
    )


def patch_documents(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    index_name: str = INDEX_NAME,
) -> DataFrame:
    """Apply the film updates in the edit log to stored documents, counting `patches` per document.

    Patches for unknown ids do not create documents and are written to `rejected`.
    """
    out = Output(spark, out_dir)
    index = open_or_seed_index(out, data_dir, "patch_documents", index_name)
    stored_docs = index.read()
    film_patches = patches.extract_film_patches(
        read_table(spark, data_dir, "catalog_edits")
    )
    latest_values = materialize(
        film_patches.distinct()
        .groupBy("id")
        .agg(
            *patches.build_latest_value_aggs(list(patches.DOCUMENT_FIELD_MAP)),
            count("*").alias("patches"),
        )
    )
    matched_docs = stored_docs.join(latest_values.drop("patches"), "id")
    index.merge(patches.apply_latest_values(matched_docs, patches.DOCUMENT_FIELD_MAP))
    unmatched_patches = skew_join(
        film_patches.select("seq", "id"), stored_docs.select("id"), "id", "left_anti"
    )
    out.publish(
        "rejected",
        unmatched_patches.distinct().selectExpr("*", "array('id:unknown') AS reasons"),
    )
    return (
        index.read()
        .join(latest_values.select("id", "patches"), "id", "left")
        .fillna({"patches": 0})
    )


def renames_to_index(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply the genre and person renames in the edit log and reindex the affected documents."""
    out = Output(spark, out_dir)
    catalog = read_catalog(spark, data_dir)
    edits = read_table(spark, data_dir, "catalog_edits")
    renames = {
        name: rename_rows(catalog[name], edits, name) for name in ("genre", "person")
    }
    tables = out.publish_all(
        {name: renames[name].applied_to(catalog[name]) for name in renames}
    )
    stale_ids = find_stale_film_ids(
        catalog, {name: change.touched for name, change in renames.items()}
    )
    index = open_index(out, "renames_to_index")
    prev_version = index.version
    index.rebuild(catalog.with_tables(tables), out.publish("affected_films", stale_ids))
    return (
        index.read_own_notes()
        .filter(f"version > {prev_version}")
        .select(*DOCUMENT_SCHEMA.names)
    )


def deletes_to_index(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply the deletes in the edit log and propagate them to the index.

    Cursor-based syncs cannot detect deletes. `rebuilt` flags the documents whose film lost a link.
    """
    out = Output(spark, out_dir)
    catalog = read_catalog(spark, data_dir)
    index = open_index(out, "deletes_to_index")
    load.full_load(catalog, index, open_cursors(out))
    deletes = cascade.get_delete_requests(read_table(spark, data_dir, "catalog_edits"))
    deletion = cascade.delete_cascade(catalog, deletes)
    return _store_and_refresh(deletion.remaining, deletion.film_ids, index, out)


def replay_edit_log(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Replay the full edit log against all five tables, then refresh the affected documents.

    Writes the updated tables and the `rejected` edits. `rebuilt` flags the refreshed documents.
    """
    out = Output(spark, out_dir)
    catalog = read_catalog(spark, data_dir)
    index = open_index(out, "replay_edit_log")
    load.full_load(catalog, index, open_cursors(out))
    replay = replay_edits(catalog, read_table(spark, data_dir, "catalog_edits"))
    out.publish("rejected", replay.rejected)
    return _store_and_refresh(replay.catalog, replay.film_ids, index, out)


def _store_and_refresh(
    edited_catalog: Catalog, film_ids: DataFrame, index: DocumentIndex, out: Output
) -> DataFrame:
    # Write the affected film ids before the tables so a rerun can recover them after a failure.
    affected_ids = out.publish("affected_films", film_ids)
    tables = out.publish_all({name: edited_catalog[name] for name in CATALOG_TABLES})
    index.rebuild(Catalog(**tables), affected_ids)
    return index.read_own_notes().selectExpr(
        *DOCUMENT_SCHEMA.names, "action <=> 'rebuilt' AS rebuilt"
    )


def _sync_linked(
    feed: str, out: Output, data_dir: str, since: Cursor, index_name: str
) -> DataFrame:
    catalog = read_catalog(out.spark, data_dir)
    index = open_or_seed_index(out, data_dir, f"sync_{feed}s", index_name)
    unindexed = out.table("films_without_document", sync.UNINDEXED_SCHEMA, ["id"])
    sync.sync_linked(
        catalog, index, open_cursors(out, since, index_name), feed, unindexed
    )
    return index.read_own_notes().selectExpr(
        *DOCUMENT_SCHEMA.names, "action <=> 'patched' AS patched"
    )

"""Jobs that build documents from the catalog and load them into an index."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, size

from reelfold.indexing import load
from reelfold.jobs.state import (
    open_or_seed_index,
    open_cursors,
    open_index,
    read_documents,
)
from reelfold.operators import documents
from reelfold.operators.drift import detect_catalog_drift
from reelfold.schemas import DOCUMENT_SCHEMA, INDEX_NAME, NAME_FIELDS
from reelfold.sources.cursors import Cursor
from reelfold.sources.output import Output
from reelfold.sources.tables import read_catalog

ARCHIVE_END = Cursor(
    datetime(2023, 1, 1, tzinfo=timezone.utc), "80000000-0000-0000-0000-000000000000"
)


def build_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the search document for each film without storing it."""
    return documents.build_documents(read_catalog(spark, data_dir))


def genre_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct genre names for each film id linked to a genre."""
    return documents.genre_names(read_catalog(spark, data_dir))


def role_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct directors, actors and writers for each film id that has any."""
    return documents.project_document(
        documents.role_people(read_catalog(spark, data_dir))
    )


def role_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct director, actor and writer names for each film id that has any."""
    people = documents.role_people(read_catalog(spark, data_dir))
    return documents.role_names(people).select("id", *NAME_FIELDS)


def full_load(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batch_size: int | None = None,
    force: bool = False,
    index_name: str = INDEX_NAME,
) -> DataFrame:
    """Store one validated document per film, initialize the feed cursors and return the index.

    An interrupted load resumes from its last saved batch. A completed one is skipped unless forced.
    """
    out = Output(spark, out_dir)
    index = open_index(out, "full_load", index_name)
    cursors = open_cursors(out, name=index_name)
    load_stats = load.full_load(
        read_catalog(spark, data_dir), index, cursors, batch_size, force=force
    )
    out.report(load_stats._asdict())
    return index.read()


def resume_full_load(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pause_at: Cursor = ARCHIVE_END,
) -> DataFrame:
    """Load the films up to `pause_at`, then resume in a second run using only the saved state.

    A third run finds the load complete. `loaded_by` is the run that last wrote each document.
    """
    out = Output(spark, out_dir)
    versions = []
    for until in (pause_at, None, None):
        index = open_index(out, "full_load")
        load.full_load(
            read_catalog(spark, data_dir), index, open_cursors(out), until=until
        )
        versions.append(index.version)
    num_prior_runs = size(
        F.filter(lit(versions), lambda run_version: run_version < col("version"))
    )
    return index.read(notes=True).select(
        *DOCUMENT_SCHEMA.names, (num_prior_runs + 1).alias("loaded_by")
    )


def reload_into_index(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    index_name: str = INDEX_NAME,
) -> DataFrame:
    """Upsert rebuilt documents into the existing index, leaving other documents unchanged.

    `outcome` indicates whether a document was `inserted`, `replaced` or `kept`.
    """
    index = open_or_seed_index(
        Output(spark, out_dir), data_dir, "reload_into_index", index_name
    )
    existing_ids = index.read().selectExpr("id", "'replaced' AS action")
    rebuilt_docs = documents.validate_ids(build_documents(spark, data_dir))
    index.write_documents(
        rebuilt_docs.join(existing_ids, "id", "left").fillna({"action": "inserted"})
    )
    return index.read_own_notes().selectExpr(
        *DOCUMENT_SCHEMA.names, "nvl(action, 'kept') AS outcome"
    )


def index_drift_report(
    spark: SparkSession, data_dir: str, index_name: str = INDEX_NAME
) -> DataFrame:
    """Report missing, orphaned and stale documents in the stored index."""
    return detect_catalog_drift(
        read_documents(spark, data_dir, index_name), read_catalog(spark, data_dir)
    )


def repair_index(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    index_name: str = INDEX_NAME,
) -> DataFrame:
    """Reconcile the index with the catalog by rewriting only the documents that have drifted.

    `repaired` flags those documents, and the `drift` output records their discrepancies.
    """
    out = Output(spark, out_dir)
    catalog = read_catalog(spark, data_dir)
    index = open_or_seed_index(out, data_dir, "repair_index", index_name)
    drift = out.publish("drift", detect_catalog_drift(index.read(), catalog))
    prev_version = index.version
    index.rebuild(catalog, drift.select("id"))
    return index.read(notes=True).selectExpr(
        *DOCUMENT_SCHEMA.names, f"version > {prev_version} AS repaired"
    )

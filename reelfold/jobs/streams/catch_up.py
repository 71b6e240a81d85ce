"""Streaming jobs that process any unread feed files and return the table they maintain.

A job rerun with the same `out_dir` resumes from its checkpoint. `files_per_batch` limits the
micro-batch size. To run continuously, call the functions in `reelfold.streaming` with an interval.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from reelfold.jobs.state import open_or_seed_index
from reelfold.operators.accounts import ACCOUNT_SCHEMA
from reelfold.schemas import DOCUMENT_SCHEMA, INDEX_NAME, TABLE_SCHEMAS
from reelfold.sources.output import Output
from reelfold.sources.tables import (
    read_catalog,
    read_requests,
    read_table,
    stream_table,
)
from reelfold.streaming import indexing, monitoring, tables


def sync_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int = 0,
    index_name: str = INDEX_NAME,
) -> DataFrame:
    """Sync the index from change notices. `rebuilt` flags the affected documents."""
    output = Output(spark, out_dir)
    notices = stream_table(spark, data_dir, "change_notices", files_per_batch)
    index = open_or_seed_index(output, data_dir, "sync_stream", index_name)
    load_catalog = partial(read_catalog, spark, data_dir)
    checkpoint = output.path(f"checkpoints/sync-{index_name}")
    indexing.sync_stream(notices, load_catalog, index, checkpoint).awaitTermination()
    return index.read_own_notes().selectExpr(
        *DOCUMENT_SCHEMA.names, "action <=> 'rebuilt' AS rebuilt"
    )


def stream_patch_documents(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int = 0,
    index_name: str = INDEX_NAME,
) -> DataFrame:
    """Apply film updates to the index. `last_seq` is the latest update to set a document's field."""
    output = Output(spark, out_dir)
    edits = stream_table(spark, data_dir, "catalog_edits", files_per_batch)
    index = open_or_seed_index(output, data_dir, "stream_patch_documents", index_name)
    field_seqs = output.table(
        f"field_seqs-{index_name}", indexing.FIELD_SEQ_SCHEMA, ["id"]
    )
    rejected = output.table("rejected", indexing.UNMATCHED_PATCH_SCHEMA, ["seq"])
    checkpoint = output.path(f"checkpoints/patches-{index_name}")
    indexing.start_patch_stream(
        edits, index, field_seqs, rejected, checkpoint
    ).awaitTermination()
    return index.read_own_notes().selectExpr(
        *DOCUMENT_SCHEMA.names, "source_seq AS last_seq"
    )


def stream_search_alerts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int = 0,
) -> DataFrame:
    """Emit an alert for each newly submitted film that matches a saved full-text search."""
    output = Output(spark, out_dir)
    edits = stream_table(spark, data_dir, "catalog_edits", files_per_batch)
    load_searches = partial(read_requests, spark, data_dir, "match")
    alerts = output.table("alerts", indexing.ALERT_SCHEMA, ["request_id", "seq"])
    checkpoint = output.path("checkpoints/alerts")
    indexing.start_alert_stream(
        edits, load_searches, alerts, checkpoint
    ).awaitTermination()
    return alerts.read()


def stream_film_edits(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int = 0,
) -> DataFrame:
    """Apply edits to a copy of the film table. The `verdicts` table records rejection reasons."""
    output = Output(spark, out_dir)
    edits = stream_table(spark, data_dir, "catalog_edits", files_per_batch)
    films = output.table("film_work", TABLE_SCHEMAS["film_work"], ["id"])
    films.create_if_absent(read_table(spark, data_dir, "film_work"))
    edit_results = output.table("verdicts", tables.EDIT_RESULT_SCHEMA, ["seq"])
    checkpoint = output.path("checkpoints/film_edits")
    query = tables.start_edit_stream(
        edits, "film_work", films, edit_results, checkpoint
    )
    query.awaitTermination()
    return films.read()


def stream_provision_users(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int = 0,
) -> DataFrame:
    """Create accounts from incoming login profiles. `created_seq` identifies the source profile."""
    output = Output(spark, out_dir)
    profiles = stream_table(spark, data_dir, "login_profiles", files_per_batch)
    users = output.table("app_users", ACCOUNT_SCHEMA, ["id"])
    existing_users = read_table(spark, data_dir, "app_users")
    users.create_if_absent(
        existing_users.selectExpr("*", "CAST(NULL AS BIGINT) AS created_seq")
    )
    email_claims = output.table("email_claims", ACCOUNT_SCHEMA, ["email"])
    checkpoint = output.path("checkpoints/users")
    tables.start_provisioning_stream(
        profiles, users, email_claims, checkpoint
    ).awaitTermination()
    return users.read()


def stream_feed_cursors(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int = 0,
) -> DataFrame:
    """Advance each feed's cursor from change notices. Cursors never move backwards."""
    output = Output(spark, out_dir)
    notices = stream_table(spark, data_dir, "change_notices", files_per_batch)
    cursors = output.table("feed_cursors", monitoring.FEED_CURSOR_SCHEMA, ["feed"])
    checkpoint = output.path("checkpoints/feed_cursors")
    monitoring.start_cursor_stream(notices, cursors, checkpoint).awaitTermination()
    return cursors.read()


def stream_change_rates(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int = 0,
) -> DataFrame:
    """Track each feed's hourly volume, affected row count and delivery latency."""
    output = Output(spark, out_dir)
    notices = stream_table(spark, data_dir, "change_notices", files_per_batch)
    rates = output.table("rates", monitoring.RATE_SCHEMA, monitoring.RATE_KEY)
    activity = output.table(
        "hourly_activity", monitoring.ACTIVITY_SCHEMA, monitoring.ACTIVITY_KEY
    )
    checkpoint = output.path("checkpoints/rates")
    monitoring.start_rate_stream(
        notices, rates, activity, checkpoint
    ).awaitTermination()
    return rates.read()


def stream_change_bursts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int = 0,
) -> DataFrame:
    """Group rapid updates to the same row into bursts, so each burst needs only one refresh."""
    output = Output(spark, out_dir)
    notices = stream_table(spark, data_dir, "change_notices", files_per_batch)
    bursts = output.table("bursts", monitoring.BURST_SCHEMA, monitoring.BURST_KEY)
    activity = output.table(
        "burst_activity", monitoring.ACTIVITY_SCHEMA, monitoring.ACTIVITY_KEY
    )
    checkpoint = output.path("checkpoints/bursts")
    monitoring.start_burst_stream(
        notices, bursts, activity, checkpoint
    ).awaitTermination()
    return bursts.read()

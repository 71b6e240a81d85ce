"""Document import and export jobs: dumps, restores, bulk action files and live indexing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, isnull, lit, monotonically_increasing_id

from reelfold.indexing.index import QUARANTINE, DocumentIndex, write_valid
from reelfold.indexing.load import next_cursors
from reelfold.jobs.state import (
    LAST_SYNCED,
    open_or_seed_index,
    open_consumer_cursors,
    open_index,
    read_documents,
)
from reelfold.operators import hits
from reelfold.operators.changes import build_pending_patches
from reelfold.operators.documents import build_documents, validate_ids
from reelfold.plans.frames import run_concurrently, union_all
from reelfold.plans.scratch import materialize
from reelfold.plans.sizes import repartition_if_needed
from reelfold.schemas import DOCUMENT_SCHEMA, FEEDS, INDEX_NAME
from reelfold.sources import bulk, dumps
from reelfold.sources.cursors import Cursor
from reelfold.sources.output import Output
from reelfold.sources.search_server import SearchServer, open_server
from reelfold.sources.tables import read_catalog, read_table


def dump_index(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    index_name: str = INDEX_NAME,
) -> DataFrame:
    """Back up the index as JSON Lines under `dump` and return the hits read back from it."""
    dump_dir = Output(spark, out_dir).new_version("dump")
    dumps.dump_documents(
        read_documents(spark, data_dir, index_name), dump_dir, index_name
    )
    return dumps.read_dump(spark, dump_dir).select(
        "_index", "_id", "_score", "_source.*"
    )


def restore_dump(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    index_name: str = INDEX_NAME,
) -> DataFrame:
    """Restore a dump into the index, using the last line per id that matches the strict schema.

    `line_no` is the source line, or null for documents that the restore did not modify.
    """
    out = Output(spark, out_dir)
    index = open_or_seed_index(out, data_dir, "restore_dump", index_name)
    _restore_documents(
        _validate_dump_lines(spark, data_dir),
        "line_no",
        index,
        out,
        notes=["line_no AS source_seq"],
    )
    return index.read_own_notes().selectExpr(
        *DOCUMENT_SCHEMA.names, "source_seq AS line_no"
    )


def restore_array_dump(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    dump_dir: str | None = None,
    index_name: str = INDEX_NAME,
) -> DataFrame:
    """Restore an index into a new target from files that each hold a pretty-printed JSON array.

    Reads the files in `dump_dir` if given; otherwise dumps the index in `data_dir` first.
    """
    out = Output(spark, out_dir)
    if dump_dir is None:
        dump_dir = out.new_version("dump")
        dumps.dump_json_arrays(read_documents(spark, data_dir), dump_dir)
    index = open_index(out, "restore_array_dump", index_name)
    validated = hits.read_documents(dumps.read_json_arrays(spark, dump_dir))
    _restore_documents(validated, "origin", index, out, notes=[])
    return index.read()


def validate_documents(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate each dump line against the document model and report the invalid fields."""
    validated = hits.validate_documents(_read_dump_hits(spark, data_dir))
    results = validated.withColumn("hit", expr("if(valid, NULL, hit)"))
    lines = Output(spark, out_dir).publish_verdicts("lines", results, col("valid"))
    return lines.select("line_no", "valid", "reasons")


def enforce_strict_schema(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Reject dump lines with undeclared keys in the document or its nested person objects."""
    validated = hits.enforce_strict_schema(_read_dump_hits(spark, data_dir))
    lines = Output(spark, out_dir).publish_verdicts(
        "lines", validated, expr("status = 'accepted'")
    )
    return lines.select("line_no", "status", "undeclared")


def export_index_actions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    index_name: str = INDEX_NAME,
) -> DataFrame:
    """Write every valid document as a bulk index action under `actions`, and read them back."""
    out = Output(spark, out_dir)
    documents = build_documents(read_catalog(spark, data_dir))
    actions = _export_bulk_actions(documents, "index", out, "actions", index_name)
    return actions.select("op", "_index", "_id", "doc.*")


def export_update_actions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    since: Cursor = LAST_SYNCED,
    index_name: str = INDEX_NAME,
) -> DataFrame:
    """Write each feed's pending changes as bulk partial updates, then advance the cursors."""
    out = Output(spark, out_dir)
    catalog = read_catalog(spark, data_dir)
    cursors = open_consumer_cursors(out, f"update_actions-{index_name}", since)
    start_cursors = {feed: cursors[feed] for feed in FEEDS}
    end_cursors = start_cursors | next_cursors(catalog, start_cursors)

    def export_feed(feed: str) -> DataFrame:
        patches = build_pending_patches(
            catalog, feed, start_cursors[feed], end_cursors[feed]
        )
        exported = _export_bulk_actions(
            patches, "update", out, f"{feed}_actions", index_name
        )
        return exported.withColumn("feed", lit(feed))

    actions = union_all(run_concurrently(spark, export_feed, FEEDS).values())
    cursors.save(end_cursors)
    fields = [f"doc.{name}" for name in DOCUMENT_SCHEMA.names if name != "id"]
    return actions.selectExpr("feed", "_id AS id", *fields, "doc_keys")


def deliver_to_search_server(
    spark: SparkSession,
    data_dir: str,
    server: str | SearchServer,
    out_dir: str | None = None,
    index_name: str = INDEX_NAME,
) -> DataFrame:
    """Send every valid document to the search server and return each one's delivery status."""
    out = Output(spark, out_dir)
    client = open_server(server)
    client.create_index(index_name)
    outbox_dir = out.new_version("outbox")
    write_valid(
        validate_ids(build_documents(read_catalog(spark, data_dir))),
        lambda valid_df: bulk.build_bulk_actions(
            valid_df, "index", index_name
        ).write.parquet(outbox_dir),
        out.table("quarantine", QUARANTINE, ["id"]),
    )
    responses = client.deliver(spark.read.parquet(outbox_dir))
    return out.publish_verdicts("receipts", responses, expr("status < 300"))


def restore_to_search_server(
    spark: SparkSession,
    data_dir: str,
    server: str | SearchServer,
    out_dir: str | None = None,
    index_name: str = INDEX_NAME,
) -> DataFrame:
    """Restore dump lines to `index_name` on the search server, preserving their ids.

    Only the last valid line per id is sent, so request order does not matter. Returns one row per
    line, with an `outcome` of `delivered`, `refused`, `superseded` or `quarantined`.
    """
    out = Output(spark, out_dir)
    client = open_server(server)
    lines = out.publish_verdicts(
        "hits", _validate_dump_lines(spark, data_dir), isnull("reason")
    )
    latest_docs = materialize(
        hits.get_latest_documents(lines.filter("verdict = 'accepted'"), "line_no")
    )
    client.create_index(index_name)
    responses = materialize(
        client.deliver(bulk.build_bulk_actions(latest_docs, "index", index_name))
    )
    line_responses = responses.join(latest_docs.select("id", "line_no"), "id").drop(
        "id"
    )
    outcome_expr = """CASE WHEN reason IS NOT NULL THEN 'quarantined'
                      WHEN status IS NULL THEN 'superseded'
                      WHEN status < 300 THEN 'delivered' ELSE 'refused' END AS outcome"""
    columns = [
        "line_no",
        outcome_expr,
        "document.id",
        "coalesce(reason, error) AS reason",
    ]
    results = out.publish(
        "receipts", lines.join(line_responses, "line_no", "left").selectExpr(*columns)
    )
    out.report(
        results.selectExpr(
            "count_if(outcome = 'delivered') AS restored",
            "count_if(outcome IN ('quarantined', 'refused')) AS failed",
        )
    )
    return results


def dump_search_server(
    spark: SparkSession,
    server: str | SearchServer,
    out_dir: str,
    index_name: str = INDEX_NAME,
) -> DataFrame:
    """Export a search server index to `dump_lines`, for use by `restore_dump`."""
    hits_df = open_server(server).scan(spark, index_name)
    lines = hits_df.select(monotonically_increasing_id().alias("line_no"), "hit")
    return Output(spark, out_dir).publish("dump_lines", lines)


def _read_dump_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    return hits.parse_hits(
        repartition_if_needed(read_table(spark, data_dir, "dump_lines"), "line_no")
    )


def _validate_dump_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each dump line with its parsed `document`, or its rejection `reason` and raw text."""
    validated = hits.read_documents(_read_dump_hits(spark, data_dir))
    return validated.withColumn("hit", expr("if(reason IS NULL, NULL, hit)"))


def _export_bulk_actions(
    documents: DataFrame, op: bulk.BulkOp, out: Output, name: str, index_name: str
) -> DataFrame:
    actions_dir = out.new_version(name)
    write_valid(
        validate_ids(documents),
        lambda valid_df: bulk.write_actions(
            bulk.build_bulk_actions(valid_df, op, index_name), actions_dir
        ),
        out.table(f"{name}_quarantine", QUARANTINE, ["id"]),
    )
    return bulk.read_actions(out.spark, actions_dir, op)


def _restore_documents(
    validated: DataFrame,
    order_column: str,
    index: DocumentIndex,
    out: Output,
    notes: list[str],
) -> None:
    """Quarantine invalid hits, upsert the last valid hit per id, and report both hit counts."""
    published = out.publish_verdicts("hits", validated, isnull("reason"))
    latest_docs = hits.get_latest_documents(
        published.filter("verdict = 'accepted'"), order_column
    )
    index.merge(
        latest_docs.selectExpr(*DOCUMENT_SCHEMA.names, "'restored' AS action", *notes)
    )
    count_exprs = ["count_if(reason IS NULL) AS restored", "count(reason) AS failed"]
    out.report(published.selectExpr(*count_exprs))

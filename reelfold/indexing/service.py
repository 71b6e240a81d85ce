"""The long-running indexer: an initial full load followed by incremental syncs."""

from datetime import timedelta
from itertools import count
from time import sleep

from pyspark.sql import SparkSession

from reelfold.indexing.index import DocumentIndex, WriteCounts
from reelfold.indexing.load import full_load, is_loaded, next_cursors
from reelfold.indexing.mirror import mirror_index
from reelfold.indexing.sync import reconcile, sync_all, sync_late_arrivals
from reelfold.plans.scratch import scratch_scope
from reelfold.schemas import CATALOG_TABLES, FEEDS, INDEX_NAME
from reelfold.sources.cursors import Cursor, CursorStore
from reelfold.sources.polling import fetch_full_catalog, fetch_incremental_catalog
from reelfold.sources.search_server import SearchServer, open_server
from reelfold.sources.tables import CatalogSource, open_source, scan_catalog


def run_indexer(
    spark: SparkSession,
    source: str | CatalogSource,
    target: str,
    state: str,
    batch_size: int | None = None,
    poll_seconds: float | None = None,
    look_back_seconds: float = 0,
    audit_every: int = 100,
    server: str | SearchServer | None = None,
    index_name: str = INDEX_NAME,
) -> WriteCounts:
    """Keep the index at `target` in sync with the `source` catalogue, with cursors under `state`.

    A target that has not been loaded gets a full load; later runs resume from the saved state.
    Each poll applies changed films, genres and people, and new links. Deletes and updated links
    appear in no change feed, so the first poll and every `audit_every`-th poll also reconcile the
    index against the full catalogue; 0 disables this.

    `batch_size` is the number of rows per feed between checkpoints, by default the whole backlog.
    With `poll_seconds` the indexer runs until stopped; otherwise it returns once it has caught up.
    `look_back_seconds` is how late a change may become visible and still be picked up by a poll.
    If a search `server` URL is given, every change is replicated to its index `index_name`.
    Actions that the server rejects are counted as failed and retried.
    """
    source = open_source(source)
    index = DocumentIndex(spark, target, index_name, writer="indexer")
    cursors = index.cursors(state)
    look_back = timedelta(seconds=look_back_seconds)
    mirrored_version = None
    for poll_number in count():
        with scratch_scope(spark):
            is_audit = audit_every > 0 and poll_number % audit_every == 0
            if (
                is_audit
                or not all(feed in cursors for feed in FEEDS)
                or not is_loaded(index)
            ):
                write_counts = _load_and_audit(
                    source, index, cursors, batch_size, is_audit
                )
            else:
                write_counts = _poll(source, index, cursors, batch_size, look_back)
            if index.terms.exists:
                index.refresh_terms()
            if server and index.version != mirrored_version:
                rejected_count = mirror_index(index, open_server(server))
                mirrored_version = None if rejected_count else index.version
                write_counts = write_counts.plus(WriteCounts(failed=rejected_count))
        if poll_seconds is None:
            return write_counts
        index.release_old_versions()
        cursors.release_old_versions()
        sleep(poll_seconds)


def _get_high_water_marks(
    source: CatalogSource, index: DocumentIndex, cursors: CursorStore
) -> dict[str, Cursor]:
    """Return the high-water mark of each table's backlog, captured before any rows are fetched."""
    saved_cursors = {table: cursors[table] for table in CATALOG_TABLES}
    return next_cursors(scan_catalog(index.spark, source), saved_cursors)


def _poll(
    source: CatalogSource,
    index: DocumentIndex,
    cursors: CursorStore,
    batch_size: int | None,
    look_back: timedelta,
) -> WriteCounts:
    high_water_marks = _get_high_water_marks(source, index, cursors)
    start_cursors = {table: cursors[table] for table in high_water_marks}
    if look_back:
        start_cursors |= {feed: cursors[feed].earlier_by(look_back) for feed in FEEDS}
    if not start_cursors:
        return WriteCounts()
    catalog = fetch_incremental_catalog(index.spark, source, start_cursors)
    late_counts = (
        sync_late_arrivals(catalog, index, cursors, look_back)
        if look_back
        else WriteCounts()
    )
    return late_counts.plus(
        sync_all(catalog, index, cursors, batch_size, high_water_marks)
    )


def _load_and_audit(
    source: CatalogSource,
    index: DocumentIndex,
    cursors: CursorStore,
    batch_size: int | None,
    audit: bool,
) -> WriteCounts:
    is_new = not index.version
    high_water_marks = _get_high_water_marks(source, index, cursors)
    catalog = fetch_full_catalog(index.spark, source)
    write_counts = full_load(catalog, index, cursors, batch_size)
    backlog = {
        feed: high_water_marks[feed]
        for feed in FEEDS
        if feed in high_water_marks and cursors[feed] < high_water_marks[feed]
    }
    write_counts = write_counts.plus(
        sync_all(catalog, index, cursors, batch_size, backlog)
    )
    if audit and not is_new:
        write_counts = write_counts.plus(reconcile(catalog, index))
    if high_water_marks and (audit or is_new):
        cursors.save(high_water_marks)
    return write_counts

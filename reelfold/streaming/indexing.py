"""Streams that keep the search index up to date and match new films against saved searches."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, greatest, lit
from pyspark.sql.streaming import StreamingQuery

from reelfold.indexing.index import NOTICED, DocumentIndex
from reelfold.indexing.sync import propagate_changes
from reelfold.operators import patches
from reelfold.operators.fulltext import match_all_terms
from reelfold.operators.notices import filter_valid_notices
from reelfold.plans.joins import flag_matches, skew_join
from reelfold.plans.scratch import materialize
from reelfold.plans.sizes import with_size_stats
from reelfold.schemas import LONG, STRING, struct
from reelfold.sources.stored import StoredTable
from reelfold.sources.tables import Catalog
from reelfold.streaming.runner import start

ALERT_SCHEMA = struct(request_id=LONG, seq=LONG, target_id=STRING, title=STRING)
UNMATCHED_PATCH_SCHEMA = struct(seq=LONG, id=STRING)

_PATCHABLE_FIELD_MAP = {
    field: patches.DOCUMENT_FIELD_MAP[field]
    for field in ("title", "description", "rating")
}
FIELD_SEQ_SCHEMA = struct(
    id=STRING, **{f"{field}_seq": LONG for field in _PATCHABLE_FIELD_MAP}
)


def sync_stream(
    notices: DataFrame,
    load_catalog: Callable[[], Catalog],
    index: DocumentIndex,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Rebuild or delete the documents affected by each micro-batch of change notices.

    Documents are built from the catalog as of processing time, so duplicate, late and
    out-of-order notices are safe, provided that each notice is published after its change. A
    genre or person notice can affect a large share of the index, so its `seq` is recorded and
    redeliveries are skipped.
    """

    def process_batch(batch: DataFrame) -> None:
        pending = materialize(
            batch.distinct().join(index.noticed.read(), NOTICED.names, "left_anti")
        )
        if not pending.isEmpty():
            propagate_changes(
                load_catalog(),
                index,
                with_size_stats(pending.select("feed", "id").distinct()),
            )
            index.noticed.merge(pending.filter("feed != 'film_work'"))

    valid_notices = filter_valid_notices(notices).select(*NOTICED.names)
    return start(valid_notices, process_batch, [index], checkpoint, interval)


def start_patch_stream(
    edits: DataFrame,
    index: DocumentIndex,
    field_seqs: StoredTable,
    unmatched_patches: StoredTable,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Apply film updates to stored documents, keeping the value with the highest `seq` per field.

    Arrival order does not matter. `field_seqs` tracks which patch set each field, and
    `unmatched_patches` receives the patches whose id has no document. A document's `source_seq`
    is the `seq` of the latest patch that set any of its fields.
    """
    seq_cols = [f"{field}_seq" for field in _PATCHABLE_FIELD_MAP]
    # A patch with an equal seq is reapplied, so a batch can be retried safely after either write.
    non_stale_values = {
        f"new_{field}": expr(f"if(new_{field}.seq < {field}_seq, NULL, new_{field})")
        for field in _PATCHABLE_FIELD_MAP
    }
    max_seqs = {
        col: greatest(f"new_{field}.seq", col)
        for field, col in zip(_PATCHABLE_FIELD_MAP, seq_cols)
    }

    def process_batch(batch: DataFrame) -> None:
        documents = index.read()
        flagged = materialize(flag_matches(batch, documents.select("id"), "known"))
        latest = (
            flagged.filter("known")
            .groupBy("id")
            .agg(*patches.build_latest_value_aggs(list(_PATCHABLE_FIELD_MAP)))
        )
        updates = materialize(
            skew_join(latest, field_seqs.read(), "id", "left")
            .withColumns(non_stale_values | max_seqs)
            .dropna("all", subset=list(non_stale_values))
        )
        patched = patches.apply_latest_values(
            documents.join(updates, "id"), _PATCHABLE_FIELD_MAP
        )
        audit_cols = {"action": lit("patched"), "source_seq": greatest(*seq_cols)}
        index.merge(patched.withColumns(audit_cols).drop(*seq_cols))
        field_seqs.merge(updates.select("id", *seq_cols))
        unmatched_patches.merge(
            flagged.filter("NOT known").select("seq", "id").distinct()
        )

    film_patches = patches.extract_film_patches(edits).drop("genres")
    return start(
        film_patches,
        process_batch,
        [index, field_seqs, unmatched_patches],
        checkpoint,
        interval,
    )


def start_alert_stream(
    edits: DataFrame,
    load_saved_searches: Callable[[], DataFrame],
    alerts: StoredTable,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Insert an alert exactly once for each submitted film matching all terms of a saved search."""

    def process_batch(batch: DataFrame) -> None:
        matches = match_all_terms(
            batch.distinct(),
            load_saved_searches(),
            ["title", "description"],
            ALERT_SCHEMA.names[1:],
        )
        alerts.insert_absent(matches)

    submissions = edits.filter("entity = 'film_work' AND op = 'insert'")
    texts = submissions.select("seq", "target_id", "title", "description")
    return start(texts, process_batch, [alerts], checkpoint, interval)

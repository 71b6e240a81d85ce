"""Jobs that sync an index with all three feeds, then search it or back it up."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_except,
    array_intersect,
    coalesce,
    col,
    collect_set,
    get,
    lit,
)

from reelfold.jobs.index import loading, syncing, transfer
from reelfold.jobs.state import LAST_SYNCED, open_or_seed_index
from reelfold.operators import fulltext
from reelfold.plans.scratch import materialize
from reelfold.plans.screens import join_labels
from reelfold.plans.sizes import with_size_stats
from reelfold.schemas import INDEX_NAME, STRING, struct
from reelfold.sources.cursors import Cursor
from reelfold.sources.output import Output
from reelfold.sources.tables import read_requests

# Feed -> (sync job, SQL predicate selecting the rows that the job wrote), in execution order.
_SYNC_JOBS = {
    "film_work": (syncing.sync_films, "outcome != 'kept'"),
    "genre": (syncing.sync_genres, "patched"),
    "person": (syncing.sync_persons, "patched"),
}


def sync_then_search(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    since: Cursor = LAST_SYNCED,
    index_name: str = INDEX_NAME,
) -> DataFrame:
    """Sync the index and its term table, then return the top 10 documents per full-text request.

    Only the documents written by the syncs are reanalyzed.
    """
    out = Output(spark, out_dir)
    index = open_or_seed_index(out, data_dir, "sync_then_search", index_name)
    if not index.terms.exists:
        index.refresh_terms()
    for sync_job, _ in _SYNC_JOBS.values():
        sync_job(spark, data_dir, out.folder, since, index_name)
    index.refresh_terms()

    queries = materialize(
        fulltext.tokenize_queries(read_requests(spark, data_dir, "match"))
    )
    term_table = index.terms.read(only=queries.select("term").distinct())
    top_hits = with_size_stats(fulltext.match_with_totals(term_table, queries))
    hits_with_titles = top_hits.join(index.read().select("id", "title"), "id")
    return hits_with_titles.select(
        "request_id", "rank", "id", "title", "score", "total_hits"
    )


def sync_then_dump(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    since: Cursor = LAST_SYNCED,
    index_name: str = "movies_live",
) -> DataFrame:
    """Sync the index, back it up under `dump`, and write any remaining discrepancies to `drift`.

    Returns the dumped hits with the feeds that updated them (`synced_by`) and their `drift` status.
    """
    out = Output(spark, out_dir)
    sync_log = out.table(
        f"synced-{index_name}", struct(id=STRING, feed=STRING), ["id", "feed"]
    )
    for feed, (sync_job, written_predicate) in _SYNC_JOBS.items():
        written_docs = sync_job(spark, data_dir, out.folder, since, index_name).filter(
            written_predicate
        )
        sync_log.merge(written_docs.select("id", lit(feed).alias("feed")))

    input_dirs = f"{out.folder},{data_dir}"
    hits = transfer.dump_index(spark, input_dirs, out.folder, index_name).drop(
        "_id", "_score"
    )
    drift = out.publish(
        "drift", loading.index_drift_report(spark, input_dirs, index_name)
    )
    feeds_by_id = sync_log.read().groupBy("id").agg(collect_set("feed").alias("feeds"))
    ordered_feeds = array_intersect(lit(list(_SYNC_JOBS)), coalesce("feeds", array()))
    labels = array_compact(array_append(ordered_feeds, col("status"))).alias("labels")
    labels_by_id = with_size_stats(
        feeds_by_id.join(drift, "id", "full").select("id", labels)
    )
    return join_labels(
        hits, labels_by_id, "id", [*_SYNC_JOBS, "stale", "orphan"]
    ).select(
        *hits.columns,
        array_intersect(lit(list(_SYNC_JOBS)), "labels").alias("synced_by"),
        get(array_except("labels", lit(list(_SYNC_JOBS))), 0).alias("drift"),
    )

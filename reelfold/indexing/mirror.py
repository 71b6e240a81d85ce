"""Replication of the stored index to a live search server."""

from pyspark.sql import functions as F
from pyspark.sql.functions import col

from reelfold.indexing.index import DocumentIndex
from reelfold.plans.scratch import materialize
from reelfold.sources.bulk import build_bulk_actions
from reelfold.sources.search_server import SearchServer


def mirror_index(index: DocumentIndex, server: SearchServer) -> int:
    """Send documents written since the last delivery, and delete those no longer in the index.

    Delivery results are committed last and atomically, so an interrupted run resends the same
    actions. Returns the number of actions the server rejected. Every later call retries them, and
    a rejected document keeps its error in `index.delivered` until then.
    """
    server.create_index(index.name)
    version = index.version
    current_df = index.read(notes=True)
    delivered_df = index.delivered.read()
    (last_sent_version,) = delivered_df.agg(F.max("index_version")).first()
    is_new = col("version") > (last_sent_version or 0)
    retry_df = current_df.filter(~is_new).join(
        delivered_df.filter("error IS NOT NULL"), "id", "left_semi"
    )
    upserts_df = current_df.filter(is_new).unionByName(retry_df)
    deletes_df = delivered_df.join(current_df, "id", "left_anti")
    upsert_results = materialize(
        server.deliver(build_bulk_actions(upserts_df, "index", index.name))
    )
    delete_results = materialize(
        server.deliver(build_bulk_actions(deletes_df, "delete", index.name))
    )
    index.delivered.merge(
        upsert_results.selectExpr("id", "error", f"{version}L AS index_version"),
        deletes=delete_results.filter("error IS NULL"),
    )
    return upsert_results.union(delete_results).filter("error IS NOT NULL").count()

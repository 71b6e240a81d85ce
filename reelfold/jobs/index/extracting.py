"""Jobs that extract catalog changes, either by cursor or by diffing two snapshots."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from reelfold.indexing.load import next_cursors
from reelfold.jobs.state import LAST_SYNCED, open_consumer_cursors
from reelfold.operators.changes import filter_changed_since, select_reindex_inputs
from reelfold.operators.snapshots import diff_table, find_affected_film_ids
from reelfold.plans.frames import union_all
from reelfold.schemas import CATALOG_TABLES, FEEDS
from reelfold.sources.cursors import Cursor
from reelfold.sources.output import Output
from reelfold.sources.polling import fetch_incremental_catalog
from reelfold.sources.snapshot import write_snapshot
from reelfold.sources.tables import (
    CatalogSource,
    open_source,
    read_catalog,
    scan_catalog,
)


def incremental_extract(
    spark: SparkSession,
    source: str | CatalogSource,
    out_dir: str | None = None,
    since: Cursor = LAST_SYNCED,
) -> DataFrame:
    """Write the changed rows, and all rows needed to rebuild affected documents, to `extract`.

    `source` is a directory or a `jdbc:` URL; only those rows are fetched from a database. Cursors
    advance after the write. Returns each extracted row's table, id and whether it `changed` itself.
    """
    out = Output(spark, out_dir)
    source = open_source(source)
    cursors = open_consumer_cursors(out, "extract", since)
    start_cursors = {feed: cursors[feed] for feed in FEEDS}
    end_cursors = start_cursors | next_cursors(
        scan_catalog(spark, source), start_cursors
    )
    catalog = fetch_incremental_catalog(spark, source, start_cursors)
    changed = {
        feed: filter_changed_since(
            catalog[feed], start_cursors[feed], end_cursors[feed]
        )
        for feed in FEEDS
    }
    extract = write_snapshot(
        select_reindex_inputs(catalog, changed), out.new_version("extract")
    )
    cursors.save(end_cursors)
    return union_all(
        extract[table].select(
            lit(table).alias("table_name"),
            "id",
            (
                start_cursors[table].precedes()
                if table in start_cursors
                else lit(False)
            ).alias("changed"),
        )
        for table in CATALOG_TABLES
    )


def diff_snapshots(
    spark: SparkSession, earlier_dir: str, later_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return all inserts, updates and deletes between two catalog snapshots.

    Writes `<table>_changes` with the new values, and the `affected_films` for `sync_affected`.
    """
    out = Output(spark, out_dir)
    old_catalog = read_catalog(spark, earlier_dir)
    new_catalog = read_catalog(spark, later_dir)
    published = out.publish_all(
        {
            f"{table}_changes": diff_table(old_catalog, new_catalog, table)
            for table in CATALOG_TABLES
        }
    )
    diffs = dict(zip(CATALOG_TABLES, published.values()))
    out.publish("affected_films", find_affected_film_ids(diffs, new_catalog))
    return union_all(
        diff_df.selectExpr(
            f"'{table}' AS table_name", "id", "change", "changed_columns", "film_ids"
        )
        for table, diff_df in diffs.items()
    )

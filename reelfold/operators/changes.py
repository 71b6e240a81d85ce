"""Change data capture: incremental reads by cursor, high-water marks, and affected films."""

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, expr, struct

from reelfold.functions.times import timestamp_literal
from reelfold.operators.documents import PATCH_BUILDERS
from reelfold.operators.relations import (
    films_linked_to,
    keyed,
    lookup_by_key,
    only_films,
)
from reelfold.plans.frames import union_all
from reelfold.plans.joins import skew_join
from reelfold.plans.ordering import number_rows
from reelfold.plans.sizes import with_size_stats
from reelfold.schemas import LABEL_COLUMNS, LINK_TABLES
from reelfold.sources.cursors import INITIAL_CURSOR, Cursor
from reelfold.sources.tables import Catalog


def filter_changed_since(
    df: DataFrame,
    cursor: Cursor,
    until: Cursor | None = None,
    look_back: timedelta | None = None,
) -> DataFrame:
    """Return the rows after `cursor` (exclusive) and up to `until` (inclusive).

    `look_back` extends the range to before the cursor, to pick up rows that committed late.
    """
    if until is not None:
        df = df.filter(~until.precedes())
    if cursor == INITIAL_CURSOR:
        return df
    if look_back:
        return df.filter(
            col("modified") >= timestamp_literal(cursor.modified - look_back)
        )
    return df.filter(cursor.precedes())


def build_change_feed(catalog: Catalog, feed: str) -> DataFrame:
    """Project a table to `(feed, id, modified, label)`. Link tables use `created` as `modified`."""
    timestamp_col = "created" if feed in LINK_TABLES else "modified"
    label_expr = LABEL_COLUMNS.get(feed, "CAST(NULL AS STRING)")
    return catalog[feed].selectExpr(
        f"'{feed}' AS feed",
        "id",
        f"{timestamp_col} AS modified",
        f"{label_expr} AS label",
    )


def get_pending_changes(catalog: Catalog, cursors: Mapping[str, Cursor]) -> DataFrame:
    """Return the union of the rows after each feed's cursor."""
    return union_all(
        filter_changed_since(build_change_feed(catalog, feed), cursor)
        for feed, cursor in cursors.items()
    )


def get_high_water_marks(
    feeds: DataFrame, cursor: Cursor = INITIAL_CURSOR
) -> DataFrame:
    """Return each non-empty feed's latest `(modified, id)` and `pending` count after `cursor`."""
    high_water_marks = feeds.groupBy("feed").agg(
        F.max(struct("modified", "id")).alias("mark"),
        count_if(cursor.precedes()).alias("pending"),
    )
    return high_water_marks.select("feed", "mark.*", "pending")


def change_batch(df: DataFrame, cursor: Cursor, batch_size: int) -> DataFrame:
    """Return the oldest `batch_size` rows after `cursor`, for consumers that read small batches."""
    return filter_changed_since(df, cursor).orderBy("modified", "id").limit(batch_size)


def compute_batch_bounds(feeds: DataFrame, batch_size: int) -> DataFrame:
    """Split each feed into consecutive batches of `batch_size` rows and return their bounds."""
    if batch_size < 1:
        raise ValueError("A batch holds at least one row.")
    numbered = number_rows(
        feeds.select("feed", "modified", "id"), ["feed"], ["modified", "id"]
    )
    sort_key = struct("modified", "id")
    batches = numbered.groupBy(
        "feed", expr(f"(row_no - 1) DIV {batch_size} + 1 AS batch_no")
    ).agg(
        count("*").alias("row_count"),
        F.min(sort_key).alias("low"),
        F.max(sort_key).alias("high"),
    )
    return batches.selectExpr(
        "feed",
        "batch_no",
        "row_count",
        "low.modified AS first_modified",
        "low.id AS first_id",
        "high.modified AS last_modified",
        "high.id AS last_id",
    )


def find_stale_film_ids(
    catalog: Catalog, changes_by_feed: Mapping[str, DataFrame]
) -> DataFrame:
    """Return the distinct film `id`s affected by the changes. May include deleted films."""

    def get_film_ids(feed: str, changes: DataFrame) -> DataFrame:
        if feed in LINK_TABLES:
            return lookup_by_key(catalog[feed], changes).selectExpr(
                "film_work_id AS id"
            )
        return (
            changes.select("id")
            if feed == "film_work"
            else films_linked_to(catalog, feed, changes)
        )

    return union_all(
        get_film_ids(feed, changes) for feed, changes in changes_by_feed.items()
    ).distinct()


def select_reindex_inputs(
    catalog: Catalog, changes_by_feed: Mapping[str, DataFrame]
) -> Catalog:
    """Filter the catalog to the changed rows and those needed to rebuild the affected documents."""
    affected_catalog = only_films(
        catalog,
        lookup_by_key(catalog.film_work, find_stale_film_ids(catalog, changes_by_feed)),
    )
    parent_tables = {}
    for link_table, table in LINK_TABLES.items():
        referenced_ids = affected_catalog[link_table].selectExpr(f"{table}_id AS id")
        parent_tables[table] = lookup_by_key(
            catalog[table], referenced_ids.union(changes_by_feed[table].select("id"))
        )
    return affected_catalog.with_tables(parent_tables)


def build_pending_patches(
    catalog: Catalog, feed: str, cursor: Cursor, until: Cursor | None = None
) -> DataFrame:
    """Build the document fields derived from `feed` for each film affected by its changes."""
    changes = filter_changed_since(catalog[feed], cursor, until)
    if feed == "film_work":
        affected_catalog = catalog.with_tables({feed: changes})
    else:
        affected_catalog = only_films(catalog, films_linked_to(catalog, feed, changes))
    return PATCH_BUILDERS[feed](affected_catalog)


def affected_films(catalog: Catalog, cursor: Cursor) -> DataFrame:
    """Return existing films affected by changes after `cursor`, with a breakdown by cause."""
    films = catalog.film_work.select("id", cursor.precedes().alias("film_changed"))
    for link_table, table in LINK_TABLES.items():
        join_key = f"{table}_id"
        links = catalog[link_table].selectExpr("film_work_id AS id", join_key)
        changed_keys = with_size_stats(
            keyed(filter_changed_since(catalog[table], cursor), table)
        )
        links_by_film = skew_join(links, changed_keys, join_key, "left_semi").groupBy(
            "id"
        )
        counts = links_by_film.agg(count_distinct(join_key).alias(f"changed_{table}s"))
        films = films.join(counts, "id", "left")
    return films.fillna(0).filter(
        "film_changed OR changed_genres > 0 OR changed_persons > 0"
    )


def compute_change_fanout(catalog: Catalog, documents: DataFrame) -> DataFrame:
    """Count the links, films and indexed documents an update to each genre or person affects."""
    indexed_ids = documents.selectExpr("id", "true AS has_document")
    films = catalog.film_work.join(indexed_ids, "id", "left").selectExpr(
        "id AS film_work_id", "true AS has_film", "has_document"
    )
    fanouts = []
    for link_table, table in LINK_TABLES.items():
        links = catalog[link_table].selectExpr(f"{table}_id AS id", "film_work_id")
        pair_counts = links.groupBy("id", "film_work_id").count()
        counts = (
            skew_join(pair_counts, films, "film_work_id", "left", sample_from=links)
            .groupBy("id")
            .agg(
                F.sum("count").alias("links"),
                count("has_film").alias("films"),
                count("has_document").alias("documents"),
            )
        )
        fanouts.append(build_change_feed(catalog, table).join(counts, "id", "left"))
    return (
        union_all(fanouts)
        .select("feed", "id", "label", "links", "films", "documents")
        .fillna(0)
    )

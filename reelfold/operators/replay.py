"""Replay an edit log over all five tables, with the same result as applying it sequentially.

Genres and people have no dependencies, films depend on the genre names at the time of the edit,
and links depend on all three. Tables are replayed in that order, each as a single batch.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, monotonically_increasing_id, struct

from reelfold.operators import edits as edit_log
from reelfold.operators import link_history
from reelfold.operators.changes import find_stale_film_ids
from reelfold.operators.link_history import BEFORE_LOG
from reelfold.plans.frames import run_concurrently, union_all
from reelfold.plans.joins import skew_join
from reelfold.plans.ordering import preceding_max, preceding_sum
from reelfold.plans.scratch import materialize
from reelfold.schemas import FEEDS, LINK_TABLES
from reelfold.sources.tables import Catalog


class ReplayResult(NamedTuple):
    """The updated catalog, the rejected edits, and the ids of films with stale documents."""

    catalog: Catalog
    rejected: DataFrame
    film_ids: DataFrame


def replay_edits(catalog: Catalog, edits: DataFrame) -> ReplayResult:
    """Apply every edit in `seq` order, using the rules of `apply_edits` plus three more.

    A link may only reference rows that exist at the time of the edit. Deleting a film, genre or
    person cascades to its current links. A film insert with `genres`, or an update that sets
    them, replaces the film's genre links, and is rejected entirely unless every name resolves
    to exactly one genre at that time.
    """
    spark = edits.sparkSession

    def validate_targets(table: str, table_log: DataFrame) -> DataFrame:
        return materialize(edit_log.check_targets(table_log, catalog[table]))

    validated = run_concurrently(
        spark,
        lambda table: validate_targets(table, edit_log.table_edits(edits, table)),
        ("genre", "person"),
    )
    genre_lists = _resolve_genre_lists(
        edits, catalog.genre, edit_log.accepted(validated["genre"])
    )
    film_log = edit_log.table_edits(edits, "film_work").join(genre_lists, "seq", "left")
    validated["film_work"] = validate_targets(
        "film_work", edit_log.refuse_where(film_log, _GENRE_LIST_ERROR_CONDITIONS)
    )

    accepted = {table: edit_log.accepted(df) for table, df in validated.items()}
    changes = {
        table: edit_log.net_change(catalog[table], accepted[table], table)
        for table in FEEDS
    }
    updated_tables = {
        table: changes[table].applied_to(catalog[table]) for table in FEEDS
    }
    assignments = accepted["film_work"].filter("genre_ids IS NOT NULL")
    assignments = assignments.selectExpr(
        "seq", "submitted", "id AS film_work_id", "genre_ids"
    )
    events = link_history.parent_events(union_all(accepted.values()), assignments)

    def replay_link_table(table: str) -> link_history.LinkHistory:
        table_log = edit_log.table_edits(edits, table)
        history = link_history.replay_links(
            catalog[table], table_log, table, events, updated_tables
        )
        effective_edits = [history.edits]
        if table == "genre_film_work":
            effective_edits.append(
                link_history.assigned_links(assignments, history.spans, events)
            )
        return history._replace(edits=materialize(union_all(effective_edits)))

    histories = run_concurrently(spark, replay_link_table, LINK_TABLES)
    for table, history in histories.items():
        changes[table] = edit_log.net_change(catalog[table], history.edits, table)

    updated_catalog = Catalog(
        **{table: changes[table].applied_to(catalog[table]) for table in changes}
    )
    stale_ids = [
        find_stale_film_ids(catalog, {table: changes[table].touched for table in FEEDS})
    ]
    stale_ids += [
        edit_log.relinked_films(catalog[table], histories[table].edits)
        for table in LINK_TABLES
    ]
    rejected = [
        *map(edit_log.rejected, validated.values()),
        *(h.rejected for h in histories.values()),
    ]
    return ReplayResult(
        updated_catalog, union_all(rejected), union_all(stale_ids).distinct()
    )


_GENRE_LIST_ERROR_CONDITIONS = {
    "genres:missing": "no_list",
    "genres:unknown": "fewest_holders = 0",
    "genres:ambiguous": "most_holders > 1",
}


def _resolve_genre_lists(
    edits: DataFrame, genres: DataFrame, genre_edits: DataFrame
) -> DataFrame:
    """Resolve the genre names set by each film edit to `genre_ids`, as of the edit's `seq`.

    `holders` is a running count of the genres with a name: +1 when a genre takes the name and -1
    when it is renamed or deleted. The surrogate key of each name version (`naming`) is summed the
    same way, so whenever exactly one genre has the name, that sum identifies it.
    """
    name_changes = genre_edits.filter(
        "op = 'delete' OR array_contains(set_fields, 'name')"
    )
    name_versions = materialize(
        genres.selectExpr("id", f"{BEFORE_LOG}L AS seq", "name")
        .unionByName(
            name_changes.selectExpr(
                "id", "seq", "if(op = 'delete', NULL, name) AS name"
            )
        )
        .withColumn("naming", monotonically_increasing_id())
    )
    with_previous = preceding_max(
        name_versions, ["id"], ["seq"], old=struct("seq", "name", "naming")
    )
    deltas = with_previous.selectExpr(
        "seq",
        "stack(2, name, 1, naming, old.name, -1, -old.naming) AS (name, step, naming_step)",
    )
    requested_names = (
        edits.filter("entity = 'film_work'")
        .filter("""(op = 'insert' AND genres IS NOT NULL)
               OR (op = 'update' AND array_contains(set_fields, 'genres'))""")
        .selectExpr(
            "seq",
            "genres IS NULL AS no_list",
            "posexplode_outer(genres) AS (item, name)",
        )
        .distinct()
    )
    running_totals = preceding_sum(
        union_all([requested_names, deltas.filter("name IS NOT NULL")]),
        ["name"],
        ["seq"],
        holders=col("step"),
        naming=col("naming_step"),
    )
    lookups = running_totals.filter("step IS NULL")
    lookups = lookups.withColumn("holders", expr("if(item IS NULL, NULL, holders)"))
    return materialize(
        skew_join(lookups, name_versions.select("naming", "id"), "naming", "left")
        .groupBy("seq", "no_list")
        .agg(
            expr("collect_set(if(holders = 1, id, NULL)) AS genre_ids"),
            F.min("holders").alias("fewest_holders"),
            F.max("holders").alias("most_holders"),
        )
    )

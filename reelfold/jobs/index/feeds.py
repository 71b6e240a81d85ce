"""Jobs that inspect the change feeds: pending changes, their impact, and changes polling misses."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from reelfold.jobs.state import LAST_SYNCED, read_documents
from reelfold.operators import changes, notices
from reelfold.operators.relations import films_linked_to
from reelfold.plans.frames import union_all
from reelfold.schemas import FEEDS
from reelfold.sources.cursors import Cursor
from reelfold.sources.output import Output
from reelfold.sources.tables import read_catalog, read_table


def changed_since(
    spark: SparkSession,
    data_dir: str,
    since: Cursor = LAST_SYNCED,
    look_back_minutes: int = 60,
) -> DataFrame:
    """Return rows changed since the cursor minus a lookback window, with a `past_cursor` flag."""
    look_back = timedelta(minutes=look_back_minutes)
    changed = changes.filter_changed_since(
        union_all(_read_feeds(spark, data_dir)), since, look_back=look_back
    )
    return changed.withColumn("past_cursor", since.precedes())


def change_batch(
    spark: SparkSession,
    data_dir: str,
    since: Cursor = LAST_SYNCED,
    batch_size: int = 100,
) -> DataFrame:
    """Return the next batch of each feed: the oldest changes after the cursor."""
    feeds = _read_feeds(spark, data_dir)
    return union_all(changes.change_batch(feed, since, batch_size) for feed in feeds)


def change_batches(
    spark: SparkSession, data_dir: str, batch_size: int = 100
) -> DataFrame:
    """Split each entire feed into batches and return the first and last row of each batch."""
    return changes.compute_batch_bounds(
        union_all(_read_feeds(spark, data_dir)), batch_size
    )


def high_water_marks(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    since: Cursor = LAST_SYNCED,
) -> DataFrame:
    """Save each feed's high-water mark as its cursor and count the `pending` rows up to it."""
    marks = changes.get_high_water_marks(union_all(_read_feeds(spark, data_dir)), since)
    return Output(spark, out_dir).publish("cursors", marks)


def affected_films(
    spark: SparkSession, data_dir: str, since: Cursor = LAST_SYNCED
) -> DataFrame:
    """Return the films whose documents are stale due to pending changes, with the source feeds."""
    return changes.affected_films(read_catalog(spark, data_dir), since)


def films_of_genres(
    spark: SparkSession, data_dir: str, since: Cursor = LAST_SYNCED
) -> DataFrame:
    """Return the ids of films linked to a changed genre."""
    catalog = read_catalog(spark, data_dir)
    return films_linked_to(
        catalog, "genre", changes.filter_changed_since(catalog.genre, since)
    )


def films_of_persons(
    spark: SparkSession, data_dir: str, since: Cursor = LAST_SYNCED
) -> DataFrame:
    """Return the ids of films that credit a changed person in any role."""
    catalog = read_catalog(spark, data_dir)
    return films_linked_to(
        catalog, "person", changes.filter_changed_since(catalog.person, since)
    )


def film_patch(
    spark: SparkSession, data_dir: str, since: Cursor = LAST_SYNCED
) -> DataFrame:
    """Return the title, description and rating that a sync would write for each changed film."""
    return changes.build_pending_patches(
        read_catalog(spark, data_dir), "film_work", since
    )


def genre_patch(
    spark: SparkSession, data_dir: str, since: Cursor = LAST_SYNCED
) -> DataFrame:
    """Return the genres that a sync would write for each film linked to a changed genre."""
    return changes.build_pending_patches(read_catalog(spark, data_dir), "genre", since)


def person_patch(
    spark: SparkSession, data_dir: str, since: Cursor = LAST_SYNCED
) -> DataFrame:
    """Return the people that a sync would write for each film linked to a changed person."""
    return changes.build_pending_patches(read_catalog(spark, data_dir), "person", since)


def change_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the links, films and stored documents affected by editing each genre or person."""
    return changes.compute_change_fanout(
        read_catalog(spark, data_dir), read_documents(spark, data_dir)
    )


def missed_changes_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the changes a timestamp-only cursor would skip due to late arrival or timestamp ties."""
    return notices.find_missed_changes(read_table(spark, data_dir, "change_notices"))


def approx_sync_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily percentiles of change visibility lag, for sizing the lookback window."""
    return notices.compute_sync_lag(read_table(spark, data_dir, "change_notices"))


def _read_feeds(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    catalog = read_catalog(spark, data_dir)
    return [changes.build_change_feed(catalog, feed) for feed in FEEDS]

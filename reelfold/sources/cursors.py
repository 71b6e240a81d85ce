"""Change feed cursors, and the state table that persists them between runs."""

from collections.abc import Mapping
from datetime import datetime, timedelta, timezone
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, unix_micros

from reelfold.functions.times import EPOCH, MICROSECOND, timestamp_literal
from reelfold.plans.frames import empty_dataframe
from reelfold.schemas import STRING, TIMESTAMP, struct
from reelfold.sources.stored import StoredTable

CURSOR_SCHEMA = struct(feed=STRING, modified=TIMESTAMP, id=STRING)


class Cursor(NamedTuple):
    """A position in `(modified, id)` order. The id breaks timestamp ties so no rows are skipped."""

    modified: datetime
    id: str

    @classmethod
    def from_micros(cls, micros: int, row_id: str) -> "Cursor":
        """Build a cursor from epoch microseconds, avoiding local time zone conversion."""
        return cls(EPOCH + micros * MICROSECOND, row_id)

    @classmethod
    def end_of(cls, timestamp: datetime) -> "Cursor":
        """Return a cursor positioned after every row with exactly this timestamp."""
        return cls(timestamp, chr(0x10FFFF))

    def earlier_by(self, lookback: timedelta) -> "Cursor":
        """Return a cursor rewound to include every row at most `lookback` older than this one."""
        return (
            Cursor(self.modified - lookback, "")
            if lookback and self != INITIAL_CURSOR
            else self
        )

    def precedes(self) -> Column:
        """Return a predicate for rows strictly after this cursor, in a form that supports pushdown."""
        modified = col("modified")
        timestamp = timestamp_literal(self.modified)
        return (modified > timestamp) | (
            (modified == timestamp) & (col("id") > self.id)
        )


INITIAL_CURSOR = Cursor(datetime.min.replace(tzinfo=timezone.utc), "")


def collect_cursors(cursors_df: DataFrame) -> dict[str, Cursor]:
    """Collect cursors from a DataFrame with one `(feed, modified, id)` row per feed."""
    rows = cursors_df.select("feed", unix_micros("modified"), "id").collect()
    return {feed: Cursor.from_micros(micros, row_id) for feed, micros, row_id in rows}


class CursorStore:
    """Persists one cursor per feed. A feed with no saved cursor is read from `start`."""

    def __init__(self, spark: SparkSession, path: str, start: Cursor = INITIAL_CURSOR):
        self._table = StoredTable(spark, path, CURSOR_SCHEMA, key=["feed"])
        self._start = start
        self._saved = collect_cursors(self._table.read()) if self._table.version else {}

    def __contains__(self, feed: str) -> bool:
        return feed in self._saved

    def __getitem__(self, feed: str) -> Cursor:
        return self._saved.get(feed, self._start)

    def save(self, cursors: Mapping[str, Cursor]) -> None:
        """Atomically update the given cursors. Call only after the data they cover is written."""
        updated = {**self._saved, **cursors}
        cursor_structs = [
            F.struct(
                lit(feed), timestamp_literal(cursor.modified), lit(cursor.id)
            ).cast(CURSOR_SCHEMA)
            for feed, cursor in updated.items()
        ]
        single_row_df = self._table.spark.range(0, 1, numPartitions=1)
        self._table.replace(single_row_df.select(inline(array(*cursor_structs))))
        self._saved = updated

    def release_old_versions(self) -> None:
        """Delete the outdated table versions written by this instance."""
        self._table.release_old_versions()

    def clear(self) -> None:
        """Remove all saved cursors."""
        self._table.replace(empty_dataframe(self._table.spark, CURSOR_SCHEMA))
        self._saved = {}

"""Locate the index and cursors used by jobs, and provide their initial state on the first run."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from reelfold.indexing.index import DocumentIndex
from reelfold.schemas import INDEX_NAME
from reelfold.sources.cursors import INITIAL_CURSOR, Cursor, CursorStore
from reelfold.sources.output import Output
from reelfold.sources.tables import read_table

# Position of the change feeds when the index was last synced.
LAST_SYNCED = Cursor(
    datetime(2025, 6, 1, tzinfo=timezone.utc), "80000000-0000-0000-0000-000000000000"
)


def open_index(output: Output, job: str = "", name: str = INDEX_NAME) -> DocumentIndex:
    """Open index `name` in the output directory with `job` as its writer. It may not exist yet."""
    folder = "index" if name == INDEX_NAME else f"index-{name}"
    return DocumentIndex(output.spark, output.path(folder), name, writer=job)


def open_or_seed_index(
    output: Output, data_dir: str, job: str, name: str = INDEX_NAME
) -> DocumentIndex:
    """Open index `name`, seeding it from the documents in `data_dir` on the first run."""
    index = open_index(output, job, name)
    index.create_if_absent(read_documents(output.spark, data_dir, name))
    return index


def find_maintained_index(
    spark: SparkSession, data_dir: str, name: str = INDEX_NAME
) -> DocumentIndex | None:
    """Return the first job-maintained index in the comma-separated `data_dir` paths, or None."""
    indexes = (
        open_index(Output(spark, folder), name=name) for folder in data_dir.split(",")
    )
    return next((index for index in indexes if index.version), None)


def read_documents(
    spark: SparkSession, data_dir: str, name: str = INDEX_NAME
) -> DataFrame:
    """Read documents from the maintained index, falling back to the `movies_index` table."""
    index = find_maintained_index(spark, data_dir, name)
    return index.read() if index else read_table(spark, data_dir, "movies_index")


def open_cursors(
    output: Output, start: Cursor = INITIAL_CURSOR, name: str = INDEX_NAME
) -> CursorStore:
    """Open the feed cursors of index `name`. A feed without a cursor is read from `start`."""
    return open_index(output, name=name).cursors(output.path("cursors"), start)


def open_consumer_cursors(output: Output, consumer: str, start: Cursor) -> CursorStore:
    """Open the feed cursors of a consumer that does not maintain a stored index."""
    return CursorStore(output.spark, output.path(f"cursors/{consumer}"), start)

"""Full and incremental source reads for a single poll.

Files are cheap to rescan and get filter pushdown automatically. A database is queried once per
table, and the result is materialized in a scratch table for the rest of the poll.
"""

from collections.abc import Mapping

from pyspark.sql import SparkSession

from reelfold.functions.times import EPOCH, MICROSECOND
from reelfold.plans.scratch import materialize
from reelfold.schemas import LINK_TABLES
from reelfold.sources.cursors import INITIAL_CURSOR, Cursor
from reelfold.sources.tables import Catalog, JdbcSource, CatalogSource, scan_catalog

# Fetch genres and people after the links that reference them, so that concurrent inserts into a
# live database do not leave dangling references to them.
_FETCH_ORDER = ("film_work", *LINK_TABLES, *LINK_TABLES.values())


def fetch_full_catalog(spark: SparkSession, source: CatalogSource) -> Catalog:
    """Fetch all catalog tables in full."""
    if not isinstance(source, JdbcSource):
        return scan_catalog(spark, source)
    return Catalog(
        **{name: materialize(source.scan(spark, name)) for name in _FETCH_ORDER}
    )


def fetch_incremental_catalog(
    spark: SparkSession, source: CatalogSource, cursors: Mapping[str, Cursor]
) -> Catalog:
    """Fetch at least the rows after each feed's cursor, plus all rows the affected films need.

    For JDBC sources the filtering is pushed down, so the database returns only those rows.
    """
    if not isinstance(source, JdbcSource):
        return scan_catalog(spark, source)

    def changed_ids_sql(table: str, column: str = "id") -> str:
        timestamp_col = "created" if table in LINK_TABLES else "modified"
        condition = (
            _after_cursor_sql(spark, timestamp_col, cursors[table])
            if table in cursors
            else "1 = 0"
        )
        return (
            f"SELECT {column} AS id FROM {source.namespace}.{table} WHERE {condition}"
        )

    def matching_rows_sql(
        table: str, join_key: str, distinct_ids_sql: str, columns: str = "t.*"
    ) -> str:
        from_clause = f"{source.namespace}.{table} t JOIN ({distinct_ids_sql}) ids ON t.{join_key} = ids.id"
        return f"SELECT {columns} FROM {from_clause}"

    film_id_queries = [changed_ids_sql("film_work")]
    for table, parent in LINK_TABLES.items():
        film_id_queries.append(changed_ids_sql(table, "film_work_id"))
        film_id_queries.append(
            matching_rows_sql(
                table, f"{parent}_id", changed_ids_sql(parent), "t.film_work_id AS id"
            )
        )
    film_ids_sql = " UNION ".join(film_id_queries)
    queries = {"film_work": matching_rows_sql("film_work", "id", film_ids_sql)}
    for table, parent in LINK_TABLES.items():
        queries[table] = matching_rows_sql(table, "film_work_id", film_ids_sql)
        referenced_ids_sql = matching_rows_sql(
            table, "film_work_id", film_ids_sql, f"t.{parent}_id AS id"
        )
        queries[parent] = matching_rows_sql(
            parent, "id", f"{changed_ids_sql(parent)} UNION {referenced_ids_sql}"
        )
    return Catalog(
        **{
            name: materialize(source.scan(spark, name, queries[name]))
            for name in _FETCH_ORDER
        }
    )


def _after_cursor_sql(spark: SparkSession, column: str, cursor: Cursor) -> str:
    """Build a SQL predicate for rows strictly after `cursor`, using Spark's JDBC timestamp format."""
    if cursor == INITIAL_CURSOR:
        return "1 = 1"
    seconds, micros = divmod((cursor.modified - EPOCH) // MICROSECOND, 1_000_000)
    java_timestamp = spark._jvm.java.sql.Timestamp(seconds * 1000)
    java_timestamp.setNanos(micros * 1000)
    timestamp_sql = f"'{java_timestamp.toString()}'"
    escaped_id = cursor.id.replace("'", "''")
    if cursor == Cursor.end_of(cursor.modified):
        return f"{column} > {timestamp_sql}"
    if not escaped_id:
        return f"{column} >= {timestamp_sql}"
    return f"({column} > {timestamp_sql} OR ({column} = {timestamp_sql} AND id > '{escaped_id}'))"

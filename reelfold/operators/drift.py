"""Drift detection between a stored index and documents built from the current catalog."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr
from pyspark.sql.types import ArrayType, StringType, StructField

from reelfold.functions.values import labels_where, pack_id
from reelfold.operators.documents import shuffles_credits_twice, valid_documents
from reelfold.schemas import DOCUMENT_SCHEMA, PEOPLE_FIELDS
from reelfold.sources.tables import Catalog


def detect_catalog_drift(stored: DataFrame, catalog: Catalog) -> DataFrame:
    """Run `detect_index_drift` on `stored` against the result of a full load of `catalog`.

    Descriptions are hashed before the shuffle that joins films to their array fields, and the
    expected documents are compared without being repartitioned.
    """
    hashed_columns = {"description": expr(_digest_sql(DOCUMENT_SCHEMA["description"]))}
    films = catalog.film_work.withColumns(hashed_columns)
    expected = valid_documents(catalog.with_tables({"film_work": films}))
    join_key_fn = pack_id if shuffles_credits_twice(catalog) else col
    return detect_index_drift(stored.withColumns(hashed_columns), expected, join_key_fn)


def detect_index_drift(
    stored: DataFrame, expected: DataFrame, join_key_fn: Callable[[str], Column] = col
) -> DataFrame:
    """Return the ids that differ from `expected`, with status `missing`, `orphan` or `stale`.

    Arrays are compared as sets: order, duplicates and null elements are ignored, and null equals
    `[]`. Strings and arrays are compared by SHA-256 truncated to 128 bits, to avoid shuffling full
    documents. `join_key_fn` derives the join key from an id column and must be collision-free.
    """
    fields = [field for field in DOCUMENT_SCHEMA if field.name != "id"]
    digests_expr = f"struct({', '.join(f'{_digest_sql(field)} AS {field.name}' for field in fields)})"
    join_condition = join_key_fn("stored_id") == join_key_fn("id")
    joined = stored.selectExpr("id AS stored_id", f"{digests_expr} AS stored").join(
        expected.selectExpr("id", f"{digests_expr} AS fresh"), join_condition, "full"
    )
    status_expr = """CASE WHEN stored IS NULL THEN 'missing'
                     WHEN fresh IS NULL THEN 'orphan' ELSE 'stale' END"""
    stale_conditions = {
        field.name: expr(
            f"status = 'stale' AND NOT stored.{field.name} <=> fresh.{field.name}"
        )
        for field in fields
    }
    return (
        joined.filter("NOT stored <=> fresh")
        .withColumns({"id": coalesce("stored_id", "id"), "status": expr(status_expr)})
        .select("id", "status", labels_where(stale_conditions).alias("stale_fields"))
    )


def _digest_sql(field: StructField) -> str:
    if not isinstance(field.dataType, (ArrayType, StringType)):
        return field.name
    text_expr = (
        f"to_json({_sorted_set_sql(field)})"
        if isinstance(field.dataType, ArrayType)
        else field.name
    )
    return f"unhex(left(sha2({text_expr}, 256), 32))"


def _sorted_set_sql(field: StructField) -> str:
    array_expr = f"array_compact(coalesce({field.name}, array()))"
    if field.name in PEOPLE_FIELDS:
        # Serialize to JSON first: Spark deduplicates strings by hashing, but structs pairwise.
        array_expr = f"transform({array_expr}, person -> to_json(person))"
    return f"sort_array(array_distinct({array_expr}))"

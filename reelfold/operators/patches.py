"""Partial updates that distinguish a field set to null from a field left unset.

A patch has `id`, `seq`, a `set_fields` list and one column per field. Aggregating patches gives
one row per id, in which each field is either null (never set) or the latest `(seq, value)` struct.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

# Film fields that an edit can propagate to a document, mapped to their document field names.
DOCUMENT_FIELD_MAP = {
    "title": "title",
    "description": "description",
    "rating": "imdb_rating",
    "genres": "genres",
}


def extract_film_patches(edits: DataFrame) -> DataFrame:
    """Extract the film updates from an edit log as patches."""
    updates = edits.filter("entity = 'film_work' AND op = 'update'")
    return updates.selectExpr(
        "target_id AS id", "seq", "set_fields", *DOCUMENT_FIELD_MAP
    )


def build_latest_value_aggs(fields: Sequence[str]) -> list[Column]:
    """Build `new_<field>` aggregates that select the highest-`seq` patch setting each field.

    They are insensitive to duplicates and row order, so they work on partial groups and streams.
    """
    return [
        expr(
            f"max(if(array_contains(set_fields, '{field}'), struct(seq, {field} AS value), NULL))"
        ).alias(f"new_{field}")
        for field in fields
    ]


def apply_latest_values(df: DataFrame, field_to_column: Mapping[str, str]) -> DataFrame:
    """Overwrite the column of each patched field in rows joined to their aggregated patches."""
    patched_columns = {
        column: expr(f"if(new_{field} IS NULL, {column}, new_{field}.value)")
        for field, column in field_to_column.items()
    }
    return df.withColumns(patched_columns).drop(
        *[f"new_{field}" for field in field_to_column]
    )

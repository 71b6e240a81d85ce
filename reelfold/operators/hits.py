"""Validation of raw JSON hits from index dumps, and conversion of valid hits to documents.

A hit has the variant columns `_id` and `_source`. There are two rule sets. The strict schema is
what the index accepts: only declared keys, with values that are null or of the declared type. The
document model is what the loader guarantees: UUID ids and no nulls in name arrays.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    concat,
    expr,
    flatten,
    forall,
    greatest,
    is_variant_null,
    isnotnull,
    isnull,
    lit,
    map_keys,
    max_by,
    size,
    sort_array,
    struct,
    transform,
    when,
)
from pyspark.sql.types import StructType

from reelfold.functions import json_values
from reelfold.functions.json_values import (
    as_string,
    array_elements,
    matches_type,
    members,
)
from reelfold.functions.values import is_uuid, labels_where, or_empty
from reelfold.schemas import DOCUMENT_SCHEMA, NAME_FIELDS, PEOPLE_ARRAY, PEOPLE_FIELDS

FieldValidator = Callable[[Column], Column]

_TEMP_COLUMNS = ("_id", "_source", "_fields")
_TEXT_TYPE_PATTERN = "(STRING|VOID)"


def _make_type_validator(pattern: str) -> FieldValidator:
    return lambda value: matches_type(value, pattern)


def _is_name_list(value: Column) -> Column:
    has_no_nulls = forall(value.try_cast("array<string>"), isnotnull)
    return matches_type(value, f"ARRAY<{_TEXT_TYPE_PATTERN}>") & has_no_nulls


def _is_people_list(value: Column) -> Column:
    def is_valid_person(person: Column) -> Column:
        name = person["name"]
        return is_uuid(as_string(person["id"])) & (
            isnull(name) | matches_type(name, "STRING")
        )

    all_valid = forall(value.try_cast("array<map<string,variant>>"), is_valid_person)
    return coalesce(all_valid, is_variant_null(value))


# Field validators for each rule set, applied only when the field is present.
_STRICT_SCHEMA_VALIDATORS: dict[str, FieldValidator] = {
    **dict.fromkeys(
        ("id", "title", "description"), _make_type_validator(_TEXT_TYPE_PATTERN)
    ),
    "imdb_rating": json_values.is_numeric_or_null,
    **dict.fromkeys(
        ("genres", *NAME_FIELDS),
        _make_type_validator(f"VOID|ARRAY<{_TEXT_TYPE_PATTERN}>"),
    ),
    **dict.fromkeys(
        PEOPLE_FIELDS,
        _make_type_validator(
            rf"VOID|ARRAY<(VOID|OBJECT<(\w+: {_TEXT_TYPE_PATTERN}(, )?)*>)>"
        ),
    ),
}
_DOCUMENT_MODEL_VALIDATORS: dict[str, FieldValidator] = {
    "title": _make_type_validator("STRING"),
    "description": _make_type_validator(_TEXT_TYPE_PATTERN),
    "imdb_rating": json_values.is_numeric_or_null,
    **dict.fromkeys(("genres", *NAME_FIELDS), _is_name_list),
    **dict.fromkeys(PEOPLE_FIELDS, _is_people_list),
}


def parse_hits(lines: DataFrame, column: str = "hit") -> DataFrame:
    """Parse `_id` and `_source` from JSON text. Both are null if the text is not a JSON object."""
    parsed = lines.withColumn(
        "_hit", members(json_values.parse_json_value(col(column)))
    )
    return parsed.selectExpr(
        *lines.columns, "_hit['_id'] AS _id", "_hit['_source'] AS _source"
    )


def enforce_strict_schema(hits: DataFrame) -> DataFrame:
    """Add the `undeclared` keys, such as `actors.age`, and the resulting `status`."""
    checked = _with_fields(hits).withColumn("undeclared", _find_undeclared_keys())
    status_expr = """CASE WHEN _fields IS NULL THEN 'unreadable'
                     WHEN size(undeclared) > 0 THEN 'rejected' ELSE 'accepted' END"""
    return checked.withColumn("status", expr(status_expr)).drop(*_TEMP_COLUMNS)


def validate_documents(hits: DataFrame) -> DataFrame:
    """Add `reasons` (fields failing the document model), `valid`, and `document` for valid hits."""
    failure_conditions = {
        "id": ~is_uuid(as_string(col("_id"))),
        **_build_failure_conditions(_DOCUMENT_MODEL_VALIDATORS),
    }
    reasons = when(isnull("_fields"), lit(["unreadable"])).otherwise(
        labels_where(failure_conditions)
    )
    validated = _with_fields(hits).withColumn("reasons", reasons)
    return _with_document(
        validated.withColumn("valid", expr("size(reasons) = 0")), col("valid")
    )


def read_documents(hits: DataFrame) -> DataFrame:
    """Add a `document` for hits that pass the strict schema and a rejection `reason` otherwise."""
    reason = (
        when(isnull("_fields"), "unreadable")
        .when(coalesce(as_string(col("_id")), lit("")) == "", "no_id")
        .when(size(_find_undeclared_keys()) > 0, "undeclared_key")
        .when(
            greatest(*_build_failure_conditions(_STRICT_SCHEMA_VALIDATORS).values()),
            "wrong_kind",
        )
    )
    return _with_document(
        _with_fields(hits).withColumn("reason", reason), isnull("reason")
    )


def get_latest_documents(hits: DataFrame, order_col: str) -> DataFrame:
    """Return the latest non-null `document` for each id, ordered by `order_col`."""
    documents = hits.filter("document IS NOT NULL").select("document.*", order_col)
    latest = documents.groupBy("id").agg(
        max_by(struct(*documents.columns), order_col).alias("hit")
    )
    return latest.select("hit.*")


def _with_fields(hits: DataFrame) -> DataFrame:
    return hits.withColumn("_fields", members(col("_source")))


def _get_field(name: str) -> Column:
    return expr(f"_fields['{name}']")


def _build_failure_conditions(
    validators: Mapping[str, FieldValidator],
) -> dict[str, Column]:
    return {
        name: isnotnull(_get_field(name)) & ~validators[name](_get_field(name))
        for name in validators
    }


def _with_document(hits: DataFrame, is_valid: Column) -> DataFrame:
    typed_hits = hits.withColumn(
        "_source", when(is_valid, col("_source").try_cast(DOCUMENT_SCHEMA))
    )
    hit_id = col("_id").try_cast("string").alias("id")
    document = struct(
        *[
            hit_id if name == "id" else f"_source.{name}"
            for name in DOCUMENT_SCHEMA.names
        ]
    )
    return typed_hits.withColumn("document", when(is_valid, document)).drop(
        *_TEMP_COLUMNS
    )


def _find_undeclared_keys() -> Column:
    def get_extra_keys(fields: Column, schema: StructType) -> Column:
        return or_empty(F.filter(map_keys(fields), lambda key: ~key.isin(schema.names)))

    def get_nested_extra_keys(name: str) -> Column:
        people = or_empty(array_elements(_get_field(name)))
        keys = transform(
            people,
            lambda person: get_extra_keys(members(person), PEOPLE_ARRAY.elementType),
        )
        return transform(flatten(keys), lambda key: concat(lit(f"{name}."), key))

    undeclared_keys = concat(
        get_extra_keys(col("_fields"), DOCUMENT_SCHEMA),
        *map(get_nested_extra_keys, PEOPLE_FIELDS),
    )
    return sort_array(array_distinct(undeclared_keys))

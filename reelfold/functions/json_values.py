"""Type checks and accessors for JSON values stored as Spark variants.

`from_json` coerces types and ignores unknown keys, so it cannot be used to validate documents.
A variant preserves both types and keys. A missing value is SQL null, whereas JSON null is a
variant. The predicates in this module never return null.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    get,
    lit,
    md5,
    schema_of_variant,
    try_parse_json,
    when,
)

_PLAIN_DECIMAL_PATTERN = r"\A-?[0-9]+(\.[0-9]+)?\z"


def parse_json_value(text: Column) -> Column:
    """Parse `text` as exactly one JSON value, or return null."""
    # The parser ignores anything after the first value. Wrap the text in an array ending with a
    # sentinel it cannot contain, so trailing content causes a parse error or extra elements.
    sentinel = md5(text)
    elements = array_elements(
        try_parse_json(concat(lit("["), text, lit(',"'), sentinel, lit('"]')))
    )
    validated = F.filter(
        array(elements), lambda arr: as_string(get(arr, 1)) == sentinel
    )
    return get(get(validated, 0), 0)


def members(value: Column) -> Column:
    """Return a JSON object as a map of variants, or null for any other type."""
    return value.try_cast("map<string,variant>")


def array_elements(value: Column) -> Column:
    """Return a JSON array as an array of variants, or null for any other type."""
    return value.try_cast("array<variant>")


def matches_type(value: Column, pattern: str) -> Column:
    """Check whether the value's type string, such as `ARRAY<STRING>`, matches the regex `pattern`.

    JSON null has type `VOID`. Within an array, nulls take the type of the other elements, object
    schemas are merged, and mixed element types resolve to `VARIANT`.
    """
    return coalesce(schema_of_variant(value).rlike(rf"\A({pattern})\z"), lit(False))


def as_string(value: Column) -> Column:
    """Return the value of a JSON string, or null for any other type."""
    return when(matches_type(value, "STRING"), value.try_cast("string"))


def is_numeric_or_null(value: Column) -> Column:
    """Check whether the value is JSON null, a number, or a plain decimal string such as `7.5`."""
    is_decimal_string = coalesce(
        as_string(value).rlike(_PLAIN_DECIMAL_PATTERN), lit(False)
    )
    return matches_type(value, "VOID|BIGINT|DECIMAL.*|DOUBLE") | is_decimal_string

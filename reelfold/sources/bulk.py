"""Bulk API actions for a search server: one JSON header line and one body line per document."""

from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    explode,
    from_json,
    get,
    lit,
    map_keys,
    parse_json,
    sort_array,
    split,
    to_json,
)
from pyspark.sql.types import MapType

from reelfold.functions import json_values
from reelfold.schemas import DOCUMENT_SCHEMA, INDEX_NAME, STRING, struct

BulkOp = Literal["index", "update", "delete"]

ACTIONS_PER_FILE = 10_000

_ACTION_HEADER_SCHEMA = MapType(STRING, struct(_index=STRING, _id=STRING))
_FAILFAST_OPTIONS = {"mode": "FAILFAST"}


def build_bulk_actions(df: DataFrame, op: BulkOp, index: str = INDEX_NAME) -> DataFrame:
    """Build `(id, action)` rows for the bulk API.

    An `index` action replaces the whole document, `update` sets only the columns of `df`, and
    `delete` has no body. Each action is a single value, so it is never split across files or
    requests.
    """
    metadata = F.struct(lit(index).alias("_index"), col("id").alias("_id"))
    parts = [F.struct(metadata.alias(op))]
    if op == "index":
        parts.append(F.struct(*DOCUMENT_SCHEMA.names))
    elif op == "update":
        parts.append(F.struct(F.struct(*df.drop("id").columns).alias("doc")))
    lines = [to_json(part, {"ignoreNullFields": "false"}) for part in parts]
    return df.select("id", concat_ws("\n", *lines).alias("action"))


def write_actions(
    actions_df: DataFrame, path: str, per_file: int = ACTIONS_PER_FILE
) -> None:
    """Write actions to the new directory `path` as NDJSON files ready for a bulk endpoint."""
    actions_df.select("action").write.option("maxRecordsPerFile", per_file).text(path)


def read_actions(spark: SparkSession, path: str, op: BulkOp) -> DataFrame:
    """Read index or update files as `op`, `_index`, `_id`, the struct `doc` and its `doc_keys`."""
    # Quotes inside JSON strings are escaped, so this prefix occurs only at the start of an action.
    action_prefix = f'{{"{op}":{{'
    lines_df = (
        spark.read.text(path, lineSep=action_prefix)
        .filter("value != ''")
        .select(split(concat(lit(action_prefix), "value"), "\n").alias("lines"))
    )
    header = get("lines", 0)
    body = get("lines", 1)
    fields = json_values.members(parse_json(body))
    if op == "index":
        doc = from_json(body, DOCUMENT_SCHEMA, _FAILFAST_OPTIONS)
    else:
        doc = from_json(body, struct(doc=DOCUMENT_SCHEMA), _FAILFAST_OPTIONS)["doc"]
        fields = json_values.members(fields["doc"])
    return lines_df.select(
        explode(from_json(header, _ACTION_HEADER_SCHEMA, _FAILFAST_OPTIONS)).alias(
            "op", "target"
        ),
        doc.alias("doc"),
        sort_array(map_keys(fields)).alias("doc_keys"),
    ).select("op", "target.*", "doc", "doc_keys")

"""Index dumps: documents wrapped in hit envelopes, as JSON Lines or pretty-printed JSON arrays."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    lit,
    monotonically_increasing_id,
    pmod,
    to_json,
    xxhash64,
)
from pyspark.sql.types import VariantType

from reelfold.schemas import DOCUMENT_SCHEMA, DOUBLE, INDEX_NAME, STRING, struct

HIT_SCHEMA = struct(_index=STRING, _id=STRING, _score=DOUBLE, _source=DOCUMENT_SCHEMA)
# For external dumps: variants preserve the original keys and JSON types for validation.
RAW_HIT_SCHEMA = struct(_id=VariantType(), _source=VariantType())

_JSON_ARRAY_OPTIONS = {
    "ignoreNullFields": "false",
    "pretty": "true",
    "writeNonAsciiCharacterAsCodePoint": "true",
}


def dump_documents(documents_df: DataFrame, path: str, index: str = INDEX_NAME) -> None:
    """Write one hit per line to the new directory `path`, including null fields."""
    documents_df.select(*_build_hit_columns(index, DOCUMENT_SCHEMA.names)).write.json(
        path, ignoreNullFields=False
    )


def read_dump(spark: SparkSession, path: str) -> DataFrame:
    """Read the hits written by `dump_documents`. A malformed line fails the read."""
    return spark.read.json(path, schema=HIT_SCHEMA, mode="FAILFAST")


def dump_json_arrays(
    documents_df: DataFrame,
    path: str,
    index: str = INDEX_NAME,
    hits_per_file: int = 1000,
) -> None:
    """Write one ASCII-only JSON array per file, for tools that load an entire file at once.

    An array cannot be split across tasks, so the number of files grows with the index. In this
    format the document id appears only in `_id`.
    """
    file_count = max(1, math.ceil(documents_df.count() / hits_per_file))
    hit = F.struct(
        *_build_hit_columns(
            index, [name for name in DOCUMENT_SCHEMA.names if name != "id"]
        )
    )
    arrays_df = documents_df.groupBy(pmod(xxhash64("id"), lit(file_count))).agg(
        to_json(collect_list(hit), _JSON_ARRAY_OPTIONS).alias("hits")
    )
    arrays_df.select("hits").write.option("maxRecordsPerFile", 1).text(path)


def read_json_arrays(spark: SparkSession, path: str) -> DataFrame:
    """Read each hit's unvalidated `_id` and `_source`, plus its `origin` (file and order within it).

    A file that is not valid JSON produces one row with null `_id` and `_source`.
    """
    hits_df = spark.read.json(path, schema=RAW_HIT_SCHEMA, multiLine=True)
    origin = F.struct(
        col("_metadata.file_path").alias("file"),
        monotonically_increasing_id().alias("place"),
    )
    return hits_df.withColumn("origin", origin)


def _build_hit_columns(index: str, fields: list[str]) -> list[Column]:
    return [
        lit(index).alias("_index"),
        col("id").alias("_id"),
        lit(1.0).alias("_score"),
        F.struct(*fields).alias("_source"),
    ]

"""Term positions, term frequencies and term frequency changes for a document corpus."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    broadcast,
    col,
    concat_ws,
    count,
    explode,
    expr,
    inline,
    lit,
    posexplode,
    sort_array,
    struct,
)
from pyspark.sql.types import ArrayType

from reelfold.functions.analysis import terms
from reelfold.plans.joins import flag_matches, skew_join
from reelfold.plans.scratch import materialize
from reelfold.plans.sizes import with_size_stats
from reelfold.schemas import TEXT_FIELDS

POSTING_KEY = ["id", "field", "term"]


def analyze_text(
    documents: DataFrame,
    fields: Sequence[str] = TEXT_FIELDS,
    possessive_first: bool = False,
) -> DataFrame:
    """Return `(id, field, item, position, term)` for each non-stop-word token, without a shuffle.

    `item` is the text's index in its array, and `position` also counts dropped tokens.
    """

    def as_text_array(field: str) -> Column:
        is_array = isinstance(documents.schema[field].dataType, ArrayType)
        return col(field) if is_array else array(field)

    text_arrays = documents.select(
        "id", _unpivot_fields({field: as_text_array(field) for field in fields})
    )
    texts = text_arrays.select("id", "field", posexplode("value").alias("item", "text"))
    exploded_terms = posexplode(terms("text", possessive_first)).alias(
        "position", "term"
    )
    return texts.select("id", "field", "item", exploded_terms).filter(
        "term IS NOT NULL"
    )


def postings(documents: DataFrame, fields: Sequence[str] = TEXT_FIELDS) -> DataFrame:
    """Return `(id, field, field_length, term, tf, opens_text)` per distinct term of each text."""
    concatenated = {field: concat_ws(" ", field) for field in fields}
    texts = documents.select("id", _unpivot_fields(concatenated))
    # Run-length encode each text's sorted terms to compute term frequencies without a shuffle.
    run_ends_sql = (
        "transform(terms, (term, at) -> if(term = get(terms, at + 1), NULL, at + 1))"
    )
    runs_sql = """transform(run_ends, (last, at) ->
        struct(terms[last - 1] AS term, bigint(last - nvl(get(run_ends, at - 1), 0)) AS tf))"""
    return (
        texts.select(
            "id", "field", sort_array(array_compact(terms("value"))).alias("terms")
        )
        .selectExpr("*", f"array_compact({run_ends_sql}) AS run_ends")
        .selectExpr("*", "bigint(size(terms)) AS field_length")
        .selectExpr(
            "id", "field", "field_length", f"posexplode({runs_sql}) AS (place, run)"
        )
        # Flag each text's first posting so that field statistics count the text exactly once.
        .selectExpr("id", "field", "field_length", "run.*", "place = 0 AS opens_text")
    )


def term_frequencies(
    documents: DataFrame,
    fields: Sequence[str] = TEXT_FIELDS,
    term_filter: DataFrame | None = None,
) -> DataFrame:
    """Compute the statistics needed for ranking, with one row per field, term and document.

    These are `tf` and `field_length` for the document, `df` for the term, and `field_docs` and
    `mean_length` for the field. Given a `term_filter` of distinct terms, other terms are dropped
    during the scan, while lengths and document counts still cover the whole corpus.
    """
    postings_df = postings(documents, fields)
    if term_filter is None:
        postings_df = postings_df.withColumn("wanted", lit(True))
    else:
        postings_df = flag_matches(postings_df, term_filter, "wanted").filter(
            "wanted OR opens_text"
        )
    postings_df = materialize(postings_df)
    return with_corpus_stats(
        postings_df.filter("wanted"), compute_field_stats(postings_df)
    )


def compute_field_stats(postings_df: DataFrame) -> DataFrame:
    """Compute, per field, the number of documents with postings and their mean field length."""
    by_field = postings_df.filter("opens_text").groupBy("field")
    return by_field.agg(
        count("*").alias("field_docs"), avg("field_length").alias("mean_length")
    )


def with_corpus_stats(postings_df: DataFrame, field_stats: DataFrame) -> DataFrame:
    """Add document frequency (`df`) and the per-field stats from `compute_field_stats`.

    `postings_df` must contain every posting for each term that it includes.
    """
    term_freqs = postings_df.select("field", "term", "id", "tf", "field_length")
    doc_freqs = with_size_stats(
        term_freqs.groupBy("field", "term").agg(count("*").alias("df"))
    )
    return skew_join(term_freqs, doc_freqs, ["field", "term"]).join(
        broadcast(field_stats), "field"
    )


def term_changes(
    old_documents: DataFrame, new_documents: DataFrame, fields: Sequence[str]
) -> DataFrame:
    """Return `(id, field, term, old_tf, new_tf)` for each term frequency that changed.

    Only ids present in both DataFrames are compared, and unchanged texts are not analyzed.
    """
    new_versions = with_size_stats(
        new_documents.select("id", struct(*fields).alias("new"))
    )
    versions = old_documents.select("id", struct(*fields).alias("old")).join(
        new_versions, "id"
    )
    version_pairs = {field: array(f"old.{field}", f"new.{field}") for field in fields}
    changed_texts = (
        versions.select("id", _unpivot_fields(version_pairs))
        .filter("NOT value[0] <=> value[1]")
        .select("id", "field", posexplode("value").alias("version", "text"))
    )
    term_freqs = (
        changed_texts.select(
            "id", "field", "version", explode(terms("text")).alias("term")
        )
        .filter("term IS NOT NULL")
        .groupBy(*POSTING_KEY)
        .agg(
            expr("count_if(version = 0) AS old_tf"),
            expr("count_if(version = 1) AS new_tf"),
        )
    )
    return term_freqs.filter("old_tf != new_tf")


def _unpivot_fields(columns: dict[str, Column]) -> Column:
    """Unpivot columns into `(field, value)` rows."""
    structs = [
        struct(lit(name).alias("field"), columns[name].alias("value"))
        for name in columns
    ]
    return inline(array(*structs))

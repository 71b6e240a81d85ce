"""Case-insensitive substring search for a batch of requests, using a single query plan.

A row matches a request if each of the request's `terms` occurs in one of the row's texts. There
are no wildcards. Null and empty terms are ignored, so a request without terms matches every row.

Each distinct term is searched for once. Texts and terms are joined on the term's leading n-gram,
which shuffles ids instead of texts. Each text is then fetched once to verify its candidate terms.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    collect_set,
    concat,
    concat_ws,
    explode,
    expr,
    lit,
)

from reelfold.plans.joins import skew_join
from reelfold.plans.sizes import repartition_if_needed

# Terms are lowercased, so an uppercase separator prevents matches that span two texts.
SEPARATOR = "X"

# N-gram lengths in UTF-8 bytes. A term's join key is its longest prefix of one of these lengths.
_NGRAM_BYTE_LENGTHS = (1, 3, 6)


def explode_request_terms(requests: DataFrame) -> DataFrame:
    """Return one row per request and distinct lowercased `term` (or null), with `term_count`."""
    non_empty_terms_sql = "filter(coalesce(terms, array()), term -> term != '')"
    normalized_terms = expr(
        f"array_distinct(transform({non_empty_terms_sql}, term -> lower(term)))"
    )
    return requests.withColumn("terms", normalized_terms).selectExpr(
        *requests.drop("terms").columns,
        "size(terms) AS term_count",
        "explode_outer(terms) AS term",
    )


def find_terms(
    df: DataFrame, text_cols: Sequence[Column], request_terms: DataFrame
) -> DataFrame:
    """Return `(id, term)` for each of `request_terms` found in a row's lowercased `text_cols`."""
    concatenated = df.select("id", concat_ws(SEPARATOR, *text_cols).alias("text"))
    texts = repartition_if_needed(concatenated, "id", growth=sum(_NGRAM_BYTE_LENGTHS))
    prefix_length_sql = f"array_max(filter(array{_NGRAM_BYTE_LENGTHS}, width -> width <= octet_length(term)))"
    terms = request_terms.select("term").dropna().distinct()
    term_prefixes = terms.selectExpr(
        "term", f"substr(binary(term), 1, {prefix_length_sql}) AS gram"
    )
    ngrams_sql = ", ".join(
        f"substr(bytes, place, {length})" for length in _NGRAM_BYTE_LENGTHS
    )
    ngrams = (
        texts.selectExpr("id", "binary(text) AS bytes")
        .selectExpr("*", "explode(sequence(1, length(bytes))) AS place")
        .selectExpr("id", f"explode(array({ngrams_sql})) AS gram")
    )
    candidates = skew_join(ngrams, term_prefixes, "gram")
    candidates_by_id = candidates.groupBy("id").agg(collect_set("term").alias("terms"))
    return candidates_by_id.join(texts, "id").selectExpr(
        "id", "explode(filter(terms, term -> contains(text, term))) AS term"
    )


def match_requests(
    df: DataFrame,
    request_terms: DataFrame,
    term_matches: DataFrame,
    exact_col: str | None = None,
) -> DataFrame:
    """Return one row per request and matching row, with the columns of both except `terms`.

    `request_terms` comes from `explode_request_terms`, and `term_matches` from `find_terms`. If
    `exact_col` is given, it must also equal the request's `exact_value`, unless that is null.
    """
    request_cols = request_terms.drop("term", "term_count").columns
    with_terms = (
        # Repartition by id so that the deduplication, count and join share one shuffle.
        skew_join(term_matches.repartition("id").distinct(), request_terms, "term")
        .groupBy("id", *request_cols, "term_count")
        .count()
        .filter("count = term_count")
        .join(df, "id")
    )
    # Requests without terms join on a constant key (all rows), or on their exact value if set.
    row_keys = lit([SEPARATOR])
    request_key = lit(SEPARATOR)
    if exact_col is not None:
        with_terms = with_terms.filter(
            f"exact_value IS NULL OR exact_value = {exact_col}"
        )
        row_keys = array_append(row_keys, concat(lit("="), exact_col))
        request_key = coalesce(concat(lit("="), "exact_value"), request_key)
    without_terms = skew_join(
        df.withColumn("listing", explode(row_keys)),
        request_terms.filter("term IS NULL").withColumn(
            "listing", explode(array(request_key))
        ),
        "listing",
        salt_by=["id"],
    )
    return with_terms.select(*request_cols, *df.columns).union(
        without_terms.select(*request_cols, *df.columns)
    )

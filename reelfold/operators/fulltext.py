"""Batch full-text search: join requests to documents on terms, then aggregate per request."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    avg,
    concat,
    concat_ws,
    count,
    count_distinct,
    desc_nulls_last,
    explode,
    explode_outer,
    expr,
    isnotnull,
    when,
)

from reelfold.functions.analysis import distinct_terms, terms
from reelfold.operators.exact import FILTER_CONDITION
from reelfold.operators.terms import analyze_text
from reelfold.plans.joins import skew_join
from reelfold.plans.ordering import top_k
from reelfold.plans.scratch import materialize
from reelfold.plans.sizes import with_size_stats
from reelfold.schemas import ROLES, TEXT_FIELDS

# Standard BM25 parameters (Robertson and Zaragoza, 2009).
BM25_K1 = 1.2
B = 0.75

# Round scores before ranking so that floating-point summation order cannot reorder ties.
SCORE_DECIMALS = 6


def tokenize_queries(requests: DataFrame) -> DataFrame:
    """Return `(request_id, position, term, term_count)` for each term of each `query_text`."""
    tokenized = requests.select("request_id", terms("query_text").alias("terms"))
    return tokenized.selectExpr(
        "request_id",
        "posexplode_outer(terms) AS (position, term)",
        "size(array_compact(terms)) AS term_count",
    ).filter("term IS NOT NULL")


def match_documents(
    term_stats: DataFrame, queries: DataFrame, k: int = 10
) -> DataFrame:
    """Return the top `k` documents per query, ranked by the BM25 score of their best field.

    `term_stats` comes from `term_frequencies` and `queries` from `tokenize_queries`.
    """
    return _top_k_by_score(_compute_bm25_scores(term_stats, queries), "score", k)


def match_with_totals(
    term_stats: DataFrame, queries: DataFrame, k: int = 10
) -> DataFrame:
    """Return the `match_documents` results plus the count of documents matching any query term."""
    scores = materialize(_compute_bm25_scores(term_stats, queries))
    return _top_k_by_score(scores, "score", k).join(_count_hits(scores), "request_id")


def _compute_bm25_scores(term_stats: DataFrame, queries: DataFrame) -> DataFrame:
    idf = "ln(1 + (field_docs - df + 0.5D) / (df + 0.5D))"
    length_norm = f"{BM25_K1}D * (1 - {B}D + {B}D * field_length / mean_length)"
    weights = term_stats.selectExpr(
        "id",
        "field",
        "term",
        f"{idf} * ({BM25_K1}D + 1) * tf / (tf + {length_norm}) AS weight",
    )
    field_scores = [
        f"sum(if(field = '{field}', weight, NULL))" for field in TEXT_FIELDS
    ]
    return (
        skew_join(weights, queries.select("request_id", "term"), "term")
        .groupBy("request_id", "id")
        .agg(expr(f"greatest({', '.join(field_scores)}) AS score"))
    )


def find_related_documents(
    term_stats: DataFrame, requests: DataFrame, k: int = 10
) -> DataFrame:
    """Return the `k` other documents most similar to each `target_id`, by TF-IDF cosine similarity.

    `term_stats` should cover a single field. Only documents sharing a term with a target are scored.
    """
    tfidf_expr = "tf * ln(1 + field_docs / df) AS weight"
    weights = term_stats.selectExpr("id", "term", tfidf_expr)
    norms = weights.groupBy("id").agg(expr("sqrt(sum(weight * weight)) AS norm"))
    target_ids = requests.selectExpr("request_id", "target_id AS id")
    target_weights = materialize(weights.join(target_ids, "id"))
    target_norms = target_weights.groupBy("request_id").agg(
        expr("sqrt(sum(weight * weight)) AS norm")
    )
    target_vectors = target_weights.join(target_norms, "request_id").selectExpr(
        "request_id", "id AS target_id", "term", "weight / norm AS target_weight"
    )
    dot_products = (
        skew_join(weights, with_size_stats(target_vectors), "term")
        .filter("id != target_id")
        .groupBy("request_id", "id")
        .agg(expr("sum(weight * target_weight) AS product"))
    )
    similarities = dot_products.join(norms, "id").withColumn(
        "similarity", expr("product / norm")
    )
    return _top_k_by_score(similarities, "similarity", k)


def find_term_hits(
    df: DataFrame,
    requests: DataFrame,
    fields: Sequence[str],
    keep_columns: Sequence[str],
) -> DataFrame:
    """Return one row per distinct term shared by a row's `fields` and a request's `query_text`.

    The output has `keep_columns`, the request columns other than `query_text`, and `term_count`.
    """
    row_terms = df.select(
        *keep_columns, explode(distinct_terms(concat_ws(" ", *fields))).alias("term")
    )
    request_terms = requests.withColumn(
        "terms", distinct_terms("query_text")
    ).selectExpr(
        *requests.drop("query_text").columns,
        "size(terms) AS term_count",
        "explode_outer(terms) AS term",
    )
    return skew_join(row_terms, request_terms, "term").drop("term")


def extract_document_terms(documents: DataFrame) -> DataFrame:
    """Return `(id, term)` for each distinct term in a document's text fields."""
    full_text = concat_ws(" ", *TEXT_FIELDS)
    return documents.select("id", explode(distinct_terms(full_text)).alias("term"))


def match_any_term(postings: DataFrame, queries: DataFrame) -> DataFrame:
    """Return the distinct `(request_id, id)` pairs where the query and document share a term."""
    matches = skew_join(
        postings.select("id", "term"), queries.select("request_id", "term"), "term"
    )
    return matches.select("request_id", "id").distinct()


def filtered_search(
    documents: DataFrame, requests: DataFrame, hits: DataFrame, k: int = 50
) -> DataFrame:
    """Filter each request's `hits` and return the `k` top-rated, with the total filtered count."""
    filters = requests.select("request_id", "genre", "min_rating", "max_rating")
    output_columns = ["id", "title", "imdb_rating"]
    candidates = skew_join(hits, filters, "request_id").join(
        documents.select(*output_columns, "genres"), "id"
    )
    filtered_hits = materialize(
        candidates.filter(FILTER_CONDITION).select("request_id", *output_columns)
    )
    top_hits = top_k(
        filtered_hits, ["request_id"], [desc_nulls_last("imdb_rating"), "id"], k
    )
    return top_hits.select("request_id", "rank", *output_columns).join(
        _count_hits(filtered_hits), "request_id"
    )


def search_facets(documents: DataFrame, hits: DataFrame) -> DataFrame:
    """Return the hit count and mean rating per request and genre; null means no genre."""
    genre = explode_outer(array_distinct(array_compact("genres")))
    return (
        hits.join(documents.select("id", "genres", "imdb_rating"), "id")
        .withColumn("genre", genre)
        .groupBy("request_id", "genre")
        .agg(count("*").alias("hits"), avg("imdb_rating").alias("mean_rating"))
    )


def match_all_terms(
    df: DataFrame,
    requests: DataFrame,
    fields: Sequence[str],
    key_columns: Sequence[str],
) -> DataFrame:
    """Match requests to rows with all their terms in `fields`. `key_columns` must be a unique key."""
    hits = find_term_hits(
        df, requests.select("request_id", "query_text"), fields, key_columns
    )
    counts = hits.groupBy("request_id", "term_count", *key_columns).count()
    return counts.filter("count <=> term_count").select("request_id", *key_columns)


def phrase_search(
    documents: DataFrame,
    requests: DataFrame,
    fields: Sequence[str] = ("title", "description"),
) -> DataFrame:
    """Count phrase matches per field: all query terms at the same relative positions.

    Matching tokens are grouped by the phrase start position they imply.
    """
    phrase_terms = tokenize_queries(requests).withColumnRenamed("position", "offset")
    group_columns = ["request_id", "id", "field"]
    phrase_matches = (
        skew_join(analyze_text(documents, fields), phrase_terms, "term")
        .groupBy(*group_columns, "item", "term_count", expr("position - offset"))
        .count()
        .filter("count <=> term_count")
    )
    return phrase_matches.groupBy(*group_columns).agg(count("*").alias("occurrences"))


def match_nested(documents: DataFrame, requests: DataFrame) -> DataFrame:
    """Count each document's people in a request's `role` matching its `target_id` and any term.

    A null id or query text disables that condition. Both must match the same array element.
    """
    stack_args = ", ".join(f"'{role}', {role}s" for role in ROLES)
    people = (
        documents.selectExpr(
            "id", f"stack({len(ROLES)}, {stack_args}) AS (role, people)"
        )
        .selectExpr("id", "role", "posexplode(people) AS (item, person)")
        .filter("person IS NOT NULL")
    )
    # A person's join keys are their name terms, `#<id>`, and the wildcard `#`.
    id_keys = expr("array('#', concat('#', person.id))")
    person_keys = concat(distinct_terms("person.name"), id_keys)
    request_keys = when(
        isnotnull("query_text"), distinct_terms("query_text")
    ).otherwise(expr("array(concat('#', coalesce(target_id, '')))"))
    keyed_people = people.select(
        "id",
        "role",
        "item",
        expr("person.id AS person_id"),
        explode(person_keys).alias("key"),
    )
    keyed_requests = requests.select(
        "request_id", "role", "target_id", explode(request_keys).alias("key")
    )
    return (
        skew_join(keyed_people, keyed_requests, ["role", "key"])
        .filter("target_id IS NULL OR target_id = person_id")
        .groupBy("request_id", "id")
        .agg(count_distinct("item").alias("people"))
    )


def _count_hits(hits: DataFrame) -> DataFrame:
    return hits.groupBy("request_id").agg(count("*").alias("total_hits"))


def _top_k_by_score(scores: DataFrame, score_col: str, k: int) -> DataFrame:
    order_by = [F.round(score_col, SCORE_DECIMALS).desc(), "id"]
    return top_k(scores, ["request_id"], order_by, k).select(
        "request_id", "rank", "id", score_col
    )

"""Queries on raw, unstemmed document values: filtering, sorting, prefix and fuzzy matching."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    count,
    desc_nulls_last,
    explode,
    levenshtein,
    lit,
    lower,
    row_number,
)

from reelfold.functions.analysis import words
from reelfold.plans.joins import skew_join
from reelfold.plans.ordering import top_k
from reelfold.plans.sizes import with_size_stats

# Applied after joining documents to requests. A null genre array or rating fails any filter on it.
FILTER_CONDITION = """(genre IS NULL OR array_contains(genres, genre))
    AND (min_rating IS NULL OR imdb_rating >= min_rating)
    AND (max_rating IS NULL OR imdb_rating <= max_rating)"""

MAX_EDIT_DISTANCE = 2


def filter_documents(documents: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the documents that match all of a request's id, title, genre and rating filters.

    Each request uses its most selective filter as the join key, with rating ranges expanded into
    integer buckets. The remaining filters are applied after the join.
    """

    def bucket_sql(rating_expr: str) -> str:
        return f"floor(least(greatest({rating_expr}, 0), 10))"

    document_keys_expr = f"""array_distinct(concat(
        array('all', 'id:' || id, 'title:' || title, 'band:' || {bucket_sql("imdb_rating")}),
        transform(coalesce(genres, array()), name -> 'genre:' || name)))"""
    request_keys_expr = f"""CASE
        WHEN target_id IS NOT NULL THEN array('id:' || target_id)
        WHEN exact_value IS NOT NULL THEN array('title:' || exact_value)
        WHEN genre IS NOT NULL THEN array('genre:' || genre)
        WHEN min_rating IS NULL AND max_rating IS NULL THEN array('all')
        ELSE transform(sequence({bucket_sql("nvl(min_rating, 0)")}, {bucket_sql("nvl(max_rating, 10)")}),
                       number -> 'band:' || number) END"""
    keyed_documents = documents.selectExpr(
        "id", "title", "imdb_rating", "genres", f"explode({document_keys_expr}) AS key"
    )
    keyed_requests = requests.selectExpr("*", f"explode({request_keys_expr}) AS key")
    return (
        skew_join(keyed_documents, keyed_requests, "key")
        .filter(f"(exact_value IS NULL OR title = exact_value) AND {FILTER_CONDITION}")
        .select("request_id", "id", "title", "imdb_rating")
    )


def sort_documents(documents: DataFrame, sort_key: str, k: int = 100) -> DataFrame:
    """Return the top `k` documents by a key such as `-imdb_rating`, adding `sort_key` and `rank`.

    In both directions, nulls sort last and ties are broken by ascending id.
    """
    direction = desc_nulls_last if sort_key.startswith("-") else asc_nulls_last
    order_by = [direction(sort_key.removeprefix("-")), "id"]
    top_documents = (
        documents.orderBy(*order_by).limit(k).withColumn("sort_key", lit(sort_key))
    )
    rank = row_number().over(Window.partitionBy("sort_key").orderBy(*order_by))
    return top_documents.withColumn("rank", rank)


def suggest_titles(documents: DataFrame, requests: DataFrame, k: int = 10) -> DataFrame:
    """Return the `k` top-rated distinct titles starting with each `query_text`, ignoring case."""
    max_prefix_length = 4
    titles = documents.selectExpr("title", "imdb_rating", "lower(title) AS text")
    titles = titles.filter("title != ''")
    prefixes_expr = f"transform(sequence(1, least({max_prefix_length}, length(text))), n -> left(text, n))"
    queries = requests.selectExpr("request_id", "lower(query_text) AS typed")
    candidates = (
        skew_join(
            titles.selectExpr("*", f"explode({prefixes_expr}) AS key"),
            queries.selectExpr("*", f"left(typed, {max_prefix_length}) AS key"),
            "key",
        )
        .filter("startswith(text, typed)")
        .groupBy("request_id", "title")
        .agg(count("*").alias("films"), F.max("imdb_rating").alias("best_rating"))
    )
    top_titles = top_k(
        candidates, ["request_id"], [desc_nulls_last("best_rating"), "title"], k
    )
    return top_titles.select("request_id", "rank", "title", "films", "best_rating")


def fuzzy_title_search(documents: DataFrame, requests: DataFrame) -> DataFrame:
    """Fuzzy-match `query_text` against title words, returning each document's minimum distance.

    The allowed edit distance is 0 for queries of up to two characters, 1 for up to five, and 2
    otherwise. With `d` edits, at least one of `d + 1` disjoint query segments is unchanged and
    shifts by at most `d` positions (Li et al., "Pass-Join", 2011), so joining on length, position
    and segment produces no false negatives.
    """
    query_segments = (
        requests.filter("query_text != ''")
        .selectExpr("request_id", "lower(query_text) AS sought")
        .selectExpr("*", f"least(length(sought) DIV 3, {MAX_EDIT_DISTANCE}) AS allowed")
        .selectExpr("*", "least(2, length(sought) DIV (allowed + 1)) AS width")
        .selectExpr("*", "explode(sequence(1, 1 + allowed * width, width)) AS start")
        .selectExpr("*", "substr(sought, start, width) AS piece")
        .selectExpr("*", "explode(sequence(start - allowed, start + allowed)) AS place")
        .selectExpr("*", "explode(sequence(-allowed, allowed)) AS growth")
        .selectExpr(
            "request_id",
            "sought",
            "allowed",
            "piece",
            "CAST(place AS INT) AS place",
            "CAST(length(sought) + growth AS INT) AS letters",
        )
    )
    # Single-character segments only come from queries that allow at most one edit.
    max_position_by_width = {1: 3, 2: 1 + 3 * MAX_EDIT_DISTANCE}
    segments_expr = ", ".join(
        f"struct({position} AS place, substr(word, {position}, {width}) AS piece)"
        for width, max_position in max_position_by_width.items()
        for position in range(1, max_position + 1)
    )
    title_words = documents.select("id", "title", explode(words("title")).alias("word"))
    title_words = title_words.withColumn("word", lower("word"))
    word_segments = (
        title_words.select("word")
        .distinct()
        .selectExpr(
            "word", "length(word) AS letters", f"inline(array({segments_expr}))"
        )
    )
    matched_words = (
        skew_join(word_segments, query_segments, ["letters", "place", "piece"])
        .select("word", "request_id", "sought", "allowed")
        .distinct()
        .withColumn("distance", levenshtein("word", "sought", MAX_EDIT_DISTANCE))
        .filter("distance BETWEEN 0 AND allowed")
    )
    return (
        skew_join(title_words, with_size_stats(matched_words), "word")
        .groupBy("request_id", "id", "title")
        .agg(F.min("distance").alias("distance"))
    )

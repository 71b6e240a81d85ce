"""Jobs that run the saved search requests against the stored index.

Ranked and filtered searches use a stored term table when one is available: either the one in
`terms_dir` (an output directory of `term_frequencies`), or the index's own if it is up to date.
Otherwise they re-analyse the documents.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from reelfold.indexing.term_store import TermStore
from reelfold.jobs.state import find_maintained_index, read_documents
from reelfold.operators import exact, fulltext
from reelfold.operators.terms import term_frequencies
from reelfold.plans.frames import union_all
from reelfold.plans.scratch import materialize
from reelfold.plans.sizes import repartition_if_needed
from reelfold.schemas import INDEX_NAME, TEXT_FIELDS
from reelfold.sources.tables import read_requests

SORT_KEYS = ("title", "-title", "imdb_rating", "-imdb_rating")


class _Corpus:
    """An index's documents and terms. Terms come from a term store if available, else are computed."""

    def __init__(
        self, spark: SparkSession, data_dir: str, terms_dir: str | None, index_name: str
    ):
        self.documents = read_documents(spark, data_dir, index_name)
        self._store = None
        if terms_dir:
            self._store = TermStore(spark, f"{terms_dir}/terms")
            if not self._store.exists:
                raise FileNotFoundError(f"There is no term table in {terms_dir}.")
        elif index := find_maintained_index(spark, data_dir, index_name):
            self._store = (
                index.terms if index.terms.index_version == index.version else None
            )

    def term_table(
        self, fields: Sequence[str], queries: DataFrame | None = None
    ) -> DataFrame:
        query_terms = None if queries is None else queries.select("term").distinct()
        if self._store:
            return self._store.read(fields, query_terms)
        return term_frequencies(
            repartition_if_needed(self.documents, "id"), fields, query_terms
        )

    def hits(self, requests: DataFrame) -> DataFrame:
        queries = materialize(fulltext.tokenize_queries(requests))
        if self._store:
            postings = self._store.postings(queries.select("term").distinct())
        else:
            postings = fulltext.extract_document_terms(
                repartition_if_needed(self.documents, "id")
            )
        return fulltext.match_any_term(postings, queries)


def match_documents(
    spark: SparkSession,
    data_dir: str,
    terms_dir: str | None = None,
    index_name: str = INDEX_NAME,
) -> DataFrame:
    """Return the top 10 documents for each full-text request, ranked by BM25."""
    corpus = _Corpus(spark, data_dir, terms_dir, index_name)
    queries = materialize(
        fulltext.tokenize_queries(read_requests(spark, data_dir, "match"))
    )
    return fulltext.match_documents(corpus.term_table(TEXT_FIELDS, queries), queries)


def related_films(
    spark: SparkSession,
    data_dir: str,
    terms_dir: str | None = None,
    index_name: str = INDEX_NAME,
) -> DataFrame:
    """Return the top 10 documents by description similarity for each requested document."""
    term_table = _Corpus(spark, data_dir, terms_dir, index_name).term_table(
        ["description"]
    )
    return fulltext.find_related_documents(
        term_table, read_requests(spark, data_dir, "related")
    )


def filtered_search(
    spark: SparkSession,
    data_dir: str,
    terms_dir: str | None = None,
    index_name: str = INDEX_NAME,
) -> DataFrame:
    """Return each full-text request's 50 top-rated hits that pass its genre and rating filters."""
    corpus = _Corpus(spark, data_dir, terms_dir, index_name)
    requests = read_requests(spark, data_dir, "match")
    return fulltext.filtered_search(corpus.documents, requests, corpus.hits(requests))


def search_facets(
    spark: SparkSession,
    data_dir: str,
    terms_dir: str | None = None,
    index_name: str = INDEX_NAME,
) -> DataFrame:
    """Return the hit count and mean rating per genre, over all hits of each full-text request."""
    corpus = _Corpus(spark, data_dir, terms_dir, index_name)
    hits = corpus.hits(read_requests(spark, data_dir, "match"))
    return fulltext.search_facets(corpus.documents, hits)


def phrase_search(
    spark: SparkSession, data_dir: str, index_name: str = INDEX_NAME
) -> DataFrame:
    """Find titles and descriptions that contain each requested phrase, ignoring inflection."""
    return fulltext.phrase_search(
        *_read_text_inputs(spark, data_dir, index_name, "phrase")
    )


def match_nested(
    spark: SparkSession, data_dir: str, index_name: str = INDEX_NAME
) -> DataFrame:
    """Find documents in which a single person matches both the requested id and name."""
    return fulltext.match_nested(
        *_read_text_inputs(spark, data_dir, index_name, "nested")
    )


def filter_documents(
    spark: SparkSession, data_dir: str, index_name: str = INDEX_NAME
) -> DataFrame:
    """Filter documents by each request's exact id, title, genre and rating range."""
    return exact.filter_documents(*_read_inputs(spark, data_dir, index_name, "filter"))


def fuzzy_title_search(
    spark: SparkSession, data_dir: str, index_name: str = INDEX_NAME
) -> DataFrame:
    """Find documents with a title word that fuzzy-matches a possibly misspelt query word."""
    return exact.fuzzy_title_search(
        *_read_text_inputs(spark, data_dir, index_name, "fuzzy")
    )


def title_suggestions(
    spark: SparkSession, data_dir: str, index_name: str = INDEX_NAME
) -> DataFrame:
    """Return the 10 top-rated titles that autocomplete each prefix."""
    return exact.suggest_titles(*_read_inputs(spark, data_dir, index_name, "suggest"))


def sort_documents(
    spark: SparkSession, data_dir: str, index_name: str = INDEX_NAME
) -> DataFrame:
    """Return the first 100 documents sorted by title and by rating, ascending and descending."""
    documents = read_documents(spark, data_dir, index_name).select(
        "id", "title", "imdb_rating"
    )
    ranked = union_all(exact.sort_documents(documents, key) for key in SORT_KEYS)
    return ranked.select("sort_key", "rank", *documents.columns)


def _read_inputs(
    spark: SparkSession, data_dir: str, index_name: str, endpoint: str
) -> tuple[DataFrame, DataFrame]:
    return read_documents(spark, data_dir, index_name), read_requests(
        spark, data_dir, endpoint
    )


def _read_text_inputs(
    spark: SparkSession, data_dir: str, index_name: str, endpoint: str
) -> tuple[DataFrame, DataFrame]:
    documents, requests = _read_inputs(spark, data_dir, index_name, endpoint)
    return repartition_if_needed(documents, "id"), requests

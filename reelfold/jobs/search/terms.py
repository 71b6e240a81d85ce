"""Jobs that extract and maintain the terms of the stored index."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from reelfold.indexing.term_store import TermStore
from reelfold.jobs.state import LAST_SYNCED, read_documents
from reelfold.operators import terms
from reelfold.operators.changes import filter_changed_since
from reelfold.operators.summaries import find_frequent_words
from reelfold.plans.scratch import materialize
from reelfold.plans.sizes import repartition_if_needed
from reelfold.schemas import INDEX_NAME
from reelfold.sources.cursors import Cursor
from reelfold.sources.output import Output
from reelfold.sources.tables import read_table

_FILM_TEXT_FIELDS = ("title", "description")


def analyze_text(
    spark: SparkSession, data_dir: str, index_name: str = INDEX_NAME
) -> DataFrame:
    """Extract English and Russian search terms, with positions, from the five indexed text fields."""
    return terms.analyze_text(_read_corpus(spark, data_dir, index_name))


def term_frequencies(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    index_name: str = INDEX_NAME,
) -> DataFrame:
    """Write the index's term table to `terms`, including the counts needed for ranking."""
    store = TermStore(spark, Output(spark, out_dir).path("terms"))
    store.replace(read_documents(spark, data_dir, index_name))
    return store.read().drop("mean_length")


def update_term_index(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    since: Cursor = LAST_SYNCED,
    index_name: str = INDEX_NAME,
) -> DataFrame:
    """Write the term frequency changes caused by changed films as upserts and deletes."""
    changed_films = filter_changed_since(
        read_table(spark, data_dir, "film_work"), since
    )
    documents = read_documents(spark, data_dir, index_name)
    term_changes = terms.term_changes(documents, changed_films, _FILM_TEXT_FIELDS)
    actions = term_changes.withColumn(
        "action", expr("if(new_tf > 0, 'upsert', 'delete')")
    )
    return (
        Output(spark, out_dir).publish("term_changes", actions, "action").drop("action")
    )


def refresh_term_table(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    since: Cursor = LAST_SYNCED,
    index_name: str = INDEX_NAME,
) -> DataFrame:
    """Update the `terms` table with the text of changed films, building it first if missing."""
    store = TermStore(spark, Output(spark, out_dir).path("terms"))
    documents = read_documents(spark, data_dir, index_name)
    if not store.exists:
        store.replace(documents)
    changed_films = filter_changed_since(
        read_table(spark, data_dir, "film_work"), since
    )
    changed_texts = changed_films.select("id", *_FILM_TEXT_FIELDS)
    store.update(
        materialize(documents.drop(*_FILM_TEXT_FIELDS).join(changed_texts, "id"))
    )
    return store.read().drop("mean_length")


def approx_frequent_terms(
    spark: SparkSession,
    data_dir: str,
    min_share: float = 0.002,
    index_name: str = INDEX_NAME,
) -> DataFrame:
    """Find the most frequent words in the indexed descriptions, as stop word candidates."""
    return find_frequent_words(
        _read_corpus(spark, data_dir, index_name), "description", min_share
    )


def _read_corpus(spark: SparkSession, data_dir: str, index_name: str) -> DataFrame:
    return repartition_if_needed(read_documents(spark, data_dir, index_name), "id")

"""Topic modelling of film descriptions using LDA over hashed, stemmed terms."""

from math import log
from typing import NamedTuple

from pyspark.ml.feature import IDF, ElementwiseProduct, HashingTF
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_compact, broadcast, desc, expr, lower

from reelfold.functions.analysis import terms, tokens
from reelfold.learning.allocation import fit_dominant_topics
from reelfold.plans.ordering import top_k
from reelfold.plans.scratch import materialize

NUM_LABEL_WORDS = 6
# Terms in at most this fraction of films get full weight. More frequent terms are down-weighted,
# to no less than MIN_WEIGHT.
MIN_LABEL_TERM_SHARE = 0.02
MIN_WEIGHT = 0.05


class TopicModelResult(NamedTuple):
    """Topic labels in `themes (topic, words)`; dominant topics in `films (id, topic, weight, words)`."""

    themes: DataFrame
    films: DataFrame


def description_topics(
    films: DataFrame, topics: int = 30, passes: int = 8, num_features: int = 1 << 15
) -> TopicModelResult:
    """Fit a topic model and assign each film a topic, or null if its description has no terms.

    Each of the `passes` samples from all films. All terms are hashed into `num_features` buckets
    and weighted by IDF, so the model has one weight per topic and feature at any corpus size.
    """
    # Repartition to use every core; inference costs far more per film than this shuffle.
    num_partitions = int(films.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tokenized = materialize(
        films.repartition(num_partitions, "id").select(
            "id",
            tokens("description").alias("token"),
            terms("description", possessive_first=True).alias("term"),
        )
    )
    corpus = tokenized.select("id", array_compact("term").alias("terms"))
    assignments = corpus.selectExpr(
        "id", "int(NULL) AS topic", "double(NULL) AS weight"
    )
    if not corpus.filter("size(terms) > 0").isEmpty():
        assignments = fit_dominant_topics(
            _weighted_counts(corpus, num_features), num_features, topics, passes
        )

    topic_labels = materialize(
        _top_topic_words(tokenized.join(assignments.dropna(), "id"))
    )
    # Safe to broadcast: there is only one row per topic.
    labelled = assignments.join(broadcast(topic_labels), "topic", "left")
    return TopicModelResult(
        topic_labels, labelled.select("id", "topic", "weight", "words")
    )


def _weighted_counts(corpus: DataFrame, num_features: int) -> DataFrame:
    counts = HashingTF(
        inputCol="terms", outputCol="counts", numFeatures=num_features
    ).transform(corpus)
    scaled_idf = IDF(inputCol="counts").fit(counts).idf.toArray() / -log(
        MIN_LABEL_TERM_SHARE
    )
    weights = Vectors.dense((scaled_idf**2).clip(MIN_WEIGHT, 1))
    scaler = ElementwiseProduct(
        scalingVec=weights, inputCol="counts", outputCol="features"
    )
    return scaler.transform(counts)


def _top_topic_words(documents: DataFrame) -> DataFrame:
    """Return, for each topic, the terms that are frequent in its films and rare elsewhere.

    Each term is shown in its most common surface form, which is more readable than the stem.
    """
    dedup_terms_expr = (
        "filter(uses, (use, at) -> NOT use.term <=> get(uses, at - 1).term)"
    )
    term_scores = (
        documents.selectExpr("topic", "sort_array(arrays_zip(term, token)) AS uses")
        .selectExpr("topic", f"inline({dedup_terms_expr})")
        .filter("term IS NOT NULL")
        .groupBy("topic", "term", lower("token").alias("spelling"))
        .count()
        .groupBy("topic", "term")
        .agg(
            F.sum("count").alias("films"),
            expr("max((count, spelling)).spelling AS spelling"),
        )
        .withColumn(
            "typical", expr("films * (films / sum(films) OVER (PARTITION BY term))")
        )
    )
    top_terms = top_k(
        term_scores, ["topic"], [desc("typical"), "term"], NUM_LABEL_WORDS
    )
    words_expr = (
        "array_join(sort_array(collect_list((rank, spelling))).spelling, ' ') AS words"
    )
    return top_terms.groupBy("topic").agg(expr(words_expr))

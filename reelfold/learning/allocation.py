"""Latent Dirichlet allocation (LDA) using online variational Bayes with vectorized inference.

Each pass is one Spark job: tasks infer the topics of their documents, and an aggregation sums the
expected counts per feature. Only the model, one weight per topic and feature, is collected to the
driver.

The learning rate schedule and seeded sampling match `pyspark.ml.clustering.LDA` at a subsampling
rate of 1, so both produce the same topic mixtures. Spark's implementation infers one document at a
time, which is much slower.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id, unwrap_udt

from reelfold.learning import inference
from reelfold.plans.scratch import materialize

# Pickle the inference module by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(inference)

# With a decay this low, each pass almost entirely replaces the previous model.
LEARNING_DECAY = 0.01
# Seed for the initial topic parameters of every document when applying the fitted model.
_ASSIGNMENT_SEED = 1421925485


def fit_dominant_topics(
    documents: DataFrame, columns: int, topics: int, passes: int, seed: int = 1
) -> DataFrame:
    """Fit LDA to sparse vectors `(id, features)` and return each dominant `topic` and its `weight`.

    Both are null for an empty vector. Each pass samples the documents with replacement at a
    fraction of 1.
    """
    spark = documents.sparkSession
    vector = unwrap_udt("features")
    corpus = documents.select(
        "id",
        monotonically_increasing_id().alias("number"),
        vector["indices"].alias("columns"),
        vector["values"].alias("counts"),
    ).persist()
    try:
        rng = spark._jvm.java.util.Random(seed)
        model = (
            _sample_initial_values(spark, rng.nextLong(), topics * columns)
            .reshape(topics, columns)
            .T
        )
        for iteration in range(passes):
            sampled = corpus.drop("id").sample(True, 1.0, rng.nextLong())
            expected_counts = _expected_counts(sampled, model, rng.nextLong())
            learning_rate = (iteration + 2) ** -LEARNING_DECAY
            model = (1 - learning_rate) * model + learning_rate * (
                expected_counts + 1 / topics
            )
        return materialize(_assign_topics(corpus, model))
    finally:
        corpus.unpersist()


def _expected_counts(corpus: DataFrame, model: np.ndarray, seed: int) -> np.ndarray:
    """Compute the expected term counts per feature and topic under `model` (the E-step)."""
    spark = corpus.sparkSession
    topics = model.shape[1]
    initial_gammas = [
        _sample_initial_values(spark, seed + i, topics)
        for i in range(corpus.rdd.getNumPartitions())
    ]
    topic_cols = [f"topic_{topic}" for topic in range(topics)]
    weights = spark.sparkContext.broadcast(inference.term_weights(model))

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        initial_gamma = initial_gammas[TaskContext.get().partitionId()]
        sums = np.zeros(weights.value.shape)
        for batch in batches:
            _, unique_rows, sample_counts = np.unique(
                batch["number"], return_index=True, return_counts=True
            )
            inference.add_expected_counts(
                sums,
                batch.take(unique_rows),
                sample_counts,
                weights.value,
                initial_gamma,
            )
        feature_ids = np.flatnonzero(sums.any(axis=1))
        yield pa.record_batch(
            [feature_ids, *sums[feature_ids].T], ["column", *topic_cols]
        )

    schema = ", ".join(["column long", *[f"{name} double" for name in topic_cols]])
    totals = (
        corpus.mapInArrow(count_partition, schema)
        .groupBy("column")
        .sum(*topic_cols)
        .toArrow()
    )
    weights.destroy()
    feature_ids, *counts_by_topic = (column.to_numpy() for column in totals.columns)
    expected_counts = np.zeros(model.shape)
    expected_counts[feature_ids] = np.column_stack(counts_by_topic)
    return expected_counts


def _assign_topics(corpus: DataFrame, model: np.ndarray) -> DataFrame:
    spark = corpus.sparkSession
    initial_gamma = _sample_initial_values(spark, _ASSIGNMENT_SEED, model.shape[1])
    weights = spark.sparkContext.broadcast(inference.term_weights(model))

    def assign_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            mixtures = inference.infer_topic_mixtures(
                batch, weights.value, initial_gamma
            )
            is_empty = ~mixtures.any(axis=1)
            topic = pa.array(mixtures.argmax(axis=1), pa.int32(), mask=is_empty)
            weight = pa.array(mixtures.max(axis=1), mask=is_empty)
            yield pa.record_batch(
                [batch["id"], topic, weight], ["id", "topic", "weight"]
            )

    return corpus.mapInArrow(
        assign_partition, f"id {dict(corpus.dtypes)['id']}, topic int, weight double"
    )


def _sample_initial_values(spark: SparkSession, seed: int, size: int) -> np.ndarray:
    """Sample initial values from a gamma distribution with mean 1 and standard deviation 0.1."""
    distributions = spark._jvm.breeze.stats.distributions
    # Pass the seed as two 32-bit words. Py4J would send a small seed as an int, which produces a
    # different random sequence than a long.
    seed_words = spark.sparkContext._gateway.new_array(spark._jvm.int, 2)
    seed_words[0], seed_words[1] = np.array([seed], ">i8").view(">i4").tolist()
    rng = spark._jvm.org.apache.commons.math3.random.MersenneTwister(seed_words)
    samples = distributions.Gamma(100.0, 0.01, distributions.RandBasis(rng)).sample(
        size
    )
    return np.array(samples.mkString(" ").split(), float)

"""Query plan helpers that keep the corpus operators' groups bounded and evenly distributed."""

from collections.abc import Callable
from functools import wraps

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.pandas.group_ops import PandasCogroupedOps

from reelfold.plans.components import connected_components
from reelfold.plans.joins import skew_join
from reelfold.plans.scratch import loop_scratch, materialize

# Hash partitioning is balanced only if each shuffle partition gets several groups.
_GROUPS_PER_PARTITION = 3
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def checkpoint_and_release_shuffles(df: DataFrame) -> DataFrame:
    """Write `df` to a shared scratch table and delete its upstream shuffle files.

    Otherwise they would remain until the next garbage collection, alongside the next phase's files.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def leaves_only_its_result(step: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a DataFrame transform to checkpoint its result and drop its other scratch tables."""

    @wraps(step)
    def wrapper(df: DataFrame, *args, **kwargs) -> DataFrame:
        with loop_scratch(df.sparkSession) as keep_only:
            result = checkpoint_and_release_shuffles(step(df, *args, **kwargs))
            keep_only(result)
        return result

    return wrapper


def unwrap(wrapped_df: DataFrame, **new_columns: Column) -> DataFrame:
    """Flatten the `row` struct and add `new_columns`, replacing any fields with the same names.

    Operators nest the caller's columns in this struct to avoid name collisions with their own.
    """
    row = col("row")
    for name, column in new_columns.items():
        row = row.withField(name, column)
    return wrapped_df.select(row.alias("row")).select("row.*")


def estimate_group_count(df: DataFrame, total_load: int, target_load: int) -> int:
    """Return enough hash groups to use all partitions and cap each group at about `target_load`."""
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(_GROUPS_PER_PARTITION * num_partitions, -(-total_load // target_load))


def salted_cogroup(
    build_df: DataFrame, probe_df: DataFrame, key: str, load: Column, bucket_load: int
) -> PandasCogroupedOps:
    """Cogroup a bounded number of build rows per `key` with any number of probe rows.

    Each key's probe rows are salted into buckets (`lane`) whose `load` sums to about `bucket_load`,
    and its build rows are replicated to every bucket. `probe_df` is read twice.
    """
    bucket_counts = materialize(
        probe_df.groupBy(key).agg(ceil(F.sum(load) / bucket_load).alias("lanes"))
    )
    replicated_df = build_df.join(bucket_counts, key).withColumn(
        "lane", explode(sequence(lit(0), col("lanes") - 1))
    )
    salted_df = skew_join(probe_df, bucket_counts, key).withColumn(
        "lane", pmod(xxhash64(*probe_df.columns), "lanes")
    )
    # Fresh column ids avoid ambiguous references when both sides derive from the same table.
    left, right = (
        side.toDF(*side.columns).groupBy(key, "lane")
        for side in (replicated_df, salted_df)
    )
    return left.cogroup(right)


def assign_connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add `component_id`, the minimum `first_id` in each component, to `nodes (node, first_id)`.

    `edges (a, b)` are undirected. Nodes must be distinct, and are read twice.
    """
    labels = materialize(connected_components(materialize(edges.where("a != b"))))
    component_ids = materialize(
        labels.join(nodes, "node")
        .groupBy("label")
        .agg(F.min("first_id").alias("component_id"))
    )
    return nodes.join(skew_join(labels, component_ids, "label"), "node", "left").select(
        *nodes.columns, coalesce("component_id", "first_id").alias("component_id")
    )

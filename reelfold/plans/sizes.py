"""DataFrame size estimates and the planning decisions based on them."""

import re

from pyspark.sql import DataFrame, SparkSession

from reelfold.plans.scratch import materialize

# Below this size no task can be slow, so rebalancing would cost more than it saves.
NEGLIGIBLE_BYTES = 3 << 20


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the `explain("cost")` size estimate: close for file scans, far too high after a join."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_single_task(rows: DataFrame, multiplier: int = 1) -> bool:
    """Return whether the estimated size of `rows`, times `multiplier`, fits in a single task."""
    return estimate_size_bytes(rows) * multiplier <= NEGLIGIBLE_BYTES


def fits_broadcast(rows: DataFrame, multiplier: int = 1) -> bool:
    """Return whether the estimated size of `rows`, times `multiplier`, fits the broadcast threshold."""
    threshold = _get_conf_bytes(
        rows.sparkSession, "spark.sql.autoBroadcastJoinThreshold"
    )
    return estimate_size_bytes(rows) * multiplier <= threshold


def with_size_stats(rows: DataFrame) -> DataFrame:
    """Return `rows` with reliable size statistics, for a join side that is probably small.

    Without them, Spark starts shuffling the large side before it finds that it could broadcast.
    """
    return rows if fits_broadcast(rows) else materialize(rows)


def repartition_if_needed(
    table: DataFrame, unique_key: str, growth: int = 1
) -> DataFrame:
    """Repartition a table with too few row groups to use all cores, before expensive per-row work.

    `growth` is the factor by which that work expands the data. A large table already has enough
    row groups and is not shuffled.
    """
    spark = table.sparkSession
    cores = spark.sparkContext.defaultParallelism
    full_parallelism_bytes = cores * _get_conf_bytes(
        spark, "spark.sql.files.maxPartitionBytes"
    )
    if (
        fits_single_task(table, growth)
        or estimate_size_bytes(table) >= full_parallelism_bytes
    ):
        return table
    return table.repartition(cores, unique_key)


def _get_conf_bytes(spark: SparkSession, key: str) -> int:
    setting = spark.conf.get(key).strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(number) * 1024 ** ["", *"kmgtp"].index(unit)

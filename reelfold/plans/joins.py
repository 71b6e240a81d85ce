"""Equi-joins that stay efficient whether the left side is small, or large with hot keys.

Adaptive query execution splits a skewed join only when both sides come directly from a shuffle.
These helpers also cover the other cases by salting hot keys detected from a sample. They never
force a broadcast: Spark broadcasts a side only if its size is below the session's threshold.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    desc,
    explode,
    isnotnull,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from reelfold.plans.sizes import fits_broadcast, fits_single_task

SAMPLE_FRACTION = 0.01
MIN_SAMPLED_ROWS = 100

_SALT_COLUMN = "_salt"


def detect_hot_keys(rows: DataFrame, keys: Sequence[str]) -> list[int]:
    """Return the hashes of all hot keys, including null. Sampling errors only affect performance."""
    if fits_single_task(rows):
        return []
    # A key is hot if it would fill half of an average partition, which bounds the hot key count.
    max_hot_keys = 2 * _get_salt_count(rows)
    top_key_counts = (
        rows.select(xxhash64(*keys).alias("key"))
        .sample(SAMPLE_FRACTION, seed=1)
        .rollup("key")
        .count()
        .orderBy(desc("count"), asc_nulls_first("key"))
        .take(1 + max_hot_keys)
    )
    # The first row is the rollup's grand total.
    total = top_key_counts[0]["count"] if top_key_counts else 0
    min_count = max(MIN_SAMPLED_ROWS, total / max_hot_keys)
    return [key for key, count in top_key_counts[1:] if count >= min_count]


def skew_join(
    rows: DataFrame,
    other: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    sample_from: DataFrame | None = None,
    salt_by: Sequence[str] | None = None,
) -> DataFrame:
    """Join `rows` to `other`, salting the hot keys of `rows` to spread them across tasks.

    `how` is inner, left, left_semi or left_anti. If `rows` is expensive to compute, pass a plain
    table with a similar key distribution as `sample_from`. The salt is a hash of all columns, or
    only of those in `salt_by`, which lets the scan prune the others if they are unused.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(
            f"A {how} join would repeat the unmatched rows of the copied side."
        )
    keys = [on] if isinstance(on, str) else list(on)
    if any(dict(rows.dtypes)[key] != dict(other.dtypes)[key] for key in keys):
        raise ValueError(
            "Keys of different types hash differently, so salting would lose rows."
        )
    if fits_broadcast(other):
        return rows.join(other, keys, how)
    if fits_broadcast(rows):
        # Spark cannot broadcast the preserved side of an outer join, but it can broadcast its keys.
        right_df = (
            other
            if how == "inner"
            else other.join(rows.select(*keys), keys, "left_semi")
        )
        return rows.join(right_df, keys, how)
    hot_hashes = detect_hot_keys(rows if sample_from is None else sample_from, keys)
    salted_df = _add_salt(rows, keys, hot_hashes, salt_by or rows.columns)
    return _join_salted(salted_df, other, keys, hot_hashes, how)


def flag_matches(
    rows: DataFrame,
    keys: DataFrame,
    flag_col: str,
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Add a boolean `flag_col` marking rows whose key is in `keys`, which must be distinct."""
    joined_df = skew_join(
        rows, keys.withColumn(flag_col, lit(True)), keys.columns, "left", sample_from
    )
    return joined_df.withColumn(flag_col, isnotnull(flag_col))


@contextmanager
def repeated_join(
    rows: DataFrame, key: str
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that inner-joins `rows` on `key`, salting and shuffling `rows` only once.

    The repartitioned data is cached until the context exits. `rows` should be a materialized
    table, so Spark can recompute cached blocks from it after an executor is lost.
    """
    if fits_single_task(rows):
        yield lambda other: rows.join(other, key)
        return
    hot_hashes = detect_hot_keys(rows, [key])
    salted_df = _add_salt(rows, [key], hot_hashes, rows.columns)
    partition_cols = [key, _SALT_COLUMN] if hot_hashes else [key]
    cached_df = (
        salted_df.repartition(*partition_cols)
        .sortWithinPartitions(*partition_cols)
        .persist()
    )
    try:
        # The planner uses a cache's partitioning only after the cache is populated.
        cached_df.count()
        yield lambda other: _join_salted(cached_df, other, [key], hot_hashes, "inner")
    finally:
        cached_df.unpersist()


def _get_salt_count(rows: DataFrame) -> int:
    return max(32, int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def _add_salt(
    rows: DataFrame, keys: list[str], hot_hashes: list[int], salt_by: Sequence[str]
) -> DataFrame:
    """Add a salt column that distributes the rows of hot keys, if there are any."""
    if not hot_hashes:
        return rows
    # The partition id separates exact duplicates; unlike rand(), it is stable across task retries.
    salt = pmod(F.hash(spark_partition_id(), *salt_by), lit(_get_salt_count(rows)))
    return rows.withColumn(
        _SALT_COLUMN, when(xxhash64(*keys).isin(hot_hashes), salt).otherwise(0)
    )


def _join_salted(
    salted_df: DataFrame,
    other: DataFrame,
    keys: list[str],
    hot_hashes: list[int],
    how: str,
) -> DataFrame:
    """Join `salted_df` to `other`, replicating the hot-key rows of `other` once per salt value."""
    if not hot_hashes:
        return salted_df.join(other, keys, how)
    max_salt = when(
        xxhash64(*keys).isin(hot_hashes), _get_salt_count(salted_df) - 1
    ).otherwise(0)
    replicated_df = other.withColumn(_SALT_COLUMN, explode(sequence(lit(0), max_salt)))
    return salted_df.join(replicated_df, [*keys, _SALT_COLUMN], how).drop(_SALT_COLUMN)

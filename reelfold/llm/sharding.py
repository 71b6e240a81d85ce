"""Split rows into contiguous shards of similar byte size, using only built-in DataFrame functions.

A row's global cumulative size is the total of all preceding range partitions plus a running total
within its own. No task processes more than one partition, regardless of the number of shards.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    greatest,
    lit,
    octet_length,
    row_number,
    spark_partition_id,
    struct,
    xxhash64,
    zeroifnull,
)

from reelfold.llm.layout import checkpoint_and_release_shuffles, unwrap


def stored_size(text: Column) -> Column:
    """Return the UTF-8 byte length of `text` (0 if null), plus one byte for a separator."""
    return zeroifnull(octet_length(text)).cast("long") + 1


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    order_by: Sequence[Column | str] = ("doc_id",),
    size: Column | None = None,
) -> DataFrame:
    """Add a zero-based `shard` and `slot`, the consecutive zero-based row index within the shard.

    Rows are sorted by `order_by`, nulls first, and assigned to the shard containing their middle
    byte. Each shard is therefore within one row of the target size, and may be empty if there are
    fewer rows than shards or a row is larger than a shard. `size` defaults to the `stored_size` of
    `text`; values that are null or below 1 count as 1.

    A hash of the other columns breaks ties, so even a hot key is split evenly. Duplicate rows each
    get a slot, and empty input gives empty output. Existing `shard` and `slot` columns are replaced.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard.")
    size = stored_size(col("text")) if size is None else size
    tiebreakers = [xxhash64(struct("*").cast("string")), spark_partition_id()]
    sort_keys = [
        col(key) if isinstance(key, str) else key for key in (*order_by, *tiebreakers)
    ]
    partitioned = checkpoint_and_release_shuffles(
        docs.select(
            struct("*").alias("row"),
            greatest(size.cast("long"), lit(1)).alias("size"),
            struct(*[key.alias(f"key{i}") for i, key in enumerate(sort_keys)]).alias(
                "key"
            ),
        )
        .repartitionByRange("key")
        .withColumn("part", spark_partition_id())
    )

    # Both broadcast tables are bounded: one row per partition, and one per shard.
    preceding_window = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    partition_offsets = (
        partitioned.groupBy("part")
        .agg(F.sum("size").alias("bytes"), count("*").alias("rows"))
        .select(
            "part",
            zeroifnull(F.sum("bytes").over(preceding_window)).alias("bytes_before"),
            zeroifnull(F.sum("rows").over(preceding_window)).alias("rows_before"),
            F.sum("bytes").over(Window.partitionBy()).alias("total"),
        )
    )
    running_window = (
        Window.partitionBy("part")
        .orderBy("key")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    sharded = (
        partitioned.join(broadcast(partition_offsets), "part")
        .withColumn("stop", col("bytes_before") + F.sum("size").over(running_window))
        .select(
            "row",
            (col("rows_before") + row_number().over(running_window)).alias("number"),
            expr(
                f"INT(CAST(2 * stop - size AS DECIMAL(19)) * {num_shards} DIV (2 * total)) AS shard"
            ),
        )
    )
    shard_offsets = sharded.groupBy("shard").agg(F.min("number").alias("first"))
    return unwrap(
        sharded.join(broadcast(shard_offsets), "shard"),
        shard=col("shard"),
        slot=col("number") - col("first"),
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write `assign_shards` output as Parquet to a new directory `path`, partitioned by `shard`."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )

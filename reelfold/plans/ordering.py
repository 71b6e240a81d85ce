"""Ranking and running aggregates for groups of any size.

A regular window function sends a whole group to one task. These helpers range-partition the rows,
process each partition independently, and combine the results for a group using one summary row
per partition.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from reelfold.plans.scratch import materialize
from reelfold.plans.sizes import fits_single_task, with_size_stats

SortOrder = Sequence[Column | str]

_PARTITION_COLUMN = "_slice"


def number_rows(
    df: DataFrame, group_by: Sequence[str], order_by: SortOrder
) -> DataFrame:
    """Add `row_no`, the 1-based row number within each group, and `group_rows`, the group size.

    Group keys must not be null, and `order_by` must have no ties. An empty `group_by` treats all
    rows as one group.
    """
    if not group_by:
        return number_rows(df.withColumn("_all", lit(0)), ["_all"], order_by).drop(
            "_all"
        )
    window = Window.partitionBy(*group_by)
    if fits_single_task(df):
        row_no = row_number().over(window.orderBy(*order_by)).cast("long")
        return df.withColumns({"row_no": row_no, "group_rows": count("*").over(window)})
    # The generated ids are consecutive within a partition, which avoids a second shuffle.
    partitioned_df = materialize(
        df.repartitionByRange(*group_by, *order_by)
        .sortWithinPartitions(*group_by, *order_by)
        .withColumns(
            {
                _PARTITION_COLUMN: spark_partition_id(),
                "_place": monotonically_increasing_id(),
            }
        )
    )
    offsets_df = (
        partitioned_df.groupBy(_PARTITION_COLUMN, *group_by)
        .agg(count("*").alias("_rows"), F.max("_place").alias("_last"))
        .select(
            _PARTITION_COLUMN,
            *group_by,
            (
                F.sum("_rows").over(window.orderBy(_PARTITION_COLUMN)) - col("_last")
            ).alias("_offset"),
            F.sum("_rows").over(window).alias("group_rows"),
        )
    )
    return partitioned_df.join(
        with_size_stats(offsets_df), [_PARTITION_COLUMN, *group_by]
    ).select(*df.columns, expr("_place + _offset AS row_no"), "group_rows")


def top_k(
    df: DataFrame, group_by: Sequence[str], order_by: SortOrder, k: int
) -> DataFrame:
    """Return the first `k` rows of each group, with a 1-based `rank` column."""
    pushdown_threshold = int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )
    if k <= pushdown_threshold:
        # Spark also applies this limit before the shuffle, so a task sends at most k rows per group.
        rank = row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
        return df.withColumn("rank", rank).filter(col("rank") <= k)
    top_df = number_rows(df, group_by, order_by).filter(col("row_no") <= k)
    return top_df.select(*df.columns, expr("CAST(row_no AS INT) AS rank"))


def preceding_max(
    df: DataFrame, group_by: Sequence[str], order_by: SortOrder, **values: Column
) -> DataFrame:
    """Add one column per keyword with the maximum over the group's preceding rows, or null."""
    return _with_preceding_aggregate(df, group_by, order_by, values, F.max, greatest)


def preceding_min(
    df: DataFrame, group_by: Sequence[str], order_by: SortOrder, **values: Column
) -> DataFrame:
    """Add one column per keyword with the minimum over the group's preceding rows, or null."""
    return _with_preceding_aggregate(df, group_by, order_by, values, F.min, least)


def preceding_sum(
    df: DataFrame, group_by: Sequence[str], order_by: SortOrder, **values: Column
) -> DataFrame:
    """Add one column per keyword with the sum over the group's preceding rows."""
    return _with_preceding_aggregate(
        df,
        group_by,
        order_by,
        values,
        F.sum,
        lambda local, carry: zeroifnull(local) + zeroifnull(carry),
    )


def _with_preceding_aggregate(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: SortOrder,
    values: dict[str, Column],
    aggregate: Callable[[Column | str], Column],
    combine: Callable[[Column, Column], Column],
) -> DataFrame:
    partitioned_df = materialize(
        df.repartitionByRange(*group_by, *order_by).withColumn(
            _PARTITION_COLUMN, spark_partition_id()
        )
    )
    frame_bounds = (Window.unboundedPreceding, -1)
    preceding_partitions = (
        Window.partitionBy(*group_by)
        .orderBy(_PARTITION_COLUMN)
        .rowsBetween(*frame_bounds)
    )
    preceding_rows = (
        Window.partitionBy(_PARTITION_COLUMN, *group_by)
        .orderBy(*order_by)
        .rowsBetween(*frame_bounds)
    )
    carry = struct(
        *[aggregate(name).over(preceding_partitions).alias(name) for name in values]
    )
    carry_df = (
        partitioned_df.groupBy(_PARTITION_COLUMN, *group_by)
        .agg(*[aggregate(value).alias(name) for name, value in values.items()])
        .select(
            _PARTITION_COLUMN,
            *group_by,
            when(count("*").over(preceding_partitions) > 0, carry).alias("_carry"),
        )
        .filter("_carry IS NOT NULL")
    )
    # Only a partition's first group can start in an earlier partition, so there is at most one
    # carry-over row per partition and the broadcast is safe.
    return partitioned_df.join(
        broadcast(carry_df), [_PARTITION_COLUMN, *group_by], "left"
    ).select(
        *df.columns,
        *[
            combine(aggregate(value).over(preceding_rows), col(f"_carry.{name}")).alias(
                name
            )
            for name, value in values.items()
        ],
    )

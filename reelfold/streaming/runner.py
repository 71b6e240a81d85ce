"""Runner for streaming queries that merge their micro-batches into stored tables."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from reelfold.plans.scratch import scratch_scope
from reelfold.sources.stored import StoredTable


def start(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame], None],
    output_tables: Sequence[StoredTable],
    checkpoint: str,
    interval: str | None,
) -> StreamingQuery:
    """Call `process_batch` on each micro-batch of `stream_df`, resuming from `checkpoint`.

    With a trigger `interval` such as `10 seconds`, the query runs until stopped. Without one, it
    processes the available data and terminates. Spark replays an unfinished batch on restart, so
    `process_batch` must be idempotent. For an aggregation, each batch contains the updated groups.

    `output_tables` are the tables that `process_batch` writes to. Versions of them that this run
    created and has since superseded are removed after each batch.
    """

    def run_batch(batch: DataFrame, _batch_id: int) -> None:
        with scratch_scope(batch.sparkSession):
            process_batch(batch)
        for table in output_tables:
            table.release_old_versions()

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(run_batch)
        .trigger(**trigger)
    )
    return writer.start(checkpointLocation=checkpoint)

"""Intermediate tables written to shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from reelfold import files

_scope_paths: ContextVar[list[str] | None] = ContextVar("scratch_scope", default=None)
_loop_paths: ContextVar[list[str] | None] = ContextVar("scratch_loop", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    return tempfile.gettempdir()


def new_scratch_dir(spark: SparkSession) -> str:
    """Return a new path under the checkpoint directory, deleted when the scope or application ends."""
    path = f"{get_checkpoint_dir(spark)}/reelfold-{uuid.uuid4().hex}"
    scope_paths = _scope_paths.get()
    if scope_paths is None:
        fs, hadoop_path = files.resolve_path(spark, path)
        fs.mkdirs(hadoop_path)
        fs.deleteOnExit(hadoop_path)
    else:
        scope_paths.append(path)
    if (loop_paths := _loop_paths.get()) is not None:
        loop_paths.append(path)
    return path


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch directories on exit, so long-running loops do not leak them."""
    created_paths: list[str] = []
    token = _scope_paths.set(created_paths)
    try:
        yield
    finally:
        _scope_paths.reset(token)
        for path in created_paths:
            files.remove_created_dir(spark, path)


@contextmanager
def loop_scratch(spark: SparkSession) -> Iterator[Callable[..., None]]:
    """Yield `cleanup_except(*dfs)`, which deletes the block's scratch tables not read by `dfs`.

    A loop that calls it after each iteration needs storage for only two iterations at a time.
    """
    created_paths: list[str] = []

    def cleanup_except(*dfs: DataFrame) -> None:
        in_use = {
            part for df in dfs for file in df.inputFiles() for part in file.split("/")
        }
        for path in [
            path for path in created_paths if path.rpartition("/")[2] not in in_use
        ]:
            files.remove_created_dir(spark, path)
            created_paths.remove(path)

    token = _loop_paths.set(created_paths)
    try:
        yield cleanup_except
    finally:
        _loop_paths.reset(token)
        if (outer_paths := _loop_paths.get()) is not None:
            outer_paths.extend(created_paths)


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to a scratch table and read it back.

    This truncates the lineage and freezes non-deterministic values. Unlike a checkpoint, it also
    gives the planner accurate size statistics, so later joins broadcast the result only if it fits.
    """
    spark = rows.sparkSession
    path = f"{new_scratch_dir(spark)}/rows"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)

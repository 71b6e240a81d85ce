"""SparkSession builder with defaults tuned for these jobs. Any other session also works."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even when that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # INT96 timestamps have no statistics, so cursor filters could not skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Polls, batches and loops reuse more plans than the default 100-entry codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression makes plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, extra_conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create the SparkSession. Omit `master` when `spark-submit` supplies it."""
    builder = SparkSession.builder.appName("reelfold").config(
        map={**SPARK_CONF, **(extra_conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()

"""Change feed health metrics, computed from row save and delete notifications."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, isnotnull, percentile_approx

from reelfold.functions.times import floor_timestamp, micros_between
from reelfold.plans.ordering import preceding_max
from reelfold.schemas import FEEDS

LAG_PERCENTILES = (50, 95, 99)


def filter_valid_notices(notices: DataFrame) -> DataFrame:
    """Return the notices with a known feed and a non-null id."""
    return notices.filter(col("feed").isin(*FEEDS) & isnotnull("id"))


def find_missed_changes(notices: DataFrame) -> DataFrame:
    """Return late-arriving notices that a timestamp-only cursor would have skipped."""
    changes = (
        filter_valid_notices(notices).select("seq", "feed", "id", "modified").distinct()
    )
    with_cursor = preceding_max(changes, ["feed"], ["seq"], cursor_at=col("modified"))
    missed = with_cursor.filter("modified <= cursor_at")
    return missed.withColumn("behind_micros", micros_between("modified", "cursor_at"))


def compute_sync_lag(notices: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Compute daily delivery lag percentiles per feed, with rank error at most `1 / accuracy`."""
    lag_micros = micros_between("modified", "arrived")
    quantiles = [percentile / 100 for percentile in LAG_PERCENTILES]
    daily_stats = (
        notices.select("seq", "feed", "modified", "arrived")
        .distinct()
        .groupBy(
            "feed", floor_timestamp("arrived", timedelta(days=1)).alias("day_start")
        )
        .agg(
            count("*").alias("notices"),
            percentile_approx(lag_micros, quantiles, accuracy).alias("delays"),
        )
    )
    percentile_exprs = [
        f"delays[{i}] AS p{percentile}_micros"
        for i, percentile in enumerate(LAG_PERCENTILES)
    ]
    return daily_stats.selectExpr("feed", "day_start", "notices", *percentile_exprs)

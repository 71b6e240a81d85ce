"""Streams that monitor the change feeds: cursors, hourly rates and bursts of updates.

None of them uses a watermark, because a notice must be counted however late it arrives. There is
no separate deduplication step either, since that would shuffle all copies of a notice to one task.
Instead, every aggregate is insensitive to duplicates: a minimum, a maximum, or a bitmap of `seq`s.

The bitmaps grow with the feed, so they are stored once, in a table sorted by day, rather than in
the streaming state store. Each micro-batch reads only the days it affects.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    col,
    count_if,
    explode,
    expr,
    floor,
    lag,
    lit,
    make_dt_interval,
    sequence,
    shiftright,
    timestamp_micros,
    unix_micros,
    unix_seconds,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from reelfold.functions.times import floor_timestamp, micros_between
from reelfold.operators.notices import filter_valid_notices
from reelfold.plans.joins import skew_join
from reelfold.plans.scratch import materialize
from reelfold.schemas import LONG, STRING, TIMESTAMP, struct
from reelfold.sources.stored import StoredTable
from reelfold.streaming.runner import start

FEED_CURSOR_SCHEMA = struct(feed=STRING, modified=TIMESTAMP, id=STRING, last_seq=LONG)
RATE_SCHEMA = struct(
    feed=STRING,
    hour_start=TIMESTAMP,
    notices=LONG,
    rows_touched=LONG,
    late=LONG,
    max_delay_micros=LONG,
)
RATE_KEY = ["feed", "hour_start"]
BURST_SCHEMA = struct(
    feed=STRING,
    id=STRING,
    first_modified=TIMESTAMP,
    last_modified=TIMESTAMP,
    notices=LONG,
)
BURST_KEY = ["feed", "id", "first_modified"]

# Notices aggregated by catalog row, time window and `block` of 64 consecutive `seq`s.
# `row` is the id prefixed with `#`, or empty for a null id, because key columns cannot be null.
ACTIVITY_SCHEMA = struct(
    day=LONG,
    feed=STRING,
    row=STRING,
    window_start=TIMESTAMP,
    block=LONG,
    seen_bits=LONG,
    late_bits=LONG,
    max_delay_micros=LONG,
    first_modified=TIMESTAMP,
    last_modified=TIMESTAMP,
)
ACTIVITY_KEY = ["day", "feed", "row", "window_start", "block"]

LATE_THRESHOLD_MICROS = 60_000_000


def start_cursor_stream(
    notices: DataFrame,
    cursors: StoredTable,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Track the latest `(modified, id)` and the highest `seq` of each feed."""
    high_water_marks = (
        filter_valid_notices(notices)
        .groupBy("feed")
        .agg(
            F.max(F.struct("modified", "id")).alias("mark"),
            F.max("seq").alias("last_seq"),
        )
        .select("feed", "mark.*", "last_seq")
    )
    return start(high_water_marks, cursors.merge, [cursors], checkpoint, interval)


def start_rate_stream(
    notices: DataFrame,
    rates: StoredTable,
    activity: StoredTable,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain each feed's hourly notice count, distinct row count and delivery delay.

    Exact distinct counts need one entry per row and hour. These are stored in `activity`,
    distributed across the cluster, and only the hours affected by a batch are recomputed.
    """

    def process_batch(batch: DataFrame) -> None:
        batch_activity = _upsert_activity(batch, activity, timedelta(hours=1))
        affected_hours = batch_activity.select("feed", "window_start").distinct()
        hourly_rates = (
            _filter_activity_by_days(activity, batch_activity)
            .groupBy("feed", "window_start")
            .agg(
                F.sum(bit_count("seen_bits")).alias("notices"),
                expr("count(DISTINCT nullif(row, '')) AS rows_touched"),
                F.sum(bit_count("late_bits")).alias("late"),
                F.max("max_delay_micros").alias("max_delay_micros"),
            )
            .join(affected_hours, affected_hours.columns)
        )
        rates.merge(hourly_rates.withColumnRenamed("window_start", "hour_start"))

    return start(notices, process_batch, [rates, activity], checkpoint, interval)


def start_burst_stream(
    notices: DataFrame,
    bursts: StoredTable,
    activity: StoredTable,
    checkpoint: str,
    interval: str | None = None,
    gap_minutes: int = 5,
) -> StreamingQuery:
    """Sessionize each row's updates into bursts, split at gaps longer than `gap_minutes`.

    Bursts that a batch could affect are recomputed from `activity`. Updates within one tumbling
    window of the gap's length always belong to the same burst, so they are pre-aggregated. This
    leaves at most about 100,000 windows per year to sort, however often a row is updated.
    """
    key_cols = ["feed", "row"]
    gap = timedelta(minutes=gap_minutes)
    window_spec = Window.partitionBy(*key_cols).orderBy("window_start")
    idle_micros = micros_between(
        lag("last_modified").over(window_spec), "first_modified"
    )
    burst_aggs = [
        F.min("first_modified").alias("first_modified"),
        F.max("last_modified").alias("last_modified"),
        F.sum("notices").alias("notices"),
    ]

    def process_batch(batch: DataFrame) -> None:
        batch_activity = _upsert_activity(batch, activity, gap)
        nearby_bursts = materialize(_find_nearby_bursts(bursts, batch_activity, gap))
        affected_ranges = batch_activity.select(nearby_bursts.columns).union(
            nearby_bursts
        )
        spans = materialize(_compute_time_spans(affected_ranges))
        day_range = sequence(
            _epoch_day(floor_timestamp("since", gap)), _epoch_day("until")
        )
        days = spans.select(explode(day_range).alias("day"))
        recomputed_bursts = (
            skew_join(_filter_activity_by_days(activity, days), spans, key_cols)
            .filter("first_modified BETWEEN since AND until")
            .withColumn("notices", bit_count("seen_bits"))
            .groupBy(*key_cols, "window_start")
            .agg(*burst_aggs)
            .withColumn("after_pause", idle_micros > gap_minutes * 60_000_000)
            .withColumn("burst", count_if("after_pause").over(window_spec))
            .groupBy(*key_cols, "burst")
            .agg(*burst_aggs)
            .selectExpr("feed", "substr(row, 2) AS id", *BURST_SCHEMA.names[2:])
        )
        stale_keys = nearby_bursts.selectExpr(
            "feed", "substr(row, 2) AS id", "first_modified"
        )
        bursts.merge(recomputed_bursts, deletes=stale_keys)

    return start(
        notices.filter("id IS NOT NULL"),
        process_batch,
        [bursts, activity],
        checkpoint,
        interval,
    )


def _upsert_activity(
    notices: DataFrame, activity: StoredTable, window_duration: timedelta
) -> DataFrame:
    """Upsert a batch of notices into `activity` and return the batch's own aggregated entries."""
    delay = micros_between("modified", "arrived")
    seq_bit = expr("shiftleft(1L, int(seq & 63))")
    window_start = floor_timestamp("modified", window_duration)
    entries = notices.select(
        _epoch_day(window_start).alias("day"),
        "feed",
        expr("nvl('#' || id, '') AS row"),
        window_start.alias("window_start"),
        shiftright("seq", 6).alias("block"),
        seq_bit.alias("seen_bits"),
        when(delay > LATE_THRESHOLD_MICROS, seq_bit).otherwise(0).alias("late_bits"),
        delay.alias("max_delay_micros"),
        col("modified").alias("first_modified"),
        col("modified").alias("last_modified"),
    )
    incoming = materialize(_aggregate_activity(entries))
    existing = _filter_activity_by_days(activity, incoming).join(
        incoming, ACTIVITY_KEY, "left_semi"
    )
    activity.merge(_aggregate_activity(incoming.unionByName(existing)))
    return incoming


def _aggregate_activity(entries: DataFrame) -> DataFrame:
    return entries.groupBy(*ACTIVITY_KEY).agg(
        bit_or("seen_bits").alias("seen_bits"),
        bit_or("late_bits").alias("late_bits"),
        F.max("max_delay_micros").alias("max_delay_micros"),
        F.min("first_modified").alias("first_modified"),
        F.max("last_modified").alias("last_modified"),
    )


def _epoch_day(timestamp: Column | str) -> Column:
    return floor(unix_seconds(timestamp) / 86400)


def _filter_activity_by_days(activity: StoredTable, days_df: DataFrame) -> DataFrame:
    """Return the activity entries for each `day` in `days_df`.

    There are few enough distinct days to collect them and push the filter down to the scan.
    """
    days = [day for (day,) in days_df.select("day").distinct().collect()]
    return activity.read().filter(col("day").isin(days))


def _compute_time_spans(updates: DataFrame) -> DataFrame:
    """Return the first (`since`) and last (`until`) update time of each catalog row."""
    bounds = [
        F.min("first_modified").alias("since"),
        F.max("last_modified").alias("until"),
    ]
    return updates.groupBy("feed", "row").agg(*bounds)


def _find_nearby_bursts(
    bursts: StoredTable, batch_activity: DataFrame, gap: timedelta
) -> DataFrame:
    """Return the stored bursts within `gap` of their row's time span in `batch_activity`."""
    (earliest_micros,) = batch_activity.agg(
        unix_micros(F.min("first_modified"))
    ).first()
    gap_interval = make_dt_interval(secs=lit(int(gap.total_seconds())))
    recent_bursts = (
        bursts.read()
        .filter(
            col("last_modified")
            >= timestamp_micros(lit(earliest_micros).cast("long")) - gap_interval
        )
        .selectExpr("feed", "'#' || id AS row", "first_modified", "last_modified")
    )
    return (
        skew_join(recent_bursts, _compute_time_spans(batch_activity), ["feed", "row"])
        .filter(col("last_modified") >= col("since") - gap_interval)
        .filter(col("first_modified") <= col("until") + gap_interval)
        .select(recent_bursts.columns)
    )

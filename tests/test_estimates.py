"""Check that approximate jobs stay within their documented error bounds of the exact results."""

from collections import defaultdict
from statistics import fmean

from reelfold.functions.times import MICROSECOND
from reelfold.jobs.index.feeds import approx_sync_lag
from reelfold.jobs.insights.summaries import approx_people_per_genre
from tests.compare import to_records, run_sql, read_table_records

EXACT_PEOPLE_COUNT_SQL = """
    SELECT genre_id, role, name, count(DISTINCT person_id) AS people
    FROM person_film_work JOIN genre_film_work USING (film_work_id) JOIN genre g ON g.id = genre_id
    WHERE role IN ('director', 'actor', 'writer') GROUP BY ALL"""


def test_approx_people_per_genre_is_within_three_percent(spark, tables, data_dir):
    for input_dir in (tables, data_dir("sf0.1")):
        approx_counts, exact_counts = (
            {
                (row["genre_id"], row["role"], row["name"]): row["people"]
                for row in to_records(result)
            }
            for result in (
                approx_people_per_genre(spark, input_dir),
                run_sql(EXACT_PEOPLE_COUNT_SQL, input_dir),
            )
        )
        assert approx_counts.keys() == exact_counts.keys()
        assert all(
            abs(approx_counts[key] - exact_counts[key]) <= 0.03 * exact_counts[key]
            for key in exact_counts
        )


def test_lag_percentiles_are_observed_delays_within_rank_tolerance(
    spark, tables, data_dir
):
    for input_dir in (tables, data_dir("sf0.1")):
        delays_by_feed_day = defaultdict(dict)
        for notice in read_table_records(input_dir, "change_notices"):
            day_start = notice["arrived"].timestamp() // 86400 * 86400
            delay = (notice["arrived"] - notice["modified"]) // MICROSECOND
            delays_by_feed_day[notice["feed"], day_start][notice["seq"]] = delay
        for row in to_records(approx_sync_lag(spark, input_dir)):
            delays = delays_by_feed_day.pop(
                (row["feed"], row["day_start"].timestamp())
            ).values()
            assert row["notices"] == len(delays)
            for percentile in (50, 95, 99):
                estimate = row[f"p{percentile}_micros"]
                assert estimate in delays
                assert (
                    100 * fmean(delay <= estimate for delay in delays)
                    >= percentile - 0.1
                )
                assert (
                    100 * fmean(delay < estimate for delay in delays)
                    <= percentile + 0.1
                )
        assert not delays_by_feed_day

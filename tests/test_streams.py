"""Tests for streaming jobs with input split across micro-batches and mid-batch failures."""

import os
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from reelfold.jobs.registry import discover_jobs
from reelfold.sources.tables import read_table
from reelfold.streaming.tables import EDIT_RESULT_SCHEMA
from tests import made_up
from tests.by_hand.search import stream_search_alerts
from tests.made_up import OLD_TIMESTAMP, credits, edit, film, person, uid

STREAM_INPUT_TABLES = {
    "sync_stream": "change_notices",
    "stream_feed_cursors": "change_notices",
    "stream_change_rates": "change_notices",
    "stream_change_bursts": "change_notices",
    "stream_patch_documents": "catalog_edits",
    "stream_search_alerts": "catalog_edits",
    "stream_film_edits": "catalog_edits",
    "stream_provision_users": "login_profiles",
}
SEQ_ORDERED_JOBS = ("stream_film_edits", "stream_provision_users")


def append_feed_file(input_dir: Path, table_name: str, rows: list[dict]) -> None:
    table_dir = input_dir / f"{table_name}.parquet"
    table_dir.mkdir(exist_ok=True)
    part_number = len(os.listdir(table_dir)) + 1
    pq.write_table(
        made_up.make_arrow_table(table_name, rows),
        table_dir / f"part-{part_number}.parquet",
    )
    os.utime(table_dir / f"part-{part_number}.parquet", (part_number, part_number))


# Synthetic login profile.
PROFILE = dict(
    id=uid(1), email="a@example.org", first_name="", last_name="", is_active=True
)


@pytest.mark.parametrize(
    "name, rows",
    [
        (
            "stream_film_edits",
            [edit(seq, "film_work", "update", 1, title="T") for seq in (2, 1)],
        ),
        ("stream_provision_users", [PROFILE | {"seq": seq} for seq in (2, 1)]),
    ],
)
def test_out_of_order_record_fails_stream(spark, tmp_path, name, rows):
    input_dir = made_up.write_tables(
        tmp_path / "in", without=STREAM_INPUT_TABLES[name], film_work=[film(1)]
    )
    for row in rows:
        append_feed_file(tmp_path / "in", STREAM_INPUT_TABLES[name], [row])
    with pytest.raises(StreamingQueryException, match="seq 1 arrived after seq 2"):
        discover_jobs()[name](spark, input_dir, files_per_batch=1)


def test_late_notice_merges_bursts_without_scanning_other_days(
    spark, tmp_path, written_plans
):
    input_dir = made_up.write_tables(tmp_path / "in", without="change_notices")

    def process_notices(*minute_offsets: int) -> list[int]:
        timestamps = {
            offset: OLD_TIMESTAMP + timedelta(minutes=offset)
            for offset in minute_offsets
        }
        rows = [
            dict(seq=offset, feed="f", id="a", modified=ts, arrived=ts)
            for offset, ts in timestamps.items()
        ]
        append_feed_file(tmp_path / "in", "change_notices", rows)
        written_plans.clear()
        bursts_df = discover_jobs()["stream_change_bursts"](
            spark, input_dir, str(tmp_path / "out")
        )
        return [burst.notices for burst in bursts_df.sort("first_modified").collect()]

    assert process_notices(0, 10, 16, 9000) == [1, 1, 1, 1]
    assert process_notices(5) == [3, 1, 1]
    scans = [
        line for line in "".join(written_plans).splitlines() if "burst_activity" in line
    ]
    assert scans and all("EqualTo(day," in scan for scan in scans)

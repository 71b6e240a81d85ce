"""Tests for files exported to external tools, with their contents parsed without Spark."""

import json
from pathlib import Path

import pytest

from reelfold.jobs.index import transfer
from reelfold.sources import bulk, dumps
from reelfold.sources.tables import read_table
from tests.compare import assert_same_rows, read_table_records
from tests.made_up import make_dataframe


def read_part_files(output_dir: Path) -> list[bytes]:
    return [
        data
        for path in sorted(output_dir.glob("part-*"))
        if (data := path.read_bytes())
    ]


@pytest.fixture
def documents(spark, rough_dir):
    return read_table(spark, rough_dir, "movies_index")


def test_dump_writes_one_hit_per_line_with_explicit_nulls(
    documents, rough_dir, tmp_path
):
    dumps.dump_documents(documents, str(tmp_path / "dump"))
    hits = [
        json.loads(line)
        for line in b"".join(read_part_files(tmp_path / "dump")).splitlines()
    ]
    assert {(hit["_index"], hit["_score"]) for hit in hits} == {("movies", 1.0)}
    assert_same_rows(
        [hit["_source"] for hit in hits], read_table_records(rough_dir, "movies_index")
    )


def test_json_array_files_are_indented_ascii_with_id_outside_source(
    documents, rough_dir, tmp_path
):
    dumps.dump_json_arrays(documents, str(tmp_path / "dump"), hits_per_file=10)
    files = read_part_files(tmp_path / "dump")
    assert len(files) == 7 and all(data.isascii() and b"\n  " in data for data in files)
    hits = [hit for data in files for hit in json.loads(data)]
    restored = [dict(id=hit["_id"], **hit["_source"]) for hit in hits]
    assert_same_rows(restored, read_table_records(rough_dir, "movies_index"))


def test_bulk_files_respect_action_limit_without_splitting_actions(
    documents, rough_dir, tmp_path
):
    bulk.write_actions(
        bulk.build_bulk_actions(documents, "index"), str(tmp_path / "bulk"), per_file=7
    )
    bodies = []
    for data in read_part_files(tmp_path / "bulk"):
        lines = [json.loads(line) for line in data.splitlines()]
        assert data.endswith(b"\n") and len(lines) <= 14
        for header, body in zip(lines[::2], lines[1::2], strict=True):
            assert header == {"index": {"_index": "movies", "_id": body["id"]}}
            bodies.append(body)
    assert_same_rows(bodies, read_table_records(rough_dir, "movies_index"))


def test_update_action_contains_only_patched_fields_and_escapes_header_like_text(
    spark, tmp_path
):
    title = '\n{"update":{"_id":"other"}}\n'
    patch_df = make_dataframe(
        spark, "id string, title string, imdb_rating double", [("a", title, None)]
    )
    bulk.write_actions(
        bulk.build_bulk_actions(patch_df, "update"), str(tmp_path / "bulk")
    )
    (data,) = read_part_files(tmp_path / "bulk")
    assert json.loads(data.splitlines()[1]) == {
        "doc": {"title": title, "imdb_rating": None}
    }
    actions_df = bulk.read_actions(spark, str(tmp_path / "bulk"), "update")
    assert actions_df.select("_id", "doc.title").collect() == [("a", title)]


def test_changes_are_exported_once(spark, rough_dir, tmp_path):
    assert not transfer.export_update_actions(spark, rough_dir, str(tmp_path)).isEmpty()
    assert transfer.export_update_actions(spark, rough_dir, str(tmp_path)).isEmpty()

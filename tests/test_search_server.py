"""Test search server delivery using stub transports instead of a live server."""

import gzip
import io
import json
import urllib.error
import urllib.request
import uuid

import pytest
from pyspark.errors import PythonException
from reelfold.jobs.index.transfer import (
    dump_search_server,
    restore_dump,
    restore_to_search_server,
)
from reelfold.sources.bulk import build_bulk_actions
from reelfold.sources.search_server import HttpTransport, SearchServer, ServerError
from tests.made_up import film, make_dataframe, write_tables


@pytest.fixture
def actions(spark):
    patches_df = make_dataframe(
        spark, "id string, title string", [(str(i), "Ёж\n") for i in range(25)]
    )
    return build_bulk_actions(patches_df, "update")


def test_delivers_each_action_once_despite_outages_and_throttling(actions, tmp_path):
    calls, already_throttled_ids = [], set()

    def transport(method, path, body):
        calls.append(path)
        if len(calls) == 1:
            raise ConnectionResetError
        if len(calls) == 2:
            return 503, {}
        ids = [json.loads(line)["update"]["_id"] for line in body.splitlines()[::2]]
        assert len(ids) <= 4 and body.endswith(b"\n")
        throttled_ids = {
            doc_id for doc_id in ids if doc_id.endswith("1")
        } - already_throttled_ids
        already_throttled_ids.update(throttled_ids)
        results = {
            doc_id: {"status": 429 if doc_id in throttled_ids else 200}
            for doc_id in ids
        }
        if "7" in results:
            results["7"] = {
                "status": 404,
                "error": {"type": "document_missing_exception"},
            }
        stored_ids = [doc_id for doc_id in ids if results[doc_id]["status"] == 200]
        (tmp_path / uuid.uuid4().hex).write_text(json.dumps(stored_ids))
        return 200, {"items": [{"update": results[doc_id]} for doc_id in ids]}

    server = SearchServer(
        transport, connections=2, batch_actions=4, first_wait_seconds=0.001
    )
    receipts = server.deliver(actions).collect()
    stored_ids = [
        doc_id for path in tmp_path.iterdir() for doc_id in json.loads(path.read_text())
    ]
    assert sorted(map(int, stored_ids)) == [i for i in range(25) if i != 7]
    assert sorted(int(receipt.id) for receipt in receipts) == list(range(25))
    assert [(receipt.id, receipt.status) for receipt in receipts if receipt.error] == [
        ("7", 404)
    ]
    assert max(receipt.attempts for receipt in receipts) >= 3


def test_persistent_outage_fails_job_instead_of_dropping_documents(actions):
    server = SearchServer(lambda *_: (503, {}), attempts=2, first_wait_seconds=0)
    with pytest.raises(PythonException, match="unavailable after 2 attempts"):
        server.deliver(actions).collect()


def test_restore_reports_outcome_for_every_dump_line(spark, tmp_path):
    def transport(method, path, body):
        lines = (
            [json.loads(line) for line in body.splitlines()] if path == "_bulk" else []
        )
        assert all(header["index"]["_index"] == "copy" for header in lines[::2])
        statuses = [
            {"new": 201, "bad": 400}[document["title"]] for document in lines[1::2]
        ]
        return 200, {"items": [{"index": {"status": status}} for status in statuses]}

    id_title_pairs = [("a", "old"), ("a", "new"), ("b", "bad"), ("c", 5)]
    hits = [
        json.dumps({"_id": doc_id, "_source": {"title": title}})
        for doc_id, title in id_title_pairs
    ]
    lines = [{"line_no": line_no, "hit": hit} for line_no, hit in enumerate(hits)]
    input_dir = write_tables(tmp_path / "in", dump_lines=lines)
    receipts_df = restore_to_search_server(
        spark, input_dir, SearchServer(transport), index_name="copy"
    )
    outcomes = [row.outcome for row in receipts_df.sort("line_no").collect()]
    assert outcomes == ["superseded", "delivered", "refused", "quarantined"]


def test_sliced_scroll_dump_can_be_restored(spark, tmp_path):
    def transport(method, path, body):
        query = json.loads(body)
        offset = query["slice"]["id"] if "slice" in query else int(query["scroll_id"])
        hits = [{"_id": str(offset), "_source": {"title": "Ёж"}}] if offset < 10 else []
        success_fields = {"timed_out": False, "_shards": {"failed": 0}}
        return 200, {
            "_scroll_id": str(offset + 3),
            "hits": {"hits": hits},
            **success_fields,
        }

    dump_search_server(
        spark, SearchServer(transport, connections=3), str(tmp_path / "dump")
    )
    restored_df = restore_dump(
        spark, f"{tmp_path / 'dump'},{write_tables(tmp_path / 'in')}"
    )
    assert sorted(restored_df.select("id", "title").collect()) == [
        (str(i), "Ёж") for i in range(10)
    ]


def test_retries_use_capped_exponential_backoff(monkeypatch):
    delays = []
    monkeypatch.setattr("reelfold.sources.search_server.sleep", delays.append)
    with pytest.raises(ServerError):
        SearchServer(
            lambda *_: (429, {}), attempts=6, longest_wait_seconds=3
        ).create_index()
    assert delays == [0.5, 1, 2, 3, 3]


def test_create_index_uses_strict_mapping_and_ignores_existing_index(monkeypatch):
    sent_requests = []

    def raise_already_exists(request, timeout):
        sent_requests.append(request)
        response_body = io.BytesIO(
            b'{"error": {"type": "resource_already_exists_exception"}}'
        )
        raise urllib.error.HTTPError(
            request.full_url, 400, "Bad Request", {}, response_body
        )

    monkeypatch.setattr(urllib.request, "urlopen", raise_already_exists)
    SearchServer(HttpTransport("http://search.example/")).create_index()
    (request,) = sent_requests
    assert (request.method, request.full_url) == ("PUT", "http://search.example/movies")
    mapping = json.loads(gzip.decompress(request.data))["mappings"]
    assert mapping["dynamic"] == mapping["properties"]["actors"]["dynamic"] == "strict"
    assert len(mapping["properties"]) == 11

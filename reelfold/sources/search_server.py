"""Read from and write to a live search server directly from the executors."""

import gzip
import http.client
import json
import sys
import urllib.error
import urllib.request
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from time import sleep

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from reelfold.schemas import INDEX_NAME, PEOPLE_FIELDS, TEXT_FIELDS

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# (method, path, body) -> (HTTP status, JSON response). Raises OSError if the server is unreachable.
Transport = Callable[[str, str, bytes], tuple[int, dict]]
Action = tuple[str, bytes]

_BULK_RESULT_SCHEMA = pa.schema(
    {
        "id": pa.string(),
        "status": pa.int32(),
        "attempts": pa.int32(),
        "error": pa.string(),
    }
)
_RETRYABLE_STATUS_CODES = {408, 429, 500, 502, 503, 504}
_HTTP_SERVICE_UNAVAILABLE = 503
_SCROLL_KEEP_ALIVE = "5m"


class ServerError(RuntimeError):
    """Raised when the server remains unavailable or rejects an entire request."""


@dataclass(frozen=True)
class HttpTransport:
    """Sends gzip-compressed JSON requests to the server at `url`."""

    url: str
    headers: Mapping[str, str] = field(default_factory=dict, repr=False)
    timeout_seconds: float = 200

    def __call__(self, method: str, path: str, body: bytes) -> tuple[int, dict]:
        content_type = (
            "application/x-ndjson" if path.endswith("_bulk") else "application/json"
        )
        headers = {
            "Content-Type": content_type,
            "Content-Encoding": "gzip",
            **self.headers,
        }
        request_url = f"{self.url.rstrip('/')}/{path}"
        request = urllib.request.Request(
            request_url, gzip.compress(body), headers, method=method
        )
        try:
            with urllib.request.urlopen(
                request, timeout=self.timeout_seconds
            ) as response:
                return response.status, json.load(response)
        except urllib.error.HTTPError as exc:
            return exc.code, {"error": exc.read().decode(errors="replace")}
        except http.client.HTTPException as exc:
            raise ConnectionError(str(exc)) from exc


@dataclass(frozen=True)
class SearchServer:
    """Search server client with configurable concurrency, batch limits and retry policy.

    `connections` is the number of tasks that send requests; by default one per partition or core.
    """

    transport: Transport
    connections: int | None = None
    batch_actions: int = 1000
    batch_bytes: int = 8 << 20
    attempts: int = 10
    first_wait_seconds: float = 0.5
    longest_wait_seconds: float = 60

    def create_index(self, index: str = INDEX_NAME) -> None:
        """Create the index with its strict mapping if it does not already exist."""
        for _ in self._backing_off():
            status, response = self._request(
                "PUT", index, json.dumps(build_index_definition()).encode()
            )
            if status < 300 or "resource_already_exists" in str(response):
                return
            if status not in _RETRYABLE_STATUS_CODES:
                raise ServerError(
                    f"Index {index} was refused with {status}: {response}"
                )

    def deliver(self, actions_df: DataFrame) -> DataFrame:
        """Send `(id, action)` rows and return an `(id, status, attempts, error)` result for each.

        Requests are sent lazily when the results are computed, so write the results only once.
        If retries are exhausted, the task fails and Spark resends that partition. This is safe
        because actions are keyed by id and therefore idempotent.
        """

        def send_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            pending = (
                (row["id"], f"{row['action']}\n".encode())
                for batch in batches
                for row in batch.to_pylist()
            )
            for action_batch in self._requests(pending):
                yield pa.RecordBatch.from_pylist(
                    self._send(action_batch), _BULK_RESULT_SCHEMA
                )

        partitioned_df = (
            actions_df.repartition(self.connections, "id")
            if self.connections
            else actions_df
        )
        return partitioned_df.mapInArrow(
            send_partition, from_arrow_schema(_BULK_RESULT_SCHEMA)
        )

    def scan(self, spark: SparkSession, index: str = INDEX_NAME) -> DataFrame:
        """Read every `hit` of an index as a JSON string, using one scroll slice per task.

        Retrying after a lost response would skip a page, so any failure fails the task, which
        then restarts its slice.
        """
        num_slices = max(2, self.connections or spark.sparkContext.defaultParallelism)

        def scroll_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for slice_id in batch["id"].to_pylist():
                    for page in self._pages(index, {"id": slice_id, "max": num_slices}):
                        yield pa.RecordBatch.from_pydict(
                            {"hit": list(map(json.dumps, page))}
                        )

        return spark.range(0, num_slices, numPartitions=num_slices).mapInArrow(
            scroll_partition, "hit string"
        )

    def _pages(self, index: str, slice_spec: dict) -> Iterator[list[dict]]:
        path = f"{index}/_search?scroll={_SCROLL_KEEP_ALIVE}"
        query = {"slice": slice_spec, "size": self.batch_actions, "sort": ["_doc"]}
        while True:
            status, response = self._request("POST", path, json.dumps(query).encode())
            if status >= 300 or response["timed_out"] or response["_shards"]["failed"]:
                raise ServerError(
                    f"Reading {index} failed with {status}: {response.get('error')}"
                )
            scroll_params = {"scroll_id": response["_scroll_id"]}
            if not response["hits"]["hits"]:
                self._request(
                    "DELETE", "_search/scroll", json.dumps(scroll_params).encode()
                )
                return
            yield response["hits"]["hits"]
            path = "_search/scroll"
            query = {**scroll_params, "scroll": _SCROLL_KEEP_ALIVE}

    def _requests(self, actions: Iterable[Action]) -> Iterator[list[Action]]:
        batch: list[Action] = []
        size_bytes = 0
        for doc_id, payload in actions:
            is_full = (
                len(batch) == self.batch_actions
                or size_bytes + len(payload) > self.batch_bytes
            )
            if batch and is_full:
                yield batch
                batch, size_bytes = [], 0
            batch.append((doc_id, payload))
            size_bytes += len(payload)
        if batch:
            yield batch

    def _send(self, pending: list[Action]) -> list[dict]:
        """Send a batch, retrying only pending actions until each succeeds or fails permanently."""
        results = []
        for attempt in self._backing_off():
            status, response = self._request(
                "POST", "_bulk", b"".join(payload for _, payload in pending)
            )
            if status in _RETRYABLE_STATUS_CODES:
                continue
            if status >= 300:
                raise ServerError(
                    f"A bulk request was refused with {status}: {response}"
                )
            sent, pending = pending, []
            for (doc_id, payload), item in zip(sent, response["items"], strict=True):
                (result,) = item.values()
                if result["status"] in _RETRYABLE_STATUS_CODES:
                    pending.append((doc_id, payload))
                    continue
                error = json.dumps(result["error"]) if "error" in result else None
                results.append(
                    {
                        "id": doc_id,
                        "status": result["status"],
                        "attempts": attempt,
                        "error": error,
                    }
                )
            if not pending:
                break
        return results

    def _request(self, method: str, path: str, body: bytes) -> tuple[int, dict]:
        try:
            return self.transport(method, path, body)
        except OSError as exc:
            return _HTTP_SERVICE_UNAVAILABLE, {"error": str(exc)}

    def _backing_off(self) -> Iterator[int]:
        """Yield attempt numbers with exponential backoff, raising `ServerError` once exhausted."""
        delay = self.first_wait_seconds
        yield 1
        for attempt in range(2, self.attempts + 1):
            sleep(delay)
            delay = min(2 * delay, self.longest_wait_seconds)
            yield attempt
        raise ServerError(
            f"The search server is unavailable after {self.attempts} attempts."
        )


def open_server(server: str | SearchServer) -> SearchServer:
    """Return a client with default limits for a URL, or an existing client unchanged."""
    return SearchServer(HttpTransport(server)) if isinstance(server, str) else server


def build_index_definition() -> dict:
    """Build the index settings and strict mapping that match this library's text analysis."""
    # Token filters under their server-side names, in the order they are applied.
    filters = {
        "english_stop": {"type": "stop", "stopwords": "_english_"},
        "english_stemmer": {"type": "stemmer", "language": "english"},
        "english_possessive_stemmer": {
            "type": "stemmer",
            "language": "possessive_english",
        },
        "russian_stop": {"type": "stop", "stopwords": "_russian_"},
        "russian_stemmer": {"type": "stemmer", "language": "russian"},
    }
    analyzers = {"ru_en": {"tokenizer": "standard", "filter": ["lowercase", *filters]}}
    keyword = {"type": "keyword"}
    text = {"type": "text", "analyzer": "ru_en"}
    people = {
        "type": "nested",
        "dynamic": "strict",
        "properties": {"id": keyword, "name": text},
    }
    fields = {"id": keyword, "genres": keyword, "imdb_rating": {"type": "float"}}
    fields |= dict.fromkeys(TEXT_FIELDS, text) | dict.fromkeys(PEOPLE_FIELDS, people)
    fields["title"] = {**text, "fields": {"raw": keyword}}
    return {
        "settings": {"analysis": {"filter": filters, "analyzer": analyzers}},
        "mappings": {"dynamic": "strict", "properties": fields},
    }

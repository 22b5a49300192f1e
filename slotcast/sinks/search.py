"""A sink for search clusters with an Elasticsearch-compatible HTTP API."""

from __future__ import annotations

import json
import time
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from http import HTTPStatus
from urllib.error import HTTPError
from urllib.request import Request, urlopen

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotcast.shipping import ship_package
from slotcast.sinks.bulk import format_bulk_entry

_RETRYABLE_STATUSES = (
    HTTPStatus.TOO_MANY_REQUESTS,
    HTTPStatus.BAD_GATEWAY,
    HTTPStatus.SERVICE_UNAVAILABLE,
    HTTPStatus.GATEWAY_TIMEOUT,
)


class SearchError(RuntimeError):
    """The cluster rejected a request or document, or was still unreachable after all retries."""


@dataclass(frozen=True)
class SearchCluster:
    """A search cluster client. ``writers`` is the number of parallel indexing tasks."""

    url: str
    headers: Mapping[str, str] = field(default_factory=dict, repr=False)
    writers: int = 16
    request_bytes: int = 8 * 2**20
    attempts: int = 8
    first_pause: float = 0.5
    timeout: float = 120.0

    def has_index(self, index: str) -> bool:
        return self._request("GET", f"/{index}", missing_ok=True) is not None

    def load(self, documents: DataFrame, index: str) -> int:
        """Create ``index`` from ``(doc_id, document)`` rows and return its document count.

        Executors post directly to the cluster. Every document has an ID, so task and request
        retries are idempotent and do not create duplicates.
        """
        ship_package(documents.sparkSession)
        self._request("PUT", f"/{index}")
        bulk_entry = format_bulk_entry(index, F.col("doc_id"), F.col("document"))
        entries_df = documents.select(bulk_entry.cast("binary").alias("pair"))

        def post_partition(batches: Iterable) -> Iterator:
            for chunk in self._chunks(
                entry for batch in batches for entry in batch[0].to_pylist()
            ):
                self._post(chunk)
            return iter(())

        entries_df.repartition(self.writers).mapInArrow(
            post_partition, "nothing int"
        ).collect()
        self._request("POST", f"/{index}/_refresh")
        return self._request("GET", f"/{index}/_count")["count"]

    def switch_aliases(self, index_by_alias: Mapping[str, str]) -> None:
        """Point each alias exclusively at its index, in one atomic request to avoid downtime."""
        actions = []
        for alias, index in index_by_alias.items():
            old_indexes = (
                self._request("GET", f"/_alias/{alias}", missing_ok=True) or {}
            )
            actions += [
                {"remove": {"index": old_index, "alias": alias}}
                for old_index in old_indexes
            ]
            actions.append({"add": {"index": index, "alias": alias}})
        self._request("POST", "/_aliases", json.dumps({"actions": actions}).encode())

    def exchange(self, method: str, path: str, body: bytes | None) -> tuple[int, bytes]:
        """Send one HTTP request. Override to customize the transport or request signing."""
        content_type = (
            "application/x-ndjson" if path == "/_bulk" else "application/json"
        )
        headers = {"Content-Type": content_type, **self.headers}
        request = Request(self.url.rstrip("/") + path, body, headers, method=method)
        try:
            with urlopen(request, timeout=self.timeout) as response:
                return response.status, response.read()
        except HTTPError as error:
            return error.code, error.read()

    def _tries(self) -> Iterator[int]:
        for attempt in range(self.attempts):
            if attempt:
                time.sleep(self.first_pause * 2 ** (attempt - 1))
            yield attempt

    def _request(
        self,
        method: str,
        path: str,
        body: bytes | None = None,
        missing_ok: bool = False,
    ) -> dict | None:
        for _ in self._tries():
            try:
                status, response = self.exchange(method, path, body)
            except OSError as error:
                status, response = HTTPStatus.SERVICE_UNAVAILABLE, str(error).encode()
            if status not in _RETRYABLE_STATUSES:
                break
        if status == HTTPStatus.NOT_FOUND and missing_ok:
            return None
        if status >= HTTPStatus.MULTIPLE_CHOICES:
            raise SearchError(
                f"{method} {path} gave {status}: {response.decode(errors='replace')}"
            )
        return json.loads(response)

    def _chunks(self, entries: Iterable[bytes]) -> Iterator[list[bytes]]:
        chunk, chunk_bytes = [], 0
        for entry in entries:
            if chunk and chunk_bytes + len(entry) >= self.request_bytes:
                yield chunk
                chunk, chunk_bytes = [], 0
            chunk.append(entry)
            chunk_bytes += len(entry) + 1
        if chunk:
            yield chunk

    def _post(self, entries: list[bytes]) -> None:
        """Send a bulk request and retry entries that fail with a retryable status.

        A bulk request succeeds even if individual documents fail, so each result is checked.
        """
        for _ in self._tries():
            response = self._request("POST", "/_bulk", b"\n".join(entries) + b"\n")
            results = zip(
                entries, (item["index"] for item in response["items"]), strict=True
            )
            failed = [(entry, result) for entry, result in results if "error" in result]
            if not failed:
                return
            for _, result in failed:
                if result["status"] not in _RETRYABLE_STATUSES:
                    raise SearchError(
                        f"document {result['_id']} was refused: {result['error']}"
                    )
            entries = [entry for entry, _ in failed]
        raise SearchError(f"the cluster stayed too busy for {len(entries)} documents")

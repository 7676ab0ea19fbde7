"""Send a DataFrame of requests to the API from executor tasks."""

from __future__ import annotations

import json
import sys
import time
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from datetime import datetime, timezone
from email.utils import parsedate_to_datetime
from functools import cache
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

OK = 200
MISDIRECTED = 421
THROTTLED = 429
SERVER_ERRORS = range(500, 600)
MAX_ATTEMPTS = 5

_REQUESTS_PER_BATCH = 100
_REPLY_SCHEMA = pa.schema(
    {
        "source": pa.string(),
        "entity": pa.string(),
        "url": pa.string(),
        "scan_id": pa.int64(),
        "page": pa.int32(),
        "attempt": pa.int32(),
        "fetched_at": pa.timestamp("us", "UTC"),
        "status": pa.int32(),
        "body": pa.string(),
        "usable": pa.bool_(),
    }
)


class Reply(NamedTuple):
    """An HTTP response. ``status`` is None if the connection failed."""

    status: int | None
    body: str | None = None
    retry_after: float = 0.0

    @property
    def transient(self) -> bool:
        return self.status in (None, THROTTLED) or self.status in SERVER_ERRORS

    def is_usable(self, allow_null_data: bool) -> bool:
        """Return whether the status is 200 and the body is valid JSON containing ``data``."""
        try:
            data = json.loads(self.body)["data"] if self.status == OK else ""
        except (ValueError, TypeError, KeyError):
            return False
        return isinstance(data, list | dict) or (allow_null_data and data is None)


Transport = Callable[[Mapping[str, Any], Mapping[str, str]], Reply]


def http_transport(timeout: float = 30.0, session: Any = None) -> Transport:
    """Create a transport that reuses one HTTP session. Requires ``requests`` on the executors."""
    try:
        import requests
    except ImportError as error:
        raise ImportError(
            "Reading the live API needs the 'requests' package"
        ) from error
    session = session or requests.Session()

    def send(request: Mapping[str, Any], headers: Mapping[str, str]) -> Reply:
        try:
            response = session.get(
                request["url"],
                params=request["params"],
                headers=headers,
                timeout=timeout,
            )
        except requests.RequestException:
            return Reply(None)
        retry_after = parse_retry_after(response.headers.get("Retry-After", ""))
        return Reply(
            response.status_code, response.content.decode(errors="replace"), retry_after
        )

    return send


def parse_retry_after(retry_after: str) -> float:
    """Parse a Retry-After header (seconds or HTTP date) into a delay in seconds, or 0 if invalid."""
    if retry_after.isdecimal():
        return float(retry_after)
    try:
        retry_at = parsedate_to_datetime(retry_after)
    except ValueError:
        return 0.0
    return max(
        retry_at.replace(tzinfo=retry_at.tzinfo or timezone.utc).timestamp()
        - time.time(),
        0.0,
    )


@dataclass(frozen=True)
class ApiClient:
    """Client that sends API requests in parallel with bounded retries.

    Attributes:
        base_url: Root URL of the API. Links come from the data, so requests outside this root
            are never sent; they fail with status 421.
        headers_for: Returns a source's request headers. It is called inside executor tasks, so
            credentials never appear in a plan, a column or a log.
        connect: Transport factory, called once per task.
        connections: Maximum number of concurrent requests across the cluster.
        first_wait: Initial backoff in seconds. It doubles on each retry up to ``longest_wait``;
            a longer Retry-After value takes precedence.
    """

    base_url: str
    headers_for: Callable[[str], Mapping[str, str]]
    connect: Callable[[], Transport] = http_transport
    connections: int = 16
    max_attempts: int = MAX_ATTEMPTS
    first_wait: float = 1.0
    longest_wait: float = 60.0

    def url_of(self, endpoint: str) -> str:
        return f"{self.base_url.rstrip('/')}/{endpoint}"

    def fetch(self, requests: DataFrame) -> DataFrame:
        """Return one row per ``attempt``, with ``fetched_at``, ``status``, ``body`` and ``usable``.

        Each request has a ``source``, an ``entity`` and a ``url``. Page requests also have a
        ``scan_id``, a ``page`` number and a ``params`` map.

        Every action on the result resends the requests, so write it once and read it back.
        """
        partition_columns = [
            column for column in ("source", "url", "page") if column in requests.columns
        ]
        partitioned_df = requests.repartition(self.connections, *partition_columns)
        return partitioned_df.mapInArrow(
            self._fetch_partition, from_arrow_schema(_REPLY_SCHEMA)
        )

    def _fetch_partition(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        send = self.connect()
        get_headers = cache(self.headers_for)
        for batch in batches:
            for start in range(0, batch.num_rows, _REQUESTS_PER_BATCH):
                responses = [
                    attempt
                    for request in batch.slice(start, _REQUESTS_PER_BATCH).to_pylist()
                    for attempt in self.attempts(
                        send, request, get_headers(request["source"])
                    )
                ]
                yield pa.RecordBatch.from_pylist(responses, _REPLY_SCHEMA)

    def attempts(
        self, send: Transport, request: dict[str, Any], headers: Mapping[str, str]
    ) -> Iterator[dict[str, Any]]:
        """Send a request and yield each response until one is not retryable or attempts run out.

        Responses with a truncated body or no data are retried even if the status is 200. Null
        ``data`` is accepted only for single-link requests, not for pages.
        """
        request = request | {"params": dict(request.get("params") or ())}
        is_api_url = request["url"].startswith(self.url_of(""))
        for attempt in range(1, self.max_attempts + 1):
            response = send(request, headers) if is_api_url else Reply(MISDIRECTED)
            is_usable = response.is_usable("page" not in request)
            now = datetime.now(timezone.utc)
            attempt_metadata = {
                "attempt": attempt,
                "fetched_at": now,
                "usable": is_usable,
            }
            yield request | response._asdict() | attempt_metadata
            is_retryable = response.transient or (
                response.status == OK and not is_usable
            )
            if not is_retryable or attempt == self.max_attempts:
                return
            backoff = min(self.first_wait * 2 ** (attempt - 1), self.longest_wait)
            time.sleep(max(backoff, response.retry_after))

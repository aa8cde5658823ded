"""Call web services from Spark tasks while respecting their rate limits.

Requests are distributed across a fixed number of partitions (``lanes``), one task each, and every task is
throttled to its share of the rate limit. Responses are returned raw and parsed by the downstream loads.
"""

from __future__ import annotations

import json
import string
import sys
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from functools import partial
from http.client import HTTPException
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat, lit, url_encode, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

# Pickle this module by value, so the executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

TOO_MANY_REQUESTS, SERVER_ERROR = 429, 500
RESPONSE_SCHEMA = pa.schema(
    {
        "object_id": pa.string(),
        "skip_n": pa.int32(),
        "http_status": pa.int32(),
        "attempts": pa.int32(),
        "body_json": pa.string(),
        "is_final": pa.bool_(),
    }
)
_RESPONSES_PER_BATCH = 256
# Assumed requests per minute for each partition when no rate limit is set.
_DEFAULT_REQUEST_RATE = 1000


class Response(NamedTuple):
    """An HTTP response. ``status`` is ``None`` if no response was received."""

    status: int | None
    body: str | None = None


@dataclass(frozen=True)
class RequestLimits:
    """Rate limit and retry settings. ``requests_per_minute`` is shared by all partitions; ``None`` is unlimited."""

    requests_per_minute: float | None
    lanes: int = 1
    retries: int = 2
    first_backoff_seconds: float = 5.0
    minutes_per_commit: float = 10.0

    @property
    def requests_per_commit(self) -> int:
        """The number of requests between commits, which caps the work repeated after a failed task or run."""
        return max(
            1,
            int(
                (self.requests_per_minute or _DEFAULT_REQUEST_RATE * self.lanes)
                * self.minutes_per_commit
            ),
        )


@dataclass(frozen=True)
class Service:
    """Configuration for calling a web service.

    ``address`` adds an ``address`` column to the requests. ``transport`` is called with that value and
    the page offset, or ``None`` if the service isn't ``paged``. A page is a JSON object with an
    ``items`` list and a ``has_more`` flag.
    """

    address: Callable[[DataFrame], DataFrame]
    transport: Callable[[Any, int | None], Response]
    limits: RequestLimits
    paged: bool = False


def http_service(
    url: Column,
    limits: RequestLimits,
    headers: Mapping[str, str] | None = None,
    page_size: int | None = None,
    timeout_seconds: float = 30.0,
) -> Service:
    """Create an HTTP GET service. ``url`` is built from request columns; pagination adds ``skip`` and ``limit``."""
    transport = partial(
        http_get,
        headers=dict(headers or {}),
        page_size=page_size,
        timeout=timeout_seconds,
    )
    return Service(
        lambda requests: requests.withColumn("address", url),
        transport,
        limits,
        page_size is not None,
    )


def configured_service(url: str, limits: Mapping[str, Any], **options: Any) -> Service:
    """Create an :func:`http_service` from config; each ``{column}`` URL placeholder is filled from the request."""
    url_parts = []
    for text, column, *_ in string.Formatter().parse(url):
        url_parts += [lit(text), url_encode(column)] if column else [lit(text)]
    return http_service(concat(*url_parts), RequestLimits(**limits), **options)


def http_get(
    url: str,
    offset: int | None,
    headers: dict[str, str],
    page_size: int | None,
    timeout: float,
) -> Response:
    if offset is not None:
        url += f"{'&' if '?' in url else '?'}skip={offset}&limit={page_size}"
    try:
        with urllib.request.urlopen(
            urllib.request.Request(url, headers=headers), timeout=timeout
        ) as response:
            return Response(response.status, response.read().decode("utf-8", "replace"))
    except urllib.error.HTTPError as error:
        return Response(error.code, error.read().decode("utf-8", "replace"))
    except (OSError, HTTPException):
        return Response(None)


class RateLimitedClient:
    """A client that sends sequential, evenly spaced requests within one task's share of the rate limit."""

    def __init__(
        self,
        transport: Callable[[Any, int | None], Response],
        limits: RequestLimits,
        clock: Any = time,
    ):
        self._transport = transport
        self._limits = limits
        self._clock = clock
        per_minute = limits.requests_per_minute
        self._spacing = 60.0 * limits.lanes / per_minute if per_minute else 0.0
        self._free_at = clock.monotonic()

    def ask(self, address: Any, offset: int | None) -> tuple[Response, int]:
        """Return the response and attempt count, retrying timeouts, throttling, server errors and malformed pages."""
        for attempt in range(1, self._limits.retries + 2):
            if (wait_seconds := self._free_at - self._clock.monotonic()) > 0:
                self._clock.sleep(wait_seconds)
            self._free_at = self._clock.monotonic() + self._spacing
            response = self._transport(address, offset)
            if is_final(response, paged=offset is not None):
                break
            self._free_at += self._limits.first_backoff_seconds * 2 ** (attempt - 1)
        return response, attempt

    def pages(self, address: Any) -> Iterator[tuple[int, Response, int]]:
        """Yield (offset, response, attempts) for each page, stopping after the last page or the first failure."""
        offset = 0
        while True:
            response, attempts = self.ask(address, offset)
            yield offset, response, attempts
            n_items = _items_before_next_page(response)
            if not n_items:
                return
            offset += n_items


def fetch(requests: DataFrame, service: Service) -> DataFrame:
    """Call the service for requests keyed by ``object_id``, returning one row per response or page.

    Every action on the result calls the service again, so write it once and use the stored copy downstream.
    """
    transport = service.transport
    limits = service.limits
    paged = service.paged

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        client = RateLimitedClient(transport, limits)
        rows = []
        for request in (request for batch in batches for request in batch.to_pylist()):
            address = request["address"]
            for offset, response, attempts in (
                client.pages(address) if paged else [(0, *client.ask(address, None))]
            ):
                values = (
                    request["object_id"],
                    offset,
                    response.status,
                    attempts,
                    response.body,
                    is_final(response, paged),
                )
                rows.append(dict(zip(RESPONSE_SCHEMA.names, values, strict=True)))
                if len(rows) == _RESPONSES_PER_BATCH:
                    yield pa.RecordBatch.from_pylist(rows, RESPONSE_SCHEMA)
                    rows = []
        yield pa.RecordBatch.from_pylist(rows, RESPONSE_SCHEMA)

    # Hash the id; otherwise Spark could merge this with an earlier shuffle and change the partition count.
    partitioned = (
        service.address(requests)
        .select("object_id", "address")
        .repartition(limits.lanes, xxhash64("object_id"))
    )
    return partitioned.mapInArrow(fetch_partition, from_arrow_schema(RESPONSE_SCHEMA))


def is_final(response: Response, paged: bool) -> bool:
    """Return whether a response needs no retry. Truncated pages are retried, as pagination can't continue past them."""
    if (
        response.status is None
        or response.status == TOO_MANY_REQUESTS
        or response.status >= SERVER_ERROR
    ):
        return False
    return not paged or _items_before_next_page(response) is not None


def _items_before_next_page(response: Response) -> int | None:
    """Return the offset increment: 0 if no page follows, or ``None`` if a 200 response is not a valid page."""
    if response.status != 200:
        return 0
    try:
        page = json.loads(response.body)
        return len(page["items"]) if page.get("has_more") is True else 0
    except (ValueError, TypeError, KeyError, AttributeError):
        return None

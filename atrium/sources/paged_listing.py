"""List an object store in parallel by key range.

Stores return sorted, paginated keys starting after any given key, so each task can list a range independently.
The key distribution is not known in advance: a task lists a few pages of its range and splits any remainder
into subranges for the next round of tasks. Split points are estimated from the keys seen so far. They only
affect load balancing; the ranges always cover every key exactly once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta
from functools import cache, partial
from importlib.util import find_spec
from itertools import pairwise
from os.path import commonprefix
from statistics import median_low
from string import digits
from typing import Any, NamedTuple
from urllib.parse import unquote, urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, isnotnull
from pyspark.sql.pandas.types import from_arrow_schema

from atrium.operators.frames import literal_frame, shuffle_partitions, union_all
from atrium.scratch import materialize
from atrium.shipping import ship_package

PAGES_PER_RANGE = 20

# Each row is either a file or a pending key range, from ``after`` (exclusive) to ``up_to`` (inclusive).
_FILE_FIELDS = {
    "file_path": pa.string(),
    "size_bytes": pa.int64(),
    "modified_micros": pa.int64(),
}
_RANGE_FIELDS = {"after": pa.string(), "up_to": pa.string()}
_LISTING_SCHEMA = pa.schema(_FILE_FIELDS | _RANGE_FIELDS)
_EPOCH = datetime.fromtimestamp(0, UTC)


class Page(NamedTuple):
    """A page of (path, size in bytes, epoch microseconds) tuples sorted by path, and whether more pages follow."""

    files: Sequence[tuple[str, int, int]]
    has_more: bool


# Returns the page of files after a given path. It is serialized and sent to the executors.
PageFetcher = Callable[[str], Page]


def list_by_ranges(
    spark: SparkSession, fetch_page: PageFetcher, pages_per_range: int = PAGES_PER_RANGE
) -> DataFrame:
    """Return the ``file_path``, ``size_bytes`` and ``modified_micros`` of every file in a store.

    Tasks hold one page at a time, and the driver only counts pending ranges. Each round is materialized, so a
    retried task relists only its own ranges. Files created or deleted during the listing appear at most once.
    """
    if pages_per_range < 1:
        raise ValueError("pages_per_range must be positive")
    ship_package(spark)
    ranges = literal_frame(spark, [("", None)], "after string, up_to string")
    n_ranges = 1
    rounds = []
    while n_ranges:
        partitioned = ranges.repartition(
            min(n_ranges, shuffle_partitions(spark)), "after"
        )
        observation = Observation()
        listing = partitioned.mapInArrow(
            partial(_list_ranges, fetch_page, pages_per_range),
            from_arrow_schema(_LISTING_SCHEMA),
        )
        rounds.append(
            materialize(
                listing.observe(observation, count("after").alias("n_ranges")),
                "listing",
            )
        )
        ranges = rounds[-1].where(isnotnull("after")).select(*_RANGE_FIELDS)
        n_ranges = observation.get["n_ranges"]
    return union_all(rounds).where(isnotnull("file_path")).select(*_FILE_FIELDS)


def key_prefix(folder_uri: str) -> str:
    """Return the key prefix shared by all objects under a folder."""
    return f"{unquote(urlsplit(folder_uri).path).rstrip('/')}/".lstrip("/")


@cache
def _s3_client() -> Any:
    import boto3

    return boto3.client("s3")


@dataclass(frozen=True)
class S3PageFetcher:
    """An S3 :data:`PageFetcher`. ``connect`` returns the client, by default built from the executor's environment."""

    folder_uri: str
    connect: Callable[[], Any] = _s3_client

    def __call__(self, after: str) -> Page:
        prefix = key_prefix(self.folder_uri)
        list_objects = partial(
            self.connect().list_objects_v2,
            Bucket=urlsplit(self.folder_uri).netloc,
            Prefix=prefix,
        )
        response = list_objects(StartAfter=prefix + after)
        # After many deletions, S3 may return an empty page even though more results follow.
        while response["IsTruncated"] and not response.get("Contents"):
            response = list_objects(ContinuationToken=response["NextContinuationToken"])
        files = [
            (
                obj["Key"][len(prefix) :],
                obj["Size"],
                (obj["LastModified"] - _EPOCH) // timedelta(microseconds=1),
            )
            for obj in response.get("Contents", ())
        ]
        return Page(files, response["IsTruncated"])


def get_page_fetcher(folder_uri: str) -> PageFetcher | None:
    """Return a page fetcher for the folder, or ``None`` if its store is unsupported or the client is not installed."""
    is_s3 = urlsplit(folder_uri).scheme in ("s3", "s3a", "s3n")
    return S3PageFetcher(folder_uri) if is_s3 and find_spec("boto3") else None


def _list_ranges(
    fetch_page: PageFetcher, pages_per_range: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for bounds in batch.to_pylist():
            yield from _list_range(fetch_page, pages_per_range, **bounds)


def _list_range(
    fetch_page: PageFetcher, pages_per_range: int, after: str, up_to: str | None
) -> Iterator[pa.RecordBatch]:
    """Yield up to ``pages_per_range`` pages of a key range, followed by subranges covering any remainder."""
    prefix_lengths, alphabet = [], set()
    for _ in range(pages_per_range):
        page = fetch_page(after)
        if (page.files[0][0] <= after) if page.files else page.has_more:
            raise ValueError(f"the store's listing does not get past {after!r}")
        files = [file for file in page.files if up_to is None or file[0] <= up_to]
        yield _to_listing_batch(_FILE_FIELDS, files)
        if len(files) < len(page.files) or not page.has_more:
            return
        after = files[-1][0]
        prefix_lengths.append(prefix_length := len(commonprefix([files[0][0], after])))
        alphabet |= {path[prefix_length : prefix_length + 1] for path, *_ in files}
    yield _to_listing_batch(
        _RANGE_FIELDS,
        pairwise(
            [
                after,
                *_compute_split_points(
                    after, up_to, median_low(prefix_lengths), alphabet
                ),
                up_to,
            ]
        ),
    )


def _compute_split_points(
    after: str, up_to: str | None, prefix_length: int, alphabet: set[str]
) -> list[str]:
    """Return sorted split points strictly between ``after`` and ``up_to``.

    Keys sharing a prefix of ``prefix_length`` characters filled a page, so other prefixes of that length may too.
    Each prefix position adds a split just past the keys that match ``after`` through that position. If its
    character is in ``alphabet`` (the characters seen to vary), every greater character in ``alphabet`` also adds
    a split. An alphabet containing any digit is extended to all ten.
    """
    splits, alphabet = set(), (
        alphabet if alphabet.isdisjoint(digits) else alphabet.union(digits)
    )
    for index, char in enumerate(after[:prefix_length]):
        successors = {chr(ord(char) + 1)} if " " <= char < "~" else set()
        splits |= {
            after[:index] + candidate
            for candidate in successors | (alphabet if char in alphabet else set())
        }
    return sorted(
        split for split in splits if after < split and (up_to is None or split < up_to)
    )


def _to_listing_batch(
    columns: Iterable[str], rows: Iterable[Sequence]
) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(
        [dict(zip(columns, row, strict=True)) for row in rows], _LISTING_SCHEMA
    )

"""Exact substring deduplication with a distributed, sparse suffix array.

A *window* is ``min_bytes`` consecutive bytes of a text. A byte is removed if any window covering it
also occurs elsewhere. Sorting one suffix per byte would shuffle hundreds of times the corpus size, so
each window selects a content-defined *anchor*: the position of its minimizer, the substring of up to
32 bytes with the smallest hash. That substring is the *prefix* of the suffix starting at the anchor.
Equal windows select the same anchor, as do long runs of adjacent windows, so only about one suffix in
``min_bytes / 2`` is sorted. Each is shuffled with the bytes of all windows that selected it.

1. Sampled splitters range-partition the suffixes by prefix. Equal prefixes are salted with a position
   hash, so a very frequent passage is spread evenly over many buckets.
2. Each bucket sorts its suffixes with multikey quicksort, and likewise their reversed preceding bytes.
   The longest common prefixes (LCP) of neighbours in both orders determine exactly which windows are equal.
3. Only a splitter's own prefix can occur on both sides of a bucket boundary. Each bucket emits its distinct
   windows with such a prefix, and these are compared across buckets by 128-bit fingerprint.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    exists,
    get,
    inline,
    length,
    lit,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
    zip_with,
)
from xxhash import xxh3_128_digest

from atrium.functions.reuse import let
from atrium.llm.arrays import hash_rows, lanes, sizes_to_offsets, run_start_mask
from atrium.llm.parcels import (
    argsort_by_partition,
    pack_by_partition,
    payload_schema,
    unpack,
)
from atrium.llm.string_sort import multikey_quicksort
from atrium.llm.tasks import (
    ROW_KEY,
    Batches,
    blocks,
    with_row_key,
    map_batches,
    map_groups,
    hint_shuffle_hash,
    row_key,
)
from atrium.llm.words import binary_array, flatten
from atrium.operators.frames import shuffle_partitions
from atrium.operators.ordered import with_position
from atrium.scratch import materialize, materialize_steps, materialize_unless_scan

# Fifty three-letter words plus spaces, so passages of over fifty words are detected even if the words are short.
PASSAGE_BYTES = 200
BUCKET_BYTES = 24 << 20
# Caps the broadcast splitters at 40 MB. A larger corpus gets larger buckets.
MAX_BUCKETS = 1 << 20
SAMPLES_PER_BUCKET = 64
# Number of groups per bucket used to compare windows across bucket boundaries.
BOUNDARY_GROUPS_PER_BUCKET = 8

_PREFIX_BYTES = 32
_WINDOWS_PER_BATCH = 1 << 16
_BYTES_PER_DISPATCH = 12 << 20

# A byte range of a document. With an anchor (relative to its start), it represents a suffix and its windows.
_SEGMENT_DTYPE = np.dtype(
    [
        ("id_key", "i8"),
        ("text_key", "i8"),
        ("start", "i4"),
        ("size", "i4"),
        ("anchor", "i4"),
    ]
)
_REPEATED = -1
_FINGERPRINT_DTYPE = np.dtype([("high", "u8"), ("low", "u8")])
_SPANS_SCHEMA = "id_key long, text_key long, start int, size int"
_SEARCH_RESULT_SCHEMA = pa.schema(
    {
        "id_key": pa.int64(),
        "text_key": pa.int64(),
        "start": pa.int32(),
        "size": pa.int32(),
    }
    | {"part": pa.int32(), "windows": pa.binary(), "prints": pa.binary()}
)
# Duplicate state of a window within a bucket.
_ABSENT, _SINGLE, _FIRST_COPY, _LATER_COPY = range(4)


@dataclass(frozen=True)
class _WindowConfig:
    window: int

    @property
    def lead(self) -> int:
        return min(_PREFIX_BYTES, (self.window + 1) // 2)

    @property
    def choices(self) -> int:
        """Number of candidate anchor positions in a window."""
        return self.window - self.lead + 1


def with_repeated_spans(
    docs: DataFrame, min_bytes: int = 400, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Add ``repeated_spans``: the maximal byte ranges covered by duplicate substrings of at least ``min_bytes``.

    Each span has zero-based ``start`` and ``end`` (exclusive) offsets into the UTF-8 bytes of ``text``.
    All occurrences count, including overlapping ones within a document, but none crosses a document
    boundary. Null, empty and short texts have no spans; long texts are processed in chunks. All rows are
    preserved, and identical rows count as duplicates of each other. ``doc_id`` may be null or non-unique.
    An existing ``repeated_spans`` column is replaced.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")
    # The documents are read several times, and a retried task must emit the same payloads.
    docs = materialize_unless_scan(docs, "documents")
    texts = docs.select(*row_key(), col("text").cast("binary").alias("text"))
    spans = materialize_steps(
        docs.sparkSession,
        partial(_find_repeated_spans, texts, _WindowConfig(min_bytes), bucket_bytes),
        "spans",
    )
    # Nothing downstream needs this join's partitioning, so Spark can split partitions skewed by duplicate rows.
    joined = with_row_key(docs.drop("repeated_spans")).join(
        hint_shuffle_hash(spans), ROW_KEY, "left"
    )
    return joined.select("row.*", coalesce("spans", array()).alias("repeated_spans"))


def with_nested_spans(docs: DataFrame, short_bytes: int, long_bytes: int) -> DataFrame:
    """Add ``short_spans`` and ``long_spans`` by running :func:`with_repeated_spans` with two minimum lengths.

    Every occurrence of a long duplicate lies within a short span, so the second pass can be limited to
    documents with a span of at least ``long_bytes`` without missing any match.
    """
    if short_bytes > long_bytes:
        raise ValueError("short_bytes must not exceed long_bytes")

    def find_short_spans() -> DataFrame:
        other_columns = (
            struct("*").dropFields("text", "short_spans", "long_spans").alias("doc")
        )
        with_spans = with_repeated_spans(
            docs.select("doc_id", "text", other_columns), short_bytes
        )
        return with_spans.withColumnRenamed("repeated_spans", "short_spans")

    annotated = materialize_steps(docs.sparkSession, find_short_spans, "marked")
    is_candidate = exists(
        "short_spans", lambda span: span["end"] - span["start"] >= long_bytes
    )
    combined = with_repeated_spans(annotated.filter(is_candidate), long_bytes).union(
        annotated.filter(~is_candidate).select("*", array())
    )
    return combined.selectExpr(
        "doc.*", "text", "short_spans", "repeated_spans AS long_spans"
    )


def total_span_bytes(spans: Column) -> Column:
    return aggregate(
        spans, lit(0).cast("long"), lambda acc, span: acc + span["end"] - span["start"]
    )


def remove_spans_from_text(text: Column, spans: Column) -> Column:
    """Remove the spans from the text. Partially covered characters are removed entirely, and null stays null."""
    aligned_spans = let(
        text.cast("binary"), lambda data: _align_to_char_boundaries(spans, data)
    )
    cleaned_text = let(
        aligned_spans, lambda aligned: remove_spans_from_bytes(text, aligned)
    ).cast("string")
    return when(size(spans) > 0, cleaned_text).otherwise(text)


def remove_spans_from_bytes(text: Column, spans: Column) -> Column:
    """Remove the spans from the text's bytes, possibly leaving partial characters. Null is treated as empty."""

    def extract_gaps(data: Column) -> Column:
        starts = concat(array(lit(0)), spans["end"])
        ends = concat(spans["start"], array(length(data)))
        return zip_with(
            starts,
            ends,
            lambda start, end: substring(data, start + 1, end - start).cast("string"),
        )

    return array_join(let(text.cast("binary"), extract_gaps), "").cast("binary")


def remove_repeated_spans(
    docs: DataFrame, min_bytes: int = 400, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Remove the spans found by :func:`with_repeated_spans` from ``text``, preserving all rows and columns.

    Partially covered characters are removed entirely. A null text stays null.
    """
    annotated = with_repeated_spans(
        docs.select("doc_id", "text", struct("*").alias("doc")), min_bytes, bucket_bytes
    )
    cleaned_text = remove_spans_from_text(col("text"), col("repeated_spans"))
    return annotated.select(inline(array(col("doc").withField("text", cleaned_text))))


def _align_to_char_boundaries(spans: Column, data: Column) -> Column:
    def find_char_boundary(position: Column, step: int) -> Column:
        boundary = position + 3 * step
        for distance in (2, 1, 0):
            candidate = position + distance * step
            is_continuation_byte = substring(data, candidate + 1, 1).between(
                lit(b"\x80"), lit(b"\xbf")
            )
            boundary = when(is_continuation_byte & (candidate > 0), boundary).otherwise(
                candidate
            )
        return boundary

    return transform(
        spans,
        lambda span: struct(
            find_char_boundary(span["start"], -1).alias("start"),
            find_char_boundary(span["end"], 1).alias("end"),
        ),
    )


def _find_repeated_spans(
    texts: DataFrame, shape: _WindowConfig, bucket_bytes: int
) -> DataFrame:
    splitters = texts.sparkSession.sparkContext.broadcast(
        _compute_splitters(texts, shape, bucket_bytes)
    )
    n_buckets = len(splitters.value) + 1
    payloads = map_batches(
        texts,
        partial(_dispatch_to_buckets, shape, splitters),
        payload_schema(["stretches", "content"]),
    )
    search_results = map_batches(
        payloads.repartitionById(n_buckets, "part"),
        partial(_search_bucket, shape, splitters),
        f"{_SPANS_SCHEMA}, {payload_schema(['windows', 'prints'])}",
    )
    search_results = materialize(search_results, "findings")
    boundary_payloads = search_results.filter(col("part").isNotNull()).select(
        "part", "windows", "prints"
    )
    cross_bucket_spans = map_groups(
        boundary_payloads, "part", _compare_across_boundaries, _SPANS_SCHEMA
    )
    all_spans = (
        search_results.filter(col("part").isNull())
        .select(cross_bucket_spans.columns)
        .union(cross_bucket_spans)
    )

    def merge_sorted_bounds(starts: Column, ends: Column) -> Column:
        merged_starts = F.filter(
            starts, lambda start, i: coalesce(start > get(ends, i - 1), lit(True))
        )
        merged_ends = F.filter(
            ends, lambda end, i: coalesce(end < get(starts, i + 1), lit(True))
        )
        return zip_with(
            merged_starts,
            merged_ends,
            lambda start, end: struct(start.alias("start"), end.alias("end")),
        )

    def merge_spans(spans: Column) -> Column:
        ends = sort_array(spans["end"])
        return let(
            sort_array(spans["start"]),
            lambda starts: let(ends, lambda ends: merge_sorted_bounds(starts, ends)),
        )

    span = struct("start", (col("start") + col("size")).alias("end"))
    return all_spans.groupBy(*ROW_KEY).agg(
        let(collect_set(span), merge_spans).alias("spans")
    )


def _compute_splitters(
    texts: DataFrame, shape: _WindowConfig, bucket_bytes: int
) -> np.ndarray:
    """Return the sort keys that range-partition the suffixes into buckets of roughly equal size."""
    n_bytes = texts.agg(F.sum(length("text"))).first()[0] or 0
    n_suffixes = 2 * n_bytes // (shape.choices + 1) + 1
    target_buckets = (n_bytes + n_suffixes * shape.window) // bucket_bytes + 1
    n_buckets = min(
        MAX_BUCKETS, max(target_buckets, shuffle_partitions(texts.sparkSession))
    )
    sample_interval = max(1, n_suffixes // (n_buckets * SAMPLES_PER_BUCKET))

    sample = materialize(
        map_batches(
            texts, partial(_sample_sort_keys, shape, sample_interval), "key binary"
        ).distinct(),
        "sample",
    )
    ranked = with_position(sample, [], ["key"])
    is_bucket_start = (col("n_before") * n_buckets % col("n_in_group") < n_buckets) & (
        col("n_before") > 0
    )
    keys = ranked.filter(is_bucket_start).select("key").toArrow()["key"].to_pylist()
    return np.sort(np.array(keys, f"S{shape.lead + 8}"))


def _iter_anchored_segments(
    block: pa.RecordBatch, shape: _WindowConfig
) -> Iterator[tuple[np.ndarray, list[bytes]]]:
    """Yield batches of segments and their bytes, with one segment per run of windows sharing an anchor."""
    data, offsets = flatten(block["text"])
    data_lanes = lanes(data)
    n_windows = len(data) - shape.window + 1
    last_starts = offsets[1:] - shape.window
    text_bounds = np.concatenate([offsets, last_starts + 1])
    multipliers = hash_rows(np.arange(shape.lead)) | 1
    for batch_start in range(0, n_windows, _WINDOWS_PER_BATCH):
        batch_end = min(batch_start + _WINDOWS_PER_BATCH, n_windows)
        n_prefixes = batch_end - batch_start + shape.choices - 1
        hashes = np.zeros(n_prefixes, np.uint64)
        for byte_offset in range(0, shape.lead, 8):
            unused_bits = 8 * max(0, byte_offset + 8 - shape.lead)
            hashes += data_lanes[batch_start + byte_offset :][:n_prefixes] * (
                multipliers[byte_offset] << np.uint64(unused_bits)
            )
        # Store each prefix's position in the low bits, so a sliding minimum finds each window's leftmost minimizer.
        hashes &= np.uint64(0xFFFFFFFF << 32)
        hashes |= np.arange(n_prefixes, dtype=np.uint64)
        covered = 1
        while step := min(covered, shape.choices - covered):
            hashes = np.minimum(hashes[:-step], hashes[step:])
            covered = covered + step

        is_start = run_start_mask(hashes)
        is_start[
            text_bounds[(text_bounds >= batch_start) & (text_bounds < batch_end)]
            - batch_start
        ] = True
        starts = batch_start + np.flatnonzero(is_start)
        ends = np.append(starts[1:], batch_end) + shape.window - 1
        rows = np.searchsorted(offsets, starts, "right") - 1
        is_within_text = starts <= last_starts[rows]
        starts, ends, rows = (
            starts[is_within_text],
            ends[is_within_text],
            rows[is_within_text],
        )

        segments = np.empty(len(starts), _SEGMENT_DTYPE)
        for name in ROW_KEY:
            segments[name] = block[name].to_numpy()[rows]
        segments["start"], segments["size"] = starts - offsets[rows], ends - starts
        segments["anchor"] = hashes[starts - batch_start].astype(np.uint32) - (
            starts - batch_start
        )
        yield segments, [
            data[start:stop]
            for start, stop in zip(starts.tolist(), ends.tolist(), strict=True)
        ]


def _deduplicate_suffixes(
    batches: Batches, shape: _WindowConfig
) -> Iterator[tuple[np.ndarray, list[bytes], np.ndarray]]:
    """Yield batches of distinct suffixes, their bytes, and the spans already known to be repeated.

    Duplicates within an output batch are resolved map-side, so only one copy is shuffled.
    """
    index_by_content: dict[bytes, int] = {}
    suffixes, duplicate_indices, spans, buffered_bytes = [], [], [], 0

    def build_batch() -> tuple[np.ndarray, list[bytes], np.ndarray]:
        distinct = np.concatenate(suffixes)
        return (
            distinct,
            list(index_by_content),
            _merge_segments(
                np.concatenate([*spans, distinct[np.concatenate(duplicate_indices)]])
            ),
        )

    for block in blocks(batches):
        for segments, contents in _iter_anchored_segments(block, shape):
            last_index = len(index_by_content) - 1
            indices = np.array(
                [
                    index_by_content.setdefault(content, len(index_by_content))
                    for content in contents
                ],
                np.int64,
            )
            is_new = (
                indices > np.maximum.accumulate(np.append(last_index, indices))[:-1]
            )
            suffixes.append(segments[is_new])
            duplicate_indices.append(np.unique(indices[~is_new]))
            spans.append(_merge_segments(segments[~is_new]))
            buffered_bytes += (
                int(suffixes[-1]["size"].sum())
                + duplicate_indices[-1].nbytes
                + spans[-1].nbytes
            )
            if buffered_bytes >= _BYTES_PER_DISPATCH:
                yield build_batch()
                index_by_content, suffixes, duplicate_indices, spans, buffered_bytes = (
                    {},
                    [],
                    [],
                    [],
                    0,
                )
    if index_by_content:
        yield build_batch()


def _merge_segments(segments: np.ndarray) -> np.ndarray:
    """Merge overlapping or adjacent segments into spans marked as repeated."""
    sorted_segments = segments[
        np.lexsort((segments["start"], segments["text_key"], segments["id_key"]))
    ]
    # Put the document index in the high bits so that a single running maximum works for all documents.
    starts = (
        np.cumsum(
            run_start_mask(sorted_segments["id_key"], sorted_segments["text_key"])
        )
        << 32
    ) + sorted_segments["start"]
    max_ends = np.maximum.accumulate(starts + sorted_segments["size"])
    is_span_start = starts > np.append(-1, max_ends)[:-1]
    spans = sorted_segments[is_span_start]
    spans["size"], spans["anchor"] = (
        max_ends[np.roll(is_span_start, -1)] - starts[is_span_start],
        _REPEATED,
    )
    return spans


def _position_hashes(segments: np.ndarray) -> np.ndarray:
    """Hash each segment's position in its document and in its batch, so that even duplicate rows hash differently."""
    return hash_rows(
        segments["id_key"],
        segments["text_key"],
        segments["start"],
        np.arange(len(segments)),
    )


def _sort_keys(
    suffixes: np.ndarray, contents: list[bytes], shape: _WindowConfig
) -> np.ndarray:
    """Build each suffix's sort key: its prefix, followed by a position hash as a salt."""
    prefixes = b"".join(
        [
            content[anchor : anchor + shape.lead]
            for content, anchor in zip(
                contents, suffixes["anchor"].tolist(), strict=True
            )
        ]
    )
    salts = _position_hashes(suffixes).byteswap().view(np.uint8).reshape(-1, 8)
    return np.hstack(
        [np.frombuffer(prefixes, np.uint8).reshape(-1, shape.lead), salts]
    ).view(f"S{shape.lead + 8}")[:, 0]


def _sample_sort_keys(
    shape: _WindowConfig, sample_interval: int, batches: Batches
) -> Batches:
    for suffixes, contents, _ in _deduplicate_suffixes(batches, shape):
        keys = _sort_keys(suffixes, contents, shape)[
            _position_hashes(suffixes) % sample_interval == 0
        ]
        yield pa.record_batch(
            {
                "key": binary_array(
                    keys.tobytes(), np.arange(len(keys) + 1) * keys.itemsize
                )
            }
        )


def _dispatch_to_buckets(
    shape: _WindowConfig, splitters: Broadcast, batches: Batches
) -> Batches:
    """Pack suffixes into per-bucket payloads. Already resolved spans go to arbitrary buckets, without content."""
    compressor = zstandard.ZstdCompressor(level=5)
    for suffixes, contents, spans in _deduplicate_suffixes(batches, shape):
        buckets = np.append(
            np.searchsorted(
                splitters.value, _sort_keys(suffixes, contents, shape), "right"
            ),
            (_position_hashes(spans) % (len(splitters.value) + 1)).astype(np.int64),
        )
        contents += [b""] * len(spans)
        order = argsort_by_partition(buckets)
        sorted_contents = [contents[i] for i in order.tolist()]
        bounds = [*np.flatnonzero(run_start_mask(buckets[order])), len(order)]
        compressed = [
            compressor.compress(b"".join(sorted_contents[start:end]))
            for start, end in pairwise(bounds)
        ]
        payloads = pack_by_partition(
            buckets, {"stretches": np.concatenate([suffixes, spans])}
        )
        yield payloads.append_column("content", pa.array(compressed, pa.binary()))


def _search_bucket(
    shape: _WindowConfig, splitters: Broadcast, batches: Batches
) -> Batches:
    """Yield the repeated spans within one bucket, and payloads of windows that may have duplicates in other buckets."""
    decompressor = zstandard.ZstdDecompressor()
    segment_batches = []
    content_chunks = []
    bucket = 0
    for batch in batches:
        bucket = batch["part"][0].as_py()
        segment_batches.append(unpack(batch["stretches"], _SEGMENT_DTYPE))
        content_chunks += map(decompressor.decompress, batch["content"].to_pylist())
    if not segment_batches:
        return
    segments = np.concatenate(segment_batches)
    data = b"".join(content_chunks)
    content_chunks.clear()
    yield _to_search_results(_spans_to_batch(segments[segments["anchor"] == _REPEATED]))

    suffixes = segments[segments["anchor"] != _REPEATED]
    anchors = sizes_to_offsets(suffixes["size"])[:-1] + suffixes["anchor"]
    order, lcp = multikey_quicksort(
        data, anchors, suffixes["size"] - suffixes["anchor"]
    )
    prefix_ids = np.cumsum(lcp < shape.lead)
    boundaries = splitters.value[max(0, bucket - 1) : bucket + 1].astype(
        f"S{shape.lead}"
    )
    prefixes = np.ndarray(
        max(0, len(data) - shape.lead + 1), boundaries.dtype, data, strides=(1,)
    )[anchors[order]]
    at_boundary = np.isin(prefixes, boundaries)

    # A suffix with a unique prefix cannot have a repeated window.
    is_candidate = at_boundary | (np.bincount(prefix_ids)[prefix_ids] > 1)
    suffixes = suffixes[order[is_candidate]]
    anchors = anchors[order[is_candidate]]
    at_boundary = at_boundary[is_candidate]
    states = _window_states(data, anchors, suffixes, lcp[is_candidate], shape)
    yield _to_search_results(
        _spans_to_batch(
            _merge_segments(
                _marked_run_segments(suffixes, states >= _FIRST_COPY, shape)
            )
        )
    )

    n_groups = (len(splitters.value) + 1) * BOUNDARY_GROUPS_PER_BUCKET
    boundary_rows = np.flatnonzero(at_boundary)
    step = max(1, 4 * _WINDOWS_PER_BATCH // shape.choices)
    for rows in (
        boundary_rows[start : start + step]
        for start in range(0, len(boundary_rows), step)
    ):
        row, column = np.nonzero(
            (states[rows] == _SINGLE) | (states[rows] == _FIRST_COPY)
        )
        window_starts = (anchors[rows[row]] + column - shape.choices + 1).tolist()
        fingerprints = np.frombuffer(
            b"".join(
                [
                    xxh3_128_digest(data[pos : pos + shape.window])
                    for pos in window_starts
                ]
            ),
            _FINGERPRINT_DTYPE,
        )
        windows = _window_segments(suffixes[rows[row]], column, column + 1, shape)
        yield _to_search_results(
            pack_by_partition(
                fingerprints["low"] % n_groups,
                {"windows": windows, "prints": fingerprints},
            )
        )


def _window_states(
    data: bytes,
    anchors: np.ndarray,
    suffixes: np.ndarray,
    forward_lcp: np.ndarray,
    shape: _WindowConfig,
) -> np.ndarray:
    """Return one row per sorted suffix with the state of each window covering its anchor, leftmost first.

    Two windows are equal if their anchors are at the same offset, the suffixes match up to the window
    ends, and the bytes read backwards from the prefixes match up to the window starts.
    """
    bytes_before = suffixes["anchor"]
    bytes_after = suffixes["size"] - suffixes["anchor"]
    backward_order, backward_lcp = multikey_quicksort(
        data[::-1], len(data) - anchors - shape.lead, bytes_before + shape.lead
    )
    backward_rank = np.argsort(backward_order)
    states = np.full((len(anchors), shape.choices), _ABSENT, np.uint8)
    for anchor_offset, column in enumerate(states.T[::-1]):
        rows = np.flatnonzero(
            (bytes_before >= anchor_offset)
            & (bytes_after >= shape.window - anchor_offset)
        )
        forward_group_ids = np.cumsum(forward_lcp < shape.window - anchor_offset)[rows]
        backward_group_ids = np.cumsum(backward_lcp < shape.lead + anchor_offset)[
            backward_rank[rows]
        ]
        content_keys = forward_group_ids * (len(anchors) + 1) + backward_group_ids
        order = np.argsort(content_keys, kind="stable")
        is_first = run_start_mask(content_keys[order])
        column[rows[order]] = np.where(
            is_first, np.where(np.roll(is_first, -1), _SINGLE, _FIRST_COPY), _LATER_COPY
        )
    return states


def _marked_run_segments(
    suffixes: np.ndarray, is_marked: np.ndarray, shape: _WindowConfig
) -> np.ndarray:
    """Return the segment covered by each run of marked windows."""
    rows, columns = np.nonzero(np.diff(is_marked, axis=1, prepend=False, append=False))
    return _window_segments(suffixes[rows[::2]], columns[::2], columns[1::2], shape)


def _window_segments(
    suffixes: np.ndarray, start: np.ndarray, end: np.ndarray, shape: _WindowConfig
) -> np.ndarray:
    """Return the segment covered by each suffix's windows ``start : end``, indexed as in :func:`_window_states`."""
    segments = suffixes.copy()
    segments["start"] += suffixes["anchor"] + start - shape.choices + 1
    segments["size"], segments["anchor"] = end - start + shape.window - 1, 0
    return segments


def _compare_across_boundaries(payloads: pa.Table) -> pa.Table:
    windows = unpack(payloads["windows"], _SEGMENT_DTYPE)
    fingerprints = unpack(payloads["prints"], _FINGERPRINT_DTYPE)
    order = np.lexsort((fingerprints["low"], fingerprints["high"]))
    is_first = run_start_mask(fingerprints["high"][order], fingerprints["low"][order])
    return pa.table(
        _spans_to_batch(
            _merge_segments(windows[order[~(is_first & np.roll(is_first, -1))]])
        )
    )


def _spans_to_batch(spans: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(
        {
            name: np.ascontiguousarray(spans[name])
            for name in (*ROW_KEY, "start", "size")
        }
    )


def _to_search_results(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Conform a batch of spans or payloads to the search result schema, filling missing columns with nulls."""
    columns = [
        batch[f.name] if f.name in batch.column_names else pa.nulls(len(batch), f.type)
        for f in _SEARCH_RESULT_SCHEMA
    ]
    return pa.record_batch(columns, schema=_SEARCH_RESULT_SCHEMA)

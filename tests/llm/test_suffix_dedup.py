import hashlib
import random
import re
from collections import Counter

import pytest

from atrium.llm import queries
from atrium.llm.suffix_dedup import (
    remove_repeated_spans,
    with_nested_spans,
    with_repeated_spans,
)
from tests.llm.corpus import (
    documents,
    apply_random_edits,
    preserves_clashing_columns,
    make_edge_case_documents,
    generate_text,
    with_clashing_columns,
)
from tests.support import (
    assert_same_rows,
    collect_dicts,
    read_records,
    collect_sorted_tuples,
)


def brute_force_spans(texts, window):
    """Map each text to its repeated byte spans by counting every sliding window."""
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(
        hash(data[i : i + window])
        for data in encoded
        for i in range(len(data) - window + 1)
    )
    spans = {}
    for text, data in zip(texts, encoded, strict=True):
        duplicate_mask = bytearray(len(data))
        for i in range(len(data) - window + 1):
            if counts[hash(data[i : i + window])] > 1:
                duplicate_mask[i : i + window] = b"x" * window
        spans[text] = [match.span() for match in re.finditer(b"x+", duplicate_mask)]
    return spans


def make_overlapping_texts(window):
    rng = random.Random(window)
    passage = generate_text(rng, window)
    page = generate_text(rng, 600, "fr")
    texts = [page, *(apply_random_edits(rng, page, n) for n in (1, 3, 8, 20))]
    texts += [
        f"{generate_text(rng, 30)}{passage[: 2 * window]}{generate_text(rng, 30)}"
        for _ in range(40)
    ]
    for size in (window - 1, window, window + 1):
        shared = generate_text(rng, size)[:size]
        texts += [
            f"{generate_text(rng, 70)}#{shared}#{generate_text(rng, 70)}",
            f"{generate_text(rng, 9)}%{shared}",
        ]
    full_text = generate_text(rng, window)[: 2 * (window - 1)]
    texts += [
        full_text[: window - 1],
        full_text[window - 1 :],
        full_text,
        "q" * window,
        "r" * (window + 1),
        "abc" * window,
    ]
    return texts + ["".join(rng.choices("a\x00", k=300)) for _ in range(5)]


@pytest.mark.parametrize(
    ("window", "bucket_bytes"), [(1, 10**6), (13, 40_000), (60, 20_000), (400, 10_000)]
)
def test_spans_match_brute_force(spark, no_broadcast, window, bucket_bytes):
    rows = [*enumerate(make_overlapping_texts(window)), *make_edge_case_documents()]
    docs_df = with_clashing_columns(documents(spark, rows, 16), "repeated_spans")
    actual = collect_dicts(with_repeated_spans(docs_df, window, bucket_bytes))
    expected = brute_force_spans([text for _, text in rows], window)
    assert Counter((row["doc_id"], row["text"]) for row in actual) == Counter(rows)
    assert preserves_clashing_columns(actual)
    for row in actual:
        assert [
            (span["start"], span["end"]) for span in row["repeated_spans"]
        ] == expected[row["text"]]


def test_finds_duplicates_across_partition_boundaries(spark):
    text = generate_text(random.Random(2), 20)[:50]
    partitioned_df = spark.range(4, numPartitions=4).selectExpr(
        "id AS doc_id", f"'{text}' AS text"
    )
    actual = collect_dicts(with_repeated_spans(partitioned_df, 50, bucket_bytes=1))
    assert [row["repeated_spans"] for row in actual] == [[{"start": 0, "end": 50}]] * 4


def test_removal_respects_utf8_boundaries_and_preserves_other_columns(spark):
    rows = [(1, "one é0123456789é two"), (2, "3ĩ0123456789è4"), (3, None), (4, "short")]
    docs_df = with_clashing_columns(documents(spark, rows), "repeated_spans")
    deduplicated_df = remove_repeated_spans(docs_df, 10)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted_tuples(deduplicated_df, "doc_id", "text") == [
        (1, "one  two"),
        (2, "34"),
        (3, None),
        (4, "short"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_spans(documents(spark, [])).count() == 0


def test_nested_spans_match_brute_force_for_both_window_sizes(spark):
    rows = [*enumerate(make_overlapping_texts(60)), *make_edge_case_documents()]
    docs_df = with_clashing_columns(
        documents(spark, rows), "long_spans", "repeated_spans"
    )
    actual = collect_dicts(with_nested_spans(docs_df, 13, 60))
    short_spans, long_spans = (
        brute_force_spans([text for _, text in rows], window) for window in (13, 60)
    )
    assert Counter((row["doc_id"], row["text"]) for row in actual) == Counter(
        rows
    ) and preserves_clashing_columns(actual)
    for row in actual:
        spans = (
            [tuple(span.values()) for span in row[column]]
            for column in ("short_spans", "long_spans")
        )
        assert (*spans, row["repeated_spans"]) == (
            short_spans[row["text"]],
            long_spans[row["text"]],
            "extra",
        )


def test_query_hashes_deduplicated_text_and_also_removes_short_spans(spark, small_dir):
    def remove_spans(text: str, spans: list[tuple[int, int]]) -> bytearray:
        remaining = bytearray(text.encode())
        for start, end in reversed(spans):
            del remaining[start:end]
        return remaining

    texts = {doc["doc_id"]: doc["text"] for doc in read_records(small_dir, "documents")}
    expected = []
    short_spans, long_spans = (
        brute_force_spans(list(texts.values()), window) for window in (200, 400)
    )
    for doc_id, text in texts.items():
        size, remaining, cleaned = (
            len(text.encode()),
            remove_spans(text, long_spans[text]),
            remove_spans(text, short_spans[text]),
        )
        stats = (
            size,
            size - len(remaining),
            len(long_spans[text]),
            hashlib.sha256(remaining).hexdigest(),
        )
        expected.append(
            (
                doc_id,
                *stats,
                len(cleaned) < size,
                size - len(cleaned),
                cleaned.decode(errors="ignore"),
            )
        )
    assert_same_rows(queries.repeated_substrings(spark, small_dir), expected)

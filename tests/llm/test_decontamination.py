import math
import random
import unicodedata
from collections import Counter
from collections.abc import Iterable
from unittest import mock

import numpy as np
import pytest

from atrium.llm import decontamination, queries
from atrium.llm.decontamination import (
    HammingIndex,
    MatchConfig,
    drop_contaminated,
    drop_residual_contamination,
    compute_simhashes,
    with_benchmark_matches,
)
from atrium.operators.frames import literal_frame
from tests.llm.corpus import (
    documents,
    apply_random_edits,
    preserves_clashing_columns,
    make_edge_case_documents,
    generate_text,
    with_clashing_columns,
)
from tests.support import collect_dicts, read_records, collect_sorted_tuples


def benchmark(spark, items):
    return literal_frame(spark, items, "item_id long, text string")


def collect_matches(spark, texts, items, config=MatchConfig()):
    rows = collect_dicts(
        with_benchmark_matches(
            documents(spark, enumerate(texts)), benchmark(spark, items), config
        )
    )
    return [
        [tuple(match.values()) for match in row["matches"]]
        for row in sorted(rows, key=lambda row: row["doc_id"])
    ]


@pytest.mark.parametrize("radius", [0, 2, 3, 6, 11, 14])
def test_hamming_index_finds_all_hashes_within_radius(radius):
    rng = np.random.default_rng(radius)
    indexed_hashes = rng.integers(0, 2**64, 200, np.uint64)
    flip_masks = [
        sum(1 << int(bit) for bit in rng.choice(64, n % 17, replace=False))
        for n in range(6000)
    ]
    query_hashes = np.tile(indexed_hashes, 30) ^ np.array(flip_masks, np.uint64)
    expected = np.nonzero(
        np.bitwise_count(query_hashes[:, None] ^ indexed_hashes) <= radius
    )
    assert set(
        zip(*HammingIndex(indexed_hashes, radius).search(query_hashes), strict=True)
    ) == set(zip(*expected, strict=True))


def test_simhash_is_bitwise_majority_of_each_window():
    shingles = np.random.default_rng(0).integers(0, 2**64, 9000, np.uint64)
    bits = np.unpackbits(shingles.view(np.uint8)).reshape(-1, 64)
    for size, simhashes in compute_simhashes(shingles, [1, 9, 41]).items():
        votes = np.lib.stride_tricks.sliding_window_view(bits, size, axis=0).sum(axis=2)
        assert np.array_equal(simhashes, np.packbits(2 * votes > size).view(np.uint64))


@pytest.mark.parametrize("shingles_per_index", [500_000, 2500])
def test_matches_items_of_any_length_at_any_offset(spark, shingles_per_index):
    rng = random.Random(5)
    items = [(n, " ".join(f"w{n}x{i}" for i in range(n))) for n in [*range(1, 71), 500]]
    offsets = [rng.choice([0, 1, 30, 5000]) for _ in items]
    texts = [
        f"{generate_text(rng, offset)} {text.upper().replace(' ', ',\n')} {generate_text(rng, n % 3)}"
        for offset, (n, text) in zip(offsets, items, strict=True)
    ]
    with mock.patch.object(decontamination, "SHINGLES_PER_INDEX", shingles_per_index):
        actual = collect_matches(spark, texts, items)
    assert actual == [
        [(n, offset, n, 1.0)] for offset, (n, _) in zip(offsets, items, strict=True)
    ]


def test_matches_most_light_edits_and_no_heavy_edits(spark):
    rng = random.Random(6)
    items = list(enumerate(generate_text(rng, 90) for _ in range(60)))
    actual = collect_matches(
        spark,
        [
            f"a b {apply_random_edits(rng, text, n)} c"
            for n in (1, 12)
            for _, text in items
        ],
        items,
    )
    light_matches = actual[:60]
    heavy_matches = actual[60:]
    assert sum(map(bool, light_matches)) >= 54
    assert all(
        match[0] == item_id and 0.8 <= match[3] < 1
        for item_id, matches in enumerate(light_matches)
        for match in matches
    )
    assert not any(heavy_matches)


def test_recall_exceeds_90_percent_at_similarity_threshold(spark):
    rng = random.Random(50)
    items = list(enumerate(generate_text(rng, 50) for _ in range(400)))
    copies = [
        f"{generate_text(rng, 20)} {apply_random_edits(rng, text, 1)} {generate_text(rng, 20)}"
        for _, text in items
    ]
    assert sum(
        map(bool, collect_matches(spark, copies, items, MatchConfig(shingle_words=5)))
    ) > 0.9 * len(items)


def best_similarity(
    item: list[str], text: list[str], width: int, starts: Iterable[int]
) -> float:
    """Return the maximum Jaccard similarity between the item and the text windows at `starts`.

    Assumes no other benchmark item shares the item's shingles.
    """
    item_shingles, text_shingles = (
        list(zip(*(words[n:] for n in range(width)), strict=False))
        for words in (item, text)
    )
    windows = (
        text_shingles[max(0, start) : start + len(item_shingles)] for start in starts
    )
    item_shingle_set = set(item_shingles)
    return max(
        (n := len(item_shingle_set.intersection(window)))
        / (len(item_shingles) + len(window) - n)
        for window in windows
    )


@pytest.mark.parametrize("width", [2, 5])
def test_recall_of_maximally_edited_copies_against_brute_force_at_every_length(
    spark, width
):
    rng = random.Random(width)
    lengths = [13, 20, 21, 27, 33, 41, 50, 55, 63, 80, 120, 200]
    items_per_length = 100
    items, copies, similarities = [], [], []
    for length in np.repeat(lengths, items_per_length):
        item = [f"w{rng.getrandbits(48)}" for _ in range(length)]
        edited = [*generate_text(rng, 3).split(), *item, *generate_text(rng, 3).split()]
        while best_similarity(item, edited, width, range(6)) >= 0.8:
            copy = edited
            position = rng.randrange(len(edited))
            edited = (
                copy[:position]
                + rng.choice([["x"], [], ["x", copy[position]]])
                + copy[position + 1 :]
            )
        items.append(" ".join(item))
        copies.append(" ".join(copy))
        similarities.append(
            best_similarity(item, copy, width, range(width - length, len(copy)))
        )

    actual = collect_matches(
        spark, copies, list(enumerate(items)), MatchConfig(shingle_words=width)
    )
    assert all(
        match[0] == n and 0.8 <= match[3] <= similarities[n]
        for n, matches in enumerate(actual)
        for match in matches
    )
    recalls = np.reshape(
        list(map(bool, actual)), (len(lengths), items_per_length)
    ).mean(axis=1)
    assert recalls.min() >= 0.9, dict(zip(lengths, recalls, strict=True))


def test_matches_across_punctuation_whitespace_and_unicode_variants(spark):
    # The Chinese sentences are synthetic test data.
    item = f"fine café {generate_text(random.Random(8), 18)}"
    chinese = "今天城里下雨大家都待在家里看书"
    variants = [
        f"he said “{item}”, and left",
        f"«{item}»…so—what",
        item.replace(" ", "\N{NO-BREAK SPACE}"),
        unicodedata.normalize("NFD", item).replace(
            "fine", "\N{LATIN SMALL LIGATURE FI}\N{SOFT HYPHEN}ｎｅ"
        ),
    ]
    actual = collect_matches(
        spark,
        [*variants, f"他说{chinese[:6]}，{chinese[6:]}很好。"],
        [(1, item), (2, chinese)],
    )
    assert [[(match[0], match[3]) for match in matches] for matches in actual] == [
        [(1, 1.0)]
    ] * 4 + [[(2, 1.0)]]


def test_matches_item_longer_than_max_window(spark):
    rng = random.Random(9)
    item = generate_text(rng, 600)
    with mock.patch.object(decontamination, "_LARGEST_WINDOW", 21):
        assert all(
            collect_matches(
                spark,
                [apply_random_edits(rng, item, 25) for _ in range(50)],
                [(1, item)],
                MatchConfig(recall=0),
            )
        )


def test_drops_trimmed_documents_with_residual_contamination(spark):
    rng = random.Random(10)
    prefix, question, answer, suffix = (
        generate_text(rng, n_words) for n_words in (80, 40, 1, 80)
    )
    original_text = f"{prefix} {question} {answer} {suffix}"
    trimmed_texts = [
        f"{prefix} {answer} {suffix}",
        f"{prefix} {answer}",
        f"{prefix}  {suffix}",
        f"{answer} {prefix}",
        None,
        "",
    ]
    docs = with_clashing_columns(
        documents(spark, [*enumerate(trimmed_texts), *make_edge_case_documents()]),
        "leaks",
    )
    original_docs = documents(
        spark,
        [(doc_id, original_text) for doc_id in (*range(len(trimmed_texts)), 2, None)],
    )
    clean_docs = drop_residual_contamination(
        docs, original_docs, benchmark(spark, [(1, f"{question} {answer}")])
    )
    assert clean_docs.dtypes == docs.dtypes
    assert Counter(collect_sorted_tuples(clean_docs, "doc_id", "text")) == Counter(
        [*enumerate(trimmed_texts), *make_edge_case_documents()][2:]
    )


def test_downweights_shingles_shared_by_many_items(spark):
    instruction = " ".join(f"i{n}" for n in range(44))
    items = [(n, f"{instruction} a{n} b{n} c{n}") for n in range(20)]
    texts = [f"w x y z {instruction} a7 b7 other", f"w x y z {instruction} p q r"]
    near_duplicate_matches, instruction_only_matches = collect_matches(
        spark, texts, items, MatchConfig(shingle_words=5)
    )
    shared_weight = 40 / (1 + math.log(20))
    assert [(match[0], match[3]) for match in near_duplicate_matches] == [
        (7, pytest.approx((shared_weight + 2) / (shared_weight + 4)))
    ]
    assert instruction_only_matches == []


def test_matches_do_not_cross_document_boundaries(spark):
    words = generate_text(random.Random(7), 60).split()
    split_docs = literal_frame(
        spark,
        [(1, " ".join(words[:32])), (2, " ".join(words[28:]))],
        "doc_id long, text string",
    )
    assert (
        drop_contaminated(
            split_docs.coalesce(1), benchmark(spark, [(1, " ".join(words))])
        ).count()
        == 2
    )


def test_handles_edge_case_documents_and_items(spark):
    rows = make_edge_case_documents()
    leaked_text = dict(rows)[9006]
    items = benchmark(
        spark,
        [
            (1, None),
            (2, ""),
            (3, "?!"),
            (None, leaked_text),
            (5, leaked_text),
            (5, leaked_text),
        ],
    )
    docs = with_clashing_columns(documents(spark, rows), "matches")
    actual = collect_dicts(with_benchmark_matches(docs, items))
    assert preserves_clashing_columns(actual) and len(actual) == len(rows)
    for row in actual:
        assert [match["item_id"] for match in row["matches"]] == (
            [None, 5] if row["doc_id"] == 9006 else []
        )
    clean_docs = drop_contaminated(docs, items)
    assert clean_docs.dtypes == docs.dtypes
    assert Counter(collect_sorted_tuples(clean_docs, "doc_id", "text")) == Counter(
        row for row in rows if row[0] != 9006
    )


def test_empty_tables(spark):
    assert collect_matches(spark, ["some text"], []) == [[]]
    assert collect_matches(spark, [], [(1, "some text")]) == []


def test_query_flags_documents_containing_benchmark_items(spark, medium_dir):
    items = [item["text"] for item in read_records(medium_dir, "benchmark")]
    texts = {
        doc["doc_id"]: doc["text"] for doc in read_records(medium_dir, "documents")
    }
    actual = collect_dicts(queries.benchmark_contamination(spark, medium_dir))
    exact_match_ids = {
        doc_id for doc_id, text in texts.items() if any(item in text for item in items)
    }
    partial_match_ids = {
        doc_id
        for doc_id, text in texts.items()
        if any(i[:40] in text or i[-40:] in text for i in items)
    }
    assert len(actual) == len(texts) and exact_match_ids
    assert (
        exact_match_ids
        <= {row["doc_id"] for row in actual if row["contaminated"]}
        <= partial_match_ids
    )

import random
import zlib
from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from atrium.llm import queries
from atrium.llm.packing import (
    best_fit_decreasing,
    bin_count_lower_bound,
    pack_pieces,
    build_sequences,
)
from atrium.llm.tokenizing import Encoder, tokenize_into_pieces
from atrium.llm.vocabularies import tokenizer_file
from atrium.operators.frames import literal_frame
from tests.llm.corpus import (
    documents,
    preserves_clashing_columns,
    make_edge_case_documents,
    with_clashing_columns,
)
from tests.support import collect_dicts, read_records

property_test_settings = settings(
    deadline=None, database=None, derandomize=True, max_examples=300
)
FRAGMENTS = [
    *" \n\x1f .,'!<|_-sJtΣİé7😀̸̌=",
    "The",
    "re",
    "ll",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
]


@cache
def encoders(filename):
    return Tokenizer.from_file(str(tokenizer_file(filename))), Encoder(
        tokenizer_file(filename).read_text(encoding="utf-8")
    )


def reference_token_ids(text, filename=queries.TOKENIZER_FILENAME):
    return encoders(filename)[0].encode(text or "", add_special_tokens=False).ids


def expected_pieces(rows, size):
    for doc_id, text in rows:
        ids = np.array([*reference_token_ids(text), 0], "<u4")
        for piece_index, start in enumerate(range(0, len(ids), size)):
            yield doc_id, piece_index, start, len(ids[start : start + size]), ids[
                start : start + size
            ].tobytes()


def min_bin_count(lengths, capacity, loads=()):
    if not lengths:
        return len(loads)
    first, *rest = lengths
    options = {
        tuple(sorted((*loads[:i], load + first, *loads[i + 1 :])))
        for i, load in enumerate((*loads, 0))
    }
    return min(
        min_bin_count(rest, capacity, option)
        for option in options
        if option[-1] <= capacity
    )


def validate_and_group_sequences(packed_rows, capacity):
    """Validate offsets, capacity and per-group lower bounds, then return the rows grouped by sequence ID."""
    by_sequence = defaultdict(list)
    by_group = defaultdict(list)
    for row in sorted(packed_rows, key=lambda row: (row["offset"], row["length"] or 0)):
        by_sequence[row["sequence_id"]].append(row)
        by_group[row["group_id"], row["group_bound"]].append(row)
    for rows in by_sequence.values():
        *offsets, total = accumulate((row["length"] or 0 for row in rows), initial=0)
        assert [row["offset"] for row in rows] == offsets and total <= capacity
    for (_, lower_bound), rows in by_group.items():
        assert lower_bound == bin_count_lower_bound(
            np.array([row["length"] or 0 for row in rows]), capacity
        )
        assert lower_bound <= len({row["sequence_id"] for row in rows})
    return by_sequence


@pytest.mark.parametrize(
    ("name", "by_word"),
    [(queries.TOKENIZER_FILENAME, True), ("byte_bpe_50k.json", False)],
)
@property_test_settings
@given(
    texts=st.lists(
        st.none() | st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join),
        max_size=5,
    )
)
def test_encoder_matches_reference_tokenizer(name, by_word, texts):
    encoder = encoders(name)[1]
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    assert encoder.by_word == by_word
    assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == [
        reference_token_ids(text, name) for text in texts
    ]


@property_test_settings
@given(st.lists(st.integers(0, 20), min_size=1, max_size=8), st.sampled_from([20, 21]))
def test_best_fit_matches_reference_and_lower_bound_is_valid(lengths, capacity):
    bins = best_fit_decreasing(np.array(lengths), capacity)
    loads = []
    for length in sorted(lengths, reverse=True):
        best_fit_load = max(
            (load for load in loads if load + length <= capacity), default=None
        )
        loads.append(
            length
            + (0 if best_fit_load is None else loads.pop(loads.index(best_fit_load)))
        )
    assert sorted(np.bincount(bins, lengths)) == sorted(loads)
    assert (
        sum(lengths) / capacity
        <= bin_count_lower_bound(np.array(lengths), capacity)
        <= min_bin_count(lengths, capacity)
    )


@pytest.mark.parametrize(
    ("lengths", "bound"), [([34] * 30, 15), ([51] * 10, 10), ([80] * 5 + [25] * 4, 6)]
)
def test_lower_bound_is_tighter_than_total_length_bound(lengths, bound):
    assert bin_count_lower_bound(np.array(lengths), 100) == bound


def test_repacks_across_partitions_with_optimality_gap(spark):
    rng = random.Random(8)
    lengths = [rng.randint(15, 45) for _ in range(4000)]
    pieces_df = literal_frame(
        spark, enumerate(lengths), "piece long, length long"
    ).repartition(3)
    packed_rows = collect_dicts(pack_pieces(pieces_df, 100, pieces_per_partition=200))
    assert sorted(row["piece"] for row in packed_rows) == list(range(4000))
    assert len({row["group_id"] for row in packed_rows}) > 20
    assert (
        len(validate_and_group_sequences(packed_rows, 100))
        <= best_fit_decreasing(np.array(lengths), 100).max() + 8
    )


def test_edge_case_documents_round_trip_through_packing(spark, no_broadcast):
    rows = make_edge_case_documents()
    pieces_df = tokenize_into_pieces(
        with_clashing_columns(documents(spark, rows), "ids"),
        tokenizer_file(queries.TOKENIZER_FILENAME),
        128,
    )
    packed_df = pack_pieces(
        with_clashing_columns(pieces_df, "offset"), 128, pieces_per_partition=100
    )
    packed_rows = collect_dicts(packed_df)
    assert Counter(tuple(row.values())[:5] for row in packed_rows) == Counter(
        expected_pieces(rows, 128)
    )
    assert preserves_clashing_columns(packed_rows)
    by_sequence = validate_and_group_sequences(packed_rows, 128)
    expected = {
        sequence_id: b"".join(row["ids"] for row in rows)
        for sequence_id, rows in by_sequence.items()
    }
    assert {
        row["sequence_id"]: row["ids"]
        for row in collect_dicts(build_sequences(packed_df))
    } == expected


def test_packing_handles_edge_case_lengths(spark):
    def pack_lengths(*lengths):
        return collect_dicts(
            pack_pieces(literal_frame(spark, zip(lengths), "length int"), 10)
        )

    assert pack_lengths() == []
    assert (
        len(validate_and_group_sequences(pack_lengths(None, 0, 10, 10, 5, 5), 10)) == 3
    )
    with pytest.raises(Exception, match="between 0 and 10"):
        pack_lengths(11)


def test_query_packs_all_tokens_within_one_sequence_of_lower_bound(spark, small_dir):
    rows = [
        (doc["doc_id"], doc["text"]) for doc in read_records(small_dir, "documents")
    ]
    expected = [
        (*piece, zlib.crc32(ids)) for *piece, ids in expected_pieces(rows, 2048)
    ]
    packed_rows = collect_dicts(queries.packed_pieces(spark, small_dir))
    assert sorted(tuple(row.values())[:5] for row in packed_rows) == sorted(expected)
    assert (
        len(validate_and_group_sequences(packed_rows, 2048))
        <= packed_rows[0]["group_bound"] + 1
    )

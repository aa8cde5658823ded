import os
import re
from itertools import pairwise

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from atrium.llm.arrays import sizes_to_offsets
from atrium.llm.parcels import pack_by_partition, pack, unpack
from atrium.llm.string_sort import multikey_quicksort
from atrium.llm.tasks import block_bounds
from atrium.llm.words import LETTERS_AND_DIGITS, NON_SPACES, Words
from tests.llm.corpus import word_shingles

property_test_settings = settings(deadline=None, database=None, derandomize=True)
texts = st.lists(st.none() | st.text("aAb1 .\n\x00é😀", max_size=40), max_size=6)


@property_test_settings
@given(texts)
def test_word_tokenization_matches_regex(texts):
    words = Words.of(pa.array([None, *texts], pa.string())[1:], LETTERS_AND_DIGITS)
    vocabulary, indices = words.distinct()
    actual = vocabulary.take(indices).to_pylist()
    expected = [
        re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())
        for text in texts
    ]
    assert [actual[start:end] for start, end in pairwise(words.offsets)] == expected


@property_test_settings
@given(texts, st.integers(1, 4))
def test_shingle_hashes_match_iff_words_match(texts, width):
    hashes, offsets = Words.of(pa.array(texts * 2, pa.string()), NON_SPACES).shingles(
        width
    )
    shingles_per_doc = [word_shingles(text, width) for text in texts * 2]
    all_shingles = [shingle for shingles in shingles_per_doc for shingle in shingles]
    assert np.diff(offsets).tolist() == [len(shingles) for shingles in shingles_per_doc]
    assert (
        len(set(zip(all_shingles, hashes.tolist(), strict=True)))
        == len(set(all_shingles))
        == len(set(hashes.tolist()))
    )


@property_test_settings
@given(
    st.lists(
        st.tuples(st.integers(0, 300), st.integers(0, 200) | st.integers(0, 2**63 - 1))
    )
)
def test_pack_by_partition_preserves_values_and_order(records):
    partition_ids, values = np.array(records, np.int64).reshape(-1, 2).T
    packed = pack_by_partition(partition_ids, {"value": values, "half": values / 2})
    assert unpack(pack(values)).tolist() == values.tolist()
    assert packed["part"].to_pylist() == sorted(set(partition_ids))
    for i, partition_id in enumerate(packed["part"].to_pylist()):
        assert (
            unpack(packed["value"][i : i + 1]).tolist()
            == values[partition_ids == partition_id].tolist()
        )
        assert (
            unpack(packed["half"][i : i + 1], np.float64).tolist()
            == (values[partition_ids == partition_id] / 2).tolist()
        )


@property_test_settings
@given(
    st.lists(
        st.lists(st.sampled_from([b"\x00", b"a", b"\xff", b"a" * 7]), max_size=8).map(
            b"".join
        ),
        max_size=30,
    )
)
def test_multikey_quicksort_returns_sort_order_and_lcp_array(strings):
    sizes = np.array([len(string) for string in strings], np.int64)
    order, lcp = multikey_quicksort(
        b"".join(strings), sizes_to_offsets(sizes)[:-1], sizes
    )
    assert [strings[i] for i in order] == sorted(strings)
    assert lcp.tolist() == [
        len(os.path.commonprefix(pair)) for pair in pairwise([b"", *sorted(strings)])
    ]


def test_oversized_text_gets_its_own_block():
    bounds = block_bounds(pa.array(["a", None, "b" * 5000, "", "c"]), 1000)
    assert [(block.start, block.stop) for block in bounds] == [(0, 2), (2, 3), (3, 5)]

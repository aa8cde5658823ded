"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

from __future__ import annotations

import string
from array import array
from functools import lru_cache, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8
from tokenizers import Tokenizer

from atrium.llm.arrays import sizes_to_offsets, sizes_to_run_ids, ranges
from atrium.llm.tasks import Batches, blocks, map_batches
from atrium.llm.words import SPACE, Words, binary_array, flatten, make_translation_table

ID_BYTES = 4
MAX_CACHED_WORDS = 1_000_000

_WORD_IDS_SCHEMA = pa.schema({"word": pa.binary(), "ids": pa.binary()})
_BLOCK_BYTES = 4 << 20
_WHITESPACE_TABLE = make_translation_table(string.whitespace, lower_case=False)
_LOWER, _UPPER, _MARK = 1, 2, 4
# Punctuation that ends the preceding word. Characters used in special tokens are excluded.
_PUNCTUATION_CHARS = set(string.punctuation) - set("<>|[]_")
_CHAR_CLASSES = bytes(
    _LOWER * (c in string.ascii_lowercase)
    + _UPPER * (c in string.ascii_uppercase)
    + _MARK * (c in _PUNCTUATION_CHARS)
    for c in map(chr, range(256))
)
# Probe text to detect tokenizers that preserve whitespace or case, or that attach punctuation to words.
_PROBE_TEXT = f" The quick  fox's\tCafé, 12 dogs...\nWe'll go {' '.join(f'Words{mark}end' for mark in sorted(_PUNCTUATION_CHARS))} "


class Encoder:
    """Encode texts as token ids with a ``tokenizers`` tokenizer, without adding special tokens.

    If a probe shows that the tokenizer lowercases and encodes words independently, each distinct word is
    encoded once and cached, which is many times faster. Otherwise, texts are encoded whole.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._spell = self._tokenizer.model.tokenize
        # LRU cache of encoded words, most recently used first.
        self._known = _WORD_IDS_SCHEMA.empty_table()
        added_tokens = " ".join(
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        probe = pa.array([_PROBE_TEXT + added_tokens])
        self.by_word = self._encode_by_word(probe)[0] == self._encode_whole(probe)[0]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        data, offsets = (
            self._encode_by_word(texts) if self.by_word else self._encode_whole(texts)
        )
        return np.frombuffer(data, np.uint32), offsets // ID_BYTES

    def _ids(self, text: str) -> bytes:
        return array(
            "I", self._tokenizer.encode(text, add_special_tokens=False).ids
        ).tobytes()

    def _encode_whole(self, texts: pa.Array) -> tuple[bytes, np.ndarray]:
        return flatten(
            pa.array(
                [self._ids(text or "") for text in texts.to_pylist()], pa.large_binary()
            )
        )

    def _encode_by_word(self, texts: pa.Array) -> tuple[bytes, np.ndarray]:
        words = _pretokenize(texts)
        distinct_words, word_indices = words.distinct()
        is_hit = pc.is_in(self._known["word"], distinct_words)
        cache_hits = self._known.filter(is_hit)
        unused_entries = self._known.filter(pc.invert(is_hit))
        new_words = distinct_words.filter(
            pc.invert(pc.is_in(distinct_words, cache_hits["word"]))
        )
        entries = pa.concat_tables(
            [
                cache_hits,
                pa.table(
                    [new_words, [*map(self._word_ids, new_words.to_pylist())]],
                    schema=_WORD_IDS_SCHEMA,
                ),
            ]
        )
        self._known = pa.concat_tables([entries, unused_entries])[
            :MAX_CACHED_WORDS
        ].combine_chunks()

        ids = (
            entries["ids"]
            .combine_chunks()
            .take(pc.index_in(distinct_words, entries["word"]))
        )
        data, offsets = flatten(ids.take(word_indices))
        return data, offsets[words.offsets]

    def _word_ids(self, word: bytes) -> bytes:
        if word.isalpha() and word.islower():
            return array(
                "I", [token.id for token in self._spell(word.decode())]
            ).tobytes()
        return self._ids(word.decode())


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_path: str | Path, max_tokens: int = 2048, eos_id: int = 0
) -> DataFrame:
    """Tokenize each ``text`` in full, append ``eos_id``, and split only sequences longer than ``max_tokens``.

    Returns one row per piece: ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document),
    ``length``, and ``ids`` as little-endian 32-bit integers. A null or empty text yields only ``eos_id``.
    Each row produces its own pieces, even if ``doc_id`` is null or duplicated. Other columns are not read.
    """
    tokenizer = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )
    return map_batches(
        docs.select(col("doc_id").cast("long"), make_valid_utf8("text").alias("text")),
        partial(_tokenize_and_split, tokenizer, max_tokens, eos_id),
        "doc_id long, piece int, start long, length long, ids binary",
    )


def _pretokenize(texts: pa.Array) -> Words:
    """Split texts into words, lowercasing initial letters and splitting off trailing punctuation to reduce cardinality."""
    data, offsets = flatten(texts)
    chars = np.frombuffer(
        b" " + data.translate(_WHITESPACE_TABLE) + b" ", np.uint8
    ).copy()
    char_classes = np.frombuffer(data.translate(_CHAR_CLASSES), np.uint8)
    uppercase_positions = np.flatnonzero(char_classes == _UPPER) + 1
    # Uppercase and lowercase letters may normalise differently when followed by a combining accent.
    chars[
        uppercase_positions[
            (chars[uppercase_positions - 1] == SPACE)
            & (chars[uppercase_positions + 1] < 128)
        ]
    ] |= 0x20
    punctuation_positions = (
        np.flatnonzero((char_classes[1:] == _MARK) & (char_classes[:-1] == _LOWER)) + 1
    )
    return Words.split(
        chars[1:-1].tobytes(), offsets, np.append(offsets, punctuation_positions)
    )


@lru_cache(maxsize=1)
def _get_encoder(tokenizer_json: str) -> Encoder:
    """Return an encoder cached per Python worker, so that its word cache is reused across tasks."""
    return Encoder(tokenizer_json)


def _tokenize_and_split(
    tokenizer: Broadcast, max_tokens: int, eos_id: int, batches: Batches
) -> Batches:
    for block in blocks(batches, _BLOCK_BYTES):
        ids, offsets = _get_encoder(tokenizer.value).encode(block["text"])
        ids = np.insert(ids, offsets[1:], eos_id).astype("<u4", copy=False)
        token_counts = np.diff(offsets) + 1
        n_pieces = -(-token_counts // max_tokens)
        rows = sizes_to_run_ids(n_pieces)
        piece_indices = ranges(0, n_pieces)
        lengths = np.minimum(
            token_counts[rows] - piece_indices * max_tokens, max_tokens
        )
        yield pa.record_batch(
            {
                "doc_id": block["doc_id"].take(rows),
                "piece": piece_indices.astype(np.int32),
                "start": piece_indices * max_tokens,
                "length": lengths,
                "ids": binary_array(ids, sizes_to_offsets(lengths) * ID_BYTES),
            }
        )

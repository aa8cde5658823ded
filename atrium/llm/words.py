"""Vectorized tokenization and hashing for batches of texts."""

from __future__ import annotations

import string
import unicodedata
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from atrium.llm.arrays import GOLDEN_GAMMA, lanes, mix64, sizes_to_offsets, ranges

SPACE = ord(" ")
_LOW_BYTE_MASKS = np.array([256**n - 1 for n in range(9)], np.uint64)


def make_translation_table(separators: Iterable[str], lower_case: bool = True) -> bytes:
    """Build a byte translation table that maps ASCII separators to spaces and optionally lowercases A-Z."""
    table = bytearray(range(256))
    for character in separators:
        table[ord(character)] = SPACE
    return bytes(table.lower() if lower_case else table)


# Translation tables, named for the characters allowed in a word. Non-ASCII characters are never separators.
NON_SPACES = make_translation_table(string.whitespace)
LETTERS_AND_DIGITS = make_translation_table(
    character for character in map(chr, range(128)) if not character.isalnum()
)
LETTERS = make_translation_table(
    character for character in map(chr, range(128)) if not character.isalpha()
)

# Matches characters that may need normalisation: all except ASCII and the common Latin and Cyrillic letters.
_COMPLEX_CHAR_PATTERN = r"[^\x00-\x7FÀ-ÖØ-öø-ıĴ-ľŁ-ňŊ-žЀ-џ]"
_INVISIBLE = regex.compile(r"[\p{Cf}--\N{ZERO WIDTH SPACE}]", regex.VERSION1)
_UNSPACED_SCRIPTS = "".join(
    rf"\p{{{script}}}"
    for script in "Han Hiragana Katakana Thai Lao Khmer Myanmar Tibetan".split()
)
_WORD = regex.compile(
    rf"[[\p{{L}}\p{{N}}\p{{M}}]--[{_UNSPACED_SCRIPTS}]]+|[\p{{L}}\p{{N}}\p{{M}}]",
    regex.VERSION1,
)


def flatten(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes of the texts and their boundary offsets. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if not len(texts):
        return b"", np.zeros(1, np.int64)
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, texts.offset * 8)
    return data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0]


def binary_array(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets; the inverse of :func:`flatten`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


@dataclass(frozen=True)
class Words:
    """Tokenized texts, stored as slices of ``data``. Text ``i`` has the words ``offsets[i] : offsets[i + 1]``."""

    data: bytes
    starts: np.ndarray
    sizes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, table: bytes) -> Words:
        data, offsets = flatten(texts)
        return cls.split(data.translate(table), offsets, offsets)

    @classmethod
    def split(
        cls, data: bytes, text_offsets: np.ndarray, split_offsets: np.ndarray
    ) -> Words:
        """Split at spaces and before each byte in ``split_offsets``, which must include the text boundaries."""
        in_word = np.frombuffer(b" " + data + b" ", np.uint8) != SPACE
        is_boundary = in_word[1:] != in_word[:-1]
        is_boundary[split_offsets] = True
        starts = np.flatnonzero(is_boundary & in_word[1:])
        ends = np.flatnonzero(is_boundary & in_word[:-1])
        return cls(data, starts, ends - starts, np.searchsorted(starts, text_offsets))

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def distinct(self) -> tuple[pa.Array, np.ndarray]:
        """Dictionary-encode the words, returning the vocabulary and each word's index into it."""
        encoded = binary_array(
            self.data.translate(None, b" "), sizes_to_offsets(self.sizes)
        ).dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all of its bytes."""
        blocks = lanes(self.data)
        hashes = mix64(blocks[self.starts] & _LOW_BYTE_MASKS[np.minimum(self.sizes, 8)])
        hashes += self.sizes.view(np.uint64) * GOLDEN_GAMMA
        long_idx = np.flatnonzero(self.sizes > 8)
        n_tail_blocks = (self.sizes[long_idx] - 1) >> 3
        byte_offsets = ranges(1, n_tail_blocks) << 3
        tail_blocks = blocks[
            np.repeat(self.starts[long_idx], n_tail_blocks) + byte_offsets
        ]
        tail_blocks &= _LOW_BYTE_MASKS[
            np.minimum(np.repeat(self.sizes[long_idx], n_tail_blocks) - byte_offsets, 8)
        ]
        hashes[long_idx] += np.add.reduceat(
            mix64(mix64(tail_blocks) + byte_offsets.view(np.uint64)),
            sizes_to_offsets(n_tail_blocks)[:-1],
        )
        return hashes

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of all ``width``-word shingles in text order, and the per-text offsets into them.

        A text with fewer than ``width`` words yields a single shingle; a text without words yields none.
        """
        hashes = np.append(self.hashes(), np.zeros(width, np.uint64))
        counts = self.counts
        shingle_hashes = hashes[:-width].copy()
        is_short = (counts > 0) & (counts < width)
        for step in range(1, width):
            completed_idx = self.offsets[:-1][is_short & (counts <= step)]
            completed_hashes = shingle_hashes[completed_idx]
            shingle_hashes *= GOLDEN_GAMMA
            shingle_hashes += hashes[step : step - width]
            shingle_hashes[completed_idx] = completed_hashes
        n_shingles = np.maximum(counts - width + 1, is_short)
        return mix64(
            shingle_hashes[ranges(self.offsets[:-1], n_shingles)]
        ), sizes_to_offsets(n_shingles)


def unicode_words(texts: pa.Array) -> Words:
    """Tokenize into lowercase NFKC alphanumeric words in any script. Unspaced scripts yield one word per character."""
    needs_normalizing = pc.match_substring_regex(
        texts, _COMPLEX_CHAR_PATTERN
    ).fill_null(False)
    normalized = (
        unicodedata.normalize("NFKC", _INVISIBLE.sub("", text.as_py()))
        for text in texts.filter(needs_normalizing)
    )
    segmented = pa.array(
        [" ".join(_WORD.findall(text)) for text in normalized], texts.type
    )
    cleaned = (
        pc.replace_with_mask(texts, needs_normalizing, segmented)
        if len(segmented)
        else texts
    )
    return Words.of(pc.utf8_lower(cleaned), LETTERS_AND_DIGITS)

"""Fuzzy detection of short license notices, tolerating typos and corrupted text.

Texts and notices are normalised to words joined by single spaces, so matching ignores case (A-Z), ASCII
punctuation and line breaks. A notice that allows ``k`` edits is split into ``k + 1`` seeds; each edit
affects at most one seed, so every match contains at least one exact seed. A single Aho-Corasick pass finds
all seeds, and the ``regex`` library's bounded-error matching verifies a small window around each hit.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from atrium.llm.arrays import sizes_to_offsets
from atrium.llm.tasks import make_text_udf
from atrium.llm.words import LETTERS_AND_DIGITS


@dataclass(frozen=True)
class LicenseNotice:
    """A phrase that identifies a license, and the maximum Levenshtein distance allowed when matching it."""

    label: str
    phrase: str
    max_edits: int = 0


# Names of the three most common licenses, matched exactly.
LICENSE_NAMES = (
    LicenseNotice("mit", "mit license"),
    LicenseNotice("apache", "apache license"),
    LicenseNotice("gpl", "general public license"),
)
# SPDX identifier prefixes of common licenses.
SPDX_FAMILIES = (
    "mit",
    "apache",
    "gpl",
    "lgpl",
    "agpl",
    "gfdl",
    "bsd",
    "isc",
    "mpl",
    "epl",
    "unlicense",
    "cc0",
)
# Standard license and copyright phrases. Short codes differ by only a letter or two, so they must match exactly.
NOTICES = (
    *LICENSE_NAMES,
    LicenseNotice("mit", "under the mit license", 1),
    LicenseNotice(
        "mit", "permission is hereby granted free of charge to any person", 3
    ),
    LicenseNotice("apache", "under the apache license", 2),
    LicenseNotice("apache", "apache license version 2 0", 2),
    LicenseNotice("gpl", "gnu general public license", 2),
    LicenseNotice("lgpl", "lesser general public license", 2),
    LicenseNotice("agpl", "affero general public license", 2),
    LicenseNotice("gfdl", "gnu free documentation license", 2),
    LicenseNotice("bsd", "redistribution and use in source and binary forms", 3),
    LicenseNotice("mpl", "mozilla public license", 2),
    LicenseNotice("epl", "eclipse public license", 2),
    LicenseNotice(
        "unlicense", "free and unencumbered software released into the public domain", 3
    ),
    LicenseNotice("creative-commons", "creative commons attribution", 2),
    LicenseNotice("cc-by", "cc by 4 0"),
    LicenseNotice("cc-by-sa", "cc by sa"),
    LicenseNotice("cc-by-nc", "cc by nc"),
    LicenseNotice("cc-by-nd", "cc by nd"),
    LicenseNotice("cc-by-nc-sa", "cc by nc sa"),
    LicenseNotice("cc-by-nc-nd", "cc by nc nd"),
    LicenseNotice("cc0", "cc0 1 0"),
    LicenseNotice("all-rights-reserved", "all rights reserved", 2),
    *(
        LicenseNotice(family, f"spdx license identifier {family}")
        for family in SPDX_FAMILIES
    ),
)

_WORD_PATTERN = re.compile(r"[0-9A-Za-z\x80-\U0010FFFF]+")
_MATCH_FIELDS = {"label": "string", "phrase": "string"} | dict.fromkeys(
    ["edits", "first_word", "start", "end"], "long"
)
_MATCH_ARROW_TYPE = pa.struct(
    {
        name: pa.string() if dtype == "string" else pa.int64()
        for name, dtype in _MATCH_FIELDS.items()
    }
)
_RESULT_SCHEMA = f"n_words long, notices array<struct<{', '.join(f'{name}: {dtype}' for name, dtype in _MATCH_FIELDS.items())}>>"


def with_license_notices(
    docs: DataFrame, notices: Sequence[LicenseNotice] = NOTICES
) -> DataFrame:
    """Add ``n_words`` and ``notices``, an array of all notice matches in the whole ``text``, ordered by position.

    Each match has the notice's ``label`` and ``phrase``, the minimum number of ``edits``, the ``first_word``
    index, and the character offsets ``start`` and ``end`` (exclusive); positions are zero-based. Overlapping
    fuzzy matches of the same notice are resolved by fewest edits, then earliest position; different notices
    may overlap. Null and empty texts have no words or matches. Reads only ``text``, preserves all rows,
    requires no shuffle, and overwrites existing columns with these two names.
    """
    notice_tuple = tuple(notices)
    for notice in notice_tuple:
        if not 0 <= 2 * notice.max_edits < len(_normalize_text(notice.phrase).strip()):
            raise ValueError(
                f"{notice.phrase!r} is too short for {notice.max_edits} edits"
            )
    scan = make_text_udf(
        docs.sparkSession,
        lambda texts: _get_scanner(notice_tuple).scan_all(texts),
        _RESULT_SCHEMA,
    )
    scanned = docs.drop("n_words", "notices").select(
        struct("*").alias("row"), scan(col("text")).alias("found")
    )
    return scanned.select("row.*", "found.*")


class _LicenseScanner:
    def __init__(self, notices: Sequence[LicenseNotice]):
        self._notices = notices
        self._phrases = [_normalize_text(notice.phrase) for notice in notices]
        self._seeds = ahocorasick.Automaton()
        self._patterns = []
        for notice_id, (notice, phrase) in enumerate(
            zip(notices, self._phrases, strict=True)
        ):
            n_seeds = notice.max_edits + 1
            for start, end in pairwise(
                len(phrase) * i // n_seeds for i in range(n_seeds + 1)
            ):
                self._seeds.add_word(
                    phrase[start:end],
                    [*self._seeds.get(phrase[start:end], []), (notice_id, end)],
                )
            self._patterns.append(
                [
                    regex.compile(f"(?:{regex.escape(phrase)}){{e<={k}}}")
                    for k in range(n_seeds)
                ]
            )
        self._seeds.make_automaton()

    def scan_all(self, texts: pa.Array) -> pa.StructArray:
        n_words, matches = [], []
        for text in texts.fill_null("").to_pylist():
            normalized = _normalize_text(text)
            n_words.append(normalized.count(" ") - 1)
            matches.append(self._located(text, sorted(self._occurrences(normalized))))
        columns = [
            pa.array(n_words, pa.int64()),
            pa.array(matches, pa.list_(_MATCH_ARROW_TYPE)),
        ]
        return pa.StructArray.from_arrays(columns, ["n_words", "notices"])

    def _occurrences(self, normalized: str) -> Iterator[tuple[int, int, int, int]]:
        """Yield (start, end, notice_id, edits). Spans index the normalised text and exclude surrounding spaces."""
        hits = self._seeds.iter(normalized) if self._notices else ()
        candidates = {
            (notice_id, last_pos + 1 - end)
            for last_pos, seeds in hits
            for notice_id, end in seeds
        }
        verified = {
            match
            for notice_id, start in candidates
            if (match := self._verify(normalized, notice_id, start))
        }
        covered: set[tuple[int, int]] = set()
        for edits, start, end, notice_id in sorted(verified):
            positions = {(notice_id, pos) for pos in range(start, end)}
            if not edits or covered.isdisjoint(positions):
                covered |= positions
                yield start, end, notice_id, edits

    def _verify(
        self, normalized: str, notice_id: int, start: int
    ) -> tuple[int, int, int, int] | None:
        """Return the match with the fewest edits near the candidate offset ``start``, or None."""
        for edits, pattern in enumerate(self._patterns[notice_id]):
            window_start = max(0, start - edits)
            if match := pattern.search(
                normalized[window_start : start + len(self._phrases[notice_id]) + edits]
            ):
                match_start = window_start + match.end() - len(match[0].lstrip(" "))
                return (
                    edits,
                    match_start,
                    match_start + len(match[0].strip(" ")),
                    notice_id,
                )
        return None

    def _located(
        self, text: str, matches: list[tuple[int, int, int, int]]
    ) -> list[tuple]:
        """Build match records with offsets mapped back to the original text."""
        if not matches:
            return []
        starts, ends = np.array(
            [word.span() for word in _WORD_PATTERN.finditer(text)]
        ).T
        normalized_starts = sizes_to_offsets(ends - starts + 1)[:-1] + 1
        shifts, records = starts - normalized_starts, []
        for start, end, notice_id, edits in matches:
            first, last = (
                np.searchsorted(normalized_starts, [start, end - 1], "right") - 1
            )
            notice = self._notices[notice_id]
            records.append(
                (
                    notice.label,
                    notice.phrase,
                    edits,
                    first,
                    start + shifts[first],
                    end + shifts[last],
                )
            )
        return records


@cache
def _get_scanner(notices: tuple[LicenseNotice, ...]) -> _LicenseScanner:
    return _LicenseScanner(notices)


def _normalize_text(text: str) -> str:
    """Join normalised words with spaces and pad both ends, so that a missing word boundary costs an edit."""
    return b" ".join(
        [b"", *text.encode().translate(LETTERS_AND_DIGITS).split(), b""]
    ).decode()

"""Tests for license detection. All notices, including the misspelled ones, are synthetic."""

import json
import random
import re
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from atrium.llm import queries
from atrium.llm.licenses import (
    LICENSE_NAMES,
    NOTICES,
    LicenseNotice,
    with_license_notices,
)
from tests.llm.corpus import (
    documents,
    preserves_clashing_columns,
    make_edge_case_documents,
    generate_text,
    with_clashing_columns,
)
from tests.support import assert_same_rows, collect_dicts, read_records


def words_of(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def min_substring_edit_distance(phrase, text):
    """Return the minimum edit distance between `phrase` and any substring of `text`, using dynamic programming."""
    row = [0] * (len(text) + 1)
    for phrase_char in phrase:
        prev_row, row = row, [row[0] + 1]
        for position, text_char in enumerate(text):
            row.append(
                min(
                    prev_row[position] + (text_char != phrase_char),
                    prev_row[position + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row)


def corrupt_phrase(rng, phrase, n_edits):
    for _ in range(n_edits):
        position = rng.randrange(len(phrase))
        phrase = (
            phrase[:position]
            + rng.choice(["", "x", " ", "é", f"{phrase[position]}e"])
            + phrase[position + 1 :]
        )
    return phrase


def test_notice_detection_matches_reference_edit_distance(spark):
    rng = random.Random(9)
    injected_notices = [notice for notice in NOTICES for _ in range(40)]
    texts = [
        generate_text(rng, rng.randint(0, 2))
        + corrupt_phrase(rng, f" {notice.phrase} ", rng.randint(0, 4))
        + generate_text(rng, 1)
        for notice in injected_notices
    ]
    for row in collect_dicts(with_license_notices(documents(spark, enumerate(texts)))):
        notice = injected_notices[row["doc_id"]]
        edit_distance = min_substring_edit_distance(
            f" {notice.phrase} ", f" {b' '.join(words_of(row['text'])).decode()} "
        )
        actual = [
            match["edits"]
            for match in row["notices"]
            if match["phrase"] == notice.phrase
        ]
        assert actual == (
            [edit_distance] if edit_distance <= notice.max_edits else []
        ), row["text"]


def test_span_offsets_refer_to_original_text(spark):
    text = "😀 See: the MOZILLA\n * Publc   Licence, (all-rights-reserved)."
    (row,) = collect_dicts(with_license_notices(documents(spark, [(1, text)])))
    assert [
        (n["label"], n["edits"], n["first_word"], text[n["start"] : n["end"]])
        for n in row["notices"]
    ] == [
        ("mpl", 2, 3, "MOZILLA\n * Publc   Licence"),
        ("all-rights-reserved", 0, 6, "all-rights-reserved"),
    ]


def test_preserves_edge_case_documents(spark):
    rows = make_edge_case_documents()
    actual = collect_dicts(
        with_license_notices(
            with_clashing_columns(documents(spark, rows), "notices", "n_words")
        )
    )
    assert Counter((row["doc_id"], row["text"]) for row in actual) == Counter(rows)
    assert preserves_clashing_columns(actual)
    assert all(
        row["notices"] == [] and row["n_words"] == len(words_of(row["text"]))
        for row in actual
    )
    assert collect_dicts(with_license_notices(documents(spark, []))) == []


def test_rejects_phrase_too_short_for_max_edits(spark):
    with pytest.raises(ValueError, match="too short"):
        with_license_notices(documents(spark, []), [LicenseNotice("gpl", "gpl", 2)])


def test_query_counts_license_name_occurrences(spark, medium_dir, tmp_path):
    texts = [doc["text"] for doc in read_records(medium_dir, "documents")]
    texts += [
        None,
        "",
        "MIT License mit_license",
        "submit license",
        "mit licensed",
        "mit license",
        "apache licenſe",
    ]
    texts += [
        f"{generate_text(random.Random(1), 50_000)} Lesser General\nPublic-License"
    ]
    pq.write_table(
        pa.table({"doc_id": range(len(texts)), "text": texts}),
        tmp_path / "documents.parquet",
    )
    names = [(notice.phrase.encode().split(), notice.label) for notice in LICENSE_NAMES]
    expected = []
    for doc_id, words in enumerate(map(words_of, texts)):
        occurrences = {
            i: label
            for i in range(len(words))
            for name, label in names
            if words[i : i + len(name)] == name
        }
        first = min(occurrences, default=None)
        last = max(occurrences, default=None)
        labels = sorted({*occurrences.values()})
        expected.append(
            (doc_id, len(words), len(occurrences), first, last, ",".join(labels))
        )
    actual = queries.license_labels(spark, str(tmp_path)).toArrow()
    assert_same_rows(actual.drop_columns(["labels", "score", "notices"]), expected)
    for row in actual.to_pylist():
        assert {*row["base_labels"].split(",")} - {""} <= {*row["labels"].split(",")}
        assert 0 <= row["score"] <= 1 and (row["score"] > 0) == bool(row["labels"])
        assert (
            ",".join(sorted({notice["label"] for notice in json.loads(row["notices"])}))
            == row["labels"]
        )


def test_labels_spdx_tags_and_all_creative_commons_terms(spark):
    docs = documents(
        spark,
        enumerate(["// SPDX-License-Identifier: GPL-3.0-or-later", "CC BY-NC-ND"]),
    )
    actual = collect_dicts(with_license_notices(docs).orderBy("doc_id"))
    assert [{notice["label"] for notice in row["notices"]} for row in actual] == [
        {"gpl"},
        {"cc-by-nc", "cc-by-nc-nd"},
    ]

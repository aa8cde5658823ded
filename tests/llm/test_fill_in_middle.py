import random
from collections import Counter
from hashlib import sha256

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from atrium.llm import fill_in_middle, queries
from atrium.llm.fill_in_middle import (
    InfillingConfig,
    swap_blocks,
    restored,
    with_infilling,
)
from atrium.operators.frames import literal_frame
from tests.llm.corpus import (
    assert_matches_corpus_sql,
    documents,
    preserves_clashing_columns,
    write_edge_case_data_dir,
    make_edge_case_documents,
    generate_text,
    with_clashing_columns,
)
from tests.support import collect_dicts, get_executed_plan, collect_sorted_tuples

ALWAYS_INFILL = InfillingConfig(seed=3, percent=100)


def reference_infill(doc_id: int | None, text: str, config: InfillingConfig) -> tuple:
    digest = sha256(
        f"{config.seed}:{'' if doc_id is None else doc_id}".encode()
    ).hexdigest()
    draws = [int(digest[offset : offset + 8], 16) for offset in range(0, 32, 8)]
    if (
        not text
        or any(sentinel in text for sentinel in ("<P>", "<S>", "<M>"))
        or draws[2] % 100 >= config.percent
    ):
        return len(text), "plain", None, None, text
    start, end = sorted(draw % (len(text) + 1) for draw in draws[:2])
    prefix = f"<P>{text[:start]}"
    middle = f"<M>{text[start:end]}"
    suffix = f"<S>{text[end:]}"
    if draws[3] % 100 < config.spm_percent:
        return len(text), "spm", start, end - start, suffix + prefix + middle
    return len(text), "psm", start, end - start, prefix + suffix + middle


def test_swap_blocks_handles_all_split_points(monkeypatch):
    monkeypatch.setattr(fill_in_middle, "_BYTES_AT_ONCE", 2)
    data = bytes(range(13))
    for first in range(14):
        for second in range(first, 14):
            swap_blocks(buffer := bytearray(data), first, second)
            assert buffer == data[:first] + data[second:] + data[first:second]


@given(st.integers(), st.text("<>PSMé😀́\x00"))
def test_partial_sentinels_and_multibyte_characters_round_trip(doc_id, text):
    *metadata, output = example = ALWAYS_INFILL.example(str(doc_id), text.encode())
    assert (*metadata, output.decode()) == reference_infill(doc_id, text, ALWAYS_INFILL)
    assert ALWAYS_INFILL.restore(output, example.form) == text.encode()


@given(st.integers(), st.binary())
def test_arbitrary_bytes_round_trip_with_unequal_length_sentinels(doc_id, data):
    config = InfillingConfig(percent=100, sentinels=(b"<|prefix|>", b"\xff", b"[mid]"))
    example = config.example(str(doc_id), data)
    assert config.restore(example.output, example.form) == data


@pytest.mark.parametrize("sentinels", [b"aa,b,c", b"ab,bc,d", b"x,x,y", b",x,y"])
def test_rejects_sentinels_that_can_overlap(sentinels):
    with pytest.raises(ValueError, match="can overlap"):
        InfillingConfig(sentinels=tuple(sentinels.split(b",")))


def test_infilling_matches_reference_and_round_trips(spark):
    rng = random.Random(21)
    config = InfillingConfig(seed=8)
    rows = [
        *((doc_id, generate_text(rng, 30, "fr")) for doc_id in range(60)),
        *make_edge_case_documents(),
    ]
    rows += [(doc_id, "é😀a" * 50_000) for doc_id in range(60, 66)]
    examples = with_infilling(
        with_clashing_columns(documents(spark, rows), "form", "example"), config
    )
    actual = collect_dicts(
        examples.withColumn("back", restored(spark, col("output"), col("form"), config))
    )
    assert Counter((row["doc_id"], row["text"]) for row in actual) == Counter(
        rows
    ) and preserves_clashing_columns(actual)
    assert {row["form"] for row in actual} == {"plain", "psm", "spm"}
    for row in actual:
        example = tuple(row[name] for name in fill_in_middle.Example._fields)
        assert (example, row["back"]) == (
            reference_infill(row["doc_id"], row["text"] or "", config),
            row["text"] or "",
        )


def test_restoring_malformed_example_returns_null(spark):
    # The malformed examples are synthetic test data.
    rows = [
        ("<P>a<M>b", "psm"),
        ("<P>a<S>b<M>c", "spm"),
        ("x<P><S><M>", "psm"),
        (None, "psm"),
        ("a", None),
    ]
    examples = literal_frame(spark, rows, "output string, form string")
    assert collect_sorted_tuples(
        examples.select(restored(spark, col("output"), col("form")))
    ) == [(None,)] * len(rows)


def test_empty_table_returns_no_rows(spark):
    assert collect_dicts(with_infilling(documents(spark, []))) == []


def test_query_matches_sql_without_shuffle(spark, medium_dir, tmp_path):
    for data_dir in (medium_dir, write_edge_case_data_dir(tmp_path)):
        assert_matches_corpus_sql(
            queries.infilling_examples(spark, data_dir), "infilling_examples", data_dir
        )
    assert "Exchange" not in get_executed_plan(
        queries.infilling_examples(spark, medium_dir)
    )

"""Tests for chat formatting. All conversations, including the control strings in them, are synthetic."""

import hashlib
import random
from collections import defaultdict
from dataclasses import replace
from unittest import mock

import pytest

from atrium.llm import chat
from atrium.llm.chat import (
    INSTRUCT_TEMPLATE,
    ChatTemplate,
    Role,
    format_conversations,
    parse_turns,
    audit_segments,
    audit_round_trip,
)
from atrium.operators.frames import literal_frame
from tests.llm.corpus import with_clashing_columns
from tests.support import (
    assert_same_rows,
    collect_dicts,
    max_partition_share,
    get_executed_plan,
    read_records,
    session_settings,
    collect_sorted_tuples,
)


def make_turns_df(spark, rows):
    df = literal_frame(spark, rows, "conv_id long, turn long, role string, text string")
    return with_clashing_columns(df, "slice", "state", "loss").repartition(3)


def collect_segments(spark, rows, template=INSTRUCT_TEMPLATE):
    by_conversation = defaultdict(list)
    for segment in collect_dicts(
        format_conversations(make_turns_df(spark, rows), template).orderBy("position")
    ):
        by_conversation[segment["conv_id"]].append(segment)
    return by_conversation


def group_turns_by_conversation(rows):
    """Return each conversation's (role, text) pairs in turn order."""
    by_conversation = defaultdict(list)
    for conv_id, turn, role, text in rows:
        by_conversation[conv_id].append(
            (turn is None, turn or 0, role or "", text or "")
        )
    return {
        conv_id: [row[2:] for row in sorted(turns)]
        for conv_id, turns in by_conversation.items()
    }


def expected_digests(rows):
    for conv_id, turns in group_turns_by_conversation(rows).items():
        full_text = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss_text = "".join(text for role, text in turns if role == "assistant")
        full_digest, loss_digest = (
            hashlib.sha256(text.encode()).hexdigest() for text in (full_text, loss_text)
        )
        yield conv_id, len(turns), full_digest, len(loss_text), loss_digest


def make_adversarial_rows():
    rng = random.Random(13)
    fragments = [
        *INSTRUCT_TEMPLATE.marks,
        "\\",
        "\\\\",
        "<",
        "[",
        "s>",
        "INST]",
        "\n",
        "😀",
        "$1",
        " ok ",
    ]
    roles = [
        "user",
        "assistant",
        "assistant",
        "system",
        "tool",
        "critic",
        "[SAYS]\\",
        "",
        None,
    ]
    rows = [
        (
            conv_id,
            rng.choice([None, *range(-3, 12)]),
            rng.choice(roles),
            "".join(rng.choices(fragments, k=n % 7)),
        )
        for conv_id in [None, *range(40)]
        for n in range(rng.randint(1, 15))
    ]
    return [
        *rows,
        *rows[:20],
        (50, 0, "assistant", None),
        (51, 0, "assistant", "long </s>" * 100_000),
    ]


def test_turns_are_delimited_and_loss_applies_only_to_assistant_text(spark):
    rows = [
        (1, 2, "assistant", "Bye </s>"),
        (1, 0, "system", "Be brief."),
        (1, 1, "user", "a\\b"),
    ]
    segments = collect_segments(spark, rows)[1]
    expected_text = r"<s><<SYS>>Be brief.<</SYS>>[INST]a\\b[/INST][ANSWER]Bye <\/s></s>"
    assert "".join(segment["text"] for segment in segments) == expected_text
    assert [segment["text"] for segment in segments if segment["loss"]] == [
        r"Bye <\/s>"
    ]


@pytest.mark.parametrize("turns_per_slice", [1, 1024])
def test_state_machine_reports_invalid_role_sequences(spark, turns_per_slice):
    cases = {
        "system user assistant user assistant": [],
        "user assistant tool tool assistant": [],
        "assistant": ["out_of_order"],
        "user user assistant": ["out_of_order"],
        "user assistant system": ["out_of_order", "unfinished"],
        "user critic assistant": ["unknown_role"],
        "user assistant user": ["unfinished"],
    }
    rows = [
        (n, 3 * turn, role, "hi")
        for n, case in enumerate(cases)
        for turn, role in enumerate(case.split())
    ]
    with mock.patch.object(chat, "TURNS_PER_SLICE", turns_per_slice):
        segments = collect_segments(spark, rows)
    assert [
        [segment["fault"] for segment in segments[n] if segment["fault"]]
        for n in range(len(cases))
    ] == list(cases.values())


def test_round_trip_preserves_arbitrary_text_and_roles(spark, no_broadcast):
    rows = make_adversarial_rows()
    with mock.patch.object(chat, "TURNS_PER_SLICE", 4):
        texts = {
            conv_id: "".join(segment["text"] for segment in segments)
            for conv_id, segments in collect_segments(spark, rows).items()
        }
        audit_df = audit_segments(
            format_conversations(make_turns_df(spark, rows))
        ).drop("first_fault")
    assert {
        conv_id: list(parse_turns([text[:11], text[11:]]))
        for conv_id, text in texts.items()
    } == group_turns_by_conversation(rows)
    assert_same_rows(
        audit_df, [(*row, len(texts[row[0]])) for row in expected_digests(rows)]
    )


def test_slice_size_does_not_affect_text_or_faults(spark):
    turns_df = make_turns_df(spark, make_adversarial_rows())
    unsliced_rows = collect_sorted_tuples(audit_round_trip(turns_df))
    with mock.patch.object(chat, "TURNS_PER_SLICE", 4):
        assert_same_rows(audit_round_trip(turns_df), unsliced_rows)
    assert_same_rows(
        audit_round_trip(turns_df).drop("formatted_chars", "first_fault"),
        expected_digests(make_adversarial_rows()),
    )


def test_typical_conversations_require_one_shuffle(spark, small_dir):
    audit_df = audit_round_trip(
        spark.read.parquet(f"{small_dir}/conversations.parquet")
    )
    assert get_executed_plan(audit_df).count("hashpartitioning(") == 1


def test_template_can_include_closing_delimiter_in_loss(spark):
    bot = Role(
        "<|bot|>",
        "<|end|>",
        followed_by=(),
        may_end=True,
        learn_text=True,
        learn_closing=True,
    )
    template = ChatTemplate(
        "<|go|>",
        ["human"],
        {"human": Role("<|human|>", "<|end|>", ["bot"]), "bot": bot},
    )
    segments = collect_segments(
        spark, [(1, 0, "human", "hi"), (1, 1, "bot", "ho")], template
    )[1]
    assert [segment["text"] for segment in segments if segment["loss"]] == [
        "ho",
        "<|end|>",
    ]
    assert not any(segment["fault"] for segment in segments)


@pytest.mark.parametrize("begin", ["", "<", "[INST]", "\\begin", "##", "INST", "a["])
def test_rejects_ambiguous_templates(begin):
    with pytest.raises(ValueError, match="mark"):
        replace(INSTRUCT_TEMPLATE, begin=begin)


def test_long_conversation_is_formatted_across_partitions_without_python_udfs(spark):
    turns_df = spark.range(60_000).selectExpr(
        "1 conv_id", "id turn", "IF(id % 2 = 0, 'user', 'assistant') role", "'' text"
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        segments_df = format_conversations(turns_df)
        assert max_partition_share(segments_df) < 0.3
    assert segments_df.filter("fault IS NOT NULL").isEmpty()
    assert "Python" not in get_executed_plan(
        segments_df
    ) and "Arrow" not in get_executed_plan(segments_df)


def test_heavily_duplicated_turn_does_not_skew_partitions(spark):
    rows = [(1, 0, "user", "again")] * 700 + [
        (1, 0, "assistant", f"answer {n % 90}") for n in range(300)
    ]
    rows += [(1, 50, "assistant", "late"), (2, 0, "user", "other")]
    with (
        mock.patch.object(chat, "TURNS_PER_SLICE", 16),
        session_settings(
            spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
        ),
    ):
        segments_df = format_conversations(make_turns_df(spark, rows))
        assert max_partition_share(segments_df) < 0.3
    assert_same_rows(
        audit_segments(segments_df).drop("formatted_chars", "first_fault"),
        expected_digests(rows),
    )


def test_digests_match_for_sample_data_and_empty_input(spark, medium_dir):
    for rows in (
        [tuple(row.values()) for row in read_records(medium_dir, "conversations")],
        [],
    ):
        audit_df = audit_segments(format_conversations(make_turns_df(spark, rows)))
        assert_same_rows(
            audit_df.drop("formatted_chars", "first_fault"), expected_digests(rows)
        )

"""Format conversations for training, using a declarative chat template and a state machine over roles.

The state is the role of the previous turn. The template defines the allowed role transitions, the
valid final states, each role's delimiters, and which text is included in the loss. Formatting is
plain Spark SQL. A conversation of typical length is formatted in one window, so its text is shuffled
once. Long conversations are split into slices of turns, each starting in the final state of the
previous slice; both paths produce the same text and validation faults.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Collection, Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import cached_property, partial, reduce
from itertools import batched, groupby, product
from operator import itemgetter, or_

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode,
    floor,
    greatest,
    isnotnull,
    isnull,
    lag,
    lead,
    least,
    lit,
    make_valid_utf8,
    posexplode,
    regexp_replace,
    row_number,
    sequence,
    struct,
    when,
)

from atrium.llm.tasks import Batches, map_batches
from atrium.operators.frames import union_all
from atrium.operators.joins import join_dimension
from atrium.operators.ordered import with_position
from atrium.scratch import materialize, materialize_unless_scan

TURNS_PER_SLICE = 1024
ESCAPE_CHAR = "\\"
OUT_OF_ORDER, UNKNOWN_ROLE, UNFINISHED = "out_of_order", "unknown_role", "unfinished"

_ESCAPE_PATTERN = re.compile(r"\\(.)", re.DOTALL)
_DIGEST_FIELDS = {
    "conv_id": "long",
    "n_turns": "long",
    "turns_sha256": "string",
    "loss_chars": "long",
    "loss_sha256": "string",
    "formatted_chars": "long",
    "first_fault": "string",
}


@dataclass(frozen=True)
class Role:
    """A role's delimiters, state transitions and loss mask settings."""

    opening: str
    closing: str
    followed_by: Collection[str]
    may_end: bool = False
    learn_text: bool = False
    learn_closing: bool = False


@dataclass(frozen=True)
class ChatTemplate:
    """A chat format. ``other`` holds an unknown role's delimiters: before its name, before its text and after it."""

    begin: str
    first_roles: Collection[str]
    roles: Mapping[str, Role]
    other: tuple[str, str, str] = ("[ROLE]", "[SAYS]", "[/SAYS]")

    def __post_init__(self) -> None:
        referenced_roles = {
            *self.first_roles,
            *(name for role in self.roles.values() for name in role.followed_by),
        }
        if not self.roles or referenced_roles - self.roles.keys():
            raise ValueError("every role that may speak needs its marks")
        openings = [
            self.begin,
            *self.other[:2],
            *(role.opening for role in self.roles.values()),
        ]
        if len(set(openings) - self.closings) < len(openings):
            raise ValueError("every opening mark must differ from all other marks")
        for delimiter, other in product(self.marks, repeat=2):
            overlaps = any(
                other.startswith(delimiter[start:])
                for start in range(1, len(delimiter))
            )
            if (
                len(delimiter) < 2
                or ESCAPE_CHAR in delimiter
                or overlaps
                or (delimiter != other and delimiter in other)
            ):
                raise ValueError(
                    f"the mark {delimiter!r} could not be told from text or from {other!r}"
                )

    @cached_property
    def closings(self) -> set[str]:
        return {self.other[2], *(role.closing for role in self.roles.values())}

    @cached_property
    def marks(self) -> list[str]:
        return sorted(
            {
                self.begin,
                *self.other,
                *self.closings,
                *(role.opening for role in self.roles.values()),
            }
        )

    @cached_property
    def any_mark(self) -> str:
        """A regex matching any delimiter, with the same semantics in Java and Python."""
        return "|".join(map(re.escape, self.marks))

    def escaped(self, text: Column) -> Column:
        """Escape text by doubling backslashes and inserting one after the first character of each delimiter."""
        return regexp_replace(text, rf"(?s)\\|(?={self.any_mark}).", r"$0\\")


INSTRUCT_TEMPLATE = ChatTemplate(
    begin="<s>",
    first_roles=("system", "user"),
    roles={
        "system": Role("<<SYS>>", "<</SYS>>", followed_by=("user",)),
        "user": Role("[INST]", "[/INST]", followed_by=("assistant",)),
        "assistant": Role(
            "[ANSWER]",
            "</s>",
            followed_by=("user", "tool"),
            may_end=True,
            learn_text=True,
        ),
        "tool": Role("[TOOL]", "[/TOOL]", followed_by=("assistant", "tool")),
    },
)


def format_conversations(
    turns: DataFrame, template: ChatTemplate = INSTRUCT_TEMPLATE
) -> DataFrame:
    """Format rows (conv_id, turn, role, text) as segments: ``conv_id``, ``position``, ``text``, ``loss``, ``fault``.

    Concatenating a conversation's segments in ``position`` order gives its training text. Every turn is formatted.
    ``fault`` is set on the opening delimiter of an invalid turn (``out_of_order``, ``unknown_role``) and on
    the last closing delimiter of a conversation that ends in a non-final state (``unfinished``). Any known
    role may follow an unknown one.

    A null role or text is treated as empty. Rows are ordered by ``turn``, nulls last, then by role and text; duplicate
    rows are separate turns. Rows with a null ``conv_id`` form one conversation. Other columns are not read.
    A long conversation is distributed across tasks, but several copies of any one text must fit in a task's memory.
    """
    return union_all(_format_by_length(turns, template))


def audit_round_trip(
    turns: DataFrame, template: ChatTemplate = INSTRUCT_TEMPLATE
) -> DataFrame:
    """Run :func:`audit_segments` on :func:`format_conversations` output, reshuffling only long conversations."""
    return union_all(
        audit_segments(segments, template)
        for segments in _format_by_length(turns, template)
    )


def unescape(text: str) -> str:
    return _ESCAPE_PATTERN.sub(r"\1", text)


def parse_turns(
    chunks: Iterable[str], template: ChatTemplate = INSTRUCT_TEMPLATE
) -> Iterator[tuple[str, str]]:
    """Yield the role and text of each turn in a formatted conversation. Chunk boundaries may fall anywhere."""
    delimiter_pattern = re.compile(f"({template.any_mark})")
    role_by_opening = {role.opening: name for name, role in template.roles.items()}
    role, pending = "", ""
    for chunk in chunks:
        *parts, pending = delimiter_pattern.split(pending + chunk)
        for text, delimiter in zip(parts[::2], parts[1::2], strict=True):
            if delimiter in role_by_opening:
                role = role_by_opening[delimiter]
            elif delimiter == template.other[1]:
                role = unescape(text)
            elif delimiter in template.closings:
                yield role, unescape(text)


def audit_segments(
    segments: DataFrame, template: ChatTemplate = INSTRUCT_TEMPLATE
) -> DataFrame:
    """Audit formatted conversations: re-parse each one, then hash its turns and the text included in the loss.

    ``turns_sha256`` covers each turn's role and text, both newline-terminated. ``loss_chars`` and
    ``loss_sha256`` cover the unescaped text of the segments included in the loss. Hashing is sequential,
    so a conversation streams through one task, which holds at most one batch of it at a time.
    """
    ordered = segments.repartition("conv_id").sortWithinPartitions(
        "conv_id", "position"
    )
    projected = ordered.select(
        col("conv_id").cast("long"),
        make_valid_utf8("text").alias("text"),
        "loss",
        "fault",
    )
    return map_batches(
        projected,
        partial(_digest_batches, template),
        ", ".join(map(" ".join, _DIGEST_FIELDS.items())),
    )


def _format_by_length(turns: DataFrame, template: ChatTemplate) -> list[DataFrame]:
    """Return one DataFrame of segments for single-slice conversations, and another for longer ones if any exist."""
    turn = coalesce(col("turn").cast("long"), lit(2**63 - 1)).alias("turn")
    content_cols = (coalesce(name, lit("")).alias(name) for name in ("role", "text"))
    rows = materialize_unless_scan(turns.select("conv_id", turn, *content_cols))
    # Wrap the ID in a struct to make the join key null-safe.
    keyed = rows.withColumn("key", struct("conv_id"))
    long_convs = materialize(
        keyed.groupBy("key").count().filter(col("count") > TURNS_PER_SLICE), "long"
    )
    if long_convs.isEmpty():
        return [_format_unsliced(rows, template)]
    joined = join_dimension(keyed, long_convs, ["key"], spread_by=["turn", "text"])
    return [
        _format_unsliced(joined.filter(isnull("count")).select(rows.columns), template),
        _format_sliced(
            joined.filter(isnotnull("count")).select(rows.columns), template
        ),
    ]


def _format_unsliced(rows: DataFrame, template: ChatTemplate) -> DataFrame:
    single_slice = struct(
        *(lit(0).cast("long").alias(name) for name in ("number", "section"))
    )
    return _run_state_machine(
        rows, "conv_id", single_slice, lit(None), lit(True), template
    )


def _format_sliced(turns: DataFrame, template: ChatTemplate) -> DataFrame:
    rows = _assign_slices(turns)
    conv_window = Window.partitionBy("slice.conv_id").orderBy(
        "slice.number", "slice.section"
    )
    boundary_states = (
        rows.groupBy("slice")
        .agg(F.max(struct("turn", "role"))["role"].alias("last_role"))
        .select(
            "slice",
            lag("last_role").over(conv_window).alias("first_state"),
            lead("last_role").over(conv_window).isNull().alias("is_last_slice"),
        )
    )
    joined = rows.join(boundary_states, "slice").withColumn(
        "conv_id", col("slice.conv_id")
    )
    return _run_state_machine(
        joined,
        "slice",
        col("slice"),
        col("first_state"),
        col("is_last_slice"),
        template,
    )


def _run_state_machine(
    rows: DataFrame,
    key: str,
    slice_no: Column,
    initial_state: Column,
    is_last_slice: Column,
    template: ChatTemplate,
) -> DataFrame:
    """Generate the segments for each slice, where a slice is the rows sharing a ``key`` value."""
    slice_window = Window.partitionBy(key).orderBy("turn", "role", "text")
    turn_states = rows.withColumns(
        {
            "place": row_number().over(slice_window),
            "state": coalesce(lag("role").over(slice_window), initial_state),
            "is_last": lead("role").over(slice_window).isNull() & is_last_slice,
        }
    )
    slice_cols = (slice_no[name].alias(name) for name in ("number", "section"))
    segments = turn_states.select(
        "conv_id",
        *slice_cols,
        "place",
        posexplode(_build_turn_segments(template)).alias("part", "segment"),
    )
    position = struct("number", "section", "place", "part").alias("position")
    return segments.filter(col("segment").isNotNull()).select(
        "conv_id", position, "segment.*"
    )


def _assign_slices(turns: DataFrame) -> DataFrame:
    """Assign each row a ``slice``: a contiguous part of its conversation, bounded in size for any turn numbering."""
    number = floor(col("turn") / TURNS_PER_SLICE).alias("number")
    section = lit(0).cast("long").alias("section")
    rows = materialize_unless_scan(
        turns.select(
            struct("conv_id", number, section).alias("slice"), "turn", "role", "text"
        )
    )
    skewed_slices = materialize(
        rows.groupBy("slice").count().filter(col("count") > 2 * TURNS_PER_SLICE),
        "crowded",
    )
    if skewed_slices.isEmpty():
        return rows

    # Heavily repeated turn numbers skew a slice, so rank its distinct rows and distribute duplicates across sections.
    joined = join_dimension(rows, skewed_slices, ["slice"], spread_by=["turn", "text"])
    duplicate_counts = joined.filter(isnotnull("count")).groupBy(*rows.columns).count()
    ranked = with_position(
        duplicate_counts, ["slice"], ["turn", "role", "text"], col("count")
    )
    first = col("n_before")
    last = col("n_before") + col("count") - 1
    start = col("section") * TURNS_PER_SLICE
    sections = sequence(floor(first / TURNS_PER_SLICE), floor(last / TURNS_PER_SLICE))
    rebalanced = (
        ranked.withColumn("section", explode(sections))
        .repartition("slice", "section")
        .withColumn(
            "copy",
            explode(
                sequence(
                    greatest(first, start), least(last, start + TURNS_PER_SLICE - 1)
                )
            ),
        )
        .withColumn("slice", col("slice").withField("section", col("section")))
    )
    return (
        joined.filter(isnull("count"))
        .select(rows.columns)
        .union(materialize(rebalanced.select(rows.columns)))
    )


def _build_turn_segments(template: ChatTemplate) -> Column:
    """Build a turn's segment array from its state, which is null for the first turn. Unused elements are null."""
    role = col("role")
    state = col("state")
    roles = template.roles
    is_known_role = role.isin(*roles)

    def get_role_attr(attribute: str, default: str | bool) -> Column:
        values = (
            when(role == name, getattr(spec, attribute)) for name, spec in roles.items()
        )
        return coalesce(*values, lit(default))

    def build_segment(
        text: Column, loss: Column | bool = False, fault: Column | None = None
    ) -> Column:
        return struct(
            text.alias("text"),
            lit(loss).alias("loss"),
            lit(fault).cast("string").alias("fault"),
        )

    transitions = (
        (state == name) & role.isin(list(spec.followed_by))
        for name, spec in roles.items()
    )
    is_valid_transition = reduce(or_, transitions, ~state.isin(*roles))
    is_role_allowed = when(
        state.isNull(), role.isin(list(template.first_roles))
    ).otherwise(is_valid_transition)
    role_fault = when(~is_known_role, UNKNOWN_ROLE).when(~is_role_allowed, OUT_OF_ORDER)
    end_fault = when(col("is_last") & ~get_role_attr("may_end", False), UNFINISHED)
    name_prefix, text_prefix, text_suffix = template.other
    return array(
        when(state.isNull(), build_segment(lit(template.begin))),
        build_segment(get_role_attr("opening", name_prefix), fault=role_fault),
        when(
            ~is_known_role,
            build_segment(concat(template.escaped(role), lit(text_prefix))),
        ),
        build_segment(
            template.escaped(col("text")), get_role_attr("learn_text", False)
        ),
        build_segment(
            get_role_attr("closing", text_suffix),
            get_role_attr("learn_closing", False),
            end_fault,
        ),
    )


def _digest_batches(template: ChatTemplate, batches: Batches) -> Batches:
    rows = (
        row
        for batch in batches
        for row in zip(*(column.to_pylist() for column in batch.columns), strict=True)
    )
    digests = (
        (conv_id, *_digest_conversation(segments, template))
        for conv_id, segments in groupby(rows, itemgetter(0))
    )
    schema = pa.schema(
        {
            name: pa.int64() if dtype == "long" else pa.string()
            for name, dtype in _DIGEST_FIELDS.items()
        }
    )
    for digest_batch in batched(digests, 4096):
        yield pa.record_batch(
            list(map(list, zip(*digest_batch, strict=True))), schema=schema
        )


def _digest_conversation(segments: Iterable[tuple], template: ChatTemplate) -> tuple:
    turns_hash, loss_hash = hashlib.sha256(), hashlib.sha256()
    n_turns, loss_chars, formatted_chars, first_fault = 0, 0, 0, None

    def iter_texts() -> Iterator[str]:
        nonlocal loss_chars, formatted_chars, first_fault
        for _, text, loss, fault in segments:
            loss_text = unescape(text) if loss else ""
            loss_hash.update(loss_text.encode())
            loss_chars, formatted_chars, first_fault = (
                loss_chars + len(loss_text),
                formatted_chars + len(text),
                first_fault or fault,
            )
            yield text

    for role, text in parse_turns(iter_texts(), template):
        turns_hash.update(f"{role}\n{text}\n".encode())
        n_turns += 1
    return (
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
        first_fault,
    )

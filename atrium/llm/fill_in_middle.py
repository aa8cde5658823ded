"""Generate fill-in-the-middle (FIM) training examples (Bavarian et al., 2022) using in-place block rotation.

Each text is split at two code point offsets into prefix, middle and suffix blocks, each preceded by a
sentinel. Moving the suffix before the middle gives the ``psm`` format, and moving it to the front gives
``spm``. Either move is a single byte array rotation, implemented as three reversals.
Inverting the rotation and removing the sentinels restores the original bytes exactly.

All random choices are derived from a hash of the seed and ``doc_id``, so task retries produce identical
examples. No shuffle is required, and each text needs a few times its own size in memory.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256
from itertools import product
from struct import unpack_from
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, struct
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from atrium.llm.tasks import BLOCK_BYTES, block_bounds
from atrium.shipping import ship_package

PLAIN, PSM, SPM = "plain", "psm", "spm"

_BYTES_AT_ONCE = 1 << 16
_EXAMPLE_FIELDS = {
    "n_chars": "long",
    "form": "string",
    "prefix_chars": "long",
    "middle_chars": "long",
    "output": "binary",
}


class Example(NamedTuple):
    n_chars: int
    form: str
    prefix_chars: int | None
    middle_chars: int | None
    output: bytes


@dataclass(frozen=True)
class InfillingConfig:
    """FIM settings: ``percent`` of texts are transformed, and ``spm_percent`` of those use the suffix-first format.

    ``sentinels`` mark the start of the prefix, suffix and middle, in that order. They must not be able to overlap,
    or the end of a segment could combine with the following sentinel to form a spurious one.
    """

    seed: int = 0
    percent: int = 50
    spm_percent: int = 50
    sentinels: tuple[bytes, bytes, bytes] = (b"<P>", b"<S>", b"<M>")

    def __post_init__(self) -> None:
        if not (0 <= self.percent <= 100 and 0 <= self.spm_percent <= 100):
            raise ValueError("percent and spm_percent must lie between 0 and 100")
        for (i, left), (j, right) in product(enumerate(self.sentinels), repeat=2):
            if (i != j and left in right) or any(
                right.startswith(left[offset:]) for offset in range(1, len(left))
            ):
                raise ValueError(f"the sentinels {left!r} and {right!r} can overlap")

    def example(self, doc_id: str, text: bytes) -> Example:
        buffer = bytearray(text)
        n_chars = sum(len(offsets) for offsets in _iter_code_point_offsets(buffer))
        *split_draws, rate_draw, form_draw = unpack_from(
            ">4I", sha256(f"{self.seed}:{doc_id}".encode()).digest()
        )
        if (
            not n_chars
            or rate_draw % 100 >= self.percent
            or any(sentinel in buffer for sentinel in self.sentinels)
        ):
            return Example(n_chars, PLAIN, None, None, text)

        low, high = sorted(draw % (n_chars + 1) for draw in split_draws)
        middle_start = _byte_offset(buffer, low)
        suffix_start = _byte_offset(buffer, high)
        prefix_sentinel, suffix_sentinel, middle_sentinel = self.sentinels
        suffix_block_size = len(suffix_sentinel) + len(buffer) - suffix_start
        for offset, sentinel in (
            (suffix_start, suffix_sentinel),
            (middle_start, middle_sentinel),
            (0, prefix_sentinel),
        ):
            buffer[offset:offset] = sentinel
        form = SPM if form_draw % 100 < self.spm_percent else PSM
        swap_blocks(
            buffer,
            0 if form == SPM else len(prefix_sentinel) + middle_start,
            len(buffer) - suffix_block_size,
        )
        return Example(n_chars, form, low, high - low, bytes(buffer))

    def restore(self, output: bytes | None, form: str | None) -> bytes | None:
        """Return an example's original text, or ``None`` if its sentinels do not match ``form``."""
        if output is None or form not in (PSM, SPM):
            return output if form == PLAIN else None
        buffer = bytearray(output)
        if any(buffer.count(sentinel) != 1 for sentinel in self.sentinels):
            return None
        prefix_start, suffix_start, middle_start = map(buffer.find, self.sentinels)
        first, second = (
            (suffix_start, prefix_start)
            if form == SPM
            else (prefix_start, suffix_start)
        )
        if not 0 == first < second < middle_start:
            return None
        swap_blocks(buffer, suffix_start, prefix_start if form == SPM else middle_start)
        for offset, sentinel in sorted(
            ((buffer.find(token), token) for token in self.sentinels), reverse=True
        ):
            del buffer[offset : offset + len(sentinel)]
        return bytes(buffer)


def with_infilling(
    docs: DataFrame,
    config: InfillingConfig = InfillingConfig(),
    round_trip: bool = False,
) -> DataFrame:
    """Add each text's FIM example as ``output``, plus ``form``, ``n_chars``, ``prefix_chars`` and ``middle_chars``.

    If ``round_trip`` is set, also add ``restored``, the text reconstructed from only ``output`` and ``form``.

    Lengths are in code points, and segment lengths are null for ``plain`` examples. Null text is treated as empty.
    Texts that are empty or contain a sentinel are not transformed. Invalid UTF-8 bytes are preserved.
    A null ``doc_id`` is hashed as an empty string, and duplicate rows produce identical examples. All rows are
    preserved, no other column is read, and existing output columns are replaced. Long texts get no special handling.
    """
    ship_package(docs.sparkSession)
    output_fields = _EXAMPLE_FIELDS | ({"restored": "binary"} if round_trip else {})
    schema = StructType.fromDDL(", ".join(map(" ".join, output_fields.items())))

    def build_row(doc_id: pa.Scalar, text: pa.Scalar) -> tuple:
        example = config.example(doc_id.as_py() or "", text.as_py() or b"")
        return (
            (*example, config.restore(example.output, example.form))
            if round_trip
            else example
        )

    @arrow_udf(schema)
    def generate_examples(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for ids, texts in batches:
            for rows in block_bounds(texts, BLOCK_BYTES):
                yield pa.array(
                    list(map(build_row, ids[rows], texts[rows])), to_arrow_type(schema)
                )

    example = generate_examples(
        col("doc_id").cast("string"), col("text").cast("binary")
    )
    result_df = (
        docs.drop(*output_fields)
        .select(struct("*").alias("row"), example.alias("example"))
        .select("row.*", "example.*")
    )
    return result_df.withColumns(
        {
            name: col(name).cast("string")
            for name, dtype in output_fields.items()
            if dtype == "binary"
        }
    )


def restored(
    spark: SparkSession,
    output: Column,
    form: Column,
    config: InfillingConfig = InfillingConfig(),
) -> Column:
    """Return the original text of a :func:`with_infilling` example, or null if either input is null or malformed."""
    ship_package(spark)

    @arrow_udf("binary")
    def restore(outputs: pa.Array, forms: pa.Array) -> pa.Array:
        rows = zip(outputs, forms.to_pylist(), strict=True)
        return pa.array(
            (config.restore(value.as_py(), form) for value, form in rows),
            pa.binary(),
            size=len(forms),
        )

    return restore(output.cast("binary"), form).cast("string")


def swap_blocks(buffer: bytearray, first: int, second: int) -> None:
    """Swap ``buffer[first:second]`` and ``buffer[second:]`` in place by reversing each block, then both together."""
    view = np.frombuffer(buffer, np.uint8)
    for block in (view[first:second], view[second:], view[first:]):
        _reverse_in_place(block)


def _reverse_in_place(block: np.ndarray) -> None:
    """Reverse ``block`` in place, swapping chunks from both ends to bound temporary memory usage."""
    while chunk_size := min(len(block) // 2, _BYTES_AT_ONCE):
        head = block[:chunk_size]
        tail = block[: -chunk_size - 1 : -1]
        head[:], tail[:] = tail, head.copy()
        block = block[chunk_size:-chunk_size]


def _iter_code_point_offsets(buffer: bytearray) -> Iterator[np.ndarray]:
    """Yield the offsets of all bytes other than UTF-8 continuation bytes, in bounded chunks."""
    for start in range(0, len(buffer), _BYTES_AT_ONCE):
        yield start + np.flatnonzero(
            np.frombuffer(buffer[start : start + _BYTES_AT_ONCE], np.uint8) & 0xC0
            != 0x80
        )


def _byte_offset(buffer: bytearray, n_chars: int) -> int:
    """Return the byte offset just past the first ``n_chars`` code points."""
    for offsets in _iter_code_point_offsets(buffer):
        if n_chars < len(offsets):
            return int(offsets[n_chars])
        n_chars -= len(offsets)
    return len(buffer)

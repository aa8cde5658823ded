"""Read and decode uploaded files in byte ranges, so that large files are processed by multiple tasks in parallel."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    ceil,
    col,
    collect_list,
    count_if,
    every,
    explode,
    greatest,
    least,
    lit,
    octet_length,
    posexplode,
    sequence,
    sha2,
    sort_array,
    struct,
    substring,
    transform,
    when,
    zeroifnull,
)

from atrium.functions.reuse import let
from atrium.operators.frames import with_expensive_columns
from atrium.operators.joins import join_dimension
from atrium.scratch import materialize, materialize_blocks
from atrium.sources import encoding
from atrium.sources.folders import read_parts

# Must be even, so that no range starts inside a UTF-16 code unit.
RANGE_BYTES = 1 << 20
# Each range overlaps the next by this many bytes, enough to complete its last character.
_OVERLAP_BYTES = 4


def read_texts(
    files: DataFrame, utf8_only: bool = False, max_bytes: int | None = None
) -> tuple[DataFrame, DataFrame | None]:
    """Return the decoded single-range files, and the ranges of larger files by ``range_no`` (``None`` if absent).

    Both DataFrames replace the raw content with the file's ``encoding``, the decoded ``text`` (null for invalid
    bytes) and the file's ``content_sha256`` (a hash of the range hashes for split files). Files over ``max_bytes``
    are not opened; they and unreadable files have a null ``text`` and ``content_sha256``. Each file is read once.
    """
    observation = Observation()
    observed_ranges = _split_into_ranges(files, max_bytes).observe(
        observation, count_if("is_split").alias("n_split")
    )
    ranges = materialize_blocks(observed_ranges, "ranges")
    unsplit_files = ranges.filter(~col("is_split")).withColumn(
        "content_sha256", sha2("content", 256)
    )
    decoded_files = encoding.with_decoded_text(
        unsplit_files.withColumnRenamed("content", "file_bytes"), utf8_only
    )
    decoded_ranges = (
        _decode_ranges(ranges.filter("is_split").drop("is_split"), utf8_only)
        if observation.get["n_split"]
        else None
    )
    return decoded_files.drop("is_split", "range_no"), decoded_ranges


def _split_into_ranges(files: DataFrame, max_bytes: int | None) -> DataFrame:
    has_inline_content = "file_bytes" in files.columns
    size = octet_length("file_bytes") if has_inline_content else col("size_bytes")
    read_size = size if max_bytes is None else when(size <= max_bytes, size)
    indices = sequence(
        lit(0), greatest(ceil(read_size / RANGE_BYTES).cast("int") - 1, lit(0))
    )
    flagged = files.withColumn("is_split", zeroifnull(read_size) > RANGE_BYTES)
    if has_inline_content:

        def split_bytes(data: Column) -> Column:
            return transform(
                indices,
                lambda n: substring(
                    data, n * RANGE_BYTES + 1, RANGE_BYTES + _OVERLAP_BYTES
                ),
            )

        exploded_ranges = posexplode(
            let(when(read_size.isNotNull(), col("file_bytes")), split_bytes)
        )
        return flagged.select("*", exploded_ranges.alias("range_no", "content")).drop(
            "file_bytes"
        )
    start = col("range_no").cast("bigint") * RANGE_BYTES
    length = when(
        read_size.isNotNull(),
        least(read_size - start, lit(RANGE_BYTES + _OVERLAP_BYTES)),
    )
    return read_parts(
        flagged.withColumn("range_no", explode(indices)).withColumns(
            {"start": start, "length": length}
        )
    )


def _decode_ranges(ranges: DataFrame, utf8_only: bool) -> DataFrame:
    """Align ranges to character boundaries, detect each file's encoding, and decode the content."""
    content = col("content")
    head = col("head")
    is_first = col("range_no") == 0
    heads = materialize(
        ranges.filter(is_first).select(
            "upload_id", substring(content, 1, _OVERLAP_BYTES).alias("head")
        )
    )
    start = when(is_first, 0).otherwise(
        encoding.bytes_to_next_character(content, 0, head)
    )
    end = RANGE_BYTES + encoding.bytes_to_next_character(content, RANGE_BYTES, head)
    with_head = join_dimension(ranges, heads, ["upload_id"], ["range_no"])
    aligned = with_expensive_columns(
        with_head, content=substring(content, start + 1, end - start)
    )

    flags = struct(
        *(
            F.max(encoding.compute_encoding_flags(content)[name]).alias(name)
            for name in encoding.ENCODING_FLAGS
        )
    )
    detected = (
        encoding.utf8_variant(head)
        if utf8_only
        else encoding.choose_encoding(head, flags)
    )
    digests = sort_array(
        collect_list(struct("range_no", sha2(content, 256).alias("digest")))
    )["digest"]
    digest = when(every(content.isNotNull()), sha2(array_join(digests, ""), 256))
    file_metadata = aligned.groupBy("upload_id", "head").agg(
        detected.alias("encoding"), digest.alias("content_sha256")
    )

    with_metadata = join_dimension(
        aligned, materialize(file_metadata.drop("head")), ["upload_id"], ["range_no"]
    )
    body = when(is_first, encoding.strip_bom(content, col("encoding"))).otherwise(
        content
    )
    decoded = with_expensive_columns(
        with_metadata, content=body, text=encoding.decode(content, col("encoding"))
    )
    return decoded.drop("content", "head")

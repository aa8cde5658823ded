"""Per-document text metrics used by rule-based corpus filters."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    sha2,
    struct,
    substring,
    unhex,
)

from atrium.llm.arrays import sizes_to_run_ids, run_start_mask
from atrium.llm.tasks import make_text_udf
from atrium.llm.words import Words, flatten, make_translation_table
from atrium.operators.joins import join_dimension
from atrium.scratch import materialize

_COUNT_COLUMNS = ("n_words", "n_distinct_words", "n_capitals", "n_code_points")
_DIGEST_BYTES = 16
_CASE_PRESERVING_TABLE = make_translation_table(string.whitespace, lower_case=False)


def compute_text_metrics(docs: DataFrame) -> DataFrame:
    """Replace ``text`` with its counts and ``is_copy``, which is true if a smaller ``doc_id`` has the same text.

    The counts are ``n_words``, ``n_distinct_words``, ``n_capitals`` (A to Z) and ``n_code_points``. Words are
    split on ASCII whitespace and are case-sensitive. A null text is treated as empty. Rows with the same id are
    not duplicates of each other, and rows with a null id are ignored in duplicate detection. All rows are
    preserved, and existing columns with any of the five output names are replaced. Texts are read once and
    never shuffled; processing one takes about twenty times its size in memory.
    """
    schema = ", ".join(f"{name} long" for name in _COUNT_COLUMNS)
    metrics = docs.drop(*_COUNT_COLUMNS, "is_copy").select(
        struct("*").dropFields("text").alias("row"),
        substring(unhex(sha2(coalesce("text", lit("")), 256)), 1, _DIGEST_BYTES).alias(
            "digest"
        ),
        make_text_udf(docs.sparkSession, _compute_text_counts, schema)(
            col("text")
        ).alias("counts"),
    )
    metrics = materialize(metrics, "measures").withColumn("id", col("row.doc_id"))
    digest_stats = metrics.groupBy("digest").agg(
        F.min("id").alias("first_id"), count("*").alias("n")
    )
    duplicate_digests = materialize(
        digest_stats.filter(col("n") > 1).drop("n"), "repeated"
    )
    is_copy = (col("first_id") < col("id")).eqNullSafe(True).alias("is_copy")
    return join_dimension(metrics, duplicate_digests, ["digest"], ["id"]).select(
        "row.*", "counts.*", is_copy
    )


def _compute_text_counts(texts: pa.Array) -> pa.StructArray:
    words = Words.of(texts, _CASE_PRESERVING_TABLE)
    doc_word_keys = np.sort(sizes_to_run_ids(words.counts) << 32 | words.distinct()[1])
    data, offsets = flatten(texts)
    uppercase_positions = np.flatnonzero(
        np.frombuffer(data, np.uint8) - np.uint8(ord("A")) < len(string.ascii_uppercase)
    )
    counts = [
        words.counts,
        np.bincount(
            doc_word_keys[run_start_mask(doc_word_keys)] >> 32, minlength=len(texts)
        ),
        np.diff(np.searchsorted(uppercase_positions, offsets)),
        pc.utf8_length(texts).fill_null(0).cast(pa.int64()),
    ]
    return pa.StructArray.from_arrays(list(map(pa.array, counts)), _COUNT_COLUMNS)

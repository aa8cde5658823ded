"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs_df, sf_dir)``, where ``sf_dir`` is the input table directory, and processes
the full output of the previous stage. All stages but the last preserve their input columns, including
any extra ones. Empty input produces empty output.

When run as a script, it writes the sequences to shuffled shards and can resume an interrupted run.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable
from functools import partial
from hashlib import sha256
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from atrium.filesystem import Folder
from atrium.llm.builds import Build, Step
from atrium.llm.decontamination import (
    MatchConfig,
    drop_contaminated,
    drop_residual_contamination,
)
from atrium.llm.language_id import DEFAULT_VOCABULARY, LanguageModel
from atrium.llm.near_duplicates import MinHashConfig, drop_near_duplicates
from atrium.llm.packing import pack_pieces, build_sequences
from atrium.llm.queries import SEQUENCE_TOKENS, TOKENIZER_FILENAME, read
from atrium.llm.sharding import write_shards
from atrium.llm.suffix_dedup import PASSAGE_BYTES, remove_repeated_spans
from atrium.llm.tokenizing import tokenize_into_pieces
from atrium.llm.vocabularies import tokenizer_file
from atrium.scratch import materialize_steps, written
from atrium.session import build_session

MIN_LANGUAGE_SCORE = 0.5
# Deliberately low, so that a rare word or two doesn't get a short text dropped as an unknown language.
MIN_FAMILIARITY = 0.01
NEAR_DEDUP_CONFIG = MinHashConfig()
DECONTAMINATION_CONFIG = MatchConfig()


def keep_known_languages(
    spark: SparkSession, docs_df: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language classifier on rows with a ``lang`` label and drop texts where no language reaches 50%.

    Also drops null texts, texts with no letters and texts in a language missing from the labels. If no row
    is labelled, all rows are kept. Long texts are scored in full, and duplicate rows get the same result.
    """
    model = LanguageModel.fit(docs_df)
    return (
        model.keep_identified(docs_df, MIN_LANGUAGE_SCORE, MIN_FAMILIARITY)
        if model.languages
        else docs_df
    )


def keep_one_of_each_group(
    spark: SparkSession, docs_df: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate texts that share 80% of their five-word shingles, keeping one row with the smallest id.

    This includes duplicate rows. Long texts are compared in full. Null and empty texts never match and are kept.
    """
    return drop_near_duplicates(docs_df, NEAR_DEDUP_CONFIG)


def cut_repeated_passages(
    spark: SparkSession, docs_df: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every occurrence of a repeated span and recompute ``n_chars`` if the column exists.

    Texts left null or empty are dropped. Repeats across duplicate rows or within a single long text also count.
    """
    deduped_df = remove_repeated_spans(docs_df, PASSAGE_BYTES).filter(col("text") != "")
    return deduped_df.withColumns(
        {
            name: length("text").cast(dtype)
            for name, dtype in docs_df.dtypes
            if name == "n_chars"
        }
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs_df: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a ``benchmark`` item, or a fragment of one left by span removal.

    To detect fragments, the original texts in the ``documents`` table are also searched, if that table exists.
    Null and empty texts never match. Long texts are searched in full, and duplicate rows get the same result.
    """
    benchmark_df = read(spark, sf_dir, "benchmark")
    if Folder(spark, sf_dir).names("documents.parquet"):
        docs_df = drop_residual_contamination(
            docs_df,
            read(spark, sf_dir, "documents"),
            benchmark_df,
            DECONTAMINATION_CONFIG,
        )
    return drop_contaminated(docs_df, benchmark_df, DECONTAMINATION_CONFIG)


def pack_into_sequences(
    spark: SparkSession, docs_df: DataFrame, sf_dir: str
) -> DataFrame:
    """Tokenize each row into chunks and assign each chunk, with its token ``ids``, a position in a sequence.

    Null texts are treated as empty, long texts span several chunks, and duplicate rows are each packed separately.
    """
    return pack_pieces(
        tokenize_into_pieces(
            docs_df, tokenizer_file(TOKENIZER_FILENAME), SEQUENCE_TOKENS
        ),
        SEQUENCE_TOKENS,
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_each_group),
    ("suffix_dedup", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table.

    Each stage's output is materialized as Parquet and retained only until the next stage's output is written.
    """

    def run_stages(n_stages: int) -> DataFrame:
        if n_stages == 0:
            return read(spark, sf_dir, "documents")
        name, stage = STAGES[n_stages - 1]
        return materialize_steps(
            spark, lambda: stage(spark, run_stages(n_stages - 1), sf_dir), name
        )

    return run_stages(len(STAGES))


def build(
    spark: SparkSession, sf_dir: str, output: str, n_shards: int, seed: int = 0
) -> list[Step]:
    """Run all stages, shuffle the sequences into shards and return the build steps. The last step holds the shards.

    Each stage's result is checkpointed under ``output``, and stages that have already completed are skipped.
    """
    docs_df = read(spark, sf_dir, "documents")
    corpus_build = Build(
        spark, output, [docs_df, read(spark, sf_dir, "benchmark")], _get_settings()
    )

    def write_stage(
        stage: Callable[..., DataFrame], input_df: DataFrame, path: str
    ) -> DataFrame:
        return written(stage(spark, input_df, sf_dir), path)

    for name, stage in STAGES:
        docs_df = corpus_build.step(name, partial(write_stage, stage, docs_df))
    shard_writer = partial(
        write_shards,
        build_sequences(docs_df),
        n_shards=n_shards,
        key=["sequence_id"],
        seed=seed,
    )
    corpus_build.step(f"shards_{n_shards}_seed_{seed}", shard_writer)
    return corpus_build.steps


def _get_settings() -> tuple:
    """Return all settings that determine the stage outputs for a given input."""
    vocabularies = (
        Path(tokenizer_file(name)).read_bytes()
        for name in (TOKENIZER_FILENAME, DEFAULT_VOCABULARY)
    )
    thresholds = (
        MIN_LANGUAGE_SCORE,
        MIN_FAMILIARITY,
        NEAR_DEDUP_CONFIG,
        PASSAGE_BYTES,
        DECONTAMINATION_CONFIG,
        SEQUENCE_TOKENS,
    )
    return (
        [name for name, _ in STAGES],
        thresholds,
        [sha256(vocabulary).hexdigest() for vocabulary in vocabularies],
    )


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into shuffled shards of training sequences."
    )
    parser.add_argument(
        "--data",
        required=True,
        help="the folder with documents.parquet and benchmark.parquet",
    )
    parser.add_argument(
        "--output", required=True, help="a new folder, or that of a run to go on with"
    )
    parser.add_argument(
        "--shards", type=int, required=True, help="how many shards to write"
    )
    parser.add_argument("--seed", type=int, default=0, help="the seed of the shuffle")
    args = parser.parse_args()
    for step in build(
        build_session("corpus-pipeline"), args.data, args.output, args.shards, args.seed
    ):
        duration = "earlier" if step.resumed else f"{step.seconds} s"
        print(f"{step.name:24} {step.n_rows:>15,} rows {duration:>10}  {step.path}")


if __name__ == "__main__":
    main()

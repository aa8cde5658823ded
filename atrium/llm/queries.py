"""Queries that apply the operators to the tables in a data directory. Each takes ``(spark, data_dir)``."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    bool_or,
    coalesce,
    col,
    crc32,
    length,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
    to_json,
    transform,
)

from atrium.llm import near_duplicates
from atrium.llm.decontamination import with_benchmark_matches
from atrium.llm.fill_in_middle import InfillingConfig, with_infilling
from atrium.llm.filter_audit import audit_filters
from atrium.llm.jaccard_join import JaccardConfig, jaccard_components
from atrium.llm.katz import KatzModel
from atrium.llm.language_id import LanguageModel
from atrium.llm.licenses import LICENSE_NAMES, with_license_notices
from atrium.llm.packing import pack_pieces
from atrium.llm.sharding import write_shards
from atrium.llm.suffix_dedup import (
    PASSAGE_BYTES,
    remove_spans_from_bytes,
    total_span_bytes,
    remove_spans_from_text,
    with_nested_spans,
)
from atrium.llm.text_measures import compute_text_metrics
from atrium.llm.tokenizing import tokenize_into_pieces
from atrium.llm.top_k import quantize, top_inner_products
from atrium.llm.vocabularies import tokenizer_file
from atrium.scratch import scratch_path

TOKENIZER_FILENAME = "word_bpe_49k.json"
SEQUENCE_TOKENS = 2048


def read(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte count in repeated 400-byte substrings, and a digest of the remaining bytes.

    A fifty-word passage is often shorter than that, so the last columns use a 200-byte threshold: whether
    the document has such repeats, how many bytes they cover, and the ``text`` with them removed.
    """
    docs = with_nested_spans(
        read(spark, data_dir, "documents").select("doc_id", "text"), PASSAGE_BYTES, 400
    )
    text = _text()
    long_spans = col("long_spans")
    passage_spans = col("short_spans")
    return docs.select(
        "doc_id",
        octet_length(text).cast("long").alias("n_bytes"),
        total_span_bytes(long_spans).alias("n_removed"),
        size(long_spans).cast("long").alias("n_spans"),
        sha2(remove_spans_from_bytes(text, long_spans), 256).alias("kept_sha256"),
        (size(passage_spans) > 0).alias("has_repeated_passage"),
        total_span_bytes(passage_spans).alias("n_passage_bytes"),
        remove_spans_from_text(text, passage_spans).alias("text"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A third of the documents are held out from training."""
    docs = read(spark, data_dir, "documents").select(
        "doc_id", _is_held_out(3), "lang", "text"
    )
    model = LanguageModel.fit(docs.filter(~col("held_out")))
    return model.identify(docs.drop("lang")).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items, with the match count and maximum similarity."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    return with_benchmark_matches(docs, read(spark, data_dir, "benchmark")).select(
        "doc_id",
        (size("matches") > 0).alias("contaminated"),
        size("matches").cast("long").alias("n_matches"),
        coalesce(array_max("matches.similarity"), lit(0.0)).alias("similarity"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's placement in the training sequences, with a checksum of its tokens."""
    pieces = tokenize_into_pieces(
        read(spark, data_dir, "documents"),
        tokenizer_file(TOKENIZER_FILENAME),
        SEQUENCE_TOKENS,
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents to 24 shuffled shards balanced by row count, and read them back."""
    shards = write_shards(
        read(spark, data_dir, "documents"), scratch_path(spark, "shards"), n_shards=24
    )
    return shards.select(
        "doc_id",
        (octet_length(_text()).cast("long") + 8).alias("size"),
        crc32(_text().cast("binary")).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact license name matches, the labels of all its notices, and their positions."""
    docs = with_license_notices(
        read(spark, data_dir, "documents").select("doc_id", "text")
    )
    name_matches = F.filter(
        "notices",
        lambda match: match["phrase"].isin(
            *(notice.phrase for notice in LICENSE_NAMES)
        ),
    )
    similarities = transform(
        "notices", lambda match: 1 - match["edits"] / length(match["phrase"])
    )

    def format_labels(notices: Column) -> Column:
        return array_join(sort_array(array_distinct(notices["label"])), ",")

    return docs.select(
        "doc_id",
        "n_words",
        size(name_matches).cast("long").alias("n_base"),
        array_min(name_matches["first_word"]).alias("first_word"),
        array_max(name_matches["first_word"]).alias("last_word"),
        format_labels(name_matches).alias("base_labels"),
        format_labels(col("notices")).alias("labels"),
        coalesce(array_max(similarities), lit(0.0)).alias("score"),
        to_json(
            transform("notices", lambda match: match.dropFields("phrase", "first_word"))
        ).alias("notices"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents by word bigrams, and flag the document to keep in each group."""
    config = near_duplicates.MinHashConfig(shingle_words=2)
    return near_duplicates.near_duplicate_groups(
        read(spark, data_dir, "documents"), config
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a Katz model and a unigram baseline. A fifth are held out."""
    docs = read(spark, data_dir, "documents")
    model = KatzModel.fit(docs.select("text", _is_held_out(5)).filter(~col("held_out")))
    return model.score(docs).select(
        "doc_id",
        _is_held_out(5),
        "n_tokens",
        "n_known",
        lit(model.summary.n_tokens).cast("long").alias("train_tokens"),
        col("unigram_score").alias("base_score"),
        "score",
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every fiftieth embedding, return the top five other embeddings by quantized inner product."""
    vectors = read(spark, data_dir, "embeddings").select(
        "vec_id", quantize(col("embedding"), 256).alias("vector")
    )
    return top_inner_products(vectors.filter(col("vec_id") % 50 == 0), vectors, k=5)


def infilling_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fill-in-the-middle split, with digests of the example and its round-tripped text."""
    config = InfillingConfig(seed=1, percent=90, spm_percent=20)
    examples = with_infilling(
        read(spark, data_dir, "documents").select("doc_id", "text"),
        config,
        round_trip=True,
    )
    return examples.select(
        *("doc_id", col("n_chars").alias("n"), "form", "prefix_chars", "middle_chars"),
        sha2("output", 256).alias("output_sha256"),
        sha2("restored", 256).alias("restored_sha256"),
    )


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit removals per source for every ordering of five filters: length, repetition, uppercase, symbols and duplicates."""
    failure_conditions = {
        "A": col("n_words") < 200,
        "B": 100 * col("n_distinct_words") < 50 * col("n_words"),
        "C": 100 * col("n_capitals") > 2 * col("n_code_points"),
        "D": col("has_symbol"),
        "E": col("is_copy"),
    }
    has_symbol = col("text").rlike("[#$%&*|]").alias("has_symbol")
    docs = compute_text_metrics(
        read(spark, data_dir, "documents").select(
            "doc_id", "source", "text", has_symbol
        )
    )
    label_aggs = (bool_or(col(name) == 1).alias(name) for name in ("quality", "toxic"))
    labeled_df = docs.join(
        read(spark, data_dir, "labels").groupBy("doc_id").agg(*label_aggs),
        "doc_id",
        "left",
    )
    loss_conditions = {"good_lost": col("quality"), "toxic_lost": col("toxic")}
    audit_df = audit_filters(
        labeled_df, failure_conditions, col("source"), loss_conditions
    )
    return audit_df.withColumn("filter_order", array_join("filter_order", "")).drop(
        "filter"
    )


def overlapping_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component and degree, at an 85% Jaccard threshold on four-word shingles."""
    return jaccard_components(
        read(spark, data_dir, "documents"), JaccardConfig(4, Fraction(85, 100))
    )


def _text() -> Column:
    return coalesce("text", lit(""))


def _is_held_out(n_folds: int) -> Column:
    """Flag one fold of the documents as held out, by a checksum of ``doc_id``. Null ids are never held out."""
    return (
        (crc32(col("doc_id").cast("string").cast("binary")) % n_folds)
        .eqNullSafe(1)
        .alias("held_out")
    )

import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from atrium.operators.frames import literal_frame
from atrium.scratch import materialize
from tests.llm.corpus import (
    SYLLABLES,
    apply_random_edits,
    preserves_clashing_columns,
    make_edge_case_documents,
    generate_text,
    with_clashing_columns,
)
from tests.support import collect_dicts, read_records

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
BENCHMARK_ITEM = generate_text(random.Random(14), 25, "fr")


@pytest.fixture
def data_dir(tmp_path):
    pq.write_table(
        pa.table({"item_id": [1], "text": [BENCHMARK_ITEM]}),
        tmp_path / "benchmark.parquet",
    )
    return str(tmp_path)


def test_each_stage_removes_targeted_content_and_keeps_clean_documents(spark, data_dir):
    rng = random.Random(15)
    langs = dict(enumerate(list(SYLLABLES) * 15))
    clean_texts = {
        doc_id: generate_text(rng, 120, lang) for doc_id, lang in langs.items()
    }
    shared_passage, unique_prefixes = generate_text(rng, 51), [
        f"{generate_text(rng, 200)}{separator}" for separator in "#%"
    ]
    injected_texts = {
        100: clean_texts[0],
        101: apply_random_edits(rng, clean_texts[3], 1),
        102: unique_prefixes[0] + shared_passage,
        103: unique_prefixes[1] + shared_passage,
    }
    injected_texts[104] = (
        f"{generate_text(rng, 300)} {BENCHMARK_ITEM} {generate_text(rng, 10)}"
    )
    # A synthetic sentence in a language with no labeled examples.
    unknown_lang_doc = (105, "Сегодня в городе идёт дождь, и все сидят дома.")
    texts = [
        *clean_texts.items(),
        *injected_texts.items(),
        unknown_lang_doc,
        *make_edge_case_documents(),
    ]
    rows = [
        (doc_id, text, langs.get(doc_id), None, len(text or ""))
        for doc_id, text in texts
    ]
    docs_df = input_df = with_clashing_columns(
        literal_frame(spark, rows, DOCUMENT_SCHEMA)
    )

    stage_outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_df.dtypes
        docs_df = materialize(stage(spark, docs_df, data_dir))
        stage_outputs[name] = collect_dicts(docs_df)
    ids = {
        name: [row["doc_id"] for row in output_rows]
        for name, output_rows in stage_outputs.items()
    }
    deduped_texts = {
        row["doc_id"]: row["text"] for row in stage_outputs["suffix_dedup"]
    }

    assert {*ids["language_id"]} >= {*clean_texts, *injected_texts} and {
        *ids["language_id"]
    }.isdisjoint({9001, 9002, 9003, 9004})
    assert 105 not in ids["language_id"]
    assert {*ids["language_id"]} - {*ids["near_dedup"]} == {100, 101} and ids[
        "near_dedup"
    ].count(9006) == 1
    assert (
        deduped_texts.items()
        >= (clean_texts | {102: unique_prefixes[0], 103: unique_prefixes[1]}).items()
    )
    assert all(
        row["n_chars"] == len(row["text"]) for row in stage_outputs["suffix_dedup"]
    )
    assert {*ids["suffix_dedup"]} - {*ids["decontamination"]} == {104}
    assert preserves_clashing_columns(stage_outputs["decontamination"])
    assert {*ids["packing"]} == {*ids["decontamination"]}


def test_leaked_answer_is_dropped_even_after_dedup_removes_its_question(
    spark, tmp_path
):
    rng = random.Random(16)
    question = generate_text(rng, 50)
    answer = generate_text(rng, 15)
    texts = [
        f"{generate_text(rng, 99)} {passage} {generate_text(rng, 99)}"
        for passage in (f"{question} {answer}", question, "")
    ]
    pq.write_table(
        pa.table({"item_id": [1], "text": [f"{question} {answer}"]}),
        tmp_path / "benchmark.parquet",
    )
    pq.write_table(
        pa.table({"doc_id": [0, 1, 2], "text": texts}), tmp_path / "documents.parquet"
    )
    docs_df = spark.read.parquet(str(tmp_path / "documents.parquet"))
    for stage in (
        corpus_pipeline.cut_repeated_passages,
        corpus_pipeline.drop_benchmark_leaks,
    ):
        docs_df = materialize(stage(spark, docs_df, str(tmp_path)))
    assert docs_df.columns == ["doc_id", "text"] and sorted(
        row["doc_id"] for row in collect_dicts(docs_df)
    ) == [1, 2]


def test_language_filter_keeps_all_documents_when_none_are_labeled(spark, data_dir):
    docs_df = literal_frame(
        spark,
        [(*doc, None, None, 0) for doc in make_edge_case_documents()],
        DOCUMENT_SCHEMA,
    )
    assert collect_dicts(
        corpus_pipeline.keep_known_languages(spark, docs_df, data_dir)
    ) == collect_dicts(docs_df)


def test_empty_input_produces_no_sequences(spark, data_dir):
    literal_frame(spark, [], DOCUMENT_SCHEMA).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    assert corpus_pipeline.run(spark, data_dir).count() == 0


def test_pipeline_deduplicates_sample_documents(spark, small_dir):
    texts = {doc["doc_id"]: doc["text"] for doc in read_records(small_dir, "documents")}
    retained_ids = {
        chunk["doc_id"]
        for chunk in collect_dicts(corpus_pipeline.run(spark, small_dir))
    }
    assert (
        0.7 * len(texts)
        < len(retained_ids)
        == len({texts[doc_id] for doc_id in retained_ids})
        < len(texts)
    )


def test_build_writes_all_tokens_to_shards_and_supports_resharding(
    spark, small_dir, tmp_path, monkeypatch
):
    *_, packing_step, _ = corpus_pipeline.build(
        spark, small_dir, str(tmp_path), n_shards=2
    )
    *stages, sharding_step = corpus_pipeline.build(
        spark, small_dir, str(tmp_path), n_shards=3
    )
    assert all(stage.resumed for stage in stages) and not sharding_step.resumed
    chunks = collect_dicts(spark.read.parquet(packing_step.path))
    rows = collect_dicts(spark.read.parquet(sharding_step.path))
    assert {row["shard"] for row in rows} == {0, 1, 2}
    assert (
        sum(len(row["ids"]) for row in rows)
        == sum(len(chunk["ids"]) for chunk in chunks)
        > 0
    )
    monkeypatch.setattr(corpus_pipeline, "SEQUENCE_TOKENS", 512)
    with pytest.raises(ValueError, match="other settings"):
        corpus_pipeline.build(spark, small_dir, str(tmp_path), n_shards=2)

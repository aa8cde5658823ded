"""Small test corpora and related helpers. All text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from atrium.operators.frames import literal_frame
from atrium.sql_checks import load_check_sql
from tests.support import assert_same_rows

Document = tuple[int | None, str | None]

# Column names that the operators use internally, plus one that needs quoting.
CLASHING_NAMES = "row doc id_key text_key part spans serial bucket count place found prediction node label a.b".split()
SYLLABLES = {
    "en": "th er on an ing ed sh wh ly ea".split(),
    "de": "sch ein ung keit ü ch ver tz ie ö".split(),
    "fr": "eau ou è é ment que oi aux ç elle".split(),
}


def generate_text(rng: random.Random, n_words: int, lang: str = "en") -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"x{rng.randrange(10**6)}"
    return " ".join(words)


def make_edge_case_documents() -> list[Document]:
    """Return documents covering nulls, empty and very long texts, duplicate rows, and an ID with two texts."""
    rng = random.Random(1)
    duplicate_text = generate_text(rng, 90)
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n"),
        (9004, "12 ... 34"),
        (9005, "Ünï 😀\x00 CASE mixed\x0bÉ"),
        (9006, duplicate_text),
        (9006, duplicate_text),
        (9007, generate_text(rng, 30)),
        (9007, generate_text(rng, 40, "fr")),
        (None, generate_text(rng, 35, "de")),
        (None, None),
        (-9008, generate_text(rng, 30_000)),
        (9009, "z" * 5000),
    ]


def documents(
    spark: SparkSession, rows: Iterable[Document], n_partitions: int = 5
) -> DataFrame:
    return literal_frame(spark, rows, "doc_id long, text string").repartition(
        n_partitions
    )


def with_clashing_columns(df: DataFrame, *extra_names: str) -> DataFrame:
    return df.withColumns(
        {name: lit("extra") for name in (*CLASHING_NAMES, *extra_names)}
    )


def preserves_clashing_columns(rows: list[dict]) -> bool:
    return all(row[name] == "extra" for row in rows for name in CLASHING_NAMES)


def ascii_words(text: str | None) -> list[bytes]:
    return (text or "").encode().lower().split()


def word_shingles(text: str | None, width: int) -> list[tuple[bytes, ...]]:
    words = ascii_words(text)
    return [
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, any(words)))
    ]


def write_edge_case_data_dir(data_dir: Path) -> str:
    """Write the edge-case texts as documents with unique IDs, plus a few labels, and return the directory path."""
    texts = [text for _, text in make_edge_case_documents()] + [
        "a <M> b",
        "A B C # d",
        "word " * 300,
    ]
    ids = list(range(-2, len(texts) - 2))
    sources = [(None, "", "web")[doc_id % 3] for doc_id in ids]
    pq.write_table(
        pa.table({"doc_id": ids, "text": texts, "source": sources}),
        data_dir / "documents.parquet",
    )
    labels = {
        "doc_id": [0, 3, 4, 99],
        "quality": [1, None, 1, 1],
        "toxic": [None, 1, 0, 1],
    }
    pq.write_table(pa.table(labels), data_dir / "labels.parquet")
    return str(data_dir)


def assert_matches_corpus_sql(
    result_df: DataFrame, query_name: str, data_dir: str
) -> None:
    with duckdb.connect() as connection:
        for table in ("documents", "labels"):
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        expected = connection.sql(load_check_sql(query_name))
        assert result_df.columns == expected.columns
        assert_same_rows(result_df, expected.fetchall())

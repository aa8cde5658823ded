import random
from collections import Counter
from itertools import combinations
from unittest import mock

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from atrium.llm import near_duplicates, queries
from atrium.llm.jaccard_join import jaccard_components
from atrium.llm.minhash import ShingleSets
from atrium.llm.near_duplicates import (
    MinHashConfig,
    drop_near_duplicates,
    near_duplicate_groups,
)
from atrium.sql_checks import load_check_sql
from tests.llm.corpus import (
    documents,
    apply_random_edits,
    preserves_clashing_columns,
    make_edge_case_documents,
    generate_text,
    with_clashing_columns,
    word_shingles,
)
from tests.support import assert_same_rows, collect_dicts, collect_sorted_tuples


def brute_force_groups(rows, width, is_candidate_pair=lambda i, j: True):
    sets = [set(word_shingles(text, width)) for _, text in rows]
    groups = [{i} for i in range(len(rows))]
    for i, j in combinations(range(len(rows)), 2):
        n_shared = len(sets[i] & sets[j])
        if (
            n_shared
            and 100 * n_shared >= 80 * (len(sets[i]) + len(sets[j]) - n_shared)
            and is_candidate_pair(i, j)
        ):
            for member in (merged := groups[i] | groups[j]):
                groups[member] = merged
    min_ids = [
        min({rows[member][0] for member in group} - {None}, default=None)
        for group in groups
    ]
    return [
        (row[0], len(shingles), min_id, row[0] == min_id)
        for row, shingles, min_id in zip(rows, sets, min_ids, strict=True)
    ]


def families():
    """Build rows with exact duplicates, an edit chain with dissimilar ends, and texts near the similarity threshold."""
    rng = random.Random(10)
    page = generate_text(rng, 150)
    passage = generate_text(rng, 100)
    chain = [generate_text(rng, 200)]
    for _ in range(25):
        chain.append(apply_random_edits(rng, chain[-1], 3))
    texts = [
        *chain,
        *[page] * 20,
        page.upper(),
        *(apply_random_edits(rng, page, rng.randint(1, 12)) for _ in range(60)),
    ]
    texts += [f"{passage} {generate_text(rng, rng.randint(8, 30))}" for _ in range(50)]
    texts += [
        "one",
        "ONE\n",
        "one two",
        "a b c d e",
        "a b c d e f",
        *(generate_text(rng, 40) for _ in range(20)),
    ]
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize(("n_shared", "n_own"), [(1, 1), (8, 1), (30, 30), (1600, 200)])
def test_signature_match_rate_approximates_jaccard_similarity(n_shared, n_own):
    def make_text(pair, side):
        return " ".join(
            [
                *(f"{pair}s{i}" for i in range(n_shared)),
                *(f"{pair}{side}{i}" for i in range(n_own)),
            ]
        )

    sets = ShingleSets.of(
        pa.array([make_text(pair, side) for pair in range(150) for side in "ab"]), 1
    )
    signatures = sets.signatures(192)
    assert all(
        np.isin(signature, shingles).all()
        for signature, shingles in zip(signatures, sets.each(), strict=True)
    )
    assert np.mean(signatures[::2] == signatures[1::2]) == pytest.approx(
        n_shared / (n_shared + 2 * n_own), abs=0.015
    )


@pytest.mark.parametrize("width", [2, 5])
def test_groups_match_brute_force(spark, no_broadcast, width):
    rows = [*families(), *make_edge_case_documents(), (None, "one two")]
    docs_df = with_clashing_columns(documents(spark, rows), "component_id")
    assert_same_rows(
        near_duplicate_groups(docs_df, MinHashConfig(width)),
        brute_force_groups(rows, width),
    )


@pytest.mark.parametrize(("chunk", "is_crowded"), [(700, True), (100_000, False)])
def test_finds_all_matches_in_bucket_with_dissimilar_representative(
    spark, chunk, is_crowded
):
    rows = families()
    buckets = ShingleSets.of(pa.array([text for _, text in rows]), 2).band_keys(1, 1)[
        :, 0
    ]
    hot_bucket_texts = set()

    def spy_jaccard_components(docs_df, overlap):
        hot_bucket_texts.update(row["text"].decode() for row in collect_dicts(docs_df))
        return jaccard_components(docs_df, overlap)

    def is_candidate_pair(i, j):
        return buckets[i] == buckets[j] or {rows[i][1], rows[j][1]} <= hot_bucket_texts

    with mock.patch.multiple(
        near_duplicates,
        SHINGLES_PER_CHUNK=chunk,
        jaccard_components=spy_jaccard_components,
    ):
        groups_df = near_duplicate_groups(
            documents(spark, rows), MinHashConfig(2, bands=1, bins_per_band=1)
        )
    assert_same_rows(groups_df, brute_force_groups(rows, 2, is_candidate_pair))
    assert bool(hot_bucket_texts) == is_crowded


def test_shared_template_does_not_trigger_pairwise_comparison(spark):
    rng = random.Random(16)
    template = generate_text(rng, 100)
    texts = [f"{template} {generate_text(rng, 20)}" for _ in range(2000)]
    texts.append(f"{texts[1234]} more")
    assign_tiles = near_duplicates._tiles
    tiled_row_counts = []

    def spy_assign_tiles(*args):
        tiled_row_counts.append(assign_tiles(*args).count())
        return assign_tiles(*args)

    with mock.patch.multiple(
        near_duplicates, SHINGLES_PER_CHUNK=3000, _tiles=spy_assign_tiles
    ):
        groups_df = near_duplicate_groups(documents(spark, enumerate(texts)))
    assert collect_sorted_tuples(
        groups_df.filter("NOT kept"), "doc_id", "component_id"
    ) == [(2000, 1234)]
    assert tiled_row_counts[0] < 2 * len(texts)


def test_documents_with_shared_blocks_are_joined_once_without_tiling(spark):
    rng = random.Random(17)
    template = generate_text(rng, 100)
    shared_blocks = [generate_text(rng, 15) for _ in range(60)]
    rows = [
        (doc_id, " ".join([template, *rng.sample(shared_blocks, 4)]))
        for doc_id in range(1000)
    ]
    assign_tiles = near_duplicates._tiles
    tiled_row_ratios = []

    def spy_assign_tiles(members_df, mixed_buckets_df):
        tiled_row_ratios.append(
            assign_tiles(members_df, mixed_buckets_df).count() / members_df.count()
        )
        return assign_tiles(members_df, mixed_buckets_df)

    with mock.patch.multiple(
        near_duplicates, SHINGLES_PER_CHUNK=1500, _tiles=spy_assign_tiles
    ):
        groups_df = near_duplicate_groups(documents(spark, rows), MinHashConfig(2))
    assert_same_rows(groups_df, brute_force_groups(rows, 2))
    assert tiled_row_ratios[0] < 1 and not groups_df.filter("NOT kept").isEmpty()


def test_deduplication_keeps_one_row_per_group(spark):
    rng = random.Random(11)
    page = generate_text(rng, 300)
    rows = [
        (3, page),
        (2, apply_random_edits(rng, page, 1)),
        (None, page),
        *make_edge_case_documents(),
    ]
    docs_df = with_clashing_columns(documents(spark, rows))
    deduplicated_df = drop_near_duplicates(docs_df)
    actual = collect_dicts(deduplicated_df)
    assert deduplicated_df.dtypes == docs_df.dtypes and preserves_clashing_columns(
        actual
    )
    assert Counter((row["doc_id"], row["text"]) for row in actual) == Counter(
        {rows[1], *make_edge_case_documents()}
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).count() == 0


def test_query_matches_reference_sql(spark, medium_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{medium_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(load_check_sql("near_duplicate_groups")).fetchall()
    assert_same_rows(queries.near_duplicate_groups(spark, medium_dir), expected)

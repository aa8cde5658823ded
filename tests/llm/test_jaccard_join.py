import random
from collections import defaultdict
from fractions import Fraction
from itertools import combinations, product

import pytest

from atrium.llm import cliques, jaccard_join, queries, shared_shingles
from atrium.llm.jaccard_join import JaccardJoin, JaccardConfig, jaccard_components
from tests.llm.corpus import (
    Document,
    assert_matches_corpus_sql,
    documents,
    apply_random_edits,
    write_edge_case_data_dir,
    make_edge_case_documents,
    generate_text,
    with_clashing_columns,
    word_shingles,
)
from tests.support import assert_same_rows, collect_sorted_tuples


@pytest.fixture
def small_pieces(monkeypatch):
    """Lower the size limits so a few hundred documents span many blocks, partitions and chunks."""
    monkeypatch.setattr(shared_shingles, "BLOCK_BYTES", 8000)
    monkeypatch.setattr(shared_shingles, "BYTES_PER_PARTITION", 25_000)
    monkeypatch.setattr(jaccard_join, "SHINGLES_PER_CHUNK", 12_000)
    monkeypatch.setattr(cliques, "SMALLEST_FAMILY", 5)


def make_varied_documents() -> list[Document]:
    """Generate chain and star graphs of near-duplicates, prefixes of increasing length, and short texts.

    The short texts use a small vocabulary so their similarities hit each threshold exactly.
    """
    rng = random.Random(23)
    base_text = generate_text(rng, 90)
    chain = [generate_text(rng, 120)]
    for _ in range(30):
        chain.append(apply_random_edits(rng, chain[-1], 1))
    star = [apply_random_edits(rng, base_text, rng.randint(0, 3)) for _ in range(60)]
    suffixed = [
        f"{base_text} {generate_text(rng, n_suffix_words)}"
        for n_suffix_words in (2, 2, 2, 11, 11, 11, 40, 40)
    ]
    prefixes = [" ".join(chain[0].split()[:n_words]) for n_words in range(1, 60)]
    short_texts = [
        " ".join(rng.choices("abcdEFG", k=rng.randint(1, 9))) for _ in range(120)
    ]
    return [
        *enumerate(
            rng.sample(
                texts := chain + star + suffixed + prefixes + short_texts, len(texts)
            )
        )
    ]


def brute_force_similar_pairs(
    rows: list[Document], config: JaccardConfig
) -> tuple[list[set], dict[tuple[int, int], Fraction]]:
    shingle_sets = [set(word_shingles(text, config.shingle_words)) for _, text in rows]
    similarities = {
        (i, j): Fraction(
            n_shared, len(shingle_sets[i]) + len(shingle_sets[j]) - n_shared
        )
        for i, j in combinations(range(len(rows)), 2)
        if (n_shared := len(shingle_sets[i] & shingle_sets[j]))
    }
    return shingle_sets, {
        pair: similarity
        for pair, similarity in similarities.items()
        if similarity >= config.min_jaccard
    }


def brute_force_groups(rows: list[Document], config: JaccardConfig) -> list[tuple]:
    shingle_sets, edges = brute_force_similar_pairs(rows, config)
    labels = list(range(len(rows)))
    for i, j in edges:
        labels = [labels[i] if label == labels[j] else label for label in labels]
    labelled_ids = [
        (label, doc_id)
        for label, (doc_id, _) in zip(labels, rows, strict=True)
        if doc_id is not None
    ]
    component_ids = dict(sorted(labelled_ids, reverse=True))
    return [
        (
            doc_id,
            len(shingle_sets[i]),
            component_ids.get(labels[i]),
            sum(i in edge for edge in edges),
        )
        for i, (doc_id, _) in enumerate(rows)
    ]


@pytest.mark.parametrize(
    "overlap",
    [
        JaccardConfig(4, Fraction(17, 20)),
        JaccardConfig(1, Fraction(1, 2)),
        JaccardConfig(2, Fraction(1)),
    ],
)
def test_components_and_edge_counts_match_brute_force(spark, small_pieces, overlap):
    rows = [
        *make_varied_documents(),
        *make_edge_case_documents(),
        (None, "a b c d"),
        (None, "q r"),
        (None, "q r"),
    ]
    docs = with_clashing_columns(documents(spark, rows), "size", "digest", "block")
    assert_same_rows(
        jaccard_components(docs, overlap), brute_force_groups(rows, overlap)
    )


def test_class_pairs_expand_to_each_edge_exactly_once(
    spark, small_pieces, no_broadcast
):
    rows = make_varied_documents()
    config = JaccardConfig(2)
    join = JaccardJoin(documents(spark, rows), config)
    members = defaultdict(list)
    for doc_id, _, class_id in collect_sorted_tuples(join.members()):
        members[class_id].append(doc_id)
    expanded = [
        (tuple(sorted(pair)), pytest.approx(jaccard))
        for a, b, jaccard in collect_sorted_tuples(join.pairs())
        for pair in (
            combinations(members[a], 2) if a == b else product(members[a], members[b])
        )
    ]
    _, edges = brute_force_similar_pairs(rows, config)
    assert len(expanded) == len(edges) and dict(expanded) == {
        pair: float(similarity) for pair, similarity in edges.items()
    }


def test_exact_and_suffixed_duplicates_collapse_to_two_classes(spark):
    base_text = generate_text(random.Random(24), 60)
    rows = [
        (doc_id, f"{base_text} no{doc_id}" if doc_id % 2 else base_text)
        for doc_id in range(6000)
    ]
    join = JaccardJoin(documents(spark, rows))
    assert join.pairs().count() == 3
    assert collect_sorted_tuples(
        join.components().select("component_id", "n_links").distinct()
    ) == [(0, 5999)]


def test_counts_large_near_duplicate_cluster_without_pairwise_comparison(spark):
    rng = random.Random(26)
    base_words = [f"w{i}" for i in range(300)]

    def make_near_duplicate() -> str:
        substitutions = {
            position: rng.choice("abc")
            for position in rng.sample(range(len(base_words)), rng.randint(1, 3))
        }
        return " ".join(
            substitutions.get(position, word)
            for position, word in enumerate(base_words)
        )

    join = JaccardJoin(
        documents(spark, [(doc_id, make_near_duplicate()) for doc_id in range(4000)])
    )
    assert join._classes.count() > 3000 and join._meetings(join._classes).isEmpty()
    assert collect_sorted_tuples(
        join.components().select("component_id", "n_links").distinct()
    ) == [(0, 3999)]


def test_documents_sharing_only_a_template_skip_pairwise_comparison(spark):
    rng = random.Random(25)
    template = generate_text(rng, 100)
    bodies = [generate_text(rng, 40) for _ in range(300)]
    join = JaccardJoin(
        documents(spark, enumerate(f"{template} {body}" for body in bodies * 2))
    )
    assert join._meetings(join._classes).isEmpty()
    assert collect_sorted_tuples(join.components(), "doc_id", "component_id") == [
        (doc_id, doc_id % 300) for doc_id in range(600)
    ]


@pytest.mark.parametrize("rows", [[], [(1, None), (2, " ")]])
def test_empty_or_blank_input_has_no_edges(spark, rows):
    assert collect_sorted_tuples(jaccard_components(documents(spark, rows))) == [
        (doc_id, 0, doc_id, 0) for doc_id, _ in rows
    ]


def test_query_matches_sql(spark, medium_dir, tmp_path):
    for data_dir in (medium_dir, write_edge_case_data_dir(tmp_path)):
        assert_matches_corpus_sql(
            queries.overlapping_documents(spark, data_dir),
            "overlapping_documents",
            data_dir,
        )

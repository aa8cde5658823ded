import math
import random
import zlib
from collections import Counter, defaultdict
from functools import cache
from unittest import mock

import numpy as np
import pytest

from atrium.llm import katz, queries
from atrium.llm.katz import FIXED_POINT_SCALE, KatzModel, good_turing_discounts
from atrium.llm.parcels import unpack
from tests.llm.corpus import (
    ascii_words,
    documents,
    make_edge_case_documents,
    with_clashing_columns,
)
from tests.support import (
    assert_same_rows,
    collect_dicts,
    read_records,
    collect_sorted_tuples,
)

START, END = "start", "end"


class ReferenceKatz:
    """Recursive, dictionary-based reference implementation of Katz backoff."""

    def __init__(self, texts, order):
        self.order = order
        self.followers = defaultdict(Counter)
        for context, token in (
            ngram for text in texts for ngram in self.contexts(text)
        ):
            for start in range(order):
                self.followers[context[start:]][token] += 1
        counts_of_counts = Counter(
            (len(context), n)
            for context, token_counts in self.followers.items()
            for n in token_counts.values()
        )
        self.losses = [
            good_turing_discounts([counts_of_counts[size, n] for n in range(7)])
            for size in range(order)
        ]
        self.seen, self.weight = cache(self._seen), cache(self._weight)

    def contexts(self, text):
        tokens = [*[START] * (self.order - 1), *ascii_words(text), END]
        return [
            (tuple(tokens[i + 1 - self.order : i]), tokens[i])
            for i in range(self.order - 1, len(tokens))
        ]

    def probability(self, context, token):
        if token in self.seen(context):
            return self.seen(context)[token]
        return self.weight(context) * (
            self.probability(context[1:], token) if context else 1
        )

    def row(self, text):
        unigrams = self.followers[()]
        ngrams = self.contexts(text)
        denominator = unigrams.total() + 0.5 * (len(unigrams) + 1)
        return (
            len(ngrams),
            sum(token in unigrams for _, token in ngrams),
            math.fsum(
                math.log10((unigrams[token] + 0.5) / denominator) for _, token in ngrams
            ),
            math.fsum(math.log10(self.probability(*ngram)) for ngram in ngrams),
        )

    def _seen(self, context):
        counts = self.followers[context]
        discounts = self.losses[len(context)]
        discounted_counts = {
            token: n - discounts[min(n, 6)] / FIXED_POINT_SCALE
            for token, n in counts.items()
        }
        total = counts.total() + (sum(discounted_counts.values()) == counts.total())
        return {token: n / total for token, n in discounted_counts.items()}

    def _weight(self, context):
        backoff_mass = 1 - math.fsum(self.seen(context).values())
        if not context:
            return backoff_mass / (len(self.seen(())) + 1)
        return backoff_mass / (
            1
            - math.fsum(
                self.probability(context[1:], token) for token in self.seen(context)
            )
        )


def generate_zipf_texts(seed, n_texts, vocab_size=500):
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(vocab_size)]
    weights = [(i + 1) ** -1.2 for i in range(vocab_size)]
    return [
        " ".join(rng.choices(words, weights, k=rng.randint(0, 30)))
        for _ in range(n_texts)
    ]


def test_total_discount_equals_singleton_count():
    counts_of_counts = [0, 10_000, 3000, 1500, 900, 600, 430]
    discounts = good_turing_discounts(counts_of_counts)
    assert 1 - discounts[1] / FIXED_POINT_SCALE == pytest.approx(
        (0.6 - 0.258) / (1 - 0.258), abs=1e-4
    )
    assert discounts[0] == discounts[6] == 0
    assert np.dot(discounts, counts_of_counts) / FIXED_POINT_SCALE == pytest.approx(
        10_000, rel=1e-4
    )
    assert not any(good_turing_discounts([0, 0, 5, 0, 0, 0, 9]))


def test_encoding_preserves_order_of_keys_wider_than_64_bits():
    wide_keys = [np.array([2**40, 5, 2**40, 5]), np.array([2**41, 7, 3, 7])]
    assert np.unique(katz._encode_keys(wide_keys), return_inverse=True)[1].tolist() == [
        2,
        0,
        1,
        0,
    ]


@pytest.mark.parametrize("order", [1, 2, 3])
def test_saved_model_matches_reference_and_is_normalised(
    spark, no_broadcast, tmp_path, order
):
    train_texts = [*generate_zipf_texts(1, 150), *["always together"] * 8, None, ""]
    reference = ReferenceKatz(train_texts, order)
    vocabulary = reference.followers[()]
    for context, _ in reference.contexts("always together w0 w1 never w0"):
        oov_mass = (len(vocabulary) + 1) * reference.probability(context, b"unknown")
        assert math.fsum(
            reference.probability(context, token) for token in vocabulary
        ) + oov_mass == pytest.approx(1, 1e-12)

    rows = [
        *enumerate(
            [*train_texts[:30], *generate_zipf_texts(2, 100, 900), "always W0 together"]
        ),
        *make_edge_case_documents(),
    ]
    with mock.patch.multiple(katz, BLOCK_BYTES=4000, BYTES_PER_PARTITION=6000):
        KatzModel.fit(
            with_clashing_columns(documents(spark, enumerate(train_texts))),
            order,
            str(tmp_path / "model"),
        )
        scores = KatzModel.load(spark, str(tmp_path / "model")).score(
            with_clashing_columns(documents(spark, rows))
        )
    assert_same_rows(scores, [(doc_id, *reference.row(text)) for doc_id, text in rows])


def test_hot_key_aggregation_and_lookups_are_spread_across_tasks(spark):
    counts = spark.range(5000).selectExpr(
        "0 part", "X'07' id", "X'02' count", "id sender"
    )
    requests = spark.range(5000).selectExpr("IF(id < 10, 1, 0) part", "id block")
    with mock.patch.object(katz, "PARCELS_PER_TASK", 50):
        partial_counts = katz._pre_aggregate(counts, 5000, ["id"], ["count"]).toArrow()
        salted_requests, replicas = katz._salt_hot_partitions(
            requests, spark.range(2).selectExpr("int(id) part", "id"), 5000, 1
        )
    assert len(partial_counts) <= 50 and unpack(partial_counts["count"]).sum() == 10_000
    requests_per_salt = Counter(row["copy"] for row in collect_dicts(salted_requests))
    assert requests_per_salt.total() == 5000 and max(requests_per_salt.values()) < 100
    assert Counter(row["id"] for row in collect_dicts(replicas)) == {0: 100, 1: 1}


def test_salting_hot_keys_preserves_scores(spark):
    train_texts = generate_zipf_texts(3, 120)
    texts = generate_zipf_texts(4, 120, 900)
    with mock.patch.multiple(katz, BLOCK_BYTES=4000, PARCELS_PER_TASK=4):
        scores = KatzModel.fit(documents(spark, enumerate(train_texts)), 3).score(
            documents(spark, enumerate(texts))
        )
    reference = ReferenceKatz(train_texts, 3)
    assert_same_rows(
        scores, [(doc_id, *reference.row(text)) for doc_id, text in enumerate(texts)]
    )


def test_empty_tables(spark):
    untrained = KatzModel.fit(documents(spark, []))
    assert collect_sorted_tuples(
        untrained.score(documents(spark, [(1, "two words")]))
    ) == [(1, 3, 0, 0.0, 0.0)]
    assert collect_dicts(untrained.score(documents(spark, []))) == []


def test_query_trains_on_80_percent_split_and_scores_all_documents(spark, small_dir):
    texts = {doc["doc_id"]: doc["text"] for doc in read_records(small_dir, "documents")}
    held_out = {doc_id: zlib.crc32(str(doc_id).encode()) % 5 == 1 for doc_id in texts}
    reference = ReferenceKatz(
        [text for doc_id, text in texts.items() if not held_out[doc_id]], 2
    )
    rows = {doc_id: reference.row(text) for doc_id, text in texts.items()}
    expected = [
        (i, held_out[i], *row[:2], reference.followers[()].total(), *row[2:])
        for i, row in rows.items()
    ]
    assert_same_rows(queries.language_model_scores(spark, small_dir), expected)

import math
import random
import re
import zlib
from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from atrium.llm import queries
from atrium.llm.language_id import SMOOTHING, LanguageModel, Vocabulary
from atrium.operators.frames import literal_frame
from tests.llm.corpus import (
    SYLLABLES,
    documents,
    preserves_clashing_columns,
    make_edge_case_documents,
    generate_text,
    with_clashing_columns,
)
from tests.support import collect_dicts, read_records, collect_sorted_tuples

VOCABULARY = Vocabulary([b" a", b"ab", b"ba", b"aba", b" abab", b"bb", "é".encode()])


def labelled(spark, rows):
    return literal_frame(spark, rows, "lang string, text string")


def enumerate_segmentations(word: bytes):
    if not word:
        yield []
    for piece_id, piece in enumerate(VOCABULARY.pieces):
        if word.startswith(piece):
            yield from (
                [piece_id, *rest]
                for rest in enumerate_segmentations(word[len(piece) :])
            )


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(3)
    rows = [
        (lang, generate_text(rng, 50, lang)) for lang in SYLLABLES for _ in range(60)
    ]
    return LanguageModel.fit(
        labelled(spark, [*rows, (None, "no label"), ("xx", None)]),
        texts_per_language=30,
    )


def make_random_model(n_languages: int) -> LanguageModel:
    piece_ids = np.arange(len(VOCABULARY.pieces))
    rng = np.random.default_rng(0)
    piece_counts = [
        (piece_ids, rng.exponential(size=len(piece_ids))) for _ in range(n_languages)
    ]
    return LanguageModel(
        VOCABULARY,
        list(map(str, range(n_languages))),
        rng.dirichlet(np.ones(n_languages)),
        piece_counts,
    )


def reference_log_probabilities(model: LanguageModel, text: str) -> np.ndarray:
    """Compute the text's log probability for each language with a byte-by-byte forward pass."""
    piece_log_probs = dict(
        zip(
            model.vocabulary.pieces,
            np.log(model.probabilities(model.uses)),
            strict=True,
        )
    )
    total = np.zeros(len(model.languages))
    for word in re.findall(rb"[a-z\x80-\xff]+", text.lower().encode()):
        word, forward = b" " + word, [0]
        for end in range(1, len(word) + 1):
            starts = (
                start
                for start in range(max(0, end - 5), end)
                if word[start:end] in piece_log_probs
            )
            forward.append(
                np.logaddexp.reduce(
                    [
                        forward[start] + piece_log_probs[word[start:end]]
                        for start in starts
                    ]
                )
            )
        total += forward[-1]
    return total


def test_forward_algorithm_sums_all_segmentations():
    model = make_random_model(2)
    words = ["a", "ababab", "bbbb", "éab", "zz", "abaababbaba"]
    probabilities = model.probabilities(model.uses)
    expected = [
        sum(
            probabilities[piece_ids].prod(axis=0)
            for piece_ids in enumerate_segmentations(f" {word}".encode())
        )
        for word in words
    ]
    assert np.allclose(
        model.log_probabilities(pa.array(words), model.uses),
        np.log(expected),
        rtol=1e-12,
    )


def test_predictions_match_reference_posteriors_including_long_words(spark):
    model = make_random_model(11)
    rng = random.Random(2)
    texts = ["".join(rng.choices("aaAbbé 7,", k=size)) + "b" for size in range(40)] + [
        "abaé" * 2000,
        "今天下雨" * 100,
    ]
    predictions = model.identify(documents(spark, enumerate(texts)))
    for doc_id, language, score in collect_sorted_tuples(
        predictions, "doc_id", "lang_pred", "score"
    ):
        log_joint = np.log(model.priors) + reference_log_probabilities(
            model, texts[doc_id]
        )
        assert language == model.languages[log_joint.argmax()]
        assert score == pytest.approx(
            math.exp(log_joint.max() - np.logaddexp.reduce(log_joint))
        )
    expected = [reference_log_probabilities(model, text) for text in texts[-2:]]
    assert np.allclose(
        model.log_probabilities(pa.array(texts[-2:]), model.uses), expected, rtol=1e-12
    )


def test_distinguishes_300_languages(spark):
    words = ["".join(letters) for letters in product("cdefghi", repeat=3)][:300]
    vocabulary = Vocabulary([f" {word}".encode() for word in words])
    examples = labelled(spark, [(word, f"{word} " * 9) for word in words])
    predictions = LanguageModel.fit(examples, vocabulary, iterations=1).identify(
        examples
    )
    assert predictions.filter("lang = lang_pred").count() == 300


def test_em_step_weights_piece_counts_by_posterior(spark):
    n_pieces = len(VOCABULARY.pieces)
    words = ["abab", "abab", "bbab", "é"]
    piece_counts = np.zeros(n_pieces)
    for word in words:
        segmentations = list(enumerate_segmentations(f" {word}".encode()))
        word_probability = sum(
            n_pieces ** -len(piece_ids) for piece_ids in segmentations
        )
        for piece_ids in segmentations:
            np.add.at(
                piece_counts, piece_ids, n_pieces ** -len(piece_ids) / word_probability
            )
    expected = (1 - SMOOTHING) * (piece_counts + 1 / n_pieces) / (
        piece_counts.sum() + 1
    ) + SMOOTHING / n_pieces
    fitted = LanguageModel.fit(
        labelled(spark, [("x", ", ".join(words).upper())]), VOCABULARY, iterations=1
    )
    assert np.allclose(fitted.probabilities(fitted.uses)[:, 0], expected, rtol=1e-9)
    assert math.isclose(fitted.probabilities(fitted.uses).sum(), 1)


def test_prediction_uses_full_text(spark, model):
    rng = random.Random(4)
    rows = [
        (1, f"{generate_text(rng, 2000, 'en')} {generate_text(rng, 9000, 'fr')}"),
        (2, generate_text(rng, 4, "de").upper()),
    ]
    assert model.languages == ["de", "en", "fr"]
    assert collect_sorted_tuples(
        model.identify(documents(spark, rows)), "doc_id", "lang_pred"
    ) == [(1, "fr"), (2, "de")]


def test_edge_case_documents_are_undetermined_only_without_letters(spark, model):
    rows = [*make_edge_case_documents(), (1, "😀 ½ …")]
    docs = with_clashing_columns(
        documents(spark, rows), "score", "lang_pred", "familiarity"
    )
    actual = collect_dicts(model.identify(docs))
    assert Counter((row["doc_id"], row["text"]) for row in actual) == Counter(rows)
    assert preserves_clashing_columns(actual)
    for row in actual:
        if any(character.isalpha() for character in row["text"] or ""):
            assert row["lang_pred"] in model.languages and 1 / 3 <= row["score"] <= 1
        else:
            assert (row["lang_pred"], row["score"], row["familiarity"]) == ("und", 0, 0)
    filtered_docs = model.keep_identified(docs)
    assert filtered_docs.dtypes == docs.dtypes
    assert filtered_docs.count() == sum(row["score"] >= 0.5 for row in actual)


def test_min_familiarity_filters_out_unseen_languages(spark, model):
    rng = random.Random(5)
    # Synthetic sentences in languages absent from the training data.
    unseen = [
        "Сегодня в городе идёт дождь, и все сидят дома.",
        "今天城里下雨，大家都待在家里。",
        "Tänään kaupungissa sataa.",
    ]
    known = [
        generate_text(rng, n_words, lang)
        for lang in SYLLABLES
        for n_words in (1, 3, 40, 3000)
    ]
    known.append(f"{generate_text(rng, 200)} {unseen[0]}")
    docs = documents(spark, enumerate([*known, *unseen, None]))
    assert {row["text"] for row in collect_dicts(model.keep_identified(docs, 0))} == {
        *known,
        *unseen,
    }
    assert {
        row["text"]
        for row in collect_dicts(model.keep_identified(docs, 0, min_familiarity=0.01))
    } == {*known}


def test_breaks_language_ties_alphabetically(spark):
    tied_model = LanguageModel.fit(
        labelled(spark, [("y", "abab"), ("x", "abab")]), VOCABULARY, iterations=1
    )
    assert collect_sorted_tuples(
        tied_model.identify(documents(spark, [(1, "ab")])), "lang_pred", "score"
    ) == [("x", 0.5)]


def test_empty_tables(spark, model):
    untrained = LanguageModel.fit(labelled(spark, []), VOCABULARY)
    assert collect_sorted_tuples(
        untrained.identify(documents(spark, [(1, "ab")])), "lang_pred", "score"
    ) == [("und", 0.0)]
    assert collect_dicts(model.identify(documents(spark, []))) == []


def test_held_out_documents_are_identified(spark, medium_dir):
    true_labels = {
        doc["doc_id"]: doc["lang"] for doc in read_records(medium_dir, "documents")
    }
    actual = collect_dicts(queries.document_languages(spark, medium_dir))
    held_out = [row for row in actual if row["held_out"]]
    assert len(actual) == len(true_labels)
    assert {row["doc_id"] for row in held_out} == {
        i for i in true_labels if zlib.crc32(str(i).encode()) % 3 == 1
    }
    assert (
        np.mean([row["lang_pred"] == true_labels[row["doc_id"]] for row in held_out])
        >= 0.97
    )

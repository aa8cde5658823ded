"""Language identification with unigram models over a public vocabulary, marginalised over all segmentations.

Each language assigns a probability to every token of a fixed byte-level vocabulary. A word's probability
is the sum over all its segmentations, computed with the forward algorithm, and a text's probability is
the product over its words. Token probabilities are estimated by expectation-maximisation (EM).

One trained language always ranks first, even for text in an unknown language. Each text is therefore also
scored against a uniform baseline model, which fits unknown languages better than the trained models do.

A word is a space followed by a lower-cased run of letters; digits and ASCII punctuation carry no language
signal. Sums are computed in log space, so words can be arbitrarily long, as in scripts without spaces.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_distinct,
    lit,
    make_valid_utf8,
    pmod,
    struct,
    xxhash64,
)

from atrium.llm.arrays import sizes_to_offsets, sizes_to_run_ids, ranges, runs
from atrium.llm.tasks import Batches, blocks, map_batches, make_text_udf
from atrium.llm.vocabularies import tokenizer_file
from atrium.llm.words import LETTERS, Words, flatten
from atrium.operators.frames import literal_frame
from atrium.scratch import materialize, scratch_scope, short_lived_shuffles

UNDETERMINED = "und"
DEFAULT_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
# Fraction of each language's probability mass spread uniformly, so that no word has zero probability.
SMOOTHING = 1e-3

_BLOCK_BYTES = 4 << 20
_BYTES_PER_LATTICE = 1 << 18
_LANGUAGES_PER_BATCH = 8
_PREDICTION_FIELDS = {"lang_pred": "string", "score": "double", "familiarity": "double"}

# Sparse (token ids, counts) for one language. Tokens with a zero count are omitted.
PieceCounts = tuple[np.ndarray, np.ndarray]
_EMPTY_PIECE_COUNTS: PieceCounts = np.empty(0, np.int32), np.empty(0)


class Vocabulary:
    """Byte-level tokens (pieces), stored reversed in a trie. Always includes all single-byte tokens."""

    def __init__(self, tokens: Sequence[bytes]):
        self.pieces = sorted({*tokens, *(bytes([byte]) for byte in range(256))} - {b""})
        self.sizes = np.array([len(token) for token in self.pieces], np.int32)
        suffixes = {
            token[::-1][:length]
            for token in self.pieces
            for length in range(len(token) + 1)
        }
        nodes = {
            suffix: node
            for node, suffix in enumerate(sorted(suffixes, key=lambda s: (len(s), s)))
        }
        # Edge i leads to node i + 1. This order keeps the edges sorted; the last entry is a binary search sentinel.
        self._edges = np.array(
            [
                *(nodes[suffix[:-1]] * 256 + suffix[-1] for suffix in nodes if suffix),
                2**62,
            ]
        )
        token_ids = {
            token[::-1]: token_id for token_id, token in enumerate(self.pieces)
        }
        matches = {b"": []}
        for suffix in filter(None, nodes):
            matches[suffix] = matches[suffix[:-1]] + (
                [token_ids[suffix]] if suffix in token_ids else []
            )
        self._passed = np.array(
            [token_id for ids in matches.values() for token_id in ids], np.int32
        )
        self._offsets = sizes_to_offsets([len(ids) for ids in matches.values()])

    @classmethod
    def read(cls, path: str | Path) -> Vocabulary:
        """Load a vocabulary from a tiktoken file, where each line starts with a Base64-encoded token."""
        return cls(
            [
                base64.b64decode(line.split()[0])
                for line in Path(path).read_bytes().splitlines()
                if line
            ]
        )

    def ending_at(
        self, data: np.ndarray, ends: np.ndarray, max_lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened ids and per-end counts of tokens up to ``max_lengths`` bytes ending at ``data[end]``."""
        nodes = data[ends].astype(np.int64) + 1
        rows = np.arange(len(ends))
        length = 1
        while len(rows := rows[max_lengths[rows] > length]):
            edge_keys = nodes[rows] * 256 + data[ends[rows] - length]
            edges = np.searchsorted(self._edges, edge_keys)
            found = self._edges[edges] == edge_keys
            rows, length = rows[found], length + 1
            nodes[rows] = edges[found] + 1
        counts = np.diff(self._offsets)[nodes]
        return self._passed[ranges(self._offsets[nodes], counts)], counts


class _Lattice:
    """Segmentation lattice for a batch of words, which must be sorted by descending length.

    Each state is a word prefix, and each token is an edge to a longer prefix. States are ordered by prefix length,
    so each step advances all words by one byte using contiguous slices of the states and edges.
    """

    def __init__(self, vocabulary: Vocabulary, words: pa.Array):
        data, offsets = flatten(pc.binary_replace_slice(words, 0, 0, b" "))
        word_lengths = np.diff(offsets)
        layer_sizes = np.cumsum(np.bincount(word_lengths)[::-1])[::-1]
        self._layers = sizes_to_offsets(layer_sizes)
        self._whole = self._layers[word_lengths] + np.arange(len(words))

        lengths = sizes_to_run_ids(layer_sizes[1:]) + 1
        rows = ranges(0, layer_sizes[1:])
        self._pieces, counts = vocabulary.ending_at(
            np.frombuffer(data, np.uint8), offsets[rows] + lengths - 1, lengths
        )
        self._sources = self._layers[
            lengths.repeat(counts) - vocabulary.sizes[self._pieces]
        ] + rows.repeat(counts)
        self._first_edges = sizes_to_offsets(
            np.append(np.zeros_like(word_lengths), counts)
        )

    def log_sums(self, log_weights: np.ndarray) -> np.ndarray:
        """Return the log of the total weight of all segmentations, for each word and model."""
        return self._forward(log_weights)[self._whole]

    def expected_uses(
        self, log_weights: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Compute expected token counts under a single model with the forward-backward algorithm."""
        alpha = self._forward(log_weights)
        targets = sizes_to_run_ids(np.diff(self._first_edges))
        flows = np.exp(
            alpha[self._sources] + log_weights[self._pieces] - alpha[targets]
        )
        visits = np.zeros_like(alpha)
        visits[self._whole] = word_counts
        for end, start in pairwise(self._first_edges[self._layers[:0:-1]]):
            flows[start:end] *= visits[targets[start:end]]
            visits[self._sources[start:end]] += flows[start:end]
        return np.bincount(self._pieces, flows, len(log_weights))

    def _forward(self, log_weights: np.ndarray) -> np.ndarray:
        alpha = np.zeros((self._layers[-1], *log_weights.shape[1:]))
        for start, end in pairwise(self._layers[1:]):
            edges = slice(self._first_edges[start], self._first_edges[end])
            edge_scores = alpha.take(self._sources[edges], axis=0) + log_weights.take(
                self._pieces[edges], axis=0
            )
            np.logaddexp.reduceat(
                edge_scores,
                self._first_edges[start:end] - edges.start,
                out=alpha[start:end],
            )
        return alpha


@dataclass(frozen=True)
class LanguageModel:
    """Per-language unigram models, stored sparsely and scored in batches to scale to many languages."""

    vocabulary: Vocabulary
    languages: list[str]
    priors: np.ndarray
    uses: list[PieceCounts]

    @classmethod
    def fit(
        cls,
        labelled_docs: DataFrame,
        vocabulary: Vocabulary | None = None,
        texts_per_language: int = 2000,
        iterations: int = 3,
    ) -> LanguageModel:
        """Train on the ``text`` and ``lang`` columns, ignoring rows where either is null.

        Texts are deduplicated within each language. Languages with more than ``texts_per_language`` texts
        are downsampled by hash to roughly that many whole texts. With no labelled text, the model
        has no languages and predicts every text as undetermined.
        """
        spark = labelled_docs.sparkSession
        vocabulary = vocabulary or Vocabulary.read(tokenizer_file(DEFAULT_VOCABULARY))
        examples = labelled_docs.select("lang", "text").dropna()
        counts_df = examples.groupBy("lang").agg(count_distinct(xxhash64("text")))
        text_counts = dict(sorted(counts_df.collect()))
        priors = np.array(list(text_counts.values())) / max(
            1, sum(text_counts.values())
        )
        model = cls(
            vocabulary,
            list(text_counts),
            priors,
            [_EMPTY_PIECE_COUNTS] * len(text_counts),
        )
        if not text_counts:
            return model

        rates = [
            (lang, lang_id, texts_per_language / n)
            for lang_id, (lang, n) in enumerate(text_counts.items())
        ]
        with_rates = examples.join(
            literal_frame(spark, rates, "lang string, number int, rate double"), "lang"
        )
        sampled = with_rates.filter(
            pmod(xxhash64("text"), lit(2**40)) < col("rate") * 2**40
        )
        training_texts = sampled.select(
            "number", make_valid_utf8("text").alias("text")
        ).distinct()
        with scratch_scope(spark), short_lived_shuffles(spark):
            partial_counts = map_batches(
                training_texts, _count_words, "number int, word binary, n long"
            )
            totals = partial_counts.groupBy("number", "word").agg(F.sum("n").alias("n"))
            words = materialize(totals.sortWithinPartitions("number"), "words")
            for _ in range(iterations):
                model = model._improved(words)
        return model

    def identify(self, docs: DataFrame) -> DataFrame:
        """Add the most likely language of the whole ``text`` (``lang_pred``) and its posterior probability (``score``).

        Also adds ``familiarity``, the probability that the text is in any trained language, assuming even prior odds.
        Null texts and texts without letters get ``und`` and 0 for both scores. Ties go to the language that sorts
        first. Reads only ``text``, preserves all rows, and overwrites existing columns with these three names.
        Memory use is about 20 times the text size, and a few hundred times the size of its longest run of letters.
        """
        model_bc = docs.sparkSession.sparkContext.broadcast(self)
        schema = ", ".join(map(" ".join, _PREDICTION_FIELDS.items()))
        predict = make_text_udf(
            docs.sparkSession,
            lambda texts: model_bc.value.predict(texts),
            schema,
            _BLOCK_BYTES,
        )
        inputs = docs.drop(*_PREDICTION_FIELDS)
        predictions = inputs.select(
            struct("*").alias("row"), predict(col("text")).alias("prediction")
        )
        return predictions.select("row.*", "prediction.*")

    def keep_identified(
        self, docs: DataFrame, min_score: float = 0.5, min_familiarity: float = 0.0
    ) -> DataFrame:
        """Return the original rows that have an identified language and meet both thresholds."""
        identified = self.identify(docs.select("text", struct("*").alias("doc")))
        is_confident = (col("score") >= min_score) & (
            col("familiarity") >= min_familiarity
        )
        return identified.filter(
            (col("lang_pred") != UNDETERMINED) & is_confident
        ).select("doc.*")

    def probabilities(self, token_counts: Sequence[PieceCounts]) -> np.ndarray:
        """Return smoothed token-by-language probabilities, with one pseudocount spread uniformly over the tokens."""
        n_tokens = len(self.vocabulary.pieces)
        counts = np.column_stack(
            [
                np.bincount(token_ids, weights, n_tokens)
                for token_ids, weights in token_counts
            ]
        )
        return (1 - SMOOTHING) * (counts + 1 / n_tokens) / (
            counts.sum(axis=0) + 1
        ) + SMOOTHING / n_tokens

    def log_probabilities(
        self, texts: pa.Array, token_counts: Sequence[PieceCounts]
    ) -> np.ndarray:
        """Return natural log-likelihoods, with one row per text and one column per language in ``token_counts``."""
        words = _tokenize_words(texts)
        result = np.empty((len(texts), len(token_counts)))
        unique_words, word_ids = words.distinct()
        lattices = list(self._lattices(unique_words))
        text_ids = sizes_to_run_ids(words.counts)
        for start in range(0, len(token_counts), _LANGUAGES_PER_BATCH):
            log_weights = np.log(
                self.probabilities(token_counts[start : start + _LANGUAGES_PER_BATCH])
            )
            word_log_probs = np.empty((len(unique_words), log_weights.shape[1]))
            for rows, lattice in lattices:
                word_log_probs[rows] = lattice.log_sums(log_weights)
            for lang_id, log_probs in enumerate(word_log_probs.T, start):
                result[:, lang_id] = np.bincount(
                    text_ids, log_probs[word_ids], len(texts)
                )
        return result

    def predict(self, texts: pa.Array) -> pa.StructArray:
        lang_ids, (score, familiarity) = np.full(
            len(texts), len(self.languages)
        ), np.zeros((2, len(texts)))
        if self.languages:
            log_likelihoods = self.log_probabilities(
                texts, [*self.uses, _EMPTY_PIECE_COUNTS]
            )
            log_joint = np.log(self.priors) + log_likelihoods[:, :-1]
            log_baseline = log_likelihoods[:, -1]
            has_letter = (
                pc.match_substring_regex(texts, r"\p{L}")
                .fill_null(False)
                .to_numpy(zero_copy_only=False)
            )
            lang_ids = np.where(has_letter, log_joint.argmax(axis=1), lang_ids)
            score = has_letter / np.exp(
                log_joint - log_joint.max(axis=1, keepdims=True)
            ).sum(axis=1)
            log_marginal = np.logaddexp.reduce(log_joint, axis=1)
            familiarity = has_letter * np.exp(
                log_marginal - np.logaddexp(log_marginal, log_baseline)
            )
        labels = pa.array([*self.languages, UNDETERMINED]).take(lang_ids)
        return pa.StructArray.from_arrays(
            [labels, pa.array(score), pa.array(familiarity)], list(_PREDICTION_FIELDS)
        )

    def _lattices(self, words: pa.Array) -> Iterator[tuple[np.ndarray, _Lattice]]:
        word_lengths = pc.binary_length(words).to_numpy()
        longest_first = np.argsort(-word_lengths, kind="stable")
        for chunk in runs(
            sizes_to_offsets(word_lengths[longest_first])[:-1] // _BYTES_PER_LATTICE
        ):
            yield longest_first[chunk], _Lattice(
                self.vocabulary, words.take(longest_first[chunk])
            )

    def _improved(self, words: DataFrame) -> LanguageModel:
        """Run one EM iteration. Collects one row per language to the driver, each bounded by the vocabulary size."""
        model_bc = words.sparkSession.sparkContext.broadcast(self)
        expected = map_batches(
            words,
            partial(_compute_expected_counts, model_bc),
            "number long, piece int, uses double",
        )
        totals = expected.groupBy("number", "piece").agg(F.sum("uses").alias("uses"))
        counts_by_lang = (
            totals.groupBy("number")
            .agg(collect_list(struct("piece", "uses")))
            .toArrow()
        )
        model_bc.unpersist()
        token_counts = [_EMPTY_PIECE_COUNTS] * len(self.languages)
        for lang_id, entries in zip(*counts_by_lang.columns, strict=True):
            token_counts[lang_id.as_py()] = tuple(
                column.to_numpy() for column in entries.values.flatten()
            )
        return replace(self, uses=token_counts)


def _tokenize_words(texts: pa.Array) -> Words:
    return Words.of(pc.utf8_lower(texts), LETTERS)


def _split_by_language(batches: Batches) -> Iterator[tuple[int, pa.RecordBatch]]:
    for batch in batches:
        for lang_id in pc.unique(batch["number"]).to_pylist():
            yield lang_id, batch.filter(pc.equal(batch["number"], lang_id))


def _count_words(batches: Batches) -> Batches:
    for lang_id, block in _split_by_language(blocks(batches, _BLOCK_BYTES)):
        unique_words, word_ids = _tokenize_words(block["text"]).distinct()
        lang_ids = np.full(len(unique_words), lang_id, np.int32)
        yield pa.record_batch(
            {"number": lang_ids, "word": unique_words, "n": np.bincount(word_ids)}
        )


def _compute_expected_counts(shared: Broadcast, batches: Batches) -> Batches:
    model: LanguageModel = shared.value
    for lang_id, batch in _split_by_language(batches):
        log_weights, counts = (
            np.log(model.probabilities([model.uses[lang_id]]))[:, 0],
            batch["n"].to_numpy(),
        )
        expected = sum(
            lattice.expected_uses(log_weights, counts[rows])
            for rows, lattice in model._lattices(batch["word"])
        )
        tokens = np.flatnonzero(expected).astype(np.int32)
        yield pa.record_batch(
            {
                "number": np.full(len(tokens), lang_id),
                "piece": tokens,
                "uses": expected[tokens],
            }
        )

"""Word-level language identification with a linear-chain conditional random field (CRF).

A word's features are its prefixes and suffixes, its character bigrams and trigrams, the word itself, and the
languages whose lexicons contain it. Learned transition weights link neighbouring words, so ambiguous words
are resolved from context while real code-switching is still detected.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tapledger.llm.arrays import (
    RollingHash,
    find_sorted_indices,
    to_list_array,
    mix64,
    run_indices,
    ranges,
)
from tapledger.llm.chain import forward_backward
from tapledger.llm.frames import (
    bounded_sample,
    chunk_ranges,
    map_text_chunks,
    with_struct_fields,
)
from tapledger.llm.words import Words, letters

UNDETERMINED = "und"

_PREDICTION_SCHEMA = "lang_pred string, score double, lang_spans array<struct<start: bigint, end: bigint, lang: string>>"
_FEATURE_BITS = 18
_AFFIX_LENGTHS = (1, 3, 4)
_GRAM_LENGTHS = (2, 3)
_LEXICON_MIN_COUNT = 3
_LEARNING_RATE = 0.15
_PASSAGES_PER_STEP = 400
_PASSAGES_PER_TEXT = 2
_MEAN_PASSAGE_WORDS = 10


class LanguageModel:
    """CRF feature and transition weights. An extra final state separates texts and emits no word."""

    def __init__(
        self, languages: Sequence[str], lexicons: Sequence[np.ndarray]
    ) -> None:
        self.languages = list(languages)
        self.weights = np.zeros((len(languages), 2**_FEATURE_BITS), np.float32)
        self.transitions = np.zeros((len(languages) + 1, len(languages) + 1))
        self._listed = np.unique(np.concatenate([np.empty(0, np.uint64), *lexicons]))
        # Each word gets a hash of its set of languages; the last entry is for out-of-vocabulary words.
        self._listings = np.zeros(len(self._listed) + 1, np.uint64)
        for language_hash, lexicon in zip(mix64(np.arange(len(lexicons))), lexicons):
            self._listings[find_sorted_indices(self._listed, lexicon)] += language_hash

    def label(self, texts: list[str]) -> tuple[list[str], np.ndarray, pa.Array | list]:
        """Return each text's most likely language, that language's expected share of words, and the language spans."""
        if not self.languages:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts)), [[]] * len(texts)
        words = Words(
            [text if any(map(str.isalpha, text)) else "" for text in texts], letters
        )
        unique_idx, vocab_ids = words.distinct()
        scores = self._scores(*self._features(words, unique_idx), len(unique_idx))
        text_ids = run_indices(words.counts)
        marginals, _ = self._marginals(scores, vocab_ids, text_ids)
        shares = np.array(
            [np.bincount(text_ids, row, len(texts)) for row in marginals]
        ) / np.maximum(words.counts, 1)
        predictions = [
            self.languages[best] if count else UNDETERMINED
            for best, count in zip(shares.argmax(0), words.counts)
        ]
        return (
            predictions,
            shares.max(0).clip(0, 1).round(9),
            self._spans(words, text_ids, marginals.argmax(0)),
        )

    def gradients(
        self, words: Words, text_ids: np.ndarray, targets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute the feature and transition gradients (observed minus expected counts) for labelled words."""
        unique_idx, vocab_ids = words.distinct()
        word_ids, feature_ids = self._features(words, unique_idx)
        marginals, expected = self._marginals(
            self._scores(word_ids, feature_ids, len(unique_idx)), vocab_ids, text_ids
        )
        errors = (
            np.bincount(vocab_ids, (targets == state) - row, len(unique_idx))
            for state, row in enumerate(marginals)
        )
        feature_gradients = np.array(
            [
                np.bincount(feature_ids, error[word_ids], 2**_FEATURE_BITS)
                for error in errors
            ]
        )
        positions, length = _get_chain_positions(text_ids)
        states = np.full(length, len(self.languages))
        states[positions] = targets
        observed = np.zeros_like(expected)
        np.add.at(observed, (states[:-1], states[1:]), 1)
        return feature_gradients, observed - expected

    def _features(
        self, words: Words, unique_idx: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Extract hashed features as parallel arrays of word ids (positions in ``unique_idx``) and feature ids."""
        starts = words.starts[unique_idx]
        ends = words.ends[unique_idx]
        hashes = words.hashes[unique_idx]
        word_ids = np.arange(len(unique_idx))
        hasher = RollingHash(words.codes)
        feature_groups = [
            (word_ids, hashes),
            (word_ids, self._listings[find_sorted_indices(self._listed, hashes)]),
        ]
        for length in _AFFIX_LENGTHS:
            widths = np.minimum(length, ends - starts)
            feature_groups += [
                (word_ids, hasher.windows(starts, widths)),
                (word_ids, hasher.windows(ends - widths, widths)),
            ]
        for length in _GRAM_LENGTHS:
            # Character n-grams include the separator on either side of the word.
            counts = ends - starts + 3 - length
            feature_groups.append(
                (
                    run_indices(counts),
                    hasher.windows(ranges(starts - 1, counts), length),
                )
            )
        salts = mix64(np.arange(len(feature_groups)))
        feature_hashes = mix64(
            np.concatenate(
                [values ^ salt for (_, values), salt in zip(feature_groups, salts)]
            )
        )
        feature_ids = (feature_hashes >> np.uint64(64 - _FEATURE_BITS)).view(np.int64)
        return np.concatenate([ids for ids, _ in feature_groups]), feature_ids

    def _scores(
        self, word_ids: np.ndarray, feature_ids: np.ndarray, vocab_size: int
    ) -> np.ndarray:
        return np.array(
            [
                np.bincount(word_ids, row.take(feature_ids), vocab_size)
                for row in self.weights
            ]
        )

    def _marginals(
        self, scores: np.ndarray, vocab_ids: np.ndarray, text_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute each word's marginal language probabilities and the expected transition counts."""
        positions, length = _get_chain_positions(text_ids)
        potentials = np.pad(np.exp(scores - scores.max(0)), (0, 1))
        potentials[-1, -1] = 1
        chain = np.full(length, -1)
        chain[positions] = vocab_ids
        emissions = potentials.take(chain, axis=1)
        transitions = np.exp(self.transitions)
        forward, backward = forward_backward(emissions, transitions)
        weighted_forward = forward * emissions
        weighted_backward = backward * emissions
        normalizers = (
            transitions.T @ weighted_forward[:, :-1] * weighted_backward[:, 1:]
        ).sum(0)
        joint = (weighted_forward * backward)[:-1].take(positions, axis=1)
        return joint / joint.sum(0), transitions * (
            weighted_forward[:, :-1] / normalizers @ weighted_backward[:, 1:].T
        )

    def _spans(
        self, words: Words, text_ids: np.ndarray, lang_ids: np.ndarray
    ) -> pa.Array:
        span_keys = text_ids * len(self.languages) + lang_ids
        first = np.flatnonzero(np.diff(span_keys, prepend=-1))
        last = np.flatnonzero(np.diff(span_keys, append=-1))
        offsets = words.origins[text_ids[first]]
        fields = [
            words.starts[first] - offsets,
            words.ends[last] - offsets,
            pa.array(self.languages).take(lang_ids[first]),
        ]
        spans = pa.StructArray.from_arrays(fields, ["start", "end", "lang"])
        return to_list_array(spans, np.searchsorted(first, words.bounds))


def fit_language_model(
    labelled: DataFrame, *, texts_per_language: int = 500, steps: int = 60
) -> LanguageModel:
    """Train on the ``text`` and ``lang`` columns, sampling about ``texts_per_language`` rows per language.

    The labelled texts are monolingual, so each step concatenates passages into synthetic code-switched texts
    and maximizes their conditional likelihood with AdaGrad. Rows with a null ``lang`` or no letters are ignored,
    and duplicate rows count once. If no rows are usable, the model labels every text as undetermined.
    """
    training_df = labelled.select(
        col("text").cast("string"), col("lang").cast("string")
    )
    texts_by_language: dict[str, list[str]] = {}
    for text, language in bounded_sample(
        training_df, "lang", "text", texts_per_language
    ).collect():
        if any(map(str.isalpha, text or "")):
            texts_by_language.setdefault(language, []).append(text)
    languages = sorted(texts_by_language)
    samples = [texts_by_language[language] for language in languages]
    model = LanguageModel(languages, [_build_lexicon(texts) for texts in samples])

    rng = np.random.default_rng(0)
    parameters = model.weights, model.transitions
    grad_sq_sums = [np.ones_like(param) for param in parameters]
    for _ in range(steps if languages else 0):
        lang_ids = rng.integers(len(languages), size=_PASSAGES_PER_STEP)
        words = Words(
            [_sample_passage(samples[lang_id], rng) for lang_id in lang_ids], letters
        )
        passage_ids = run_indices(words.counts)
        gradients = model.gradients(
            words, passage_ids // _PASSAGES_PER_TEXT, lang_ids[passage_ids]
        )
        for param, grad_sq_sum, gradient in zip(parameters, grad_sq_sums, gradients):
            grad_sq_sum += gradient**2
            param += _LEARNING_RATE * gradient / np.sqrt(grad_sq_sum)
    return model


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``lang_spans`` columns, based only on each row's full ``text``.

    ``lang_pred`` is the language with the largest expected share of words, with ties broken alphabetically, and
    ``score`` is that share. ``lang_spans`` lists single-language spans as end-exclusive code point offsets.
    A text that is null or has no letters gets ``und``, a score of 0 and no spans. All rows are preserved, including
    duplicates, and existing columns with these names are overwritten. Does not shuffle.
    """
    return with_struct_fields(docs, map_text_chunks(model.label, _PREDICTION_SCHEMA))


def _get_chain_positions(text_ids: np.ndarray) -> tuple[np.ndarray, int]:
    """Return each word's position in a chain with separators around every text, and the chain length."""
    positions = np.arange(len(text_ids)) + text_ids + 1
    return positions, int(positions.max(initial=0)) + 2


def _build_lexicon(texts: list[str]) -> np.ndarray:
    hashes = [
        Words(texts[chunk], letters).hashes
        for chunk in chunk_ranges([len(text) for text in texts])
    ]
    unique_hashes, counts = np.unique(np.concatenate(hashes), return_counts=True)
    return unique_hashes[counts >= _LEXICON_MIN_COUNT]


def _sample_passage(texts: list[str], rng: np.random.Generator) -> str:
    words = texts[rng.integers(len(texts))].split()
    start = rng.integers(len(words))
    return " ".join(words[start : start + rng.geometric(1 / _MEAN_PASSAGE_WORDS)])

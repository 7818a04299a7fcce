"""Toxicity scoring by k-nearest neighbours over labelled examples, using exact TF-IDF cosine similarity.

Abuse is usually a few words in a long text, so similarity over all words would measure topic instead. The vocabulary
is therefore limited to words and stems selected by a likelihood-ratio test against the labels, plus a single
out-of-vocabulary (OOV) term. Each vector encodes which discriminative terms a text contains and their density.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    inline,
    least,
    lit,
    log,
    when,
    zeroifnull,
)

from tapledger.functions.ordering import first_per_group
from tapledger.llm.arrays import (
    find_sorted_indices,
    to_list_array,
    mix64,
    run_indices,
    ranges,
    prefix_sums,
)
from tapledger.llm.block_max import BlockMaxIndex
from tapledger.llm.frames import (
    bounded_sample,
    map_text_chunks,
    stored,
    iter_text_chunks,
    with_struct_fields,
)
from tapledger.llm.words import Words, letters_and_digits

_SCORE_SCHEMA = "score double, evidence array<struct<doc_id: bigint, similarity: double, toxic: double>>"
_STEM_LENGTHS = (4, 5, 6, 7)
_OTHER_WORDS_WEIGHT = 0.7

# A discriminative term needs a minimum toxic-to-clean rate ratio and a minimum G statistic. The G threshold
# scales with the log of the example count, since larger samples have more terms that could pass by chance.
_MIN_RATE_RATIO = 8
_G_PER_LOG_EXAMPLE = 2.6

# Maximum number of distinct word forms that one example contributes to a stem's count.
_MAX_FORMS = 4

_MIN_DISTANCE = 0.01
_MAX_EVIDENCE_EXAMPLES = 3


class Vocabulary:
    """Assigns ids to discriminative terms in hash order. The last id is reserved for OOV words."""

    def __init__(self, hashes: np.ndarray) -> None:
        self._hashes = np.sort(hashes.view(np.uint64))
        self.size = len(hashes) + 1

    def count(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return term frequencies in CSR layout: term ids, counts and per-text offsets."""
        words = Words(texts, letters_and_digits)
        (word_indices, inverse), text_indices = words.distinct(), run_indices(
            words.counts
        )
        term_lookup = np.full((len(_STEM_LENGTHS) + 1, len(word_indices)), -1)
        for row, (positions, hashes) in zip(
            term_lookup, _iter_term_hashes(words, word_indices)
        ):
            row[positions] = find_sorted_indices(self._hashes, hashes)
        matched_indices = np.flatnonzero((term_lookup >= 0).any(0)[inverse])
        terms = term_lookup[:, inverse[matched_indices]]
        text_term_keys, counts = np.unique(
            (text_indices[matched_indices] * self.size + terms)[terms >= 0],
            return_counts=True,
        )
        # Add one to the OOV count so empty texts get the same vector as texts with no discriminative terms.
        oov_counts = (
            words.counts
            - np.bincount(text_indices[matched_indices], minlength=len(texts))
            + 1
        )
        ends = np.searchsorted(text_term_keys, (np.arange(len(texts)) + 1) * self.size)
        offsets = np.r_[0, ends + np.arange(len(texts)) + 1]
        return (
            np.insert(text_term_keys % self.size, ends, self.size - 1),
            np.insert(counts, ends, oov_counts),
            offsets,
        )


class ToxicityModel:
    """A k-NN index of labelled vectors. Examples with identical vectors share one entry with their mean label."""

    def __init__(
        self,
        vocabulary: Vocabulary,
        idf: np.ndarray,
        examples: pa.Table,
        neighbours: int,
    ) -> None:
        self._vocabulary = vocabulary
        self._idf = idf
        self._neighbours = neighbours
        examples_by_vector: dict[tuple, list[dict]] = {}
        for example in examples.to_pylist():
            weights = self._weights(
                np.array(example["terms"]), np.array(example["counts"])
            ).round(12)
            examples_by_vector.setdefault(
                (tuple(example["terms"]), tuple(weights.tolist())), []
            ).append(example)
        # Sorting puts similar vectors in the same block, which keeps the block-max bounds tight.
        vectors = sorted(examples_by_vector)
        terms, weights = (
            np.array([value for vector in vectors for value in vector[part]])
            for part in (0, 1)
        )
        entries = run_indices(np.array([len(vector[0]) for vector in vectors], int))
        self._index = BlockMaxIndex(
            entries, terms.astype(int), weights, vocabulary.size
        )
        self._ids = np.array(
            [
                min(example["doc_id"] for example in examples_by_vector[vector])
                for vector in vectors
            ],
            np.int64,
        )
        labels = [
            [example["toxic"] for example in examples_by_vector[vector]]
            for vector in vectors
        ]
        self._toxic = np.array([np.mean(entry_labels) for entry_labels in labels])
        self._curve = _fit_platt_scaling(
            np.array(list(self._left_out_votes(vectors, labels))).reshape(-1, 3)
        )

    def score(self, texts: list[str]) -> tuple[np.ndarray, pa.Array]:
        """Return the calibrated score and nearest examples for each text."""
        terms, counts, offsets = self._vocabulary.count(texts)
        # Texts with no discriminative terms share the same vector, so search for it only once.
        sizes = np.diff(offsets)
        _, query_indices, inverse = np.unique(
            np.where(sizes > 1, offsets[1:], 0), return_index=True, return_inverse=True
        )
        votes, nearest, similarities = [], [], []
        for span in map(slice, offsets[query_indices], offsets[query_indices + 1]):
            entries, cosines = self._index.search(
                terms[span], self._weights(terms[span], counts[span]), self._neighbours
            )
            votes.append(_distance_weighted_vote(cosines, self._toxic[entries]))
            nearest.append(entries[:_MAX_EVIDENCE_EXAMPLES])
            similarities.append(cosines[:_MAX_EVIDENCE_EXAMPLES])
        lengths = np.array([len(entries) for entries in nearest])
        evidence_indices = ranges(prefix_sums(lengths)[inverse], lengths[inverse])
        entries, cosines = np.concatenate(nearest)[evidence_indices], np.concatenate(
            similarities
        )[evidence_indices].clip(0, 1).round(9)
        fields = [self._ids[entries], cosines, self._toxic[entries]]
        evidence = pa.StructArray.from_arrays(fields, ["doc_id", "similarity", "toxic"])
        return _calibrate_votes(self._curve, np.array(votes))[inverse].round(
            9
        ), to_list_array(evidence, prefix_sums(lengths[inverse]))

    def _weights(self, terms: np.ndarray, counts: np.ndarray) -> np.ndarray:
        weights = np.sqrt(counts) * self._idf[terms]
        return weights / math.sqrt(weights @ weights)

    def _left_out_votes(
        self, vectors: list[tuple], labels: list[list[int]]
    ) -> Iterator[tuple[float, int, int]]:
        """Yield the leave-one-out vote, label and example count for each distinct vector and label."""
        for entry_id, ((terms, weights), entry_labels) in enumerate(
            zip(vectors, labels)
        ):
            entries, cosines = self._index.search(
                np.array(terms), np.array(weights), self._neighbours + 1
            )
            neighbour_indices = np.flatnonzero(
                (entries != entry_id) | (len(entry_labels) > 1)
            )[: self._neighbours]
            for label in sorted(set(entry_labels)):
                mean_labels = np.where(
                    entries == entry_id,
                    (sum(entry_labels) - label) / max(len(entry_labels) - 1, 1),
                    self._toxic[entries],
                )
                yield _distance_weighted_vote(
                    cosines[neighbour_indices], mean_labels[neighbour_indices]
                ), label, entry_labels.count(label)


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    examples_per_label: int = 2_500,
    neighbours: int = 10,
) -> ToxicityModel:
    """Fit a model on a stratified sample of about ``examples_per_label`` documents per class.

    ``docs`` has ``doc_id`` and ``text``; inverse document frequencies are computed over all its rows.
    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1). Labels with nulls or no matching document are ignored, and
    examples are deduplicated. Scores are calibrated on leave-one-out votes. The vocabulary includes every
    discriminative term in the sample. With no examples, every text scores near 0 and has no evidence.
    """
    valid_labels = labels.select(
        col("doc_id").cast("long"), col("toxic").cast("boolean").cast("int")
    ).dropna()
    sample = broadcast(
        bounded_sample(valid_labels, "toxic", "doc_id", examples_per_label)
    )
    examples = stored(
        docs.select("doc_id", "text").join(sample, "doc_id").distinct(), "examples"
    )
    vocabulary = Vocabulary(_select_discriminative_terms(examples))

    def vectorize(texts: list[str]) -> list[pa.Array]:
        terms, counts, offsets = vocabulary.count(texts)
        return [to_list_array(terms, offsets), to_list_array(counts, offsets)]

    term_counts = with_struct_fields(
        examples,
        map_text_chunks(vectorize, "terms array<bigint>, counts array<bigint>"),
    ).drop("text")
    return ToxicityModel(
        vocabulary, _compute_idf(docs, vocabulary), term_counts.toArrow(), neighbours
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score`` (0 to 1) and ``evidence`` columns, computed only from each row's full ``text``.

    Neighbours are weighted by inverse squared cosine distance; ties at the cutoff are broken by the examples'
    terms. ``evidence`` lists the three nearest. Null or empty text scores the same as text with no discriminative
    terms. All rows are preserved, including duplicates, and existing columns with either name are overwritten.
    The model is sent to every task and its size is bounded by the sample; the documents are not shuffled.
    """
    return with_struct_fields(docs, map_text_chunks(model.score, _SCORE_SCHEMA))


def _iter_term_hashes(
    words: Words, word_indices: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield positions in ``word_indices`` and their term hashes, for whole words and then for each stem length."""
    yield np.arange(len(word_indices)), words.hashes[word_indices]
    word_lengths = (words.ends - words.starts)[word_indices]
    for stem_length in _STEM_LENGTHS:
        positions = np.flatnonzero(word_lengths >= stem_length)
        yield positions, words.stems(word_indices[positions], stem_length)


def _select_discriminative_terms(examples: DataFrame) -> np.ndarray:
    """Return the hashes of terms significantly associated with toxicity and found in multiple toxic examples."""

    def extract_features(texts: list[str]) -> list:
        words = Words(texts, letters_and_digits)
        text_indices = run_indices(words.counts)
        word_indices = np.sort(
            np.unique(words.hashes + mix64(text_indices), return_index=True)[1]
        )
        positions, hashes = map(
            np.concatenate, zip(*_iter_term_hashes(words, word_indices))
        )
        term_text_indices = text_indices[word_indices[positions]]
        _, first_indices, form_counts = np.unique(
            hashes + mix64(term_text_indices), return_index=True, return_counts=True
        )
        order = np.argsort(term_text_indices[first_indices], kind="stable")
        terms = pa.StructArray.from_arrays(
            [hashes[first_indices[order]].view(np.int64), form_counts[order]],
            ["term", "forms"],
        )
        term_offsets = prefix_sums(
            np.bincount(term_text_indices[first_indices], minlength=len(texts))
        )
        shingles, shingle_offsets = words.shingles(3, keep_short=True)
        fingerprints = [
            text_shingles.min(initial=2**63 - 1)
            for text_shingles in np.split(
                shingles.view(np.int64), shingle_offsets[1:-1]
            )
        ]
        return [
            fingerprints,
            np.bincount(text_indices[word_indices], minlength=len(texts)),
            to_list_array(terms, term_offsets),
        ]

    # Near duplicates usually share a MinHash. Deduplicate on it so their incidental words don't look discriminative.
    schema = "fingerprint bigint, words bigint, terms array<struct<term: bigint, forms: bigint>>"
    features = with_struct_fields(
        examples, map_text_chunks(extract_features, schema)
    ).drop("text")
    deduplicated = stored(
        first_per_group(features, ["fingerprint", "toxic"], [col("doc_id")]), "terms"
    )

    def sum_by_label(value: Column) -> list[Column]:
        return [
            zeroifnull(F.sum(when(col("toxic") == label, value))) for label in (1, 0)
        ]

    num_examples, toxic_total, clean_total = deduplicated.agg(
        F.count("*"), *sum_by_label(col("words"))
    ).first()
    if not (toxic_total and clean_total):
        return np.empty(0, np.int64)
    agg_exprs = F.sum("toxic"), *sum_by_label(least("forms", lit(_MAX_FORMS)))
    term_counts = (
        deduplicated.select("toxic", inline("terms")).groupBy("term").agg(*agg_exprs)
    )
    toxic_count = col("toxic")
    clean_count = col("clean")
    pooled_rate = (toxic_count + clean_count) / (toxic_total + clean_total)
    class_counts = (toxic_count, toxic_total), (clean_count, clean_total)
    g_statistic = 2 * sum(
        when(observed > 0, observed * log(observed / (pooled_rate * total))).otherwise(
            0.0
        )
        for observed, total in class_counts
    )
    selected_terms = term_counts.toDF("term", "examples", "toxic", "clean").filter(
        (col("examples") > 1)
        & (toxic_count / toxic_total >= _MIN_RATE_RATIO * clean_count / clean_total)
        & (g_statistic >= _G_PER_LOG_EXAMPLE * math.log(num_examples))
    )
    return selected_terms.select("term").toArrow()["term"].to_numpy()


def _compute_idf(docs: DataFrame, vocabulary: Vocabulary) -> np.ndarray:
    def count_docs_per_term(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        doc_counts = np.zeros(vocabulary.size, np.int64)
        for batch in batches:
            for _, texts in iter_text_chunks(batch.column(0)):
                doc_counts += np.bincount(
                    vocabulary.count(texts)[0], minlength=vocabulary.size
                )
        yield pa.record_batch(
            {
                "term": np.flatnonzero(doc_counts),
                "documents": doc_counts[doc_counts > 0],
            }
        )

    partial_counts = docs.select(col("text").cast("string")).mapInArrow(
        count_docs_per_term, "term bigint, documents bigint"
    )
    doc_frequencies = np.ones(vocabulary.size)
    for term, doc_count in partial_counts.groupBy("term").sum("documents").collect():
        doc_frequencies[term] += doc_count
    # Every document contains the last (OOV) term, so its frequency serves as the corpus size.
    return np.r_[
        1 + np.log(doc_frequencies[-1] / doc_frequencies[:-1]), _OTHER_WORDS_WEIGHT
    ]


def _distance_weighted_vote(cosines: np.ndarray, labels: np.ndarray) -> float:
    weights = (1 - cosines + _MIN_DISTANCE) ** -2
    return float(weights @ labels / weights.sum()) if len(weights) else 0.0


def _calibrate_votes(coefficients: np.ndarray, votes: np.ndarray) -> np.ndarray:
    return (1 + np.tanh((coefficients[0] * (votes - 0.5) + coefficients[1]) / 2)) / 2


def _fit_platt_scaling(outcomes: np.ndarray) -> np.ndarray:
    """Fit Platt scaling with clipped Newton steps. A weak prior keeps the slope positive on small samples."""
    votes, labels, counts = outcomes.T
    features = np.array([votes - 0.5, np.ones(len(votes))])
    prior_mean = np.array([10.0, 0.0])
    prior_precision = np.diag([0.05, 0.5])
    coefficients = prior_mean.copy()
    for _ in range(50):
        probabilities = _calibrate_votes(coefficients, votes)
        gradient = features @ (counts * (labels - probabilities)) - prior_precision @ (
            coefficients - prior_mean
        )
        hessian = (
            features * (counts * probabilities * (1 - probabilities)) @ features.T
            + prior_precision
        )
        coefficients += np.linalg.solve(hessian, gradient).clip(-1, 1)
    return coefficients

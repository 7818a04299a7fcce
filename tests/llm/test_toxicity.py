"""Tests for the block-max index against brute-force search, and for toxicity scoring on held-out texts."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tapledger.llm.block_max import BlockMaxIndex
from tapledger.llm.queries import toxicity_scores
from tapledger.llm.toxicity import fit_toxicity_model, score_toxicity
from tests.llm.corpus import generate_words, table

LABELS_SCHEMA = "doc_id bigint, toxic int"

# Synthetic insults used as test data.
INSULTS = ["blargfa", "blargfe", "blargfi", "dweeb"]


def generate_comment(seed: int, num_words: int, num_insults: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        rng.choices(generate_words(0, 300), k=num_words)
        + rng.choices(INSULTS, k=num_insults)
    )


@pytest.fixture(scope="module")
def model(spark):
    docs = [
        (doc_id, generate_comment(doc_id, 20 + doc_id, 4 * (doc_id % 4 == 0)))
        for doc_id in range(160)
    ] + [(200, None), (None, "x")]
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(160)] + [
        (200, 0),
        (None, 1),
        (1, None),
        (999, 1),
    ]
    return fit_toxicity_model(
        table(spark, docs + docs[:5]), table(spark, labels + labels[:5], LABELS_SCHEMA)
    )


def test_block_max_search_matches_brute_force():
    rng = np.random.default_rng(8)
    # Small integer weights produce many ties.
    vectors = rng.integers(1, 4, (900, 40)) * (
        rng.random((900, 40)) < np.geomspace(0.9, 0.002, 40)
    )
    index = BlockMaxIndex(*np.nonzero(vectors), vectors[vectors > 0].astype(float), 40)
    for _ in range(200):
        terms = rng.choice(40, rng.integers(1, 6), replace=False)
        weights = rng.integers(1, 4, len(terms)).astype(float)
        scores = vectors[:, terms] @ weights
        expected_ids = [
            entry_id
            for entry_id in np.argsort(-scores, kind="stable")[:10]
            if scores[entry_id] > 0
        ]
        actual_ids, actual_scores = index.search(terms, weights, 10)
        assert (
            actual_ids.tolist() == expected_ids
            and actual_scores.tolist() == scores[expected_ids].tolist()
        )


def test_scores_and_evidence(spark, model):
    texts = [
        generate_comment(500, 60, 3),
        generate_comment(501, 60, 0) + " BLARGFO, blargfu!",
        generate_comment(502, 100_000, 4_000),
    ]
    texts += [
        generate_comment(503, 60, 0),
        generate_comment(504, 100_000, 1),
        None,
        "",
        "",
        "!?",
    ]
    docs_df = table(
        spark,
        [(None, text, "old") for text in texts],
        "doc_id bigint, text string, score string",
    )
    rows = score_toxicity(docs_df, model).collect()
    assert [row.score >= 0.7 for row in rows] == [True] * 3 + [False] * 6
    assert len({row.score for row in [rows[3], *rows[5:]]}) == 1
    assert all(
        example.doc_id % 4 == 0 and example.toxic == 1 for example in rows[0].evidence
    )
    similarities = [example.similarity for example in rows[0].evidence]
    assert len(similarities) == 3 and similarities == sorted(similarities, reverse=True)


@pytest.mark.parametrize("labels", [[], [(1, 0)]])
def test_scores_are_low_without_toxic_training_examples(spark, labels):
    docs_df = table(spark, [(1, "dweeb"), (2, None)])
    scored_df = score_toxicity(
        docs_df, fit_toxicity_model(docs_df, table(spark, labels, LABELS_SCHEMA))
    )
    assert [row.score < 0.1 for row in scored_df.collect()] == [True, True]


def test_handles_empty_input(spark):
    empty_df = table(spark, [])
    assert (
        score_toxicity(
            empty_df, fit_toxicity_model(empty_df, table(spark, [], LABELS_SCHEMA))
        ).collect()
        == []
    )


def test_held_out_recall_precision_and_calibration(spark, large_data):
    labels_df = spark.read.parquet(f"{large_data}/labels.parquet")
    rows = (
        toxicity_scores(spark, large_data)
        .filter("held_out")
        .join(labels_df, "doc_id")
        .collect()
    )
    assert np.mean([row.predicted for row in rows if row.toxic]) >= 0.9
    assert np.mean([row.toxic for row in rows if row.predicted]) >= 0.98
    assert np.mean([(row.score - row.toxic) ** 2 for row in rows]) <= 0.01


def test_generalizes_from_few_examples_to_unseen_insult_variants(spark):
    variants = [f"blargf{suffix}" for suffix in generate_words(1, 11)]
    docs = [
        (
            doc_id,
            " ".join([generate_comment(doc_id, 80, 0), *variants[3 * doc_id : 9][:3]]),
        )
        for doc_id in range(60)
    ]
    few_shot_model = fit_toxicity_model(
        table(spark, docs),
        table(
            spark, [(doc_id, int(doc_id < 3)) for doc_id in range(60)], LABELS_SCHEMA
        ),
    )
    scores, _ = few_shot_model.score(
        [
            " ".join([generate_comment(99, 60, 0), *variants[9:]]),
            generate_comment(99, 60, 0),
        ]
    )
    assert scores[0] >= 0.7 > scores[1]


def test_detects_all_insult_groups_in_large_vocabulary(spark):
    # 1,000 unrelated synthetic insults in groups of ten, with 20 training examples per group.
    insult_groups = [
        " ".join(generate_words(100 + group_id, 10)) for group_id in range(100)
    ]
    docs = [
        (
            doc_id,
            f"{generate_comment(doc_id, 100, 0)} {insult_groups[doc_id % 100] * (doc_id < 2_000)}",
        )
        for doc_id in range(4_400)
    ]
    # Shuffle the words so that examples in a group share no phrase that would mark them as near-duplicates.
    docs = [
        (doc_id, " ".join(np.random.default_rng(doc_id).permutation(text.split())))
        for doc_id, text in docs
    ]
    labels = [(doc_id, int(doc_id < 2_000)) for doc_id, _ in docs]
    large_vocab_model = fit_toxicity_model(
        table(spark, docs), table(spark, labels, LABELS_SCHEMA)
    )
    scores, _ = large_vocab_model.score(
        [
            f"{generate_comment(9_999, 100, 0)} {insults}"
            for insults in ["", *insult_groups]
        ]
    )
    assert scores[0] < 0.7 and np.count_nonzero(scores[1:] >= 0.7) == len(insult_groups)

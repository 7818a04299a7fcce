"""Tests for language identification: exact marginals, code-switching, held-out accuracy and edge cases."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pytest

from tapledger.llm.chain import forward_backward
from tapledger.llm.language import fit_language_model, identify_languages
from tapledger.llm.queries import document_languages
from tests.llm.corpus import table

# Syllables for three synthetic languages.
SYLLABLES = {
    "ka": ["ka", "ri", "to", "mu", "sen"],
    "el": ["ελ", "λο", "μα", "τι"],
    "zw": ["zwe", "öl", "pf", "ung"],
}


def generate_language_text(language: str, num_words: int, seed: int = 0) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (generate_language_text(language, 40, seed), language)
        for language in SYLLABLES
        for seed in range(8)
    ]
    edge_cases = [
        (None, "ka"),
        ("", "el"),
        ("123", "digits"),
        (generate_language_text("ka", 5), None),
        rows[0],
    ]
    return fit_language_model(
        table(spark, rows + edge_cases, "text string, lang string"), steps=20
    )


@pytest.mark.parametrize("length", [1, 2, 7, 17])
def test_marginals_match_brute_force(length):
    rng = np.random.default_rng(length)
    emissions = rng.random((2, length))
    transitions = rng.random((2, 2))
    paths = np.array(list(itertools.product(range(2), repeat=length)))
    weights = emissions[paths, np.arange(length)].prod(1) * transitions[
        paths[:, :-1], paths[:, 1:]
    ].prod(1)
    forward, backward = forward_backward(emissions, transitions)
    joint = forward * emissions * backward
    assert joint[1] / joint.sum(0) == pytest.approx(weights @ paths / weights.sum())


def test_detects_language_switch_at_word_boundary(spark, model):
    first = "😀 " + generate_language_text("ka", 30, 99)
    second = generate_language_text("el", 10, 99)
    row = identify_languages(table(spark, [(1, f"{first}, {second}!")]), model).first()
    assert [tuple(span) for span in row.lang_spans] == [
        (2, len(first), "ka"),
        (len(first) + 2, len(first) + 2 + len(second), "el"),
    ]
    assert (row.lang_pred, row.score) == ("ka", pytest.approx(0.75, abs=0.02))


def test_scores_long_text_without_truncation(spark, model):
    row = identify_languages(
        table(
            spark,
            [
                (
                    1,
                    generate_language_text("ka", 60_000)
                    + " "
                    + generate_language_text("zw", 90_000),
                )
            ],
        ),
        model,
    ).first()
    assert (row.lang_pred, row.score) == ("zw", pytest.approx(0.6, abs=0.01))


def test_handles_edge_cases_and_column_name_collisions(spark, model):
    texts = [None, "", " \n", "12 + 3", "\u0301", "zweöl", "zweöl"]
    rows = [(None, text, "old", 7) for text in texts]
    labelled = identify_languages(
        table(spark, rows, "doc_id bigint, text string, score string, `a.b` int"), model
    )
    assert labelled.columns == [
        "doc_id",
        "text",
        "a.b",
        "lang_pred",
        "score",
        "lang_spans",
    ]
    predictions = labelled.collect()
    assert [row.lang_pred for row in predictions] == ["und"] * 5 + ["zw"] * 2
    assert all((row.score, row.lang_spans) == (0, []) for row in predictions[:5])
    assert model.languages == ["el", "ka", "zw"]


def test_handles_empty_tables(spark, model):
    empty_df = table(spark, [], "text string, lang string")
    assert identify_languages(empty_df, model).collect() == []
    assert (
        identify_languages(table(spark, [(1, "word")]), fit_language_model(empty_df))
        .first()
        .lang_pred
        == "und"
    )


def test_held_out_accuracy(spark, medium_data):
    ground_truth = spark.read.parquet(f"{medium_data}/documents.parquet").select(
        "doc_id", "lang"
    )
    rows = (
        document_languages(spark, medium_data)
        .filter("held_out")
        .join(ground_truth, "doc_id")
        .collect()
    )
    assert np.mean([row.lang_pred == row.lang for row in rows]) >= 0.98
    assert all(0 <= row.score <= 1 for row in rows)

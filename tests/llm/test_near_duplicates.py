"""Tests for near-duplicate clustering against a brute-force pairwise comparison."""

from __future__ import annotations

import itertools
import random

import pyarrow.parquet as pq
import pytest

from tapledger.llm.near_duplicates import drop_near_duplicates, near_duplicate_classes
from tapledger.llm.queries import duplicate_classes
from tapledger.llm.set_links import SetLinker
from tests.llm.corpus import generate_words, generate_text, sorted_rows, table


def compare_all_pairs(texts: dict[int, str | None]) -> list[tuple]:
    tokens_by_id = {
        doc_id: (text or "").encode().lower().split() for doc_id, text in texts.items()
    }
    shingles = {
        doc_id: {
            tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, 1)) if tokens
        }
        for doc_id, tokens in tokens_by_id.items()
    }
    clusters = {doc_id: {doc_id} for doc_id in texts}
    for a, b in itertools.combinations(texts, 2):
        overlap = len(shingles[a] & shingles[b])
        if (
            overlap
            and 4 * overlap >= 3 * (len(shingles[a]) + len(shingles[b]) - overlap)
            and clusters[a] is not clusters[b]
        ):
            clusters |= dict.fromkeys(merged := clusters[a] | clusters[b], merged)
    return sorted_rows(
        (doc_id, len(shingles[doc_id]), min(members), doc_id == min(members))
        for doc_id, members in clusters.items()
    )


def replace_random_words(
    words: list[str], num_edits: int, rng: random.Random
) -> list[str]:
    positions = rng.sample(range(len(words)), num_edits)
    return [
        rng.choice(["so", "to"]) if position in positions else word
        for position, word in enumerate(words)
    ]


@pytest.mark.parametrize("block_size", [500, 16])
def test_dense_clusters_chains_and_templates_match_brute_force(spark, block_size):
    rng = random.Random(4)
    dense_cluster = [
        " ".join(replace_random_words(generate_words(1, 100), rng.randint(0, 5), rng))
        for _ in range(150)
    ]
    chain = [
        " ".join(generate_words(2, 400)[start : start + 60])
        for start in range(0, 340, 7)
    ]
    templated = [
        f"{generate_text(3, 70)} {generate_text(100 + i, rng.randint(8, 30))}"
        for i in range(100)
    ]
    texts = (
        dense_cluster
        + chain
        + templated
        + [generate_text(1_000 + i, 30) for i in range(20)]
    )
    texts = dict(zip(rng.sample(range(-500, 500), len(texts)), texts))
    clusters = near_duplicate_classes(
        table(spark, texts.items()), block_size=block_size
    )
    assert sorted_rows(clusters.collect()) == compare_all_pairs(texts)


def test_variants_linked_only_to_original_merge_in_one_pass(spark, monkeypatch):
    original = generate_words(8, 100)
    texts = {1_000: " ".join(original)}
    for doc_id in range(120):
        words = list(original)
        words[doc_id % 90 : doc_id % 90 + 7] = generate_words(2_000 + doc_id, 7)
        texts[doc_id] = " ".join(words)
    label_calls, original_label = [], SetLinker._label
    monkeypatch.setattr(
        SetLinker,
        "_label",
        lambda linker, tiles: label_calls.append(tiles)
        or original_label(linker, tiles),
    )
    clusters = near_duplicate_classes(table(spark, texts.items()), block_size=20)
    assert {row.component_id for row in clusters.collect()} == {0} and len(
        label_calls
    ) == 1


def test_finds_near_duplicates_among_longer_documents_with_shared_passage(spark):
    # The first and last texts have a Jaccard similarity of 0.78 to each other and 0.51 to all the others.
    passage, last_id = generate_text(10, 40), 30_001
    suffixes = [
        generate_text(1, 5),
        *(generate_text(10_000 + doc_id, 30) for doc_id in range(1, last_id)),
        generate_text(2, 5),
    ]
    clusters = near_duplicate_classes(
        table(spark, enumerate(f"{passage} {suffix}" for suffix in suffixes))
    )
    assert sorted_rows(
        clusters.filter("NOT kept").select("doc_id", "component_id").collect()
    ) == [(last_id, 0)]


def test_handles_threshold_boundary_and_edge_cases(spark):
    long_doc_words = generate_words(9, 120_000)
    texts = [None, None, "", " \t\n", "One two", "one\x0bTWO", "one\xa0two", "É", "é"]
    texts += ["a a a a a a a", "a a a a a", "\0"]
    # Sharing 30 of 40 shingles is exactly at the similarity threshold; 29 of 39 is just below it.
    texts += [
        generate_text(5, 34),
        generate_text(5, 44),
        generate_text(6, 33),
        generate_text(6, 43),
        " ".join(long_doc_words),
        " ".join(long_doc_words[20_000:]),
    ]
    rows = [(doc_id, text, 0, "x") for doc_id, text in enumerate(texts)]
    clusters = near_duplicate_classes(
        table(
            spark, rows, "doc_id bigint, text string, digest int, component_id string"
        )
    )
    expected = compare_all_pairs(dict(enumerate(texts)))
    assert sorted_rows(clusters.collect()) == expected
    assert sorted(
        doc_id for doc_id, *_, is_representative in expected if not is_representative
    ) == [5, 10, 13, 17]


def test_handles_duplicate_rows_and_null_ids(spark):
    text = generate_text(7, 50)
    rows = [
        (2, text, "a"),
        (2, text, "a"),
        (3, text, "b"),
        (None, text, "c"),
        (4, None, "d"),
        (5, text + " more", "e"),
    ]
    deduplicated = drop_near_duplicates(
        table(spark, rows, "doc_id bigint, text string, kept string")
    )
    assert sorted_rows(deduplicated.collect()) == sorted_rows(
        [rows[0], rows[3], rows[4]]
    )


def test_handles_empty_table(spark):
    assert near_duplicate_classes(table(spark, [])).collect() == []


def test_full_corpus_matches_brute_force(spark, medium_data):
    docs = pq.read_table(f"{medium_data}/documents.parquet").to_pydict()
    expected = compare_all_pairs(dict(zip(docs["doc_id"], docs["text"])))
    assert sorted_rows(duplicate_classes(spark, medium_data).collect()) == expected

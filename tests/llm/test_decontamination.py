"""Tests for greedy string tiling against a reference implementation and for detecting injected benchmark passages."""

from __future__ import annotations

import re

import numpy as np
import pyarrow.parquet as pq

from tapledger.llm.arrays import mix64
from tapledger.llm.decontamination import drop_contaminated, find_benchmark_matches
from tapledger.llm.queries import benchmark_contamination
from tapledger.llm.string_tiling import greedy_tiles
from tests.llm.corpus import generate_words, generate_text, sorted_rows, table

ITEMS_SCHEMA = "item_id bigint, text string"


def reference_greedy_tiling(pattern: list, text: list, min_match: int) -> list[tuple]:
    pattern, text, tiles = [*pattern, "end"], [*text, "stop"], []
    while True:
        matches = (
            (
                next(
                    n for n, (a, b) in enumerate(zip(pattern[i:], text[j:])) if a != b
                ),
                -i,
                -j,
            )
            for i in range(len(pattern))
            for j in range(len(text))
        )
        length, i, j = map(abs, max(matches))
        if length < min_match:
            return tiles
        pattern[i : i + length], text[j : j + length] = ["end"] * length, [
            "stop"
        ] * length
        tiles.append((i, j, length))


def test_greedy_tiles_match_reference_implementation():
    rng = np.random.default_rng(6)
    for _ in range(200):
        pattern, text = (
            rng.integers(rng.integers(1, 4), size=rng.integers(30)) for _ in range(2)
        )
        min_match = int(rng.integers(1, 5))
        assert greedy_tiles(
            mix64(pattern), mix64(text), min_match
        ) == reference_greedy_tiling(pattern.tolist(), text.tolist(), min_match)


def test_detects_injected_passages_and_handles_edge_cases(spark):
    item_words = generate_words(1, 40)
    sentences = [" ".join(item_words[start : start + 8]) for start in range(0, 40, 8)]
    texts = {
        1: f"😀 {' '.join(item_words)} {generate_text(2, 20)}",
        2: "; and so ".join(reversed(sentences)).upper(),
        3: generate_text(3, 150_000) + " " + ",\n".join(item_words[:20]),
        4: " ".join(item_words[:19] * 3),
        5: " ".join(sorted(item_words)),
        6: None,
        7: "",
        8: "too short",
        9: "la " * 50_000,
        None: " ".join(item_words[10:]),
    }
    rows = [(doc_id, text, "own") for doc_id, text in texts.items()] * 2
    docs = table(spark, rows, "doc_id bigint, text string, seeds string")
    items = [(7, ". ".join(sentences))] * 2 + [
        (8, None),
        (9, ""),
        (10, "too short"),
        (None, "La " * 30),
    ]
    matches = {
        row.doc_id: row
        for row in find_benchmark_matches(
            docs, table(spark, items, ITEMS_SCHEMA)
        ).collect()
    }
    match_stats = {
        doc_id: (row.item_id, row.coverage, len(row.tiles))
        for doc_id, row in matches.items()
    }
    assert match_stats == {
        1: (7, 1.0, 1),
        2: (7, 1.0, 5),
        3: (7, 0.5, 1),
        9: (None, 1.0, 1),
        None: (7, 0.75, 1),
    }
    assert texts[1][matches[1].tiles[0].start : matches[1].tiles[0].end] == " ".join(
        item_words
    )
    clean_docs = drop_contaminated(docs, table(spark, items, ITEMS_SCHEMA))
    assert sorted_rows(clean_docs.collect()) == sorted_rows(
        row for row in rows if row[0] not in match_stats
    )


def test_items_with_shared_template_match_reference(spark):
    rng = np.random.default_rng(7)
    phrases = [generate_text(seed, 5 + seed % 4) for seed in range(12)]

    def sample_phrases(count: int) -> str:
        return " ".join(phrases[min(i, 11)] for i in rng.geometric(0.25, count) - 1)

    items = [f"{sample_phrases(3)} {generate_text(100 + i, 3 * i)}" for i in range(12)]
    texts = [f"{sample_phrases(3)} {generate_text(100 + i % 12, i)}" for i in range(25)]
    expected = [
        (doc_id, item_id, coverage)
        for doc_id, text in enumerate(texts)
        for item_id, words in enumerate(map(str.split, items))
        if (
            coverage := sum(
                tile[2] for tile in reference_greedy_tiling(words, text.split(), 5)
            )
            / len(words)
        )
        >= 0.5
    ]
    matches = find_benchmark_matches(
        table(spark, enumerate(texts)), table(spark, enumerate(items), ITEMS_SCHEMA)
    )
    assert expected and sorted_rows(matches.drop("tiles").collect()) == sorted_rows(
        expected
    )


def test_handles_empty_tables(spark):
    assert (
        drop_contaminated(
            table(spark, [(1, generate_text(1, 9))]), table(spark, [], ITEMS_SCHEMA)
        ).count()
        == 1
    )
    assert (
        drop_contaminated(
            table(spark, []), table(spark, [(1, generate_text(1, 9))], ITEMS_SCHEMA)
        ).count()
        == 0
    )


def test_full_corpus_matches_substring_search(spark, medium_data):
    def read_normalized_texts(table_name: str) -> list[str]:
        texts = pq.read_table(f"{medium_data}/{table_name}.parquet")["text"].to_pylist()
        return [" ".join(re.findall(r"[^\W_]+", text.lower())) for text in texts]

    doc_ids = pq.read_table(f"{medium_data}/documents.parquet")["doc_id"].to_pylist()
    items = read_normalized_texts("benchmark")
    expected = {
        doc_id: any(item in text for item in items)
        for doc_id, text in zip(doc_ids, read_normalized_texts("documents"))
    }
    assert any(expected.values())
    assert {
        row.doc_id: row.contaminated
        for row in benchmark_contamination(spark, medium_data).collect()
    } == expected

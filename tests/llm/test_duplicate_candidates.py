"""Tests that near-duplicate candidate generation misses no pairs."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tapledger.llm.arrays import connected_component_labels
from tapledger.llm.lsh_forest import search_forest
from tapledger.llm.rare_shingles import find_rare_shingle_links
from tests.llm.corpus import generate_words, table
from tests.settings import session_setting


@pytest.mark.parametrize("batch_rows", ["7", "10000"])
def test_searches_buckets_across_batch_and_partition_boundaries(spark, batch_rows):
    rng = random.Random(1)
    rows = []
    expected_pairs = set()
    expected_oversized_ids = set()
    for root, bucket_size in enumerate([2, 5, 31, 32, 33, 34, 300] * 3):
        doc_ids = range(len(rows), len(rows) + bucket_size)
        # Only the first and last sketches in each bucket match.
        sketches = [[rng.getrandbits(63) for _ in range(4)] for _ in doc_ids[1:]]
        rows += [
            (doc_id, [root], *sketch)
            for doc_id, sketch in zip(doc_ids, [*sketches, sketches[0]])
        ]
        if bucket_size > 32:
            expected_oversized_ids.update(doc_ids)
        else:
            expected_pairs.add((doc_ids[-1], doc_ids[0]))
    schema = "doc_id bigint, root array<bigint>, " + ", ".join(
        f"sketch{i} bigint" for i in range(4)
    )
    with (
        session_setting(
            spark, "spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows
        ),
        session_setting(
            spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
        ),
    ):
        links, oversized_bucket_docs = search_forest(table(spark, rows, schema), 0.75)
        assert set(map(tuple, links.collect())) == expected_pairs
        assert {
            row.doc_id for row in oversized_bucket_docs.collect()
        } == expected_oversized_ids


def test_rare_shingles_connect_every_similar_pair(spark):
    rng = random.Random(2)
    shingle_sets = [
        set(rng.sample(generate_words(doc_id // 4, 10), rng.randint(3, 9)))
        for doc_id in range(1_200)
    ]
    links = find_rare_shingle_links(
        table(spark, enumerate(map(" ".join, shingle_sets))), 1, 0.75
    )
    component_ids = connected_component_labels(
        len(shingle_sets), *np.array(links.collect()).T
    )
    pairs = [(a, b) for a in range(len(shingle_sets)) for b in range(a - a % 4, a)]
    similar_pairs = [
        (a, b)
        for a, b in pairs
        if 4 * len(shingle_sets[a] & shingle_sets[b])
        >= 3 * len(shingle_sets[a] | shingle_sets[b])
    ]
    assert len(similar_pairs) > 100 and all(
        component_ids[a] == component_ids[b] for a, b in similar_pairs
    )
    assert len(set(component_ids)) > len(shingle_sets) / 2

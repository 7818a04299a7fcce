"""Tests for multi-index hashing against a brute-force search."""

from __future__ import annotations

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import array, col, lit, pmod, xxhash64

from tapledger.llm import frames, hamming_search
from tapledger.llm.hamming_search import find_nearest_codes, sign_code
from tapledger.llm.queries import nearest_embeddings
from tests.llm.corpus import sorted_rows, table


def brute_force_search(
    vectors: dict[int, list[float]], query_stride: int, k: int
) -> list[tuple]:
    ids = list(vectors)
    signs = np.array(list(vectors.values())) > 0
    return sorted_rows(
        (query_id, rank, neighbor_id, distance)
        for query_id, query_signs in zip(ids, signs)
        if query_id % query_stride == 0
        for rank, (distance, neighbor_id) in enumerate(
            sorted(zip((signs != query_signs).sum(1).tolist(), ids))[:k], 1
        )
    )


def search(spark, rows, bits: int, query_stride: int, k: int) -> list[tuple]:
    vectors = table(spark, rows, "id bigint, vector array<float>")
    codes = vectors.withColumns(
        {"code": sign_code(col("vector"), bits), "distance": lit("x"), "code0": lit(1)}
    )
    return sorted_rows(
        find_nearest_codes(
            codes, codes.filter(col("id") % query_stride == 0), bits, k
        ).collect()
    )


@pytest.mark.parametrize("bits", [12, 100])
def test_handles_clusters_duplicates_outliers_and_invalid_rows(spark, bits):
    rng = np.random.default_rng(bits)
    centroid = rng.normal(size=bits)
    points = [centroid] * 60 + [centroid + rng.normal(size=bits) / 5 for _ in range(60)]
    points += list(rng.normal(size=(80, bits)))
    vectors = {
        i - 20: point.tolist() for i, point in enumerate(rng.permutation(points))
    }
    edge_cases = [
        (None, [1.0] * bits),
        (700, None),
        (707, [1.0]),
        (714, []),
        *list(vectors.items())[:30],
    ]
    assert search(
        spark, [*vectors.items(), *edge_cases], bits, 7, 5
    ) == brute_force_search(vectors, 7, 5)


def test_returns_all_items_when_fewer_than_k(spark):
    rows = [(0, [1.0] * 6), (1, [None, float("nan"), 0.0, -1.0, -1.0, -1.0])]
    assert search(spark, rows, 6, 2, 10) == [(0, 1, 0, 0), (0, 2, 1, 6)]


def test_handles_empty_table(spark):
    assert search(spark, [], 64, 1, 3) == []


def test_does_not_broadcast_index_or_probes(spark, monkeypatch):
    captured_dfs = []

    def spy_stored(df, label):
        captured_dfs.append(df)
        return frames.stored(df, label)

    monkeypatch.setattr(hamming_search, "stored", spy_stored)
    codes = spark.range(300).select(
        "id", array(pmod(xxhash64("id"), 2**16)).alias("code")
    )
    captured_dfs.append(
        find_nearest_codes(codes, codes.filter(col("id") % 50 == 0), 16)
    )
    assert captured_dfs[-1].count() == 60
    assert not any(
        "Broadcast" in df._jdf.queryExecution().executedPlan().toString()
        for df in captured_dfs
    )


def test_full_table_matches_brute_force(spark, small_data):
    embeddings = pq.read_table(f"{small_data}/embeddings.parquet").to_pydict()
    expected = brute_force_search(
        dict(zip(embeddings["vec_id"], embeddings["embedding"])), 50, 10
    )
    assert sorted_rows(nearest_embeddings(spark, small_data).collect()) == expected

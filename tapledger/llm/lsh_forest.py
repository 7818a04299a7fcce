"""MinHash signatures of word shingles, and candidate pair generation with an LSH forest.

Based on Bawa et al., "LSH Forest: Self-Tuning Indexes for Similarity Search" (WWW 2005). Each tree sorts the
documents by four of their MinHash values. A run of equal values forms a bucket, in which all pairs are candidates.
Oversized buckets are passed to an exact search instead of being split on more MinHash values, since each extra
value could separate two near-duplicates. All trees share one range-partitioned sort, so a hot prefix shared by
millions of documents is distributed across tasks like any other key range.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode

from tapledger.llm.arrays import (
    distinct_in_runs,
    connected_component_labels,
    to_list_array,
    mix64,
    run_indices,
    ranges,
    prefix_sums,
)
from tapledger.llm.frames import map_text_chunks, stored
from tapledger.llm.words import Words, all_but_blanks

TREES, DEPTH, VALUES_PER_TREE = 32, 4, 8

# Buckets with up to this many documents are compared pairwise. Larger ones are treated as oversized.
_MAX_SHORT_RUN_LENGTH = 32

# One bit of each MinHash value estimates a similarity of 0.75 with a standard error of 0.04.
_SKETCH_BITS = TREES * VALUES_PER_TREE
_SKETCH_TOLERANCE = 0.2
_SKETCH_COLUMNS = [f"sketch{word}" for word in range(_SKETCH_BITS // 64)]
_SORT_COLUMNS = ["root", "doc_id"]


def shingle_sets(texts: list[str], size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted 64-bit hashes of each text's distinct shingles, and each text's offsets into that array."""
    return distinct_in_runs(
        *Words(texts, all_but_blanks).shingles(size, keep_short=True)
    )


def minhash_signature(shingle_words: int) -> Column:
    """Build a struct with the size and 128-bit ``digest`` of the text's shingle set, and its bucket key per tree.

    A tree's ``root`` is the hash of its first ``DEPTH`` MinHash values. The sketch stores one bit per value.
    """

    def compute_signatures(texts: list[str]) -> list:
        shingles, offsets = shingle_sets(texts, shingle_words)
        sizes = np.diff(offsets)
        row_idx = np.arange(len(texts) + 1)
        digests = np.stack(
            [
                np.diff(prefix_sums(values)[offsets])
                for values in (shingles, mix64(shingles))
            ],
            axis=1,
        )
        minhashes = mix64(
            _min_hashes(shingles, offsets)
            + (np.arange(_SKETCH_BITS, dtype=np.uint64) << np.uint64(32))
        )
        roots = (
            minhashes.reshape(-1, TREES, VALUES_PER_TREE)[:, :, :DEPTH]
            .sum(2)
            .view(np.int64)
        )
        sketches = (
            np.packbits(minhashes >> np.uint64(63), axis=1)
            .ravel()
            .view(np.int64)
            .reshape(len(texts), -1)
        )
        bucket_keys = to_list_array(roots.ravel(), row_idx * TREES)
        return [
            sizes,
            [digest.tobytes().hex() for digest in digests],
            bucket_keys,
            *sketches.T,
        ]

    fields = "n_shingles bigint, digest string, root array<bigint>"
    return map_text_chunks(
        compute_signatures,
        ", ".join([fields, *(f"{name} bigint" for name in _SKETCH_COLUMNS)]),
    )


def search_forest(
    signatures: DataFrame, similarity: float
) -> tuple[DataFrame, DataFrame]:
    """Return candidate edges ``(doc_id, other)`` from small buckets, and every ``doc_id`` in an oversized bucket.

    The edges connect any two documents in a small bucket whose sketches are consistent with ``similarity``.
    """
    entries = signatures.select(
        explode("root").alias("root"), "doc_id", *_SKETCH_COLUMNS
    )
    max_distance = _SKETCH_BITS * (1 - similarity + _SKETCH_TOLERANCE) / 2
    schema = entries.withColumn("other", col("doc_id")).schema.toNullable()

    def scan_partitions(df: DataFrame) -> DataFrame:
        return df.sortWithinPartitions(*_SORT_COLUMNS).mapInArrow(
            lambda batches: _scan_forest_partition(batches, max_distance), schema
        )

    partition_results = stored(
        scan_partitions(entries.repartitionByRange(*_SORT_COLUMNS)), "forest"
    )
    # Each partition also emits a few boundary entries, since their buckets may continue in an adjacent partition.
    boundary_results = scan_partitions(
        partition_results.filter(col("root").isNotNull()).drop("other").repartition(1)
    )
    results = (
        partition_results.unionByName(boundary_results)
        .filter(col("root").isNull())
        .select("doc_id", "other")
    )
    return (
        results.dropna(),
        results.filter(col("other").isNull()).select("doc_id").distinct(),
    )


def _min_hashes(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute each text's minimum shingle hash under each multiplicative permutation."""
    non_empty = np.flatnonzero(np.diff(offsets))
    hashes32 = shingles.astype(np.uint32) | np.uint32(1)
    starts = offsets[non_empty]
    minhashes = np.zeros((len(offsets) - 1, _SKETCH_BITS), np.uint64)
    permuted = np.empty_like(hashes32)
    factors = mix64(np.arange(_SKETCH_BITS)).astype(np.uint32) | np.uint32(1)
    minhashes[non_empty] = np.array(
        [
            np.minimum.reduceat(np.multiply(hashes32, f, out=permuted), starts)
            for f in factors
        ]
    ).T
    return minhashes


def _scan_forest_partition(
    batches: Iterator[pa.RecordBatch], max_distance: float
) -> Iterator[pa.RecordBatch]:
    """Scan one sorted partition of the forest, batch by batch.

    Yields candidate edges, documents in oversized buckets (``doc_id`` only), and boundary entries (``root`` set).
    """

    def pad_with_nulls(columns: dict) -> pa.RecordBatch:
        fields = [*entries.schema, pa.field("other", pa.int64())]
        return pa.record_batch(
            {
                field.name: pa.nulls(len(columns["doc_id"]), field.type)
                for field in fields
            }
            | columns
        )

    head, tail, num_rows = None, None, 0
    for batch in batches:
        entries = batch if tail is None else pa.concat_batches([tail, batch])
        head = (
            entries[:_MAX_SHORT_RUN_LENGTH]
            if num_rows < _MAX_SHORT_RUN_LENGTH
            else head
        )
        tail = entries[-_MAX_SHORT_RUN_LENGTH:]
        num_rows += len(batch)
        bucket_sizes = np.unique(entries["root"].to_numpy(), return_counts=True)[1]
        yield pad_with_nulls(
            dict(
                zip(
                    ("doc_id", "other"),
                    _short_run_links(entries, bucket_sizes, max_distance),
                )
            )
        )
        yield pad_with_nulls(
            {
                "doc_id": np.unique(
                    entries["doc_id"].to_numpy()[
                        np.repeat(bucket_sizes > _MAX_SHORT_RUN_LENGTH, bucket_sizes)
                    ]
                )
            }
        )
    if num_rows:
        boundary_entries = pa.concat_batches(
            [head, tail[max(len(head) + len(tail) - num_rows, 0) :]]
        )
        yield pad_with_nulls(
            dict(zip(boundary_entries.schema.names, boundary_entries.columns))
        )


def _short_run_links(
    entries: pa.RecordBatch, bucket_sizes: np.ndarray, max_distance: float
) -> tuple[np.ndarray, np.ndarray]:
    """Find candidate pairs in small buckets, reduced to one edge from each document to its component's minimum id."""
    next_idx = np.arange(len(entries)) + 1
    pair_counts = (
        np.repeat(np.cumsum(bucket_sizes), bucket_sizes) - next_idx
    ) * np.repeat(bucket_sizes <= _MAX_SHORT_RUN_LENGTH, bucket_sizes)
    pairs = np.array([run_indices(pair_counts), ranges(next_idx, pair_counts)])

    sketches = np.array(
        [entries[name].to_numpy().view(np.uint64)[pairs] for name in _SKETCH_COLUMNS]
    )
    pairs = pairs[
        :, np.bitwise_count(sketches[:, 0] ^ sketches[:, 1]).sum(0) <= max_distance
    ]
    nodes, node_idx = np.unique(
        entries["doc_id"].to_numpy()[pairs].ravel(), return_inverse=True
    )
    component_ids = nodes[
        connected_component_labels(len(nodes), *node_idx.reshape(2, -1))
    ]
    return nodes[component_ids != nodes], component_ids[component_ids != nodes]

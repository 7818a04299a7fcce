"""Exact connected components by Jaccard similarity within candidate groups of any size.

Each group is partitioned into task-sized blocks, and each block computes its components from full shingle sets.
The group's pivots (its most representative documents and its shortest) are replicated to every block, so large
near-duplicate clusters merge in linear time. Documents outside the group's largest component are then compared
with every block, unless they share too few shingles with the whole group to reach the similarity threshold.
Tasks return one component label per document, never document pairs.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)

from tapledger.functions.ordering import first_per_group
from tapledger.llm.arrays import connected_component_labels, run_indices, prefix_sums
from tapledger.llm.frames import stored, iter_text_chunks
from tapledger.llm.lsh_forest import shingle_sets
from tapledger.plans.components import connected_components
from tapledger.plans.hot_keys import repartition_for_fanout
from tapledger.plans.joins import LookupTable

_SHINGLES_PER_DOCUMENT = 1_000
_COLUMNS_PER_SLAB = 1_024
_TYPICAL_PIVOTS = 3


class SetLinker:
    """Links documents whose Jaccard similarity is at least ``threshold``, in blocks of about ``block_size``."""

    def __init__(self, shingle_words: int, threshold: float, block_size: int) -> None:
        self._judge = _SimilarityVerifier(shingle_words, Fraction(str(threshold)))
        self._block_size = block_size

    def components(self, members: DataFrame, texts: DataFrame) -> DataFrame:
        """Label each ``doc_id`` with a ``component_id``, the minimum id reachable within its ``group``.

        ``members`` has ``doc_id``, ``group`` and ``n_shingles``; ``texts`` has ``doc_id`` and ``text``.
        """
        group_loads = LookupTable(
            members.groupBy("group").agg(self._load().alias("load")), "group"
        )
        total_load, max_load = group_loads.table.agg(
            F.sum("load"), F.max("load")
        ).first()
        with_block_counts = (
            group_loads.join(members).withColumn("blocks", ceil("load")).drop("load")
        )
        docs = stored(
            LookupTable(with_block_counts, "doc_id")
            .join(texts)
            .dropDuplicates(["doc_id"]),
            "candidates",
        )

        # Batch small groups into shared tiles, since per-group Python UDF overhead would exceed the actual work.
        tile_id = pmod(xxhash64("group"), lit(int(8 * (total_load or 0)) + 1))
        tiles = docs.filter(col("blocks") == 1).withColumn("tile", tile_id)
        if (max_load or 0) <= 1:
            return self._label(tiles)

        multi_block_docs = docs.filter(col("blocks") > 1)
        pivots = LookupTable(
            self._pivots(multi_block_docs).withColumn("is_pivot", lit(True)), "doc_id"
        )
        block_id = explode(
            when(col("is_pivot"), _all_buckets("blocks")).otherwise(
                array(_hash_bucket("blocks"))
            )
        )
        block_tiles = (
            pivots.join(multi_block_docs, "left")
            .withColumn("block", block_id)
            .withColumn("tile", xxhash64("group", "block"))
        )
        labels = stored(
            self._label(tiles.unionByName(block_tiles, allowMissingColumns=True)),
            "labels",
        )
        labels = _merge(labels, pivots.join(labels))
        remaining = stored(
            self._linkable(
                multi_block_docs, _exclude_largest_component(multi_block_docs, labels)
            ),
            "rest",
        )
        if remaining.isEmpty():
            return labels
        shard_counts = LookupTable(
            remaining.groupBy("group").agg(ceil(self._load()).alias("shares")), "group"
        )
        sides = (
            shard_counts.join(remaining)
            .withColumn("share", _hash_bucket("shares"))
            .withColumn("block", explode(_all_buckets("blocks"))),
            shard_counts.join(multi_block_docs)
            .withColumn("share", explode(_all_buckets("shares")))
            .withColumn("block", _hash_bucket("blocks")),
        )
        doc_links = self._label(
            sides[0]
            .unionByName(sides[1])
            .withColumn("tile", xxhash64("group", "share", "block"))
        )
        return _merge(labels, _to_component_links(doc_links, labels))

    def _load(self) -> Column:
        """Return an aggregate for the fractional number of blocks needed. Long documents are weighted by size."""
        weight = F.sum(greatest("n_shingles", lit(_SHINGLES_PER_DOCUMENT)))
        return weight / (_SHINGLES_PER_DOCUMENT * self._block_size)

    def _label(self, tiles: DataFrame) -> DataFrame:
        verifier = self._judge
        partitioned = repartition_for_fanout(
            tiles.select("tile", "group", "doc_id", "text"), "tile"
        )
        return partitioned.groupBy("tile").applyInArrow(
            lambda tile: verifier.label(tile), "doc_id bigint, component_id bigint"
        )

    def _pivots(self, docs: DataFrame) -> DataFrame:
        """Select each group's most representative documents and its shortest document as pivots.

        Near duplicates might match only their original, and templated pages only the shortest page.
        """
        verifier = self._judge
        schema = "group bigint, doc_id bigint, typicality double"
        representatives = _blocks(docs).applyInArrow(
            lambda block: verifier.most_typical(block), schema
        )
        rank = row_number().over(
            Window.partitionBy("group").orderBy(desc("typicality"), "doc_id")
        )
        top_ranked = representatives.withColumn("place", rank).filter(
            col("place") <= _TYPICAL_PIVOTS
        )
        shortest = first_per_group(docs, ["group"], [col("n_shingles"), col("doc_id")])
        return top_ranked.select("doc_id").union(shortest.select("doc_id")).distinct()

    def _linkable(self, docs: DataFrame, candidates: DataFrame) -> DataFrame:
        """Keep candidates whose upper bound on Jaccard similarity meets the threshold.

        The bound uses the shingles shared with the whole group and the size of its shortest document.
        """
        verifier, (numerator, denominator) = (
            self._judge,
            self._judge.similarity.as_integer_ratio(),
        )
        group_docs = LookupTable(candidates.select("group").distinct(), "group").join(
            docs
        )
        block_shingles = _blocks(group_docs).applyInArrow(
            lambda block: verifier.holders(block), "shingle bigint, doc_id bigint"
        )
        shingle_stats = block_shingles.groupBy("shingle").agg(
            F.min("doc_id").alias("doc_id"), count("*").alias("blocks")
        )
        unshared_counts = (
            shingle_stats.filter("blocks = 1 AND doc_id IS NOT NULL")
            .groupBy("doc_id")
            .agg(count("*").alias("private"))
        )
        min_sizes = LookupTable(
            docs.groupBy("group").agg(F.min("n_shingles").alias("shortest")), "group"
        )
        size = col("n_shingles")
        num_shared = size - coalesce("private", lit(0))
        can_link = denominator * num_shared >= numerator * (
            size + greatest("shortest", num_shared) - num_shared
        )
        return (
            min_sizes.join(candidates)
            .join(unshared_counts, "doc_id", "left")
            .filter(can_link)
            .select(*docs.columns)
        )


class _SimilarityVerifier:
    """Executor-side shingle set comparisons for a single tile or block."""

    def __init__(self, shingle_words: int, threshold: Fraction) -> None:
        self.shingle_words = shingle_words
        self.similarity = threshold

    def label(self, tile: pa.Table) -> pa.Table:
        """Label each document with the minimum id reachable within its group in this tile."""
        tile = tile.sort_by([("group", "ascending"), ("doc_id", "ascending")])
        doc_ids, (shingles, sizes) = tile["doc_id"].to_numpy(), self._sets(tile)
        offsets = prefix_sums(sizes)
        component_ids = doc_ids.copy()
        group_offsets = np.r_[
            np.unique(tile["group"].to_numpy(), return_index=True)[1], len(doc_ids)
        ].tolist()
        for start, end in zip(group_offsets, group_offsets[1:]):
            set_sizes = sizes[start:end]
            overlaps = _intersection_sizes(
                shingles[offsets[start] : offsets[end]], set_sizes
            )
            adjacency = (
                self.similarity.denominator * overlaps
                >= self.similarity.numerator
                * (set_sizes + set_sizes[:, None] - overlaps)
            )
            component_ids[start:end] = doc_ids[
                start
                + connected_component_labels(
                    end - start, *np.nonzero(np.triu(adjacency, 1))
                )
            ]
        return pa.table({"doc_id": doc_ids, "component_id": component_ids})

    def most_typical(self, block: pa.Table) -> pa.Table:
        """Return the document with the highest approximate mean Jaccard similarity to its block."""
        shingles, sizes = self._sets(block)
        _, inverse, counts = np.unique(
            shingles, return_inverse=True, return_counts=True
        )
        mean_overlap = np.bincount(
            run_indices(sizes), counts[inverse] - 1, len(sizes)
        ) / len(sizes)
        typicality = mean_overlap / (sizes + sizes.mean() - mean_overlap)
        return (
            block.select(["group", "doc_id"])
            .append_column("typicality", [typicality])
            .take([typicality.argmax()])
        )

    def holders(self, block: pa.Table) -> pa.Table:
        """Return the block's distinct shingles, keyed by group, with their ``doc_id`` (null if shared)."""
        shingles, sizes = self._sets(block)
        distinct_shingles, inverse, counts = np.unique(
            shingles, return_inverse=True, return_counts=True
        )
        doc_ids = np.empty(len(distinct_shingles), np.int64)
        doc_ids[inverse] = np.repeat(block["doc_id"].to_numpy(), sizes)
        shingle_keys = distinct_shingles.view(np.int64) ^ block["group"][0].as_py()
        return pa.table(
            {"shingle": shingle_keys, "doc_id": pa.array(doc_ids, mask=counts > 1)}
        )

    def _sets(self, docs: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        shingles, chunk_offsets = zip(
            *(
                shingle_sets(texts, self.shingle_words)
                for _, texts in iter_text_chunks(docs["text"])
            )
        )
        return np.concatenate(shingles), np.concatenate(
            [np.diff(offsets) for offsets in chunk_offsets]
        )


def _intersection_sizes(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Compute pairwise intersection sizes by multiplying the incidence matrix by its transpose in column chunks.

    Only off-diagonal entries are valid.
    """
    order = np.argsort(shingles)
    is_duplicate = np.r_[False, np.diff(shingles[order]) == 0, False]
    is_shared = is_duplicate[:-1] | is_duplicate[1:]
    rows = run_indices(sizes)[order[is_shared]]
    columns = np.cumsum(~is_duplicate[:-1][is_shared]) - 1
    split_points = np.flatnonzero(np.diff(columns // _COLUMNS_PER_SLAB)) + 1
    overlaps = np.zeros((len(sizes), len(sizes)))
    for chunk_rows, chunk_columns in zip(
        np.split(rows, split_points),
        np.split(columns % _COLUMNS_PER_SLAB, split_points),
    ):
        incidence = np.zeros((len(sizes), _COLUMNS_PER_SLAB), np.float32)
        incidence[chunk_rows, chunk_columns] = 1
        overlaps += incidence @ incidence.T
    return overlaps.astype(np.int64)


def _hash_bucket(num_buckets_col: str) -> Column:
    return pmod(xxhash64("doc_id"), col(num_buckets_col))


def _blocks(docs: DataFrame) -> GroupedData:
    return repartition_for_fanout(
        docs.withColumn("block", _hash_bucket("blocks")), "group", "block"
    ).groupBy("group", "block")


def _all_buckets(num_buckets_col: str) -> Column:
    return sequence(lit(0).cast("long"), col(num_buckets_col) - 1)


def _exclude_largest_component(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the documents outside the largest component of their group."""
    labelled = docs.join(labels, "doc_id")
    component_sizes = labelled.groupBy("group", "component_id").count()
    largest = component_sizes.groupBy("group").agg(
        F.max(struct("count", "component_id"))["component_id"].alias("largest")
    )
    return stored(
        LookupTable(largest, "group").join(labelled).filter("component_id != largest"),
        "outsiders",
    )


def _to_component_links(doc_links: DataFrame, labels: DataFrame) -> DataFrame:
    """Map links between documents to links between their current components."""
    endpoints = (
        doc_links.select("doc_id", col("component_id").alias("other"))
        .join(labels, "doc_id")
        .drop("doc_id")
    )
    return endpoints.join(labels.toDF("other", "doc_id"), "other")


def _merge(labels: DataFrame, links: DataFrame) -> DataFrame:
    """Merge the components connected by ``links`` and return one label per document."""
    components = connected_components(links.select("doc_id", "component_id"))
    id_mapping = LookupTable(components.toDF("component_id", "least"), "component_id")
    min_component_id = F.min(coalesce("least", "component_id")).alias("component_id")
    return stored(
        id_mapping.join(labels, "left").groupBy("doc_id").agg(min_component_id),
        "labels",
    )

"""Near-duplicate clustering: an LSH forest generates candidates, which are verified against full shingle sets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, when

from tapledger.llm.frames import filter_by_doc_ids, stored, with_struct_fields
from tapledger.llm.lsh_forest import search_forest, minhash_signature
from tapledger.llm.rare_shingles import find_rare_shingle_links
from tapledger.llm.set_links import SetLinker
from tapledger.plans.components import connected_components
from tapledger.plans.joins import LookupTable


def near_duplicate_classes(
    docs: DataFrame,
    *,
    shingle_words: int = 5,
    similarity: float = 0.75,
    block_size: int = 500,
) -> DataFrame:
    """Cluster documents by ``text``, returning each row's integer ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    Text is split on ASCII whitespace and A-Z is lowercased. A document's shingle set contains its distinct n-grams
    of ``shingle_words`` words, or one shingle of all its words if it is shorter. Two documents match if their Jaccard
    similarity is at least ``similarity``. ``component_id`` is the minimum id in the connected component, and that
    document is marked ``kept``. There are no false positives. The forest misses a pair at exactly 0.75 five times
    in a million, and is tuned for thresholds of about 0.7 and above. Documents in oversized buckets, such as those
    sharing a licence text, go through an exact search regardless of bucket size.

    Texts that are null or have no words have no shingles and never match. Rows with a null id never match either;
    they are kept with a null component. Each id must identify a single text; duplicate rows produce duplicate results.
    Other columns are ignored. ``block_size`` only controls how verification is distributed across tasks.
    """
    docs = docs.select(col("doc_id").cast("long"), col("text").cast("string"))
    signatures = stored(
        with_struct_fields(docs, minhash_signature(shingle_words)).drop("text"),
        "signatures",
    )
    valid_signatures = signatures.filter(
        col("doc_id").isNotNull() & (col("n_shingles") > 0)
    )

    # Deduplicate identical shingle sets so that each is indexed once, under its minimum id.
    digest_groups = valid_signatures.groupBy("digest").agg(
        F.min("doc_id").alias("original"), F.max("doc_id").alias("last")
    )
    duplicate_lookup = LookupTable(
        digest_groups.filter("original != last").drop("last"), "digest"
    )
    canonical_id = when(col("doc_id").isNotNull(), coalesce("original", "doc_id"))
    canonical_signatures = duplicate_lookup.join(valid_signatures, "left").filter(
        canonical_id == col("doc_id")
    )

    edges, oversized_bucket_docs = search_forest(canonical_signatures, similarity)
    oversized_lookup = LookupTable(oversized_bucket_docs, "doc_id")
    if not oversized_lookup.is_empty:
        edges = edges.union(
            find_rare_shingle_links(
                oversized_lookup.join(docs), shingle_words, similarity
            )
        )

    candidate_groups = connected_components(edges).toDF("doc_id", "group")
    members = stored(
        candidate_groups.join(
            signatures.select("doc_id", "n_shingles").distinct(), "doc_id"
        ),
        "groups",
    )
    components = SetLinker(shingle_words, similarity, block_size).components(
        members, docs
    )

    component_lookup = LookupTable(
        components.withColumnRenamed("doc_id", "original"), "original"
    )
    labelled = component_lookup.join(
        duplicate_lookup.join(signatures, "left").withColumn("original", canonical_id),
        "left",
    )
    component_id = coalesce("component_id", "original")
    is_representative = component_id.eqNullSafe(col("doc_id"))
    return labelled.select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        is_representative.alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, **options: float) -> DataFrame:
    """Return one row, with all its columns, for each document that ``near_duplicate_classes`` marks as ``kept``."""
    clusters = near_duplicate_classes(docs, **options).filter(col("doc_id").isNotNull())
    duplicate_ids = stored(
        clusters.groupBy("doc_id", "kept").count().filter("NOT kept OR count > 1"),
        "surplus",
    )
    unique_docs = filter_by_doc_ids(docs, duplicate_ids, listed=False)
    repeated_representatives = duplicate_ids.filter("kept")
    if repeated_representatives.isEmpty():
        return unique_docs
    return unique_docs.union(
        filter_by_doc_ids(docs, repeated_representatives, listed=True).dropDuplicates(
            ["doc_id"]
        )
    )

"""Candidate generation for Jaccard similarity joins, using prefix filtering with no false negatives.

The filters are from Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection" (WWW 2008). With all sets
in one global order, rarest shingle first, two similar sets must share a shingle early enough for the remaining
shingles to reach the required overlap. Passages common to many documents sort last, so they only link documents
that contain little else.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, explode, row_number

from tapledger.llm.arrays import to_list_array
from tapledger.llm.frames import map_text_chunks, stored, with_struct_fields
from tapledger.llm.lsh_forest import shingle_sets
from tapledger.plans.joins import LookupTable


def find_rare_shingle_links(
    docs: DataFrame, shingle_size: int, threshold: float
) -> DataFrame:
    """Return edges ``(doc_id, other)`` connecting any two documents whose Jaccard similarity reaches ``threshold``.

    The result may include false positives. ``docs`` must have ``doc_id`` and ``text`` columns. Documents that share
    a shingle all link to one representative, which avoids enumerating pairs.
    """
    numerator, denominator = Fraction(str(threshold)).as_integer_ratio()
    size = col("size")
    remaining = col("remaining")

    def compute_shingles(texts: list[str]) -> list:
        shingles, offsets = shingle_sets(texts, shingle_size)
        return [np.diff(offsets), to_list_array(shingles.view(np.int64), offsets)]

    def can_reach_threshold(other_size: Column) -> Column:
        return denominator * remaining >= numerator * (size + other_size - remaining)

    docs = stored(docs.dropDuplicates(["doc_id"]), "texts")
    doc_shingles = with_struct_fields(
        docs, map_text_chunks(compute_shingles, "size bigint, shingles array<bigint>")
    )
    doc_shingles = doc_shingles.select(
        "doc_id", "size", explode("shingles").alias("shingle")
    )

    # Shingles unique to one document sort first and produce no edges, so ranking from the end can skip them.
    shared = LookupTable(
        doc_shingles.groupBy("shingle")
        .agg(count("*").alias("holders"))
        .filter("holders > 1"),
        "shingle",
    )
    rank_from_end = row_number().over(
        Window.partitionBy("doc_id").orderBy(desc("holders"), "shingle")
    )
    ranked = (
        shared.join(doc_shingles)
        .withColumn("remaining", rank_from_end.cast("long"))
        .drop("holders")
    )
    prefixes = stored(
        ranked.filter(denominator * remaining >= numerator * size), "rare_shingles"
    )

    # At the first shingle two similar sets share, the smaller has enough remaining to match a set of its own size.
    representatives = (
        prefixes.filter(can_reach_threshold(size))
        .groupBy("shingle")
        .agg(F.min("doc_id"), F.min("size"))
    )
    candidates = LookupTable(
        representatives.toDF("shingle", "other", "shortest"), "shingle"
    ).join(prefixes)
    return candidates.filter(can_reach_threshold(col("shortest"))).select(
        "doc_id", "other"
    )

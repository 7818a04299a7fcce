"""Detect benchmark contamination in documents, even when an item's sentences are reordered or partly rewritten.

Short word n-grams (seeds) serve as join keys to generate candidate document-item pairs. Greedy string tiling
then measures how much of the item the document covers.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    bit_or,
    col,
    count,
    count_distinct,
    explode,
    expr,
    isnull,
    lit,
    posexplode,
    sequence,
    size,
    struct,
    xxhash64,
)

from tapledger.llm.arrays import distinct_in_runs, to_list_array, prefix_sums
from tapledger.llm.frames import (
    filter_by_doc_ids,
    map_text_chunks,
    stored,
    iter_text_chunks,
    with_struct_fields,
)
from tapledger.llm.string_tiling import greedy_tiles
from tapledger.llm.words import Words, letters_and_digits
from tapledger.plans.hot_keys import repartition_for_fanout
from tapledger.plans.joins import LookupTable

# Each seed sets three bits, selected by these shifts, in one 64-bit word of a Bloom filter of at most 32 MiB.
_FILTER_SHIFTS = (40, 46, 52)
_MAX_FILTER_WORDS = 2**22

# Seeds that occur more often than this across all items count as common. This affects join size, not results.
_COMMON_SEED_THRESHOLD = 4

_TILE_TYPE = pa.struct(
    {name: pa.int32() for name in ("start", "end", "item_word", "words")}
)


def find_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    min_match: int = 5,
    min_coverage: float = 0.5,
) -> DataFrame:
    """Return ``doc_id``, ``item_id``, ``coverage`` and ``tiles`` for each matching document-item pair.

    Words are lowercased runs of letters and digits, so matching ignores case, punctuation and line breaks. A tile
    is a shared sequence of at least ``min_match`` words; its ``start`` and exclusive ``end`` are code point offsets
    in the document. ``coverage`` is the fraction of the item's words covered by tiles and must reach ``min_coverage``.

    Null texts, and documents or items with fewer than ``min_match`` words, never match. Duplicate rows count
    once, a null ID is treated as a regular value, and columns other than the IDs and ``text`` are ignored.
    """
    items = benchmark.select(
        "item_id", col("text").cast("string").alias("item")
    ).distinct()
    items = LookupTable(
        items.withColumn("item_key", xxhash64("item_id", "item")), "item_key"
    )
    seeds = LookupTable(_build_item_seeds(items.table, min_match, min_coverage), "seed")

    # The Bloom filter has no false negatives, so it only prunes seeds and documents that cannot match in the join.
    docs_with_seeds = with_struct_fields(
        docs.select("doc_id", "text"), _bloom_filter_seeds(seeds.table, min_match)
    )
    keyed_docs = docs_with_seeds.withColumn("doc_key", xxhash64("doc_id", "text"))
    candidate_docs = stored(keyed_docs.filter(size("seeds") > 0), "suspects")

    seed_matches = seeds.join(
        candidate_docs.select("doc_key", explode("seeds").alias("seed"))
    )
    match_counts = seed_matches.groupBy("doc_key", "item_key", "words", "stock").agg(
        F.sum("count").alias("seeds")
    )
    candidate_pairs = match_counts.filter(
        (col("stock") + col("seeds") * min_match) / col("words") >= min_coverage
    )
    texts = candidate_docs.select("doc_key", "doc_id", "text").distinct()
    tiled_pairs = with_struct_fields(
        items.join(
            repartition_for_fanout(
                candidate_pairs.join(texts, "doc_key"), "doc_key", "item_key"
            )
        ),
        _compute_tiles(min_match),
    )
    coverage = aggregate("tiles", lit(0), lambda acc, tile: acc + tile["words"]) / col(
        "words"
    )
    return tiled_pairs.filter(coverage >= min_coverage).select(
        "doc_id", "item_id", coverage.alias("coverage"), "tiles"
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **options: float
) -> DataFrame:
    """Drop documents whose ID is returned by ``find_benchmark_matches``, preserving all columns."""
    return filter_by_doc_ids(
        docs, find_benchmark_matches(docs, benchmark, **options), listed=False
    )


def _build_item_seeds(
    items: DataFrame, min_match: int, min_coverage: float
) -> DataFrame:
    """Return each item's lookup seeds, with their ``count`` in the item and the item's length in ``words``.

    A common seed would pair every item containing it with every document containing it. An item's common seeds are
    dropped when they cover too few of its words (``stock``) to match on their own, since its other seeds suffice.
    """

    def extract_seeds(texts: list[str]) -> list:
        words = Words(texts, letters_and_digits)
        seeds, offsets = words.shingles(min_match)
        return [words.counts, to_list_array(seeds.view(np.int64), offsets)]

    items_with_seeds = with_struct_fields(
        items,
        map_text_chunks(extract_seeds, "words bigint, seeds array<bigint>", "item"),
    )
    seed_positions = stored(
        items_with_seeds.select(
            "item_key", "words", posexplode("seeds").alias("place", "seed")
        ),
        "seeds",
    )
    common_seeds = LookupTable(
        seed_positions.groupBy("seed")
        .agg(count("*").alias("uses"))
        .filter(col("uses") > _COMMON_SEED_THRESHOLD),
        "seed",
    )
    covered_position = explode(sequence("place", col("place") + min_match - 1))
    common_words_by_item = (
        common_seeds.join(seed_positions)
        .withColumn("word", covered_position)
        .groupBy("item_key", "words")
    )
    prunable_items = common_words_by_item.agg(
        count_distinct("word").alias("stock")
    ).filter(col("stock") / col("words") < min_coverage)
    flagged_seeds = common_seeds.join(seed_positions, "left").join(
        prunable_items.drop("words"), "item_key", "left"
    )
    required_seeds = flagged_seeds.filter(isnull("uses") | isnull("stock")).fillna(
        {"stock": 0}
    )
    return required_seeds.groupBy("seed", "item_key", "words", "stock").count()


def _bloom_filter_seeds(item_seeds: DataFrame, min_match: int) -> Column:
    """Return a struct column with each text's distinct ``seeds`` that pass a Bloom filter of the item seeds."""
    num_words = min(_MAX_FILTER_WORDS, 2 ** (8 * item_seeds.count()).bit_length())
    bitmask_sql = " | ".join(
        f"shiftleft(1L, int(shiftrightunsigned(seed, {shift}) & 63))"
        for shift in _FILTER_SHIFTS
    )
    nonzero_words = (
        item_seeds.groupBy(col("seed").bitwiseAND(num_words - 1))
        .agg(bit_or(expr(bitmask_sql)))
        .toArrow()
    )
    bitset = np.zeros(num_words, np.int64)
    bitset[nonzero_words[0].to_numpy()] = nonzero_words[1].to_numpy()
    bloom_filter = item_seeds.sparkSession.sparkContext.broadcast(bitset)

    def filter_seeds(texts: list[str]) -> list[pa.Array]:
        seeds, offsets = Words(texts, letters_and_digits).shingles(min_match)
        seeds = seeds.view(np.int64)
        filter_words = bloom_filter.value.take(seeds & (num_words - 1))
        might_match = (
            np.bitwise_and.reduce(
                [filter_words >> (seeds >> shift & 63) for shift in _FILTER_SHIFTS]
            )
            & 1
            == 1
        )
        return [
            to_list_array(
                *distinct_in_runs(seeds[might_match], prefix_sums(might_match)[offsets])
            )
        ]

    return map_text_chunks(filter_seeds, "seeds array<bigint>")


def _compute_tiles(min_match: int) -> Column:
    def tile_pairs(texts: list[str], items: list[str]) -> list[list[tuple]]:
        doc_words = Words(texts, letters_and_digits)
        item_words = Words(items, letters_and_digits)
        results = []
        for i, doc_offset in enumerate(doc_words.origins[:-1]):
            doc_slice = slice(*doc_words.bounds[i : i + 2])
            item_slice = slice(*item_words.bounds[i : i + 2])
            starts, ends = (
                doc_words.starts[doc_slice] - doc_offset,
                doc_words.ends[doc_slice] - doc_offset,
            )
            tiles = greedy_tiles(
                item_words.hashes[item_slice], doc_words.hashes[doc_slice], min_match
            )
            results.append(
                [
                    (starts[doc_pos], ends[doc_pos + length - 1], item_pos, length)
                    for item_pos, doc_pos, length in tiles
                ]
            )
        return results

    @arrow_udf("array<struct<start: int, end: int, item_word: int, words: int>>")
    def tile_pairs_udf(texts: pa.Array, items: pa.Array) -> pa.Array:
        results = []
        for doc_rows, doc_chunk in iter_text_chunks(texts):
            for item_rows, item_chunk in iter_text_chunks(items[doc_rows]):
                results += tile_pairs(doc_chunk[item_rows], item_chunk)
        return pa.array(results, pa.list_(_TILE_TYPE))

    return struct(tile_pairs_udf("text", "item").alias("tiles"))

"""Exact k-nearest-neighbour search over binary codes using incremental multi-index hashing.

Based on Norouzi et al., "Fast Search in Hamming Space with Multi-Index Hashing" (CVPR 2012). Codes are split
into ``m`` segments and indexed by each one. Two codes with a Hamming distance below ``m * (r + 1)`` differ by at
most ``r`` bits in some segment. Each iteration therefore increases the probe radius by one bit, and a query is
complete once its k-th verified distance is below that bound.
"""

from __future__ import annotations

import math
from functools import reduce
from itertools import count, pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_union,
    bit_count,
    call_function,
    coalesce,
    col,
    collect_list,
    explode,
    get,
    inline,
    isnan,
    lit,
    posexplode,
    row_number,
    sequence,
    shiftleft,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    when,
)

from tapledger.llm.frames import stored
from tapledger.plans.hot_keys import repartition_for_fanout

_WORD_BITS = 64
_MIN_SEGMENT_BITS = 4
_NEIGHBOURS_SCHEMA = "array<struct<distance: int, id: bigint>>"

# Each probe generates and shuffles a row, whereas verifying a code costs only a popcount inside the join. Segments are
# therefore shorter than in the paper, sized so that a probe matches about this many codes.
_CODES_PER_BUCKET = 16


def sign_code(vector: Column, bits: int) -> Column:
    """Binarize a vector into 64-bit words, setting a bit per positive component. Null unless its size is ``bits``."""

    def pack_word(offset: int) -> Column:
        def append_bit(acc: Column, value: Column) -> Column:
            return shiftleft(acc, 1).bitwiseOR(
                when((value > 0) & ~isnan(value), 1).otherwise(0)
            )

        return aggregate(
            F.slice(vector, offset + 1, _WORD_BITS), lit(0).cast("long"), append_bit
        )

    return when(
        size(vector) == bits,
        array(*(pack_word(offset) for offset in range(0, bits, _WORD_BITS))),
    )


def find_nearest_codes(
    items: DataFrame, queries: DataFrame, bits: int, k: int = 10
) -> DataFrame:
    """Return each query's ``k`` nearest items by Hamming distance as ``query_id``, ``rank``, ``id``, ``distance``.

    Both inputs need an integer ``id`` and a ``code`` of ``bits`` bits in the ``sign_code`` format; other columns
    are ignored. Ties are broken by the smaller id, and a query that is also an item matches itself. Rows with a
    null id or code are dropped, as are duplicate rows. If there are fewer than ``k`` items, all are returned.
    """
    num_words = -(-bits // _WORD_BITS)
    code_cols = [f"code{n}" for n in range(num_words)]
    query_cols = [f"query{n}" for n in range(num_words)]
    items = _flatten_codes(items, "id", code_cols)
    queries = _flatten_codes(queries, "query_id", query_cols)

    # Among items with the same code, only the k smallest ids can appear in any result.
    codes = stored(_least(items.distinct(), code_cols, col("id"), k), "codes")
    num_codes = codes.count()
    segments = _plan_segments(
        bits,
        max(_MIN_SEGMENT_BITS, math.ceil(math.log2(num_codes / _CODES_PER_BUCKET + 1))),
    )
    bucket = (col("value") * len(segments) + col("segment")).alias("bucket")
    # Spark estimates the index and probe sizes from their small source files, and would collect either to the driver
    # for a broadcast. Sort-merge joins keep all rows on the executors and can spill to disk.
    index = (
        _explode_segments(codes, code_cols, segments)
        .select(bucket, *code_cols, col("least").alias("ids"))
        .hint("merge")
    )

    distance = sum(
        bit_count(col(a).bitwiseXOR(col(b))) for a, b in zip(code_cols, query_cols)
    )
    max_distance = coalesce(get("best", k - 1)["distance"], lit(bits))
    pending = (
        queries.select(*query_cols)
        .distinct()
        .withColumn("best", array().cast(_NEIGHBOURS_SCHEMA))
    )
    completed = []
    for radius in count():
        base_distance = radius * len(segments)
        probes = _explode_segments(
            repartition_for_fanout(
                pending.select(*query_cols, max_distance.alias("limit")), *query_cols
            ),
            query_cols,
            segments,
        )
        # The first s + 1 segments at this radius already cover all distances up to base_distance + s.
        probes = _flip_bits(
            probes.filter(col("segment") + base_distance <= col("limit")), radius
        )
        verified = (
            probes.select(bucket, *query_cols, "limit")
            .join(index, "bucket")
            .filter(distance <= col("limit"))
        )
        matches = verified.select(
            *query_cols, distance.alias("distance"), explode("ids").alias("id")
        ).distinct()
        nearest = _least(matches, query_cols, struct("distance", "id"), k).hint("merge")
        top_k = F.slice(
            sort_array(array_union("best", coalesce("least", "best"))), 1, k
        )
        state = stored(
            pending.join(nearest, query_cols, "left").select(
                *query_cols, top_k.alias("best")
            ),
            "neighbours",
        )
        is_complete = max_distance < base_distance + len(segments)
        completed.append(state.filter(is_complete))
        pending = state.filter(~is_complete)
        if pending.isEmpty():
            break
    results = queries.distinct().join(
        reduce(DataFrame.unionByName, completed).hint("merge"), query_cols
    )
    ranked = results.select("query_id", posexplode("best"))
    return ranked.select(
        "query_id", (col("pos") + 1).alias("rank"), "col.id", "col.distance"
    )


def _flatten_codes(df: DataFrame, id_col: str, word_cols: list[str]) -> DataFrame:
    columns = (get("code", i).alias(name) for i, name in enumerate(word_cols))
    return df.select(col("id").cast("long").alias(id_col), *columns).dropna()


def _least(df: DataFrame, keys: list[str], value: Column, k: int) -> DataFrame:
    """Collect the ``k`` smallest values per key. Spark applies the limit on both sides of the shuffle."""
    ranked = df.withColumn(
        "place", row_number().over(Window.partitionBy(*keys).orderBy(value))
    )
    return (
        ranked.filter(col("place") <= k)
        .groupBy(*keys)
        .agg(collect_list(value).alias("least"))
    )


def _plan_segments(bits: int, max_width: int) -> list[tuple[int, int, int]]:
    """Return the word index, bit offset and width of each segment."""
    segments = []
    for word_idx, offset in enumerate(range(0, bits, _WORD_BITS)):
        length = min(_WORD_BITS, bits - offset)
        num_segments = -(-length // max_width)
        bounds = [length * i // num_segments for i in range(num_segments + 1)]
        segments += [(word_idx, low, high - low) for low, high in pairwise(bounds)]
    return segments


def _explode_segments(
    df: DataFrame, word_cols: list[str], segments: list[tuple[int, int, int]]
) -> DataFrame:
    segment_structs = (
        struct(
            lit(segment_idx).alias("segment"),
            lit(width).alias("width"),
            shiftrightunsigned(word_cols[word_idx], low)
            .bitwiseAND(2**width - 1)
            .alias("value"),
        )
        for segment_idx, (word_idx, low, width) in enumerate(segments)
    )
    return df.select("*", inline(array(*segment_structs)))


def _flip_bits(probes: DataFrame, radius: int) -> DataFrame:
    """Explode each ``value`` into all values at Hamming distance ``radius``, flipping bits from high to low."""
    width = col("width")
    for remaining in range(radius, 0, -1):
        probes = probes.filter(width >= remaining)
        probes = probes.withColumn(
            "width", explode(sequence(lit(remaining - 1), width - 1))
        )
        bit_mask = call_function("shiftleft", lit(1).cast("long"), width)
        probes = probes.withColumn("value", col("value").bitwiseXOR(bit_mask))
    return probes.drop("width")

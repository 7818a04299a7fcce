"""Segment words into SentencePiece pieces using a lattice built with DataFrame operations.

Substrings of each word are joined to the piece table, the resulting edges are grouped by word, and the Viterbi
algorithm keeps the best path to each position.

For a unigram model, the best path has the highest total score. BPE scores are merge ranks and are not additive.
The BPE encoding is instead the only path on which no merge would cross the boundary between two adjacent pieces
before both are complete, so the Viterbi pass rejects exactly those transitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    conv,
    exists,
    explode,
    greatest,
    length,
    lit,
    lpad,
    sequence,
    size,
    sort_array,
    struct,
    substring,
    transform,
    unhex,
    when,
)

from tapledger.llm.frames import bind_once
from tapledger.llm.piece_model import PieceModel

# Byte fallback must score lower than any piece that covers the character.
_FALLBACK_SCORE = -1_000.0

# Sign bits of the two 32-bit halves of a packed pair key.
_SIGN_BITS = -(2**63) + 2**31


def segment_words(words: DataFrame, model: PieceModel) -> DataFrame:
    """Add a ``code`` column with the piece ids of each word's best path, packed as bytes.

    Each ``word`` must be non-empty and normalized for the model. The other columns must form a unique key. Input
    that is already partitioned by one of them is not shuffled again.
    """
    key_cols = [name for name in words.columns if name != "word"]
    word = col("word")
    start = col("start")
    end = col("end")
    # Safe to broadcast: the table is bounded by the vocabulary size.
    pieces = broadcast(words.sparkSession.createDataFrame(model.table()))
    edges = (
        words.withColumn("end", explode(sequence(lit(1), length(word))))
        .withColumn(
            "start", explode(sequence(greatest(end - model.longest, lit(0)), end - 1))
        )
        .withColumn("piece", substring(word, start + 1, end - start))
        .join(pieces, "piece", "left")
        .filter(col("score").isNotNull() | (end - start == 1))
        .withColumn("code", coalesce("code", _byte_codes(col("piece"), model)))
        .fillna({"score": _FALLBACK_SCORE})
        # Keep the word on the first edge only; otherwise lattice size would be quadratic in word length.
        .withColumn("word", when(end == 1, word))
    )
    edge = struct(end, start, "score", "tail", "head", "low", "high", "code")
    lattices = edges.groupBy(*key_cols).agg(
        F.max(word).alias("word"), sort_array(collect_list(edge)).alias("edges")
    )
    return lattices.select(
        *key_cols, word, _viterbi(col("edges"), model.longest).alias("code")
    )


def _byte_codes(character: Column, model: PieceModel) -> Column:
    """Return the packed byte-fallback ids for a character's UTF-8 bytes (at most four)."""
    byte_values = (
        conv(substring(F.hex(character), pos, 2), 16, 10).cast("int")
        for pos in (1, 3, 5, 7)
    )
    hex_ids = (
        lpad(F.hex(value + model.first_byte_id), 2 * model.id_type.itemsize, "0")
        for value in byte_values
    )
    return unhex(concat_ws("", *hex_ids))


def _viterbi(edges: Column, max_piece_len: int) -> Column:
    """Return the packed ids of the best path through ``edges``, which must be sorted by end and start.

    The accumulator holds the best paths to the most recent positions.
    """

    def path_array(**fields: Column) -> Column:
        return array(struct(*(value.alias(name) for name, value in fields.items())))

    def relax_edge(paths: Column, indexed_edge: Column) -> Column:
        edge = indexed_edge["edge"]
        edge_index = indexed_edge["number"]
        latest = paths[0]
        prev = paths[latest["end"] - edge["start"]]
        score = prev["score"] + edge["score"]
        has_same_end = latest["end"] == edge["end"]

        def is_forbidden(pair: Column) -> Column:
            # Every edge that crosses the boundary and ends within this edge sorts between the two pieces.
            candidates = F.slice(
                edges, prev["number"] + 2, edge_index - prev["number"] - 1
            )
            return exists(
                candidates,
                lambda e: (pair - e["low"])
                .bitwiseOR(e["high"] - pair)
                .bitwiseAND(_SIGN_BITS)
                == 0,
            )

        is_rejected = (has_same_end & (latest["score"] >= score)) | bind_once(
            prev["tail"] + edge["head"], is_forbidden
        )
        code = concat(prev["code"], edge["code"])
        new_path = path_array(
            end=edge["end"],
            score=score,
            number=edge_index,
            tail=edge["tail"],
            code=code,
        )
        should_trim = has_same_end | (size(paths) > 2 * max_piece_len)
        earlier_paths = when(
            should_trim, F.slice(paths, has_same_end.cast("int") + 1, max_piece_len)
        ).otherwise(paths)
        return when(is_rejected, paths).otherwise(concat(new_path, earlier_paths))

    initial = path_array(
        end=lit(0),
        score=lit(0.0),
        number=lit(-1),
        tail=lit(None).cast("long"),
        code=lit(b""),
    )
    indexed_edges = transform(
        edges, lambda edge, i: struct(edge.alias("edge"), i.alias("number"))
    )
    return aggregate(indexed_edges, initial, relax_edge, lambda paths: paths[0]["code"])

"""SentencePiece encoding and decoding of full texts.

Each distinct word in the corpus is segmented once, and the results are materialized as a lexicon. The most frequent
words are broadcast, up to a size limit, so texts can be encoded map-side. The remaining words are looked up with a
join; they are rare, so none is a hot key. A text enters that join as varint-packed word ranks, about two bytes per
word. The text itself is shuffled only if the caller selects it.
"""

from __future__ import annotations

import hashlib
import operator
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_set,
    crc32,
    isnotnull,
    length,
    posexplode,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tapledger.llm.arrays import (
    find_sorted_indices,
    to_list_array,
    pack_varints,
    ranges,
    prefix_sums,
    unpack_varints,
)
from tapledger.llm.frames import (
    chunk_ranges,
    map_text_chunks,
    temp_column_name,
    stored,
    iter_text_chunks,
    with_struct_fields,
)
from tapledger.llm.piece_lattice import segment_words
from tapledger.llm.piece_model import PieceModel, WordSplitter, hash_words
from tapledger.plans.hot_keys import repartition_for_fanout
from tapledger.plans.joins import MAX_BROADCAST_BYTES, skew_join
from tapledger.session import default_settings

# Sorted word keys, their frequency ranks, the offsets of each rank's piece ids, and the flattened piece ids.
Lexicon = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]
Decoder = Callable[[pa.Array], list[str]]

# Sentinel rank for words too rare to be broadcast. It maps to no piece ids.
_RARE_RANK = 0

_ENTRY_BYTES = 16
_COLLECT_PARTITIONS = 16
_WORD_COUNT_FLUSH_THRESHOLD = 2**19
_DRAFT_CHUNK_BYTES = 2**17
_ENCODING_SCHEMA = "piece_ids array<int>, round_trip boolean"

# With millions of small groups, Spark's hash aggregation of lists falls back to sorting anyway, only more slowly.
_SORT_AGGREGATE_CONF = {"spark.sql.execution.useObjectHashAggregateExec": "false"}


def encode_pieces(
    docs: DataFrame, model: PieceModel, *, broadcast_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Encode the full ``text`` of each row into a ``piece_ids`` column. Requires ``doc_id`` and ``text`` columns.

    The ids match the model's reference encoder, except around forced splits in runs of more than
    ``MAX_WORD_CHARS`` characters. Score ties go to the path with the longer last piece. The ids are decoded
    immediately, and ``round_trip`` indicates whether the result matches the original text.

    Null text yields null ids, and empty text yields an empty array. All rows are preserved, including those with
    duplicate or null ids. Existing ``piece_ids`` and ``round_trip`` columns are overwritten. ``broadcast_bytes``
    only controls whether words are looked up by broadcast or by join.
    """
    splitter = model.splitter()
    lexicon = _build_lexicon(docs.select(col("text").cast("string")), model, splitter)
    min_count = _min_count_for_budget(
        lexicon, _ENTRY_BYTES + length("code"), broadcast_bytes
    )
    is_frequent = col("count") >= min_count
    lexicon_bc = docs.sparkSession.sparkContext.broadcast(
        _collect_lexicon(lexicon.filter(is_frequent), model.id_type)
    )
    if min_count > 1:
        return _encode_by_join(
            docs,
            lexicon.filter(~is_frequent),
            lexicon_bc,
            splitter,
            _build_decoder(model),
        )
    return _encode_by_broadcast(docs, lexicon_bc, splitter, _build_decoder(model))


def decode_pieces(df: DataFrame, model: PieceModel) -> DataFrame:
    """Decode ``piece_ids`` into a ``decoded`` text column, overwriting any existing column of that name.

    Decoding restores the original text, except that U+2581, the model's whitespace marker, becomes a space.
    A null array yields null. Control ids, null elements and out-of-range ids are skipped, and invalid UTF-8
    bytes become U+FFFD.
    """
    decoder = _build_decoder(model)

    @arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                pa.array(decoder(ids[rows]), pa.string())
                for rows in chunk_ranges(_lengths(ids))
            ]
        )

    piece_ids = col("piece_ids").cast("array<int>")
    return df.withColumn("decoded", when(piece_ids.isNotNull(), decode(piece_ids)))


def _build_decoder(model: PieceModel) -> Decoder:
    surfaces = pa.array([*model.surfaces(), b""], pa.binary())
    vocab_size = model.size
    prefix = model.prefix

    def decode(id_lists: pa.Array) -> list[str]:
        ids = id_lists.flatten().fill_null(vocab_size).to_numpy()
        piece_bytes = surfaces.take(
            np.where((ids >= 0) & (ids < vocab_size), ids, vocab_size)
        )
        text_bytes = pc.binary_join(
            to_list_array(piece_bytes, prefix_sums(_lengths(id_lists))), b""
        )
        return [
            text.decode("utf-8", "replace").removeprefix(prefix)
            for text in text_bytes.to_pylist()
        ]

    return decode


def _build_lexicon(
    texts: DataFrame, model: PieceModel, splitter: WordSplitter
) -> DataFrame:
    """Materialize the ``key``, ``count`` and ``code`` of every distinct word."""
    counts = texts.mapInArrow(
        lambda batches: _count_words(batches, splitter), "word string, count bigint"
    )
    # Hashes do not compress, so shuffle the words without them and rehash afterwards.
    word_hash = xxhash64("word")
    checksum = crc32("word")
    # Repartition explicitly so Spark does not coalesce small partitions that the lattice is about to fan out.
    words = (
        repartition_for_fanout(counts, word_hash)
        .groupBy(word_hash.alias("slot"), "word")
        .agg(F.sum("count").alias("count"))
    )
    encoded = segment_words(words.withColumn("check", checksum), model).select(
        "word", "count", "code"
    )
    with default_settings(texts.sparkSession, _SORT_AGGREGATE_CONF):
        return stored(
            encoded.mapInArrow(_add_word_keys, "key bigint, count bigint, code binary"),
            "lexicon",
        )


def _add_word_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, words in iter_text_chunks(batch["word"]):
            yield batch[rows].set_column(0, "key", pa.array(hash_words(words)))


def _count_words(
    batches: Iterator[pa.RecordBatch], splitter: WordSplitter
) -> Iterator[pa.RecordBatch]:
    """Yield partial word counts for a partition, flushing when the number of distinct words reaches the threshold."""
    seen_keys, counts, word_tables = np.empty(0, np.int64), np.empty(0, np.int64), []

    def flush() -> list[pa.RecordBatch]:
        sorted_words = pa.concat_tables(word_tables).sort_by("key")["word"]
        # Rows with the same count and length differ only in their characters, so they compress best when adjacent.
        output_order = np.lexsort([pc.binary_length(sorted_words).to_numpy(), counts])
        return (
            pa.table({"word": sorted_words, "count": counts})
            .take(output_order)
            .to_batches(2**16)
        )

    for batch in batches:
        for _, texts in iter_text_chunks(batch.column(0)):
            joined_text, offsets, keys, _ = splitter.split(texts)
            key_order = np.argsort(keys)
            _, first_idx, chunk_counts = np.unique(
                keys[key_order], return_index=True, return_counts=True
            )
            unique_idx = key_order[first_idx]
            seen_idx = find_sorted_indices(seen_keys, keys[unique_idx])
            counts[seen_idx[seen_idx >= 0]] += chunk_counts[seen_idx >= 0]
            new_idx = unique_idx[seen_idx < 0]
            words = [
                joined_text[start:end]
                for start, end in zip(
                    offsets[new_idx].tolist(), offsets[new_idx + 1].tolist()
                )
            ]
            word_tables.append(
                pa.table({"key": keys[new_idx], "word": pa.array(words, pa.string())})
            )
            pos = np.searchsorted(seen_keys, keys[new_idx])
            seen_keys, counts = np.insert(seen_keys, pos, keys[new_idx]), np.insert(
                counts, pos, chunk_counts[seen_idx < 0]
            )
            if len(seen_keys) >= _WORD_COUNT_FLUSH_THRESHOLD:
                yield from flush()
                seen_keys, counts, word_tables = seen_keys[:0], counts[:0], []
    if word_tables:
        yield from flush()


def _count_digits() -> Column:
    return length(F.bin("count")).cast("byte").alias("digits")


def _min_count_for_budget(
    lexicon: DataFrame, entry_bytes: Column, budget_bytes: int
) -> int:
    """Return the smallest power of two such that all words with at least that count fit in ``budget_bytes``."""
    buckets = lexicon.groupBy(_count_digits()).agg(F.sum(entry_bytes)).collect()
    for bit_length, bucket_bytes in sorted(buckets, reverse=True):
        budget_bytes -= bucket_bytes
        if budget_bytes < 0:
            return 2**bit_length
    return 1


def _encode_by_broadcast(
    docs: DataFrame,
    lexicon_bc: Broadcast[Lexicon],
    splitter: WordSplitter,
    decode: Decoder,
) -> DataFrame:
    """Encode texts whose words are all in the broadcast lexicon."""

    @arrow_udf(_ENCODING_SCHEMA)
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for rows, chunk in iter_text_chunks(texts):
                ranks, offsets, _ = _rank_words(chunk, splitter, lexicon_bc.value)
                ids = _assemble_piece_ids(
                    ranks, offsets, lexicon_bc.value, pa.array([], pa.binary())
                )
                yield _build_encoding_array(
                    ids, texts[rows].is_null(), map(operator.eq, chunk, decode(ids))
                )

    return with_struct_fields(docs, encode(col("text").cast("string")))


def _encode_by_join(
    docs: DataFrame,
    rare_lexicon: DataFrame,
    lexicon_bc: Broadcast[Lexicon],
    splitter: WordSplitter,
    decode: Decoder,
) -> DataFrame:
    """Encode texts from their packed word ranks, joining to ``rare_lexicon`` for words that were not broadcast."""

    def get_rare_keys(texts: list[str]) -> list[pa.Array]:
        ranks, offsets, keys = _rank_words(texts, splitter, lexicon_bc.value)
        return [
            to_list_array(
                keys[ranks == _RARE_RANK], prefix_sums(ranks == _RARE_RANK)[offsets]
            )
        ]

    def pack_texts(texts: list[str]) -> list:
        ranks, offsets, _ = _rank_words(texts, splitter, lexicon_bc.value)
        return [pack_varints(ranks, offsets), [_digest(text) for text in texts]]

    @arrow_udf(_ENCODING_SCHEMA)
    def encode_packed(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for packed_ranks, digests, rare_codes in batches:
            buffers, digests = (
                packed_ranks.fill_null(b"").to_pylist(),
                digests.fill_null(_digest("")).to_pylist(),
            )
            for rows in chunk_ranges(
                [len(buffer) for buffer in buffers], _DRAFT_CHUNK_BYTES
            ):
                ids = _assemble_piece_ids(
                    *unpack_varints(buffers[rows]),
                    lexicon_bc.value,
                    rare_codes[rows].flatten(),
                )
                round_trip = map(operator.eq, digests[rows], map(_digest, decode(ids)))
                yield _build_encoding_array(
                    ids, packed_ranks[rows].is_null(), round_trip
                )

    row_key = temp_column_name("row")
    packed = temp_column_name("draft")
    codes = temp_column_name("codes")
    keyed = docs.withColumn(row_key, xxhash64("doc_id", "text"))
    rare_keys = keyed.select(
        row_key,
        posexplode(map_text_chunks(get_rare_keys, "keys array<bigint>")["keys"]).alias(
            "place", "key"
        ),
    )
    ordered_codes = sort_array(collect_set(struct("place", "code")))["code"].alias(
        codes
    )
    # The join scatters a text's words across tasks, so partial aggregation there would only enlarge the shuffle.
    codes_by_row = (
        rare_keys.join(rare_lexicon, "key")
        .repartition(row_key)
        .groupBy(row_key)
        .agg(ordered_codes)
    )
    packed_docs = keyed.withColumn(
        packed,
        when(
            isnotnull("text"),
            map_text_chunks(pack_texts, "ranks binary, digest binary"),
        ),
    )
    joined = skew_join(packed_docs, codes_by_row, row_key, "left", sized_by=keyed)
    return with_struct_fields(
        joined, encode_packed(f"{packed}.ranks", f"{packed}.digest", codes)
    ).drop(row_key, packed, codes)


def _rank_words(
    texts: list[str], splitter: WordSplitter, lexicon: Lexicon
) -> tuple[np.ndarray, ...]:
    """Return each word's frequency rank, each text's offsets into the word sequence, and the word keys."""
    lexicon_keys, lexicon_ranks, _, _ = lexicon
    _, _, keys, offsets = splitter.split(texts)
    unique_keys, inverse = np.unique(keys, return_inverse=True)
    indices = find_sorted_indices(lexicon_keys, unique_keys)
    ranks = np.full(len(unique_keys), _RARE_RANK)
    ranks[indices >= 0] = lexicon_ranks[indices[indices >= 0]]
    return ranks[inverse], offsets, keys


def _assemble_piece_ids(
    ranks: np.ndarray, offsets: np.ndarray, lexicon: Lexicon, rare_codes: pa.Array
) -> pa.Array:
    """Concatenate the piece ids of each text's words. Rare words consume ``rare_codes`` in order."""
    _, _, id_offsets, lexicon_ids = lexicon
    is_rare = ranks == _RARE_RANK
    starts = id_offsets[ranks]
    if is_rare.sum() != len(rare_codes):
        raise RuntimeError(
            "a word is missing from the lexicon: the texts changed between two reads"
        )
    lengths = id_offsets[ranks + 1] - starts
    ids = lexicon_ids[ranges(starts, lengths)].astype(np.int32)
    if len(rare_codes):
        rare_ids, rare_lengths = _unpack_piece_ids(rare_codes, lexicon_ids.dtype)
        ids = np.insert(
            ids, np.repeat(prefix_sums(lengths)[:-1][is_rare], rare_lengths), rare_ids
        )
        lengths[is_rare] = rare_lengths
    return to_list_array(ids, prefix_sums(lengths)[offsets])


def _collect_lexicon(entries: DataFrame, id_type: np.dtype) -> Lexicon:
    """Collect size-checked lexicon entries to the driver, ranked by the bit length of their counts.

    Tasks pack entries with the same bit length into binary blocks, so collecting needs little more memory than
    the result.
    """

    def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for bit_length in batch["digits"].unique().to_pylist():
                block = batch.filter(pc.equal(batch["digits"], bit_length))
                ids, lengths = _unpack_piece_ids(block["code"], id_type)
                arrays = {
                    "keys": block["key"].to_numpy(),
                    "lengths": lengths.astype(np.int32),
                    "ids": ids,
                }
                yield pa.record_batch(
                    {"digits": [bit_length]}
                    | {name: [arr.tobytes()] for name, arr in arrays.items()}
                )

    schema = "digits bigint, keys binary, lengths binary, ids binary"
    # Partitions are fetched sequentially. Repartitioning limits their number while keeping the upstream scan parallel.
    packed = (
        entries.select(_count_digits(), "key", "code")
        .mapInArrow(pack_blocks, schema)
        .repartition(_COLLECT_PARTITIONS)
    )
    blocks = sorted(
        (row.asDict() for row in packed.toLocalIterator(True)),
        key=lambda block: -block["digits"],
    )

    def pop_and_concat(name: str, dtype: np.dtype | type) -> np.ndarray:
        return np.frombuffer(b"".join(block.pop(name) for block in blocks), dtype)

    keys = pop_and_concat("keys", np.int64)
    key_order = np.argsort(keys).astype(np.int32)
    id_offsets = np.pad(pop_and_concat("lengths", np.int32), (2, 0)).cumsum(
        dtype=np.int32
    )
    return keys[key_order], key_order + 1, id_offsets, pop_and_concat("ids", id_type)


def _unpack_piece_ids(
    codes: pa.Array, id_type: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened piece ids of all codes and the number of ids in each code."""
    joined = pc.binary_join(to_list_array(codes, [0, len(codes)]), b"")[0]
    ids = np.frombuffer(joined.as_buffer(), id_type.newbyteorder(">"))
    return ids, pc.binary_length(codes).to_numpy() // id_type.itemsize


def _build_encoding_array(
    ids: pa.ListArray, is_null: pa.Array, round_trip: Iterator[bool]
) -> pa.Array:
    masked = pa.ListArray.from_arrays(ids.offsets, ids.values, mask=is_null)
    return pa.StructArray.from_arrays(
        [masked, list(round_trip)], ["piece_ids", "round_trip"]
    )


def _digest(text: str) -> bytes:
    return hashlib.blake2b(text.encode(), digest_size=16).digest()


def _lengths(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_value_length(lists).fill_null(0).to_numpy()

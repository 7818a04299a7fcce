"""Tests for SentencePiece encoding against the reference encoder, and for encode/decode round trips."""

from __future__ import annotations

import os
import random
import struct
from pathlib import Path

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from tapledger.llm.arrays import pack_varints, unpack_varints
from tapledger.llm.piece_model import MAX_WORD_CHARS, PieceModel, hash_words
from tapledger.llm.pieces import decode_pieces, encode_pieces
from tapledger.llm.queries import document_pieces
from tapledger.llm.tables import PIECE_MODEL_FILE, load_default_piece_model
from tapledger.plans.hot_keys import HOT_KEY_ROWS_CONF
from tests.llm.corpus import generate_text, table
from tests.settings import session_setting

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "  two  spaces ",
    " " * 47 + "x",
    "a\tb\r\nc);\r",
    "😀漢字\U000e0001é\0",
    "a" * 301,
    "<s>",
]


@pytest.fixture(scope="module")
def model():
    return load_default_piece_model()


@pytest.fixture(scope="module")
def own_encoder():
    return SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL_FILE)
    )


def write_unigram_model(
    path: Path, scores: dict[str, float], *, byte_fallback: bool = True
) -> str:
    """Write a synthetic unigram model, encoding its protobuf fields by hand, and return the path."""

    def encode_field(field_number: int, payload: bytes) -> bytes:
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def serialize_piece(text: str, score: float, piece_type: int) -> bytes:
        return encode_field(
            1,
            encode_field(1, text.encode())
            + b"\x15"
            + struct.pack("<f", score)
            + bytes([0x18, piece_type]),
        )

    pieces = [
        serialize_piece("<unk>", 0, 2),
        *(
            serialize_piece(f"<0x{byte:02X}>", 0, 6)
            for byte in range(256 * byte_fallback)
        ),
    ]
    pieces += [serialize_piece(text, score, 1) for text, score in scores.items()]
    path.write_bytes(
        b"".join(pieces)
        + encode_field(2, bytes([0x98, 0x02, byte_fallback]))
        + encode_field(3, b"\x20\x00")
    )
    return str(path)


@pytest.mark.parametrize("broadcast_bytes", [2**26, 2_000])
def test_piece_ids_match_reference_encoder(spark, model, own_encoder, broadcast_bytes):
    rng = random.Random(1)
    pieces = [
        own_encoder.id_to_piece(piece_id).replace("▁", " ")
        for piece_id in range(259, model.size)
    ]
    random_texts = [
        "".join(rng.choices(pieces[:limit], k=40))
        for limit in (300, 3_000, None)
        for _ in range(60)
    ]
    rows = [
        (i % 7 or None, text, "old")
        for i, text in enumerate(EDGE_CASE_TEXTS * 2 + random_texts)
    ]
    docs_df = table(spark, rows, "doc_id bigint, text string, piece_ids string")
    decoded_rows = decode_pieces(
        encode_pieces(docs_df, model, broadcast_bytes=broadcast_bytes), model
    ).collect()
    assert len(decoded_rows) == len(rows)
    for row in decoded_rows:
        assert row.piece_ids == (
            None if row.text is None else own_encoder.encode(row.text)
        )
        assert row.decoded == row.text and row.round_trip


def test_unigram_model_selects_highest_scoring_segmentation(spark, tmp_path):
    rng = random.Random(2)
    pieces = [
        "▁",
        *"abc",
        *("".join(rng.choices("abc", k=rng.randint(2, 5))) for _ in range(60)),
        "▁a",
        "▁cb",
    ]
    # Integer scores produce many ties between segmentations.
    path = write_unigram_model(
        tmp_path / "unigram.model", {piece: -rng.randint(2, 7) for piece in pieces}
    )
    docs_df = table(
        spark, enumerate("".join(rng.choices("aaabbbccc é", k=60)) for _ in range(100))
    )
    reference_encoder = SentencePieceProcessor(model_file=path)
    assert all(
        row.piece_ids == reference_encoder.encode(row.text)
        for row in encode_pieces(docs_df, PieceModel(path)).collect()
    )


@pytest.mark.parametrize("broadcast_bytes", [0, 30])
def test_encodes_rare_words_in_long_texts_and_hot_key_duplicates(
    spark, tmp_path, broadcast_bytes
):
    rng = random.Random(3)
    path = write_unigram_model(
        tmp_path / "small.model", {"▁": -1, "a": -2, "b": -2, "ab": -3, "▁a": -2}
    )
    long_text = "".join(rng.choices("aab é", k=300_000))
    docs_df = table(
        spark,
        [(None, "ab aab ab")] * 200
        + [(1, long_text), (2, None), (3, ""), (4, "bab é")],
    )
    with session_setting(spark, HOT_KEY_ROWS_CONF, "50"):
        encoded_rows = encode_pieces(
            docs_df, PieceModel(path), broadcast_bytes=broadcast_bytes
        ).collect()
    reference_encoder = SentencePieceProcessor(model_file=path)
    assert len(encoded_rows) == 204 and all(row.round_trip for row in encoded_rows)
    assert all(
        row.piece_ids
        == (None if row.text is None else reference_encoder.encode(row.text))
        for row in encoded_rows
    )


def test_word_hash_is_independent_of_context(model):
    text_buffer, offsets, hashes, _ = model.splitter().split(
        [*EDGE_CASE_TEXTS[1:], "ab" * MAX_WORD_CHARS, generate_text(1, 50)]
    )
    words = [text_buffer[start:end] for start, end in zip(offsets, offsets[1:])]
    assert (
        hash_words(words[::-1])[::-1].tolist()
        == [hash_words([word])[0] for word in words]
        == hashes.tolist()
    )


def test_varints_are_compact_and_round_trip():
    values = np.array([0, 127, 128, 2**14 - 1, 2**14, 2**31])
    offsets = np.array([0, 0, 2, 4, 4, 6])
    packed = pack_varints(values, offsets).to_pylist()
    assert [len(chunk) for chunk in packed] == [0, 2, 4, 0, 8]
    assert [array.tolist() for array in unpack_varints(packed)] == [
        values.tolist(),
        offsets.tolist(),
    ]


def test_rejects_lossy_model(tmp_path):
    with pytest.raises(ValueError, match="not lossless"):
        PieceModel(
            write_unigram_model(
                tmp_path / "lossy.model", {"a": -1}, byte_fallback=False
            )
        )


def test_very_long_texts_and_words_round_trip(spark, model):
    docs_df = table(
        spark,
        [(1, "ab" * (MAX_WORD_CHARS + 9)), (2, (generate_text(1, 50) + "\n") * 2_000)],
    )
    assert all(
        row.decoded == row.text
        for row in decode_pieces(encode_pieces(docs_df, model), model).collect()
    )


def test_literal_whitespace_marker_is_flagged_as_round_trip_failure(spark, tmp_path):
    small_model = PieceModel(
        write_unigram_model(tmp_path / "small.model", {"a": -1, "▁": -1})
    )
    row = decode_pieces(
        encode_pieces(table(spark, [(1, "a▁a")]), small_model), small_model
    ).first()
    assert (row.decoded, row.round_trip) == ("a a", False)


def test_decode_handles_null_special_and_invalid_ids(spark, model, own_encoder):
    word_ids = own_encoder.encode("word")
    id_lists = [
        None,
        [],
        [1, *word_ids, None, -5, 10**6, 2],
        [own_encoder.piece_to_id("<0xFF>")],
    ]
    encoded_df = table(
        spark, [(ids, 1) for ids in id_lists], "piece_ids array<int>, decoded int"
    )
    assert [row.decoded for row in decode_pieces(encoded_df, model).collect()] == [
        None,
        "",
        "word",
        "\ufffd",
    ]


@pytest.mark.parametrize("rows", [[], [(1, ""), (2, None)]])
def test_encodes_input_without_words(spark, tmp_path, rows):
    small_model = PieceModel(write_unigram_model(tmp_path / "small.model", {"a": -1}))
    assert [
        row.piece_ids
        for row in encode_pieces(table(spark, rows), small_model).collect()
    ] == [[], None][: len(rows)]


def test_full_corpus_matches_reference_encoder(spark, small_data, own_encoder):
    encoded_df = document_pieces(spark, small_data).join(
        spark.read.parquet(f"{small_data}/documents.parquet"), "doc_id"
    )
    for row in encoded_df.collect():
        assert (
            row.round_trip
            and row.piece_ids == own_encoder.encode(row.text)
            and row.n_pieces == len(row.piece_ids)
        )

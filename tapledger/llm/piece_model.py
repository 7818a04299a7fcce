"""A SentencePiece model file as a table of pieces."""

from __future__ import annotations

import operator
import struct
from collections import defaultdict
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa

from tapledger.llm.arrays import prefix_sums
from tapledger.llm.words import code_points, word_hash_prefix_sums

SPACE = "\u2581"

# A run of this many characters without any safe cut is cut regardless, which bounds the lattice of one word.
MAX_WORD_CHARS = 2**14

# Field numbers and enumeration values of the public model format.
_PIECES, _TRAINER, _NORMALIZER = 1, 2, 3
_PIECE_TEXT, _PIECE_SCORE, _PIECE_KIND = 1, 2, 3
_ALGORITHM, _SPACE_AS_SUFFIX = 3, 24
_CHARACTER_MAP = 2
_DUMMY_PREFIX = 3
_SQUEEZE_SPACES = 4
_NORMAL = 1
_UNKNOWN = 2
_USER_DEFINED = 4
_BYTE = 6
_UNIGRAM, _BPE = 1, 2
_UNKNOWN_SURFACE = " \u2047 "

_PAIR_HASH_BITS = 22
_PIECE_TABLE_SCHEMA = pa.schema(
    {"piece": pa.string(), "code": pa.binary(), "score": pa.float64()}
    | dict.fromkeys(("tail", "head", "low", "high"), pa.int64())
)


class PieceModel:
    """A lossless unigram or BPE model: one with byte fallback that leaves characters and spaces as they are."""

    def __init__(self, path: str) -> None:
        parts = list(_fields(Path(path).read_bytes()))
        entries = [dict(_fields(value)) for number, value in parts if number == _PIECES]
        trainer, normalizer = (
            dict(_fields(dict(parts).get(number, b"")))
            for number in (_TRAINER, _NORMALIZER)
        )
        self._pieces = [entry[_PIECE_TEXT].decode() for entry in entries]
        self._scores = [
            struct.unpack("<f", entry.get(_PIECE_SCORE, bytes(4)))[0]
            for entry in entries
        ]
        self._kinds = [entry.get(_PIECE_KIND, _NORMAL) for entry in entries]
        self._algorithm = trainer.get(_ALGORITHM, _UNIGRAM)
        if (
            self._algorithm not in (_UNIGRAM, _BPE)
            or _USER_DEFINED in self._kinds
            or trainer.get(_SPACE_AS_SUFFIX)
        ):
            raise ValueError(f"{path} is not a plain unigram or BPE model")
        if (
            normalizer.get(_CHARACTER_MAP)
            or normalizer.get(_SQUEEZE_SPACES, True)
            or _BYTE not in self._kinds
        ):
            raise ValueError(
                f"{path} is not lossless: it normalizes text or has no byte fallback"
            )
        self._ids = {
            piece: number
            for number, piece in enumerate(self._pieces)
            if self._kinds[number] == _NORMAL
        }
        self.size = len(entries)
        self.id_type = np.dtype(">u2" if self.size <= 2**16 else ">u4")
        self.longest = max(map(len, self._ids))
        self.first_byte_id = self._kinds.index(_BYTE)
        self.prefix = " " if normalizer.get(_DUMMY_PREFIX, True) else ""

    def splitter(self) -> WordSplitter:
        """What tasks need to cut texts into the words of this model."""
        return WordSplitter(list(self._ids), self.prefix)

    def surfaces(self) -> list[bytes]:
        """The UTF-8 bytes that each id decodes to."""
        return [
            _surface_bytes(piece, kind)
            for piece, kind in zip(self._pieces, self._kinds)
        ]

    def table(self) -> pa.Table:
        """One row for each piece that an encoding can hold, with its id as bytes in ``code``.

        A unigram piece has its log probability as ``score``. A BPE piece has none, but forbids the pairs of
        neighbours across whose border it would arise first. A pair is numbered by the ``tail`` of its left piece
        plus the ``head`` of its right one, and is forbidden if each half lies between those of ``low`` and ``high``.
        """
        if self._algorithm == _UNIGRAM:
            return self._as_table(
                {piece: (self._scores[n], 0, 0, 1, 0) for piece, n in self._ids.items()}
            )
        merges = {
            piece: steps
            for piece in self._ids
            if len(steps := self._merges(piece)) == len(piece) - 1
        }
        times = {piece: self._time(piece, steps) for piece, steps in merges.items()}
        # Wherever a piece arises, it does so from the same two parts.
        lefts = {
            piece: piece[: steps[-1][1]] for piece, steps in merges.items() if steps
        }
        rights = {piece: piece[len(left) :] for piece, left in lefts.items()}
        heads = _PieceAncestryIndex(lefts, times)
        tails = _PieceAncestryIndex(rights, times)
        rows = {}
        for piece, time in times.items():
            low, high = 1, 0
            if piece in lefts:
                # Both parts must still be free when the piece is due. Of merges due at once, the leftmost wins.
                left, right = lefts[piece], rights[piece]
                low = tails.first[left] << 32 | heads.first[right]
                high = tails.last(left, operator.gt, time) << 32 | heads.last(
                    right, operator.ge, time
                )
            rows[piece] = 0.0, tails.first[piece] << 32, heads.first[piece], low, high
        return self._as_table(rows)

    def _as_table(self, rows: dict[str, tuple]) -> pa.Table:
        codes = [self._ids[piece].to_bytes(self.id_type.itemsize) for piece in rows]
        return pa.table(
            [list(rows), codes, *zip(*rows.values())], schema=_PIECE_TABLE_SCHEMA
        )

    def _merges(self, piece: str) -> list[tuple[int, int, int]]:
        """The start, seam and end of each merge that BPE makes among the characters of a piece."""
        cuts, steps = list(range(len(piece) + 1)), []
        while options := [
            step
            for step in zip(cuts, cuts[1:], cuts[2:])
            if piece[step[0] : step[2]] in self._ids
        ]:
            steps.append(
                max(
                    options,
                    key=lambda step: self._scores[self._ids[piece[step[0] : step[2]]]],
                )
            )
            cuts.remove(steps[-1][1])
        return steps

    def _time(self, piece: str, steps: list[tuple[int, int, int]]) -> tuple[float, ...]:
        """When a piece arises. One that outranks a part of itself has to wait for that part."""
        waits: list[float] = []
        for start, _, end in reversed(steps):
            delay = -self._scores[self._ids[piece[start:end]]]
            if not waits or delay > waits[-1]:
                waits.append(delay)
        return tuple(reversed(waits))


class _PieceAncestryIndex:
    """Numbers pieces so that each is followed by all that grow out of it on one side, the latest to do so first."""

    def __init__(self, parts: dict[str, str], times: dict[str, tuple]) -> None:
        self._times = times
        self._grown = defaultdict(list)
        self.first, self._last = {}, {}
        for piece in sorted(parts, key=times.get, reverse=True):
            self._grown[parts[piece]].append(piece)
        for character in sorted({*times, *self._grown} - parts.keys()):
            self._number(character)

    def last(
        self, part: str, is_later: Callable[[tuple, tuple], bool], time: tuple
    ) -> int:
        """The last number of the pieces in which ``part`` is used up only later than ``time``."""
        later = (
            self._last[piece]
            for piece in reversed(self._grown[part])
            if is_later(self._times[piece], time)
        )
        return next(later, self.first[part])

    def _number(self, piece: str) -> None:
        self.first[piece] = len(self.first)
        for grown in self._grown[piece]:
            self._number(grown)
        self._last[piece] = len(self.first) - 1


class WordSplitter:
    """Cuts texts between characters that stand side by side in no piece, so each word encodes on its own."""

    def __init__(self, pieces: list[str], prefix: str) -> None:
        self._prefix = prefix
        pairs = {
            piece[place : place + 2]
            for piece in pieces
            for place in range(len(piece) - 1)
        }
        self._joined_slots = _hash_char_pairs(code_points("".join(pairs)))[::2]

    def split(self, texts: list[str]) -> tuple[str, np.ndarray, np.ndarray, np.ndarray]:
        """The texts end to end in the model's spelling, the cuts, each word's key, and each text's first word."""
        spelled = [
            (self._prefix + text).replace(" ", SPACE) if text else "" for text in texts
        ]
        origins = prefix_sums(np.array([len(text) for text in spelled]))
        whole = "".join(spelled)
        codes = code_points(whole)
        apart = np.ones(2**_PAIR_HASH_BITS, bool)
        is_cut = np.ones(len(codes) + 1, bool)
        apart[self._joined_slots] = False
        is_cut[1:-1] = apart.take(_hash_char_pairs(codes))
        is_cut[origins] = True
        cuts = np.flatnonzero(is_cut)
        for word in np.flatnonzero(np.diff(cuts) > MAX_WORD_CHARS):
            is_cut[cuts[word] : cuts[word + 1] : MAX_WORD_CHARS] = True
        cuts = np.flatnonzero(is_cut)
        return (
            whole,
            cuts,
            _hash_word_spans(codes, cuts),
            np.searchsorted(cuts, origins),
        )


def hash_words(words: list[str]) -> np.ndarray:
    """The key that ``WordSplitter.split`` gives each of these words, wherever it stands."""
    return _hash_word_spans(
        code_points("".join(words)),
        prefix_sums(np.array([len(word) for word in words])),
    )


def _hash_word_spans(codes: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    return np.diff(word_hash_prefix_sums(codes + np.uint32(1), cuts[:-1])[cuts]).view(
        np.int64
    )


def _hash_char_pairs(codes: np.ndarray) -> np.ndarray:
    """A hash of each two neighbouring characters. A collision only forgoes a cut."""
    return (
        codes[:-1] * np.uint32(0x9E3779B1) + codes[1:] * np.uint32(0x85EBCA77)
    ) >> np.uint32(32 - _PAIR_HASH_BITS)


def _surface_bytes(piece: str, kind: int) -> bytes:
    if kind == _BYTE:
        return bytes([int(piece[1:-1], 16)])
    return (
        {_NORMAL: piece.replace(SPACE, " "), _UNKNOWN: _UNKNOWN_SURFACE}
        .get(kind, "")
        .encode()
    )


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """The numbers and raw values of the fields of a Protocol Buffers message."""
    place = 0
    while place < len(message):
        tag, place = _read_varint(message, place)
        if tag & 7 == 0:
            value, place = _read_varint(message, place)
        else:
            size, place = (
                _read_varint(message, place)
                if tag & 7 == 2
                else (8 if tag & 7 == 1 else 4, place)
            )
            value = message[place : place + size]
            place = place + size
        yield tag >> 3, value


def _read_varint(message: bytes, place: int) -> tuple[int, int]:
    value = shift = 0
    while message[place] & 0x80:
        value = value | (message[place] & 0x7F) << shift
        shift = shift + 7
        place = place + 1
    return value | message[place] << shift, place + 1

"""Vectorized tokenization and word hashing for batches of texts. All character offsets are in code points."""

from __future__ import annotations

import unicodedata
from collections.abc import Callable, Sequence

import numpy as np

from tapledger.llm.arrays import RollingHash, mix64, ranges, prefix_sums

# An alphabet maps a word character to its normalized form, and a separator to "".
Alphabet = Callable[[str], str]

_LATIN_CHARACTERS = 256


def letters(character: str) -> str:
    """Lowercase letters and combining marks, treating everything else as a separator."""
    return character.lower()[0] if unicodedata.category(character)[0] in "LM" else ""


def letters_and_digits(character: str) -> str:
    """Normalize like ``letters``, but also keep numeric characters."""
    return character if character.isnumeric() else letters(character)


def all_but_blanks(character: str) -> str:
    """Keep everything except ASCII whitespace, lowercasing only A to Z."""
    if character in " \t\n\v\f\r":
        return ""
    return character.lower() if character.isascii() else character


def code_points(text: str) -> np.ndarray:
    """Convert ``text`` to an array of Unicode code points."""
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def word_hash_prefix_sums(codes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Compute prefix sums where ``sums[start + n] - sums[start]`` hashes the first ``n`` characters of a word.

    Each position within a word has its own pseudorandom multiplier. ``codes`` must be positive within words.
    """
    lengths = np.diff(np.r_[0, starts, len(codes)])
    terms = mix64(np.arange(lengths.max()))[ranges(np.zeros_like(lengths), lengths)]
    terms *= codes
    return prefix_sums(terms)


class Words:
    """A batch of tokenized texts, stored in flat arrays.

    Text ``i`` starts at offset ``origins[i]`` in ``codes`` and spans words ``bounds[i]`` to ``bounds[i + 1] - 1``.
    """

    def __init__(self, texts: Sequence[str], alphabet: Alphabet) -> None:
        self.codes = _translate(code_points("\n".join(["", *texts, ""])), alphabet)
        is_word_char = self.codes != 0
        word_boundaries = np.flatnonzero(is_word_char[1:] != is_word_char[:-1]) + 1
        self.starts = word_boundaries[0::2]
        self.ends = word_boundaries[1::2]
        self.origins = (
            prefix_sums(np.array([len(text) + 1 for text in texts], np.int64)) + 1
        )
        self.bounds = np.searchsorted(self.starts, self.origins)
        self.counts = np.diff(self.bounds)
        self._sums = word_hash_prefix_sums(self.codes, self.starts)
        self.hashes = mix64(self._sums[self.ends] - self._sums[self.starts])

    def distinct(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of one occurrence of each distinct word, and the inverse indices as in ``np.unique``."""
        unique_hashes, inverse_indices = np.unique(self.hashes, return_inverse=True)
        word_indices = np.empty(len(unique_hashes), np.int64)
        word_indices[inverse_indices] = np.arange(len(inverse_indices))
        return word_indices, inverse_indices

    def stems(self, word_indices: np.ndarray, length: int) -> np.ndarray:
        """Hash the first ``length`` characters of the selected words, which must be at least that long."""
        starts = self.starts[word_indices]
        return mix64(~(self._sums[starts + length] - self._sums[starts]))

    def shingles(
        self, size: int, *, keep_short: bool = False
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of all ``size``-word shingles, and each text's offsets into that array.

        With ``keep_short``, a text with at least one but fewer than ``size`` words yields a single shorter shingle.
        """
        lengths = np.clip(self.counts, 1 if keep_short else size, size)
        counts = np.maximum(self.counts - lengths + 1, 0)
        hashes = RollingHash(self.hashes).windows(
            ranges(self.bounds[:-1], counts), np.repeat(lengths, counts)
        )
        return mix64(hashes), prefix_sums(counts)


def _translate(raw_codes: np.ndarray, alphabet: Alphabet) -> np.ndarray:
    """Map word characters to positive, normalized codes and separators to zero."""
    charset = [
        *range(_LATIN_CHARACTERS),
        *np.unique(raw_codes[raw_codes >= _LATIN_CHARACTERS]).tolist(),
    ]
    lookup_table = np.zeros(charset[-1] + 1, np.uint32)
    lookup_table[charset] = [
        ord(normalized) + 1 if (normalized := alphabet(chr(code))) else 0
        for code in charset
    ]
    return lookup_table.take(raw_codes)

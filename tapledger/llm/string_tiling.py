"""Greedy string tiling with running Karp-Rabin matching (Wise, 1993)."""

from __future__ import annotations

from collections import defaultdict, deque

import numpy as np

from tapledger.llm.arrays import RollingHash, find_sorted_indices, prefix_sums


class _TokenSequence:
    """A token sequence with a mask marking the tokens already covered by a tile."""

    def __init__(self, tokens: np.ndarray) -> None:
        self.tokens = tokens
        self.marked = np.zeros(len(tokens), bool)
        self._rolling = RollingHash(tokens)

    def free_windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offsets and hashes of all windows with no marked tokens."""
        marked_counts = prefix_sums(self.marked)
        starts = np.flatnonzero(marked_counts[length:] == marked_counts[:-length])
        return starts, self._rolling.windows(starts, length)


def greedy_tiles(
    pattern: np.ndarray, text: np.ndarray, min_match: int
) -> list[tuple[int, int, int]]:
    """Return tiles as ``(pattern start, text start, length)``, longest first, with no overlap in either sequence.

    Ties are broken by earliest position in the pattern, then in the text.
    """
    pattern_seq = _TokenSequence(pattern)
    text_seq = _TokenSequence(text)
    tiles = []

    def find_matches(length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the unmarked text windows whose hash matches an unmarked pattern window."""
        starts, hashes = text_seq.free_windows(length)
        is_match = (
            find_sorted_indices(np.sort(pattern_seq.free_windows(length)[1]), hashes)
            >= 0
        )
        return starts[is_match], hashes[is_match]

    max_match = min(len(pattern), len(text))
    while max_match >= min_match:
        # Binary search for the longest match. Try the upper bound first, because most matches are full copies.
        low, length = min_match - 1, max_match
        while low < max_match:
            low, max_match = (
                (length, max_match)
                if len(find_matches(length)[0])
                else (low, length - 1)
            )
            length = (low + max_match + 1) // 2
        if max_match < min_match:
            break
        text_starts_by_hash = defaultdict(deque)
        for start, window_hash in zip(
            *(values.tolist() for values in find_matches(max_match))
        ):
            text_starts_by_hash[window_hash].append(start)
        for start, window_hash in zip(
            *(values.tolist() for values in pattern_seq.free_windows(max_match))
        ):
            # Existing tiles are at least as long as this window, so checking its endpoints detects any overlap.
            while text_starts_by_hash[window_hash] and not (
                pattern_seq.marked[start] or pattern_seq.marked[start + max_match - 1]
            ):
                text_start = text_starts_by_hash[window_hash].popleft()
                pattern_span = slice(start, start + max_match)
                text_span = slice(text_start, text_start + max_match)
                is_unmarked = not (
                    text_seq.marked[text_start]
                    or text_seq.marked[text_start + max_match - 1]
                )
                if is_unmarked and np.array_equal(
                    pattern[pattern_span], text[text_span]
                ):
                    pattern_seq.marked[pattern_span] = text_seq.marked[text_span] = True
                    tiles.append((start, text_start, max_match))
        max_match = min(max_match - 1, int((~pattern_seq.marked).sum()))
    return tiles

"""Exact top-k dot product search over sparse vectors using a block-max inverted index.

Based on Ding and Suel, "Faster Top-k Document Retrieval Using Block-Max Indexes" (SIGIR 2011). All posting lists
are split at the same entry IDs and store their maximum weight per block. Summing these maxima over a query's terms
gives an upper bound on every score in the block, so blocks are scored in descending order of that bound until no
remaining block can change the result.
"""

from __future__ import annotations

import numpy as np

from tapledger.llm.arrays import ranges

_BLOCK_SIZE = 32
_INITIAL_BLOCKS = 4

# Round scores to this many decimals so that floating-point summation order cannot break a tie.
_DECIMALS = 12


class BlockMaxIndex:
    """Inverted index of non-negative vectors, built from parallel arrays of entry IDs, term IDs and weights."""

    def __init__(
        self,
        entries: np.ndarray,
        terms: np.ndarray,
        weights: np.ndarray,
        term_count: int,
    ) -> None:
        self._size = int(entries.max(initial=-1)) + 1
        num_blocks = -(-self._size // _BLOCK_SIZE)
        order = np.lexsort((entries, terms))
        self._entries = entries[order]
        self._weights = weights[order]
        # Store only non-empty (term, block) cells, so a large vocabulary costs no more than its postings.
        cells = (terms * num_blocks + entries // _BLOCK_SIZE)[order]
        cells, self._starts, self._lengths = np.unique(
            cells, return_index=True, return_counts=True
        )
        self._blocks, self._maxima = cells % num_blocks, np.maximum.reduceat(
            self._weights, self._starts
        )
        self._bounds = np.searchsorted(cells, np.arange(term_count + 1) * num_blocks)

    def search(
        self, terms: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the IDs and scores of the top ``k`` positive-scoring entries, highest first. Lower IDs win ties."""
        cell_counts = self._bounds[terms + 1] - self._bounds[terms]
        cells = ranges(self._bounds[terms], cell_counts)
        query_weights = np.repeat(weights, cell_counts)
        blocks = self._blocks[cells]
        upper_bounds = np.bincount(blocks, query_weights * self._maxima[cells])
        pending_blocks = np.argsort(-upper_bounds)[: np.count_nonzero(upper_bounds)]
        scores = np.zeros(self._size)
        top_entries = np.empty(0, np.int64)
        batch_size = _INITIAL_BLOCKS
        while len(pending_blocks):
            batch_indices = np.flatnonzero(
                np.bincount(pending_blocks[:batch_size], minlength=len(upper_bounds))[
                    blocks
                ]
            )
            lengths = self._lengths[cells[batch_indices]]
            postings = ranges(self._starts[cells[batch_indices]], lengths)
            products = self._weights[postings] * np.repeat(
                query_weights[batch_indices], lengths
            )
            scores += np.bincount(self._entries[postings], products, self._size).round(
                _DECIMALS
            )
            scored_entries = np.flatnonzero(scores)
            top_entries = scored_entries[
                np.argsort(-scores[scored_entries], kind="stable")[:k]
            ]
            pending_blocks = pending_blocks[batch_size:]
            batch_size = 4 * batch_size
            if len(top_entries) == k:
                pending_blocks = pending_blocks[
                    upper_bounds[pending_blocks] + 10.0**-_DECIMALS
                    >= scores[top_entries[-1]]
                ]
        return top_entries, scores[top_entries]

"""Hashes and ragged arrays in NumPy, for the work inside a task."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa

_BASE = 0x9E3779B97F4A7C15
_INVERSE_BASE = pow(_BASE, -1, 2**64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble integers one to one into 64 well-spread bits (the SplitMix64 finalizer)."""
    mixed = values.astype(np.uint64) + np.uint64(_BASE)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(factor)
    return mixed ^ (mixed >> np.uint64(31))


def prefix_sums(values: np.ndarray) -> np.ndarray:
    """The sums of the first 0, 1, ... ``len(values)`` values."""
    sums = np.zeros(
        len(values) + 1, np.uint64 if values.dtype == np.uint64 else np.int64
    )
    np.cumsum(values, out=sums[1:])
    return sums


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers ``start, ..., start + length - 1`` of each range, one range after the other."""
    bounds = prefix_sums(lengths)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)


def run_indices(lengths: np.ndarray) -> np.ndarray:
    """For each element of consecutive runs with these lengths, the number of its run."""
    return np.repeat(np.arange(len(lengths)), lengths)


def find_sorted_indices(keys: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """The place of each wanted value in the sorted ``keys``, or -1."""
    if not len(keys):
        return np.full(len(wanted), -1)
    places = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[places] == wanted, places, -1)


def distinct_in_runs(
    values: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct values of each run ``values[bounds[i]:bounds[i + 1]]``, and the new bounds."""
    values = values.copy()
    for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        values[start:end].sort()
    is_new = np.ones(len(values) + 1, bool)
    is_new[1:-1] = values[1:] != values[:-1]
    is_new[bounds] = True
    return values[is_new[:-1]], prefix_sums(is_new)[bounds]


def to_list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.ListArray:
    """One Arrow list for each run of ``values``."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def pack_varints(numbers: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """One binary value for each run of non-negative numbers: seven bits to a byte, so small numbers are short."""
    sizes = 1 + np.searchsorted(128 ** np.arange(1, 9), numbers, "right")
    ends = prefix_sums(sizes)
    digits = (
        np.repeat(numbers, sizes) >> 7 * ranges(np.zeros_like(sizes), sizes)
    ).astype(np.uint8) | np.uint8(128)
    digits[ends[1:] - 1] &= 127
    packed = digits.tobytes()
    return pa.array(
        [packed[start:end] for start, end in pairwise(ends[bounds].tolist())],
        pa.binary(),
    )


def unpack_varints(packed: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The numbers and bounds that ``pack_varints`` was given."""
    digits = np.frombuffer(b"".join(packed), np.uint8)
    ends = np.r_[0, np.flatnonzero(digits < 128) + 1]
    sizes = np.diff(ends)
    values = (digits & 127).astype(np.int64) << 7 * ranges(np.zeros_like(sizes), sizes)
    bounds = np.searchsorted(
        ends, prefix_sums(np.array([len(run) for run in packed], np.int64))
    )
    return np.diff(prefix_sums(values)[ends]), bounds


class RollingHash:
    """Karp-Rabin hashes of any windows of a sequence, each in constant time."""

    def __init__(self, values: np.ndarray) -> None:
        self._sums = prefix_sums(
            values * np.cumprod(np.full(len(values), _BASE, np.uint64))
        )
        self._unshift = np.cumprod(np.full(len(values) + 1, _INVERSE_BASE, np.uint64))

    def windows(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """The hash of each ``values[start:start + length]``."""
        return (self._sums[starts + lengths] - self._sums[starts]) * self._unshift[
            starts
        ]


def connected_component_labels(
    size: int, first: np.ndarray, second: np.ndarray
) -> np.ndarray:
    """For each of the nodes ``0 .. size - 1``, the least node that the given edges connect it to."""
    least = np.arange(size)
    while (apart := first != second).any():
        first, second = first[apart], second[apart]
        np.minimum.at(least, np.maximum(first, second), np.minimum(first, second))
        while ((further := least[least]) != least).any():
            least = further
        first, second = least[first], least[second]
    return least

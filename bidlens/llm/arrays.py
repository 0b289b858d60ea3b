"""NumPy helpers for ragged arrays: many short segments stored contiguously in one flat array."""

from collections.abc import Mapping

import numpy as np
import pandas as pd

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15
_FIRST = 0xBF58476D1CE4E5B9
_SECOND = 0x94D049BB133111EB


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = values ^ (values >> 30)
    values *= _FIRST
    values ^= values >> 27
    values *= _SECOND
    values ^= values >> 31
    return values


def mix64_scalar(value: int) -> int:
    """Compute ``mix64`` for a single Python integer."""
    value %= 2**64
    value = (value ^ value >> 30) * _FIRST % 2**64
    value = (value ^ value >> 27) * _SECOND % 2**64
    return value ^ value >> 31


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:], dtype=np.int64)
    return offsets


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_length_encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the value and length of each run of consecutive equal elements."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    starts = np.flatnonzero(is_run_start)
    return values[starts], np.diff(starts, append=len(values))


def sum_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integers between consecutive offsets. Segments may be empty."""
    return np.diff(lengths_to_offsets(values)[offsets])


def hash_segments(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute an order-sensitive 64-bit hash of each non-empty segment of unsigned values."""
    if not len(lengths):
        return np.zeros(0, np.uint64)
    multipliers = (
        mix64(np.arange(1, lengths.max() + 1, dtype=np.uint64) * GOLDEN_RATIO_64) | 1
    )
    weighted = multipliers[concat_ranges(0, lengths)]
    weighted *= values
    return mix64(np.add.reduceat(weighted, lengths_to_offsets(lengths)[:-1]))


class IntegerMap:
    """An integer hash map with vectorized key lookup."""

    def __init__(self, entries: Mapping[int, int], default: int):
        self._keys = pd.Index(list(entries), dtype=np.int64)
        self._values = np.array([*entries.values(), default], np.int64)

    def __getitem__(self, keys: np.ndarray) -> np.ndarray:
        return self._values[self._keys.get_indexer(keys)]

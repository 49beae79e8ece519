"""NumPy helpers for hashing and run-length encoding."""

import numpy as np

# An odd multiplier for polynomial hashes, followed by the SplitMix64 finalizer multipliers.
HASH_BASE = np.uint64(0x9E3779B97F4A7C15)
_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_SECOND = np.uint64(0x94D049BB133111EB)


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Map integers to well-distributed 64-bit hashes with the bijective SplitMix64 finalizer."""
    hashes = values.astype(np.uint64)
    hashes ^= hashes >> 30
    hashes *= _FIRST
    hashes ^= hashes >> 27
    hashes *= _SECOND
    hashes ^= hashes >> 31
    return hashes


def concat_aranges(lengths: np.ndarray) -> np.ndarray:
    """Concatenate `np.arange(n)` for each length `n`: [2, 3] gives [0, 1, 0, 1, 2]."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return is_run_start.nonzero()[0]


def run_length_encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the value and length of each run of equal values."""
    bounds = np.concatenate([run_starts(values), [len(values)]])
    return values[bounds[:-1]], bounds[1:] - bounds[:-1]


def distinct(values: np.ndarray) -> np.ndarray:
    """Return distinct values in ascending order. For hashes, sorting is faster than `np.unique`."""
    sorted_values = np.sort(values)
    return sorted_values[run_starts(sorted_values)]


def find_sorted_indices(sorted_array: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of each value in the ascending `sorted_array`, or -1 if not found."""
    if not len(sorted_array):
        return np.full(len(values), -1)
    indices = np.minimum(sorted_array.searchsorted(values), len(sorted_array) - 1)
    return np.where(sorted_array[indices] == values, indices, -1)

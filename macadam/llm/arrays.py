"""NumPy helpers for Spark tasks: hashing, ragged arrays and sorted-key lookups."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

# 2^64 divided by the golden ratio, and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MULTIPLIERS[1]
    values ^= values >> 31
    return values


def generate_seeds(count: int) -> np.ndarray:
    """Generate ``count`` deterministic pseudorandom 64-bit seeds."""
    return mix64(np.arange(1, count + 1, dtype=np.uint64) * GOLDEN_GAMMA)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert list lengths to start offsets in a flat array, followed by the final end offset."""
    offsets = np.zeros(len(counts) + 1, np.int64)
    np.cumsum(counts, out=offsets[1:])
    return offsets


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the list that each element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges of ``counts[i]`` consecutive integers starting at ``starts[i]``."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


class Multisets(NamedTuple):
    """Flattened multisets: sorted distinct ``values`` and their ``counts``, split by ``offsets``."""

    values: np.ndarray
    counts: np.ndarray
    offsets: np.ndarray


def build_multisets(values: np.ndarray, offsets: np.ndarray) -> Multisets:
    """Return each list's distinct values and their counts. Sorts the input lists in place."""
    bounds = offsets.tolist()
    for start, end in zip(bounds, bounds[1:]):
        values[start:end].sort()
    is_run_start = np.ones(len(values) + 1, bool)
    is_run_start[1:-1] = values[1:] != values[:-1]
    is_run_start[offsets] = True
    run_starts = np.flatnonzero(is_run_start)
    return Multisets(
        values[run_starts[:-1]],
        np.diff(run_starts),
        np.searchsorted(run_starts, offsets),
    )


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array of 64-bit values that maps to Spark's ``array<bigint>``."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values.view(np.int64))


def locate(keys: np.ndarray, query_keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Binary-search the sorted ``keys`` for each of ``query_keys``.

    Returns the indices of the matched query keys and of their first occurrences in ``keys``.
    """
    positions = np.searchsorted(keys, query_keys)
    matched_indices = np.flatnonzero(positions < len(keys))
    matched_indices = matched_indices[
        keys[positions[matched_indices]] == query_keys[matched_indices]
    ]
    return matched_indices, positions[matched_indices]


class HashSet:
    """Sorted 64-bit keys with a single-hash Bloom filter that rejects most misses in O(1)."""

    def __init__(self, keys: np.ndarray):
        self.keys = keys
        self._shift = 64 - max(16, (8 * len(keys)).bit_length())
        self._occupied = np.zeros(1 << (64 - self._shift), bool)
        self._occupied[self._slots(keys)] = True

    def locate(self, query_keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        candidate_indices = np.flatnonzero(self._occupied[self._slots(query_keys)])
        matched_indices, positions = locate(self.keys, query_keys[candidate_indices])
        return candidate_indices[matched_indices], positions

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.view(np.uint64) * GOLDEN_GAMMA) >> self._shift).view(np.int64)

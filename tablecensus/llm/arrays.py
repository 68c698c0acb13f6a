"""NumPy helpers for ragged arrays: many short segments stored contiguously in one flat array.

Segment ``i`` is ``values[offsets[i]:offsets[i + 1]]``, as in Arrow's list layout.
"""

from collections.abc import Iterator

import numpy as np

GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 mixing function."""
    mixed = values.astype(np.uint64) + GOLDEN_GAMMA
    mixed ^= mixed >> 30
    mixed *= 0xBF58476D1CE4E5B9
    mixed ^= mixed >> 27
    mixed *= 0x94D049BB133111EB
    mixed ^= mixed >> 31
    return mixed


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the 64-bit sum of each segment, or 0 for an empty segment."""
    totals = np.zeros(
        len(offsets) - 1, np.float64 if values.dtype.kind == "f" else np.int64
    )
    non_empty = offsets[1:] > offsets[:-1]
    totals[non_empty] = np.add.reduceat(
        values, offsets[:-1][non_empty], dtype=totals.dtype
    )
    return totals


def segment_cumsum(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the inclusive cumulative sum within each segment."""
    prefix_sums = np.concatenate([[0], np.cumsum(values)])
    return prefix_sums[1:] - np.repeat(prefix_sums[offsets[:-1]], np.diff(offsets))


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive rows that are equal in all columns."""
    is_boundary = np.zeros(len(columns[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for column in columns:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(is_boundary)


def count_values(
    values: np.ndarray, weights: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values in ascending order, and the count or total weight of each."""
    if weights is None:
        sorted_values = np.sort(values)
        offsets = run_offsets(sorted_values)
        return sorted_values[offsets[:-1]], np.diff(offsets)
    order = np.argsort(values)
    sorted_values = values[order]
    offsets = run_offsets(sorted_values)
    return sorted_values[offsets[:-1]], segment_sums(weights[order], offsets)


def lookup_sorted(
    keys: np.ndarray, values: np.ndarray, query_keys: np.ndarray
) -> np.ndarray:
    """Return the value for each query key, or 0 if it is missing. ``keys`` must be sorted in ascending order."""
    if not len(keys):
        return np.zeros(len(query_keys), values.dtype)
    indices = np.minimum(np.searchsorted(keys, query_keys), len(keys) - 1)
    return np.where(keys[indices] == query_keys, values[indices], 0)


def batch_slices(offsets: np.ndarray, batch_size: int) -> Iterator[slice]:
    """Yield slices of segments totaling at most ``batch_size`` values. An oversized segment gets its own batch."""
    start = 0
    while start < len(offsets) - 1:
        end = max(
            int(np.searchsorted(offsets, offsets[start] + batch_size, "right")) - 1,
            start + 1,
        )
        yield slice(start, end)
        start = end

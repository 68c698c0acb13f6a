"""Multikey quicksort (Bentley and Sedgewick, 1997), partitioning all active ranges in one vectorized NumPy step."""

import numpy as np

from tablecensus.llm.arrays import lengths_to_offsets, concat_ranges, segment_sums


def multikey_quicksort(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort the rows of a byte matrix, treating eight bytes as one symbol. The width must be a multiple of eight.

    Returns the stable sort order and the longest common prefix (LCP) array: the number of leading symbols that each
    sorted row shares with the previous one.
    """
    n_rows, width = keys.shape[0], keys.shape[1] // 8
    symbols = np.ascontiguousarray(keys).reshape(-1).view(">u8")
    order = np.arange(n_rows)
    lcp = np.full(n_rows, width)
    lcp[:1] = 0
    rng = np.random.default_rng(0)

    # Rows in active range ``i`` share their first ``depths[i]`` symbols. ``rows`` holds their indices, grouped by range.
    rows = order.copy()
    starts = np.array([0])
    sizes = np.array([n_rows])
    depths = np.array([0])
    while len(rows):
        offsets = lengths_to_offsets(sizes)
        current_symbols = symbols.take(rows * width + np.repeat(depths, sizes)).astype(
            np.uint64
        )
        a, b, c = current_symbols[
            offsets[:-1] + (rng.random((3, len(sizes))) * sizes).astype(np.int64)
        ]
        pivot = np.repeat(
            np.maximum(np.minimum(a, b), np.minimum(np.maximum(a, b), c)), sizes
        )
        below = current_symbols < pivot
        above = current_symbols > pivot
        n_below = segment_sums(below, offsets)
        n_above = segment_sums(above, offsets)

        equal_starts = starts + n_below
        above_starts = starts + sizes - n_above
        lcp[equal_starts[n_below > 0]] = depths[n_below > 0]
        lcp[above_starts[n_above > 0]] = depths[n_above > 0]
        rows = rows[
            np.argsort(above.view(np.int8) - below.view(np.int8), kind="stable")
        ]
        starts = np.concatenate([starts, equal_starts, above_starts])
        sizes = np.concatenate([n_below, above_starts - equal_starts, n_above])
        depths = np.concatenate([depths, depths + 1, depths])

        is_active = (sizes > 1) & (depths < width)
        row_is_active = np.repeat(is_active, sizes)
        order[concat_ranges(starts[~is_active], sizes[~is_active])] = rows[
            ~row_is_active
        ]
        rows = rows[row_is_active]
        starts = starts[is_active]
        sizes = sizes[is_active]
        depths = depths[is_active]
    return order, lcp

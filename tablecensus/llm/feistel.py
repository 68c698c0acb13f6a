"""A keyed permutation of 0 to n - 1 that any task can apply or invert without a lookup table.

A Feistel network permutes a domain rounded up to the next power of four. Out-of-range results are permuted again
until they are in range (cycle walking; Black and Rogaway, "Ciphers with Arbitrary Finite Domains", 2002).
"""

import hashlib
from collections.abc import Sequence

import numpy as np

from tablecensus.llm.arrays import splitmix64


def _derive_round_keys(key: str) -> np.ndarray:
    """Derive eight keys, one per Feistel round."""
    return np.frombuffer(hashlib.sha512(key.encode()).digest(), "<u8")


def _cycle_walk(
    indices: np.ndarray, size: int, round_keys: Sequence[np.uint64]
) -> np.ndarray:
    if len(indices) and not 0 <= indices.min() <= indices.max() < size:
        raise ValueError(f"Only numbers from 0 to {size - 1} are permuted")
    half_bits = max(((size - 1).bit_length() + 1) // 2, 1)
    half_mask = (1 << half_bits) - 1
    values = indices.astype(np.uint64)
    pending = np.arange(len(indices))
    while len(pending):
        left = values[pending] >> half_bits
        right = values[pending] & half_mask
        for round_key in round_keys:
            left, right = right, left ^ (splitmix64(right ^ round_key) & half_mask)
        # Undo the final swap so that reversing the round keys inverts the network.
        values[pending] = right << half_bits | left
        pending = pending[values[pending] >= size]
    return values.astype(np.int64)


def permute(indices: np.ndarray, size: int, key: str) -> np.ndarray:
    return _cycle_walk(indices, size, _derive_round_keys(key))


def unpermute(indices: np.ndarray, size: int, key: str) -> np.ndarray:
    return _cycle_walk(indices, size, _derive_round_keys(key)[::-1])

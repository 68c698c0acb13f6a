"""Adaptive prefix filtering (Wang, Li and Feng, "Can We Beat the Prefix Filtering?", 2012) over weighted groups.

All sets use the same global ordering, rarest shingle first. If a set of size n must share t shingles with another,
the first m shared shingles lie within its first n - t + m. A longer prefix therefore scans more postings, but can
require m matches instead of one before a pair is verified. Each set chooses its own m, and a pair uses the smaller.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tablecensus.llm.arrays import (
    lookup_sorted,
    segment_ids,
    run_offsets,
    segment_cumsum,
    segment_sums,
    count_values,
)

# ``groups`` and ``weights`` describe a set's shared shingles, rarest first. The first ``prefix`` entries are indexed.
MEMBER_SCHEMA = "key long, size long, copies long, matches long, prefix int, groups array<long>, weights array<long>"

# Maximum number of groups added to a prefix. This limits tuning only and never changes which pairs are found.
MAX_EXTENSION = 8

MATRIX_COLUMNS = 4096


def _segment_argmin(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the index of the first minimum in each segment. Segments must be non-empty."""
    min_indices = np.flatnonzero(
        values == np.repeat(np.minimum.reduceat(values, offsets[:-1]), np.diff(offsets))
    )
    return min_indices[np.searchsorted(min_indices, offsets[:-1])]


def choose_prefixes(
    shared_groups: np.ndarray, sets: pa.Table, min_percent: int
) -> pa.Table:
    """Return a ``MEMBER_SCHEMA`` row and a ``leader`` for each set with enough shared shingles to reach the threshold.

    The cost of a prefix is the number of postings scanned, plus one pass over the set per expected candidate. Each
    candidate needs ``matches`` shingle hits, so the candidate count is at most the total hits divided by ``matches``.
    """
    sets = sets.sort_by("key")
    keys, sizes, copies = (
        sets[name].to_numpy() for name in ("key", "n_shingles", "copies")
    )
    slack = (
        lookup_sorted(
            *count_values(shared_groups["key"], shared_groups["weight"]), keys
        )
        + sizes * -min_percent // 100
    )
    shared_groups = shared_groups[
        lookup_sorted(keys, slack >= 0, shared_groups["key"]).astype(bool)
    ]
    shared_groups = shared_groups.take(
        np.lexsort(
            (shared_groups["group"], shared_groups["holders"], shared_groups["key"])
        )
    )
    group_offsets = run_offsets(shared_groups["key"], shared_groups["group"])
    shared_groups, weights = shared_groups.take(group_offsets[:-1]), segment_sums(
        shared_groups["weight"], group_offsets
    )

    offsets = run_offsets(shared_groups["key"])
    rows = np.searchsorted(keys, shared_groups["key"][offsets[:-1]])
    set_indices = segment_ids(offsets)
    matches = segment_cumsum(weights, offsets) - slack[rows][set_indices]
    num_other_sets = shared_groups["holders"] - 1.0
    num_postings = segment_cumsum(num_other_sets, offsets)
    max_candidates = np.minimum(
        num_postings,
        segment_cumsum(num_other_sets * weights, offsets) / np.maximum(matches, 1),
    )
    is_valid_prefix = (matches >= 1) & (
        segment_cumsum(matches >= 1, offsets) <= 1 + MAX_EXTENSION
    )
    last_indices = _segment_argmin(
        np.where(
            is_valid_prefix,
            num_postings + max_candidates * np.diff(offsets)[set_indices],
            np.inf,
        ),
        offsets,
    )

    in_prefix = np.arange(len(shared_groups)) <= last_indices[set_indices]
    leaders = np.where(in_prefix, shared_groups["leader"], np.iinfo(np.int64).max)
    return pa.table(
        {
            "key": keys[rows],
            "size": sizes[rows],
            "copies": copies[rows],
            "matches": matches[last_indices],
            "prefix": (last_indices - offsets[:-1] + 1).astype(np.int32),
            "groups": pa.ListArray.from_arrays(offsets, shared_groups["group"]),
            "weights": pa.ListArray.from_arrays(offsets, weights),
            "leader": np.minimum.reduceat(leaders, offsets[:-1]),
        }
    )


class Members(NamedTuple):
    """A columnar batch of ``MEMBER_SCHEMA`` rows. The last four fields have one entry per (member, group) pair."""

    keys: np.ndarray
    sizes: np.ndarray
    copies: np.ndarray
    matches: np.ndarray
    owner: np.ndarray
    groups: np.ndarray
    weights: np.ndarray
    in_prefix: np.ndarray


def members_from_arrow(rows: pa.StructArray) -> Members:
    *scalars, prefix_lengths, groups, weights = rows.flatten()
    offsets = groups.offsets.to_numpy()
    member_indices = segment_ids(offsets)
    in_prefix = (
        np.arange(offsets[0], offsets[-1])
        < (offsets[:-1] + prefix_lengths.to_numpy())[member_indices]
    )
    entries = groups.flatten().to_numpy(), weights.flatten().to_numpy()
    return Members(
        *(column.to_numpy() for column in scalars), member_indices, *entries, in_prefix
    )


def _weight_matrix(
    members: Members, entry_mask: np.ndarray, groups: np.ndarray
) -> np.ndarray:
    column_indices = np.minimum(
        np.searchsorted(groups, members.groups), len(groups) - 1
    )
    present = entry_mask & (groups[column_indices] == members.groups)
    matrix = np.zeros((len(members.keys), len(groups)))
    matrix[members.owner[present], column_indices[present]] = members.weights[present]
    return matrix


def _overlaps(
    left: Members, left_mask: np.ndarray, right: Members, right_mask: np.ndarray
) -> np.ndarray:
    """Count the shingles shared by each (left, right) pair, using only the entries selected by the masks."""
    common_groups = np.intersect1d(left.groups[left_mask], right.groups[right_mask])
    overlaps = np.zeros((len(left.keys), len(right.keys)))
    for start in range(0, len(common_groups), MATRIX_COLUMNS):
        groups = common_groups[start : start + MATRIX_COLUMNS]
        overlaps += (
            _weight_matrix(left, left_mask, groups)
            @ np.sign(_weight_matrix(right, right_mask, groups)).T
        )
    return overlaps


def candidate_pairs(left: Members, right: Members) -> np.ndarray:
    """Return a mask of (left, right) pairs whose prefix overlap meets the smaller of their ``matches`` thresholds."""
    matched = _overlaps(
        left, left.in_prefix, right, right.in_prefix
    ) >= np.minimum.outer(left.matches, right.matches)
    return matched & np.not_equal.outer(left.keys, right.keys)


def verified_pairs(left: Members, right: Members, min_percent: int) -> np.ndarray:
    """Return a mask of candidate pairs whose full sets have a Jaccard similarity of at least ``min_percent``."""
    candidates = candidate_pairs(left, right)
    overlaps = _overlaps(
        left,
        candidates.any(axis=1)[left.owner],
        right,
        candidates.any(axis=0)[right.owner],
    )
    return candidates & (
        100 * overlaps
        >= min_percent * (np.add.outer(left.sizes, right.sizes) - overlaps)
    )

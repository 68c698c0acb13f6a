"""Sparse suffix array records for finding every duplicate window of a fixed length.

Shuffling a suffix for every position would multiply the data size by the window length. Instead, each window is
indexed by its *anchor* (minimizer): the position in the window whose next few bytes have the lowest hash. Identical
windows have the same relative anchor position, and about forty adjacent windows share an anchor. One record per
anchor, holding its suffix and the preceding bytes, therefore represents all of those windows.

A window's *reach* is its length in bytes from the anchor onward. Windows sort by those bytes, then by reach, then by
the bytes before the anchor, and finally by location, so duplicates are adjacent with the earliest occurrence first.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from numpy.lib.stride_tricks import sliding_window_view

from tablecensus.llm.arrays import (
    GOLDEN_GAMMA,
    splitmix64,
    lengths_to_offsets,
    batch_slices,
    concat_ranges,
    run_offsets,
)
from tablecensus.llm.blocks import concat_records, build_records
from tablecensus.llm.multikey import multikey_quicksort
from tablecensus.llm.texts import LEADING_BYTES, Texts, sliding_uint64

SPAN_DTYPE = np.dtype([("key", "i8"), ("start", "i4"), ("end", "i4")])

# Long enough that two anchors rarely match by chance.
MAX_ANCHOR_BYTES = 24

POSITIONS_PER_STEP = 1 << 15
WINDOWS_PER_SORT = 1 << 17


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def _to_big_endian(*columns: np.ndarray) -> np.ndarray:
    """Encode integers as eight bytes each, so that lexicographic order matches numeric order."""
    values = np.stack(columns, axis=1).astype(np.int64) ^ np.iinfo(np.int64).min
    return values.astype(">i8").view(np.uint8)


def merge_spans(spans: np.ndarray) -> np.ndarray:
    """Merge overlapping or adjacent ``SPAN_DTYPE`` records per document, sorted by key and start."""
    spans = spans.take(np.lexsort((spans["start"], spans["key"])))
    doc_offsets = run_offsets(spans["key"])
    doc_shift = np.repeat(doc_offsets[:-1], np.diff(doc_offsets)) << 32
    running_max_end = np.maximum.accumulate(spans["end"] + doc_shift)
    is_boundary = np.ones(len(spans) + 1, bool)
    is_boundary[1:-1] = (spans["start"] + doc_shift)[1:] > running_max_end[:-1]
    run_bounds = np.flatnonzero(is_boundary)
    merged = spans.take(run_bounds[:-1])
    merged["end"] = (running_max_end - doc_shift)[run_bounds[1:] - 1]
    return merged


class Suffixes:
    """Builds, partitions and compares suffix records for a fixed window size.

    A record holds the document ``key``, the ``anchor`` offset in that document, the minimum (``least``) and maximum
    (``most``) reach of its windows, and their bytes as ``context``, zero-padded to align the anchor at a fixed column.
    """

    def __init__(self, window_size: int) -> None:
        self.window = window_size
        self.anchor_bytes = min(MAX_ANCHOR_BYTES, -(-window_size // 4))
        self.before = -(-(window_size - self.anchor_bytes) // 8) * 8
        self.after = -(-window_size // 8) * 8
        context_field = "context", "u1", self.before + self.after
        self.layout = np.dtype(
            [
                context_field,
                ("key", "i8"),
                ("anchor", "i4"),
                ("least", "i2"),
                ("most", "i2"),
            ]
        )
        reach = np.arange(window_size + 1)[:, None]
        relative_pos = np.arange(-self.before, self.after)
        self.masks = (
            (relative_pos >= reach - window_size) & (relative_pos < reach)
        ).astype(np.uint8) * 255

    def _anchors(self, data: np.ndarray) -> np.ndarray:
        """Return the anchor of the window at each position, breaking hash ties by the leftmost position."""
        blocks = sliding_uint64(data).copy()
        count = len(data) - self.anchor_bytes + 1
        hashes = np.zeros(count, np.uint64)
        for offset in range(0, self.anchor_bytes, 8):
            hashes ^= hashes >> 32
            hashes += (
                blocks[offset : offset + count]
                & LEADING_BYTES[min(self.anchor_bytes - offset, 8)]
            )
            hashes *= GOLDEN_GAMMA
        hash_and_position = hashes >> 32 << 32 | np.arange(count, dtype=np.uint64)
        return _sliding_minimum(
            hash_and_position, self.window - self.anchor_bytes + 1
        ).astype(np.int32)

    def records(self, texts: Texts, keys: np.ndarray) -> Iterator[np.ndarray]:
        """Yield records covering every window, in batches of bounded size regardless of text length."""
        data, offsets = texts
        for chunk_start in range(0, len(data) - self.window + 1, POSITIONS_PER_STEP):
            chunk = data[
                chunk_start : chunk_start + POSITIONS_PER_STEP + self.window - 1
            ]
            low, high = np.searchsorted(
                offsets, [chunk_start, chunk_start + len(chunk) - 1], "right"
            )
            bounds = np.clip(offsets[low - 1 : high + 1] - chunk_start, 0, len(chunk))
            starts = concat_ranges(
                bounds[:-1], np.maximum(np.diff(bounds) - self.window + 1, 0)
            )
            anchors = self._anchors(chunk)[starts]
            run_bounds = run_offsets(anchors)
            anchors = anchors[run_bounds[:-1]].astype(np.int64)
            min_reach, max_reach = (
                starts[idx] + self.window - anchors
                for idx in (run_bounds[:-1], run_bounds[1:] - 1)
            )
            padded = np.concatenate(
                [np.zeros(self.before, np.uint8), chunk, np.zeros(self.after, np.uint8)]
            )
            context = sliding_window_view(padded, self.before + self.after)[anchors]
            text_idx = np.searchsorted(offsets, chunk_start + anchors, "right") - 1
            yield build_records(
                self.layout,
                context=context
                & (
                    self.masks.take(min_reach, axis=0)
                    | self.masks.take(max_reach, axis=0)
                ),
                key=keys[text_idx],
                anchor=chunk_start + anchors - offsets[text_idx],
                least=min_reach,
                most=max_reach,
            )

    def spans(self, records: np.ndarray) -> np.ndarray:
        """Return the byte span covered by the union of each record's windows."""
        start = records["anchor"] + records["least"] - self.window
        end = records["anchor"] + records["most"]
        return build_records(SPAN_DTYPE, key=records["key"], start=start, end=end)

    def _window_keys(self, context: np.ndarray, reach: np.ndarray) -> np.ndarray:
        window = context & self.masks.take(reach, axis=0)
        return np.hstack(
            [window[:, self.before :], _to_big_endian(reach), window[:, : self.before]]
        )

    def sort_keys(self, records: np.ndarray, reach: np.ndarray) -> np.ndarray:
        """Return the global sort key, as a byte string, for each record's window at the given ``reach``."""
        keys = np.hstack(
            [
                self._window_keys(records["context"], reach),
                _to_big_endian(records["key"], records["anchor"]),
            ]
        )
        return keys.view(f"S{keys.shape[1]}").ravel()

    def split(self, records: np.ndarray, range_bounds: np.ndarray) -> np.ndarray:
        """Return the records, splitting any whose windows cross a range partition boundary."""
        first_bucket, last_bucket = (
            self.bucket(records, range_bounds, records[field])
            for field in ("least", "most")
        )
        to_split = records.take(np.flatnonzero(first_bucket != last_bucket))
        window_counts = to_split["most"] - to_split["least"] + 1
        results = [records.take(np.flatnonzero(first_bucket == last_bucket))]
        for row_slice in batch_slices(
            lengths_to_offsets(window_counts), POSITIONS_PER_STEP
        ):
            record_idx = np.repeat(
                np.arange(row_slice.start, row_slice.stop), window_counts[row_slice]
            )
            reach = concat_ranges(
                to_split["least"][row_slice], window_counts[row_slice]
            )
            run_bounds = run_offsets(
                record_idx, self.bucket(to_split.take(record_idx), range_bounds, reach)
            )
            split_records = to_split.take(record_idx[run_bounds[:-1]])
            split_records["least"], split_records["most"] = (
                reach[run_bounds[:-1]],
                reach[run_bounds[1:] - 1],
            )
            split_records["context"] &= (
                self.masks[split_records["least"]] | self.masks[split_records["most"]]
            )
            results.append(split_records)
        return concat_records(results)

    def bucket(
        self, records: np.ndarray, range_bounds: np.ndarray, reach: np.ndarray
    ) -> np.ndarray:
        """Return the bucket of each record's window at ``reach``: the number of range bounds that sort before it."""
        buckets = np.empty(len(records), np.int64)
        for start in range(0, len(records), 4096):
            row_slice = slice(start, start + 4096)
            buckets[row_slice] = np.searchsorted(
                range_bounds, self.sort_keys(records[row_slice], reach[row_slice])
            )
        return buckets

    def _sorted(self, records: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Sort records by suffix.

        Returns the sort order, a lower bound in bytes on each record's longest common prefix (LCP) with the previous
        record, and a mask of records that match the previous one in full.
        """
        location_order = np.lexsort((records["anchor"], records["key"]))
        keys = np.empty((len(records), self.after + self.before + 8), np.uint8)
        keys[:, : self.after] = records["context"][location_order, self.before :]
        keys[:, self.after : -8] = records["context"][location_order, : self.before]
        keys[:, -8:] = _to_big_endian(
            records["least"].astype(np.int64) << 16 | records["most"]
        )[location_order]
        order, lcp_blocks = multikey_quicksort(keys)
        return location_order[order], 8 * lcp_blocks, 8 * lcp_blocks == keys.shape[1]

    def are_copies(self, records: np.ndarray) -> np.ndarray:
        """Return a mask of records that duplicate an earlier record in all of their windows."""
        prefixes = np.ascontiguousarray(
            records["context"][:, self.before : self.before + MAX_ANCHOR_BYTES]
        ).view(np.uint64)
        candidates = np.flatnonzero(
            pd.Index(splitmix64(prefixes).sum(axis=1)).duplicated(keep=False)
        )
        order, _, is_duplicate = self._sorted(records.take(candidates))
        duplicate_mask = np.zeros(len(records), bool)
        duplicate_mask[candidates[order[is_duplicate]]] = True
        return duplicate_mask

    def repeated_spans(self, records: np.ndarray) -> Iterator[np.ndarray]:
        """Yield ``SPAN_DTYPE`` records covering every window that duplicates an earlier one in ``records``."""
        order, lcp, is_duplicate = self._sorted(records)
        yield self.spans(records).take(order[is_duplicate])

        # A remaining suffix's longest match is with a sorted neighbour. Add 7 because the LCP is rounded down to
        # whole 8-byte blocks.
        order = order[~is_duplicate]
        lcp = lcp[~is_duplicate]
        max_reach = np.zeros(len(records), np.int64)
        max_reach[order] = np.minimum(
            records["most"][order], np.maximum(lcp, np.append(lcp[1:], 0)) + 7
        )
        candidates = np.flatnonzero(max_reach >= records["least"])
        candidates = candidates[
            np.lexsort((records["anchor"][candidates], records["key"][candidates]))
        ]
        records, min_reach, max_reach = (
            records.take(candidates),
            records["least"][candidates].astype(np.int64),
            max_reach[candidates],
        )

        start_counts, end_counts = (
            np.bincount(bounds, minlength=self.window + 2)
            for bounds in (min_reach, max_reach + 1)
        )
        for reach_slice in batch_slices(
            lengths_to_offsets(np.cumsum(start_counts - end_counts)), WINDOWS_PER_SORT
        ):
            start_reach = np.maximum(min_reach, reach_slice.start)
            counts = np.maximum(
                np.minimum(max_reach + 1, reach_slice.stop) - start_reach, 0
            )
            record_idx = np.repeat(np.arange(len(records)), counts)
            reach = concat_ranges(start_reach, counts)
            keys = self._window_keys(records["context"][record_idx], reach)
            order, lcp = multikey_quicksort(keys)
            duplicate_idx = order[8 * lcp == keys.shape[1]]
            end = records["anchor"][record_idx[duplicate_idx]] + reach[duplicate_idx]
            yield merge_spans(
                build_records(
                    SPAN_DTYPE,
                    key=records["key"][record_idx[duplicate_idx]],
                    start=end - self.window,
                    end=end,
                )
            )

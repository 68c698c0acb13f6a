"""Vectorized word and n-gram extraction over batches of texts stored in a single UTF-8 byte array."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tablecensus.llm.arrays import (
    GOLDEN_GAMMA,
    splitmix64,
    lengths_to_offsets,
    batch_slices,
    concat_ranges,
)

# ASCII whitespace delimits words. The regex and the byte lookup table match everything else.
SPACES = b"\x20\x09\x0a\x0b\x0c\x0d"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WORD_BYTES = bytes(byte not in SPACES for byte in range(256))

# Small enough that the arrays derived from one slice fit in the CPU cache.
SLICE_BYTES = 1 << 19

# Entry n is a bitmask that selects the first n bytes of a little-endian 64-bit integer.
LEADING_BYTES = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


class Texts(NamedTuple):
    """A batch of texts, where text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray


class Spans(NamedTuple):
    """Byte ranges in ``Texts.data``. The spans of text ``i`` start at index ``offsets[i]``."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


def texts_from_arrow(column: pa.Array | pa.ChunkedArray) -> Texts:
    """Return a ``Texts`` view of an Arrow string or binary column, treating nulls as empty strings."""
    if isinstance(column, pa.ChunkedArray):
        column = column.chunk(0) if column.num_chunks == 1 else column.combine_chunks()
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    if not len(column):
        return Texts(np.empty(0, np.uint8), np.zeros(1, np.int64))
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    return Texts(
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_column(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary column from a byte buffer and value offsets."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def iter_text_slices(
    column: pa.Array | pa.ChunkedArray, target_bytes: int = SLICE_BYTES
) -> Iterator[tuple[slice, Texts]]:
    """Yield (row slice, texts) batches of about ``target_bytes`` each, without splitting any text."""
    data, offsets = texts_from_arrow(column)
    for row_slice in batch_slices(offsets, target_bytes):
        bounds = offsets[row_slice.start : row_slice.stop + 1]
        yield row_slice, Texts(data[bounds[0] : bounds[-1]], bounds - bounds[0])


def translate_bytes(data: np.ndarray, table: bytes) -> np.ndarray:
    return np.frombuffer(data.tobytes().translate(table), np.uint8)


def ascii_lower(texts: Texts) -> Texts:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return Texts(np.frombuffer(texts.data.tobytes().lower(), np.uint8), texts.offsets)


def find_byte_runs(texts: Texts, class_table: bytes) -> Spans:
    """Find each text's maximal runs of bytes that ``class_table`` maps to the same nonzero class."""
    byte_classes = translate_bytes(texts.data, class_table)
    is_boundary = np.empty(len(byte_classes) + 1, bool)
    is_boundary[1:-1] = byte_classes[1:] != byte_classes[:-1]
    is_boundary[texts.offsets] = True
    in_run = byte_classes > 0
    starts = np.flatnonzero(is_boundary[:-1] & in_run)
    ends = np.flatnonzero(is_boundary[1:] & in_run) + 1
    return Spans(starts, ends, np.searchsorted(starts, texts.offsets))


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the little-endian uint64 starting at each byte offset, zero-padded past the end of the data."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def span_hashes(texts: Texts, spans: Spans) -> np.ndarray:
    """Compute a 64-bit hash of each span's bytes."""
    blocks = sliding_uint64(texts.data)
    lengths = spans.ends - spans.starts
    heads = blocks[spans.starts] & LEADING_BYTES[np.minimum(lengths, 8)]
    hashes = splitmix64(heads + lengths.astype(np.uint64) * GOLDEN_GAMMA)
    multiblock_idx = np.flatnonzero(lengths > 8)
    tail_counts = (lengths[multiblock_idx] - 1) >> 3
    span_idx = np.repeat(multiblock_idx, tail_counts)
    byte_offsets = 8 * concat_ranges(np.ones_like(tail_counts), tail_counts)
    tails = (
        blocks[spans.starts[span_idx] + byte_offsets]
        & LEADING_BYTES[np.minimum(lengths[span_idx] - byte_offsets, 8)]
    )
    hashes[multiblock_idx] += np.add.reduceat(
        splitmix64(tails ^ splitmix64(byte_offsets)),
        lengths_to_offsets(tail_counts)[:-1],
    )
    return hashes


def ngram_hashes(
    token_hashes: np.ndarray, offsets: np.ndarray, ngram_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of every token n-gram within each text, along with per-text offsets."""
    count = max(len(token_hashes) - ngram_size + 1, 0)
    ngrams = token_hashes[:count].copy()
    for i in range(1, ngram_size):
        ngrams *= GOLDEN_GAMMA
        ngrams += token_hashes[i : i + count]
    ngram_counts = np.maximum(np.diff(offsets) - ngram_size + 1, 0)
    return splitmix64(
        ngrams[concat_ranges(offsets[:-1], ngram_counts)]
    ), lengths_to_offsets(ngram_counts)

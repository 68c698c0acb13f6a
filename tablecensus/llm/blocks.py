"""Compressed blocks for shuffling many small records in few rows.

One Spark row per shingle or suffix would take several times the size of the source text. Instead, each task
packs its records into one compressed block per bucket, and Spark shuffles the blocks.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql.functions import lit, pmod

from tablecensus.llm.arrays import run_offsets

# ``kind`` identifies the block's record type.
BLOCK_SCHEMA = "bucket int, kind int, block binary"

# Parameters of a multiplicative hash that gives identical results in Spark and NumPy without overflowing.
MODULUS, MULTIPLIER = 2**31 - 1, 48271


def assign_buckets(values: np.ndarray, num_buckets: int) -> np.ndarray:
    return values % MODULUS * MULTIPLIER % MODULUS % num_buckets


def bucket_column(value: Column, num_buckets: int) -> Column:
    """Compute the bucket id for a long column, using the same hash as ``assign_buckets``."""
    return (pmod(value, lit(MODULUS)) * MULTIPLIER % MODULUS % num_buckets).cast("int")


def group_by_bucket(df: DataFrame, num_buckets: int) -> GroupedData:
    """Group rows by ``bucket``, with one partition per bucket."""
    return df.repartitionById(num_buckets, "bucket").groupBy("bucket")


def build_records(dtype: np.dtype, **fields: np.ndarray) -> np.ndarray:
    records = np.empty(len(next(iter(fields.values()))), dtype)
    for name, values in fields.items():
        records[name] = values
    return records


def concat_records(batches: list[np.ndarray]) -> np.ndarray:
    """Concatenate record arrays as raw bytes, which is faster than copying field by field."""
    return np.concatenate([batch.view(np.uint8) for batch in batches]).view(
        batches[0].dtype
    )


def rebatch_records(
    batches: Iterable[np.ndarray], target_bytes: int
) -> Iterator[np.ndarray]:
    """Merge record arrays into batches of about ``target_bytes`` to produce larger blocks."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= target_bytes:
            buffer = [concat_records(buffer)]
            buffered_bytes = 0
            yield buffer.pop()
    if buffered_bytes:
        buffer = [concat_records(buffer)]
        yield buffer.pop()


def _encode(records: np.ndarray) -> bytes:
    """Serialize records in columnar order. Numbers are split into byte planes so the high bytes compress well."""
    fields = (np.ascontiguousarray(records[name]) for name in records.dtype.names)
    planes = (
        field if field.ndim > 1 else field.view(np.uint8).reshape(len(field), -1).T
        for field in fields
    )
    return b"".join(plane.tobytes() for plane in planes)


def _decode(encoded: bytes, records: np.ndarray) -> None:
    data = np.frombuffer(encoded, np.uint8)
    for name in records.dtype.names:
        field = records[name]
        field_bytes = data[: field.nbytes]
        data = data[field.nbytes :]
        row_major = (
            field_bytes
            if field.ndim > 1
            else np.ascontiguousarray(field_bytes.reshape(-1, len(field)).T)
        )
        field[:] = row_major.view(field.dtype).reshape(field.shape)


def pack_blocks(
    records: np.ndarray, bucket_ids: np.ndarray, kind: int = 0
) -> pa.RecordBatch:
    """Pack records into one ``BLOCK_SCHEMA`` row per non-empty bucket, preserving order within each bucket."""
    order = np.argsort(
        bucket_ids.astype(np.min_scalar_type(bucket_ids.max(initial=0))), kind="stable"
    )
    offsets = run_offsets(bucket_ids[order])
    compress = zstandard.ZstdCompressor(level=1).compress
    blocks = [
        compress(_encode(records.take(order[start:end])))
        for start, end in zip(offsets[:-1], offsets[1:])
    ]
    return pa.record_batch(
        {
            "bucket": pa.array(bucket_ids[order[offsets[:-1]]], pa.int32()),
            "kind": pa.array([kind] * len(blocks), pa.int32()),
            "block": pa.array(blocks, pa.binary()),
        }
    )


def unpack_blocks(blocks: pa.Table, dtype: np.dtype, kind: int = 0) -> np.ndarray:
    """Decompress and decode all blocks of the given ``kind`` into one record array."""
    row_indices = np.flatnonzero(pc.equal(blocks["kind"], kind).to_numpy())
    compressed = [blocks["block"][i].as_buffer() for i in row_indices]
    counts = [
        zstandard.frame_content_size(block) // dtype.itemsize for block in compressed
    ]
    records, offset = np.empty(sum(counts), dtype), 0
    decompress = zstandard.ZstdDecompressor().decompress
    for block, count in zip(compressed, counts):
        _decode(decompress(block), records[offset : offset + count])
        offset += count
    return records

"""Build compact word shingle sets for a document similarity join.

Each document's shingles are shuffled once, as 64-bit hashes, to build an inverted index. A shingle unique to one
document only counts toward that set's size and is then dropped. Shingles with identical posting lists are
interchangeable, so they are collapsed into one *group* weighted by its shingle count. The hundreds of shingles
shared by two near-duplicates thus become a single entry.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode

from tablecensus.llm.arrays import (
    lookup_sorted,
    splitmix64,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
    segment_sums,
)
from tablecensus.llm.blocks import (
    BLOCK_SCHEMA,
    assign_buckets,
    group_by_bucket,
    rebatch_records,
    pack_blocks,
    build_records,
    unpack_blocks,
)
from tablecensus.llm.frames import task_bytes
from tablecensus.llm.texts import (
    WORD_BYTES,
    Texts,
    ascii_lower,
    ngram_hashes,
    find_byte_runs,
    iter_text_slices,
    span_hashes,
)

POSTING_DTYPE = np.dtype([("shingle", "i8"), ("key", "i8")])

# ``holders`` is the group's document frequency, and ``leader`` is the minimum key among those documents.
SHARED_GROUP_DTYPE = np.dtype(
    [
        ("key", "i8"),
        ("group", "i8"),
        ("weight", "i4"),
        ("holders", "i4"),
        ("leader", "i8"),
    ]
)

# Sample one in PROBE_STEP postings up front to detect hot shingles that would skew their bucket.
PROBE_STEP = 256
HOT_SHARE_OF_BUCKET = 1 / 8


def shingle_sets(texts: Texts, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes as a flat array, along with per-text offsets."""
    texts = ascii_lower(texts)
    words = find_byte_runs(texts, WORD_BYTES)
    word_counts = np.diff(words.offsets)
    pad_counts = np.where(word_counts > 0, np.maximum(shingle_size - word_counts, 0), 0)
    padded_hashes = np.insert(
        span_hashes(texts, words), np.repeat(words.offsets[1:], pad_counts), 0
    )
    shingles, offsets = ngram_hashes(
        padded_hashes, lengths_to_offsets(word_counts + pad_counts), shingle_size
    )
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        shingles[start:end].sort()
    is_first = np.ones(len(shingles) + 1, bool)
    is_first[1:-1] = shingles[1:] != shingles[:-1]
    is_first[offsets] = True
    return shingles[is_first[:-1]].view(np.int64), lengths_to_offsets(
        segment_sums(is_first[:-1], offsets)
    )


def _iter_shingle_sets(
    batches: Iterator[pa.RecordBatch], shingle_size: int
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    for batch in batches:
        for row_slice, texts in iter_text_slices(batch["text"]):
            yield batch[row_slice], *shingle_sets(texts, shingle_size)


def _fingerprints(shingles: np.ndarray, offsets: np.ndarray) -> list[bytes]:
    return [
        xxhash.xxh3_128_digest(shingles[start:end])
        for start, end in zip(offsets[:-1], offsets[1:])
    ]


def describe_sets(texts_df: DataFrame, shingle_size: int) -> DataFrame:
    """Return ``n_shingles``, a 128-bit ``fingerprint`` and sampled shingles (``probes``) per ``key`` and ``doc_id``."""

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch, shingles, offsets in _iter_shingle_sets(batches, shingle_size):
            salts = np.repeat(splitmix64(batch["key"].to_numpy()), np.diff(offsets))
            is_sampled = (shingles.view(np.uint64) + salts) < 2**64 // PROBE_STEP
            yield pa.record_batch(
                {
                    "key": batch["key"],
                    "doc_id": batch["doc_id"],
                    "n_shingles": np.diff(offsets),
                    "fingerprint": _fingerprints(shingles, offsets),
                    "probes": pa.ListArray.from_arrays(
                        lengths_to_offsets(segment_sums(is_sampled, offsets)),
                        shingles[is_sampled],
                    ),
                }
            )

    return texts_df.mapInArrow(
        summarize_partition,
        "key long, doc_id long, n_shingles long, fingerprint binary, probes array<long>",
    )


def _hot_shingles(
    sets_df: DataFrame, postings_per_bucket: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return shingles that would skew a bucket (at most a few per bucket) and their estimated document frequencies."""
    min_count = max(HOT_SHARE_OF_BUCKET * postings_per_bucket / PROBE_STEP, 4)
    counts_df = (
        sets_df.select(explode("probes").alias("shingle")).groupBy("shingle").count()
    )
    hot_counts = (
        counts_df.filter(col("count") >= min_count).toArrow().sort_by("shingle")
    )
    return hot_counts["shingle"].to_numpy(), np.minimum(
        hot_counts["count"].to_numpy() * PROBE_STEP, np.iinfo(np.int32).max
    )


def _iter_postings(
    batches: Iterator[pa.RecordBatch], shingle_size: int
) -> Iterator[np.ndarray]:
    """Yield postings, deduplicating identical shingle sets within the partition by keeping the first."""
    first_keys: dict[bytes, int] = {}
    for batch, shingles, offsets in _iter_shingle_sets(batches, shingle_size):
        keys, set_sizes = batch["key"].to_numpy(), np.diff(offsets)
        fingerprints = _fingerprints(shingles, offsets)
        is_first = [
            first_keys.setdefault(fingerprint, key) == key
            for fingerprint, key in zip(fingerprints, keys.tolist())
        ]
        keep_mask = np.repeat(is_first, set_sizes)
        yield build_records(
            POSTING_DTYPE,
            shingle=shingles[keep_mask],
            key=np.repeat(keys, set_sizes)[keep_mask],
        )


def _group_postings(
    postings: np.ndarray, hot_shingles: tuple[np.ndarray, np.ndarray]
) -> np.ndarray:
    """Return one ``SHARED_GROUP_DTYPE`` record per (group, document) pair in a bucket."""
    order = np.argsort(postings["shingle"])
    shingles = postings["shingle"][order]
    keys = postings["key"][order]
    posting_offsets = run_offsets(shingles)
    starts = posting_offsets[:-1]
    lengths = np.diff(posting_offsets)
    estimated_freqs = lookup_sorted(*hot_shingles, shingles[starts])
    shared_idx = np.flatnonzero((lengths > 1) | (estimated_freqs > 0))
    starts = starts[shared_idx]
    lengths = lengths[shared_idx]
    estimated_freqs = estimated_freqs[shared_idx]
    shingles = shingles[starts]
    keys = keys[concat_ranges(starts, lengths)]
    starts = lengths_to_offsets(lengths)[:-1]

    # Hot shingles are salted, so no bucket sees a full posting list. Each forms its own group, with a synthetic
    # leader that sorts before all document keys.
    is_hot = estimated_freqs > 0
    group_ids = np.where(
        is_hot, shingles, np.add.reduceat(splitmix64(keys), starts).view(np.int64)
    )
    leaders = np.where(
        is_hot, shingles | np.iinfo(np.int64).min, np.minimum.reduceat(keys, starts)
    )
    doc_freqs = np.where(is_hot, estimated_freqs, lengths)

    _, first_idx, weights = np.unique(group_ids, return_index=True, return_counts=True)
    shingle_idx = np.repeat(first_idx, lengths[first_idx])
    return build_records(
        SHARED_GROUP_DTYPE,
        key=keys[concat_ranges(starts[first_idx], lengths[first_idx])],
        group=group_ids[shingle_idx],
        weight=np.repeat(weights, lengths[first_idx]),
        holders=doc_freqs[shingle_idx],
        leader=leaders[shingle_idx],
    )


def shared_groups(
    texts_df: DataFrame,
    sets_df: DataFrame,
    shingle_size: int,
    n_postings: int,
    n_buckets: int,
) -> DataFrame:
    """Return blocks of ``SHARED_GROUP_DTYPE`` records bucketed by key. A group's weight may be split across records."""
    spark = texts_df.sparkSession
    hot_shingles_bc = spark.sparkContext.broadcast(
        _hot_shingles(sets_df, n_postings / n_buckets)
    )
    buffer_bytes = 3 * task_bytes(spark)

    def emit_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for postings in rebatch_records(
            _iter_postings(batches, shingle_size), buffer_bytes
        ):
            bucket_hashes = postings["shingle"].astype(np.uint64)
            hot_idx = np.flatnonzero(
                lookup_sorted(*hot_shingles_bc.value, postings["shingle"])
            )
            bucket_hashes[hot_idx] += splitmix64(postings["key"][hot_idx])
            yield pack_blocks(postings, (bucket_hashes >> 32) * n_buckets >> 32)

    def aggregate_bucket(blocks: pa.Table) -> pa.Table:
        records = _group_postings(
            unpack_blocks(blocks, POSTING_DTYPE), hot_shingles_bc.value
        )
        return pa.table(pack_blocks(records, assign_buckets(records["key"], n_buckets)))

    # Sort by key so that a retried task emits exactly the same postings.
    postings_df = (
        texts_df.select("key", "text")
        .sortWithinPartitions("key")
        .mapInArrow(emit_postings, BLOCK_SCHEMA)
    )
    return group_by_bucket(postings_df, n_buckets).applyInArrow(
        aggregate_bucket, BLOCK_SCHEMA
    )

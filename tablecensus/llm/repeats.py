"""Corpus-wide exact substring deduplication using a distributed suffix array.

The goal follows Lee et al., "Deduplicating Training Data Makes Language Models Better" (2022). Suffixes are
range-partitioned into equal-sized buckets using sampled bounds, and one task sorts each bucket. Ties are broken by
position, so even a very common substring is spread across as many buckets as needed. Each bound is the last suffix of
its bucket and is also copied into the next bucket, so that suffixes are compared across bucket boundaries.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    size,
    struct,
    substring,
    when,
    xxhash64,
)

from tablecensus.llm.arrays import lengths_to_offsets, segment_sums
from tablecensus.llm.blocks import (
    BLOCK_SCHEMA,
    assign_buckets,
    group_by_bucket,
    rebatch_records,
    concat_records,
    pack_blocks,
    build_records,
    unpack_blocks,
)
from tablecensus.llm.frames import (
    with_row_key,
    materialize,
    task_bytes,
    estimate_num_tasks,
    text_bytes,
)
from tablecensus.llm.suffixes import SPAN_DTYPE, Suffixes, merge_spans
from tablecensus.llm.texts import binary_column, texts_from_arrow
from tablecensus.operators.sequences import with_positions

SAMPLES_PER_BUCKET = 64

# Caps the broadcast range bounds at 52 MB for 100-byte windows. Beyond this limit, buckets get larger instead.
MAX_BUCKETS = 1 << 18

SUFFIX_KIND, SPAN_KIND = 0, 1


def _sample_range_bounds(texts: DataFrame, suffixes: Suffixes) -> np.ndarray:
    """Return sorted single-window records that range-partition all windows into roughly equal buckets."""
    total_bytes = text_bytes(texts)
    # Sorting needs twice as much memory as other operations on the same amount of text.
    num_buckets = min(
        estimate_num_tasks(texts.sparkSession, 2 * total_bytes), MAX_BUCKETS
    )
    stride = max(total_bytes // (num_buckets * SAMPLES_PER_BUCKET), 1)
    first_start = pmod(xxhash64("key"), lit(stride))
    last_start = octet_length("text") - suffixes.window
    starts = texts.filter(first_start <= last_start).withColumn(
        "start", explode(sequence(first_start, last_start, lit(stride)))
    )
    windows = starts.select(
        "key",
        "start",
        substring("text", col("start") + 1, suffixes.window).alias("text"),
    )

    def encode_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            records = concat_records(
                [
                    *suffixes.records(
                        texts_from_arrow(batch["text"]), batch["key"].to_numpy()
                    )
                ]
            )
            records["anchor"] += batch["start"].to_numpy()
            columns = {
                "sort_key": suffixes.sort_keys(records, records["least"]),
                "record": records,
            }
            row_offsets = np.arange(len(records) + 1)
            yield pa.record_batch(
                {
                    name: binary_column(
                        values.view(np.uint8), row_offsets * values.itemsize
                    )
                    for name, values in columns.items()
                }
            )

    sample, _ = with_positions(
        materialize(
            windows.mapInArrow(encode_windows, "sort_key binary, record binary")
        ),
        ["sort_key"],
    )
    bounds = sample.filter((col("position") + 1) % SAMPLES_PER_BUCKET == 0).select(
        "position", "record"
    )
    return texts_from_arrow(bounds.toArrow().sort_by("position")["record"]).data.view(
        suffixes.layout
    )


def _repeated_spans(texts: DataFrame, window: int) -> DataFrame:
    """Return possibly overlapping byte spans (``key``, ``start``, ``end``) covering all previously seen windows."""
    spark = texts.sparkSession
    suffixes = Suffixes(window)
    bounds_bc = spark.sparkContext.broadcast(_sample_range_bounds(texts, suffixes))
    num_buckets = len(bounds_bc.value) + 1
    buffer_bytes = 3 * task_bytes(spark)

    def partition_suffixes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        bounds = suffixes.sort_keys(bounds_bc.value, bounds_bc.value["least"])
        parts = (
            part
            for batch in batches
            for part in suffixes.records(
                texts_from_arrow(batch["text"]), batch["key"].to_numpy()
            )
        )
        for records in rebatch_records(parts, buffer_bytes):
            # Resolve duplicates within this batch map-side, so only their spans are shuffled.
            is_duplicate = suffixes.are_copies(records)
            duplicate_spans = merge_spans(suffixes.spans(records)[is_duplicate])
            yield pack_blocks(
                duplicate_spans,
                assign_buckets(duplicate_spans["key"], num_buckets),
                SPAN_KIND,
            )
            records = records.take(np.flatnonzero(~is_duplicate))
            records = suffixes.split(records, bounds)
            yield pack_blocks(
                records, suffixes.bucket(records, bounds, records["least"]), SUFFIX_KIND
            )

    def find_bucket_spans(blocks: pa.Table) -> pa.Table:
        lower_bound = bounds_bc.value[: blocks["bucket"][0].as_py()][-1:]
        records = concat_records(
            [lower_bound, unpack_blocks(blocks, suffixes.layout, SUFFIX_KIND)]
        )
        spans = merge_spans(
            concat_records(
                [
                    unpack_blocks(blocks, SPAN_DTYPE, SPAN_KIND),
                    *suffixes.repeated_spans(records),
                ]
            )
        )
        return pa.table({name: spans[name] for name in SPAN_DTYPE.names})

    # Sort by key so that a retried task produces identical output.
    blocks = texts.sortWithinPartitions("key").mapInArrow(
        partition_suffixes, BLOCK_SCHEMA
    )
    return group_by_bucket(blocks, num_buckets).applyInArrow(
        find_bucket_spans, "key long, start int, end int"
    )


def _remove_spans(
    column: pa.Array, span_lists: pa.Array, whole_characters: bool
) -> pa.StructArray:
    """Remove spans from each text, returning the merged spans as ``removed`` and the remaining bytes as ``kept``."""
    data, offsets = texts_from_arrow(column)
    starts, ends = (field.to_numpy() for field in span_lists.flatten().flatten())
    rows = np.repeat(
        np.arange(len(span_lists)), span_lists.value_lengths().fill_null(0).to_numpy()
    )
    spans = build_records(SPAN_DTYPE, key=rows, start=starts, end=ends)
    # A UTF-8 character has up to three continuation bytes.
    for _ in range(3 * whole_characters):
        start = offsets[rows] + spans["start"]
        end = offsets[rows] + spans["end"]
        spans["start"] -= (start > offsets[rows]) & (data[start] >> 6 == 0b10)
        spans["end"] += (end < offsets[rows + 1]) & (
            data.take(end, mode="clip") >> 6 == 0b10
        )
    spans = merge_spans(spans)

    boundaries = (
        np.stack([spans["start"], spans["end"]], axis=1) + offsets[spans["key"], None]
    )
    run_lengths = np.diff(boundaries.ravel(), prepend=0, append=len(data))
    retained_bytes = data[np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)]
    span_offsets = np.searchsorted(spans["key"], np.arange(len(offsets)))
    removed_spans = pa.record_batch(
        {"start": spans["start"], "end": spans["end"]}
    ).to_struct_array()
    retained_offsets = offsets - lengths_to_offsets(
        segment_sums(run_lengths[1::2], span_offsets)
    )
    result = {
        "removed": pa.ListArray.from_arrays(span_offsets, removed_spans),
        "kept": binary_column(retained_bytes, retained_offsets),
    }
    return pa.record_batch(result).to_struct_array()


def _deduplicate(
    documents: DataFrame, window: int, whole_characters: bool
) -> DataFrame:
    """Return each document as a ``row`` struct, with its ``removed`` spans and ``kept`` bytes."""
    if not 0 < window <= 4096:
        raise ValueError("A window has from 1 to 4,096 bytes")
    keyed_rows = with_row_key(documents)
    text = col("row.text").cast("binary")
    spans = materialize(
        _repeated_spans(keyed_rows.select("key", text.alias("text")), window)
    )
    # The collected list is bounded because a document has fewer spans than bytes.
    spans_by_key = spans.groupBy("key").agg(
        collect_list(struct("start", "end")).alias("found")
    )

    @arrow_udf("removed array<struct<start int, end int>>, kept binary")
    def remove_spans_udf(column: pa.Array, span_lists: pa.Array) -> pa.Array:
        return _remove_spans(column, span_lists, whole_characters)

    result = remove_spans_udf.asNondeterministic()(text, "found").alias("outcome")
    return (
        keyed_rows.join(spans_by_key, "key", "left")
        .select("row", result)
        .select("row", "outcome.*")
    )


def find_repeats(documents: DataFrame, window: int = 100) -> DataFrame:
    """Return each document's ``doc_id``, ``n_bytes``, ``removed`` spans (start, end) and ``kept`` bytes.

    A UTF-8 byte is removed if it lies in a substring of ``window`` bytes that also occurs earlier, either in a
    document with a smaller ID or at a lower offset in the same document. Substrings may overlap, never cross
    documents, and are compared byte for byte in the original texts.

    Null texts are treated as empty, texts shorter than the window are unchanged, and long texts are searched in
    full. Among duplicate rows, one counts as the first occurrence. Null IDs sort last. Other columns are ignored,
    and empty input returns no rows.
    """
    deduplicated = _deduplicate(
        documents.select("doc_id", "text"), window, whole_characters=False
    )
    n_bytes = coalesce(octet_length("row.text"), lit(0)).cast("long")
    return deduplicated.select(
        "row.doc_id", n_bytes.alias("n_bytes"), "removed", "kept"
    )


def remove_repeats(documents: DataFrame, window: int = 100) -> DataFrame:
    """Remove the spans reported by ``find_repeats`` from each ``text``, leaving all other columns unchanged.

    Spans are expanded to character boundaries so texts remain valid UTF-8. Documents whose text is removed entirely
    are dropped; those whose text was already null or empty are unchanged.
    """
    deduplicated = _deduplicate(documents, window, whole_characters=True)
    is_unchanged = size("removed") == 0
    text = when(is_unchanged, col("row.text")).otherwise(col("kept").cast("string"))
    remaining = deduplicated.filter(is_unchanged | (octet_length("kept") > 0))
    return remaining.select(col("row").withField("text", text).alias("row")).select(
        "row.*"
    )

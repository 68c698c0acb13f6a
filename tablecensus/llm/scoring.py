"""Training and scoring for language models whose count tables are too large to broadcast.

A model represents a text as a sequence of *events*, such as words or bytes in context, each a 64-bit integer. Event
counts stay in a distributed table. For scoring, documents are hash-partitioned into chunks. Each chunk sends one
lookup request per distinct event to the table's shards, and the responses are routed back to it. A frequent event is
therefore shuffled once per chunk rather than once per occurrence.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    least,
    lit,
    map_from_arrays,
    pmod,
    sequence,
    shiftright,
    try_element_at,
)

from tablecensus.llm.arrays import segment_sums, count_values
from tablecensus.llm.blocks import (
    BLOCK_SCHEMA,
    bucket_column,
    assign_buckets,
    group_by_bucket,
    rebatch_records,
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
from tablecensus.llm.texts import Texts, iter_text_slices

COUNT_DTYPE = np.dtype([("event", "i8"), ("count", "i8")])
REQUEST_DTYPE = np.dtype([("event", "i8")])
RESPONSE_DTYPE = np.dtype([("event", "i8"), ("log10", "f8"), ("known", "u1")])

SCORE_SCHEMA = "struct<n_events long, n_known long, log10 double>"

# Maps a batch of texts to a flat array of events and each text's offset into that array.
EventExtractor = Callable[[Texts], tuple[np.ndarray, np.ndarray]]


class CountModel(NamedTuple):
    """A trained model: a table of ``event`` and ``count``, plus functions to extract and score events.

    ``log10_probabilities(shard_events, shard_counts, requested_events)`` receives one shard of the table in ascending
    order. The shard contains every event that matches a requested event in all but the lowest ``shard_shift`` bits.
    """

    counts: DataFrame
    events: EventExtractor
    log10_probabilities: Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]
    shard_shift: int = 0


def _partial_event_counts(
    columns: Iterable[pa.Array], extract_events: EventExtractor, buffer_bytes: float
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the distinct events in the text columns and their counts, as one or more partial aggregates."""

    def iter_slice_counts() -> Iterator[np.ndarray]:
        for column in columns:
            for _, texts in iter_text_slices(column):
                distinct_events, counts = count_values(extract_events(texts)[0])
                yield build_records(COUNT_DTYPE, event=distinct_events, count=counts)

    return (
        count_values(records["event"], records["count"])
        for records in rebatch_records(iter_slice_counts(), buffer_bytes)
    )


def count_events(documents: DataFrame, extract_events: EventExtractor) -> DataFrame:
    """Count the occurrences of each ``event`` across all texts and materialize the result."""
    buffer_bytes = 3 * task_bytes(documents.sparkSession)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for distinct_events, counts in _partial_event_counts(
            (batch["text"] for batch in batches), extract_events, buffer_bytes
        ):
            yield pa.record_batch({"event": distinct_events, "count": counts})

    partial_counts = documents.select("text").mapInArrow(
        count_partition, "event long, count long"
    )
    # Tasks have already pre-aggregated their counts, so repartition first to skip Spark's map-side aggregation.
    return materialize(
        partial_counts.repartition("event")
        .groupBy("event")
        .agg(F.sum("count").alias("count"))
    )


def _lookup_probabilities(
    chunks: GroupedData, num_buckets: int, model: CountModel, kind: int
) -> DataFrame:
    """Look up each chunk's events and return blocks of ``RESPONSE_DTYPE`` records.

    To mitigate skew, hot shards are replicated into the following buckets, and chunks are assigned to the replicas
    round-robin.
    """
    counts, extract_events, log10_probabilities, shard_shift = model
    shards = counts.withColumn(
        "shard", bucket_column(shiftright("event", shard_shift), num_buckets)
    )
    loads = np.zeros(num_buckets)
    for shard, load in (
        shards.groupBy("shard").agg(F.sum(least("count", lit(num_buckets)))).collect()
    ):
        loads[shard] = load
    replica_counts = np.clip(
        np.round(loads / max(loads.mean(), 1)), 1, num_buckets
    ).astype(np.int32)

    def build_requests(chunk: pa.Table) -> pa.Table:
        chunk_id = chunk["bucket"][0].as_py()
        requested_events, _ = next(
            _partial_event_counts(chunk["text"].chunks, extract_events, np.inf)
        )
        shard = assign_buckets(requested_events >> shard_shift, num_buckets)
        # Store the chunk ID in ``kind`` so responses can be routed back to this chunk.
        return pa.table(
            pack_blocks(
                requested_events.view(REQUEST_DTYPE),
                (shard + chunk_id % replica_counts[shard]) % num_buckets,
                kind=chunk_id,
            )
        )

    def build_responses(requests: pa.Table, shard_table: pa.Table) -> pa.Table:
        shard_table = shard_table.sort_by("event")
        chunk_ids = requests["kind"].to_numpy()
        shard_events = shard_table["event"].to_numpy()
        shard_counts = shard_table["count"].to_numpy()
        events_by_request = [
            unpack_blocks(requests.slice(row, 1), REQUEST_DTYPE, chunk_id)["event"]
            for row, chunk_id in enumerate(chunk_ids)
        ]
        inverse_indices, requested_events = pd.factorize(
            np.concatenate([shard_events[:0], *events_by_request])
        )
        is_known = pd.Index(requested_events).isin(shard_events)
        responses = build_records(
            RESPONSE_DTYPE,
            event=requested_events,
            log10=log10_probabilities(shard_events, shard_counts, requested_events),
            known=is_known,
        )
        return pa.table(
            pack_blocks(
                responses.take(inverse_indices),
                np.repeat(chunk_ids, [len(events) for events in events_by_request]),
                kind,
            )
        )

    hot_shards = {
        shard: int(count) for shard, count in enumerate(replica_counts) if count > 1
    }
    replica_count_map = map_from_arrays(
        lit([*hot_shards]).cast("array<int>"),
        lit([*hot_shards.values()]).cast("array<int>"),
    )
    replica_index = explode(
        sequence(
            lit(0),
            coalesce(try_element_at(replica_count_map, col("shard")), lit(1)) - 1,
        )
    )
    replicated_shards = shards.withColumn("copy_no", replica_index).selectExpr(
        "event", "count", f"(shard + copy_no) % {num_buckets} bucket"
    )
    requests = chunks.applyInArrow(build_requests, BLOCK_SCHEMA)
    return (
        group_by_bucket(requests, num_buckets)
        .cogroup(group_by_bucket(replicated_shards, num_buckets))
        .applyInArrow(build_responses, BLOCK_SCHEMA)
    )


def _score_texts(
    column: pa.ChunkedArray, extract_events: EventExtractor, responses: np.ndarray
) -> pa.ChunkedArray:
    event_index = pd.Index(responses["event"].copy())
    log10 = responses["log10"].copy()
    is_known = responses["known"].copy()
    score_arrays = []
    for _, texts in iter_text_slices(column):
        events, offsets = extract_events(texts)
        positions = event_index.get_indexer(events)
        score = {
            "n_events": np.diff(offsets),
            "n_known": segment_sums(is_known[positions], offsets),
            "log10": segment_sums(log10[positions], offsets),
        }
        score_arrays.append(pa.record_batch(score).to_struct_array())
    return pa.chunked_array(score_arrays)


def score_documents(documents: DataFrame, **models: CountModel) -> DataFrame:
    """Return each document's ``doc_id`` and one score struct per model, in a column named after the model.

    Each struct contains ``log10`` (the log probability of the whole text), ``n_events`` (its event count) and
    ``n_known`` (how many of those events were seen in training).

    Null texts are scored as empty, and long texts are never truncated. Duplicate rows each get the same scores. IDs
    are passed through, other columns are ignored, and empty input returns no rows.
    """
    texts = with_row_key(documents.select("doc_id", "text")).select("key", "row.*")
    num_buckets = estimate_num_tasks(
        documents.sparkSession, text_bytes(texts) + 8 * texts.count()
    )
    num_buckets = max(
        num_buckets,
        *(
            estimate_num_tasks(documents.sparkSession, 16 * model.counts.count())
            for model in models.values()
        ),
    )
    chunk_id = pmod(F.hash("key"), lit(num_buckets)).alias("bucket")
    chunks = group_by_bucket(
        texts.select(col("doc_id").cast("long"), "text", chunk_id), num_buckets
    )
    responses, *other_responses = (
        _lookup_probabilities(chunks, num_buckets, model, kind)
        for kind, model in enumerate(models.values())
    )
    for model_responses in other_responses:
        responses = responses.union(model_responses)
    extractors: Sequence[tuple[str, EventExtractor]] = [
        (name, model.events) for name, model in models.items()
    ]

    def score_chunk(chunk: pa.Table, blocks: pa.Table) -> pa.Table:
        scores = {
            name: _score_texts(
                chunk["text"],
                extract_events,
                unpack_blocks(blocks, RESPONSE_DTYPE, kind),
            )
            for kind, (name, extract_events) in enumerate(extractors)
        }
        return pa.table({"doc_id": chunk["doc_id"], **scores})

    schema = ", ".join(
        ["doc_id long", *(f"`{name}` {SCORE_SCHEMA}" for name in models)]
    )
    return chunks.cogroup(group_by_bucket(responses, num_buckets)).applyInArrow(
        score_chunk, schema
    )

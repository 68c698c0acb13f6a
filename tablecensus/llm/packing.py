"""Pack documents into training sequences using shortest-pack-first histogram packing.

Follows Krell et al., "Efficient Sequence Packing without Cross-contamination" (2021). The algorithm runs on the
length histogram, whose size is bounded by the sequence length, so planning time is independent of corpus size.
Spark ranks the chunks by length, and each chunk's rank determines its slot in the plan.
"""

import heapq
from collections import Counter
from collections.abc import Iterator, Mapping
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    broadcast,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    rpad,
    sort_array,
    struct,
    when,
)

from tablecensus.llm.frames import materialize
from tablecensus.llm.tokens import encode_documents
from tablecensus.operators.sequences import with_positions

ID_BYTES = 4
SLOT_COLUMNS = (
    "length",
    "first_rank",
    "end_rank",
    "per_sequence",
    "first_sequence",
    "first_offset",
)


class PackingPattern(NamedTuple):
    """A layout shared by ``count`` sequences: chunks of the given ``lengths``, totalling ``used`` tokens."""

    used: int
    lengths: tuple[int, ...]
    count: int


def shortest_pack_first(
    histogram: Mapping[int, int], capacity: int
) -> list[PackingPattern]:
    """Compute packing patterns that hold ``histogram[length]`` chunks of each length.

    Chunks are placed longest first, one into each of the currently shortest sequences. When none has room, the
    minimum number of new sequences is created for the remaining chunks of that length. Each length splits at most
    one pattern and creates at most one, so there are at most ``2 * capacity`` patterns.
    """
    patterns: list[PackingPattern] = []
    for length in sorted(histogram, reverse=True):
        n_remaining = histogram[length]
        while n_remaining:
            if patterns and patterns[0].used + length <= capacity:
                shortest = heapq.heappop(patterns)
            else:
                shortest = PackingPattern(
                    0, (), -(-n_remaining // (capacity // length))
                )
            n_placed = min(n_remaining, shortest.count)
            heapq.heappush(
                patterns,
                PackingPattern(
                    shortest.used + length, (*shortest.lengths, length), n_placed
                ),
            )
            if n_placed < shortest.count:
                heapq.heappush(
                    patterns, shortest._replace(count=shortest.count - n_placed)
                )
            n_remaining -= n_placed
    return sorted(patterns, reverse=True)


def _slots(
    patterns: list[PackingPattern], histogram: Mapping[int, int]
) -> Iterator[tuple[int, ...]]:
    """Yield a ``SLOT_COLUMNS`` row for each distinct length in each pattern, with its assigned range of chunk ranks.

    A pattern has fewer than sqrt(2 * capacity) distinct lengths, so a capacity of 2,048 yields at most 260,000 rows.
    """
    lengths = sorted(histogram)
    next_rank = dict(
        zip(lengths, accumulate((histogram[length] for length in lengths), initial=0))
    )
    first_sequence = 0
    for pattern in patterns:
        offset = 0
        for length, per_sequence in Counter(pattern.lengths).items():
            first_rank = next_rank[length]
            next_rank[length] += per_sequence * pattern.count
            yield length, first_rank, next_rank[
                length
            ], per_sequence, first_sequence, offset
            offset += per_sequence * length
        first_sequence += pattern.count


def chunk_documents(
    documents: DataFrame, tokenizer: str, end_id: int, capacity: int
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split it into chunks of ``capacity`` tokens plus any remainder.

    Returns ``doc_id``, ``doc_tokens``, the chunk's ``start`` and ``length``, and its ``ids`` as little-endian 32-bit
    integers. A null or empty text yields only the end token. Duplicate rows each produce their own chunks, null ids
    are preserved, and other columns are ignored.
    """
    return encode_documents(documents, tokenizer, end_id, ID_BYTES, capacity).drop(
        "tokens_before"
    )


def pack(chunks: DataFrame, capacity: int) -> DataFrame:
    """Assign each chunk a zero-based ``sequence_id`` and an ``offset`` within that sequence, leaving no gaps.

    Each chunk's ``length`` must be between 1 and ``capacity``. Length ties are broken by ``doc_id``, ``start`` and
    then a hash of the row, so results are deterministic. All columns are preserved, except that existing
    ``sequence_id`` and ``offset`` columns are overwritten. Empty input returns no rows.
    """
    chunks = chunks.drop("sequence_id", "offset")
    numbered = materialize(
        chunks.select(
            struct("*").alias("piece"), monotonically_increasing_id().alias("piece_no")
        )
    )
    sort_keys = numbered.selectExpr(
        "piece.length",
        "piece.doc_id",
        "piece.start",
        "xxhash64(piece) as rest",
        "piece_no",
    )
    ranked, n_chunks = with_positions(materialize(sort_keys), sort_keys.columns)
    histogram = dict(
        ranked.filter(col("length").between(1, capacity))
        .groupBy("length")
        .count()
        .collect()
    )
    if sum(histogram.values()) < n_chunks:
        raise ValueError(f"Every piece must have a length from 1 to {capacity}")

    slot_rows = [
        dict(zip(SLOT_COLUMNS, slot))
        for slot in _slots(shortest_pack_first(histogram, capacity), histogram)
    ]
    slot_table = pa.Table.from_pylist(
        slot_rows, pa.schema((name, pa.int64()) for name in SLOT_COLUMNS)
    )
    placements = (
        ranked.join(
            broadcast(chunks.sparkSession.createDataFrame(slot_table)), "length"
        )
        .filter("position >= first_rank and position < end_rank")
        .selectExpr(
            "piece_no",
            "first_sequence + (position - first_rank) div per_sequence as sequence_id",
            "first_offset + (position - first_rank) % per_sequence * length as offset",
        )
    )
    return numbered.join(placements, "piece_no").select(
        "piece.*", "sequence_id", "offset"
    )


def assemble_sequences(packed: DataFrame, capacity: int, pad_id: int) -> DataFrame:
    """Return one row per packed sequence with its ``ids``, plus ``doc_ids`` and ``lengths`` for attention masks.

    The ids are padded to ``capacity`` unless the token count is a power of two, which is already a valid batch shape.
    """
    sorted_chunks = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    sequences = packed.groupBy("sequence_id").agg(
        sorted_chunks.alias("pieces"), F.sum("length").alias("n_tokens")
    )
    ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, chunk_ids: concat(acc, chunk_ids)
    )
    padded = rpad(ids, capacity * ID_BYTES, lit(pad_id.to_bytes(ID_BYTES, "little")))
    return sequences.select(
        "sequence_id",
        "n_tokens",
        when(bit_count("n_tokens") == 1, ids).otherwise(padded).alias("ids"),
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.length").alias("lengths"),
    )

"""Write and read pre-shuffled binary shards of token IDs.

Token IDs are concatenated in ``doc_id`` order and split into fixed-length sequences. A keyed permutation assigns
each sequence a slot (its index in training order), and each shard stores a contiguous range of slots at a fixed
stride. A trainer reads sequentially and only needs to checkpoint its next slot to resume.

    shard-00000000.bin ...   little-endian token IDs, no header
    documents/               Parquet index: doc_id, position in the unshuffled token stream, n_tokens
    layout.json              written last, so it also serves as the success marker
"""

import json
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from itertools import accumulate, chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    concat,
    expr,
    get,
    inline,
    isnull,
    least,
    lit,
    octet_length,
    spark_partition_id,
    struct,
    substr,
    substring,
    when,
    xxhash64,
)

from tablecensus.llm.feistel import permute, unpermute
from tablecensus.llm.files import new_file, open_file, resolve_output_folder
from tablecensus.llm.frames import releasing_shuffles, materialize
from tablecensus.llm.texts import binary_column, texts_from_arrow
from tablecensus.llm.tokens import encode_documents, vocabulary_size
from tablecensus.settings import shuffle_partitions
from tablecensus.sources.storage import Location, scratch_scope

LAYOUT_FILE = "layout.json"
READ_BYTES = 4 << 20


@dataclass(frozen=True)
class ShardLayout:
    """Metadata needed to locate a slot in the shard files."""

    n_tokens: int
    sequence_length: int
    sequences_per_shard: int
    id_bytes: int
    key: str

    @property
    def n_sequences(self) -> int:
        return -(-self.n_tokens // self.sequence_length)

    @property
    def n_shards(self) -> int:
        return -(-self.n_sequences // self.sequences_per_shard)

    @property
    def stride(self) -> int:
        return self.sequence_length * self.id_bytes

    def slots(self, shard: int) -> range:
        return range(
            shard * self.sequences_per_shard,
            min((shard + 1) * self.sequences_per_shard, self.n_sequences),
        )


def shard_path(folder: str, shard: int) -> str:
    return f"{folder}/shard-{shard:08d}.bin"


def read_layout(folder: str) -> ShardLayout:
    with open_file(f"{folder}/{LAYOUT_FILE}") as file:
        return ShardLayout(**json.loads(file.read()))


def _token_stream(
    documents: DataFrame,
    tokenizer_json: str,
    end_id: int,
    id_bytes: int,
    max_chunk_tokens: int,
) -> tuple[DataFrame, int]:
    """Return the token chunks with their global ``position`` in the token stream, and the total token count."""
    spark = documents.sparkSession
    sort_columns = {
        "unnamed": isnull("doc_id"),
        "doc_id": col("doc_id").cast("long"),
        "content": xxhash64("text"),
        "origin": spark_partition_id(),
    }
    texts_df = documents.select("doc_id", "text").withColumns(sort_columns)
    sorted_df = texts_df.repartitionByRange(
        shuffle_partitions(spark), *sort_columns
    ).sortWithinPartitions(*sort_columns)
    encoded_df = encode_documents(
        sorted_df, tokenizer_json, end_id, id_bytes, max_chunk_tokens
    )
    chunks_df = materialize(encoded_df.withColumn("range_no", spark_partition_id()))
    token_counts = dict(chunks_df.groupBy("range_no").agg(F.sum("length")).collect())
    partition_offsets = [
        *accumulate(
            (token_counts.get(i, 0) for i in range(max(token_counts, default=0) + 1)),
            initial=0,
        )
    ]
    position = col("tokens_before") + get(lit(partition_offsets), "range_no")
    return chunks_df.withColumn("position", position), partition_offsets[-1]


def _split_into_fragments(
    chunks_df: DataFrame, layout: ShardLayout, pad_id: int
) -> DataFrame:
    """Split token chunks at sequence boundaries into fragments with a ``shard``, ``slot`` and ``position``.

    A chunk is never longer than a sequence, so it yields a head fragment and at most one tail in the next sequence.
    """
    seq_len = layout.sequence_length
    position = col("position")
    padding = lit(
        pad_id.to_bytes(layout.id_bytes, "little") * (-layout.n_tokens % seq_len)
    )
    ids = when(
        position + col("length") == layout.n_tokens, concat("ids", padding)
    ).otherwise(col("ids"))
    remaining = (seq_len - position % seq_len).cast("int")
    head = struct(position, substring(ids, 1, remaining * layout.id_bytes).alias("ids"))
    tail = struct(
        (position + remaining).alias("position"),
        substr(ids, remaining * layout.id_bytes + 1).alias("ids"),
    )

    @arrow_udf("long")
    def assign_slots(positions: pa.Array) -> pa.Array:
        return pa.array(
            permute(positions.to_numpy() // seq_len, layout.n_sequences, layout.key)
        )

    fragments_df = chunks_df.select(inline(array(head, tail))).filter(
        octet_length("ids") > 0
    )
    # Mark the UDF as non-deterministic so Spark doesn't evaluate it again for the shard filter.
    assigned_df = fragments_df.withColumn(
        "slot", assign_slots.asNondeterministic()(position)
    )
    return assigned_df.withColumn(
        "shard", expr(f"int(slot div {layout.sequences_per_shard})")
    )


def _write_shard_range(
    fragments_df: DataFrame, shards: range, folder: str, layout: ShardLayout
) -> None:
    """Write a range of shards, with one task per shard streaming its sorted fragments to the file."""

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_batch = next(batches)
        shard = first_batch["shard"][0].as_py()
        with new_file(shard_path(folder, shard)) as file:
            n_bytes = sum(
                file.write(texts_from_arrow(batch["ids"]).data)
                for batch in chain([first_batch], batches)
            )
            if n_bytes != len(layout.slots(shard)) * layout.stride:
                raise OSError(
                    f"Shard {shard} got {n_bytes} bytes, which don't fill its slots"
                )
        yield pa.record_batch({"shard": [shard]})

    in_range_df = fragments_df.filter(col("shard").between(shards[0], shards[-1]))
    sorted_df = in_range_df.repartitionById(
        len(shards), col("shard") - shards[0]
    ).sortWithinPartitions("slot", "position")
    with releasing_shuffles(fragments_df.sparkSession):
        sorted_df.select("shard", "ids").mapInArrow(
            write_partition, "shard long"
        ).write.format("noop").mode("append").save()


def write_shards(
    documents: DataFrame,
    folder: str,
    tokenizer_json: str,
    end_id: int,
    shuffle_key: str,
    sequence_length: int = 2048,
    sequences_per_shard: int = 4096,
    passes: int = 4,
) -> ShardLayout:
    """Tokenize the documents and write shards to a new folder, in the order determined by ``shuffle_key``.

    ``end_id`` terminates each document and pads the last sequence. IDs are stored as uint16 if they all fit,
    otherwise as uint32. Shards are written in ``passes`` sequential ranges, so shuffle files only hold one range's
    tokens at a time. The output bytes are independent of ``passes`` and of the input partitioning.

    Null or empty text produces only ``end_id``, and long text spans multiple sequences. Rows are not deduplicated,
    and rows with a null ``doc_id`` sort last. Other columns are ignored. Empty input produces no shards.
    """
    spark = documents.sparkSession
    folder = resolve_output_folder(spark, folder)
    id_bytes = 2 if max(vocabulary_size(tokenizer_json) - 1, end_id) < 1 << 16 else 4
    with scratch_scope(spark):
        chunks_df, n_tokens = _token_stream(
            documents, tokenizer_json, end_id, id_bytes, sequence_length
        )
        layout = ShardLayout(
            n_tokens, sequence_length, sequences_per_shard, id_bytes, shuffle_key
        )
        fragments_df = _split_into_fragments(chunks_df, layout, end_id)
        for start, end in pairwise(
            sorted({layout.n_shards * i // passes for i in range(passes + 1)})
        ):
            _write_shard_range(fragments_df, range(start, end), folder, layout)
        index_df = chunks_df.filter("start = 0").selectExpr(
            "doc_id", "position", "doc_tokens as n_tokens"
        )
        index_df.write.parquet(f"{folder}/documents")
    with new_file(f"{folder}/{LAYOUT_FILE}") as file:
        file.write(json.dumps(asdict(layout), indent=2).encode())
    return layout


def _read_shard(
    folder: str, layout: ShardLayout, shard: int, first_slot: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield a shard's sequences from ``first_slot`` onward, in batches of (starting slot, token ID matrix)."""
    slots = layout.slots(shard)
    batch_size = max(READ_BYTES // layout.stride, 1)
    with open_file(shard_path(folder, shard)) as file:
        for slot in range(max(first_slot, slots.start), slots.stop, batch_size):
            count = min(batch_size, slots.stop - slot)
            data = file.read_at(
                count * layout.stride, (slot - slots.start) * layout.stride
            )
            yield slot, np.frombuffer(data, f"<u{layout.id_bytes}").reshape(
                count, layout.sequence_length
            )


def stream_sequences(folder: str, first_slot: int = 0) -> Iterator[np.ndarray]:
    """Yield each sequence's token IDs in training order, starting at ``first_slot``."""
    layout = read_layout(folder)
    for shard in range(first_slot // layout.sequences_per_shard, layout.n_shards):
        for _, sequences in _read_shard(folder, layout, shard, first_slot):
            yield from sequences


def read_sequences(spark: SparkSession, folder: str, first_slot: int = 0) -> DataFrame:
    """Read sequences into a DataFrame, starting at ``first_slot``.

    Returns ``slot``, ``sequence_id`` (the index before shuffling), ``shard``, ``byte_offset`` within the shard,
    ``n_tokens`` (excluding padding) and the raw ``ids`` bytes.
    """
    folder = Location(spark, folder).address
    layout = read_layout(folder)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in chain.from_iterable(batch["id"].to_pylist() for batch in batches):
            for slot, sequences in _read_shard(folder, layout, shard, first_slot):
                slots = slot + np.arange(len(sequences))
                ids = binary_column(
                    sequences.ravel().view(np.uint8),
                    np.arange(len(slots) + 1) * layout.stride,
                )
                sequence_ids = unpermute(slots, layout.n_sequences, layout.key)
                yield pa.record_batch(
                    {"slot": slots, "sequence_id": sequence_ids, "ids": ids}
                )

    shards = range(first_slot // layout.sequences_per_shard, layout.n_shards)
    n_partitions = max(min(len(shards), shuffle_partitions(spark)), 1)
    shards_df = spark.range(shards.start, shards.stop, 1, n_partitions)
    sequences_df = shards_df.mapInArrow(
        read_partition, "slot long, sequence_id long, ids binary"
    )
    remaining_tokens = layout.n_tokens - col("sequence_id") * layout.sequence_length
    return sequences_df.select(
        "slot",
        "sequence_id",
        expr(f"slot div {layout.sequences_per_shard}").alias("shard"),
        (col("slot") % layout.sequences_per_shard * layout.stride).alias("byte_offset"),
        least(remaining_tokens, lit(layout.sequence_length)).alias("n_tokens"),
        "ids",
    )

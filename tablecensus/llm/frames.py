"""DataFrame helpers shared by the corpus operators: task sizing, materialization, row keys and size-aware joins."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    count_distinct,
    getbit,
    isnull,
    lit,
    octet_length,
    pmod,
    shiftright,
    spark_partition_id,
    struct,
    to_json,
    xxhash64,
)

from tablecensus.functions.id_blocks import BLOCK_SHIFT, block_bitmap, block_id
from tablecensus.operators.sequences import with_positions
from tablecensus.operators.skew import spread_join
from tablecensus.settings import shuffle_partitions
from tablecensus.sources.storage import scratch_folder

TEXT_BYTES_PER_TASK = "spark.tablecensus.textBytesPerTask"
BROADCAST_BYTES = "spark.tablecensus.broadcastBytes"
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Caps the broadcast Bloom filter at 2**20 rows of two longs. With 10M keys, it rejects 6 of 7 non-matching rows.
SIEVE_BITS = 1 << 26


def task_bytes(spark: SparkSession) -> int:
    """Return the bytes of text a Python task processes at a time. A task needs about 20 times that in memory."""
    return int(spark.conf.get(TEXT_BYTES_PER_TASK, str(16 << 20)))


def estimate_num_tasks(spark: SparkSession, total_bytes: int) -> int:
    """Return the number of tasks needed for ``total_bytes`` of text, but at least the shuffle partition count."""
    return max(shuffle_partitions(spark), -(-total_bytes // task_bytes(spark)))


def text_bytes(documents: DataFrame) -> int:
    return documents.agg(F.sum(octet_length("text"))).first()[0] or 0


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Make Spark clean up shuffle files after each action instead of waiting for garbage collection."""
    previous_value = spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, previous_value)


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame as compressed Parquet in the shared scratch folder, so it survives executor loss."""
    spark = df.sparkSession
    path = scratch_folder(spark)
    with releasing_shuffles(spark):
        df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


def with_row_key(
    df: DataFrame, id_column: str = "doc_id", content: Sequence[str] = ("text",)
) -> DataFrame:
    """Wrap each row in a ``row`` struct and add a unique long ``key`` that preserves id order.

    The struct prevents name collisions with an operator's own columns. If all ids are unique and non-null, the id
    is the key. Otherwise rows are numbered by id, nulls last, and then by a hash of the ``content`` columns.
    """
    wrapped = df.select(
        col(id_column).cast("long").alias("key"), struct("*").alias("row")
    )
    row_count, distinct_count = wrapped.agg(count("*"), count_distinct("key")).first()
    if row_count == distinct_count:
        return wrapped
    # Break ties by source partition so large groups of identical rows spread across range partitions.
    sort_keys = {
        "unnamed": isnull("key"),
        "id": col("key"),
        "content": xxhash64(*(array(xxhash64(col("row")[name])) for name in content)),
        "origin": spark_partition_id(),
    }
    numbered, _ = with_positions(wrapped.withColumns(sort_keys), list(sort_keys))
    return numbered.select(col("position").alias("key"), "row")


def fits_broadcast(df: DataFrame) -> bool:
    """Check whether the DataFrame's size, serialized as JSON, is below the broadcast threshold."""
    threshold = int(df.sparkSession.conf.get(BROADCAST_BYTES, str(8 << 20)))
    size_bytes = df.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0]
    return (size_bytes or 0) < threshold


def broadcast_if_small(df: DataFrame) -> DataFrame:
    return broadcast(df) if fits_broadcast(df) else df


def filter_by_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi-join ``df`` to the single-column DataFrame ``keys``. Intended for wide rows with few matches.

    A small key set is broadcast directly. For a large one, a single-hash Bloom filter is broadcast instead, so only
    rows that pass it are shuffled for the exact join.
    """
    (join_key,) = keys.columns
    if fits_broadcast(keys):
        return df.join(broadcast(keys), join_key, "left_semi")

    def bit_index(side: DataFrame) -> Column:
        return pmod(F.hash(side[join_key].cast("string")), lit(SIEVE_BITS))

    bloom_filter = (
        keys.select(bit_index(keys).alias("hole"))
        .groupBy(block_id("hole"))
        .agg(block_bitmap("hole"))
    )
    in_block = shiftright(bit_index(df), BLOCK_SHIFT) == bloom_filter.block
    is_bit_set = getbit(bloom_filter.bits, bit_index(df) % 2**BLOCK_SHIFT) == 1
    return df.join(broadcast(bloom_filter), in_block & is_bit_set, "left_semi").join(
        keys, join_key, "left_semi"
    )


def skew_join(
    df: DataFrame, lookup: DataFrame, on: Sequence[str], size: str, how: str = "inner"
) -> DataFrame:
    """Join keyed rows to a ``lookup`` table with one row per join key, handling skewed keys.

    A small lookup is broadcast. Otherwise hot keys, identified by the lookup's ``size`` column, are salted.
    """
    lookup = materialize(lookup)
    if fits_broadcast(lookup):
        return df.join(broadcast(lookup.drop(size)), list(on), how)
    key_counts = lookup.select(*on, col(size).alias("count"))
    return spread_join(
        df, lookup.drop(size), on, spread_by=["key"], how=how, sizes=key_counts
    )

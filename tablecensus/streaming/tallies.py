"""Incremental aggregation that counts each landed row exactly once despite late or duplicate deliveries.

``dropDuplicates`` is a poor fit: no watermark can safely expire an id, so its state would grow without bound, and
it shuffles all duplicates of a row to one task. Instead, each batch is pre-aggregated into bitmaps by id block before
any shuffle. The bitmaps of seen ids are stored in a ``RunningTable``, and a row is new if its bit isn't set there.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, bit_or, bitwise_not, coalesce, col, lit
from pyspark.sql.streaming import StreamingQuery

from tablecensus.functions.id_blocks import block_bitmap, block_id
from tablecensus.sources.storage import Store, materialize
from tablecensus.streaming.sinks import RunningTable, commit_batches


class IncrementalAggregation(NamedTuple):
    """Specification for aggregating a stream of landed rows into a ``RunningTable``.

    ``stream`` must have a ``row_id`` column and is grouped by ``keys``. ``measures`` are aggregates over all
    deliveries, including duplicates. ``to_rows`` receives the groups with their measures and a ``row_count`` of
    previously unseen rows, and returns rows to merge into the table. The same keys may appear in several groups.
    """

    table: RunningTable
    stream: DataFrame
    keys: Sequence[str]
    measures: Sequence[Column]
    to_rows: Callable[[DataFrame], DataFrame] = lambda groups: groups


def _merge_bitmap_blocks(blocks: DataFrame) -> DataFrame:
    """Merge the bitmaps for each block, sorting so later batches can skip out-of-range data using file statistics."""
    return (
        blocks.groupBy("block")
        .agg(bit_or("bits").alias("bits"))
        .sortWithinPartitions("block")
    )


SEEN_IDS = RunningTable("seen_ids", "block bigint, bits bigint", _merge_bitmap_blocks)


def _with_new_row_counts(groups: DataFrame, store: Store) -> DataFrame:
    if not store.latest:
        return groups.withColumn("row_count", bit_count("bits"))
    min_block, max_block = groups.agg(F.min("block"), F.max("block")).first()
    candidate_blocks = SEEN_IDS.parts(store).filter(
        col("block").between(min_block, max_block)
    )
    seen = _merge_bitmap_blocks(
        candidate_blocks.join(groups, "block", "left_semi")
    ).withColumnRenamed("bits", "seen")
    new_bits = col("bits").bitwiseAND(bitwise_not(coalesce("seen", lit(0))))
    return groups.join(seen, "block", "left").withColumn(
        "row_count", bit_count(new_bits)
    )


def start_incremental_aggregation(
    spec: IncrementalAggregation, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Start a query that atomically commits each micro-batch's partial aggregates and row ids."""

    def build_outputs(batch_df: DataFrame) -> dict[str, DataFrame]:
        groups = materialize(
            batch_df.groupBy(*spec.keys, block_id("row_id")).agg(
                block_bitmap("row_id"), *spec.measures
            )
        )
        rows = spec.to_rows(_with_new_row_counts(groups, store))
        return {
            spec.table.name: spec.table.merge(rows),
            SEEN_IDS.name: SEEN_IDS.merge(groups),
        }

    return commit_batches(
        spec.stream, store, build_outputs, interval, running=[spec.table, SEEN_IDS]
    )

"""Order-dependent operations that avoid sorting a hot key in one task, as a window partitioned by the key would.

``per_timeline`` calls a function with its rows and a ``Timeline`` that provides these operations. Non-skewed
keys use plain window functions after a single shuffle. Hot keys are range-partitioned, sorted in parallel and
numbered, and the windows then run over chunks of consecutive positions.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    explode,
    expr,
    get,
    isnotnull,
    lag,
    lead,
    lit,
    monotonically_increasing_id,
    row_number,
    sequence,
    spark_partition_id,
    struct,
    when,
)

from tablecensus.operators.skew import per_key
from tablecensus.settings import rows_per_task, shuffle_partitions
from tablecensus.sources.storage import materialize


def with_positions(rows: DataFrame, order: Sequence[str]) -> tuple[DataFrame, int]:
    """Return the rows with a global zero-based ``position``, along with the row count.

    The ``order`` columns may have any type but must define a unique ordering. Rows are range-partitioned and
    sorted in parallel. Only each partition's size and first ID are collected, to compute the offsets.
    """
    sorted_rows = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    id_cols = {
        "range_no": spark_partition_id(),
        "serial": monotonically_increasing_id(),
    }
    with_ids = materialize(sorted_rows.withColumns(id_cols))
    partition_stats = sorted(
        with_ids.groupBy("range_no").agg(F.min("serial"), count("*")).collect()
    )
    starts = [0, *accumulate(size for _, _, size in partition_stats)]
    offsets = {
        partition_id: start - min_id
        for (partition_id, min_id, _), start in zip(partition_stats, starts)
    }
    offset_array = lit(
        [
            offsets.get(partition_id, 0)
            for partition_id in range(max(offsets, default=0) + 1)
        ]
    )
    return (
        with_ids.withColumn(
            "position", col("serial") + get(offset_array, "range_no")
        ).drop(*id_cols),
        starts[-1],
    )


@dataclass(frozen=True)
class Timeline:
    """Window operations over each key's rows in ``order``: a time column plus any tie-breakers, unique per key."""

    keys: Sequence[str]
    order: Sequence[str]

    def walk(
        self, rows: DataFrame, before: Sequence[str] = (), after: Sequence[str] = ()
    ) -> DataFrame:
        """Add ``row_no``, starting at 1 within each key, and the requested lag and lead columns.

        The ``previous`` struct holds the ``before`` columns of the preceding row, and ``next`` holds the
        ``after`` columns of the following row. Each is null if the key has no such row.
        """
        window = Window.partitionBy(*self.keys).orderBy(*self.order)
        window_cols = {"row_no": row_number().over(window).cast("long")}
        if before:
            window_cols["previous"] = lag(struct(*before)).over(window)
        if after:
            window_cols["next"] = lead(struct(*after)).over(window)
        return rows.withColumns(window_cols)

    def stretches(self, rows: DataFrame, value_cols: Sequence[str]) -> DataFrame:
        """Collapse each key's consecutive rows with equal ``value_cols`` into one row (gaps and islands).

        Each output row has the key, order and value columns of the island's first row, its ``last_time`` and
        ``length``, and ``next_time``, the start of the key's next island (null for the last one).
        """
        time_col = self.order[0]
        output_cols = [*self.keys, *self.order, *value_cols]
        with_values = rows.withColumn("compared", struct(*value_cols))
        with_adjacent = self.walk(
            with_values, before=["compared"], after=["compared", time_col]
        )
        is_start, is_end = (
            ~col("compared").eqNullSafe(col(f"{side}.compared"))
            for side in ("previous", "next")
        )
        end_struct = struct(
            "row_no",
            col(time_col).alias("time"),
            col(f"next.{time_col}").alias("next_time"),
        )
        boundaries = with_adjacent.filter(is_start | is_end).select(
            *output_cols,
            when(is_start, col("row_no")).alias("first_no"),
            when(is_end, end_struct).alias("ending"),
        )
        # An island ends either on its own first row or on the next boundary row.
        last_row = coalesce("ending", "next.ending")
        return (
            self.walk(boundaries, after=["ending"])
            .filter(isnotnull("first_no"))
            .select(
                *output_cols,
                last_row.time.alias("last_time"),
                (last_row.row_no - col("first_no") + 1).alias("length"),
                last_row.next_time.alias("next_time"),
            )
        )


class DistributedTimeline(Timeline):
    """A ``Timeline`` for the hot keys isolated by ``per_key``, which distributes each key across all tasks."""

    def walk(
        self, rows: DataFrame, before: Sequence[str] = (), after: Sequence[str] = ()
    ) -> DataFrame:
        keys = list(self.keys)
        indexed, _ = with_positions(rows, [*keys, *self.order])
        # Replicate each chunk's boundary rows into the adjacent chunk so that lag and lead see both neighbours.
        chunk_size = max(rows_per_task(rows.sparkSession), 1)
        lag_chunk, own_chunk, lead_chunk = (
            expr(f"(position + {step}) div {chunk_size}") for step in (-1, 0, 1)
        )
        chunked = indexed.withColumn("chunk", explode(sequence(lag_chunk, lead_chunk)))
        # An explicit partition count stops Spark from coalescing the chunks back into one task.
        chunked = chunked.repartition(
            shuffle_partitions(rows.sparkSession), *keys, "chunk"
        )
        windowed = (
            Timeline([*keys, "chunk"], ["position"])
            .walk(chunked, before, after)
            .filter(col("chunk") == own_chunk)
        )
        # Safe to broadcast: one row per hot key, and there are only a few hot keys per shuffle partition.
        key_starts = broadcast(
            indexed.groupBy(keys).agg(F.min("position").alias("start"))
        )
        numbered = windowed.join(key_starts, keys).withColumn(
            "row_no", col("position") - col("start") + 1
        )
        return numbered.drop("position", "chunk", "start")


def per_timeline(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    transform: Callable[[DataFrame, Timeline], DataFrame],
) -> DataFrame:
    """Apply ``transform(rows, timeline)``, which must process each key's rows independently."""
    return per_key(
        rows,
        keys,
        lambda non_skewed_rows: transform(non_skewed_rows, Timeline(keys, order)),
        lambda hot_rows: transform(hot_rows, DistributedTimeline(keys, order)),
    )


def with_neighbours(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    before: Sequence[str] = (),
    after: Sequence[str] = (),
) -> DataFrame:
    """Deduplicate rows and add the ``previous`` and ``next`` structs described in ``Timeline.walk``."""
    return per_timeline(
        rows,
        keys,
        order,
        lambda df, timeline: timeline.walk(df.distinct(), before, after).drop("row_no"),
    )

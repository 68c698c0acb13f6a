"""Shared transformations of landed rows, the largest input.

The input contains duplicate deliveries and may be heavily skewed towards one table. Two approaches handle both:

* To count rows by keys with low cardinality per table, use ``row_counts``. It does not shuffle cells.
* To get a column's distinct values, use ``per_table`` or ``per_table_values``. They shuffle each row once,
  and partition by table only when the table is small enough.

Detecting large tables takes a scan. Jobs that already have each table's delivery ``count`` can pass it as ``sizes``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    bit_count,
    col,
    count,
    inline,
    isnull,
    lit,
    pmod,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from tablecensus.functions.id_blocks import block_bitmap, block_id
from tablecensus.functions.times import may_be_time, parse_time
from tablecensus.model import COLUMN_KEY, TABLE
from tablecensus.operators.skew import (
    Transform,
    per_key,
    spread_join,
    top_per_group,
    deduplicate_hot_rows,
)
from tablecensus.settings import rows_per_partition
from tablecensus.sources.storage import materialize

# Salt buckets per task for hot tables. Using several per task balances the load.
PARTS_PER_TASK = 32


def _summarize_by_size(
    landed: DataFrame,
    summarize: Transform,
    summarize_hot: Transform,
    thin_out: Transform | None = None,
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Summarize each table. Hot tables, including any too large for one task, run first and use all tasks."""
    max_rows = rows_per_partition(landed.sparkSession)
    return per_key(
        landed,
        TABLE,
        summarize,
        lambda df: materialize(summarize_hot(df)),
        thin_out,
        max_rows,
        sizes,
    )


def per_table(
    landed: DataFrame, summarize: Transform, thin_out: Transform | None = None
) -> DataFrame:
    """Summarize each table, shuffling rows only once for all but the largest tables.

    The largest are repartitioned by row id, with a partition count based on their row count. Spark would size the
    partitions by compressed bytes, and a single table's rows compress so well that it would get far too few tasks.
    """

    def summarize_hot(hot_rows: DataFrame) -> DataFrame:
        rows, num_tasks = deduplicate_hot_rows(hot_rows, "row_id")
        return summarize(rows.repartition(num_tasks, "row_id"))

    return _summarize_by_size(landed, summarize, summarize_hot, thin_out)


def per_table_values(
    landed: DataFrame,
    summarize: Transform,
    summarize_hot: Transform | None = None,
    cells: Column | str = "cells",
    sizes: DataFrame | None = None,
    by_sort: bool = False,
) -> DataFrame:
    """Summarize each table's ``value_counts``, keeping the number of cells per task bounded as tables grow."""
    return _summarize_by_size(
        landed,
        lambda regular_rows: summarize(value_counts(regular_rows, cells, by_sort)),
        lambda hot_rows: (summarize_hot or summarize)(
            _salted_value_counts(hot_rows, cells)
        ),
        sizes=sizes,
    )


def join_table_facts(
    landed: DataFrame,
    facts: DataFrame,
    how: str = "inner",
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Join each delivered row to its table's row in ``facts``, salting hot tables and heavily duplicated rows."""
    return spread_join(
        landed,
        facts,
        TABLE,
        spread_by=["row_id", spark_partition_id()],
        how=how,
        sizes=sizes,
    )


def cells_with_row_sentinel(text: Column) -> Column:
    """Append a sentinel cell with a null column name to represent the row, so one pass can count cells and rows."""
    return array_append(
        "cells",
        struct(lit(None).cast("string").alias("column_name"), text.alias("cell_text")),
    )


def explode_cells(
    landed: DataFrame, *extra_cols: str, cells: Column | str = "cells"
) -> DataFrame:
    """Explode to one row per cell, keeping duplicates. This needs no shuffle and suffices for min/max and sets.

    Pass derived ``cells`` as an expression. Spark would evaluate a derived column two more times to filter on it.
    """
    return landed.select(*TABLE, *extra_cols, inline(cells))


def distinct_cells(
    landed: DataFrame, cells: Column | str = "cells", by_sort: bool = False
) -> DataFrame:
    """Deduplicate rows, then explode them to one row per cell.

    Spark's ``distinct`` stores the rows in two hash tables. Sort-based deduplication (``by_sort``) stores them once.
    """
    rows = landed.select("row_id", *TABLE, "cells")
    rows = (
        top_per_group(rows, [*TABLE, "row_id", "cells"], ["row_id"], 1, "copy")
        if by_sort
        else rows.distinct()
    )
    return explode_cells(rows, cells=cells)


def value_counts(
    landed: DataFrame, cells: Column | str = "cells", by_sort: bool = False
) -> DataFrame:
    """Return the ``frequency`` of each distinct value in each column, including null."""
    return (
        distinct_cells(landed, cells, by_sort)
        .groupBy(*COLUMN_KEY, "cell_text")
        .agg(count("*").alias("frequency"))
    )


def _salted_value_counts(landed: DataFrame, cells: Column | str) -> DataFrame:
    """Compute ``value_counts`` for tables too large for one task: count per salt bucket, then sum by value."""
    rows, num_tasks = deduplicate_hot_rows(
        landed.select("row_id", *TABLE, "cells"), "row_id"
    )
    salted = rows.withColumn(
        "part", pmod(xxhash64("row_id"), num_tasks * PARTS_PER_TASK)
    ).repartition(num_tasks, "part")
    counts = (
        explode_cells(salted.distinct(), "part", cells=cells)
        .groupBy("part", *COLUMN_KEY, "cell_text")
        .count()
    )
    by_value = counts.repartition(num_tasks, *COLUMN_KEY, "cell_text")
    return by_value.groupBy(*COLUMN_KEY, "cell_text").agg(
        F.sum("count").alias("frequency")
    )


def row_counts(df: DataFrame, *group_cols: str, deliveries: bool = False) -> DataFrame:
    """Count distinct ``row_id`` values per table, optionally also grouped by ``group_cols``.

    ``deliveries`` adds ``count``, which includes duplicates, and ``most_copies``, an upper bound on copies per row.
    """
    blocks = df.groupBy(*TABLE, *group_cols, block_id("row_id")).agg(
        block_bitmap("row_id"), count("*").alias("count")
    )
    delivery_aggs = (
        [F.sum("count").alias("count"), F.max("count").alias("most_copies")]
        if deliveries
        else []
    )
    return blocks.groupBy(*TABLE, *group_cols).agg(
        F.sum(bit_count("bits")).alias("row_count"), *delivery_aggs
    )


def time_cells() -> Column:
    """Filter the row's cells to those that may contain a timestamp."""
    return F.filter("cells", lambda cell: may_be_time(cell.cell_text))


def ids_and_times(landed: DataFrame, cells: Column, *group_cols: str) -> DataFrame:
    """Aggregate row id bitmaps and latest timestamps in a single pass, without shuffling cells.

    For each table and combination of ``group_cols``, returns one row per ``block`` of row ids with its ``bits``,
    and one row per ``column_name`` in ``cells`` that contains timestamps, with its ``latest_time``.
    """
    row_sentinel = struct(
        *(lit(None).cast("string").alias(name) for name in ("column_name", "cell_text"))
    )
    time_candidates = F.filter(cells, lambda cell: may_be_time(cell.cell_text))
    exploded = explode_cells(
        landed, *group_cols, "row_id", cells=array_append(time_candidates, row_sentinel)
    )
    return (
        exploded.withColumn("row_id", when(isnull("column_name"), col("row_id")))
        .groupBy(*COLUMN_KEY, *group_cols, block_id("row_id"))
        .agg(
            block_bitmap("row_id"),
            F.max(parse_time(col("cell_text"))).alias("latest_time"),
        )
    )

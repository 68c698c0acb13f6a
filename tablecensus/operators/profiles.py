"""Profiling of landed tables and their columns.

Exact statistics are derived from value counts per (column, text). For a non-skewed table, this aggregation needs
no extra shuffle. For a hot table, the grouping key distributes the work across all tasks, and hot values are
partially aggregated before the shuffle.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    base64,
    col,
    count,
    count_if,
    dense_rank,
    desc,
    exists,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    isnull,
    lag,
    lit,
    min_by,
    percentile_approx,
    sort_array,
    spark_partition_id,
    struct,
    substring_index,
    try_divide,
    when,
    xxhash64,
)

from tablecensus.functions.draws import RandomGenerator
from tablecensus.functions.text import NUMBER, fingerprint, matches, format_pattern
from tablecensus.functions.times import month_start, parse_time
from tablecensus.functions.types import FRACTIONAL_TYPES, INTEGER_TYPES
from tablecensus.model import COLUMN_KEY, DEFAULT_SEED, TABLE
from tablecensus.operators.declarations import declared_columns, find_column_entry
from tablecensus.operators.landed import (
    cells_with_row_sentinel,
    explode_cells,
    distinct_cells,
    per_table,
    per_table_values,
    row_counts,
    time_cells,
    join_table_facts,
)
from tablecensus.operators.skew import top_per_group
from tablecensus.operators.work_lists import time_columns
from tablecensus.sources.storage import materialize

# 2**13 registers: at most 8 KB per sketch, for a standard error of about 1.1%.
SKETCH_BITS = 13

QUANTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}
# A quantile's rank error is at most the number of values divided by this accuracy.
QUANTILE_ACCURACY = 1000


def _table_row_count(cell_count: Column) -> Column:
    """Derive the row count from the sentinel cell present in every row. The window has only one row per column."""
    return F.max(cell_count).over(Window.partitionBy(TABLE))


def _column_statistics(counts: DataFrame) -> DataFrame:
    frequency = col("frequency")
    length = F.length("cell_text")
    cell_count = col("null_count") + col("value_count")
    return (
        counts.groupBy(COLUMN_KEY)
        .agg(
            F.sum(when(length.isNull(), frequency).otherwise(0)).alias("null_count"),
            F.sum(when(length.isNotNull(), frequency).otherwise(0)).alias(
                "value_count"
            ),
            F.sum(when(length == 0, frequency).otherwise(0)).alias("empty_count"),
            count("cell_text").alias("distinct_count"),
            F.max(length).alias("max_length"),
            F.sum(length * frequency).alias("total_length"),
            F.min("cell_text").alias("min_text"),
            F.max("cell_text").alias("max_text"),
        )
        .withColumn("row_count", _table_row_count(cell_count))
        .withColumn("absent_count", col("row_count") - cell_count)
        .filter(isnotnull("column_name"))
    )


def column_profile(landed: DataFrame) -> DataFrame:
    """Compute each column's completeness, exact distinct count, length statistics and min/max values."""
    return per_table_values(
        landed, _column_statistics, cells=cells_with_row_sentinel(lit(""))
    ).select(
        *COLUMN_KEY,
        "row_count",
        "absent_count",
        "null_count",
        "value_count",
        "empty_count",
        "distinct_count",
        "max_length",
        try_divide("total_length", "value_count").alias("mean_length"),
        "min_text",
        "max_text",
    )


def _most_frequent(
    counts: DataFrame, value_col: str, limit: int, rank_col: str
) -> DataFrame:
    return top_per_group(
        counts, COLUMN_KEY, [desc("frequency"), value_col], limit, rank_col
    )


def _column_totals(counts: DataFrame) -> DataFrame:
    return counts.groupBy(COLUMN_KEY).agg(F.sum("frequency").alias("total"))


def _with_share(ranked: DataFrame, value_col: str, rank_col: str) -> DataFrame:
    return ranked.select(
        *COLUMN_KEY,
        rank_col,
        value_col,
        "frequency",
        (col("frequency") / col("total")).alias("share"),
    )


def top_values(landed: DataFrame, limit: int = 5) -> DataFrame:
    """Return each column's most frequent values, with their exact frequency and share of the non-null cells."""

    def drop_nulls(counts: DataFrame) -> DataFrame:
        return counts.filter(isnotnull("cell_text"))

    def rank_non_skewed(counts: DataFrame) -> DataFrame:
        # The total needs no ordering, but using the ranking's order lets both windows share one sort.
        rank_window = Window.partitionBy(COLUMN_KEY).orderBy(
            desc("frequency"), "cell_text"
        )
        total_window = rank_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        with_totals = drop_nulls(counts).withColumn(
            "total", F.sum("frequency").over(total_window)
        )
        return _most_frequent(with_totals, "cell_text", limit, "value_rank")

    def rank_skewed(counts: DataFrame) -> DataFrame:
        # Both join sides reuse the shuffle by value. Materialized counts would be read and sorted in far larger partitions.
        ranked = _most_frequent(drop_nulls(counts), "cell_text", limit, "value_rank")
        return ranked.join(_column_totals(drop_nulls(counts)), COLUMN_KEY)

    return _with_share(
        per_table_values(landed, rank_non_skewed, rank_skewed),
        "cell_text",
        "value_rank",
    )


def top_shapes(landed: DataFrame, limit: int = 3) -> DataFrame:
    """Return each column's most frequent format patterns, with their exact frequency and share of non-null cells."""
    cells = explode_cells(landed, "row_id").filter(isnotnull("cell_text"))
    shapes = row_counts(
        cells.withColumn("shape", format_pattern(col("cell_text"))),
        "column_name",
        "shape",
    )
    counts = materialize(shapes.withColumnRenamed("row_count", "frequency"))
    ranked = _most_frequent(counts, "shape", limit, "shape_rank").join(
        _column_totals(counts), COLUMN_KEY
    )
    return _with_share(ranked, "shape", "shape_rank")


def _key_statistics(counts: DataFrame) -> DataFrame:
    column_stats = (
        counts.groupBy(COLUMN_KEY)
        .agg(
            F.sum("frequency").alias("cells"),
            count("cell_text").alias("texts"),
            F.max(F.length("cell_text")).alias("longest"),
        )
        .withColumn("row_count", _table_row_count(col("cells")))
    )
    is_sentinel = isnull("column_name")
    is_key = ~is_sentinel & (col("texts") == col("row_count"))
    return column_stats.groupBy(*TABLE, "row_count").agg(
        F.max(when(is_sentinel, col("cells") - col("texts"))).alias("duplicate_rows"),
        count_if(is_key).cast("int").alias("key_count"),
        min_by("column_name", when(is_key, struct("longest", "column_name"))).alias(
            "best_key"
        ),
    )


def candidate_keys(landed: DataFrame) -> DataFrame:
    """Count each table's rows with duplicate content and find its candidate keys (unique, non-null columns)."""
    content_hash = base64(fingerprint(sort_array("cells")))
    return per_table_values(
        landed, _key_statistics, cells=cells_with_row_sentinel(content_hash)
    )


def update_activity(landed: DataFrame, work_list: DataFrame) -> DataFrame:
    """Compute the monthly row distribution of each table in the work list, based on its timestamp column.

    Rows with a missing or unparseable timestamp are counted under the month 'unknown'.
    """
    timestamp_columns = time_columns(work_list).filter(isnotnull("column_name"))
    rows = join_table_facts(
        landed.select("row_id", *TABLE, time_cells().alias("times")), timestamp_columns
    )
    text = col("cell_text")
    month = when(parse_time(text).isNotNull(), substring_index(text, "-", 2)).otherwise(
        "unknown"
    )
    with_timestamp = rows.withColumn(
        "cell_text", find_column_entry("times", col("column_name")).cell_text
    )
    monthly_counts = row_counts(
        with_timestamp.withColumn("activity_month", month), "activity_month"
    )
    # Window partitions stay small because each table has only one row per month.
    return monthly_counts.withColumn(
        "share", col("row_count") / F.sum("row_count").over(Window.partitionBy(TABLE))
    )


def monthly_sketches(landed: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of each column's values per export month. Duplicates don't affect a sketch."""
    with_month = landed.withColumn("month", month_start(col("exported_at")))
    cells = explode_cells(with_month, "month").filter(isnotnull("cell_text"))
    # Sketches ignore the empty string, but not its hash. Hashes are also cheaper to sort when there are many groups.
    hashes = cells.select(*COLUMN_KEY, "month", xxhash64("cell_text").alias("hash"))
    return hashes.groupBy(*COLUMN_KEY, "month").agg(
        hll_sketch_agg("hash", SKETCH_BITS).alias("sketch")
    )


def distinct_estimates(sketches: DataFrame) -> DataFrame:
    """Estimate distinct counts per column and month, and for period 'all' from the union of the monthly sketches."""
    period = substring_index(col("month").cast("string"), "-", 2).alias("period")
    monthly = sketches.select(*COLUMN_KEY, period, "sketch")
    overall = sketches.groupBy(COLUMN_KEY).agg(
        lit("all").alias("period"), hll_union_agg("sketch").alias("sketch")
    )
    estimate = hll_sketch_estimate("sketch").alias("distinct_estimate")
    return monthly.unionByName(overall).select(*COLUMN_KEY, "period", estimate)


def numeric_quantiles(landed: DataFrame, declared: DataFrame) -> DataFrame:
    """Compute the exact count, min and max, and approximate quantiles of each column declared as numeric."""
    numeric_columns = declared_columns(
        declared.filter(col("data_type").isin(*INTEGER_TYPES, *FRACTIONAL_TYPES))
    )

    def is_numeric(cell: Column) -> Column:
        return matches(cell.cell_text, NUMBER)

    def filter_numeric_cells(rows: DataFrame) -> DataFrame:
        return rows.filter(exists("cells", is_numeric)).withColumn(
            "cells", F.filter("cells", is_numeric)
        )

    def compute_stats(rows: DataFrame) -> DataFrame:
        return (
            distinct_cells(rows)
            .select(*COLUMN_KEY, col("cell_text").try_cast("double").alias("value"))
            .groupBy(COLUMN_KEY)
            .agg(
                count("*").alias("value_count"),
                F.min("value").alias("min_value"),
                F.max("value").alias("max_value"),
                percentile_approx(
                    "value", list(QUANTILES.values()), QUANTILE_ACCURACY
                ).alias("quantiles"),
            )
        )

    quantiles = {name: col("quantiles")[index] for index, name in enumerate(QUANTILES)}
    stats = per_table(landed, compute_stats, thin_out=filter_numeric_cells)
    return (
        stats.join(numeric_columns, COLUMN_KEY).withColumns(quantiles).drop("quantiles")
    )


def sample_preview_rows(
    landed: DataFrame, size: int = 10, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample each table uniformly by taking the rows with the smallest seeded hashes of ``row_id``.

    Each input partition is first reduced to its top rows per table, so few of a large table's cells are shuffled.
    """
    order = ["lot", "row_id"]
    hashed = landed.withColumns(
        {
            "lot": RandomGenerator(seed, "row_id").bits("preview"),
            "part": spark_partition_id(),
        }
    )
    partition_window, table_window = (
        Window.partitionBy(*keys).orderBy(order) for keys in ([*TABLE, "part"], TABLE)
    )
    is_duplicate = lag("row_id").over(partition_window).eqNullSafe(col("row_id"))
    candidates = (
        hashed.withColumn("place", dense_rank().over(partition_window))
        .filter(col("place") <= size)
        .withColumn("is_repeat", is_duplicate)
        .filter(~col("is_repeat"))
    )
    sample = (
        candidates.select(
            *TABLE,
            dense_rank().over(table_window).alias("sample_no"),
            "row_id",
            "exported_at",
            "cells",
        )
        .filter(col("sample_no") <= size)
        .distinct()
    )
    totals = row_counts(landed).withColumnRenamed("row_count", "table_rows")
    return sample.join(totals, TABLE).select(
        *TABLE, "sample_no", "table_rows", "row_id", "exported_at", "cells"
    )

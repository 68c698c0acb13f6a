"""Fleet-wide metadata extraction, driven by a work list DataFrame over rows landed as text.

Landed rows are aggregated to one row per table before the metadata joins, in a single pass that filters out
tables and columns missing from the work list.
"""

from collections.abc import Collection
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    bitwise_not,
    broadcast,
    coalesce,
    col,
    collect_list,
    count_distinct,
    explode,
    greatest,
    isnotnull,
    isnull,
    lit,
    pmod,
    size,
    struct,
    when,
    xxhash64,
)

from tablecensus.functions.id_blocks import block_bitmap, block_id, bitmap_contains
from tablecensus.functions.times import format_last_updated, month_start
from tablecensus.functions.types import is_temporal_native_type
from tablecensus.model import TABLE
from tablecensus.operators.declarations import (
    column_entries,
    declared_tables,
    find_column_entry,
    with_spark_types,
)
from tablecensus.operators.landed import ids_and_times, join_table_facts
from tablecensus.operators.work_lists import listed_type, time_columns, with_table_facts

OK = "ok"

# Caps the broadcast Bloom filter at 2**20 rows of three longs. False positive rate is below 1/7 up to 10M entries.
SIEVE_BITS = 1 << 26


def _filter_listed_cells(
    landed: DataFrame, work_list: DataFrame
) -> tuple[DataFrame, Column]:
    """Return the rows of listed tables and an expression that selects the cells of listed columns.

    The work list, whatever its size, is broadcast as a Bloom filter with one bit per table and one per column.
    Hash collisions can produce false positives.
    """
    bit_index = pmod(xxhash64(*TABLE), lit(SIEVE_BITS)).alias("hole")
    table_hash = block_id("hole").alias("table_hash")
    bloom_filter = (
        work_list.select(
            bit_index, xxhash64(bit_index, "timestamp_column").alias("column_hole")
        )
        .groupBy(table_hash)
        .agg(
            block_bitmap("hole").alias("table_bits"),
            block_bitmap("column_hole").alias("column_bits"),
        )
    )
    rows = (
        landed.select("*", bit_index)
        .select("*", table_hash)
        .join(broadcast(bloom_filter), "table_hash")
    )
    cells = F.filter(
        "cells",
        lambda cell: bitmap_contains(xxhash64("hole", cell.column_name), "column_bits"),
    )
    return rows.filter(bitmap_contains(col("hole"), "table_bits")), cells


def _join_table_metrics(
    work_list: DataFrame, tables: DataFrame, landed: DataFrame
) -> DataFrame:
    """Add ``declarations``, ``row_count`` and ``latest_time`` to each entry; all are null for undeclared tables."""
    column_times = collect_list(
        when(isnotnull("latest_time"), struct("column_name", "latest_time"))
    )
    metrics = (
        ids_and_times(*_filter_listed_cells(landed, work_list))
        .groupBy(TABLE)
        .agg(F.sum(bit_count("bits")).alias("row_count"), column_times.alias("times"))
    )
    facts = tables.join(metrics, TABLE, "left").fillna(0, "row_count")
    latest_time = find_column_entry("times", col("timestamp_column")).latest_time
    return with_table_facts(work_list, facts).withColumn("latest_time", latest_time)


def _build_records(
    entries: DataFrame, status: Column, columns: Column, run_time: datetime
) -> DataFrame:
    """Return each entry's status and record fields. The fields are null unless the status is 'ok'."""
    latest_time = col("latest_time")
    date_string = when(
        col("listed_type") == "date", latest_time.cast("date").cast("string")
    )
    last_updated = format_last_updated(
        date_string.otherwise(latest_time.cast("string")), run_time
    )
    record = {
        "row_count": col("row_count"),
        "last_updated": last_updated,
        "columns": columns,
    }
    fields = [
        when(col("status") == OK, value).alias(name) for name, value in record.items()
    ]
    with_status = entries.withColumn("listed_type", listed_type()).withColumn(
        "status", status
    )
    return with_status.select("entry_id", *TABLE, "status", *fields)


def extract_fleet(
    work_list: DataFrame,
    declared: DataFrame,
    type_map: DataFrame,
    landed: DataFrame,
    run_time: datetime,
) -> DataFrame:
    """Extract records with Spark type names, falling back to the run time if the timestamp column is missing."""
    tables = declared_tables(with_spark_types(declared, type_map), "spark_type")
    status = (
        when(isnull("declarations"), "missing_table")
        .when(~is_temporal_native_type(col("listed_type")), "not_temporal")
        .otherwise(OK)
    )
    entries = _join_table_metrics(work_list, tables, landed)
    # Values from a column that is no longer declared don't reflect the table's last update.
    entries = entries.withColumn(
        "latest_time", when(listed_type().isNotNull(), col("latest_time"))
    )
    return _build_records(entries, status, column_entries("spark_type"), run_time)


def extract_fleet_native(
    work_list: DataFrame, declared: DataFrame, landed: DataFrame, run_time: datetime
) -> DataFrame:
    """Extract records with native type names. Entries without a usable timestamp column get an error status."""
    status = (
        when(isnull("declarations"), "missing_table")
        .when(isnull("listed_type"), "missing_column")
        .when(~is_temporal_native_type(col("listed_type")), "not_temporal")
        .otherwise(OK)
    )
    entries = _join_table_metrics(work_list, declared_tables(declared), landed)
    return _build_records(entries, status, column_entries(), run_time)


def measure_entries(
    work_list: DataFrame, declared: DataFrame, landed: DataFrame, *kept: str
) -> DataFrame:
    """Return each entry's ``kept`` columns, column count, row count and latest time.

    The declared type of the timestamp column is not validated.
    """
    is_declared = isnotnull("declarations")
    return _join_table_metrics(work_list, declared_tables(declared), landed).select(
        *kept,
        "entry_id",
        *TABLE,
        when(is_declared, "done").otherwise("missing_table").alias("status"),
        when(is_declared, size("declarations")).otherwise(0).alias("column_count"),
        "row_count",
        "latest_time",
    )


def monthly_loads(landed: DataFrame, work_list: DataFrame) -> DataFrame:
    """Compute ``ids_and_times`` per ``load_month``, keeping timestamps only from each table's listed column.

    All deliveries of a row have the same export time, so no row can be counted in two months.
    """
    with_month = landed.withColumn("load_month", month_start(col("exported_at")))
    listed = time_columns(work_list).select(
        "*", lit(0).cast("long").alias("part"), lit(True).alias("listed")
    )
    # Salt the join key with the block so a large table's id blocks are spread across tasks.
    metrics = ids_and_times(with_month, col("cells"), "load_month").withColumn(
        "part", coalesce("block", lit(0))
    )
    joined = metrics.join(listed, [*TABLE, "column_name", "part"], "left")
    return joined.filter(isnull("column_name") | col("listed")).drop(
        "column_name", "part", "listed"
    )


def drop_applied_ids(loads: DataFrame, applied: DataFrame) -> DataFrame:
    """Remove ids in the ``applied`` blocks from the monthly loads. Timestamps are kept, being safe to reapply."""
    applied_bitmaps = applied.groupBy("block").agg(bit_or("bits").alias("known"))
    new_bits = col("bits").bitwiseAND(bitwise_not(coalesce("known", lit(0))))
    ids = (
        loads.filter(isnotnull("block"))
        .join(applied_bitmaps, "block", "left")
        .withColumn("bits", new_bits)
        .drop("known")
    )
    return ids.unionByName(loads.filter(isnull("block")))


def merge_load(
    profiles: DataFrame, months: Collection[date], load: DataFrame, month: date
) -> DataFrame:
    """Merge one month's load and return the updated profiles for ``month`` and all later stored ``months``."""
    is_target_month = col("load_month") == month
    base_month = max((earlier for earlier in months if earlier <= month), default=month)
    existing = profiles.filter(col("load_month") >= base_month).withColumns(
        {
            "rows_added": when(col("load_month") >= month, col("rows_added")).otherwise(
                0
            ),
            "load_month": greatest("load_month", lit(month)),
        }
    )
    row_count = coalesce(F.sum(bit_count("bits")), lit(0))
    delta = (
        load.groupBy(TABLE)
        .agg(row_count.alias("row_count"), F.max("latest_time").alias("latest_time"))
        .withColumn(
            "load_month",
            explode(lit([month, *(later for later in months if later > month)])),
        )
        .withColumn("rows_added", when(is_target_month, col("row_count")).otherwise(0))
    )
    sums = [F.sum(name).alias(name) for name in ("rows_added", "row_count")]
    return (
        delta.unionByName(existing)
        .groupBy("load_month", *TABLE)
        .agg(*sums, F.max("latest_time").alias("latest_time"))
    )


def compute_backlog(
    work_list: DataFrame, history: DataFrame, landed: DataFrame
) -> DataFrame:
    """Return each listed table's change status and the number of rows exported since its last extraction."""
    listed = work_list.groupBy(TABLE).agg(F.min("entry_id").alias("entry_id"))
    tables = listed.join(
        history.groupBy(TABLE).agg(F.max("extracted_at").alias("last_extracted_at")),
        TABLE,
        "left",
    )
    never_extracted = isnull("last_extracted_at")
    backlog = (
        join_table_facts(landed, tables)
        .filter(never_extracted | (col("exported_at") > col("last_extracted_at")))
        .groupBy(TABLE)
        .agg(
            count_distinct("row_id").alias("new_rows"),
            F.min("exported_at").alias("waiting_since"),
        )
    )
    status = (
        when(never_extracted, "never_extracted")
        .when(col("new_rows") > 0, "changed")
        .otherwise("unchanged")
    )
    return (
        tables.join(backlog, TABLE, "left")
        .fillna(0, "new_rows")
        .select(
            "entry_id",
            *TABLE,
            status.alias("status"),
            "last_extracted_at",
            "new_rows",
            "waiting_since",
        )
    )

"""Incremental aggregations over the stream of landed rows.

Each uses sum, min and max aggregates that can be merged in any order. Late rows therefore always update
the result, and no state is keyed by table, which avoids hot keys.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_if,
    inline,
    isnull,
    lit,
    posexplode_outer,
    size,
    struct,
    transform,
    when,
)

from tablecensus.functions.times import may_be_time, parse_time, time_bucket
from tablecensus.model import TABLE
from tablecensus.operators.skew import spread_join
from tablecensus.operators.work_lists import time_columns
from tablecensus.streaming.sinks import RunningTable
from tablecensus.streaming.tallies import IncrementalAggregation

TABLE_KEY_SCHEMA = "database_name string, table_name string"


def _sums(*names: str) -> list[Column]:
    return [F.sum(name).alias(name) for name in names]


def _min_max(min_col: str, max_col: str) -> list[Column]:
    return [F.min(min_col).alias(min_col), F.max(max_col).alias(max_col)]


def _exported_at_aliases(*names: str) -> list[Column]:
    return [col("exported_at").alias(name) for name in names]


def table_profiles(
    landed_rows: DataFrame, work_list: DataFrame
) -> IncrementalAggregation:
    """Aggregate each table's row count, latest export time, and the maximum of its configured timestamp column."""
    max_time_aggs = [
        F.max(name).alias(name) for name in ("latest_time", "last_exported_at")
    ]
    table = RunningTable(
        "profiles",
        f"{TABLE_KEY_SCHEMA}, row_count bigint, latest_time timestamp_ntz, last_exported_at timestamp_ntz",
        lambda df: df.groupBy(TABLE).agg(*_sums("row_count"), *max_time_aggs),
    )
    # Parse timestamps in all columns to avoid a row-level join with the work list. Count each row at its first cell.
    cell_text = col("cell.cell_text")
    is_first = coalesce("index", lit(0)) == 0
    cells = (
        landed_rows.select("*", posexplode_outer("cells").alias("index", "cell"))
        .filter(is_first | may_be_time(cell_text))
        .select(
            "row_id",
            *TABLE,
            col("cell.column_name").alias("cell_name"),
            is_first.alias("is_first"),
            when(may_be_time(cell_text), parse_time(cell_text)).alias("latest_time"),
            *_exported_at_aliases("last_exported_at"),
        )
    )

    def to_profile_rows(groups: DataFrame) -> DataFrame:
        row_count = F.sum(when(col("is_first"), col("row_count"))).alias("row_count")
        return (
            groups.groupBy(*TABLE, "cell_name")
            .agg(row_count, *max_time_aggs)
            .join(time_columns(work_list), TABLE, "left")
            .withColumn(
                "latest_time",
                when(col("cell_name") == col("column_name"), col("latest_time")),
            )
        )

    return IncrementalAggregation(
        table, cells, [*TABLE, "cell_name", "is_first"], max_time_aggs, to_profile_rows
    )


def schema_alerts(
    landed_rows: DataFrame, declared_columns: DataFrame
) -> IncrementalAggregation:
    """Count rows that have undeclared columns, lack declared columns, or belong to an undeclared table."""
    time_cols = "first_exported_at", "last_exported_at"
    agg_exprs = [*_sums("row_count"), *_min_max(*time_cols)]
    table = RunningTable(
        "alerts",
        f"{TABLE_KEY_SCHEMA}, alert string, column_name string, row_count bigint, "
        "first_exported_at timestamp_ntz, last_exported_at timestamp_ntz",
        lambda df: df.groupBy(*TABLE, "alert", "column_name").agg(*agg_exprs),
    )

    def build_alerts(alert_type: str, names: Column) -> Column:
        return transform(
            names,
            lambda name: struct(
                lit(alert_type).alias("alert"), name.alias("column_name")
            ),
        )

    column_alerts = concat(
        build_alerts("unknown_column", array_except("names", "declared")),
        build_alerts("absent_column", array_except("declared", "names")),
    )
    alerts = when(
        isnull("declared"), build_alerts("unknown_table", lit([""]))
    ).otherwise(column_alerts)

    def to_alert_rows(groups: DataFrame) -> DataFrame:
        # Rows with the same column names produce the same alerts, so compare each observed schema only once.
        observed = (
            groups.filter(col("row_count") > 0).groupBy(*TABLE, "names").agg(*agg_exprs)
        )
        expected = declared_columns.groupBy(TABLE).agg(
            collect_set("column_name").alias("declared")
        )
        return spread_join(
            observed, expected, TABLE, spread_by=["names"], how="left"
        ).select("*", inline(alerts))

    rows = landed_rows.select(
        "row_id",
        *TABLE,
        col("cells.column_name").alias("names"),
        *_exported_at_aliases(*time_cols),
    )
    return IncrementalAggregation(
        table, rows, [*TABLE, "names"], _min_max(*time_cols), to_alert_rows
    )


def table_volumes(landed_rows: DataFrame) -> IncrementalAggregation:
    """Count deliveries, distinct rows and cells per table and export date."""
    table = RunningTable(
        "volumes",
        f"{TABLE_KEY_SCHEMA}, export_date date, delivery_count bigint, row_count bigint, cell_count bigint",
        lambda df: df.groupBy(*TABLE, "export_date").agg(
            *_sums("delivery_count", "row_count", "cell_count")
        ),
    )
    export_date = col("exported_at").cast("date").alias("export_date")
    return IncrementalAggregation(
        table,
        landed_rows.select(
            "row_id",
            *TABLE,
            export_date,
            size("cells.column_name").cast("long").alias("width"),
        ),
        keys=[*TABLE, "export_date", "width"],
        measures=[count("*").alias("delivery_count")],
        to_rows=lambda groups: groups.withColumn(
            "cell_count", col("row_count") * col("width")
        ),
    )


def database_volumes(volumes: DataFrame) -> DataFrame:
    """Roll up ``table_volumes`` by database and date. Volumes are stored per table to keep table counts exact."""
    return volumes.groupBy("database_name", "export_date").agg(
        *_sums("delivery_count", "row_count"),
        count("*").alias("table_count"),
        *_sums("cell_count"),
    )


def export_sessions(
    landed_rows: DataFrame, max_gap: timedelta = timedelta(minutes=30)
) -> IncrementalAggregation:
    """Sessionize each table's rows, starting a new session when the gap between exports exceeds ``max_gap``."""
    time_cols = "session_start", "session_end"
    agg_exprs = [*_min_max(*time_cols), *_sums("row_count")]
    # Intervals that start in the same time bucket of width max_gap always belong to the same session.
    bucket = time_bucket(col("session_start"), int(max_gap.total_seconds())).alias(
        "period"
    )

    def merge_sessions(intervals: DataFrame) -> DataFrame:
        # Pre-aggregating to one interval per bucket bounds each window partition by time range, not row count.
        table_window = Window.partitionBy(TABLE).orderBy("session_start")
        previous_end = F.max("session_end").over(
            table_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        return (
            intervals.groupBy(*TABLE, bucket)
            .agg(*agg_exprs)
            .withColumn("after_gap", col("session_start") - previous_end > max_gap)
            .withColumn("session_no", count_if("after_gap").over(table_window))
            .groupBy(*TABLE, "session_no")
            .agg(*agg_exprs)
            .drop("session_no")
        )

    schema = f"{TABLE_KEY_SCHEMA}, session_start timestamp_ntz, session_end timestamp_ntz, row_count bigint"
    rows = landed_rows.select(
        "row_id", *TABLE, *_exported_at_aliases(*time_cols)
    ).select("*", bucket)
    return IncrementalAggregation(
        RunningTable("sessions", schema, merge_sessions),
        rows,
        [*TABLE, "period"],
        _min_max(*time_cols),
    )

"""Reconcile each table's cumulative exported row count with the count recorded by each run."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    collect_list,
    date_add,
    spark_partition_id,
    when,
)

from tablecensus.model import DATABASE_KEY, TABLE
from tablecensus.operators.landed import row_counts
from tablecensus.operators.runs import TIME_COLUMNS, get_latest_records, build_run_table
from tablecensus.operators.skew import spread_join
from tablecensus.sources.storage import materialize

DAY_KEY = ["database_name", "day"]


def _count_rows_by_due_time(landed: DataFrame, runs: DataFrame) -> DataFrame:
    """Count each table's rows by ``due`` time: the next run on the export day, or the end of that day if none.

    No run falls between a row's export and its due time, so a table can be reduced to one count per day and run.
    """
    runs_by_day = runs.groupBy(
        *DATABASE_KEY, col("extracted_at").cast("date").alias("day")
    )
    run_starts = runs_by_day.agg(collect_list("extracted_at").alias("starts"))
    rows = landed.select(
        "row_id", *TABLE, "exported_at", col("exported_at").cast("date").alias("day")
    )
    joined = spread_join(
        rows,
        run_starts,
        DAY_KEY,
        spread_by=["row_id", spark_partition_id()],
        how="left",
    )
    next_run = array_min(F.filter("starts", lambda start: start >= col("exported_at")))
    due_time = coalesce(next_run, date_add("day", 1).cast("timestamp_ntz"))
    return row_counts(joined.withColumn("due", due_time), "due")


def export_completeness(history: DataFrame, landed: DataFrame) -> DataFrame:
    """Return the recorded count, landed count and status per run and table.

    Covers every table that the run recorded or that had exported rows by the time of the run.
    """
    runs = build_run_table(history).drop("count")
    due_counts = materialize(_count_rows_by_due_time(landed, runs))
    table_runs = spread_join(
        due_counts.select(TABLE).distinct(),
        runs,
        DATABASE_KEY,
        spread_by=["table_name"],
    )
    events = due_counts.unionByName(
        table_runs.withColumn("due", col("extracted_at")), allowMissingColumns=True
    )
    # The default range frame includes rows that are due exactly at the run time.
    running_total = F.sum("row_count").over(Window.partitionBy(TABLE).orderBy("due"))
    landed_counts = events.select(
        *TABLE, *TIME_COLUMNS, running_total.alias("landed_count")
    ).dropna()

    recorded = get_latest_records(
        history, "row_count", per=TIME_COLUMNS
    ).withColumnRenamed("row_count", "recorded_count")
    missing = col("recorded_count") - col("landed_count")
    status = (
        when(missing == 0, "complete")
        .when(missing > 0, "short")
        .when(missing < 0, "surplus")
    )
    return (
        recorded.join(landed_counts, [*TABLE, *TIME_COLUMNS], "full")
        .fillna(0, "landed_count")
        .withColumns(
            {"missing_rows": missing, "status": status.otherwise("unrecorded")}
        )
    )

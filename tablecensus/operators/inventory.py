"""Catalog inventory: totals, changes since publication, and reconciliation against declared schemas."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    bit_count,
    bitwise_not,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    date_sub,
    explode,
    expr,
    get,
    grouping_id,
    isnotnull,
    isnull,
    lead,
    least,
    lit,
    max_by,
    min_by,
    next_day,
    sequence,
    size,
    struct,
    when,
)

from tablecensus.functions.text import qualified_name
from tablecensus.functions.times import MICROSECOND, time_literal
from tablecensus.model import DATABASE_KEY, NO_TEAM, RUN_KEY, TABLE
from tablecensus.operators.runs import (
    RECORD_ORDER,
    latest_run_tables,
    get_latest_records,
    with_column_count,
    with_database_facts,
)


def rollup(history: DataFrame, registry: DataFrame) -> DataFrame:
    """Aggregate each database's latest run into totals per database, per owning team and overall."""
    tables = latest_run_tables(with_column_count(history), "row_count", "column_count")
    databases = tables.groupBy(DATABASE_KEY).agg(
        lit(1).alias("database_count"),
        count("*").alias("table_count"),
        count_if(col("row_count") == 0).alias("empty_tables"),
        F.sum("column_count").alias("total_columns"),
        F.sum("row_count").alias("total_rows"),
        F.max("row_count").alias("max_rows"),
    )
    sum_cols = [
        "database_count",
        "table_count",
        "empty_tables",
        "total_columns",
        "total_rows",
    ]
    scope = get(lit(["database", "team", "all"]), bit_count(grouping_id()))
    return (
        databases.join(registry.select("database_name", "team"), DATABASE_KEY, "left")
        .fillna(NO_TEAM, "team")
        .rollup("team", "database_name")
        .agg(
            scope.alias("scope"),
            *(F.sum(name).alias(name) for name in sum_cols),
            F.max("max_rows").alias("max_rows"),
        )
        .fillna("", ["team", "database_name"])
        .select("scope", "team", "database_name", *sum_cols, "max_rows")
    )


def weekly_totals(history: DataFrame, until: datetime) -> DataFrame:
    """Return totals from each database's latest run as of the start of every Monday before ``until``."""
    tables = get_latest_records(
        with_column_count(history), "row_count", "column_count", per=["extracted_at"]
    )
    runs = tables.groupBy(RUN_KEY).agg(
        count("*").alias("table_count"),
        F.sum("row_count").alias("total_rows"),
        F.sum("column_count").alias("total_columns"),
        min_by("table_name", struct(bitwise_not("row_count"), "table_name")).alias(
            "largest_table"
        ),
    )
    totals = struct(
        "extracted_at", "table_count", "total_rows", "total_columns", "largest_table"
    )
    last_day = lit((until - MICROSECOND).date())
    # Keep one run per week so each database's window partition is bounded by the date range.
    weekly_runs = (
        runs.withColumn(
            "known_from",
            next_day((col("extracted_at") - MICROSECOND).cast("date"), "Monday"),
        )
        .filter(col("known_from") <= last_day)
        .groupBy("database_name", "known_from")
        .agg(max_by(totals, "extracted_at").alias("totals"))
    )
    next_known_from = lead("known_from").over(
        Window.partitionBy(DATABASE_KEY).orderBy("known_from")
    )
    mondays = sequence("known_from", "known_until", expr("interval 7 days"))
    return (
        weekly_runs.withColumn(
            "known_until", least(date_sub(next_known_from, 1), last_day)
        )
        .withColumn("as_of", explode(mondays))
        .select("database_name", "as_of", "totals.*")
    )


def changes_since(history: DataFrame, published_at: datetime) -> DataFrame:
    """Return tables that changed between each database's last run before ``published_at`` and its latest run.

    ``last_updated`` is excluded from the comparison, since it may just be the run time.
    """
    is_published = col("extracted_at") < time_literal(published_at)
    state = struct("extracted_at", "row_count", "columns")
    sort_key = struct(*RECORD_ORDER)
    tables = history.groupBy(TABLE).agg(
        max_by(state, when(is_published, sort_key)).alias("old"),
        max_by(state, sort_key).alias("new"),
    )
    with_run_times = with_database_facts(
        tables,
        history,
        F.max(when(is_published, col("extracted_at"))).alias("old_run"),
        F.max("extracted_at").alias("new_run"),
    )

    def null_if_stale(side: str) -> Column:
        return when(col(f"{side}.extracted_at") == col(f"{side}_run"), col(side))

    columns_changed = col("old.columns") != col("new.columns")
    operation = (
        when(isnull("old") & isnotnull("new"), "create")
        .when(isnull("new") & isnotnull("old"), "delete")
        .when(
            columns_changed | (col("old.row_count") != col("new.row_count")), "update"
        )
    )
    changes = with_run_times.withColumns(
        {"old": null_if_stale("old"), "new": null_if_stale("new")}
    ).select(
        *TABLE,
        qualified_name().alias("qualified_name"),
        operation.alias("operation"),
        col("old.row_count").alias("old_row_count"),
        col("new.row_count").alias("new_row_count"),
        columns_changed.alias("columns_changed"),
    )
    return changes.filter(isnotnull("operation"))


def reconcile(history: DataFrame, declared: DataFrame) -> DataFrame:
    """Compare the column names in each database's latest run with its currently declared schema."""
    recorded = latest_run_tables(
        history.withColumn("recorded", col("columns.column_name")), "recorded"
    )
    current = declared.groupBy(TABLE).agg(collect_set("column_name").alias("declared"))

    def count_left_only(left: str, right: str) -> Column:
        return size(array_except(coalesce(left, array()), coalesce(right, array())))

    counts = {
        "unrecorded_columns": count_left_only("declared", "recorded"),
        "vanished_columns": count_left_only("recorded", "declared"),
    }
    status = (
        when(isnull("recorded"), "unrecorded")
        .when(isnull("declared"), "gone")
        .when(col("unrecorded_columns") + col("vanished_columns") == 0, "current")
        .otherwise("outdated")
    )
    compared = recorded.join(current, TABLE, "full").withColumns(counts)
    return compared.select(*TABLE, status.alias("status"), *counts, "extracted_at")

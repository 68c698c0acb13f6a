"""Monitors table freshness and the reliability of the extraction runs that report it."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    median,
    when,
)

from tablecensus.functions.times import (
    SECONDS_PER_HOUR,
    parse_utc_time,
    seconds_between,
    whole_seconds_between,
)
from tablecensus.model import DATABASE_KEY, TABLE
from tablecensus.operators.runs import (
    RECORD_ORDER,
    deduplicate_records,
    get_latest_records,
    with_adjacent_runs,
    build_run_table,
)
from tablecensus.operators.sequences import Timeline, per_timeline
from tablecensus.operators.skew import spread_join, with_group_totals

# A run that finds no timestamp in a table falls back to the current time, at most this long after the run's start.
RUN_SECONDS = SECONDS_PER_HOUR


def check_freshness(
    history: DataFrame, registry: DataFrame, default_max_age_hours: int = 24
) -> DataFrame:
    """Check each table's age at its latest extraction against its database's freshness threshold."""
    latest_records = get_latest_records(history, "extracted_at", "last_updated")
    thresholds = registry.select("database_name", "max_age_hours")
    sizes = history.groupBy(DATABASE_KEY).count()
    updated_at = col("updated_at")
    age = col("age_seconds")
    status = (
        when(updated_at.isNull(), "unreadable")
        .when(age < -RUN_SECONDS, "future")
        .when(updated_at >= col("extracted_at"), "run_clock")
        .when(age > col("max_age_hours").cast("long") * SECONDS_PER_HOUR, "stale")
        .otherwise("fresh")
    )
    return (
        spread_join(
            latest_records,
            thresholds,
            DATABASE_KEY,
            spread_by=["table_name"],
            how="left",
            sizes=sizes,
        )
        .fillna(default_max_age_hours, "max_age_hours")
        .withColumn("updated_at", parse_utc_time(col("last_updated")))
        .withColumn(
            "age_seconds", whole_seconds_between(updated_at, col("extracted_at"))
        )
        .select(
            *TABLE, "updated_at", "age_seconds", "max_age_hours", status.alias("status")
        )
    )


def detect_clock_fallbacks(history: DataFrame) -> DataFrame:
    """Find tables with records whose ``last_updated`` probably fell back to the run's clock, and the likely cause."""
    lead_seconds = seconds_between(
        col("extracted_at"), parse_utc_time(col("last_updated"))
    )
    records = deduplicate_records(history, "row_count", "last_updated").withColumn(
        "lead", lead_seconds
    )
    is_fallback = col("lead").between(0, RUN_SECONDS)
    fallback_at = when(is_fallback, col("extracted_at"))
    cause = (
        when(count_if(is_fallback & (col("row_count") != 0)) == 0, "empty_table")
        .when(count_if(is_fallback) == count("*"), "no_time_column")
        .otherwise("intermittent")
    )
    table_stats = records.groupBy(TABLE).agg(
        count("*").alias("record_count"),
        count_if(is_fallback).alias("clocked_count"),
        F.min(fallback_at).alias("first_clocked_at"),
        F.max(fallback_at).alias("last_clocked_at"),
        cause.alias("likely_cause"),
    )
    return table_stats.filter(col("clocked_count") > 0)


def stalled_periods(
    history: DataFrame,
    min_duration: timedelta = timedelta(days=14),
    min_records: int = 3,
) -> DataFrame:
    """Find long periods in which neither a table's ``row_count`` nor its ``last_updated`` changed."""
    state_cols = ["row_count", "last_updated"]

    def find_unchanged_periods(records: DataFrame, timeline: Timeline) -> DataFrame:
        return timeline.stretches(deduplicate_records(records, *state_cols), state_cols)

    meets_min_duration = col("last_time") - col("extracted_at") >= min_duration
    return (
        per_timeline(history, TABLE, RECORD_ORDER, find_unchanged_periods)
        .filter(meets_min_duration & (col("length") >= min_records))
        .select(
            *TABLE,
            col("extracted_at").alias("stalled_from"),
            col("last_time").alias("stalled_to"),
            col("length").alias("record_count"),
            "row_count",
            isnull("next_time").alias("ongoing"),
        )
    )


def missed_runs(
    history: DataFrame, tolerance: float = 1.5, min_runs: int = 4
) -> DataFrame:
    """Find gaps between a database's runs that exceed ``tolerance`` times its median gap.

    The time from a database's last run to the latest run of any database counts as an open-ended gap.
    """
    runs = build_run_table(history)
    latest_run = runs.select(F.max("extracted_at")).scalar()
    gaps = with_adjacent_runs(runs).select(
        "database_name",
        col("extracted_at").alias("gap_start"),
        col("next_run").alias("gap_end"),
        whole_seconds_between(
            col("extracted_at"), coalesce("next_run", latest_run)
        ).alias("gap_seconds"),
    )
    # The exact median keeps one counter per distinct value. Integer gaps that sum to the history's span have at
    # most sqrt(2 * span) distinct values (25,000 for ten years in seconds), regardless of the number of runs.
    median_gap = median(when(isnotnull("gap_end"), col("gap_seconds")))
    schedules = gaps.groupBy(DATABASE_KEY).agg(
        median_gap.alias("usual_seconds"), count("*").alias("runs")
    )
    eligible_schedules = schedules.filter(col("runs") >= min_runs)
    gaps_with_median = with_group_totals(
        gaps, eligible_schedules, DATABASE_KEY, "runs", spread_by=["gap_start"]
    )
    return gaps_with_median.filter(
        col("gap_seconds") > tolerance * col("usual_seconds")
    ).drop("runs")

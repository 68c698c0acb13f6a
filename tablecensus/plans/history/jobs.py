"""Reporting and maintenance jobs for the metadata extraction history."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from tablecensus.model import DEFAULT_RUN_TIME, TABLE
from tablecensus.operators import evolution, growth, inventory, monitoring
from tablecensus.operators.declarations import filter_by_schema
from tablecensus.operators.exports import entity_fields
from tablecensus.sources.inputs import read_input, read_inputs
from tablecensus.sources.publishing import publication, publish_tables
from tablecensus.sources.storage import materialize

HISTORY_TABLE = "metadata_history"


def fleet_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up current table, column and row counts by database, by owning team and overall."""
    return inventory.rollup(
        *read_inputs(spark, data_dir, HISTORY_TABLE, "source_databases")
    )


def catalog_weekly_totals(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Compute each database's catalog totals as of the start of every week."""
    return inventory.weekly_totals(
        read_input(spark, data_dir, HISTORY_TABLE), until=run_time
    )


def catalog_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the latest extraction with the current catalog to find unrecorded, dropped or outdated tables."""
    history, catalog = read_inputs(spark, data_dir, HISTORY_TABLE, "catalog_columns")
    return inventory.reconcile(history, filter_by_schema(catalog))


def entity_change_feed(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    published_at: datetime = datetime(2024, 1, 1),
) -> DataFrame:
    """Write a change feed of catalog entities created, updated or deleted since the last publication."""
    changes = materialize(
        inventory.changes_since(
            read_input(spark, data_dir, HISTORY_TABLE), published_at
        )
    )
    with publication(spark, output_dir, "entity_change_feed") as output:
        changes.select("operation", *entity_fields()).write.json(
            f"{output.draft}/entities"
        )
    return changes


def history_compaction(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
    keep_all_for: timedelta = timedelta(days=30),
) -> DataFrame:
    """Compact old records to one per week in a new table, retaining schema changes and all recent records."""
    compacted = evolution.compact_history(
        read_input(spark, data_dir, HISTORY_TABLE),
        keep_all_from=run_time - keep_all_for,
    )
    [published] = publish_tables(
        output_dir, "history_compaction", **{f"{HISTORY_TABLE}.parquet": compacted}
    )
    return published.select("record_id", *TABLE, "extracted_at", "row_count", "reason")


def schema_versions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each table's schema versions with their column lists and validity intervals."""
    versions = evolution.schema_versions(read_input(spark, data_dir, HISTORY_TABLE))
    [published] = publish_tables(output_dir, "schema_versions", versions=versions)
    return published.drop("columns")


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List added, dropped or retyped columns, treating equivalent native and Spark type names as unchanged."""
    return evolution.schema_drift(
        *read_inputs(spark, data_dir, HISTORY_TABLE, "type_map")
    )


def column_renames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect renamed columns so their catalog descriptions and tags can be carried over."""
    return evolution.column_renames(
        *read_inputs(spark, data_dir, HISTORY_TABLE, "type_map")
    )


def table_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report tables added to, dropped from or restored to a database between runs."""
    return evolution.lifecycle(read_input(spark, data_dir, HISTORY_TABLE))


def rename_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect renamed tables and resolve rename chains, mapping each former name to the current one."""
    return evolution.rename_chains(
        evolution.table_renames(read_input(spark, data_dir, HISTORY_TABLE))
    )


def freshness_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each table's last update against its database's freshness threshold, as of its latest extraction."""
    return monitoring.check_freshness(
        *read_inputs(spark, data_dir, HISTORY_TABLE, "source_databases")
    )


def clock_fallback_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tables that only appear fresh because their last-updated timestamp fell back to the run time."""
    return monitoring.detect_clock_fallbacks(read_input(spark, data_dir, HISTORY_TABLE))


def stalled_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods of two weeks or more without table updates, which suggest broken feeds or abandoned tables."""
    return monitoring.stalled_periods(read_input(spark, data_dir, HISTORY_TABLE))


def missed_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each database's extraction schedule, including schedules that have stopped."""
    return monitoring.missed_runs(read_input(spark, data_dir, HISTORY_TABLE))


def row_count_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each table's weekly row count and growth."""
    return growth.weekly_growth(read_input(spark, data_dir, HISTORY_TABLE))


def row_count_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag spikes and drops in each table's row count relative to its baseline growth."""
    return growth.detect_anomalies(read_input(spark, data_dir, HISTORY_TABLE))


def forecast_row_counts(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = DEFAULT_RUN_TIME,
    horizon: timedelta = timedelta(days=90),
) -> DataFrame:
    """Forecast each table's row count from its trend, flagging counts that would overflow a 32-bit integer."""
    return growth.forecast(
        read_input(spark, data_dir, HISTORY_TABLE),
        target_day=(run_time + horizon).date(),
    )

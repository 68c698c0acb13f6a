"""Jobs that validate the work list and run metadata extraction across databases."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tablecensus.concurrency import run_concurrently
from tablecensus.model import DEFAULT_RUN_TIME, TABLE
from tablecensus.operators import completeness, fleet, work_lists
from tablecensus.operators.declarations import filter_by_schema
from tablecensus.operators.exports import columns_json
from tablecensus.plans.fleet.progress import apply_new_files, resume_extraction
from tablecensus.sources.documents import write_database_documents
from tablecensus.sources.inputs import input_path, read_inputs
from tablecensus.sources.publishing import publication
from tablecensus.sources.storage import Store, materialize, open_store


def _stage_outcomes(
    results: DataFrame, output_dir: str | None, job_name: str
) -> DataFrame:
    """Publish successful records as one document per database, and write failed entries separately."""
    spark, results, succeeded = (
        results.sparkSession,
        materialize(results),
        col("status") == fleet.OK,
    )
    failures = results.filter(~succeeded).select("entry_id", *TABLE, "status")
    with publication(spark, output_dir, job_name) as output:
        writes = [
            lambda: write_database_documents(
                results.filter(succeeded), f"{output.draft}/documents", "entry_id"
            ),
            lambda: failures.write.json(f"{output.draft}/failed_entries"),
        ]
        run_concurrently(spark, writes)
    return results.select("*", columns_json()).drop("columns")


def fleet_extract(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Extract metadata for the work list into one JSON document per database, using Spark type names."""
    input_names = "work_list", "catalog_columns", "type_map", "landed_rows"
    work_list, catalog, type_map, landed = read_inputs(spark, data_dir, *input_names)
    results = fleet.extract_fleet(
        work_list, filter_by_schema(catalog), type_map, landed, run_time
    )
    return (
        _stage_outcomes(results, output_dir, "fleet_extract")
        .filter(col("status") == fleet.OK)
        .drop("status")
    )


def fleet_extract_native(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Extract metadata for the work list in strict mode, with native type names and a status per failed entry."""
    work_list, catalog, landed = read_inputs(
        spark, data_dir, "work_list", "catalog_columns", "landed_rows"
    )
    results = fleet.extract_fleet_native(
        work_list, filter_by_schema(catalog), landed, run_time
    )
    return _stage_outcomes(results, output_dir, "fleet_extract_native")


def fleet_extract_resume(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = 3,
    stop_after: int = 1,
) -> DataFrame:
    """Extract the work list in checkpointed batches so an interrupted run can resume without reprocessing.

    The first attempt stops after ``stop_after`` commits, and a second attempt finishes using only the stored state.
    If ``stop_after`` is 0, there is a single attempt. The run resumes from any progress already in the store.
    """
    work_list, catalog, landed = read_inputs(
        spark, data_dir, "work_list", "catalog_columns", "landed_rows"
    )
    inputs = work_list, filter_by_schema(catalog), landed
    store = open_store(spark, output_dir, "fleet_extract_resume")
    if stop_after:
        resume_extraction(store, *inputs, batches, stop_after)
    return resume_extraction(
        Store(spark, store.root), *inputs, max(batches - stop_after, 1)
    )


def incremental_profile(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update row counts and latest timestamps by merging monthly loads into the stored profiles.

    Only unprocessed files are read. Late-arriving rows update their own month and all subsequent months.
    """
    work_list, _ = read_inputs(spark, data_dir, "work_list", "landed_rows")
    store = open_store(spark, output_dir, "incremental_profile")
    return apply_new_files(store, input_path(data_dir, "landed_rows"), work_list)


def export_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each table's exported row count as of each run with the row count recorded by that run."""
    return completeness.export_completeness(
        *read_inputs(spark, data_dir, "exporter_history", "landed_rows")
    )


def extraction_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which work list tables have new rows since their latest record, so the next run can skip the rest."""
    return fleet.compute_backlog(
        *read_inputs(spark, data_dir, "work_list", "metadata_history", "landed_rows")
    )


def catalog_column_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the ordered columns and native types of every table in the work list."""
    work_list, catalog = read_inputs(spark, data_dir, "work_list", "catalog_columns")
    return work_lists.listed_columns(work_list, filter_by_schema(catalog))


def connection_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the work list to one connection address per database, along with its pending workload."""
    return work_lists.connection_targets(
        *read_inputs(spark, data_dir, "work_list", "source_databases")
    )


def work_list_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate work list entries against the catalog so a typo isn't mistaken for a table without timestamps."""
    work_list, catalog = read_inputs(spark, data_dir, "work_list", "catalog_columns")
    return work_lists.validate_entries(work_list, filter_by_schema(catalog))


def work_list_proposal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find catalog tables missing from the work list and suggest a timestamp column for each."""
    work_list, catalog = read_inputs(spark, data_dir, "work_list", "catalog_columns")
    return work_lists.propose_entries(work_list, filter_by_schema(catalog))

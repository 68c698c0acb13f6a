"""Entry points for streaming jobs that incrementally update stored tables.

Each job processes the data that arrived since its last run on the same ``output_dir``, stops, and returns the stored
result. To run continuously, pass an ``interval`` to ``start_incremental_aggregation`` or ``ingest_documents``.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tablecensus.functions.times import format_last_updated
from tablecensus.model import DEFAULT_RUN_TIME, TABLE
from tablecensus.operators.declarations import filter_by_schema
from tablecensus.sources.inputs import read_input, stream_input
from tablecensus.sources.storage import open_store
from tablecensus.streaming import landed
from tablecensus.streaming.documents import LEDGER, ingest_documents
from tablecensus.streaming.tallies import (
    IncrementalAggregation,
    start_incremental_aggregation,
)


def _process_available(
    aggregation: IncrementalAggregation, output_dir: str | None
) -> DataFrame:
    store = open_store(
        aggregation.stream.sparkSession, output_dir, aggregation.table.name
    )
    start_incremental_aggregation(aggregation, store).awaitTermination()
    return aggregation.table.read(store)


def stream_table_profiles(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Incrementally update each table's row count and last-updated time from incoming rows."""
    landed_rows = stream_input(spark, data_dir, "landed_rows")
    work_list = read_input(spark, data_dir, "work_list")
    profiles = _process_available(
        landed.table_profiles(landed_rows, work_list), output_dir
    )
    last_updated = format_last_updated(col("latest_time"), run_time).alias(
        "last_updated"
    )
    return profiles.select(*TABLE, "row_count", last_updated, "last_exported_at")


def stream_schema_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Emit schema drift alerts when incoming rows don't match their table's declared columns."""
    declared = filter_by_schema(read_input(spark, data_dir, "catalog_columns"))
    return _process_available(
        landed.schema_alerts(stream_input(spark, data_dir, "landed_rows"), declared),
        output_dir,
    )


def stream_landing_volume(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track each database's daily table count and row counts before and after deduplication."""
    volumes = _process_available(
        landed.table_volumes(stream_input(spark, data_dir, "landed_rows")), output_dir
    )
    return landed.database_volumes(volumes)


def stream_export_sessions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Sessionize each table's exported rows so it can be re-profiled once per session."""
    return _process_available(
        landed.export_sessions(stream_input(spark, data_dir, "landed_rows")), output_dir
    )


def stream_staging_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load each staged document into the metadata store exactly once as it arrives."""
    store = open_store(spark, output_dir, "staged_records")
    ingest_documents(
        stream_input(spark, data_dir, "staging_files"), store
    ).awaitTermination()
    return LEDGER.read(store)

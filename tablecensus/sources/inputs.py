"""Schemas and readers for the input tables describing a database fleet, stored at ``<data_dir>/<name>.parquet``."""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tablecensus.model import ExtractionError
from tablecensus.settings import files_per_batch

SCHEMAS = {
    # Database registry; one row per database_name.
    "source_databases": "database_name string, host string, port int, team string, max_age_hours int",
    # Manually maintained list of tables to extract; entry_id is unique and defines the order.
    "work_list": "entry_id bigint, database_name string, table_name string, timestamp_column string",
    # Dump of every database's information_schema.columns; may contain duplicates.
    "catalog_columns": (
        "database_name string, table_schema string, table_name string, column_name string, "
        "ordinal_position int, data_type string, is_nullable string, column_default string, "
        "character_maximum_length int, numeric_precision int, numeric_scale int"
    ),
    # One row per native type name.
    "type_map": "data_type string, spark_type string, type_family string",
    # Source table rows exported as text; rows sharing a row_id are duplicate deliveries.
    "landed_rows": (
        "row_id bigint, database_name string, table_name string, exported_at timestamp_ntz, "
        "cells array<struct<column_name string, cell_text string>>"
    ),
    # Records from previous extractions; rows sharing a record_id are duplicates.
    "metadata_history": (
        "record_id bigint, extracted_at timestamp_ntz, database_name string, table_name string, "
        "row_count bigint, last_updated string, columns array<struct<column_name string, data_type string>>"
    ),
    # Staged JSON documents that aren't loaded yet; rows sharing a file_id are duplicates.
    "staging_files": "file_id bigint, file_path string, extracted_at timestamp_ntz, body string",
    # Column classification tags assigned by data stewards.
    "column_tags": (
        "tag_id bigint, database_name string, table_name string, column_name string, tag string, "
        "tagged_at timestamp_ntz"
    ),
}
# Rows exported by standbys and backups, and the run history of exporting databases. Each has its own id space.
SCHEMAS |= {
    "replica_rows": SCHEMAS["landed_rows"],
    "exporter_history": SCHEMAS["metadata_history"],
}


def input_path(data_dir: str, table_name: str) -> str:
    return f"{data_dir}/{table_name}.parquet"


def read_input(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    try:
        return spark.read.schema(SCHEMAS[table_name]).parquet(
            input_path(data_dir, table_name)
        )
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        raise ExtractionError(
            f"The job needs the table {table_name!r}, which {data_dir} doesn't hold"
        ) from exc


def read_inputs(
    spark: SparkSession, data_dir: str, *table_names: str
) -> list[DataFrame]:
    return [read_input(spark, data_dir, table_name) for table_name in table_names]


def stream_input(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table as a streaming file source."""
    reader = spark.readStream.schema(SCHEMAS[table_name]).option(
        "maxFilesPerTrigger", files_per_batch(spark)
    )
    # A file stream requires a directory or a glob. Using a glob also matches single-file tables.
    return reader.parquet(input_path(data_dir, "{" + table_name + "}"))

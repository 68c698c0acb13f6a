"""Snapshots a single database into the input tables of the fleet jobs."""

import hashlib
from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import monotonically_increasing_id
from pyspark.sql.types import IntegralType

from tablecensus.concurrency import run_concurrently
from tablecensus.functions.types import NATIVE_TYPES, spark_type_name
from tablecensus.model import WorkItem
from tablecensus.operators.extraction import open_table, union_in_parts
from tablecensus.operators.landing import to_landed_rows, schema_to_catalog_columns
from tablecensus.sources.inputs import SCHEMAS, input_path, read_input
from tablecensus.sources.jdbc import PARALLEL_CONNECTIONS, JdbcSource
from tablecensus.sources.publishing import publication
from tablecensus.sources.storage import Location, empty_frame, save_all
from tablecensus.sources.tables import TableSource

# Holds an empty marker file per snapshot, named after its maximum row ID, so that IDs are never reused.
USED_IDS_FOLDER = "_row_ids"


def _read_partitioned(source: TableSource, name: str) -> DataFrame:
    """Read a table, splitting JDBC reads into balanced ranges of the first integer column. File reads are already parallel."""
    table = open_table(source, name)
    partition_column = next(
        (
            field.name
            for field in table.schema
            if isinstance(field.dataType, IntegralType)
        ),
        None,
    )
    if partition_column is None or not isinstance(source, JdbcSource):
        return table
    return source.scan(
        name,
        partition_column,
        source.balanced_cuts(name, partition_column, PARALLEL_CONNECTIONS),
    )


def _max_value(spark: SparkSession, folder: str, table: str, column: str) -> int:
    if not Location(spark, input_path(folder, table)).exists():
        return 0
    return read_input(spark, folder, table).agg(F.max(column)).first()[0] or 0


def _next_row_id(spark: SparkSession, folder: str, database_hash: str) -> int:
    """Return a row ID above any ever used in the folder. In a new folder, a hash offset keeps databases' IDs far apart."""
    high_water_marks = map(int, Location(spark, f"{folder}/{USED_IDS_FOLDER}").names())
    return (
        max(
            int(database_hash[:15], 16),
            _max_value(spark, folder, "landed_rows", "row_id"),
            *high_water_marks,
        )
        + 1
    )


def take_snapshot(
    source: TableSource,
    database_name: str,
    work_list: Sequence[WorkItem],
    run_time: datetime,
    output_dir: str | None,
) -> str:
    """Publish the listed tables' rows and schemas, the work list and a type map, and return the output folder.

    Multiple databases can share a folder. A snapshot replaces only the previous snapshot of the same database, and
    its row and entry IDs continue after the existing ones.
    """
    spark = source.spark
    table_names = list(dict.fromkeys(item.table_name for item in work_list))
    tables = run_concurrently(
        spark, [partial(_read_partitioned, source, name) for name in table_names]
    )
    landed_dfs = [empty_frame(spark, SCHEMAS["landed_rows"]).drop("row_id")]
    catalog_columns = []
    for name, table in zip(table_names, tables):
        landed_dfs.append(to_landed_rows(table, database_name, name, run_time))
        catalog_columns += schema_to_catalog_columns(table.schema, database_name, name)

    database_hash = hashlib.sha224(database_name.encode()).hexdigest()
    with publication(spark, output_dir, "snapshot", database_hash) as output:
        first_entry_id = _max_value(spark, output.folder, "work_list", "entry_id") + 1
        rows_by_table = {
            "catalog_columns": catalog_columns,
            "work_list": [
                (entry_id, database_name, *item)
                for entry_id, item in enumerate(work_list, start=first_entry_id)
            ],
        }
        inputs = {
            name: spark.createDataFrame(rows, SCHEMAS[name]).hint("rebalance")
            for name, rows in rows_by_table.items()
        }
        # There is no shuffle after the IDs are assigned, so task retries can't produce duplicate IDs.
        row_id = monotonically_increasing_id() + _next_row_id(
            spark, output.folder, database_hash
        )
        inputs["landed_rows"] = union_in_parts(landed_dfs).select(
            row_id.alias("row_id"), "*"
        )
        save_all(output.draft, **{f"{name}.parquet": df for name, df in inputs.items()})
        if max_row_id := _max_value(spark, output.draft, "landed_rows", "row_id"):
            Location(spark, f"{output.folder}/{USED_IDS_FOLDER}/{max_row_id}").touch()
        type_rows = [
            (name, spark_type_name(data_type), family)
            for name, data_type, family in NATIVE_TYPES
        ]
        type_map = spark.createDataFrame(type_rows, SCHEMAS["type_map"]).hint(
            "rebalance"
        )
        type_map.write.parquet(input_path(output.folder, "type_map"), mode="ignore")
    return output.folder

"""Jobs that write, validate and load staged JSON.

Load jobs read the ``staging_files`` table, or the files under ``documents`` if that path is given.
"""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, struct, to_json, when

from tablecensus.concurrency import run_concurrently
from tablecensus.functions.times import time_literal
from tablecensus.model import TABLE, ExtractionError
from tablecensus.operators import exports, runs, staging
from tablecensus.operators.staging import LINEAGE_COLUMNS, UNREADABLE, VALID
from tablecensus.plans.staging.catalogs import audit_catalog, write_catalog
from tablecensus.sources.documents import (
    read_daily_lines,
    read_documents,
    read_staged_files,
    write_daily_lines,
    write_database_documents,
)
from tablecensus.sources.inputs import SCHEMAS, input_path, read_input
from tablecensus.sources.publishing import Publication, publication, publish_tables
from tablecensus.sources.storage import (
    Location,
    empty_frame,
    materialize,
    new_folder,
    open_store,
    save,
    save_all,
)

HISTORY_TABLE = "metadata_history"

log = logging.getLogger(__name__)


def _read_elements(
    spark: SparkSession, data_dir: str, documents: str | None
) -> DataFrame:
    files = (
        read_staged_files(spark, documents)
        if documents
        else read_input(spark, data_dir, "staging_files")
    )
    return staging.split_documents(files)


def _load_validated_records(
    spark: SparkSession, data_dir: str, documents: str | None
) -> DataFrame:
    """Validate and materialize the staged records so the JSON is parsed once for all of a job's outputs."""
    return materialize(
        staging.validate_records(_read_elements(spark, data_dir, documents))
    )


def _report_skipped(skipped: DataFrame, output: Publication) -> None:
    is_unreadable_file = col("verdict") == UNREADABLE
    saved = save(skipped, f"{output.draft}/skipped")
    num_files, num_elements = saved.agg(
        count_if(is_unreadable_file), count_if(~is_unreadable_file)
    ).first()
    if num_files or num_elements:
        log.warning(
            "Skipped %d files and %d elements; see %s/skipped",
            num_files,
            num_elements,
            output.folder,
        )


def staging_validate(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    documents: str | None = None,
) -> DataFrame:
    """Validate staged records, load the valid ones into a typed table and quarantine the rest."""
    validated = _load_validated_records(spark, data_dir, documents)
    valid_records = staging.valid_records(validated)
    rejected_records = staging.rejected_records(validated)
    publish_tables(
        output_dir,
        "staging_validate",
        records=valid_records,
        quarantine=rejected_records,
    )
    metadata_cols = [*TABLE, "row_count", "column_count"]
    valid_only_cols = [
        when(col("verdict") == VALID, col(name)).alias(name) for name in metadata_cols
    ]
    return runs.with_column_count(validated).select(
        *LINEAGE_COLUMNS, "verdict", *valid_only_cols
    )


def staging_to_entities(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    documents: str | None = None,
) -> DataFrame:
    """Convert every staged record that identifies a table into a data catalog entity."""
    validated = materialize(
        staging.validate_names(_read_elements(spark, data_dir, documents))
    )
    is_valid = col("verdict") == VALID
    entities = validated.filter(is_valid).select(
        *LINEAGE_COLUMNS, struct(*exports.entity_fields()).alias("entity")
    )
    with publication(spark, output_dir, "staging_to_entities") as output:
        writes = [
            lambda: entities.select("entity.*").write.json(f"{output.draft}/entities"),
            lambda: _report_skipped(staging.rejected_records(validated), output),
        ]
        run_concurrently(spark, writes)
    return entities.select(
        *LINEAGE_COLUMNS,
        col("entity.typeName").alias("type_name"),
        col("entity.attributes.name").alias("entity_name"),
        col("entity.attributes.qualifiedName").alias("qualified_name"),
        to_json("entity").alias("entity_json"),
    )


def staging_to_column_records(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    documents: str | None = None,
) -> DataFrame:
    """Flatten valid staged records into one row per column for a catalog loader."""
    validated = _load_validated_records(spark, data_dir, documents)
    column_records = exports.column_records(staging.valid_records(validated)).select(
        *LINEAGE_COLUMNS,
        "column_position",
        *TABLE,
        "row_count",
        "last_updated",
        "column_name",
        "data_type",
    )
    with publication(spark, output_dir, "staging_to_column_records") as output:
        writes = [
            lambda: save(column_records, f"{output.draft}/column_records"),
            lambda: _report_skipped(staging.rejected_records(validated), output),
        ]
        run_concurrently(spark, writes)
    return spark.read.schema(column_records.schema).parquet(
        f"{output.folder}/column_records"
    )


def catalog_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    documents: str | None = None,
) -> DataFrame:
    """Upsert staged records into the stored catalog; late-arriving files never overwrite newer metadata.

    An empty store is first initialized with each table's latest record from the history.
    """
    store = open_store(spark, output_dir, "catalog_upsert")
    metadata_cols = ["extracted_at", "row_count", "last_updated"]
    if store.latest:
        catalog = store.read_latest("catalog")
    elif not data_dir:
        raise ExtractionError(
            f"{store.root} holds no catalog yet; give a folder with the history to start it from"
        )
    else:
        history = read_input(spark, data_dir, HISTORY_TABLE)
        with store.commit("start") as commit_dir:
            catalog = save(
                runs.get_latest_records(history, *metadata_cols, "columns"),
                f"{commit_dir}/catalog",
            )

    validated = _load_validated_records(spark, data_dir, documents)
    merged = staging.merge_into_catalog(catalog, staging.valid_records(validated))
    with store.commit("merge") as commit_dir:
        saved = save_all(
            commit_dir, catalog=merged, quarantine=staging.rejected_records(validated)
        )
    return runs.with_column_count(saved["catalog"]).select(
        *TABLE, "action", *metadata_cols, "column_count"
    )


def staging_to_history(
    spark: SparkSession,
    data_dir: str,
    target_dir: str | None = None,
    documents: str | None = None,
) -> DataFrame:
    """Append new staged records to the history so that historical reports include them.

    The records are appended to the ``metadata_history`` table in ``target_dir``, which may equal ``data_dir``, and
    returned. Neither directory needs an existing history. The load is idempotent: reloading a file adds nothing.
    """
    target_dir = target_dir or new_folder(spark, "staging_to_history")
    history = empty_frame(spark, SCHEMAS[HISTORY_TABLE])
    for directory in filter(None, {data_dir, target_dir}):
        if Location(spark, input_path(directory, HISTORY_TABLE)).exists():
            history = history.unionByName(read_input(spark, directory, HISTORY_TABLE))
    new_records = staging.get_new_history_records(
        history,
        staging.valid_records(_load_validated_records(spark, data_dir, documents)),
    )
    new_records.write.parquet(input_path(target_dir, HISTORY_TABLE), mode="append")
    return runs.with_column_count(new_records).drop("columns")


def stage_database_documents(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish each database's latest run as a separate, ordered JSON document and read the files back."""
    records = runs.latest_run_records(read_input(spark, data_dir, HISTORY_TABLE))
    with publication(spark, output_dir, "stage_database_documents") as output:
        write_database_documents(
            records, f"{output.draft}/documents", order="record_id"
        )
    return read_documents(spark, f"{output.folder}/documents").select(
        "database_name",
        col("position").alias("record_position"),
        "table_name",
        "row_count",
        "last_updated",
        exports.columns_json(),
    )


def publish_catalog(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    runs_before: datetime = datetime.max,
) -> DataFrame:
    """Publish each database's latest run to fixed paths as documents, entities, column records and reports.

    Return the records read back from those paths, each with its entity and column record counts.
    """
    history = read_input(spark, data_dir, HISTORY_TABLE).filter(
        col("extracted_at") < time_literal(runs_before)
    )
    records = materialize(
        runs.latest_run_tables(
            history, "record_id", "row_count", "last_updated", "columns"
        )
    )
    with publication(spark, output_dir, "publish_catalog") as output:
        write_catalog(records, output.draft)
    return audit_catalog(spark, output.folder)


def staging_lines_roundtrip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the full history as JSON Lines partitioned by day and read it back."""
    with publication(spark, output_dir, "staging_lines") as output:
        write_daily_lines(
            read_input(spark, data_dir, HISTORY_TABLE).distinct(),
            f"{output.draft}/lines",
        )
    return read_daily_lines(spark, f"{output.folder}/lines").select(
        "record_id",
        "extracted_at",
        *TABLE,
        "row_count",
        "last_updated",
        exports.columns_json(),
    )


def extraction_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each table's latest record as a human-readable text report."""
    history = read_input(spark, data_dir, HISTORY_TABLE)
    latest_records = runs.get_latest_records(
        history, "row_count", "last_updated", "columns"
    )
    reports = materialize(
        latest_records.select(*TABLE, exports.report_text().alias("report"))
    )
    with publication(spark, output_dir, "extraction_report") as output:
        reports.select("report").write.text(f"{output.draft}/reports", lineSep="\n\n")
    return reports

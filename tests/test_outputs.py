"""Tests for the output files that jobs write in addition to the DataFrames they return."""

import json
import os
from collections import Counter
from datetime import UTC

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import array, to_json

from tablecensus.model import RECORD_SCHEMA, RECORD_FIELDS
from tablecensus.plans.discovery import jobs as discovery
from tablecensus.plans.fleet import jobs as fleet
from tablecensus.plans.history import jobs as history
from tablecensus.plans.profiling import jobs as profiling
from tablecensus.plans.staging import jobs as staging
from tablecensus.sources.documents import write_document
from tablecensus.sources.storage import Store
from tablecensus.streaming.jobs import stream_staging_ingest
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    parse_timestamp,
    read_json_lines,
    get_query_plan,
    collect_rows,
    run_sql,
    get_sql_path,
)

RECORD_JSON_TEMPLATE = '{"database_name": "db", "table_name": "t", "row_count": %s, "last_updated": "", "columns": []}'


@pytest.fixture
def run(spark, awkward_dir, tmp_path):
    """Provide a function that runs a job on the edge-case tables and returns its rows and output directory."""
    return lambda job: (job(spark, awkward_dir, str(tmp_path)).collect(), tmp_path)


def read_documents(output_dir):
    texts = [
        path.read_text(encoding="utf-8")
        for path in (output_dir / "documents").rglob("part-*")
    ]
    documents = [json.loads(text) for text in texts]
    assert texts == [
        json.dumps(document, indent=2, ensure_ascii=False) + "\n"
        for document in documents
    ]
    assert all(
        list(record) == RECORD_FIELDS for document in documents for record in document
    )
    return documents


@pytest.mark.parametrize("job", [fleet.fleet_extract, fleet.fleet_extract_native])
def test_every_entry_is_staged_in_order_or_reported_as_failed(run, awkward_dir, job):
    rows, output_dir = run(job)
    staged_rows = sorted(row for row in rows if row.row_count is not None)
    expected = {}
    for row in staged_rows:
        values = (
            row.database_name,
            row.table_name,
            row.row_count,
            row.last_updated,
            json.loads(row.columns_json),
        )
        expected.setdefault(row.database_name, []).append(
            dict(zip(RECORD_FIELDS, values))
        )
    assert sorted(read_documents(output_dir), key=repr) == sorted(
        expected.values(), key=repr
    )

    failed_entries = read_json_lines(output_dir / "failed_entries")
    assert {"missing_table", "not_temporal"} <= {
        entry["status"] for entry in failed_entries
    }
    processed_ids = [(entry["entry_id"],) for entry in [*failed_entries, *staged_rows]]
    assert_same_rows(
        processed_ids, run_sql(awkward_dir, "SELECT entry_id FROM work_list")[1]
    )


def test_staged_documents_load_directly_from_files(spark, run, tmp_path_factory):
    rows, staging_dir = run(fleet.fleet_extract)
    # Add a synthetic file that is not valid UTF-8.
    (staging_dir / "documents" / "broken.json").write_bytes(b'["\xff"]')
    modified_at = parse_timestamp("2024-03-10T02:30:00")
    for path in (staging_dir / "documents").rglob("part-*"):
        os.utime(path, (0, modified_at.replace(tzinfo=UTC).timestamp()))

    output_dir = str(tmp_path_factory.mktemp("loaded"))
    staging.staging_validate(
        spark, "", output_dir, documents=str(staging_dir / "documents")
    )
    records_df = spark.read.parquet(f"{output_dir}/records")
    assert_same_rows(
        collect_rows(records_df.select(*RECORD_FIELDS[:-1], to_json("columns"))),
        [row[1:] for row in rows],
    )
    assert set(collect_rows(records_df.select("extracted_at"))) == {(modified_at,)}
    [quarantined_row] = spark.read.parquet(f"{output_dir}/quarantine").collect()
    assert (
        quarantined_row.verdict == "unreadable"
        and quarantined_row.file_path.endswith("broken.json")
    )


def test_rerun_overwrites_documents(run):
    first_rows, _ = run(staging.stage_database_documents)
    rerun_rows, output_dir = run(staging.stage_database_documents)
    assert_same_rows(rerun_rows, first_rows)
    record_counts = [
        (document[0]["database_name"], len(document))
        for document in read_documents(output_dir)
    ]
    assert sorted(record_counts) == sorted(
        Counter(row.database_name for row in first_rows).items()
    )


def test_json_lines_are_partitioned_by_date_and_overwritten_on_rerun(run):
    first_rows, _ = run(staging.staging_lines_roundtrip)
    rerun_rows, output_dir = run(staging.staging_lines_roundtrip)
    assert_same_rows(rerun_rows, first_rows)
    partitions = {
        path.name[-10:]: read_json_lines(path)
        for path in (output_dir / "lines").glob("extracted_on=*")
    }
    assert sum(map(len, partitions.values())) == len(first_rows)
    assert all(
        len(line) == 7 and line["extracted_at"].startswith(day)
        for day, lines in partitions.items()
        for line in lines
    )


def test_reports_are_written_as_text(run):
    rows, output_dir = run(staging.extraction_report)
    text = "".join(
        path.read_text(encoding="utf-8")
        for path in (output_dir / "reports").glob("part-*")
    )
    assert sorted(text.split("\n\n")) == sorted(["", *(row.report for row in rows)])


def test_entities_are_written_and_skipped_records_reported(spark, run, caplog):
    rows, output_dir = run(staging.staging_to_entities)
    returned_entities = [json.loads(row.entity_json) for row in rows]
    assert sorted(read_json_lines(output_dir / "entities"), key=repr) == sorted(
        returned_entities, key=repr
    )
    skipped_rows = spark.read.parquet(str(output_dir / "skipped")).collect()
    assert {row.verdict for row in skipped_rows} == {
        "unreadable",
        "not_object",
        "bad_name",
    }
    assert "Skipped" in caplog.text


def test_changes_are_written_as_entities(run):
    rows, output_dir = run(history.entity_change_feed)
    written_changes = [
        (e["operation"], e["typeName"], *e["attributes"].values())
        for e in read_json_lines(output_dir / "entities")
    ]
    assert_same_rows(
        written_changes,
        [
            (row.operation, "hive_table", row.table_name, row.qualified_name)
            for row in rows
        ],
    )


def test_catalog_upsert_is_idempotent(spark, run):
    def read_catalog_rows(commit):
        return collect_rows(spark.read.parquet(f"{commit.path}/catalog").drop("action"))

    first_rows, _ = run(staging.catalog_upsert)
    rerun_rows, output_dir = run(staging.catalog_upsert)
    assert {row.action for row in first_rows} == {
        "inserted",
        "updated",
        "kept",
        "untouched",
    }
    assert {row.action for row in rerun_rows} == {"kept", "untouched"}
    assert_same_rows(
        *map(read_catalog_rows, Store(spark, str(output_dir)).commits[-2:])
    )


def test_history_compaction_is_idempotent(spark, run):
    rows, output_dir = run(history.history_compaction)
    assert_same_rows(history.history_compaction(spark, str(output_dir)).collect(), rows)


def test_stored_index_search_pushes_down_term_filter(
    spark, small_dir, tmp_path, capsys
):
    discovery.search_index(spark, small_dir, str(tmp_path))
    result_df = discovery.table_search(spark, small_dir, index_dir=str(tmp_path))
    assert "StringStartsWith(term,invoice)" in get_query_plan(result_df, capsys)
    assert_matches_sql(result_df, small_dir, get_sql_path(discovery.table_search))


def test_incomplete_record_is_not_staged(spark, tmp_path):
    schema = "position int, database_name string, table_name string, row_count bigint, last_updated string"
    records_df = spark.createDataFrame([(1, "db", "t", None, "")], schema)
    records_df = records_df.withColumn(
        "columns", array().cast(RECORD_SCHEMA["columns"].dataType)
    )
    with pytest.raises(SparkRuntimeException, match="table t is incomplete"):
        write_document(records_df, str(tmp_path / "staged.json"), order="position")
    assert not (tmp_path / "staged.json").exists()


def test_cells_with_type_violations_are_quarantined(spark, run):
    rows, output_dir = run(profiling.declared_type_violations)
    quarantine_df = spark.read.parquet(str(output_dir / "quarantine"))
    assert {"row_id", "cell_text", "violation"} <= set(quarantine_df.columns)
    assert quarantine_df.count() == sum(row.cell_count for row in rows)


def test_invalid_input_is_quarantined_with_its_text(spark, make_folder, tmp_path):
    # These malformed documents are synthetic test data.
    bodies = [
        '[{"cut',
        f'[null, 5, {RECORD_JSON_TEMPLATE % "1e2"}, {RECORD_JSON_TEMPLATE % 3}]',
        "[]",
    ]
    input_dir = make_folder(
        staging_files=[
            (i, f"{i}.json", parse_timestamp("2024-01-05"), body)
            for i, body in enumerate(bodies)
        ]
    )
    staging.staging_validate(spark, input_dir, str(tmp_path))
    quarantine_df, records_df = (
        spark.read.parquet(f"{tmp_path}/{name}") for name in ("quarantine", "records")
    )
    assert set(collect_rows(quarantine_df.select("file_id", "file_path"))) == {
        (0, "0.json"),
        (1, "1.json"),
    }
    *non_object_rows, (*metadata, text) = sorted(
        collect_rows(quarantine_df.drop("file_path"))
    )
    assert non_object_rows == [
        (0, 0, "unreadable", '[{"cut'),
        (1, 1, "not_object", "null"),
        (1, 2, "not_object", "5"),
    ]
    assert (metadata, json.loads(text)) == (
        [1, 3, "bad_row_count"],
        json.loads(RECORD_JSON_TEMPLATE % "1e2"),
    )
    assert collect_rows(records_df) == [
        (1, 4, parse_timestamp("2024-01-05"), "db", "t", 3, "", [])
    ]


def test_ingestion_tolerates_duplicate_json_keys_and_count_overflow(spark, make_folder):
    # These edge-case documents are synthetic test data.
    duplicate_key_json = RECORD_JSON_TEMPLATE % '1, "row_count": 2'
    max_count_json = RECORD_JSON_TEMPLATE % (2**63 - 1)
    bodies = [f"[{duplicate_key_json}]", f"[{max_count_json}, {max_count_json}]"]
    input_dir = make_folder(
        staging_files=[
            (i, "", parse_timestamp("2024-01-05"), body)
            for i, body in enumerate(bodies)
        ]
    )
    assert sorted(collect_rows(stream_staging_ingest(spark, input_dir))) == [
        (0, "clean", 1, 0, 2),
        (1, "clean", 2, 0, None),
    ]


def test_oversized_number_invalidates_only_its_own_record(spark, make_folder, tmp_path):
    # These edge-case documents are synthetic test data.
    digits = "9" * 1001
    long_count_json, long_extra_json = (
        RECORD_JSON_TEMPLATE % digits,
        RECORD_JSON_TEMPLATE % f'4, "extra": [-0.{digits}e5, "#1", "\\"{digits}"]',
    )
    bodies = [
        f"[{long_count_json}, {RECORD_JSON_TEMPLATE % 3}, {digits}, {long_extra_json}]",
        f"[0{digits}]",
        f"[{{{digits}: 1}}]",
    ]
    input_dir = make_folder(
        staging_files=[
            (i, "", parse_timestamp("2024-01-05"), body)
            for i, body in enumerate(bodies)
        ]
    )
    results = (
        staging.staging_validate(spark, input_dir, str(tmp_path))
        .orderBy("file_id", "record_position")
        .collect()
    )
    assert [row.verdict for row in results] == [
        "bad_row_count",
        "valid",
        "not_object",
        "valid",
        *["unreadable"] * 2,
    ]
    quarantined_rows = (
        spark.read.parquet(f"{tmp_path}/quarantine")
        .filter("file_id = 0")
        .orderBy("record_position")
        .collect()
    )
    assert [json.loads(row.text) for row in quarantined_rows] == [
        json.loads(long_count_json),
        int(digits),
    ]

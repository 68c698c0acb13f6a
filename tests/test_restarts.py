"""Tests that long-running jobs and streams give the same result regardless of failures, batching and restarts."""

import os
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import col, trunc

from tablecensus.operators.declarations import filter_by_schema
from tablecensus.plans.fleet import jobs as fleet
from tablecensus.plans.fleet.progress import (
    apply_loads,
    resume_extraction,
    read_stored_profiles,
)
from tablecensus.settings import BATCHES_PER_MERGE, FILES_PER_BATCH
from tablecensus.sources.inputs import read_inputs, stream_input
from tablecensus.sources.storage import MERGED, Location, Store
from tablecensus.streaming import jobs as streams
from tablecensus.streaming.landed import export_sessions
from tablecensus.streaming.tallies import SEEN_IDS, start_incremental_aggregation
from tests.awkward_fleet import make_edge_case_tables
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    parse_timestamp,
    collect_rows,
    session_settings,
    get_sql_path,
    write_table,
)

STREAMED_TABLES = {
    streams.stream_table_profiles: "landed_rows",
    streams.stream_schema_alerts: "landed_rows",
    streams.stream_landing_volume: "landed_rows",
    streams.stream_export_sessions: "landed_rows",
    streams.stream_staging_ingest: "staging_files",
}


def crash_at_commit(monkeypatch, after_marker):
    """Fail the next commit once its data files are written, just before or after the commit marker is created."""
    original_touch = Location.touch

    def fail_once(location):
        if after_marker:
            original_touch(location)
        monkeypatch.setattr(Location, "touch", original_touch)
        raise OSError("lost the cluster")

    monkeypatch.setattr(Location, "touch", fail_once)


def test_resumed_extraction_matches_uninterrupted_run(spark, awkward_dir, tmp_path):
    result_df = fleet.fleet_extract_resume(spark, awkward_dir, str(tmp_path))
    expected_sql_path = get_sql_path(
        fleet.fleet_extract_resume, "uninterrupted_extraction"
    )
    assert_matches_sql(result_df.drop("attempt"), awkward_dir, expected_sql_path)
    assert {row.attempt for row in result_df.collect()} == {1, 2}

    commits = Store(spark, str(tmp_path)).commits
    assert_same_rows(
        collect_rows(fleet.fleet_extract_resume(spark, awkward_dir, str(tmp_path))),
        collect_rows(result_df),
    )
    assert Store(spark, str(tmp_path)).commits == commits


def test_entries_for_same_table_are_split_across_attempts(spark, make_folder):
    input_dir = make_folder(work_list=[(1, "db", "t", None), (2, "db", "t", None)])
    assert sorted(
        collect_rows(
            fleet.fleet_extract_resume(spark, input_dir).select("entry_id", "attempt")
        )
    ) == [(1, 1), (2, 2)]


def test_uncommitted_batch_is_reprocessed(spark, small_dir, tmp_path, monkeypatch):
    work_list_df, catalog_df, landed_df = read_inputs(
        spark, small_dir, "work_list", "catalog_columns", "landed_rows"
    )

    def run_extraction():
        return resume_extraction(
            Store(spark, str(tmp_path)),
            work_list_df,
            filter_by_schema(catalog_df),
            landed_df,
            batches=2,
        )

    crash_at_commit(monkeypatch, after_marker=False)
    with pytest.raises(OSError):
        run_extraction()
    assert_same_rows(
        collect_rows(run_extraction().select("entry_id")),
        collect_rows(work_list_df.select("entry_id")),
    )


def test_apply_loads_is_incremental_and_idempotent(spark, small_dir, tmp_path):
    work_list_df, landed_df = read_inputs(spark, small_dir, "work_list", "landed_rows")
    export_month = trunc(col("exported_at").cast("date"), "month")
    for (month,) in sorted(landed_df.select(export_month).distinct().collect()):
        for _ in range(2):
            apply_loads(
                Store(spark, str(tmp_path)),
                landed_df.filter(export_month == month),
                work_list_df,
            )
    assert_matches_sql(
        read_stored_profiles(Store(spark, str(tmp_path))),
        small_dir,
        get_sql_path(fleet.incremental_profile),
    )


def test_profiles_match_full_recompute_with_late_and_duplicate_rows(
    spark, make_folder, schemas, tmp_path
):
    def make_row(row_id, day, table="t"):
        return row_id, "db", table, parse_timestamp(day), [("changed", day)]

    initial_rows = [make_row(1, "2023-12-05"), make_row(2, "2024-03-01")]
    input_dir = make_folder(
        landed_rows=initial_rows, work_list=[(1, "db", "t", "changed")]
    )
    late_rows = [
        make_row(3, "2023-12-30"),
        make_row(4, "2024-01-02", "other"),
        *initial_rows,
    ]
    for batch in [], late_rows, [make_row(5, "2023-10-01", "oldest"), *late_rows]:
        write_table(
            Path(input_dir) / "landed_rows.parquet", schemas["landed_rows"], batch
        )
        profiles_df = fleet.incremental_profile(spark, input_dir, str(tmp_path))
        assert_matches_sql(
            profiles_df, input_dir, get_sql_path(fleet.incremental_profile)
        )
    assert (
        date(2024, 1, 1),
        "db",
        "t",
        0,
        2,
        parse_timestamp("2023-12-30"),
    ) in collect_rows(profiles_df)


def test_processed_files_are_not_read_again(spark, make_folder, schemas, tmp_path):
    input_dir = make_folder(
        landed_rows=[(1, "db", "t", parse_timestamp("2024-01-05"), [])]
    )
    [processed_file] = Path(input_dir, "landed_rows.parquet").iterdir()
    processed_file = processed_file.rename(
        processed_file.with_name("part [1] {a}.parquet")
    )
    fleet.incremental_profile(spark, input_dir, str(tmp_path))
    # Zero out the file, preserving its size and timestamps, so that any attempt to read it fails.
    file_stat = processed_file.stat()
    processed_file.write_bytes(bytes(file_stat.st_size))
    os.utime(processed_file, ns=(file_stat.st_atime_ns, file_stat.st_mtime_ns))
    write_table(
        processed_file.parent,
        schemas["landed_rows"],
        [(2, "db", "t", parse_timestamp("2024-01-06"), [])],
    )
    assert (
        fleet.incremental_profile(spark, input_dir, str(tmp_path)).first().row_count
        == 2
    )


@pytest.mark.parametrize(
    "job", [streams.stream_landing_volume, streams.stream_export_sessions]
)
def test_compaction_preserves_results_and_deduplication_state(
    spark, make_folder, schemas, tmp_path, job
):
    rows = make_edge_case_tables(seed=13)["landed_rows"]
    input_dir = make_folder(landed_rows=rows[::3])
    for late_rows in (rows[1::3], [], rows):
        write_table(
            Path(input_dir) / "landed_rows.parquet", schemas["landed_rows"], late_rows
        )
    with session_settings(spark, {FILES_PER_BATCH: "1", BATCHES_PER_MERGE: "2"}):
        assert_matches_sql(
            job(spark, input_dir, str(tmp_path)), input_dir, get_sql_path(job)
        )
    assert [commit.label for commit in Store(spark, str(tmp_path)).live_commits] == [
        MERGED,
        "batch3",
    ]


def test_deduplication_state_stores_consecutive_ids_in_blocks(
    spark, make_folder, tmp_path
):
    row_ids = [*range(-64, 640), *[7] * 400]
    input_dir = make_folder(
        landed_rows=[
            (row_id, "db", "t", parse_timestamp("2024-01-05"), []) for row_id in row_ids
        ]
    )
    volume = streams.stream_landing_volume(spark, input_dir, str(tmp_path)).first()
    assert (volume.delivery_count, volume.row_count) == (1104, 704)
    assert SEEN_IDS.read(Store(spark, str(tmp_path))).count() == 11


def test_late_row_merges_two_sessions_in_running_stream(
    spark, make_folder, schemas, tmp_path
):
    def make_row(row_id, time_of_day):
        return row_id, "db", "t", parse_timestamp(f"2024-01-05T{time_of_day}"), []

    input_dir = make_folder(landed_rows=[make_row(1, "10:00"), make_row(2, "11:00")])
    aggregation = export_sessions(stream_input(spark, input_dir, "landed_rows"))
    store = Store(spark, str(tmp_path))
    query = start_incremental_aggregation(
        aggregation, store, interval="100 milliseconds"
    )
    try:
        query.processAllAvailable()
        assert aggregation.table.read(store).count() == 2
        write_table(
            Path(input_dir) / "landed_rows.parquet",
            schemas["landed_rows"],
            [make_row(3, "10:30")],
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_rows(aggregation.table.read(store)) == [
        (
            "db",
            "t",
            parse_timestamp("2024-01-05T10:00"),
            parse_timestamp("2024-01-05T11:00"),
            3,
        )
    ]

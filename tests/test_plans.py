"""Tests for scans and shuffles in query plans, which affect the cost on large tables but not the result."""

import math
import re

import pytest

from tablecensus.operators import profiles
from tablecensus.operators.staging import split_documents
from tablecensus.plans.fleet import jobs as fleet
from tablecensus.plans.fleet import progress
from tablecensus.plans.registry import JOBS
from tablecensus.settings import ROWS_PER_PARTITION, ROWS_PER_TASK
from tablecensus.sources.inputs import read_input
from tablecensus.sources.storage import Store, materialize
from tablecensus.streaming.documents import read_loaded_file_ids
from tests.support import (
    assert_matches_sql,
    parse_timestamp,
    get_query_plan,
    session_settings,
    get_sql_path,
)


@pytest.fixture
def plan(spark, small_dir, capsys):
    """Provide a function that returns a job's physical plan, with auto-broadcast disabled to simulate large tables."""
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield lambda name: get_query_plan(JOBS[name](spark, small_dir), capsys)


@pytest.mark.parametrize(
    ("name", "unneeded"),
    [
        ("extraction_backlog", "cells"),
        ("table_lifecycle", "columns"),
        ("stalled_periods", "columns"),
        ("row_count_growth", "columns"),
        ("fleet_rollup", "data_type"),
        ("catalog_reconcile", "data_type"),
    ],
)
def test_unused_wide_columns_are_pruned(plan, name, unneeded):
    scans = re.findall(r"^ReadSchema: .*", plan(name), re.MULTILINE)
    assert scans and not any(unneeded in scan for scan in scans)


def test_schema_filter_is_pushed_down(plan):
    assert re.search(
        r"^PushedFilters: .*EqualTo\(table_schema,public\)",
        plan("work_list_proposal"),
        re.MULTILINE,
    )


@pytest.mark.parametrize(
    "name",
    [
        "candidate_keys",
        "column_profile",
        "column_top_values",
        "schema_drift",
        "stalled_periods",
    ],
)
def test_non_skewed_tables_are_shuffled_once(plan, name):
    assert len(re.findall(r"^\(\d+\) Exchange", plan(name), re.MULTILINE)) == 1


@pytest.mark.parametrize(
    "name",
    ["profile_quality_gate", "column_profile", "column_top_values", "candidate_keys"],
)
def test_profiling_partition_count_scales_with_row_count(
    spark, small_dir, plan, written_plans, name
):
    with session_settings(spark, {ROWS_PER_PARTITION: "50"}):
        plans = plan(name) + "".join(written_plans)
    partition_counts = re.findall(
        r"hashpartitioning\(database_name#\d+, table_name#\d+, (\d+)\), REPARTITION_BY_NUM",
        plans,
    )
    landed_df = read_input(spark, small_dir, "landed_rows")
    profiled_df = (
        landed_df.filter("year(exported_at) < 2024")
        if name == "profile_quality_gate"
        else landed_df
    )
    assert {*map(int, partition_counts)} == {math.ceil(profiled_df.count() / 50)}


@pytest.mark.parametrize(
    "name", ["column_profile", "column_top_values", "candidate_keys"]
)
def test_hot_table_partition_count_scales_with_row_count(
    spark, make_folder, written_plans, name
):
    rows = [
        (
            i,
            "db",
            "large",
            parse_timestamp("2024-01-01"),
            [("id", str(i)), ("kind", "ab"[i % 2])],
        )
        for i in range(500)
    ]
    input_dir = make_folder(landed_rows=rows + rows[:50])
    with session_settings(spark, {ROWS_PER_PARTITION: "50", ROWS_PER_TASK: "50"}):
        assert_matches_sql(
            JOBS[name](spark, input_dir), input_dir, get_sql_path(JOBS[name])
        )
    [hot_table_plan] = written_plans
    shuffles = re.findall(
        r"hashpartitioning\(.*\b(part|cells|cell_text)#\w+, (\d+)\), (\w+)",
        hot_table_plan,
    )
    assert {*shuffles} == {
        ("part", "11", "REPARTITION_BY_NUM"),
        ("cell_text", "11", "REPARTITION_BY_NUM"),
    }


@pytest.mark.parametrize(
    "name", ["column_fill_shifts", "column_value_shapes", "text_column_types"]
)
def test_count_aggregations_do_not_shuffle_cells(plan, monkeypatch, name):
    monkeypatch.setattr(profiles, "materialize", lambda df: df)
    shuffle_inputs = re.findall(r"^\(\d+\) Exchange\nInput.*", plan(name), re.MULTILINE)
    assert shuffle_inputs and not any(
        re.search(r"\b(cells|cell_text)#", columns) for columns in shuffle_inputs
    )


def test_row_fingerprint_is_computed_once(plan):
    assert plan("candidate_keys").count("sha2(") == 1


@pytest.mark.parametrize(
    ("name", "starts"),
    [("fleet_extract", 1), ("fleet_extract_native", 1), ("fleet_extract_resume", 2)],
)
def test_extraction_uses_one_filtered_scan_of_landed_rows_per_attempt(
    plan, monkeypatch, capsys, name, starts
):
    plans = []

    def capture_plan_and_materialize(df):
        plans.append(get_query_plan(df, capsys))
        return materialize(df)

    for module in fleet, progress:
        monkeypatch.setattr(module, "materialize", capture_plan_and_materialize)
    plan(name)
    assert [
        len(re.findall(r"^Location: .*landed_rows", plan_text, re.MULTILINE))
        for plan_text in plans
    ] == [1] * starts
    assert all(
        re.search(r"BroadcastHashJoin\nLeft keys \[1\]: \[table_hash", plan_text)
        for plan_text in plans
    )
    assert not any(
        re.search(r"Exchange\nInput.*\bcell", plan_text) for plan_text in plans
    )


def test_quantiles_shuffle_only_numeric_cells(plan):
    before_shuffle = re.split(
        r"^\(\d+\) Exchange", plan("approx_numeric_quantiles"), flags=re.MULTILINE
    )[0]
    assert "exists(cells" in before_shuffle and "filter(cells" in before_shuffle


def test_ingestion_shuffles_bodies_once_and_pushes_down_file_id_range(
    spark, plan, small_dir, tmp_path, capsys
):
    JOBS["stream_staging_ingest"](spark, small_dir, str(tmp_path))
    files_df = read_input(spark, small_dir, "staging_files")
    plan_text = get_query_plan(
        split_documents(
            files_df, read_loaded_file_ids(files_df, Store(spark, str(tmp_path)))
        ),
        capsys,
    )
    assert (
        len(
            re.findall(
                r"^Arguments: hashpartitioning\(file_id#\d+L, \d",
                plan_text,
                re.MULTILINE,
            )
        )
        == 2
    )
    assert (
        len(re.findall(r"^\(\d+\) Exchange", plan_text, re.MULTILINE)) == 3
        and "GreaterThanOrEqual(file_id" in plan_text
    )


@pytest.mark.parametrize(
    ("name", "scans"), [("fleet_rollup", 1), ("table_lifecycle", 1), ("missed_runs", 0)]
)
def test_reports_reuse_runs_table_without_rescanning_history(plan, name, scans):
    assert (
        len(re.findall(r"^Location: .*metadata_history", plan(name), re.MULTILINE))
        == scans
    )

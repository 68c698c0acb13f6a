"""Tests for the quality gate: how often it scans the landed rows and how it handles skewed or malformed data."""

import re

import pytest

from tablecensus.operators.landed import row_counts
from tablecensus.operators.skew import per_key
from tablecensus.plans.profiling.jobs import profile_quality_gate
from tablecensus.settings import ROWS_PER_PARTITION, ROWS_PER_TASK
from tablecensus.sources.inputs import SCHEMAS, input_path
from tests.support import (
    LARGE_SCALE_CONF,
    assert_matches_sql,
    assert_same_rows,
    parse_timestamp,
    get_query_plan,
    collect_rows,
    session_settings,
    get_sql_path,
)

OLD = parse_timestamp("2023-12-01")
NEW = parse_timestamp("2024-01-01")


def test_scans_rows_once_per_step_and_counts_values_once(
    spark, small_dir, written_plans, capsys
):
    plans = get_query_plan(profile_quality_gate(spark, small_dir), capsys) + "".join(
        written_plans
    )
    scans = re.findall(r"^ReadSchema: .*exported_at.*", plans, re.MULTILINE)
    assert ["cells" in scan for scan in scans] == [False, True, True, True]
    assert len(re.findall(r"^Arguments: inline\(cells#", plans, re.MULTILINE)) == 1


def test_precomputed_sizes_skip_hot_key_scan(spark, capsys):
    fail_on_scan_df = spark.range(1).selectExpr(
        "if(id < 0, id, raise_error('scanned')) AS key"
    )
    sizes_df = spark.createDataFrame(
        [(1, 70), (2, 70), (3, 5_000)], "key long, count long"
    )
    with session_settings(spark, {ROWS_PER_PARTITION: "50", ROWS_PER_TASK: "100"}):
        plan = get_query_plan(
            per_key(fail_on_scan_df, ["key"], lambda df: df, sizes=sizes_df), capsys
        )
    assert "Union" in plan and re.search(r"hashpartitioning\(key#\w+, 3\)", plan)


def test_delivery_counts_include_duplicates(spark):
    rows = [(row_id, "db", "t", NEW, []) for row_id in (1, 1, 1, 1_000, 1_000, 2_000)]
    counts_df = row_counts(
        spark.createDataFrame(rows, SCHEMAS["landed_rows"]), deliveries=True
    )
    assert collect_rows(counts_df.select("row_count", "count", "most_copies")) == [
        (3, 6, 3)
    ]


@pytest.mark.parametrize(("copies", "is_spread"), [(1, False), (500, True)])
def test_only_heavily_duplicated_rows_trigger_salting(
    spark, make_folder, written_plans, copies, is_spread
):
    rows = [
        (i, "db", "t", OLD if i < 200 else NEW, [("id", str(i % 390))])
        for i in range(400)
    ]
    input_dir = make_folder(landed_rows=rows + copies * [rows[300]])
    with session_settings(spark, LARGE_SCALE_CONF | {ROWS_PER_TASK: "100"}):
        assert_matches_sql(
            profile_quality_gate(spark, input_dir),
            input_dir,
            get_sql_path(profile_quality_gate),
        )
    assert ("salts#" in written_plans[-1]) == is_spread


@pytest.mark.parametrize("settings", [{}, LARGE_SCALE_CONF], ids=["ordinary", "hot"])
def test_handles_nulls_and_duplicate_row_ids(spark, tmp_path, settings):
    # These rows are synthetic, and most of those after the baseline are intentionally malformed.
    def make_row(row_id, exported_at, key, kind, table="t"):
        return (
            row_id,
            "db",
            table,
            exported_at,
            [("id", key), ("kind", kind), (None, "x"), None],
        )

    baseline = [
        make_row(i, OLD, str(i), ["", "a"][i % 2], table)
        for i in range(20)
        for table in ("t", None)
    ]
    edge_cases = [
        make_row(0, OLD, None, "b"),
        make_row(30, None, "40", "undated"),
        make_row(31, NEW, "40", "a"),
        make_row(32, NEW, "41", "b"),
        make_row(32, NEW, "41", "c"),
        (33, "db", "t", NEW, None),
        (34, "db", "t", NEW, []),
        make_row(35, NEW, "", ""),
        make_row(36, NEW, "x", "x", table=None),
        make_row(None, NEW, "x", "x"),
    ]
    landed_df = spark.createDataFrame(
        2 * (baseline + edge_cases), SCHEMAS["landed_rows"]
    )
    landed_df.write.parquet(input_path(tmp_path, "landed_rows"))
    with session_settings(spark, settings):
        summary_df = profile_quality_gate(
            spark, str(tmp_path), f"{tmp_path}/gate"
        ).drop("database_name", "table_name")
        assert sorted(collect_rows(summary_df)) == [
            ("id", "numeric", 5, 1, 35),
            ("id", "required", 5, 2, 33),
            ("id", "unique", 5, 1, 31),
            ("kind", "known_values", 5, 2, 32),
        ]
    rules_df, quarantine_df = (
        spark.read.parquet(f"{tmp_path}/gate/{name}")
        for name in ("rules", "quarantine")
    )
    assert collect_rows(rules_df.select("allowed_values").dropna()) == [
        (["", "a", "b"],)
    ]
    assert_same_rows(
        collect_rows(quarantine_df.select("row_id")),
        [(31,), (32,), (32,), (33,), (34,), (35,)],
    )

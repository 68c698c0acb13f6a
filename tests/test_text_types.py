"""Tests that type inference counts only columns declared as text, and that pruning the rest does not change results."""

import pytest

from tablecensus.operators import conformance
from tablecensus.operators.landed import row_counts
from tablecensus.plans.profiling.jobs import text_column_types
from tablecensus.sources.inputs import SCHEMAS
from tests.support import (
    assert_same_rows,
    parse_timestamp,
    get_broadcast_columns,
    get_query_plan,
    collect_rows,
)

DECLARED_TYPES_SCHEMA = (
    "database_name string, table_name string, column_name string, data_type string"
)


def run_type_inference(spark, rows, declarations):
    rows = [
        (row_id, "db", table, parse_timestamp("2024-01-01"), cells)
        for row_id, table, cells in rows
    ]
    declared_types_df = spark.createDataFrame(
        [("db", *declaration) for declaration in declarations], DECLARED_TYPES_SCHEMA
    )
    return conformance.infer_text_types(
        spark.createDataFrame(rows, SCHEMAS["landed_rows"]), declared_types_df
    )


def test_counts_only_text_columns_without_broadcasting_names(
    spark, as_if_huge, monkeypatch, capsys
):
    counted_columns = set()

    def spy_row_counts(cells_df, *group_keys):
        counted_columns.update(
            collect_rows(cells_df.select("table_name", "column_name"))
        )
        return row_counts(cells_df, *group_keys)

    monkeypatch.setattr(conformance, "row_counts", spy_row_counts)
    rows = [
        (row_id, "tu"[row_id % 2], [("id", "1"), ("zip", "2"), ("dropped", "3")])
        for row_id in range(20)
    ]
    inferred_df = run_type_inference(
        spark,
        rows,
        [("t", "id", "bigint"), ("t", "zip", "text"), ("u", "zip", "integer")],
    )
    [broadcast_columns] = get_broadcast_columns([get_query_plan(inferred_df, capsys)])
    assert counted_columns == {("t", "zip")} and "name" not in broadcast_columns
    assert collect_rows(inferred_df) == [("db", "t", "zip", "integer", 10, 10)]


def test_each_input_is_scanned_once(spark, as_if_huge, small_dir, capsys):
    inferred_df = text_column_types(spark, small_dir)
    assert inferred_df.collect()
    assert (
        get_query_plan(inferred_df, capsys)
        .partition("== Initial Plan ==")[0]
        .count("Scan parquet")
        == 2
    )


@pytest.mark.parametrize("is_full", [False, True], ids=["roomy", "full"])
def test_prefilter_false_positives_do_not_affect_malformed_row_counts(
    spark, monkeypatch, is_full
):
    if is_full:
        monkeypatch.setattr(conformance, "SIEVE_BITS", 1)
    # These synthetic rows are intentionally malformed.
    cells = [("id", "1"), ("zip", "2"), ("dropped", "3"), (None, "4"), None]
    rows = [(row_id, table, cells) for row_id in range(10) for table in ("t", None)]
    rows += [
        (0, "t", [("zip", "none")]),
        (1, "t", [("zip", "5"), ("zip", "6")]),
        (None, "t", cells),
    ]
    rows += [
        (20, "t", None),
        (21, "t", []),
        (22, "t", [("zip", "")]),
        (23, "t", [("zip", None)]),
    ]
    declarations = [
        ("t", "id", "bigint"),
        ("t", "zip", "text"),
        ("t", None, "text"),
        (None, "zip", "text"),
    ]
    assert_same_rows(
        collect_rows(run_type_inference(spark, 2 * rows, 2 * declarations)),
        [("db", "t", "zip", "integer", 11, 10)],
    )
    assert run_type_inference(spark, rows, []).isEmpty()

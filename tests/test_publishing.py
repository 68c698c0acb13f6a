"""Tests for publishing to fixed paths: reruns overwrite, failures roll back, and unrelated files are preserved."""

import json
from itertools import count
from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException
from tablecensus.plans.fleet.jobs import fleet_extract_native
from tablecensus.plans.staging.jobs import publish_catalog, staging_validate
from tablecensus.sources.publishing import publish_tables
from tablecensus.sources.storage import Location
from tests.support import (
    assert_matches_sql,
    parse_timestamp,
    read_json_lines,
    collect_rows,
    get_sql_path,
)


def contents(directory):
    return {path: path.read_bytes() for path in directory.rglob("*") if path.is_file()}


def publish_number(spark, output_dir, expression):
    df = spark.range(1).selectExpr(f"{expression} AS number")
    return publish_tables(str(output_dir), "numbers", one=df, other=df)


def test_recursive_read_returns_only_latest_catalog(spark, small_dir, tmp_path):
    publish_catalog(
        spark, small_dir, str(tmp_path), runs_before=parse_timestamp("2024-01-01")
    )
    result_df = publish_catalog(spark, small_dir, str(tmp_path))
    expected = assert_matches_sql(result_df, small_dir, get_sql_path(publish_catalog))
    assert sorted(path.name for path in tmp_path.iterdir()) == [
        "column_records",
        "documents",
        "entities",
        "reports",
    ]
    documents = [
        json.loads(path.read_bytes())
        for path in (tmp_path / "documents").rglob("part-*")
    ]
    reports = b"".join(
        path.read_bytes() for path in (tmp_path / "reports").rglob("part-*")
    )
    assert (
        sum(map(len, documents))
        == len(read_json_lines(tmp_path / "entities"))
        == len(expected)
    )
    assert reports.count(b"\n  Row Count: ") == len(expected)


def test_loading_output_root_after_rerun_reads_each_record_once(
    spark, small_dir, tmp_path
):
    for _ in range(2):
        result_df = fleet_extract_native(spark, small_dir, str(tmp_path))
    verdict_counts_df = (
        staging_validate(spark, "", documents=str(tmp_path)).groupBy("verdict").count()
    )
    assert collect_rows(verdict_counts_df) == [
        ("valid", result_df.filter("status = 'ok'").count())
    ]


def test_publish_preserves_unrelated_files(spark, tmp_path):
    publish_number(spark, tmp_path, 1)
    unrelated_files = {
        tmp_path / "notes.txt": b"a",
        tmp_path / "one" / "_notes" / "part-00000.txt": b"b",
    }
    for path, content in unrelated_files.items():
        path.parent.mkdir(exist_ok=True)
        path.write_bytes(content)
    for number in 2, 3:
        assert [collect_rows(df) for df in publish_number(spark, tmp_path, number)] == [
            [(number,)]
        ] * 2
    assert unrelated_files.items() <= contents(tmp_path).items()


def test_failed_write_leaves_output_unchanged(spark, tmp_path):
    publish_number(spark, tmp_path, 1)
    original_contents = contents(tmp_path)
    with pytest.raises(SparkRuntimeException):
        publish_number(spark, tmp_path, "int(raise_error('lost the cluster'))")
    assert contents(tmp_path) == original_contents


@pytest.mark.parametrize("failing_move", [1, 3])
def test_failed_swap_is_rolled_back(spark, tmp_path, monkeypatch, failing_move):
    publish_number(spark, tmp_path, 1)
    original_contents = contents(tmp_path)
    original_move_to = Location.move_to
    move_counter = count()

    def move_or_fail(source, target):
        if next(move_counter) == failing_move:
            raise OSError("lost the file system")
        original_move_to(source, target)

    monkeypatch.setattr(Location, "move_to", move_or_fail)
    with pytest.raises(OSError, match="lost"):
        publish_number(spark, tmp_path, 2)
    assert contents(tmp_path) == original_contents

"""Tests for the command-line interface."""

import json

import pytest

from tablecensus.cli import main
from tablecensus.plans.registry import JOBS
from tests.support import read_json_lines


def test_prints_only_help_without_an_action(tmp_path, capsys):
    assert main(["--folder", str(tmp_path)]) == 0
    assert "--setup-db" in capsys.readouterr().out
    assert list(tmp_path.iterdir()) == []


def test_lists_every_job_with_its_description(capsys):
    main(["--list-jobs"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(JOBS)
    assert all(line.endswith(".") for line in lines)


@pytest.mark.parametrize(
    "arguments",
    [
        "--job fleet_rollup",
        "--job fleet_rollup --folder x --extract",
        "--all --namespace x",
        "--extract --folder x --url y",
        "--extract --table a b c",
        "--extract --table a --discover",
        "--extract --native --sql-types",
        "--land --folder x",
        "--land --extract --output x",
        "--extract --set seed=1",
        "--job fleet_rollup --documents x",
        "--job table_search --folder x --set words=a",
        "--job forecast_row_counts --folder x --set horizon=soon",
    ],
)
def test_rejects_invalid_arguments(arguments):
    with pytest.raises(SystemExit):
        main(arguments.split())


def test_setup_and_extract_run_separately(spark, tmp_path):
    output_path = tmp_path / "staged.json"
    common_args = ["--folder", str(tmp_path / "sample"), "--output", str(output_path)]
    assert main(["--setup-db", "--rows", "25", *common_args]) == 0
    assert not output_path.exists()
    assert (
        main(
            [
                "--extract",
                "--table",
                "products",
                "--run-time",
                "2020-01-01T01:00+01:00",
                *common_args,
            ]
        )
        == 0
    )
    [record] = json.loads(output_path.read_text())
    assert (record["table_name"], record["row_count"]) == ("products", 25)
    assert record["last_updated"] == "2020-01-01T00:00:00"

    assert main(["--all", "--sql-types", *common_args]) == 0
    users, products = json.loads(output_path.read_text())
    assert (users["row_count"], products["row_count"]) == (10, 10)
    assert [column["data_type"] for column in users["columns"]] == [
        "bigint",
        "string",
        "string",
        "timestamp_ntz",
    ]


def test_setup_rejects_directory_containing_real_tables(spark, empty_dir, capsys):
    assert main(["--setup-db", "--folder", empty_dir]) == 1
    assert "holds real tables" in capsys.readouterr().err


def test_runs_job_by_name(spark, small_dir, tmp_path):
    output_dir = tmp_path / "output"
    result_dir = tmp_path / "result"
    assert (
        main(
            [
                "--job",
                "extraction_report",
                "--folder",
                small_dir,
                f"--output={output_dir}",
                f"--result={result_dir}",
            ]
        )
        == 0
    )
    assert (output_dir / "reports").is_dir()
    assert spark.read.parquet(str(result_dir)).count() > 0


def test_accepts_job_specific_options(spark, small_dir, tmp_path):
    result_dir = tmp_path / "result"
    assert (
        main(
            [
                "--job",
                "table_search",
                "--folder",
                small_dir,
                "--set",
                "searches=id,at",
                f"--result={result_dir}",
            ]
        )
        == 0
    )
    assert {
        row.search_text for row in spark.read.parquet(str(result_dir)).collect()
    } == {"id", "at"}


def test_converts_staged_file_to_entities(spark, tmp_path):
    staged_path = str(tmp_path / "staged.json")
    output_dir = tmp_path / "output"
    assert (
        main(["--all", "--folder", str(tmp_path / "sample"), "--output", staged_path])
        == 0
    )
    assert (
        main(
            [
                "--job",
                "staging_to_entities",
                "--documents",
                staged_path,
                f"--output={output_dir}",
            ]
        )
        == 0
    )
    qualified_names = {
        entity["attributes"]["qualifiedName"]
        for entity in read_json_lines(output_dir / "entities")
    }
    assert qualified_names == {"metadata_source.users", "metadata_source.products"}


def test_job_reports_missing_input_table(spark, tmp_path, capsys):
    assert main(["--job", "missed_runs", "--folder", str(tmp_path)]) == 1
    assert "needs the table 'metadata_history'" in capsys.readouterr().err


def test_use_pandas_is_an_alias_for_native_mode(spark, small_dir, tmp_path):
    assert (
        main(
            [
                "--extract",
                "--use-pandas",
                "--folder",
                small_dir,
                "--output",
                str(tmp_path / "staged.json"),
            ]
        )
        == 0
    )
    assert "character varying" in (tmp_path / "staged.json").read_text()

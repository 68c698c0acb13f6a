"""Tests for building fleet job inputs: landed rows from typed tables, and metadata history from staged documents."""

import json
import re

import pytest
from tablecensus.functions.text import NUMBER
from tablecensus.model import DEFAULT_RUN_TIME, TABLE
from tablecensus.operators.landing import to_landed_rows, schema_to_catalog_columns
from tablecensus.plans.fleet.jobs import fleet_extract
from tablecensus.plans.history.jobs import schema_drift
from tablecensus.plans.staging.jobs import staging_to_history
from tablecensus.sources.inputs import read_input
from tablecensus.streaming.jobs import stream_table_profiles
from tests.support import parse_timestamp, collect_rows


@pytest.mark.parametrize(
    ("value", "text", "declared_as"),
    [
        ("-7Y", "-7", "smallint"),
        ("0.00000001BD", "0.00000001", "numeric"),
        ("1.25E-7D", "0.000000125", "double precision"),
        ("1.1F", "1.1", "real"),
        ("double('NaN')", "NaN", "double precision"),
        ("true", "true", "boolean"),
        ("string(NULL)", None, "text"),
        ("DATE '2024-01-05'", "2024-01-05", "date"),
        (
            "TIMESTAMP_NTZ '2024-03-10 02:30:00.25'",
            "2024-03-10T02:30:00.250000",
            "timestamp without time zone",
        ),
        (
            "TIMESTAMP '2024-01-05 10:30:00-05:00'",
            "2024-01-05T15:30:00",
            "timestamp with time zone",
        ),
        ("X'00FF'", "00FF", "bytea"),
        ("array(named_struct('a', int(NULL)))", '[{"a":null}]', "json"),
    ],
)
def test_serializes_value_as_text_and_maps_catalog_type(
    spark, value, text, declared_as
):
    df = spark.sql(f"SELECT {value} AS `a.b`")
    assert [
        tuple(cell)
        for cell in to_landed_rows(df, "db", "t", DEFAULT_RUN_TIME).first().cells
    ] == [("a.b", text)]
    assert [
        column["data_type"]
        for column in schema_to_catalog_columns(df.schema, "db", "t")
    ] == [declared_as]


@pytest.mark.parametrize(
    "value", ["1.1E10F", "-1.4E-45F", "4.9E-324D", "1.7976931348623157E308D"]
)
def test_converts_scientific_notation_to_plain_decimal_losslessly(spark, value):
    """The printed digits vary across Java versions, but always round-trip to the same number."""
    df = spark.sql(f"SELECT {value} AS number")
    [(_, text)] = to_landed_rows(df, "db", "t", DEFAULT_RUN_TIME).first().cells
    assert re.fullmatch(NUMBER, text)
    assert df.filter(f"number = CAST('{text}' AS {df.dtypes[0][1]})").count() == 1


def test_appends_staged_documents_to_history_without_duplicates(
    spark, make_folder, tmp_path
):
    def make_staging_file(file_id, day, *column_names):
        columns = [{"column_name": name, "data_type": "text"} for name in column_names]
        record = {
            "database_name": "db",
            "table_name": "t",
            "row_count": 1,
            "last_updated": day,
            "columns": columns,
        }
        return file_id, f"{file_id}.json", parse_timestamp(day), json.dumps([record])

    first = make_staging_file(1, "2024-01-05", "a")
    duplicate = make_staging_file(2, "2024-01-05", "a")
    second = make_staging_file(3, "2024-01-06", "a", "b")
    batches = [[first, duplicate], [first, second], [second]]
    appended_per_batch = [
        staging_to_history(
            spark, make_folder(staging_files=files), str(tmp_path)
        ).collect()
        for files in batches
    ]
    assert [[row.record_id for row in rows] for rows in appended_per_batch] == [
        [1],
        [2],
        [],
    ]
    drift_df = schema_drift(
        spark,
        make_folder(
            metadata_history=collect_rows(
                read_input(spark, tmp_path, "metadata_history")
            )
        ),
    )
    assert collect_rows(drift_df.select(*TABLE, "column_name", "change_kind")) == [
        ("db", "t", "b", "added")
    ]

"""Helpers for building small tables and comparing results."""

import inspect
import json
import math
import re
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from tablecensus.settings import HOT_SHARE, ROWS_PER_TASK

# Force large-scale code paths on small tables: treat keys with over three rows as hot and disable auto-broadcast joins.
LARGE_SCALE_CONF = {
    ROWS_PER_TASK: "3",
    HOT_SHARE: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@contextmanager
def session_settings(spark, settings):
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def write_table(table_dir, schema, rows):
    """Append row tuples to the table in `table_dir` as a single Parquet file."""
    table_dir = Path(table_dir)
    table_dir.mkdir(exist_ok=True)
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    # Write to a temporary file and rename it atomically so a running stream never reads a partial file.
    filename = f"part-{len(list(table_dir.iterdir())):03d}.parquet"
    pq.write_table(table, table_dir / f"_{filename}")
    (table_dir / f"_{filename}").rename(table_dir / filename)


def parse_timestamp(text):
    return datetime.fromisoformat(text)


def make_catalog_row(
    database,
    table,
    column,
    position=1,
    data_type="text",
    schema="public",
    nullable="YES",
):
    return database, schema, table, column, position, data_type, nullable


def make_text_catalog_rows(database, table, column_names):
    """Build the catalog_columns rows for a table containing only text columns."""
    return [
        make_catalog_row(database, table, name, position)
        for position, name in enumerate(column_names, start=1)
    ]


def get_sql_path(job, name=None):
    return Path(inspect.getfile(job)).with_name(f"{name or job.__name__}.sql")


def run_sql(data_dir, sql):
    """Run a DuckDB query over the tables in `data_dir` and return its column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        result = connection.execute(sql)
        return [column[0] for column in result.description], result.fetchall()


def collect_rows(df):
    return [tuple(row) for row in df.collect()]


def assert_same_rows(actual, expected):
    """Assert that the rows are equal as multisets, comparing floats with a tolerance of 1e-9."""

    def sort_rows(rows):
        return sorted(
            rows,
            key=lambda row: [
                repr(value) for value in row if not isinstance(value, float)
            ],
        )

    def values_match(left, right):
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
        return left == right

    for left, right in zip(sort_rows(actual), sort_rows(expected)):
        assert len(left) == len(right) and all(
            map(values_match, left, right)
        ), f"{left} != {right}"
    assert len(actual) == len(expected)


def assert_matches_sql(df, data_dir, sql_path):
    expected_columns, expected_rows = run_sql(
        data_dir, sql_path.read_text(encoding="utf-8")
    )
    assert df.columns == expected_columns
    assert_same_rows(collect_rows(df), expected_rows)
    return expected_rows


def read_json_lines(output_dir):
    texts = [
        path.read_text(encoding="utf-8")
        for path in sorted(Path(output_dir).rglob("part-*"))
    ]
    return [json.loads(line) for text in texts for line in text.split("\n") if line]


def get_query_plan(df, capsys):
    capsys.readouterr()
    df.explain("formatted")
    return capsys.readouterr().out


def get_broadcast_columns(plans):
    """Return the input columns of each BroadcastExchange in the plans, excluding the small hot-key lookups."""
    inputs = re.findall(
        r"^\(\d+\) BroadcastExchange\nInput (.*)", "\n".join(plans), re.MULTILINE
    )
    return [columns for columns in inputs if "salts#" not in columns]

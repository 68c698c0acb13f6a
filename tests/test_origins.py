"""Tests for replica tracing, using synthetic discrepancies and a brute-force search of the sample tables."""

from collections import Counter, defaultdict
from itertools import count
from random import Random

import pyarrow.parquet as pq
import pytest

from tablecensus.operators.origins import trace_replicas
from tablecensus.plans.profiling.jobs import near_copied_tables
from tests.support import (
    LARGE_SCALE_CONF,
    get_broadcast_columns,
    get_query_plan,
    session_settings,
)

ROW_SCHEMA = "row_id long, database_name string, table_name string, cells array<struct<column_name string, cell_text string>>"

# These tables and their discrepancies are synthetic test data.
PARTS = [{"id": str(i), "name": f"part {i}", "note": None} for i in range(10)]


def create_duplicated_rows_df(spark, database, tables):
    row_ids = count()
    rows = [
        (next(row_ids), database, name, [*row.items()])
        for name, rows in tables.items()
        for row in rows
    ]
    return spark.createDataFrame(rows * 2, ROW_SCHEMA).coalesce(2)


@pytest.mark.parametrize(
    "settings", [{}, LARGE_SCALE_CONF], ids=["ordinary", "as_if_huge"]
)
def test_traces_origins_and_counts_discrepancies(spark, settings):
    unrelated_rows = [{"id": str(i), "name": f"tool {i}"} for i in range(6)]
    landed = {
        "parts": PARTS,
        "parts_twin": PARTS,
        "some_parts": PARTS[:9],
        "others": unrelated_rows,
    }
    replicas = {
        "reordered": [dict(reversed(row.items())) for row in reversed(PARTS)],
        "of_the_subset": PARTS[:9],
        "short": PARTS[2:],
        "reloaded": PARTS + PARTS[:3],
        "shouting": [{**PARTS[0], "name": " PART 0"}, *PARTS[1:]],
        "emptied": [{**row, "note": ""} for row in PARTS],
        "renamed": [{"id": row["id"], "title": row["name"]} for row in PARTS],
        "moved": [{**row, "name": PARTS[i - 1]["name"]} for i, row in enumerate(PARTS)],
        "foreign": [{"id": "1", "name": "something else"}, {}],
    }
    with session_settings(spark, settings):
        result_df = trace_replicas(
            create_duplicated_rows_df(spark, "standby", replicas),
            create_duplicated_rows_df(spark, "shop", landed),
        )
        assert {row.table_name: tuple(row[2:]) for row in result_df.collect()} == {
            "reordered": ("faithful", "shop", "parts", 10, 10, 0, 0, 0),
            "of_the_subset": ("faithful", "shop", "some_parts", 9, 9, 0, 0, 0),
            "short": ("diverged", "shop", "parts", 8, 8, 0, 0, 2),
            "reloaded": ("diverged", "shop", "parts", 13, 10, 3, 0, 0),
            "shouting": ("diverged", "shop", "parts", 10, 9, 0, 1, 1),
            "emptied": ("diverged", "shop", "parts", 10, 0, 0, 10, 10),
            "renamed": ("diverged", "shop", "parts", 10, 0, 0, 10, 10),
            "moved": ("diverged", "shop", "parts", 10, 0, 0, 10, 10),
            "foreign": ("untraced", None, None, 2, None, None, None, None),
        }


def test_matches_full_table_rather_than_its_partitions(spark):
    tools = [{"id": f"t{i}", "name": f"tool {i}"} for i in range(10)]
    landed = {
        "parts": PARTS,
        "tools": tools,
        "tools_0": tools[:6],
        "tools_1": tools[6:],
    }
    landed |= {f"parts_{i}": PARTS[i::3] for i in range(3)}
    replicas = {"parts": PARTS, "reloaded": PARTS + PARTS[:3], "tools": tools}
    result_df = trace_replicas(
        create_duplicated_rows_df(spark, "standby", replicas),
        create_duplicated_rows_df(spark, "shop", landed),
    )
    assert {row.table_name: tuple(row[2:]) for row in result_df.collect()} == {
        "parts": ("faithful", "shop", "parts", 10, 10, 0, 0, 0),
        "reloaded": ("diverged", "shop", "parts", 13, 10, 3, 0, 0),
        "tools": ("faithful", "shop", "tools", 10, 10, 0, 0, 0),
    }


def read_tables(path):
    tables = defaultdict(Counter)
    for row in {row["row_id"]: row for row in pq.read_table(path).to_pylist()}.values():
        tables[row["database_name"], row["table_name"]][
            frozenset((*cell.values(),) for cell in row["cells"])
        ] += 1
    return tables


def get_table_fingerprints(table):
    normalized_rows = [
        sorted(
            filter(None, ((text or "").strip(" ").upper().lower() for _, text in row))
        )
        for row in table
    ]
    return {
        fingerprint
        for values in normalized_rows
        for fingerprint in (*values, tuple(values))
    }


def test_job_origins_match_brute_force_search(spark, medium_dir):
    landed, replicas = (
        read_tables(f"{medium_dir}/{name}.parquet")
        for name in ("landed_rows", "replica_rows")
    )
    landed_fingerprints = {
        name: get_table_fingerprints(table) for name, table in landed.items()
    }
    expected = {}
    for name, table in replicas.items():
        fingerprints = get_table_fingerprints(table)
        *_, origin = min(
            (-len(fingerprints & source_fingerprints), landed[source].total(), source)
            for source, source_fingerprints in landed_fingerprints.items()
        )
        expected[name] = (
            *origin,
            (table & landed[origin]).total(),
            (landed[origin] - table).total(),
        )
    actual = {
        tuple(row[:2]): (
            row.origin_database,
            row.origin_table,
            row.equal_rows,
            row.missing_rows,
        )
        for row in near_copied_tables(spark, medium_dir).collect()
    }
    assert actual == expected


@pytest.mark.parametrize(
    "settings, min_percent",
    [({}, 50), (LARGE_SCALE_CONF, 70)],
    ids=["ordinary", "as_if_huge"],
)
def test_selects_best_origin_for_low_cardinality_tables(spark, settings, min_percent):
    rng = Random(5)

    def generate_rows():
        return [
            {name: str(rng.randrange(12)) for name in "ab"}
            for _ in range(rng.randint(1, 9))
        ]

    landed, replicas = (
        {f"table_{i}": generate_rows() for i in range(table_count)}
        for table_count in (80, 60)
    )

    def get_fingerprints(rows):
        return get_table_fingerprints(row.items() for row in rows)

    def find_expected_origin(fingerprints):
        missing_count, _, origin = min(
            (len(fingerprints - get_fingerprints(rows)), len(rows), name)
            for name, rows in landed.items()
        )
        return (
            origin
            if 100 * (len(fingerprints) - missing_count)
            >= min_percent * len(fingerprints)
            else None
        )

    with session_settings(spark, settings):
        input_dfs = create_duplicated_rows_df(
            spark, "standby", replicas
        ), create_duplicated_rows_df(spark, "shop", landed)
        actual = {
            row.table_name: row.origin_table
            for row in trace_replicas(*input_dfs, min_percent).collect()
        }
    assert actual == {
        name: find_expected_origin(get_fingerprints(rows))
        for name, rows in replicas.items()
    }


def test_does_not_broadcast_even_small_tables(spark, written_plans, capsys):
    result_df = trace_replicas(
        *(
            create_duplicated_rows_df(spark, database, {"parts": PARTS})
            for database in ("standby", "shop")
        )
    )
    assert (
        written_plans
        and get_broadcast_columns([*written_plans, get_query_plan(result_df, capsys)])
        == []
    )


def test_empty_input_returns_no_rows(spark, empty_dir):
    assert near_copied_tables(spark, empty_dir).collect() == []

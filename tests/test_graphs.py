"""Tests for graph and similarity operators on long chains, hub nodes and large clusters of near-duplicates."""

from datetime import datetime, timedelta
from fractions import Fraction
from itertools import combinations, pairwise
from random import Random

import pytest

from tablecensus.operators import graphs, similarity
from tablecensus.plans.discovery import jobs
from tablecensus.plans.history.jobs import rename_chains
from tablecensus.plans.profiling.jobs import value_inclusions
from tablecensus.sources.inputs import read_input
from tablecensus.sources.storage import IterationCheckpoint
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    get_broadcast_columns,
    make_text_catalog_rows,
    collect_rows,
    get_sql_path,
)


@pytest.fixture
def passes(monkeypatch):
    """Record the number of rows that an iterative operator checkpoints in each iteration."""
    row_counts = []

    def track_row_counts(checkpoint_fn):
        def wrapper(*args):
            checkpoint_df = checkpoint_fn(*args)
            row_counts.append(checkpoint_df.count())
            return checkpoint_df

        return wrapper

    monkeypatch.setattr(
        IterationCheckpoint, "advance", track_row_counts(IterationCheckpoint.advance)
    )
    monkeypatch.setattr(graphs, "_appended", track_row_counts(graphs._appended))
    return row_counts


def make_catalog(tables):
    return [
        row
        for table, column_names in tables.items()
        for row in make_text_catalog_rows("db", table, column_names)
    ]


def test_connected_components_of_long_chain_star_and_cycle(spark, passes):
    chain = Random(1).sample(range(500), 500)
    edges = [
        *zip(chain, chain[1:]),
        *((leaf, 700) for leaf in range(600, 700)),
        (801, 802),
        (802, 800),
        (800, 801),
    ]
    components_df = graphs.connected_components(
        spark.createDataFrame([*edges, (900, 900)], "left int, right int")
    )
    expected_groups = range(500), range(600, 701), range(800, 803)
    assert_same_rows(
        collect_rows(components_df),
        [(node, group[0]) for group in expected_groups for node in group[1:]],
    )
    assert 0 < len(passes) < 15


def test_join_paths_on_long_cycle_converge_in_few_iterations(
    spark, make_folder, passes
):
    num_tables = 70
    input_dir = make_folder(
        catalog_columns=make_catalog(
            {f"t{i}": [f"t{(i + 1) % num_tables}_id"] for i in range(num_tables)}
        )
    )
    expected = [
        ("db", f"t{i}", f"t{(i + hops) % num_tables}", hops, f"t{(i + 1) % num_tables}")
        for i in range(num_tables)
        for hops in range(1, num_tables)
    ]
    assert_same_rows(collect_rows(jobs.join_paths(spark, input_dir)), expected)
    assert 0 < len(passes) < 10


def test_join_paths_through_densely_connected_layers(spark, make_folder):
    layers = [[f"t{layer}_{i}" for i in range(25)] for layer in range(7)]
    tables = {
        table: [f"{target}_id" for target in targets]
        for sources, targets in pairwise(layers)
        for table in sources
    }
    input_dir = make_folder(catalog_columns=make_catalog(tables))
    assert_matches_sql(
        jobs.join_paths(spark, input_dir), input_dir, get_sql_path(jobs.join_paths)
    )


def test_known_paths_are_not_broadcast_regardless_of_file_size(
    spark, make_folder, written_plans
):
    input_dir = make_folder(
        catalog_columns=make_catalog({f"t{i}": [f"t{i + 1}_id"] for i in range(4)})
    )
    assert jobs.join_paths(spark, input_dir).count() == 6
    assert written_plans and get_broadcast_columns(written_plans) == []


def test_resolves_long_rename_chain_with_reused_names(spark, make_folder, passes):
    runs = [
        (datetime(2023, 11, 1) + timedelta(hours=i), f"name{i % 3}") for i in range(101)
    ]
    history = [
        (i, run_time, "db", name, 1, "", [("id", "integer")])
        for i, (run_time, name) in enumerate(runs)
    ]
    expected = [
        ("db", runs[i - 1][1], *runs[i], runs[-1][1], 100 - i) for i in range(1, 101)
    ]
    assert_same_rows(
        collect_rows(rename_chains(spark, make_folder(metadata_history=history))),
        expected,
    )
    assert 0 < len(passes) < 10


@pytest.mark.parametrize(
    "threshold", [Fraction(4, 5), Fraction(1, 2), Fraction(19, 20)]
)
def test_similar_pairs_match_brute_force_across_table_widths(
    spark, make_folder, threshold
):
    rng = Random(5)
    column_pool = [f"c{i}" for i in range(400)]
    tables = {}
    for width in [*range(1, 30), 40, 62, 64, 66, 80, 250]:
        base_columns = set(rng.sample(column_pool[: 2 * width], width))
        for variant in range(5):
            variant_columns = base_columns ^ set(
                rng.sample(column_pool[: 2 * width], rng.randrange(width // 4 + 2))
            )
            tables[f"t{width}_{variant}"] = variant_columns or base_columns
    expected = [
        ("db", left, "db", right, len(a & b), len(a | b))
        for (left, a), (right, b) in combinations(sorted(tables.items()), 2)
        if a != b and len(a & b) >= threshold * len(a | b)
    ]
    catalog_df = read_input(
        spark, make_folder(catalog_columns=make_catalog(tables)), "catalog_columns"
    )
    assert expected
    assert_same_rows(
        collect_rows(similarity.similar_pairs(catalog_df, threshold)), expected
    )


def test_near_duplicates_form_one_family_without_materializing_all_pairs(
    spark, make_folder, passes
):
    num_tables = 600
    shared_columns = [f"core{i}" for i in range(9)]
    input_dir = make_folder(
        catalog_columns=make_catalog(
            {f"t{i:03d}": [*shared_columns, f"own{i}"] for i in range(num_tables)}
        )
    )
    assert {
        row[2:] for row in collect_rows(jobs.schema_families(spark, input_dir))
    } == {("db", "t000", num_tables, num_tables)}
    assert max(passes) <= num_tables * similarity.FIRST_PARTNERS


def test_schema_families_keep_edges_beyond_initial_candidate_limit(
    spark, make_folder, monkeypatch
):
    monkeypatch.setattr(similarity, "FIRST_PARTNERS", 1)
    rng = Random(2)
    column_pool = [f"c{i}" for i in range(16)]
    input_dir = make_folder(
        catalog_columns=make_catalog(
            {f"t{i}": rng.sample(column_pool, 10) for i in range(150)}
        )
    )
    assert_matches_sql(
        jobs.schema_families(spark, input_dir),
        input_dir,
        get_sql_path(jobs.schema_families),
    )


def test_inclusion_dependencies_for_integers_across_blocks_and_integer_like_strings(
    spark, make_folder
):
    rng = Random(6)
    values_by_table = {
        "serial": range(300),
        "shifted": range(60, 200),
        "nine_in_ten": [*range(120, 138), "x", "y"],
        "just_short": [*range(120, 137), "x", "y"],
        "padded": [f"0{i}" for i in range(40)],
        "marked": [f"#{i}" for i in range(40)],
        "sparse": range(1, 64 * 40, 64),
        "huge": range(10**18 - 20, 10**18 + 20),
        "huge_part": range(10**18 - 9, 10**18 + 9),
        "repeating": [rng.randrange(50, 140) for _ in range(200)],
    }
    cells = [
        (table, str(value))
        for table, values in values_by_table.items()
        for value in values
    ]
    rows = [
        (row_id, "db", table, datetime(2024, 1, 1), [("id", text)])
        for row_id, (table, text) in enumerate(cells)
    ]
    input_dir = make_folder(landed_rows=rows)
    inclusions = assert_matches_sql(
        value_inclusions(spark, input_dir), input_dir, get_sql_path(value_inclusions)
    )
    assert {"shifted", "nine_in_ten", "huge_part", "repeating"} <= {
        row[1] for row in inclusions
    }

"""Tests that validate sketches, samples and key ranges against exact results."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from random import Random

import pytest

from tablecensus.operators.key_ranges import balanced_cuts, count_ranges
from tablecensus.operators.profiles import sample_preview_rows
from tablecensus.plans.profiling import jobs
from tablecensus.sources.inputs import read_input
from tests.support import (
    assert_same_rows,
    parse_timestamp,
    make_catalog_row,
    collect_rows,
    run_sql,
)

CELLS_SUBQUERY = "(SELECT * EXCLUDE (cells), unnest(cells, recursive := true) FROM (SELECT DISTINCT * FROM landed_rows))"


@pytest.fixture(scope="module")
def large_table_dir(make_folder):
    """Create an input directory with one table that is too large for sketches to stay exact."""
    rng = Random(4)
    rows = [
        (
            i,
            "db",
            "t",
            parse_timestamp(f"2023-{10 + i % 3}-01"),
            [("id", str(i)), ("size", f"{rng.expovariate(0.01):.2f}")],
        )
        for i in range(60_000)
    ]
    catalog = [
        make_catalog_row("db", "t", "id", data_type="bigint"),
        make_catalog_row("db", "t", "size", data_type="numeric"),
    ]
    return make_folder(landed_rows=rows, catalog_columns=catalog)


@pytest.fixture(params=["medium_dir", "awkward_dir", "large_table_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def index_by_key(rows):
    return {row[:-1]: row[-1] for row in rows}


def test_approx_distinct_counts_are_within_tolerance(spark, data_dir):
    sql = f"""
        SELECT database_name, table_name, column_name, period, count(DISTINCT cell_text)
        FROM {CELLS_SUBQUERY}, unnest([strftime(exported_at, '%Y-%m'), 'all']) periods(period)
        WHERE cell_text IS NOT NULL
        GROUP BY ALL"""
    exact = index_by_key(run_sql(data_dir, sql)[1])
    estimated = index_by_key(collect_rows(jobs.approx_distinct_values(spark, data_dir)))
    assert estimated.keys() == exact.keys()
    assert all(
        estimated[key] >= 1 and abs(estimated[key] - count) <= 0.05 * count + 1
        for key, count in exact.items()
    )


def test_approx_quantiles_are_within_rank_tolerance(spark, data_dir):
    sql = f"""
        SELECT database_name, table_name, column_name, list_sort(list(cell_text::DOUBLE))
        FROM {CELLS_SUBQUERY} JOIN (SELECT DISTINCT * FROM catalog_columns) USING (database_name, table_name, column_name)
        WHERE table_schema = 'public' AND regexp_full_match(cell_text, '-?[0-9]+([.][0-9]+)?')
          AND data_type IN ('smallint', 'integer', 'bigint', 'numeric', 'real', 'double precision')
        GROUP BY ALL"""
    values_by_column = index_by_key(run_sql(data_dir, sql)[1])
    rows = jobs.approx_numeric_quantiles(spark, data_dir).collect()
    assert sorted(row[:3] for row in rows) == sorted(values_by_column)
    for row in rows:
        values = values_by_column[row[:3]]
        assert (row.value_count, row.min_value, row.max_value) == (
            len(values),
            values[0],
            values[-1],
        )
        assert row.p25 <= row.p50 <= row.p75 <= row.p99
        for quantile, value in zip((0.25, 0.5, 0.75, 0.99), row[-4:]):
            min_rank = bisect_left(values, value) + 1
            max_rank = bisect_right(values, value)
            tolerance = len(values) / 100 + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * len(values)
                <= max_rank + tolerance
            )


def test_preview_is_an_unbiased_sample_of_source_rows(spark, data_dir):
    rows_by_table = defaultdict(list)
    samples = defaultdict(list)
    sql = "SELECT DISTINCT database_name, table_name, row_id, exported_at, len(cells) FROM landed_rows ORDER BY row_id"
    for row in run_sql(data_dir, sql)[1]:
        rows_by_table[row[:2]].append(row[2:])
    for row in sorted(jobs.table_preview_sample(spark, data_dir).collect()):
        samples[row[:2]].append(row)

    in_lower_half = []
    for key, rows in rows_by_table.items():
        assert [row[2:4] for row in samples[key]] == [
            (i + 1, len(rows)) for i in range(min(10, len(rows)))
        ]
        positions = {rows.index(row[4:]) for row in samples[key]}
        assert len(positions) == len(samples[key])
        in_lower_half += [
            position < len(rows) / 2 for position in positions if len(rows) >= 40
        ]
    assert (
        len(in_lower_half) < 300 or 0.4 < sum(in_lower_half) / len(in_lower_half) < 0.6
    )


def test_preview_depends_on_seed_but_not_on_partitioning(spark, awkward_dir):
    landed_df = read_input(spark, awkward_dir, "landed_rows")
    sampled_rows = collect_rows(sample_preview_rows(landed_df).drop("cells"))
    assert_same_rows(
        collect_rows(
            sample_preview_rows(landed_df.union(landed_df).repartition(5)).drop("cells")
        ),
        sampled_rows,
    )
    assert set(
        collect_rows(sample_preview_rows(landed_df, seed=1).drop("cells"))
    ) != set(sampled_rows)


def assert_balanced(ranges, keys):
    range_numbers, lower_bounds, upper_bounds, counts = zip(*sorted(ranges))
    assert range_numbers == tuple(range(1, 17))
    assert (
        lower_bounds[0] is None
        and upper_bounds[-1] is None
        and lower_bounds[1:] == upper_bounds[:-1]
    )
    offsets = [0, *(bisect_left(keys, bound) for bound in lower_bounds[1:]), len(keys)]
    assert list(counts) == [end - start for start, end in zip(offsets, offsets[1:])]
    assert all(abs(count - len(keys) / 16) <= len(keys) / 100 + 2 for count in counts)


@pytest.mark.parametrize(
    ("count", "key"),
    [
        (1, "id"),
        (5, "id"),
        (3000, "id * id * id"),
        (3000, f"if(id < 99, id - {2**63 - 1}, {2**63 - 1} - id)"),
    ],
)
def test_ranges_are_balanced_for_few_skewed_and_extreme_keys(spark, count, key):
    keys_df = spark.range(count).selectExpr(f"{key} AS id")
    ranges_df = count_ranges(keys_df, "id", balanced_cuts(keys_df, "id", 16))
    assert_balanced(
        collect_rows(ranges_df), sorted(value for (value,) in keys_df.collect())
    )

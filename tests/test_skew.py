"""Tests that skew-aware operators match their standard equivalents and distribute hot keys across partitions."""

from datetime import datetime, timedelta
from itertools import groupby
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, spark_partition_id

from tablecensus.operators.landed import per_table
from tablecensus.operators.sequences import per_timeline, with_positions
from tablecensus.operators.skew import (
    find_hot_keys,
    per_key,
    spread_join,
    top_per_group,
)
from tablecensus.settings import HOT_SHARE, ROWS_PER_PARTITION, ROWS_PER_TASK
from tests.support import (
    assert_same_rows,
    get_query_plan,
    collect_rows,
    session_settings,
)

ORDER_COLUMNS = ["time", "id"]


@pytest.fixture(scope="module")
def series():
    """Return a sorted list of rows for each key, with many tied timestamps."""
    rng = Random(3)
    rows = [
        (
            key,
            datetime(1969, 12, 31, 20) + timedelta(minutes=15 * rng.randrange(40)),
            row_id,
            rng.choice("aaab"),
        )
        for row_id, key in enumerate(["hot"] * 300 + ["sparse"] * 12 + ["single"])
    ]
    return [list(group) for _, group in groupby(sorted(rows), key=lambda row: row[0])]


@pytest.fixture(scope="module")
def events(spark, series):
    return spark.createDataFrame(
        sum(series, []), "key string, time timestamp_ntz, id int, value string"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_spread_join_matches_standard_join(spark, as_if_huge, how):
    df = spark.range(200).selectExpr(
        "CASE WHEN id < 90 THEN id % 2 WHEN id < 190 THEN id END AS key", "id"
    )
    lookup_df = spark.sql(
        "SELECT * FROM VALUES (0, 'a'), (0, 'b'), (95, 'c'), (NULL, 'd'), (-1, 'e') AS t(key, label)"
    )
    assert_same_rows(
        collect_rows(spread_join(df, lookup_df, ["key"], ["id"], how)),
        collect_rows(df.join(lookup_df, "key", how)),
    )


def test_spread_join_distributes_hot_key_across_partitions(spark, as_if_huge):
    df = spark.range(30_000).selectExpr("if(id < 20000, 0, id) AS key", "id")
    joined_df = spread_join(
        df, df.groupBy("key").agg(F.max("id").alias("last")), ["key"], ["id"]
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        partition_sizes = [
            size
            for _, size in joined_df.groupBy(spark_partition_id())
            .agg(count("last"))
            .collect()
        ]
    assert sum(partition_sizes) == 30_000 and max(partition_sizes) < 30_000 / 4


def test_top_per_group_applies_limit_before_shuffle(events, series, capsys):
    top_df = top_per_group(events, ["key"], ORDER_COLUMNS, 2, "place")
    assert_same_rows(
        collect_rows(top_df),
        [(*row, rank) for rows in series for rank, row in enumerate(rows[:2], start=1)],
    )
    assert "row_number(), 2, Partial" in get_query_plan(top_df, capsys)


def test_per_key_shuffles_non_skewed_keys_once(events, capsys):
    def get_max_value_frequency(df):
        return (
            df.distinct()
            .groupBy("key", "value")
            .count()
            .groupBy("key")
            .agg(F.max("count"))
        )

    assert (
        get_query_plan(per_key(events, ["key"], get_max_value_frequency), capsys).count(
            ") Exchange"
        )
        == 1
    )


@pytest.mark.parametrize("row_count", [3_000, 30_000])
def test_per_key_bounds_partition_size_as_input_grows(spark, row_count):
    df = spark.range(row_count).selectExpr("id div 5 AS key")
    with session_settings(spark, {ROWS_PER_PARTITION: "1000"}):
        partitioned_df = per_key(
            df,
            ["key"],
            lambda subset_df: subset_df.withColumn("task", spark_partition_id()),
        )
        partition_sizes = [
            size for _, size in partitioned_df.groupBy("task").count().collect()
        ]
    assert sum(partition_sizes) == row_count and max(partition_sizes) < 1500


def test_per_key_keeps_hot_key_distributed(spark):
    df = spark.range(0, 90_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "id"
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        partitioned_df = per_key(
            df,
            ["key"],
            lambda subset_df: subset_df.distinct().withColumn(
                "task", spark_partition_id()
            ),
        )
        partition_sizes = [
            size for _, size in partitioned_df.groupBy("task").count().collect()
        ]
    assert sum(partition_sizes) == 90_000 and max(partition_sizes) < 90_000 / 6


@pytest.mark.parametrize(
    ("row_id", "table", "different"),
    [
        ("id", "0", 30_000),
        ("id", "id % 16", 30_000),
        ("if(id < 10000, 0, id)", "0", 20_001),
    ],
    ids=["one large table", "many large tables", "one row repeated very often"],
)
def test_per_table_bounds_partition_size_regardless_of_table_size(
    spark, row_id, table, different
):
    df = spark.range(30_000).selectExpr(
        f"{row_id} AS row_id", "'db' AS database_name", f"{table} AS table_name"
    )
    with session_settings(spark, {ROWS_PER_PARTITION: "1000", ROWS_PER_TASK: "500"}):
        partitioned_df = per_table(
            df, lambda subset_df: subset_df.withColumn("task", spark_partition_id())
        )
        partition_stats = collect_rows(
            partitioned_df.groupBy("task").agg(count("*"), count_distinct("row_id"))
        )
    assert (
        sum(id_count for _, _, id_count in partition_stats) == different
        and max(size for _, size, _ in partition_stats) < 1500
    )


@pytest.fixture(
    params=[1000, 100, 0], ids=["no key is hot", "one key is hot", "all keys are hot"]
)
def follow(request, spark, events):
    """Provide a function that runs `per_timeline` on the events, with hot keys spanning several range partitions."""
    settings = {
        ROWS_PER_TASK: str(request.param),
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, settings | {HOT_SHARE: "0"}):
        yield lambda transform: per_timeline(events, ["key"], ORDER_COLUMNS, transform)


def test_walk_adds_row_number_lag_and_lead(follow, series):
    result_df = follow(
        lambda df, timeline: timeline.walk(df, before=["id"], after=["id"])
    )
    padded_ids = [[None, *(row[2] for row in rows), None] for rows in series]
    expected = [
        (row_number, *triple)
        for ids in padded_ids
        for row_number, triple in enumerate(zip(ids, ids[1:], ids[2:]), start=1)
    ]
    assert_same_rows(
        collect_rows(result_df.select("row_no", "previous.id", "id", "next.id")),
        expected,
    )


def test_stretches_groups_consecutive_equal_values(follow, series):
    expected = []
    for rows in series:
        runs = [list(run) for _, run in groupby(rows, key=lambda row: row[3])]
        for run, next_run in zip(runs, [*runs[1:], None]):
            expected.append(
                (*run[0], run[-1][1], len(run), next_run and next_run[0][1])
            )
    assert_same_rows(
        collect_rows(follow(lambda df, timeline: timeline.stretches(df, ["value"]))),
        expected,
    )


def test_positions_are_contiguous_across_range_partitions(spark, events, series):
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        indexed_df, row_count = with_positions(events, ["key", *ORDER_COLUMNS])
    assert len(indexed_df.inputFiles()) > 1 and row_count == 313
    assert_same_rows(
        collect_rows(indexed_df.select("position", "id")),
        list(enumerate(row[2] for row in sum(series, []))),
    )


def test_hot_key_threshold_scales_with_data_size(spark):
    key_counts_df = spark.range(30_000).selectExpr(
        "id AS key", "if(id = 0, 15000000000, 1000000) AS count"
    )
    assert collect_rows(find_hot_keys(key_counts_df).select("key", "salts")) == [(0, 6)]

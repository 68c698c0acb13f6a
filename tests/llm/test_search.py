"""Tests for top-k search, compared with a brute-force reference that sorts all scores."""

import random

import pytest
from pyspark.sql.functions import col

from tablecensus.llm import search
from tablecensus.llm.frames import TEXT_BYTES_PER_TASK
from tablecensus.llm.jobs import top_k_search
from tablecensus.llm.search import quantise, top_inner_products
from tests.llm.corpus import with_clashing_columns
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    collect_rows,
    session_settings,
    get_sql_path,
)


def reference_top_inner_products(rows, k):
    rows = [
        (vec_id, vector)
        for vec_id, vector in rows
        if None not in (vec_id, vector, *(vector or []))
    ]
    for query_id, query in rows:
        products = [
            (sum(x * y for x, y in zip(query, other)), vec_id)
            for vec_id, other in rows
            if vec_id != query_id
        ]
        ranked = sorted(
            (-max(min(product, 2**63 - 1), 1 - 2**63), vec_id)
            for product, vec_id in products
        )
        yield from (
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked[:k], start=1)
        )


def assert_search_matches_reference(spark, rows, k, number="long"):
    vectors_df = with_clashing_columns(
        spark.createDataFrame(rows, f"vec_id long, vector array<{number}>")
    )
    assert_same_rows(
        collect_rows(top_inner_products(vectors_df, vectors_df, k)),
        [*reference_top_inner_products(rows, k)],
    )


def test_deep_merge_tree_handles_ties_and_edge_cases(spark, any_scale, monkeypatch):
    monkeypatch.setattr(search, "MERGE_FAN_IN", 2)
    monkeypatch.setattr(search, "TILE_CELLS", 5000)
    rng = random.Random(1)
    rows = [
        (vec_id, [rng.randint(-2, 2) for _ in range(4)]) for vec_id in range(-250, 250)
    ]
    rows += [
        (300, None),
        (301, [1, None]),
        (302, []),
        (303, [3]),
        (304, [1] * 9),
        (None, [9] * 4),
        rows[7],
        rows[7],
    ]
    assert_search_matches_reference(spark, rows, k=5)


def test_handles_multi_batch_shard_and_vector_exceeding_block_size(spark):
    rng = random.Random(2)
    rows = [
        (vec_id, [rng.randint(-1, 1) for _ in range(3)])
        for vec_id in rng.sample(range(-150, 150), 300)
    ]
    with session_settings(
        spark,
        {
            TEXT_BYTES_PER_TASK: "40000",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "3",
        },
    ):
        assert_search_matches_reference(
            spark, [*rows, (200, [1] * 9000), (201, [2] * 8000)], k=5
        )


def test_rejects_zero_k(spark):
    with pytest.raises(ValueError, match="one candidate or more"):
        assert_search_matches_reference(spark, [(1, [1])], k=0)


def test_preserves_large_integer_precision_and_allows_fewer_than_k_results(spark):
    rows = [(1, [2**30 + 1, 1]), (2, [2**30 + 1, 2]), (3, [2**30 + 1, 3])]
    rows += [(4, [2**62, 0]), (5, [-(2**63), 0]), (6, [1])]
    assert_search_matches_reference(spark, rows, k=9)


def test_supports_double_vectors(spark):
    assert_search_matches_reference(
        spark,
        [(1, [0.5, 1.0]), (2, [0.25, -3.0]), (3, [1.5, 0.125])],
        k=1,
        number="double",
    )


def test_quantise_rounds_down_and_maps_non_finite_values_to_null(spark):
    values = [0.999, -0.001, float("nan"), float("-inf"), None, 3e38]
    vectors_df = spark.createDataFrame([(values,)], "vector array<float>")
    assert vectors_df.select(quantise(col("vector"), 256)).first()[0] == [
        255,
        -1,
        None,
        None,
        None,
        2**63 - 1,
    ]


def test_job_matches_reference_sql(spark, medium_dir):
    assert assert_matches_sql(
        top_k_search(spark, medium_dir), medium_dir, get_sql_path(top_k_search)
    )


def test_returns_no_results_for_empty_input_or_single_vector(spark, empty_dir):
    assert top_k_search(spark, empty_dir).collect() == []
    assert_search_matches_reference(spark, [(1, [1])], k=5)

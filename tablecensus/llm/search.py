"""Exact maximum inner product search (MIPS).

Candidates are materialized once into balanced shards, and queries are broadcast one size-limited block at a time. Each
task multiplies the block by its shard in tiles and keeps the top k per query; these lists are then tree-merged.
Vectors are not reshuffled for each block, and shuffle files hold only one block's results at a time.
"""

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    col,
    collect_list,
    expr,
    flatten,
    floor,
    forall,
    isnotnull,
    posexplode,
    sort_array,
    spark_partition_id,
    struct,
    transform,
    when,
    zip_with,
)
from pyspark.sql.types import IntegralType

from tablecensus.llm.frames import (
    releasing_shuffles,
    materialize,
    task_bytes,
    estimate_num_tasks,
)
from tablecensus.operators.sequences import with_positions
from tablecensus.sources.storage import empty_frame, scratch_folder

TILE_CELLS = 1 << 21
MERGE_FAN_IN = 32

INT64_LIMITS = np.iinfo(np.int64)


class QueryBlock(NamedTuple):
    """A batch of queries, each with a sequence number to distinguish duplicates, an ID and a row in ``vectors``."""

    numbers: np.ndarray
    ids: np.ndarray
    vectors: np.ndarray


def quantise(vector: Column, scale: int) -> Column:
    """Quantise each component to floor(scale * x), clamped to the long range. Non-finite components become null."""

    def quantise_component(component: Column) -> Column:
        value = component.cast("double")
        return when(F.abs(value) < math.inf, floor(value * scale))

    return transform(vector, quantise_component)


def _filter_valid_vectors(vectors: DataFrame, number: str) -> DataFrame:
    all_finite = forall(
        "vector", lambda component: F.abs(component.cast("double")) < math.inf
    )
    typed_vectors = vectors.select(
        col("vec_id").cast("long"), col("vector").cast(f"array<{number}>")
    )
    return typed_vectors.filter(isnotnull("vec_id") & all_finite)


def _to_padded_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Stack vectors into a matrix, truncating or zero-padding each to ``width`` components."""
    truncated = pc.list_slice(vectors, 0, width)
    values = pc.list_flatten(truncated).to_numpy()
    matrix = np.zeros((len(truncated), width), values.dtype)
    matrix[np.arange(width) < pc.list_value_length(truncated).to_numpy()[:, None]] = (
        values
    )
    return matrix


def _exceeds_double_precision(vectors: np.ndarray) -> np.ndarray:
    """Return the indices of integer vectors whose inner products may exceed a double's 53 bits of precision."""
    limit = math.isqrt(2**53 // vectors.shape[1])
    return np.flatnonzero(
        (vectors.max(axis=1) > limit) | (vectors.min(axis=1) < -limit)
    )


def _exact_inner_products(queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    return np.clip(
        queries.astype(object) @ candidates.astype(object).T,
        -INT64_LIMITS.max,
        INT64_LIMITS.max,
    )


def _top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the column indices of each row's top ``k`` scores without sorting, breaking ties by lowest index."""
    kth_score = np.partition(scores, -k, axis=1)[:, [-k]]
    selected = scores >= kth_score
    tied_rows = np.flatnonzero(selected.sum(axis=1) > k)
    is_above = scores[tied_rows] > kth_score[tied_rows]
    is_tied = scores[tied_rows] == kth_score[tied_rows]
    selected[tied_rows] = is_above | (
        is_tied & (is_tied.cumsum(axis=1) <= k - is_above.sum(axis=1, keepdims=True))
    )
    return np.nonzero(selected)[1].reshape(-1, k)


def _score_tiles(
    queries: np.ndarray, candidates: np.ndarray, tile_rows: int
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield scores for ``tile_rows`` queries at a time. Integers are multiplied as doubles wherever that is exact."""
    is_integral = candidates.dtype.kind == "i"
    candidates_f64 = candidates.astype(np.float64)
    large_candidates = _exceeds_double_precision(candidates) if is_integral else []
    candidates_f64[large_candidates] = 0
    for start in range(0, len(queries), tile_rows):
        tile = queries[start : start + tile_rows]
        tile_f64 = tile.astype(np.float64)
        large_queries = _exceeds_double_precision(tile) if is_integral else []
        tile_f64[large_queries] = 0
        scores = (tile_f64 @ candidates_f64.T).astype(candidates.dtype, copy=False)
        if len(large_candidates):
            scores[:, large_candidates] = _exact_inner_products(
                tile, candidates[large_candidates]
            )
        if len(large_queries):
            scores[large_queries] = _exact_inner_products(
                tile[large_queries], candidates
            )
        yield slice(start, start + tile_rows), (
            scores if is_integral else np.nan_to_num(scores, copy=False)
        )


def _iter_query_blocks(queries: DataFrame, k: int) -> Iterator[QueryBlock]:
    """Yield queries, longest first, in blocks sized to fit ``task_bytes`` with their results (at least one query)."""
    ranked, num_queries = with_positions(
        queries.withColumn("brevity", -F.size("vector")),
        ["brevity", "vec_id", "origin"],
    )
    end = 0
    while end < num_queries:
        remaining = ranked.filter(col("position") >= end)
        width = max(remaining.agg(F.max(F.size("vector"))).first()[0], 1)
        end += max(task_bytes(queries.sparkSession) // (8 * (width + 2 * k + 2)), 1)
        rows = (
            remaining.filter(col("position") < end)
            .select("position", "vec_id", "vector")
            .toArrow()
        )
        yield QueryBlock(
            rows["position"].to_numpy(),
            rows["vec_id"].to_numpy(),
            _to_padded_matrix(rows["vector"], width),
        )


def _iter_candidate_batches(
    batches: Iterator[pa.RecordBatch], max_width: int, size: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield sorted candidate IDs and their vector matrix in batches of roughly ``size`` bytes."""
    for batch in batches:
        width = min(
            pc.max(pc.list_value_length(batch["vector"])).as_py() or 1, max_width
        )
        batch_rows = max(size // (8 * width), 1)
        for start in range(0, len(batch), batch_rows):
            rows = batch[start : start + batch_rows].sort_by("vec_id")
            yield rows["vec_id"].to_numpy(), _to_padded_matrix(rows["vector"], width)


def _search_shard(
    shared: Broadcast, k: int, size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the ``scores`` and ``vec_ids`` of each query's top ``k`` candidates in the shard, lowest score first.

    A query's own ID gets the minimum score and pads the result when there are fewer than ``k`` candidates.
    """
    query_numbers, query_ids, query_vectors = shared.value
    min_score = INT64_LIMITS.min if query_vectors.dtype.kind == "i" else -np.inf
    best_scores = np.full((len(query_vectors), k), min_score)
    best_ids = np.repeat(query_ids[:, None], k, axis=1)
    for ids, candidates in _iter_candidate_batches(
        batches, query_vectors.shape[1], size
    ):
        for rows, scores in _score_tiles(
            query_vectors[:, : candidates.shape[1]],
            candidates,
            max(TILE_CELLS // len(ids), 1),
        ):
            scores[query_ids[rows, None] == ids] = min_score
            rows_to_update = np.flatnonzero(scores.max(axis=1) >= best_scores[rows, 0])
            columns = _top_k_indices(scores[rows_to_update], min(k, len(ids)))
            query_indices = rows.start + rows_to_update
            merged_scores = np.hstack(
                [best_scores[query_indices], scores[rows_to_update[:, None], columns]]
            )
            merged_ids = np.hstack([best_ids[query_indices], ids[columns]])
            top_indices = np.lexsort((~merged_ids, merged_scores))[:, -k:]
            best_scores[query_indices], best_ids[query_indices] = (
                np.take_along_axis(merged, top_indices, 1)
                for merged in (merged_scores, merged_ids)
            )
    offsets = np.arange(len(query_vectors) + 1, dtype=np.int32) * k
    scores, vec_ids = (
        pa.ListArray.from_arrays(offsets, best.ravel())
        for best in (best_scores, best_ids)
    )
    yield pa.record_batch(
        {
            "query_no": query_numbers,
            "query_id": query_ids,
            "scores": scores,
            "vec_ids": vec_ids,
        }
    )


def _merged(shard_results: DataFrame, num_shards: int, k: int) -> DataFrame:
    """Tree-merge each query's per-shard top-k lists, ``MERGE_FAN_IN`` at a time, into a single ranking."""
    # Invert the ID's bits so that a single descending sort breaks score ties by smallest ID.
    hits = zip_with(
        "scores",
        "vec_ids",
        lambda score, id_: struct(
            score.alias("score"), bitwise_not(id_).alias("inverse_id")
        ),
    )
    non_self_hits = F.filter(
        hits, lambda hit: bitwise_not(hit.inverse_id) != col("query_id")
    )
    hit_lists = shard_results.select(
        "query_no",
        "query_id",
        "shard",
        sort_array(non_self_hits, asc=False).alias("hits"),
    )
    top_hits = F.slice(sort_array(flatten(collect_list("hits")), asc=False), 1, k)
    while num_shards > 1:
        parent_shard = expr(f"shard div {MERGE_FAN_IN}").alias("shard")
        hit_lists = hit_lists.groupBy("query_no", "query_id", parent_shard).agg(
            top_hits.alias("hits")
        )
        num_shards = -(-num_shards // MERGE_FAN_IN)
    return hit_lists.select(
        "query_id", posexplode("hits").alias("place", "hit")
    ).select(
        "query_id",
        (col("place") + 1).alias("rank"),
        bitwise_not("hit.inverse_id").alias("vec_id"),
        "hit.score",
    )


def top_inner_products(queries: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    """Return up to ``k`` top candidates per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and ``vector`` columns; other columns are ignored. Candidates with the query's own ID
    are excluded, and ties are broken by smallest ID. If both inputs hold integers, scores are exact longs clamped to
    +/-(2**63 - 1). Otherwise they are doubles.

    Rows with a null ID, a null vector, or a null or non-finite component are skipped. Shorter vectors are
    zero-padded. Duplicate queries each get their own results, and duplicate candidates are ranked separately. If
    either input is empty, no rows are returned.
    """
    if k < 1:
        raise ValueError("A search must ask for one candidate or more")
    spark = queries.sparkSession
    inputs = (queries, candidates)
    is_integral = all(
        isinstance(df.schema["vector"].dataType.elementType, IntegralType)
        for df in inputs
    )
    element_type = "long" if is_integral else "double"
    num_shards = max(
        estimate_num_tasks(
            spark, candidates.agg(F.sum(8 * (F.size("vector") + 2))).first()[0] or 0
        ),
        2,
    )
    queries, candidates = (
        _filter_valid_vectors(df, element_type).withColumn(
            "origin", spark_partition_id()
        )
        for df in inputs
    )
    candidates = materialize(
        candidates.repartition(num_shards, "vec_id", "origin").drop("origin")
    )

    shard_result_schema = f"query_no long, query_id long, scores array<{element_type}>, vec_ids array<long>"
    scratch_dir = scratch_folder(spark)
    output_paths = []
    for block in _iter_query_blocks(queries, k):
        # Broadcast a plain tuple so executors can unpickle it without this package installed.
        block_bc = spark.sparkContext.broadcast(tuple(block))
        shard_results = candidates.mapInArrow(
            partial(_search_shard, block_bc, k, task_bytes(spark)), shard_result_schema
        )
        output_paths.append(f"{scratch_dir}/{len(output_paths)}")
        with releasing_shuffles(spark):
            _merged(
                shard_results.withColumn("shard", spark_partition_id() % num_shards),
                num_shards,
                k,
            ).write.parquet(output_paths[-1])
        block_bc.destroy()
    schema = f"query_id long, rank int, vec_id long, score {element_type}"
    return (
        spark.read.schema(schema).parquet(*output_paths)
        if output_paths
        else empty_frame(spark, schema)
    )

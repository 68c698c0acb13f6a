"""k-means for sparse vectors and many clusters: k-means|| initialization followed by Lloyd's algorithm.

Produces the same clusters as MLlib's KMeans for a given seed, without the cost of comparing candidates in every
dimension. Centres are stored as a matrix with one row per dimension, so a sparse vector-matrix product compares a
vector with all centres at once. Only the centres and a few candidates per centre are collected to the driver.
"""

import json
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    monotonically_increasing_id,
    rand,
    spark_partition_id,
    unwrap_udt,
    when,
)

from tablecensus.sources.storage import materialize

# Number of k-means|| sampling rounds, and the approximate number of candidates sampled per cluster in each round.
INIT_ROUNDS = 2
OVERSAMPLING = 2
MAX_CANDIDATE_ITERATIONS = 30

# Convergence threshold: iteration stops when no centre moves further than this.
TOLERANCE = 1e-4
# Differences in squared distance below this may be floating-point rounding error.
ROUNDING_EPSILON = 1e-12

# Approximate number of matrix elements read per chunk of vectors, sized to stay in the CPU cache.
CELLS_PER_CHUNK = 1 << 16

SPARSE_FIELDS = ["indices", "values"]
PARTIAL_SUMS = "cluster long, size long, dimensions array<int>, sums array<double>"

Vector = tuple[Sequence[int], Sequence[float]]


def _unpack_sparse_vector(vector_col: str) -> list[Column]:
    return [unwrap_udt(vector_col)[name].alias(name) for name in SPARSE_FIELDS]


def _to_dense_matrix(vectors: Sequence[Vector], num_features: int) -> np.ndarray:
    """Return a dense matrix with one row per vector, in column-major order so it can be broadcast without a copy."""
    matrix = np.zeros((num_features, len(vectors))).T
    for row, (indices, values) in zip(matrix, vectors):
        row[list(indices)] = values
    return matrix


def _broadcast_centres(spark: SparkSession, centres: np.ndarray) -> Broadcast:
    """Broadcast the transposed centre matrix and the centres' squared norms."""
    norms = np.sqrt([np.square(centre).cumsum()[-1] for centre in centres])
    return spark.sparkContext.broadcast((np.ascontiguousarray(centres.T), norms**2))


def _make_nearest_centre_search(
    bc_centres: Broadcast,
) -> Callable[[pa.Array, pa.Array], pa.Array]:
    """Build an exact nearest-centre search that returns the index (``cluster``) and squared distance (``cost``).

    Sums are accumulated in dimension order, so rounding breaks ties between centres the same way on every CPU.
    """

    def find_nearest(indices: pa.Array, values: pa.Array) -> pa.Array:
        matrix, centre_sq_norms = bc_centres.value
        lengths = indices.value_lengths().to_numpy()
        dimensions = indices.flatten().to_numpy()
        weights = values.flatten().to_numpy()
        starts = np.cumsum(lengths) - lengths
        labels = np.empty(len(lengths), np.int32)
        costs = np.empty(len(lengths))
        for length in np.unique(lengths).tolist():
            row_indices = np.flatnonzero(lengths == length)
            positions = starts[row_indices, None] + np.arange(length)
            row_dimensions = dimensions[positions]
            row_weights = weights[positions][:, :, None]
            point_sq_norms = (
                np.sqrt(np.square(row_weights).cumsum(axis=1)[:, -1:].sum(axis=1)) ** 2
            )
            chunk_size = max(
                CELLS_PER_CHUNK // (max(length, 1) * len(centre_sq_norms)), 1
            )
            for chunk_start in range(0, len(row_indices), chunk_size):
                chunk = slice(chunk_start, chunk_start + chunk_size)
                terms = matrix[row_dimensions[chunk]]
                terms *= row_weights[chunk]
                distances = (
                    centre_sq_norms + point_sq_norms[chunk] - 2 * terms.sum(axis=1)
                )
                labels[row_indices[chunk]], costs[row_indices[chunk]] = (
                    distances.argmin(axis=1),
                    distances.min(axis=1),
                )
        return pa.StructArray.from_arrays(
            [labels, np.maximum(costs, 0)], ["cluster", "cost"]
        )

    return find_nearest


def _assign_cluster(
    spark: SparkSession, centres: np.ndarray, sparse_cols: Sequence[Column | str]
) -> Column:
    return arrow_udf(
        _make_nearest_centre_search(_broadcast_centres(spark, centres)),
        "cluster int, cost double",
    )(*sparse_cols)


def _uniform_random(seed: int, num_partitions: int) -> Column:
    """Return a uniform random column seeded with ``seed ^ n`` in partition n, offsetting the n that ``rand`` adds."""
    ids_by_seed = defaultdict(list)
    for partition_id in range(num_partitions):
        ids_by_seed[(seed ^ partition_id) - partition_id].append(partition_id)
    return coalesce(
        *(
            when(spark_partition_id().isin(ids), rand(base))
            for base, ids in ids_by_seed.items()
        )
    )


def _sample_candidates(
    points: DataFrame, first_centre: Vector, num_features: int, k: int
) -> list[Vector]:
    """Sample distinct points with probability proportional to their squared distance from earlier candidates."""
    candidates = [first_centre]
    for step in range(INIT_ROUNDS):
        cost = _assign_cluster(
            points.sparkSession,
            _to_dense_matrix(candidates, num_features),
            SPARSE_FIELDS,
        )["cost"]
        with_cost = materialize(points.withColumn("cost", cost))
        [total_cost] = with_cost.agg(F.sum("cost")).first()
        sampled = with_cost.filter(
            col("lots")[step] * total_cost < col("cost") * OVERSAMPLING * k
        )
        candidates += [
            row[1:]
            for row in sorted(sampled.select("position", *SPARSE_FIELDS).collect())
        ]
    return list(
        dict.fromkeys((tuple(indices), tuple(values)) for indices, values in candidates)
    )


def _cluster_candidates(
    spark: SparkSession, candidates: np.ndarray, weights: np.ndarray, k: int
) -> np.ndarray:
    """Reduce the candidates to ``k`` centres on the driver, using weighted k-means++ and Lloyd iterations."""
    rng = spark._jvm.java.util.Random(0)
    row_indices, dimensions = np.nonzero(candidates)
    values = candidates[row_indices, dimensions]
    nonzero_dims = [np.flatnonzero(candidate) for candidate in candidates]
    sq_norms = np.bincount(row_indices, values**2, len(candidates))
    active_dims = np.unique(dimensions)

    centre_indices = []
    sampling_weights = weights
    costs = np.inf
    for _ in range(k):
        cumulative_weights = np.cumsum(sampling_weights)
        index = np.searchsorted(
            cumulative_weights, rng.nextDouble() * cumulative_weights[-1]
        )
        dot_products = np.bincount(
            row_indices, values * candidates[index, dimensions], len(candidates)
        )
        costs = np.minimum(
            costs, np.maximum(sq_norms + sq_norms[index] - 2 * dot_products, 0)
        )
        centre_indices.append(index)
        sampling_weights = weights * costs

    def assign_labels(centres: np.ndarray) -> Iterator[int]:
        matrix = np.ascontiguousarray(centres.T)
        centre_sq_norms = np.square(centres).sum(axis=1)
        for candidate, dims in zip(candidates, nonzero_dims):
            distances = centre_sq_norms - 2 * candidate[dims] @ matrix[dims]
            closest = np.flatnonzero(distances <= distances.min() + ROUNDING_EPSILON)
            deltas = centres[np.ix_(closest, active_dims)] - candidate[active_dims]
            yield closest[np.square(deltas).cumsum(axis=1)[:, -1].argmin()]

    centres, labels = candidates[centre_indices], None
    for _ in range(MAX_CANDIDATE_ITERATIONS):
        previous_labels = labels
        labels = np.fromiter(assign_labels(centres), int)
        centres = np.zeros_like(centres)
        np.add.at(
            centres, (labels[row_indices], dimensions), weights[row_indices] * values
        )
        for centre, size in zip(centres, np.bincount(labels, weights, k)):
            centre[:] = (
                centre * (1 / size)
                if size
                else candidates[rng.nextInt(len(candidates))]
            )
        if np.array_equal(previous_labels, labels):
            break
    return centres


def _init_centres(
    points: DataFrame, first_centre: Vector, num_features: int, k: int
) -> np.ndarray:
    """Initialize the centres with k-means||, weighting each candidate by the number of points nearest to it."""
    spark = points.sparkSession
    candidates = _to_dense_matrix(
        _sample_candidates(points, first_centre, num_features, k), num_features
    )
    if len(candidates) <= k:
        return candidates
    weights = np.zeros(len(candidates))
    nearest = _assign_cluster(spark, candidates, SPARSE_FIELDS)["cluster"]
    for index, size in (
        points.select(nearest.alias("candidate")).groupBy("candidate").count().collect()
    ):
        weights[index] = size
    return _cluster_candidates(spark, candidates, weights, k)


def _update_centres(points: DataFrame, centres: np.ndarray) -> np.ndarray:
    """Recompute each centre as the mean of its assigned points. Centres of empty clusters are unchanged."""
    bc_centres = _broadcast_centres(points.sparkSession, centres)
    num_features = centres.shape[1]
    find_nearest = _make_nearest_centre_search(bc_centres)

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indices, values = batch.columns
            labels = (
                find_nearest(indices, values)
                .field("cluster")
                .to_numpy()
                .astype(np.int64)
            )
            clusters, sizes = np.unique(labels, return_counts=True)
            keys = (
                np.repeat(labels * num_features, indices.value_lengths().to_numpy())
                + indices.flatten().to_numpy()
            )
            unique_keys, inverse = np.unique(keys, return_inverse=True)
            offsets = np.append(
                np.searchsorted(unique_keys, clusters * num_features), len(unique_keys)
            ).astype(np.int32)
            dimensions = pa.ListArray.from_arrays(
                offsets, (unique_keys % num_features).astype(np.int32)
            )
            sums = pa.ListArray.from_arrays(
                offsets, np.bincount(inverse, values.flatten().to_numpy()).astype(float)
            )
            yield pa.record_batch(
                {
                    "cluster": clusters,
                    "size": sizes,
                    "dimensions": dimensions,
                    "sums": sums,
                }
            )

    def compute_mean(partials: pa.Table) -> pa.Table:
        dimensions, sums = (
            partials[name].combine_chunks().flatten().to_numpy()
            for name in ("dimensions", "sums")
        )
        centre = np.bincount(dimensions, sums, num_features) * (
            1 / partials["size"].to_numpy().sum()
        )
        return pa.table(
            {"cluster": partials["cluster"][:1], "centre": [centre.tobytes()]}
        )

    partials = points.select(SPARSE_FIELDS).mapInArrow(
        compute_partial_sums, PARTIAL_SUMS
    )
    means = centres.copy()
    for cluster, centre in (
        partials.groupBy("cluster")
        .applyInArrow(compute_mean, "cluster long, centre binary")
        .collect()
    ):
        means[cluster] = np.frombuffer(centre)
    bc_centres.destroy()
    return means


def fit_centres(
    df: DataFrame, vector_col: str, num_features: int, k: int, seed: int, max_iter: int
) -> np.ndarray:
    """Fit up to ``k`` centres to a column of sparse vectors, running at most ``max_iter`` iterations.

    Initialization depends on the physical layout of the input, so its partitioning and row order must be deterministic.
    """
    points = df.select(_unpack_sparse_vector(vector_col))
    # Seed the sampling as MLlib does, so that the same seed produces the same clusters in both.
    seed = df.sparkSession._jvm.org.apache.spark.util.random.XORShiftRandom(
        seed
    ).nextInt()
    java_rdd = points._jdf.javaRDD()
    first_centre = json.loads(java_rdd.takeSample(False, 1, seed)[0].json())
    draws = array(
        *(
            _uniform_random(seed ^ (step << 16), java_rdd.getNumPartitions())
            for step in range(INIT_ROUNDS)
        )
    )
    points = materialize(
        points.withColumns({"position": monotonically_increasing_id(), "lots": draws})
    )
    centres = _init_centres(
        points, (first_centre["indices"], first_centre["values"]), num_features, k
    )
    for _ in range(max_iter):
        previous_centres = centres
        centres = _update_centres(points, centres)
        if np.linalg.norm(centres - previous_centres, axis=1).max() <= TOLERANCE:
            break
    return centres


def nearest_centre(spark: SparkSession, centres: np.ndarray, vector_col: str) -> Column:
    """Return the zero-based index of the centre nearest to each sparse vector."""
    return _assign_cluster(spark, centres, _unpack_sparse_vector(vector_col))["cluster"]

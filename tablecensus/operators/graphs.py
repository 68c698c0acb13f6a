"""Iterative graph operators.

Each runs to convergence and traverses long chains in a logarithmic number of iterations. The latest iteration
is checkpointed to shared storage, so a lost executor costs one iteration and query plans stay short.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    coalesce,
    col,
    expr,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    log2,
    struct,
    when,
)

from tablecensus.operators.skew import shuffled_join, spread_join
from tablecensus.sources.storage import IterationCheckpoint, scratch_folder

# Extensions allowed per known path in one iteration of the path search before it falls back to single edges.
EXTENSIONS_PER_PATH = 8


def follow_chains(nodes: DataFrame) -> DataFrame:
    """Follow ``successor`` pointers from every ``node`` to the end of its chain. Chains must be acyclic.

    In the result, ``distance`` is summed along the chain and ``end`` comes from the last node. Other columns
    are preserved. Uses pointer jumping, so each iteration halves the remaining chain length.
    """
    checkpoint = IterationCheckpoint()
    while True:
        nodes = checkpoint.advance(nodes)
        unresolved = nodes.filter(isnotnull("successor"))
        count = unresolved.count()
        if not count:
            return nodes
        lookup = nodes.select(
            col("node").alias("successor"),
            struct("successor", "distance", "end").alias("ahead"),
        )
        joined = spread_join(
            unresolved, lookup, ["successor"], spread_by=["node"], row_count=count
        )
        updates = {
            "successor": col("ahead.successor"),
            "distance": col("distance") + col("ahead.distance"),
            "end": col("ahead.end"),
        }
        nodes = nodes.filter(isnull("successor")).unionByName(
            joined.withColumns(updates).drop("ahead")
        )


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def connected_components(links: DataFrame) -> DataFrame:
    """Label each node with the minimum node of its component. ``links`` has columns ``left`` and ``right``.

    Returns ``node`` and ``component`` for all linked nodes except each component's minimum. This is the
    alternating large-star and small-star algorithm of Kiveris et al., "Connected Components in MapReduce and
    Beyond" (2014), which converges when every component is a star.
    """
    endpoints = greatest("left", "right").alias("high"), least("left", "right").alias(
        "low"
    )
    edges = links.filter(col("left") != col("right")).select(
        *endpoints, lit(True).alias("moved")
    )
    checkpoint = IterationCheckpoint()
    while True:
        edges = checkpoint.advance(
            edges.groupBy("high", "low").agg(bool_or("moved").alias("moved"))
        )
        count, changed = edges.agg(F.count("*"), bool_or("moved")).first()
        if not changed:
            return edges.select(
                col("high").alias("node"), col("low").alias("component")
            )

        neighbours = _min_neighbours(edges).select(col("high").alias("low"), "lowest")
        large_star = spread_join(
            edges, neighbours, ["low"], spread_by=["high"], how="left", row_count=count
        ).select(
            "high",
            coalesce("lowest", "low").alias("low"),
            isnotnull("lowest").alias("moved"),
        )
        degrees = edges.groupBy("high").count()
        is_lowest = col("low") == col("lowest")
        stars = spread_join(
            large_star,
            _min_neighbours(large_star),
            ["high"],
            ["low"],
            sizes=degrees,
            row_count=count,
        )
        edges = stars.select(
            when(is_lowest, col("high")).otherwise(col("low")).alias("high"),
            col("lowest").alias("low"),
            (col("moved") | ~is_lowest).alias("moved"),
        )


def _max_stride_within_budget(
    frontier: DataFrame, suffixes: DataFrame, join_keys: list[str]
) -> int:
    """Return the largest power of two such that extending by paths up to that length stays within the budget."""
    power = ceil(log2("more_hops")).alias("power")
    suffix_counts = suffixes.groupBy(*join_keys, power).agg(
        F.count("*").alias("choices")
    )
    joined = shuffled_join(
        suffix_counts, frontier.groupBy(join_keys).count(), join_keys, "left"
    ).fillna(0, "count")
    levels = sorted(
        joined.groupBy("power")
        .agg(F.sum("choices"), expr("sum(count * choices)"))
        .collect()
    )
    stride = 1
    budget = EXTENSIONS_PER_PATH * sum(path_count for _, path_count, _ in levels)
    for exponent, _, cost in levels:
        budget -= cost
        if budget < 0:
            break
        stride = 2**exponent
    return stride


def _appended(rows: DataFrame, table: str) -> DataFrame:
    """Append the rows to a scratch table and return its full contents."""
    rows.write.parquet(table, mode="append")
    return rows.sparkSession.read.schema(rows.schema).parquet(table)


def shortest_paths(links: DataFrame, graph_col: str) -> DataFrame:
    """Compute all-pairs shortest paths over directed ``links``, separately for each value of ``graph_col``.

    ``hops`` is the path length, and ``first_step`` is the minimum next hop among the shortest paths. Each
    iteration extends the longest known paths with other known paths, which doubles the depth along chains.
    Around high-degree nodes, extensions are kept short to limit join fan-out. Each path is written once.
    """
    join_keys = [graph_col, "via"]
    new_paths = links.select(
        graph_col,
        "source",
        "target",
        lit(1).alias("hops"),
        col("target").alias("first_step"),
    )
    path_key = [graph_col, "source", "target"]
    scratch_dir = scratch_folder(links.sparkSession)
    depth = 1
    while True:
        paths = _appended(new_paths, scratch_dir)
        frontier = paths.filter(col("hops") == depth).withColumnRenamed("target", "via")
        count = frontier.count()
        if not count:
            return paths
        suffixes = paths.select(
            graph_col,
            col("source").alias("via"),
            "target",
            col("hops").alias("more_hops"),
        )
        stride = (
            min(depth, _max_stride_within_budget(frontier, suffixes, join_keys))
            if depth > 1
            else 1
        )
        within_stride = suffixes.filter(col("more_hops") <= stride)
        extended = (
            spread_join(
                frontier,
                within_stride,
                join_keys,
                ["source"],
                row_count=count,
                may_broadcast=False,
            )
            .filter(col("source") != col("target"))
            .withColumn("hops", col("hops") + col("more_hops"))
        )
        shortest = extended.groupBy(path_key).agg(
            F.min(struct("hops", "first_step")).alias("best")
        )
        new_paths = shuffled_join(shortest, paths, path_key, "left_anti").select(
            *path_key, "best.*"
        )
        depth += stride

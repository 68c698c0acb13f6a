"""Table centrality within each database, computed as PageRank over the links between tables.

Most databases are small enough to run all iterations on a single array, with no shuffle between iterations.
Larger databases are scored with joins. Both strategies produce the same scores.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_position,
    array_prepend,
    array_repeat,
    arrays_zip,
    col,
    collect_list,
    element_at,
    explode,
    expr,
    first,
    inline,
    isnotnull,
    lit,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from tablecensus.model import DATABASE_KEY, TABLE
from tablecensus.operators.links import table_links
from tablecensus.operators.skew import spread_join, with_group_totals
from tablecensus.settings import rows_per_task
from tablecensus.sources.storage import IterationCheckpoint, materialize

# Fraction of a table's score propagated along its links. The rest is split evenly across the database's tables.
DAMPING = 0.85

# A database with at most this many tables and links is scored within one row.
SMALL_DATABASE_THRESHOLD = 10_000
ITERATIONS_PER_PLAN = 5

LINK_COUNT_COLUMNS = ["table_name", "in_links", "out_links"]


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def _iteration_range(count: int) -> Column:
    """Return a placeholder array to fold over, repeating a step ``count`` times within one expression."""
    return array_repeat(lit(0), count)


def _link_counts(graph: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute each table's in-degree and out-degree. ``extra_aggs`` can use ``giver``, an inbound link's source."""
    endpoints = expr(
        "stack(2, source, NULL, target, target, source, NULL) AS (table_name, giver, taker)"
    )
    return (
        graph.select("database_name", endpoints)
        .filter(isnotnull("table_name"))
        .groupBy(TABLE)
        .agg(
            F.count("giver").cast("int").alias("in_links"),
            F.count("taker").cast("int").alias("out_links"),
            *extra_aggs,
        )
    )


def _to_adjacency_arrays(graph: DataFrame) -> DataFrame:
    """Return one row per database with parallel arrays over its tables. ``givers`` holds source table indices."""
    fields = [*LINK_COUNT_COLUMNS, "givers"]
    databases = (
        _link_counts(graph, sort_array(collect_list("giver")).alias("givers"))
        .groupBy(DATABASE_KEY)
        .agg(
            sort_array(collect_list(struct(fields))).alias("tables"),
            F.count("*").cast("int").alias("size"),
        )
    )

    def to_indices(sources: Column) -> Column:
        return transform(
            sources, lambda source: array_position("table_name", source) - 1
        )

    # Exploding a single-element array makes Spark evaluate it once instead of at every use in a lambda.
    arrays = struct(*(col(f"tables.{name}").alias(name) for name in fields))
    adjacency = databases.select("database_name", "size", inline(array(arrays)))
    return adjacency.withColumn(
        "givers", explode(array(transform("givers", to_indices)))
    )


def _score_small_databases(graph: DataFrame, iterations: int) -> DataFrame:
    size = col("size")
    out_links = col("out_links")

    def update_scores(scores: Column, _: Column) -> Column:
        def sum_contributions(sources: Column) -> Column:
            return DAMPING * _array_sum(
                transform(sources, lambda source: scores[source] / out_links[source])
            )

        # Scores sum to 1, so any rank not propagated along links is split evenly across all tables.
        propagated = DAMPING * _array_sum(
            F.filter(scores, lambda _, index: out_links[index] > 0)
        )
        base_scores = array_repeat((1 - propagated) / size, size)
        return zip_with(
            base_scores,
            "givers",
            lambda base_score, sources: base_score + sum_contributions(sources),
        )

    scores = aggregate(
        _iteration_range(iterations), array_repeat(1 / size, size), update_scores
    )
    scored = _to_adjacency_arrays(graph).withColumn("importance", scores)
    return scored.select(
        "database_name", inline(arrays_zip(*LINK_COUNT_COLUMNS, "importance"))
    )


def _propagate_rank(graph: DataFrame, tables: DataFrame, iterations: int) -> DataFrame:
    """Propagate one unit of rank from every table. ``flow[j]`` is the rank reaching a table after j steps."""
    links = (
        graph.filter(isnotnull("target"))
        .withColumnRenamed("source", "table_name")
        .join(tables, TABLE)
    )
    edges = links.select(*TABLE, "target", (DAMPING / col("out_links")).alias("weight"))
    # A zero-weight self-loop carries each table's previous flows into the next iteration.
    edges = materialize(edges.union(tables.select(*TABLE, "table_name", lit(0.0))))

    previous_flow = first(when(col("weight") == 0, col("flow")), ignorenulls=True)
    next_flow = array_append(
        previous_flow, F.sum(element_at("flow", -1) * col("weight"))
    ).alias("flow")
    flows = tables.select(*TABLE, array(lit(1.0)).alias("flow"))
    checkpoint = IterationCheckpoint()
    for step in range(1, iterations + 1):
        flows = (
            flows.join(edges, TABLE)
            .groupBy("database_name", col("target").alias("table_name"))
            .agg(next_flow)
        )
        if step % ITERATIONS_PER_PLAN == 0 or step == iterations:
            flows = checkpoint.advance(flows)
    return flows


def _score_large_databases(graph: DataFrame, iterations: int) -> DataFrame:
    """Compute scores without aggregating per database between iterations, saving one pass per iteration.

    Each iteration gives all tables in a database the same base score. The final score is linear in these base
    scores: it is the sum of the table's flows weighted by them. They are derived from the database's total flows.
    """
    tables = materialize(_link_counts(graph))
    flows = _propagate_rank(graph, tables, iterations)

    def dot_product(weights: Column, values: Column) -> Column:
        return _array_sum(
            transform(weights, lambda weight, index: weight * values[index])
        )

    def prepend_base_score(base_scores: Column, _: Column) -> Column:
        propagated = dot_product(base_scores, F.slice("totals", 2, iterations))
        return array_prepend(base_scores, (1 - propagated) / col("size"))

    totals = array(*(F.sum(col("flow")[step]) for step in range(iterations + 1)))
    base_score_history = aggregate(
        _iteration_range(iterations), array(1 / col("size")), prepend_base_score
    )
    databases = flows.groupBy(DATABASE_KEY).agg(
        totals.alias("totals"), F.count("*").alias("size")
    )
    joined = with_group_totals(
        flows,
        databases.withColumn("shares", base_score_history),
        DATABASE_KEY,
        "size",
        ["table_name"],
    )
    return tables.join(
        joined.select(
            *TABLE, dot_product(col("shares"), col("flow")).alias("importance")
        ),
        TABLE,
    )


def page_rank(declared: DataFrame, iterations: int = 20) -> DataFrame:
    """Compute each table's ``importance`` within its database. Dangling nodes distribute their rank evenly."""
    tables = declared.select(
        "database_name", col("table_name").alias("source")
    ).distinct()
    # The graph has one row per link, plus one row with a null target per table.
    graph = materialize(
        tables.unionByName(table_links(declared), allowMissingColumns=True)
    )
    threshold = min(SMALL_DATABASE_THRESHOLD, rows_per_task(declared.sparkSession))
    large_databases = (
        graph.groupBy(DATABASE_KEY).count().filter(col("count") > threshold)
    )
    if large_databases.isEmpty():
        return _score_small_databases(graph, iterations)

    def filter_graph(how: str) -> DataFrame:
        return spread_join(
            graph,
            large_databases,
            DATABASE_KEY,
            spread_by=["source"],
            how=how,
            sizes=large_databases,
        )

    small_scores = _score_small_databases(filter_graph("left_anti"), iterations)
    return small_scores.unionByName(
        _score_large_databases(filter_graph("left_semi"), iterations)
    )

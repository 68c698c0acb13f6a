"""Skew-tolerant grouping, joining and ranking, for data where one key has a large share of all rows."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
    zeroifnull,
)

from tablecensus.settings import (
    hot_share,
    rows_per_partition,
    rows_per_task,
    shuffle_partitions,
)

Transform = Callable[[DataFrame], DataFrame]

# Minimum number of rows that justifies a separate task, even on an idle core.
MIN_TASK_ROWS = 2_000


def find_hot_keys(sizes: DataFrame, max_rows: int | None = None) -> DataFrame:
    """Return the keys whose row ``count`` exceeds the per-task threshold, with the number of ``salts`` each needs.

    The threshold scales with the total count, so by default there are fewer than two hot keys per shuffle partition.
    It stops scaling at ``max_rows``, if given.
    """
    spark = sizes.sparkSession
    # Use an exact decimal sum so that both sides of a join compute the same salt counts.
    total = sizes.agg(
        F.sum(col("count").cast("decimal(38, 0)")).cast("double")
    ).scalar()
    scaled_threshold = least(
        total * hot_share(spark) / shuffle_partitions(spark), lit(max_rows)
    )
    threshold = greatest(scaled_threshold, lit(max(rows_per_task(spark), 1)))
    num_salts = least(
        ceil(col("count") / threshold), lit(4 * shuffle_partitions(spark))
    )
    return sizes.filter(col("count") > threshold).withColumn("salts", num_salts)


def task_count(spark: SparkSession, row_count: int) -> int:
    """Return a task count that bounds the rows per task without leaving cores needlessly idle."""
    usable_cores = min(
        spark.sparkContext.defaultParallelism, row_count // MIN_TASK_ROWS
    )
    return max(math.ceil(row_count / rows_per_partition(spark)), usable_cores, 1)


def _collect_hot_keys(
    rows: DataFrame,
    key: Column,
    max_rows: int | None = None,
    sizes: DataFrame | None = None,
) -> tuple[list[int], int]:
    """Collect the hot key values and the total row count of all other keys."""
    row_count = zeroifnull(F.sum("count"))
    if sizes is None:
        sizes = rows.groupBy(key.alias("key")).count()
    else:
        sizes = sizes.groupBy(key.alias("key")).agg(row_count.alias("count"))
    hot_stats = find_hot_keys(sizes, max_rows).agg(
        collect_list("key").alias("hot"), row_count.alias("hot_rows")
    )
    [(hot_keys, non_skewed_count)] = hot_stats.select(
        "hot", sizes.agg(row_count).scalar() - col("hot_rows")
    ).collect()
    return hot_keys, non_skewed_count


def deduplicate_hot_rows(rows: DataFrame, id_col: str) -> tuple[DataFrame, int]:
    """Deduplicate only the rows with hot IDs, and return the result with the task count for a shuffle by ID."""
    key = xxhash64(id_col)
    hot_keys, non_skewed_count = _collect_hot_keys(rows, key)
    if hot_keys:
        rows = rows.filter(~key.isin(hot_keys)).unionByName(
            rows.filter(key.isin(hot_keys)).distinct()
        )
    return rows, task_count(rows.sparkSession, non_skewed_count + len(hot_keys))


def per_key(
    rows: DataFrame,
    keys: Sequence[str],
    transform: Transform,
    hot_transform: Transform | None = None,
    prefilter: Transform | None = None,
    max_rows: int | None = None,
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Apply ``transform(rows)`` with a single shuffle. The transform must process each key independently.

    Non-skewed rows are repartitioned by key first, so Spark needs no further shuffle for any aggregation or
    window within a key. A hot key would overload its task, so hot keys are detected by scanning the key columns
    and are not repartitioned, which lets each step distribute them by its own, finer-grained key. They are passed
    to ``hot_transform``, if given. ``prefilter`` is applied after the scan and before any shuffle.

    The same scan determines the task count. Spark would size partitions by compressed bytes, a poor predictor of
    memory use once rows are exploded into cells and grouped. A key with more than ``max_rows`` rows is hot
    regardless of its share of the total. Pass ``sizes``, the row ``count`` per key, to skip the scan.
    """
    spark, key = rows.sparkSession, xxhash64(*keys)
    hot_keys, non_skewed_count = _collect_hot_keys(rows, key, max_rows, sizes)
    num_tasks = task_count(spark, non_skewed_count)
    rows = prefilter(rows) if prefilter else rows
    if not hot_keys:
        return transform(rows.repartition(num_tasks, *keys))
    is_hot = key.isin(hot_keys)
    non_skewed_result = transform(rows.filter(~is_hot).repartition(num_tasks, *keys))
    return non_skewed_result.unionByName(
        (hot_transform or transform)(rows.filter(is_hot))
    )


def shuffled_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Force a sort-merge join so that neither side is broadcast.

    Spark estimates a stored table's size from its files. Pair and path tables repeat a few names and compress
    well, so millions of rows can look small enough to broadcast and would be collected in a single process.
    """
    return left.join(right.hint("merge"), list(keys), how)


def spread_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[Column | str],
    how: str = "inner",
    sizes: DataFrame | None = None,
    row_count: int | None = None,
    may_broadcast: bool = True,
) -> DataFrame:
    """Compute ``rows.join(lookup, keys, how)``, salting each hot key of ``rows`` across several tasks.

    Spark's skew join optimization doesn't apply when a side comes directly from an aggregation, as group totals
    do. Here a hot key's rows are salted by a hash of ``spread_by``, and only that key's lookup rows are replicated
    for each salt. ``how`` must be inner, left, left_semi or left_anti.

    ``sizes`` holds the row ``count`` per distinct value of some or all of the join keys. Pass it when an estimate
    is cheaper than computing ``rows`` twice; it affects only load balancing, never the result. Hot key detection
    is skipped if ``row_count`` (the total, or that of the largest key) is too small for any key to be hot.

    If ``may_broadcast`` is false, the join uses ``shuffled_join``.
    """
    spark, keys = rows.sparkSession, list(keys)

    def join(left: DataFrame, right: DataFrame, on: list[str]) -> DataFrame:
        return (
            left.join(right, on, how)
            if may_broadcast
            else shuffled_join(left, right, on, how)
        )

    if row_count is not None and row_count <= rows_per_task(spark):
        return join(rows, lookup, keys)
    sizes = rows.groupBy(keys).count() if sizes is None else sizes
    size_keys = [key for key in keys if key in sizes.columns]
    hot_keys = broadcast(find_hot_keys(sizes).select(*size_keys, "salts"))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        return (
            df.join(hot_keys, size_keys, "left").withColumn("salt", salt).drop("salts")
        )

    num_salts = coalesce("salts", lit(1))
    salted_rows = add_salt(rows, pmod(xxhash64(*spread_by), num_salts))
    replicated_lookup = add_salt(lookup, explode(sequence(lit(0), num_salts - 1)))
    return join(salted_rows, replicated_lookup, [*keys, "salt"]).drop("salt")


def with_group_totals(
    rows: DataFrame,
    totals: DataFrame,
    keys: Sequence[str],
    size_col: str,
    spread_by: Sequence[str],
) -> DataFrame:
    """Join each row to its group's ``totals``. ``size_col`` names the column holding the group's row count."""
    return spread_join(
        rows,
        totals,
        keys,
        spread_by,
        sizes=totals.select(*keys, col(size_col).alias("count")),
    )


def top_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``limit`` rows of each group, numbered from 1 in ``rank_col``.

    Spark also applies the limit before the shuffle (WindowGroupLimit), so each task emits at most
    ``limit`` rows per group and a large group is never shuffled in full.
    """
    threshold = int(
        rows.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )
    if limit > threshold:
        raise ValueError(
            f"A limit of {limit} exceeds spark.sql.optimizer.windowGroupLimitThreshold"
        )
    window = Window.partitionBy(*keys).orderBy(*order)
    return rows.withColumn(rank_col, row_number().over(window)).filter(
        col(rank_col) <= limit
    )

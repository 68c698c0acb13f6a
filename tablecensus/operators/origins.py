"""Matches replicas to their origin tables and counts the row-level differences.

A table is identified by its fingerprints (the ``mark`` column): hashes of its distinct values and of each row's
combination of values. Fingerprints ignore column names, case, padding and empty cells, so they are robust to most
replication errors. Only hashes are shuffled, and tables are represented by numeric ids during the search.

The result matches an all-pairs comparison. A weighted vote first selects candidate origins, then prefix filtering
limits the search: if the best candidate contains t of a replica's n fingerprints, any table that does as well must
contain one of the n - t + 1 rarest. Tables with identical fingerprint sets are deduplicated before the search.
"""

from fractions import Fraction
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    ceil,
    col,
    count,
    desc,
    explode,
    expr,
    greatest,
    isnull,
    least,
    lit,
    lower,
    min_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    sort_array,
    struct,
    transform,
    trim,
    upper,
    when,
    xxhash64,
)

from tablecensus.concurrency import run_concurrently
from tablecensus.functions.shares import min_count_for_share
from tablecensus.functions.text import fingerprint
from tablecensus.model import TABLE
from tablecensus.operators.skew import shuffled_join, spread_join
from tablecensus.sources.storage import materialize

# Decimal sums are deterministic regardless of task completion order.
VOTE_TYPE = "decimal(28, 12)"

# Equally frequent fingerprints are ranked in this many buckets, so no task has to sort all of a table's fingerprints.
SLICES = 256

# Origins that share a fingerprint are joined to the matching replicas in blocks of about this size.
ORIGINS_PER_BLOCK = 32

FINGERPRINT_SET_KEY = ["marks", "sums"]

# Disable broadcasting, because both sides of every join grow with the input.
_join = partial(spread_join, may_broadcast=False)


class _PreparedTables(NamedTuple):
    """Replica or landed tables, preprocessed for the origin search."""

    # Each ``table`` id with its database name, table name and ``row_count``.
    names: DataFrame
    # Each distinct row hash (``content``) per ``table``, with its ``values`` and its number of ``copies``.
    contents: DataFrame
    # Each ``table`` with its ``leader``, the smallest table that has the same fingerprint set.
    members: DataFrame
    # One row per leader and fingerprint (``mark``), with the leader's fingerprint count (``marks``).
    marks: DataFrame


def _sizes(names: DataFrame, *keys: str) -> DataFrame:
    return names.select(*keys, col("row_count").alias("count"))


def _index_tables(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Hash the rows and assign table ids in order of row count and name, so that smaller tables sort first."""
    texts = transform("cells", lambda cell: lower(upper(trim(cell.cell_text))))
    values = sort_array(
        transform(F.filter(texts, lambda text: text != ""), lambda text: xxhash64(text))
    )
    hashed = rows.select(
        "row_id",
        *TABLE,
        fingerprint(sort_array("cells")).alias("content"),
        values.alias("values"),
    )
    contents = materialize(
        hashed.distinct()
        .groupBy(*TABLE, "content", "values")
        .agg(count("*").alias("copies"))
    )
    sizes = contents.groupBy(TABLE).agg(F.sum("copies").alias("row_count"))
    sorted_tables = sizes.dropna(subset=TABLE).orderBy("row_count", *TABLE)
    names = materialize(
        sorted_tables.withColumn("table", monotonically_increasing_id())
    )
    indexed_contents = _join(
        contents, names, TABLE, spread_by=["content"], sizes=_sizes(names, *TABLE)
    )
    return names, materialize(
        indexed_contents.select("table", "content", "values", "copies")
    )


def _prepare_tables(rows: DataFrame) -> _PreparedTables:
    names, contents = _index_tables(rows)
    fingerprint_col = explode(array_append("values", xxhash64("values")))
    fingerprints = materialize(
        contents.select("table", fingerprint_col.alias("mark")).distinct()
    )
    checksums = array(
        *(
            F.sum(hash_col.cast("decimal(28, 0)"))
            for hash_col in (col("mark"), xxhash64("mark"))
        )
    )
    tables = materialize(
        fingerprints.groupBy("table").agg(
            count("*").alias("marks"), checksums.alias("sums")
        )
    )
    groups = tables.groupBy(FINGERPRINT_SET_KEY).agg(
        F.min("table").alias("leader"), count("*").alias("count")
    )
    members = _join(
        tables, groups, FINGERPRINT_SET_KEY, spread_by=["table"], sizes=groups
    ).select("table", "leader")
    leaders = groups.selectExpr("leader as table", "marks")
    sizes = tables.selectExpr("table", "marks as count")
    leader_fingerprints = materialize(
        _join(fingerprints, leaders, ["table"], spread_by=["mark"], sizes=sizes)
    )
    return _PreparedTables(names, contents, members, leader_fingerprints)


def _match_fingerprints(
    fingerprints: DataFrame, origin_fingerprints: DataFrame
) -> DataFrame:
    """Return the fingerprints found in any origin, with the origin count (``holders``) and the ``smallest`` origin."""
    stats = origin_fingerprints.groupBy("mark").agg(
        F.min("table").alias("smallest"), count("*").alias("holders")
    )
    return materialize(_join(fingerprints, stats, ["mark"], spread_by=["table"]))


def _select_candidate_origins(matched: DataFrame) -> DataFrame:
    """Select up to two candidates per ``table``: the ``origin`` its rarest fingerprints vote for, and the top-voted.

    Each fingerprint votes for the smallest origin that contains it, weighted by the inverse of its origin count.
    """
    scores = matched.groupBy("table", "marks", col("smallest").alias("origin")).agg(
        F.min("holders").alias("rarity"),
        F.sum((1 / col("holders")).cast(VOTE_TYPE)).alias("votes"),
    )
    by_votes = -col("votes"), "origin"
    top_origins = array(
        min_by("origin", struct("rarity", *by_votes)),
        min_by("origin", struct(*by_votes)),
    )
    candidates = scores.groupBy("table", "marks").agg(
        array_distinct(top_origins).alias("origins")
    )
    return materialize(
        candidates.select("table", "marks", explode("origins").alias("origin"))
    )


def _lookup_origin_items(
    items: DataFrame,
    origins: DataFrame,
    origin_items: DataFrame,
    item_col: str,
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Pair each table's ``items`` with its ``origins``, then left join ``origin_items`` on origin and ``item_col``."""
    paired = _join(items, origins, ["table"], spread_by=[item_col], sizes=sizes)
    lookup = origin_items.withColumnRenamed("table", "origin")
    replica_counts = origins.groupBy("origin").count()
    return _join(
        paired,
        lookup,
        ["origin", item_col],
        spread_by=["table"],
        how="left",
        sizes=replica_counts,
    )


def _count_overlaps(
    matched: DataFrame, pairs: DataFrame, origin_fingerprints: DataFrame
) -> DataFrame:
    """For each pair, count the table's fingerprints found in any origin (``known``) and in this origin (``shared``)."""
    sizes = pairs.groupBy("table").agg(F.sum("marks").alias("count"))
    lookup = origin_fingerprints.select("table", "mark", lit(1).alias("held"))
    joined = _lookup_origin_items(
        matched.select("table", "mark"), pairs, lookup, "mark", sizes
    )
    return joined.groupBy("table", "marks", "origin").agg(
        count("held").alias("shared"), count("*").alias("known")
    )


def _select_best_overlap(overlaps: DataFrame) -> DataFrame:
    """Select the overlap with the most ``shared`` fingerprints per ``table``, breaking ties by smallest origin."""
    origin = min_by("origin", struct(-col("shared"), "origin")).alias("origin")
    return overlaps.groupBy("table", "marks", "known").agg(
        origin, F.max("shared").alias("shared")
    )


def _select_rarest_fingerprints(matched: DataFrame, bounds: DataFrame) -> DataFrame:
    """For each table in ``bounds``, select enough of its rarest fingerprints that fewer than ``needed`` remain."""
    ranked = matched.withColumn(
        "rank", col("holders") * SLICES + pmod("mark", lit(SLICES))
    ).drop("smallest")
    by_frequency_desc = Window.partitionBy("table").orderBy(desc("rank"))
    cutoffs = (
        shuffled_join(ranked.groupBy("table", "rank").count(), bounds, ["table"])
        .withColumn("rest", F.sum("count").over(by_frequency_desc) - col("count"))
        .filter("rest < needed")
        .groupBy(bounds.columns)
        .agg(F.min("rank").alias("last_rank"), F.max("rest").alias("rest"))
    )
    return materialize(
        _join(ranked, cutoffs, ["table"], spread_by=["mark"]).filter(
            "rank <= last_rank"
        )
    )


def _find_competing_origins(
    rarest: DataFrame, origin_fingerprints: DataFrame
) -> DataFrame:
    """For each ``table``, find every ``origin`` besides the best candidate that could reach the ``needed`` overlap."""
    num_blocks = ceil(col("holders") / ORIGINS_PER_BLOCK)
    sizes = rarest.groupBy("mark", "holders").agg(
        F.sum(least("holders", lit(ORIGINS_PER_BLOCK))).alias("count")
    )
    origin_index = origin_fingerprints.selectExpr(
        "table as origin", "marks as origin_marks", "mark"
    )
    origin_blocks = _join(origin_index, sizes, ["mark"], spread_by=["origin"]).select(
        *origin_index.columns, pmod(xxhash64("origin"), num_blocks).alias("block")
    )
    replica_blocks = rarest.withColumn(
        "block", explode(sequence(lit(0), num_blocks - 1))
    )
    return materialize(
        _join(
            replica_blocks,
            origin_blocks,
            ["mark", "block"],
            spread_by=["table"],
            sizes=sizes,
        )
        .filter("origin != nominee and origin_marks >= needed")
        .groupBy("table", "marks", "origin", "rest", "needed")
        .agg(count("*").alias("found"))
        .filter("found + rest >= needed")
        .select("table", "marks", "origin")
    )


def _resolve_origins(
    fingerprints: DataFrame, origin_fingerprints: DataFrame, min_percent: int
) -> DataFrame:
    """Return the ``origin`` with the largest fingerprint overlap for each ``table``, if it reaches ``min_percent``."""
    matched = _match_fingerprints(fingerprints, origin_fingerprints)
    min_overlap = min_count_for_share(Fraction(min_percent, 100), col("marks"))
    candidates = materialize(
        _select_best_overlap(
            _count_overlaps(
                matched, _select_candidate_origins(matched), origin_fingerprints
            )
        )
    )
    # A candidate is the smallest origin for some fingerprint, so if it has all matched ones, it also wins any tie.
    bounds = candidates.filter(
        (col("shared") < col("known")) & (col("known") >= min_overlap)
    ).select(
        "table",
        col("origin").alias("nominee"),
        greatest("shared", min_overlap).alias("needed"),
    )
    competitors = _find_competing_origins(
        _select_rarest_fingerprints(matched, bounds), origin_fingerprints
    )
    best = _select_best_overlap(
        candidates.unionByName(
            _count_overlaps(matched, competitors, origin_fingerprints)
        )
    )
    return best.filter(col("shared") >= min_overlap).select("table", "origin")


def trace_replicas(
    replicas: DataFrame, landed: DataFrame, min_percent: int = 50
) -> DataFrame:
    """Return one row per table in ``replicas``, with its origin table in ``landed`` and counts of their differences.

    An origin must contain ``min_percent`` of the replica's fingerprints; ties are broken by smallest table, then name.
    Rows are then compared on their exact cells, ignoring order and duplicate deliveries. The replica's ``row_count``
    is the sum of ``equal_rows``, ``repeated_rows`` (extra copies of origin rows) and ``altered_rows`` (rows not in
    the origin). ``missing_rows`` counts origin rows with no match in the replica.

    The ``status`` is 'faithful' if there are no differences and 'diverged' otherwise. A replica with no origin is
    'untraced', and only its names and row count are populated.
    """
    prepare_tasks = [partial(_prepare_tables, rows) for rows in (replicas, landed)]
    replica, origin = run_concurrently(replicas.sparkSession, prepare_tasks)
    traced = _resolve_origins(
        replica.marks, origin.marks, min_percent
    ).withColumnRenamed("table", "leader")
    pairs = materialize(
        _join(
            materialize(replica.members), traced, ["leader"], spread_by=["table"]
        ).drop("leader")
    )
    expected = origin.contents.selectExpr("table", "content", "copies as due")
    diff_counts = materialize(
        _lookup_origin_items(
            replica.contents.drop("values"),
            pairs,
            expected,
            "content",
            _sizes(replica.names, "table"),
        )
        .groupBy("table", "origin")
        .agg(
            expr("sum(least(copies, nvl(due, 0))) as equal_rows"),
            expr("sum(if(due is null, copies, 0)) as altered_rows"),
        )
    )
    origin_names = origin.names.selectExpr(
        "table as origin",
        "database_name as origin_database",
        "table_name as origin_table",
        "row_count as origin_rows",
    )
    with_origin_names = _join(
        diff_counts, origin_names, ["origin"], spread_by=["table"]
    )
    is_exact_match = expr("equal_rows = row_count and equal_rows = origin_rows")
    return shuffled_join(replica.names, with_origin_names, ["table"], "left").select(
        *TABLE,
        when(isnull("origin"), "untraced")
        .when(is_exact_match, "faithful")
        .otherwise("diverged")
        .alias("status"),
        "origin_database",
        "origin_table",
        "row_count",
        "equal_rows",
        expr("row_count - equal_rows - altered_rows as repeated_rows"),
        "altered_rows",
        expr("origin_rows - equal_rows as missing_rows"),
    )

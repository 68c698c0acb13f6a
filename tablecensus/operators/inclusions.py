"""Foreign key candidates: columns whose values are contained in another table's unique column.

A self-join on values would pair every two columns that share a common value such as 1, once per shared
value. Two optimizations avoid this fan-out without missing any qualifying pair:

* Values are compared in *blocks*. A block is either a bitmap over 64 consecutive integers or a single other
  string. Sequential ids, which overlap the most, therefore compress the most.
* Candidate parents are found using only a child's rarest blocks, the *probes* (prefix filtering). Just enough
  are used that a parent matching none can't qualify. The remaining blocks are counted only for the candidates.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    bool_and,
    coalesce,
    col,
    concat,
    count,
    desc,
    lit,
    monotonically_increasing_id,
    when,
    xxhash64,
)

from tablecensus.concurrency import run_concurrently
from tablecensus.functions.id_blocks import block_bitmap, block_id
from tablecensus.functions.shares import min_count_for_share
from tablecensus.functions.text import matches, hash_if_long
from tablecensus.model import COLUMN_KEY, TABLE
from tablecensus.operators.landed import distinct_cells, per_table
from tablecensus.operators.skew import spread_join, with_group_totals
from tablecensus.sources.storage import materialize

BLOCK_KEY = ["database_name", "block"]
PAIR_KEY = ["child", "parent"]

# Canonical integers, for which string and numeric equality agree: no sign, no leading zero, and within 64 bits.
PLAIN_NUMBER_PATTERN = "0|[1-9][0-9]{0,17}"


def _count_shared_values(bits: str, other_bits: str) -> Column:
    return bit_count(col(bits).bitwiseAND(col(other_bits)))


def _build_value_bitmaps(landed: DataFrame) -> DataFrame:
    """Build a bitmap per column and block, and flag whether each of its values occurs in only one row."""
    text = col("cell_text")
    block = coalesce(
        concat(lit("#"), block_id("number").cast("string")),
        concat(lit("="), hash_if_long(text)),
    )
    return (
        distinct_cells(landed)
        .filter(text.isNotNull())
        .withColumn(
            "number", when(matches(text, PLAIN_NUMBER_PATTERN), text.try_cast("long"))
        )
        .withColumn("block", block)
        .fillna(0, "number")
        .groupBy(*COLUMN_KEY, "block")
        .agg(block_bitmap("number"), count("*").alias("cells"))
        .select(
            *COLUMN_KEY,
            "block",
            "bits",
            (col("cells") == bit_count("bits")).alias("once"),
        )
    )


def _drop_singleton_blocks(blocks: DataFrame) -> DataFrame:
    """Drop blocks that occur in only one column. Most do, since values such as timestamps and notes rarely recur.

    Blocks are compared by hash. A collision retains extra blocks but does not affect the final result.
    """
    hashed = blocks.withColumn("hash", xxhash64(*BLOCK_KEY))
    dup_hashes = materialize(hashed.groupBy("hash").count().filter(col("count") > 1))
    return materialize(
        spread_join(
            hashed, dup_hashes, ["hash"], COLUMN_KEY, how="left_semi", sizes=dup_hashes
        ).drop("hash")
    )


def _assign_column_ids(blocks: DataFrame, min_distinct: int) -> DataFrame:
    """Return counts, a column id and a table id for each column with at least ``min_distinct`` distinct values."""
    return materialize(
        blocks.groupBy(COLUMN_KEY)
        .agg(
            count("*").alias("blocks"),
            F.sum(bit_count("bits")).alias("distinct"),
            bool_and("once").alias("is_unique"),
        )
        .filter(col("distinct") >= min_distinct)
        # Assign ids after the last shuffle so a task retry can't produce duplicates.
        .repartition(*TABLE)
        .withColumn("column_id", monotonically_increasing_id())
        .withColumn("table_id", F.min("column_id").over(Window.partitionBy(TABLE)))
    )


def _shared_blocks(column_blocks: DataFrame) -> DataFrame:
    """Return the blocks that a parent shares with another column, each with its number of ``parents``.

    ``findable`` is an upper bound on the column's values in the block that a parent in another table can match.
    """
    parent_table = when(col("is_unique"), col("table_id"))
    block_stats = column_blocks.groupBy(BLOCK_KEY).agg(
        count("*").alias("holders"),
        count(parent_table).alias("parents"),
        bit_or(when(col("is_unique"), col("bits"))).alias("parent_bits"),
        F.min(parent_table).alias("first_table"),
        F.max(parent_table).alias("last_table"),
    )
    block_stats = materialize(
        block_stats.filter((col("parents") > 0) & (col("holders") > 1))
    )
    has_external_parent = (col("first_table") != col("table_id")) | (
        col("last_table") != col("table_id")
    )
    max_overlap = when(
        has_external_parent, _count_shared_values("bits", "parent_bits")
    ).otherwise(0)
    shared = with_group_totals(
        column_blocks, block_stats, BLOCK_KEY, "holders", spread_by=["column_id"]
    )
    return shared.select(
        *column_blocks.columns, "parents", max_overlap.alias("findable")
    )


def _probe_limits(children: DataFrame) -> DataFrame:
    """Compute the probe threshold for each child that can qualify.

    Blocks with at most ``max_parents`` parents are probes. ``others`` counts the matchable values in the remaining,
    more common blocks and stays below the child's required overlap. The window holds one row per distinct parent
    count rather than one per block.
    """
    child_window = Window.partitionBy("child")
    return (
        children.groupBy("child", "needed", "parents")
        .agg(F.sum("findable").alias("values"), count("*").alias("blocks"))
        .withColumn(
            "reached", F.sum("values").over(child_window.orderBy(desc("parents")))
        )
        .withColumn("blocks", F.sum("blocks").over(child_window))
        .filter(col("reached") >= col("needed"))
        .groupBy("child", "blocks")
        .agg(
            F.max("parents").alias("max_parents"),
            F.min(col("reached") - col("values")).alias("others"),
        )
    )


def _qualifying_pairs(children: DataFrame, parents: DataFrame) -> DataFrame:
    """Return the column id pairs that meet the child's required overlap, with their exact ``shared_distinct``."""
    limits = materialize(_probe_limits(children))
    sizes = limits.select("child", col("blocks").alias("count"))
    children = spread_join(
        children, limits, ["child"], spread_by=["block"], sizes=sizes
    )
    is_probe = col("parents") <= col("max_parents")
    overlap = _count_shared_values("bits", "parent_bits")
    candidates = materialize(
        spread_join(children.filter(is_probe), parents, BLOCK_KEY, spread_by=["child"])
        .filter(
            (col("table_id") != col("parent_table_id"))
            & (col("parent_distinct") >= col("needed"))
        )
        .groupBy(*PAIR_KEY, "needed", "others")
        .agg(F.sum(overlap).alias("hits"))
        .filter(col("hits") + col("others") >= col("needed"))
    )
    non_probe_hits = (
        spread_join(
            children.filter(~is_probe),
            candidates.select(PAIR_KEY),
            ["child"],
            ["block"],
            sizes=sizes,
        )
        .join(parents, ["parent", "block"])
        .select(*PAIR_KEY, "needed", overlap.alias("hits"))
    )
    return (
        non_probe_hits.unionByName(candidates.drop("others"))
        .groupBy(*PAIR_KEY, "needed")
        .agg(F.sum("hits").alias("shared_distinct"))
        .filter(col("shared_distinct") >= col("needed"))
    )


def find_inclusion_dependencies(
    landed: DataFrame, min_share: Fraction = Fraction(9, 10), min_distinct: int = 10
) -> DataFrame:
    """Find column pairs in a database where the parent has at least ``min_share`` of the child's distinct values."""
    blocks = materialize(per_table(landed, _build_value_bitmaps))
    steps = [
        lambda: _assign_column_ids(blocks, min_distinct),
        lambda: _drop_singleton_blocks(blocks),
    ]
    columns, recurring_blocks = run_concurrently(landed.sparkSession, steps)
    column_blocks = with_group_totals(
        recurring_blocks, columns, COLUMN_KEY, "blocks", spread_by=["block"]
    )
    shared = materialize(
        _shared_blocks(
            column_blocks.drop("table_name", "column_name", "once", "blocks")
        )
    )
    children = shared.filter(col("findable") > 0).withColumnRenamed(
        "column_id", "child"
    )
    parents = shared.filter("is_unique").select(
        *BLOCK_KEY,
        col("column_id").alias("parent"),
        *(
            col(name).alias(f"parent_{name}")
            for name in ("table_id", "distinct", "bits")
        ),
    )
    pairs = _qualifying_pairs(
        children.withColumn("needed", min_count_for_share(min_share, col("distinct"))),
        parents,
    )

    def rename_for_role(role: str) -> DataFrame:
        renames = {
            "table_name": f"{role}_table",
            "column_name": f"{role}_column",
            "distinct": f"{role}_distinct",
        }
        return columns.withColumnsRenamed(renames | {"column_id": role})

    return (
        pairs.join(rename_for_role("child"), "child")
        .join(rename_for_role("parent").drop("database_name"), "parent")
        .select(
            "database_name",
            "child_table",
            "child_column",
            "parent_table",
            "parent_column",
            "child_distinct",
            "parent_distinct",
            "shared_distinct",
        )
    )

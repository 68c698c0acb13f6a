"""Infers foreign keys from column names, finds join paths, and checks referential integrity against landed rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    concat,
    count_if,
    explode,
    isnotnull,
    isnull,
    left,
    length,
    lit,
    when,
)

from tablecensus.model import COLUMN_KEY
from tablecensus.operators.graphs import shortest_paths
from tablecensus.operators.landed import explode_cells, row_counts
from tablecensus.operators.skew import spread_join
from tablecensus.sources.storage import materialize

TARGET_KEY = ["database_name", "target"]

LINK_SUFFIX = "_id"
KEY_COLUMN = "id"


def column_links(declared: DataFrame) -> DataFrame:
    """Return one row per column ``x_id`` and ``target``: another table named ``x`` or ``xs`` in the same database."""
    name = col("column_name")
    stem = left(name, length(name) - len(LINK_SUFFIX))
    fk_columns = declared.filter(name.endswith(LINK_SUFFIX) & (name != LINK_SUFFIX))
    candidates = fk_columns.select(
        *COLUMN_KEY, explode(array(stem, concat(stem, lit("s")))).alias("target")
    )
    candidates = candidates.filter(col("table_name") != col("target")).distinct()
    tables = declared.select(
        "database_name", col("table_name").alias("target")
    ).distinct()
    return spread_join(
        candidates, tables, TARGET_KEY, spread_by=["table_name"], may_broadcast=False
    )


def table_links(declared: DataFrame) -> DataFrame:
    """Return the distinct ``source`` and ``target`` table pairs linked by an inferred foreign key."""
    return (
        column_links(declared)
        .select("database_name", col("table_name").alias("source"), "target")
        .distinct()
    )


def orphan_references(landed: DataFrame, declared: DataFrame) -> DataFrame:
    """Count the references that match no id in the target table, for each foreign key with landed values.

    If the target has no landed ids, ``parent_landed`` is false and every reference is an orphan.
    """
    is_key_column = (col("column_name") == KEY_COLUMN) | col("column_name").endswith(
        LINK_SUFFIX
    )
    cells = explode_cells(landed, "row_id").filter(
        is_key_column & isnotnull("cell_text")
    )
    key_counts = materialize(row_counts(cells, "column_name", "cell_text"))
    parent_ids = key_counts.filter(col("column_name") == KEY_COLUMN).select(
        "database_name",
        col("table_name").alias("target"),
        "cell_text",
        lit(True).alias("found"),
    )
    parents = parent_ids.select(
        *TARGET_KEY, col("found").alias("parent_landed")
    ).distinct()
    links = spread_join(
        column_links(declared), parents, TARGET_KEY, ["table_name"], "left"
    ).fillna(False, "parent_landed")
    references = spread_join(
        key_counts, materialize(links), COLUMN_KEY, spread_by=["cell_text"]
    )
    is_orphan = isnull("found")
    return (
        references.join(parent_ids, [*TARGET_KEY, "cell_text"], "left")
        .groupBy(*COLUMN_KEY, col("target").alias("parent_table"))
        .agg(
            F.sum("row_count").alias("reference_count"),
            F.sum(when(is_orphan, col("row_count")).otherwise(0)).alias("orphan_count"),
            count_if(is_orphan).alias("orphan_values"),
            bool_or("parent_landed").alias("parent_landed"),
        )
    )


def join_paths(declared: DataFrame) -> DataFrame:
    """Return the tables reachable from each table, with the number of joins and the first hop of the shortest path."""
    paths = shortest_paths(table_links(declared), "database_name")
    return paths.withColumnsRenamed({"source": "from_table", "target": "to_table"})

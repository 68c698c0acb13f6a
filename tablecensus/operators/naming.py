"""Detects naming conflicts: tables that share a qualified name, and same-named columns with different type families."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    lower,
    max_by,
    try_element_at,
    when,
)

from tablecensus.functions.text import qualified_name
from tablecensus.model import COLUMN_KEY, TABLE
from tablecensus.operators.declarations import declared_columns, type_lookup
from tablecensus.operators.skew import with_group_totals

UNMAPPED_FAMILY = "other"


def find_name_collisions(catalog: DataFrame) -> DataFrame:
    """Find tables in any schema whose qualified names collide case-insensitively, with the cause of each collision."""
    key_cols = ["database_name", "table_schema", "table_name"]
    tables = (
        catalog.select(key_cols)
        .distinct()
        .withColumn("qualified_name", qualified_name())
    )
    tables = tables.withColumn("folded_name", lower("qualified_name"))
    cause = (
        when(F.min("qualified_name") != F.max("qualified_name"), "case")
        .when(F.min("database_name") != F.max("database_name"), "dot")
        .otherwise("schema")
    )
    groups = tables.groupBy("folded_name").agg(
        count("*").alias("group_size"), cause.alias("cause")
    )
    collisions = with_group_totals(
        tables,
        groups.filter(col("group_size") > 1),
        ["folded_name"],
        "group_size",
        key_cols,
    )
    return collisions.select(
        *key_cols, "qualified_name", "folded_name", "group_size", "cause"
    )


def type_conflicts(
    declared: DataFrame, type_map: DataFrame, min_columns: int = 5
) -> DataFrame:
    """Find columns whose type family differs from the majority among columns with the same name."""
    family = try_element_at(type_lookup(type_map, "type_family"), col("data_type"))
    columns = declared_columns(declared, "data_type").withColumns(
        {
            "folded_name": lower("column_name"),
            "type_family": coalesce(family, lit(UNMAPPED_FAMILY)),
        }
    )
    majority_families = (
        columns.groupBy("folded_name", "type_family")
        .count()
        .groupBy("folded_name")
        .agg(
            max_by("type_family", "count").alias("usual_family"),
            F.max("count").alias("usual_count"),
            F.sum("count").alias("name_count"),
        )
        .filter(
            (col("name_count") >= min_columns)
            & (2 * col("usual_count") > col("name_count"))
        )
        .filter(col("usual_count") < col("name_count"))
    )
    return (
        with_group_totals(
            columns, majority_families, ["folded_name"], "name_count", spread_by=TABLE
        )
        .filter(col("type_family") != col("usual_family"))
        .select(
            *COLUMN_KEY,
            "data_type",
            "type_family",
            "usual_family",
            "usual_count",
            "name_count"
        )
    )

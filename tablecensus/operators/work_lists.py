"""Validates, completes and resolves the manually maintained list of tables to extract."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    format_string,
    get,
    isnotnull,
    isnull,
    lit,
    lower,
    min_by,
    nullif,
    posexplode,
    struct,
    trim,
    when,
)

from tablecensus.functions.types import is_temporal_native_type
from tablecensus.model import DATABASE_KEY, TABLE
from tablecensus.operators.declarations import (
    declared_columns,
    declared_tables,
    find_column_entry,
)
from tablecensus.operators.skew import spread_join, with_group_totals
from tablecensus.sources.jdbc import DEFAULT_HOST, DEFAULT_PORT, POSTGRES_URL

# Timestamp column categories in priority order, each with a regex matched against the lowercase column name.
TIME_NAME_PATTERNS = {"modified": "modif|updat", "created": "creat", "other": ""}


def time_columns(work_list: DataFrame) -> DataFrame:
    """Return the timestamp column from each listed table's first entry as ``column_name``, which may be null."""
    return work_list.groupBy(TABLE).agg(
        min_by("timestamp_column", "entry_id").alias("column_name")
    )


def with_table_facts(work_list: DataFrame, table_metadata: DataFrame) -> DataFrame:
    """Left-join ``table_metadata`` to every entry, handling skew from tables that are listed many times."""
    return spread_join(
        work_list, table_metadata, TABLE, spread_by=["entry_id"], how="left"
    )


def listed_type() -> Column:
    """Return the declared type of the entry's timestamp column, or null if the table has no such column."""
    return find_column_entry("declarations", col("timestamp_column")).data_type


def listed_columns(work_list: DataFrame, declared: DataFrame) -> DataFrame:
    """Return the declared columns of every listed table, numbered consecutively from 1."""
    tables = declared_tables(declared).join(
        work_list.select(TABLE).distinct(), TABLE, "left_semi"
    )
    return tables.select(
        *TABLE, posexplode("declarations").alias("index", "entry")
    ).select(
        *TABLE,
        (col("index") + 1).alias("column_position"),
        "entry.column_name",
        "entry.data_type",
        "entry.ordinal_position",
    )


def connection_targets(work_list: DataFrame, registry: DataFrame) -> DataFrame:
    """Return the connection URL and the entry and table counts for each listed database."""
    workload = work_list.groupBy(DATABASE_KEY).agg(
        count("*").alias("entry_count"),
        count_distinct("table_name").alias("table_count"),
        F.min("entry_id").alias("first_entry_id"),
    )
    host = coalesce("host", lit(DEFAULT_HOST))
    port = coalesce("port", lit(DEFAULT_PORT))
    return workload.join(
        registry.withColumn("registered", lit(True)), DATABASE_KEY, "left"
    ).select(
        "database_name",
        isnotnull("registered").alias("registered"),
        format_string(POSTGRES_URL, host, port, "database_name").alias("url"),
        "entry_count",
        "table_count",
        "first_entry_id",
    )


def validate_entries(work_list: DataFrame, declared: DataFrame) -> DataFrame:
    """Validate each entry, suggest a column if only case or padding differs, and link duplicates to the first entry."""
    entry_stats = work_list.groupBy(TABLE).agg(
        F.min("entry_id").alias("first_entry"), count("*").alias("entries")
    )
    tables = entry_stats.join(declared_tables(declared), TABLE, "left")
    entries = with_group_totals(
        work_list, tables, TABLE, "entries", spread_by=["entry_id"]
    )

    listed_name = col("timestamp_column")
    near_matches = F.filter(
        "declarations.column_name",
        lambda name: lower(trim(name)) == lower(trim(listed_name)),
    )
    verdict = (
        when(isnull("declarations"), "missing_table")
        .when(listed_name.isNull() | (listed_name == ""), "no_column_given")
        .when(is_temporal_native_type(col("listed_type")), "ok")
        .when(isnotnull("listed_type"), "not_temporal")
        .when(isnotnull("lookalike"), "near_miss")
        .otherwise("missing_column")
    )
    suggestion = when(isnull("listed_type"), array_min(near_matches))
    return (
        entries.withColumn("listed_type", listed_type())
        .withColumn("lookalike", suggestion)
        .select(
            "entry_id",
            verdict.alias("verdict"),
            when(verdict == "near_miss", col("lookalike")).alias("suggested_column"),
            nullif("first_entry", "entry_id").alias("repeats_entry_id"),
        )
    )


def propose_entries(work_list: DataFrame, declared: DataFrame) -> DataFrame:
    """Return the declared tables missing from the work list, each with its most likely last-modified column."""
    name = lower("column_name")
    priority = coalesce(
        *(
            when(name.rlike(pattern), index)
            for index, pattern in enumerate(TIME_NAME_PATTERNS.values())
        )
    )
    is_temporal = is_temporal_native_type(col("data_type"))
    candidate = when(
        is_temporal,
        struct(priority.alias("class_no"), "ordinal_position", "column_name"),
    )
    return (
        declared_columns(declared, "ordinal_position", "data_type")
        .groupBy(TABLE)
        .agg(
            F.min(candidate).alias("best"),
            count_if(is_temporal).cast("int").alias("candidate_count"),
        )
        .join(work_list.select(TABLE).distinct(), TABLE, "left_anti")
        .select(
            *TABLE,
            col("best.column_name").alias("timestamp_column"),
            coalesce(
                get(lit(list(TIME_NAME_PATTERNS)), "best.class_no"), lit("none")
            ).alias("reason"),
            "candidate_count",
        )
    )

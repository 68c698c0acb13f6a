"""Data profiling jobs for typed and landed tables."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, size

from tablecensus.functions.times import time_literal
from tablecensus.operators import (
    conformance,
    copies,
    fill_rates,
    gates,
    inclusions,
    links,
    profiles,
    typed_profiles,
)
from tablecensus.operators.declarations import filter_by_schema
from tablecensus.operators.extraction import union_all
from tablecensus.operators.origins import trace_replicas
from tablecensus.sources.inputs import read_input, read_inputs
from tablecensus.sources.publishing import publication, publish_tables
from tablecensus.sources.storage import save
from tablecensus.sources.tables import FolderSource

LANDED_TABLE = "landed_rows"


def typed_column_profile(
    spark: SparkSession,
    data_dir: str,
    table_names: Sequence[str] = ("users", "products"),
) -> DataFrame:
    """Profile every column of the given typed tables: null count, distinct count, min and max."""
    source = FolderSource(spark, data_dir)

    def profile_table(name: str) -> DataFrame:
        return typed_profiles.profile_columns(source.table(name)).select(
            lit(name).alias("table_name"), "*"
        )

    return union_all([profile_table(name) for name in table_names])


def nested_field_profile(
    spark: SparkSession, data_dir: str, table_name: str = "shipments"
) -> DataFrame:
    """Flatten a table's nested columns into leaf fields and measure the completeness of each."""
    return typed_profiles.profile_leaves(
        FolderSource(spark, data_dir).table(table_name)
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of every landed table: completeness, distinct count, lengths, min and max."""
    return profiles.column_profile(read_input(spark, data_dir, LANDED_TABLE))


def column_top_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the five most frequent values of every landed column for its catalog page."""
    return profiles.top_values(read_input(spark, data_dir, LANDED_TABLE))


def column_value_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the three most frequent value patterns of every landed column to reveal mixed formats."""
    return profiles.top_shapes(read_input(spark, data_dir, LANDED_TABLE))


def column_fill_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag months in which a landed column's fill rate rises or falls sharply."""
    return fill_rates.detect_fill_rate_shifts(read_input(spark, data_dir, LANDED_TABLE))


def candidate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify candidate keys and count duplicate rows for each landed table."""
    return profiles.candidate_keys(read_input(spark, data_dir, LANDED_TABLE))


def update_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly distribution of each work list table's rows, based on its timestamp column."""
    return profiles.update_activity(
        *read_inputs(spark, data_dir, LANDED_TABLE, "work_list")
    )


def declared_type_violations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine landed values that violate the declared schema, and count each violation type per column."""
    landed, catalog = read_inputs(spark, data_dir, LANDED_TABLE, "catalog_columns")
    violations = conformance.find_violations(landed, filter_by_schema(catalog))
    [published] = publish_tables(
        output_dir, "declared_type_violations", quarantine=violations
    )
    return conformance.count_violations(published)


def profile_quality_gate(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    new_from: datetime = datetime(2024, 1, 1),
) -> DataFrame:
    """Derive per-column data quality rules from historical landed rows and quarantine new rows that fail any rule."""
    landed = read_input(spark, data_dir, LANDED_TABLE)
    is_new = col("exported_at") >= time_literal(new_from)
    table_sizes = gates.table_sizes(landed, is_new)
    with publication(spark, output_dir, "profile_quality_gate") as output:
        rules = save(
            gates.derive_rules(landed.filter(~is_new), table_sizes),
            f"{output.draft}/rules",
        )
        save(
            gates.find_failing_rows(landed, rules, is_new, table_sizes),
            f"{output.draft}/quarantine",
        )
    rules, failed_rows = (
        spark.read.parquet(f"{output.folder}/{name}")
        for name in ("rules", "quarantine")
    )
    return gates.summarize_rule_failures(rules, failed_rows, table_sizes)


def copied_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find landed tables and replicas with identical rows, regardless of their names."""
    return copies.copied_tables(
        *read_inputs(spark, data_dir, LANDED_TABLE, "replica_rows")
    )


def near_copied_tables(
    spark: SparkSession, data_dir: str, min_percent: int = 50
) -> DataFrame:
    """Match each replica to its landed source table and count the rows that differ."""
    return trace_replicas(
        *read_inputs(spark, data_dir, "replica_rows", LANDED_TABLE), min_percent
    )


def text_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer which columns declared as text contain numbers, booleans, dates or timestamps."""
    landed, catalog = read_inputs(spark, data_dir, LANDED_TABLE, "catalog_columns")
    return conformance.infer_text_types(landed, filter_by_schema(catalog))


def value_inclusions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find candidate foreign keys: columns whose values are contained in another table's unique column."""
    return inclusions.find_inclusion_dependencies(
        read_input(spark, data_dir, LANDED_TABLE)
    )


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check referential integrity by counting orphan references for join keys inferred from column names."""
    landed, catalog = read_inputs(spark, data_dir, LANDED_TABLE, "catalog_columns")
    return links.orphan_references(landed, filter_by_schema(catalog))


def approx_distinct_values(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a cardinality sketch per column and month, and estimate monthly and overall distinct counts."""
    sketches = profiles.monthly_sketches(read_input(spark, data_dir, LANDED_TABLE))
    [published] = publish_tables(
        output_dir, "approx_distinct_values", sketches=sketches
    )
    return profiles.distinct_estimates(published)


def approx_numeric_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles and 99th percentile of every numeric column across all databases."""
    landed, catalog = read_inputs(spark, data_dir, LANDED_TABLE, "catalog_columns")
    return profiles.numeric_quantiles(landed, filter_by_schema(catalog))


def table_preview_sample(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a reproducible random sample of ten rows per landed table for its catalog preview."""
    previews = profiles.sample_preview_rows(read_input(spark, data_dir, LANDED_TABLE))
    [published] = publish_tables(output_dir, "table_preview_sample", previews=previews)
    return published.withColumn("cell_count", size("cells")).drop("cells")

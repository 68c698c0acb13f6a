"""Infer data quality rules from a table's baseline rows and validate new rows against them."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    bool_and,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    inline,
    isnotnull,
    sort_array,
    spark_partition_id,
    struct,
    transform,
    when,
    zeroifnull,
)

from tablecensus.functions.text import NUMBER, matches, hash_if_long
from tablecensus.model import COLUMN_KEY, TABLE
from tablecensus.operators.declarations import find_column_entry
from tablecensus.operators.landed import (
    explode_cells,
    per_table_values,
    row_counts,
    join_table_facts,
)
from tablecensus.operators.skew import shuffled_join, spread_join, top_per_group
from tablecensus.sources.storage import materialize

RULE = [*COLUMN_KEY, "rule_name"]

# Minimum non-null values for a column to get any rule, and maximum distinct values for a 'known_values' rule.
MIN_VALUES = 20
MAX_KNOWN_VALUES = 10


def table_sizes(landed: DataFrame, is_new: Column) -> DataFrame:
    """Materialize row and delivery counts by table and ``is_new``, for the other steps to reuse as ``sizes``."""
    return materialize(
        row_counts(landed.withColumn("is_new", is_new), "is_new", deliveries=True)
    )


def _column_aggregates() -> dict[str, Column]:
    """Return the column statistics needed to infer rules, as aggregates over the value counts."""
    is_numeric = bool_and(matches(col("cell_text"), NUMBER))
    return {
        "filled": F.sum("frequency"),
        "different": count("*"),
        "numeric": is_numeric,
    }


def _collect_first_values(values: DataFrame, *extra_cols: str) -> DataFrame:
    """Collect up to ``MAX_KNOWN_VALUES`` values per column, enough to cover any 'known_values' rule."""
    first_values = top_per_group(
        values, COLUMN_KEY, ["frequency"], MAX_KNOWN_VALUES, "place"
    )
    return first_values.groupBy(*COLUMN_KEY, *extra_cols).agg(
        collect_list("cell_text").alias("first_values")
    )


def _summarize_columns(counts: DataFrame) -> DataFrame:
    """Compute each column's statistics and first values in one pass. The window is ordered only to share the sort."""
    ordered_window = Window.partitionBy(COLUMN_KEY).orderBy("frequency")
    unbounded_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    stats = {
        name: agg.over(unbounded_window) for name, agg in _column_aggregates().items()
    }
    values = counts.filter(isnotnull("column_name") & isnotnull("cell_text"))
    return _collect_first_values(values.withColumns(stats), *stats)


def _summarize_hot_columns(counts: DataFrame) -> DataFrame:
    """Summarize columns too large for one task. Both join sides use the frequencies, so they reuse one shuffle."""
    values = counts.filter(isnotnull("cell_text"))
    stats = values.groupBy(COLUMN_KEY).agg(
        *(agg.alias(name) for name, agg in _column_aggregates().items())
    )
    return stats.join(_collect_first_values(values), COLUMN_KEY)


def derive_rules(baseline: DataFrame, sizes: DataFrame) -> DataFrame:
    """Infer the rules that all baseline rows satisfy, returning one row per column and ``rule_name``.

    The rules are 'required', 'unique', 'numeric', and 'known_values' with its ``allowed_values``.
    """
    conditions = {
        "required": col("filled") == col("row_count"),
        "unique": col("filled") == col("different"),
        "numeric": col("numeric"),
        "known_values": col("different") <= MAX_KNOWN_VALUES,
    }
    rule_names = array_compact(
        array(*(when(condition, name) for name, condition in conditions.items()))
    )
    allowed_values = when(
        col("rule_name") == "known_values", sort_array("first_values")
    )
    sizes = sizes.filter(~col("is_new"))
    # The tasks that count and sort values are the largest, so they hold each row once and the join runs separately.
    columns = per_table_values(
        baseline, _summarize_columns, _summarize_hot_columns, sizes=sizes, by_sort=True
    )
    columns = columns.filter(col("filled") >= MIN_VALUES).repartition(*TABLE)
    rules = shuffled_join(columns, sizes, TABLE).withColumn(
        "rule_name", explode(rule_names)
    )
    return rules.select(*RULE, allowed_values.alias("allowed_values"))


def _evaluate_rule(rule: Column) -> Column:
    """Evaluate a rule on one row, returning a ``broken`` flag or the ``value`` to check for uniqueness."""
    text = find_column_entry("cells", rule.column_name).cell_text
    failed = (
        when(rule.rule_name == "required", text.isNull())
        .when(rule.rule_name == "numeric", ~matches(text, NUMBER))
        .otherwise(~array_contains(rule.allowed_values, text))
    )
    value = when(rule.rule_name == "unique", hash_if_long(text))
    return struct(
        rule.column_name,
        rule.rule_name,
        (col("is_new") & failed).alias("broken"),
        value.alias("value"),
    )


def _evaluate_rules() -> Column:
    """Return a row's rule violations and values to check for uniqueness. Baseline rows yield only the latter."""
    applicable = F.filter(
        "rules", lambda rule: col("is_new") | (rule.rule_name == "unique")
    )
    return F.filter(
        transform(applicable, _evaluate_rule),
        lambda finding: finding.broken | finding.value.isNotNull(),
    )


def find_failing_rows(
    landed: DataFrame, rules: DataFrame, is_new: Column, sizes: DataFrame
) -> DataFrame:
    """Return distinct new rows that violate a rule, with their ``broken_rules``.

    Uniqueness is checked across both baseline and new rows.
    """
    rule_list = collect_list(struct("column_name", "rule_name", "allowed_values"))
    rules_by_table = rules.groupBy(TABLE).agg(rule_list.alias("rules"))
    # Null join keys never match. Filtering them here lets hot table detection read the sizes only once.
    valid_sizes = sizes.filter(isnotnull("database_name") & isnotnull("table_name"))
    delivery_counts = valid_sizes.groupBy(TABLE).agg(F.sum("count").alias("count"))
    with_rules = join_table_facts(
        landed.withColumn("is_new", is_new), rules_by_table, sizes=delivery_counts
    )
    # Materialize before exploding the findings, so each row's table key and id are written and read only once.
    evaluated = materialize(
        with_rules.select(
            *TABLE, "row_id", "is_new", _evaluate_rules().alias("findings")
        )
    )
    findings = explode_cells(evaluated, "row_id", "is_new", cells="findings")

    values = findings.filter(isnotnull("value"))
    value_key = [*COLUMN_KEY, "value"]
    dup_values = row_counts(values, "column_name", "value").filter("row_count > 1")
    dup_values = materialize(dup_values.withColumnRenamed("row_count", "count"))
    duplicates = spread_join(
        values.filter("is_new"),
        dup_values,
        value_key,
        ["row_id"],
        "left_semi",
        sizes=dup_values,
    )
    broken_rules = sort_array(collect_set(struct("column_name", "rule_name"))).alias(
        "broken_rules"
    )
    failures = materialize(
        findings.filter("broken")
        .unionByName(duplicates)
        .groupBy("row_id")
        .agg(broken_rules)
    )
    [max_copies] = sizes.filter("is_new").agg(zeroifnull(F.max("most_copies"))).first()
    # Join before deduplicating, so rows are filtered at the scan whenever Spark can broadcast the failures.
    failing = spread_join(
        landed.filter(is_new),
        failures,
        ["row_id"],
        [spark_partition_id()],
        row_count=max_copies,
    )
    return failing.distinct()


def summarize_rule_failures(
    rules: DataFrame, failing: DataFrame, sizes: DataFrame
) -> DataFrame:
    """Return the table's ``new_rows`` count, the failed row count and the lowest failing row id for each rule."""
    failures = (
        failing.select(*TABLE, "row_id", inline("broken_rules"))
        .groupBy(RULE)
        .agg(count("*").alias("failed_rows"), F.min("row_id").alias("first_row_id"))
    )
    return (
        shuffled_join(
            rules,
            sizes.filter("is_new").withColumnRenamed("row_count", "new_rows"),
            TABLE,
            "left",
        )
        .join(failures, RULE, "left")
        .fillna(0, ["new_rows", "failed_rows"])
        .select(*RULE, "new_rows", "failed_rows", "first_row_id")
    )

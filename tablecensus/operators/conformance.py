"""Validate landed cells against their declared column types."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    inline,
    isnotnull,
    length,
    lit,
    map_from_entries,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from tablecensus.functions.id_blocks import block_bitmap, block_id, bitmap_contains
from tablecensus.functions.shares import min_count_for_share
from tablecensus.functions.text import INTEGER, NUMBER, is_boolean, matches
from tablecensus.functions.times import (
    DATE_PATTERN,
    DATETIME_PATTERN,
    may_be_time,
    parse_time,
)
from tablecensus.functions.types import FRACTIONAL_TYPES, INTEGER_TYPES, TEXT_TYPES
from tablecensus.model import COLUMN_KEY, TABLE
from tablecensus.operators.declarations import declared_columns
from tablecensus.operators.landed import explode_cells, row_counts, join_table_facts

# Candidate types for a text column, in order of preference, each with the narrowest value kinds it accepts.
INFERRED_TYPES = {
    "boolean": ["boolean"],
    "integer": ["integer"],
    "number": ["integer", "number"],
    "date": ["date"],
    "timestamp": ["date", "timestamp"],
}

# Bloom filter size in bits: a power of two that caps the broadcast at 2**18 rows of two longs.
# With under 2.5 million text columns, the false positive rate stays below one in seven.
SIEVE_BITS = 1 << 24


def _cells_with_rules(landed: DataFrame, declared: DataFrame) -> DataFrame:
    """Return every landed cell with its column's declaration, or nulls if the column is undeclared.

    Rows are joined before being exploded into cells, so each row's database and table names are shuffled only once.
    """
    rule = struct("data_type", "is_nullable", "character_maximum_length")
    rules = map_from_entries(collect_set(struct("column_name", rule)))
    rows = join_table_facts(
        landed, declared.groupBy(TABLE).agg(rules.alias("rules")), how="left"
    )
    # inline() makes Spark look up the rule once per cell, rather than at every use in a downstream filter.
    cell_rule = inline(array(try_element_at("rules", col("column_name"))))
    return explode_cells(rows, "row_id", "rules").select(
        *COLUMN_KEY, "row_id", "cell_text", cell_rule
    )


def find_violations(landed: DataFrame, declared: DataFrame) -> DataFrame:
    """Return the distinct cells that violate their declaration, each with the first matching ``violation``."""
    text = col("cell_text")
    data_type = col("data_type")
    matches_type = (
        when(data_type.isin(INTEGER_TYPES), matches(text, INTEGER))
        .when(data_type.isin(FRACTIONAL_TYPES), matches(text, NUMBER))
        .when(data_type == "boolean", is_boolean(text))
        .when(data_type == "date", parse_time(text, DATE_PATTERN).isNotNull())
        .when(
            data_type.startswith("timestamp"),
            parse_time(text, DATETIME_PATTERN).isNotNull(),
        )
        .otherwise(True)
    )
    violation = (
        when(data_type.isNull(), "undeclared")
        .when(text.isNull(), when(col("is_nullable") == "NO", "null_in_required"))
        .when(length(text) > col("character_maximum_length"), "too_long")
        .when(~matches_type, "bad_value")
    )
    checked = _cells_with_rules(landed, declared).select(
        *COLUMN_KEY, "row_id", "cell_text", violation.alias("violation")
    )
    # Violations are rare, so it is cheapest to deduplicate redelivered rows after filtering.
    return checked.filter(isnotnull("violation")).distinct()


def count_violations(violations: DataFrame) -> DataFrame:
    aggregates = count("*").alias("cell_count"), F.min("row_id").alias("first_row_id")
    return violations.groupBy(*COLUMN_KEY, "violation").agg(*aggregates)


def _prefilter_cells(cells: DataFrame, columns: DataFrame) -> DataFrame:
    """Filter cells to the given columns, allowing false positives from hash collisions.

    The columns are broadcast as a single-hash Bloom filter, whose size is bounded regardless of the column count.
    """

    def with_bit_position(df: DataFrame) -> DataFrame:
        return df.withColumn(
            "hole", xxhash64(*COLUMN_KEY).bitwiseAND(SIEVE_BITS - 1)
        ).select("*", block_id("hole"))

    bloom = with_bit_position(columns).groupBy("block").agg(block_bitmap("hole"))
    return (
        with_bit_position(cells)
        .join(broadcast(bloom), "block")
        .filter(bitmap_contains(col("hole"), "bits"))
        .select(cells.columns)
    )


def _count_type_matches(landed: DataFrame, columns: DataFrame) -> DataFrame:
    """Count each column's non-empty values and how many match each candidate type.

    The result may include columns beyond those requested, because the prefilter allows false positives.
    """
    text = col("cell_text")
    is_time = may_be_time(text) & parse_time(text).isNotNull()
    kind = (
        when(is_boolean(text), "boolean")
        .when(is_time, when(text.contains("T"), "timestamp").otherwise("date"))
        .when(
            matches(text, NUMBER),
            when(text.contains("."), "number").otherwise("integer"),
        )
    )
    match_counts = [
        F.sum(when(col("kind").isin(kinds), col("row_count"))).alias(type_name)
        for type_name, kinds in INFERRED_TYPES.items()
    ]
    cells = _prefilter_cells(
        explode_cells(landed, "row_id").filter(text != ""), columns
    ).withColumn("kind", kind)
    counts = row_counts(cells, "column_name", "kind")
    return counts.groupBy(COLUMN_KEY).agg(
        F.sum("row_count").alias("value_count"), *match_counts
    )


def infer_text_types(
    landed: DataFrame,
    declared: DataFrame,
    min_share: Fraction = Fraction(9, 10),
    min_values: int = 10,
) -> DataFrame:
    """Infer types for text columns whose values are nearly all booleans, numbers, dates or timestamps."""

    def build_candidate(type_name: str) -> Column:
        candidate = struct(
            lit(type_name).alias("inferred_type"), col(type_name).alias("fitting_count")
        )
        return when(
            col(type_name) >= min_count_for_share(min_share, col("value_count")),
            candidate,
        )

    # Null join keys never match. Dropping them here lets the Bloom filter and the join share one catalog scan.
    has_key = (
        isnotnull("database_name") & isnotnull("table_name") & isnotnull("column_name")
    )
    text_columns = declared_columns(
        declared.filter(col("data_type").isin(TEXT_TYPES) & has_key)
    )
    return (
        _count_type_matches(landed, text_columns)
        .withColumn("found", coalesce(*map(build_candidate, INFERRED_TYPES)))
        .filter(isnotnull("found") & (col("value_count") >= min_values))
        .join(text_columns, COLUMN_KEY)
        .select(
            *COLUMN_KEY, "found.inferred_type", "value_count", "found.fitting_count"
        )
    )

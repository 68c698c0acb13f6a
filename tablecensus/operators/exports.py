"""Export formats for metadata records, used by reports and catalog tools."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    format_string,
    lit,
    posexplode,
    struct,
    to_json,
    transform,
)

from tablecensus.functions.text import qualified_name

# The entity type that catalog tools use for relational tables.
ENTITY_TYPE = "hive_table"

# Text report templates: one heading per table and one line per column.
REPORT_HEADING = (
    "Table: %s\n  Database: %s\n  Row Count: %s\n  Last Updated: %s\n  Columns:"
)
REPORT_LINE = "\n    - %s: %s"


def entity_fields() -> list[Column]:
    """Build the ``typeName`` and ``attributes`` fields of a table's catalog entity."""
    attributes = struct(
        col("table_name").alias("name"), qualified_name().alias("qualifiedName")
    )
    return [lit(ENTITY_TYPE).alias("typeName"), attributes.alias("attributes")]


def report_text() -> Column:
    """Format a record as a human-readable block of text."""
    heading = format_string(
        REPORT_HEADING, "table_name", "database_name", "row_count", "last_updated"
    )
    lines = transform(
        "columns",
        lambda entry: format_string(REPORT_LINE, entry.column_name, entry.data_type),
    )
    return concat(heading, array_join(lines, ""))


def columns_json() -> Column:
    """Serialize ``columns`` as compact JSON for output formats that don't support nested values."""
    return to_json("columns").alias("columns_json")


def column_records(records: DataFrame) -> DataFrame:
    """Explode each record's ``columns`` into flat rows with a 1-based ``column_position``."""
    exploded = records.select("*", posexplode("columns").alias("index", "entry"))
    flattened = exploded.select(
        "*", (col("index") + 1).alias("column_position"), "entry.*"
    )
    return flattened.drop("columns", "index", "entry")

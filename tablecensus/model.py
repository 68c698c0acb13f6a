"""The metadata record schema and the keys that identify databases, tables and columns."""

from datetime import datetime
from typing import NamedTuple

from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

DATABASE_KEY = ["database_name"]
TABLE = ["database_name", "table_name"]
COLUMN_KEY = ["database_name", "table_name", "column_name"]
RUN_KEY = ["database_name", "extracted_at"]

# The schema that holds a database's user tables.
DEFAULT_SCHEMA = "public"

# Fallback for databases with no registered owner.
NO_TEAM = "unassigned"

COLUMN_ENTRY_SCHEMA = StructType(
    [
        StructField("column_name", StringType(), False),
        StructField("data_type", StringType(), False),
    ]
)

# The staging format that catalog tools load: one record per table, with fields in this order.
RECORD_SCHEMA = StructType(
    [
        StructField("database_name", StringType(), False),
        StructField("table_name", StringType(), False),
        StructField("row_count", LongType(), False),
        StructField("last_updated", StringType(), False),
        StructField("columns", ArrayType(COLUMN_ENTRY_SCHEMA, False), False),
    ]
)
RECORD_FIELDS = RECORD_SCHEMA.fieldNames()

# Jobs never read the system clock, so reruns are deterministic. They use this run time unless the
# caller overrides it; the CLI passes the current time.
DEFAULT_RUN_TIME = datetime(2024, 2, 1)
DEFAULT_SEED = 42


class WorkItem(NamedTuple):
    """A table to extract metadata from, with an optional last-modified timestamp column."""

    table_name: str
    timestamp_column: str | None = None


class ExtractionError(RuntimeError):
    """Raised when a run cannot proceed as requested. The message names the offending table or folder."""

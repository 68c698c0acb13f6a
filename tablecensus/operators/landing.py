"""Converts typed tables to landed rows and column declarations, the input format of the fleet-wide jobs.

Storing values as text cells lets tables with any schema share one table, so one job can profile thousands at once.
"""

import re
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, call_function, lit, struct, to_json, when
from pyspark.sql.types import (
    BinaryType,
    DataType,
    DoubleType,
    FloatType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from tablecensus.functions.times import to_utc_ntz, format_iso, time_literal
from tablecensus.functions.types import is_nested, native_type_name
from tablecensus.model import DEFAULT_SCHEMA
from tablecensus.sources.tables import with_positional_names

# A number format with enough decimal places for the smallest double.
PLAIN_DECIMAL_FORMAT = "0.0" + "#" * 330

# Spark reads CHAR/VARCHAR columns as strings and stores the original type under this metadata key.
CHAR_VARCHAR_METADATA_KEY = "__CHAR_VARCHAR_TYPE_STRING"


def cell_text(value: Column, data_type: DataType) -> Column:
    """Serialize a value to cell text: timestamps in UTC, numbers without scientific notation, nested values as JSON."""
    if is_nested(data_type):
        return to_json(value, {"ignoreNullFields": "false"})
    text = value.cast("string")
    match data_type:
        case TimestampType():
            return format_iso(to_utc_ntz(value))
        case TimestampNTZType():
            return format_iso(value)
        case FloatType() | DoubleType():
            plain_decimal = call_function(
                "format_number", text.cast("double"), lit(PLAIN_DECIMAL_FORMAT)
            )
            return when(text.contains("E"), plain_decimal).otherwise(text)
        case BinaryType():
            return F.hex(value)
    return text


def to_landed_rows(
    df: DataFrame, database_name: str, table_name: str, exported_at: datetime
) -> DataFrame:
    """Convert a table to the ``landed_rows`` schema, except for ``row_id``, which is assigned on ingestion."""
    renamed, columns = with_positional_names(df)
    cells = [
        struct(
            lit(field.name).alias("column_name"),
            cell_text(column, field.dataType).alias("cell_text"),
        )
        for field, column in zip(df.schema, columns)
    ]
    return renamed.select(
        lit(database_name).alias("database_name"),
        lit(table_name).alias("table_name"),
        time_literal(exported_at).alias("exported_at"),
        array(*cells).alias("cells"),
    )


def _declared_length(field: StructField) -> int | None:
    length_match = re.fullmatch(
        r"(?:var)?char\((\d+)\)", field.metadata.get(CHAR_VARCHAR_METADATA_KEY, "")
    )
    return (
        int(length_match[1])
        if length_match
        else getattr(field.dataType, "length", None)
    )


def schema_to_catalog_columns(
    schema: StructType, database_name: str, table_name: str
) -> list[dict]:
    """Build a table's ``catalog_columns`` rows, with the fields that can be derived from its schema."""
    return [
        {
            "database_name": database_name,
            "table_schema": DEFAULT_SCHEMA,
            "table_name": table_name,
            "column_name": field.name,
            "ordinal_position": position,
            "data_type": (
                "character varying"
                if _declared_length(field)
                else native_type_name(field.dataType)
            ),
            "is_nullable": "YES" if field.nullable else "NO",
            "character_maximum_length": _declared_length(field),
            "numeric_precision": getattr(field.dataType, "precision", None),
            "numeric_scale": getattr(field.dataType, "scale", None),
        }
        for position, field in enumerate(schema, start=1)
    ]

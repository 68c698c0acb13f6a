"""Mappings and helpers for native database types and Spark types."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import substring_index
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    ByteType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    MapType,
    ShortType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
    VariantType,
)
from pyspark.sql.types import DataType

# Native type names, as reported by information_schema.columns.
INTEGER_TYPES = ["smallint", "integer", "bigint"]
FRACTIONAL_TYPES = ["numeric", "real", "double precision"]
TEXT_TYPES = ["text", "character varying", "character"]

# (native type name, Spark type it is read as, type family)
NATIVE_TYPES = [
    ("smallint", ShortType(), "integer"),
    ("integer", IntegerType(), "integer"),
    ("bigint", LongType(), "integer"),
    ("numeric", DecimalType(38, 18), "number"),
    ("real", FloatType(), "number"),
    ("double precision", DoubleType(), "number"),
    ("boolean", BooleanType(), "boolean"),
    ("text", StringType(), "text"),
    ("date", DateType(), "date"),
    ("timestamp without time zone", TimestampNTZType(), "timestamp"),
    ("timestamp with time zone", TimestampType(), "timestamp"),
    ("bytea", BinaryType(), "other"),
]

# Spark reads unrecognized native types as strings.
UNMAPPED_SPARK_TYPE = "StringType()"

TypeFormatter = Callable[[DataType], str]


def spark_type_name(data_type: DataType) -> str:
    """The spelling used in staged records, such as ``DecimalType(10,2)``."""
    return repr(data_type)


def sql_type_name(data_type: DataType) -> str:
    """Return the Spark SQL type name, such as ``decimal(10,2)``."""
    return data_type.simpleString()


def native_type_name(data_type: DataType) -> str:
    """Map a Spark type to the corresponding native database type name."""
    type_class = ShortType if isinstance(data_type, ByteType) else type(data_type)
    matching_names = (
        name
        for name, spark_type, _ in NATIVE_TYPES
        if isinstance(spark_type, type_class)
    )
    return next(matching_names, "json" if is_nested(data_type) else "text")


def is_nested(data_type: DataType) -> bool:
    return isinstance(data_type, (StructType, ArrayType, MapType, VariantType))


def is_temporal_spark_type(data_type: DataType) -> bool:
    """Check whether the Spark type is a date or timestamp, and so usable for a table's last-updated time."""
    return isinstance(data_type, (DateType, TimestampType, TimestampNTZType))


def is_temporal_native_type(native_type: Column) -> Column:
    """Check whether the native type is a date or timestamp, and so usable for a table's last-updated time."""
    return (native_type == "date") | native_type.startswith("timestamp")


def is_spark_type_name(type_name: Column) -> Column:
    """Check whether this is a Spark type name rather than a native one. Only Spark names contain parentheses."""
    return type_name.contains("(")


def base_type_name(type_name: Column) -> Column:
    """Strip the parameters from a Spark type name."""
    return substring_index(type_name, "(", 1)

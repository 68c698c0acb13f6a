"""Column declarations from a dump of each database's information_schema.columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    format_string,
    get,
    isnotnull,
    lit,
    map_from_arrays,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
)

from tablecensus.functions.types import UNMAPPED_SPARK_TYPE
from tablecensus.model import COLUMN_KEY, DEFAULT_SCHEMA, TABLE

# A type map lists one database engine's type names, so it should be small. This limit is a safeguard.
MAX_TYPE_NAMES = 10_000


def filter_by_schema(catalog: DataFrame, schema: str = DEFAULT_SCHEMA) -> DataFrame:
    """Filter the catalog to one schema, so that database and table name uniquely identify a table.

    Every operator with a ``declared`` parameter expects this output. Duplicate rows are not removed.
    """
    return catalog.filter(col("table_schema") == schema)


def declared_columns(declared: DataFrame, *extra_columns: str) -> DataFrame:
    """Return one row per declared column, with its key and ``extra_columns``."""
    return declared.select(*COLUMN_KEY, *extra_columns).distinct()


def declared_tables(declared: DataFrame, *extra_columns: str) -> DataFrame:
    """Return one row per table with its ``declarations``, sorted by position and then by name.

    The array size is bounded by the table's column count, which every database engine limits to a few thousand.
    """
    entry = struct("ordinal_position", "column_name", "data_type", *extra_columns)
    return declared.groupBy(TABLE).agg(
        sort_array(collect_set(entry)).alias("declarations")
    )


def column_entries(type_field: str = "data_type") -> Column:
    """Convert ``declarations`` to the ``columns`` array of a metadata record."""
    return transform(
        "declarations",
        lambda entry: struct(
            entry.column_name.alias("column_name"), entry[type_field].alias("data_type")
        ),
    )


def find_column_entry(entries: Column | str, name: Column) -> Column:
    """Return the first entry whose ``column_name`` exactly matches ``name``, or null if there is none."""
    return get(F.filter(entries, lambda entry: entry.column_name == name), 0)


def type_lookup(type_map: DataFrame, target_column: str) -> Column:
    """Build a literal map from native type names to the values of ``target_column``.

    A few types account for most columns, so a join on the type would be heavily skewed.
    """
    pairs = type_map.select("data_type", target_column).take(MAX_TYPE_NAMES + 1)
    if len(pairs) > MAX_TYPE_NAMES:
        raise ValueError(f"The type map has more than {MAX_TYPE_NAMES} names")
    keys, values = (
        lit([pair[index] for pair in pairs]).cast("array<string>") for index in (0, 1)
    )
    return map_from_arrays(keys, values)


def to_spark_type(native_type: Column, spark_types: Column) -> Column:
    """Convert a native type name to its Spark type name using a map from ``type_lookup``."""
    return coalesce(try_element_at(spark_types, native_type), lit(UNMAPPED_SPARK_TYPE))


def with_spark_types(declared: DataFrame, type_map: DataFrame) -> DataFrame:
    """Add ``spark_type``, the type that Spark would report when reading the column."""
    native_type = col("data_type")
    is_fixed_decimal = (
        (native_type == "numeric")
        & isnotnull("numeric_precision")
        & isnotnull("numeric_scale")
    )
    decimal_type = format_string(
        "DecimalType(%s,%s)", "numeric_precision", "numeric_scale"
    )
    mapped_type = to_spark_type(native_type, type_lookup(type_map, "spark_type"))
    return declared.withColumn(
        "spark_type", when(is_fixed_decimal, decimal_type).otherwise(mapped_type)
    )

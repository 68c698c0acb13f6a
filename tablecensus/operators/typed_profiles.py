"""Column profiles of typed tables, each from a single pass however wide the table is."""

from collections.abc import Callable, Iterator
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    coalesce,
    col,
    count,
    count_if,
    flatten,
    get,
    inline,
    isnull,
    lit,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType, DataType, StructField, StructType

from tablecensus.functions.times import iso_text, zoneless
from tablecensus.functions.types import holds_time, is_nested, sql_type_name
from tablecensus.sources.tables import by_position


def _comparable(value: Column, data_type: DataType) -> Column:
    """Nested values are compared and shown by their JSON text."""
    return to_json(value) if is_nested(data_type) else value


def _as_text(value: Column, data_type: DataType) -> Column:
    return (
        iso_text(zoneless(value, data_type))
        if holds_time(data_type)
        else value.cast("string")
    )


def profile_columns(table: DataFrame) -> DataFrame:
    """Each column's nulls, exact distinct count, and least and greatest value as text.

    The table is turned into one row per cell, with a slot for each type so that values keep their own order.
    """
    renamed, columns = by_position(table)
    flat, values = by_position(
        renamed.select(
            [_comparable(c, f.dataType) for c, f in zip(columns, table.schema)]
        )
    )
    types = [field.dataType for field in flat.schema]
    slots = {
        data_type: f"slot_{no}" for no, data_type in enumerate(dict.fromkeys(types))
    }

    def cell(position: int) -> Column:
        filled = {types[position]: values[position]}
        fields = [
            filled.get(kind, lit(None).cast(kind)).alias(slot)
            for kind, slot in slots.items()
        ]
        return struct(lit(position).alias("position"), *fields)

    def extreme(pick: Callable[[str], Column]) -> Column:
        return coalesce(*(_as_text(pick(slot), kind) for kind, slot in slots.items()))

    cells = flat.select(inline(array(*map(cell, range(len(types))))))
    counts = cells.groupBy(cells.columns).count()
    # A row of weight 0 per column keeps the columns of an empty table in the result.
    seeds = table.sparkSession.range(0, len(types), 1, 1).selectExpr(
        "int(id) AS position", "0L AS count"
    )
    is_null = reduce(and_, map(isnull, slots.values()))
    return (
        counts.unionByName(seeds, allowMissingColumns=True)
        .groupBy("position")
        .agg(
            get(lit(table.columns), "position").alias("column_name"),
            F.sum("count").alias("row_count"),
            F.sum(when(is_null, col("count"))).alias("null_count"),
            count_if(~is_null).alias("distinct_count"),
            extreme(F.min).alias("min_value"),
            extreme(F.max).alias("max_value"),
        )
        .drop("position")
    )


def _leaves(
    path: str, data_type: DataType, value: Column, repeated: bool
) -> Iterator[Column]:
    """The aggregates of each leaf under a field. Inside arrays, ``value`` is the array of all its slots."""
    if isinstance(data_type, StructType):
        names = [f"field_{position}" for position in range(len(data_type))]
        neutral = StructType(
            [StructField(name, field.dataType) for name, field in zip(names, data_type)]
        )
        renamed = value.cast(ArrayType(neutral) if repeated else neutral)
        for name, field in zip(names, data_type):
            yield from _leaves(
                f"{path}.{field.name}", field.dataType, renamed.getField(name), repeated
            )
    elif isinstance(data_type, ArrayType):
        elements = flatten(array_compact(value)) if repeated else value
        yield from _leaves(f"{path}[]", data_type.elementType, elements, repeated=True)
    else:
        slots = F.sum(array_size(value)) if repeated else count("*")
        filled = F.sum(array_size(array_compact(value))) if repeated else count(value)
        yield struct(
            lit(path).alias("field_path"),
            lit(sql_type_name(data_type)).alias("sql_type"),
            coalesce(slots, lit(0)).alias("slot_count"),
            coalesce(filled, lit(0)).alias("filled_count"),
        )


def profile_leaves(table: DataFrame) -> DataFrame:
    """How many slots each leaf field has, at any depth of structs and arrays, and how many are filled."""
    renamed, columns = by_position(table)
    leaves = [
        leaf
        for field, column in zip(table.schema, columns)
        for leaf in _leaves(field.name, field.dataType, column, repeated=False)
    ]
    return renamed.agg(array(*leaves).alias("leaves")).select(inline("leaves"))

"""Detect sudden shifts in column fill rates, such as when a feed breaks or a column is added or retired."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    first,
    get,
    inline,
    isnotnull,
    isnull,
    lit,
    map_from_entries,
    map_keys,
    sort_array,
    sqrt,
    struct,
    transform,
    try_divide,
    try_element_at,
    when,
)

from tablecensus.functions.times import month_start
from tablecensus.model import COLUMN_KEY, TABLE
from tablecensus.operators.landed import (
    cells_with_row_sentinel,
    explode_cells,
    row_counts,
)


def _monthly_fill_counts(landed: DataFrame) -> DataFrame:
    """Return two maps per column, keyed by export month: non-null counts (``filled``) and table row counts (``rows``).

    Map size is bounded by the number of months, and window partition size by the table's column count.
    """
    with_month = landed.withColumn("month", month_start(col("exported_at")))
    cells = explode_cells(
        with_month, "row_id", "month", cells=cells_with_row_sentinel(lit(""))
    )
    table_row_counts = first(
        when(isnull("column_name"), col("filled")), ignorenulls=True
    )
    return (
        row_counts(cells.filter(isnotnull("cell_text")), "column_name", "month")
        .groupBy(COLUMN_KEY)
        .agg(
            map_from_entries(collect_list(struct("month", "row_count"))).alias("filled")
        )
        .withColumn("rows", table_row_counts.over(Window.partitionBy(TABLE)))
        .filter(isnotnull("column_name"))
    )


def detect_fill_rate_shifts(landed: DataFrame, min_z_score: float = 4.0) -> DataFrame:
    """Return months in which a column's fill rate differs significantly from the table's previous non-empty month.

    Uses a two-proportion z-test, so small samples need a larger shift to be flagged than large ones.
    """
    months = sort_array(map_keys("rows"))
    month_pairs = transform(
        months,
        lambda month, index: struct(
            month.alias("month"), get(months, index - 1).alias("previous_month")
        ),
    )
    rows, previous_rows = (
        try_element_at("rows", col(month)) for month in ("month", "previous_month")
    )
    filled, previous_filled = (
        coalesce(try_element_at("filled", col(month)), lit(0))
        for month in ("month", "previous_month")
    )
    pooled_rate = (filled + previous_filled) / (rows + previous_rows)
    standard_error = sqrt(
        pooled_rate * (1 - pooled_rate) * (1 / rows + 1 / previous_rows)
    )
    return (
        _monthly_fill_counts(landed)
        .select("*", inline(month_pairs))
        .select(
            *COLUMN_KEY,
            "month",
            "previous_month",
            rows.alias("row_count"),
            (filled / rows).alias("filled_share"),
            (previous_filled / previous_rows).alias("previous_share"),
            try_divide(
                filled / rows - previous_filled / previous_rows, standard_error
            ).alias("z_score"),
        )
        .filter(F.abs("z_score") >= min_z_score)
    )

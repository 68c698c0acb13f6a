"""Row counts over time: growth, anomalies and forecasts.

Each operator first deduplicates to one record per table and day or week. Window partitions are therefore
bounded by the date range, regardless of how often a table was recorded.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    datediff,
    expr,
    greatest,
    isnotnull,
    lag,
    lit,
    median,
    try_divide,
    when,
)

from tablecensus.functions.times import SECONDS_PER_DAY, seconds_between, week_start
from tablecensus.model import TABLE
from tablecensus.operators.runs import get_latest_records

MAX_INT32 = 2**31 - 1


def _daily_counts(history: DataFrame) -> DataFrame:
    with_date = history.withColumn("run_date", col("extracted_at").cast("date"))
    return get_latest_records(with_date, "row_count", per=["run_date"])


def weekly_growth(history: DataFrame) -> DataFrame:
    """Return each table's latest row count per recorded week and its change from the previous recorded week."""
    with_week = history.withColumn("week_start", week_start(col("extracted_at")))
    weekly_counts = get_latest_records(
        with_week, "row_count", "extracted_at", per=["week_start"]
    )
    window = Window.partitionBy(TABLE).orderBy("week_start")
    previous_count = lag("row_count").over(window)
    elapsed_seconds = seconds_between(
        lag("extracted_at").over(window), col("extracted_at")
    )
    change = col("row_count") - previous_count
    return weekly_counts.select(
        *TABLE,
        "week_start",
        "row_count",
        change.alias("row_change"),
        (change / (elapsed_seconds.cast("double") / SECONDS_PER_DAY)).alias(
            "rows_per_day"
        ),
        try_divide(change, previous_count).alias("growth_ratio"),
    )


def detect_anomalies(
    history: DataFrame, min_changes: int = 8, tolerance: float = 10
) -> DataFrame:
    """Return days whose row count change is more than ``tolerance`` MADs from the table's median change.

    The median and the median absolute deviation (MAD) are used because both are robust to outliers.
    """
    table_window = Window.partitionBy(TABLE)
    ordered_window = table_window.orderBy("run_date")
    deltas = _daily_counts(history).select(
        *TABLE,
        "run_date",
        (col("row_count") - lag("row_count").over(ordered_window)).alias("change"),
        datediff("run_date", lag("run_date").over(ordered_window)).alias("days"),
    )
    deviation = F.abs(col("daily_change") - col("usual_change"))
    direction = when(col("daily_change") > col("usual_change"), "leap").otherwise(
        "drop"
    )
    return (
        deltas.filter(isnotnull("change"))
        .withColumn("daily_change", expr("(change - pmod(change, days)) div days"))
        .withColumns(
            {
                "usual_change": median("daily_change").over(table_window),
                "changes": count("*").over(table_window),
            }
        )
        .filter(col("changes") >= min_changes)
        .withColumn("spread", median(deviation).over(table_window))
        .filter(deviation > tolerance * greatest("spread", lit(1)))
        .select(
            *TABLE,
            "run_date",
            "daily_change",
            "usual_change",
            "spread",
            direction.alias("direction"),
        )
    )


def forecast(history: DataFrame, target_day: date, min_points: int = 5) -> DataFrame:
    """Fit each table's daily growth by least squares and forecast its row count on ``target_day``.

    Sums use exact decimals. With doubles, a slow trend on counts in the billions would be lost to rounding,
    and a constant table would get a slope that depends on summation order.
    """

    def decimal_sum(value: Column) -> Column:
        return F.sum(value).cast("decimal(38,0)")

    # Days are counted from the target day, so the line's intercept is the forecast.
    x = datediff("run_date", lit(target_day)).cast("long")
    y = col("row_count").cast("decimal(19,0)")
    n = count("*")
    sx = decimal_sum(x)
    sy = decimal_sum(y)
    sxx = decimal_sum(x * x)
    sxy = decimal_sum(x * y)
    determinant = (n * sxx - sx * sx).cast("double")
    regressions = (
        _daily_counts(history)
        .groupBy(TABLE)
        .agg(
            n.cast("int").alias("point_count"),
            try_divide((n * sxy - sx * sy).cast("double"), determinant).alias(
                "rows_per_day"
            ),
            try_divide((sy * sxx - sx * sxy).cast("double"), determinant).alias(
                "intercept"
            ),
            when(
                F.min("row_count") == F.max("row_count"),
                F.min("row_count").cast("double"),
            ).alias("constant"),
        )
    )
    return (
        regressions.filter(col("point_count") >= min_points)
        .withColumn(
            "forecast_rows", greatest(coalesce("constant", "intercept"), lit(0.0))
        )
        .withColumn("exceeds_int32", col("forecast_rows") > MAX_INT32)
        .drop("intercept", "constant")
    )

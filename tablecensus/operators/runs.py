"""Common views of the extraction run history.

A run is identified by (database_name, extracted_at). A table's latest record is the one with the greatest
extracted_at, with record_id as the tie-breaker. It is selected with an aggregation rather than a window, which
allows partial aggregation before the shuffle and needs no separate deduplication step.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, size, spark_partition_id, struct

from tablecensus.model import DATABASE_KEY, RUN_KEY, TABLE
from tablecensus.operators.sequences import with_neighbours
from tablecensus.operators.skew import spread_join, with_group_totals
from tablecensus.sources.storage import materialize

TIME_COLUMNS = ["extracted_at"]
RECORD_ORDER = ["extracted_at", "record_id"]


def with_column_count(records: DataFrame) -> DataFrame:
    return records.withColumn("column_count", size("columns.column_name"))


def deduplicate_records(history: DataFrame, *fields: Column | str) -> DataFrame:
    """Return distinct records, projected to the table key, the ordering columns and the given fields."""
    return history.select(*TABLE, *RECORD_ORDER, *fields).distinct()


def get_latest_records(
    history: DataFrame, *fields: str, per: Sequence[str] = ()
) -> DataFrame:
    """Return the given fields of the latest record for each table, optionally also grouped by the ``per`` columns."""
    latest_record = max_by(struct(*fields), struct(*RECORD_ORDER))
    return (
        history.groupBy(*TABLE, *per)
        .agg(latest_record.alias("newest"))
        .select(*TABLE, *per, "newest.*")
    )


def build_run_table(history: DataFrame) -> DataFrame:
    """Return each run with its record ``count``, materialized so that all run-level queries share one scan."""
    return materialize(history.groupBy(RUN_KEY).count())


def with_database_facts(
    tables: DataFrame, history: DataFrame, *aggregates: Column
) -> DataFrame:
    """Join each table to aggregates over its database's runs, handling skew from databases with many tables."""
    databases = (
        build_run_table(history)
        .groupBy(DATABASE_KEY)
        .agg(F.sum("count").alias("records"), *aggregates)
    )
    return with_group_totals(
        tables, databases, DATABASE_KEY, "records", spread_by=["table_name"]
    ).drop("records")


def latest_run_tables(history: DataFrame, *fields: str) -> DataFrame:
    """Return the tables in each database's latest run, with ``extracted_at`` and the given fields."""
    tables = get_latest_records(history, "extracted_at", *fields)
    with_latest_run = with_database_facts(
        tables, history, F.max("extracted_at").alias("latest_run")
    )
    return with_latest_run.filter(col("extracted_at") == col("latest_run")).drop(
        "latest_run"
    )


def latest_run_records(history: DataFrame) -> DataFrame:
    """Return all distinct records in each database's latest run. A table recorded twice keeps both records."""
    runs = build_run_table(history)
    latest_runs = runs.groupBy(DATABASE_KEY).agg(
        F.max("extracted_at").alias("extracted_at")
    )
    salt_cols = ["record_id", spark_partition_id()]
    return spread_join(
        history, latest_runs, RUN_KEY, salt_cols, how="left_semi", sizes=runs
    ).distinct()


def with_adjacent_runs(runs: DataFrame) -> DataFrame:
    """Return each run from ``build_run_table`` with its database's ``previous_run`` and ``next_run`` timestamps."""
    return with_neighbours(
        runs.select(RUN_KEY),
        DATABASE_KEY,
        TIME_COLUMNS,
        before=TIME_COLUMNS,
        after=TIME_COLUMNS,
    ).select(
        *RUN_KEY,
        col("previous.extracted_at").alias("previous_run"),
        col("next.extracted_at").alias("next_run")
    )

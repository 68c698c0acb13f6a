"""Track table changes across runs: schema versions, schema drift, lifecycle events and renames."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    arrays_zip,
    coalesce,
    col,
    count_if,
    inline,
    isnotnull,
    isnull,
    lit,
    map_from_entries,
    map_values,
    map_zip_with,
    posexplode,
    size,
    stack,
    struct,
    when,
)

from tablecensus.functions.times import time_literal, week_start
from tablecensus.functions.types import base_type_name, is_spark_type_name
from tablecensus.model import RUN_KEY, TABLE
from tablecensus.operators.declarations import to_spark_type, type_lookup
from tablecensus.operators.graphs import follow_chains
from tablecensus.operators.runs import (
    RECORD_ORDER,
    TIME_COLUMNS,
    deduplicate_records,
    get_latest_records,
    with_adjacent_runs,
    build_run_table,
)
from tablecensus.operators.sequences import Timeline, per_timeline, with_neighbours
from tablecensus.operators.skew import spread_join
from tablecensus.sources.storage import materialize


def schema_versions(history: DataFrame) -> DataFrame:
    """Collapse each table's consecutive records with equal ``columns`` into versions with validity intervals."""

    def build_versions(records: DataFrame, timeline: Timeline) -> DataFrame:
        return timeline.walk(
            timeline.stretches(deduplicate_records(records, "columns"), ["columns"])
        )

    return per_timeline(history, TABLE, RECORD_ORDER, build_versions).select(
        *TABLE,
        col("row_no").cast("int").alias("version_no"),
        col("extracted_at").alias("valid_from"),
        col("next_time").alias("valid_to"),
        col("length").alias("record_count"),
        size("columns").alias("column_count"),
        "columns",
    )


def _types_differ(old: Column, new: Column, spark_types: Column) -> Column:
    """Check whether two types differ: by full name within a type system, by base type between native and Spark."""

    def to_base_type(name: Column) -> Column:
        return base_type_name(
            when(is_spark_type_name(name), name).otherwise(
                to_spark_type(name, spark_types)
            )
        )

    return when(
        is_spark_type_name(old) == is_spark_type_name(new), old != new
    ).otherwise(to_base_type(old) != to_base_type(new))


def _changed_records(history: DataFrame) -> DataFrame:
    """Return records whose ``columns`` differ from those of the table's preceding record (``previous.columns``)."""
    paired = with_neighbours(
        history.select(*TABLE, *RECORD_ORDER, "columns"),
        TABLE,
        RECORD_ORDER,
        before=["columns"],
    )
    return paired.filter(col("columns") != col("previous.columns"))


def schema_drift(history: DataFrame, type_map: DataFrame) -> DataFrame:
    """Return one row per column added, dropped or retyped since the table's preceding record."""
    type_pairs = map_zip_with(
        map_from_entries("previous.columns"),
        map_from_entries("columns"),
        lambda name, old, new: struct(
            name.alias("column_name"), old.alias("old_type"), new.alias("new_type")
        ),
    )
    old_type = col("old_type")
    new_type = col("new_type")
    change_kind = (
        when(old_type.isNull(), "added")
        .when(new_type.isNull(), "dropped")
        .when(
            _types_differ(old_type, new_type, type_lookup(type_map, "spark_type")),
            "retyped",
        )
    )
    return (
        _changed_records(history)
        .select(*TABLE, *RECORD_ORDER, inline(map_values(type_pairs)))
        .withColumn("change_kind", change_kind)
        .filter(isnotnull("change_kind"))
        .select(
            "record_id",
            "column_name",
            *TABLE,
            "extracted_at",
            "change_kind",
            "old_type",
            "new_type",
        )
    )


def column_renames(history: DataFrame, type_map: DataFrame) -> DataFrame:
    """Detect column renames, where a record drops one column and adds another with the same type and position."""
    column_pairs = arrays_zip(
        col("previous.columns").alias("old"), col("columns").alias("new")
    )
    old, new = col("place.old"), col("place.new")
    is_dropped = ~array_contains("columns.column_name", old.column_name)
    is_added = ~array_contains("previous.columns.column_name", new.column_name)
    is_retyped = _types_differ(
        old.data_type, new.data_type, type_lookup(type_map, "spark_type")
    )
    return (
        _changed_records(history)
        .select("*", posexplode(column_pairs).alias("index", "place"))
        .filter(
            (old.column_name != new.column_name) & is_dropped & is_added & ~is_retyped
        )
        .select(
            "record_id",
            (col("index") + 1).alias("column_position"),
            *TABLE,
            "extracted_at",
            old.column_name.alias("old_name"),
            new.column_name.alias("new_name"),
        )
    )


def compact_history(history: DataFrame, keep_all_from: datetime) -> DataFrame:
    """Return the records to retain, with all their fields and a retention ``reason``.

    Retains each table's first record, every schema change, all records since ``keep_all_from`` and each week's last.
    """
    paired = with_neighbours(
        history, TABLE, RECORD_ORDER, before=["columns"], after=TIME_COLUMNS
    )
    next_in_same_week = week_start(col("next.extracted_at")).eqNullSafe(
        week_start(col("extracted_at"))
    )
    reason = (
        when(isnull("previous"), "first")
        .when(col("columns") != col("previous.columns"), "schema_change")
        .when(col("extracted_at") >= time_literal(keep_all_from), "recent")
        .when(~next_in_same_week, "week_end")
    )
    return (
        paired.withColumn("reason", reason)
        .filter(isnotnull("reason"))
        .drop("previous", "next")
    )


def _presence_changes(history: DataFrame, *extra_columns: str) -> DataFrame:
    """Return one row each time a table is added to (``present``) or removed from a database between consecutive runs.

    A table counts as added if it is absent from the database's previous run, and as removed at the next run if it is
    absent from that one. ``extra_columns`` come from its latest record in the run where it is present.
    """

    def build_observations(records: DataFrame, timeline: Timeline) -> DataFrame:
        deduped = (
            get_latest_records(records, *extra_columns, per=TIME_COLUMNS)
            if extra_columns
            else records.distinct()
        )
        return timeline.walk(deduped, before=TIME_COLUMNS, after=TIME_COLUMNS)

    records = history.select(
        *TABLE, *(RECORD_ORDER if extra_columns else TIME_COLUMNS), *extra_columns
    )
    observations = per_timeline(records, TABLE, TIME_COLUMNS, build_observations)
    runs = build_run_table(history)
    joined = spread_join(
        observations,
        with_adjacent_runs(runs),
        RUN_KEY,
        spread_by=["table_name"],
        sizes=runs,
    )

    def build_event(side: str, present: bool, at: str, last_seen_at: str) -> Column:
        is_absent = isnotnull(f"{side}_run") & ~col(f"{side}_run").eqNullSafe(
            col(f"{side}.extracted_at")
        )
        fields = (
            lit(present).alias("present"),
            col(at).alias("at"),
            col(last_seen_at).alias("last_seen_at"),
        )
        return when(is_absent, struct(*fields))

    added = build_event(
        "previous", True, at="extracted_at", last_seen_at="previous.extracted_at"
    )
    removed = build_event("next", False, at="next_run", last_seen_at="extracted_at")
    return joined.select(*TABLE, *extra_columns, inline(array(added, removed))).filter(
        isnotnull("present")
    )


def lifecycle(history: DataFrame) -> DataFrame:
    """Return table lifecycle events (``appeared``, ``vanished`` or ``returned``) for each run."""
    kind = (
        when(~col("present"), "vanished")
        .when(isnull("last_seen_at"), "appeared")
        .otherwise("returned")
    )
    events = _presence_changes(history)
    return events.select(
        *TABLE,
        col("at").alias("extracted_at"),
        kind.alias("event_kind"),
        "last_seen_at",
    )


def table_renames(history: DataFrame) -> DataFrame:
    """Detect table renames, where a run removes exactly one table and adds exactly one with the same column name list."""
    with_column_names = history.withColumn("names", col("columns.column_name"))
    is_present = col("present")
    return (
        _presence_changes(with_column_names, "names")
        .groupBy("database_name", col("at").alias("renamed_at"), "names")
        .agg(
            F.max(when(~is_present, col("table_name"))).alias("old_name"),
            F.max(when(is_present, col("table_name"))).alias("new_name"),
            ((count_if(is_present) == 1) & (count_if(~is_present) == 1)).alias(
                "unambiguous"
            ),
        )
        .filter("unambiguous")
        .select("database_name", "old_name", "renamed_at", "new_name")
    )


def rename_chains(renames: DataFrame) -> DataFrame:
    """Resolve each rename from ``table_renames`` to the table's final name by following subsequent renames."""
    # Split each rename into two events: releasing the old name and acquiring the new one.
    events = materialize(renames).select(
        "database_name",
        "renamed_at",
        "new_name",
        struct("database_name", "old_name", "renamed_at").alias("node"),
        stack(lit(2), "old_name", lit(1), "new_name", lit(0)).alias(
            "table_name", "frees"
        ),
    )
    paired = with_neighbours(events, TABLE, ["renamed_at"], after=["node", "frees"])
    # If a name is acquired again before it is released, both renames share the rest of the chain: an edge of length 0.
    edges = paired.filter(col("frees") == 0).select(
        "node",
        "new_name",
        col("next.node").alias("successor"),
        coalesce("next.frees", lit(0)).alias("distance"),
        col("new_name").alias("end"),
    )
    return follow_chains(edges).select(
        "node.*",
        "new_name",
        col("end").alias("final_name"),
        col("distance").alias("later_renames"),
    )

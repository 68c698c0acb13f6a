"""Small test cases with hand-computed expected results, most of them at boundary values."""

import json
from datetime import date, timedelta

import pytest

from tablecensus.operators import fleet
from tablecensus.plans.registry import JOBS
from tests.support import (
    assert_same_rows,
    parse_timestamp,
    make_catalog_row,
    make_text_catalog_rows,
    collect_rows,
)

MONDAY = parse_timestamp("2024-01-01")
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
INSTANT = timedelta(microseconds=1)


@pytest.fixture
def answer(spark, make_folder):
    """Return a helper that runs a job on the given tables and compares the selected columns with the expected rows."""

    def assert_job_output(job_name, columns, expected, **tables):
        assert_same_rows(
            collect_rows(
                JOBS[job_name](spark, make_folder(**tables)).select(columns.split())
            ),
            expected,
        )

    return assert_job_output


def make_table_record(
    table, extracted_at, rows=1, updated="", columns=(), database="db"
):
    return (
        extracted_at,
        database,
        table,
        rows,
        updated,
        [(*column.split(":"), "text")[:2] for column in columns],
    )


def make_landed_row(table, exported_at=MONDAY, database="db", **cells):
    return database, table, exported_at, list(cells.items())


def add_row_ids(*rows):
    return [(row_id, *values) for row_id, values in enumerate(rows, start=1)]


def test_freshness_status_at_each_boundary(answer):
    ages = [
        -HOUR - INSTANT,
        -HOUR,
        timedelta(0),
        INSTANT,
        DAY + 999_999 * INSTANT,
        DAY + timedelta(seconds=1),
    ]
    timestamps = [
        *((MONDAY - age).isoformat() for age in ages),
        "2023-12-31T18:00:00-05:00",
        "2023-02-30",
    ]
    outcomes = [
        (-3601, "future"),
        (-3600, "run_clock"),
        (0, "run_clock"),
        (0, "fresh"),
        (86400, "fresh"),
    ]
    outcomes += [(86401, "stale"), (3600, "fresh"), (None, "unreadable")]
    history = add_row_ids(
        *(
            make_table_record(timestamp, MONDAY, updated=timestamp)
            for timestamp in timestamps
        )
    )
    expected = [
        (timestamp, *outcome) for timestamp, outcome in zip(timestamps, outcomes)
    ]
    answer(
        "freshness_report",
        "table_name age_seconds status",
        expected,
        metadata_history=history,
    )


def test_timestamp_within_one_hour_after_run_is_clock_fallback(answer):
    cases = [
        ("early", -INSTANT, 1),
        ("empty", 0 * HOUR, 0),
        ("timeless", HOUR, 1),
        ("late", HOUR + INSTANT, 1),
    ]
    cases += [("mixed", HOUR, 1), ("mixed", -HOUR, 1)]
    history = add_row_ids(
        *(
            make_table_record(table, MONDAY, rows, (MONDAY + offset).isoformat())
            for table, offset, rows in cases
        )
    )
    expected = [
        ("empty", 1, 1, "empty_table"),
        ("timeless", 1, 1, "no_time_column"),
        ("mixed", 2, 1, "intermittent"),
    ]
    columns = "table_name record_count clocked_count likely_cause"
    answer("clock_fallback_audit", columns, expected, metadata_history=history * 2)


def test_stalled_period_requires_three_records_and_fourteen_days(answer):
    offsets_by_table = {
        "exact": [DAY, 14 * DAY],
        "shorter": [DAY, 14 * DAY - INSTANT],
        "two": [20 * DAY],
    }
    records = [
        make_table_record(table, MONDAY + offset)
        for table, offsets in offsets_by_table.items()
        for offset in [0 * DAY, *offsets]
    ]
    history = add_row_ids(
        *records, make_table_record("exact", MONDAY + 15 * DAY, rows=2)
    )
    expected = [("exact", MONDAY + 14 * DAY, 3, False)]
    answer(
        "stalled_periods",
        "table_name stalled_to record_count ongoing",
        expected,
        metadata_history=history,
    )


def test_gap_of_one_and_a_half_times_median_is_not_a_missed_run(answer):
    second = timedelta(seconds=1)
    start_times = {
        "exact": MONDAY,
        "longer": MONDAY - second,
        "rounded": MONDAY - second + INSTANT,
    }
    runs = [
        (name, run_time)
        for name, start in start_times.items()
        for run_time in (start, *(MONDAY + n * DAY for n in (3, 5, 7)))
    ]
    history = add_row_ids(
        *(make_table_record("t", run_time, database=name) for name, run_time in runs)
    )
    expected = [("longer", 259_201, 172_800.0)]
    answer(
        "missed_runs",
        "database_name gap_seconds usual_seconds",
        expected,
        metadata_history=history,
    )


def test_negative_daily_change_is_rounded_down(answer):
    # Over two days, -21 rows floors to -11 per day (an anomaly), while +21 floors to 10 per day (not an anomaly).
    baseline = [
        make_table_record(table, MONDAY + day * DAY, 100)
        for table in ("down", "up")
        for day in range(8)
    ]
    history = add_row_ids(
        *baseline,
        make_table_record("down", MONDAY + 9 * DAY, 79),
        make_table_record("up", MONDAY + 9 * DAY, 121),
    )
    expected = [("down", -11, "drop")]
    answer(
        "row_count_anomalies",
        "table_name daily_change direction",
        expected,
        metadata_history=history,
    )


def test_weekly_totals_include_run_at_monday_midnight_cutoff(answer):
    history = add_row_ids(
        make_table_record("t", MONDAY + 14 * DAY, 5),
        make_table_record("t", MONDAY + 21 * DAY + INSTANT, 8),
    )
    expected = [(date(2024, 1, 15), 5), (date(2024, 1, 22), 5), (date(2024, 1, 29), 8)]
    answer(
        "catalog_weekly_totals", "as_of total_rows", expected, metadata_history=history
    )


def test_importance_of_two_linked_tables(answer):
    # Each iteration updates the referencing table's score s to 0.075 + 0.425 * (1 - s), which converges to 20/57.
    orders_score = 20 / 57 + (0.5 - 20 / 57) * 0.425**20
    catalog = [
        *make_text_catalog_rows("db", "orders", ["user_id", "users_id"]),
        *make_text_catalog_rows("db", "users", ["id"]),
    ]
    expected = [("orders", 0, 1, orders_score), ("users", 1, 0, 1 - orders_score)]
    answer(
        "table_importance",
        "table_name in_links out_links importance",
        expected,
        catalog_columns=catalog,
    )


def test_backlog_counts_only_rows_after_the_last_run(answer):
    answer(
        "extraction_backlog",
        "entry_id status new_rows",
        [(1, "unchanged", 0), (2, "changed", 1), (3, "never_extracted", 1)],
        work_list=add_row_ids(*(("db", table, None) for table in "abca")),
        metadata_history=add_row_ids(
            make_table_record("a", MONDAY), make_table_record("b", MONDAY)
        ),
        landed_rows=2
        * add_row_ids(
            make_landed_row("a"),
            make_landed_row("b"),
            make_landed_row("b", MONDAY + INSTANT),
            make_landed_row("c"),
            make_landed_row("unlisted"),
        ),
    )


def test_column_rename_requires_new_name_with_same_type_and_position(answer):
    before = ["a", "b", "old", "count:integer"]
    after = ["b", "a", "new", "total:date"]
    history = add_row_ids(
        make_table_record("t", MONDAY, columns=before),
        make_table_record("t", MONDAY + DAY, columns=after),
    )
    answer(
        "column_renames",
        "column_position old_name new_name",
        [(3, "old", "new")],
        metadata_history=history,
    )


def test_returns_three_most_frequent_value_shapes(answer):
    values = ["12", "7", "300", "Ann Lee", "é", "a1@b.de", "1-2", "0.5"]
    landed_rows = 2 * add_row_ids(
        *(make_landed_row("t", value=text) for text in [*values, None])
    )
    expected = [(1, "9", 3, 3 / 8), (2, "a", 2, 2 / 8), (3, "9-9", 1, 1 / 8)]
    answer(
        "column_value_shapes",
        "shape_rank shape frequency share",
        expected,
        landed_rows=landed_rows,
    )


def test_fill_rate_drop_to_zero_requires_eight_rows_per_month_to_be_flagged(answer):
    # When the fill rate drops from 100% to 0% with n rows per month, the z-score is -sqrt(2 * n).
    monthly_values = (MONDAY - DAY, "x"), (MONDAY, None)
    rows = [
        make_landed_row(f"t{size}", exported_at, value=text)
        for size in (7, 8)
        for exported_at, text in monthly_values
        for _ in range(size)
    ]
    answer(
        "column_fill_shifts",
        "table_name month z_score",
        [("t8", MONDAY.date(), -4.0)],
        landed_rows=add_row_ids(*rows),
    )


def test_all_references_to_an_empty_parent_are_orphans(answer):
    tables = {"orders": ["user_id", "shop_id"], "users": ["id"], "shops": ["id"]}
    orders = [
        make_landed_row("orders", user_id=user_id, shop_id="5")
        for user_id in ("1", "2", "2", "01", None)
    ]
    answer(
        "orphan_references",
        "parent_table reference_count orphan_count orphan_values parent_landed",
        [("users", 4, 3, 2, True), ("shops", 5, 5, 1, False)],
        catalog_columns=[
            column
            for table, names in tables.items()
            for column in make_text_catalog_rows("db", table, names)
        ],
        landed_rows=2 * add_row_ids(make_landed_row("users", id="1"), *orders),
    )


def test_tag_coverage(answer):
    tags = (
        ("a", "email"),
        ("a", "email"),
        ("b", "code"),
        ("b", "flag"),
        ("gone", "code"),
    )
    answer(
        "tag_coverage",
        "team declared_columns tagged_columns disputed_columns stale_tags tagged_share",
        [("unassigned", 4, 2, 1, 1, 0.5)],
        catalog_columns=make_text_catalog_rows("db", "t", "abcd"),
        column_tags=add_row_ids(
            *(("db", "t", column, tag, MONDAY) for column, tag in tags)
        ),
    )


def test_untagged_column_inherits_majority_tag_from_identical_schemas(answer):
    catalog = [
        column
        for database in "pqrs"
        for column in make_text_catalog_rows(database, "t", "ab")
    ]
    answer(
        "inherited_column_tags",
        "database_name column_name tag votes voters",
        [("s", "a", "phone", 2, 3)],
        catalog_columns=[*catalog, *make_text_catalog_rows("wider", "t", "abc")],
        column_tags=add_row_ids(
            *(
                (db, "t", "a", tag, MONDAY)
                for db, tag in zip("pqr", ["code", "phone", "phone"])
            )
        ),
    )


def test_duplicate_table_detection_ignores_order_but_not_duplicate_rows_or_missing_cells(
    answer,
):
    row_a = {"a": "1", "b": None}
    row_b = {"a": "2", "b": "x"}
    replicas = {
        "same": [dict(reversed(row_b.items())), row_a],
        "twice": [row_a, row_b, row_b],
        "absent": [{"a": "1"}, row_b],
    }
    rows = [
        make_landed_row(name, database="backup", **cells)
        for name, table_rows in replicas.items()
        for cells in table_rows
    ]
    answer(
        "copied_tables",
        "table_name leader_database leader_table group_size database_count row_count",
        [(table, "backup", "same", 3, 2, 2) for table in ("t", "split", "same")],
        landed_rows=2
        * add_row_ids(
            make_landed_row("split", **row_a),
            make_landed_row("t", **row_a),
            make_landed_row("t", **row_b),
        ),
        replica_rows=add_row_ids(make_landed_row("split", **row_b), *rows),
    )


def test_export_completeness_includes_rows_exported_exactly_at_run_time(answer):
    noon, midnight = MONDAY + 12 * HOUR, MONDAY + DAY
    records = (
        make_table_record("t", noon, 9),
        make_table_record("t", noon, 1),
        make_table_record("t", midnight, 2),
        make_table_record("silent", midnight, 4),
    )
    exports = [
        make_landed_row("t", noon),
        make_landed_row("t", noon + INSTANT),
        make_landed_row("t", midnight),
        make_landed_row("new", midnight),
    ]
    answer(
        "export_completeness",
        "table_name extracted_at landed_count missing_rows status",
        [
            ("t", noon, 1, 0, "complete"),
            ("t", midnight, 3, -1, "surplus"),
            ("silent", midnight, 0, 4, "short"),
            ("new", midnight, 1, None, "unrecorded"),
        ],
        exporter_history=add_row_ids(*records),
        landed_rows=2
        * add_row_ids(
            *exports,
            make_landed_row("t", midnight + INSTANT),
            make_landed_row("t", database="no runs"),
        ),
    )


def test_quality_gate_infers_rules_from_twenty_rows_and_quarantines_failing_rows_once(
    spark, make_folder, tmp_path
):
    baseline = [
        make_landed_row(
            "t", MONDAY - INSTANT, id=f"{i}", kind=f"k{i % 10}", few="x" if i else None
        )
        for i in range(20)
    ]
    new_rows = [
        make_landed_row("t", id=text, kind=kind)
        for text, kind in [("20", "k1"), ("3", "k10"), ("x", None), ("x", "k1")]
    ]
    input_dir = make_folder(landed_rows=2 * add_row_ids(*baseline, *new_rows))
    summary_df = JOBS["profile_quality_gate"](spark, input_dir, str(tmp_path)).drop(
        "database_name", "table_name"
    )
    assert sorted(collect_rows(summary_df)) == [
        ("id", "numeric", 4, 2, 23),
        ("id", "required", 4, 0, None),
        ("id", "unique", 4, 3, 22),
        ("kind", "known_values", 4, 1, 22),
        ("kind", "required", 4, 1, 23),
    ]
    quarantine_df = spark.read.parquet(f"{tmp_path}/quarantine").selectExpr(
        "row_id", "size(cells)", "size(broken_rules)"
    )
    assert sorted(collect_rows(quarantine_df)) == [(22, 2, 2), (23, 2, 3), (24, 2, 2)]


def make_typed_catalog_rows(table, *columns, database="db", schema="public"):
    """Build catalog rows from name:type column specs, leaving gaps between ordinal positions."""
    column_specs = enumerate((column.split(":") for column in columns), start=1)
    return [
        make_catalog_row(database, table, name, 2 * position, data_type, schema)
        for position, (name, data_type) in column_specs
    ]


def test_columns_of_a_listed_table_are_numbered_without_gaps(answer):
    unrelated_rows = [
        *make_typed_catalog_rows("t", "old:text", schema="Public"),
        *make_typed_catalog_rows("T", "other:text"),
    ]
    answer(
        "catalog_column_lookup",
        "column_position column_name ordinal_position",
        [(1, "z", 2), (2, "B", 4), (3, "a", 4)],
        catalog_columns=2
        * [
            *make_typed_catalog_rows("t", "z:text", "a:date"),
            make_catalog_row("db", "t", "B", 4),
            *unrelated_rows,
        ],
        work_list=add_row_ids(
            ("db", "t", "a"), ("db", "t", None), ("db", "dropped", None)
        ),
    )


def test_connections_fall_back_to_default_host_and_port(answer):
    answer(
        "connection_targets",
        "registered url entry_count table_count first_entry_id",
        [
            (True, "jdbc:postgresql://one.example:5432/a b", 3, 2, 1),
            (True, "jdbc:postgresql://localhost:7/c", 1, 1, 4),
            (False, "jdbc:postgresql://localhost:5432/C", 1, 1, 5),
        ],
        source_databases=[
            ("a b", "one.example", None),
            ("c", None, 7),
            ("idle", None, None),
        ],
        work_list=add_row_ids(
            *(("a b", table, None) for table in "ttT"),
            ("c", "t", None),
            ("C", "t", None),
        ),
    )


def test_work_list_check_returns_first_matching_verdict_per_entry(answer):
    entries = [
        ("T", None),
        ("t", ""),
        ("t", "Été"),
        ("t", "note"),
        ("t", " éTÉ "),
        ("t", " "),
        ("T", "Été"),
    ]
    answer(
        "work_list_check",
        "entry_id verdict suggested_column repeats_entry_id",
        add_row_ids(
            ("missing_table", None, None),
            ("no_column_given", None, None),
            ("ok", None, 2),
            ("not_temporal", None, 2),
            ("near_miss", "Été", 2),
            ("missing_column", None, 2),
            ("missing_table", None, 1),
        ),
        catalog_columns=2
        * make_typed_catalog_rows(
            "t", "été:text", "Été:timestamp with time zone", "note:time"
        ),
        work_list=add_row_ids(*(("db", *entry) for entry in entries)),
    )


def test_work_list_proposal_prefers_modified_over_created_and_breaks_ties_by_position(
    answer,
):
    tables = {
        "a": [
            "created:date",
            "updates:integer",
            "UPDATED:timestamp without time zone",
            "modified:date",
        ],
        "b": ["due:date", "created:date"],
        "c": ["until:date", "since:date"],
        "d": ["updated:text"],
        "listed": ["updated:date"],
    }
    answer(
        "work_list_proposal",
        "table_name timestamp_column reason candidate_count",
        [
            ("a", "UPDATED", "modified", 3),
            ("b", "created", "created", 2),
            ("c", "until", "other", 2),
            ("d", None, "none", 0),
        ],
        catalog_columns=2
        * [
            column
            for table, columns in tables.items()
            for column in make_typed_catalog_rows(table, *columns)
        ],
        work_list=add_row_ids(("db", "listed", None)),
    )


def test_column_records_preserve_positions_after_invalid_elements(answer):
    columns = [{"column_name": name, "data_type": "text"} for name in ('é"', "b")]
    valid_record = {
        "database_name": "db",
        "table_name": "t",
        "row_count": 2**63 - 1,
        "last_updated": "",
        "columns": columns,
    }
    # The invalid elements are synthetic test data.
    payload = json.dumps(
        [
            None,
            valid_record | {"row_count": "1"},
            valid_record | {"columns": []},
            valid_record,
        ]
    )
    answer(
        "staging_to_column_records",
        "file_id record_position column_position row_count column_name",
        [
            (file_id, 4, *column)
            for file_id in (1, 2)
            for column in [(1, 2**63 - 1, 'é"'), (2, 2**63 - 1, "b")]
        ],
        staging_files=2
        * add_row_ids(
            *(
                ("run.json", MONDAY, text)
                for text in (payload, payload, payload[:-1], None)
            )
        ),
    )


def test_only_the_latest_run_is_reconciled(answer):
    latest_run = [("same", "x"), ("same", "ba"), ("changed", "ab"), ("dropped", "a")]
    records = [
        make_table_record(table, MONDAY + DAY, columns=columns)
        for table, columns in latest_run
    ]
    catalog_tables = {"same": "ab", "changed": "Abc", "skipped": "a"}
    answer(
        "catalog_reconcile",
        "table_name status unrecorded_columns vanished_columns",
        [
            ("same", "current", 0, 0),
            ("changed", "outdated", 2, 1),
            ("dropped", "gone", 0, 1),
            ("skipped", "unrecorded", 1, 0),
        ],
        metadata_history=add_row_ids(
            *records, make_table_record("skipped", MONDAY, columns="a")
        ),
        catalog_columns=2
        * [
            column
            for table, names in catalog_tables.items()
            for column in make_text_catalog_rows("db", table, names)
        ],
    )


def test_reverting_to_earlier_schema_creates_new_version(answer):
    snapshots = (0, "ab"), (1, "ab"), (2, "ba"), (2, "ab")
    history = add_row_ids(
        *(
            make_table_record("t", MONDAY + day * DAY, columns=columns)
            for day, columns in snapshots
        )
    )
    changed_at = MONDAY + 2 * DAY
    expected = [
        (1, MONDAY, changed_at, 2),
        (2, changed_at, changed_at, 1),
        (3, changed_at, None, 1),
    ]
    answer(
        "schema_versions",
        "version_no valid_from valid_to record_count",
        expected,
        metadata_history=history * 2,
    )


def test_table_lifecycle_events_are_independent_of_load_order(answer):
    runs = {3: "abc", 0: "ab", 2: "ac", 1: "a"}
    history = add_row_ids(
        *(
            make_table_record(table, MONDAY + day * DAY)
            for day, tables in runs.items()
            for table in tables
        )
    )
    events = (
        ("b", 1, "vanished", MONDAY),
        ("c", 2, "appeared", None),
        ("b", 3, "returned", MONDAY),
    )
    expected = [(table, MONDAY + day * DAY, *rest) for table, day, *rest in events]
    answer(
        "table_lifecycle",
        "table_name extracted_at event_kind last_seen_at",
        expected,
        metadata_history=history * 2,
    )


def test_row_count_growth_compares_latest_record_of_each_week(answer):
    counts = (
        (0 * DAY, 9),
        (6 * DAY + 12 * HOUR, 0),
        (7 * DAY, 7),
        (7 * DAY, 40),
        (27 * DAY, 30),
    )
    answer(
        "row_count_growth",
        "week_start row_count row_change rows_per_day growth_ratio",
        [
            (date(2024, 1, 1), 0, None, None, None),
            (date(2024, 1, 8), 40, 40, 80.0, None),
            (date(2024, 1, 22), 30, -10, -0.5, -0.25),
        ],
        metadata_history=2
        * add_row_ids(
            *(make_table_record("t", MONDAY + offset, rows) for offset, rows in counts)
        ),
    )


def test_leaf_fields_of_null_struct_count_as_unfilled_slots(answer):
    def make_shipment(weight, address, parcels):
        return None, None, None, weight, None, None, None, None, address, parcels

    parcels = [None, {"barcode": "", "grams": None}]
    shipments = (
        make_shipment(float("nan"), {"city": ""}, parcels),
        make_shipment(None, None, []),
        make_shipment(None, None, None),
    )
    null_fields = "user_id product_id quantity fragile ship_date scanned_at archived_at address.postal_code".split()
    expected = [
        (path, 3, 0) for path in (*null_fields, "address.geo.lat", "address.geo.lon")
    ]
    expected += [("id", 3, 3), ("weight_kg", 3, 1), ("address.city", 3, 1)]
    expected += [("parcels[].barcode", 2, 1), ("parcels[].grams", 2, 0)]
    answer(
        "nested_field_profile",
        "field_path slot_count filled_count",
        expected,
        shipments=add_row_ids(*shipments),
    )


def test_top_values_break_ties_by_code_point(answer):
    landed_rows = 2 * add_row_ids(
        *(
            make_landed_row("t", value=text, unused=None)
            for text in ["z", "z", "é", "a", "B", "", "a ", None]
        )
    )
    expected = add_row_ids(
        ("z", 2, 2 / 7), *((text, 1, 1 / 7) for text in ("", "B", "a", "a "))
    )
    answer(
        "column_top_values",
        "value_rank cell_text frequency share",
        expected,
        landed_rows=landed_rows,
    )


def test_update_activity_uses_first_work_list_entry_and_valid_timestamps(answer):
    timestamps = (
        "2023-12-31T23:59:59.999999",
        "2023-12-01",
        "2024-02-29",
        "2023-02-29",
        " 2024-01-01",
        "2024-01",
        None,
    )
    rows = [
        make_landed_row("t", seen=timestamp, other="2020-01-01")
        for timestamp in timestamps
    ]
    answer(
        "update_activity",
        "table_name activity_month row_count share",
        [
            ("t", "2023-12", 2, 2 / 8),
            ("t", "2024-02", 1, 1 / 8),
            ("t", "unknown", 5, 5 / 8),
        ],
        work_list=add_row_ids(
            ("db", "t", "seen"),
            ("db", "t", "other"),
            ("db", "u", None),
            ("db", "u", "seen"),
        ),
        landed_rows=2
        * add_row_ids(
            *rows, make_landed_row("t"), make_landed_row("u", seen="2024-01-01")
        ),
    )


def test_type_inference_requires_ten_values_and_ninety_percent_match(answer):
    columns = {
        "whole": [*["-1"] * 9, "0.5", ""],
        "mixed": [*["1"] * 8, "0.5", " 7", None],
        "times": [*["2024-01-01"] * 8, "2024-01-01T10:00:00.5", "2024-02-30", ""],
        "few": [*["true"] * 9, "", None],
        "loud": [*["true"] * 9, "TRUE", "TRUE"],
    }
    answer(
        "text_column_types",
        "column_name inferred_type value_count fitting_count",
        [
            ("whole", "integer", 10, 9),
            ("mixed", "number", 10, 9),
            ("times", "timestamp", 10, 9),
        ],
        catalog_columns=2 * make_text_catalog_rows("db", "t", columns),
        landed_rows=2
        * add_row_ids(
            *(
                make_landed_row("t", **dict(zip(columns, values)))
                for values in zip(*columns.values())
            )
        ),
    )


def test_detects_qualified_name_collisions_by_case_dot_and_schema(answer):
    tables_by_cause = {
        "case": [("db", "public", "É"), ("db", "public", "é"), ("db", "archive", "é")],
        "dot": [("a.b", "public", "c"), ("a", "public", "b.c")],
        "schema": [("db", "public", "t"), ("db", "Public", "t")],
    }
    tables = [
        ("db", "public", "t "),
        *(table for group in tables_by_cause.values() for table in group),
    ]
    answer(
        "qualified_name_collisions",
        "database_name table_schema table_name group_size cause",
        [
            (*table, len(group), cause)
            for cause, group in tables_by_cause.items()
            for table in group
        ],
        catalog_columns=[
            make_catalog_row(db, table, name, schema=schema)
            for db, schema, table in tables
            for name in "xy"
        ],
    )


def test_type_conflict_requires_five_columns_and_a_majority_type(answer):
    columns = ["id:integer", "ID:integer", "id:bigint", "Id:text", "id:inet"]
    columns += [*["half:integer", "half:text"] * 3, *["four:integer"] * 3, "four:text"]
    answer(
        "type_conflicts",
        "column_name type_family usual_family usual_count name_count",
        [("Id", "text", "integer", 3, 5), ("id", "other", "integer", 3, 5)],
        catalog_columns=2
        * [
            make_typed_catalog_rows(f"t{i}", column)[0]
            for i, column in enumerate(columns)
        ],
        type_map=[
            ("integer", "", "integer"),
            ("bigint", "", "integer"),
            ("text", "", "text"),
        ],
    )


def test_identical_schemas_ignore_position_gaps_but_not_column_order(answer):
    matching_rows = [
        *make_typed_catalog_rows("b", "x:text", "y:text"),
        *make_text_catalog_rows("db", "a", "xy"),
        *make_text_catalog_rows("Db", "z", "xy"),
    ]
    answer(
        "identical_schemas",
        "table_name leader_database leader_table group_size database_count column_count",
        [(table, "Db", "z", 3, 2, 2) for table in "abz"],
        catalog_columns=2
        * [
            *matching_rows,
            *make_text_catalog_rows("db", "turned", "yx"),
            *make_typed_catalog_rows("retyped", "x:text", "y:date"),
        ],
    )


def test_similar_tables_share_at_least_eighty_percent_but_not_all_columns(answer):
    tables = {
        "four": "abcd",
        "twin": "dcba",
        "five": "abcde",
        "three": "abc",
        "upper": "ABCD",
    }
    answer(
        "similar_tables",
        "left_table right_table shared_columns all_columns",
        [("five", "four", 4, 5), ("five", "twin", 4, 5)],
        catalog_columns=2
        * [
            column
            for table, names in tables.items()
            for column in make_text_catalog_rows("db", table, names)
        ],
    )


@pytest.mark.parametrize("sieve_bits", [fleet.SIEVE_BITS, 1], ids=["roomy", "full"])
def test_prefilter_false_positives_do_not_affect_records(
    answer, monkeypatch, sieve_bits
):
    monkeypatch.setattr(fleet, "SIEVE_BITS", sieve_bits)
    unlisted_cells = {f"other{i}": "2024-01-30" for i in range(300)}
    rows = [
        make_landed_row("t", seen="2024-01-05", due=None, **unlisted_cells),
        make_landed_row("t", seen="2024-01-02", due="2024-01-09"),
    ]
    answer(
        "fleet_extract",
        "entry_id row_count last_updated",
        [(1, 2, "2024-01-05"), (2, 2, "2024-01-09"), (3, 1, "2024-02-01T00:00:00")],
        work_list=add_row_ids(
            ("db", "t", "seen"), ("db", "t", "due"), ("db", "u", None)
        ),
        catalog_columns=[
            column
            for table in "tuv"
            for column in make_typed_catalog_rows(table, "seen:date", "due:date")
        ],
        landed_rows=2
        * add_row_ids(
            *rows,
            make_landed_row("u", seen="2024-01-20"),
            make_landed_row("v", seen="2024-01-21"),
        ),
    )

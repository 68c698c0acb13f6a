"""Tests for column tag prediction, timestamp column prediction and subject area clustering."""

from datetime import datetime

import pytest
from pyspark.sql.functions import expr

from tablecensus.operators.declarations import filter_by_schema
from tablecensus.operators.tagging import propose_tags
from tablecensus.plans.learning import jobs
from tablecensus.sources.inputs import read_inputs
from tests.support import (
    assert_same_rows,
    parse_timestamp,
    make_catalog_row,
    make_text_catalog_rows,
    collect_rows,
    run_sql,
)

TEST_SPLIT_START = datetime(2024, 1, 10)

TAG_SPLIT_SQL = """
    SELECT
        database_name, table_name, column_name,
        CASE WHEN tag IS NULL THEN 'untagged' WHEN tagged_at < '2024-01-10' THEN 'train' ELSE 'test' END, tag
    FROM (SELECT DISTINCT database_name, table_name, unnest(cells).column_name AS column_name FROM landed_rows)
    LEFT JOIN column_tags USING (database_name, table_name, column_name)
    QUALIFY row_number() OVER (
        PARTITION BY database_name, table_name, column_name ORDER BY tagged_at DESC, tag_id DESC
    ) = 1"""

CHOICE_SPLIT_SQL = """
    WITH tables AS (
        SELECT
            c.database_name, c.table_name, list(DISTINCT column_name) AS candidates,
            min(entry_id) AS entry_id, arg_min(column_name, entry_id) AS listed
        FROM catalog_columns c
        LEFT JOIN work_list w
            ON (w.database_name, w.table_name, timestamp_column) = (c.database_name, c.table_name, column_name)
        WHERE table_schema = 'public' AND (data_type = 'date' OR data_type LIKE 'timestamp%')
        GROUP BY ALL
    )
    SELECT
        database_name, table_name, len(candidates), listed,
        CASE
            WHEN listed IS NULL THEN 'unlisted'
            WHEN row_number() OVER (ORDER BY entry_id) <= count(listed) OVER () * 7 // 10 THEN 'train'
            ELSE 'test'
        END,
        candidates
    FROM tables"""


@pytest.fixture(scope="module")
def tagged(spark, medium_dir):
    return jobs.learn_column_tags(spark, medium_dir).collect()


def test_tag_predictions_meet_holdout_accuracy_threshold(tagged, medium_dir):
    assert_same_rows([row[:5] for row in tagged], run_sql(medium_dir, TAG_SPLIT_SQL)[1])
    training_tags = {row.steward_tag for row in tagged if row.split_name == "train"}
    assert all(
        row.predicted_tag in training_tags and 0 <= row.confidence <= 1
        for row in tagged
    )
    is_correct = [
        row.predicted_tag == row.steward_tag
        for row in tagged
        if row.split_name == "test"
    ]
    assert len(is_correct) >= 100 and sum(is_correct) / len(is_correct) >= 0.85


def test_holdout_tags_do_not_leak_into_predictions(spark, tagged, medium_dir):
    landed_df, tags_df, catalog_df = read_inputs(
        spark, medium_dir, "landed_rows", "column_tags", "catalog_columns"
    )
    relabeled_df = tags_df.withColumn(
        "tag", expr("if(tagged_at < TIMESTAMP_NTZ '2024-01-10', tag, 'nonsense')")
    )
    predictions = propose_tags(
        landed_df, relabeled_df, filter_by_schema(catalog_df), TEST_SPLIT_START
    ).collect()
    assert {row[:3]: row.predicted_tag for row in predictions} == {
        row[:3]: row.predicted_tag for row in tagged
    }


@pytest.mark.parametrize(
    ("tagged_at", "expected"),
    [("2024-01-09", ("flag", 1.0)), ("2024-01-10", (None, None))],
)
def test_tag_prediction_handles_one_or_zero_training_labels(
    spark, make_folder, tagged_at, expected
):
    input_dir = make_folder(
        landed_rows=[
            (1, "db", "t", parse_timestamp("2024-01-01"), [("a", "true"), ("", None)])
        ],
        column_tags=[(1, "db", "t", "a", "flag", parse_timestamp(tagged_at))],
    )
    assert [row[-2:] for row in jobs.learn_column_tags(spark, input_dir).collect()] == [
        expected
    ] * 2


def test_timestamp_column_predictions_meet_holdout_accuracy_threshold(
    spark, medium_dir, capsys
):
    rows = jobs.learn_timestamp_column(spark, medium_dir).collect()
    expected = run_sql(medium_dir, CHOICE_SPLIT_SQL)[1]
    assert_same_rows([row[:5] for row in rows], [row[:5] for row in expected])
    candidates = {row[:2]: row[5] for row in expected}
    assert all(
        row.predicted_column in candidates[row[:2]] and 0 <= row.confidence <= 1
        for row in rows
    )
    holdout_rows = [
        row for row in rows if row.split_name == "test" and row.candidate_count > 1
    ]
    assert (
        sum(row.predicted_column == row.listed_column for row in holdout_rows)
        / len(holdout_rows)
        >= 0.8
    )
    assert "accuracy" in capsys.readouterr().out


def test_falls_back_to_last_temporal_column_without_training_data(spark, make_folder):
    input_dir = make_folder(
        catalog_columns=[
            make_catalog_row("db", "t", name, i, "date") for i, name in enumerate("ba")
        ]
    )
    assert collect_rows(jobs.learn_timestamp_column(spark, input_dir)) == [
        ("db", "t", 2, None, "unlisted", "a", 0.5)
    ]


def test_subject_areas_recover_known_clusters(spark, make_folder):
    columns_by_table = {
        "invoices": ["amount", "currency", "due_date", "payer"],
        "sensorReadings": ["celsius", "humidity", "voltage", "station"],
        "patients": ["ward", "diagnosis", "allergy", "doctor"],
    }
    catalog = make_text_catalog_rows("db0", "zzz", ["id"])
    for i in range(12):
        for table, columns in columns_by_table.items():
            catalog += make_text_catalog_rows(
                f"db{i}", table, ["id", *columns[: i % 4], *columns[i % 4 + 1 :]]
            )
    rows = jobs.table_subject_areas(
        spark, make_folder(catalog_columns=catalog), area_count=3
    ).collect()
    areas = {
        (row.table_name, row.area_id, row.area_words.split(", ")[0]) for row in rows
    }
    assert len(rows) == 37 and sorted(area_id for _, area_id, _ in areas) == [
        0,
        1,
        2,
        3,
    ]
    assert sorted({row.area_id: row.area_size for row in rows}.values()) == [
        1,
        12,
        12,
        12,
    ]
    top_term_by_table = {table: term for table, _, term in areas}
    assert top_term_by_table.pop("zzz") == "miscellaneous"
    assert top_term_by_table == {
        "invoices": "invoice",
        "sensorReadings": "reading",
        "patients": "patient",
    }


def test_subject_areas_are_deterministic_and_cover_every_table(spark, awkward_dir):
    rows = collect_rows(jobs.table_subject_areas(spark, awkward_dir))
    tables_sql = "SELECT DISTINCT database_name, table_name FROM catalog_columns WHERE table_schema = 'public'"
    assert_same_rows([row[:2] for row in rows], run_sql(awkward_dir, tables_sql)[1])
    assert_same_rows(collect_rows(jobs.table_subject_areas(spark, awkward_dir)), rows)


def test_subject_areas_support_rare_terms_and_many_clusters(spark, make_folder):
    names = [
        f"{i:04d}".translate(str.maketrans("0123456789", "abcdefghij"))
        for i in range(6000)
    ]
    catalog = [
        make_catalog_row(database, name, "id")
        for name in names
        for database in ("one", "other")
    ]
    rows = jobs.table_subject_areas(
        spark, make_folder(catalog_columns=catalog), area_count=120
    ).collect()
    assert len(rows) == 12_000 and all(
        row.area_id > 0 and row.area_words != "miscellaneous" for row in rows
    )
    assert len({row.area_id for row in rows}) > 100

"""Tests for profiling typed tables with schemas that the sample tables do not cover."""

from tablecensus.operators.typed_profiles import profile_columns, profile_leaves
from tests.support import assert_same_rows, collect_rows


def test_min_and_max_use_native_type_ordering(spark):
    df = spark.sql(
        """SELECT col1 AS n, col2 AS N, col3 AS `a.b`, col4 AS tags FROM VALUES
            (9, '9', DATE '2024-01-02', array(1)), (10, '10', NULL, array(1)), (NULL, '', NULL, NULL)"""
    )
    expected = [
        ("n", 3, 1, 2, "9", "10"),
        ("N", 3, 0, 3, "", "9"),
        ("a.b", 3, 2, 1, "2024-01-02", "2024-01-02"),
        ("tags", 3, 1, 1, "[1]", "[1]"),
    ]
    assert_same_rows(collect_rows(profile_columns(df)), expected)


def test_profiles_leaf_fields_of_nested_arrays(spark):
    schema = "grid array<array<int>>, boxes array<struct<`x.y` array<struct<n int>>>>, labels map<string, int>"
    rows = [
        ([[1, None], None, []], [([(1,), None, (None,)],), None, (None,)], {}),
        (None, [], None),
    ]
    expected = [
        ("grid[][]", "int", 2, 1),
        ("boxes[].x.y[].n", "int", 3, 1),
        ("labels", "map<string,int>", 2, 1),
    ]
    assert_same_rows(
        collect_rows(profile_leaves(spark.createDataFrame(rows, schema))), expected
    )

"""Tests that validation verdicts for malformed documents match those of a strict JSON parser.

All documents and corruptions in this module are synthetic.
"""

import json
from itertools import product
from random import Random

import pytest

from tablecensus.model import RECORD_FIELDS
from tablecensus.operators.staging import (
    validate_records,
    split_documents,
    valid_records,
)
from tablecensus.sources.inputs import read_input
from tests.support import parse_timestamp

COLUMN_ENTRY_JSON = '{"column_name": "id", "data_type": "text"}'
MEMBERS = {
    "database_name": '"d\\u00e9b"',
    "table_name": '"t \\"x\\""',
    "row_count": "10",
    "last_updated": '"2024"',
    "columns": f"[{COLUMN_ENTRY_JSON}, {COLUMN_ENTRY_JSON}]",
}
EDGE_CASE_VALUES = [
    *(
        "-0",
        "0.0",
        "1E2",
        "1e400",
        "9223372036854775807",
        "9223372036854775808",
        "9" * 60,
        "-1e400",
        "NaN",
        "+1",
    ),
    *(
        "true",
        "null",
        '""',
        '"\\u0000"',
        '"\\ud83d\\ude00"',
        '"\\x"',
        '"\t"',
        '"a\\\\"',
        '"{"',
        '"/* */"',
        "/**/1",
    ),
    *(
        "{}",
        "[]",
        "[{}]",
        '{"a": 1, "a": 2}',
        "[" * 200 + "]" * 200,
        f"[[{COLUMN_ENTRY_JSON}]]",
        COLUMN_ENTRY_JSON,
        f'[{COLUMN_ENTRY_JSON}, ""]',
    ),
    *('"Infinity"', '[{"column_name": "Infinity", "data_type": "b", "size": 1e400}]'),
    '[{"column_name": "a", "data_type": "b", "column_name": 1}]',
    '[{"column_name": 1, "data_type": "b", "column_name": "a", "malformed": "x"}]',
]


def make_record_json(*pairs):
    return "{" + ", ".join(f'"{key}": {value}' for key, value in pairs) + "}"


def strange_members():
    """Yield documents with each edge-case value as a field value, earlier duplicate, unknown field or array element."""
    for value in EDGE_CASE_VALUES:
        for key in [*MEMBERS, "malformed", "Columns"]:
            yield f"[{make_record_json(*(MEMBERS | {key: value}).items())}]"
            if key != "columns":
                yield f"[{make_record_json((key, value), *MEMBERS.items())}]"
        yield f"[{value}, {make_record_json(*MEMBERS.items())}]"


def random_damage():
    rng = Random(4)
    body = f"[{make_record_json(*MEMBERS.items())}, null]"
    yield from (
        prefix + body + suffix
        for prefix in ("", "\ufeff", "\n")
        for suffix in (",", "\x00", "\r\n", "]")
    )
    for _ in range(3000):
        offset = rng.randrange(len(body))
        yield body[:offset] + rng.choice(["", *'"\\[]{},: \n0-.e']) + body[
            offset + rng.choice([0, 1, 1, 5, 30]) :
        ]


def classify_element(element):
    def has_string_fields(value, *keys):
        return isinstance(value, dict) and all(
            isinstance(value.get(key), str) for key in keys
        )

    if not isinstance(element, dict):
        return "not_object"
    row_count = element.get("row_count")
    columns = element.get("columns")
    checks = {
        "bad_name": has_string_fields(element, "database_name", "table_name"),
        "bad_row_count": type(row_count) is int and 0 <= row_count < 2**63,
        "bad_last_updated": has_string_fields(element, "last_updated"),
        "bad_columns": isinstance(columns, list)
        and all(has_string_fields(c, "column_name", "data_type") for c in columns),
    }
    return next(
        (error_code for error_code, passed in checks.items() if not passed), "valid"
    )


def classify_body(body):
    try:
        document = json.loads(body, parse_constant=int)
    except ValueError:
        document = None
    if not isinstance(document, list):
        return ["unreadable"]
    return [classify_element(element) for element in document] or ["empty"]


@pytest.fixture
def judge(spark, make_folder):
    """Return a function that maps each document body to its validation verdicts, in element order."""

    def validate_bodies(bodies):
        folder = make_folder(
            staging_files=[
                (i, "", parse_timestamp("2024-01-05"), body)
                for i, body in enumerate(bodies)
            ]
        )
        validated_df = validate_records(
            split_documents(read_input(spark, folder, "staging_files"))
        )
        verdicts_by_body = {body: [] for body in bodies}
        for file_id, _, verdict in sorted(
            validated_df.select("file_id", "record_position", "verdict").collect()
        ):
            verdicts_by_body[bodies[file_id]].append(verdict)
        return verdicts_by_body

    return validate_bodies


@pytest.mark.parametrize("make_bodies", [strange_members, random_damage])
def test_verdicts_match_strict_parser(judge, make_bodies):
    verdicts_by_body = judge(sorted(set(make_bodies())))
    assert {
        body: verdicts
        for body, verdicts in verdicts_by_body.items()
        if verdicts != classify_body(body)
    } == {}


def test_very_long_number_is_parsed_as_non_object_element(judge):
    body = f"[{'9' * 1200}]"
    assert judge([body]) == {body: ["not_object"]}


def test_rejects_excessive_nesting_and_duplicate_columns_key(judge):
    """JSON leaves these cases implementation-defined. They are rejected here, although Python's parser accepts them."""
    expected = {
        "[" * 1200 + "]" * 1200: ["unreadable"],
        f"[{make_record_json(('columns', '7'), *MEMBERS.items())}]": ["bad_columns"],
    }
    assert judge(list(expected)) == expected


@pytest.mark.parametrize("order", [list, reversed], ids=["usual", "reordered"])
def test_decodes_escapes_and_preserves_other_content(spark, make_folder, order):
    fragments = [
        " ",
        '\\"',
        "\\\\",
        "\\u0022",
        "u0022",
        "\\u005c",
        "Infinity",
        ":",
        "\\ud83d\\ude00",
    ]
    table_names = [
        '"' + "".join(combination) + '"' for combination in product(fragments, repeat=3)
    ]
    wide_columns_json = "[" + ", ".join([COLUMN_ENTRY_JSON] * 5000) + "]"
    records = [
        MEMBERS | {"table_name": name}
        for name in [*table_names, '"' + "\\n" * 50_000 + '"']
    ]
    body = (
        "["
        + ", ".join(
            make_record_json(*order(record.items()))
            for record in [*records, MEMBERS | {"columns": wide_columns_json}]
        )
        + "]"
    )
    files_df = read_input(
        spark,
        make_folder(staging_files=[(1, "", parse_timestamp("2024-01-05"), body)]),
        "staging_files",
    )
    valid_df = (
        valid_records(validate_records(split_documents(files_df)))
        .orderBy("record_position")
        .select(RECORD_FIELDS)
    )
    assert [row.asDict(recursive=True) for row in valid_df.collect()] == json.loads(
        body
    )

"""A small fleet that is dense in edge cases. Everything here, the corrupted texts too, is made up for the tests.

Values come from small pools, so that ties, repeats, clashes and boundary cases happen all the time.
"""

import json
from datetime import date, datetime, timedelta
from decimal import Decimal
from random import Random

DATABASES = [
    "shop",
    "Shop",
    "shop.eu",
    'a "b"/\\c',
    "größe 数据",
    "",
    "metadata_source",
]
TABLES = [
    "users",
    "user",
    "Users",
    "eu.users",
    "orders",
    "items",
    "invoiceLines",
    "unit price",
    "x,y",
    "",
    "𝐀udit",
]
NAMES = [
    *(
        "id",
        "user_id",
        "order_id",
        "item_id",
        "_id",
        "x,y_id",
        "amount",
        "Amount",
        "contactEmail",
        "a.b",
        "a`b",
    ),
    *("updated_at", "Updated_At", "updated_at ", "created", "GEÄNDERT", "geändert"),
    *('say "hi"', "备注", "line\nbreak"),
]
NATIVE_TYPES = [
    *(
        "integer",
        "bigint",
        "numeric",
        "real",
        "boolean",
        "text",
        "character varying",
        "inet",
    ),
    *("date", "timestamp without time zone", "timestamp with time zone"),
]
TYPE_MAP = [
    ("integer", "IntegerType()", "integer"),
    ("bigint", "LongType()", "integer"),
    ("numeric", "DecimalType(38,18)", "number"),
    ("text", "StringType()", "text"),
    ("character varying", "StringType()", "text"),
    ("date", "DateType()", "date"),
]
RECORDED_TYPES = [
    *("integer", "numeric", "inet"),
    *("IntegerType()", "DecimalType(10,2)", "DecimalType(5,0)", "StringType()"),
]

TIME_TEXTS = [
    *(
        "2024-01-05",
        "2024-01-05T10:30:00",
        "2024-01-05T10:30:00.25",
        "2023-03-12T02:30:00",
        "1582-10-10",
    ),
    *(
        "2024-02-29T23:59:59.999999",
        "2024-03-10T02:30:00.000000",
        "0001-01-01",
        "2023-12-31T00:00:00.000001",
    ),
]
JUNK_TEXTS = [
    *(
        None,
        None,
        "",
        " ",
        "NULL",
        "NaN",
        " 7",
        "07",
        "7\n",
        "-",
        "1.",
        "1e3",
        "٣",
        "True",
        "infinity",
        "😀",
        "￿",
    ),
    *(
        "2024-02-30",
        "2025-01-01T24:00:00",
        "2025-01-01T10:00:60",
        "2025-01-01 10:00:00",
        "2025-1-1",
        "0000-01-01",
    ),
    *(
        "2025-01-01T10:00:00.1234567",
        "2025-01-01T10:00:00Z",
        "2025-01-01T10:00",
        "2025-01-01\n",
        "é",
        "é",
    ),
]
OFFSET_TEXTS = [
    "2024-01-05T10:30:00-05:00",
    "2024-01-05T10:30:00.5+05:30",
    "2024-01-01T00:00:00-00:30",
]
BAD_OFFSET_TEXTS = [
    "unknown",
    "2024-01-05+01:00",
    "2024-01-05T10:30:00+25:00",
    "2024-02-30T10:00:00+01:00",
]
MALFORMED_BODIES = [
    *(None, "", " ", "[]", " [\n] ", "{}", "null", "7", '"[]"'),
    *("[] x", "[][]", "[],[]", "[]]", "['a']", "[01]"),
]

MONDAY = datetime(2023, 11, 27)
TIME_STEPS = [
    timedelta(microseconds=1),
    timedelta(minutes=20),
    timedelta(hours=7),
    *map(timedelta, (1, 1, 2, 7)),
]


def _with_duplicates(rng, rows):
    rows = rows + rng.sample(rows, len(rows) // 5) + [rng.choice(rows)] * 12
    rng.shuffle(rows)
    return rows


def _make_layouts(rng):
    """Generate table schemas, many of them exact or near duplicates of an earlier one."""
    default_types = {name: rng.choice(NATIVE_TYPES) for name in NAMES} | {
        "updated_at": "timestamp with time zone"
    }
    layouts = {}
    for database in DATABASES:
        for table in rng.sample(TABLES, 8):
            if layouts and rng.random() < 0.6:
                columns = dict(rng.choice(list(layouts.values())))
                for name in rng.sample(NAMES, rng.choice([0, 0, 1, 1, 2])):
                    if columns.pop(name, None) is None or not columns:
                        columns[name] = rng.choice(NATIVE_TYPES)
            else:
                columns = {
                    name: default_types[name]
                    for name in rng.sample(NAMES, rng.choice([1, 4, 5, 9, 10, 15]))
                }
            layouts[database, table] = columns
    return layouts


def _make_catalog_rows(rng, layouts):
    rows = []
    for (database, table), columns in layouts.items():
        for index, (name, data_type) in enumerate(columns.items()):
            details = rng.choice(["YES", "NO"]), None, rng.choice([None, None, 1, 12])
            precision_and_scale = rng.choice([None, 10]), rng.choice([None, 0, 2])
            rows.append(
                (
                    database,
                    "public",
                    table,
                    name,
                    1 + 3 * (index // 2),
                    data_type,
                    *details,
                    *precision_and_scale,
                )
            )
        if rng.random() < 0.2:
            rows.append(
                (
                    database,
                    rng.choice(["Public", "archive"]),
                    table,
                    "updated_at",
                    1,
                    "date",
                    "NO",
                )
            )
    return rows


def _make_cell_generator(rng):
    start = rng.choice([0, 0, 1, 3])
    generators = [
        lambda i: str(start + i),
        lambda i: str(start + i),
        lambda i: str(rng.randrange(14)),
        lambda i: rng.choice(["-1.50", "2", "0.25", "9" * 30]),
        lambda i: rng.choice(["true", "false"]),
        lambda i: rng.choice(TIME_TEXTS),
        lambda i: rng.choice(TIME_TEXTS + JUNK_TEXTS),
        lambda i: f"2023-11-{1 + i % 28:02d}",
        lambda i: None,
    ]
    generate = rng.choice(generators)
    corruption_rate = rng.choice([0, 0, 0.1])
    return lambda i: (
        rng.choice(JUNK_TEXTS) if rng.random() < corruption_rate else generate(i)
    )


def _make_landed_rows(rng, layouts):
    gaps = [
        timedelta(0),
        timedelta(minutes=30),
        timedelta(minutes=30, microseconds=1),
        timedelta(minutes=11),
    ]
    rows = []
    for key in [*rng.sample(list(layouts), 30), ("shop", "dropped")]:
        generators = {
            name: _make_cell_generator(rng)
            for name in [*layouts.get(key, []), rng.choice(NAMES)]
        }
        exported_at, cells, is_dirty = (
            MONDAY + timedelta(days=rng.randrange(40)),
            [],
            rng.random() < 0.4,
        )
        for i in range(rng.choice([1, 3, 10, 11, 20, 30])):
            exported_at += rng.choice([*gaps, timedelta(days=4)])
            if not is_dirty or rng.random() < 0.8:
                cells = [
                    (name, generate(i))
                    for name, generate in generators.items()
                    if not is_dirty or rng.random() < 0.9
                ]
            rows.append(
                (len(rows) * 7 - 50, *key, exported_at, rng.sample(cells, len(cells)))
            )
    return [
        *rows,
        *_make_schema_drift_feed(),
        *_make_rule_violation_feed(),
        (10**15, "shop", "orders", datetime(2024, 3, 10, 2, 30), []),
    ]


def _make_replica_rows(rng, landed_rows):
    """Replicate nearly all landed rows to another database, keeping their IDs and reordering their cells."""
    rows = {row[0]: row for row in landed_rows}.values()
    return [
        (row_id, "standby", db + table, exported_at, cells[::-1])
        for row_id, db, table, exported_at, cells in rows
        if rng.random() < 0.97
    ]


def _make_rule_violation_feed():
    """Generate a table with enough valid rows in one year to infer rules, and rows that violate them in the next."""
    cells = [[("id", str(i)), ("kind", "ab"[i % 2])] for i in range(21)]
    cells += [[("id", "3"), ("kind", "")], [("id", "7\n"), ("kind", None)], []]
    days = [datetime(2023, 12, 12) + timedelta(days=i) for i in range(len(cells))]
    return [
        (10**10 + i, "shop", "steady", day, row_cells)
        for i, (day, row_cells) in enumerate(zip(days, cells))
    ]


def _make_schema_drift_feed():
    """Generate a table that skips a month, drops one column and adds another. Its values cross a multiple of 64."""
    columns_by_date = {
        "2023-11-30": ["id", "old"],
        "2024-01-01": ["id"],
        "2024-02-29": ["id", "new"],
    }
    exports = [
        (day, names) for day, names in columns_by_date.items() for _ in range(12)
    ]
    return [
        (
            10**9 + i,
            "shop",
            "feed",
            datetime.fromisoformat(day),
            [(name, str(45 + i)) for name in names],
        )
        for i, (day, names) in enumerate(exports)
    ]


def _make_last_updated(rng, extracted_at):
    offset_seconds = [-86400.000001, -86400, -1, 0, 0.5, 3600, 3600.000001, 3601]
    near_extraction = (
        extracted_at + timedelta(seconds=rng.choice(offset_seconds))
    ).isoformat()
    return rng.choice(
        [near_extraction] * 12 + TIME_TEXTS + OFFSET_TEXTS + BAD_OFFSET_TEXTS
    )


def _make_recorded_columns(rng):
    return [
        (name, rng.choice(RECORDED_TYPES))
        for name in rng.sample(NAMES[:4], rng.randrange(4))
    ]


def _evolve_tables(rng, tables, extracted_at):
    """Mutate a database's tables in place to simulate changes between extraction runs."""
    unused_names = [name for name in TABLES[:7] if name not in tables]
    for name in rng.sample(
        unused_names, min(len(unused_names), rng.choice([0, 1, 1, 2]))
    ):
        if tables and rng.random() < 0.7:
            tables[name] = tables.pop(rng.choice(list(tables)))
        else:
            tables[name] = rng.choice([0, 100]), "unknown", _make_recorded_columns(rng)
    if len(tables) > 3 and rng.random() < 0.3:
        del tables[rng.choice(list(tables))]
    for name, (row_count, _, columns) in tables.items():
        if rng.random() < 0.15:
            columns = rng.choice(
                [
                    _make_recorded_columns(rng),
                    [(c, rng.choice(RECORDED_TYPES)) for c, _ in columns],
                ]
            )
        row_count = max(
            0, row_count + rng.choice([0, 0, 1, 2, 3, -1, -3, 500, -row_count])
        )
        tables[name] = row_count, _make_last_updated(rng, extracted_at), columns


def _make_history(rng, layouts):
    records = []
    for database, n_runs in zip(
        [*DATABASES, "unregistered"], [45, 3, 45, 30, 30, 1, 4, 20]
    ):
        tables = {}
        extracted_at = MONDAY + timedelta(days=rng.choice([0, 0, 3, 35]))
        stable_row_count = 2**31 - 9
        for _ in range(n_runs):
            _evolve_tables(rng, tables, extracted_at)
            stable_row_count += rng.random() < 0.08
            stable_state = (
                stable_row_count,
                "2024-01-05",
                list(layouts.get((database, "x,y"), {}).items()),
            )
            for table, state in [*tables.items(), ("x,y", stable_state)]:
                records.append((extracted_at, database, table, *state))
                while rng.random() < (0.02 if table == "x,y" else 0.15):
                    records.append(
                        (
                            extracted_at,
                            database,
                            table,
                            5,
                            state[1],
                            _make_recorded_columns(rng),
                        )
                    )
            extracted_at += rng.choice(TIME_STEPS)
    rng.shuffle(records)
    return [(record_id, *record) for record_id, record in enumerate(records)]


def _make_element(rng):
    record = {
        "database_name": rng.choice(DATABASES),
        "table_name": rng.choice(TABLES),
        "row_count": rng.choice([0, 7, 2**31, 2**53 + 1]),
        "last_updated": rng.choice(["unknown", "", "2024-01-05"]),
        "columns": [
            {"data_type": "text", "column_name": name}
            for name in rng.sample(NAMES, rng.randrange(3))
        ],
    }
    entry = {"column_name": "id", "data_type": "text"}
    edge_values = [
        None,
        7,
        -1,
        7.0,
        1e20,
        2**63,
        "7",
        True,
        "[]",
        {},
        entry,
        [None],
        [[]],
        [entry, 1],
        [json.dumps(entry)],
    ]
    edge_values += [
        [entry | {"data_type": 5}],
        [{"column_name": "id"}],
        [entry | {"note": {"deep": [1]}}],
    ]
    key = rng.choice([*record, "columns", "row_count"])
    random_draw = rng.random()
    if random_draw < 0.08:
        return rng.choice([None, 3, "text", [], [record], json.dumps(record)])
    if random_draw < 0.45:
        record[key] = rng.choice(edge_values)
    elif random_draw < 0.55:
        record[key.upper()] = record.pop(key)
    return dict(rng.sample(list(record.items()), len(record)))


def _make_staging_files(rng, history):
    def make_json_body():
        elements = [_make_element(rng) for _ in range(rng.choice([1, 1, 9]))]
        return json.dumps(
            elements, indent=rng.choice([None, 2]), ensure_ascii=rng.random() < 0.5
        )

    bodies = [make_json_body() for _ in range(70)]
    bodies += [
        *MALFORMED_BODIES,
        bodies[0],
        bodies[1][:-1],
        bodies[2][: len(bodies[2]) // 2],
        json.dumps(_make_element(rng)),
    ]
    latest_run_times = list(
        {
            record[2]: record[1]
            for record in sorted(history, key=lambda record: record[1])
        }.values()
    )
    return [
        (file_id, f"inbox/{file_id}.json", rng.choice(latest_run_times), body)
        for file_id, body in enumerate(bodies)
    ]


def _make_column_tags(rng, layouts):
    columns = [(*key, name) for key, names in layouts.items() for name in names]
    tagged_columns = [
        *rng.choices(columns, k=len(columns) // 2),
        ("shop", "dropped", "id"),
        ("nowhere", "users", "id"),
    ]
    tags = ["identifier", "code", "time"]
    timestamps = [MONDAY, datetime(2024, 1, 10)]
    return [
        (i, *column, rng.choice(tags), rng.choice(timestamps))
        for i, column in enumerate(tagged_columns)
    ]


def _make_typed_tables(rng):
    texts = [text for text in JUNK_TEXTS if text is not None]
    timestamps = [None, datetime(2023, 1, 1), datetime(2023, 3, 12, 2, 30, 0, 500000)]
    prices = [
        Decimal(text) for text in ("0.50", "-1.00", "10.00", "9.99", "99999999.99")
    ]
    addresses = [None, (None, "", None), ("Town", None, (float("nan"), None))]
    parcels = [None, [], [None], [("", None), None, ("P1", 3)]]
    ids = [-(2**62), *range(1, 30), 2**62]
    return {
        "users": [
            (row_id, rng.choice(texts), rng.choice(texts), rng.choice(timestamps))
            for row_id in ids
        ],
        "products": [
            (
                row_id,
                rng.choice(texts),
                rng.choice(prices),
                rng.choice(JUNK_TEXTS),
                None,
            )
            for row_id in ids
        ],
        "shipments": [
            (
                row_id,
                None,
                1,
                2,
                0.5,
                None,
                date(2023, 3, 12),
                *map(rng.choice, (timestamps, [None], addresses, parcels)),
            )
            for row_id in ids
        ],
    }


def make_edge_case_tables(seed):
    """Return a mapping from table name to generated row tuples."""
    rng = Random(seed)
    layouts = _make_layouts(rng)
    history = _make_history(rng, layouts)
    work_list_keys = [
        *rng.choices(list(layouts), k=80),
        ("shop", "dropped"),
        ("nowhere", "users"),
    ]
    extra_candidates = ["updated_at", "updated_at", " UPDATED_AT", "geändert", "", None]
    column_candidates = [
        [*layouts.get(key, []), *extra_candidates] for key in work_list_keys
    ]
    tables = _make_typed_tables(rng) | {
        "type_map": TYPE_MAP,
        "source_databases": [
            (
                name,
                *map(
                    rng.choice,
                    (
                        [None, " db1"],
                        [None, 6432],
                        [None, "", "core", "unassigned"],
                        [None, 0, 24],
                    ),
                ),
            )
            for name in [*DATABASES[1:], "idle"]
        ],
        "work_list": [
            (500 - 3 * i, *key, rng.choice(column_candidates[i]))
            for i, key in enumerate(work_list_keys)
        ],
        "catalog_columns": _with_duplicates(rng, _make_catalog_rows(rng, layouts)),
        "landed_rows": _with_duplicates(rng, _make_landed_rows(rng, layouts)),
        "metadata_history": _with_duplicates(rng, history),
        "staging_files": _with_duplicates(rng, _make_staging_files(rng, history)),
        "column_tags": _make_column_tags(rng, layouts),
    }
    replica_rows = _with_duplicates(rng, _make_replica_rows(rng, tables["landed_rows"]))
    return tables | {
        "replica_rows": replica_rows,
        "exporter_history": tables["metadata_history"],
    }

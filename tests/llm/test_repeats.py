"""Tests for substring deduplication, compared with a reference that tracks previously seen windows in a set."""

import hashlib
import random
import re

import numpy as np
import pytest

from tablecensus.llm.jobs import read_table, suffix_dedup
from tablecensus.llm.multikey import multikey_quicksort
from tablecensus.llm.repeats import find_repeats, remove_repeats
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_preserved,
    create_documents_df,
    apply_random_edits,
    generate_text,
    with_clashing_columns,
)
from tests.support import assert_same_rows, collect_rows


def reference_remove_repeats(rows, window):
    seen = set()
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is None, row[0] or 0)):
        data = (text or "").encode()
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if data[start : start + window] in seen:
                duplicate_mask[start : start + window] = b"x" * window
            seen.add(data[start : start + window])
        deduplicated = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        yield doc_id, len(data), [
            match.span() for match in re.finditer(b"x+", duplicate_mask)
        ], deduplicated


def assert_repeat_removal_matches_reference(spark, rows, window=100):
    actual = find_repeats(
        with_clashing_columns(create_documents_df(spark, rows)), window
    ).collect()
    actual = [
        (row.doc_id, row.n_bytes, [*map(tuple, row.removed)], bytes(row.kept))
        for row in actual
    ]
    assert_same_rows(actual, [*reference_remove_repeats(rows, window)])


@pytest.mark.parametrize("count", [0, 1, 2, 3000])
def test_multikey_quicksort_is_stable_and_returns_common_prefix_lengths(count):
    keys = np.repeat(
        np.random.default_rng(count).choice([0, 1, 200], (count, 6)).astype(np.uint8),
        4,
        axis=1,
    )
    order, prefix_lengths = multikey_quicksort(keys)
    assert order.tolist() == sorted(range(count), key=lambda row: keys[row].tobytes())
    packed_keys = keys[order].view(np.uint64)
    assert (
        prefix_lengths[1:].tolist()
        == (packed_keys[1:] == packed_keys[:-1]).cumprod(axis=1).sum(axis=1).tolist()
    )


def test_find_repeats_handles_shared_passages_duplicates_and_edge_cases(
    spark, any_scale
):
    passage = generate_text(1, 60, letters="abcdefgh")
    texts = [
        *EDGE_CASE_TEXTS,
        "a" * 99,
        "a" * 100,
        "a" * 5000,
        "\x00" * 300,
        "ab" * 400,
        "x" + "😀é" * 90,
    ]
    texts += [
        f"{generate_text(length, 9)}<{passage[length : 2 * length]}>{length}"
        for length in range(95, 106)
    ] * 2
    texts += [
        f"{generate_text(seed, seed % 30)} {passage} {generate_text(-seed, seed % 7)}"
        for seed in range(150)
    ]
    texts += [
        apply_random_edits(generate_text(2, 400), seed, seed) for seed in range(25)
    ]
    random.Random(2).shuffle(texts)
    rows = [(5 * i - 400, text) for i, text in enumerate(texts)]
    assert_repeat_removal_matches_reference(
        spark,
        [
            *rows,
            (2**62, generate_text(3, 50)),
            (2**62, generate_text(3, 50)),
            (None, generate_text(2, 500)),
        ],
    )


def test_removes_only_repeats_of_at_least_100_bytes(spark):
    passage = generate_text(1, 40, letters="abcdefgh")
    rows = [
        (1, f"<{passage[:100]}>"),
        (2, f"({passage[:99]})"),
        (3, f"[{passage[:100]}]"),
        (4, passage[:50]),
    ]
    actual = (
        find_repeats(create_documents_df(spark, [*rows, (5, passage[50:100])]))
        .orderBy("doc_id")
        .collect()
    )
    assert [[*map(tuple, row.removed)] for row in actual] == [
        [],
        [],
        [(1, 101)],
        [],
        [],
    ]


@pytest.mark.parametrize("window", [1, 7, 12, 33])
def test_finds_repeats_across_partition_boundaries_with_small_alphabet(spark, window):
    rng = random.Random(window)
    rows = [
        (doc_id, "".join(rng.choices("ab\x00", [20, 1, 1], k=rng.randrange(150))))
        for doc_id in range(-99, 99)
    ]
    assert_repeat_removal_matches_reference(spark, rows, window)


def test_finds_repeats_at_end_of_long_document(spark):
    long_text = generate_text(1, 100_000)
    assert_repeat_removal_matches_reference(
        spark, [(1, f"{long_text} {long_text[1000:1300]}"), (2, long_text[-70_000:])]
    )


def test_remove_repeats_returns_valid_utf8_and_preserves_columns(spark):
    passage = generate_text(1, 40)
    # In UTF-8, é and © share their last byte, and é and è share their first byte.
    rows = [
        (1, f"é{passage}é"),
        (2, f"x©{passage}èy"),
        (3, passage),
        (4, None),
        (5, ""),
    ]
    deduplicated_df = remove_repeats(
        with_clashing_columns(create_documents_df(spark, rows))
    )
    assert sorted(collect_rows(deduplicated_df.select("doc_id", "text"))) == [
        rows[0],
        (2, "xy"),
        (4, None),
        (5, ""),
    ]
    assert_clashing_columns_preserved(deduplicated_df)


def test_job_reports_digests(spark, small_dir):
    rows = collect_rows(
        read_table(spark, small_dir, "documents").select("doc_id", "text")
    )
    expected = [
        (
            doc_id,
            size,
            size - len(deduplicated),
            len(spans),
            hashlib.sha256(deduplicated).hexdigest(),
        )
        for doc_id, size, spans, deduplicated in reference_remove_repeats(rows, 100)
    ]
    assert_same_rows(collect_rows(suffix_dedup(spark, small_dir)), expected)


def test_handles_empty_input(spark, empty_dir):
    assert suffix_dedup(spark, empty_dir).collect() == []
    assert_repeat_removal_matches_reference(spark, [(1, None), (2, "")])

"""Tests for lossless WARC round trips, byte layout and other writers' record linking. All pages are synthetic."""

import base64
import gzip
import hashlib
import zlib
from datetime import datetime

import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import explode, lit, sequence

from tablecensus.llm.jobs import warc_round_trip
from tablecensus.llm.warc import assemble_captures, write_pages
from tablecensus.llm.warc_files import read_records
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, with_clashing_columns
from tests.support import assert_matches_sql, assert_same_rows, get_sql_path


def round_trip_warc(spark, output_dir, rows, **options):
    pages_df = with_clashing_columns(
        spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(2)
    )
    write_pages(pages_df, str(output_dir), "test", datetime(2024, 2, 1), **options)
    return assemble_captures(read_records(spark, str(output_dir))).collect()


def make_warc_record(record_type, record_id, *extra_headers, content=b""):
    header_lines = [
        "WARC/1.0",
        f"warc-type: {record_type}",
        f"WARC-Record-ID: <{record_id}>",
        *extra_headers,
        f"Content-Length: {len(content)}",
    ]
    return "\r\n".join(header_lines).encode() + b"\r\n\r\n" + content + b"\r\n\r\n"


def test_round_trip_preserves_edge_case_pages(spark, tmp_path, any_scale):
    bodies = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 700_000),
        make_warc_record("response", "inside").decode(),
    ]
    rows = [
        (page_id, f"https://example.org/{page_id}?é", html)
        for page_id, html in enumerate(bodies)
    ]
    rows += [
        (20, None, "x"),
        (21, "http://a b\r\nWARC-Type: forged", "y"),
        (None, "", "y"),
        *[(22, "u", "z")] * 6,
    ]
    captures = round_trip_warc(spark, tmp_path, rows)

    captures_by_id = {row.capture.record_id: row for row in captures}
    actual = []
    for capture, request, (metadata,) in captures:
        original = captures_by_id[capture.refers_to or capture.record_id]
        assert (
            original.capture.record_type == "response"
            and request.url == capture.url == metadata.url
        )
        assert request.concurrent_to == metadata.concurrent_to == [capture.record_id]
        digest = base64.b32encode(
            hashlib.sha1(original.capture.payload).digest()
        ).decode()
        assert capture.stated_digest == f"sha1:{digest}"
        actual.append(
            (metadata.payload, original.capture.payload, original.metadata[0].payload)
        )

    def format_metadata(page_id):
        return b"" if page_id is None else b"page-id: %d\r\n" % page_id

    first_id_by_html = {html or "": page_id for page_id, _, html in reversed(rows)}
    expected = [
        (
            format_metadata(page_id),
            (html or "").encode(),
            format_metadata(first_id_by_html[html or ""]),
        )
        for page_id, _, html in rows
    ]
    assert_same_rows(actual, expected)
    assert len(captures_by_id) == len(rows) and sum(
        row.capture.record_type == "response" for row in captures
    ) == len(first_id_by_html)
    assert {"about:blank", "http://a%20b%0D%0AWARC-Type:%20forged"} < {
        row.capture.url for row in captures
    }


def test_writes_one_gzip_member_per_record_and_skips_revisits_for_small_payloads(
    spark, tmp_path
):
    rows = [
        (page_id, "https://example.org/a?b#c", html)
        for page_id, html in enumerate(["é", "é", "abc", "abc"])
    ]
    captures = round_trip_warc(spark, tmp_path, rows, min_revisit_bytes=3)
    assert sorted(row.capture.record_type for row in captures) == ["response"] * 3 + [
        "revisit"
    ]
    assert captures[0].request.http_head == "GET /a?b HTTP/1.1\r\nHost: example.org"
    remaining = b"".join(
        path.read_bytes() for path in tmp_path.glob("archives/*.warc.gz")
    )
    member_count = 0
    while remaining:
        decompressor = zlib.decompressobj(31)
        header, _, content = decompressor.decompress(remaining).partition(b"\r\n\r\n")
        assert (
            header.startswith(b"WARC/1.1\r\n")
            and b"WARC-Date: 2024-02-01T00:00:00Z" in header
        )
        assert header.endswith(
            b"Content-Length: %d" % (len(content) - 4)
        ) and content.endswith(b"\r\n\r\n")
        remaining = decompressor.unused_data
        member_count = member_count + 1
    assert member_count == 12


def test_links_concurrent_records_in_both_directions_and_across_archives(
    spark, tmp_path
):
    plain_records = [
        make_warc_record("warcinfo", "info"),
        make_warc_record("response", "a", "WARC-Concurrent-To: <ask a>", content=b"A"),
        make_warc_record("resource", "b"),
        make_warc_record("revisit", "alone"),
        make_warc_record("request", "orphan", "WARC-Concurrent-To: <lost>"),
    ]
    shared_metadata = make_warc_record(
        "metadata", "on both", "WARC-Concurrent-To: <a>", "WARC-Concurrent-To:", "\t<b>"
    )
    gzip_records = [
        make_warc_record("request", "ask a"),
        make_warc_record("metadata", "by request", "WARC-Concurrent-To: <ask a>"),
        shared_metadata,
        shared_metadata,
    ]
    (tmp_path / "plain one.warc").write_bytes(b"".join(plain_records))
    (tmp_path / "whole.warc.gz").write_bytes(gzip.compress(b"".join(gzip_records)))
    actual = {
        capture.record_id: (
            request and request.record_id,
            [record.record_id for record in metadata],
        )
        for capture, request, metadata in assemble_captures(
            read_records(spark, str(tmp_path))
        ).collect()
    }
    assert actual == {
        "<a>": ("<ask a>", ["<by request>", "<on both>"]),
        "<b>": (None, ["<on both>"]),
        "<alone>": (None, []),
    }


def test_duplicate_records_do_not_cause_join_explosion(spark, any_scale):
    rows = [
        ("a", "response", ["ask"]),
        ("ask", "request", ["a"]),
        ("note", "metadata", ["a", "ask", None]),
        (None, "response", ["ask"]),
        (None, "metadata", None),
    ]
    unique_df = spark.createDataFrame(
        rows, "record_id string, record_type string, concurrent_to array<string>"
    )
    # A many-to-many join on the duplicates would produce ten billion rows.
    num_copies = 100_000
    records_df = unique_df.withColumn(
        "copy", explode(sequence(lit(1), lit(num_copies)))
    ).drop("copy")
    grouped_captures = assemble_captures(records_df).groupBy(
        "capture.record_id", "request.record_id", "metadata.record_id"
    )
    actual = {
        capture_id: values for capture_id, *values in grouped_captures.count().collect()
    }
    assert actual == {"a": ["ask", ["note"], num_copies], None: [None, [], num_copies]}


def test_truncated_archive_raises_error_with_filename(spark, tmp_path):
    (tmp_path / "cut.warc").write_bytes(
        make_warc_record("response", "a", content=b"damaged for the test")[:-10]
    )
    with pytest.raises(PythonException, match="cut.warc ends within a record"):
        read_records(spark, str(tmp_path)).collect()


def test_truncated_gzip_archive_raises_error_with_filename(spark, tmp_path):
    compressed = gzip.compress(
        make_warc_record("response", "a", content=b"damaged for the test")
    )
    (tmp_path / "cut.warc.gz").write_bytes(compressed[:-20])
    with pytest.raises(PythonException, match="cut.warc.gz can't be read"):
        read_records(spark, str(tmp_path)).collect()


def test_job_matches_reference_sql(spark, small_dir, make_folder):
    duplicates_dir = make_folder(
        pages=[(9 - i, None, html) for i, html in enumerate([None, "", *"ééaba"])]
    )
    for data_dir in small_dir, duplicates_dir:
        assert assert_matches_sql(
            warc_round_trip(spark, data_dir), data_dir, get_sql_path(warc_round_trip)
        )


def test_handles_empty_input(spark, empty_dir):
    assert warc_round_trip(spark, empty_dir).collect() == []

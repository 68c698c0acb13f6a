"""Record-level Spark source and sink for WARC files (ISO 28500)."""

import gzip
import io
from collections import defaultdict
from collections.abc import Iterator
from itertools import chain
from typing import BinaryIO

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    concat,
    concat_ws,
    conv,
    lit,
    lpad,
    octet_length,
    substring,
    translate,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tablecensus.llm.files import BUFFER_BYTES, new_file, open_file

CRLF = "\r\n"
GZIP_MAGIC = b"\x1f\x8b"
GZIP_LEVEL = 3
BATCH_BYTES = 4 << 20

# Maps each output column to its WARC header field.
FIELD_COLUMNS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "url": "warc-target-uri",
    "date": "warc-date",
    "refers_to": "warc-refers-to",
    "stated_digest": "warc-payload-digest",
}

RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        **dict.fromkeys(FIELD_COLUMNS, pa.string()),
        "concurrent_to": pa.list_(pa.string()),
        "http_head": pa.string(),
        "payload": pa.binary(),
    }
)


def base32(sha1_hex: Column) -> Column:
    """Convert a hex SHA-1 digest to the Base32 form used in WARC. Ten hex digits map to eight Base32 digits."""
    groups = (
        lpad(conv(substring(sha1_hex, start, 10), 16, 32), 8, "0")
        for start in (1, 11, 21, 31)
    )
    return translate(
        concat(*groups),
        "0123456789ABCDEFGHIJKLMNOPQRSTUV",
        "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    )


def field_lines(fields: dict[str, Column]) -> Column:
    """Format each non-null field as a ``Name: value`` line."""
    return concat_ws(
        "",
        *(concat(lit(f"{name}: "), value, lit(CRLF)) for name, value in fields.items()),
    )


def record_bytes(fields: dict[str, Column], block: Column) -> Column:
    """Serialize header fields and a content block as a complete WARC record."""
    lines = field_lines(
        {**fields, "Content-Length": octet_length(block).cast("string")}
    )
    return concat(lit(f"WARC/1.1{CRLF}"), lines, lit(CRLF), block, lit(2 * CRLF)).cast(
        "binary"
    )


def write_records(records: DataFrame, folder: str) -> DataFrame:
    """Lazily write one archive per non-empty partition, returning each ``archive`` path with its ``n_records``.

    Every column must hold serialized records. A row's records are written consecutively, one gzip member each.
    """

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_batch = next(batches, None)
        if first_batch is None:
            return
        archive = f"{folder}/part-{TaskContext.get().partitionId():06d}.warc.gz"
        record_count = 0
        with new_file(archive) as file:
            for batch in chain([first_batch], batches):
                for record in chain.from_iterable(zip(*batch.columns)):
                    file.write(gzip.compress(record.as_buffer(), GZIP_LEVEL, mtime=0))
                record_count += batch.num_rows * batch.num_columns
        yield pa.record_batch({"archive": [archive], "n_records": [record_count]})

    return records.mapInArrow(write_partition, "archive string, n_records long")


def _parse_header_fields(stream: BinaryIO) -> dict[str, list[str]]:
    """Parse header fields up to the next blank line, returning their values keyed by lowercase name."""
    fields, values = defaultdict(list), [""]
    while line := stream.readline().decode(errors="replace").rstrip(CRLF):
        if line[0] in " \t":
            values[-1] = f"{values[-1]} {line.strip()}".strip()
        else:
            name, _, value = line.partition(":")
            values = fields[name.lower()]
            values.append(value.strip(" \t"))
    return fields


def parse_records(stream: BinaryIO, archive: str) -> Iterator[dict]:
    """Yield one ``RECORD_SCHEMA`` row per record in an uncompressed stream."""
    for line in stream:
        if not line.strip():
            continue
        fields = _parse_header_fields(stream)
        length = fields.get("content-length", [""])[0]
        if not line.startswith(b"WARC/") or not length.isdecimal():
            raise ValueError(f"{archive} has no valid record header at {line[:40]!r}")
        payload = stream.read(int(length))
        http_head = None
        if len(payload) < int(length):
            raise ValueError(f"{archive} ends within a record")
        if fields.get("content-type", [""])[0].lower().startswith("application/http"):
            head, _, payload = payload.partition(2 * CRLF.encode())
            http_head = head.decode(errors="replace")
        yield {
            "archive": archive,
            **{
                column: fields[name][0]
                for column, name in FIELD_COLUMNS.items()
                if name in fields
            },
            "concurrent_to": fields["warc-concurrent-to"],
            "http_head": http_head,
            "payload": payload,
        }


def _iter_archive_records(archive: str) -> Iterator[dict]:
    try:
        with open_file(archive) as file:
            is_gzip = file.read(len(GZIP_MAGIC)) == GZIP_MAGIC
            file.seek(0)
            stream = io.BufferedReader(
                pa.CompressedInputStream(file, "gzip") if is_gzip else file,
                BUFFER_BYTES,
            )
            yield from parse_records(stream, archive)
    except OSError as error:
        raise OSError(f"{archive} can't be read: {error}") from error


def _read_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for archive in chain.from_iterable(batch["path"].to_pylist() for batch in batches):
        rows, estimated_bytes = [], 0
        for record in _iter_archive_records(archive):
            rows.append(record)
            estimated_bytes += len(record["payload"]) + 1024
            if estimated_bytes >= BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)
                rows, estimated_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read a folder's ``.warc`` and ``.warc.gz`` files into one ``RECORD_SCHEMA`` row per record.

    HTTP messages are split into ``http_head`` and ``payload``; other content goes entirely into ``payload``. Spark
    lists the files and tasks stream them, so archives can be any size. A corrupt archive raises an error naming it.
    """
    files = spark.read.format("binaryFile").load(
        folder, pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup=True
    )
    return files.select("path").mapInArrow(
        _read_archives, from_arrow_schema(RECORD_SCHEMA)
    )

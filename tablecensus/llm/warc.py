"""Write web pages as WARC transactions and reassemble transactions from individual records.

A *capture* is a response, revisit or resource record. Its request and metadata records are linked to it only by
WARC-Concurrent-To and may be in any archive, so they are joined to it on record id.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    explode,
    flatten,
    isnotnull,
    isnull,
    lit,
    md5,
    monotonically_increasing_id,
    nullif,
    octet_length,
    regexp_extract,
    regexp_replace,
    replace,
    sha1,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tablecensus.llm.files import resolve_output_folder
from tablecensus.llm.frames import skew_join, with_row_key, materialize
from tablecensus.llm.warc_files import (
    CRLF,
    base32,
    field_lines,
    record_bytes,
    write_records,
)
from tablecensus.operators.skew import spread_join
from tablecensus.sources.storage import save

CAPTURE_TYPES = ("response", "revisit", "resource")

# The standard WARC profile URI for a revisit with an unchanged payload.
IDENTICAL_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _target_uri(url: Column) -> Column:
    """Percent-encode whitespace so the URL is safe in a header. Null or empty URLs become about:blank."""
    for character in " \t\r\n":
        url = replace(url, lit(character), lit(f"%{ord(character):02X}"))
    return coalesce(nullif(url, lit("")), lit("about:blank"))


def _build_page_records(pages: DataFrame, crawl_name: str, date: Column) -> DataFrame:
    """Build request, capture and metadata records per page. A page whose ``original`` is another row is a revisit."""

    def build_record_id(role: str, key_column: str = "key") -> Column:
        digest = md5(concat_ws(" ", lit(crawl_name), date, lit(role), key_column))
        return regexp_replace(
            digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
        )

    def build_header(role: str, record_type: Column) -> dict[str, Column]:
        return {
            "WARC-Type": record_type,
            "WARC-Record-ID": col(role),
            "WARC-Date": date,
            "WARC-Target-URI": uri,
        }

    uri = col("uri")
    is_revisit = col("original.key") != col("key")
    host, path = (
        regexp_extract(uri, r"^[^/]*//(?:[^/@]*@)?([^/?#]*)/?([^#]*)", group)
        for group in (1, 2)
    )
    length = octet_length("html").cast("string")
    http_fields = field_lines(
        {"Content-Type": lit("text/html; charset=utf-8"), "Content-Length": length}
    )
    request_line = concat(lit("GET /"), path, lit(f" HTTP/1.1{CRLF}"))
    body = when(is_revisit, "").otherwise(col("html"))
    pages = pages.withColumns(
        {
            **{
                role: build_record_id(role)
                for role in ("request", "capture", "metadata")
            },
            "asked": concat(request_line, field_lines({"Host": host}), lit(CRLF)),
            "answered": concat(
                lit(f"HTTP/1.1 200 OK{CRLF}"), http_fields, lit(CRLF), body
            ),
        }
    )
    request_header = {
        **build_header("request", lit("request")),
        "WARC-Concurrent-To": col("capture"),
        "Content-Type": lit("application/http; msgtype=request"),
    }
    capture_header = {
        **build_header("capture", when(is_revisit, "revisit").otherwise("response")),
        "WARC-Payload-Digest": concat(lit("sha1:"), base32(col("sha1"))),
        "WARC-Profile": when(is_revisit, IDENTICAL_PAYLOAD),
        "WARC-Refers-To": when(is_revisit, build_record_id("capture", "original.key")),
        "WARC-Refers-To-Target-URI": when(is_revisit, col("original.uri")),
        "WARC-Refers-To-Date": when(is_revisit, date),
        "Content-Type": lit("application/http; msgtype=response"),
    }
    metadata_header = {
        **build_header("metadata", lit("metadata")),
        "WARC-Concurrent-To": col("capture"),
        "Content-Type": lit("application/warc-fields"),
    }
    return pages.select(
        record_bytes(request_header, col("asked")).alias("request"),
        record_bytes(capture_header, col("answered")).alias("capture"),
        record_bytes(
            metadata_header, field_lines({"page-id": col("page_id").cast("string")})
        ).alias("metadata"),
    )


def write_pages(
    pages: DataFrame,
    folder: str,
    crawl_name: str,
    crawl_time: datetime,
    min_revisit_bytes: int = 0,
) -> DataFrame:
    """Write pages (``page_id``, ``url``, ``html``) to WARC archives in a new folder and return the archive index.

    Each page produces a request, a capture and a metadata record holding its id. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: the page with the lowest id is the response and the rest are revisits.
    Record ids are derived from ``crawl_name`` and ``crawl_time`` (UTC), so a rerun writes the same records.

    Null html is written as an empty payload, and long html is never truncated. A missing url becomes about:blank.
    A null id sorts last and is omitted from the metadata. Among duplicate rows, one becomes the response. Other
    columns are ignored, and empty input produces no archives.
    """
    folder = resolve_output_folder(pages.sparkSession, folder)
    html = coalesce("row.html", lit(""))
    hashed_pages = with_row_key(
        pages.select("page_id", "url", "html"), "page_id", ["url", "html"]
    ).select(
        "key",
        "row.page_id",
        _target_uri(col("row.url")).alias("uri"),
        html.alias("html"),
        sha1(html).alias("sha1"),
        # A second hash guards against deliberately crafted SHA-1 collisions.
        xxhash64(html).alias("check"),
    )
    originals = (
        hashed_pages.filter(octet_length("html") >= min_revisit_bytes)
        .groupBy("sha1", "check")
        .agg(F.min(struct("key", "uri")).alias("original"), count("*").alias("copies"))
        .filter("copies > 1")
    )
    joined = skew_join(
        hashed_pages, originals, ["sha1", "check"], size="copies", how="left"
    )
    records = _build_page_records(
        joined, crawl_name, lit(f"{crawl_time:%Y-%m-%dT%H:%M:%SZ}")
    )
    return save(write_records(records, f"{folder}/archives"), f"{folder}/index")


def _related_record_ids(records: DataFrame) -> DataFrame:
    """Return (``capture_id``, ``record_id``) pairs for records linked to a capture directly or through its request.

    Links from duplicate records are counted once.
    """
    references = records.select(
        "record_id", "record_type", explode("concurrent_to").alias("other_id")
    ).distinct()
    links = references.selectExpr(
        "stack(2, record_id, other_id, other_id, record_id) as (capture_id, record_id)"
    )

    def select_ids(alias: str, *types: str) -> DataFrame:
        return (
            records.filter(col("record_type").isin(*types))
            .select(col("record_id").alias(alias))
            .distinct()
        )

    direct = links.join(
        select_ids("capture_id", *CAPTURE_TYPES), "capture_id", "left_semi"
    )
    metadata_links = references.filter("record_type = 'metadata'").selectExpr(
        "record_id", "other_id as request_id"
    )
    request_metadata = metadata_links.join(
        select_ids("request_id", "request"), "request_id", "left_semi"
    )
    indirect = (
        direct.toDF("capture_id", "request_id")
        .join(request_metadata, "request_id")
        .select(direct.columns)
    )
    return direct.union(indirect)


def assemble_captures(records: DataFrame) -> DataFrame:
    """Return one nested row per capture, with ``capture`` and ``request`` structs and a ``metadata`` array.

    Each struct contains every column of ``records``. Only ``record_id``, ``record_type`` and ``concurrent_to`` are
    required, so drop or shrink the payloads first if they aren't needed. Either record may declare a link, and
    metadata may also reference the capture's request.

    ``request`` is the linked request with the lowest id, or null if there is none. ``metadata`` is deduplicated,
    sorted by id, and may be empty. Records not linked to a capture are dropped. Duplicate captures each produce a
    row, and a capture with a null id has no linked records. Empty input produces no rows.
    """
    wrapped = materialize(
        records.select(
            struct("*").alias("record"), monotonically_increasing_id().alias("row_no")
        )
    )
    records = wrapped.select(
        "record.record_id",
        "record.record_type",
        "record.concurrent_to",
        "record",
        "row_no",
    )

    def record_if_type(record_type: str) -> Column:
        return when(col("record_type") == record_type, struct("record_id", "record"))

    # Duplicates are removed map-side, ahead of the shuffle that the join needs anyway.
    related = (
        records.filter(col("record_type").isin("request", "metadata"))
        .groupBy("record_id")
        .agg(
            F.min(record_if_type("request")).alias("asked"),
            collect_set(record_if_type("metadata")).alias("noted"),
        )
        .join(_related_record_ids(records), "record_id")
        .groupBy("capture_id")
        .agg(
            F.min("asked").alias("asked"),
            sort_array(flatten(collect_set("noted"))).alias("noted"),
        )
    )
    captures = records.filter(
        col("record_type").isin(*CAPTURE_TYPES)
    ).withColumnRenamed("record_id", "capture_id")
    joined = spread_join(
        captures.filter(isnotnull("capture_id")),
        related,
        ["capture_id"],
        ["row_no"],
        how="left",
    )
    return joined.unionByName(
        captures.filter(isnull("capture_id")), allowMissingColumns=True
    ).select(
        col("record").alias("capture"),
        col("asked.record").alias("request"),
        coalesce("noted.record", array()).alias("metadata"),
    )

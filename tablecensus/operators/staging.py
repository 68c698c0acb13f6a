"""Parses staged JSON documents into typed records and reports validation errors."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_if,
    exists,
    from_json,
    isnull,
    lit,
    max_by,
    posexplode_outer,
    size,
    struct,
    transform,
    try_sum,
    when,
)

from tablecensus.functions.json_text import (
    JSON_STRING,
    STRICT_JSON_OPTIONS,
    array_elements,
    integer_value,
    sanitize_long_numbers,
    string_value,
)
from tablecensus.functions.text import matches
from tablecensus.model import RECORD_SCHEMA, RECORD_FIELDS, TABLE
from tablecensus.operators.sequences import with_positions

VALID = "valid"
UNREADABLE = "unreadable"
EMPTY = "empty"

FILE_COLUMNS = ["file_id", "file_path", "extracted_at"]
LINEAGE_COLUMNS = ["file_id", "record_position"]

# Fast path for records in the exact format that extractions write. A match guarantees the JSON types, so one parse is enough.
STANDARD_RECORD_PATTERN = (
    rf'\{{"database_name":{JSON_STRING},"table_name":{JSON_STRING},"row_count":[0-9]{{1,18}},'
    rf'"last_updated":{JSON_STRING},'
    rf'"columns":\[(?:\{{"column_name":{JSON_STRING},"data_type":{JSON_STRING}\}},?)*+\]\}}'
)

# Leaf values of other objects are parsed as variants to preserve their JSON types. The columns array is parsed
# separately, because a malformed array aborts the parse and the fields after it would be lost.
HEADER_SCHEMA = (
    "database_name variant, table_name variant, row_count variant, last_updated variant"
)
COLUMNS_SCHEMA = (
    "columns array<struct<column_name variant, data_type variant>>, malformed string"
)


def split_documents(files: DataFrame, skipped: DataFrame | None = None) -> DataFrame:
    """Deduplicate files and explode each into one row per JSON element, with its ``text``. Never fails on bad input.

    An unreadable or empty file yields one row at ``record_position`` 0, with its full body and a ``file_verdict``.
    Files whose ``file_id`` is in ``skipped`` are excluded. File bodies are shuffled once, by ``file_id``.
    """
    files = files.dropDuplicates(["file_id"])
    if skipped is not None:
        files = files.join(skipped, "file_id", "left_anti")
    parsed = files.withColumn("elements", array_elements(col("body")))
    verdict = when(isnull("elements"), UNREADABLE).when(size("elements") == 0, EMPTY)
    # Null out the body of files that have elements before exploding, to avoid copying it to every row.
    documents = parsed.select(
        *FILE_COLUMNS,
        "elements",
        verdict.alias("file_verdict"),
        when(verdict.isNotNull(), col("body")).alias("body"),
    )
    exploded = documents.select(
        "*", posexplode_outer("elements").alias("index", "element")
    ).select(
        *FILE_COLUMNS,
        coalesce(col("index") + 1, lit(0)).alias("record_position"),
        "file_verdict",
        "element.is_object",
        coalesce("element.text", "body").alias("text"),
    )
    # Validating an element costs far more than shuffling it, so repartition to avoid skew from very large files.
    return exploded.repartition(*LINEAGE_COLUMNS)


def _parse_nonstandard_record(schema: str, **options: str) -> Column:
    nonstandard_json = when(
        col("is_object") & isnull("usual"), sanitize_long_numbers(col("text"))
    )
    return from_json(nonstandard_json, schema, STRICT_JSON_OPTIONS | options)


def _with_header(elements: DataFrame) -> DataFrame:
    """Add the record's scalar fields as columns. A field is null if it is missing or has the wrong JSON type."""
    standard_record = from_json(
        when(matches(col("text"), STANDARD_RECORD_PATTERN), col("text")), RECORD_SCHEMA
    )
    parsers = dict.fromkeys([*TABLE, "last_updated"], string_value) | {
        "row_count": integer_value
    }
    fields = {
        name: coalesce(f"usual.{name}", parse(col(f"header.{name}")))
        for name, parse in parsers.items()
    }
    return (
        elements.withColumn("usual", standard_record)
        .withColumn("header", _parse_nonstandard_record(HEADER_SCHEMA))
        .withColumns(fields)
    )


def _parse_column_entry(entry: Column) -> Column:
    return struct(
        *(string_value(entry[key]).alias(key) for key in ("column_name", "data_type"))
    )


def _with_verdict(
    elements: DataFrame, fields: Sequence[str], *extra_checks: Column
) -> DataFrame:
    """Set ``verdict`` to each element's first validation error, if any. Only invalid elements retain their ``text``."""
    verdict = coalesce(
        "file_verdict",
        when(~col("is_object"), "not_object"),
        when(isnull("database_name") | isnull("table_name"), "bad_name"),
        *extra_checks,
        lit(VALID),
    )
    invalid_text = when(col("verdict") != VALID, col("text")).alias("text")
    return elements.withColumn("verdict", verdict).select(
        *FILE_COLUMNS, "record_position", "verdict", *fields, invalid_text
    )


def validate_names(elements: DataFrame) -> DataFrame:
    """Extract and validate only the database and table name of each element, without parsing its columns."""
    return _with_verdict(_with_header(elements), TABLE)


def validate_records(elements: DataFrame) -> DataFrame:
    """Parse and validate all record fields. A record is valid only if it is complete and has the right JSON types."""
    parsed_columns = _parse_nonstandard_record(
        COLUMNS_SCHEMA, columnNameOfCorruptRecord="malformed"
    )
    fallback_columns = when(
        isnull("listing.malformed"), transform("listing.columns", _parse_column_entry)
    )
    columns = coalesce("usual.columns", fallback_columns)
    has_incomplete_column = exists(
        "columns", lambda entry: entry.column_name.isNull() | entry.data_type.isNull()
    )
    return _with_verdict(
        _with_header(elements)
        .withColumn("listing", parsed_columns)
        .withColumn("columns", columns),
        RECORD_FIELDS,
        when(isnull("row_count") | (col("row_count") < 0), "bad_row_count"),
        when(isnull("last_updated"), "bad_last_updated"),
        when(isnull("columns") | has_incomplete_column, "bad_columns"),
    )


def valid_records(elements: DataFrame) -> DataFrame:
    return elements.filter(col("verdict") == VALID).select(
        *LINEAGE_COLUMNS, "extracted_at", *RECORD_FIELDS
    )


def rejected_records(elements: DataFrame) -> DataFrame:
    """Return unreadable files and invalid elements with their lineage, verdict and raw text."""
    return elements.filter(~col("verdict").isin(VALID, EMPTY)).select(
        "file_path", *LINEAGE_COLUMNS, "verdict", "text"
    )


def build_file_ledger(elements: DataFrame) -> DataFrame:
    """Summarize the load status and record counts per file. ``total_rows`` is null if the sum overflows 64 bits."""
    is_valid = col("verdict") == VALID
    rejected_count = count_if(~is_valid & (col("record_position") > 0))
    is_unreadable = bool_or(col("verdict") == UNREADABLE)
    return elements.groupBy("file_id").agg(
        when(is_unreadable, UNREADABLE)
        .when(rejected_count == 0, "clean")
        .otherwise("faulty")
        .alias("status"),
        count_if(is_valid).alias("loaded_records"),
        rejected_count.alias("rejected_records"),
        try_sum(when(is_valid, col("row_count")).otherwise(0)).alias("total_rows"),
    )


def merge_into_catalog(catalog: DataFrame, staged: DataFrame) -> DataFrame:
    """Upsert staged records into the catalog, one record per table, updating only if they are strictly newer.

    ``action`` holds the outcome for each table. The merge is idempotent: repeating it changes no record.
    """
    metadata = struct("extracted_at", "row_count", "last_updated", "columns")
    latest_staged = staged.groupBy(TABLE).agg(
        max_by(metadata, struct("extracted_at", *LINEAGE_COLUMNS)).alias("offered")
    )
    action = (
        when(isnull("held"), "inserted")
        .when(isnull("offered"), "untouched")
        .when(col("offered.extracted_at") > col("held.extracted_at"), "updated")
        .otherwise("kept")
    )
    merged_record = when(
        col("action").isin("inserted", "updated"), col("offered")
    ).otherwise(col("held"))
    return (
        catalog.select(*TABLE, metadata.alias("held"))
        .join(latest_staged, TABLE, "full")
        .withColumn("action", action)
        .withColumn("winner", merged_record)
        .select(*TABLE, "action", "winner.*")
    )


def get_new_history_records(history: DataFrame, staged: DataFrame) -> DataFrame:
    """Return staged records whose table and extraction time are not in the history, each with a new ``record_id``.

    IDs continue from the history's maximum in arrival order. Identical records, e.g. from a copied file, are deduplicated.
    """
    join_keys = [*TABLE, "extracted_at"]
    new_records = (
        staged.groupBy("extracted_at", *RECORD_FIELDS)
        .agg(F.min(struct(LINEAGE_COLUMNS)).alias("origin"))
        .join(history.select(join_keys).distinct(), join_keys, "left_anti")
    )
    numbered, _ = with_positions(new_records, ["origin"])
    first_id = (history.agg(F.max("record_id")).first()[0] or 0) + 1
    return numbered.select(
        (col("position") + first_id).alias("record_id"), "extracted_at", *RECORD_FIELDS
    )

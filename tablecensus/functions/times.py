"""Timestamp parsing, formatting and arithmetic.

Timestamps are ``timestamp_ntz`` throughout. ``date_format``, ``date_trunc`` and ``timestampdiff`` are avoided
on purpose: they convert through the session time zone and shift timestamps that fall in a daylight-saving gap.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    floor,
    left,
    length,
    lit,
    octet_length,
    right,
    rpad,
    substring,
    substring_index,
    translate,
    trunc,
    unix_micros,
    when,
)
from pyspark.sql.types import DataType, TimestampType

from tablecensus.functions.text import matches

DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
TIME_PATTERN = r"T(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](?:\.[0-9]{1,6})?"
OFFSET_PATTERN = r"[+-](?:[01][0-9]|2[0-3]):[0-5][0-9]"
DATETIME_PATTERN = DATE_PATTERN + TIME_PATTERN
DATE_OR_DATETIME_PATTERN = f"{DATE_PATTERN}(?:{TIME_PATTERN})?"

EPOCH = datetime(1970, 1, 1)
MICROSECOND = timedelta(microseconds=1)
SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400


def time_literal(timestamp: datetime) -> Column:
    return lit(timestamp.isoformat()).cast("timestamp_ntz")


def to_utc_ntz(timestamp: Column) -> Column:
    """Convert a timezone-aware ``timestamp`` to ``timestamp_ntz`` in UTC."""
    return time_literal(EPOCH) + lit(MICROSECOND) * unix_micros(timestamp)


def normalize_timezone(value: Column, data_type: DataType) -> Column:
    """Convert the value to UTC if it is timezone-aware, so its string form doesn't depend on the session time zone."""
    return to_utc_ntz(value) if isinstance(data_type, TimestampType) else value


def format_iso(value: Column) -> Column:
    """Format a date as YYYY-MM-DD or a timestamp as YYYY-MM-DDTHH:MM:SS, with six fractional digits if nonzero."""
    text = translate(value.cast("string"), " ", "T")
    whole = substring_index(text, ".", 1)
    fraction = substring_index(text, ".", -1)
    return when(
        text.contains("."), concat_ws(".", whole, rpad(fraction, 6, "0"))
    ).otherwise(text)


def format_last_updated(latest: Column, run_time: datetime, *offset: Column) -> Column:
    """Format ``last_updated`` from the table's latest timestamp and optional ``offset``, defaulting to ``run_time``."""
    return coalesce(concat(format_iso(latest), *offset), lit(run_time.isoformat()))


def may_be_time(text: Column) -> Column:
    """Cheaply prefilter input for ``parse_time`` so most values skip the regex. Never rejects a parseable string."""
    has_valid_length = octet_length(text).between(
        len("2024-01-05"), len("2024-01-05T10:30:00.000000")
    )
    return has_valid_length & (substring(text, 5, 1) == "-")


def parse_time(text: Column, pattern: str = DATE_OR_DATETIME_PATTERN) -> Column:
    """Parse a timestamp, treating a date as midnight. Return null for malformed input or dates like February 30."""
    return when(matches(text, pattern), text.try_cast("timestamp_ntz"))


def parse_utc_time(text: Column) -> Column:
    """Parse like ``parse_time``, but also accept timestamps with an offset such as -05:00 and convert them to UTC."""
    local_time = left(text, length(text) - 6).try_cast("timestamp_ntz")
    offset = right(text, lit(6)).try_cast("interval hour to minute")
    return when(
        matches(text, DATETIME_PATTERN + OFFSET_PATTERN), local_time - offset
    ).otherwise(parse_time(text))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact duration from ``start`` to ``end`` in decimal seconds."""
    return (end - start).cast("decimal(20,6)")


def whole_seconds_between(start: Column, end: Column) -> Column:
    """Return the duration from ``start`` to ``end``, floored to whole seconds."""
    return floor(seconds_between(start, end)).cast("long")


def time_bucket(timestamp: Column, seconds: int) -> Column:
    """Return the index of the epoch-aligned window of length ``seconds`` that contains the timestamp."""
    return floor(whole_seconds_between(time_literal(EPOCH), timestamp) / seconds)


def week_start(timestamp: Column) -> Column:
    """Truncate a timestamp to the Monday of its week."""
    return trunc(timestamp.cast("date"), "week")


def month_start(timestamp: Column) -> Column:
    """Truncate a timestamp to the first day of its month."""
    return trunc(timestamp.cast("date"), "month")

"""Column expressions for identifiers and string values."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    concat_ws,
    lower,
    octet_length,
    regexp_replace,
    sha2,
    split,
    to_json,
    transform,
    unhex,
    when,
)

INTEGER = r"-?[0-9]++"
NUMBER = r"-?[0-9]++(?:\.[0-9]++)?"
WORDS = r"\p{L}(?:[\p{L} ]*\p{L})?"
TERM_BOUNDARY = r"(?<=[a-z])(?=[A-Z])|[^\p{L}\p{Nd}]+"


def matches(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches the pattern. Unlike ``$``, this doesn't ignore a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def is_boolean(text: Column) -> Column:
    return text.isin("true", "false")


def split_identifier(name: Column | str) -> Column:
    """Split an identifier into lowercase tokens: ``createdAt`` and ``created_at`` both give ``[created, at]``."""
    return transform(
        array_remove(split(name, TERM_BOUNDARY), ""), lambda token: lower(token)
    )


def format_pattern(text: Column) -> Column:
    """Mask runs of digits as ``9`` and runs of words as ``a``: ``Ann Lee <a1@b.de>`` becomes ``a <a9@a.a>``."""
    return regexp_replace(regexp_replace(text, "[0-9]+", "9"), WORDS, "a")


def qualified_name() -> Column:
    """Return the qualified ``database.table`` name used by catalog tools."""
    return concat_ws(".", "database_name", "table_name")


def hash_if_long(text: Column) -> Column:
    """Replace strings of 64 bytes or more with their SHA-256. Unhashed strings are too short to collide with a hash."""
    return when(octet_length(text) < 64, text).otherwise(sha2(text, 256))


def fingerprint(value: Column | str) -> Column:
    """Return a 32-byte hash of an array or struct, for comparing wide values without shuffling them.

    JSON serialization preserves nulls and string boundaries, and SHA-256 makes collisions negligible.
    """
    return unhex(sha2(to_json(value), 256))

"""Strict JSON parsing and pretty-printing.

``from_json`` alone is lenient: it ignores trailing content after the first value, and it coerces numbers and
objects to strings where the schema declares a string. These expressions guard against both.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    btrim,
    concat,
    format_string,
    from_json,
    get,
    lit,
    regexp_replace,
    replace,
    schema_of_variant,
    sha2,
    size,
    struct,
    substr,
    to_json,
    transform,
    when,
)

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
INDENT = "  "

# Matches a string literal. Assumes well-formed JSON.
JSON_STRING = r'"(?:[^"\\]++|\\.)*+"'

# Matches a Unicode-escaped quote after any number of escaped backslashes.
UNICODE_ESCAPED_QUOTE = r"(?<!\\)((?:\\\\)*+)\\u0022"

# Spark serializes an overflowing field value like 1e999 as this string, which must not be mistaken for a real one.
OVERFLOWED_NUMBER = '(?<=:)"-?Infinity"'

# The parser rejects numbers of 1,000 characters or more. Group 2 captures the next such number outside string
# literals, and group 1 everything before it. Every such number contains 300 consecutive digits.
NUMBER_CHARS = "[-+.0-9eE]"
LONG_NUMBER = (
    rf'\G((?:{JSON_STRING}|[^-"0-9]++|(?!{NUMBER_CHARS}{{1000}}){NUMBER_CHARS}++)*+)'
    r"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][-+]?[0-9]++)?+)(?!\s*+:)"
)
LONG_DIGITS = "[0-9]{300}"


def _replace_long_numbers(text: Column, replacement: str) -> Column:
    return when(
        text.rlike(LONG_DIGITS), regexp_replace(text, LONG_NUMBER, f"$1 {replacement}")
    ).otherwise(text)


def sanitize_long_numbers(text: Column) -> Column:
    """Replace JSON numbers that exceed the parser's length limit with 1e999, which overflows but still parses."""
    return _replace_long_numbers(text, "1e999")


def _replace_if_contains(
    text: Column, substring: str, pattern: str, replacement: str
) -> Column:
    """Apply ``regexp_replace`` only to strings containing ``substring``, which every match must include."""
    return when(
        text.contains(substring), regexp_replace(text, pattern, replacement)
    ).otherwise(text)


def _pad_quotes(body: Column) -> Column:
    """Add a space after every quote so JSON strings can be distinguished from values coerced to strings.

    Numbers that exceed the parser's length limit are encoded as strings prefixed with #.
    """
    padded = replace(
        _replace_if_contains(body, "u0022", UNICODE_ESCAPED_QUOTE, r'$1\\"'),
        lit('"'),
        lit('" '),
    )
    return _replace_long_numbers(padded, '"#$2"')


def _unpad_element(spaced: Column) -> Column:
    """Undo ``_pad_quotes`` for one parsed array element and return an (``is_object``, ``text``) struct."""
    restored = _replace_if_contains(spaced, "#", f'"#({NUMBER_CHARS}++)"|^#', "$1")
    text = replace(
        _replace_if_contains(restored, "Infinity", OVERFLOWED_NUMBER, "1e999"),
        lit('" '),
        lit('"'),
    )
    as_json = when(spaced.isNull(), "null").when(
        spaced.startswith(" "), to_json_string(substr(text, lit(2)))
    )
    return struct(
        spaced.substr(1, 1).eqNullSafe("{").alias("is_object"),
        as_json.otherwise(text).alias("text"),
    )


def array_elements(body: Column) -> Column:
    """Parse a JSON array into structs of an ``is_object`` flag and compact ``text``; return null for other input.

    The body is parsed inside a wrapper that ends with the body's own hash as a sentinel. Trailing content either
    invalidates the wrapper or closes it before the sentinel, which the body cannot contain. As the JSON spec
    permits, the parser rejects values nested about 1,000 levels deep.
    """
    sentinel = sha2(body, 256)
    wrapped = concat(lit("["), _pad_quotes(body), lit(',["'), sentinel, lit('"]]'))

    def extract_if_complete(parsed: Column) -> Column:
        is_complete = (size(parsed) == 2) & (get(get(parsed, 1), 0) == sentinel)
        return when(is_complete, transform(get(parsed, 0), _unpad_element))

    # Use a one-element array to bind the result to a lambda variable, so the JSON is parsed only once.
    return get(
        transform(
            array(from_json(wrapped, "array<array<string>>", STRICT_JSON_OPTIONS)),
            extract_if_complete,
        ),
        0,
    )


def string_value(value: Column) -> Column:
    """Return the variant's value if it is a JSON string, otherwise null."""
    return when(schema_of_variant(value) == "STRING", value.try_cast("string"))


def integer_value(value: Column) -> Column:
    """Return the variant's value if it is a 64-bit JSON integer, otherwise null (e.g. for ``"7"`` or ``7.0``)."""
    return when(schema_of_variant(value) == "BIGINT", value.try_cast("long"))


def to_json_string(text: Column) -> Column:
    """Encode text as a JSON string without escaping non-ASCII characters."""
    return btrim(to_json(array(text)), lit("[]"))


def indented_object(members: dict[str, Column], depth: int) -> Column:
    """Format a JSON object at indent level ``depth``, one member per line. Values must already be serialized."""
    indent = INDENT * depth
    lines = ",\n".join(f'{indent}{INDENT}"{key}": %s' for key in members)
    return format_string(f"{indent}{{\n{lines}\n{indent}}}", *members.values())


def indented_array(items: Column, depth: int) -> Column:
    """Format already indented items as a JSON array, with the closing bracket at indent level ``depth``."""
    formatted = concat(
        lit("[\n"), array_join(items, ",\n"), lit(f"\n{INDENT * depth}]")
    )
    return when(size(items) > 0, formatted).otherwise("[]")

"""Strict parsing of JSON objects.

Spark's JSON reader accepts single quotes, unquoted ``NaN`` and content after the closing brace.
These functions reject them so truncated or concatenated payloads are not treated as readings.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from hearthline.schema import columns_ddl

CORRUPT_RECORD_FIELD = "_syntax_error"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": CORRUPT_RECORD_FIELD,
}
_WHITE_SPACE = "".join(char for char in map(chr, range(0x3001)) if char.isspace())
_JSON_STRING_PATTERN = r'"((?:[^"\\]++|\\.)*+)"'
# The end of a field name followed by an unquoted number. A quote directly after a word character
# can only close a string, so this never matches inside one.
_UNQUOTED_NUMBER_PATTERN = (
    r'("(?<=\w")\s*+:\s*+)(-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?)(?=\s*+[,}])'
)


def strip(text: Column) -> Column:
    """Trim leading and trailing Unicode whitespace, returning an empty string for null."""
    is_trimmed_object = text.startswith("{") & text.endswith("}")
    trimmed = F.coalesce(F.btrim(text, F.lit(_WHITE_SPACE)), F.lit(""))
    return F.when(is_trimmed_object, text).otherwise(trimmed)


def parse_fields(text: Column, field_names: Sequence[str]) -> Column:
    """Parse the named fields into a struct of strings; ``CORRUPT_RECORD_FIELD`` is null on success.

    Names are case-sensitive, and duplicate keys use the last value. Numbers are quoted first
    to preserve their digits, since Spark would otherwise convert them through a double.
    """
    quoted = F.regexp_replace(text, _UNQUOTED_NUMBER_PATTERN, '$1"$2"')
    return F.from_json(
        quoted,
        columns_ddl([*field_names, CORRUPT_RECORD_FIELD], "string"),
        _STRICT_JSON_OPTIONS,
    )


def is_single_object(text: Column, corrupt_record: Column) -> Column:
    """Check whether stripped ``text``, as parsed by :func:`parse_fields`, is exactly one object."""
    ends_at_first_closing_brace = F.octet_length(
        F.substring_index(text, "}", 1)
    ) + 1 == F.octet_length(text)

    def get_array_length(suffix: str) -> Column:
        return F.json_array_length(F.concat(F.lit("["), text, F.lit(suffix)))

    # Wrap the text in an array so the parser cannot ignore trailing content. A single value
    # gives length 1, and appending an element gives length 2.
    is_single_value = get_array_length("]").eqNullSafe(1) & get_array_length(
        ",0]"
    ).eqNullSafe(2)
    return (
        corrupt_record.isNull()
        & text.startswith("{")
        & (ends_at_first_closing_brace | is_single_value)
    )


def outline(text: Column) -> Column:
    """Normalise JSON by replacing the numeric prefix of each string value with a single zero.

    The result has the same field names and types, and is well-formed only if the input is. This
    reduces a producer's payloads to a few distinct templates.
    """
    return F.regexp_replace(text, r'": ?"-?\d[-\d.: ]*+', '":"0')


def get_field_types(text: Column) -> Column:
    """Return the top-level fields of a well-formed object as an array of ``(name, json_type)``.

    Field order and duplicate keys are preserved.
    """
    # Prefix every string with a marker, since "1" and 1 are identical once parsed as strings.
    marked = F.regexp_replace(text, _JSON_STRING_PATTERN, '"s$1"')
    entries = F.map_entries(
        F.from_json(marked, "map<string, string>", _STRICT_JSON_OPTIONS)
    )

    def describe_field(entry: Column) -> Column:
        first_char = F.substring(entry["value"], 1, 1)
        json_type = (
            F.when(first_char == "s", "string")
            .when(first_char.isNull(), "null")
            .when(first_char == "{", "object")
            .when(first_char == "[", "array")
            .when(first_char.isin("t", "f"), "boolean")
            .otherwise("number")
        )
        name = F.substr(entry["key"], F.lit(2))
        return F.struct(name.alias("name"), json_type.alias("json_type"))

    return F.transform(entries, describe_field)


def encode_object(keys: Column, values: Column) -> Column:
    """Serialise arrays of distinct keys and their values as a JSON object, including nulls."""
    return F.to_json(F.map_from_arrays(keys, values))

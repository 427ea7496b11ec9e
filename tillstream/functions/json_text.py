"""Strict JSON parsing with Spark's built-in functions.

Spark's parsers are lenient in three ways that matter for payment data: they ignore trailing
content after the first value, they reformat numbers read as strings (`1.50` becomes `1.5`), and
they return a nested object as if it were a string. `marked_value` handles all three cases by adding
a type marker to each scalar before parsing: the string `"abc"` becomes `"|abc"` and the number
`1.50` becomes `"1.50|"`.

Marking is several times as expensive as parsing, so `read_members` only falls back to it for the
few payloads where the lenient parse is ambiguous.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    concat,
    from_json,
    get,
    is_valid_utf8,
    lit,
    map_entries,
    map_filter,
    map_from_arrays,
    map_keys,
    octet_length,
    regexp_replace,
    struct,
    transform,
    try_validate_utf8,
    when,
)

from tillstream.functions.logic import any_of, let
from tillstream.schemas import DOUBLE, STRING, build_schema

JSON_INTEGER = r"-?+(?:0|[1-9][0-9]*+)"
JSON_NUMBER = JSON_INTEGER + r"(?:\.[0-9]++)?+(?:[eE][+-]?+[0-9]++)?+"

_MARKER = "|"
# Anchoring to the previous match and using possessive quantifiers keeps the scan linear and avoids
# stack growth, even on long or malformed input. A number in key position is left unmarked.
_NEXT_SCALAR = rf'\G([^"0-9-]*+)(?:"((?:[^"\\]++|\\.)*+)"|({JSON_NUMBER})(?!\s*+:))'
_STRING = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'
# Matches a member with a valid string or number value; captures its key and quote or first digit.
_NEXT_MEMBER = (
    rf'\G([{{,] ?{_STRING}:) ?(?:(?=(")){_STRING}|(?=-?([0-9])){JSON_NUMBER})(?=[,}}])'
)
# Matches parser output for numbers whose original formatting may have been lost.
_MAYBE_REFORMATTED = r'\A(?:-?[0-9]++\.|0\z|"-?Infinity)'
_CORRUPT_RECORD_COLUMN = "_parse_error"
_STANDARD_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}


def parse_lenient(
    payload: Column, text_fields: Sequence[str], numeric_fields: Sequence[str]
) -> Column:
    """Run the initial lenient parse for `read_members`. Store the result in its own column."""
    field_types = dict.fromkeys(
        (*text_fields, _CORRUPT_RECORD_COLUMN), STRING
    ) | dict.fromkeys(numeric_fields, DOUBLE)
    return from_json(
        payload.cast("string"), build_schema(**field_types), _STANDARD_JSON_OPTIONS
    )


def read_members(
    payload: Column,
    parsed: Column,
    text_fields: Sequence[str],
    numeric_fields: Sequence[str],
    scalars: Sequence[str],
) -> Column:
    """Extract a JSON payload's top-level members into a struct. Duplicate keys use the last value.

    - `type`: the JSON type of the payload, or null if it is malformed.
    - `texts`: the `text_fields` values in order; strings unchanged, numbers and booleans verbatim.
    - `numbers`: the `numeric_fields` values in order; NaN unless a quoted or unquoted JSON number.
    - `first_nested`: the lexicographically first name in `scalars` that holds an array or object.

    `scalars` must include all of `text_fields` and `numeric_fields`.
    """
    text = payload.cast("string")
    without_last_byte = (
        payload.cast("binary").substr(lit(1), octet_length(text) - 1).cast("string")
    )
    # An object that passes this check has no nested values and no trailing content.
    is_flat_object = (
        text.endswith("}") & ~without_last_byte.contains("}") & ~text.contains("[")
    )
    is_unambiguous = (
        parsed[_CORRUPT_RECORD_COLUMN].isNull()
        & is_flat_object
        & is_valid_utf8(text)
        & ~any_of(
            parsed[name].rlike(_MAYBE_REFORMATTED) for name in text_fields
        ).eqNullSafe(True)
    )
    lenient_result = struct(
        lit("object").alias("type"),
        array(*(parsed[name] for name in text_fields)).alias("texts"),
        array(*(parsed[name] for name in numeric_fields)).alias("numbers"),
        lit(None).cast("string").alias("first_nested"),
    )
    strict_result = let(
        marked_value(payload),
        lambda marked: _read_marked_members(
            marked, text_fields, numeric_fields, scalars
        ),
    )
    return when(is_unambiguous, lenient_result).otherwise(strict_result)


def matches(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches a regular expression."""
    return text.rlike(rf"\A{pattern}\z")


def skeleton(payload: Column) -> Column:
    """Normalize a payload's values, preserving keys and JSON types. Malformed input stays malformed.

    In the leading members, strings are emptied and numbers are truncated to one digit, so that
    millions of payloads reduce to a few distinct structures.
    """
    return regexp_replace(
        try_validate_utf8(payload.cast("string")), _NEXT_MEMBER, "$1$2$2$3"
    )


def marked_value(payload: Column) -> Column:
    """Add type markers; return null unless the payload is one standard JSON value in valid UTF-8."""
    text = try_validate_utf8(payload.cast("string"))
    marked = regexp_replace(text, _NEXT_SCALAR, f'$1"$3{_MARKER}$2"')
    # The payload cannot forge the "end" sentinel because all of its strings contain a marker.
    with_sentinel = concat(lit("["), marked, lit(',"end"]'))
    return let(
        from_json(with_sentinel, "array<string>", _STANDARD_JSON_OPTIONS),
        lambda values: when(get(values, 1) == "end", coalesce(values[0], lit("null"))),
    )


def marked_members(marked: Column) -> Column:
    """Return each member's marked `key` and `value`, including duplicates; null for non-objects."""
    return map_entries(from_json(marked, "map<string,string>"))


def json_type(marked: Column) -> Column:
    """Return the JSON type of a marked value: string, number, boolean, null, array or object."""
    return (
        when(marked.startswith(_MARKER), "string")
        .when(marked.endswith(_MARKER), "number")
        .when(marked.startswith("{"), "object")
        .when(marked.startswith("["), "array")
        .when(marked.isin("true", "false"), "boolean")
        .otherwise("null")
    )


def unmark(marked: Column) -> Column:
    """Strip a scalar's type marker, leaving strings unchanged and numbers and booleans verbatim."""
    return regexp_replace(marked, rf"\A([^{_MARKER}]*+)[{_MARKER}]", "$1")


def _read_marked_members(
    marked: Column,
    text_fields: Sequence[str],
    numeric_fields: Sequence[str],
    scalars: Sequence[str],
) -> Column:
    schema = build_schema(**{_MARKER + name: STRING for name in scalars})
    values = let(
        from_json(marked, schema),
        lambda parsed: array(*(parsed[name] for name in schema.names)),
    )

    def build_result(values_by_name: Column) -> Column:
        def get_raw_values(names: Sequence[str]) -> Column:
            return transform(
                lit(list(names)), lambda name: unmark(values_by_name[name])
            )

        nested = map_filter(
            values_by_name, lambda _, value: value.substr(1, 1).isin("{", "[")
        )
        return struct(
            when(marked.isNotNull(), json_type(marked)).alias("type"),
            get_raw_values(text_fields).alias("texts"),
            transform(get_raw_values(numeric_fields), _as_number).alias("numbers"),
            array_min(map_keys(nested)).alias("first_nested"),
        )

    return let(map_from_arrays(lit(list(scalars)), values), build_result)


def _as_number(text: Column) -> Column:
    is_number = matches(text, JSON_NUMBER)
    return when(is_number, text.cast("double")).when(~is_number, float("nan"))

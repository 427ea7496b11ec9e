"""Decoding of JSON payloads into the twelve typed transaction columns.

The rules are column expressions, so stored messages, streams and index documents share them:

- The payload must be valid UTF-8 containing exactly one standard JSON object. Unknown keys are
  ignored, and the last value of a duplicate key is used.
- Text fields accept strings unchanged, and numbers or booleans as written.
- Numeric fields accept finite JSON numbers, quoted or not, and default to 0. The quantity is
  truncated toward zero and must fit in 32 bits.
- The date accepts epoch milliseconds or an ISO 8601 string with optional fraction and offset (UTC
  by default). It is truncated to milliseconds and must fall in the years 1 to 9999.
"""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    concat,
    format_string,
    get,
    inline,
    isnull,
    json_object_keys,
    least,
    lit,
    raise_error,
    size,
    struct,
    timestamp_millis,
    unix_millis,
    when,
)

from tillstream.functions.json_text import (
    JSON_INTEGER,
    matches,
    parse_lenient,
    read_members,
)
from tillstream.functions.money import is_finite
from tillstream.schemas import (
    NUMBER_COLUMNS,
    TEXT_COLUMNS,
    TRANSACTION_COLUMNS,
    json_name,
)

# Values of the `outcome` column. The JSON literal null is silently dropped.
DECODED = "decoded"
DROPPED = "dropped"
TOMBSTONE = "tombstone"
MALFORMED = "malformed"
NOT_OBJECT = "not_object"
BAD_FIELD = "bad_field"
# Additional rejection reason under the strict policy.
UNKNOWN_FIELD = "unknown_field"

KNOWN_FIELDS = tuple(json_name(column) for column in TRANSACTION_COLUMNS)

_DATE_COLUMN = "transaction_date"
_LOCAL_TIME_PATTERN = (
    r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]++)?+"
)
_UTC_OFFSET_PATTERN = r"(?:Z|[+-][0-9]{2}:?[0-9]{2})"
# 0001-01-01T00:00:00.000Z and 9999-12-31T23:59:59.999Z.
_MIN_EPOCH_MILLIS = -62_135_596_800_000
_MAX_EPOCH_MILLIS = 253_402_300_799_999


def try_decode(
    df: DataFrame, texts: Sequence[str] = TEXT_COLUMNS, payload: str = "msg_value"
) -> DataFrame:
    """Add the decode `outcome`, the failing `field_name` and the transaction columns to each row.

    The transaction columns are only meaningful when the outcome is `decoded`. All twelve fields
    are validated, but only the text columns listed in `texts` are extracted, so a job can save
    time by requesting fewer than all eight.
    """
    input_columns = df.columns
    for projection in _build_decode_projections(payload, tuple(texts)):
        df = df.select(*input_columns, *projection)
    return df


def decode(
    df: DataFrame, texts: Sequence[str] = TEXT_COLUMNS, payload: str = "msg_value"
) -> DataFrame:
    """Apply `try_decode` and keep only the successfully decoded rows."""
    return try_decode(df, texts, payload).filter(is_decoded())


def fail_on_violations(outcomes: DataFrame) -> DataFrame:
    """Pass `try_decode` rows through, failing with partition and offset on a strict violation."""
    violation = strict_violation_reason()
    error_message = format_string(
        "Bad message at partition %d, offset %d: %s",
        "msg_partition",
        "msg_offset",
        violation,
    )
    return outcomes.withColumn(
        "outcome",
        when(violation.isNull(), col("outcome")).otherwise(raise_error(error_message)),
    )


def is_decoded() -> Column:
    """Return a predicate for `try_decode` rows that contain a transaction."""
    return col("outcome") == DECODED


def is_undecodable() -> Column:
    """Return a predicate for `try_decode` rows that should be quarantined."""
    return ~col("outcome").isin(DECODED, DROPPED)


def strict_violation_reason() -> Column:
    """Return the reason the strict policy rejects a `try_decode` row, or null if it passes."""
    json_keys = json_object_keys(col("msg_value").cast("string"))
    has_unknown_keys = size(array_except(json_keys, lit(list(KNOWN_FIELDS)))) > 0
    return when(is_undecodable(), col("outcome")).when(
        is_decoded() & has_unknown_keys, UNKNOWN_FIELD
    )


@cache
def _build_decode_projections(
    payload: str, texts: tuple[str, ...]
) -> list[list[Column]]:
    """Build successive projections so that each parse and conversion runs once per row."""
    text_columns = (*texts, _DATE_COLUMN)
    fields = [json_name(name) for name in text_columns], [
        json_name(name) for name in NUMBER_COLUMNS
    ]
    parsed = parse_lenient(col(payload), *fields)
    members = read_members(col(payload), col("_plain"), *fields, scalars=KNOWN_FIELDS)
    raw = {
        name: get("_members.texts", index) for index, name in enumerate(text_columns)
    }
    raw |= {
        name: get("_members.numbers", index)
        for index, name in enumerate(NUMBER_COLUMNS)
    }

    # Each conversion returns null for invalid input.
    converted = {
        "product_price": _to_amount(raw["product_price"]),
        "product_quantity": _to_quantity(raw["product_quantity"]),
        "total_amount": _to_amount(raw["total_amount"]),
        _DATE_COLUMN: _millis_to_timestamp(col("_millis")),
    }
    failures = (
        when(raw[name].isNotNull() & isnull(name), json_name(name))
        for name in converted
    )
    values = {name: raw[name] for name in texts} | {_DATE_COLUMN: col(_DATE_COLUMN)}
    values |= {name: coalesce(name, lit(0)) for name in NUMBER_COLUMNS}
    outcome = _classify_outcome(col(payload), col("_type"), col("field_name"))
    output_columns = [name for name in TRANSACTION_COLUMNS if name in values]
    return [
        [parsed.alias("_plain")],
        [members.alias("_members")],
        [col("_members"), _parse_epoch_millis(raw[_DATE_COLUMN]).alias("_millis")],
        [col("_members"), *(value.alias(name) for name, value in converted.items())],
        [
            col("_members.type").alias("_type"),
            least("_members.first_nested", *failures).alias("field_name"),
            *(values[name].alias(name) for name in output_columns),
        ],
        # The generator blocks predicate pushdown. With a plain projection, each column referenced
        # by a later filter would be replaced by its definition and parse the payload again.
        [
            inline(
                array(struct(outcome.alias("outcome"), "field_name", *output_columns))
            )
        ],
    ]


def _parse_epoch_millis(text: Column) -> Column:
    with_offset = when(
        matches(text, _LOCAL_TIME_PATTERN + _UTC_OFFSET_PATTERN), text
    ).when(matches(text, _LOCAL_TIME_PATTERN), concat(text, lit("Z")))
    return coalesce(
        unix_millis(with_offset.try_cast("timestamp")),
        when(matches(text, JSON_INTEGER), text.try_cast("bigint")),
    )


def _to_amount(number: Column) -> Column:
    return when(is_finite(number), number)


def _to_quantity(number: Column) -> Column:
    return when((number > -(2.0**31) - 1) & (number < 2.0**31), number.cast("int"))


def _millis_to_timestamp(millis: Column) -> Column:
    return when(
        millis.between(_MIN_EPOCH_MILLIS, _MAX_EPOCH_MILLIS), timestamp_millis(millis)
    )


def _classify_outcome(
    payload: Column, json_type: Column, failed_field: Column
) -> Column:
    return (
        when(payload.isNull(), TOMBSTONE)
        .when(json_type.isNull(), MALFORMED)
        .when(json_type == "null", DROPPED)
        .when(json_type != "object", NOT_OBJECT)
        .when(failed_field.isNotNull(), BAD_FIELD)
        .otherwise(DECODED)
    )

"""JSON serialization of transactions into keyed publisher messages and index documents."""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    from_json,
    isnull,
    lit,
    struct,
    to_json,
    unix_millis,
    when,
)
from pyspark.sql.types import StructType

from tillstream.functions.calendar import MILLISECOND, slot_start
from tillstream.functions.money import is_finite, price_to_cents
from tillstream.schemas import DOCUMENT, NUMBER_COLUMNS, TRANSACTION_COLUMNS, json_name

# Wire format: explicit nulls, and UTC timestamps with microseconds and a numeric offset.
_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxx",
    "timeZone": "UTC",
}


def unsendable_reason() -> Column:
    """Return the reason a pending purchase's total cannot be computed, or null if it is valid."""
    return when(~is_finite("product_price"), "no_finite_price").when(
        isnull("product_quantity"), "missing_quantity"
    )


def with_messages(purchases: DataFrame) -> DataFrame:
    """Filter to sendable purchases and add `total_amount`, `msg_key` and `msg_value`.

    The price is rounded to whole cents first; the resulting total is not rounded.
    """
    return (
        purchases.filter(unsendable_reason().isNull())
        .withColumn("product_price", price_to_cents(col("product_price")))
        .withColumn("total_amount", col("product_price") * col("product_quantity"))
        .withColumn("msg_key", col("transaction_id"))
        .withColumn(
            "msg_value", _to_json({name: col(name) for name in TRANSACTION_COLUMNS})
        )
    )


def document_values() -> dict[str, Column]:
    """Return the document's columns, with null numbers as 0 and the date in whole milliseconds."""
    return {
        **{name: col(name) for name in TRANSACTION_COLUMNS},
        **{name: coalesce(name, lit(0)) for name in NUMBER_COLUMNS},
        "transaction_date": slot_start("transaction_date", MILLISECOND),
    }


@cache
def document() -> Column:
    """Serialize a transaction as an index document, with the date as epoch milliseconds."""
    return _to_json(
        {**document_values(), "transaction_date": unix_millis("transaction_date")}
    )


def with_document_fields(df: DataFrame, field_names: Sequence[str]) -> DataFrame:
    """Add the given camelCase fields, parsed from a `document` column written by `document()`."""
    parsed = from_json("document", StructType([DOCUMENT[name] for name in field_names]))
    return df.withColumn("_fields", parsed).select(*df.columns, "_fields.*")


def _to_json(values: dict[str, Column]) -> Column:
    fields = (value.alias(json_name(name)) for name, value in values.items())
    return to_json(struct(*fields), _JSON_OPTIONS)

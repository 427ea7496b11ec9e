"""Per-target validation rules for decoded transactions, and the rows of the reject table.

A target rejects only records that violate its own key or column length constraints. A transaction
without an id still counts as a sale, and one without a date is still stored and indexed.
"""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    struct,
    when,
)

from tillstream.functions.logic import any_of
from tillstream.operators.decode import is_decoded, is_undecodable, try_decode
from tillstream.schemas import MAX_TEXT_LENGTH, POSITION, TEXT_COLUMNS

TRANSACTION_TABLE = "transactions"
TOTALS = "totals"
SEARCH_INDEX = "search_index"
ALL_TARGETS = (TRANSACTION_TABLE, TOTALS, SEARCH_INDEX)
# Placeholder in the reject table's `target` column for messages that failed to decode.
DECODER = "decoder"


@cache
def refusal(target: str) -> Column:
    """Return the first reason `target` rejects a transaction, or null if it is valid."""

    def exceeds_max_length(*columns: str) -> Column:
        return any_of(length(name) > MAX_TEXT_LENGTH for name in columns)

    missing_id = when(isnull("transaction_id"), "missing_id")
    if target == SEARCH_INDEX:
        return missing_id
    if target == TRANSACTION_TABLE:
        return missing_id.when(exceeds_max_length(*TEXT_COLUMNS), "text_too_long")
    if target == TOTALS:
        return (
            when(isnull("transaction_date"), "missing_date")
            .when(isnull("product_category"), "missing_category")
            .when(exceeds_max_length("product_category"), "text_too_long")
        )
    raise ValueError(f"Unknown target {target!r}; choose from {', '.join(ALL_TARGETS)}")


@cache
def is_accepted(target: str) -> Column:
    """Return a predicate for `try_decode` rows that decoded and are valid for `target`."""
    return is_decoded() & refusal(target).isNull()


def filter_accepted(decode_results: DataFrame, target: str) -> DataFrame:
    """Filter the output of `try_decode` to the rows that are valid for `target`."""
    return decode_results.filter(is_accepted(target))


def decode_for_table(messages: DataFrame) -> DataFrame:
    """Decode messages and keep those that are valid for the transaction table."""
    return filter_accepted(try_decode(messages), TRANSACTION_TABLE)


def decode_for_totals(messages: DataFrame, *text_columns: str) -> DataFrame:
    """Decode the messages valid for the totals, with the category and any extra `text_columns`."""
    return filter_accepted(
        try_decode(messages, ("product_category", *text_columns)), TOTALS
    )


def is_rejected(targets: Sequence[str]) -> Column:
    """Return a predicate for `try_decode` rows that are undecodable or invalid for any target."""
    fails_validation = any_of(refusal(target).isNotNull() for target in targets)
    return is_undecodable() | (is_decoded() & fails_validation)


def clear_accepted_payloads(
    decode_results: DataFrame, targets: Sequence[str]
) -> DataFrame:
    """Null out the raw key and value unless `rejects` needs them, which halves the row size."""
    needs_payload = is_rejected(targets)
    return decode_results.withColumns(
        {name: when(needs_payload, col(name)) for name in ("msg_key", "msg_value")}
    )


def rejects(decode_results: DataFrame, targets: Sequence[str] = ()) -> DataFrame:
    """Return one row per undecodable message, and one per message and target that rejects it.

    The raw key and value bytes are preserved so that the message can be fixed and republished.
    """
    reasons = {target: when(is_decoded(), refusal(target)) for target in targets}
    reasons[DECODER] = when(is_undecodable(), col("outcome"))
    reason_structs = (
        struct(lit(target).alias("target"), reason.alias("reason"))
        for target, reason in reasons.items()
    )
    return (
        decode_results.filter(is_rejected(targets))
        .select(
            *POSITION,
            inline(array(*reason_structs)),
            "field_name",
            "transaction_id",
            "msg_time",
            "msg_key",
            "msg_value",
        )
        .filter(isnotnull("reason"))
    )

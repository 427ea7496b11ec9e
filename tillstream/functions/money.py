"""Aggregation and rounding of monetary amounts represented as doubles."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, lit, rint, signum, when

# Comparison tolerance: amounts that differ by at most this much are considered equal.
HALF_CENT = 0.005

# Multiplier used to split a double into two 26-bit halves (Veltkamp splitting).
_SPLITTER = 2.0**27 + 1
# At or above this many cents, adjacent doubles are more than a cent apart.
_CENT_PRECISION_LIMIT = 2.0**53


def is_finite(amount: Column | str) -> Column:
    """Check whether an amount is neither null, NaN nor infinite."""
    # Spark orders NaN above infinity.
    return isnotnull(amount) & (F.abs(amount) < float("inf"))


def is_positive(amount_col: str) -> Column:
    """Check whether an amount is finite and greater than zero."""
    return (col(amount_col) > 0) & (col(amount_col) < float("inf"))


def finite_or_zero(amount_col: str) -> Column:
    """Replace null, NaN and infinite amounts with 0."""
    return when(is_finite(amount_col), col(amount_col)).otherwise(0.0)


def total(amount_col: str = "total_amount", where: Column | None = None) -> Column:
    """Sum an amount over the rows matching `where`, treating nulls and empty sums as 0."""
    amount = col(amount_col) if where is None else when(where, col(amount_col))
    return coalesce(F.sum(amount), lit(0.0))


def to_cents(amount_sum: Column | str) -> Column:
    """Round a sum to the nearest cent, with ties away from zero.

    Accumulated floating-point error is removed first, so that a half-cent tie rounds the same
    way regardless of summation order.
    """
    return F.round(F.round(amount_sum, 7), 2)


def price_to_cents(price: Column) -> Column:
    """Round a price to the nearest cent using its exact binary value, with ties to even.

    `bround` uses the shortest decimal representation, so it treats 2.675 as a tie even though the
    double is slightly smaller. This function recovers the exact rounding error of multiplying by
    100 (Dekker's product) and uses it to resolve apparent ties.
    """
    cents = price * 100.0
    scaled = price * _SPLITTER
    high = scaled - (scaled - price)
    error = (high * 100.0 - cents) + (price - high) * 100.0
    is_apparent_tie = F.abs(cents - rint(cents)) == 0.5
    rounded_cents = rint(
        when(is_apparent_tie, cents + signum(error) * 0.5).otherwise(cents)
    )
    return when(F.abs(cents) < _CENT_PRECISION_LIMIT, rounded_cents / 100.0).otherwise(
        price
    )

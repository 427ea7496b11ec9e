"""Anomaly scores for fraud review, relative to each transaction's customer and product.

Four signals are modelled: the customer's spend, time of day and payment method, and the product's
price. Each yields a surprisal (negative log-likelihood), and the score is their sum. Group
statistics are leave-one-out, so an outlier cannot mask itself. Small groups are smoothed towards a
prior and therefore score low.
"""

import datetime as dt
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    count,
    count_if,
    get,
    greatest,
    isnotnull,
    lit,
    log,
    log1p,
    nullif,
    pmod,
    struct,
    when,
)

from tillstream.functions.calendar import DAY, slot_number
from tillstream.functions.money import is_finite
from tillstream.operators.joins import join_salted

# The sum of the four surprisals reaches this by chance for at most about 1% of transactions.
REVIEW_THRESHOLD = 10.0

_ID_COLUMNS = ("transaction_id", "customer_id", "product_id")
_REASONS = ("amount", "price", "hour", "payment")
_TIME_BUCKET_DURATION = dt.timedelta(hours=4)
_TIME_BUCKETS_PER_DAY = DAY // _TIME_BUCKET_DURATION
# The prior's pseudo-count in transactions, and its standard deviations on the log scale.
_PRIOR_ROWS = 3
_PRIOR_STDDEVS = {"amount": 1.0, "price": 0.2}


def score_transactions(
    transactions: DataFrame, review_threshold: float = REVIEW_THRESHOLD
) -> DataFrame:
    """Return each transaction's surprisals, `score`, `main_reason` and `needs_review` flag."""
    features = transactions.select(
        *_ID_COLUMNS,
        # Wrap these join keys in structs so that the joins are null-safe.
        struct("payment_method").alias("method"),
        struct("currency").alias("unit"),
        _log_magnitude("total_amount").alias("amount"),
        _log_magnitude("product_price").alias("price"),
        pmod(
            slot_number("transaction_date", _TIME_BUCKET_DURATION),
            lit(_TIME_BUCKETS_PER_DAY),
        ).alias("day_part"),
    )
    bucket_counts = array(
        *(f"part_{bucket}" for bucket in range(_TIME_BUCKETS_PER_DAY))
    )
    current_bucket_count = get(bucket_counts, col("day_part").cast("int"))
    join_stats = partial(join_salted, size="rows", row_id="transaction_id")
    surprisals = (
        features.transform(
            join_stats, _compute_product_stats(features), ["product_id", "unit"]
        )
        .withColumn("price_surprise", _numeric_surprisal("price"))
        .transform(
            join_stats, _compute_customer_stats(features), ["customer_id", "method"]
        )
        .select(
            *_ID_COLUMNS,
            _numeric_surprisal("amount").alias("amount_surprise"),
            "price_surprise",
            _categorical_surprisal(
                current_bucket_count, array_max(bucket_counts)
            ).alias("hour_surprise"),
            _categorical_surprisal(col("method_rows"), col("usual_method_rows")).alias(
                "payment_surprise"
            ),
        )
        .fillna(0.0)
    )
    components = {reason: col(f"{reason}_surprise") for reason in _REASONS}
    score = sum(components.values())
    largest = greatest(*components.values())
    main_reason = coalesce(
        *(when(value == largest, reason) for reason, value in components.items())
    )
    return surprisals.select(
        "*",
        score.alias("score"),
        when(score > 0, main_reason).alias("main_reason"),
        (score >= review_threshold).alias("needs_review"),
    )


def _compute_product_stats(features: DataFrame) -> DataFrame:
    """Aggregate the row count and price moments per product and currency."""
    aggregates = {"rows": count("*"), **_build_moment_aggregates("price")}
    return (
        features.filter(isnotnull("product_id"))
        .groupBy("product_id", "unit")
        .agg(*(expr.alias(name) for name, expr in aggregates.items()))
    )


def _compute_customer_stats(features: DataFrame) -> DataFrame:
    """Return usage counts per customer and payment method, with customer-level aggregates."""
    aggregates = _build_moment_aggregates("amount") | {
        f"part_{bucket}": count_if(col("day_part") == bucket)
        for bucket in range(_TIME_BUCKETS_PER_DAY)
    }
    method_rows = when(isnotnull("method.payment_method"), col("rows"))
    customer_window = Window.partitionBy("customer_id")
    return (
        features.filter(isnotnull("customer_id"))
        .groupBy("customer_id", "method")
        .agg(
            count("*").alias("rows"),
            *(expr.alias(name) for name, expr in aggregates.items()),
        )
        .select(
            "customer_id",
            "method",
            "rows",
            method_rows.alias("method_rows"),
            F.max(method_rows).over(customer_window).alias("usual_method_rows"),
            *(F.sum(name).over(customer_window).alias(name) for name in aggregates),
        )
    )


def _log_magnitude(column: str) -> Column:
    """Return the log of the absolute value, or null for zero and non-finite values."""
    return when(is_finite(column), log(F.abs(column)))


def _build_moment_aggregates(column: str) -> dict[str, Column]:
    return {
        f"{column}_rows": count(column),
        f"{column}_sum": F.sum(column),
        f"{column}_squares": F.sum(col(column) ** 2),
    }


def _numeric_surprisal(column: str) -> Column:
    """Return a value's surprisal under a Student's t distribution fit to the rest of its group."""
    value = col(column)
    num_others = nullif(col(f"{column}_rows") - 1, lit(0))
    mean = (col(f"{column}_sum") - value) / num_others
    sum_sq_dev = greatest(
        col(f"{column}_squares") - value**2 - num_others * mean**2, lit(0.0)
    )
    dispersion = (sum_sq_dev + _PRIOR_ROWS * _PRIOR_STDDEVS[column] ** 2) * (
        1 + 1 / num_others
    )
    return (num_others + _PRIOR_ROWS) / 2 * log1p((value - mean) ** 2 / dispersion)


def _categorical_surprisal(value_count: Column, mode_count: Column) -> Column:
    """Return a value's surprisal relative to the mode. `value_count` includes the current row."""
    return log((mode_count - 1 + _PRIOR_ROWS) / (value_count - 1 + _PRIOR_ROWS))

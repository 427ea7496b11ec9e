"""Approximate aggregations that use fixed-size mergeable sketches to avoid a full shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    create_map,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    map_from_arrays,
    percentile_approx,
    spark_partition_id,
    xxhash64,
)

from tillstream.functions.calendar import day_of, format_day, format_month
from tillstream.functions.logic import all_not_null
from tillstream.functions.money import is_finite

# 2**14 registers give a standard error of 0.8% and use at most 16 KB per day.
_BUYER_SKETCH_BITS = 14
# A percentile's rank error is at most the group size divided by this value.
_PERCENTILE_ACCURACY = 2_000
# A frequent-items sketch of this size has an error below 0.05% of the row count.
_MAX_TRACKED_KEYS = 5_000
# Per-task sketches are first merged into this many groups, so no single task receives them all.
_MERGE_GROUPS = 256


def build_daily_buyer_sketches(transactions: DataFrame) -> DataFrame:
    """Return the transaction count and a HyperLogLog `sketch` of customer ids per `day`."""
    # Hash the ids first, because the sketch ignores empty strings.
    sketch = hll_sketch_agg(xxhash64("customer_id"), _BUYER_SKETCH_BITS)
    return (
        transactions.filter(all_not_null("customer_id", "transaction_date"))
        .groupBy(day_of("transaction_date").alias("day"))
        .agg(count("*").alias("transactions"), sketch.alias("sketch"))
    )


def estimate_buyers_per_period(sketches: DataFrame) -> DataFrame:
    """Estimate distinct buyers per day, per month and overall by merging the daily sketches."""
    periods = create_map(
        *(lit("day"), format_day("day")),
        *(lit("month"), format_month("day")),
        *(lit("all"), lit("all")),
    )
    return (
        sketches.select("*", explode(periods).alias("level", "period"))
        .groupBy("level", "period")
        .agg(
            F.sum("transactions").alias("transactions"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("buyers"),
        )
    )


def estimate_amount_percentiles(
    transactions: DataFrame, percentiles: Sequence[int]
) -> DataFrame:
    """Estimate amount percentiles per category and currency, without interpolation."""
    fractions = [percentile / 100 for percentile in percentiles]
    amounts = percentile_approx("total_amount", fractions, _PERCENTILE_ACCURACY)
    amounts_by_percentile = map_from_arrays(lit(list(percentiles)), amounts)
    return (
        transactions.filter(is_finite("total_amount"))
        .groupBy(col("product_category").alias("category"), "currency")
        .agg(count("*").alias("transactions"), amounts_by_percentile.alias("amounts"))
        .select("*", explode("amounts").alias("percentile", "amount"))
        .select("category", "currency", "percentile", "transactions", "amount")
    )


def find_hot_keys(df: DataFrame, columns: Sequence[str], min_share: float) -> DataFrame:
    """Return the values of each text column whose estimated share of rows is at least `min_share`.

    Estimates are upper bounds, so there are no false negatives.
    """
    max_tracked = lit(_MAX_TRACKED_KEYS)
    merge_aggs = (
        call_function("approx_top_k_combine", col("sketch"), max_tracked).alias(
            "sketch"
        ),
        F.sum("total_rows").alias("total_rows"),
    )
    top_keys = call_function(
        "approx_top_k_estimate", col("sketch"), lit(int(2 / min_share))
    )
    return (
        df.unpivot([], list(columns), "column_name", "value")
        .withColumn("merge_group", spark_partition_id() % _MERGE_GROUPS)
        .groupBy("column_name", "merge_group")
        .agg(
            call_function("approx_top_k_accumulate", col("value"), max_tracked).alias(
                "sketch"
            ),
            count("*").alias("total_rows"),
        )
        .groupBy("column_name")
        .agg(*merge_aggs)
        .select(
            "column_name",
            inline(top_keys).alias("key_value", "estimated_rows"),
            "total_rows",
        )
        .filter(
            all_not_null("key_value")
            & (col("estimated_rows") >= min_share * col("total_rows"))
        )
    )

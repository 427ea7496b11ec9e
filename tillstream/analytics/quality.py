"""Quality checks on stored transactions: invalid totals, text variants and duplicate charges."""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_distinct,
    floor,
    isnotnull,
    length,
    lit,
    lower,
    map_from_arrays,
    struct,
    trim,
    when,
)

from tillstream.functions.calendar import to_micros, micros_between
from tillstream.functions.logic import all_not_null
from tillstream.functions.money import HALF_CENT, is_finite, is_positive
from tillstream.operators.frames import create_labels_df
from tillstream.operators.ordered import OrderedGroups


def find_invalid_totals(transactions: DataFrame) -> DataFrame:
    """Return transactions whose total differs from price times quantity or cannot be validated."""
    price = col("product_price")
    expected = when(is_finite(price), price * col("product_quantity"))
    difference = col("total_amount") - expected
    finding = (
        when(expected.isNull() | ~is_finite("total_amount"), "incomplete")
        .when(difference > HALF_CENT, "over")
        .when(difference < -HALF_CENT, "under")
    )
    return transactions.select(
        "transaction_id",
        finding.alias("finding"),
        "total_amount",
        expected.alias("expected_amount"),
    ).filter(isnotnull("finding"))


def profile_text_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Profile nulls, blanks, lengths and the most frequent value of each text column in one scan.

    `folded_count` is the distinct count after lowercasing and trimming, so its difference from
    `distinct_count` is the number of variants in case or surrounding spaces.
    """
    value, count = col("value"), col("count")
    normalized = lower(trim(value))
    counts = df.unpivot([], list(columns), "column_name", "value")
    counts = counts.groupBy("column_name", "value").count()
    # Add zero-count placeholders so that an empty table still yields one row per column.
    placeholders = create_labels_df(df.sparkSession, "column_name", columns).withColumn(
        "count", lit(0)
    )
    return (
        counts.unionByName(placeholders, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            F.sum(when(value.isNull(), count).otherwise(0)).alias("null_count"),
            F.sum(when(trim(value) == "", count).otherwise(0)).alias("blank_count"),
            F.count(value).alias("distinct_count"),
            count_distinct(normalized).alias("folded_count"),
            F.max(length(value)).alias("max_length"),
        )
        .withColumn("top", _most_frequent_values(counts, columns)[col("column_name")])
        .withColumns({"top_value": col("top.value"), "top_count": -col("top.rarity")})
        .drop("top")
    )


def _most_frequent_values(counts: DataFrame, columns: Sequence[str]) -> Column:
    """Return a map from each column name to its most frequent value.

    Uses a global aggregation because grouping by column would sort all the values.
    """
    entry = when(
        all_not_null("value"), struct((-col("count")).alias("rarity"), "value")
    )
    top_entries = (F.min(when(col("column_name") == name, entry)) for name in columns)
    return counts.agg(map_from_arrays(lit(list(columns)), array(*top_entries))).scalar()


def find_duplicate_charges(transactions: DataFrame, max_gap: dt.timedelta) -> DataFrame:
    """Return charges that repeat a customer, product, currency and amount within `max_gap`."""
    key_cols = ["customer_id", "product_id", "currency", "total_amount"]
    order_cols = ["transaction_date", "transaction_id"]
    charges = transactions.filter(
        all_not_null("customer_id", "product_id", "transaction_date")
        & is_positive("total_amount")
    ).select(*key_cols, *order_cols)
    gap_micros = micros_between("previous_transaction_date", "transaction_date")
    return (
        OrderedGroups(charges, key_cols, order_cols)
        .with_previous(charges, *order_cols)
        .filter(gap_micros <= to_micros(max_gap))
        .select(
            "transaction_id",
            col("previous_transaction_id").alias("previous_id"),
            "customer_id",
            "total_amount",
            floor(gap_micros / 1000).alias("gap_millis"),
        )
    )

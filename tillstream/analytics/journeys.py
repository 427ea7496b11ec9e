"""Graph analyses of product transitions between a customer's consecutive purchases."""

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    greatest,
    least,
    lit,
    nullif,
    when,
)

from tillstream.functions.calendar import to_micros, micros_between
from tillstream.functions.logic import all_not_null
from tillstream.operators.components import connected_components
from tillstream.operators.joins import join_summary
from tillstream.operators.ordered import OrderedGroups
from tillstream.operators.page_rank import page_rank
from tillstream.storage import materialize

MAX_TRANSITION_GAP = dt.timedelta(minutes=30)


def compute_transitions(
    transactions: DataFrame, max_gap: dt.timedelta = MAX_TRANSITION_GAP
) -> DataFrame:
    """Return each purchase with the customer's previously purchased product as `came_from`.

    `came_from` is null unless the previous purchase is within `max_gap` and of a different product.
    """
    order_cols = ["transaction_date", "transaction_id"]
    purchases = _filter_valid_purchases(transactions).select(
        "customer_id", "product_id", *order_cols
    )
    is_within_gap = micros_between(
        "previous_transaction_date", "transaction_date"
    ) <= to_micros(max_gap)
    source_product = when(is_within_gap, nullif("previous_product_id", "product_id"))
    return (
        OrderedGroups(purchases, ["customer_id"], order_cols)
        .with_previous(purchases, "transaction_date", "product_id")
        .select("customer_id", "product_id", source_product.alias("came_from"))
    )


def find_product_families(transactions: DataFrame, min_customers: int) -> DataFrame:
    """Group products into connected components of transitions made by at least `min_customers`."""
    edges = (
        compute_transitions(transactions)
        .filter(all_not_null("came_from"))
        .groupBy(
            least("came_from", "product_id").alias("source"),
            greatest("came_from", "product_id").alias("target"),
        )
        .agg(count_distinct("customer_id").alias("customers"))
        .filter(col("customers") >= min_customers)
    )
    components = connected_components(edges).toDF("product_id", "family_id")
    family_sizes = components.groupBy("family_id").agg(count("*").alias("family_size"))
    return (
        _filter_valid_purchases(transactions)
        .select("product_id")
        .distinct()
        .join(join_summary(components, family_sizes, "family_id"), "product_id", "left")
        .select(
            "product_id",
            coalesce("family_id", "product_id").alias("family_id"),
            coalesce("family_size", lit(1)).alias("family_size"),
        )
    )


def compute_product_page_rank(transactions: DataFrame) -> DataFrame:
    """Compute each product's PageRank in the transition graph and its incoming transition count."""
    transition_counts = materialize(
        compute_transitions(transactions)
        .groupBy(col("came_from").alias("source"), col("product_id").alias("target"))
        .agg(count("came_from").alias("weight"))
    )
    products = transition_counts.groupBy(col("target").alias("node")).agg(
        F.sum("weight").alias("steps_in")
    )
    return (
        page_rank(
            products.select("node"), transition_counts.filter(all_not_null("source"))
        )
        .join(products, "node")
        .select(col("node").alias("product_id"), "score", "steps_in")
    )


def _filter_valid_purchases(transactions: DataFrame) -> DataFrame:
    return transactions.filter(
        all_not_null("customer_id", "product_id", "transaction_date")
    )

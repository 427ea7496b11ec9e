"""Product recommendations based on consecutive purchases.

Two products are related if there is a transition between them. A related product's share is its
fraction of the source product's transitions. Each product a customer has not bought is scored by
its strongest signal: its weighted share for one of their purchases, or its overall popularity.

The ranking is exact, but avoids scoring every customer-product pair. Because the score is a
maximum, a product can only rank highly if it is among the top unpurchased products in some
related-product list or in the popularity ranking. A buyer of a best seller is therefore joined to
only a page or two of its related products.
"""

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    desc,
    explode,
    isnotnull,
    least,
    lit,
    row_number,
    sequence,
    stack,
)

from tillstream.analytics.journeys import compute_transitions
from tillstream.functions.logic import all_not_null
from tillstream.operators.frames import union_all
from tillstream.operators.joins import join_summary
from tillstream.operators.ordered import with_global_row_number
from tillstream.operators.ranking import top_per_group
from tillstream.session import overridden, estimate_task_count
from tillstream.storage import materialize

_PAGE_ROWS = 8
# Smoothing pseudo-count, so that a single observed transition does not get a share of 1.
_PRIOR_STEPS = 2
# A customer's candidates are split into one extra slice per this many purchased products.
_SLICE_DEPTH = 256


def backtest(transactions: DataFrame, cut_off: dt.datetime, count: int) -> DataFrame:
    """Return recommendations as of `cut_off`, with `hit` marking products bought afterwards."""
    future_purchases = (
        transactions.filter(col("transaction_date") >= cut_off)
        .select("customer_id", "product_id", lit(True).alias("hit"))
        .distinct()
    )
    return (
        recommend_products(
            transactions.filter(col("transaction_date") < cut_off), count
        )
        .join(future_purchases, ["customer_id", "product_id"], "left")
        .select("customer_id", "rank", "product_id", isnotnull("hit").alias("hit"))
    )


def recommend_products(transactions: DataFrame, count: int) -> DataFrame:
    """Return the top `count` unpurchased products for each customer, with their `rank`."""
    purchases = materialize(
        transactions.filter(
            all_not_null("customer_id", "product_id", "transaction_date")
        )
        .groupBy("customer_id", "product_id")
        .count()
    )
    buyer_counts = purchases.groupBy("product_id").count()
    product_ranks = with_global_row_number(
        buyer_counts, [-col("count"), col("product_id")], "place"
    ).select(
        "product_id",
        "place",
        (col("count") / max(purchases.count(), 1)).alias("popularity"),
    )
    customers = purchases.groupBy("customer_id").agg(
        (F.count("*") + count).alias("depth")
    )
    related_products = _find_related_products(transactions, product_ranks)
    ranked_purchases = join_summary(
        join_summary(purchases, product_ranks, "product_id"), customers, "customer_id"
    )
    ranked_purchases = materialize(
        _with_page_counts(ranked_purchases, related_products)
    )

    estimated_rows = (
        ranked_purchases.agg(F.sum(col("pages") * _PAGE_ROWS + count)).first()[0] or 0
    )
    spark = transactions.sparkSession
    num_tasks = estimate_task_count(spark, estimated_rows)
    with overridden(spark, {"spark.sql.shuffle.partitions": str(num_tasks)}):
        scores = _score_candidates(
            ranked_purchases, related_products, product_ranks, count, num_tasks
        )
        order = [desc("affinity"), "place"]
        top_candidates = materialize(
            top_per_group(scores, ["customer_id"], order, count).drop("affinity")
        )
    return join_summary(top_candidates, product_ranks, "place").select(
        "customer_id", "rank", "product_id"
    )


def _score_candidates(
    purchases: DataFrame,
    related_products: DataFrame,
    product_ranks: DataFrame,
    count: int,
    num_tasks: int,
) -> DataFrame:
    """Compute each customer's `affinity` for unpurchased candidates, keyed by rank (`place`).

    Candidate rows far outnumber purchases, so they are repartitioned across `num_tasks` before
    being aggregated in memory. Partitioning by customer, and by slice for large customers, lets
    each task discard all but the top candidates.
    """
    related_candidates = _join_top_related_products(purchases, related_products)
    popular_candidates = join_summary(
        _get_popular_candidates(purchases, count), product_ranks, "place"
    )
    signals = [
        purchases.withColumn("affinity", lit(float("inf"))),
        related_candidates.withColumn("affinity", col("count") * col("share")),
        popular_candidates.withColumn("affinity", col("popularity")),
    ]
    slice_id = (col("place") % ceil(col("depth") / _SLICE_DEPTH)).alias("slice")
    return (
        union_all(
            df.select("customer_id", slice_id, "place", "affinity") for df in signals
        )
        .repartition(num_tasks, "customer_id", "slice")
        .groupBy("customer_id", "slice", "place")
        .agg(F.max("affinity").alias("affinity"))
        .filter(col("affinity") < float("inf"))
        .drop("slice")
    )


def _find_related_products(
    transactions: DataFrame, product_ranks: DataFrame
) -> DataFrame:
    """Return each product's related products (`place` and `share`), paged by descending share."""
    both_directions = stack(
        lit(2), "product_id", "came_from", "came_from", "product_id"
    )
    pairs = (
        compute_transitions(transactions)
        .filter(all_not_null("came_from"))
        .select(both_directions.alias("product_id", "companion"))
        .groupBy("product_id", "companion")
        .count()
    )
    product_window = Window.partitionBy("product_id")
    position = row_number().over(product_window.orderBy(desc("count"), "place"))
    ranked_pairs = join_summary(
        pairs, product_ranks.withColumnRenamed("product_id", "companion"), "companion"
    )
    return materialize(
        ranked_pairs.select(
            "product_id",
            "place",
            (col("count") / (F.sum("count").over(product_window) + _PRIOR_STEPS)).alias(
                "share"
            ),
            ceil(position / _PAGE_ROWS).alias("page"),
        )
    )


def _with_page_counts(purchases: DataFrame, related_products: DataFrame) -> DataFrame:
    """Add the number of related-product `pages` needed to cover the customer's `depth`.

    This leaves enough candidates even if all their other purchases are related products.
    """
    page_counts = related_products.groupBy("product_id").agg(
        F.max("page").alias("pages")
    )
    pages_needed = least(coalesce("pages", lit(0)), ceil(col("depth") / _PAGE_ROWS))
    return join_summary(purchases, page_counts, "product_id", "left").withColumn(
        "pages", pages_needed
    )


def _join_top_related_products(
    purchases: DataFrame, related_products: DataFrame
) -> DataFrame:
    """Join each purchase to its related products, up to the page limit in `pages`."""
    return (
        purchases.drop("place")
        .filter(col("pages") > 0)
        .withColumn("page", explode(sequence(lit(1), "pages")))
        .join(related_products, ["product_id", "page"])
    )


def _get_popular_candidates(purchases: DataFrame, count: int) -> DataFrame:
    """Return popularity ranks that include each customer's top `count` unpurchased products.

    Each such product is at most `count` ranks from the top or below a purchased product. It is
    also within the customer's `depth`, which is their number of purchased products plus `count`.
    """
    customers = purchases.select("customer_id", "depth").distinct()
    start_ranks = (
        purchases.filter(col("place") < col("depth"))
        .select("customer_id", "depth", "place")
        .unionByName(customers.withColumn("place", lit(0)))
    )
    next_ranks = sequence(col("place") + 1, col("place") + count)
    return start_ranks.select(
        "customer_id", "depth", explode(next_ranks).alias("place")
    )

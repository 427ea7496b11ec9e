"""Market basket analysis: product pairs that multiple customers each bought within a single day.

Enumerating all pairs is quadratic in basket size, which is expensive for trade accounts. It is also
unnecessary: a pair bought by n customers still appears in at least one basket after excluding any
n - 1 customers. The n - 1 customers with the largest baskets (heavy buyers) are therefore excluded
from the self-join. Candidate pairs are generated from the remaining baskets and then checked
against the heavy buyers' purchase days. Counts stay exact.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    bit_or,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    exists,
    explode,
    lit,
    map_from_entries,
    map_values,
    map_zip_with,
    pmod,
    sequence,
    shiftright,
    size,
    struct,
    unix_date,
    when,
    xxhash64,
    zip_with,
)

from tillstream.functions.calendar import day_of
from tillstream.functions.logic import all_not_null
from tillstream.operators.joins import join_summary
from tillstream.storage import materialize

_BASKET_KEY = ["customer_id", "day"]
# Baskets with more products than this are split into blocks to spread the self-join across tasks.
_PRODUCTS_PER_BLOCK = 256


def find_co_purchases(transactions: DataFrame, min_customers: int) -> DataFrame:
    """Return pairs co-purchased by at least `min_customers`, with the share of each product's buyers."""
    items = materialize(
        transactions.filter(
            all_not_null("customer_id", "product_id", "transaction_date")
        )
        .filter(col("product_quantity") > 0)
        .select("customer_id", day_of("transaction_date").alias("day"), "product_id")
        .distinct()
    )
    heavy_buyers = _find_heavy_buyers(items, min_customers - 1)
    products = materialize(
        _build_product_profiles(items, heavy_buyers).filter(
            col("buyers") >= min_customers
        )
    )
    candidate_items = items.filter(~col("customer_id").isin(heavy_buyers)).join(
        products, "product_id", "left_semi"
    )

    def alias_profiles(side: str) -> DataFrame:
        return products.toDF(f"product_{side}", f"buyers_{side}", f"heavy_days_{side}")

    heavy_buyer_count_a = size(
        F.filter("heavy_days_a", lambda bitmap: size(bitmap) > 0)
    )
    overlap_flags = zip_with("heavy_days_a", "heavy_days_b", _bitmaps_overlap)
    return (
        _count_pair_support(candidate_items)
        .transform(join_summary, alias_profiles("a"), "product_a")
        .filter(col("customers") + heavy_buyer_count_a >= min_customers)
        .transform(join_summary, alias_profiles("b"), "product_b")
        .withColumn(
            "customers", col("customers") + size(array_remove(overlap_flags, False))
        )
        .filter(col("customers") >= min_customers)
        .select(
            "product_a",
            "product_b",
            "customers",
            (col("customers") / col("buyers_a")).alias("share_of_a"),
            (col("customers") / col("buyers_b")).alias("share_of_b"),
        )
    )


def _find_heavy_buyers(items: DataFrame, top_n: int) -> list[str]:
    """Return the `top_n` customers whose baskets generate the most product pairs."""
    basket_sizes = items.groupBy(*_BASKET_KEY).count()
    pair_counts = basket_sizes.groupBy("customer_id").agg(
        F.sum(F.pow("count", 2)).alias("pairs")
    )
    return [
        row.customer_id
        for row in pair_counts.orderBy(desc("pairs"), "customer_id").take(top_n)
    ]


def _build_product_profiles(items: DataFrame, heavy_buyers: list[str]) -> DataFrame:
    """Return each product's distinct buyer count and its purchase days per heavy buyer.

    Days are stored as a sparse bitmap: a map from the index of each non-empty 64-day range to a
    64-bit word with one bit per day.
    """
    customer = col("customer_id")
    epoch_day = unix_date("day")
    word_index = when(customer.isin(heavy_buyers), shiftright(epoch_day, 6))
    day_mask = call_function("shiftleft", lit(1).cast("long"), pmod(epoch_day, lit(64)))
    bitmaps = (
        map_from_entries(collect_list(when(customer == buyer, struct("run", "bits"))))
        for buyer in heavy_buyers
    )
    return (
        items.groupBy("product_id", customer, word_index.alias("run"))
        .agg(bit_or(day_mask).alias("bits"))
        .groupBy("product_id")
        .agg(
            count_distinct(customer).alias("buyers"),
            array(*bitmaps).cast("array<map<int,long>>").alias("heavy_days"),
        )
    )


def _bitmaps_overlap(one: Column, other: Column) -> Column:
    """Return whether two bitmaps have a day in common."""
    intersection = map_zip_with(
        one, other, lambda _, left, right: left.bitwiseAND(right)
    )
    return exists(map_values(intersection), lambda bits: coalesce(bits, lit(0)) != 0)


def _count_pair_support(items: DataFrame) -> DataFrame:
    """Count, for each product pair, the distinct customers with both products in one basket."""
    large_baskets = (
        items.groupBy(*_BASKET_KEY)
        .agg(ceil(count("*") / _PRODUCTS_PER_BLOCK).alias("blocks"))
        .filter(col("blocks") > 1)
    )
    with_block_counts = join_summary(items, large_baskets, _BASKET_KEY, "left").fillna(
        {"blocks": 1}
    )
    replicated_items = with_block_counts.select(
        *_BASKET_KEY,
        explode(sequence(lit(0), col("blocks") - 1)).alias("block"),
        col("product_id").alias("product_a"),
    )
    salted_items = with_block_counts.select(
        *_BASKET_KEY,
        pmod(xxhash64("product_id"), "blocks").alias("block"),
        col("product_id").alias("product_b"),
    )
    return (
        replicated_items.join(salted_items, [*_BASKET_KEY, "block"])
        .filter(col("product_a") < col("product_b"))
        .groupBy("product_a", "product_b")
        .agg(count_distinct("customer_id").alias("customers"))
    )

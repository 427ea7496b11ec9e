"""Sales breakdowns by product, brand, amount and dashboard dimensions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_get,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    explode,
    isnotnull,
    lit,
    when,
)

from tillstream.functions.calendar import day_of, month_start, format_month
from tillstream.functions.logic import all_not_null
from tillstream.functions.money import is_finite, is_positive, to_cents, total
from tillstream.operators.ranking import top_per_group
from tillstream.operators.totals import to_sales
from tillstream.session import estimate_task_count
from tillstream.storage import materialize

_CUBE_DIMENSIONS = ("period", "category", "currency", "payment_method")


def get_top_products(transactions: DataFrame, top_n: int) -> DataFrame:
    """Return the `top_n` products by sales for each month and category."""
    group_cols = ["year", "month", "category"]
    product_sales = (
        to_sales(transactions)
        .filter(all_not_null("product_id"))
        .groupBy(*group_cols, "product_id")
        .agg(
            to_cents(total()).alias("total_sales"),
            coalesce(F.sum("product_quantity"), lit(0)).alias("units"),
            count_distinct("customer_id").alias("buyers"),
        )
    )
    top_products = top_per_group(
        product_sales, group_cols, [desc("total_sales"), "product_id"], top_n
    )
    return top_products.select(
        *group_cols, "rank", "product_id", "total_sales", "units", "buyers"
    )


def compute_brand_breakdown(transactions: DataFrame, top_n: int) -> DataFrame:
    """Compute gross sales for each category's `top_n` brands, grouping the rest in a final slice."""
    brand_sales = materialize(
        transactions.filter(
            all_not_null("product_category") & is_positive("total_amount")
        )
        .groupBy(
            col("product_category").alias("category"),
            col("product_brand").alias("brand"),
        )
        .agg(total().alias("sales"))
    )
    order_by = [to_cents("sales").desc(), "brand"]
    top_brands = top_per_group(
        brand_sales.filter(all_not_null("brand")),
        ["category"],
        order_by,
        top_n,
        "slice",
    )
    category_sales = F.sum("total_sales").over(Window.partitionBy("category"))
    return (
        brand_sales.join(top_brands.drop("sales"), ["category", "brand"], "left")
        .groupBy(
            "category",
            coalesce("slice", lit(top_n + 1)).alias("slice"),
            when(isnotnull("slice"), col("brand")).alias("brand"),
        )
        .agg(F.sum("sales").alias("total_sales"))
        .withColumn("share", col("total_sales") / category_sales)
    )


def build_dashboard_cube(transactions: DataFrame) -> DataFrame:
    """Aggregate sales metrics for every combination of month, category, currency and payment method.

    `rolled_up` is a bitmask with a bit set for each omitted dimension. Spark's built-in `cube` would
    shuffle every customer sixteen times for the distinct count. Instead, rows are pre-aggregated
    and repartitioned by customer, so only aggregates are shuffled after the explode. The number of
    rows per customer is bounded by the dimensions' cardinality. Spark would size those partitions
    from the data before the explode, so for large inputs their number is derived from a row count.
    """
    spark = transactions.sparkSession
    num_grouping_sets = 2 ** len(_CUBE_DIMENSIONS)
    num_partitions = estimate_task_count(
        spark, num_grouping_sets * transactions.count()
    )
    repartition_args = (
        [num_partitions]
        if num_partitions > spark.sparkContext.defaultParallelism
        else []
    )
    sum_exprs = (
        F.sum("transactions").alias("transactions"),
        F.sum("total_sales").alias("total_sales"),
    )
    masked_dimensions = {
        name: when(bit_get("rolled_up", lit(bit)) == 0, col(name))
        for bit, name in enumerate(reversed(_CUBE_DIMENSIONS))
    }
    group_cols = ("rolled_up", *_CUBE_DIMENSIONS)
    return (
        transactions.withColumn("period", month_start(day_of("transaction_date")))
        .withColumnRenamed("product_category", "category")
        .groupBy(*_CUBE_DIMENSIONS, "customer_id")
        .agg(count("*").alias("transactions"), total().alias("total_sales"))
        .repartition(*repartition_args, "customer_id")
        .withColumn("rolled_up", explode(lit(list(range(num_grouping_sets)))))
        .withColumns(masked_dimensions)
        .groupBy(*group_cols, "customer_id")
        .agg(*sum_exprs)
        .groupBy(*group_cols)
        .agg(*sum_exprs, count("customer_id").alias("buyers"))
        .withColumn("period", format_month("period"))
        .select(*group_cols, "transactions", "buyers", "total_sales")
        .withColumn("average_amount", col("total_sales") / col("transactions"))
    )


def compute_amount_histogram(transactions: DataFrame, bucket_width: float) -> DataFrame:
    """Compute a histogram of amounts per currency, with the cumulative share of transactions."""
    amount = col("total_amount")
    # Modulo on doubles is exact, whereas division can round across a bucket boundary.
    remainder = amount % bucket_width
    bucket_start = amount - remainder - when(remainder < 0, bucket_width).otherwise(0)
    currency_window = Window.partitionBy("currency")
    cumulative_count = F.sum("transactions").over(
        currency_window.orderBy("bucket_start")
    )
    return (
        transactions.filter(is_finite(amount))
        .groupBy("currency", bucket_start.alias("bucket_start"))
        .agg(count("*").alias("transactions"))
        .withColumn(
            "cumulative_share",
            cumulative_count / F.sum("transactions").over(currency_window),
        )
    )

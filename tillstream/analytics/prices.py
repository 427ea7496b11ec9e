"""Product prices derived from transactions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lag, min_by

from tillstream.functions.calendar import day_of
from tillstream.functions.logic import all_not_null
from tillstream.functions.money import is_positive
from tillstream.operators.joins import join_summary
from tillstream.operators.ordered import OrderedGroups
from tillstream.operators.ranking import most_frequent
from tillstream.storage import materialize

_PRICE_KEY = ("product_id", "currency")


def compute_median_prices(transactions: DataFrame, min_sales: int = 3) -> DataFrame:
    """Compute the exact lower median price and the sales count per product and currency.

    Groups with fewer than `min_sales` sales are excluded.
    """
    counts = materialize(
        _filter_valid_prices(transactions).groupBy(*_PRICE_KEY, "product_price").count()
    )
    sales = counts.groupBy(*_PRICE_KEY).agg(F.sum("count").alias("sales"))
    by_price = OrderedGroups(counts, _PRICE_KEY, ["product_price"])
    return (
        join_summary(
            by_price.with_running_sum(counts, "so_far", col("count")), sales, _PRICE_KEY
        )
        .filter((col("sales") >= min_sales) & (2 * col("so_far") >= col("sales")))
        .filter(2 * (col("so_far") - col("count")) < col("sales"))
        .select(*_PRICE_KEY, col("product_price").alias("usual_price"), "sales")
    )


def compute_price_periods(transactions: DataFrame) -> DataFrame:
    """Build the price history per product and currency.

    Each period is a run of consecutive selling days with the same most frequent price.
    """
    dated_sales = _filter_valid_prices(transactions).filter(
        all_not_null("transaction_date")
    )
    daily_prices = most_frequent(
        dated_sales.withColumn("day", day_of("transaction_date")),
        [*_PRICE_KEY, "day"],
        "product_price",
    )
    day_window = Window.partitionBy(*_PRICE_KEY).orderBy("day")
    is_price_change = ~col("product_price").eqNullSafe(col("day_before"))
    return (
        daily_prices.withColumn("day_before", lag("product_price").over(day_window))
        .withColumn("run", count_if(is_price_change).over(day_window))
        .groupBy(*_PRICE_KEY, "run")
        .agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            count("*").alias("selling_days"),
            F.min("product_price").alias("price"),
            min_by("day_before", "day").alias("previous_price"),
        )
        .drop("run")
    )


def _filter_valid_prices(transactions: DataFrame) -> DataFrame:
    return transactions.filter(all_not_null(*_PRICE_KEY) & is_positive("product_price"))

"""Sales, product and customer reports built from the stored transaction table."""

from pyspark.sql import DataFrame, SparkSession

from tillstream.analytics import (
    baskets,
    breakdowns,
    customers,
    journeys,
    prices,
    sketches,
    trends,
)
from tillstream.sinks.parquet_table import save_table
from tillstream.sources.tables import read_transaction_history

# Minimum support: patterns shared by fewer customers than this are treated as noise.
MIN_CUSTOMERS = 3
PERCENTILES = (25, 50, 75, 95, 99)
HOT_KEY_COLUMNS = ("customer_id", "product_id", "product_brand")


def daily_sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute gap-filled daily sales with a seven-day moving average and a month-to-date total."""
    return trends.compute_daily_trend(read_transaction_history(spark, data_dir))


def monthly_category_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-over-month and year-over-year sales growth per category."""
    return trends.compute_category_growth(read_transaction_history(spark, data_dir))


def weekday_hour_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate purchases by UTC weekday and hour."""
    return trends.aggregate_by_weekday_hour(read_transaction_history(spark, data_dir))


def sales_spike_days(spark: SparkSession, data_dir: str, factor: int = 3) -> DataFrame:
    """Detect days on which a category's sales are far above or below its weekday baseline."""
    return trends.detect_spike_days(read_transaction_history(spark, data_dir), factor)


def top_products_per_category(
    spark: SparkSession, data_dir: str, count: int = 5
) -> DataFrame:
    """List the products with the highest sales in each category and month."""
    return breakdowns.get_top_products(read_transaction_history(spark, data_dir), count)


def brand_share(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Break down each category's sales by its top brands, grouping the rest into one bucket."""
    return breakdowns.compute_brand_breakdown(
        read_transaction_history(spark, data_dir), count
    )


def sales_dashboard_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precompute metrics for every combination of month, category, currency and payment method."""
    return breakdowns.build_dashboard_cube(read_transaction_history(spark, data_dir))


def amount_histogram(
    spark: SparkSession, data_dir: str, width: float = 50.0
) -> DataFrame:
    """Compute a histogram of amounts per currency, using equal-width buckets."""
    return breakdowns.compute_amount_histogram(
        read_transaction_history(spark, data_dir), width
    )


def product_price_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct each product's price history from its transactions."""
    return prices.compute_price_periods(read_transaction_history(spark, data_dir))


def customer_value_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each customer from 1 to 5 on recency, frequency and monetary value (RFM)."""
    return customers.compute_rfm_scores(read_transaction_history(spark, data_dir))


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly customer retention and spend for each first-purchase cohort."""
    return customers.compute_cohort_retention(read_transaction_history(spark, data_dir))


def products_bought_together(
    spark: SparkSession, data_dir: str, min_customers: int = MIN_CUSTOMERS
) -> DataFrame:
    """Find same-day product co-purchases made by at least `min_customers` customers."""
    return baskets.find_co_purchases(
        read_transaction_history(spark, data_dir), min_customers
    )


def product_families(
    spark: SparkSession, data_dir: str, min_customers: int = MIN_CUSTOMERS
) -> DataFrame:
    """Group products into connected components of the graph of consecutive purchases."""
    return journeys.find_product_families(
        read_transaction_history(spark, data_dir), min_customers
    )


def product_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by PageRank over the graph of consecutive purchases."""
    return journeys.compute_product_page_rank(read_transaction_history(spark, data_dir))


def approx_distinct_customers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save daily buyer sketches and estimate distinct buyers per day, per month and overall."""
    daily_sketches = sketches.build_daily_buyer_sketches(
        read_transaction_history(spark, data_dir)
    )
    return sketches.estimate_buyers_per_period(
        save_table(daily_sketches, output_dir, "daily_buyers", ["day"])
    )


def approx_amount_percentiles(
    spark: SparkSession, data_dir: str, percentiles: tuple[int, ...] = PERCENTILES
) -> DataFrame:
    """Estimate the quartiles and upper percentiles of amounts per category and currency."""
    return sketches.estimate_amount_percentiles(
        read_transaction_history(spark, data_dir), percentiles
    )


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the customers, products and brands that account for at least 0.5% of all rows."""
    return sketches.find_hot_keys(
        read_transaction_history(spark, data_dir), HOT_KEY_COLUMNS, min_share=0.005
    )

"""Jobs that train and apply models on the stored transactions.

Jobs with a `cut_off` train only on the UTC days before it and compare predictions with actuals.
"""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull

from tillstream.functions.calendar import utc_midnight
from tillstream.models import anomalies, category, forecast, recommend
from tillstream.models.repeat_purchase import predict_repeat_probability
from tillstream.models.segments import segment_customers
from tillstream.sources.tables import read_transaction_history

# The holdout period is the last four weeks of the stored table for the product models, and the
# last sixty days for the customer models.
PRODUCT_CUT_OFF = dt.date(2024, 9, 17)
CUSTOMER_CUT_OFF = dt.date(2024, 8, 16)


def forecast_category_sales(
    spark: SparkSession,
    data_dir: str,
    cut_off: dt.date = PRODUCT_CUT_OFF,
    days: int = 28,
) -> DataFrame:
    """Forecast each category's daily sales, alongside the actual sales and a baseline."""
    return forecast.backtest(read_transaction_history(spark, data_dir), cut_off, days)


def predict_missing_category(
    spark: SparkSession, data_dir: str, cut_off: dt.date = PRODUCT_CUT_OFF
) -> DataFrame:
    """Predict the category of uncategorized transactions and of those in the holdout set."""
    transactions = read_transaction_history(spark, data_dir)
    is_holdout = col("transaction_date") >= utc_midnight(cut_off)
    model = category.train_category_model(transactions.filter(~is_holdout))
    scoring_set = transactions.filter(is_holdout | isnull("product_category"))
    return category.predict_category(scoring_set, model).select(
        "transaction_id",
        col("product_category").alias("actual_category"),
        "predicted_category",
    )


def predict_repeat_purchase(
    spark: SparkSession,
    data_dir: str,
    cut_off: dt.date = CUSTOMER_CUT_OFF,
    days: int = 60,
) -> DataFrame:
    """Estimate each customer's probability of buying again within `days`, to flag churn risk."""
    return predict_repeat_probability(
        read_transaction_history(spark, data_dir), cut_off, days
    )


def recommend_products(
    spark: SparkSession,
    data_dir: str,
    cut_off: dt.date = CUSTOMER_CUT_OFF,
    count: int = 10,
) -> DataFrame:
    """Recommend products that each customer has not bought yet."""
    return recommend.backtest(
        read_transaction_history(spark, data_dir), utc_midnight(cut_off), count
    )


def customer_segments(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Segment customers by purchasing behaviour."""
    return segment_customers(read_transaction_history(spark, data_dir), count)


def unusual_transactions(
    spark: SparkSession, data_dir: str, review_score: float = anomalies.REVIEW_THRESHOLD
) -> DataFrame:
    """Score transactions for anomalies against customer and product baselines, for fraud review."""
    return anomalies.score_transactions(
        read_transaction_history(spark, data_dir), review_score
    )

"""K-means customer segmentation on recency, frequency and monetary value (RFM)."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, lit, log1p, stddev_pop, struct, unix_date

from tillstream.functions.calendar import day_of
from tillstream.functions.logic import all_not_null
from tillstream.functions.money import is_positive
from tillstream.storage import materialize

_FEATURES = ("idle_days", "transactions", "average_amount")
_MAX_ITERATIONS = 100
# Centroids that move less than this many standard deviations have converged.
_CONVERGENCE_TOLERANCE = 0.005


def segment_customers(transactions: DataFrame, count: int, seed: int = 1) -> DataFrame:
    """Return each paying customer's RFM features and `segment`, numbered from 0."""
    customers = _compute_rfm_features(transactions)
    feature_vector = _standardize_features(customers)
    if feature_vector is None:
        return customers.withColumn("segment", lit(0))
    features_df = customers.withColumn("features", feature_vector)
    k_means = KMeans(
        k=count, seed=seed, maxIter=_MAX_ITERATIONS, tol=_CONVERGENCE_TOLERANCE
    )
    return (
        k_means.setPredictionCol("segment")
        .fit(features_df)
        .transform(features_df)
        .drop("features")
    )


def _compute_rfm_features(transactions: DataFrame) -> DataFrame:
    customers = materialize(
        transactions.filter(
            all_not_null("customer_id", "transaction_date")
            & is_positive("total_amount")
        )
        .groupBy("customer_id")
        .agg(
            unix_date(day_of(F.max("transaction_date"))).alias("last_day"),
            F.count("*").alias("transactions"),
            avg("total_amount").alias("average_amount"),
        )
    )
    latest_day = customers.agg(F.max("last_day")).first()[0]
    idle_days = lit(latest_day).cast("int") - F.col("last_day")
    return customers.withColumn("idle_days", idle_days).select(
        "customer_id", *_FEATURES
    )


def _standardize_features(customers: DataFrame) -> Column | None:
    """Return a vector of log features scaled to mean 0 and variance 1, or None if none varies."""
    log_features = [log1p(name) for name in _FEATURES]
    stats = customers.agg(
        *(struct(avg(col), stddev_pop(col)) for col in log_features)
    ).first()
    scaled_features = [
        (col - mean) / stddev
        for col, (mean, stddev) in zip(log_features, stats, strict=True)
        if stddev
    ]
    return array_to_vector(array(*scaled_features)) if scaled_features else None

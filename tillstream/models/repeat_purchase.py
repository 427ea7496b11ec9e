"""Repeat purchase probability model.

A logistic regression is trained on features from one horizon before the cut-off, where the labels
are already known, and then scores customers on their features as of the cut-off.
"""

import datetime as dt

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    datediff,
    exp,
    lit,
    log1p,
    struct,
    when,
)

from tillstream.functions.calendar import day_of
from tillstream.functions.logic import all_not_null
from tillstream.operators.frames import cached
from tillstream.storage import materialize

_FEATURES = ("idle", "tenure", "visits", "recent_visits", "earlier_visits")
_REGULARIZATION = 1e-3
# Rounding keeps the merge order of partial sums from affecting the probabilities.
_COEFFICIENT_DECIMALS = 6


def predict_repeat_probability(
    transactions: DataFrame, cut_off: dt.date, horizon_days: int
) -> DataFrame:
    """Predict the `probability` of buying within the horizon for customers seen before `cut_off`.

    `bought_again` is the actual outcome, included for evaluation; the prediction does not use it.
    """
    day = col("day")
    customers = materialize(
        transactions.filter(all_not_null("customer_id", "transaction_date"))
        .groupBy(
            "customer_id",
            datediff(day_of("transaction_date"), lit(cut_off)).alias("day"),
        )
        .count()
        .groupBy("customer_id")
        .agg(
            F.sum(when(day < 0, col("count"))).alias("earlier_transactions"),
            _build_features_and_label(-horizon_days, horizon_days).alias("then"),
            _build_features_and_label(0, horizon_days).alias("now"),
        )
        .filter(all_not_null("earlier_transactions"))
    )
    examples = customers.select("then.*").filter(all_not_null("idle"))
    return customers.select("*", "now.*").select(
        "customer_id",
        "earlier_transactions",
        "bought_again",
        _fit(examples).alias("probability"),
    )


def _build_features_and_label(as_of: int, horizon_days: int) -> Column:
    """Aggregate purchase days before `as_of` into features, with a label for the next horizon."""
    age_days = when(col("day") < as_of, as_of - col("day"))
    features = (
        F.min(age_days),
        F.max(age_days),
        count(age_days),
        count_if(age_days <= horizon_days),
        count_if(age_days <= 3 * horizon_days),
    )
    return struct(
        *(
            log1p(value).alias(name)
            for name, value in zip(_FEATURES, features, strict=True)
        ),
        bool_or(col("day").between(as_of, as_of + horizon_days - 1)).alias(
            "bought_again"
        ),
    )


def _fit(examples: DataFrame) -> Column:
    """Fit the model and return the probability as an expression over the feature columns."""
    training_df = (
        VectorAssembler(inputCols=list(_FEATURES), outputCol="features")
        .transform(examples)
        .select("features", col("bought_again").cast("double").alias("label"))
    )
    with cached(training_df):
        num_examples, num_positives = training_df.agg(
            count("*"), count_if(col("label") == 1)
        ).first()
        if num_positives in (0, num_examples):
            return lit((num_positives + 1) / (num_examples + 2))
        regression = GeneralizedLinearRegression(
            family="binomial", regParam=_REGULARIZATION
        )
        model = regression.fit(training_df)
    coefficients = (model.intercept, *model.coefficients)
    intercept, *weights = (
        round(float(value), _COEFFICIENT_DECIMALS) for value in coefficients
    )
    terms = (
        weight * col(name) for weight, name in zip(weights, _FEATURES, strict=True)
    )
    return 1 / (1 + exp(-sum(terms, lit(intercept))))

"""Forecast each category's daily sales as its recent share of forecast total sales.

Total sales are modelled as weekly seasonality on top of an exponential trend. Both are shared by
all categories, since most have too little volume to estimate their own. Every estimate is a
weighted median over the full history, which minimises absolute error and is robust to promotions,
outages and single large orders. Weights decay with age but never reach zero. Only eight
coefficients are collected to the driver.
"""

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_add,
    datediff,
    exp,
    explode,
    floor,
    get,
    greatest,
    lit,
    log,
    percentile,
    pmod,
    row_number,
    sequence,
    struct,
    try_divide,
)

from tillstream.functions.money import finite_or_zero, is_finite, to_cents
from tillstream.operators.frames import cached
from tillstream.operators.totals import to_sales
from tillstream.storage import materialize

_DAYS_PER_WEEK = 7
# The number of most recent days that carry half the total weight of an infinite history.
_SHARE_DECAY_DAYS = 13 * _DAYS_PER_WEEK
_TREND_DECAY_DAYS = 104 * _DAYS_PER_WEEK
# Spark's weighted percentile requires integer weights.
_WEIGHT_SCALE = 10**9
# Pairs of days closer together than this give unreliable growth estimates.
_MIN_GROWTH_SPAN_DAYS = 8 * _DAYS_PER_WEEK


def backtest(transactions: DataFrame, start_date: dt.date, days: int) -> DataFrame:
    """Return the forecast for `days` from `start_date`, with actual sales and a naive baseline.

    The baseline repeats the last week before `start_date`.
    """
    daily_sales = materialize(aggregate_daily_sales(transactions))
    last_week = daily_sales.filter(
        datediff(lit(start_date), "day").between(1, _DAYS_PER_WEEK)
    )
    baseline = last_week.select(
        "category",
        F.weekday("day").alias("weekday"),
        col("sales").alias("baseline_sales"),
    )
    return (
        forecast(daily_sales, start_date, days)
        .join(daily_sales, ["category", "day"], "left")
        .withColumn("weekday", F.weekday("day"))
        .join(baseline, ["category", "weekday"], "left")
        .select(
            "category",
            col("day").alias("sales_date"),
            "forecast_sales",
            coalesce("sales", lit(0.0)).alias("actual_sales"),
            coalesce("baseline_sales", lit(0.0)).alias("baseline_sales"),
        )
    )


def aggregate_daily_sales(transactions: DataFrame) -> DataFrame:
    """Return total `sales` per `category` and `day`."""
    return (
        to_sales(transactions)
        .groupBy("category", col("transaction_date").alias("day"))
        .agg(F.sum(finite_or_zero("total_amount")).alias("sales"))
    )


def forecast(daily_sales: DataFrame, start_date: dt.date, days: int) -> DataFrame:
    """Return `forecast_sales` per category and day, fitted only on the days before `start_date`."""
    start = lit(start_date)
    history = daily_sales.filter(col("day") < start).withColumn(
        "ahead", datediff("day", start)
    )
    total_sales = _forecast_total_sales(history)
    return (
        _estimate_category_shares(history, total_sales)
        .withColumn("ahead", explode(sequence(lit(0), lit(days - 1))))
        .withColumn("expected", col("share") * total_sales)
        .select(
            "category",
            date_add(start, "ahead").alias("day"),
            to_cents(greatest(finite_or_zero("expected"), lit(0.0))).alias(
                "forecast_sales"
            ),
        )
    )


def _forecast_total_sales(history: DataFrame) -> Column:
    """Fit trend and seasonality, and return the expected total sales at day offset `ahead`."""
    day_offset = col("ahead")
    weekday = pmod("ahead", lit(_DAYS_PER_WEEK))
    totals = (
        history.groupBy(day_offset)
        .agg(log(F.sum("sales")).alias("log_sales"))
        .filter(is_finite("log_sales"))
        .withColumns(
            {
                "weekday": weekday,
                "weight": _daily_weight(-day_offset, _TREND_DECAY_DAYS),
            }
        )
    )
    with cached(totals):
        growth = _estimate_daily_growth(totals)
        level = exp(_weighted_median(col("log_sales") - growth * day_offset))
        levels = dict(totals.groupBy("weekday").agg(level).collect())
    seasonality = lit([levels.get(day, 0.0) for day in range(_DAYS_PER_WEEK)])
    return get(seasonality, weekday) * exp(growth * day_offset)


def _estimate_daily_growth(totals: DataFrame) -> float:
    """Estimate daily growth as the weighted median slope of log sales between paired days.

    For each weekday, days in the older half of the history are paired in order with the newer half.
    """
    weekday_window = Window.partitionBy("weekday")
    row_num = row_number().over(weekday_window.orderBy("ahead"))
    later = totals.withColumn(
        "place", row_num - floor(count("*").over(weekday_window) / 2)
    ).select("weekday", "place", struct("ahead", "log_sales").alias("later"))
    span = col("later.ahead") - col("ahead")
    slope = (col("later.log_sales") - col("log_sales")) / span
    pairs = totals.withColumn("place", row_num).join(later, ["weekday", "place"])
    return (
        pairs.filter(span >= _MIN_GROWTH_SPAN_DAYS)
        .agg(_weighted_median(slope))
        .first()[0]
        or 0.0
    )


def _estimate_category_shares(history: DataFrame, total_sales: Column) -> DataFrame:
    """Estimate each category's weighted median `share` of total sales since its first sale."""
    age = -col("ahead")
    weight = _daily_weight(age, _SHARE_DECAY_DAYS)
    share = coalesce(try_divide("sales", total_sales), lit(0.0))
    # Days without sales have no rows, so add one zero-share row with their combined weight.
    missing_weight = _cumulative_weight(F.max(age), _SHARE_DECAY_DAYS) - F.sum(weight)
    return (
        history.select("category", share.alias("share"), weight.alias("weight"))
        .union(history.groupBy("category").agg(lit(0.0), missing_weight))
        .groupBy("category")
        .agg(_weighted_median(col("share")).alias("share"))
    )


def _cumulative_weight(age: Column, decay_days: int) -> Column:
    """Return the total weight of the most recent `age` days."""
    return floor(age / (age + decay_days) * _WEIGHT_SCALE) + age


def _daily_weight(age: Column, decay_days: int) -> Column:
    return _cumulative_weight(age, decay_days) - _cumulative_weight(age - 1, decay_days)


def _weighted_median(value: Column) -> Column:
    return percentile(value, 0.5, col("weight"))

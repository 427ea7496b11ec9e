"""Test the column expressions for monetary amounts, dates and tokenization."""

import datetime as dt
import math
import random
from zoneinfo import ZoneInfo

import pytest
from pyspark.sql.functions import col

from tests.build import START, make_df
from tests.compare import rows_of
from tillstream.functions.calendar import HOUR, day_of, format_month, slot_start
from tillstream.functions.money import is_finite, is_positive, price_to_cents, to_cents
from tillstream.functions.text import tokenize
from tillstream.schemas import DATE, DOUBLE, STRING, TIMESTAMP, build_schema

EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.UTC)
MICROSECOND = dt.timedelta(microseconds=1)


def evaluate(spark, expression, data_type, values) -> list:
    """Evaluate the expression on a column `x` holding the given values and return the results."""
    df = make_df(spark, [(value,) for value in values], build_schema(x=data_type))
    return [value for (value,) in rows_of(df.select(expression))]


def test_prices_round_to_nearest_cent_by_exact_binary_value(spark):
    rng = random.Random(1)
    prices = [thousandths / 1000 for thousandths in range(-3005, 3005, 5)]
    prices += [
        math.nextafter(price, direction)
        for price in prices
        for direction in (-9.0, 9.0)
    ]
    prices += [rng.random() * 10 ** rng.randint(-5, 18) for _ in range(5000)]
    prices += [1e308, 5e-324, 2**45 + 0.125, 2**46 + 0.375]
    actual = evaluate(spark, price_to_cents(col("x")), DOUBLE, prices)
    assert actual == [round(price, 2) for price in prices]


def test_half_cent_sums_round_away_from_zero_despite_float_error(spark):
    sums = [0.125, -0.125, 1.005, math.nextafter(2.675, 0), 0.1249]
    assert evaluate(spark, to_cents("x"), DOUBLE, sums) == [
        0.13,
        -0.13,
        1.01,
        2.68,
        0.12,
    ]


def test_null_nan_and_infinity_are_neither_finite_nor_positive(spark):
    amounts = [None, math.nan, math.inf, -math.inf, 0.0, 1.0]
    assert evaluate(spark, is_finite("x"), DOUBLE, amounts) == [False] * 4 + [True] * 2
    assert evaluate(spark, is_positive("x"), DOUBLE, amounts) == [
        None,
        *[False] * 4,
        True,
    ]


@pytest.mark.parametrize(
    "zone", ["UTC", "Europe/London", "America/New_York", "Asia/Kolkata"]
)
def test_day_starts_at_local_midnight(spark, zone):
    half_hours = [
        base + step * HOUR / 2 for base in (EPOCH, START) for step in range(-400, 400)
    ]
    timestamps = half_hours + [ts - MICROSECOND for ts in half_hours]
    expected = [ts.astimezone(ZoneInfo(zone)).date() for ts in timestamps]
    assert evaluate(spark, day_of("x", zone), TIMESTAMP, timestamps) == expected


def test_slot_start_floors_pre_epoch_timestamps(spark):
    actual = evaluate(
        spark, slot_start("x", HOUR), TIMESTAMP, [EPOCH - MICROSECOND, EPOCH, None]
    )
    assert actual == [EPOCH - HOUR, EPOCH, None]


def test_format_month_uses_four_digit_years(spark):
    dates = [dt.date(1, 2, 3), dt.date(9999, 12, 31), None]
    assert evaluate(spark, format_month("x"), DATE, dates) == [
        "0001-02",
        "9999-12",
        None,
    ]


def test_tokenize_returns_lowercase_alphanumeric_tokens(spark):
    actual = evaluate(
        spark, tokenize("x"), STRING, ["Café-KETTLE_2l 😀 茶壶", " ... ", None]
    )
    assert actual == [["café", "kettle", "2l", "茶壶"], [], None]

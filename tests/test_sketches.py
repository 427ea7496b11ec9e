"""Tests that compare sketch estimates with exact results."""

import math
import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

from tests.build import time_at, make_history_df, make_purchase
from tests.compare import assert_rows_equal, rows_of
from tillstream.analytics import sketches
from tillstream.plans.reports import HOT_KEY_COLUMNS, PERCENTILES


def test_estimates_distinct_buyers_per_period_from_daily_sketches(spark):
    rng = random.Random(1)
    purchases = [
        (f"c{rng.randrange(30_000)}", rng.randint(-2, 1)) for _ in range(40_000)
    ]
    purchases += [("", 40), ("", 40), ("A", 70), ("a", 70), ("a ", 70)]
    rows = [
        make_purchase(customer_id=customer, transaction_date=time_at(days=day))
        for customer, day in purchases
    ]
    customers_by_period = defaultdict(list)
    for row in rows:
        day = str(row["transaction_date"].date())
        for period in (("day", day), ("month", day[:7]), ("all", "all")):
            customers_by_period[period].append(row["customer_id"])
    rows += [make_purchase(customer_id=None), make_purchase(transaction_date=None)]

    result = rows_of(
        sketches.estimate_buyers_per_period(
            sketches.build_daily_buyer_sketches(make_history_df(spark, rows))
        )
    )
    assert sorted(row[:2] for row in result) == sorted(customers_by_period)
    for level, period, transactions, buyers in result:
        customers = customers_by_period[level, period]
        assert transactions == len(customers)
        assert abs(buyers - len(set(customers))) <= 0.05 * len(set(customers))


def test_percentiles_are_input_values_within_rank_tolerance(spark):
    rng = random.Random(1)
    groups = {
        ("kitchen", "EUR"): sorted(rng.lognormvariate(3, 2) - 5 for _ in range(30_000)),
        (None, "EUR"): [1.0] * 70 + [2.0] * 30,
        ("", None): [-3.0],
    }
    rows = [
        make_purchase(product_category=category, currency=currency, total_amount=amount)
        for (category, currency), amounts in groups.items()
        for amount in [*amounts, None, math.nan, math.inf]
    ]
    rng.shuffle(rows)
    result = rows_of(
        sketches.estimate_amount_percentiles(make_history_df(spark, rows), PERCENTILES)
    )
    assert len(result) == len(groups) * len(PERCENTILES)
    for category, currency, percentile, size, amount in result:
        amounts = groups[category, currency]
        min_rank = bisect_left(amounts, amount) + 1
        max_rank = bisect_right(amounts, amount)
        tolerance = 0.002 * size + 1
        assert size == len(amounts)
        assert min_rank <= max_rank
        assert min_rank - tolerance <= size * percentile / 100 <= max_rank + tolerance


def test_finds_hot_keys_when_cardinality_exceeds_sketch_capacity(spark):
    key_counts = Counter({"trade": 20_000, "": 300, "nearly": 239, None: 5_000})
    customers = [
        *key_counts.elements(),
        *(f"c{n}" for n in range(60_000 - key_counts.total())),
    ]
    random.Random(1).shuffle(customers)
    history = make_history_df(
        spark, [{"customer_id": customer, "product_id": "p"} for customer in customers]
    )
    result = rows_of(
        sketches.find_hot_keys(history.coalesce(2), HOT_KEY_COLUMNS, min_share=0.005)
    )
    expected = {("customer_id", "trade"): 20_000, ("customer_id", ""): 300}
    expected["product_id", "p"] = 60_000
    assert sorted(row[:2] for row in result) == sorted(expected)
    for column, value, estimate, total in result:
        assert total == 60_000
        assert abs(estimate - expected[column, value]) <= 0.001 * total


def test_empty_table_has_no_hot_keys(spark):
    assert_rows_equal(
        sketches.find_hot_keys(
            make_history_df(spark, []), HOT_KEY_COLUMNS, min_share=0.005
        ),
        [],
    )

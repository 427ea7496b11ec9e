"""Test the models for holdout accuracy, data leakage and edge cases."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, spark_partition_id

from tests.build import DAY_1, START, time_at, make_history_df, make_purchase
from tests.compare import assert_rows_equal, query_tables, rows_of
from tillstream import session
from tillstream.functions.calendar import utc_midnight
from tillstream.models import anomalies, category, forecast, recommend
from tillstream.models.repeat_purchase import predict_repeat_probability
from tillstream.models.segments import segment_customers
from tillstream.plans import predictions
from tillstream.sources import tables

PRODUCT_CUT_OFF = utc_midnight(predictions.PRODUCT_CUT_OFF)
CUSTOMER_CUT_OFF = utc_midnight(predictions.CUSTOMER_CUT_OFF)


@pytest.fixture(scope="module")
def sample_rows(data_dir):
    query = "SELECT * FROM txn_history WHERE transaction_date IS NOT NULL"
    return query_tables(data_dir, query).to_pylist()


def sort_by_frequency(counts: Counter) -> list:
    return sorted(counts, key=lambda value: (-counts[value], value))


def test_forecast_beats_last_week_baseline_without_leakage(spark, data_dir):
    result_df = predictions.forecast_category_sales(spark, data_dir)
    predicted, actual, baseline = np.array([row[2:] for row in rows_of(result_df)]).T
    assert np.abs(predicted - actual).sum() < np.abs(baseline - actual).sum()

    train_df = tables.read_transaction_history(spark, data_dir).filter(
        col("transaction_date") < PRODUCT_CUT_OFF
    )
    train_only_result_df = forecast.backtest(
        train_df, predictions.PRODUCT_CUT_OFF, days=28
    )
    assert_rows_equal(
        train_only_result_df.drop("actual_sales"), result_df.drop("actual_sales")
    )


def test_forecast_captures_weekly_seasonality_and_ignores_outliers(spark):
    def make_sale(day: int, **overrides) -> dict:
        return make_purchase(transaction_date=time_at(days=day), **overrides)

    rows = [
        make_sale(day) for day in range(-70, 0) for _ in range(3 if day % 7 == 0 else 1)
    ]
    rows += [
        make_sale(-2, total_amount=amount) for amount in (1e9, math.nan, math.inf, None)
    ]
    rows += [make_sale(-1, product_category="refunds", total_amount=-5.0)]
    rows += [make_sale(0, product_category="new"), make_sale(-1, product_category=None)]
    result_df = forecast.backtest(make_history_df(spark, rows), DAY_1, days=2)
    assert_rows_equal(
        result_df.select("category", F.day("sales_date"), "forecast_sales"),
        [
            ("kitchen", 1, 30.0),
            ("kitchen", 2, 10.0),
            ("refunds", 1, 0.0),
            ("refunds", 2, 0.0),
        ],
    )


def test_forecast_extrapolates_steady_growth(spark):
    rows = [
        make_purchase(transaction_date=time_at(days=day), total_amount=100 * 1.01**day)
        for day in range(-200, 28)
    ]
    results = rows_of(forecast.backtest(make_history_df(spark, rows), DAY_1, days=28))
    assert [row[2] for row in results] == pytest.approx(
        [row[3] for row in results], abs=0.01
    )


def test_forecast_uses_full_history(spark):
    def predict_sales(first_day: int) -> float:
        days = [*range(first_day, -800), *range(-100, 0)]
        amounts = {day: 1.002 ** min(day, -100) * 1000 for day in days}
        rows = [
            make_purchase(transaction_date=time_at(days=n), total_amount=amount)
            for n, amount in amounts.items()
        ]
        return (
            forecast.backtest(make_history_df(spark, rows), DAY_1, days=1)
            .first()
            .forecast_sales
        )

    # Only data older than two years shows any growth.
    assert predict_sales(-800) == pytest.approx(1.002**-100 * 1000, abs=0.01)
    assert predict_sales(-1200) > predict_sales(-800) + 1


def test_category_model_beats_brand_baseline(spark, data_dir, sample_rows):
    labeled_rows = [row for row in sample_rows if row["product_category"] is not None]
    counts_by_brand = defaultdict(Counter)
    for row in labeled_rows:
        if row["transaction_date"] < PRODUCT_CUT_OFF:
            for brand in {row["product_brand"], None}:
                counts_by_brand[brand][row["product_category"]] += 1
    baseline_hits = sum(
        sort_by_frequency(
            counts_by_brand.get(row["product_brand"], counts_by_brand[None])
        )[0]
        == row["product_category"]
        for row in labeled_rows
        if row["transaction_date"] >= PRODUCT_CUT_OFF
    )
    results = rows_of(predictions.predict_missing_category(spark, data_dir))
    assert all(predicted in counts_by_brand[None] for *_, predicted in results)
    assert sum(actual == predicted for _, actual, predicted in results) > baseline_hits


def test_category_model_uses_name_tokens_and_falls_back_to_majority_class(spark):
    train_rows = [make_purchase()] * 3 + [
        make_purchase(product_name="oak easel", product_category="")
    ] * 2
    train_rows += [make_purchase(product_name="easel", product_category=None)] * 9
    missing_features = dict.fromkeys(["product_name", "product_brand"]) | {
        "product_price": math.nan
    }
    test_df = make_history_df(
        spark,
        [
            make_purchase("a", product_name="Big EASEL"),
            make_purchase("b", **missing_features),
        ],
    )

    def train_and_predict(rows):
        model = category.train_category_model(make_history_df(spark, rows))
        result_df = category.predict_category(test_df, model)
        return result_df.select("transaction_id", "predicted_category")

    assert_rows_equal(train_and_predict(train_rows), [("a", ""), ("b", "kitchen")])
    assert_rows_equal(train_and_predict([]), [("a", None), ("b", None)])


def test_repeat_probability_beats_base_rate_without_leakage(spark, data_dir):
    result_df = predictions.predict_repeat_purchase(spark, data_dir)
    labels, probabilities = np.array(
        [row[2:] for row in rows_of(result_df)], dtype=float
    ).T
    assert np.mean((probabilities - labels) ** 2) <= 0.9 * labels.var()

    train_df = tables.read_transaction_history(spark, data_dir).filter(
        col("transaction_date") < CUSTOMER_CUT_OFF
    )
    train_only_result_df = predict_repeat_probability(
        train_df, predictions.CUSTOMER_CUT_OFF, horizon_days=60
    )
    assert_rows_equal(
        train_only_result_df.drop("bought_again"), result_df.drop("bought_again")
    )


def test_repeat_probability_defaults_to_half_without_training_data(spark):
    visits = [
        ("a", -1),
        ("a", -1),
        ("a", 59),
        ("", -2),
        ("", 60),
        ("new", 0),
        (None, -1),
    ]
    rows = [
        make_purchase(customer_id=customer, transaction_date=time_at(days=day))
        for customer, day in visits
    ]
    result_df = predict_repeat_probability(
        make_history_df(spark, [*rows, make_purchase(transaction_date=None)]), DAY_1, 60
    )
    assert_rows_equal(result_df, [("a", 2, True, 0.5), ("", 1, False, 0.5)])


def test_repeat_probability_matches_base_rate_for_identical_training_histories(spark):
    visits = [(customer, -100) for customer in "abcd"] + [("a", -10)]
    rows = [
        make_purchase(customer_id=customer, transaction_date=time_at(days=day))
        for customer, day in visits
    ]
    probabilities = [
        row[3]
        for row in rows_of(
            predict_repeat_probability(make_history_df(spark, rows), DAY_1, 60)
        )
    ]
    assert probabilities == pytest.approx([0.25] * 4, abs=0.01)


def test_recommendations_exclude_purchased_products_and_beat_popularity_baseline(
    spark, data_dir, sample_rows
):
    train_purchases = defaultdict(set)
    holdout_purchases = defaultdict(set)
    for row in sample_rows:
        if row["customer_id"] is not None and row["product_id"] is not None:
            split = (
                train_purchases
                if row["transaction_date"] < CUSTOMER_CUT_OFF
                else holdout_purchases
            )
            split[row["customer_id"]].add(row["product_id"])
    popular_products = sort_by_frequency(
        Counter(product for owned in train_purchases.values() for product in owned)
    )
    baseline_hits = sum(
        len(
            holdout_purchases[customer].intersection(
                [item for item in popular_products if item not in owned][:10]
            )
        )
        for customer, owned in train_purchases.items()
    )

    results = rows_of(predictions.recommend_products(spark, data_dir))
    expected_ranks = [
        (customer, rank) for customer in train_purchases for rank in range(1, 11)
    ]
    assert sorted(row[:2] for row in results) == sorted(expected_ranks)
    assert len({(customer, product) for customer, _, product, _ in results}) == len(
        results
    )
    for customer, _, product, hit in results:
        assert product in popular_products and product not in train_purchases[customer]
        assert hit == (product in holdout_purchases[customer])
    assert sum(hit for *_, hit in results) > baseline_hits


def test_recommends_remaining_products_when_customer_owns_most_of_catalog(spark):
    products_by_customer = {
        "trade": "abcdef",
        "most": "abcdf",
        "few": "b",
        "": "ab",
        None: "z",
    }
    rows = [
        make_purchase(
            customer_id=customer,
            product_id=product,
            transaction_date=time_at(days=-1 - i),
        )
        for customer, products in products_by_customer.items()
        for i, product in enumerate(products)
    ]
    rows += [make_purchase(customer_id="few", product_id=product) for product in "ceey"]
    assert_rows_equal(
        recommend.backtest(make_history_df(spark, rows), START, count=2),
        [
            ("most", 1, "e", False),
            *[("few", 1, "a", False), ("few", 2, "c", True)],
            *[("", 1, "c", False), ("", 2, "d", False)],
        ],
    )


def test_recommendations_consider_all_sixty_tied_co_purchased_products(spark):
    def make_sale(customer: str, product: str, **time_offset: float) -> dict:
        return make_purchase(
            customer_id=customer,
            product_id=product,
            transaction_date=time_at(**time_offset),
        )

    rows = [make_sale(f"c{n}", "hub", minutes=-2) for n in range(60)]
    rows += [make_sale(f"c{n}", f"spoke{n:02}", minutes=-1) for n in range(60)]
    rows += [make_sale(f"d{n}", f"other{n // 2}", days=-1) for n in range(200)]
    rows += [make_sale("collector", f"spoke{n:02}", days=-2 - n) for n in range(57)]
    rows += [make_sale("collector", "hub", days=-1)]
    result_df = recommend.recommend_products(make_history_df(spark, rows), 3).filter(
        "customer_id = 'collector'"
    )
    assert_rows_equal(
        result_df.select("product_id"), [("spoke57",), ("spoke58",), ("spoke59",)]
    )


def test_single_customer_candidates_are_ranked_across_bounded_partitions(
    spark, monkeypatch
):
    purchases = [("collector", n) for n in range(0, 120, 2)]
    purchases += [(f"c{n // 3}", n) for n in range(120)]
    rows = [
        make_purchase(
            f"t{n}",
            customer_id=customer,
            product_id=f"p{item}",
            transaction_date=time_at(minutes=n),
        )
        for n, (customer, item) in enumerate(purchases)
    ]
    expected = rows_of(recommend.recommend_products(make_history_df(spark, rows), 3))
    candidates = []
    original_top_per_group = recommend.top_per_group

    def spy_top_per_group(scores_df, *args):
        candidates.extend(
            rows_of(scores_df.select("customer_id", spark_partition_id()))
        )
        return original_top_per_group(scores_df, *args)

    monkeypatch.setattr(recommend, "top_per_group", spy_top_per_group)
    monkeypatch.setattr(recommend, "_SLICE_DEPTH", 7)
    monkeypatch.setattr(session, "_TASK_ROWS", 100)
    assert_rows_equal(
        recommend.recommend_products(make_history_df(spark, rows), 3), expected
    )
    assert (
        max(Counter(partition for _, partition in candidates).values())
        < len(candidates) / 4
    )
    assert (
        len(
            {partition for customer, partition in candidates if customer == "collector"}
        )
        > 4
    )


def test_segments_are_compact_and_assign_customers_to_nearest_centroid(spark, data_dir):
    results = np.array(
        [row[1:] for row in rows_of(predictions.customer_segments(spark, data_dir))]
    )
    log_features = np.log1p(results[:, :3])
    labels = results[:, 3].astype(int)
    points = (log_features - log_features.mean(axis=0)) / log_features.std(axis=0)
    assert set(labels) == set(range(5))
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(5)])
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert np.mean(squared_distances.argmin(axis=1) == labels) >= 0.95
    assert ((points - centroids[labels]) ** 2).sum() <= (points**2).sum() / 2


@pytest.mark.parametrize("kinds", [0, 1, 2])
def test_segmentation_handles_fewer_distinct_profiles_than_segments(spark, kinds):
    rows = [
        make_purchase(customer_id=f"c{i}", total_amount=0.1 + i % kinds)
        for i in range(7 * kinds)
    ]
    rows += [
        make_purchase(total_amount=amount)
        for amount in (None, math.nan, math.inf, 0.0, -1.0)
    ]
    results = rows_of(segment_customers(make_history_df(spark, rows), count=5))
    assert [row[1:3] for row in results] == [(0, 1)] * 7 * kinds
    assert (
        len({row[3:] for row in results}) == len({row[4] for row in results}) == kinds
    )


def test_injected_anomalies_score_highest_with_expected_reasons(spark):
    normal_rows = [
        make_purchase(
            f"t{day}", transaction_date=time_at(days=-day), total_amount=10.0 + day % 3
        )
        for day in range(200)
    ]
    anomalous_rows = [
        make_purchase("amount", total_amount=9000.0),
        make_purchase("price", product_price=500.0),
        make_purchase("hour", transaction_date=time_at(hours=15)),
        make_purchase("payment", payment_method="voucher"),
    ]
    unscorable_rows = [
        dict.fromkeys(make_purchase()) | {"transaction_id": "empty"},
        make_purchase("first", customer_id="new", product_id="new", total_amount=1e6),
        make_purchase("not a number", total_amount=math.nan, product_price=math.inf),
    ]
    scored_df = anomalies.score_transactions(
        make_history_df(spark, normal_rows + anomalous_rows + unscorable_rows)
    )
    ranked = scored_df.orderBy(desc("score")).collect()
    assert len(ranked) == 207
    assert all(row.main_reason == row.transaction_id for row in ranked[:4])
    assert {row.transaction_id for row in ranked if row.needs_review} == {
        "amount",
        "price",
    }
    scores = {row.transaction_id: row.score for row in ranked}
    assert [scores[row["transaction_id"]] for row in unscorable_rows] == [0, 0, 0]


def test_confirmed_fraud_scores_higher_than_confirmed_legitimate_purchases(
    spark, data_dir
):
    query = "SELECT transaction_id, is_fraud FROM fraud_reviews"
    fraud_labels = dict(rows_of(query_tables(data_dir, query)))
    scores_by_label = defaultdict(list)
    for row in predictions.unusual_transactions(spark, data_dir).collect():
        scores_by_label[fraud_labels.get(row.transaction_id)].append(row.score)
    assert np.greater.outer(scores_by_label[True], scores_by_label[False]).mean() > 0.6

"""Tests for reports and audits on small inputs with ties, edge cases and hand-computed results."""

import datetime as dt
import math

import pyarrow.parquet as pq
import pytest

from tests.build import (
    DAY_1,
    DAY_2,
    START,
    make_arrow_table,
    time_at,
    make_df,
    make_message,
    make_payload,
    make_purchase,
)
from tests.build import make_messages_df as messages_of
from tests.compare import assert_rows_equal
from tillstream.analytics.consumers import join_replayed_messages
from tillstream.plans.catalog import JOBS
from tillstream.schemas import LONG, MESSAGE, TRANSACTION, build_schema
from tillstream.sources import tables

SCHEMAS = {
    "txn_history": TRANSACTION,
    "txn_messages": MESSAGE,
    "index_documents": tables.INDEX_DOCUMENTS,
    "delivery_reports": tables.DELIVERY_REPORTS,
    "offset_commits": tables.OFFSET_COMMITS,
    "stored_category_totals": tables.CATEGORY_TOTALS,
    "stored_day_totals": tables.DAY_TOTALS,
    "stored_month_totals": tables.MONTH_TOTALS,
}


@pytest.fixture
def run(spark, tmp_path):
    """Return a helper that writes lists of rows as input tables and runs a catalog job on them."""

    def run_job(job_name, **rows_by_table):
        for table, rows in rows_by_table.items():
            pq.write_table(
                make_arrow_table(rows, SCHEMAS[table]), tmp_path / f"{table}.parquet"
            )
        return JOBS[job_name](spark, str(tmp_path))

    return run_job


def stored(columns, *rows):
    """Build default purchases with IDs t0, t1, etc., overriding the given columns."""
    return [
        make_purchase(f"t{n}") | dict(zip(columns.split(), row))
        for n, row in enumerate(rows)
    ]


def make_purchase_messages(columns, *rows):
    """Build purchase messages at offsets 0, 1, etc., overriding the given columns."""
    return [
        make_message(n, make_payload(**row))
        for n, row in enumerate(stored(columns, *rows))
    ]


def day(offset):
    return DAY_1 + dt.timedelta(days=offset)


def test_superseded_amount_keeps_precision_with_large_correction(run):
    rows = make_purchase_messages(
        "transaction_id total_amount", ("a", 10.25), ("a", 1e18), (None, 0), (None, 0)
    )
    assert_rows_equal(
        run("duplicate_overcount", txn_messages=rows),
        [(DAY_1, 4, 1e18, 1, 10.25, 1e18)],
    )


def test_rewind_sums_and_decodes_only_replayed_messages(spark, run):
    rows = make_purchase_messages("total_amount", (7,), (10.25,), (20.5,), (1e18,))
    commits = [("g", "shop", 0, 3, START), ("g", "shop", 0, 1, time_at(hours=1))]
    result = run("commit_rewinds", txn_messages=rows, offset_commits=commits)
    assert_rows_equal(result, [("g", 0, time_at(hours=1), 1, 3, 2, 30.75)])

    rewind_schema = build_schema(
        msg_partition=LONG, committed_offset=LONG, previous_offset=LONG
    )
    replayed = join_replayed_messages(
        messages_of(spark, [None] * 9), make_df(spark, [(0, 1, 3)], rewind_schema)
    )
    assert_rows_equal(replayed.select("msg_offset"), [(1,), (2,)])


def test_histogram_buckets_start_at_multiples_of_fifty(run):
    rows = stored(
        "total_amount", (-10.0,), (49.99,), (50.0,), (50.0,), (math.nan,), (None,)
    )
    expected = [("EUR", -50.0, 1, 0.25), ("EUR", 0.0, 1, 0.5), ("EUR", 50.0, 2, 1.0)]
    assert_rows_equal(run("amount_histogram", txn_history=rows), expected)


def test_lateness_bands_have_exclusive_upper_bounds(run):
    delays = [-1, 0, 60, 3600 * 168]
    rows = make_purchase_messages(
        "transaction_date",
        *((time_at(seconds=n - delay),) for n, delay in enumerate(delays)),
    )
    bands = ("early", "minute", "hour", "later")
    expected = [(DAY_1, band, 1, 10.0, 0.25) for band in bands]
    assert_rows_equal(run("arrival_lateness", txn_messages=rows), expected)


def test_brand_share_breaks_rounded_ties_by_name_and_groups_remaining_brands(run):
    rows = stored(
        "product_brand total_amount",
        *zip("abcdef", [10] * 5 + [10.004]),
        (None, 39.996),
    )
    top_brands = [
        ("kitchen", rank, brand, 10.0, 0.1) for rank, brand in enumerate("abcde", 1)
    ]
    assert_rows_equal(
        run("brand_share", txn_history=rows),
        [*top_brands, ("kitchen", 6, None, 50.0, 0.5)],
    )


def test_incorrectly_keyed_totals_and_changelog_follow_arrival_order(run):
    dates = time_at(days=1), START, time_at(hours=1), START
    rows = make_purchase_messages(
        "transaction_date total_amount", *zip(dates, (1, 2, 4, 8))
    )
    assert_rows_equal(
        run("category_total_as_written", txn_messages=rows), [("kitchen", DAY_2, 15.0)]
    )
    assert_rows_equal(
        run("day_total_as_written"), [(DAY_1, 10.0, 14.0), (DAY_2, 1.0, 1.0)]
    )
    running_totals = [(1.0, 1.0), (3.0, 2.0), (7.0, 4.0), (15.0, 10.0)]
    expected = [
        (0, n, "kitchen", total, total, timestamp_total)
        for n, (total, timestamp_total) in enumerate(running_totals)
    ]
    assert_rows_equal(run("running_total_changelog"), expected)


def test_compaction_keeps_latest_message_per_key_unless_tombstone(run):
    records = [
        (b"a", "x"),
        (b"a", ""),
        (b"b", "x"),
        (b"b", None),
        (None, None),
        (None, "xy"),
    ]
    rows = [
        make_message(n, value, msg_key=key) for n, (key, value) in enumerate(records)
    ]
    rows.append(make_message(0, "é", msg_key=b"b", msg_partition=1))
    result = run("compact_topic_archive", txn_messages=rows).drop("msg_time")
    assert_rows_equal(result, [(0, 1, 0), (0, 4, None), (0, 5, 2), (1, 0, 2)])


def test_lag_excludes_missing_offsets_and_gaps_are_reported(run):
    rows = [
        make_message(3, None),
        make_message(4, "{"),
        make_message(9, ""),
        make_message(0, "", msg_partition=1),
    ]
    commit_log = [(10, 0), (3, 1), (4, 1)]
    commits = [
        ("g", "shop", 0, offset, time_at(hours=hour)) for offset, hour in commit_log
    ]
    assert_rows_equal(
        run("consumer_lag", txn_messages=rows, offset_commits=commits),
        [("g", 0, 4, 10, 2, time_at(seconds=4)), ("g", 1, None, 1, 1, START)],
    )
    assert_rows_equal(
        run("offset_gaps"), [(0, 5, 8, 4, time_at(seconds=4), time_at(seconds=9))]
    )


def test_computes_cohort_retention_and_rfm_scores(run):
    purchases = [
        ("a", START),
        ("b", START),
        ("c", START),
        ("c", time_at(days=61)),
        (None, START),
    ]
    rows = stored("customer_id transaction_date", *purchases)
    assert_rows_equal(
        run("customer_cohort_retention", txn_history=rows),
        [(DAY_1, 0, 3, 3, 1.0, 30.0), (DAY_1, 2, 1, 3, 1 / 3, 10.0)],
    )
    tied_customers = [(customer, DAY_1, 1, 10.0, 1, 1, 1) for customer in "ab"]
    assert_rows_equal(
        run("customer_value_scores"),
        [*tied_customers, ("c", day(61), 2, 20.0, 4, 4, 4)],
    )


def test_daily_trend_fills_missing_days_and_resets_month_to_date_total(run):
    rows = stored(
        "transaction_date total_amount",
        (time_at(days=-1), 6),
        (time_at(days=1), 3),
        (None, 9),
    )
    assert_rows_equal(
        run("daily_sales_trend", txn_history=rows),
        [
            (day(-1), 1, 6.0, 6.0, 6.0),
            (DAY_1, 0, 0.0, 3.0, 0.0),
            (DAY_2, 1, 3.0, 3.0, 3.0),
        ],
    )


def test_delivery_reports_are_deduplicated_and_reconciled_with_topic(run):
    rows = [make_message(1, "", msg_key=b"a"), make_message(3, "")]
    deliveries = [("a", 1), ("b", 1), ("a", 2), ("a", 2), (None, 3), ("a", 4)]
    reports = [(key, "shop", 0, offset, None, START) for key, offset in deliveries]
    reports.append(("a", "shop", None, None, "", START))
    assert_rows_equal(
        run("delivery_audit", txn_messages=rows, delivery_reports=reports).drop(
            "first_reported"
        ),
        [(0, 1, "b", "other_key"), (0, 2, "a", "lost"), (0, 4, "a", "out_of_range")],
    )
    assert_rows_equal(
        run("delivery_report_summary"),
        [(DAY_1, 0, None, True, 5, 2, START), (DAY_1, None, "", False, 1, 1, START)],
    )


def test_text_profile_normalizes_only_case_and_surrounding_spaces(run):
    brands = ["É", "é ", "é\t", "  ", None]
    rows = stored("product_brand currency", *((brand, None) for brand in brands))
    result = run("history_text_profile", txn_history=rows)
    assert_rows_equal(
        result.filter("column_name IN ('product_brand', 'currency')"),
        [
            ("product_brand", 1, 1, 4, 3, 2, "  ", 1),
            ("currency", 5, 0, 0, 0, None, None, None),
        ],
    )


def test_merge_actions_match_change_feed_and_restated_totals(run):
    history = stored("total_amount", (10,), (10,), (None,))
    changes = [("t0", START), ("t1", time_at(days=1)), ("new", START)]
    rows = make_purchase_messages("transaction_id transaction_date", *changes)
    merged = run("merge_messages_into_history", txn_history=history, txn_messages=rows)
    assert_rows_equal(
        merged.select("transaction_id", "action"),
        [("t0", "unchanged"), ("t1", "updated"), ("t2", "kept"), ("new", "inserted")],
    )
    assert_rows_equal(
        run("transaction_change_feed").drop("msg_partition", "msg_offset"),
        [
            ("t1", "update", "transaction_date", 10.0, 10.0),
            ("new", "insert", None, None, 10.0),
        ],
    )
    assert_rows_equal(
        run("restate_totals_after_merge"),
        [(DAY_1, "kitchen", 2, 20.0, 20.0), (DAY_2, "kitchen", 1, None, 10.0)],
    )


def test_duplicates_create_no_new_version_and_as_of_cutoff_is_exclusive(run):
    rows = make_purchase_messages(
        "transaction_id total_amount", ("t0", 1), ("t0", 1), ("t0", 2)
    )
    rows[2]["msg_time"] = cutoff = dt.datetime(2025, 1, 1, tzinfo=dt.UTC)
    assert_rows_equal(
        run("transaction_version_history", txn_messages=rows).drop("product_category"),
        [("t0", 1, START, cutoff, 2, 1.0), ("t0", 2, cutoff, None, 1, 2.0)],
    )
    snapshot = run("transactions_as_of", txn_history=stored("total_amount", (5,), (6,)))
    assert_rows_equal(
        snapshot.select("total_amount", "valid_from"),
        [(1.0, time_at(seconds=1)), (6.0, None)],
    )


def test_key_audit_flags_key_mismatches_and_ids_in_multiple_partitions(run):
    records = [
        ("a", b"a", 0),
        ("b", b"B", 0),
        ("b", None, 0),
        ("c", b"c", 0),
        ("c", b"c", 1),
    ]
    rows = [
        make_message(
            n, make_payload(transaction_id), msg_key=key, msg_partition=partition
        )
        for n, (transaction_id, key, partition) in enumerate(records)
    ]
    assert_rows_equal(
        run("message_key_audit", txn_messages=rows),
        [("b", 2, 1, 1, 1), ("c", 2, 0, 0, 2)],
    )


def test_growth_is_null_when_baseline_month_is_missing_or_negative(run):
    sales = (
        (time_at(days=-366), 5),
        (time_at(days=-61), 4),
        (time_at(days=-31), -2),
        (START, 10),
    )
    rows = stored("transaction_date total_amount", *sales)
    result = run("monthly_category_growth", txn_history=rows)
    assert_rows_equal(
        result.select("month", "month_ratio", "year_ratio"),
        [(11, None, None), (9, None, None), (10, -0.5, None), (11, None, 2.0)],
    )


def test_schema_drift_and_strict_decode_check_top_level_fields(run):
    payloads = [
        "null",
        '{"currency": 1, "currency": "1"}',
        '{"Currency": {"currency": 1}}',
        "{}",
    ]
    rows = [make_message(n, payload) for n, payload in enumerate(payloads)]
    drift = run("payload_schema_drift", txn_messages=rows).filter(
        "lower(field_name) = 'currency'"
    )
    assert_rows_equal(
        drift.select("json_type", "known", "messages"),
        [("string", True, 1), ("absent", True, 2), ("object", False, 1)],
    )
    assert_rows_equal(run("strict_decode_gate"), [(0, 2, 1, 2, 1)])


def test_product_families_require_co_purchases_within_thirty_minutes_by_three_customers(
    run,
):
    purchase_times = [("b", 0), ("a", 30), ("c", 61)]
    purchases = [
        (customer, product, time_at(minutes=minute))
        for customer in "xyz"
        for product, minute in purchase_times
    ]
    rows = stored("customer_id product_id transaction_date", *purchases)
    expected = [("a", "a", 2), ("b", "a", 2), ("c", "c", 1)]
    assert_rows_equal(run("product_families", txn_history=rows), expected)


def test_product_pairs_require_same_day_co_purchases_by_three_customers(run):
    # Heavy buyer x's purchase days are 64 apart, so they map to the same bit of different words.
    baskets = [
        ("x", 0, "abde"),
        ("x", 64, "c"),
        ("y", -30_000, "abcf"),
        ("z", 0, "abc"),
    ]
    purchases = [
        (customer, product, time_at(days=n))
        for customer, n, products in baskets
        for product in products
    ]
    rows = stored(
        "customer_id product_id transaction_date", *purchases, ("w", "a", START)
    )
    assert_rows_equal(
        run("products_bought_together", txn_history=rows), [("a", "b", 3, 0.75, 1.0)]
    )


def test_reverting_to_earlier_price_starts_new_period(run):
    prices = [(0, 5), (0, 6), (3, 5), (4, 6), (5, 5), (6, 0)]
    rows = stored(
        "transaction_date product_price",
        *((time_at(days=n), price) for n, price in prices),
    )
    assert_rows_equal(
        run("product_price_periods", txn_history=rows).drop("product_id", "currency"),
        [
            (DAY_1, day(3), 2, 5.0, None),
            (day(4), day(4), 1, 6.0, 5.0),
            (day(5), day(5), 1, 5.0, 6.0),
        ],
    )


def test_stale_totals_are_reported_and_rebuild_overwrites_instead_of_accumulating(run):
    findings = run(
        "stored_totals_consistency",
        stored_category_totals=[(DAY_1, "toys", 1.004), (day(2), "toys", 3.0)],
        stored_day_totals=[(DAY_1, 1.0), (DAY_2, None)],
        stored_month_totals=[(2024, 11, 1.006)],
    )
    assert_rows_equal(
        findings.drop("level"),
        [
            ("2024-11-02", "no_detail", 0.0, None),
            ("2024-11-03", "no_total", None, 3.0),
            ("2024-11", "differs", 1.006, 1.0),
        ],
    )
    rebuilt = run("rebuild_stored_totals", txn_history=[make_purchase()])
    assert_rows_equal(
        rebuilt.filter("row_key NOT LIKE '%toys'").drop("target"),
        [
            ("2024-11-01|kitchen", 10.0, "inserted"),
            ("2024-11-01", 10.0, "replaced"),
            ("2024-11-02", None, "kept"),
            ("2024-11", 10.0, "replaced"),
        ],
    )


def test_null_currency_group_is_distinct_from_rollup(run):
    rows = stored("currency total_amount", ("EUR", 10), ("EUR", -4), (None, None))
    cube = run("sales_dashboard_cube", txn_history=rows).filter("rolled_up IN (13, 15)")
    assert_rows_equal(
        cube.drop("period", "category", "payment_method"),
        [
            (13, "EUR", 2, 1, 6.0, 3.0),
            (13, None, 1, 1, 0.0, 0.0),
            (15, None, 3, 1, 6.0, 2.0),
        ],
    )
    assert_rows_equal(
        run("sales_per_month_by_currency"),
        [(2024, 11, "EUR", 2, 10.0, -4.0, 6.0), (2024, 11, None, 1, 0.0, 0.0, 0.0)],
    )
    levels = run("sales_totals_all_levels").select(
        "level", "total_sales", "transactions"
    )
    assert_rows_equal(
        levels, [(level, 6.0, 3) for level in ("category", "day", "month")]
    )


def test_local_midnight_is_assigned_to_new_day(run):
    summer_midnight_in_london = dt.datetime(2024, 7, 1, 23, tzinfo=dt.UTC)
    rows = stored("transaction_date", (summer_midnight_in_london,))
    assert_rows_equal(
        run("sales_per_day_by_zone", txn_history=rows).selectExpr(
            "time_zone", "day(local_date)"
        ),
        [
            ("UTC", 1),
            ("Europe/London", 2),
            ("America/New_York", 1),
            ("Asia/Kolkata", 2),
        ],
    )


def test_flags_spike_at_three_times_baseline_and_drop_at_one_third(run):
    weekly_counts = [3] * 7 + [9, 1, 8]
    dates = [
        (time_at(weeks=week),)
        for week, count in enumerate(weekly_counts)
        for _ in range(count)
    ]
    assert_rows_equal(
        run("sales_spike_days", txn_history=stored("transaction_date", *dates)),
        [("kitchen", day(49), 9, 3, "spike"), ("kitchen", day(56), 1, 3, "drop")],
    )


def test_flags_double_charge_within_one_minute_of_previous_transaction(run):
    dates = [time_at(seconds=second) for second in (0, 0, 60, 120.001)]
    rows = stored("transaction_date currency", *((date, None) for date in dates))
    result = run("suspected_double_charges", txn_history=rows)
    assert_rows_equal(
        result, [("t1", "t0", "c1", 10.0, 0), ("t2", "t1", "c1", 10.0, 60_000)]
    )


def test_products_are_ranked_by_sales_rounded_to_cents(run):
    rows = stored(
        "product_id total_amount", ("b", 1.004), ("a", 1.0), ("c", 1.005), (None, 9)
    )
    result = run("top_products_per_category", txn_history=rows)
    assert_rows_equal(
        result.select("rank", "product_id", "total_sales"),
        [(1, "c", 1.01), (2, "a", 1.0), (3, "b", 1.0)],
    )


def test_total_amount_audit_allows_half_cent_tolerance(run):
    rows = stored("total_amount", (10.004,), (10.006,), (9.0,), (None,))
    assert_rows_equal(
        run("total_amount_audit", txn_history=rows),
        [
            ("t1", "over", 10.006, 10.0),
            ("t2", "under", 9.0, 10.0),
            ("t3", "incomplete", None, 10.0),
        ],
    )


def test_filtered_search_date_range_includes_start_and_excludes_end(run):
    def make_document(month, **overrides):
        month_start = dt.datetime(2024, month, 1, tzinfo=dt.UTC)
        return make_payload(
            **{"total_amount": 100, "transaction_date": month_start, **overrides}
        )

    index = {
        "b": make_document(9),
        "a": make_document(9),
        "c": make_document(10),
        "d": make_document(9, currency=None),
    }
    hits = run("search_filtered", index_documents=[*index.items(), ("B", "{")])
    assert_rows_equal(hits.select("doc_id", "position"), [("a", 1), ("b", 2)])
    facet = run("search_facets").filter("field_name = 'currency'")
    assert_rows_equal(facet, [("currency", "EUR", 1, 3, 0, 1)])
    preview = run("search_preview").drop("doc_source")
    assert_rows_equal(
        preview, [(position, doc_id, 5) for position, doc_id in enumerate("Babcd", 1)]
    )


def test_heatmap_includes_every_hour_of_week(run):
    rows = stored(
        "transaction_date customer_id",
        (START, None),
        (time_at(hours=60), "a"),
        (None, "a"),
    )
    result = run("weekday_hour_heatmap", txn_history=rows)
    assert result.count() == 168
    assert_rows_equal(
        result.filter("transactions > 0"), [(5, 12, 1, 0, 10.0), (1, 0, 1, 1, 10.0)]
    )


def test_repair_imputes_from_message_key_arrival_time_and_most_frequent_category(run):
    missing_fields = {
        "transaction_id": None,
        "transaction_date": None,
        "product_category": None,
    }
    rows = [
        make_message(
            0,
            make_payload(**missing_fields),
            msg_key=b"k",
            msg_time=time_at(microseconds=999),
        ),
        make_message(
            1, make_payload(**missing_fields, product_id="unknown"), msg_key=b"\xff"
        ),
    ]
    history = stored("product_category", ("b",), ("a",), (None,), (None,))
    assert_rows_equal(
        run("repair_rejected_messages", txn_messages=rows, txn_history=history),
        [(0, 0, "k", START, "a", True), (0, 1, None, time_at(seconds=1), None, False)],
    )

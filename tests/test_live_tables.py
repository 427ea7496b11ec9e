"""Test the additional streaming jobs across micro-batches, failures and restarts."""

from dataclasses import replace
from pathlib import Path

import pytest

from tests.build import (
    DAY_1,
    DAY_2,
    START,
    time_at,
    make_df,
    make_history_df,
    make_message,
    make_payload,
    make_purchase,
)
from tests.compare import assert_rows_equal, get_physical_plan, rows_of
from tillstream.analytics.prices import compute_median_prices
from tillstream.analytics.topic_log import find_offset_gaps
from tillstream.sinks.parquet_table import ParquetTable
from tillstream.sources import tables
from tillstream.sources.topic import FolderTopic
from tillstream.streaming import alerts, archive, feed, sales, takeover
from tillstream.streaming.monitoring import topic_health
from tillstream.streaming.net_sales import net_sales
from tillstream.streaming.recovery import run_until_injected_failure
from tillstream.streaming.sessions import customer_sessions


@pytest.fixture
def rows_read(monkeypatch, folder):
    """Return a function that runs a live table and counts the stored rows read per batch."""

    def run(live_table):
        counts = []
        original_read = ParquetTable.read_versioned

        def read_and_count(table, matching=None):
            df = original_read(table, matching)
            counts[-1] += df.count()
            return df

        def write_batch(batch_df, batch_id):
            counts.append(0)
            live_table.flow.write(batch_df, batch_id)

        with monkeypatch.context() as patch:
            patch.setattr(ParquetTable, "read_versioned", read_and_count)
            replace(live_table.flow, write=write_batch).run(folder)
        return counts

    return run


@pytest.mark.parametrize("define", [customer_sessions, net_sales])
def test_rows_read_per_batch_stay_constant_for_continuously_active_customer(
    inbox, folder, rows_read, define
):
    for batch_id in range(5):
        minutes = range(100 * batch_id, 100 * batch_id + 100)
        inbox.add(
            *(
                make_payload(f"t{n}", transaction_date=time_at(minutes=n))
                for n in minutes
            )
        )
    live_table = define(inbox.stream(), folder)
    assert rows_read(live_table) == [0, 1, 1, 1, 1]
    assert_rows_equal(live_table.table.read().select("transactions"), [(500,)])


def test_top_products_rescans_day_only_when_top_product_sales_decrease(
    inbox, folder, monkeypatch
):
    rescanned_day_counts = []
    original_among_days_of = sales.among_days_of

    def spy_among_days_of(days_df, column):
        rescanned_day_counts.append(days_df.count())
        return original_among_days_of(days_df, column)

    monkeypatch.setattr(sales, "among_days_of", spy_among_days_of)
    for quantities in ({"a": 9, "b": 4, "c": 3}, {"c": 2}, {"a": -1}, {"c": -2}):
        inbox.add(
            *(
                make_payload(product_id=product, product_quantity=n)
                for product, n in quantities.items()
            )
        )
    result_df = sales.top_products(inbox.stream(), folder, count=2).run(folder)
    assert rescanned_day_counts == [0, 0, 0, 1]
    assert_rows_equal(result_df, [(DAY_1, 1, "a", 8), (DAY_1, 2, "b", 4)])


def test_median_prices_are_read_once_per_run(spark, inbox, folder):
    history = [
        make_purchase(product_id=product, product_price=1.0) for product in "aaaabbb"
    ]
    for _ in range(2):
        inbox.add(*(make_payload(product_id=product) for product in "abc"))
    median_prices_df = compute_median_prices(make_history_df(spark, history))
    live_table = alerts.build_price_alerts(
        inbox.stream(), median_prices_df, folder, best_sellers=1
    )

    def write_batch(batch_df, batch_id):
        # Deliberately corrupt the files so that reading them again would fail.
        for file in Path(folder).glob("usual_prices/*/part-*"):
            file.write_bytes(b"")
        live_table.flow.write(batch_df, batch_id)

    replace(live_table.flow, write=write_batch).run(folder)
    assert_rows_equal(
        live_table.table.read().select("product_id"), [("a",), ("b",)] * 2
    )


def test_feed_looks_up_end_offsets_once_and_leaves_no_offset_gaps(
    spark, inbox, folder, monkeypatch
):
    feed_topic = FolderTopic(spark, f"{folder}/feed")
    calls = []
    original_end_offsets = FolderTopic._end_offsets
    monkeypatch.setattr(
        FolderTopic,
        "_end_offsets",
        lambda topic: calls.append(topic) or original_end_offsets(topic),
    )
    for _ in range(3):
        inbox.add(make_payload())
    feed.build_totals_feed(inbox.stream(), feed_topic).run(folder)
    assert (len(calls), feed_topic.read().count()) == (1, 9)
    assert_rows_equal(find_offset_gaps(feed_topic.read()), [])


def test_retracting_huge_amounts_leaves_at_most_rounding_error(inbox, folder):
    inbox.add(
        make_payload("t1", total_amount=9e17), make_payload("t2", total_amount=0.01)
    )
    inbox.add(
        *(
            make_payload(f"{n}", total_amount=n, product_category="huge")
            for n in (1e30, 1.1e18)
        )
    )
    inbox.add(
        make_payload("t1", total_amount=0), make_payload("1e+30", product_category=None)
    )
    totals = {
        row[1]: row[3] for row in rows_of(net_sales(inbox.stream(), folder).run(folder))
    }
    assert totals == {"kitchen": 0.01, "huge": pytest.approx(1.1e18, abs=1e30 * 2**-52)}


def test_correction_retracts_previous_amount_and_removes_empty_group(inbox, folder):
    inbox.add(
        make_payload("t1", product_category="toys"),
        make_payload("t2", total_amount=1e300),
    )
    inbox.add(
        make_payload("t1", total_amount=0.1), make_payload("t2", total_amount=0.025)
    )
    result_df = net_sales(inbox.stream(), folder).run(folder)
    assert_rows_equal(
        result_df.select("category", "transactions", "total_sales"),
        [("kitchen", 2, 0.13)],
    )


def test_net_sales_plan_has_no_stateful_pandas_udf(inbox, folder):
    inbox.add(make_payload())
    assert "InPandasWithState" not in get_physical_plan(
        net_sales(inbox.stream(), folder).flow.rows
    )


def test_repeated_corrections_apply_exactly_once_after_mid_batch_failure(
    inbox, folder, monkeypatch
):
    for amounts in ([1, 2], [4], [8, 16], [16], [2]):
        inbox.add(
            *(make_payload(total_amount=n, product_category=f"of {n}") for n in amounts)
        )
    inbox.add(
        make_message(99, make_payload(total_amount=64), msg_time=time_at(days=-9))
    )
    original_upsert = ParquetTable.upsert
    written_batch_ids = []

    def upsert_with_injected_failure(table, rows, **options):
        original_upsert(table, rows, **options)
        written_batch_ids.append(options.get("batch_id"))
        if written_batch_ids[-1] == 2:
            raise InterruptedError

    monkeypatch.setattr(ParquetTable, "upsert", upsert_with_injected_failure)
    with pytest.raises(InterruptedError):
        net_sales(inbox.stream(), folder).run(folder)
    assert_rows_equal(
        net_sales(inbox.stream(), folder).run(folder), [(DAY_1, "of 2", 1, 2.0)]
    )
    assert [batch_id for batch_id in written_batch_ids if batch_id is not None] == list(
        range(6)
    )


def test_late_purchase_merges_two_sessions_across_midnight(inbox, folder):
    start, middle, end = (
        time_at(hours=12, minutes=minutes) for minutes in (-40, -10, 20)
    )
    inbox.add(
        make_payload("t1", transaction_date=start),
        make_payload("t1", transaction_date=end),
    )
    inbox.add(make_payload("t2", transaction_date=middle))
    assert_rows_equal(
        customer_sessions(inbox.stream(), folder).run(folder), [("c1", start, end, 2)]
    )


def test_refund_promotes_product_absent_from_batch_into_top_products(inbox, folder):
    quantities = {"a": 5, "b": 4, "c": 3}
    inbox.add(
        *(
            make_payload(product_id=product, product_quantity=n)
            for product, n in quantities.items()
        )
    )
    inbox.add(make_payload(product_id="a", product_quantity=-5))
    result_df = sales.top_products(inbox.stream(), folder, count=2).run(folder)
    assert_rows_equal(result_df, [(DAY_1, 1, "b", 4), (DAY_1, 2, "c", 3)])


def test_late_message_is_recorded_once_as_adjustment(spark, inbox, folder):
    on_time = time_at(hours=36, microseconds=-1)
    late = time_at(hours=36)
    inbox.add(
        make_message(0, make_payload(), msg_time=on_time),
        make_message(1, make_payload(), msg_time=late),
    )
    run_until_injected_failure(
        sales.closed_days(inbox.stream(), folder).flow, 1, folder
    )
    assert_rows_equal(
        sales.closed_days(inbox.stream(), folder).run(folder), [(DAY_1, 10.0, 10.0, 1)]
    )
    adjustments_df = ParquetTable(spark, folder, sales.ADJUSTMENTS).read()
    assert_rows_equal(adjustments_df, [(0, 1, late, "t1", DAY_1, "kitchen", 10.0)])


def test_takeover_records_reached_offsets(spark, inbox, folder):
    inbox.add(
        make_payload(),
        make_payload(),
        "{",
        make_message(7, make_payload(), msg_partition=1),
    )
    rewound_commits = [
        ("loader", "shop", 0, 3, START),
        ("loader", "shop", 0, 1, time_at(hours=1)),
    ]
    commits_df = make_df(spark, rewound_commits, tables.OFFSET_COMMITS)
    stored_totals_df = make_df(spark, [(DAY_1, 99.0), (DAY_2, None)], tables.DAY_TOTALS)
    resumed_stream = takeover.resume_from_commits(
        inbox.topic, commits_df, "loader", folder
    ).stream()
    daily_totals_df = takeover.overwrite_daily_totals(
        resumed_stream, stored_totals_df, "loader", folder
    ).run(folder)
    assert_rows_equal(daily_totals_df, [(DAY_1, 20.0, True), (DAY_2, None, False)])
    offsets_df = ParquetTable(spark, folder, takeover.OFFSETS_REACHED).read()
    assert_rows_equal(
        offsets_df.drop("committed_at"), [("loader", 0, 3), ("loader", 1, 8)]
    )


def test_feed_publishes_only_totals_changed_by_batch(spark, inbox, folder):
    feed_topic = FolderTopic(spark, f"{folder}/updates")
    inbox.add(make_payload(), make_payload(product_category=None), "{")
    inbox.add(
        make_payload(
            product_category="", total_amount=-4, transaction_date=time_at(days=1)
        )
    )
    run_until_injected_failure(
        feed.build_totals_feed(inbox.stream(), feed_topic), 1, folder
    )
    feed.build_totals_feed(inbox.stream(), feed_topic).run(folder)
    assert_rows_equal(
        feed.read_updates(feed_topic),
        [
            ("category", "2024-11-01|kitchen", 0, 10.0, 1),
            ("day", "2024-11-01", 0, 10.0, 1),
            ("month", "2024-11", 0, 10.0, 1),
            ("category", "2024-11-02|", 1, -4.0, 1),
            ("day", "2024-11-02", 1, -4.0, 1),
            ("month", "2024-11", 1, 6.0, 2),
        ],
    )


def test_archive_stores_each_message_once_after_lost_checkpoint_commit(
    spark, inbox, folder
):
    # The bytes are deliberately malformed.
    inbox.add(
        make_payload(),
        None,
        make_message(2, b"\xff", msg_key=b"\x00", msg_time=time_at(days=1)),
    )
    archive.archive_messages(inbox.stream(), folder)
    for commit_file in Path(folder).glob("checkpoints/archive/commits/*0*"):
        commit_file.unlink()
    inbox.add("")
    archive.archive_messages(inbox.stream(), folder)
    assert_rows_equal(
        archive.read_archive(spark, folder).drop("arrival_date"), inbox.topic.read()
    )
    assert_rows_equal(
        FolderTopic(spark, f"{folder}/archive").read(), inbox.topic.read()
    )
    partition_dirs = {path.name for path in Path(folder).glob("archive/arrival_date=*")}
    assert partition_dirs == {f"arrival_date={DAY_1}", f"arrival_date={DAY_2}"}

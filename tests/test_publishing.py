"""Test the publisher, FolderTopic and KafkaTopic against expected messages built in Python."""

import json
import math
from collections import Counter, defaultdict

from tests import odd_tables
from tests.build import START, time_at, make_df
from tests.compare import assert_rows_equal, rows_of
from tillstream.analytics.delivery import find_unconfirmed_deliveries
from tillstream.analytics.topic_log import find_offset_gaps
from tillstream.batch.publisher import PublishReport, publish
from tillstream.plans.publishing import (
    publish_transactions,
    publish_with_delivery_reports,
    republish_undelivered,
)
from tillstream.schemas import (
    BINARY,
    INT,
    LONG,
    MESSAGE,
    STRING,
    TIMESTAMP,
    json_name,
    build_schema,
)
from tillstream.sources.tables import OFFSET_COMMITS, OUTBOX, delivery_reports
from tillstream.sources.topic import FolderTopic, KafkaTopic, from_kafka, to_kafka
from tillstream.streaming.takeover import resume_from_commits

KEY_VALUE_SCHEMA = build_schema(msg_key=STRING, msg_value=STRING)


def can_be_sent(row: dict) -> bool:
    price = row["product_price"]
    return (
        price is not None
        and math.isfinite(price)
        and row["product_quantity"] is not None
    )


def stated_fields(row: dict) -> frozenset:
    """Return the expected (name, value) pairs in a purchase's JSON payload."""
    price = round(row["product_price"], 2)
    date = row["transaction_date"]
    payload = row | {
        "product_price": price,
        "total_amount": price * row["product_quantity"],
        "transaction_date": date and date.strftime("%Y-%m-%dT%H:%M:%S.%f+0000"),
    }
    return frozenset((json_name(name), value) for name, value in payload.items())


def test_each_valid_purchase_produces_one_keyed_message(spark, odd_data_dir):
    actual = Counter()
    for topic, key, value, *column_values in rows_of(
        publish_transactions(spark, odd_data_dir)
    ):
        payload = json.loads(value)
        assert (topic, key) == ("product_transactions", payload["transactionId"])
        assert column_values == [
            payload["productPrice"],
            payload["totalAmount"],
            payload["transactionDate"],
        ]
        actual[frozenset(payload.items())] += 1
    assert actual == Counter(
        map(stated_fields, filter(can_be_sent, odd_tables.make_outbox_rows()))
    )


def test_invalid_purchases_are_counted_and_quarantined(spark, folder):
    rows = odd_tables.make_outbox_rows()
    valid_count = sum(map(can_be_sent, rows))
    topic = FolderTopic(spark, f"{folder}/topic")
    report = publish(make_df(spark, rows, OUTBOX), topic, f"{folder}/unsent")
    assert report == PublishReport(
        delivered=valid_count, unsendable=len(rows) - valid_count
    )
    assert spark.read.parquet(f"{folder}/unsent").count() == report.unsendable > 0
    assert publish(
        make_df(spark, [], OUTBOX), topic, f"{folder}/unsent"
    ) == PublishReport(0, 0)


def test_republishes_only_ids_whose_attempts_all_failed(spark, odd_data_dir, folder):
    attempts_by_key = defaultdict(list)
    for key, *_, error, timestamp in set(odd_tables.reports()):
        attempts_by_key[key].append((START - timestamp, error))
    expected = Counter()
    for row in map(dict, {tuple(row.items()) for row in odd_tables.make_outbox_rows()}):
        attempts = (
            attempts_by_key[row["transaction_id"]] if row["transaction_id"] else []
        )
        if (
            attempts
            and all(error is not None for _, error in attempts)
            and can_be_sent(row)
        ):
            expected[
                row["transaction_id"],
                stated_fields(row),
                len(attempts),
                min(attempts)[1],
            ] += 1

    result_df = republish_undelivered(spark, odd_data_dir, folder)
    actual = Counter(
        (key, frozenset(json.loads(value).items()), failure_count, error)
        for key, value, _, failure_count, error in rows_of(result_df)
    )
    assert actual == expected
    assert (
        FolderTopic(spark, f"{folder}/product_transactions").read().count()
        == actual.total()
        > 0
    )


def test_folder_topic_partitions_by_key_and_preserves_order(spark, folder):
    topic = FolderTopic(spark, folder)
    for value in ("first", "second"):
        topic.publish(
            make_df(
                spark,
                [(key, value) for key in ("a", "b", None, None)],
                KEY_VALUE_SCHEMA,
            )
        )
    messages = topic.read().orderBy("msg_offset").collect()
    assert len({(row.msg_partition, row.msg_offset) for row in messages}) == 8
    same_key_messages = [row for row in messages if row.msg_key == b"a"]
    assert [row.msg_value for row in same_key_messages] == [b"first", b"second"]
    assert same_key_messages[0].msg_partition == same_key_messages[1].msg_partition


def test_partition_offsets_are_contiguous_from_zero_across_publishes(spark, folder):
    topic = FolderTopic(spark, folder)
    messages_df = spark.range(1500, numPartitions=5).selectExpr(
        "string(id) msg_key", "'v' msg_value"
    )
    topic.publish(messages_df)
    receipt = topic.publish(messages_df.limit(700), after=topic.publish(messages_df))
    offsets = defaultdict(list)
    for row in topic.read().orderBy("msg_offset").collect():
        offsets[row.msg_partition].append(row.msg_offset)
    assert offsets == {
        partition: list(range(receipt.ends[partition])) for partition in range(12)
    }
    assert (sum(receipt.ends.values()), receipt.placed().count()) == (3700, 700)


def test_each_purchase_gets_delivery_report_that_passes_audits(
    spark, odd_data_dir, folder
):
    def build_expected_report(row: dict) -> tuple:
        amount = dict(stated_fields(row))["totalAmount"] if can_be_sent(row) else None
        return row["transaction_id"], can_be_sent(row), amount

    reports = publish_with_delivery_reports(spark, odd_data_dir, folder).collect()
    expected = Counter(map(build_expected_report, odd_tables.make_outbox_rows()))
    assert (
        Counter((row.sent_key, row.delivered, row.total_amount) for row in reports)
        == expected
    )
    for row in reports:
        assert row.delivered == (row.msg_offset is not None) != bool(row.error_text)
    messages_df = FolderTopic(spark, f"{folder}/product_transactions").read()
    assert_rows_equal(
        find_unconfirmed_deliveries(delivery_reports(spark, folder), messages_df), []
    )
    assert_rows_equal(find_offset_gaps(messages_df), [])


def test_kafka_resumes_from_latest_commits_and_reads_uncommitted_partitions_from_earliest(
    spark, folder
):
    commits = [
        ("loader", "shop", 0, 90, START),
        ("loader", "shop", 0, 40, time_at(hours=1)),
    ]
    commits += [("loader", "shop", 2, 2**40, START), ("other", "shop", 1, 7, START)]
    topic = KafkaTopic(spark, "broker.example:9092", "shop", partitions=3)
    resumed_topic = resume_from_commits(
        topic, make_df(spark, commits, OFFSET_COMMITS), "loader", folder
    )
    offsets = json.loads(resumed_topic.source_options()["startingOffsets"])
    assert offsets == {"shop": {"0": 40, "1": -2, "2": 2**40}}


def test_kafka_starting_offsets_default_to_earliest_unless_overridden(spark):
    servers = {"kafka.bootstrap.servers": "broker.example:9092"}
    topic = KafkaTopic(spark, "broker.example:9092")
    assert topic.sink_options() == {**servers, "topic": "product_transactions"}
    assert topic.source_options() == {
        **servers,
        "subscribe": "product_transactions",
        "startingOffsets": "earliest",
    }
    topic_from_latest = KafkaTopic(
        spark, "broker.example:9092", options={"startingOffsets": "latest"}
    )
    assert topic_from_latest.source_options()["startingOffsets"] == "latest"


def test_kafka_records_convert_to_messages_and_back(spark):
    kafka_schema = build_schema(
        key=BINARY,
        value=BINARY,
        topic=STRING,
        partition=INT,
        offset=LONG,
        timestamp=TIMESTAMP,
        timestampType=INT,
    )
    messages_df = from_kafka(
        make_df(spark, [(b"k", b"v", "shop", 2, 2**40, START, 1)], kafka_schema)
    )
    assert messages_df.schema == MESSAGE
    assert_rows_equal(messages_df, [(2**40, 2, "shop", b"k", b"v", START, 1)])
    assert_rows_equal(to_kafka(messages_df).select("key", "value"), [(b"k", b"v")])

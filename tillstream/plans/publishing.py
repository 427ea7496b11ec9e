"""Jobs that publish pending purchases from the outbox and audit their delivery."""

from pyspark.sql import DataFrame, SparkSession

from tillstream.analytics import delivery
from tillstream.batch.publisher import (
    publish,
    read_published_messages,
    with_published_amounts,
)
from tillstream.operators.encode import with_messages
from tillstream.operators.totals import CATEGORY
from tillstream.sinks.targets import open_targets
from tillstream.sources import tables
from tillstream.sources.topic import DEFAULT_TOPIC, FolderTopic
from tillstream.storage import materialize, resolve_output_dir
from tillstream.streaming.job import job_flow


def publish_transactions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish each pending purchase with its total, and read the topic's messages back."""
    return read_published_messages(
        _publish_outbox(spark, data_dir, resolve_output_dir(spark, output_dir))
    )


def publish_with_delivery_reports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the pending purchases, logging each one's topic position or delivery error."""
    folder = resolve_output_dir(spark, output_dir)
    topic = _open_topic(spark, folder)
    reports_path = f"{folder}/delivery_reports.parquet"
    publish(
        tables.read_outbox(spark, data_dir, spread=True),
        topic,
        f"{folder}/unsent",
        reports_path,
    )
    return with_published_amounts(tables.delivery_reports(spark, folder), topic.read())


def publish_and_load_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the pending purchases, stream them back in, and aggregate by day and category."""
    folder = resolve_output_dir(spark, output_dir)
    topic = _publish_outbox(spark, data_dir, folder)
    targets = open_targets(spark, folder, ["sales_per_category"])
    job_flow(topic.stream(spread=True), targets, folder).run(folder)
    return targets.totals[CATEGORY].read()


def republish_undelivered(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Republish the purchases whose delivery attempts all failed."""
    undelivered = delivery.find_undelivered_purchases(
        tables.read_outbox(spark, data_dir), tables.delivery_reports(spark, data_dir)
    )
    columns = ("msg_key", "msg_value", "total_amount", "failures", "last_error")
    messages = materialize(with_messages(undelivered).select(*columns))
    _open_topic(spark, resolve_output_dir(spark, output_dir)).publish(messages)
    return messages


def delivery_report_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count delivered and failed messages per day, partition and error."""
    return delivery.summarize_reports(tables.delivery_reports(spark, data_dir))


def delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the messages that were acknowledged to the publisher but are missing from the topic."""
    return delivery.find_unconfirmed_deliveries(
        tables.delivery_reports(spark, data_dir), tables.read_messages(spark, data_dir)
    )


def _open_topic(spark: SparkSession, folder: str) -> FolderTopic:
    return FolderTopic(spark, f"{folder}/{DEFAULT_TOPIC}")


def _publish_outbox(spark: SparkSession, data_dir: str, folder: str) -> FolderTopic:
    topic = _open_topic(spark, folder)
    publish(tables.read_outbox(spark, data_dir, spread=True), topic, f"{folder}/unsent")
    return topic

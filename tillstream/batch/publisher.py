"""Publish pending purchases as JSON messages keyed by transaction id."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    current_timestamp,
    from_json,
    isnotnull,
    isnull,
    lit,
)

from tillstream.operators.encode import unsendable_reason, with_messages
from tillstream.schemas import POSITION
from tillstream.sources.tables import DELIVERY_REPORTS
from tillstream.sources.topic import Topic

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class PublishReport:
    """Counts of delivered and unsendable purchases."""

    delivered: int
    unsendable: int


def publish(
    purchases: DataFrame,
    topic: Topic,
    unsent_path: str,
    reports_path: str | None = None,
) -> PublishReport:
    """Publish one message per purchase, appending those without a total to `unsent_path` instead.

    If `reports_path` is given, append a delivery report for each purchase with either its
    partition and offset or the reason it was not sent.
    """
    validated = purchases.withColumn("reason", unsendable_reason())
    unsent = validated.filter(isnotnull("reason"))
    receipt = topic.publish(with_messages(purchases))
    report = PublishReport(
        *validated.agg(count_if(isnull("reason")), count("reason")).first()
    )
    log.info("Delivered %d messages", report.delivered)
    if report.unsendable:
        unsent.write.mode("append").parquet(unsent_path)
        log.warning(
            "%d purchases cannot be sent; see %s", report.unsendable, unsent_path
        )
    if reports_path:
        delivery_reports = _build_delivery_reports(receipt.placed(), unsent, topic.name)
        delivery_reports.write.mode("append").parquet(reports_path)
    return report


def with_published_amounts(reports: DataFrame, messages: DataFrame) -> DataFrame:
    """Add a `delivered` flag and the published `total_amount`, joined on partition and offset."""
    payload = from_json(col("msg_value").cast("string"), "totalAmount double")
    amounts = messages.select(*POSITION, payload["totalAmount"].alias("total_amount"))
    is_delivered = isnull("error_text")
    return (
        reports.filter(is_delivered)
        .join(amounts, list(POSITION), "left")
        .unionByName(reports.filter(~is_delivered), allowMissingColumns=True)
        .withColumn("delivered", is_delivered)
        .select(
            "sent_key", "topic", "delivered", *POSITION, "error_text", "total_amount"
        )
    )


def read_published_messages(topic: Topic) -> DataFrame:
    """Read a topic's messages as strings and parse the price, total and date from each payload."""
    schema = "productPrice double, totalAmount double, transactionDate string"
    messages = topic.read().select(
        "topic", col("msg_key").cast("string"), col("msg_value").cast("string")
    )
    return messages.withColumn("stated", from_json("msg_value", schema)).select(
        *messages.columns,
        col("stated.productPrice").alias("product_price"),
        col("stated.totalAmount").alias("total_amount"),
        col("stated.transactionDate").alias("date_text"),
    )


def _build_delivery_reports(
    delivered: DataFrame, unsent: DataFrame, topic_name: str
) -> DataFrame:
    failures = unsent.select("transaction_id", "reason").toDF("sent_key", "error_text")
    return (
        delivered.select(col("msg_key").cast("string").alias("sent_key"), *POSITION)
        .unionByName(failures, allowMissingColumns=True)
        .withColumns({"topic": lit(topic_name), "reported_at": current_timestamp()})
        .select(*DELIVERY_REPORTS.names)
    )

"""Streaming jobs for live tables, alerts and archiving, run to the end of the archived topic."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillstream.analytics.prices import compute_median_prices
from tillstream.sources import tables
from tillstream.sources.topic import FolderTopic
from tillstream.storage import resolve_output_dir
from tillstream.streaming import alerts, archive, feed, sales
from tillstream.streaming.monitoring import topic_health
from tillstream.streaming.net_sales import net_sales
from tillstream.streaming.progress import log_report
from tillstream.streaming.runner import DEFAULT_INTERVAL_SECONDS, LiveTable, Schedule
from tillstream.streaming.sessions import customer_sessions


def stream_topic_health(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Monitor the topic's hourly volume and decode failures, logging row counts per micro-batch."""
    folder = resolve_output_dir(spark, output_dir)
    health_table = topic_health(tables.read_message_stream(spark, data_dir), folder)
    return health_table.run(folder, Schedule(on_batch=log_report))


def stream_sales_latest_version(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain category totals, deduplicating resends and applying corrections."""
    return _run_stream_to_completion(net_sales, spark, data_dir, output_dir)


def stream_sliding_sales(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate sales per category over a one-hour window that slides every 15 minutes."""
    return _run_stream_to_completion(sales.sliding_sales, spark, data_dir, output_dir)


def stream_top_products(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain each day's top ten products by units sold."""
    return _run_stream_to_completion(sales.top_products, spark, data_dir, output_dir)


def stream_late_routing(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Finalize daily totals after a one-day grace period and record late data as adjustments."""
    return _run_stream_to_completion(sales.closed_days, spark, data_dir, output_dir)


def stream_customer_sessions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Sessionize each customer's purchases with a 30-minute inactivity gap."""
    return _run_stream_to_completion(customer_sessions, spark, data_dir, output_dir)


def stream_velocity_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Raise an alert when a customer makes five or more purchases in a ten-minute window."""
    return _run_stream_to_completion(
        alerts.velocity_alerts, spark, data_dir, output_dir
    )


def stream_price_check(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flag streamed prices that differ from the product's historical median by more than 3x."""
    folder = resolve_output_dir(spark, output_dir)
    median_prices = compute_median_prices(
        tables.read_transaction_history(spark, data_dir)
    )
    messages = tables.read_message_stream(spark, data_dir)
    return alerts.build_price_alerts(messages, median_prices, folder).run(folder)


def stream_totals_update_feed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the changed totals to a feed once a second, and read the feed back."""
    folder = resolve_output_dir(spark, output_dir)
    feed_topic = FolderTopic(spark, f"{folder}/{feed.FEED_TOPIC}", feed.FEED_TOPIC)
    flow = feed.build_totals_feed(
        tables.read_message_stream(spark, data_dir), feed_topic
    )
    flow.run(folder, Schedule(DEFAULT_INTERVAL_SECONDS))
    return feed.read_updates(feed_topic)


def archive_topic(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Archive the raw topic exactly once, partitioned by arrival date, and return the manifest."""
    folder = resolve_output_dir(spark, output_dir)
    archive.archive_messages(tables.topic(spark, data_dir).stream(), folder)
    return archive.build_manifest(archive.read_archive(spark, folder))


def _run_stream_to_completion(
    define: Callable[[DataFrame, str], LiveTable],
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
) -> DataFrame:
    folder = resolve_output_dir(spark, output_dir)
    return define(tables.read_message_stream(spark, data_dir), folder).run(folder)

"""CLI command handlers. Each handler's name and docstring become the command name and help text."""

import inspect
import signal
import threading
from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession

from tillstream.analytics.prices import compute_median_prices
from tillstream.batch import load, publisher
from tillstream.cli.parameters import get_defaults, parse_parameters
from tillstream.plans.catalog import JOBS
from tillstream.schemas import TRANSACTION
from tillstream.search.browse import parse_documents
from tillstream.search.console import SearchRequest, execute_requests
from tillstream.session import build_session
from tillstream.sinks.bulk import BulkLimits
from tillstream.sinks.database import Database
from tillstream.sinks.search_index import FolderIndex, SearchIndex, ServiceIndex
from tillstream.sinks.targets import ALL_OUTPUTS, open_targets
from tillstream.sources.tables import INDEX_DOCUMENTS, OFFSET_COMMITS, OUTBOX
from tillstream.sources.topic import FolderTopic, KafkaTopic, Topic
from tillstream.streaming import alerts, monitoring, net_sales, sales, sessions
from tillstream.streaming.archive import archive_messages
from tillstream.streaming.feed import FEED_TOPIC, build_totals_feed
from tillstream.streaming.job import JobOptions, after_backfill, job_flow
from tillstream.streaming.progress import log_report
from tillstream.streaming.runner import Schedule
from tillstream.streaming.takeover import with_offset_commits, resume_from_commits

LIVE_TABLES = {
    monitoring.TOPIC_HEALTH.name: monitoring.topic_health,
    net_sales.NET_SALES.name: net_sales.net_sales,
    sales.SLIDING_SALES.name: sales.sliding_sales,
    sales.TOP_PRODUCTS.name: sales.top_products,
    sales.CLOSED_DAYS.name: sales.closed_days,
    sessions.SESSIONS.name: sessions.customer_sessions,
    alerts.VELOCITY_ALERTS.name: alerts.velocity_alerts,
}


def stream(options: Namespace) -> None:
    """Keep the transaction table, the three totals and the search index current."""
    spark, folder = build_session(), options.folder
    topic = _build_topic(spark, options)
    if options.commits:
        commits = spark.read.schema(OFFSET_COMMITS).parquet(options.commits)
        topic = resume_from_commits(topic, commits, options.group, folder)
    messages = after_backfill(spark, topic, folder).stream(spread=True)
    targets = open_targets(
        spark,
        folder,
        options.outputs,
        _build_database(spark, options),
        _build_index(spark, options),
    )
    job_options = JobOptions(
        options.time_zone, options.strict, echo=print if options.print else None
    )
    flow = with_offset_commits(
        job_flow(messages, targets, folder, job_options), options.group, folder
    )
    flow.run(folder, _build_schedule(options))


def backfill(options: Namespace) -> None:
    """Rebuild all five outputs in one batch from a stored table and the topic."""
    spark = build_session()
    stored_transactions = spark.read.schema(TRANSACTION).parquet(options.stored)
    targets = open_targets(
        spark,
        options.folder,
        ALL_OUTPUTS,
        _build_database(spark, options),
        _build_index(spark, options),
    )
    messages = _build_topic(spark, options).read(spread=True)
    load.backfill(
        stored_transactions, messages, targets, options.folder, options.time_zone
    )


def publish(options: Namespace) -> None:
    """Publish purchases as JSON messages keyed by transaction id."""
    spark = build_session()
    purchases = spark.read.schema(OUTBOX).parquet(options.purchases)
    publisher.publish(
        purchases, _build_topic(spark, options), options.unsent, options.reports
    )


def live(options: Namespace) -> None:
    """Keep one further live table current."""
    messages = _build_topic(build_session(), options).stream(spread=True)
    LIVE_TABLES[options.table](messages, options.folder).run(
        options.folder, _build_schedule(options)
    )


def prices(options: Namespace) -> None:
    """Flag streamed prices that are far from the usual ones in a stored table."""
    spark = build_session()
    median_prices = compute_median_prices(
        spark.read.schema(TRANSACTION).parquet(options.stored)
    )
    messages = _build_topic(spark, options).stream(spread=True)
    alerts.build_price_alerts(messages, median_prices, options.folder).run(
        options.folder, _build_schedule(options)
    )


def feed(options: Namespace) -> None:
    """Publish each changed total to the topic sales_totals."""
    spark = build_session()
    if options.kafka:
        output_topic = KafkaTopic(
            spark, options.kafka, FEED_TOPIC, dict(options.kafka_option)
        )
    else:
        output_topic = FolderTopic(spark, f"{options.folder}/{FEED_TOPIC}", FEED_TOPIC)
    messages = _build_topic(spark, options).stream(spread=True)
    build_totals_feed(messages, output_topic, options.time_zone).run(
        options.folder, _build_schedule(options)
    )


def archive(options: Namespace) -> None:
    """Land the raw topic in one folder per day of arrival."""
    archive_messages(
        _build_topic(build_session(), options).stream(),
        options.folder,
        _build_schedule(options),
    )


def search(options: Namespace) -> None:
    """Answer one search request over the indexed transactions."""
    spark = build_session()
    if options.export:
        index_df = spark.read.schema(INDEX_DOCUMENTS).parquet(options.export)
    else:
        stored_df = FolderIndex(spark, options.folder, options.index_name).read()
        index_df = stored_df.toDF(*INDEX_DOCUMENTS.names)
    request = SearchRequest(
        name="search",
        where=options.where,
        score=options.score,
        size=options.size,
        group_by=dict(options.group_by),
        metrics=dict(options.metric),
    )
    _save_or_show(execute_requests(parse_documents(index_df), [request]), options)


def run(options: Namespace) -> None:
    """Run one ready-made job over a folder of input tables."""
    job = JOBS[options.job]
    try:
        job_kwargs = parse_parameters(job, dict(options.set))
    except ValueError as error:
        raise SystemExit(error) from None
    if options.output_dir:
        if "output_dir" not in inspect.signature(job).parameters:
            raise SystemExit(
                f"{options.job} takes no --output-dir; use --save to keep its result"
            )
        job_kwargs["output_dir"] = options.output_dir
    _save_or_show(job(build_session(), options.data_dir, **job_kwargs), options)


def jobs(_: Namespace) -> None:
    """List the ready-made jobs and their parameters."""
    for name, job in JOBS.items():
        print(
            f"{name}({', '.join(get_defaults(job))})\n    {job.__doc__.splitlines()[0]}"
        )


def _build_topic(spark: SparkSession, options: Namespace) -> Topic:
    if options.kafka:
        kafka_options = dict(options.kafka_option)
        return KafkaTopic(
            spark, options.kafka, options.topic, kafka_options, options.partitions
        )
    return FolderTopic(spark, options.topic_folder, options.topic, options.partitions)


def _build_database(spark: SparkSession, options: Namespace) -> Database | None:
    if not options.db_host:
        return None
    return Database.postgresql(
        spark,
        host=options.db_host,
        port=options.db_port,
        database=options.db_name,
        user=options.db_user,
        password=options.db_password,
    )


def _build_index(spark: SparkSession, options: Namespace) -> SearchIndex:
    limits = BulkLimits(options.bulk_bytes, options.bulk_documents)
    if options.index_url:
        return ServiceIndex(options.index_url, options.index_name, limits)
    return FolderIndex(spark, options.folder, options.index_name, limits)


def _build_schedule(options: Namespace) -> Schedule:
    if options.until_caught_up:
        return Schedule(options.interval, on_batch=log_report)
    stop_event = threading.Event()
    for signum in (signal.SIGINT, signal.SIGTERM):
        signal.signal(signum, lambda *_: stop_event.set())
    return Schedule(options.interval, stop_event, log_report)


def _save_or_show(df: DataFrame, options: Namespace) -> None:
    if options.save:
        df.write.parquet(options.save)
    else:
        df.show(options.show, truncate=False)

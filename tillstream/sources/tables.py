"""Readers for the input tables, each stored in `data_dir` as a NAME.parquet file or directory.

Set `spread` to repartition small inputs across all cores before expensive per-row work.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillstream.schemas import (
    DATE,
    DOUBLE,
    INT,
    LONG,
    STRING,
    TIMESTAMP,
    TRANSACTION,
    build_schema,
)
from tillstream.sources.splits import spread_if_few_splits
from tillstream.sources.topic import FolderTopic

OUTBOX = StructType([field for field in TRANSACTION if field.name != "total_amount"])
INDEX_DOCUMENTS = build_schema(doc_id=STRING, doc_source=STRING)
DELIVERY_REPORTS = build_schema(
    sent_key=STRING,
    topic=STRING,
    msg_partition=LONG,
    msg_offset=LONG,
    error_text=STRING,
    reported_at=TIMESTAMP,
)
OFFSET_COMMITS = build_schema(
    consumer_group=STRING,
    topic=STRING,
    msg_partition=LONG,
    committed_offset=LONG,
    committed_at=TIMESTAMP,
)
SEARCH_REQUESTS = build_schema(request_id=LONG, request_body=STRING)
CATEGORY_TOTALS = build_schema(
    transaction_date=DATE, category=STRING, total_sales=DOUBLE
)
DAY_TOTALS = build_schema(transaction_date=DATE, total_sales=DOUBLE)
MONTH_TOTALS = build_schema(sales_year=INT, sales_month=INT, total_sales=DOUBLE)


def topic(spark: SparkSession, data_dir: str) -> FolderTopic:
    """Return the archived topic, which supports both streaming and batch reads."""
    return FolderTopic(spark, _path(data_dir, "txn_messages"))


def read_messages(
    spark: SparkSession, data_dir: str, spread: bool = False
) -> DataFrame:
    """Read the archived messages as a batch."""
    return topic(spark, data_dir).read(spread)


def read_message_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archived messages as a stream, with enough partitions to decode on all cores."""
    return topic(spark, data_dir).stream(spread=True)


def read_transaction_history(
    spark: SparkSession, data_dir: str, spread: bool = False
) -> DataFrame:
    """Read the stored transaction table."""
    return _read_table(spark, data_dir, "txn_history", TRANSACTION, spread)


def read_outbox(spark: SparkSession, data_dir: str, spread: bool = False) -> DataFrame:
    """Read the purchases waiting to be published."""
    return _read_table(spark, data_dir, "outbox_records", OUTBOX, spread)


def index_documents(
    spark: SparkSession, data_dir: str, spread: bool = False
) -> DataFrame:
    """Read the search index export."""
    return _read_table(spark, data_dir, "index_documents", INDEX_DOCUMENTS, spread)


def read_search_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the JSON requests submitted through the search console."""
    return _read_table(spark, data_dir, "search_requests", SEARCH_REQUESTS)


def delivery_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the publisher's delivery log, which has one row per send attempt."""
    return _read_table(spark, data_dir, "delivery_reports", DELIVERY_REPORTS)


def offset_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the log of offsets committed by consumer groups."""
    return _read_table(spark, data_dir, "offset_commits", OFFSET_COMMITS)


def stored_category_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the totals by day and category written by a previous deployment."""
    return _read_table(spark, data_dir, "stored_category_totals", CATEGORY_TOTALS)


def stored_day_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the daily totals written by a previous deployment."""
    return _read_table(spark, data_dir, "stored_day_totals", DAY_TOTALS)


def stored_month_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the totals by `year` and `month` written by a previous deployment."""
    df = _read_table(spark, data_dir, "stored_month_totals", MONTH_TOTALS)
    return df.withColumnsRenamed({"sales_year": "year", "sales_month": "month"})


def _path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def _read_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    schema: StructType,
    spread: bool = False,
) -> DataFrame:
    path = _path(data_dir, name)
    df = spark.read.schema(schema).parquet(path)
    return spread_if_few_splits(df, path) if spread else df

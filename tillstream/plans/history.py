"""Backfill, upsert, change tracking and data quality jobs for the stored transaction table."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillstream.analytics import quality
from tillstream.batch.load import backfill, merge_messages
from tillstream.operators import versions
from tillstream.operators.validate import decode_for_table
from tillstream.schemas import POSITION, TEXT_COLUMNS
from tillstream.sinks.parquet_table import ParquetTable, save_table
from tillstream.sinks.tables import REJECTS, TRANSACTIONS
from tillstream.sinks.targets import contents, open_targets
from tillstream.sources import tables
from tillstream.storage import resolve_output_dir

YEAR_END_CLOSE = dt.datetime(2025, 1, 1, tzinfo=dt.UTC)


def backfill_all_outputs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill all five outputs from the stored table and the messages, deduplicated by id."""
    folder = resolve_output_dir(spark, output_dir)
    targets = open_targets(spark, folder)
    messages = tables.read_messages(spark, data_dir, spread=True)
    backfill(
        tables.read_transaction_history(spark, data_dir), messages, targets, folder
    )
    return contents(targets)


def merge_messages_into_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the messages into a copy of the stored table and report each row's merge action."""
    folder = resolve_output_dir(spark, output_dir)
    table = ParquetTable(spark, folder, TRANSACTIONS)
    table.seed(
        versions.with_null_arrival_columns(
            tables.read_transaction_history(spark, data_dir, spread=True)
        )
    )
    messages = tables.read_messages(spark, data_dir, spread=True)
    return merge_messages(messages, table, ParquetTable(spark, folder, REJECTS))


def transaction_version_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save every version of each transaction with its validity interval (SCD Type 2)."""
    history = versions.build_version_history(
        decode_for_table(tables.read_messages(spark, data_dir, spread=True))
    )
    key = ("transaction_id", "version")
    return save_table(history, output_dir, "transaction_versions", key).select(
        *key, "valid_from", "valid_to", "deliveries", "product_category", "total_amount"
    )


def transactions_as_of(
    spark: SparkSession, data_dir: str, moment: dt.datetime = YEAR_END_CLOSE
) -> DataFrame:
    """Return a point-in-time snapshot of the transaction table, such as at year-end close."""
    prior_messages = tables.read_messages(spark, data_dir, spread=True).filter(
        col("msg_time") < moment
    )
    snapshot = versions.apply_upserts(
        tables.read_transaction_history(spark, data_dir),
        decode_for_table(prior_messages),
    )
    return snapshot.drop(*POSITION).withColumnRenamed("msg_time", "valid_from")


def transaction_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """List inserts and updates to the stored table with their changed columns, skipping no-ops."""
    return versions.build_change_feed(
        tables.read_transaction_history(spark, data_dir),
        decode_for_table(tables.read_messages(spark, data_dir, spread=True)),
    )


def total_amount_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the stored transactions whose total does not equal price times quantity."""
    return quality.find_invalid_totals(tables.read_transaction_history(spark, data_dir))


def history_text_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the text columns for nulls, lengths and spelling variants that split aggregates."""
    return quality.profile_text_columns(
        tables.read_transaction_history(spark, data_dir), TEXT_COLUMNS
    )


def suspected_double_charges(
    spark: SparkSession, data_dir: str, seconds: int = 60
) -> DataFrame:
    """Find charges repeated within `seconds` under another id, which upserts cannot deduplicate."""
    return quality.find_duplicate_charges(
        tables.read_transaction_history(spark, data_dir), dt.timedelta(seconds=seconds)
    )

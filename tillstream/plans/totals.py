"""Batch jobs that compute, rebuild and reconcile the sales totals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull

from tillstream.analytics import totals_audit, trends
from tillstream.batch.load import refresh_totals
from tillstream.operators import versions
from tillstream.operators.totals import (
    CATEGORY,
    DAY,
    MONTH,
    to_sales,
    aggregate_all_levels,
)
from tillstream.operators.validate import decode_for_totals, decode_for_table
from tillstream.sinks.parquet_table import ParquetTable, save_table
from tillstream.sinks.tables import TOTALS_TABLES
from tillstream.sources import tables
from tillstream.storage import resolve_output_dir

BUSINESS_ZONES = ("UTC", "Europe/London", "America/New_York", "Asia/Kolkata")


def sales_totals_all_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the stored transactions by day and category, by day and by month in one pass."""
    return aggregate_all_levels(
        to_sales(tables.read_transaction_history(spark, data_dir))
    )


def sales_per_day_by_zone(
    spark: SparkSession, data_dir: str, zones: tuple[str, ...] = BUSINESS_ZONES
) -> DataFrame:
    """Aggregate the stored transactions by calendar day in each business time zone."""
    return trends.compute_daily_totals_by_zone(
        tables.read_transaction_history(spark, data_dir), zones
    )


def sales_per_month_by_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the stored transactions by month and currency, with gross sales and refunds."""
    return trends.compute_monthly_totals_by_currency(
        tables.read_transaction_history(spark, data_dir)
    )


def category_total_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproduce a sum keyed only by category: an all-time total under the first date seen."""
    return totals_audit.compute_category_keyed_totals(
        _load_sales_from_messages(spark, data_dir)
    )


def day_total_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the daily value stored by a sum keyed by exact timestamp with the correct total."""
    return totals_audit.compute_millisecond_keyed_totals(
        _load_sales_from_messages(spark, data_dir)
    )


def running_total_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running totals after each message, for audit and replay."""
    return totals_audit.build_changelog(_load_sales_from_messages(spark, data_dir))


def duplicate_overcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the daily overcount in the streamed totals caused by resends and corrections."""
    return totals_audit.compute_overcount(
        _load_sales_from_messages(spark, data_dir, "transaction_id")
    )


def stored_totals_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the stored totals: category against daily, and daily against monthly."""
    return totals_audit.reconcile_totals(
        tables.stored_category_totals(spark, data_dir),
        tables.stored_day_totals(spark, data_dir),
        tables.stored_month_totals(spark, data_dir),
    )


def rebuild_stored_totals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Recompute the three totals and upsert them into copies of the stale stored tables."""
    folder = resolve_output_dir(spark, output_dir)
    totals_tables = {
        level: ParquetTable(spark, folder, spec)
        for level, spec in TOTALS_TABLES.items()
    }
    totals_tables[CATEGORY].seed(tables.stored_category_totals(spark, data_dir))
    totals_tables[DAY].seed(tables.stored_day_totals(spark, data_dir))
    totals_tables[MONTH].seed(tables.stored_month_totals(spark, data_dir))
    return refresh_totals(
        tables.read_transaction_history(spark, data_dir), totals_tables
    )


def restate_totals_after_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save category totals affected by merging the messages, flagging empty groups for removal."""
    changes = versions.get_latest_versions(
        decode_for_table(tables.read_messages(spark, data_dir, spread=True))
    )
    restated = versions.compute_restated_totals(
        tables.read_transaction_history(spark, data_dir), changes
    )
    flagged = restated.withColumn("remove", isnull("new_total"))
    return save_table(flagged, output_dir, "restated_totals", CATEGORY.key).drop(
        "remove"
    )


def _load_sales_from_messages(
    spark: SparkSession, data_dir: str, *texts: str
) -> DataFrame:
    return to_sales(
        decode_for_totals(tables.read_messages(spark, data_dir, spread=True), *texts)
    )

"""Category totals that count only the latest version of each transaction.

A correction credits the new version and debits the previous one, but a streaming aggregation does
not emit retractions. The state store therefore keeps both the latest and the first counted version
of each ID. A separate table tracks the currently counted version, only for IDs corrected by a later
batch. That table is read only when a batch contains such an ID.
"""

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    lit,
    pandas_udf,
    stack,
    struct,
    when,
)
from pyspark.sql.types import DecimalType

from tillstream.functions.calendar import day_of
from tillstream.functions.logic import all_not_null
from tillstream.operators.frames import cached
from tillstream.operators.totals import CATEGORY
from tillstream.operators.validate import decode_for_table
from tillstream.schemas import ARRIVAL_ORDER, DATE, DOUBLE, LONG, STRING, build_schema
from tillstream.sinks.parquet_table import ParquetTable
from tillstream.sinks.tables import TableSpec
from tillstream.streaming.runner import LARGE_STATE_CONFIG, Flow, LiveTable
from tillstream.streaming.sums import added

# Sum as decimals so that retractions cancel exactly. Amounts too large for that are summed
# separately, so that they do not reduce the precision of the others.
_EXACT_DECIMAL_TYPE = DecimalType(38, 8)
_MAX_EXACT_AMOUNT = 1e18

NET_SALES = TableSpec(
    "net_sales",
    build_schema(
        transaction_date=DATE,
        category=STRING,
        transactions=LONG,
        total_sales=DOUBLE,
        exact_sum=_EXACT_DECIMAL_TYPE,
        outsized_sum=DOUBLE,
    ),
    CATEGORY.key,
)
_SUM_COLUMNS = ("transactions", "exact_sum", "outsized_sum")
_SALE_SCHEMA = build_schema(transaction_date=DATE, category=STRING, amount=DOUBLE)
_CORRECTED_SALES = TableSpec(
    "net_sales_corrected",
    build_schema(transaction_id=STRING, sale=_SALE_SCHEMA),
    ("transaction_id",),
)


def net_sales(messages: DataFrame, folder: str) -> LiveTable:
    """Maintain daily category totals that match the transaction table, deleting empty groups.

    Amounts below 1e18 are summed exactly to eight decimal places. Larger ones are summed as
    doubles, so a total with several of them may keep a rounding error after they are retracted.
    The tables in `folder` are tied to this flow's checkpoint.
    """
    totals_table = ParquetTable(messages.sparkSession, folder, NET_SALES)
    corrections_table = ParquetTable(messages.sparkSession, folder, _CORRECTED_SALES)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            corrections_df = batch_df.where(all_not_null("first_sale"))
            # The count also advances the state store when replaying an already applied batch.
            has_corrections = corrections_df.count() > 0
            if not totals_table.ends_with_batch(batch_id):
                changes_df = batch_df.where(~all_not_null("first_sale")).select(
                    "sale", "first_sale"
                )
                changes_df = changes_df.toDF("credit", "debit")
                if has_corrections:
                    changes_df = changes_df.union(
                        _get_sale_changes(corrections_df, corrections_table)
                    )
                sums_df = added(
                    totals_table.read(),
                    _compute_sales_deltas(changes_df),
                    CATEGORY.key,
                    _SUM_COLUMNS,
                )
                updated_df = sums_df.withColumn("total_sales", _rounded_total_sales())
                totals_table.upsert(
                    updated_df, delete_if=col("transactions") == 0, batch_id=batch_id
                )
            # Upsert corrections last, because the debits are read from the rows this overwrites.
            if has_corrections:
                corrections_table.upsert(corrections_df.drop("first_sale"))

    flow = Flow(
        totals_table.spec.name,
        _get_latest_sales(messages),
        write_batch,
        LARGE_STATE_CONFIG,
    )
    return LiveTable(totals_table, flow, bookkeeping=["exact_sum", "outsized_sum"])


def _get_latest_sales(messages: DataFrame) -> DataFrame:
    """Return the latest `sale` per new or corrected ID in a batch, plus `first_sale` if corrected."""
    sale = struct(day_of("transaction_date"), "product_category", "total_amount").cast(
        _SALE_SCHEMA
    )
    version = struct(*ARRIVAL_ORDER, sale.alias("sale"))
    batch_id = pandas_udf(_get_batch_ids, LONG)(isnull("transaction_id"))
    is_new = col("first.age") == -col("last_batch")
    is_corrected = col("first.version") != col("latest")
    first_sale = when(is_corrected, col("first.version.sale"))
    return (
        decode_for_table(messages)
        .select("transaction_id", version.alias("version"), batch_id.alias("batch"))
        .groupBy("transaction_id")
        .agg(
            F.max("version").alias("latest"),
            F.max(struct((-col("batch")).alias("age"), "version")).alias("first"),
            F.max("batch").alias("last_batch"),
        )
        .where(is_new | is_corrected)
        .select("transaction_id", "latest.sale", first_sale.alias("first_sale"))
    )


def _get_batch_ids(rows: pd.Series) -> pd.Series:
    """Return the current batch ID for each row. Unlike the batch timestamp, it is monotonic."""
    return pd.Series(
        int(TaskContext.get().getLocalProperty("streaming.sql.batchId")), rows.index
    )


def _get_sale_changes(
    corrections_df: DataFrame, corrections_table: ParquetTable
) -> DataFrame:
    """Return a `credit` and `debit` for each correction that changes the currently counted sale."""
    previous_df = corrections_table.read_versioned(
        matching=corrections_df.select("transaction_id")
    )
    return (
        corrections_df.join(
            previous_df.withColumnRenamed("sale", "counted"), "transaction_id", "left"
        )
        .select(
            col("sale").alias("credit"),
            coalesce("counted", "first_sale").alias("debit"),
        )
        .where(col("credit") != col("debit"))
    )


def _compute_sales_deltas(changes_df: DataFrame) -> DataFrame:
    """Convert each `credit` and `debit` to a signed delta for its date and category."""
    entries = stack(lit(2), "credit", lit(1), "debit", lit(-1))
    signed_amount = col("amount") * col("transactions")
    fits_decimal = F.abs("amount") < _MAX_EXACT_AMOUNT
    return (
        changes_df.select(entries.alias("sale", "transactions"))
        .select("transactions", "sale.*")
        .where(all_not_null(*CATEGORY.key))
        .withColumn(
            "exact_sum",
            when(fits_decimal, signed_amount).otherwise(0).cast(_EXACT_DECIMAL_TYPE),
        )
        .withColumn("outsized_sum", when(fits_decimal, 0.0).otherwise(signed_amount))
    )


def _rounded_total_sales() -> Column:
    return F.round("exact_sum", 2).cast("double") + col("outsized_sum")

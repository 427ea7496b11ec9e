"""Rebuild the index from the transaction table and reconcile differences between the two."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnull,
    length,
    lit,
    struct,
    timestamp_millis,
    when,
)

from tillstream.functions.calendar import day_of, format_month
from tillstream.functions.logic import differing_fields
from tillstream.operators.decode import is_decoded, try_decode
from tillstream.operators.encode import document, document_values, with_document_fields
from tillstream.schemas import DOCUMENT, TRANSACTION_COLUMNS
from tillstream.sinks.bulk import (
    DEFAULT_INDEX,
    DEFAULT_LIMITS,
    BulkLimits,
    bulk_bodies,
    delete_request,
    index_request,
    read_bulk_files,
    write_bulk_files,
)


def export_all(
    transactions: DataFrame,
    path: str,
    index_name: str = DEFAULT_INDEX,
    limits: BulkLimits = DEFAULT_LIMITS,
) -> None:
    """Write bulk files that index every transaction to the new directory `path`."""
    request = index_request(index_name, col("transaction_id"), document())
    write_bulk_files(bulk_bodies(transactions, request, limits), path)


def summarize_export(spark: SparkSession, path: str) -> DataFrame:
    """Compute monthly control totals for the documents in exported bulk files."""
    documents = with_document_fields(read_bulk_files(spark, path), DOCUMENT.names)
    month = format_month(day_of(timestamp_millis("transactionDate")))
    null_count = sum(isnull(name).cast("int") for name in DOCUMENT.names)
    return documents.groupBy(coalesce(month, lit("unknown")).alias("period")).agg(
        count("*").alias("documents"),
        F.sum("totalAmount").alias("amount_sum"),
        F.sum(coalesce(length("productName"), lit(0))).alias("name_length"),
        F.sum(null_count).alias("null_fields"),
    )


def find_repairs(transactions: DataFrame, index_df: DataFrame) -> DataFrame:
    """Return each `doc_id` to add, replace or delete, with its transaction's columns, if any."""
    values = struct(*(value.alias(name) for name, value in document_values().items()))
    expected_df = transactions.select(
        col("transaction_id").alias("doc_id"), values.alias("row")
    )
    actual_df = try_decode(index_df, payload="doc_source").select(
        "doc_id",
        lit(True).alias("indexed"),
        when(is_decoded(), struct(*TRANSACTION_COLUMNS)).alias("doc"),
    )
    row, doc = col("row"), col("doc")
    action = (
        when(row.isNull(), "delete").when(isnull("indexed"), "add").otherwise("replace")
    )
    mismatched_fields = differing_fields(row, doc, TRANSACTION_COLUMNS)
    mismatch_count = sum(name.isNotNull().cast("int") for name in mismatched_fields)
    return (
        expected_df.join(actual_df, "doc_id", "full")
        .filter(row.isNull() | ~row.eqNullSafe(doc))
        .select(
            "doc_id",
            action.alias("action"),
            when(row.isNotNull() & doc.isNotNull(), mismatch_count).alias(
                "differing_fields"
            ),
            "row.*",
        )
    )


def export_repairs(
    repairs: DataFrame,
    path: str,
    index_name: str = DEFAULT_INDEX,
    limits: BulkLimits = DEFAULT_LIMITS,
) -> None:
    """Write bulk files that apply the output of `find_repairs` to the new directory `path`."""
    doc_id = col("doc_id")
    request = when(
        col("action") == "delete", delete_request(index_name, doc_id)
    ).otherwise(index_request(index_name, doc_id, document()))
    write_bulk_files(bulk_bodies(repairs, request, limits), path)

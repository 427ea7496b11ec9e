"""Analyses of the publisher's delivery reports. Exact duplicate rows count as one report."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    count,
    count_distinct,
    isnotnull,
    isnull,
    lit,
    struct,
    unix_micros,
    when,
)

from tillstream.functions.calendar import day_of
from tillstream.functions.logic import all_not_null
from tillstream.operators.joins import join_summary
from tillstream.schemas import POSITION


def summarize_reports(reports: DataFrame) -> DataFrame:
    """Count successful and failed delivery attempts per day, partition and error."""
    return (
        reports.distinct()
        .groupBy(
            day_of("reported_at").alias("report_date"),
            "msg_partition",
            "error_text",
            isnull("error_text").alias("delivered"),
        )
        .agg(
            count("*").alias("reports"),
            count_distinct("sent_key").alias("distinct_keys"),
            F.max("reported_at").alias("last_reported"),
        )
    )


def find_unconfirmed_deliveries(reports: DataFrame, messages: DataFrame) -> DataFrame:
    """Return acknowledged deliveries whose key is not at the reported partition and offset."""
    deliveries = (
        reports.filter(isnull("error_text") & all_not_null(*POSITION))
        .groupBy(*POSITION, "sent_key")
        .agg(F.min("reported_at").alias("first_reported"))
    )
    message_keys = messages.select(*POSITION, "msg_key", lit(True).alias("held"))
    offset_ranges = messages.groupBy("msg_partition").agg(
        F.min("msg_offset").alias("lowest"), F.max("msg_offset").alias("highest")
    )
    is_confirmed = isnotnull("held") & col("msg_key").eqNullSafe(
        col("sent_key").cast("binary")
    )
    finding = (
        when(col("held"), "other_key")
        .when(col("msg_offset").between(col("lowest"), col("highest")), "lost")
        .otherwise("out_of_range")
    )
    return (
        deliveries.join(message_keys, list(POSITION), "left")
        .filter(~is_confirmed)
        .transform(join_summary, offset_ranges, "msg_partition", "left")
        .select(*POSITION, "sent_key", finding.alias("finding"), "first_reported")
    )


def find_undelivered_purchases(outbox: DataFrame, reports: DataFrame) -> DataFrame:
    """Return every version of purchases whose delivery attempts all failed, with the last error."""
    newest_first = struct(-unix_micros("reported_at"), "error_text")
    failed_ids = (
        reports.filter(all_not_null("sent_key"))
        .distinct()
        .groupBy(col("sent_key").alias("transaction_id"))
        .agg(
            count("*").alias("failures"),
            F.min(newest_first)["error_text"].alias("last_error"),
            bool_and(isnotnull("error_text")).alias("all_failed"),
        )
        .filter("all_failed")
        .drop("all_failed")
    )
    return join_summary(outbox, failed_ids, "transaction_id").distinct()

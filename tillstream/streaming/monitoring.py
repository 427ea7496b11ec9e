"""Health metrics for the input topic."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, isnull, length, lit

from tillstream.functions.calendar import HOUR, slot_start
from tillstream.operators.decode import DROPPED, is_decoded, is_undecodable, try_decode
from tillstream.schemas import LONG, TIMESTAMP, build_schema
from tillstream.sinks.parquet_table import ParquetTable
from tillstream.sinks.tables import TableSpec
from tillstream.streaming.runner import (
    LiveTable,
    get_small_state_config,
    build_upsert_table,
)

TOPIC_HEALTH = TableSpec(
    "topic_health",
    build_schema(
        hour_start=TIMESTAMP,
        messages=LONG,
        decoded=LONG,
        dropped=LONG,
        quarantined=LONG,
        without_id=LONG,
        value_bytes=LONG,
    ),
    ("hour_start",),
)


def topic_health(messages: DataFrame, folder: str) -> LiveTable:
    """Track message volume and decode failures by arrival hour."""
    spark = messages.sparkSession
    table = ParquetTable(spark, folder, TOPIC_HEALTH)
    hourly_metrics_df = (
        try_decode(messages, ["transaction_id"])
        .groupBy(slot_start("msg_time", HOUR).alias("hour_start"))
        .agg(
            count("*").alias("messages"),
            count_if(is_decoded()).alias("decoded"),
            count_if(col("outcome") == DROPPED).alias("dropped"),
            count_if(is_undecodable()).alias("quarantined"),
            count_if(is_decoded() & isnull("transaction_id")).alias("without_id"),
            F.sum(coalesce(length("msg_value"), lit(0))).alias("value_bytes"),
        )
    )
    return build_upsert_table(hourly_metrics_df, table, get_small_state_config(spark))

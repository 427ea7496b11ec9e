"""Streaming alerts for high purchase velocity and price outliers."""

import datetime as dt
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    isnotnull,
    isnull,
    lit,
    stack,
    when,
)

from tillstream.functions.calendar import slot_start
from tillstream.functions.logic import all_not_null
from tillstream.operators.decode import decode
from tillstream.operators.frames import deduplicate_within_batches
from tillstream.schemas import DOUBLE, LONG, POSITION, STRING, TIMESTAMP, build_schema
from tillstream.session import get_shuffle_partitions
from tillstream.sinks.parquet_table import ParquetTable
from tillstream.sinks.tables import TableSpec
from tillstream.streaming.runner import (
    LARGE_STATE_CONFIG,
    LiveTable,
    build_upsert_table,
)

VELOCITY_WINDOW = dt.timedelta(minutes=10)

VELOCITY_ALERTS = TableSpec(
    "velocity_alerts",
    build_schema(
        customer_id=STRING,
        window_start=TIMESTAMP,
        transactions=LONG,
        first_purchase=TIMESTAMP,
        last_purchase=TIMESTAMP,
    ),
    ("customer_id", "window_start"),
)
BASELINE_PRICES = TableSpec(
    "usual_prices",
    build_schema(product_id=STRING, currency=STRING, usual_price=DOUBLE, sales=LONG),
    ("product_id", "currency"),
)
PRICE_ALERTS = TableSpec(
    "price_alerts",
    build_schema(
        msg_partition=LONG,
        msg_offset=LONG,
        transaction_id=STRING,
        product_id=STRING,
        product_price=DOUBLE,
        usual_price=DOUBLE,
        finding=STRING,
    ),
    POSITION,
)


def velocity_alerts(
    messages: DataFrame,
    folder: str,
    window: dt.timedelta = VELOCITY_WINDOW,
    threshold: int = 5,
) -> LiveTable:
    """Flag each customer and window with at least `threshold` distinct transaction IDs."""
    table = ParquetTable(messages.sparkSession, folder, VELOCITY_ALERTS)
    # A correction must not double-count its ID, but its timestamp may still be the min or max.
    # Unpivot each message into an ID row and a timestamp row before deduplicating.
    id_and_time_rows = stack(
        lit(2), "transaction_id", lit(None), lit(None), "transaction_date"
    )
    unpivoted_df = (
        decode(messages, ["transaction_id", "customer_id"])
        .filter(all_not_null("transaction_id", "customer_id", "transaction_date"))
        .select(
            "customer_id",
            slot_start("transaction_date", window).alias("window_start"),
            id_and_time_rows.alias("id", "moment"),
        )
    )
    alerts_df = (
        deduplicate_within_batches(unpivoted_df)
        .dropDuplicates()
        .groupBy(*VELOCITY_ALERTS.key)
        .agg(
            count("id").alias("transactions"),
            F.min("moment").alias("first_purchase"),
            F.max("moment").alias("last_purchase"),
        )
        .filter(col("transactions") >= threshold)
    )
    return build_upsert_table(alerts_df, table, LARGE_STATE_CONFIG)


def build_price_alerts(
    messages: DataFrame,
    baseline_prices: DataFrame,
    folder: str,
    factor: float = 3,
    best_sellers: int = 10_000,
) -> LiveTable:
    """Flag messages priced above `factor` times the baseline or below `1 / factor` of it.

    Baseline prices are snapshotted to `folder` on the first run and never refreshed. Prices for
    the top `best_sellers` keys are broadcast to avoid join skew. The full baseline is cached on the
    executors, partitioned by join key, so batches neither reload nor shuffle it.
    """
    spark = messages.sparkSession
    join_keys = list(BASELINE_PRICES.key)
    baseline_table = ParquetTable(spark, folder, BASELINE_PRICES)
    baseline_table.seed(baseline_prices)
    alerts_table = ParquetTable(spark, folder, PRICE_ALERTS)
    hot_keys_df = (
        baseline_table.read()
        .orderBy(desc("sales"), *join_keys)
        .limit(best_sellers)
        .drop("sales")
    )
    lookup_df = (
        baseline_table.read()
        .drop("sales")
        .repartition(get_shuffle_partitions(spark), *join_keys)
    )
    lookup_df = lookup_df.sortWithinPartitions(*join_keys)

    # Rows matched by the broadcast join use their offset as the second join's key to avoid skew.
    unmatched_product_id = when(isnull("hot_price"), col("product_id"))
    price = col("product_price")
    baseline = coalesce("hot_price", "usual_price")
    alert_type = when(price > factor * baseline, "high").when(
        factor * price < baseline, "low"
    )
    alerts_df = (
        decode(messages, ["transaction_id", *join_keys])
        .filter(all_not_null(*join_keys))
        .join(
            broadcast(hot_keys_df.withColumnRenamed("usual_price", "hot_price")),
            join_keys,
            "left",
        )
        .withColumn(
            "sought", coalesce(unmatched_product_id, col("msg_offset").cast("string"))
        )
        .join(
            lookup_df.withColumnRenamed("product_id", "sought"),
            ["sought", "currency"],
            "left",
        )
        .withColumns({"usual_price": baseline, "finding": alert_type})
        .filter(isnotnull("finding"))
    )
    return LiveTable(
        alerts_table,
        replace(
            build_upsert_table(alerts_df, alerts_table).flow,
            lookups=(hot_keys_df, lookup_df),
        ),
    )

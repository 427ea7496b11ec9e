"""Streaming sales metrics beyond the three main totals. Late messages are never dropped."""

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, desc, when, window

from tillstream.functions.calendar import (
    DAY,
    day_of,
    to_micros,
    micros_between,
    slot_start,
)
from tillstream.functions.logic import all_not_null
from tillstream.functions.money import total
from tillstream.operators.decode import decode
from tillstream.operators.frames import among_days_of, cached
from tillstream.operators.ranking import top_per_group
from tillstream.operators.totals import to_sales
from tillstream.operators.validate import decode_for_totals
from tillstream.schemas import (
    DATE,
    DOUBLE,
    INT,
    LONG,
    POSITION,
    STRING,
    TIMESTAMP,
    build_schema,
)
from tillstream.sinks.parquet_table import ParquetTable
from tillstream.sinks.tables import TableSpec
from tillstream.streaming.runner import (
    LARGE_STATE_CONFIG,
    Flow,
    LiveTable,
    fan_out,
    get_small_state_config,
    build_upsert_table,
)
from tillstream.streaming.sums import add_once

SLIDING_SALES = TableSpec(
    "sliding_sales",
    build_schema(
        window_start=TIMESTAMP,
        window_end=TIMESTAMP,
        category=STRING,
        messages=LONG,
        total_sales=DOUBLE,
    ),
    ("window_start", "category"),
)
PRODUCT_UNITS = TableSpec(
    "product_units",
    build_schema(transaction_date=DATE, product_id=STRING, units=LONG),
    ("transaction_date", "product_id"),
)
TOP_PRODUCTS = TableSpec(
    "top_products",
    build_schema(transaction_date=DATE, rank=INT, product_id=STRING, units=LONG),
    ("transaction_date", "rank"),
)
CLOSED_DAYS = TableSpec(
    "closed_days",
    build_schema(
        transaction_date=DATE,
        closed_sales=DOUBLE,
        late_sales=DOUBLE,
        late_messages=LONG,
    ),
    ("transaction_date",),
)
ADJUSTMENTS = TableSpec(
    "adjustments",
    build_schema(
        msg_partition=LONG,
        msg_offset=LONG,
        msg_time=TIMESTAMP,
        transaction_id=STRING,
        transaction_date=DATE,
        category=STRING,
        total_amount=DOUBLE,
    ),
    POSITION,
)


def sliding_sales(
    messages: DataFrame, folder: str, length: str = "1 hour", step: str = "15 minutes"
) -> LiveTable:
    """Aggregate sales per category over sliding event-time windows."""
    spark = messages.sparkSession
    table = ParquetTable(spark, folder, SLIDING_SALES)
    windowed_sales = (
        to_sales(decode_for_totals(messages))
        .groupBy(window("sold_at", length, step), "category")
        .agg(F.count("*").alias("messages"), total().alias("total_sales"))
        .withColumns(
            {"window_start": col("window.start"), "window_end": col("window.end")}
        )
    )
    return build_upsert_table(windowed_sales, table, get_small_state_config(spark))


def top_products(messages: DataFrame, folder: str, count: int = 10) -> LiveTable:
    """Maintain the top `count` products per day by units sold.

    Each batch ranks only the products it updated and the current top products. However, a refund
    can drop a top product below one that is in neither set. Unit totals for all products are
    therefore also stored in a table, which is used to fully rerank only the potentially affected
    days.
    """
    spark = messages.sparkSession
    units_table = ParquetTable(spark, folder, PRODUCT_UNITS)
    rankings_table = ParquetTable(spark, folder, TOP_PRODUCTS)
    updated_units = (
        decode(messages, ["product_id"])
        .filter(all_not_null("transaction_date", "product_id"))
        .groupBy(day_of("transaction_date").alias("transaction_date"), "product_id")
        .agg(F.sum("product_quantity").alias("units"))
    )

    def write_batch(batch: DataFrame, _: int) -> None:
        with cached(batch):
            units_table.upsert(batch)
            rankings = rankings_table.read_versioned(
                matching=batch.select("transaction_date").distinct()
            )
            with cached(
                _get_top_product_candidates(batch, rankings)
            ) as batch_candidates:
                needs_rerank = among_days_of(
                    _find_days_to_rerank(batch_candidates), "transaction_date"
                )
                candidates = batch_candidates.filter(~needs_rerank).select(
                    *PRODUCT_UNITS.columns.names
                )
                candidates = candidates.unionByName(
                    units_table.read().filter(needs_rerank)
                )
                sort_order = [desc("units"), "product_id"]
                rankings_table.upsert(
                    top_per_group(candidates, ["transaction_date"], sort_order, count)
                )

    return LiveTable(
        rankings_table,
        Flow(rankings_table.spec.name, updated_units, write_batch, LARGE_STATE_CONFIG),
    )


def closed_days(
    messages: DataFrame, folder: str, grace: dt.timedelta = DAY
) -> LiveTable:
    """Maintain daily totals that close `grace` after the end of each day.

    Later arrivals are written to `adjustments`. Lateness is based on each message's arrival time
    rather than a watermark, so a replay classifies it the same way.
    """
    spark = messages.sparkSession
    totals_table = ParquetTable(spark, folder, CLOSED_DAYS)
    adjustments_table = ParquetTable(spark, folder, ADJUSTMENTS)
    is_late = micros_between(slot_start("sold_at", DAY), "msg_time") >= to_micros(
        DAY + grace
    )
    sales = to_sales(decode_for_totals(messages, "transaction_id")).select(
        *ADJUSTMENTS.columns.names, is_late.alias("late")
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        writers = {
            totals_table.spec.name: lambda df: add_once(
                totals_table, _aggregate_by_lateness(df), batch_id
            ),
            adjustments_table.spec.name: lambda df: adjustments_table.upsert(
                df.filter("late")
            ),
        }
        fan_out(batch, writers)

    return LiveTable(totals_table, Flow(totals_table.spec.name, sales, write_batch))


def _get_top_product_candidates(
    updated_units: DataFrame, rankings: DataFrame
) -> DataFrame:
    """Return the current `units` for updated and previously ranked products.

    `listed_units` holds the value from the stored ranking, or null for unranked products.
    """
    previous_rankings = rankings.withColumnRenamed("units", "listed_units")
    joined = updated_units.join(previous_rankings, list(PRODUCT_UNITS.key), "full")
    return joined.withColumn("units", coalesce("units", "listed_units"))


def _find_days_to_rerank(known: DataFrame) -> DataFrame:
    """Return days where a ranked product's units dropped to or below the previous top-N cutoff."""
    decreased_units = when(col("units") < col("listed_units"), col("units"))
    needs_rerank = F.min(decreased_units) <= F.min("listed_units")
    return (
        known.groupBy("transaction_date")
        .agg(needs_rerank.alias("shaken"))
        .filter("shaken")
    )


def _aggregate_by_lateness(sales: DataFrame) -> DataFrame:
    return sales.groupBy("transaction_date").agg(
        total(where=~col("late")).alias("closed_sales"),
        total(where=col("late")).alias("late_sales"),
        count_if("late").alias("late_messages"),
    )

"""Cutover from a previous deployment, resuming at its consumer group's committed offsets.

The previous deployment's state is copied into the job's folder on the first run. Restarts use that
snapshot, so they are not affected by later changes to the source.
"""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    current_timestamp,
    isnotnull,
    lit,
    when,
)

from tillstream.functions.calendar import day_of
from tillstream.functions.money import total
from tillstream.operators.decode import try_decode
from tillstream.operators.frames import cached
from tillstream.operators.offsets import get_latest_commits
from tillstream.operators.totals import CATEGORY, to_sales
from tillstream.operators.validate import TOTALS, decode_for_totals, is_accepted
from tillstream.schemas import BOOLEAN, LONG, STRING, TIMESTAMP, build_schema
from tillstream.sinks.parquet_table import ParquetTable
from tillstream.sinks.tables import SALES_PER_CATEGORY, SALES_PER_DAY, TableSpec
from tillstream.sources.topic import Topic
from tillstream.streaming.runner import Flow, LiveTable, get_small_state_config

DEFAULT_GROUP = "sales-loader"

START_OFFSETS = TableSpec(
    "start_offsets",
    build_schema(consumer_group=STRING, msg_partition=LONG, committed_offset=LONG),
    ("consumer_group", "msg_partition"),
)
OFFSETS_REACHED = replace(
    START_OFFSETS.with_columns(committed_at=TIMESTAMP), name="offsets_reached"
)
OPENING_TOTALS = replace(SALES_PER_CATEGORY, name="opening_totals")
OVERWRITTEN_DAILY_TOTALS = SALES_PER_DAY.with_columns(written=BOOLEAN)
CONTINUED_TOTALS = SALES_PER_CATEGORY.with_columns(new_messages=LONG)


def resume_from_commits(
    topic: Topic, commits: DataFrame, group_id: str, folder: str
) -> Topic:
    """Return the topic starting at the offsets `group_id` had committed on the job's first run."""
    start_offsets_table = ParquetTable(commits.sparkSession, folder, START_OFFSETS)
    start_offsets_table.seed(
        get_latest_commits(commits.filter(col("consumer_group") == group_id))
    )
    return topic.starting_at(
        dict(start_offsets_table.read().drop("consumer_group").collect())
    )


def with_offset_commits(flow: Flow, group_id: str, folder: str) -> Flow:
    """Wrap a message flow to commit offsets for `group_id` after each batch.

    The `offsets_reached` table is used to measure consumer lag and provides the starting offsets
    for the next deployment.
    """
    offsets_table = ParquetTable(flow.rows.sparkSession, folder, OFFSETS_REACHED)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            flow.write(batch, batch_id)
            _commit_offsets(
                offsets_table,
                group_id,
                batch.groupBy("msg_partition").agg(_next_offset()),
            )

    return replace(flow, write=write_batch)


def overwrite_daily_totals(
    messages: DataFrame, existing_totals: DataFrame, group_id: str, folder: str
) -> LiveTable:
    """Compute daily totals from zero, overwriting matching rows in a copy of `existing_totals`.

    This is how any job behaves when it keeps its offsets but loses its state; `written` flags the
    affected days. The next offset to read per partition is committed to `offsets_reached` after
    the corresponding totals are written.
    """
    spark = messages.sparkSession
    totals_table = ParquetTable(spark, folder, OVERWRITTEN_DAILY_TOTALS)
    totals_table.seed(existing_totals.withColumn("written", lit(False)))
    offsets_table = ParquetTable(spark, folder, OFFSETS_REACHED)

    sales_day = when(is_accepted(TOTALS), day_of("transaction_date"))
    grouping_keys = ("transaction_date", "msg_partition")
    totals_and_offsets = (
        try_decode(messages, ["product_category"])
        .withColumn("transaction_date", sales_day)
        .groupingSets([[key] for key in grouping_keys], *grouping_keys)
        .agg(total().alias("total_sales"), _next_offset())
        .withColumn("written", lit(True))
    )

    def write_batch(batch: DataFrame, _: int) -> None:
        with cached(batch):
            totals_table.upsert(batch.filter(isnotnull("transaction_date")))
            _commit_offsets(
                offsets_table, group_id, batch.filter(isnotnull("msg_partition"))
            )

    return LiveTable(
        totals_table,
        Flow(
            totals_table.spec.name,
            totals_and_offsets,
            write_batch,
            get_small_state_config(spark),
        ),
    )


def continue_category_totals(
    messages: DataFrame, existing_totals: DataFrame, folder: str
) -> LiveTable:
    """Maintain running totals per category, starting from `existing_totals`.

    Writes are idempotent: each stores the opening total plus all sales since the cutover, so the
    opening total is counted once even if a batch is retried.
    """
    spark = messages.sparkSession
    opening_table = ParquetTable(spark, folder, OPENING_TOTALS)
    opening_table.seed(existing_totals)
    opening_totals = opening_table.read()
    totals_table = ParquetTable(spark, folder, CONTINUED_TOTALS)
    totals_table.seed(opening_totals.withColumn("new_messages", lit(0)))

    totals_since_cutover = (
        to_sales(decode_for_totals(messages))
        .groupBy(*CATEGORY.key)
        .agg(total().alias("new_sales"), count("*").alias("new_messages"))
    )

    def write_batch(batch: DataFrame, _: int) -> None:
        running_total = coalesce("total_sales", lit(0.0)) + col("new_sales")
        joined = batch.join(opening_totals, list(CATEGORY.key), "left")
        totals_table.upsert(joined.withColumn("total_sales", running_total))

    return LiveTable(
        totals_table,
        Flow(
            totals_table.spec.name,
            totals_since_cutover,
            write_batch,
            get_small_state_config(spark),
        ),
    )


def _next_offset() -> Column:
    return (F.max("msg_offset") + 1).alias("committed_offset")


def _commit_offsets(
    offsets_table: ParquetTable, group_id: str, offsets: DataFrame
) -> None:
    offsets_table.upsert(
        offsets.withColumns(
            {"consumer_group": lit(group_id), "committed_at": current_timestamp()}
        )
    )

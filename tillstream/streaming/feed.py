"""Change feed of sales totals, for consumers that subscribe to updates instead of polling."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    from_json,
    lit,
    struct,
    to_json,
    when,
)

from tillstream.functions.calendar import UTC
from tillstream.operators.totals import LEVELS, to_sales, aggregate_all_levels
from tillstream.operators.validate import decode_for_totals
from tillstream.schemas import DOUBLE, LONG, STRING, build_schema
from tillstream.sources.topic import Topic
from tillstream.streaming.runner import Flow, get_small_state_config

FEED_TOPIC = "sales_totals"
UPDATE_SCHEMA = build_schema(
    level=STRING, row_key=STRING, revision=LONG, total_sales=DOUBLE, transactions=LONG
)


def build_totals_feed(messages: DataFrame, feed: Topic, time_zone: str = UTC) -> Flow:
    """Build a flow that publishes one JSON message for each total that a batch changes.

    Each message carries the total's key and its full new value, so the topic can be compacted.
    `revision` increases with each batch, and consumers use it to ignore duplicates.
    """
    row_key = coalesce(
        *(when(col("level") == level.name, level.key_text()) for level in LEVELS)
    )
    sales_df = to_sales(decode_for_totals(messages), time_zone)
    totals_df = aggregate_all_levels(sales_df).withColumn("row_key", row_key)
    last_receipt = None

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Reuse the last receipt so that only a run's first batch has to look up the end offsets.
        nonlocal last_receipt
        updates_df = batch_df.withColumn("revision", lit(batch_id)).select(
            concat_ws("|", "level", "row_key").alias("msg_key"),
            to_json(struct(*UPDATE_SCHEMA.names)).alias("msg_value"),
        )
        last_receipt = feed.publish(updates_df, after=last_receipt)

    return Flow(
        "totals_feed",
        totals_df,
        publish_batch,
        get_small_state_config(messages.sparkSession),
    )


def read_updates(feed: Topic) -> DataFrame:
    """Read and deduplicate the updates in a feed."""
    updates_df = feed.read().select(
        from_json(col("msg_value").cast("string"), UPDATE_SCHEMA).alias("it")
    )
    return updates_df.select("it.*").dropDuplicates(["level", "row_key", "revision"])

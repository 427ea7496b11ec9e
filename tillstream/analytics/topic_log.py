"""Topic log analyses that need no decoding: offset gaps, partition skew and compaction."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    length,
    lit,
    when,
)

from tillstream.operators.ordered import OrderedGroups
from tillstream.operators.ranking import latest_per_key
from tillstream.storage import materialize


def find_offset_gaps(messages: DataFrame) -> DataFrame:
    """Return each range of missing offsets between consecutive messages in a partition."""
    positions = messages.select("msg_partition", "msg_offset", "msg_time")
    by_partition = OrderedGroups(positions, ["msg_partition"], ["msg_offset"])
    return (
        by_partition.with_previous(positions, "msg_offset", "msg_time")
        .select(
            "msg_partition",
            (col("previous_msg_offset") + 1).alias("first_missing"),
            (col("msg_offset") - 1).alias("last_missing"),
            (col("msg_offset") - col("previous_msg_offset") - 1).alias(
                "missing_offsets"
            ),
            col("previous_msg_time").alias("time_before"),
            col("msg_time").alias("time_after"),
        )
        .filter(col("missing_offsets") > 0)
    )


def compute_partition_skew(messages: DataFrame) -> DataFrame:
    """Compute each partition's volume, `load` relative to the mean, and top key's message count."""
    has_key = isnotnull("msg_key")
    partition_stats = materialize(
        messages.groupBy("msg_partition", "msg_key")
        .agg(count("*").alias("messages"), F.sum(length("msg_value")).alias("bytes"))
        .groupBy("msg_partition")
        .agg(
            F.sum("messages").alias("messages"),
            coalesce(F.sum("bytes"), lit(0)).alias("value_bytes"),
            count_if(has_key).alias("distinct_keys"),
            F.max(when(has_key, col("messages")).otherwise(0)).alias(
                "busiest_key_messages"
            ),
        )
    )
    mean_messages = partition_stats.agg(avg("messages")).scalar()
    return partition_stats.withColumn("load", col("messages") / mean_messages)


def compact_log(messages: DataFrame) -> DataFrame:
    """Keep the latest message per partition and key, unless it is a tombstone.

    All messages with a null key are retained.
    """
    keyed_messages = messages.filter(isnotnull("msg_key"))
    return (
        latest_per_key(keyed_messages, ["msg_partition", "msg_key"], ["msg_offset"])
        .filter(isnotnull("msg_value"))
        .unionByName(messages.filter(isnull("msg_key")))
    )

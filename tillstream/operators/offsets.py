"""Consumer group offset helpers."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, struct

# Maps partition to offset; may cover only some of a topic's partitions.
Offsets = Mapping[int, int]


def get_latest_commits(commits: DataFrame) -> DataFrame:
    """Return the current `committed_offset` per consumer group and partition.

    This is the most recent commit, which may not be the highest offset after a rewind.
    """
    latest = F.max(struct("committed_at", "committed_offset"))
    return commits.groupBy("consumer_group", "msg_partition").agg(
        latest["committed_offset"].alias("committed_offset")
    )


def get_end_offsets(messages: DataFrame) -> Offsets:
    """Return the offset after the last message in each partition."""
    return dict(
        messages.groupBy("msg_partition").agg(F.max("msg_offset") + 1).collect()
    )


def lookup_partition_offset(offsets: Offsets) -> Column:
    """Return the offset for a row's `msg_partition`, or null if there is none."""
    map_entries = ", ".join(
        f"{partition}L, {offset}L" for partition, offset in offsets.items()
    )
    return expr(f"cast(map({map_entries}) AS map<long, long>)[msg_partition]")


def is_unread(start_offsets: Offsets) -> Column:
    """Match messages at or after their partition's start offset, or all if it has none."""
    return coalesce(
        col("msg_offset") >= lookup_partition_offset(start_offsets), lit(True)
    )

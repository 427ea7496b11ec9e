"""Consumer group lag and offset rewinds.

To compute lag, each topic partition is split into segments at the committed offsets. Each message
is counted once, in its segment, regardless of the number of consumer groups. A group's lag is the
sum of the message counts of its remaining segments.
"""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    explode,
    isnotnull,
    lit,
    sequence,
    shiftleft,
    shiftright,
)

from tillstream.functions.money import to_cents, total
from tillstream.operators.decode import try_decode
from tillstream.operators.offsets import get_latest_commits
from tillstream.operators.ordered import OrderedGroups
from tillstream.operators.validate import TOTALS, is_accepted
from tillstream.storage import materialize

_CONSUMER_KEY = ("consumer_group", "msg_partition")
# Partitions are also split into blocks of 2**20 offsets to limit the number of segment boundaries
# that each message is compared with.
_BLOCK_BITS = 20


def compute_lag(messages: DataFrame, commits: DataFrame) -> DataFrame:
    """Compute the lag of each consumer group in each partition."""
    latest_commits = materialize(get_latest_commits(commits)).withColumnRenamed(
        "committed_offset", "cut"
    )
    segments = (
        _with_segment_start(messages, latest_commits)
        .groupBy("msg_partition", "cut")
        .agg(
            count("*").alias("messages"),
            F.min("msg_time").alias("oldest"),
            F.max("msg_offset").alias("highest"),
        )
    )
    consumer_offsets = (
        messages.select("msg_partition")
        .distinct()
        .withColumn(
            "groups", latest_commits.agg(collect_set("consumer_group")).scalar()
        )
        .select("msg_partition", explode("groups").alias("consumer_group"))
        .join(latest_commits, list(_CONSUMER_KEY), "left")
    )
    return (
        consumer_offsets.unionByName(segments, allowMissingColumns=True)
        .select(
            *_CONSUMER_KEY,
            col("cut").alias("committed_offset"),
            (F.max("highest").over(Window.partitionBy("msg_partition")) + 1).alias(
                "end_offset"
            ),
            coalesce(
                F.sum("messages").over(_remaining_segments_window()), lit(0)
            ).alias("unread_messages"),
            F.min("oldest").over(_remaining_segments_window()).alias("oldest_unread"),
        )
        .filter(isnotnull("consumer_group"))
    )


def find_rewinds(messages: DataFrame, commits: DataFrame) -> DataFrame:
    """Find commits that rewind the offset, with the count and accepted sales of replayed messages."""
    rewinds = materialize(_find_backward_commits(commits))
    replayed = try_decode(
        join_replayed_messages(messages, rewinds), ["product_category"]
    )
    return (
        replayed.unionByName(rewinds, allowMissingColumns=True)
        .groupBy(*rewinds.columns)
        .agg(
            count("msg_offset").alias("reread_messages"),
            to_cents(total(where=is_accepted(TOTALS))).alias("reread_sales"),
        )
    )


def join_replayed_messages(messages: DataFrame, rewinds: DataFrame) -> DataFrame:
    """Join each rewind to its partition's messages in `[committed_offset, previous_offset)`."""
    first_offset = col("committed_offset")
    last_offset = col("previous_offset") - 1
    blocks = sequence(
        shiftright(first_offset, _BLOCK_BITS), shiftright(last_offset, _BLOCK_BITS)
    )
    return (
        messages.withColumn("block", shiftright("msg_offset", _BLOCK_BITS))
        .join(rewinds.withColumn("block", explode(blocks)), ["msg_partition", "block"])
        .filter(col("msg_offset").between(first_offset, last_offset))
    )


def _find_backward_commits(commits: DataFrame) -> DataFrame:
    order_by = ["committed_at", "committed_offset"]
    distinct_commits = commits.select(*_CONSUMER_KEY, *order_by).distinct()
    return (
        OrderedGroups(distinct_commits, _CONSUMER_KEY, order_by)
        .with_previous(distinct_commits, "committed_offset")
        .withColumnRenamed("previous_committed_offset", "previous_offset")
        .filter(col("committed_offset") < col("previous_offset"))
    )


def _with_segment_start(messages: DataFrame, boundaries: DataFrame) -> DataFrame:
    """Add a `cut` column containing the start offset of each message's segment."""
    blocks = boundaries.groupBy(
        "msg_partition", shiftright("cut", _BLOCK_BITS).alias("block")
    )
    candidate_starts = F.filter("cuts", lambda boundary: boundary <= col("msg_offset"))
    segment_start = coalesce(
        array_max(candidate_starts), shiftleft("block", _BLOCK_BITS)
    )
    return (
        messages.withColumn("block", shiftright("msg_offset", _BLOCK_BITS))
        .join(
            blocks.agg(collect_set("cut").alias("cuts")),
            ["msg_partition", "block"],
            "left",
        )
        .select(*messages.columns, segment_start.alias("cut"))
    )


def _remaining_segments_window() -> WindowSpec:
    """Return a window over the segments that start at or after the current row's `cut`.

    Nulls sort last, so the frame of a row with no committed offset covers every segment.
    """
    return Window.partitionBy("msg_partition").orderBy(desc("cut"))

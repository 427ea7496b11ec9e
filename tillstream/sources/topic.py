"""Transaction message topics, backed by Kafka or by a directory of Parquet files.

Both implementations return rows in the message schema, so every job can run on either.
"""

import json
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field, replace
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    crc32,
    current_timestamp,
    length,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from tillstream.operators.frames import cached
from tillstream.operators.offsets import (
    Offsets,
    get_end_offsets,
    is_unread,
    lookup_partition_offset,
)
from tillstream.schemas import MESSAGE, POSITION
from tillstream.sources.splits import spread_if_few_splits
from tillstream.storage import HadoopPath

DEFAULT_TOPIC = "product_transactions"
DEFAULT_PARTITIONS = 12

# Maps each message schema column to its column in Spark's Kafka source.
_KAFKA_COLUMNS = {
    "msg_offset": "offset",
    "msg_partition": "partition",
    "topic": "topic",
    "msg_key": "key",
    "msg_value": "value",
    "msg_time": "timestamp",
    "time_type": "timestampType",
}
_LOG_APPEND_TIME = 1
# Sentinel that Spark's Kafka source interprets as a partition's earliest offset.
_EARLIEST_OFFSET = -2
# Per-core limits that keep micro-batches small enough to cache when processing a backlog.
_BATCH_BYTES_PER_CORE = 128 * 2**20
_BATCH_MESSAGES_PER_CORE = 1_000_000


class Topic(Protocol):
    """A log of keyed messages."""

    name: str

    def starting_at(self, offsets: Offsets) -> "Topic":
        """Return a copy that reads from `offsets`. Unlisted partitions are read in full."""

    def read(self, spread: bool = False) -> DataFrame:
        """Read all available messages. `spread` requests enough partitions to use every core."""

    def stream(self, spread: bool = False) -> DataFrame:
        """Stream messages from the starting offsets, unless resuming from a checkpoint."""

    def publish(self, messages: DataFrame, after: "Receipt | None" = None) -> "Receipt":
        """Append a message for each row's `msg_key` and `msg_value`.

        A topic's only producer can pass its previous receipt as `after` to skip the offset lookup.
        """


@dataclass(frozen=True)
class Receipt:
    """The result of a `publish` call, with each partition's end offset where known.

    `placed()` returns the `msg_key`, partition and offset of each message the call appended.
    """

    ends: Offsets
    placed: Callable[[], DataFrame]


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires the `spark-sql-kafka` connector, which receives `options`.

    Seeking to `start` fails unless `partitions` matches the topic's partition count.
    """

    spark: SparkSession
    bootstrap_servers: str
    name: str = DEFAULT_TOPIC
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    partitions: int = DEFAULT_PARTITIONS
    start: Offsets = field(default_factory=dict)

    def starting_at(self, offsets: Offsets) -> "KafkaTopic":
        return replace(self, start=offsets)

    def read(self, spread: bool = False) -> DataFrame:
        reader = self.spark.read.format("kafka").options(**self.source_options(spread))
        return from_kafka(reader.load())

    def stream(self, spread: bool = False) -> DataFrame:
        max_offsets = (
            _BATCH_MESSAGES_PER_CORE * self.spark.sparkContext.defaultParallelism
        )
        reader = self.spark.readStream.format("kafka").option(
            "maxOffsetsPerTrigger", max_offsets
        )
        return from_kafka(reader.options(**self.source_options(spread)).load())

    def publish(self, messages: DataFrame, after: Receipt | None = None) -> Receipt:
        """Publish messages and wait for acknowledgement. The connector does not report offsets."""
        to_kafka(messages).write.format("kafka").options(**self.sink_options()).save()
        null_position_cols = [lit(None).cast("long").alias(name) for name in POSITION]
        return Receipt({}, lambda: messages.select("msg_key", *null_position_cols))

    def source_options(self, spread: bool = False) -> dict[str, str]:
        options = {
            "kafka.bootstrap.servers": self.bootstrap_servers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
        }
        if self.start:
            offsets = dict.fromkeys(range(self.partitions), _EARLIEST_OFFSET) | dict(
                self.start
            )
            options["startingOffsets"] = json.dumps({self.name: offsets})
        if spread:
            options["minPartitions"] = str(self.spark.sparkContext.defaultParallelism)
        return {**options, **self.options}

    def sink_options(self) -> dict[str, str]:
        options = {
            "kafka.bootstrap.servers": self.bootstrap_servers,
            "topic": self.name,
        }
        return {**options, **self.options}


def value_size_bytes() -> Column:
    """Return the size of the message value in bytes, or null for a tombstone."""
    return length("msg_value").cast("bigint").alias("value_bytes")


def from_kafka(records: DataFrame) -> DataFrame:
    """Convert records from Spark's Kafka source to the message schema."""
    return records.select(
        *(
            F.col(_KAFKA_COLUMNS[col.name]).cast(col.dataType).alias(col.name)
            for col in MESSAGE
        )
    )


def to_kafka(messages: DataFrame) -> DataFrame:
    """Convert messages to the binary key and value columns that Spark's Kafka sink expects."""
    return messages.select(
        F.col("msg_key").cast("binary").alias("key"),
        F.col("msg_value").cast("binary").alias("value"),
    )


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by a Parquet file or directory. Supports only one producer at a time.

    `partitions` applies to publishing. `files_per_batch` limits each micro-batch by file count
    instead of the default byte limit.
    """

    spark: SparkSession
    path: str
    name: str = DEFAULT_TOPIC
    partitions: int = DEFAULT_PARTITIONS
    files_per_batch: int | None = None
    start: Offsets = field(default_factory=dict)

    def starting_at(self, offsets: Offsets) -> "FolderTopic":
        return replace(self, start=offsets)

    def read(self, spread: bool = False) -> DataFrame:
        return self._messages(
            self.spark.read.schema(MESSAGE).parquet(self.path), spread
        )

    def stream(self, spread: bool = False) -> DataFrame:
        reader = self.spark.readStream.schema(MESSAGE)
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        else:
            num_cores = self.spark.sparkContext.defaultParallelism
            reader = reader.option(
                "maxBytesPerTrigger", _BATCH_BYTES_PER_CORE * num_cores
            )
        return self._messages(reader.parquet(self._stream_path()), spread)

    def publish(self, messages: DataFrame, after: Receipt | None = None) -> Receipt:
        """Append messages, hash-partitioned by key. Partition offsets are contiguous from 0."""
        HadoopPath(self.spark, self.path).make_folder()
        start_offsets = after.ends if after else self._end_offsets()
        partition_hash = crc32(coalesce("msg_key", "msg_value", lit(b"")))
        partitioned_df = (
            to_kafka(messages)
            .toDF("msg_key", "msg_value")
            .withColumn("msg_partition", partition_hash % self.partitions)
            .sortWithinPartitions("msg_partition")
            .withColumns(
                {"task": spark_partition_id(), "row": monotonically_increasing_id()}
            )
        )
        # Row IDs are consecutive per task and topic partition, so shifting them gives the offsets.
        ranges_df = partitioned_df.groupBy("task", "msg_partition").agg(
            F.min("row").alias("first_row"), count("*").alias("rows")
        )
        running_count = F.sum("rows").over(
            Window.partitionBy("msg_partition").orderBy("task")
        )
        ranges_df = ranges_df.withColumn(
            "end",
            coalesce(lookup_partition_offset(start_offsets), lit(0)) + running_count,
        )
        metadata_cols = {
            "msg_offset": F.col("end")
            - F.col("rows")
            + F.col("row")
            - F.col("first_row"),
            "topic": lit(self.name),
            "msg_time": current_timestamp(),
            "time_type": lit(_LOG_APPEND_TIME),
        }
        with cached(partitioned_df), cached(ranges_df):
            end_offsets = dict(ranges_df.groupBy("msg_partition").max("end").collect())
            output_df = partitioned_df.join(
                ranges_df, ["task", "msg_partition"]
            ).withColumns(metadata_cols)
            output_df.select(*MESSAGE.names).write.mode("append").parquet(self.path)

        def read_published_positions() -> DataFrame:
            published_df = (
                self.starting_at(start_offsets).read().filter(~is_unread(end_offsets))
            )
            return published_df.select("msg_key", *POSITION)

        return Receipt({**start_offsets, **end_offsets}, read_published_positions)

    def _end_offsets(self) -> Offsets:
        has_files = any(HadoopPath(self.spark, self.path).data_file_sizes())
        return get_end_offsets(self.starting_at({}).read()) if has_files else {}

    def _messages(self, df: DataFrame, spread: bool) -> DataFrame:
        df = df.select(*MESSAGE.names)
        if self.start:
            df = df.filter(is_unread(self.start))
        return spread_if_few_splits(df, self.path, POSITION) if spread else df

    def _stream_path(self) -> str:
        """Return the source path, as a glob for a single file, which Spark can't stream directly."""
        if not HadoopPath(self.spark, self.path).is_file():
            return self.path
        parent_dir, separator, filename = self.path.rpartition("/")
        return f"{parent_dir}{separator}{{{filename}}}"

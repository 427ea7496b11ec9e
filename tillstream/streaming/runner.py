"""Utilities to start, monitor and stop streaming queries."""

import threading
from collections.abc import Callable, Mapping, Sequence
from contextlib import ExitStack
from dataclasses import dataclass, field
from functools import partial

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillstream.concurrency import run_together
from tillstream.operators.frames import cached
from tillstream.session import overridden, get_shuffle_partitions
from tillstream.sinks.tables import KeyedTable
from tillstream.streaming.progress import BatchReport, ProgressListener

DEFAULT_INTERVAL_SECONDS = 1.0
PLAIN_CHECKPOINTS_CONFIG_KEY = "spark.tillstream.plainCheckpointFiles"
# Use RocksDB for state that grows with the number of transactions and must stay off-heap.
LARGE_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the row count would require a read before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_POLL_INTERVAL_SECONDS = 0.5
_BASE_QUERY_CONFIG = {
    # Batches are cached for only seconds, so compression is not worth the cost.
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
    # Let AQE coalesce the partitions of a small cached batch, so that fewer files are written.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Otherwise each query would start its own Python workers on every executor.
    "spark.sql.artifact.isolation.enabled": "false",
}
# On a local disk, Hadoop already keeps checksums and renames are atomic, whereas Spark's default
# checkpoint file manager spawns several processes per file. Set PLAIN_CHECKPOINTS_CONFIG_KEY to
# opt in to this config.
_PLAIN_CHECKPOINTS_CONFIG = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing"
        ".FileSystemBasedCheckpointFileManager"
    ),
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
}


@dataclass(frozen=True)
class Schedule:
    """The trigger interval, stop event and per-batch callback for a flow.

    A flow triggers and checkpoints at most one batch per interval. It runs until `stop` is set or,
    if there is no stop event, until all available data has been processed.
    """

    interval_seconds: float = 0.0
    stop: threading.Event | None = None
    on_batch: Callable[[BatchReport], None] | None = None


@dataclass(frozen=True)
class Flow:
    """A streaming query that passes new or updated `rows` to `write(batch_df, batch_id)`.

    The last batch may be replayed after a restart, so `write` must be idempotent.
    `settings` are session config overrides for this query only. `lookups` are DataFrames that
    every batch reads, which stay cached on the executors while the flow runs.
    """

    name: str
    rows: DataFrame
    write: Callable[[DataFrame, int], None]
    settings: Mapping[str, str] = field(default_factory=dict)
    lookups: Sequence[DataFrame] = ()

    def run(self, folder: str, schedule: Schedule | None = None) -> None:
        """Start or resume from the checkpoint in `folder`. Write errors are re-raised unwrapped."""
        write_errors: list[Exception] = []

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            try:
                self.write(batch_df, batch_id)
            except Exception as error:
                # A long error message causes a stack overflow in Spark, masking the root cause.
                write_errors.append(error)
                raise RuntimeError(f"Could not write batch {batch_id}") from None

        spark = self.rows.sparkSession
        writer = self.rows.writeStream.outputMode("update").foreachBatch(write_batch)
        try:
            with ExitStack() as stack:
                for lookup_df in self.lookups:
                    stack.enter_context(cached(lookup_df)).count()
                run_query(spark, writer, self.name, folder, schedule, self.settings)
        except StreamingQueryException:
            if write_errors:
                raise write_errors[0] from write_errors[0].__cause__
            raise


@dataclass(frozen=True)
class LiveTable:
    """A table and the flow that updates it and its side outputs.

    `bookkeeping` lists internal columns that only the flow uses.
    """

    table: KeyedTable
    flow: Flow
    bookkeeping: Sequence[str] = ()

    def run(self, folder: str, schedule: Schedule | None = None) -> DataFrame:
        """Run the flow with its checkpoint in `folder`, then read the table."""
        self.flow.run(folder, schedule)
        return self.table.read().drop(*self.bookkeeping)


def build_upsert_table(
    df: DataFrame, table: KeyedTable, settings: Mapping[str, str] | None = None
) -> LiveTable:
    """Pair `table` with a flow of the same name that upserts each batch of `df` into it."""
    output_df = df.select(*table.spec.written.names)
    flow = Flow(
        table.spec.name,
        output_df,
        lambda batch_df, _: table.upsert(batch_df),
        settings or {},
    )
    return LiveTable(table, flow)


def get_small_state_config(spark: SparkSession) -> dict[str, str]:
    """Return config capping state partitions for calendar totals, as each writes a file per batch."""
    num_partitions = min(
        get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism
    )
    return {"spark.sql.shuffle.partitions": str(num_partitions)}


def get_checkpoint_dir(folder: str, query_name: str) -> str:
    """Return the directory for a query's offsets and any state that must stay in sync with them."""
    return f"{folder}/checkpoints/{query_name}"


def fan_out(
    batch_df: DataFrame, writers: Mapping[str, Callable[[DataFrame], None]]
) -> None:
    """Cache a batch and, unless it is empty, pass it to all `writers` concurrently."""
    with cached(batch_df):
        if batch_df.count():
            actions = {
                name: partial(write, batch_df) for name, write in writers.items()
            }
            run_together(batch_df.sparkSession, actions)


def run_query(
    spark: SparkSession,
    writer: DataStreamWriter,
    name: str,
    folder: str,
    schedule: Schedule | None = None,
    settings: Mapping[str, str] | None = None,
) -> None:
    """Run a named query according to `schedule`, by default until available data is processed."""
    schedule = schedule or Schedule()
    if schedule.stop or schedule.interval_seconds:
        writer = writer.trigger(
            processingTime=f"{schedule.interval_seconds:.3f} seconds"
        )
    else:
        writer = writer.trigger(availableNow=True)
    use_plain_checkpoints = (
        spark.conf.get(PLAIN_CHECKPOINTS_CONFIG_KEY, "false").lower() == "true"
    )
    checkpoint_config = _PLAIN_CHECKPOINTS_CONFIG if use_plain_checkpoints else {}
    listener = ProgressListener(name, schedule.on_batch) if schedule.on_batch else None

    with ExitStack() as stack:
        if listener:
            spark.streams.addListener(listener)
            stack.callback(spark.streams.removeListener, listener)
        with overridden(
            spark, {**_BASE_QUERY_CONFIG, **checkpoint_config, **(settings or {})}
        ):
            query = writer.start(
                queryName=name, checkpointLocation=get_checkpoint_dir(folder, name)
            )
        if listener:
            stack.callback(listener.await_last_report, query)
        stack.callback(query.stop)
        _await_completion(query, schedule)


def _await_completion(query: StreamingQuery, schedule: Schedule) -> None:
    if schedule.stop:
        while not (
            query.awaitTermination(_POLL_INTERVAL_SECONDS) or schedule.stop.is_set()
        ):
            continue
    elif schedule.interval_seconds:
        query.processAllAvailable()
    else:
        query.awaitTermination()

"""Recovery simulation for the worst-case failure: a batch is written but not committed."""

from contextlib import suppress
from dataclasses import replace
from itertools import islice

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, lit

from tillstream.functions.money import total
from tillstream.operators.frames import cached, create_labels_df
from tillstream.sinks.targets import Targets, contents, open_targets
from tillstream.sources.topic import FolderTopic
from tillstream.storage import HadoopPath, materialize
from tillstream.streaming.job import job_flow
from tillstream.streaming.runner import Flow


class InjectedFailure(Exception):
    """Raised to fail a query after a batch is written but before the commit log records it."""


def simulate_restart(
    topic: FolderTopic, first_run_filter: Column, folder: str
) -> DataFrame:
    """Run the main job twice in a new `folder` and return the target metrics after each run.

    Messages are replayed into a dedicated topic. The first run processes those matching
    `first_run_filter` in several batches and fails after writing the last. The second skips the
    committed batches, retries the uncommitted one, and then processes the remaining messages.
    """
    spark = topic.spark
    messages = topic.read(spread=True)
    replay_path = f"{folder}/topic"
    messages.filter(first_run_filter).write.parquet(replay_path)
    num_cores = spark.sparkContext.defaultParallelism
    num_files = len(
        list(islice(HadoopPath(spark, replay_path).data_file_sizes(), 2 * num_cores))
    )
    first_source = FolderTopic(
        spark, replay_path, files_per_batch=max(-(-num_files // 2), 1)
    )

    targets = open_targets(spark, folder)
    flow = job_flow(first_source.stream(), targets, folder)
    run_until_injected_failure(flow, first_source.read().count(), folder)
    stopped_metrics_df = materialize(_compute_target_metrics(targets, "stopped"))

    messages.filter(~first_run_filter).write.mode("append").parquet(replay_path)
    targets = open_targets(spark, folder)
    job_flow(FolderTopic(spark, replay_path).stream(), targets, folder).run(folder)
    return stopped_metrics_df.unionByName(_compute_target_metrics(targets, "resumed"))


def run_until_injected_failure(flow: Flow, fail_after_rows: int, folder: str) -> None:
    """Run a flow until it has written `fail_after_rows` rows, leaving the last batch uncommitted."""
    rows_written = 0

    def write_then_fail(batch_df: DataFrame, batch_id: int) -> None:
        nonlocal rows_written
        with cached(batch_df):
            rows_written += batch_df.count()
            flow.write(batch_df, batch_id)
        if rows_written >= fail_after_rows:
            raise InjectedFailure

    with suppress(InjectedFailure):
        replace(flow, write=write_then_fail).run(folder)


def _compute_target_metrics(targets: Targets, phase: str) -> DataFrame:
    contents_df = contents(targets)
    target_names_df = create_labels_df(
        contents_df.sparkSession, "target", list(targets.outputs)
    )
    return (
        contents_df.unionByName(target_names_df, allowMissingColumns=True)
        .groupBy(lit(phase).alias("phase"), "target")
        .agg(count("row_key").alias("row_count"), total("amount").alias("amount_sum"))
    )

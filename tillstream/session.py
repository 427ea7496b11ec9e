"""Spark session setup for the CLI, and temporary configuration overrides."""

import math
import threading
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.ui.enabled": "false",
    # Every micro-batch is replanned, so fixed planning overhead dominates latency.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.ui.explainMode": "simple",
}
GROUP_ROWS_SETTING = "spark.tillstream.maxGroupRows"

_DEFAULT_GROUP_ROWS = 100_000
_TASK_ROWS = 1_000_000
_settings_lock = threading.RLock()


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Return the active session, or create one with the library defaults and `settings`."""
    builder = SparkSession.builder.appName("tillstream")
    merged_settings = {**DEFAULT_SETTINGS, **(settings or {})}
    return (
        SparkSession.getActiveSession()
        or builder.config(map=merged_settings).getOrCreate()
    )


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply `settings` to the session, restoring the previous values on exit."""
    with _settings_lock:
        previous_settings = {name: spark.conf.get(name, None) for name in settings}
        try:
            for name, value in settings.items():
                spark.conf.set(name, value)
            yield
        finally:
            for name, value in previous_settings.items():
                if value is None:
                    spark.conf.unset(name)
                else:
                    spark.conf.set(name, value)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_task_count(spark: SparkSession, rows: int) -> int:
    """Estimate the tasks needed to fit `rows` narrow rows in memory, with at least one per core."""
    return max(math.ceil(rows / _TASK_ROWS), spark.sparkContext.defaultParallelism)


def get_max_group_rows(spark: SparkSession) -> int:
    """Return the row count above which a key's rows are split across multiple tasks."""
    return max(int(spark.conf.get(GROUP_ROWS_SETTING, str(_DEFAULT_GROUP_ROWS))), 2)


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, with all tasks running in the driver process."""
    return spark.sparkContext.master.partition("[")[0] == "local"

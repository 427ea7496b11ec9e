"""Per-batch reporting of input and output row counts for streaming queries."""

import logging
import threading
from collections import defaultdict
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener
from pyspark.sql.streaming.listener import (
    QueryProgressEvent,
    QueryStartedEvent,
    QueryTerminatedEvent,
)

log = logging.getLogger(__name__)

_LAST_REPORT_TIMEOUT_SECONDS = 30


@dataclass(frozen=True)
class BatchReport:
    """Metrics for one micro-batch. `rows_sent` maps each output name to its row count."""

    name: str
    batch_id: int
    rows_read: int
    rows_sent: Mapping[str, int]


def log_report(report: BatchReport) -> None:
    """Log a one-line summary of a batch."""
    output_summary = "".join(
        f", {count} for {output}" for output, count in report.rows_sent.items()
    )
    log.info(
        "%s: batch %d read %d rows%s",
        report.name,
        report.batch_id,
        report.rows_read,
        output_summary,
    )


class ProgressListener(StreamingQueryListener):
    """Calls `on_batch` after each batch of the query called `name`."""

    def __init__(self, name: str, on_batch: Callable[[BatchReport], None]):
        self._name = name
        self._on_batch = on_batch
        self._ended: dict[str, threading.Event] = defaultdict(threading.Event)

    def onQueryStarted(self, event: QueryStartedEvent) -> None:
        self._ended[str(event.runId)].clear()

    def onQueryProgress(self, event: QueryProgressEvent) -> None:
        progress = event.progress
        if progress.name != self._name:
            return
        rows_sent = {
            output: count
            for metrics in progress.observedMetrics.values()
            for output, count in metrics.asDict().items()
        }
        self._on_batch(
            BatchReport(
                progress.name, progress.batchId, progress.numInputRows, rows_sent
            )
        )

    def onQueryTerminated(self, event: QueryTerminatedEvent) -> None:
        self._ended[str(event.runId)].set()

    def await_last_report(self, query: StreamingQuery) -> None:
        """Wait for the termination event. Events are async but ordered, so it follows all reports."""
        self._ended[query.runId].wait(_LAST_REPORT_TIMEOUT_SECONDS)

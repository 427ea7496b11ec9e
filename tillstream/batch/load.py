"""Batch loading of archived messages. Each job is safe to rerun after a failure."""

import datetime as dt
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnull, lit, struct, when

from tillstream.concurrency import run_together
from tillstream.functions.calendar import UTC, to_micros
from tillstream.operators.decode import try_decode
from tillstream.operators.frames import union_all
from tillstream.operators.offsets import get_end_offsets
from tillstream.operators.totals import AggregationLevel, to_sales, aggregate_all_levels
from tillstream.operators.validate import (
    TRANSACTION_TABLE,
    filter_accepted,
    rejects,
    clear_accepted_payloads,
)
from tillstream.operators.versions import (
    get_latest_versions,
    merge_with_actions,
    apply_upserts,
)
from tillstream.sinks.handover import Handover, announce_backfill, totals_path
from tillstream.sinks.parquet_table import ParquetTable
from tillstream.sinks.tables import KeyedTable
from tillstream.sinks.targets import Targets, upsert_totals
from tillstream.storage import materialize


def merge_messages(
    messages: DataFrame, table: ParquetTable, reject_table: KeyedTable
) -> DataFrame:
    """Upsert the latest message per id and return the merged rows with their merge actions.

    Only changes are written. Existing rows are not rewritten, so a failure cannot corrupt them.
    """
    decode_results = _decode_and_materialize(messages, [TRANSACTION_TABLE])
    existing = table.read_versioned()
    changes = get_latest_versions(filter_accepted(decode_results, TRANSACTION_TABLE))
    rejected = rejects(decode_results, [TRANSACTION_TABLE])
    run_together(
        messages.sparkSession,
        {
            table.spec.name: partial(table.upsert, changes),
            reject_table.spec.name: partial(reject_table.upsert, rejected),
        },
    )
    return merge_with_actions(existing, table.read_last_write())


def backfill(
    existing: DataFrame,
    messages: DataFrame,
    targets: Targets,
    stream_dir: str,
    time_zone: str = UTC,
    until: dt.datetime | None = None,
) -> None:
    """Rebuild all five outputs from the existing rows and the messages that arrived before `until`.

    Unlike in the streaming job, totals count only the latest version of each transaction. A stream
    started later in `stream_dir` resumes from these totals and processes the remaining messages.
    """
    spark = existing.sparkSession
    is_included = col("msg_time") < until if until else lit(True)
    decode_results = _decode_and_materialize(
        messages.filter(is_included), targets.validated
    )
    backfill_id = announce_backfill(spark, stream_dir)
    latest = apply_upserts(existing, filter_accepted(decode_results, TRANSACTION_TABLE))
    merged = targets.transactions.replace(latest)

    def replace_totals() -> None:
        aggregate_all_levels(to_sales(merged, time_zone)).write.parquet(
            totals_path(stream_dir, backfill_id)
        )
        totals = spark.read.parquet(totals_path(stream_dir, backfill_id))
        for level, table in targets.totals.items():
            table.replace(level.rows_of(totals))

    run_together(
        spark,
        {
            "rejects": partial(
                targets.rejects.upsert, rejects(decode_results, targets.validated)
            ),
            "totals": replace_totals,
            "search_index": partial(targets.index.replace, merged, targets.rejects),
        },
    )

    # Arrival times can be out of offset order, so an excluded message may precede the end offset.
    end_offsets = get_end_offsets(decode_results)
    pending_offsets = dict(
        messages.filter(~is_included)
        .groupBy("msg_partition")
        .min("msg_offset")
        .collect()
    )
    start_offsets = {
        partition: min(end, pending_offsets.get(partition, end))
        for partition, end in end_offsets.items()
    }
    until_micros = until and to_micros(
        until.astimezone(dt.UTC) - dt.datetime.fromtimestamp(0, dt.UTC)
    )
    Handover(backfill_id, time_zone, start_offsets, end_offsets, until_micros).record(
        spark, stream_dir
    )


def refresh_totals(
    transactions: DataFrame,
    tables: Mapping[AggregationLevel, ParquetTable],
    time_zone: str = UTC,
) -> DataFrame:
    """Recompute and upsert the totals, then return all rows with their merge actions."""
    totals = materialize(aggregate_all_levels(to_sales(transactions, time_zone)))
    existing = {level: table.read() for level, table in tables.items()}
    upsert_totals(totals, tables)

    def union_levels(
        totals_by_level: Mapping[AggregationLevel, DataFrame], alias: str
    ) -> DataFrame:
        return union_all(
            totals_by_level[level].select(
                lit(table.spec.name).alias("target"),
                level.key_text().alias("row_key"),
                struct("total_sales").alias(alias),
            )
            for level, table in tables.items()
        )

    upserted = {level: table.read_last_write() for level, table in tables.items()}
    action = (
        when(isnull("old"), "inserted")
        .when(isnull("new"), "kept")
        .otherwise("replaced")
    )
    return (
        union_levels(existing, "old")
        .join(union_levels(upserted, "new"), ["target", "row_key"], "full")
        .select(
            "target",
            "row_key",
            coalesce("new", "old")["total_sales"].alias("total_sales"),
            action.alias("action"),
        )
    )


def _decode_and_materialize(messages: DataFrame, targets: list[str]) -> DataFrame:
    return materialize(clear_accepted_payloads(try_decode(messages), targets))

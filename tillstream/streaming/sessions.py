"""Customer sessionization that allows late purchases to extend or merge sessions.

Spark's `session_window` would drop purchases behind its watermark, cannot count distinct IDs, and
sorts all of a customer's purchases in one task. Instead, purchases are pre-aggregated into time
slots the length of the session gap. Two purchases in the same slot always share a session, so
sessions can be derived from each slot's first and last timestamps. With the default gap, a
customer has at most 48 slots per day.

Purchases are never reread. The state store identifies which transaction IDs are new to a slot, and
each session stores their count as `visits`, which is summed when sessions merge. Only a correction
can put an ID in a second slot. These duplicates are tracked in a separate table, and those within
the same session are subtracted from its transaction count.
"""

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    arrays_zip,
    asc_nulls_last,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    current_timestamp,
    explode,
    inline,
    isnotnull,
    isnull,
    lit,
    size,
    sort_array,
    stack,
    struct,
    when,
)

from tillstream.functions.calendar import to_micros, micros_between, slot_number
from tillstream.functions.logic import all_not_null
from tillstream.operators.decode import decode
from tillstream.operators.frames import cached, deduplicate_within_batches
from tillstream.schemas import LONG, STRING, TIMESTAMP, build_schema
from tillstream.sinks.parquet_table import ParquetTable
from tillstream.sinks.tables import TableSpec
from tillstream.streaming.runner import LARGE_STATE_CONFIG, Flow, LiveTable

SESSION_GAP = dt.timedelta(minutes=30)

SESSIONS = TableSpec(
    "sessions",
    build_schema(
        customer_id=STRING,
        session_start=TIMESTAMP,
        session_end=TIMESTAMP,
        transactions=LONG,
        visits=LONG,
    ),
    ("customer_id", "session_start"),
)
# One row for each of a transaction ID's slots after its first, paired with its previous slot.
SESSION_DUPLICATES = TableSpec(
    "session_repeats",
    build_schema(
        customer_id=STRING, transaction_id=STRING, slot=LONG, earlier_slot=LONG
    ),
    ("customer_id", "transaction_id", "slot"),
)


def customer_sessions(
    messages: DataFrame, folder: str, gap: dt.timedelta = SESSION_GAP
) -> LiveTable:
    """Group each customer's purchases into sessions with at most `gap` between purchases.

    Each batch upserts the sessions it affects and deletes those merged into another session.
    """
    spark = messages.sparkSession
    sessions_table = ParquetTable(spark, folder, SESSIONS)
    duplicates_table = ParquetTable(spark, folder, SESSION_DUPLICATES)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            duplicates_table.upsert(_find_duplicates(batch))
            if sessions_table.ends_with_batch(batch_id):
                return
            customers = batch.select("customer_id").distinct()
            stored_state = sessions_table.read_versioned(
                customers
            ), duplicates_table.read_versioned(customers)
            changes = _add_merged_session_rows(
                _get_affected_sessions(*stored_state, batch, gap)
            )
            sessions_table.upsert(changes, delete_if=col("absorbed"), batch_id=batch_id)

    flow = Flow(
        sessions_table.spec.name,
        _get_batch_updates(messages, gap),
        write_batch,
        LARGE_STATE_CONFIG,
    )
    return LiveTable(sessions_table, flow, bookkeeping=["visits"])


def _get_batch_updates(messages: DataFrame, gap: dt.timedelta) -> DataFrame:
    """Return the slot-level and transaction-level updates for each batch.

    Rows with a `slot` hold its `first` and `last` timestamps. Rows with a `transaction_id` hold
    all `slots` for that ID and the `new_slots` added by the current batch.
    """
    id_and_time_rows = stack(
        lit(2), "transaction_id", lit(None), lit(None), "transaction_date"
    )
    slot_records = (
        decode(messages, ["transaction_id", "customer_id"])
        .filter(all_not_null("transaction_id", "customer_id", "transaction_date"))
        .select(
            "customer_id",
            slot_number("transaction_date", gap).alias("number"),
            id_and_time_rows.alias("transaction_id", "moment"),
        )
    )
    # In a streaming query this is the batch timestamp, which is stable across retries.
    batch_timestamp = current_timestamp()
    is_timestamp_row = isnotnull("moment")
    slot_occurrence = when(~is_timestamp_row, struct("number", "batch"))
    return (
        deduplicate_within_batches(slot_records)
        .dropDuplicates()
        .withColumns(
            {"batch": batch_timestamp, "slot": when(is_timestamp_row, col("number"))}
        )
        .groupBy("customer_id", "transaction_id", "slot")
        .agg(
            F.min("moment").alias("first"),
            F.max("moment").alias("last"),
            collect_list(slot_occurrence).alias("seen"),
        )
        .withColumn("slots", sort_array("seen.number"))
        .withColumn(
            "new_slots",
            F.filter("seen", lambda x: x["batch"] == batch_timestamp)["number"],
        )
        .drop("seen")
    )


def _find_duplicates(updates: DataFrame) -> DataFrame:
    slot_pairs = arrays_zip(F.slice("slots", 2, size("slots")), "slots")
    return (
        updates.filter(size("slots") > 1)
        .select(
            "customer_id",
            "transaction_id",
            inline(slot_pairs).alias("slot", "earlier_slot"),
        )
        .filter(all_not_null("slot"))
    )


def _get_affected_sessions(
    sessions: DataFrame, duplicates: DataFrame, updates: DataFrame, gap: dt.timedelta
) -> DataFrame:
    """Recompute the sessions affected by `updates`.

    `former_starts` lists the start times of the existing sessions merged into each result.
    """
    existing_sessions = sessions.select(
        "customer_id",
        slot_number("session_start", gap).alias("slot"),
        col("session_start").alias("first"),
        col("session_end").alias("last"),
        "visits",
        lit(False).alias("fresh"),
    )
    affected_slots = when(isnull("slot"), col("new_slots")).otherwise(array("slot"))
    slot_updates = (
        updates.withColumn("slot", explode(affected_slots))
        .groupBy("customer_id", "slot")
        .agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            count("transaction_id").alias("visits"),
        )
        .withColumn("fresh", lit(True))
    )
    duplicate_counts = duplicates.groupBy("customer_id", "slot", "earlier_slot").count()

    customer_window = Window.partitionBy("customer_id").orderBy(
        "slot", asc_nulls_last("first"), "fresh"
    )
    previous_end = F.max("last").over(
        customer_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_session_start = coalesce(
        micros_between(previous_end, "first") > to_micros(gap), isnotnull("first")
    )
    in_session_duplicates = when(
        col("earlier_slot") >= col("first_slot"), col("count")
    ).otherwise(0)
    return (
        existing_sessions.unionByName(slot_updates)
        .unionByName(duplicate_counts, allowMissingColumns=True)
        .withColumn("opened", when(is_session_start, col("slot")))
        .withColumn("first_slot", F.max("opened").over(customer_window))
        .groupBy("customer_id", "first_slot")
        .agg(
            F.min("first").alias("start"),
            F.max("last").alias("session_end"),
            F.sum("visits").alias("visits"),
            (F.sum("visits") - F.sum(in_session_duplicates)).alias("transactions"),
            bool_or("fresh").alias("fresh"),
            collect_list(when(~col("fresh"), col("first"))).alias("former_starts"),
        )
        .filter("fresh")
    )


def _add_merged_session_rows(sessions: DataFrame) -> DataFrame:
    """Add an `absorbed` row for each existing session merged into one that starts earlier."""
    session_starts = explode(array_union(array("start"), "former_starts"))
    exploded = sessions.withColumn("session_start", session_starts)
    return exploded.withColumn("absorbed", col("session_start") != col("start"))

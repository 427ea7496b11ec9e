"""Message audits: invalid payloads, schema drift, inconsistent keys and late arrivals."""

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_union,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    get,
    isnull,
    lit,
    reverse,
    transform,
    try_validate_utf8,
    when,
)

from tillstream.functions.calendar import (
    MILLISECOND,
    day_of,
    to_micros,
    micros_between,
    slot_start,
)
from tillstream.functions.json_text import (
    json_type,
    marked_members,
    marked_value,
    skeleton,
    unmark,
)
from tillstream.functions.logic import all_not_null
from tillstream.functions.money import total
from tillstream.operators.decode import (
    KNOWN_FIELDS,
    decode,
    is_decoded,
    strict_violation_reason,
    try_decode,
)
from tillstream.operators.joins import join_summary
from tillstream.operators.ranking import most_frequent
from tillstream.schemas import POSITION, TRANSACTION_COLUMNS
from tillstream.storage import materialize

# Exclusive upper bound on the delay for each lateness band; anything beyond is labeled "later".
LATENESS_BANDS = {
    "early": dt.timedelta(0),
    "minute": dt.timedelta(minutes=1),
    "hour": dt.timedelta(hours=1),
    "day": dt.timedelta(days=1),
    "week": dt.timedelta(weeks=1),
}


def find_strict_load_failures(messages: DataFrame) -> DataFrame:
    """Return the offset where a strict load would fail and the blocked count, per partition."""
    decode_results = materialize(
        try_decode(messages, texts=[]).select(
            *POSITION,
            is_decoded().alias("decoded"),
            strict_violation_reason().isNotNull().alias("bad")
        )
    )
    violations = decode_results.filter("bad")
    stop_offsets = violations.groupBy("msg_partition").agg(
        F.min("msg_offset").alias("stop_offset")
    )
    is_blocked = (col("msg_offset") >= col("stop_offset")).eqNullSafe(True)
    return (
        decode_results.join(materialize(stop_offsets), "msg_partition", "left")
        .groupBy("msg_partition", "stop_offset")
        .agg(
            count_if(col("decoded") & ~is_blocked).alias("passed"),
            count_if(is_blocked).alias("blocked"),
            count_if("bad").alias("bad_messages"),
        )
    )


def detect_schema_drift(messages: DataFrame) -> DataFrame:
    """Report each top-level field's JSON types and when each was first and last seen.

    Missing known fields are reported as "absent". Messages are first grouped by JSON skeleton, so
    that only the few distinct skeletons are parsed.
    """
    skeletons = messages.groupBy(skeleton(col("msg_value")).alias("skeleton")).agg(
        count("*").alias("messages"),
        F.min("msg_time").alias("first_seen"),
        F.max("msg_time").alias("last_seen"),
    )
    # Reverse the members so that a duplicate JSON key resolves to its last value.
    fields = (
        skeletons.withColumn(
            "members", reverse(marked_members(marked_value(col("skeleton"))))
        )
        .withColumn("names", transform("members.key", unmark))
        .withColumn("types", transform("members.value", json_type))
        .withColumn(
            "field_name", explode(array_union("names", lit(list(KNOWN_FIELDS))))
        )
    )
    field_index = array_position("names", col("field_name")).cast("int") - 1
    return (
        fields.withColumn(
            "json_type", coalesce(get("types", field_index), lit("absent"))
        )
        .withColumn("known", col("field_name").isin(*KNOWN_FIELDS))
        .groupBy("field_name", "json_type", "known")
        .agg(
            F.sum("messages").alias("messages"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
    )


def find_inconsistent_keys(messages: DataFrame) -> DataFrame:
    """Return transaction ids that have a null or mismatched message key, or span partitions."""
    expected_key = col("transaction_id").cast("binary")
    return (
        decode(messages, ["transaction_id"])
        .filter(all_not_null("transaction_id"))
        .groupBy("transaction_id")
        .agg(
            count("*").alias("messages"),
            count_if(isnull("msg_key")).alias("null_keys"),
            count_if(col("msg_key") != expected_key).alias("wrong_keys"),
            count_distinct("msg_partition").alias("partitions"),
        )
        .filter((col("null_keys") + col("wrong_keys") > 0) | (col("partitions") > 1))
    )


def summarize_lateness(messages: DataFrame) -> DataFrame:
    """Aggregate messages and sales by arrival date and lateness band (delay since purchase)."""
    return (
        decode(messages, texts=[])
        .filter(all_not_null("transaction_date"))
        .groupBy(
            day_of("msg_time").alias("arrival_date"),
            _lateness_band(micros_between("transaction_date", "msg_time")).alias(
                "band"
            ),
        )
        .agg(count("*").alias("messages"), total().alias("total_sales"))
        .withColumn(
            "share",
            col("messages")
            / F.sum("messages").over(Window.partitionBy("arrival_date")),
        )
    )


def impute_missing_fields(messages: DataFrame, history: DataFrame) -> DataFrame:
    """Return transactions missing an id, date or category, with values imputed where possible.

    The id falls back to the message key, the date to the arrival time, and the category to the
    product's most frequent category in `history`.
    """
    is_complete = all_not_null("transaction_id", "transaction_date", "product_category")
    top_categories = most_frequent(
        history.filter(all_not_null("product_id", "product_category")),
        ["product_id"],
        "product_category",
    ).withColumnRenamed("product_category", "usual_category")
    fallbacks = {
        "transaction_id": try_validate_utf8(col("msg_key").cast("string")),
        "transaction_date": slot_start("msg_time", MILLISECOND),
        "product_category": col("usual_category"),
    }
    return (
        join_summary(
            decode(messages).filter(~is_complete), top_categories, "product_id", "left"
        )
        .withColumns(
            {name: coalesce(name, fallback) for name, fallback in fallbacks.items()}
        )
        .select(
            *POSITION, "msg_time", *TRANSACTION_COLUMNS, is_complete.alias("repaired")
        )
    )


def _lateness_band(delay_micros: Column) -> Column:
    bands = (
        when(delay_micros < to_micros(bound), name)
        for name, bound in LATENESS_BANDS.items()
    )
    return coalesce(*bands, lit("later"))

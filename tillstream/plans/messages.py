"""Jobs that decode, audit, repair and compact the archived messages."""

from pyspark.sql import DataFrame, SparkSession

from tillstream.analytics import consumers, topic_log
from tillstream.analytics import messages as audits
from tillstream.operators.decode import decode, try_decode
from tillstream.operators.validate import ALL_TARGETS, rejects
from tillstream.schemas import POSITION, TRANSACTION_COLUMNS
from tillstream.sinks.parquet_table import save_table
from tillstream.sinks.tables import REJECTS
from tillstream.sources import tables
from tillstream.sources.topic import FolderTopic, value_size_bytes
from tillstream.storage import resolve_output_dir, generate_unique_name


def decode_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each transaction message into its topic position and twelve typed columns."""
    messages = tables.read_messages(spark, data_dir, spread=True)
    return decode(messages).select(*POSITION, *TRANSACTION_COLUMNS)


def quarantine_bad_messages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine undecodable messages with their raw bytes and the failure reason."""
    undecodable = rejects(
        try_decode(
            tables.read_messages(spark, data_dir, spread=True), ["transaction_id"]
        )
    )
    stored = save_table(undecodable, output_dir, "bad_messages", POSITION)
    return stored.select(*POSITION, "reason", "field_name", value_size_bytes())


def sink_rejects(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine transactions that violate key or length constraints, once per rejecting target."""
    rejected = rejects(
        decode(tables.read_messages(spark, data_dir, spread=True)), ALL_TARGETS
    )
    stored = save_table(rejected, output_dir, "refused_transactions", REJECTS.key)
    return stored.select(*POSITION, "target", "reason", "transaction_id")


def repair_rejected_messages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Impute missing ids, dates and categories, and save the transactions for reprocessing."""
    messages = tables.read_messages(spark, data_dir, spread=True)
    history = tables.read_transaction_history(spark, data_dir)
    stored = save_table(
        audits.impute_missing_fields(messages, history),
        output_dir,
        "repaired",
        POSITION,
    )
    return stored.select(
        *POSITION, "transaction_id", "transaction_date", "product_category", "repaired"
    )


def strict_decode_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report where a strict load would fail in each partition, without raising an error."""
    return audits.find_strict_load_failures(
        tables.read_messages(spark, data_dir, spread=True)
    )


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect new or missing JSON fields and type changes, with first- and last-seen times."""
    return audits.detect_schema_drift(
        tables.read_messages(spark, data_dir, spread=True)
    )


def message_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ids whose messages have an incorrect key or span multiple partitions."""
    return audits.find_inconsistent_keys(
        tables.read_messages(spark, data_dir, spread=True)
    )


def arrival_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize transaction lateness per day, to determine when a daily total is final."""
    return audits.summarize_lateness(tables.read_messages(spark, data_dir, spread=True))


def offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List missing offset ranges, to validate the archive before a replay."""
    return topic_log.find_offset_gaps(tables.read_messages(spark, data_dir))


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lag per consumer group and partition."""
    return consumers.compute_lag(
        tables.read_messages(spark, data_dir), tables.offset_commits(spark, data_dir)
    )


def commit_rewinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each consumer group's offset rewinds, with the messages and sales it reprocessed."""
    messages = tables.read_messages(spark, data_dir, spread=True)
    return consumers.find_rewinds(messages, tables.offset_commits(spark, data_dir))


def partition_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure partition skew and the hottest key's share of each partition."""
    return topic_log.compute_partition_skew(tables.read_messages(spark, data_dir))


def compact_topic_archive(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a compacted archive that keeps the latest message per key and drops tombstoned keys."""
    archive = FolderTopic(
        spark,
        f"{resolve_output_dir(spark, output_dir)}/compacted-{generate_unique_name()}",
    )
    topic_log.compact_log(tables.read_messages(spark, data_dir)).write.parquet(
        archive.path
    )
    return archive.read().select(*POSITION, "msg_time", value_size_bytes())

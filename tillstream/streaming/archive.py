"""Replayable archive of raw topic messages, partitioned by arrival date."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, count_if, isnull, length, lit

from tillstream.functions.calendar import day_of
from tillstream.schemas import DATE, MESSAGE, build_schema, get_column_types
from tillstream.streaming.runner import Schedule, run_query

ARCHIVE_NAME = "archive"
ARCHIVE_SCHEMA = build_schema(**get_column_types(MESSAGE), arrival_date=DATE)


def archive_messages(
    messages: DataFrame, folder: str, schedule: Schedule | None = None
) -> None:
    """Write each message exactly once, unmodified, to a subdirectory of `folder`.

    Spark's file sink keeps a log of each batch's files that is consistent with the checkpoint.
    """
    writer = (
        messages.withColumn("arrival_date", day_of("msg_time"))
        .writeStream.format("parquet")
        .partitionBy("arrival_date")
        .option("path", f"{folder}/{ARCHIVE_NAME}")
    )
    run_query(messages.sparkSession, writer, ARCHIVE_NAME, folder, schedule)


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Read the archived messages, ignoring files from uncommitted batches."""
    return spark.read.schema(ARCHIVE_SCHEMA).parquet(f"{folder}/{ARCHIVE_NAME}")


def build_manifest(archive_df: DataFrame) -> DataFrame:
    """Summarize the archive by arrival date and topic partition."""
    return archive_df.groupBy("arrival_date", "msg_partition").agg(
        count("*").alias("messages"),
        F.min("msg_offset").alias("first_offset"),
        F.max("msg_offset").alias("last_offset"),
        count_if(isnull("msg_value")).alias("tombstones"),
        F.sum(coalesce(length("msg_value"), lit(0))).alias("value_bytes"),
    )

"""Test data factories. All customers, products and malformed payloads are synthetic."""

import datetime as dt
import json
import os
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillstream.schemas import MESSAGE, TRANSACTION, json_name
from tillstream.sources.topic import FolderTopic

START = dt.datetime(2024, 11, 1, 12, tzinfo=dt.UTC)
DAY_1 = START.date()
DAY_2 = DAY_1 + dt.timedelta(days=1)


def time_at(**delta: float) -> dt.datetime:
    """Return `START` shifted by the given `timedelta` arguments."""
    return START + dt.timedelta(**delta)


def make_purchase(transaction_id: str | None = "t1", **overrides) -> dict:
    """Build a transaction record with defaults for all twelve columns, then apply `overrides`."""
    return {
        "transaction_id": transaction_id,
        "product_id": "p1",
        "product_name": "copper kettle",
        "product_category": "kitchen",
        "product_price": 5.0,
        "product_quantity": 2,
        "product_brand": "Acme",
        "total_amount": 10.0,
        "currency": "EUR",
        "customer_id": "c1",
        "transaction_date": START,
        "payment_method": "card",
    } | overrides


def make_payload(transaction_id: str | None = "t1", **overrides) -> str:
    """Serialize a `make_purchase` record as a JSON message payload."""
    fields = {
        json_name(name): value
        for name, value in make_purchase(transaction_id, **overrides).items()
    }
    return json.dumps(fields, default=dt.datetime.isoformat)


def make_message(offset: int, value: str | bytes | None, **overrides) -> dict:
    """Build a message on partition 0, timestamped `offset` seconds after `START`."""
    return {
        "msg_offset": offset,
        "msg_partition": 0,
        "topic": "product_transactions",
        "msg_key": None,
        "msg_value": value.encode() if isinstance(value, str) else value,
        "msg_time": time_at(seconds=offset),
        "time_type": 1,
    } | overrides


def make_arrow_table(rows: Iterable[dict | tuple], schema: StructType) -> pa.Table:
    """Build an Arrow table from the rows. Columns missing from a dict row are null."""
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(
    spark: SparkSession, rows: Iterable[dict | tuple], schema: StructType
) -> DataFrame:
    """Build a DataFrame from dict or tuple rows."""
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def make_history_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    """Build a DataFrame with the transaction schema."""
    return make_df(spark, rows, TRANSACTION)


def make_messages_df(
    spark: SparkSession, values: Iterable[str | bytes | None]
) -> DataFrame:
    """Build a DataFrame with one message per value, at consecutive offsets starting from 0."""
    return make_df(
        spark,
        [make_message(offset, value) for offset, value in enumerate(values)],
        MESSAGE,
    )


class FakeTopic:
    """A file-backed topic where each call to `add` produces one micro-batch."""

    def __init__(self, spark: SparkSession, path: Path):
        path.mkdir(parents=True)
        self.topic = FolderTopic(spark, str(path), files_per_batch=1)
        self._path = path
        self._next_offset = 0

    def add(self, *values: str | bytes | dict | None) -> None:
        """Append message dicts as is, or wrap raw payloads in messages at the next offsets."""
        rows = [
            value if isinstance(value, dict) else make_message(offset, value)
            for offset, value in enumerate(values, self._next_offset)
        ]
        staging_path = self._path / "_draft"
        pq.write_table(make_arrow_table(rows, MESSAGE), staging_path)
        # Spark reads files in the order of their modification times.
        os.utime(staging_path, (START.timestamp() + self._next_offset,) * 2)
        staging_path.rename(self._path / f"{self._next_offset:08d}.parquet")
        self._next_offset += len(rows)

    def stream(self) -> DataFrame:
        return self.topic.stream()

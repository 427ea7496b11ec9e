"""The keyed table interface and the specs of the tables maintained by the main job."""

from dataclasses import dataclass, field, replace
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql.types import DataType, StructType

from tillstream.operators.totals import CATEGORY, DAY, MONTH
from tillstream.schemas import (
    ARRIVAL,
    BINARY,
    DATE,
    DOUBLE,
    INT,
    LONG,
    POSITION,
    STRING,
    TIMESTAMP,
    TRANSACTION,
    build_schema,
)


@dataclass(frozen=True)
class TableSpec:
    """The name, schema and primary key of a table.

    Key conflicts are resolved by last-write-wins. If the table has `version` columns, they take
    precedence so that write order does not matter; null is treated as the oldest version.
    """

    name: str
    columns: StructType
    key: tuple[str, ...]
    version: StructType = field(default_factory=StructType)

    @property
    def values(self) -> list[str]:
        """The names of the non-key columns."""
        return [name for name in self.columns.names if name not in self.key]

    @property
    def written(self) -> StructType:
        """The schema required for writes, including the version columns."""
        return StructType([*self.columns, *self.version])

    def with_columns(self, **types: DataType) -> "TableSpec":
        """Return a copy of this spec with additional columns."""
        return replace(
            self, columns=StructType([*self.columns, *build_schema(**types)])
        )


class KeyedTable(Protocol):
    """A table with a primary key, created on open if it does not exist.

    Each write must contain at most one row per key. Writes are idempotent: retrying a failed write
    completes it, and repeating a successful write has no effect.
    """

    spec: TableSpec

    def upsert(self, rows: DataFrame) -> None:
        """Insert `rows`, replacing existing rows with the same key."""

    def replace(self, rows: DataFrame) -> DataFrame:
        """Overwrite the table with `rows` and return them as a reusable DataFrame."""

    def read(self) -> DataFrame:
        """Return the current rows."""

    def is_empty(self) -> bool:
        """Return whether the table has no rows."""


TRANSACTIONS = TableSpec(
    "transactions", TRANSACTION, ("transaction_id",), version=ARRIVAL
)
SALES_PER_CATEGORY = TableSpec(
    "sales_per_category",
    build_schema(transaction_date=DATE, category=STRING, total_sales=DOUBLE),
    CATEGORY.key,
)
SALES_PER_DAY = TableSpec(
    "sales_per_day", build_schema(transaction_date=DATE, total_sales=DOUBLE), DAY.key
)
SALES_PER_MONTH = TableSpec(
    "sales_per_month", build_schema(year=INT, month=INT, total_sales=DOUBLE), MONTH.key
)
TOTALS_TABLES = {
    CATEGORY: SALES_PER_CATEGORY,
    DAY: SALES_PER_DAY,
    MONTH: SALES_PER_MONTH,
}

REJECTS = TableSpec(
    "rejects",
    build_schema(
        msg_partition=LONG,
        msg_offset=LONG,
        target=STRING,
        reason=STRING,
        field_name=STRING,
        transaction_id=STRING,
        msg_time=TIMESTAMP,
        msg_key=BINARY,
        msg_value=BINARY,
    ),
    (*POSITION, "target"),
)

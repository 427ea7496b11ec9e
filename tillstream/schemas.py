"""Explicit schemas for messages, transactions and index documents. No schema inference is used."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BINARY = BinaryType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIMESTAMP = TimestampType()


def build_schema(**types: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


def get_column_types(schema: StructType) -> dict[str, DataType]:
    """Return a mapping of column names to data types, as accepted by `build_schema`."""
    return {field.name: field.dataType for field in schema}


def json_name(column: str) -> str:
    """Convert a column name to the camelCase field name used in messages and documents."""
    first, *rest = column.split("_")
    return first + "".join(word.capitalize() for word in rest)


MESSAGE = build_schema(
    msg_offset=LONG,
    msg_partition=LONG,
    topic=STRING,
    msg_key=BINARY,
    msg_value=BINARY,
    msg_time=TIMESTAMP,
    time_type=INT,
)
# Partition and offset uniquely identify a message; arrival order sorts messages across partitions.
POSITION = ("msg_partition", "msg_offset")
ARRIVAL = build_schema(msg_time=TIMESTAMP, msg_partition=LONG, msg_offset=LONG)
ARRIVAL_ORDER = tuple(ARRIVAL.names)

TRANSACTION = build_schema(
    transaction_id=STRING,
    product_id=STRING,
    product_name=STRING,
    product_category=STRING,
    product_price=DOUBLE,
    product_quantity=INT,
    product_brand=STRING,
    total_amount=DOUBLE,
    currency=STRING,
    customer_id=STRING,
    transaction_date=TIMESTAMP,
    payment_method=STRING,
)
TRANSACTION_COLUMNS = tuple(TRANSACTION.names)
VALUE_COLUMNS = tuple(name for name in TRANSACTION_COLUMNS if name != "transaction_id")
TEXT_COLUMNS = tuple(field.name for field in TRANSACTION if field.dataType == STRING)
NUMBER_COLUMNS = tuple(
    field.name for field in TRANSACTION if field.dataType in (INT, DOUBLE)
)

# An index document has the same twelve fields, with the date as epoch milliseconds.
DOCUMENT = build_schema(
    **{
        json_name(field.name): LONG if field.dataType == TIMESTAMP else field.dataType
        for field in TRANSACTION
    }
)

# Maximum length, in code points, of every text column in the relational sinks.
MAX_TEXT_LENGTH = 255

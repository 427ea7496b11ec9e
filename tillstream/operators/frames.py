"""General-purpose DataFrame helpers."""

from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import explode, expr, lit
from pyspark.sql.types import StructType


def empty(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from joins and unions."""
    columns = (lit(None).cast(field.dataType).alias(field.name) for field in schema)
    return spark.range(0).select(*columns).limit(0)


def create_labels_df(
    spark: SparkSession, column: str, values: Sequence[str]
) -> DataFrame:
    """Create one row per value, for a union with data that may be missing some of the values."""
    return spark.range(1, numPartitions=1).select(
        explode(lit(list(values))).alias(column)
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union all DataFrames by column name."""
    return reduce(lambda left, right: left.unionByName(right), dfs)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` for the duration of the block. Lost partitions are recomputed."""
    if rows.is_cached:
        yield rows
        return
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def among_days_of(rows: DataFrame, column: str, max_days: int = 1000) -> Column:
    """Build a predicate on `column` that matches at least the dates present in `rows`.

    The dates are inlined as literals so the filter can be pushed down to the scan. With more than
    `max_days` distinct dates, the predicate is always true.
    """
    date_rows = (
        rows.select(column).dropna().distinct().orderBy(column).take(max_days + 1)
    )
    if not 0 < len(date_rows) <= max_days:
        return lit(bool(date_rows))
    date_literals = ", ".join(f"DATE '{day}'" for (day,) in date_rows)
    return expr(f"{column} IN ({date_literals})")


def deduplicate_within_batches(rows: DataFrame) -> DataFrame:
    """Remove duplicate rows within each Arrow batch, without a shuffle.

    Streaming `dropDuplicates` has no map-side deduplication and sends all copies to one task.
    """

    def deduplicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by(batch.schema.names, use_threads=False)
            yield from groups.aggregate([]).to_batches()

    return rows.mapInArrow(deduplicate, rows.schema)

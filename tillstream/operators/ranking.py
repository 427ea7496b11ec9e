"""Top-N selection within groups."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc


def top_per_group(
    rows: DataFrame,
    group: Sequence[str],
    order: Sequence[Column | str],
    count: int,
    rank: str = "rank",
) -> DataFrame:
    """Return the first `count` rows of each group by `order`, numbered from 1 in column `rank`.

    Spark applies a row number limit both before and after the shuffle (a partial
    `WindowGroupLimit`), so each task shuffles at most `count` rows per group, regardless of skew.
    """
    row_number = F.row_number().over(Window.partitionBy(*group).orderBy(*order))
    return rows.withColumn(rank, row_number).filter(col(rank) <= count)


def latest_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate on `key`, keeping the last row by `order`. Nulls sort before all other values."""
    return top_per_group(rows, key, [desc(name) for name in order], 1, "_rank").drop(
        "_rank"
    )


def most_frequent(rows: DataFrame, group: Sequence[str], column: str) -> DataFrame:
    """Return the most frequent value of `column` per group, breaking ties by the smallest value."""
    counts = rows.groupBy(*group, column).count()
    return top_per_group(counts, group, [desc("count"), column], 1).select(
        *group, column
    )

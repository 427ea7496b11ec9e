"""Joins between a potentially skewed DataFrame and a summary with one row per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, explode, lit, pmod, sequence

from tillstream.session import get_max_group_rows, get_shuffle_partitions
from tillstream.storage import materialize

# Limits the broadcast size. Any other key has under 1/10,000 of the rows and needs no salting.
_MAX_SALTED_KEYS = 10_000
# Using several salts per task evens out the load when some of them hash to the same task.
_SALTS_PER_TASK = 4


def join_summary(
    rows: DataFrame, summary: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `rows` to `summary` so that adaptive query execution (AQE) can handle skewed keys.

    AQE broadcasts a side that is small at runtime, and otherwise splits skewed partitions, but
    only if both sides come directly from a shuffle. An aggregate on the join key does not, so the
    rebalance hint adds a shuffle after it.
    """
    return rows.join(
        summary.hint("rebalance"), on if isinstance(on, str) else list(on), how
    )


def join_salted(
    rows: DataFrame, summary: DataFrame, on: Sequence[str], size: str, row_id: str
) -> DataFrame:
    """Left join to a summary whose `size` column holds the row count of each key.

    Rows with a hot key are salted by `row_id`, and their summary row is replicated for every salt.
    """
    spark = rows.sparkSession
    summary = materialize(summary)
    num_salts = _SALTS_PER_TASK * get_shuffle_partitions(spark)
    is_hot = col(size) > get_max_group_rows(spark)
    hot_keys = summary.filter(is_hot).orderBy(desc(size), *on).limit(_MAX_SALTED_KEYS)
    salt_counts = broadcast(hot_keys.select(*on, lit(num_salts).alias("_salts")))

    def with_salt_count(df: DataFrame) -> DataFrame:
        return df.join(salt_counts, list(on), "left").fillna({"_salts": 1})

    row_salt = pmod(F.hash(row_id), "_salts")
    all_salts = explode(sequence(lit(0), col("_salts") - 1))
    return (
        with_salt_count(rows)
        .withColumn("_salt", row_salt)
        .join(
            with_salt_count(summary).withColumn("_salt", all_salts),
            [*on, "_salt"],
            "left",
        )
        .drop("_salt", "_salts")
    )

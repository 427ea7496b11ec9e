"""Test joins on skewed keys."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, when

from tests.compare import assert_rows_equal, get_physical_plan
from tillstream.operators.joins import join_salted, join_summary
from tillstream.session import overridden

# Disable broadcast joins and partition coalescing so a small join behaves like a large one.
LARGE_JOIN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture
def rows(spark):
    """Return a skewed DataFrame where 75% of rows have key 0 and a few have a null key."""
    row_id = col("id")
    key = when(row_id % 4 > 0, 0).when(row_id % 100 > 0, row_id % 500)
    return spark.range(20_000, numPartitions=8).withColumn("key", key)


@pytest.mark.usefixtures("thin_slices")
def test_salted_join_distributes_hot_key_and_preserves_rows(spark, rows):
    summary_df = rows.groupBy("key").count()
    with overridden(spark, LARGE_JOIN_CONF):
        joined_df = join_salted(rows, summary_df, ["key"], size="count", row_id="id")
        assert_rows_equal(joined_df, rows.join(summary_df, "key", "left"))
        partition_counts = (
            joined_df.groupBy(spark_partition_id()).agg(F.count("count")).collect()
        )
    assert max(count for _, count in partition_counts) < 10_000


def test_aqe_splits_skewed_partition_in_summary_join(spark, rows):
    low_threshold_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    }
    with overridden(spark, LARGE_JOIN_CONF | low_threshold_conf):
        joined_df = join_summary(rows, rows.groupBy("key").count(), "key", "left")
        assert len(joined_df.collect()) == 20_000
        assert "skew=true" in get_physical_plan(joined_df)

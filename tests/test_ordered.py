"""Test window operations on groups too large for one task against plain Python results."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id

from tests.build import make_df
from tests.compare import assert_rows_equal, get_physical_plan
from tillstream.operators.ordered import OrderedGroups, with_global_row_number
from tillstream.operators.ranking import latest_per_key, most_frequent
from tillstream.schemas import LONG, STRING, build_schema
from tillstream.session import overridden

ROWS = build_schema(key=STRING, place=LONG, tie=LONG, value=LONG)


def make_skewed_rows() -> list[tuple]:
    """Return rows in ascending order, skewed toward two keys, one of which is null."""
    rng = random.Random(1)
    return [
        (
            rng.choice(["hot", None, f"k{rng.randrange(200)}"]),
            n // 3 or None,
            n,
            n % 7 - 3,
        )
        for n in range(1500)
    ]


def make_shuffled_df(spark, rows):
    return make_df(spark, random.Random(2).sample(rows, len(rows)), ROWS)


@pytest.fixture(params=["whole groups", "thin slices"])
def either_way(request):
    if request.param == "thin slices":
        request.getfixturevalue("thin_slices")


@pytest.mark.usefixtures("either_way")
def test_lag_and_running_sum_are_exact(spark):
    previous_ties = {}
    running_sums = defaultdict(int)
    expected = []
    for key, position, tie, value in make_skewed_rows():
        running_sums[key] += value
        expected.append(
            (key, position, tie, value, previous_ties.get(key), running_sums[key])
        )
        previous_ties[key] = tie

    df = make_shuffled_df(spark, make_skewed_rows())
    groups = OrderedGroups(df, ["key"], ["place", "tie"])
    result_df = groups.with_running_sum(
        groups.with_previous(df, "tie"), "sum", col("value")
    )
    assert result_df.columns == [*ROWS.names, "previous_tie", "sum"]
    assert_rows_equal(result_df, expected)


@pytest.mark.usefixtures("either_way")
def test_global_row_numbers_are_contiguous(spark):
    result_df = with_global_row_number(
        make_shuffled_df(spark, make_skewed_rows()), [-col("tie")], "number"
    )
    assert_rows_equal(
        result_df.select("tie", "number"), [(tie, 1500 - tie) for tie in range(1500)]
    )


@pytest.mark.usefixtures("thin_slices")
def test_single_group_is_distributed_across_partitions(spark):
    df = spark.range(20_000).withColumn("key", lit("hot"))
    with overridden(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        result_df = OrderedGroups(df, ["key"], ["id"]).with_previous(df, "id")
        partition_counts = (
            result_df.groupBy(spark_partition_id())
            .agg(F.count("previous_id"))
            .collect()
        )
    assert sum(count for _, count in partition_counts) == 19_999
    assert max(count for _, count in partition_counts) < 10_000


def test_global_row_number_handles_empty_input(spark):
    assert_rows_equal(
        with_global_row_number(make_df(spark, [], ROWS), [col("tie")], "number"), []
    )


def test_latest_per_key_partially_deduplicates_before_shuffle(spark):
    df = make_df(
        spark,
        [("a", None, 9, 1), ("a", 1, 0, 2), (None, 1, 1, 3), (None, 1, 0, 4)],
        ROWS,
    )
    latest_df = latest_per_key(df, ["key"], ["place", "tie"])
    assert "row_number(), 1, Partial" in get_physical_plan(latest_df)
    assert_rows_equal(latest_df.select("key", "value"), [("a", 2), (None, 3)])


def test_most_frequent_breaks_ties_by_smallest_value(spark):
    df = make_df(spark, [("a", 0, 0, value) for value in (3, 3, 2, 2, 1)], ROWS)
    assert_rows_equal(most_frequent(df, ["key"], "value"), [("a", 2)])

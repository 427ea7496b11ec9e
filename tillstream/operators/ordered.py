"""Lag and running sum operations for heavily skewed groups.

A plain window sorts each group in one task. This module first samples the data to find oversized
groups and pick boundary rows that split them into slices. The window then runs per slice, and one
extra row per slice carries the result across the boundary. Sampling only determines the
boundaries: results are exact wherever they fall.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    get,
    lag,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from tillstream.operators.frames import cached
from tillstream.session import get_max_group_rows, get_shuffle_partitions
from tillstream.storage import materialize

_SAMPLES_PER_SLICE = 20
# Using several slices per task evens out the load when some of them hash to the same task.
_SLICES_PER_TASK = 8
# Limits the number of slice boundaries and carry-over sums, which are both broadcast.
_MAX_SLICES = 2**15


class OrderedGroups:
    """Window operations over `rows`, grouped by `key` and sorted ascending by `order_by`.

    `order_by` must be unique within a group; null is treated as an ordinary key value. The key and
    sort columns are scanned once on construction, so they should be cheap to read. The methods
    expect the same rows, optionally with additional rows and columns.
    """

    def __init__(self, rows: DataFrame, key: Sequence[str], order_by: Sequence[str]):
        self._key = list(key)
        self._order = list(order_by)
        self._slices = min(
            _SLICES_PER_TASK * get_shuffle_partitions(rows.sparkSession), _MAX_SLICES
        )
        self._cuts = self._find_cuts(rows)

    def with_previous(self, rows: DataFrame, *columns: str) -> DataFrame:
        """Add each column's value from the group's preceding row as `previous_<name>`."""

        def lag_columns(window: WindowSpec) -> list[Column]:
            return [
                lag(name).over(window).alias(f"previous_{name}") for name in columns
            ]

        if self._cuts is None:
            return rows.select("*", *lag_columns(self._window()))
        # Copy each slice's last row into the next slice to supply the lag for its first row.
        is_boundary = get("_cuts", "_slice") == struct(*self._order)
        slice_offset = explode(when(is_boundary, lit([0, 1])).otherwise(lit([0])))
        return (
            self._sliced(rows, "left")
            .withColumn("_lent", slice_offset)
            .withColumn("_slice", col("_slice") + col("_lent"))
            .select(*rows.columns, *lag_columns(self._window("_slice")), "_lent")
            .filter(col("_lent") == 0)
            .drop("_lent")
        )

    def with_running_sum(
        self, rows: DataFrame, name: str, value: Column, summed: DataFrame | None = None
    ) -> DataFrame:
        """Add the group's running sum of the non-null `value`, including the current row.

        Slice totals are computed in a second pass. Pass `summed` if it provides the same rows and
        is cheaper to read.
        """
        start = Window.unboundedPreceding
        if self._cuts is None:
            return rows.withColumn(
                name, F.sum(value).over(self._window().rowsBetween(start, 0))
            )
        preceding_slices = (
            Window.partitionBy("_group").orderBy("_slice").rowsBetween(start, -1)
        )
        carry_over_sums = (
            self._sliced(rows if summed is None else summed, "inner")
            .groupBy("_group", "_slice")
            .agg(F.sum(value).alias("_sum"))
            .select(
                "_group",
                "_slice",
                F.sum("_sum").over(preceding_slices).alias("_carried"),
            )
        )
        return (
            self._sliced(rows, "left")
            .withColumn(
                name, F.sum(value).over(self._window("_slice").rowsBetween(start, 0))
            )
            # Rebuild `_group` to avoid shuffling the key twice.
            .withColumn("_group", struct(*self._key))
            .join(broadcast(carry_over_sums), ["_group", "_slice"], "left")
            .select(
                *rows.columns, (col(name) + coalesce("_carried", lit(0))).alias(name)
            )
        )

    def _window(self, *extra_keys: str) -> WindowSpec:
        return Window.partitionBy(*self._key, *extra_keys).orderBy(*self._order)

    def _sliced(self, rows: DataFrame, how: str) -> DataFrame:
        """Join rows to their group's boundaries (`_cuts`) and count the preceding ones as `_slice`.

        The binary search uses one projection per step. This keeps it inside generated code, where
        the boundaries are read in place instead of being copied into every row.
        """
        sliced = (
            rows.withColumn("_group", struct(*self._key))
            .join(broadcast(self._cuts), "_group", how)
            .withColumns({"_place": struct(*self._order), "_slice": lit(0)})
        )
        for bit in reversed(range(self._slices.bit_length())):
            is_past_boundary = get("_cuts", col("_slice") + (2**bit - 1)) < col(
                "_place"
            )
            step = when(is_past_boundary, 2**bit).otherwise(0)
            sliced = sliced.withColumn("_slice", col("_slice") + step)
        return sliced

    def _find_cuts(self, rows: DataFrame) -> DataFrame | None:
        """Return the sorted slice upper bounds per oversized group, or None if there are none."""
        max_group_rows = get_max_group_rows(rows.sparkSession)
        samples_per_slice = min(_SAMPLES_PER_SLICE, max_group_rows // 2)
        sampled_keys = rows.select(*self._key, *self._order).sample(
            2 * samples_per_slice / max_group_rows, seed=1
        )
        with cached(sampled_keys) as sample:
            group_sizes = sample.groupBy(*self._key).agg(count("*").alias("_size"))
            sample_size, largest_group_size = group_sizes.agg(
                F.sum("_size"), F.max("_size")
            ).first()
            if not sample_size or largest_group_size < 2 * samples_per_slice:
                return None
            # Downsample to a fixed size so slices grow with the data and boundary lists stay small.
            downsampled = sample.sample(
                min(1.0, samples_per_slice * self._slices / sample_size), seed=2
            )
            sorted_keys = sort_array(collect_list(struct(*self._order)))
            boundaries = F.filter(
                sorted_keys, lambda _, index: (index + 1) % samples_per_slice == 0
            )
            return materialize(
                downsampled.groupBy(struct(*self._key).alias("_group"))
                .agg(boundaries.alias("_cuts"))
                .filter(size("_cuts") > 0)
            )


def with_global_row_number(
    rows: DataFrame, order_by: Sequence[Column], name: str
) -> DataFrame:
    """Number all rows from 1, ascending by `order_by`, without sorting large inputs in one task."""
    sort_columns = {f"_order_{index}": column for index, column in enumerate(order_by)}
    materialized = materialize(rows.withColumns({"_all": lit(True), **sort_columns}))
    groups = OrderedGroups(materialized, ["_all"], list(sort_columns))
    return groups.with_running_sum(materialized, name, lit(1)).drop(
        "_all", *sort_columns
    )

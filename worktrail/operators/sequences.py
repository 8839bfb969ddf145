"""Ordered window functions (lag, lead, running sum) over groups of any size.

Light groups use an ordinary window. A heavy (skewed) group is range-partitioned into slices of
consecutive rows. Each slice gets its own window, and a second window over one summary row per
slice carries results across slice boundaries.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    collect_list,
    flatten,
    lit,
    max_by,
    min_by,
    sort_array,
    spark_partition_id,
    struct,
)

from worktrail.operators.skew import SPLITS_PER_TASK, SkewedGroups, shuffle_partitions
from worktrail.sources.scratch import materialize


@dataclass(frozen=True)
class SlicedWindowFunction:
    """A window function that can be computed per slice and then merged.

    ``over`` applies it to ``value`` within a window. ``summarise`` aggregates a slice's values,
    given their sort keys, to one summary value. ``merge`` combines the result within the slice
    with the result over the summaries.
    """

    value: Column
    over: Callable[[Column, WindowSpec], Column]
    summarise: Callable[[Column, Column], Column]
    merge: Callable[[Column, Column], Column]


def lag(*columns: str) -> SlicedWindowFunction:
    """Return a struct of ``columns`` from the previous row; null for a group's first row."""
    return SlicedWindowFunction(
        struct(*columns), lambda col, window: F.lag(col).over(window), max_by, coalesce
    )


def lead(*columns: str) -> SlicedWindowFunction:
    """Return a struct of ``columns`` from the next row; null for a group's last row."""
    return SlicedWindowFunction(
        struct(*columns), lambda col, window: F.lead(col).over(window), min_by, coalesce
    )


def sum_before(value: Column) -> SlicedWindowFunction:
    """Sum ``value`` over the group's preceding rows; 0 for its first row."""

    def over(col: Column, window: WindowSpec) -> Column:
        preceding_frame = window.rowsBetween(Window.unboundedPreceding, -1)
        return coalesce(F.sum(col).over(preceding_frame), lit(0))

    return SlicedWindowFunction(
        value,
        over,
        lambda col, _: F.sum(col),
        lambda local_sum, offset: local_sum + offset,
    )


def rows_before() -> SlicedWindowFunction:
    """Count the preceding rows in the group."""
    return sum_before(lit(1))


def _over_group(
    agg_fn: Callable[[Column], Column], value: Column
) -> SlicedWindowFunction:
    def over(col: Column, window: WindowSpec) -> Column:
        unbounded_frame = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return agg_fn(col).over(unbounded_frame)

    return SlicedWindowFunction(
        value, over, lambda col, _: agg_fn(col), lambda _, group_result: group_result
    )


def group_sum(value: Column) -> SlicedWindowFunction:
    """Sum ``value`` over the whole group."""
    return _over_group(F.sum, value)


def group_min(value: Column) -> SlicedWindowFunction:
    """Return the minimum ``value`` over the whole group."""
    return _over_group(F.min, value)


@dataclass(frozen=True)
class Sequences:
    """The rows of each group in ascending ``order``, nulls first.

    Chained ``annotate`` and ``where`` calls share one shuffle.
    """

    keys: Sequence[str]
    order: Sequence[str]
    light: DataFrame
    sliced: DataFrame | None = None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        groups: SkewedGroups,
        order_by: Sequence[str],
        *,
        distinct: bool = False,
    ) -> Sequences:
        """Build ordered sequences from ``df``, deduplicating its rows if ``distinct`` is set."""
        keys = groups.keys
        light_df = df.where(~groups.is_heavy) if groups.heavy else df
        if distinct:
            light_df = groups.light(df).distinct()
        if not groups.heavy:
            return cls(keys, order_by, light_df)
        heavy_df = df.where(groups.is_heavy)
        n_slices = SPLITS_PER_TASK * shuffle_partitions(df.sparkSession)
        sliced_df = (
            (heavy_df.distinct() if distinct else heavy_df)
            .repartitionByRange(n_slices, *keys, *order_by)
            .withColumn("_slice", struct(*keys, spark_partition_id().alias("_number")))
        )
        # Range boundaries come from a sample, so materialize before two plans depend on them.
        return cls(keys, order_by, light_df, materialize(sliced_df))

    def annotate(self, **window_fns: SlicedWindowFunction) -> Sequences:
        """Add a column for each window function."""
        window = Window.partitionBy(*self.keys).orderBy(*self.order)
        light_df = self.light.withColumns(
            {name: fn.over(fn.value, window) for name, fn in window_fns.items()}
        )
        sliced_df = None if self.sliced is None else self._annotate_slices(window_fns)
        return replace(self, light=light_df, sliced=sliced_df)

    def where(self, condition: Column) -> Sequences:
        """Filter by ``condition``; later window functions see only the remaining rows."""
        sliced_df = None if self.sliced is None else self.sliced.where(condition)
        return replace(self, light=self.light.where(condition), sliced=sliced_df)

    def rows(self) -> DataFrame:
        """Return all rows with their added columns, in no particular order."""
        if self.sliced is None:
            return self.light
        return self.light.unionByName(self.sliced.drop("_slice"))

    def gather(self, column: str) -> DataFrame:
        """Collect the values of ``column`` into one ordered array per group.

        The slices of a heavy group are sorted in parallel and then concatenated. The array must
        still fit in a single row.
        """
        keyed_values = collect_list(struct(struct(*self.order), column))
        sorted_values = sort_array(keyed_values)[column].alias(column)
        light_arrays = self.light.groupBy(*self.keys).agg(sorted_values)
        if self.sliced is None:
            return light_arrays
        slice_arrays = self.sliced.groupBy(*self.keys, "_slice").agg(sorted_values)
        concatenated = flatten(
            sort_array(collect_list(struct("_slice", column)))[column]
        )
        return light_arrays.union(slice_arrays.groupBy(*self.keys).agg(concatenated))

    def _annotate_slices(
        self, window_fns: dict[str, SlicedWindowFunction]
    ) -> DataFrame:
        slice_window = Window.partitionBy("_slice").orderBy(*self.order)
        summary_window = Window.partitionBy(*self.keys).orderBy("_slice")
        sort_key = struct(*self.order)
        summaries = self.sliced.groupBy(*self.keys, "_slice").agg(
            *(
                fn.summarise(fn.value, sort_key).alias(name)
                for name, fn in window_fns.items()
            )
        )
        cross_slice = struct(
            *(
                fn.over(F.col(name), summary_window).alias(name)
                for name, fn in window_fns.items()
            )
        )
        merged_cols = {
            name: fn.merge(fn.over(fn.value, slice_window), F.col("_beyond")[name])
            for name, fn in window_fns.items()
        }
        return (
            self.sliced.join(
                summaries.select("_slice", cross_slice.alias("_beyond")), "_slice"
            )
            .withColumns(merged_cols)
            .drop("_beyond")
        )

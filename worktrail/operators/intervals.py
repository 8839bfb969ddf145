"""Unions and overlaps of calendar intervals, without exploding or self-joining them.

An interval spans the integer columns ``first`` to ``last`` inclusive: day, month or year numbers.
Both operators aggregate by that number before applying a window, so each window partition has at
most one row per calendar unit, regardless of the number of input intervals.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    lead,
    negative,
    positive,
    struct,
    when,
)


def merge_intervals(intervals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge each group's overlapping and adjacent intervals.

    Returns the keys, ``run_no`` (from 1, in time order), ``first``, ``last``, the number of
    intervals merged (``n_intervals``) and the units since the previous run (``gap``).
    """
    window = Window.partitionBy(*keys).orderBy("first")
    max_previous_end = F.max("last").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_run_start = col("gap").isNull() | (col("gap") > 0)
    return (
        intervals.groupBy(*keys, "first")
        .agg(F.max("last").alias("last"), count("*").alias("n_intervals"))
        .withColumn("gap", col("first") - max_previous_end - 1)
        .withColumn("run_no", count_if(is_run_start).over(window).cast("int"))
        .groupBy(*keys, "run_no")
        .agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            F.sum("n_intervals").alias("n_intervals"),
            F.max(when(is_run_start, col("gap"))).alias("gap"),
        )
    )


def stack_intervals(
    intervals: DataFrame, keys: Sequence[str], *amount_cols: str
) -> DataFrame:
    """Sum ``amount_cols`` over the intervals that cover each time segment.

    Returns the keys, ``first``, ``last`` and the sums for every segment between two consecutive
    interval boundaries of a group. Segments that no interval covers are included.
    """

    def build_delta(boundary, sign_fn):
        return struct(
            boundary.alias("first"),
            *(sign_fn(col(name)).alias(name) for name in amount_cols),
        )

    deltas = array(
        build_delta(col("first"), positive), build_delta(col("last") + 1, negative)
    )
    window = Window.partitionBy(*keys).orderBy("first")
    return (
        intervals.select(*keys, inline(deltas))
        .groupBy(*keys, "first")
        .agg(*(F.sum(name).alias(name) for name in amount_cols))
        .select(
            *keys,
            "first",
            (lead("first").over(window) - 1).alias("last"),
            *(F.sum(name).over(window).alias(name) for name in amount_cols),
        )
        .where(col("last").isNotNull())
    )

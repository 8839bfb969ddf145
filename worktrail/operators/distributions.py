"""Exact order statistics for groups of any size.

Spark's exact percentile collects a group's values in one buffer. This module counts the values
first, then uses a cumulative count over the distinct values to find the rank range of each.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from worktrail.functions.columns import integer_divide
from worktrail.operators.sequences import Sequences, group_sum, sum_before
from worktrail.operators.skew import SkewedGroups
from worktrail.sources.scratch import materialize


def distribution(
    df: DataFrame, keys: Sequence[str], value_col: str, weight: str | None = None
) -> DataFrame:
    """Return one row per group and distinct value of ``value_col``, which must not be null.

    ``n_equal`` counts the group's rows with that value, ``n_below`` those with a smaller one and
    ``n_total`` all of them. If a ``weight`` column is given, each row counts that many times.
    """
    frequency = count("*") if weight is None else F.sum(weight)
    value_counts = materialize(
        df.groupBy(*keys, value_col).agg(frequency.alias("n_equal"))
    )
    return (
        Sequences.of(value_counts, SkewedGroups.probe(value_counts, *keys), [value_col])
        .annotate(n_below=sum_before(col("n_equal")), n_total=group_sum(col("n_equal")))
        .rows()
    )


def percentile(value_col: str, percent: int) -> Column:
    """Aggregate a group of a ``distribution`` to a linearly interpolated percentile."""

    def lower_index(n_total: Column) -> Column:
        return integer_divide((n_total - 1) * percent, 100)

    def value_at(index: Column) -> Column:
        return F.max(when(col("n_below") <= index, col(value_col))).cast("double")

    lower = value_at(lower_index(col("n_total")))
    upper = value_at(lower_index(col("n_total")) + 1)
    fraction = (F.max("n_total") - 1) * percent % 100 / 100
    return lower + (upper - lower) * fraction


def medians(
    distribution_df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Return the ``median`` and ``n_total`` of each group of a ``distribution``."""
    return distribution_df.groupBy(*keys).agg(
        F.max("n_total").alias("n_total"), percentile(value_col, 50).alias("median")
    )

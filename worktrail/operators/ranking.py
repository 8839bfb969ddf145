"""Top-k rows of a table or of each group, without sorting or shuffling all rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from worktrail.functions.columns import unique_column_name

Order = Sequence[Column | str]


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Order, k: int, rank_col: str = "rank"
) -> DataFrame:
    """Return the first ``k`` rows of each group, numbered from 1 in ``rank_col``.

    Spark limits every group to ``k`` rows per task before the shuffle, so a huge group costs the
    receiving task no more than a small one.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).where(col(rank_col) <= k)


def first_per_group(df: DataFrame, keys: Sequence[str], order_by: Order) -> DataFrame:
    """Return the first row of each group, with its columns unchanged."""
    rank_col = unique_column_name(df, "rank")
    return top_per_group(df, keys, order_by, 1, rank_col).drop(rank_col)


def ranked_top(df: DataFrame, order_by: Order, k: int) -> DataFrame:
    """Return the first ``k`` rows with a leading, 1-based ``rank`` column."""
    rank = F.row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(k).select(rank.alias("rank"), "*")

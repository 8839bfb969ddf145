"""Column helpers for operators that accept any DataFrame and pass its other columns through."""

from collections.abc import Callable, Iterable
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import call_function, col, lit

_MAX_IN_LIST_SIZE = 10


def named(name: str) -> Column:
    """Return the top-level column with this exact name, even if the name contains dots."""
    return col("`" + name.replace("`", "``") + "`")


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def tiebreaker_keys(
    df: DataFrame, **sort_orders: Callable[[str], Column]
) -> list[Column]:
    """Build sort keys in the given order, skipping columns that are missing from ``df``."""
    return [
        sort_order(name)
        for name, sort_order in sort_orders.items()
        if name in df.columns
    ]


def all_not_null(*names: str) -> Column:
    """Return true where none of the named columns is null."""
    return reduce(and_, (col(name).isNotNull() for name in names))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR, returning false if there are none."""
    return reduce(or_, conditions, lit(False))


def isin_with_pushdown(name: str, values: Iterable) -> Column:
    """Build an ``isin`` predicate as a binary search over short IN lists.

    Parquet predicate pushdown uses every value of a short list, but only the min and max of a
    long one.
    """
    values = sorted(values)
    if len(values) <= _MAX_IN_LIST_SIZE:
        return col(name).isin(values)
    lower = values[: len(values) // 2]
    upper = values[len(values) // 2 :]
    in_lower = (col(name) < upper[0]) & isin_with_pushdown(name, lower)
    return in_lower | ((col(name) >= upper[0]) & isin_with_pushdown(name, upper))


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Divide integers, truncating towards zero, without converting to floating point."""
    return call_function("div", dividend, lit(divisor))

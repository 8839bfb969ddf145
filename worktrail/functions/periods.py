"""Date arithmetic on employment periods, from ``fromDate`` to ``toDate`` inclusive."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    datediff,
    least,
    lit,
    make_date,
    month,
    when,
)

from worktrail.functions.columns import any_of

# Dates outside these years are placeholders for an unknown start or an open-ended period.
_PLAUSIBLE_YEARS = (1940, 2098)


def null_if_placeholder_date(date_col: str) -> Column:
    """Replace placeholder dates in ``date_col`` with null."""
    return when(F.year(date_col).between(*_PLAUSIBLE_YEARS), col(date_col))


def is_far_future(date_col: str) -> Column:
    """Return true if ``date_col`` holds a far-future placeholder date."""
    return F.year(date_col) > _PLAUSIBLE_YEARS[1]


def start_year() -> Column:
    """Return the job's start year as a column named ``year``."""
    return F.year("fromDate").alias("year")


def started_in(years: Iterable[int]) -> Column:
    """Match jobs that started in ``years``, using date ranges so Parquet can skip row groups."""

    def first_day_of_year(year: int) -> Column:
        return make_date(lit(year), lit(1), lit(1))

    start = col("fromDate")
    return any_of(
        (start >= first_day_of_year(y)) & (start < first_day_of_year(y + 1))
        for y in sorted(set(years))
    )


def is_active_on(as_of: date) -> Column:
    """Return true if the job started on or before ``as_of`` and did not end before it."""
    return (col("fromDate") <= as_of) & (
        col("toDate").isNull() | (col("toDate") >= as_of)
    )


def last_covered_day(as_of: date) -> Column:
    """Return the job's end date, or ``as_of`` if the job is open-ended or ends later."""
    return least("toDate", lit(as_of))


def has_covered_days(as_of: date) -> Column:
    """Return true if the job started by ``as_of`` and does not end before its start date."""
    return (col("fromDate") <= as_of) & (col("fromDate") <= last_covered_day(as_of))


def covered_days(as_of: date) -> Column:
    """Return the job's inclusive duration in days up to ``as_of``, or null if it covers none."""
    return when(
        has_covered_days(as_of), datediff(last_covered_day(as_of), "fromDate") + 1
    )


def ended_by(as_of: date) -> Column:
    """Return true if the job has an end date on or before ``as_of``, otherwise false."""
    return coalesce(col("toDate") <= as_of, lit(False))


def month_number(date_col: Column | str) -> Column:
    """Convert ``date_col`` to the number of months since January 1970."""
    return (F.year(date_col) - 1970) * 12 + month(date_col) - 1


def month_start(epoch_month: Column | str) -> Column:
    """Convert a ``month_number`` value to the first day of that month."""
    return add_months(lit(date(1970, 1, 1)), epoch_month)

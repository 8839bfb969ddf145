"""Ascending sort keys that rank a person's latest or highest-paid job first.

They match the ordering of the batch functions ``latest_jobs`` and ``best_paid_jobs``, for use where
window functions are unavailable: inside arrays and in streaming state. Use them as the leading
fields of a struct and take the minimum to select the top-ranked job.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_min,
    bitwise_not,
    col,
    struct,
    transform,
    unix_date,
)


def _descending_keys(value: Column) -> list[Column]:
    return [value.isNull(), bitwise_not(value)]


def _recency_sort_keys(start: Column, end: Column) -> list[Column]:
    return [*_descending_keys(unix_date(start)), bitwise_not(unix_date(end))]


def pay_sort_keys() -> list[Column]:
    """Build sort keys for flat job rows: highest salary, then latest start, then latest end."""
    salary, start, end = map(col, ("salary", "fromDate", "toDate"))
    return _descending_keys(salary) + _recency_sort_keys(start, end)


def latest_history_entry(history: Column) -> Column:
    """Return the latest job in ``history``, or null if it is empty or a null entry ranks first."""

    def with_sort_keys(job: Column) -> Column:
        sort_keys = _recency_sort_keys(job.fromDate, job.toDate) + _descending_keys(
            job.salary
        )
        return struct(*sort_keys, job.title, job.location, job.alias("job"))

    return array_min(transform(history, with_sort_keys)).job

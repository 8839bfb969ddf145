"""Each person's latest and current job.

People are identified by ``id``; all rows with a null id are treated as one person. The functions
accept any flat table that has their ranking columns, and preserve all input columns.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc, col, count, desc, desc_nulls_first

from worktrail.functions.columns import tiebreaker_keys
from worktrail.functions.periods import is_active_on
from worktrail.operators.ranking import first_per_group


def _job_tiebreakers(jobs: DataFrame) -> list[Column]:
    return tiebreaker_keys(
        jobs, salary=desc, title=asc, location=asc, lastName=asc, firstName=asc
    )


def latest_jobs(jobs: DataFrame) -> DataFrame:
    """Return each person's most recently started job, ranking null start dates last.

    Ties are broken by latest end date (open jobs first), then by highest salary.
    """
    end_date_keys = tiebreaker_keys(jobs, toDate=desc_nulls_first)
    sort_keys = [desc("fromDate"), *end_date_keys, *_job_tiebreakers(jobs)]
    return first_per_group(jobs, ["id"], sort_keys)


def filter_open_jobs(jobs: DataFrame) -> DataFrame:
    """Return jobs with a null end date. Any end date, even a future one, marks a job as closed."""
    return jobs.where(col("toDate").isNull())


def current_jobs(jobs: DataFrame) -> DataFrame:
    """Return each person's latest job if it is open.

    An older job with no end date is treated as a stale record: the person does not count as
    employed if their latest job has ended.
    """
    return filter_open_jobs(latest_jobs(jobs))


def count_working_people(jobs: DataFrame) -> DataFrame:
    """Return a single row with ``n_working``, the number of people who have a current job."""
    periods = jobs.select("id", "fromDate", "toDate")
    return current_jobs(periods).agg(count("*").alias("n_working"))


def get_jobs_as_of(jobs: DataFrame, as_of: date) -> DataFrame:
    """Return each person's latest job started by ``as_of``, if still active on that date."""
    sort_keys = [desc("fromDate"), is_active_on(as_of).desc(), *_job_tiebreakers(jobs)]
    sort_keys += tiebreaker_keys(jobs, toDate=desc_nulls_first)
    started_jobs = jobs.where(col("fromDate") <= as_of)
    return first_per_group(started_jobs, ["id"], sort_keys).where(is_active_on(as_of))


def top_k_by_name(people: DataFrame, k: int = 10) -> DataFrame:
    """Return the first ``k`` rows ordered by last name descending, then by first name and id."""
    return people.orderBy(desc("lastName"), "firstName", "id").limit(k)

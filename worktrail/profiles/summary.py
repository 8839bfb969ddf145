"""Per-person aggregates that include people without jobs."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    unix_date,
    when,
)

from worktrail.functions.columns import all_not_null
from worktrail.functions.periods import covered_days
from worktrail.profiles.records import numbered_jobs

WORKING_STATUSES = ("working", "older_job_open", "all_ended", "no_jobs")

# Sentinel epoch day below any valid date, so jobs with a null start date sort first.
_UNDATED = -(2**40)


def career_summary(records: DataFrame, as_of: date) -> DataFrame:
    """Aggregate counts, dates and salaries over the jobs in all records of each non-null id.

    ``day_weighted_salary`` weights each salary by the job's duration in days up to ``as_of``,
    so a short, well-paid job affects it less than it affects ``avg_salary``.
    """
    salary = col("salary").cast("double")
    paid_days = when(salary.isNotNull(), covered_days(as_of))
    return (
        numbered_jobs(records.where(all_not_null("id")))
        .groupBy("id")
        .agg(
            count("job_no").alias("n_jobs"),
            count_distinct("title").alias("n_titles"),
            count_distinct("location").alias("n_locations"),
            F.min("fromDate").alias("first_start"),
            F.max("fromDate").alias("latest_start"),
            avg("salary").alias("avg_salary"),
            F.max("salary").alias("max_salary"),
            (F.sum(salary * paid_days) / F.sum(paid_days)).alias("day_weighted_salary"),
        )
    )


def working_status_counts(records: DataFrame) -> DataFrame:
    """Count the people in each of the four ``WORKING_STATUSES``.

    ``older_job_open`` covers a case excluded from ``working``: people whose latest job has ended
    while an earlier one still has no end date.
    """
    is_job = all_not_null("job_no")
    start_day = coalesce(unix_date("fromDate"), lit(_UNDATED))
    latest_starts = (
        numbered_jobs(records)
        .groupBy("id")
        .agg(
            F.max(when(is_job, start_day)).alias("latest"),
            F.max(when(is_job & col("toDate").isNull(), start_day)).alias(
                "latest_open"
            ),
        )
    )
    status = (
        when(col("latest").isNull(), "no_jobs")
        .when(col("latest_open").isNull(), "all_ended")
        .when(col("latest_open") < col("latest"), "older_job_open")
        .otherwise("working")
    )
    counts = latest_starts.agg(
        *(count_if(status == name).alias(name) for name in WORKING_STATUSES)
    )
    return counts.unpivot([], list(WORKING_STATUSES), "status", "n_people")

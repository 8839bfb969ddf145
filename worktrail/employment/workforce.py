"""Workforce metrics over time: headcount, turnover, job survival and cohorts.

Jobs are truncated at ``as_of``. They are aggregated as intervals before being exploded into
months or years, so a long job costs no more to process than a short one.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_sub, explode, lit, sequence, when

from worktrail.functions.columns import all_not_null
from worktrail.functions.periods import (
    covered_days,
    has_covered_days,
    ended_by,
    last_covered_day,
    month_number,
    month_start,
)
from worktrail.operators.intervals import merge_intervals, stack_intervals
from worktrail.operators.skew import condense
from worktrail.operators.survival import kaplan_meier


def monthly_headcount(jobs: DataFrame, as_of: date) -> DataFrame:
    """Compute headcount, job count and total salary per location on the first of each month."""
    periods = (
        jobs.where(all_not_null("id", "location") & has_covered_days(as_of))
        .withColumn("first", month_number(date_sub("fromDate", 1)) + 1)
        .withColumn("last", month_number(last_covered_day(as_of)))
        .where(col("first") <= col("last"))
    )
    job_intervals = periods.select(
        "location",
        "first",
        "last",
        lit(1).alias("n_jobs"),
        all_not_null("salary").cast("int").alias("n_salaries"),
        col("salary").cast("decimal(38,0)").alias("total_salary"),
    )
    person_intervals = condense(
        periods, "id", lambda df: merge_intervals(df, ["id", "location"])
    ).select("location", "first", "last", lit(1).alias("n_people"))
    segments = stack_intervals(
        job_intervals.unionByName(person_intervals, allowMissingColumns=True),
        ["location"],
        *("n_people", "n_jobs", "n_salaries", "total_salary"),
    )
    return (
        segments.where(col("n_jobs") > 0)
        .withColumn("month", explode(sequence("first", "last")))
        .select(
            "location",
            month_start("month").alias("month_start"),
            "n_people",
            "n_jobs",
            when(col("n_salaries") > 0, col("total_salary")).alias("total_salary"),
        )
    )


def title_turnover(jobs: DataFrame, as_of: date) -> DataFrame:
    """Compute carried-over jobs, starts, exits and turnover rate per title and year."""
    year = col("year")

    def count_jobs_if(condition):
        return F.sum(when(condition, col("count")).otherwise(0))

    return (
        jobs.where(all_not_null("title") & has_covered_days(as_of))
        .groupBy(
            "title",
            F.year("fromDate").alias("first"),
            F.year(last_covered_day(as_of)).alias("last"),
            ended_by(as_of).alias("ended"),
        )
        .count()
        .withColumn("year", explode(sequence("first", "last")))
        .groupBy("title", "year")
        .agg(
            count_jobs_if(year > col("first")).alias("n_carried"),
            count_jobs_if(year == col("first")).alias("n_starts"),
            count_jobs_if(col("ended") & (year == col("last"))).alias("n_exits"),
        )
        .withColumn("turnover", col("n_exits") / (col("n_carried") + col("n_starts")))
    )


def tenure_survival(
    jobs: DataFrame, as_of: date, horizons: Sequence[int] = (365, 730, 1825)
) -> DataFrame:
    """Estimate the Kaplan-Meier probability that tenure exceeds each horizon in days, per title.

    Jobs still ongoing on ``as_of`` are right-censored.
    """
    tenures = jobs.where(all_not_null("title") & has_covered_days(as_of)).select(
        "title", covered_days(as_of).alias("length"), ended_by(as_of).alias("ended")
    )
    return kaplan_meier(tenures, ["title"], horizons).withColumnRenamed(
        "n_observed", "n_jobs"
    )


def _runs_with_cohort(years_worked: DataFrame) -> DataFrame:
    cohort_year = F.min("first").over(Window.partitionBy("id"))
    return merge_intervals(years_worked, ["id"]).withColumn("cohort_year", cohort_year)


def cohort_employment(jobs: DataFrame, as_of: date) -> DataFrame:
    """Compute the annual employment rate of each cohort, defined by first year worked."""
    years_worked = jobs.where(all_not_null("id") & has_covered_days(as_of)).select(
        "id",
        F.year("fromDate").alias("first"),
        F.year(last_covered_day(as_of)).alias("last"),
    )
    interval_counts = (
        condense(years_worked, "id", _runs_with_cohort)
        .groupBy("cohort_year", "first", "last")
        .count()
    )

    def count_people_if(condition):
        return F.sum(when(condition, col("count")).otherwise(0))

    # A person's merged intervals are disjoint and exactly one starts in the cohort year, so
    # nobody is double-counted.
    return (
        interval_counts.withColumn(
            "year", explode(sequence("cohort_year", lit(as_of.year)))
        )
        .groupBy("cohort_year", "year")
        .agg(
            count_people_if(col("first") == col("cohort_year")).alias("cohort_size"),
            count_people_if(col("year").between(col("first"), col("last"))).alias(
                "n_employed"
            ),
        )
        .withColumn("share", col("n_employed") / col("cohort_size"))
    )

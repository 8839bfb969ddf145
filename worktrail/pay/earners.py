"""Highest-paid jobs, overall and per person."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    desc,
    desc_nulls_first,
    explode,
    sequence,
    year,
)

from worktrail.employment.status import current_jobs
from worktrail.functions.columns import all_not_null, tiebreaker_keys
from worktrail.functions.periods import has_covered_days, last_covered_day, start_year
from worktrail.operators.ranking import first_per_group, top_per_group
from worktrail.operators.skew import lookup, with_group_totals
from worktrail.schemas import JOB_FIELDS
from worktrail.sources.scratch import materialize


def top_earners(jobs: DataFrame, k: int = 1) -> DataFrame:
    """Return the top ``k`` rows by salary, with all columns; a person can appear more than once.

    Ties are broken by last name, then start date, both descending.
    """
    tiebreakers = tiebreaker_keys(
        jobs, id=asc, toDate=desc_nulls_first, title=asc, location=asc, firstName=asc
    )
    return jobs.orderBy(
        *map(desc, ["salary", "lastName", "fromDate"]), *tiebreakers
    ).limit(k)


def top_current_earners(jobs: DataFrame, k: int = 1) -> DataFrame:
    """Return the current jobs of the ``k`` highest-paid employed people."""
    return top_earners(current_jobs(jobs), k)


def best_paid_jobs(jobs: DataFrame) -> DataFrame:
    """Return the highest-paid job per id, with all columns plus its start ``year``.

    Ties are broken by latest start date, so a person's year is deterministic. People whose
    salaries are all null still get a row.
    """
    tiebreakers = tiebreaker_keys(
        jobs,
        toDate=desc_nulls_first,
        title=asc,
        location=asc,
        lastName=asc,
        firstName=asc,
    )
    top_jobs = first_per_group(
        jobs, ["id"], [desc("salary"), desc("fromDate"), *tiebreakers]
    )
    return top_jobs.withColumn("year", start_year())


def top_current_earners_by_location(jobs: DataFrame, k: int = 3) -> DataFrame:
    """Return the employed people whose salary rank within their location is at most ``k``.

    Equal salaries share a rank and are all included. Since the number of ties is unbounded, the
    distinct salaries are ranked and then joined back to the people.
    """
    current = materialize(
        current_jobs(jobs.select("id", *JOB_FIELDS))
        .where(all_not_null("location", "salary"))
        .select("location", "id", "title", "salary")
    )
    top_salaries = top_per_group(
        current.groupBy("location", "salary").count(),
        ["location"],
        [desc("salary")],
        k,
        "level",
    )
    cumulative_count = F.sum("count").over(
        Window.partitionBy("location").orderBy("level")
    )
    ranks = top_salaries.select(
        "location",
        "salary",
        (cumulative_count - col("count") + 1).cast("int").alias("rank"),
    ).where(col("rank") <= k)
    ranked = lookup(current, ranks, "location", "salary")
    return ranked.select("location", "rank", "id", "title", "salary")


def best_salary_years(jobs: DataFrame, as_of: date) -> DataFrame:
    """Return every calendar year up to ``as_of`` in which each person earned their top salary."""
    paid = jobs.where(all_not_null("salary")).select(
        "id", "salary", "fromDate", "toDate"
    )
    years = sequence(year("fromDate"), year(last_covered_day(as_of)))
    return (
        with_group_totals(paid, "id", best=F.max("salary"))
        .where((col("salary") == col("best")) & has_covered_days(as_of))
        .select("id", explode(years).alias("year"), "salary")
        .distinct()
    )

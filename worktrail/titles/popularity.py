"""Title rankings by frequency and days worked. Metrics count jobs, not distinct people."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, count, datediff, desc, greatest, lit

from worktrail.functions.columns import all_not_null
from worktrail.functions.periods import (
    has_covered_days,
    last_covered_day,
    start_year,
    started_in,
)
from worktrail.operators.ranking import ranked_top, top_per_group
from worktrail.operators.skew import lookup
from worktrail.sources.scratch import materialize


def popularity() -> Column:
    """Count the jobs in a title's group. The null title counts as 0, so it ranks last."""
    return count("title").alias("popularity")


def popularity_sort_order() -> list[Column]:
    return [desc("popularity"), asc("title")]


def get_popular_titles(
    jobs: DataFrame, years: int | Iterable[int] | None = 2019, k: int = 1
) -> DataFrame:
    """Return the ``k`` most frequent titles among jobs that started in the given year or years.

    With ``years=None``, all jobs are included, even those without a start date.
    """
    if years is not None:
        jobs = jobs.where(started_in(years if isinstance(years, Iterable) else [years]))
    return (
        jobs.groupBy("title")
        .agg(popularity())
        .orderBy(*popularity_sort_order())
        .limit(k)
    )


def top_titles_per_year(jobs: DataFrame, k: int = 3) -> DataFrame:
    """Return the ``k`` most frequent titles per start year and their share of that year's jobs."""
    counts = (
        jobs.where(all_not_null("title", "fromDate"))
        .groupBy(start_year(), "title")
        .agg(popularity())
    )
    totals = counts.groupBy("year").agg(F.sum("popularity").alias("total"))
    share = col("popularity") / col("total")
    return (
        top_per_group(counts, ["year"], popularity_sort_order(), k)
        .join(totals, "year")
        .select("year", "rank", "title", "popularity", share.alias("share"))
    )


def get_top_titles_by_days_worked(
    jobs: DataFrame, year: int = 2019, k: int = 10
) -> DataFrame:
    """Return the top ``k`` titles by days worked in ``year``, including jobs started earlier."""
    year_start = date(year, 1, 1)
    year_end = date(year, 12, 31)
    days = (
        datediff(last_covered_day(year_end), greatest("fromDate", lit(year_start))) + 1
    )
    totals = (
        jobs.where(all_not_null("title") & has_covered_days(year_end) & (days > 0))
        .groupBy("title")
        .agg(count("*").alias("n_jobs"), F.sum(days).alias("days_worked"))
    )
    return ranked_top(totals, [desc("days_worked"), "title"], k)


def location_specialties(jobs: DataFrame, k: int = 3, min_jobs: int = 10) -> DataFrame:
    """Return each location's ``k`` most concentrated titles with at least ``min_jobs`` jobs there.

    ``concentration`` is the location quotient: the location's share of the title's jobs divided by
    its share of all jobs. Unlike raw popularity, which is similar everywhere, it distinguishes
    one location from another.
    """
    counts = materialize(
        jobs.where(all_not_null("title", "location"))
        .groupBy("location", "title")
        .agg(count("*").alias("n_jobs"))
    )

    def sum_jobs_by(key: str) -> DataFrame:
        return counts.groupBy(key).agg(F.sum("n_jobs").alias(f"{key}_jobs"))

    title_share = col("n_jobs") / col("title_jobs")
    overall_share = col("location_jobs") / counts.select(F.sum("n_jobs")).scalar()
    eligible = lookup(
        counts.where(col("n_jobs") >= min_jobs), sum_jobs_by("title"), "title"
    )
    return (
        top_per_group(eligible, ["location"], [title_share.desc(), "title"], k)
        .join(sum_jobs_by("location"), "location")
        .select(
            "location",
            "rank",
            "title",
            "n_jobs",
            (title_share / overall_share).alias("concentration"),
        )
    )

"""Trends in positive salaries by year, location and experience."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    datediff,
    exp,
    floor,
    log,
    year,
)

from worktrail.functions.columns import all_not_null
from worktrail.functions.periods import start_year
from worktrail.operators.distributions import distribution, medians
from worktrail.operators.skew import with_group_totals
from worktrail.pay.spread import filter_paid_jobs
from worktrail.sources.scratch import materialize


def title_pay_trend(jobs: DataFrame) -> DataFrame:
    """Compute mean pay per title and start year, its prior-year ratio and 3-year rolling mean."""
    year_window = Window.partitionBy("title").orderBy("year")
    prior_year = year_window.rangeBetween(-1, -1)
    rolling_3y = year_window.rangeBetween(-2, 0)
    mean = col("total") / col("n_salaries")
    return (
        filter_paid_jobs(jobs, "title", "fromDate")
        .groupBy("title", start_year())
        .agg(
            count("*").alias("n_salaries"),
            F.sum(col("salary").cast("double")).alias("total"),
        )
        .select(
            "title",
            "year",
            "n_salaries",
            mean.alias("avg_salary"),
            (mean / F.max(mean).over(prior_year)).alias("ratio_to_prior"),
            (
                F.sum("total").over(rolling_3y) / F.sum("n_salaries").over(rolling_3y)
            ).alias("avg_salary_3y"),
        )
    )


def location_pay_premium(jobs: DataFrame) -> DataFrame:
    """Compute each location's pay relative to all jobs with the same title and start year.

    A premium of 1 matches the benchmark. Both the benchmark and the premium are geometric means, so
    sums of log salaries per title, year and location are sufficient and no job rows are joined.
    """
    aggregates = materialize(
        filter_paid_jobs(jobs, "title", "location", "fromDate")
        .groupBy("title", start_year(), "location")
        .agg(count("*").alias("n_jobs"), F.sum(log("salary")).alias("log_pay"))
    )
    excess_log_pay = col("log_pay") - col("n_jobs") * (col("peer_pay") / col("n_peers"))
    peer_totals = {"peer_pay": F.sum("log_pay"), "n_peers": F.sum("n_jobs")}
    return (
        with_group_totals(aggregates, "title", "year", **peer_totals)
        .groupBy("location")
        .agg(
            F.sum("n_jobs").alias("n_jobs"),
            exp(F.sum(excess_log_pay) / F.sum("n_jobs")).alias("premium"),
        )
    )


def pay_by_experience(jobs: DataFrame) -> DataFrame:
    """Compute median starting pay by the decade of a person's first job and full years since it."""
    dated_jobs = jobs.where(all_not_null("id", "fromDate")).select(
        "id", "fromDate", "salary"
    )
    keys = ["entry_decade", "experience_years"]
    cohort_jobs = materialize(
        filter_paid_jobs(
            with_group_totals(dated_jobs, "id", entry=F.min("fromDate"))
        ).select(
            (floor(year("entry") / 10) * 10).cast("int").alias("entry_decade"),
            floor(datediff("fromDate", "entry") / 365)
            .cast("int")
            .alias("experience_years"),
            "id",
            "salary",
        )
    )
    headcounts = cohort_jobs.groupBy(*keys).agg(count_distinct("id").alias("n_people"))
    return (
        medians(distribution(cohort_jobs, keys, "salary"), keys, "salary")
        .join(headcounts, keys)
        .select(
            *keys,
            col("n_total").alias("n_jobs"),
            "n_people",
            col("median").alias("median_salary"),
        )
    )

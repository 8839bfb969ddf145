"""Data quality audits for issues in typed job and profile data that distort downstream results."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    greatest,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from worktrail.functions.columns import all_not_null
from worktrail.operators.distributions import distribution, medians
from worktrail.operators.skew import SkewedGroups, condense, lookup
from worktrail.schemas import FLAT_JOB
from worktrail.sources.scratch import materialize


def _quality_checks(as_of: date) -> dict[str, Column]:
    is_superseded = all_not_null("id") & (col("fromDate") < col("latest_start"))
    return {
        "null_id": ~all_not_null("id"),
        "null_name": ~all_not_null("firstName", "lastName"),
        "null_title": ~all_not_null("title"),
        "null_location": ~all_not_null("location"),
        "null_salary": ~all_not_null("salary"),
        "null_start": ~all_not_null("fromDate"),
        "nonpositive_salary": col("salary") <= 0,
        "ends_before_start": col("toDate") < col("fromDate"),
        "future_date": greatest("fromDate", "toDate") > as_of,
        "older_job_open": is_superseded & ~all_not_null("toDate"),
    }


def job_quality_audit(jobs: DataFrame, as_of: date) -> DataFrame:
    """Return the count and share of rows that violate each data quality ``rule``."""
    id_groups = SkewedGroups.probe(jobs, "id")
    n_copies = col("count")
    distinct_rows = id_groups.condense(
        jobs, lambda df: df.groupBy(*FLAT_JOB.names).count()
    )
    count_exprs = {
        "total": n_copies,
        "repeated_row": n_copies - 1,
        **{
            rule: when(violation, n_copies)
            for rule, violation in _quality_checks(as_of).items()
        },
    }
    return (
        id_groups.with_totals(distinct_rows, latest_start=F.max("fromDate"))
        .agg(
            *(zeroifnull(F.sum(expr)).alias(name) for name, expr in count_exprs.items())
        )
        .unpivot("total", None, "rule", "n_rows")
        .select("rule", "n_rows", try_divide("n_rows", "total").alias("share"))
    )


def _records_per_id(records: DataFrame) -> DataFrame:
    return (
        records.groupBy("id", "profile")
        .count()
        .groupBy("id")
        .agg(
            F.sum("count").alias("n_records"),
            count("*").alias("n_versions"),
            count_distinct(struct("profile.firstName", "profile.lastName")).alias(
                "n_names"
            ),
        )
    )


def repeated_profile_ids(records: DataFrame) -> DataFrame:
    """Return the ids with multiple records, with counts of their distinct profiles and names.

    ``n_versions`` is 1 for exact duplicates and greater than 1 when the records conflict.
    """
    return condense(records.where(all_not_null("id")), "id", _records_per_id).where(
        col("n_records") > 1
    )


def salary_outliers(
    jobs: DataFrame, min_jobs: int = 10, max_deviations: float = 5
) -> DataFrame:
    """Return the jobs whose salary is over ``max_deviations`` MADs from their title's median.

    The median and median absolute deviation (MAD) are robust to the outliers being detected, such
    as hourly rates and amounts in cents. Titles with fewer than ``min_jobs`` salaries or a MAD of
    zero are skipped.
    """
    salaried = jobs.where(all_not_null("title", "salary")).select(
        "id", "title", "salary", "fromDate"
    )
    salary_counts = materialize(
        distribution(salaried, ["title"], "salary").where(col("n_total") >= min_jobs)
    )
    title_medians = medians(salary_counts, ["title"], "salary").select(
        "title", col("median").alias("median_salary")
    )
    abs_deviation = F.abs(col("salary") - col("median_salary"))
    deviations = lookup(salary_counts, title_medians, "title").withColumn(
        "distance", abs_deviation
    )
    keys = ["title", "median_salary"]
    title_stats = (
        medians(
            distribution(deviations, keys, "distance", weight="n_equal"),
            keys,
            "distance",
        )
        .select(*keys, col("median").alias("median_deviation"))
        .where(col("median_deviation") > 0)
    )
    return (
        lookup(salaried, title_stats, "title")
        .where(abs_deviation > max_deviations * col("median_deviation"))
        .select(*salaried.columns, "median_salary", "median_deviation")
    )

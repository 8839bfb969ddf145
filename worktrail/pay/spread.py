"""Salary distributions: percentiles, inequality and mobility."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    least,
    lit,
    percentile_approx,
    when,
)

from worktrail.employment.status import current_jobs
from worktrail.functions.columns import all_not_null, integer_divide
from worktrail.functions.periods import is_active_on, start_year
from worktrail.operators.distributions import distribution, percentile
from worktrail.operators.skew import SkewedGroups, lookup
from worktrail.sources.scratch import materialize


def filter_paid_jobs(jobs: DataFrame, *required_cols: str) -> DataFrame:
    """Keep the jobs with a positive salary and no nulls in ``required_cols``."""
    return jobs.where((col("salary") > 0) & all_not_null("salary", *required_cols))


def salary_bands_by_title(
    jobs: DataFrame, percents: Sequence[int] = (10, 25, 50, 75, 90)
) -> DataFrame:
    """Compute the minimum, maximum and exact percentiles of positive salaries per title."""
    return (
        distribution(filter_paid_jobs(jobs, "title"), ["title"], "salary")
        .groupBy("title")
        .agg(
            F.max("n_total").alias("n_salaries"),
            F.min("salary").alias("min_salary"),
            *(
                percentile("salary", percent).alias(f"p{percent}")
                for percent in percents
            ),
            F.max("salary").alias("max_salary"),
        )
    )


def approx_salary_quantiles(
    jobs: DataFrame, percents: Sequence[int] = (10, 50, 90, 99), accuracy: int = 1000
) -> DataFrame:
    """Estimate salary percentiles by location and start year in one pass, using mergeable sketches.

    Each result is an observed salary with a relative rank error of at most about ``1 / accuracy``.
    """
    quantiles = percentile_approx(
        "salary", [percent / 100 for percent in percents], accuracy
    )
    return (
        jobs.where(all_not_null("salary"))
        .groupBy("location", start_year())
        .agg(
            count("*").alias("n_salaries"),
            *(
                quantiles[index].alias(f"p{percent}")
                for index, percent in enumerate(percents)
            ),
        )
    )


def current_pay_percentile(jobs: DataFrame) -> DataFrame:
    """Compute each employed person's salary percentile (``cume_dist``) in their current title."""
    current = current_jobs(jobs.select("id", "title", "salary", "fromDate", "toDate"))
    peers = materialize(
        filter_paid_jobs(current, "title").select("id", "title", "salary")
    )
    return lookup(
        peers, distribution(peers, ["title"], "salary"), "title", "salary"
    ).select(
        *peers.columns,
        col("n_total").alias("n_peers"),
        ((col("n_below") + col("n_equal")) / col("n_total")).alias("pay_percentile"),
    )


def pay_inequality_by_year(jobs: DataFrame) -> DataFrame:
    """Compute the Gini coefficient and top-decile share of positive salaries per start year.

    No self-join is needed: in the sum of pairwise differences, a salary is added once for each
    lower salary and subtracted once for each higher one.
    """
    salaries = filter_paid_jobs(jobs, "fromDate").select(start_year(), "salary")
    salary = col("salary").cast("double")
    n_equal = col("n_equal")
    n_above = col("n_total") - col("n_below") - n_equal
    n_top_remaining = greatest(integer_divide(col("n_total") + 9, 10) - n_above, lit(0))
    pairwise_diff_sum = F.sum(salary * n_equal * (col("n_below") - n_above))
    total = F.sum(salary * n_equal)
    return (
        distribution(salaries, ["year"], "salary")
        .groupBy("year")
        .agg(
            F.max("n_total").alias("n_salaries"),
            (pairwise_diff_sum / (F.max("n_total") * total)).alias("gini"),
            (F.sum(salary * least(n_equal, n_top_remaining)) / total).alias(
                "top_tenth_share"
            ),
        )
    )


def pay_quintile_mobility(jobs: DataFrame, from_date: date, to_date: date) -> DataFrame:
    """Compute the transitions between pay quintiles for people who were paid on both dates.

    A person's pay on a date is the highest salary among their active jobs. Ties fall in the same
    quintile, so quintiles can differ in size.
    """

    def max_salary_on(day: date):
        return F.max(when(is_active_on(day), col("salary")))

    pay_pairs = materialize(
        filter_paid_jobs(jobs, "id")
        .where(is_active_on(from_date) | is_active_on(to_date))
        .groupBy("id")
        .agg(
            max_salary_on(from_date).alias("from_pay"),
            max_salary_on(to_date).alias("to_pay"),
        )
        .where(all_not_null("from_pay", "to_pay"))
        .groupBy("from_pay", "to_pay")
        .agg(count("*").alias("n_people"))
    )
    pay_by_side = pay_pairs.unpivot("n_people", ["from_pay", "to_pay"], "side", "pay")
    pay_distribution = distribution(pay_by_side, ["side"], "pay", weight="n_people")
    quintile = (1 + integer_divide(5 * col("n_below"), col("n_total"))).cast("int")

    transitions = pay_pairs
    for side in ("from", "to"):
        pay_col = f"{side}_pay"
        quintiles = pay_distribution.where(col("side") == pay_col).select(
            col("pay").alias(pay_col), quintile.alias(f"{side}_quintile")
        )
        transitions = SkewedGroups.probe(pay_pairs, pay_col).lookup(
            transitions, quintiles
        )
    from_quintile_window = Window.partitionBy("from_quintile")
    return (
        transitions.groupBy("from_quintile", "to_quintile")
        .agg(F.sum("n_people").alias("n_people"))
        .withColumn(
            "share", col("n_people") / F.sum("n_people").over(from_quintile_window)
        )
    )

"""Inflation-adjusted salaries."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    lead,
    least,
    lit,
    max_by,
    sequence,
    year,
)

from worktrail.functions.columns import all_not_null
from worktrail.operators.ranking import first_per_group
from worktrail.operators.skew import lookup


def with_real_salary(jobs: DataFrame, prices: DataFrame) -> DataFrame:
    """Add ``real_salary``: the salary adjusted from the job's start to the latest period's prices.

    This is an as-of join: each job uses the latest valid index value on or before its start date,
    and jobs that predate the first one are dropped. Periods are exploded by the years they span,
    which turns the range join into an equi-join. ``prices`` has one row per calendar period, so
    the unpartitioned window stays small.
    """
    index_value = col("index_value")
    start_date = col("fromDate")
    valid_prices = prices.where((index_value > 0) & (index_value < float("inf")))
    latest_year, base_index = valid_prices.agg(
        year(F.max("period_start")), max_by(index_value, "period_start")
    ).first()
    years = sequence(year("period_start"), year(coalesce("period_end", "period_start")))
    periods = valid_prices.select(
        "period_start",
        "index_value",
        lead("period_start").over(Window.orderBy("period_start")).alias("period_end"),
    ).withColumn("period_year", explode(years))
    keyed_jobs = jobs.where(all_not_null("salary", "fromDate")).withColumn(
        "period_year", least(year(start_date), lit(latest_year))
    )
    return (
        lookup(keyed_jobs, periods, "period_year")
        .where(start_date >= col("period_start"))
        .where(~all_not_null("period_end") | (start_date < col("period_end")))
        .withColumn(
            "real_salary", col("salary") * lit(base_index).cast("double") / index_value
        )
        .drop(*periods.columns)
    )


def best_real_salary(jobs: DataFrame, prices: DataFrame) -> DataFrame:
    """Return the job with the highest inflation-adjusted salary for each non-null id."""
    columns = ["title", "salary", "fromDate"]
    adjusted = with_real_salary(
        jobs.where(all_not_null("id")).select("id", *columns), prices
    )
    order = [desc("real_salary"), desc("fromDate"), "title"]
    return first_per_group(adjusted, ["id"], order).select(
        "id", "real_salary", *columns
    )

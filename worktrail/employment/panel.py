"""Panel data with one row per person and calendar year, the basis for longitudinal analysis."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_from_unix_date,
    explode,
    greatest,
    lead,
    least,
    lit,
    make_date,
    sequence,
    struct,
    unix_date,
    when,
    year,
)

from worktrail.functions.columns import all_not_null
from worktrail.functions.periods import has_covered_days, last_covered_day
from worktrail.operators.skew import condense
from worktrail.schemas import JOB_FIELDS

# Each job explodes into one row per year, so assign fewer input rows per task than usual.
_JOB_WEIGHT = 2


def _year_of(epoch_day: Column | str) -> Column:
    return year(date_from_unix_date(epoch_day))


def _year_start_day(year_offset: int) -> Column:
    return unix_date(make_date(col("year") + year_offset, lit(1), lit(1)))


def _split_jobs_by_year(periods: DataFrame) -> DataFrame:
    """Explode jobs by ``year``, with ``start``, ``end`` and ``days`` clipped to that year."""
    return (
        periods.withColumn(
            "year", explode(sequence(_year_of("first"), _year_of("last")))
        )
        .withColumn("start", greatest("first", _year_start_day(0)))
        .withColumn("end", least("last", _year_start_day(1) - 1))
        .withColumn("days", col("end") - col("start") + 1)
    )


def _aggregate_working_years(periods: DataFrame) -> DataFrame:
    """Aggregate jobs to one row per id and year worked.

    Jobs are pre-aggregated by start date, so each window partition has at most one row per day.
    All steps use the same ordering and share a single sort.
    """
    year_fraction = col("days") / (_year_start_day(1) - _year_start_day(0))
    window = Window.partitionBy("id", "year").orderBy("start")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    new_days = col("end") - greatest(col("start") - 1, prev_max_end)
    return (
        _split_jobs_by_year(periods.distinct())
        .groupBy("id", "year", "start")
        .agg(
            F.max("end").alias("end"),
            count("*").alias("n_jobs"),
            F.sum(when(col("salary") > 0, col("salary") * year_fraction)).alias(
                "earnings"
            ),
            F.min(struct(-col("days"), -col("first"), "title", "location")).alias(
                "main"
            ),
        )
        .withColumn("new_days", greatest(new_days, lit(0)))
        .groupBy("id", "year")
        .agg(
            F.sum("n_jobs").alias("n_jobs"),
            F.sum("new_days").cast("int").alias("days_worked"),
            F.sum("earnings").alias("earnings"),
            F.min("main").alias("main"),
        )
    )


def _with_idle_years(working_years: DataFrame, final_year: int) -> DataFrame:
    """Gap-fill each person's years through ``final_year`` and add cumulative experience."""
    window = Window.partitionBy("id").orderBy("year")
    fill_end_year = coalesce(lead("year").over(window) - 1, lit(final_year))
    cumulative_days = F.sum("days_worked").over(window)

    def value_if_employed(column: str, default: float | None = None) -> Column:
        return when(col("each_year") == col("year"), col(column)).otherwise(default)

    return (
        working_years.withColumns({"until": fill_end_year, "so_far": cumulative_days})
        .withColumn("each_year", explode(sequence("year", "until")))
        .select(
            "id",
            col("each_year").alias("year"),
            value_if_employed("n_jobs", 0).alias("n_jobs"),
            value_if_employed("days_worked", 0).alias("days_worked"),
            (col("so_far") - value_if_employed("days_worked", 0))
            .cast("int")
            .alias("experience_days"),
            value_if_employed("earnings", 0.0).alias("earnings"),
            value_if_employed("main.title").alias("main_title"),
            value_if_employed("main.location").alias("main_location"),
        )
    )


def person_year_panel(jobs: DataFrame, as_of: date) -> DataFrame:
    """Build one row per non-null id and year, from the first year worked through ``as_of``.

    Years without employment are included, and duplicate jobs are counted once. ``days_worked``
    counts distinct days across overlapping jobs, and ``experience_days`` is its total over all
    earlier years. ``earnings`` prorates each positive annual salary by day; it is 0 in a year
    without employment, and null if none of the year's jobs has a positive salary. The main job is
    the one with the most days in the year, with ties broken by latest start date.
    """

    def build_panel(periods: DataFrame) -> DataFrame:
        return _with_idle_years(_aggregate_working_years(periods), as_of.year)

    periods = jobs.where(all_not_null("id") & has_covered_days(as_of)).select(
        "id",
        *JOB_FIELDS,
        unix_date("fromDate").alias("first"),
        unix_date(last_covered_day(as_of)).alias("last"),
    )
    return condense(periods, "id", build_panel, weight=_JOB_WEIGHT)

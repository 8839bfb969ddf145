"""Forecast monthly job starts per location for the coming year.

Monthly counts for a single location are noisy, so the forecast pools data across locations. It
takes the previous year's total, allocates it to locations by their multi-year shares, and
distributes it across months using the global seasonality. A location's observed count dominates
when it deviates from the pooled estimate by more than sampling noise.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    element_at,
    explode,
    greatest,
    lit,
    make_date,
    try_divide,
    when,
    zeroifnull,
)

from worktrail.functions.columns import all_not_null
from worktrail.models.evaluation import report_metrics
from worktrail.sources.scratch import materialize

# Exponential decay: the weight of a year relative to the following year.
_YEARLY_DECAY = 0.85
# Differences within this many standard deviations of the pooled estimate are treated as noise.
_POISSON_NOISE_FACTOR = 3
_MONTHS = range(1, 13)


def _shrink_count(observed: Column, pooled: Column) -> Column:
    """Shrink a count towards its pooled estimate, less so as the residual exceeds Poisson noise."""
    residual = observed - pooled
    weight = 1 - try_divide(
        _POISSON_NOISE_FACTOR**2 * (pooled + 1), residual * residual
    )
    return pooled + greatest(weight, lit(0.0)) * residual


def forecast_starts(jobs: DataFrame, year: int) -> DataFrame:
    """Forecast twelve months for each location with starts before ``year``, using only those.

    ``actual_starts`` and ``starts_year_before`` are included to compare with ``forecast_starts``.
    """
    years_ago = year - F.year("fromDate")
    month = col("month")
    history = col("history")
    last_year = col("starts_year_before")
    counts = materialize(
        jobs.where(all_not_null("location") & (col("fromDate") <= date(year, 12, 31)))
        .groupBy("location", F.month("fromDate").alias("month"))
        .agg(
            count_if(years_ago > 0).alias("n_earlier"),
            F.sum(when(years_ago > 0, F.pow(_YEARLY_DECAY, years_ago - 1))).alias(
                "history"
            ),
            count_if(years_ago == 1).alias("starts_year_before"),
            count_if(years_ago == 0).alias("actual_starts"),
        )
    )
    totals = counts.select(
        F.sum(last_year), *(F.sum(when(month == m, history)) for m in _MONTHS)
    )
    level, *by_month = (total or 0.0 for total in totals.first())
    total_history = sum(by_month) or 1.0
    seasonality = element_at(
        lit([weight / total_history for weight in by_month]), month
    )

    location_window = Window.partitionBy("location")
    location_history = F.sum(history).over(location_window)
    pooled_level = location_history * (level / total_history)
    monthly_share = zeroifnull(
        try_divide("pattern", F.sum("pattern").over(location_window))
    )
    return (
        counts.where(col("n_earlier") > 0)
        .select("location")
        .distinct()
        .withColumn("month", explode(lit(list(_MONTHS))))
        .join(counts, ["location", "month"], "left")
        .fillna(0)
        .withColumn(
            "level", _shrink_count(F.sum(last_year).over(location_window), pooled_level)
        )
        .withColumn("pattern", _shrink_count(history, location_history * seasonality))
        .select(
            "location",
            make_date(lit(year), month, lit(1)).alias("month_start"),
            (col("level") * monthly_share).alias("forecast_starts"),
            "actual_starts",
            "starts_year_before",
        )
    )


def backtest_hiring(jobs: DataFrame, year: int, output_path: str) -> DataFrame:
    """Backtest a completed ``year`` and save the forecast and seasonal naive baseline errors."""
    forecast = forecast_starts(jobs, year)

    def sum_abs_error(estimate: str) -> Column:
        return F.sum(F.abs(col(estimate) - col("actual_starts"))).cast("double")

    metrics = forecast.select(
        sum_abs_error("forecast_starts").alias("error"),
        sum_abs_error("starts_year_before").alias("baseline_error"),
    )
    report_metrics(metrics, output_path)
    return forecast.drop("starts_year_before")

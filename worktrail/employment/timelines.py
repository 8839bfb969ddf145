"""Per-person employment timelines: continuous spells, gaps and overlaps."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_from_unix_date,
    lead,
    lit,
    min_by,
    struct,
    unix_date,
    year,
)

from worktrail.functions.columns import all_not_null
from worktrail.functions.periods import has_covered_days, last_covered_day
from worktrail.operators.intervals import merge_intervals, stack_intervals
from worktrail.operators.skew import condense
from worktrail.operators.survival import kaplan_meier
from worktrail.schemas import JOB_FIELDS


def _with_day_numbers(jobs: DataFrame, as_of: date) -> DataFrame:
    return jobs.where(all_not_null("id") & has_covered_days(as_of)).withColumns(
        {"first": unix_date("fromDate"), "last": unix_date(last_covered_day(as_of))}
    )


def employment_spells(jobs: DataFrame, as_of: date) -> DataFrame:
    """Merge each person's jobs into continuous spells up to ``as_of``, with the preceding gaps."""
    periods = _with_day_numbers(jobs, as_of)
    return condense(periods, "id", lambda df: merge_intervals(df, ["id"])).select(
        "id",
        col("run_no").alias("spell_no"),
        date_from_unix_date("first").alias("spell_start"),
        date_from_unix_date("last").alias("spell_end"),
        col("n_intervals").alias("n_jobs"),
        col("gap").alias("gap_days"),
    )


def _spells_with_break_days(periods: DataFrame) -> DataFrame:
    next_gap_days = lead("gap").over(Window.partitionBy("id").orderBy("first"))
    return merge_intervals(periods, ["id"]).withColumn("break_days", next_gap_days)


def reemployment_chances(
    jobs: DataFrame, as_of: date, horizons: Sequence[int] = (30, 90, 365)
) -> DataFrame:
    """Estimate the probability that an employment gap ends within each horizon, by start year.

    Gaps still ongoing on ``as_of`` are right-censored. Dropping them would bias the estimates for
    recent years upwards.
    """
    days_since_end = unix_date(lit(as_of)) - col("last")
    spells = condense(_with_day_numbers(jobs, as_of), "id", _spells_with_break_days)
    gaps = spells.where(days_since_end > 0).select(
        year(date_from_unix_date(col("last") + 1)).alias("year"),
        coalesce("break_days", days_since_end).alias("length"),
        all_not_null("break_days").alias("ended"),
    )
    return kaplan_meier(gaps, ["year"], horizons).select(
        "year",
        "horizon_days",
        col("n_observed").alias("n_breaks"),
        col("n_ended").alias("n_returned"),
        (1 - col("survival")).alias("return_chance"),
    )


def _summarize_overlaps(periods: DataFrame) -> DataFrame:
    segments = stack_intervals(
        periods.distinct().withColumn("n_jobs", lit(1)), ["id"], "n_jobs"
    )
    peak_sort_key = struct(-col("n_jobs"), "first")
    return (
        segments.where(col("n_jobs") > 1)
        .groupBy("id")
        .agg(
            F.sum(col("last") - col("first") + 1).cast("int").alias("overlap_days"),
            F.max("n_jobs").alias("peak_jobs"),
            date_from_unix_date(min_by("first", peak_sort_key)).alias("peak_date"),
        )
    )


def concurrent_jobs(jobs: DataFrame, as_of: date) -> DataFrame:
    """Return overlap days, peak job count and first peak date per person with concurrent jobs.

    Duplicate jobs are counted once.
    """
    return condense(
        _with_day_numbers(jobs.select("id", *JOB_FIELDS), as_of),
        "id",
        _summarize_overlaps,
    )

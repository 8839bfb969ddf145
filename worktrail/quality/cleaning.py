"""Cleaning rules for the issues the audit reports, producing an analysis-ready jobs table."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, date_sub, struct, unix_date, when

from worktrail.functions.columns import all_not_null
from worktrail.functions.periods import is_far_future, null_if_placeholder_date
from worktrail.operators.skew import SkewedGroups
from worktrail.schemas import JOB_FIELDS, PLACEHOLDER_ID
from worktrail.sources.scratch import materialize
from worktrail.titles.spelling import map_spelling_variants


def _repair_values(jobs: DataFrame) -> DataFrame:
    start = null_if_placeholder_date("fromDate")
    end = when(~is_far_future("toDate"), col("toDate"))
    return jobs.withColumns(
        {
            "salary": when(col("salary") > 0, col("salary")),
            "fromDate": when(end < start, null_if_placeholder_date("toDate")).otherwise(
                start
            ),
            "toDate": when(end < start, start).otherwise(end),
        }
    )


def _close_superseded_jobs(jobs: DataFrame) -> DataFrame:
    latest_first = Window.partitionBy("id").orderBy(unix_date("fromDate").desc())
    next_start = F.min("fromDate").over(
        latest_first.rangeBetween(Window.unboundedPreceding, -1)
    )
    can_infer_end = (col("id") != PLACEHOLDER_ID) & all_not_null("fromDate")
    inferred_end = when(can_infer_end, date_sub("_next_start", 1))
    return (
        SkewedGroups.probe(jobs, "id")
        .with_timeline(jobs, "fromDate", _next_start=next_start)
        .withColumn("toDate", coalesce("toDate", inferred_end))
        .drop("_next_start")
    )


def _standardise_spelling(
    cleaned: DataFrame, raw_jobs: DataFrame, field: str
) -> DataFrame:
    """Replace ``field`` with its most frequent spelling in ``raw_jobs``, or null if it is blank."""
    spellings = materialize(map_spelling_variants(raw_jobs, field))
    is_blank = col("normal_form") == ""
    preferred = col(f"preferred_{field}")
    corrections = spellings.where(is_blank | (col(field) != preferred)).select(
        field, struct(when(~is_blank, preferred).alias("text")).alias("_correction")
    )
    corrected = when(all_not_null("_correction"), col("_correction.text")).otherwise(
        col(field)
    )
    return (
        SkewedGroups.from_counts(spellings, field, size="n_jobs")
        .lookup(cleaned, corrections, "left")
        .withColumn(field, corrected)
        .select(*cleaned.columns)
    )


def clean_jobs(jobs: DataFrame) -> DataFrame:
    """Fix unambiguous data quality issues in flat job rows.

    * Non-positive salaries, placeholder start dates and blank titles and locations become null.
    * A far-future end date becomes null, marking the job as open. No other job is reopened.
    * Start and end dates are swapped if the end precedes the start.
    * An open job with a known start date ends the day before the person's next job starts. Null
      and placeholder ids are excluded, since many people share them.
    * Titles and locations are standardised to their most frequent spelling.
    * Rows whose job fields are then all null are dropped, and the rest are deduplicated.
    """
    cleaned = _close_superseded_jobs(_repair_values(jobs))
    for field in ("title", "location"):
        cleaned = _standardise_spelling(cleaned, jobs, field)
    return cleaned.dropna("all", subset=list(JOB_FIELDS)).distinct()

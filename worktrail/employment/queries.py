"""Predefined employment queries over the tables in a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from worktrail.employment import panel, status, timelines, workforce
from worktrail.sources.scratch import new_scratch_path
from worktrail.sources.tables import SNAPSHOT_DATE, job_entries


def current_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each person's latest job if it has no end date."""
    return status.current_jobs(job_entries(spark, data_dir))


def working_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the people who are currently employed."""
    return status.count_working_people(job_entries(spark, data_dir))


def latest_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest job, open or ended, of the first ten people by last name descending."""
    return status.top_k_by_name(status.latest_jobs(job_entries(spark, data_dir)))


def current_jobs_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each person's current job as of 30 June 2019."""
    return status.get_jobs_as_of(job_entries(spark, data_dir), date(2019, 6, 30))


def employment_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each person's continuous employment spells and the gaps between them."""
    return timelines.employment_spells(job_entries(spark, data_dir), SNAPSHOT_DATE)


def reemployment_chances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability of re-employment within 30, 90 and 365 days, by gap start year."""
    return timelines.reemployment_chances(job_entries(spark, data_dir), SNAPSHOT_DATE)


def concurrent_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the people who held concurrent jobs and the duration of the overlap."""
    return timelines.concurrent_jobs(job_entries(spark, data_dir), SNAPSHOT_DATE)


def monthly_headcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute headcount, job count and total salary per location on the first of each month."""
    return workforce.monthly_headcount(job_entries(spark, data_dir), SNAPSHOT_DATE)


def title_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute starts, exits and turnover rate per title and year."""
    return workforce.title_turnover(job_entries(spark, data_dir), SNAPSHOT_DATE)


def tenure_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability that job tenure exceeds one, two and five years, per title."""
    return workforce.tenure_survival(job_entries(spark, data_dir), SNAPSHOT_DATE)


def cohort_employment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the annual employment rate of each cohort, defined by first year worked."""
    return workforce.cohort_employment(job_entries(spark, data_dir), SNAPSHOT_DATE)


def person_year_panel(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Write days worked, experience, earnings and main job per person and year."""
    output_path = output_path or new_scratch_path(spark, "person-years")
    person_years = panel.person_year_panel(job_entries(spark, data_dir), SNAPSHOT_DATE)
    person_years.write.parquet(output_path)
    return spark.read.schema(person_years.schema).parquet(output_path)

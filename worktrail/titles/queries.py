"""Predefined job title queries over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from worktrail.sources import tables
from worktrail.sources.scratch import new_scratch_path
from worktrail.sources.tables import job_entries, title_labels
from worktrail.titles import estimates, occupations, popularity, spelling


def popular_titles_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent title among jobs started in 2019."""
    return popularity.get_popular_titles(job_entries(spark, data_dir))


def popular_titles_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five titles by job starts in 2013, 2016, 2020 and 2021 combined."""
    return popularity.get_popular_titles(
        job_entries(spark, data_dir), [2013, 2016, 2020, 2021], k=5
    )


def popular_titles_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the thirty most frequent titles of all time."""
    return popularity.get_popular_titles(job_entries(spark, data_dir), years=None, k=30)


def top_titles_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most frequent titles for each start year."""
    return popularity.top_titles_per_year(job_entries(spark, data_dir))


def popular_titles_by_days_worked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten titles by days worked in 2019."""
    return popularity.get_top_titles_by_days_worked(job_entries(spark, data_dir))


def location_specialties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most over-represented titles in each location."""
    return popularity.location_specialties(job_entries(spark, data_dir))


def title_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map titles that differ only in case, whitespace or Unicode form to a canonical spelling."""
    return spelling.map_spelling_variants(job_entries(spark, data_dir))


def match_titles_to_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each job title to the closest labelled title within an edit distance of two."""
    jobs = job_entries(spark, data_dir)
    return spelling.match_titles_to_labels(jobs, title_labels(spark, data_dir))


def occupation_pay_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute job count, distinct people and mean salary per occupation, including descendants."""
    return occupations.occupation_pay_rollup(
        job_entries(spark, data_dir),
        title_labels(spark, data_dir),
        tables.occupations(spark, data_dir),
    )


def approx_frequent_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the (title, location) pairs that account for at least 0.2% of jobs."""
    return estimates.find_frequent_jobs(job_entries(spark, data_dir))


def approx_people_per_title(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Write HLL sketches per title and year, then use them to estimate distinct people."""
    output_path = output_path or new_scratch_path(spark, "people-sketches")
    sketches = estimates.people_sketches(job_entries(spark, data_dir))
    sketches.write.parquet(output_path)
    return estimates.estimate_people_per_title(
        spark.read.schema(sketches.schema).parquet(output_path)
    )

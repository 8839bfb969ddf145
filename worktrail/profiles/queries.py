"""Predefined profile queries over the tables in a data directory."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from worktrail.profiles import feed, records, summary
from worktrail.sources.scratch import new_scratch_path
from worktrail.sources.tables import SNAPSHOT_DATE, person_profiles, profile_updates


def record_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the profile records, including those without jobs."""
    return records.record_count(person_profiles(spark, data_dir))


def flatten_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the profiles to one row per job, with the person's id and names."""
    return records.flatten_jobs(person_profiles(spark, data_dir))


def career_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts, dates and salary statistics per person, including people without jobs."""
    return summary.career_summary(person_profiles(spark, data_dir), SNAPSHOT_DATE)


def working_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count people by status: working, only an older job open, all jobs ended, or no jobs."""
    return summary.working_status_counts(person_profiles(spark, data_dir))


def profile_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the jobs added or removed by each update in the change feed."""
    profiles = person_profiles(spark, data_dir)
    return feed.profile_change_log(profiles, profile_updates(spark, data_dir))


def profile_version_history(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Write every version of each profile and return their validity periods."""
    output_path = output_path or new_scratch_path(spark, "profile-versions")
    versions = feed.profile_versions(profile_updates(spark, data_dir))
    versions.write.parquet(output_path)
    return spark.read.schema(versions.schema).parquet(output_path).drop("profile")


def edited_profiles_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the jobs in the edited profiles as of 2024-03-01 00:00 UTC."""
    versions = feed.profile_versions(profile_updates(spark, data_dir))
    return records.numbered_jobs(
        feed.profiles_as_of(versions, datetime(2024, 3, 1, tzinfo=UTC))
    )

"""Predefined data quality queries over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from worktrail.operators.skew import repartition_across_cores
from worktrail.quality import audit, cleaning, identity, lines, reviews
from worktrail.sources.tables import (
    SNAPSHOT_DATE,
    id_reviews,
    job_entries,
    person_profiles,
    profile_lines,
)


def job_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the job rows that fail each data quality check."""
    return audit.job_quality_audit(job_entries(spark, data_dir), SNAPSHOT_DATE)


def clean_job_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean placeholders, stale open jobs, spelling variants and duplicates in the flat jobs."""
    return cleaning.clean_jobs(job_entries(spark, data_dir))


def repeated_profile_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duplicate profile ids and whether their records conflict."""
    return audit.repeated_profile_ids(person_profiles(spark, data_dir))


def salary_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the salaries that are outliers for their job title."""
    return audit.salary_outliers(job_entries(spark, data_dir))


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the keys and value types observed in the input files."""
    return lines.schema_drift(repartition_across_cores(profile_lines(spark, data_dir)))


def delivery_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count errors per input file and flag files with an anomalously high error rate."""
    return lines.delivery_health(
        lines.with_status(repartition_across_cores(profile_lines(spark, data_dir)))
    )


def same_person_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the ids that are transitively linked by shared job entries."""
    return identity.same_person_clusters(job_entries(spark, data_dir))


def likely_same_person(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return scored id pairs that are likely the same person, even if their names differ."""
    return identity.likely_same_person(job_entries(spark, data_dir))


def disputed_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the id pairs whose reviews are undecided, conflicting or transitively inconsistent."""
    return reviews.find_disputed_pairs(id_reviews(spark, data_dir))


def id_matching_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision and recall of both id matching methods against the review verdicts."""
    return reviews.evaluate_matching(
        job_entries(spark, data_dir), id_reviews(spark, data_dir)
    )


def resolved_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each id to a person by automatic matching, with review verdicts as overrides."""
    return reviews.resolve_people(
        job_entries(spark, data_dir), id_reviews(spark, data_dir)
    )

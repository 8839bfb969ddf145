"""Readers for the Parquet tables in a data directory, each stored as ``<name>.parquet``.

Tables are read with explicit schemas. This avoids a schema inference job per table and prevents
columns added upstream from silently changing results.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from worktrail import schemas

# Date on which the tables were extracted. Open jobs are known to be active through this date.
SNAPSHOT_DATE = date(2023, 12, 31)

SCHEMAS = {
    "job_entries": schemas.FLAT_JOB,
    "person_profiles": schemas.RECORD,
    "profile_lines": schemas.DELIVERED_LINE,
    "profile_updates": schemas.UPDATE,
    "occupations": schemas.OCCUPATION,
    "title_labels": schemas.TITLE_LABEL,
    "price_index": schemas.PRICE_LEVEL,
    "id_reviews": schemas.ID_REVIEW,
}


def _read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def job_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read job entries: one row per job, with the person's id and names."""
    return _read(spark, data_dir, "job_entries")


def person_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read nested records, each with an id and a profile containing names and job history."""
    return _read(spark, data_dir, "person_profiles")


def profile_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw lines of the source JSON Lines files: ``line_id``, ``file_name``, ``line``."""
    return _read(spark, data_dir, "profile_lines")


def profile_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the profile change feed, which contains full-profile upserts and deletes."""
    return _read(spark, data_dir, "profile_updates")


def occupations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the occupation hierarchy: ``occupation_id``, ``parent_id``, ``occupation_name``."""
    return _read(spark, data_dir, "occupations")


def title_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read titles manually labelled with an ``occupation_id``."""
    return _read(spark, data_dir, "title_labels")


def price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the price index, with the ``index_value`` effective from each ``period_start``."""
    return _read(spark, data_dir, "price_index")


def id_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read candidate duplicate ids in ``job_entries`` with their manual ``same_person`` labels."""
    return _read(spark, data_dir, "id_reviews")

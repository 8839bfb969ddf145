"""Batch jobs over the tables in a data directory. Each job returns its stored output.

Output is written to ``output_path``, which defaults to a new path in the shared scratch directory.
"""

import os
import secrets

from pyspark.sql import DataFrame, SparkSession

from worktrail.operators.skew import repartition_across_cores
from worktrail.plans import (
    consolidation,
    erasure,
    export,
    maintenance,
    masking,
    report,
    validation,
)
from worktrail.profiles.feed import batch_by_arrival
from worktrail.profiles.records import flatten_jobs, numbered_jobs
from worktrail.sources.scratch import new_scratch_path
from worktrail.sources.tables import (
    job_entries,
    person_profiles,
    profile_lines,
    profile_updates,
)

_FEED_BATCHES = 2


def report_summary(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Run the profile report on the typed profiles and return its summary metrics."""
    output_path = output_path or new_scratch_path(spark, "best-paid")
    return report.report_on(person_profiles(spark, data_dir), output_path).answers


def write_by_year(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Write each person's best-paid job from the flat extract, partitioned by start year."""
    output_path = output_path or new_scratch_path(spark, "best-paid")
    return report.store_best_paid(job_entries(spark, data_dir), output_path)


def read_best_paid_years(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Write the profiles' best-paid jobs by year and summarise the 2015 to 2019 partitions."""
    output_path = output_path or new_scratch_path(spark, "best-paid")
    best_paid = report.store_best_paid(
        flatten_jobs(person_profiles(spark, data_dir)), output_path
    )
    return report.summarise_years(best_paid, 2015, 2019)


def validate_profile_lines(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Accept or quarantine the raw input lines and return the status of each."""
    output_path = output_path or new_scratch_path(spark, "validated-lines")
    lines = repartition_across_cores(profile_lines(spark, data_dir))
    return validation.validate_lines(lines, output_path).statuses


def export_profiles_json(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Write the flat extract as nested JSON Lines profiles and return the exported jobs."""
    output_path = output_path or new_scratch_path(spark, "exported-profiles")
    export.export_profiles(job_entries(spark, data_dir), output_path)
    return export.read_exported_jobs(spark, output_path)


def merge_profile_updates(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Write the profiles, merge the change feed in batches and return the resulting jobs."""
    store = maintenance.ProfileStore(
        spark, output_path or new_scratch_path(spark, "profile-store")
    )
    store.create(person_profiles(spark, data_dir))
    for batch in batch_by_arrival(profile_updates(spark, data_dir), _FEED_BATCHES):
        store.merge(batch)
    return numbered_jobs(store.read())


def refresh_best_paid(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Write the profiles' best-paid jobs and refresh them incrementally from the change feed."""
    store = maintenance.BestPaidStore(
        spark, output_path or new_scratch_path(spark, "best-paid-store")
    )
    store.create(person_profiles(spark, data_dir))
    for batch in batch_by_arrival(profile_updates(spark, data_dir), _FEED_BATCHES):
        store.refresh(batch)
    return store.read()


def consolidate_profiles(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Write one master profile per person, merged across all their ids, and return its jobs."""
    masters = consolidation.MasterProfiles(
        spark, output_path or new_scratch_path(spark, "masters")
    )
    masters.create(person_profiles(spark, data_dir))
    return masters.listing()


def mask_profiles(
    spark: SparkSession,
    data_dir: str,
    output_path: str | None = None,
    key: str | None = None,
) -> DataFrame:
    """Write pseudonymised profiles with rare titles suppressed and return their jobs.

    ``key`` falls back to WORKTRAIL_MASK_KEY, then to a random key that is discarded after the run.
    """
    output_path = output_path or new_scratch_path(spark, "masked-profiles")
    paths = f"{output_path}/masked", f"{output_path}/id_mapping"
    key = key or os.environ.get(masking.KEY_ENV_VAR) or secrets.token_hex()
    masking.mask_profiles(person_profiles(spark, data_dir), key, *paths)
    return masking.read_masked_jobs(spark, *paths)


def erase_deleted_people(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Create four tables, erase people with deleted profiles and count remaining rows per id."""
    tables = erasure.PeopleTables(
        spark, output_path or new_scratch_path(spark, "people-tables")
    )
    tables.create(person_profiles(spark, data_dir), profile_updates(spark, data_dir))
    tables.erase_deleted()
    return tables.rows_per_id()

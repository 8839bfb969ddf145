"""Export a flat job extract as JSON Lines profiles that the report can read."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    posexplode,
    spark_partition_id,
    struct,
    unix_date,
)

from worktrail.operators.sequences import Sequences
from worktrail.operators.skew import SkewedGroups
from worktrail.schemas import JOB_FIELDS, PERSON_FIELDS
from worktrail.sources.json_lines import read_written_profiles, write_profiles


def collect_job_histories(jobs: DataFrame, *keys: str) -> DataFrame:
    """Collect each group's jobs into a ``jobHistory`` array, newest first and undated jobs last."""
    recency = -unix_date("fromDate").cast("bigint")
    entries = jobs.select(
        *keys,
        struct(*JOB_FIELDS).alias("job"),
        coalesce(recency, lit(2**40)).alias("age")
    )
    groups = SkewedGroups.probe(entries, *keys)
    # Use the input partition id as a tiebreaker so that duplicate rows can be split across slices.
    entries = entries.withColumn("origin", spark_partition_id())
    histories = Sequences.of(entries, groups, ["age", "job", "origin"]).gather("job")
    return histories.withColumnRenamed("job", "jobHistory")


def nest_jobs(jobs: DataFrame) -> DataFrame:
    """Nest flat job rows into one profile record per id, first name and last name."""
    profile = struct("firstName", "lastName", "jobHistory")
    return collect_job_histories(jobs, *PERSON_FIELDS).select(
        "id", profile.alias("profile")
    )


def export_profiles(jobs: DataFrame, path: str) -> None:
    """Write the output of ``nest_jobs`` to a new folder."""
    write_profiles(nest_jobs(jobs), path)


def read_exported_jobs(spark: SparkSession, path: str) -> DataFrame:
    """Read exported jobs, each with its 1-based position ``job_no`` in the person's history."""
    job_no = (col("index") + 1).alias("job_no")
    return (
        read_written_profiles(spark, path)
        .select("id", "profile.*")
        .select(*PERSON_FIELDS, posexplode("jobHistory").alias("index", "job"))
        .select(*PERSON_FIELDS, job_no, "job.*")
    )

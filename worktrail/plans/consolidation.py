"""Merge duplicate records, stale versions and duplicate accounts into one profile per person."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    count,
    inline_outer,
    isnull,
    lit,
    min_by,
    struct,
    unix_date,
)

from worktrail.operators.skew import SkewedGroups
from worktrail.plans.export import collect_job_histories
from worktrail.profiles.records import flatten_jobs, numbered_jobs
from worktrail.quality.identity import same_person_clusters
from worktrail.schemas import JOB_FIELDS, PLACEHOLDER_ID, RECORD
from worktrail.sources.files import require_path_absent
from worktrail.sources.scratch import materialize, scratch_scope

_MAPPING_SCHEMA = "id string, person_id string, n_records long"


def _get_latest_names(records: DataFrame) -> DataFrame:
    """Return the names from each id's record with the latest job start, breaking ties by name."""

    def nulls_last(value: Column | str) -> Column:
        return struct(isnull(value), value)

    start_desc = -unix_date(array_max("profile.jobHistory.fromDate")).cast("long")
    sort_key = struct(
        *map(nulls_last, (start_desc, "profile.lastName", "profile.firstName"))
    )
    names = min_by(struct("profile.firstName", "profile.lastName"), sort_key)
    return records.groupBy("id").agg(names.alias("names"))


def _merge_duplicate_jobs(records: DataFrame) -> DataFrame:
    """Deduplicate jobs by id, title, location and start, keeping the max salary and end date."""
    return (
        flatten_jobs(records)
        .dropna("all", subset=list(JOB_FIELDS))
        .groupBy("id", "title", "location", "fromDate")
        .agg(F.max("salary").alias("salary"), F.max("toDate").alias("toDate"))
    )


class MasterProfiles:
    """A folder of master ``profiles``, an id-to-person ``mapping`` and a ``quarantine`` table."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path

    @scratch_scope()
    def create(self, records: DataFrame) -> None:
        """Merge the records in each cluster from ``same_person_clusters`` under its minimum id.

        Records with a null or placeholder id cannot be attributed to a person and are quarantined.
        """
        require_path_absent(self._spark, self._path)
        has_valid_id = coalesce(col("id") != PLACEHOLDER_ID, lit(False))
        records.where(~has_valid_id).write.parquet(f"{self._path}/quarantine")
        records = records.where(has_valid_id).select("id", "profile")

        record_counts = records.groupBy("id").agg(count("*").alias("n_records"))
        clusters = same_person_clusters(numbered_jobs(records)).select(
            "id", "person_id"
        )
        clusters.join(record_counts, "id").write.parquet(f"{self._path}/mapping")

        mapped = SkewedGroups.probe(records, "id").lookup(records, self.mapping())
        resolved = materialize(mapped.select(col("person_id").alias("id"), "profile"))
        histories = collect_job_histories(
            materialize(_merge_duplicate_jobs(resolved)), "id"
        )
        profile = col("names").withField("jobHistory", coalesce("jobHistory", array()))
        masters = _get_latest_names(resolved).join(histories, "id", "left")
        masters.select("id", profile.alias("profile")).write.parquet(
            f"{self._path}/profiles"
        )

    def profiles(self) -> DataFrame:
        """Read the master profiles: one nested record per person, newest job first."""
        return self._spark.read.schema(RECORD).parquet(f"{self._path}/profiles")

    def mapping(self) -> DataFrame:
        """Read the mapping from each ``id`` to its ``person_id`` and record count ``n_records``."""
        return self._spark.read.schema(_MAPPING_SCHEMA).parquet(f"{self._path}/mapping")

    def listing(self) -> DataFrame:
        """List each person's jobs with id and record counts; people without jobs get one row."""
        counts = (
            self.mapping()
            .groupBy("person_id")
            .agg(count("*").alias("n_ids"), F.sum("n_records").alias("n_records"))
        )
        people = self.profiles().select(col("id").alias("person_id"), "profile.*")
        jobs = people.join(counts, "person_id").select("*", inline_outer("jobHistory"))
        return jobs.drop("jobHistory")

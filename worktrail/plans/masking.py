"""Profile masking for development and tests: pseudonymisation and rare title suppression."""

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    count_distinct,
    lit,
    monotonically_increasing_id,
    posexplode_outer,
    regexp_replace,
    sha2,
    sort_array,
    struct,
    substring,
    unhex,
    when,
)

from worktrail.functions.columns import all_not_null
from worktrail.operators.skew import lookup
from worktrail.profiles.records import numbered_jobs
from worktrail.sources.files import require_path_absent
from worktrail.sources.json_lines import read_written_profiles, write_profiles
from worktrail.sources.scratch import materialize, scratch_scope

KEY_ENV_VAR = "WORKTRAIL_MASK_KEY"

_HASH_BLOCK_BYTES = 64


class Pseudonymiser:
    """Generates pseudonyms as the HMAC-SHA256 of a field name and value, truncated to 128 bits."""

    def __init__(self, spark: SparkSession, key: str):
        if not key:
            raise ValueError("masking needs a secret key")
        key_block = (
            hashlib.sha256(key.encode()).digest().ljust(_HASH_BLOCK_BYTES, b"\0")
        )
        pads = [bytes(byte ^ mask for byte in key_block) for mask in (0x36, 0x5C)]
        # Pass the key pads as data rather than literals to keep them out of query plans and logs.
        self._pads = (
            spark.createDataFrame([(pads,)], "pads array<binary>").coalesce(1).scalar()
        )

    def of(self, field: str, value: Column) -> Column:
        """Return a 32-digit hexadecimal pseudonym, or null if ``value`` is null."""
        message = concat(lit(f"{field}:"), value).cast("binary")
        inner_hash = sha2(concat(self._pads[0], message), 256)
        return substring(sha2(concat(self._pads[1], unhex(inner_hash)), 256), 1, 32)

    def of_id(self, value: Column) -> Column:
        """Return the pseudonym for an id, formatted as a UUID."""
        return regexp_replace(
            self.of("id", value), "^(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-"
        )


def suppress_rare_titles(records: DataFrame, min_holders: int) -> DataFrame:
    """Null out titles held by fewer than ``min_holders`` distinct non-null ids."""
    base_profile = col("profile").withField(
        "jobHistory", F.slice("profile.jobHistory", 1, 0)
    )
    indexed_records = records.withColumn("record", monotonically_increasing_id())
    exploded_jobs = materialize(
        indexed_records.withColumn("bare", base_profile).select(
            "record",
            "id",
            "bare",
            posexplode_outer("profile.jobHistory").alias("index", "job"),
        )
    ).withColumn("title", col("job.title"))
    common_titles = (
        exploded_jobs.groupBy("title")
        .agg((count_distinct("id") >= min_holders).alias("is_common"))
        .where("is_common")
    )
    masked_job = col("job").withField("title", when(col("is_common"), col("title")))
    indexed_job = when(all_not_null("index"), struct("index", masked_job.alias("job")))
    job_history = concat("bare.jobHistory", "entries.job")
    return (
        lookup(exploded_jobs, common_titles, "title", how="left")
        .groupBy("record", "id", "bare")
        .agg(sort_array(collect_list(indexed_job)).alias("entries"))
        .select("id", col("bare").withField("jobHistory", job_history).alias("profile"))
    )


@scratch_scope()
def mask_profiles(
    records: DataFrame,
    key: str,
    masked_path: str,
    mapping_path: str,
    min_holders: int = 5,
) -> None:
    """Write all masked records as JSON Lines, plus a separate mapping back to the source ids.

    Pseudonyms are deterministic for a given key, so people can still be counted and matched
    across masked copies. Nulls, empty histories and job order are preserved.
    """
    for path in (masked_path, mapping_path):
        require_path_absent(records.sparkSession, path)
    pseudonymiser = Pseudonymiser(records.sparkSession, key)
    profile = col("profile")
    for field in ("firstName", "lastName"):
        profile = profile.withField(
            field, pseudonymiser.of(field, col("profile")[field])
        )
    masked_id = pseudonymiser.of_id(col("id")).alias("id")
    suppressed_records = suppress_rare_titles(
        records.select("id", "profile"), min_holders
    )
    write_profiles(
        suppressed_records.select(masked_id, profile.alias("profile")), masked_path
    )
    source_ids = records.select("id").dropna().distinct()
    source_ids.select(masked_id, col("id").alias("source_id")).write.parquet(
        mapping_path
    )


def read_masked_jobs(
    spark: SparkSession, masked_path: str, mapping_path: str
) -> DataFrame:
    """Return the ``numbered_jobs`` of a masked copy, with ``source_id`` as the first column."""
    id_mapping = spark.read.schema("id string, source_id string").parquet(mapping_path)
    jobs = numbered_jobs(read_written_profiles(spark, masked_path)).drop("n_jobs")
    return lookup(jobs, id_mapping, "id", how="left").select("source_id", *jobs.columns)

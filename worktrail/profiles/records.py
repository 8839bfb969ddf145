"""Conversions between nested profile records and flat job rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_size, col, count, inline, posexplode_outer

from worktrail.functions.columns import named


def history_length() -> Column:
    """Return the size of a record's job history array, or null if the array is null."""
    return array_size("profile.jobHistory")


def record_count(records: DataFrame) -> DataFrame:
    """Return one row with ``n_records``, counting duplicate, empty and jobless records too."""
    return records.agg(count("*").alias("n_records"))


def flatten_jobs(records: DataFrame) -> DataFrame:
    """Explode the job history to one row per job, with the other record and profile fields first.

    Records without jobs are dropped, and a null element becomes a job with null fields.
    """
    profile_fields = records.schema["profile"].dataType.names
    return records.select(
        *(named(name) for name in records.columns if name != "profile"),
        *(
            col("profile")[name].alias(name)
            for name in profile_fields
            if name != "jobHistory"
        ),
        inline("profile.jobHistory"),
    )


def numbered_jobs(records: DataFrame) -> DataFrame:
    """Explode the job history to one row per job with its position, keeping records without jobs.

    ``job_no`` ranges from 1 to ``n_jobs``. A record without jobs has one row with null ``job_no``.
    """
    return records.select(
        "id",
        "profile.firstName",
        "profile.lastName",
        history_length().alias("n_jobs"),
        posexplode_outer("profile.jobHistory").alias("index", "job"),
    ).select(
        "id",
        "firstName",
        "lastName",
        "n_jobs",
        (col("index") + 1).alias("job_no"),
        "job.*",
    )

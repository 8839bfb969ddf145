"""Streaming jobs over append-only sources of profiles and job entries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct
from pyspark.sql.streaming import DataStreamWriter

from worktrail.functions.periods import start_year
from worktrail.functions.preferences import pay_sort_keys
from worktrail.pay.averages import avg_salary
from worktrail.profiles.records import flatten_jobs
from worktrail.streaming.sinks import build_append_writer, build_upsert_writer
from worktrail.titles.popularity import popularity


def flat_jobs(records: DataFrame, path: str) -> DataStreamWriter:
    """Flatten the jobs in nested ``records`` and append them to a Parquet table."""
    return build_append_writer(flatten_jobs(records), path)


def title_stats(records: DataFrame, path: str) -> DataStreamWriter:
    """Maintain each title's ``popularity`` and ``avg_salary`` in a table keyed by ``title``."""
    stats = flatten_jobs(records).groupBy("title").agg(popularity(), avg_salary())
    return build_upsert_writer(stats, path, "title")


def best_paid(jobs: DataFrame, path: str) -> DataStreamWriter:
    """Maintain each person's highest-paid job and its start ``year`` in a table keyed by ``id``.

    The state holds one job per person. No watermark is set, since late data is always accepted.
    """
    tiebreakers = ["title", "location", "lastName", "firstName"]
    job = struct(*pay_sort_keys(), *tiebreakers, *jobs.drop("id", *tiebreakers).columns)
    top_jobs = jobs.groupBy("id").agg(F.min(job).alias("job")).select("id", "job.*")
    return build_upsert_writer(
        top_jobs.select(*jobs.columns).withColumn("year", start_year()), path, "id"
    )

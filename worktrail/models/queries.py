"""Entry points for training models on the tables in a data directory.

Models and test metrics are written to ``output_path``, which defaults to a new shared scratch path.
"""

from pyspark.sql import DataFrame, SparkSession

from worktrail.models import (
    early_exit,
    embeddings,
    forecast,
    next_title,
    occupation,
    salary,
    segments,
)
from worktrail.sources.files import StoragePath
from worktrail.sources.scratch import new_scratch_path
from worktrail.sources.tables import SNAPSHOT_DATE, job_entries, title_labels


def salary_model(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Predict each job's salary from its title, location and start date."""
    output_path = output_path or new_scratch_path(spark, "salary-model")
    return salary.benchmark_salaries(job_entries(spark, data_dir), output_path)


def early_exit_model(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Predict the probability, as of its start date, that each job ends within two years."""
    output_path = output_path or new_scratch_path(spark, "early-exit-model")
    return early_exit.score_early_exits(
        job_entries(spark, data_dir), SNAPSHOT_DATE, output_path
    )


def next_title_recommender(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Return five recommended next titles per person, along with their actual next title."""
    output_path = output_path or new_scratch_path(spark, "next-titles")
    return next_title.recommend_held_out_titles(
        job_entries(spark, data_dir), output_path
    )


def title_occupation_classifier(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Predict each title's occupation with a model trained on manually labelled titles."""
    output_path = output_path or new_scratch_path(spark, "title-occupations")
    jobs = job_entries(spark, data_dir)
    return occupation.classify_titles(jobs, title_labels(spark, data_dir), output_path)


def career_segments(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Cluster people into six segments by job count, mobility, career length and salary."""
    output_path = output_path or new_scratch_path(spark, "career-segments")
    return segments.career_segments(job_entries(spark, data_dir), output_path)


def hiring_forecast(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Forecast monthly job starts per location for the latest full year, using prior years."""
    output_path = output_path or new_scratch_path(spark, "hiring-forecast")
    return forecast.backtest_hiring(
        job_entries(spark, data_dir), SNAPSHOT_DATE.year, output_path
    )


def title_embeddings(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Compute an embedding for each title from the careers in which it appears."""
    output_path = output_path or new_scratch_path(spark, "title-vectors")
    embeddings.store_vectors(job_entries(spark, data_dir), output_path)
    return embeddings.read_vectors(spark, output_path)


def related_titles(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Return the ten nearest neighbours of the most common title by embedding similarity.

    Reuses the embeddings at ``output_path`` if it exists; otherwise computes them.
    """
    if output_path and StoragePath(spark, output_path).exists():
        return embeddings.related_titles(embeddings.read_vectors(spark, output_path))
    return embeddings.related_titles(title_embeddings(spark, data_dir, output_path))

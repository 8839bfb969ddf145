"""Shared model utilities: the train/test split, convergence checks and metric reporting."""

import logging

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import coalesce, lit, substring

# Training normally stops at the convergence tolerance. This only caps fits that never converge.
MAX_ITERATIONS = 2_000

_log = logging.getLogger(__name__)


def held_out() -> Column:
    """Flag ids ending in 0, 1 or 2 as test data: about a fifth of people, with all their jobs."""
    return coalesce(substring("id", -1, 1).isin("0", "1", "2"), lit(False)).alias(
        "held_out"
    )


def report_metrics(metrics: DataFrame, output_path: str) -> Row:
    """Write a single row of test ``metrics`` alongside the model's other output, and log it."""
    metrics.write.parquet(f"{output_path}/quality")
    row = read_metrics(metrics.sparkSession, output_path)
    _log.info("quality of %s: %s", output_path, row.asDict())
    return row


def require_convergence(n_iterations: int) -> None:
    """Raise if an optimizer was stopped by ``MAX_ITERATIONS`` rather than by its tolerance."""
    if n_iterations >= MAX_ITERATIONS:
        raise RuntimeError(f"the fit has not converged in {MAX_ITERATIONS} iterations")


def read_metrics(spark: SparkSession, output_path: str) -> Row:
    """Read the metrics written by ``report_metrics``."""
    return spark.read.parquet(f"{output_path}/quality").first()

"""Approximate title counts using bounded-memory sketches."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    struct,
    when,
    xxhash64,
)

from worktrail.functions.columns import all_not_null
from worktrail.functions.periods import start_year

# 2^14 HyperLogLog registers: at most 16 KiB per sketch and a standard error of 0.8%.
_LOG_REGISTERS = 14


def people_sketches(jobs: DataFrame) -> DataFrame:
    """Compute the job count and a mergeable HLL sketch of ``people`` per title and start year."""
    # Hash the ids first because the sketch ignores empty strings.
    sketch = hll_sketch_agg(xxhash64("id"), _LOG_REGISTERS)
    return (
        jobs.where(all_not_null("id", "title", "fromDate"))
        .groupBy("title", start_year())
        .agg(count("*").alias("n_jobs"), sketch.alias("people"))
    )


def _estimate_distinct_count(sketch_col: str) -> Column:
    # The self-union forces a register-only estimate, which is independent of insertion order.
    return hll_sketch_estimate(hll_union(sketch_col, sketch_col))


def estimate_people_per_title(sketches: DataFrame) -> DataFrame:
    """Estimate distinct people per title and year, and per title across years (null ``year``).

    Requires only the output of ``people_sketches``, not the underlying jobs.
    """
    all_years = sketches.groupBy("title").agg(
        F.sum("n_jobs").alias("n_jobs"), hll_union_agg("people").alias("people")
    )
    return sketches.unionByName(all_years, allowMissingColumns=True).select(
        "title",
        "year",
        "n_jobs",
        _estimate_distinct_count("people").alias("approx_people"),
    )


def find_frequent_jobs(jobs: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Find the (title, location) pairs that account for at least ``min_share`` of all such pairs.

    The first pass finds candidates using ``2 / min_share`` counters per task, with no false
    negatives. The second counts the candidates and groups all other pairs into a single bucket,
    so the long tail is never shuffled.
    """
    pairs = jobs.where(all_not_null("title", "location")).select("title", "location")
    pair_hash = xxhash64("title", "location")
    (candidates,) = (
        pairs.select(pair_hash.alias("key")).freqItems(["key"], min_share / 2).first()
    )
    candidate_pair = when(pair_hash.isin(candidates), struct("title", "location"))
    counts = pairs.groupBy(candidate_pair.alias("pair")).agg(
        count("*").alias("approx_jobs")
    )
    share = col("approx_jobs") / counts.select(F.sum("approx_jobs")).scalar()
    # A single predicate avoids pushdown below the aggregation, so both uses of counts can share it.
    return counts.where(when(all_not_null("pair"), share) >= min_share).select(
        "pair.*", "approx_jobs"
    )

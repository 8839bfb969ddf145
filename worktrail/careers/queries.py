"""Predefined job transition queries over the tables in a data directory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from worktrail.careers import moves, networks, search, similarity
from worktrail.sources.scratch import new_scratch_path
from worktrail.sources.tables import job_entries

SEARCHES = (
    "senior payroll clerk",
    "Café supervisor",
    "wind farm inspector",
    "store attendant",
)


def job_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every job transition with its salary ratio and gap in days."""
    return moves.job_moves(job_entries(spark, data_dir))


def pay_change_by_move(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate salary changes by year and by whether title, location or both changed."""
    return moves.pay_change_by_move(job_entries(spark, data_dir))


def title_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute transition counts and probabilities between titles."""
    return moves.title_transitions(job_entries(spark, data_dir))


def location_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count worker arrivals, departures and net gain per location and year."""
    return moves.location_flows(job_entries(spark, data_dir))


def common_career_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most common three-title sequences."""
    return moves.common_career_paths(job_entries(spark, data_dir))


def title_attraction_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each title's PageRank in the title transition graph."""
    return networks.title_attraction_rank(job_entries(spark, data_dir))


def career_steps_from_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the fewest job changes from the most common title to each reachable title."""
    return networks.career_steps_from_title(job_entries(spark, data_dir))


def title_mix_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the headcount per title over the next five job changes."""
    return networks.title_mix_projection(job_entries(spark, data_dir))


def labour_market_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster locations so that most job transitions stay within a cluster."""
    return networks.labour_market_areas(job_entries(spark, data_dir))


def similar_careers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each person's nearest neighbour by Jaccard similarity of job titles."""
    return similarity.similar_careers(job_entries(spark, data_dir))


def search_profiles(
    spark: SparkSession,
    data_dir: str,
    output_path: str | None = None,
    searches: Sequence[str] = SEARCHES,
    k: int = 20,
) -> DataFrame:
    """Index people by job title and return the top matches for each search (20 by default)."""
    index = search.CareerIndex(
        spark, output_path or new_scratch_path(spark, "career-index")
    )
    index.create(job_entries(spark, data_dir))
    return index.search(searches, k)

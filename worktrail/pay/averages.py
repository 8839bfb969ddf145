"""Mean salaries. Null salaries are ignored, zeros are included, and jobs are weighted equally."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    col,
    count,
    desc,
    explode,
    lit,
    try_divide,
    when,
)

from worktrail.functions.columns import all_not_null
from worktrail.functions.periods import start_year
from worktrail.operators.ranking import ranked_top
from worktrail.operators.skew import condense
from worktrail.schemas import PERSON_FIELDS

_CUBE_BITS = {"title": 4, "location": 2, "year": 1}
# Each job expands to up to eight cube cells, which must fit in task memory to avoid spilling.
_CUBE_WEIGHT = 4


def avg_salary() -> Column:
    return avg("salary").alias("avg_salary")


def mean_pay_order(best_first: bool) -> list[Column]:
    """Return the sort order for ranking titles by mean salary. A null mean ranks lowest."""
    return [desc("avg_salary") if best_first else asc("avg_salary"), asc("title")]


def mean_salary(jobs: DataFrame) -> DataFrame:
    """Return one row with the mean salary over all jobs; null if no salary is known."""
    return jobs.agg(avg_salary())


def mean_salary_by_person(jobs: DataFrame) -> DataFrame:
    """Compute the mean salary per id, first name and last name."""
    return jobs.groupBy(*PERSON_FIELDS).agg(avg_salary())


def mean_salary_by_title(jobs: DataFrame) -> DataFrame:
    """Compute the mean salary per title, including null. Titles are not normalised."""
    return jobs.groupBy("title").agg(avg_salary())


def top_paying_titles(jobs: DataFrame, k: int = 5) -> DataFrame:
    """Return the ``k`` titles with the highest mean salary, in descending order."""
    return mean_salary_by_title(jobs).orderBy(*mean_pay_order(best_first=True)).limit(k)


def bottom_paying_titles(jobs: DataFrame, k: int = 5) -> DataFrame:
    """Return the ``k`` titles with the lowest mean salary, null means first."""
    return (
        mean_salary_by_title(jobs).orderBy(*mean_pay_order(best_first=False)).limit(k)
    )


def title_location_pay_extremes(jobs: DataFrame, k: int = 5) -> DataFrame:
    """Return the ``top`` and ``bottom`` ``k`` (title, location) pairs by mean salary."""
    pair_stats = (
        jobs.where(all_not_null("salary"))
        .groupBy("title", "location")
        .agg(count("*").alias("n_salaries"), avg_salary())
    )

    def rank_pairs(side: str, best_first: bool) -> DataFrame:
        ranking = ranked_top(pair_stats, [*mean_pay_order(best_first), "location"], k)
        return ranking.select(lit(side).alias("side"), "*")

    return rank_pairs("top", best_first=True).unionByName(
        rank_pairs("bottom", best_first=False)
    )


def _cells_per_person(jobs: DataFrame) -> DataFrame:
    """Pre-aggregate jobs per id and cube cell.

    Unlike ``DataFrame.cube``, ``explode`` preserves the partitioning by id, so the jobs are
    shuffled once rather than once for each of the eight grouping sets.
    """
    grouping_id = col("rolled_up")
    dimensions = (
        when(grouping_id.bitwiseAND(bit) == 0, col(name)).alias(name)
        for name, bit in _CUBE_BITS.items()
    )
    return (
        jobs.withColumn("rolled_up", explode(lit(list(range(2 ** len(_CUBE_BITS))))))
        .groupBy("id", "rolled_up", *dimensions)
        .agg(
            count("*").alias("n_jobs"),
            count("salary").alias("n_salaries"),
            F.sum(col("salary").cast("double")).alias("total_salary"),
        )
    )


def salary_cube(jobs: DataFrame) -> DataFrame:
    """Build a cube of job count, distinct people and mean salary by title, location and start year.

    The ``rolled_up`` bitmask distinguishes subtotals from null dimension values: 4 is set if the
    row aggregates over all titles, 2 over all locations and 1 over all years.
    """
    facts = jobs.select("id", "title", "location", start_year(), "salary")
    return (
        condense(facts, "id", _cells_per_person, weight=_CUBE_WEIGHT)
        .groupBy("rolled_up", *_CUBE_BITS)
        .agg(
            F.sum("n_jobs").alias("n_jobs"),
            count("id").alias("n_people"),
            try_divide(F.sum("total_salary"), F.sum("n_salaries")).alias("avg_salary"),
        )
    )

"""Job metrics rolled up the occupation hierarchy."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, col, count, count_distinct, explode

from worktrail.operators.reachability import transitive_closure
from worktrail.operators.skew import lookup
from worktrail.sources.scratch import materialize


def title_occupations(labels: DataFrame, occupations: DataFrame) -> DataFrame:
    """Map each labelled title to its occupations and all their ancestors, without duplicates."""
    occupation_id = col("occupation_id")
    edges = occupations.select(
        occupation_id.alias("source"),
        explode(array(occupation_id, "parent_id")).alias("target"),
    ).join(occupations.select(occupation_id.alias("target")), "target", "left_semi")
    return (
        labels.join(transitive_closure(edges), occupation_id == col("source"))
        .select("title", col("target").alias("occupation_id"))
        .distinct()
    )


def occupation_pay_rollup(
    jobs: DataFrame, labels: DataFrame, occupations: DataFrame
) -> DataFrame:
    """Compute job count, distinct people and mean salary per occupation, including descendants."""
    totals = (
        lookup(jobs, materialize(title_occupations(labels, occupations)), "title")
        .groupBy("occupation_id")
        .agg(
            count("*").alias("n_jobs"),
            count_distinct("id").alias("n_people"),
            avg("salary").alias("avg_salary"),
        )
    )
    return (
        occupations.select("occupation_id", "occupation_name")
        .join(totals, "occupation_id", "left")
        .fillna(0, ["n_jobs", "n_people"])
    )

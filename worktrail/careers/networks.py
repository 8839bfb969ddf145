"""Graph analyses with titles or locations as nodes and job transitions as edges."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, desc, lit

from worktrail.careers.moves import get_value_changes, build_job_sequences
from worktrail.functions.columns import all_not_null
from worktrail.operators.communities import detect_communities
from worktrail.operators.reachability import shortest_paths
from worktrail.operators.sequences import lead
from worktrail.operators.walks import RandomWalk, page_rank
from worktrail.sources.scratch import materialize
from worktrail.titles.spelling import count_jobs_by_field


def build_transition_graph(jobs: DataFrame, field: str) -> DataFrame:
    """Build ``source`` to ``target`` edges weighted by transition count, excluding self-loops."""
    changes = get_value_changes(jobs, field)
    return changes.groupBy("source", "target").agg(count("*").alias("weight"))


def title_attraction_rank(jobs: DataFrame) -> DataFrame:
    """Compute each title's PageRank in the title transition graph."""
    return page_rank(build_transition_graph(jobs, "title")).withColumnRenamed(
        "node", "title"
    )


def career_steps_from_title(jobs: DataFrame, origin: str | None = None) -> DataFrame:
    """Find each reachable title's shortest path length from ``origin``, and its predecessor.

    ``origin`` defaults to the most common title. A path may combine transitions made by different
    people.
    """
    title_counts = count_jobs_by_field(
        jobs if origin is None else jobs.where(col("title") == origin), "title"
    )
    start_node = (
        title_counts.orderBy(desc("n_jobs"), "title")
        .limit(1)
        .withColumnRenamed("title", "node")
    )
    paths = shortest_paths(build_transition_graph(jobs, "title"), start_node)
    return paths.withColumnsRenamed({"node": "title", "via": "via_title"})


def title_mix_projection(jobs: DataFrame, n_steps: int = 5) -> DataFrame:
    """Project the expected headcount per title now (step 0) and after each further job change.

    Uses a Markov chain that starts from each person's latest title and follows the observed
    transition probabilities. A title with no outgoing transitions is an absorbing state.
    """
    transition_counts = materialize(
        build_job_sequences(jobs, "title")
        .annotate(after=lead("title"))
        .rows()
        .groupBy(col("title").alias("source"), col("after.title").alias("target"))
        .agg(count("*").alias("weight"))
    )
    initial_headcount = transition_counts.where(~all_not_null("target")).select(
        col("source").alias("node"), col("weight").cast("double").alias("amount")
    )
    walk = RandomWalk(transition_counts, dead_end_share=1.0)
    headcounts = [walk.numbered(initial_headcount)]
    for _ in range(n_steps):
        headcounts.append(walk.step(headcounts[-1]).where(col("amount") > 0))
    steps = (
        df.select(lit(n).alias("step"), "node", "amount")
        for n, df in enumerate(headcounts)
    )
    return walk.named(reduce(DataFrame.union, steps)).toDF(
        "step", "title", "expected_people"
    )


def labour_market_areas(jobs: DataFrame) -> DataFrame:
    """Detect communities in the location graph, each labelled by the location that sorts first."""
    return detect_communities(build_transition_graph(jobs, "location")).select(
        col("node").alias("location"),
        col("degree").cast("bigint").alias("n_moves"),
        col("community").alias("area"),
    )

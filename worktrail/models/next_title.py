"""Recommend next titles from the job transitions observed across all careers.

Each career yields several context features (the ``cue`` column): its last title, the bigrams of
that title and the previous one, and an empty context shared by all careers. Each feature predicts
the titles that have followed it. A title's score is its maximum over all features, so only the top
few titles per feature are needed. The bigrams generalise to unseen titles.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    col,
    concat,
    count,
    desc,
    explode,
    lit,
    size,
    struct,
    try_divide,
    xxhash64,
    zip_with,
)

from worktrail.careers.moves import build_job_sequences
from worktrail.functions.columns import all_not_null
from worktrail.functions.text import words
from worktrail.models.evaluation import report_metrics
from worktrail.operators.ranking import top_per_group
from worktrail.operators.sequences import lead, lag
from worktrail.operators.skew import lookup, repartition_by_keys
from worktrail.sources.scratch import Relay, materialize, scratch_scope

# Pseudocount added to each context feature's transition total to downweight rare features.
_PRIOR_MOVES = 10
_EMPTY_CONTEXT = 0


def _with_contexts(careers: DataFrame) -> DataFrame:
    """Explode the ``recent`` titles into one row per context feature (``cue``)."""

    def hash_bigrams(column: str) -> Column:
        shifted = F.slice(column, 2, size(column))
        return zip_with(column, shifted, lambda a, b: xxhash64(lit(column), a, b))

    positions = ("last", "earlier")
    base_features = array(lit(_EMPTY_CONTEXT), xxhash64("recent.last"))
    features = array_distinct(concat(base_features, *map(hash_bigrams, positions)))
    return careers.withColumns(
        {name: words(f"recent.{name}") for name in positions}
    ).select(*careers.columns, explode(features).alias("cue"))


def career_steps(jobs: DataFrame) -> DataFrame:
    """Return each title in each career with the previous two (``recent``) and ``is_last``."""
    recent = struct(
        col("before.title").alias("last"),
        col("two_before.before.title").alias("earlier"),
    )
    return (
        build_job_sequences(jobs, "title")
        .annotate(before=lag("title"), after=lead("fromDate"))
        .annotate(two_before=lag("before"))
        .rows()
        .select(
            "id",
            "title",
            recent.alias("recent"),
            (~all_not_null("after")).alias("is_last"),
        )
    )


def learn_successors(steps: DataFrame, k: int) -> DataFrame:
    """Return the ``k`` most frequent next titles for each ``cue``, with their ``score``."""
    counts = materialize(
        steps.groupBy("recent", "title")
        .count()
        .transform(_with_contexts)
        .groupBy("cue", "title")
        .agg(F.sum("count").alias("n"))
    )
    totals = counts.groupBy("cue").agg(F.sum("n").alias("total"))
    return (
        top_per_group(counts, ["cue"], [desc("n"), "title"], k)
        .join(totals, "cue")
        .select(
            "cue", "title", (col("n") / (col("total") + _PRIOR_MOVES)).alias("score")
        )
    )


def recommend(successors: DataFrame, people: DataFrame, k: int) -> DataFrame:
    """Return ``k`` rows of ``rank`` and ``recommended_title`` per person, based on ``recent``."""
    context = xxhash64("recent").alias("context")
    features = materialize(
        _with_contexts(people.select("recent").distinct()).select(context, "cue")
    )
    scores = (
        repartition_by_keys(
            lookup(features, successors, "cue"), "context", n_rows=k * features.count()
        )
        .groupBy("context", col("title").alias("recommended_title"))
        .agg(F.max("score").alias("score"))
    )
    top_k = top_per_group(scores, ["context"], [desc("score"), "recommended_title"], k)
    return lookup(people.select("*", context), top_k.drop("score"), "context").drop(
        "context"
    )


def _hit_rates(
    recommendations: DataFrame, holdout: DataFrame, successors: DataFrame
) -> DataFrame:
    def hit_rate(hits: DataFrame) -> Column:
        return try_divide(hits.select(count("*")).scalar(), "n_tested")

    # Safe to broadcast: each context feature has at most k successors.
    most_frequent = broadcast(successors.where(col("cue") == _EMPTY_CONTEXT))
    actual = col("actual_title")
    return holdout.select(count("*").alias("n_tested")).select(
        "n_tested",
        hit_rate(recommendations.where(actual == col("recommended_title"))).alias(
            "hit_rate"
        ),
        hit_rate(holdout.join(most_frequent, actual == col("title"))).alias(
            "baseline_hit_rate"
        ),
    )


def recommend_held_out_titles(
    jobs: DataFrame, output_path: str, k: int = 5
) -> DataFrame:
    """Hold out the last title of each person with two or more, and recommend from the rest.

    Saves the hit rate (the fraction of people whose held-out title was recommended) alongside that
    of a popularity baseline that recommends the ``k`` most frequent titles to everyone.
    """
    is_held_out = col("is_last") & all_not_null("recent.last")
    checkpoint = Relay()
    with scratch_scope():
        steps = materialize(career_steps(jobs))
        holdout = steps.where(is_held_out).withColumnRenamed("title", "actual_title")
        successors = materialize(learn_successors(steps.where(~is_held_out), k))
        top_k = recommend(successors, holdout, k)
        top_k = checkpoint.advance(
            top_k.select("id", "rank", "recommended_title", "actual_title")
        )
        report_metrics(_hit_rates(top_k, holdout, successors), output_path)
    return top_k

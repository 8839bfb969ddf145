"""Clerical review of candidate id pairs: validate verdicts, evaluate matching, apply overrides.

Reviews cover only some pairs, so an unreviewed pair is unlabeled rather than a non-match.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    try_divide,
    when,
)

from worktrail.functions.columns import all_not_null
from worktrail.operators.components import connected_components
from worktrail.operators.skew import SkewedGroups, lookup
from worktrail.quality import identity
from worktrail.schemas import PLACEHOLDER_ID
from worktrail.sources.scratch import materialize

_PAIR = ["id_a", "id_b"]


def aggregate_verdicts(reviews: DataFrame) -> DataFrame:
    """Return one row per reviewed pair, smaller id first, with vote counts and ``same_person``.

    ``same_person`` is the majority vote, or null on a tie. Self-pairs and reviews with a null or
    placeholder id are excluded.
    """
    left = col("left_id")
    right = col("right_id")
    vote = col("same_person")
    n_same = count_if(vote)
    n_different = count_if(~vote)
    return (
        reviews.where(
            (left != right) & (left != PLACEHOLDER_ID) & (right != PLACEHOLDER_ID)
        )
        .groupBy(least(left, right).alias("id_a"), greatest(left, right).alias("id_b"))
        .agg(
            n_same.alias("n_same"),
            n_different.alias("n_different"),
            count_if(vote.isNull()).alias("n_undecided"),
            when(n_same != n_different, n_same > n_different).alias("same_person"),
        )
    )


def _get_decided_pairs(reviews: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the materialized verdicts for pairs with both ids in ``ids``, excluding ties."""
    pairs = valid_pairs = materialize(
        aggregate_verdicts(reviews).where(all_not_null("same_person"))
    )
    for id_col in _PAIR:
        valid_pairs = SkewedGroups.probe(pairs, id_col).lookup(
            valid_pairs, ids.toDF(id_col), "left_semi"
        )
    return materialize(valid_pairs.select(*_PAIR, "same_person"))


def _cluster_links(links: DataFrame) -> DataFrame:
    return connected_components(links.select(*_PAIR).toDF("source", "target"))


def _with_groups(pairs: DataFrame, groups: DataFrame) -> DataFrame:
    """Add the first id's group (``group_a``) and whether both ids are in it (``together``).

    ``groups`` maps ids to groups. An unmapped id is used as its own group id.
    """
    joined = pairs
    for id_col in _PAIR:
        joined = SkewedGroups.probe(pairs, id_col).lookup(
            joined, groups.toDF(id_col, f"{id_col}_group"), "left"
        )
    group_a, group_b = (coalesce(f"{id_col}_group", id_col) for id_col in _PAIR)
    return joined.select(
        *pairs.columns, group_a.alias("group_a"), (group_a == group_b).alias("together")
    )


def find_disputed_pairs(reviews: DataFrame) -> DataFrame:
    """Return the pairs that need re-review, with vote counts and the first applicable ``reason``.

    * ``disagreement``: the pair has both match and non-match votes.
    * ``undecided``: the pair has no votes either way.
    * ``contradiction``: the pair was rejected, but confirmed pairs link its ids transitively.
    """
    pairs = materialize(aggregate_verdicts(reviews))
    n_same = col("n_same")
    n_different = col("n_different")
    reason = (
        when((n_same > 0) & (n_different > 0), "disagreement")
        .when(n_same + n_different == 0, "undecided")
        .when((n_different > 0) & col("together"), "contradiction")
    )
    return (
        _with_groups(pairs, _cluster_links(pairs.where("same_person")))
        .select(*_PAIR, "n_same", "n_different", "n_undecided", reason.alias("reason"))
        .where(all_not_null("reason"))
    )


def evaluate_matching(jobs: DataFrame, reviews: DataFrame) -> DataFrame:
    """Evaluate each matching ``method`` against the decided pairs whose ids are in ``jobs``.

    A method predicts a match if its links connect the two ids transitively. The metrics apply to
    candidate pairs like those reviewed, not to all ids. ``precision`` and ``recall`` are null when
    their denominator is zero, and the result is empty if there are no decided pairs.
    """
    pairs = _get_decided_pairs(reviews, materialize(identity.distinct_valid_ids(jobs)))

    def predict_matches(method: str, links: DataFrame) -> DataFrame:
        return _with_groups(pairs, _cluster_links(links)).withColumn(
            "method", lit(method)
        )

    actual = col("same_person")
    predicted = col("together")
    n_true_positives = count_if(actual & predicted)
    return (
        predict_matches("same_person_clusters", identity.find_exact_matches(jobs))
        .union(
            predict_matches(
                "likely_same_person", identity.find_probabilistic_matches(jobs)
            )
        )
        .groupBy("method")
        .agg(
            count("*").alias("n_pairs"),
            n_true_positives.alias("n_found"),
            count_if(actual & ~predicted).alias("n_missed"),
            count_if(~actual & predicted).alias("n_mistaken"),
            try_divide(n_true_positives, count_if(predicted)).alias("precision"),
            try_divide(n_true_positives, count_if(actual)).alias("recall"),
        )
    )


def resolve_people(jobs: DataFrame, reviews: DataFrame) -> DataFrame:
    """Assign each valid id a ``person_id`` and ``n_ids``, using both matching methods and reviews.

    Confirmed pairs are linked, and rejected pairs have their direct link removed. If a rejected
    pair is still connected transitively, the false link cannot be identified, so the cluster is
    kept and flagged ``is_disputed``. Verdicts on ids that are not in ``jobs`` are ignored.
    """
    ids = materialize(identity.distinct_valid_ids(jobs))
    pairs = _get_decided_pairs(reviews, ids)
    confirmed, rejected = (
        pairs.where(col("same_person") == vote) for vote in (True, False)
    )
    matches = (
        identity.find_exact_matches(jobs)
        .union(identity.find_probabilistic_matches(jobs).select(*_PAIR))
        .distinct()
    )
    links = matches.join(rejected, _PAIR, "left_anti").union(confirmed.select(*_PAIR))
    people = materialize(identity.cluster_ids(ids, links))
    disputed = (
        _with_groups(rejected, people.select("id", "person_id"))
        .groupBy(col("group_a").alias("person_id"))
        .agg(bool_or("together").alias("is_disputed"))
    )
    flagged = lookup(people, disputed, "person_id", how="left").fillna(
        {"is_disputed": False}
    )
    return flagged.select(*people.columns, "is_disputed")

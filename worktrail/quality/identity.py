"""Entity resolution: find the ids that belong to the same person.

Ids that share a job entry are each linked to the group's minimum id rather than pairwise. This
gives the same connected components with an edge count linear in the rows, whatever the group size.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    coalesce,
    col,
    count,
    count_if,
    exp,
    explode,
    lit,
    log,
    struct,
    when,
    xxhash64,
)

from worktrail.functions.columns import all_not_null
from worktrail.operators.components import connected_components
from worktrail.operators.skew import SkewedGroups, lookup, with_group_totals
from worktrail.schemas import JOB_FIELDS, PLACEHOLDER_ID
from worktrail.sources.scratch import materialize

MIN_PROBABILITY = 0.5

_NAMES = ("firstName", "lastName")

# Assumed probability that each name differs between two ids of the same person.
_CHANGE_RATES = {"firstName": 0.02, "lastName": 0.1}
# Minimum non-null job fields needed to match an entry that has no title or start date.
_MIN_PARTIAL_FIELDS = 3


def _filter_valid_ids(jobs: DataFrame) -> DataFrame:
    return jobs.where(col("id") != PLACEHOLDER_ID)


def _with_group_aggregates(
    entries: DataFrame, group_cols: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Add aggregates computed per ``group_cols`` group to each entry.

    A hash is used as the leading key so that sorting rarely has to compare the string columns.
    """
    hashed = entries.withColumn("digest", xxhash64(*group_cols))
    return with_group_totals(hashed, "digest", *group_cols, **aggregates)


def distinct_valid_ids(jobs: DataFrame) -> DataFrame:
    """Return the distinct ids, excluding null and the placeholder id."""
    return _filter_valid_ids(jobs).select("id").distinct()


def find_exact_matches(jobs: DataFrame) -> DataFrame:
    """Link each ``id_b`` to the minimum other id (``id_a``) with the same names, job and start."""
    match_keys = [*_NAMES, "title", "location", "fromDate"]
    entries = (
        _filter_valid_ids(jobs)
        .where(all_not_null(*match_keys))
        .select("id", *match_keys)
    )
    return (
        _with_group_aggregates(entries, match_keys, id_a=F.min("id"))
        .where(col("id") != col("id_a"))
        .select("id_a", col("id").alias("id_b"))
    )


def cluster_ids(ids: DataFrame, links: DataFrame) -> DataFrame:
    """Label each ``id`` with the minimum id (``person_id``) and size of its connected component."""
    non_roots = connected_components(links.toDF("source", "target"))
    roots = (
        non_roots.select("component").distinct().withColumn("node", col("component"))
    )
    clustered = (
        SkewedGroups.probe(non_roots, "component")
        .with_totals(non_roots.unionByName(roots), n_ids=count("*"))
        .withColumnRenamed("node", "id")
    )
    return ids.join(clustered, "id", "left").select(
        "id",
        coalesce("component", "id").alias("person_id"),
        coalesce("n_ids", lit(1)).alias("n_ids"),
    )


def same_person_clusters(jobs: DataFrame) -> DataFrame:
    """Return each valid id with the minimum id (``person_id``) and size (``n_ids``) of its cluster.

    Two ids are linked if they have a job with the same names, title, location and start date.
    Clusters are the connected components of these links.
    """
    return cluster_ids(distinct_valid_ids(jobs), find_exact_matches(jobs))


def _field_digest(field: str) -> Column:
    """Hash a field's name and value, or return null if the value is null."""
    return when(all_not_null(field), xxhash64(lit(field), field)).alias(field)


def _explode_field_digests(df: DataFrame, *id_cols: str) -> DataFrame:
    """Unpivot the non-null name and job fields into rows of ``field`` and its hash, ``trait``."""
    digests = df.select(*id_cols, *map(_field_digest, (*_NAMES, *JOB_FIELDS)))
    return digests.unpivot(list(id_cols), None, "field", "trait").where(
        all_not_null("trait")
    )


def _filter_shared_entries(jobs: DataFrame) -> DataFrame:
    """Keep the few matchable entries whose job fields all equal those of another id's entry."""
    n_non_null = sum(all_not_null(field).cast("int") for field in JOB_FIELDS)
    is_matchable = all_not_null("title", "fromDate") | (
        n_non_null >= _MIN_PARTIAL_FIELDS
    )
    entries = jobs.where(is_matchable).select("id", *_NAMES, *JOB_FIELDS)
    return (
        _with_group_aggregates(
            entries, JOB_FIELDS, least=F.min("id"), greatest=F.max("id")
        )
        .where(col("least") != col("greatest"))
        .select(*entries.columns)
    )


def _generate_candidate_pairs(entries: DataFrame) -> DataFrame:
    """Pair each id (``id_b``) with the minimum id in its block (``id_a``).

    There are three blocking keys: job, job and first name, and job and last name. The last two keep
    an unrelated person with the same job from hiding a match between ids that share a name.
    """
    blocks = entries.withColumn(
        "block", explode(array(lit(None), *map(_field_digest, _NAMES)))
    )
    return (
        _with_group_aggregates(blocks, [*JOB_FIELDS, "block"], id_a=F.min("id"))
        .where(col("id") != col("id_a"))
        .select("id_a", col("id").alias("id_b"))
        .distinct()
    )


def _find_shared_jobs(jobs: DataFrame) -> DataFrame:
    """Return every job shared by a candidate pair, with the names that match on both entries."""
    entries = materialize(_filter_shared_entries(jobs).distinct())
    pairs = materialize(_generate_candidate_pairs(entries))
    n_pairs = pairs.count()
    skew_a, skew_b = (
        SkewedGroups.probe(pairs, id_col, n_rows=n_pairs) for id_col in pairs.columns
    )
    jobs_by_id = entries.select("id", struct(*JOB_FIELDS), struct(*_NAMES))
    pairs_with_b_jobs = skew_b.lookup(pairs, jobs_by_id.toDF("id_b", "job", "b"))
    matching_names = (
        when(col("a")[name] == col("b")[name], col("a")[name]) for name in _NAMES
    )
    return (
        skew_a.lookup(
            pairs_with_b_jobs, jobs_by_id.toDF("id_a", "job", "a"), also=["job"]
        )
        .groupBy("id_a", "id_b", "job")
        .agg(*(F.min(value).alias(name) for name, value in zip(_NAMES, matching_names)))
        .select("id_a", "id_b", "job.*", *_NAMES)
    )


def find_probabilistic_matches(
    jobs: DataFrame, min_probability: float = MIN_PROBABILITY
) -> DataFrame:
    """Return id pairs that share a job entry and are likely one person, allowing for name changes.

    ``score`` is a Fellegi-Sunter style log-odds, with a prior of one over the number of ids. Each
    matching value adds its log inverse frequency, and each non-matching name adds the log of that
    name's change rate as a penalty.

    A pair is scored on all its shared jobs: ``n_shared_jobs`` have a title and a start date, while
    ``n_partial_jobs`` lack one of those but have at least three non-null fields. The pairs connect
    a person's ids without enumerating every combination.
    """
    jobs = _filter_valid_ids(jobs)
    n_rows, n_ids = jobs.select(count("*"), approx_count_distinct("id")).first()
    value_counts = _explode_field_digests(jobs).groupBy("trait").count()
    helper_cols = {
        "is_partial": ~all_not_null("title", "fromDate"),
        "first_field": coalesce(
            *(when(all_not_null(name), name) for name in JOB_FIELDS)
        ),
    }
    agreements = _explode_field_digests(
        materialize(_find_shared_jobs(jobs)).withColumns(helper_cols),
        "id_a",
        "id_b",
        *helper_cols,
    )
    field = col("field")
    rarity = col("rarity")
    is_partial = col("is_partial")
    is_first_field = field == col("first_field")
    name_scores = (
        coalesce(name, lit(math.log(rate))) for name, rate in _CHANGE_RATES.items()
    )
    return materialize(
        lookup(agreements, value_counts, "trait")
        .withColumn("rarity", log(n_rows / col("count")))
        .groupBy("id_a", "id_b")
        .agg(
            count_if(is_first_field & ~is_partial).alias("n_shared_jobs"),
            count_if(is_first_field & is_partial).alias("n_partial_jobs"),
            F.sum(when(field.isin(*JOB_FIELDS), rarity)).alias("job_score"),
            *(F.max(when(field == name, rarity)).alias(name) for name in _NAMES),
        )
        .select(
            "id_a",
            "id_b",
            "n_shared_jobs",
            "n_partial_jobs",
            all_not_null("firstName").alias("same_first_name"),
            all_not_null("lastName").alias("same_last_name"),
            (sum(name_scores, col("job_score")) - math.log(n_ids or 1)).alias("score"),
        )
        .withColumn("probability", 1 / (1 + exp(-col("score"))))
        .where(col("probability") >= min_probability)
    )


def likely_same_person(
    jobs: DataFrame, min_probability: float = MIN_PROBABILITY
) -> DataFrame:
    """Return the probabilistic matches with ``group_id``, the minimum id of their component."""
    pairs = find_probabilistic_matches(jobs, min_probability)
    components = connected_components(
        pairs.select("id_a", "id_b").toDF("source", "target")
    )
    # The larger id of a pair is never its component's minimum, so the lookup always matches.
    pairs_with_group = lookup(pairs, components.toDF("id_b", "group_id"), "id_b")
    return pairs_with_group.select(*pairs.columns, "group_id")

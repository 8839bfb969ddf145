"""Normalization and fuzzy matching of title spellings. All work is done on distinct titles."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    explode,
    length,
    levenshtein,
    lit,
    lower,
    min_by,
    struct,
    xxhash64,
)

from worktrail.functions.columns import all_not_null, integer_divide
from worktrail.functions.text import normalize_nfkc, normalize_text
from worktrail.operators.skew import repartition_across_cores, lookup, with_group_totals
from worktrail.sources.scratch import materialize


def count_jobs_by_field(jobs: DataFrame, field: str) -> DataFrame:
    """Return the row count, ``n_jobs``, for each non-null value of ``field``."""
    return (
        jobs.where(all_not_null(field)).groupBy(field).agg(count("*").alias("n_jobs"))
    )


def map_spelling_variants(jobs: DataFrame, field: str = "title") -> DataFrame:
    """Map each value to its most frequent variant, ignoring case, whitespace and Unicode form."""
    normal_form = normalize_text(normalize_nfkc(col(field)))
    spellings = materialize(
        count_jobs_by_field(jobs, field).withColumn("normal_form", normal_form)
    )
    most_frequent = min_by(field, struct(-col("n_jobs"), field))
    preferred = col("preferred").alias(f"preferred_{field}")
    return with_group_totals(
        spellings, "normal_form", preferred=most_frequent, group_jobs=F.sum("n_jobs")
    ).select(field, "normal_form", preferred, "n_jobs", "group_jobs")


def _segment_key(
    text: Column, label_length: Column, index: int, n_segments: int, shift: int
) -> Column:
    """Build a join key from ``text`` at label segment ``index``, offset by ``shift`` characters."""
    start, end = (
        integer_divide(label_length * i, n_segments).cast("int")
        for i in (index, index + 1)
    )
    return xxhash64(
        label_length, lit(index), text.substr(start + shift + 1, end - start)
    )


def _label_segment_keys(label: Column, max_edits: int) -> Column:
    n_segments = max_edits + 1
    return array(
        *(
            _segment_key(label, length(label), i, n_segments, 0)
            for i in range(n_segments)
        )
    )


def _candidate_segment_keys(title: Column, max_edits: int) -> Column:
    """Return the join keys needed to find every label within ``max_edits`` of ``title``.

    Of a label's ``max_edits + 1`` segments, some segment ``i`` is unchanged with at most ``i``
    edits before it and at most ``max_edits - i`` after it, which bounds its shift
    (Li, Deng, Wang and Feng, "Pass-Join", 2011).
    """
    return array(
        *(
            _segment_key(
                title, length(title) - length_diff, index, max_edits + 1, shift
            )
            for length_diff in range(-max_edits, max_edits + 1)
            for index in range(max_edits + 1)
            for shift in range(-index, index + 1)
            if abs(length_diff - shift) <= max_edits - index
        )
    )


def match_titles_to_labels(
    jobs: DataFrame, labels: DataFrame, max_edits: int = 2
) -> DataFrame:
    """Match each title to the nearest manually labeled title within ``max_edits``, ignoring case.

    Blocking on segment keys limits the Levenshtein comparisons without missing any matches.
    """
    titles = materialize(
        count_jobs_by_field(jobs, "title").withColumn("text", lower("title"))
    )
    candidates = (
        labels.where(all_not_null("title", "occupation_id"))
        .select(col("title").alias("matched_title"), lower("title").alias("label"))
        .distinct()
        .withColumn("piece", explode(_label_segment_keys(col("label"), max_edits)))
    )
    segment_keys = array_distinct(_candidate_segment_keys(col("text"), max_edits))
    best_matches = (
        lookup(
            repartition_across_cores(titles).withColumn("piece", explode(segment_keys)),
            candidates,
            "piece",
        )
        .withColumn("distance", levenshtein("text", "label", max_edits))
        .where(col("distance") >= 0)
        .groupBy("title")
        .agg(F.min(struct("distance", "matched_title")).alias("match"))
    )
    return titles.join(best_matches, "title", "left").select(
        "title", "n_jobs", "match.matched_title", "match.distance"
    )

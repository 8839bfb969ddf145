"""Tests for manual review verdicts: dispute detection, match evaluation and match overrides."""

from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tests.support import (
    assert_rows_equal,
    data_folder,
    make_df,
    job,
    make_jobs_df,
    collect_rows,
    read_table_rows,
)
from worktrail.quality import queries, reviews
from worktrail.schemas import ID_REVIEW, PLACEHOLDER_ID

VERDICT_BY_SYMBOL = {"=": True, "/": False, "?": None}
SPECIAL_IDS = {"-": None, "0": PLACEHOLDER_ID}


def make_reviews_df(spark, text: str):
    """Build reviews from tokens such as "a=b" (match), "a/b" (non-match) and "a?b" (undecided)."""
    rows = [
        (
            review_id,
            SPECIAL_IDS.get(left, left),
            SPECIAL_IDS.get(right, right),
            VERDICT_BY_SYMBOL[symbol],
        )
        for review_id, (left, symbol, right) in enumerate(text.split())
    ]
    return make_df(spark, rows, ID_REVIEW)


def make_jobs_for_ids(spark, renamed_ids: str = "", **digits_by_id: str):
    """Build one job per digit for each id. Ids in ``renamed_ids`` get a different last name."""
    entries = [
        job(
            digit,
            int(digit),
            f"200{digit}-01-01",
            location="Oslo",
            id=person_id,
            firstName="Kim",
        )
        | {"lastName": "Wu" if person_id in renamed_ids else "Vale"}
        for person_id, digits in digits_by_id.items()
        for digit in digits
    ]
    return make_jobs_df(spark, *entries)


def test_verdicts_use_majority_vote_regardless_of_pair_order(spark):
    assert_rows_equal(
        reviews.aggregate_verdicts(
            make_reviews_df(spark, "a=b b=a a/b c/d d=c e?f f/e a=a a=- 0=a a=0")
        ),
        [
            ("a", "b", 2, 1, 0, True),
            ("c", "d", 1, 1, 0, None),
            ("e", "f", 0, 1, 1, False),
        ],
    )


def test_disputes_include_disagreements_undecided_pairs_and_transitive_contradictions(
    spark,
):
    votes = "a=b b=c c=d d/a  e=f f/e f=g e/g  h?i  j?k j=k  l=0 0=m l/m"
    assert_rows_equal(
        reviews.find_disputed_pairs(make_reviews_df(spark, votes)),
        [
            ("a", "d", "contradiction"),
            ("e", "f", "disagreement"),
            ("h", "i", "undecided"),
        ],
        *("id_a", "id_b", "reason"),
    )


def test_matching_is_evaluated_on_decided_pairs_of_known_ids(spark):
    jobs = make_jobs_for_ids(
        spark, "e", a="1", b="12", c="2", d="3", e="3", f="4", g="4", h="5"
    )
    assert_rows_equal(
        reviews.evaluate_matching(
            jobs, make_reviews_df(spark, "a=c e=d f/g a/h d=h a?b a=z")
        ),
        [
            ("same_person_clusters", 5, 1, 2, 1, 1 / 2, 1 / 3),
            ("likely_same_person", 5, 2, 1, 1, 2 / 3, 2 / 3),
        ],
    )


def test_probabilistic_matching_has_high_precision_and_better_recall_than_exact(spark):
    metrics = queries.id_matching_quality(spark, data_folder("sf0.01"))
    probabilistic, exact = sorted(
        collect_rows(metrics, "method", "precision", "recall")
    )
    assert probabilistic[1] > 0.95 and probabilistic[2] > 0.9 > exact[2]


def test_verdicts_override_matches_and_flag_unresolved_conflicts(spark):
    jobs = make_jobs_for_ids(
        spark, "e", a="1", b="12", c="2", d="3", e="3", f="4", g="4", h="5", i="6"
    )
    assert_rows_equal(
        reviews.resolve_people(
            jobs, make_reviews_df(spark, "a/c h=e g/f d/i i=z z=f a?i")
        ),
        [
            *((profile_id, "a", 3, True) for profile_id in "abc"),
            *((profile_id, "d", 3, False) for profile_id in "deh"),
            *((profile_id, profile_id, 1, False) for profile_id in "fgi"),
        ],
    )


def test_every_valid_id_is_resolved_once(spark, odd_folder):
    people = queries.resolved_people(spark, odd_folder)
    ids = set(read_table_rows(odd_folder, "job_entries", "id")) - {
        (None,),
        (PLACEHOLDER_ID,),
    }
    assert_rows_equal(people, ids, "id")
    groups = people.groupBy("person_id", "n_ids", "is_disputed").agg(
        F.min("id"), count("*")
    )
    assert all(row[:2] == row[3:] for row in collect_rows(groups))

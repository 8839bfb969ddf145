"""Small hand-computed test cases for the rules shared by the DataFrame and SQL implementations."""

from datetime import date

from tests.support import (
    assert_rows_equal,
    parse_date,
    make_df,
    job,
    make_jobs_df,
    timestamp_at_minute,
    profile,
    record,
    make_records_df,
    update,
    make_updates_df,
)
from worktrail.careers import moves, networks
from worktrail.employment import timelines, workforce
from worktrail.pay import earners, inflation, spread
from worktrail.profiles import feed
from worktrail.schemas import PRICE_LEVEL

AS_OF = date(2020, 12, 31)


def make_periods_df(spark, *periods):
    return make_jobs_df(
        spark,
        *(job("cook", 10, *period, location="Oslo", id="a") for period in periods),
    )


def make_careers_df(spark, **paths):
    """Build job histories from strings with one letter per title, starting jobs a year apart."""
    rows = [
        job(title, None, f"{year}-01-01", id=person_id)
        for person_id, path in paths.items()
        for year, title in enumerate(path, 2000)
    ]
    return make_jobs_df(spark, *rows)


def test_spells_merge_adjacent_jobs_and_split_on_one_day_gap(spark):
    jobs_df = make_periods_df(
        spark,
        ("2020-01-01", "2020-01-31"),
        ("2020-01-10", "2020-01-12"),
        ("2020-02-01", "2020-02-28"),
        ("2020-03-01", None),
        ("2019-06-01", "2019-01-01"),
    )
    expected = [
        ("a", 1, parse_date("2020-01-01"), parse_date("2020-02-28"), 3, None),
        ("a", 2, parse_date("2020-03-01"), AS_OF, 1, 1),
    ]
    assert_rows_equal(timelines.employment_spells(jobs_df, AS_OF), expected)


def test_ongoing_gap_lowers_reemployment_probability(spark):
    jobs_df = make_periods_df(
        spark, ("2020-01-01", "2020-01-31"), ("2020-02-11", "2020-06-30")
    )
    probabilities_df = timelines.reemployment_chances(jobs_df, AS_OF, horizons=[9, 10])
    assert_rows_equal(probabilities_df, [(2020, 9, 2, 0, 0.0), (2020, 10, 2, 1, 0.5)])


def test_concurrent_jobs_detects_one_day_overlap_and_ignores_duplicates(spark):
    jobs_df = make_periods_df(
        spark, *[("2020-01-01", "2020-01-31")] * 2, ("2020-01-31", None)
    )
    assert_rows_equal(
        timelines.concurrent_jobs(jobs_df, AS_OF),
        [("a", 1, 2, parse_date("2020-01-31"))],
    )


def test_headcount_is_measured_on_first_day_of_month(spark):
    jobs_df = make_periods_df(
        spark, ("2020-01-02", "2020-03-01"), ("2020-03-01", "2020-03-31")
    )
    expected = [
        ("Oslo", parse_date("2020-02-01"), 1, 1, 10),
        ("Oslo", parse_date("2020-03-01"), 1, 2, 20),
    ]
    assert_rows_equal(workforce.monthly_headcount(jobs_df, AS_OF), expected)


def test_gini_and_top_share(spark):
    jobs_df = make_jobs_df(
        spark, *(job("cook", salary, "2020-05-01") for salary in (1, 1, 4, 4, 0))
    )
    assert_rows_equal(
        spread.pay_inequality_by_year(jobs_df),
        [(2020, 4, 8 * 3 / (2 * 4 * 10), 4 / 10)],
    )


def test_tied_earners_share_rank_and_leave_gap_in_ranking(spark):
    salaries = {"a": 9, "b": 7, "c": 7, "d": 7, "e": 5}
    rows = [
        job("cook", salary, location="Oslo", id=person_id)
        for person_id, salary in salaries.items()
    ]
    ranked_df = earners.top_current_earners_by_location(make_jobs_df(spark, *rows))
    assert_rows_equal(ranked_df, [("a", 1), ("b", 2), ("c", 2), ("d", 2)], "id", "rank")


def test_real_salary_uses_the_last_published_price_level(spark):
    levels = {"2000-01-01": 50.0, "2005-01-01": None, "2010-07-01": 100.0}
    prices_df = make_df(
        spark,
        [(parse_date(start), level) for start, level in levels.items()],
        PRICE_LEVEL,
    )
    jobs_df = make_periods_df(
        spark, ["1999-12-31"], ["2010-06-30"], ["2010-07-01"], ["2030-01-01"]
    )
    adjusted_df = inflation.with_real_salary(jobs_df, prices_df)
    assert_rows_equal(adjusted_df, [(20.0,), (10.0,), (10.0,)], "real_salary")


def test_career_paths_collapse_consecutive_duplicates_and_count_distinct_people(spark):
    paths_df = moves.common_career_paths(make_careers_df(spark, a="xxyxyx", b="yxxy"))
    assert_rows_equal(paths_df, [(1, "y", "x", "y", 2), (2, "x", "y", "x", 1)])


def test_projection_treats_title_without_outgoing_moves_as_absorbing_state(spark):
    projection_df = networks.title_mix_projection(
        make_careers_df(spark, a="xy", b="xx"), n_steps=2
    )
    expected = [(0, 1.0, 1.0), (1, 0.5, 1.5), (2, 0.25, 1.75)]
    assert_rows_equal(
        projection_df,
        [
            (step, *pair)
            for step, *headcounts in expected
            for pair in zip("xy", headcounts)
        ],
    )


def test_profile_versions_skip_noop_updates_and_close_on_delete(spark):
    cook = profile(job("cook"))
    chef = profile(job("chef"))
    updates_df = make_updates_df(
        spark,
        update(1, "a", 0, chef),
        update(2, "a", 0, cook),
        update(3, "a", 10, cook),
        update(5, "a", 20, deleted=True, delay=500),
        update(4, "a", 30, cook),
    )
    versions_df = feed.profile_versions(updates_df)
    expected = [
        (1, 2, timestamp_at_minute(0), timestamp_at_minute(20)),
        (2, 4, timestamp_at_minute(30), None),
    ]
    assert_rows_equal(
        versions_df, expected, "version", "update_id", "valid_from", "valid_to"
    )
    assert feed.profiles_as_of(versions_df, timestamp_at_minute(20)).isEmpty()


def test_change_log_uses_all_stored_records_as_baseline(spark):
    cook = job("cook")
    chef = job("chef", 5)
    chef_with_raise = job("chef", 6)
    stored_df = make_records_df(spark, record("a", cook), record("a", chef))
    updates_df = make_updates_df(
        spark,
        update(1, "a", 0, profile(chef, cook, last="Wu")),
        update(2, "a", 5, profile(chef_with_raise, cook)),
    )
    changes_df = feed.profile_change_log(stored_df, updates_df)
    assert_rows_equal(
        changes_df,
        [(2, "removed", 5), (2, "added", 6)],
        "update_id",
        "change",
        "salary",
    )

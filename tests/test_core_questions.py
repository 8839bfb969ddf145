"""Tests for the profile report queries on small, hand-written datasets.

Most inputs contain only the columns that the query requires.
"""

from datetime import date

import pytest
from pyspark.sql.functions import col, lit

from tests.support import (
    assert_rows_equal,
    parse_date,
    make_df,
    job,
    make_jobs_df,
    record,
    make_records_df,
    collect_rows,
)
from worktrail.employment import status
from worktrail.pay import averages, earners
from worktrail.profiles.records import flatten_jobs, record_count
from worktrail.schemas import FLAT_JOB
from worktrail.sources.tables import job_entries
from worktrail.titles.popularity import get_popular_titles

JOB_SELECTORS = [
    status.latest_jobs,
    status.current_jobs,
    earners.best_paid_jobs,
    earners.top_earners,
]


def test_counts_all_records_and_flattens_one_row_per_history_entry(spark):
    cook = job("cook", 500, "2018-03-01", "2019-02-28", "Oslo")
    records_df = make_records_df(
        spark,
        record("a", cook, job("chef", 800, "2019-03-01")),
        record("b"),
        record(None, None),
        {"id": "c", "profile": None},
        {"id": "c", "profile": {"firstName": "Ali"}},
    )
    assert_rows_equal(record_count(records_df), [(5,)])
    assert flatten_jobs(records_df).schema == FLAT_JOB
    assert_rows_equal(
        flatten_jobs(records_df),
        [
            (
                "a",
                "Kim",
                "Vale",
                "cook",
                "Oslo",
                500,
                parse_date("2018-03-01"),
                parse_date("2019-02-28"),
            ),
            ("a", "Kim", "Vale", "chef", None, 800, parse_date("2019-03-01"), None),
            (None, "Kim", "Vale", None, None, None, None, None),
        ],
    )


def test_flatten_preserves_extra_record_and_profile_fields(spark):
    records_df = make_records_df(spark, record("a", job("cook"))).withColumns(
        {"feed.name": lit("east"), "profile": col("profile").withField("age", lit(41))}
    )
    assert_rows_equal(
        flatten_jobs(records_df), [("east", 41, "cook")], "`feed.name`", "age", "title"
    )


@pytest.mark.parametrize(
    ("salaries", "mean"),
    [
        ([7, 8], 7.5),
        ([9, None, 0, -3], 2.0),
        ([2**62] * 4, 2.0**62),
        ([None], None),
        ([], None),
    ],
)
def test_mean_salary_ignores_nulls_but_includes_zeros(spark, salaries, mean):
    assert_rows_equal(
        averages.mean_salary(make_df(spark, zip(salaries), "salary long")), [(mean,)]
    )


def test_people_are_sorted_by_name_not_salary(spark):
    rows = [
        ("1", "Ida", "Berg", 900),
        ("2", "Uma", "Roy", 100),
        ("2", "Uma", "Roy", 300),
        ("2", "Uma", "de Roy", None),
        ("3", "Ben", None, 999),
    ]
    jobs_df = make_df(
        spark, rows, "id string, firstName string, lastName string, salary long"
    )
    result_df = status.top_k_by_name(averages.mean_salary_by_person(jobs_df), k=3)
    expected = [("de Roy", None), ("Roy", 200.0), ("Berg", 900.0)]
    assert collect_rows(result_df, "lastName", "avg_salary") == expected


def test_titles_rank_by_mean_salary_with_nulls_lowest(spark):
    rows = [
        ("cook", 10),
        ("cook", 30),
        ("Cook", 20),
        ("pilot", 90),
        ("intern", None),
        (None, 20),
    ]
    jobs_df = make_df(spark, rows, "title string, salary long")
    tied = [(None, 20.0), ("Cook", 20.0), ("cook", 20.0)]
    assert collect_rows(averages.top_paying_titles(jobs_df)) == [
        ("pilot", 90.0),
        *tied,
        ("intern", None),
    ]
    assert collect_rows(averages.bottom_paying_titles(jobs_df, k=4)) == [
        ("intern", None),
        *tied,
    ]
    assert averages.top_paying_titles(jobs_df, k=0).isEmpty()


def test_job_is_current_only_if_latest_and_open_ended(spark):
    periods = {
        "moved on": [("2015-01-01", "2017-01-01"), ("2016-06-01", None)],
        "left an old job open": [("2015-01-01", None), ("2016-01-01", "2017-01-01")],
        "ends in the future": [("2015-01-01", "2999-01-01")],
        "two on one day": [("2016-06-01", "2017-01-01"), ("2016-06-01", None)],
        "undated": [(None, None)],
        "undated and dated": [(None, None), ("2015-01-01", "2016-01-01")],
    }
    rows = [
        (person, parse_date(start), parse_date(end))
        for person, history in periods.items()
        for start, end in history
    ]
    jobs_df = make_df(spark, rows, "id string, fromDate date, toDate date")
    start = parse_date("2016-06-01")
    expected = [
        ("moved on", start, None),
        ("two on one day", start, None),
        ("undated", None, None),
    ]
    assert_rows_equal(status.current_jobs(jobs_df), expected)
    assert_rows_equal(status.count_working_people(jobs_df), [(3,)])


def test_latest_jobs_returns_one_row_per_id_when_names_differ(spark):
    rows = [
        ("1", "Ida", "Zell", parse_date("2010-01-01")),
        ("1", "Ida", "Berg", parse_date("2020-01-01")),
        (None, "Uma", "Roy", parse_date("2001-01-01")),
        (None, "Ben", "Wu", None),
        ("2", "Al", "Roy", None),
    ]
    jobs_df = make_df(
        spark, rows, "id string, firstName string, lastName string, fromDate date"
    )
    assert collect_rows(status.top_k_by_name(status.latest_jobs(jobs_df))) == [
        rows[4],
        rows[2],
        rows[1],
    ]


def test_jobs_as_of_date_ignores_later_jobs(spark):
    jobs_df = make_jobs_df(
        spark,
        job("cook", 1, "2019-01-01", "2019-06-30", id="a"),
        job("chef", 2, "2019-07-01", id="a"),
        job("nurse", 1, "2010-01-01", id="b"),
        job("pilot", 1, "2019-01-01", "2019-06-29", id="b"),
    )
    assert_rows_equal(
        status.get_jobs_as_of(jobs_df, date(2019, 6, 30)),
        [("a", "cook")],
        "id",
        "title",
    )


def test_top_earners_breaks_ties_by_last_name_then_start_date(spark):
    ranked = [
        ("1", 70, "Wu", parse_date("2021-05-01")),
        ("1", 70, "Wu", parse_date("2012-05-01")),
        ("2", 70, "Berg", parse_date("2023-05-01")),
        ("3", 5, "Zell", None),
        ("4", None, "Zell", None),
    ]
    jobs_df = make_df(
        spark, ranked[::-1], "id string, salary long, lastName string, fromDate date"
    )
    assert collect_rows(earners.top_earners(jobs_df)) == ranked[:1]
    assert collect_rows(earners.top_earners(jobs_df, k=9)) == ranked


def test_top_current_earners_considers_only_current_jobs(spark):
    jobs_df = make_jobs_df(
        spark,
        job("pilot", 900, "2010-01-01", id="a"),
        job("cook", 100, "2020-01-01", id="a"),
        job("nurse", 200, "2020-01-01", id="b"),
    )
    assert_rows_equal(
        earners.top_current_earners(jobs_df), [("b", 200)], "id", "salary"
    )


def test_best_paid_jobs_returns_one_row_per_id_with_start_year(spark):
    rows = [
        ("a", 80, parse_date("2011-12-31")),
        ("a", 80, parse_date("2014-01-01")),
        ("a", 80, None),
        ("a", None, parse_date("2022-01-01")),
        ("b", -1, None),
        ("b", None, parse_date("2022-01-01")),
        ("c", None, None),
    ]
    best_paid_df = earners.best_paid_jobs(
        make_df(spark, rows, "id string, salary long, fromDate date")
    )
    assert_rows_equal(
        best_paid_df,
        [("a", 80, 2014), ("b", -1, None), ("c", None, None)],
        "id",
        "salary",
        "year",
    )


@pytest.mark.parametrize(
    ("options", "ranking"),
    [
        ({}, [("cook", 2)]),
        ({"k": 5}, [("cook", 2), ("nurse", 1), (None, 0)]),
        ({"years": 2020}, [("pilot", 1)]),
        ({"years": [2018, 2020, 2018], "k": 5}, [("pilot", 2)]),
        ({"years": []}, []),
        ({"years": None, "k": 2}, [("pilot", 3), ("cook", 2)]),
    ],
)
def test_popular_titles_counts_jobs_started_in_selected_years(spark, options, ranking):
    start_dates = {
        "cook": ["2019-01-01", "2019-12-31"],
        "nurse": ["2019-05-05"],
        "pilot": ["2018-12-31", "2020-01-01", None],
        None: ["2019-05-05"] * 4,
    }
    rows = [
        (title, parse_date(start))
        for title, dates in start_dates.items()
        for start in dates
    ]
    jobs_df = make_df(spark, rows, "title string, fromDate date")
    assert collect_rows(get_popular_titles(jobs_df, **options)) == ranking


@pytest.mark.parametrize("choose", JOB_SELECTORS)
def test_preserves_extra_columns_regardless_of_name(spark, choose):
    extra_columns = {"rank": 7, "rank_": 8, "rowId": 9, "a.b": 10}
    jobs_df = make_jobs_df(spark, job("cook", 1, id="a"))
    (row,) = choose(
        jobs_df.withColumns({name: lit(n) for name, n in extra_columns.items()})
    ).collect()
    assert row.asDict().items() >= extra_columns.items()


@pytest.mark.parametrize("choose", JOB_SELECTORS)
def test_tie_breaking_is_independent_of_partitioning(spark, awkward_folder, choose):
    jobs_df = job_entries(spark, awkward_folder)
    assert_rows_equal(
        choose(jobs_df.repartition(7)), collect_rows(choose(jobs_df.coalesce(1)))
    )

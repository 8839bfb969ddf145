"""End-to-end query tests on small inputs with hand-computed results.

Each case covers the nulls, ties, duplicates and boundary values relevant to its query. Tables are
written as whitespace-separated rows, where "-" is null and a prefix such as "3x" repeats the row.
"""

import re
from datetime import date

import pytest

from tests.support import assert_rows_equal, job, profile, record, write_parquet
from worktrail import catalog
from worktrail.sources.tables import SCHEMAS


def _parse_value(word: str):
    if re.fullmatch(r"\d{4}-\d\d-\d\d", word):
        return date.fromisoformat(word)
    if re.fullmatch(r"-?\d+", word):
        return int(word)
    if fraction := re.fullmatch(r"(-?[\d.]+)(?:/(\d+))?", word):
        return float(fraction[1]) / int(fraction[2] or 1)
    return {"-": None, "true": True, "false": False}.get(word, word)


def parse_rows(text: str) -> list[tuple]:
    rows = []
    for tokens in map(str.split, text.strip().splitlines()):
        n_copies = int(tokens.pop(0)[:-1]) if re.fullmatch(r"\d+x", tokens[0]) else 1
        rows += [tuple(map(_parse_value, tokens))] * n_copies
    return rows


@pytest.fixture
def check(spark, tmp_path):
    """Check a query's result on ``jobs`` (a text table with a header row) and any extra tables."""

    def assert_query_result(
        query_name: str, *, expected: str, jobs: str = "id", **tables
    ) -> None:
        columns, *rows = parse_rows(jobs)
        tables["job_entries"] = [dict(zip(columns, row, strict=True)) for row in rows]
        for name, table_rows in tables.items():
            write_parquet(tmp_path / f"{name}.parquet", table_rows, SCHEMAS[name])
        assert_rows_equal(
            catalog.queries()[query_name](spark, str(tmp_path)), parse_rows(expected)
        )

    return assert_query_result


def test_career_summary_merges_records_and_weights_salary_by_days_worked(check):
    cook = job("cook", 100, "2023-12-01", "2023-12-10", "Oslo")
    records = [
        record("a", cook, None, job("Cook", 400, "2023-12-27", "2030-01-01")),
        record("a", cook, job("cook", -200, "2024-01-01"), job(None, 0)),
        record("b"),
        record(None, cook),
    ]
    expected = """
        a  6  2  1  2023-12-01  2024-01-01  80.0  400  160.0
        b  0  0  0  -           -           -     -    -
    """
    check("career_summary", person_profiles=records, expected=expected)


def test_working_status_uses_latest_start_date_and_prefers_open_job_on_tie(check):
    ended_job = job(start="2020-01-01", end="2099-12-31")
    records = [
        record("tie", ended_job),
        record("tie", job(start="2020-01-01")),
        record("null element", None),
        *[record("undated", ended_job, job())] * 2,
        record(None),
        {"id": None, "profile": None},
    ]
    expected = "working 2 \n older_job_open 1 \n no_jobs 1 \n all_ended 0"
    check("working_status_counts", person_profiles=records, expected=expected)


def test_repeated_profile_ids_counts_records_distinct_versions_and_names(check):
    null_names = {"first": None, "last": None}
    records = [
        *[
            record(person_id, job("cook"))
            for person_id in ("copy", "copy", "once", None, None)
        ],
        record("order", job("a"), job("b")),
        record("order", job("b"), job("a")),
        record("order", job("b"), job("a"), last="vale"),
        {"id": "nulls", "profile": None},
        {"id": "nulls", "profile": profile(**null_names) | {"jobHistory": None}},
        record("nulls", **null_names),
    ]
    expected = "copy 2 1 1 \n order 3 3 2 \n nulls 3 3 1"
    check("repeated_profile_ids", person_profiles=records, expected=expected)


def test_best_paid_years_are_read_from_2015_through_2019(check):
    records = [
        *[record("tie", job("a", 50, "2014-12-31"), job("b", 50, "2015-01-01"))] * 2,
        record("negative", job("a", -10, "2015-06-01"), job("b", None, "2016-01-01")),
        record("unpaid", None, job("a", None, "2019-12-31")),
        record(None, job("a", 5, "2017-01-01")),
        record(None, job("a", 6, "2020-01-01")),
    ]
    check(
        "read_best_paid_years",
        person_profiles=records,
        expected="2015 2 20.0 50 \n 2019 1 - -",
    )


def test_turnover_counts_exits_only_up_to_snapshot_date(check):
    jobs = """
           title  fromDate    toDate
        2x cook   2021-12-31  2022-01-01
           cook   2022-05-01  2024-01-01
           cook   2023-12-31  2023-12-31
           cook   2024-01-01  -
           cook   2020-05-01  2020-04-30
           cook   -           2022-01-01
           -      2022-01-01  -
    """
    expected = "cook 2021 0 2 0 0.0 \n cook 2022 2 1 2 2/3 \n cook 2023 1 1 1 0.5"
    check("title_turnover", jobs=jobs, expected=expected)


def test_survival_includes_the_horizon_and_keeps_censored_jobs_at_risk(check):
    jobs = """
           title  fromDate    toDate
        2x cook   2021-01-01  2021-12-31
           cook   2023-01-01  2024-06-01
           cook   2021-01-01  2022-01-01
           cook   2023-12-01  -
           cook   2021-01-01  2020-01-01
           pilot  2000-01-01  -
           -      2021-01-01  2021-01-02
    """
    expected = """
        cook   365   5  2  0.5
        cook   730   5  3  0.0
        cook   1825  5  3  0.0
        pilot  365   1  0  1.0
        pilot  730   1  0  1.0
        pilot  1825  1  0  1.0
    """
    check("tenure_survival", jobs=jobs, expected=expected)


def test_cohorts_include_years_without_employment_and_count_reemployed_people(check):
    jobs = """
           id  fromDate    toDate
        2x a   2020-12-31  2021-01-01
           a   2023-12-31  -
           b   2010-01-01  2009-01-01
           b   2020-01-01  2020-06-01
           b   2020-03-01  2020-12-31
           c   2024-01-01  -
           -   2020-01-01  -
    """
    expected = "2020 2020 2 2 1.0 \n 2020 2021 2 1 0.5 \n 2020 2022 2 0 0.0 \n 2020 2023 2 1 0.5"
    check("cohort_employment", jobs=jobs, expected=expected)


def test_pay_extremes_use_same_tiebreak_for_top_and_bottom(check):
    jobs = """
           title  location  salary
        2x a      x         0
           a      x         30
           a      -         10
           -      x         10
           Z      x         10
           b      x         -5
           c      x         99
           d      x         -
    """
    expected = """
        top     1  c  x  1  99.0
        top     2  -  x  1  10.0
        top     3  Z  x  1  10.0
        top     4  a  -  1  10.0
        top     5  a  x  3  10.0
        bottom  1  b  x  1  -5.0
        bottom  2  -  x  1  10.0
        bottom  3  Z  x  1  10.0
        bottom  4  a  -  1  10.0
        bottom  5  a  x  3  10.0
    """
    check("title_location_pay_extremes", jobs=jobs, expected=expected)


def test_cube_distinguishes_rolled_up_columns_from_null_values(check):
    jobs = """
           id  title  location  salary  fromDate
        2x a   cook   -         -3      2020-01-01
           -   cook   -         0       2020-12-31
           a   -      -         -       2020-01-01
    """
    expected = """
        0  cook  -  2020  3  1  -2.0
        0  -     -  2020  1  1  -
        1  cook  -  -     3  1  -2.0
        1  -     -  -     1  1  -
        2  cook  -  2020  3  1  -2.0
        2  -     -  2020  1  1  -
        3  cook  -  -     3  1  -2.0
        3  -     -  -     1  1  -
        4  -     -  2020  4  1  -2.0
        5  -     -  -     4  1  -2.0
        6  -     -  2020  4  1  -2.0
        7  -     -  -     4  1  -2.0
    """
    check("salary_cube", jobs=jobs, expected=expected)


def test_best_salary_years_merge_tied_jobs_and_require_at_least_one_day_worked(check):
    jobs = """
           id  salary  fromDate    toDate
        2x a   9       2019-12-31  2020-01-01
           a   9       2020-01-01  2020-02-01
           a   9       2023-01-01  2099-12-31
           a   8       2021-01-01  -
           b   9       -           -
           b   8       2021-01-01  -
           c   -       2021-01-01  -
           -   -1      2022-01-01  2022-01-01
           -   -2      2010-01-01  -
    """
    check(
        "best_salary_years",
        jobs=jobs,
        expected="a 2019 9 \n a 2020 9 \n a 2023 9 \n - 2022 -1",
    )


def test_real_salary_uses_latest_valid_price_index_as_of_start_date(check):
    price_index = parse_rows(
        "2000-01-01 50.0 \n 2010-01-01 - \n 2020-01-01 100.0 \n 2021-01-01 0.0"
    )
    price_index.append((date(2022, 1, 1), float("nan")))
    jobs = """
           id  title  salary  fromDate
        2x a   old    60      2019-12-31
           a   new    110     2020-01-01
           a   early  999     1999-12-31
           b   first  10      2000-01-01
           c   late   10      2023-01-01
           d   none   10      -
           -   none   10      2020-01-01
    """
    expected = """
        a  120.0  old    60  2019-12-31
        b  20.0   first  10  2000-01-01
        c  10.0   late   10  2023-01-01
    """
    check("best_real_salary", jobs=jobs, price_index=price_index, expected=expected)


def test_salary_bands_interpolate_between_positive_salaries(check):
    jobs = "title salary \n 2x a 10 \n a 20 \n a 60 \n a 0 \n a - \n b 7 \n c -1 \n - 5"
    expected = "a 4 10 10.0 10.0 15.0 30.0 48.0 60 \n b 1 7 7.0 7.0 7.0 7.0 7.0 7"
    check("salary_bands_by_title", jobs=jobs, expected=expected)


def test_pay_percentile_compares_only_current_jobs_and_ranks_ties_equally(check):
    jobs = """
           id  title  salary  fromDate    toDate
        2x a   cook   10      2020-01-01  -
           a   cook   99      2020-01-01  2021-01-01
           b   cook   10      -           -
           -   cook   30      2020-01-01  -
           -   cook   20      2020-01-01  -
           c   cook   5       2019-01-01  -
           c   cook   5       2020-01-01  2021-01-01
           d   cook   0       2020-01-01  -
           e   cook   7       2020-01-01  -
           e   chef   7       2020-01-01  -
    """
    expected = "a cook 10 3 2/3 \n b cook 10 3 2/3 \n - cook 30 3 1.0 \n e chef 7 1 1.0"
    check("current_pay_percentile", jobs=jobs, expected=expected)


def test_quintiles_count_strictly_lower_pay_on_both_dates(check):
    jobs = """
           id  salary  fromDate    toDate
        2x a   10      2014-06-30  2019-06-30
           b   10      2010-01-01  -
           b   50      2019-06-30  -
           c   20      2010-01-01  -
           d   1       2014-07-01  -
           e   1       2010-01-01  2019-06-29
           f   0       2010-01-01  -
           -   1       2010-01-01  -
    """
    check(
        "pay_quintile_mobility",
        jobs=jobs,
        expected="1 1 1 0.5 \n 1 4 1 0.5 \n 4 2 1 1.0",
    )


def test_pay_trend_uses_calendar_years_and_weighted_moving_average(check):
    jobs = """
           title  salary  fromDate
        3x a      10      2018-12-31
           a      30      2019-01-01
           a      0       2020-01-01
           a      50      2021-01-01
           a      70      -
           -      70      2021-01-01
    """
    expected = "a 2018 3 10.0 - 10.0 \n a 2019 1 30.0 3.0 15.0 \n a 2021 1 50.0 - 40.0"
    check("title_pay_trend", jobs=jobs, expected=expected)


def test_location_premium_compares_within_title_and_year(check):
    jobs = """
           title  location  salary  fromDate
        2x a      Oslo      80      2020-01-01
           a      Graz      10      2020-12-31
           a      Graz      999     2021-01-01
           a      -         5       2020-01-01
           a      Lima      0       2020-01-01
           -      Lima      5       2020-01-01
    """
    check("location_pay_premium", jobs=jobs, expected="Oslo 2 2.0 \n Graz 2 0.5")


def test_experience_counts_full_years_since_first_job_regardless_of_salary(check):
    jobs = """
           id  salary  fromDate
           a   -       2009-12-31
        2x a   10      2010-12-30
           a   70      2010-12-31
           b   20      2000-01-01
           b   50      2000-02-01
           b   99      -
           c   5       2010-01-01
           -   5       2010-01-01
    """
    expected = "2000 0 4 2 15.0 \n 2000 1 1 1 70.0 \n 2010 0 1 1 5.0"
    check("pay_by_experience", jobs=jobs, expected=expected)


def test_top_titles_share_denominator_includes_titles_outside_top_three(check):
    jobs = """
           title  fromDate
        2x c      2020-12-31
           b      2020-01-01
           a      2020-01-01
           Z      2020-01-01
        3x -      2020-01-01
           a      2021-01-01
           a      -
    """
    expected = "2020 1 c 2 0.4 \n 2020 2 Z 1 0.2 \n 2020 3 a 1 0.2 \n 2021 1 a 1 1.0"
    check("top_titles_per_year", jobs=jobs, expected=expected)


def test_days_worked_are_clipped_to_the_year(check):
    jobs = """
           title  fromDate    toDate
        2x c      2010-01-01  -
           a      2018-01-01  2019-01-01
           B      2019-12-31  2020-05-01
           a      2018-01-01  2018-12-31
           a      2019-06-02  2019-06-01
           a      2020-01-01  -
           a      -           2019-06-01
           -      2019-01-01  -
    """
    check(
        "popular_titles_by_days_worked",
        jobs=jobs,
        expected="1 c 2 730 \n 2 B 1 1 \n 3 a 1 1",
    )


def test_specialties_require_ten_jobs_and_rank_by_concentration(check):
    jobs = """
            location  title
        10x Oslo      d
        10x Oslo      c
        20x Oslo      b
        10x Oslo      a
        9x  Graz      a
        41x Graz      b
        5x  -         a
        5x  Graz      -
    """
    expected = (
        "Oslo 1 c 10 2.0 \n Oslo 2 d 10 2.0 \n Oslo 3 a 10 20/19 \n Graz 1 b 41 82/61"
    )
    check("location_specialties", jobs=jobs, expected=expected)


def test_rollup_counts_job_once_per_occupation_across_multiple_paths(check):
    occupations = parse_rows(
        "1 - root \n 2 1 left \n 3 1 right \n 4 5 loop \n 5 4 loop \n 6 99 idle"
    )
    labels = parse_rows(
        "2x cook 2 \n cook 3 \n cook - \n cook 77 \n pilot 4 \n - 6 \n Cook 6"
    )
    jobs = "id title salary \n 2x a cook 30 \n - cook 0 \n b pilot - \n c - 9"
    expected = """
        1  root   3  1  20.0
        2  left   3  1  20.0
        3  right  3  1  20.0
        4  loop   1  1  -
        5  loop   1  1  -
        6  idle   0  0  -
    """
    check(
        "occupation_pay_rollup",
        jobs=jobs,
        occupations=occupations,
        title_labels=labels,
        expected=expected,
    )


def test_moves_are_ordered_by_start_then_end_date_and_ignore_duplicates(check):
    jobs = """
           id  title  salary  fromDate    toDate
        2x a   w      10      2020-01-01  2020-01-31
           a   y      0       2020-02-01  -
           a   -      15      2020-02-01  2020-02-03
           a   z      20      2021-01-01  -
           a   v      20      -           -
           b   w      10      2020-01-01  -
           -   w      10      2020-01-01  -
           -   x      10      2021-01-01  -
    """
    expected = """
        a  1  w  -  2020-02-01  1.5  0
        a  2  -  y  2020-02-01  -    -3
        a  3  y  z  2021-01-01  -    -
    """
    check("job_moves", jobs=jobs, expected=expected)


def test_pay_change_requires_salary_title_and_location_on_both_jobs(check):
    jobs = """
           id  title  location  salary  fromDate
        2x a   x      Oslo      10      2019-01-01
           a   y      Oslo      20      2020-01-01
           a   z      Oslo      20      2020-12-31
           a   z      Graz      5       2021-01-01
           a   z      -         9       2021-02-01
           b   x      Oslo      0       2019-01-01
           b   y      Oslo      20      2020-01-01
    """
    expected = "2020 true false 2 1.5 0.5 \n 2021 false true 1 0.25 0.0"
    check("pay_change_by_move", jobs=jobs, expected=expected)


def test_transitions_skip_null_titles_and_include_self_transitions(check):
    jobs = """
           id  title  fromDate
        2x a   x      2018-01-01
           a   -      2018-06-01
           a   x      2019-01-01
           a   y      2020-01-01
           a   x      2020-01-01
           a   z      -
           b   x      2018-01-01
           b   y      2019-01-01
           -   x      2018-01-01
           -   z      2019-01-01
    """
    check("title_transitions", jobs=jobs, expected="x x 2 1 0.5 \n x y 2 2 0.5")


def test_location_flows_are_attributed_to_arrival_year(check):
    jobs = """
           id  location  fromDate
           a   Oslo      2010-01-01
           a   Oslo      2015-01-01
           a   -         2016-01-01
        2x a   Lima      2020-01-01
           a   Graz      2020-01-01
           a   Oslo      -
           -   Oslo      2010-01-01
           -   Graz      2011-01-01
    """
    expected = "Oslo 2020 0 1 -1 \n Graz 2020 1 1 0 \n Lima 2020 1 0 1"
    check("location_flows", jobs=jobs, expected=expected)


def test_career_steps_start_at_alphabetically_first_modal_title_and_follow_directed_edges(
    check,
):
    jobs = """
           id  title   fromDate
           a   before  2017-01-01
        3x a   origin  2018-01-01
           a   next    2019-01-01
           b   next    2018-01-01
           b   -       2019-01-01
           b   far     2020-01-01
        3x c   rival   -
        4x c   -       -
    """
    expected = "origin 0 - \n next 1 origin \n far 2 next"
    check("career_steps_from_title", jobs=jobs, expected=expected)


def test_audit_counts_violations_independently_per_rule(check):
    jobs = """
           id  firstName  lastName  title  location  salary  fromDate    toDate
        3x a   Kim        Vale      cook   Oslo      1       2020-01-01  -
           a   Kim        -         cook   Oslo      0       2023-12-31  2023-12-31
           a   -          -         cook   -         -1      -           -
           b   Kim        Vale      cook   Oslo      1       2024-01-01  2023-01-01
        2x -   Kim        Vale      -      Oslo      -       2010-01-01  -
    """
    expected = """
        null_id             2  2/8
        null_name           2  2/8
        null_title          2  2/8
        null_location       1  1/8
        null_salary         2  2/8
        null_start          1  1/8
        nonpositive_salary  2  2/8
        ends_before_start   1  1/8
        future_date         1  1/8
        older_job_open      3  3/8
        repeated_row        3  3/8
    """
    check("job_quality_audit", jobs=jobs, expected=expected)


def test_outliers_must_exceed_five_deviations_in_titles_with_at_least_ten_salaries(
    check,
):
    jobs = """
            id  title  salary
        2x  a   cook   -1
        3x  b   cook   98
        4x  c   cook   102
            d   cook   110
            e   cook   -
        10x f   flat   5
            g   flat   999
        4x  h   few    1
        4x  i   few    2
            j   few    999
    """
    check("salary_outliers", jobs=jobs, expected="2x a cook -1 - 100.0 2.0")


def test_panel_counts_overlapping_days_once_and_includes_years_without_employment(
    check,
):
    jobs = """
           id  title  location  salary  fromDate    toDate
        2x a   cook   Oslo      3660    2020-12-22  2020-12-31
           a   chef   -         366     2020-12-27  2021-01-02
           a   -      Graz      0       2021-01-02  2021-01-03
           a   pilot  Lima      -       2023-12-31  2030-01-01
           a   none   Lima      5       2019-02-01  2019-01-01
           -   cook   Oslo      5       2020-01-01  -
    """
    expected = """
        a  2020  2  10  0   105.0    cook   Oslo
        a  2021  2  3   10  732/365  -      Graz
        a  2022  0  0   13  0.0      -      -
        a  2023  1  1   13  -        pilot  Lima
    """
    check("person_year_panel", jobs=jobs, expected=expected)

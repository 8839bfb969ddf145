"""Tests that approximate counts and percentiles stay within their error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

from pyspark.sql.functions import col, date_add, lit, when

from tests.support import (
    assert_rows_equal,
    read_non_null_jobs,
    collect_rows,
    read_table_rows,
)
from worktrail.pay.queries import approx_salary_quantiles
from worktrail.titles import estimates
from worktrail.titles.queries import approx_frequent_jobs, approx_people_per_title


def test_quantiles_are_observed_salaries_within_rank_tolerance(spark, any_folder):
    groups = defaultdict(list)
    for *key, salary in read_table_rows(
        any_folder, "job_entries", "location", "year(fromDate)", "salary"
    ):
        if salary is not None:
            groups[tuple(key)].append(salary)
    rows = collect_rows(approx_salary_quantiles(spark, any_folder))
    assert Counter(row[:3] for row in rows) == Counter(
        (*k, len(v)) for k, v in groups.items()
    )
    for location, year, n, *quantiles in rows:
        salaries = sorted(groups[location, year])
        tolerance = 0.005 * n + 1
        assert quantiles == sorted(quantiles)
        for probability, value in zip((0.1, 0.5, 0.9, 0.99), quantiles):
            min_rank = bisect_left(salaries, value) + 1
            max_rank = bisect_right(salaries, value)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= probability * n <= max_rank + tolerance
            )


def test_frequent_jobs_match_exact_counts_at_min_support(spark, any_folder):
    counts = Counter(read_non_null_jobs(any_folder, "title", "location"))
    min_count = 0.002 * counts.total()
    expected = [(*pair, n) for pair, n in counts.items() if n >= min_count]
    assert_rows_equal(approx_frequent_jobs(spark, any_folder), expected)


def test_frequent_job_is_not_evicted_by_long_tail(spark):
    title = when(col("id") < 101, "cook").otherwise(col("id").cast("string"))
    jobs_df = spark.range(50_000).select(
        title.alias("title"), lit("Oslo").alias("location")
    )
    assert_rows_equal(estimates.find_frequent_jobs(jobs_df), [("cook", "Oslo", 101)])


def test_approx_people_per_title_is_close_to_exact_distinct_count(spark, any_folder):
    people_by_title_year = defaultdict(list)
    for person, title, start in read_non_null_jobs(
        any_folder, "id", "title", "fromDate"
    ):
        people_by_title_year[title, start.year].append(person)
        people_by_title_year[title, None].append(person)
    rows = collect_rows(approx_people_per_title(spark, any_folder))
    assert Counter(row[:3] for row in rows) == Counter(
        (*k, len(v)) for k, v in people_by_title_year.items()
    )
    for title, year, _, estimate in rows:
        n_people = len(set(people_by_title_year[title, year]))
        assert estimate >= 1 and abs(estimate - n_people) <= max(2, 0.05 * n_people)


def test_sketches_have_bounded_size_and_ignore_duplicates(spark):
    jobs_df = spark.range(120_000).select(
        (col("id") % 80_000).cast("string").alias("id"),
        lit("cook").alias("title"),
        date_add(lit("2018-12-31"), (col("id") >= 60_000).cast("int")).alias(
            "fromDate"
        ),
    )
    sketches_df = estimates.people_sketches(jobs_df)
    assert all(
        len(sketch) < 17_000 for (sketch,) in collect_rows(sketches_df, "people")
    )
    approx_counts = dict(
        collect_rows(
            estimates.estimate_people_per_title(sketches_df), "year", "approx_people"
        )
    )
    for year, n_people in {2018: 60_000, 2019: 60_000, None: 80_000}.items():
        assert abs(approx_counts[year] - n_people) <= 0.05 * n_people
    union_sketches_df = estimates.people_sketches(jobs_df.union(jobs_df).repartition(3))
    assert_rows_equal(
        estimates.estimate_people_per_title(union_sketches_df),
        approx_counts.items(),
        "year",
        "approx_people",
    )

"""Tests for physical plan properties that results on small inputs would not reveal."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from tests.support import (
    data_folder,
    job,
    get_query_plan,
    record,
    collect_rows,
    write_lines,
)
from worktrail import catalog
from worktrail.operators.sequences import Sequences, rows_before
from worktrail.operators.skew import SkewedGroups
from worktrail.pay.earners import best_paid_jobs
from worktrail.profiles.records import flatten_jobs
from worktrail.sources.json_lines import read_profiles

QUERIES = catalog.queries()


def explain_query(spark, name: str) -> str:
    return get_query_plan(QUERIES[name](spark, data_folder("sf0.001")))


def count_nodes(text: str, node_name: str) -> int:
    return len(re.findall(rf"^\(\d+\) {node_name}\b", text, re.MULTILINE))


@pytest.mark.parametrize(
    ("name", "n_shuffles"),
    [
        ("flatten_jobs", 0),
        ("top_earners", 0),
        ("top_paying_titles", 1),
        ("mean_salary_by_person", 1),
        ("latest_jobs", 1),
        ("best_paid_jobs", 1),
        ("best_salary_years", 1),
        ("employment_spells", 1),
        ("concurrent_jobs", 1),
        ("job_moves", 1),
        ("repeated_profile_ids", 1),
        ("salary_cube", 2),
        ("job_quality_audit", 2),
    ],
)
def test_plan_has_one_scan_and_expected_shuffle_count(spark, name, n_shuffles):
    plan = explain_query(spark, name)
    assert count_nodes(plan, "Scan parquet") == 1
    assert count_nodes(plan, "Exchange") == n_shuffles


@pytest.mark.parametrize(
    "name",
    ["current_jobs", "current_jobs_as_of", "best_paid_jobs", "top_current_earner"],
)
def test_window_group_limit_is_applied_before_shuffle(spark, name):
    assert re.search(r"row_number\(\), 1, Partial", explain_query(spark, name))


def test_scan_uses_predicate_pushdown_and_column_pruning(spark):
    plan = explain_query(spark, "popular_titles_year")
    assert (
        "GreaterThanOrEqual(fromDate,2019-01-01), LessThan(fromDate,2020-01-01)" in plan
    )
    assert "ReadSchema: struct<title:string,fromDate:date>" in plan


def test_year_filter_prunes_partitions(spark):
    assert re.search(
        r"PartitionFilters: .*>= 2015.*<= 2019",
        explain_query(spark, "read_best_paid_years"),
    )


def test_valid_lines_are_parsed_once(spark, tmp_path):
    records = read_profiles(
        spark, write_lines(tmp_path / "a.json", record("a", job("cook")))
    )
    plan = get_query_plan(best_paid_jobs(flatten_jobs(records)))
    # The second from_json call only checks the syntax of lines where the first found an error.
    assert plan.count('concat({"seal') == 1 and plan.count("from_json") == 2


@pytest.fixture
def unaided(spark):
    """Return a session with automatic broadcast joins and AQE disabled to simulate large inputs."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    return session


def _joined(rows, groups):
    return groups.lookup(rows, rows.select("key").distinct())


def _with_group_totals(rows, groups):
    return groups.with_totals(rows, total=F.sum("id")).where("total >= 0")


def _with_row_numbers(rows, groups):
    return (
        Sequences.of(rows, groups, ["id"])
        .annotate(n=rows_before())
        .rows()
        .where("n >= 0")
    )


@pytest.mark.parametrize("operator", [_joined, _with_group_totals, _with_row_numbers])
def test_hot_key_is_spread_across_partitions(unaided, operator):
    id_col = col("id")
    df = unaided.range(400_000, numPartitions=32).withColumn(
        "key", id_col * (id_col % 2)
    )
    result = operator(df, SkewedGroups.probe(df, "key"))
    partition_sizes = [
        n for _, n in collect_rows(result.groupBy(spark_partition_id()).count())
    ]
    assert sum(partition_sizes) == 400_000 and max(partition_sizes) < 0.25 * sum(
        partition_sizes
    )


def test_frequent_jobs_and_their_total_are_counted_in_one_pass(spark):
    result = QUERIES["approx_frequent_jobs"](spark, data_folder("sf0.001"))
    assert result.collect() and "ReusedExchange" in get_query_plan(result)


def test_chained_skew_operators_do_not_add_scans(spark, awkward_folder, heavy_groups):
    plan = get_query_plan(QUERIES["job_quality_audit"](spark, awkward_folder))
    # One scan each for regular keys, hot keys and the hot-key totals.
    assert count_nodes(plan, "Scan parquet") == 3

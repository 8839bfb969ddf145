"""Tests that each CLI command runs its job with the given input and output paths."""

import pytest

from tests.support import (
    assert_rows_equal,
    job,
    profile,
    record,
    update,
    write_lines,
    write_parquet,
)
from worktrail import catalog
from worktrail.cli import main
from worktrail.schemas import FLAT_JOB, RECORD, UPDATE
from worktrail.sources.json_lines import read_profiles
from worktrail.sources.stored import read_table

COOK = job("cook", 300, "2019-01-01", location="Oslo")


@pytest.fixture
def paths(spark, tmp_path):
    """Write a minimal input of each type and return the input paths plus an unused output path."""
    updates = [update(1, "b", 0, profile(COOK))]
    return {
        "json": write_lines(
            tmp_path / "json" / "a.json", record("a", COOK)
        ).removesuffix("a.json"),
        "jobs": write_parquet(
            tmp_path / "job_entries.parquet", [{"id": "a", **COOK}], FLAT_JOB
        ),
        "profiles": write_parquet(
            tmp_path / "profiles.parquet", [record("a", COOK)], RECORD
        ),
        "updates": write_parquet(
            tmp_path / "updates" / "1", updates, UPDATE
        ).removesuffix("1"),
        "folder": str(tmp_path),
        "out": str(tmp_path / "out"),
    }


def call(command: str, paths: dict) -> None:
    main([arg.format(**paths) for arg in command.split()])


def test_report_prints_and_writes_output_without_overwriting(spark, paths, capsys):
    command = "report --input_path {json} --output_path {out}"
    call(command, paths)
    assert "popular_2019" in capsys.readouterr().out
    assert_rows_equal(spark.read.parquet(paths["out"]), [("a", 2019)], "id", "year")
    with pytest.raises(FileExistsError):
        call(command, paths)


@pytest.mark.parametrize("command", ["best-paid", "validate", "stream-flat-jobs"])
def test_command_reads_json_and_writes_parquet(spark, paths, command):
    call(command + " --input-path {json} --output-path {out}", paths)
    assert_rows_equal(spark.read.parquet(paths["out"]), [("a",)], "id")


@pytest.mark.parametrize(
    ("command", "table", "ids"),
    [
        ("load --input-path {json}", "jobs", "a"),
        ("merge --input-path {updates} --profiles-path {profiles}", "profiles", "ab"),
        (
            "refresh --input-path {updates} --profiles-path {profiles}",
            "best_paid",
            "ab",
        ),
        ("stream-current-jobs --input-path {updates} --files-per-batch 1", "", "b"),
        (
            "stream-working-by-location --input-path {updates} --profiles-path {profiles}",
            "people",
            "ab",
        ),
    ],
)
def test_command_writes_expected_ids_to_table(spark, paths, command, table, ids):
    call(command + " --output-path {out}", paths)
    assert_rows_equal(read_table(spark, f"{paths['out']}/{table}"), zip(ids), "id")


def test_export_can_be_read_as_profiles(spark, paths):
    call("export --input-path {jobs} --output-path {out}", paths)
    assert_rows_equal(read_profiles(spark, paths["out"]), [("a",)], "id")


@pytest.mark.parametrize(
    ("training", "scoring", "column"),
    [
        ("salary_model", "score-salaries", "predicted_salary"),
        ("early_exit_model", "score-exits", "exit_probability"),
    ],
)
def test_scoring_command_loads_saved_model(spark, paths, training, scoring, column):
    call(
        f"query {training}" + " --input-path {folder} --store-path {folder}/run", paths
    )
    options = " --model-path {folder}/run/model --input-path {jobs} --output-path {out}"
    call(scoring + options, paths)
    assert spark.read.parquet(paths["out"]).first()[column] > 0


@pytest.mark.parametrize(
    ("storing", "searching", "n_found"),
    [
        ("title_embeddings", "related-titles --title cook", 0),
        ("search_profiles", "search cook", 1),
    ],
)
def test_search_command_reads_saved_artifacts(
    spark, paths, storing, searching, n_found
):
    call(
        f"query {storing} --input-path {{folder}} --store-path {{folder}}/store", paths
    )
    call(searching + " --input-path {folder}/store --output-path {out}", paths)
    assert spark.read.parquet(paths["out"]).count() == n_found


def test_query_writes_result_to_output_path(spark, paths):
    call("query mean_salary --input-path {folder} --output-path {out}", paths)
    assert_rows_equal(spark.read.parquet(paths["out"]), [(300.0,)])


def test_help_lists_every_query(capsys):
    with pytest.raises(SystemExit, match="0"):
        main(["query", "--help"])
    assert catalog.queries().keys() <= set(capsys.readouterr().out.split())


def test_report_requires_output_path(capsys):
    with pytest.raises(SystemExit, match="2"):
        main(["report", "--input-path", "somewhere"])
    assert "--output-path" in capsys.readouterr().err

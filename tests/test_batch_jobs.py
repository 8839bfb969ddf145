"""Test that batch jobs write the expected output and can be rerun after a failure."""

import json
from dataclasses import replace
from datetime import date

import pytest

from tests.support import (
    assert_rows_equal,
    counting_rows,
    get_file_mtimes,
    make_df,
    job,
    make_jobs_df,
    to_json_line,
    generate_records_df,
    profile,
    record,
    make_records_df,
    collect_rows,
    stopped_at_publication,
    update,
    make_updates_df,
    write_lines,
)
from worktrail.plans import export, report
from worktrail.plans.loading import JobsWarehouse
from worktrail.plans.maintenance import BestPaidStore, ProfileStore
from worktrail.plans.validation import validate_lines
from worktrail.profiles.records import flatten_jobs
from worktrail.schemas import DELIVERED_LINE, PROFILE
from worktrail.sources.json_lines import read_profiles
from worktrail.sources.scratch import get_scratch_dir
from worktrail.sources.tables import job_entries

COOK = job("cook", 300, "2015-01-01", "2018-12-31")
CHEF_JOB = job("chef", 500, "2019-01-01")
PILOT_JOB = job("pilot", 1000, "2012-05-01", "2020-01-01")


def test_report_computes_all_metrics_and_writes_output(spark, tmp_path, capsys):
    people = [
        record("a", COOK, CHEF_JOB, last="Berg"),
        record("b", PILOT_JOB, last="Wu"),
        record("c"),
    ]
    # The last line is deliberately malformed synthetic data.
    path = write_lines(tmp_path / "in.json", *people, "", '{"id": "d", "prof')
    scratch_mtimes = get_file_mtimes(get_scratch_dir(spark))
    result = report.run_report(spark, path, str(tmp_path / "out"))
    assert get_file_mtimes(get_scratch_dir(spark)) == scratch_mtimes
    means = [("pilot", 1000.0), ("chef", 500.0), ("cook", 300.0)]
    assert_rows_equal(
        result.answers,
        [
            ("records", 1, None, 4.0),
            ("mean_salary", 1, None, 600.0),
            ("working", 1, None, 1.0),
            ("written", 1, None, 2.0),
            ("top_earner", 1, "a", 500.0),
            ("popular_2019", 1, "chef", 1.0),
            *(("top_title", rank, *mean) for rank, mean in enumerate(means, 1)),
            *(
                ("bottom_title", rank, *mean)
                for rank, mean in enumerate(means[::-1], 1)
            ),
        ],
    )
    assert collect_rows(result.mean_salary_by_person, "id", "avg_salary") == [
        ("b", 1000),
        ("a", 400),
    ]
    assert collect_rows(result.latest_jobs, "id", "title") == [
        ("b", "pilot"),
        ("a", "chef"),
    ]
    stored = spark.read.parquet(str(tmp_path / "out"))
    assert_rows_equal(
        stored, [("a", 500, 2019), ("b", 1000, 2012)], "id", "salary", "year"
    )
    result.show()
    stdout = capsys.readouterr().out
    assert "jobHistory: array" in stdout and "\n |-- salary: long" in stdout
    assert "|records|1|NULL|4|" in stdout.replace(" ", "")

    scaled_answers = result.answers.withColumn(
        "value", result.answers.value * 6_250_000
    )
    replace(result, answers=scaled_answers).show()
    stdout = capsys.readouterr().out.replace(" ", "")
    assert "|records|1|NULL|25000000|" in stdout and "|3750000000.00|" in stdout


def test_failed_report_cleans_up_scratch_tables(spark, tmp_path):
    (tmp_path / "file").touch()
    scratch_mtimes = get_file_mtimes(get_scratch_dir(spark))
    with pytest.raises(Exception, match="Mkdirs failed|not a directory"):
        report.report_on(
            make_records_df(spark, record("a", CHEF_JOB)),
            str(tmp_path / "file" / "out"),
        )
    assert get_file_mtimes(get_scratch_dir(spark)) == scratch_mtimes


def test_report_fails_fast_if_output_exists(spark, tmp_path):
    failing_df = make_records_df(spark, record("a")).where(
        "assert_true(id IS NULL) IS NULL"
    )
    with pytest.raises(FileExistsError):
        report.report_on(failing_df, str(tmp_path))


def test_non_blank_lines_are_accepted_or_quarantined(spark, tmp_path):
    # The last two lines are deliberately invalid synthetic data.
    texts = [
        to_json_line(record("a", CHEF_JOB)),
        " ",
        "{",
        to_json_line(record("b", {"salary": "lots"})),
    ]
    lines = make_df(
        spark, [(n, "a.json", text) for n, text in enumerate(texts)], DELIVERED_LINE
    )
    result = validate_lines(lines, str(tmp_path / "out"))
    assert result.accepted.schema["profile"].dataType == PROFILE
    accepted = flatten_jobs(result.accepted)
    assert_rows_equal(
        accepted, [(0, "a", date(2019, 1, 1))], "line_id", "id", "fromDate"
    )
    rejected = [
        (2, "a.json", texts[2], "malformed"),
        (3, "a.json", texts[3], "bad_salary"),
    ]
    assert_rows_equal(result.quarantined, rejected)


def test_export_writes_one_line_per_person_with_latest_job_first(spark, tmp_path):
    jobs = make_jobs_df(
        spark, *({"id": "a", **entry} for entry in (job("clerk"), COOK, CHEF_JOB))
    )
    export.export_profiles(jobs, str(tmp_path / "out"))
    text = "".join(file.read_text() for file in get_file_mtimes(tmp_path, "*.json"))
    history = [
        {"title": "chef", "salary": 500, "fromDate": "2019-01-01"},
        {
            "title": "cook",
            "salary": 300,
            "fromDate": "2015-01-01",
            "toDate": "2018-12-31",
        },
        {"title": "clerk"},
    ]
    assert json.loads(text) == {"id": "a", "profile": {"jobHistory": history}}


def test_export_writes_very_long_history_as_one_record_with_fixed_schema(
    spark, tmp_path
):
    history = spark.range(100_001).selectExpr(
        "'a' AS id",
        "id AS salary",
        "date_from_unix_date(int(id * 7919 % 9000)) AS fromDate",
    )
    export.export_profiles(
        make_jobs_df(spark).unionByName(history, True), str(tmp_path / "out")
    )
    exported = json.loads(
        "".join(file.read_text() for file in get_file_mtimes(tmp_path, "*.json"))
    )
    assert list(exported) == ["id", "profile"]
    jobs = exported["profile"]["jobHistory"]
    assert sorted(entry["salary"] for entry in jobs) == list(range(100_001))
    assert jobs == sorted(jobs, key=lambda entry: entry["fromDate"], reverse=True)


def test_export_preserves_all_jobs_for_skewed_histories(
    spark, tmp_path, awkward_folder, heavy_groups
):
    jobs = job_entries(spark, awkward_folder)
    path = str(tmp_path / "out")
    export.export_profiles(jobs, path)
    records = read_profiles(spark, path)
    assert_rows_equal(flatten_jobs(records), collect_rows(jobs))
    person_columns = ("id", "firstName", "lastName")
    job_counts = collect_rows(jobs.groupBy(*person_columns).count())
    expected = [(*key, i + 1) for *key, n_jobs in job_counts for i in range(n_jobs)]
    assert_rows_equal(
        export.read_exported_jobs(spark, path), expected, *person_columns, "job_no"
    )


@pytest.mark.parametrize(("publication", "after"), [(1, False), (1, True), (2, True)])
def test_interrupted_load_ingests_each_file_exactly_once(
    spark, tmp_path, publication, after
):
    input_dir = tmp_path / "inbox"
    warehouse = JobsWarehouse(spark, str(tmp_path / "warehouse"))
    write_lines(
        input_dir / "1.json", record("a", COOK, CHEF_JOB), record("a", COOK, CHEF_JOB)
    )
    warehouse.load_new_files(str(input_dir))
    write_lines(input_dir / "2.json", record("b", PILOT_JOB), "")
    with stopped_at_publication(publication, after=after):
        warehouse.load_new_files(str(input_dir))
    write_lines(input_dir / "0.json", record("c"))
    warehouse.load_new_files(str(input_dir))
    expected = [("0.json", 1, 0, None), ("1.json", 2, 4, 1600), ("2.json", 1, 1, 1000)]
    assert_rows_equal(warehouse.summary(), expected)

    mtimes_before = get_file_mtimes(tmp_path)
    warehouse.load_new_files(str(input_dir))
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_merge_keeps_latest_update_regardless_of_arrival_order(spark, tmp_path):
    store = ProfileStore(spark, str(tmp_path))
    store.create(
        make_records_df(
            spark, *(record(person_id, COOK) for person_id in [*"aabcc", None])
        )
    )
    first_batch = make_updates_df(
        spark,
        update(1, "a", 50, profile(CHEF_JOB)),
        update(2, "b", 50, deleted=True),
        *[update(3, None, 50, profile(CHEF_JOB))] * 2,
    )
    late_updates = [
        update(n, person_id, 10, profile(PILOT_JOB), delay=900)
        for n, person_id in enumerate("abd", 4)
    ]
    with stopped_at_publication(2):
        store.merge(first_batch)
    store.merge(first_batch)
    store.merge(make_updates_df(spark, *late_updates))
    expected = [
        ("a", "chef"),
        ("c", "cook"),
        ("c", "cook"),
        ("d", "pilot"),
        (None, "cook"),
    ]
    assert_rows_equal(flatten_jobs(store.read()), expected, "id", "title")
    assert_rows_equal(store.quarantine.read(), [(3,)], "update_id")

    mtimes_before = get_file_mtimes(tmp_path)
    store.merge(first_batch)
    assert get_file_mtimes(tmp_path) == mtimes_before
    with pytest.raises(FileExistsError):
        store.create(make_records_df(spark))


@pytest.mark.parametrize("publication", [1, 2])
def test_refresh_rewrites_only_changed_year_partitions(spark, tmp_path, publication):
    store = BestPaidStore(spark, str(tmp_path))
    people = [
        record("a", COOK, CHEF_JOB),
        record("b", PILOT_JOB),
        record("c", job("clerk", 1)),
    ]
    store.create(make_records_df(spark, *people))
    files_2012 = {file for file in store.read().inputFiles() if "year=2012" in file}
    updates = make_updates_df(
        spark,
        update(1, "a", 50, profile(COOK)),
        update(2, "b", 50, profile(PILOT_JOB, CHEF_JOB)),
        update(3, "c", 50, deleted=True),
    )
    with stopped_at_publication(publication):
        store.refresh(updates)
    store.refresh(updates)
    store.refresh(
        make_updates_df(spark, update(4, "c", 10, profile(CHEF_JOB), delay=900))
    )
    assert_rows_equal(
        store.read(), [("a", 300, 2015), ("b", 1000, 2012)], "id", "salary", "year"
    )
    files = set(store.read().inputFiles())
    assert (
        len(files_2012) == 1
        and {file for file in files if "year=2012" in file} == files_2012
    )
    assert store.read().where("year = 2019").isEmpty()


@pytest.mark.parametrize(
    ("kind", "apply"),
    [(ProfileStore, ProfileStore.merge), (BestPaidStore, BestPaidStore.refresh)],
)
def test_single_id_upsert_avoids_full_table_scan_and_rewrite(
    spark, tmp_path, kind, apply
):
    store = kind(spark, str(tmp_path))
    people = generate_records_df(spark, 200_000, COOK)
    store.create(people)
    apply(store, people)
    with counting_rows(spark) as row_counts:
        apply(store, make_updates_df(spark, update(-1, "77777", 50, profile(CHEF_JOB))))
    assert 0 < row_counts["read"] < 20_000 and 0 < row_counts["written"] <= 4
    assert store.read().where("to_json(struct(*)) LIKE '%chef%'").count() == 1

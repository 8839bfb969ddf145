"""Tests for JSON Lines reads, year-partitioned writes, stored table updates and scratch storage."""

from pathlib import Path
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from tests.support import (
    simulate_new_process,
    assert_rows_equal,
    parse_date,
    get_file_mtimes,
    make_df,
    job,
    to_json_line,
    record,
    stopped_at_publication,
    write_lines,
)
from worktrail.profiles.records import flatten_jobs
from worktrail.quality.lines import schema_drift, with_status
from worktrail.schemas import RECORD
from worktrail.sources import json_lines, scratch
from worktrail.sources.by_year import read_by_year, write_by_year
from worktrail.sources.stored import (
    AppendTable,
    KeyedTable,
    SortedTable,
    TotalsTable,
    read_table,
)

ENTRY_SCHEMA = "key string, amount long"
DATED_SCHEMA = "key string, year int"


def test_read_profiles_accepts_file_or_directory(spark, tmp_path):
    file_path = write_lines(
        tmp_path / "a.json", record("1"), "", " \t", to_json_line(record("1")) + "\r"
    )
    write_lines(tmp_path / "later" / "b.json", record("2", last='Zoë "\U00020bb7"\n'))
    assert_rows_equal(
        json_lines.read_profiles(spark, file_path), [("1",), ("1",)], "id"
    )
    records = json_lines.read_profiles(spark, str(tmp_path))
    assert records.schema == RECORD
    assert_rows_equal(
        records, [("Vale",), ("Vale",), ('Zoë "\U00020bb7"\n',)], "profile.lastName"
    )


def test_read_lines_includes_source_file_name(spark, tmp_path):
    names = ["a b+%41.json", "day1/a.json", "day1/b.json"]
    paths = [write_lines(tmp_path / name, name) for name in names]
    assert_rows_equal(
        json_lines.read_lines(spark, str(tmp_path)),
        zip(names, names),
        "file_name",
        "line",
    )
    assert_rows_equal(
        json_lines.read_lines(spark, paths[1]), [("a.json",)], "file_name"
    )


def test_malformed_lines_parse_to_null_fields(spark, tmp_path):
    # Synthetic test data with deliberately malformed lines.
    valid = to_json_line(record("1", job("cook")))
    malformed = [valid + valid, f"[{valid}]", valid.replace('"', "'"), "null"]
    malformed += [
        valid + ', "id": "2"',
        valid.replace("}]", "}:]"),
        valid.replace("[", "[}"),
    ]
    suffixes = [
        '],"x":[1',
        '],"complete":true} junk',
        f'],"content":[{valid}',
        f",{valid}",
        ",",
    ]
    malformed += [valid + suffix for suffix in suffixes] + [
        '{"id": 01.5}',
        '{"id": 1.}',
        '{"id": 1.5e}',
    ]
    malformed += [valid[:length] for length in range(1, len(valid))]
    path = write_lines(tmp_path / "a.json", *malformed)
    assert_rows_equal(
        json_lines.read_profiles(spark, path), [(None, None)] * len(malformed)
    )
    lines = json_lines.read_lines(spark, path)
    assert_rows_equal(with_status(lines), [("malformed",)] * len(malformed), "status")
    assert schema_drift(lines).isEmpty()


def test_numbers_in_string_fields_preserve_original_format(spark, tmp_path):
    salaries = {
        "1.50": None,
        "1e3": None,
        "12345678.5": None,
        "-2.0E-3": None,
        "-0": 0,
        "7": 7,
    }
    json_like_text = '": 1.50, \\'
    line = to_json_line(
        record(
            "1", job("#", "#", location=json_like_text), last=json_like_text * 20_000
        )
    )
    path = write_lines(
        tmp_path / "a.json", *(line.replace('"#"', literal) for literal in salaries)
    )
    jobs = flatten_jobs(json_lines.read_profiles(spark, path))
    assert_rows_equal(
        jobs,
        [(*parsed, json_like_text) for parsed in salaries.items()],
        "title",
        "salary",
        "location",
    )


def test_years_must_have_exactly_four_digits(spark, tmp_path):
    # Synthetic test data with deliberately invalid dates.
    dates = ["+12019-01-01", "-2019-01-01", "+02019-01-01", "0000-01-01", "2019-01-01 "]
    path = write_lines(
        tmp_path / "a.json", *(record("1", {"fromDate": text}) for text in dates)
    )
    jobs = flatten_jobs(json_lines.read_profiles(spark, path))
    assert_rows_equal(jobs, [("1", None)] * len(dates), "id", "fromDate")
    statuses = with_status(json_lines.read_lines(spark, path))
    assert_rows_equal(statuses, [("bad_date",)] * len(dates), "status")
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        json_lines.read_profiles(spark, path, mode="FAILFAST").collect()


def test_type_mismatches_become_null_and_other_fields_are_preserved(spark, tmp_path):
    # Synthetic test data with deliberately invalid values.
    history = [
        {
            "title": "a",
            "salary": "900",
            "fromDate": "2019-02-29",
            "toDate": "2020-02-29",
        },
        {"title": "b", "salary": 9.5, "fromDate": "2019-1-5", "toDate": "present"},
        {
            "title": 7,
            "salary": 2**63 - 1,
            "FromDate": "2019-01-05",
            "extra": {"deep": [1]},
        },
    ]
    path = write_lines(tmp_path / "a.json", record("1", *history))
    assert_rows_equal(
        flatten_jobs(json_lines.read_profiles(spark, path)),
        [
            ("a", None, None, parse_date("2020-02-29")),
            ("b", None, None, None),
            ("7", 2**63 - 1, None, None),
        ],
        *("title", "salary", "fromDate", "toDate"),
    )
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        json_lines.read_profiles(spark, path, mode="FAILFAST").collect()


@pytest.mark.parametrize(
    "rows", [[("a", 2019), ("b", 2019), ("c", None)], [("c", None)], []]
)
def test_year_partitioned_table_round_trips(spark, tmp_path, rows):
    df = make_df(spark, rows, DATED_SCHEMA)
    path = str(tmp_path / "table")
    write_by_year(df, path)
    assert_rows_equal(read_by_year(spark, path, df.schema), rows)
    files = get_file_mtimes(path, "*.parquet")
    partition_dirs = {
        f"year={year or '__HIVE_DEFAULT_PARTITION__'}" for _, year in rows
    }
    assert sorted(file.parent.name for file in files) == sorted(partition_dirs)
    assert all(
        pq.read_metadata(f).row_group(0).column(0).compression == "SNAPPY"
        for f in files
    )


def test_write_by_year_rejects_existing_empty_directory(spark, tmp_path):
    with pytest.raises(FileExistsError):
        write_by_year(make_df(spark, [("a", 2019)], DATED_SCHEMA), str(tmp_path))
    assert not list(tmp_path.iterdir())


@pytest.mark.parametrize("n_bystanders", [0, 20_000])
def test_upserts_update_and_delete_keys_across_compactions(
    spark, tmp_path, n_bystanders
):
    table = KeyedTable(spark, str(tmp_path), "key", max_changes=2)
    expected = {"a": 1, "b": 1, None: 1, **{f"n{i}": 9 for i in range(n_bystanders)}}
    table.upsert(make_df(spark, expected.items(), ENTRY_SCHEMA))
    initial_dir = table.manifest().folders[0]
    initial_snapshot = table.read()
    for updates in ({"a": 2, "b": 0}, {None: 3, "c": 3}, {"a": 0}, {"b": 5, None: 0}):
        table.upsert(
            make_df(spark, updates.items(), ENTRY_SCHEMA), remove=col("amount") == 0
        )
        expected = {
            key: amount for key, amount in (expected | updates).items() if amount
        }
        assert_rows_equal(read_table(spark, str(tmp_path)), expected.items())
    assert len(table.manifest().folders) <= 3 <= len(table.unused_folders())
    assert (initial_dir in table.manifest().folders) == bool(n_bystanders)
    assert initial_snapshot.where("amount = 1").count() == 3


def test_interrupted_commit_preserves_previous_version(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "key")
    table.upsert(make_df(spark, [("a", 1)], ENTRY_SCHEMA))
    with stopped_at_publication(1):
        table.upsert(make_df(spark, [("a", 2)], ENTRY_SCHEMA))
    assert_rows_equal(table.read(), [("a", 1)])
    assert len(table.unused_folders()) == 1


def test_append_and_add_are_idempotent_per_batch(spark, tmp_path):
    log = AppendTable(spark, f"{tmp_path}/log")
    totals = TotalsTable(spark, f"{tmp_path}/totals")
    batch_df = make_df(spark, [("a", 2), (None, 3)], ENTRY_SCHEMA)
    for batch_id in (0, 0, 1, 1):
        log.append(batch_df, batch_id)
        totals.add(batch_df, "key", batch_id)
    assert_rows_equal(log.read(), [("a", 2), (None, 3)] * 2)
    assert_rows_equal(totals.read(), [("a", 4), (None, 6)])


def test_append_table_compaction_preserves_rows_and_bounds_directory_count(
    spark, tmp_path
):
    log = AppendTable(spark, str(tmp_path), max_folders=2)
    for batch_id in range(7):
        log.append(make_df(spark, [("a", batch_id)], ENTRY_SCHEMA), batch_id)
        assert (
            log.manifest().version == batch_id + 1 and len(log.manifest().folders) <= 2
        )
    assert_rows_equal(log.read(), zip(range(7)), "amount")


def test_upsert_does_not_rewrite_unaffected_partitions(spark, tmp_path):
    table = SortedTable(spark, str(tmp_path), "key", partition="year")
    table.upsert(make_df(spark, [("a", 2018), ("b", 2019), ("c", None)], DATED_SCHEMA))
    unaffected_files = {
        file for file in table.read().inputFiles() if "year=2018" in file
    }
    table.upsert(
        make_df(spark, [("b", 2020), ("c", None)], DATED_SCHEMA),
        remove=col("key") == "c",
    )
    assert_rows_equal(read_table(spark, str(tmp_path)), [("a", 2018), ("b", 2020)])
    assert unaffected_files and unaffected_files < set(table.read().inputFiles())


def test_lookup_supports_any_number_of_keys(spark, tmp_path):
    table = SortedTable(spark, str(tmp_path), "key")
    amounts = {
        f"{prefix}{n}": n for prefix in "aZé\uffee\U00020bb7" for n in range(400)
    }
    table.upsert(make_df(spark, dict.fromkeys(amounts, -1).items(), ENTRY_SCHEMA))
    table.upsert(make_df(spark, amounts.items(), ENTRY_SCHEMA))
    for lookup_keys in (
        [],
        list(amounts)[::7],
        list(amounts)[::2][:999],
        list(amounts)[1:],
    ):
        keys_df = make_df(
            spark, [(key,) for key in [*lookup_keys, None, "unknown"]], "key string"
        )
        assert_rows_equal(
            table.rows_for(keys_df), [(key, amounts[key]) for key in lookup_keys]
        )


def test_writer_deletes_only_its_own_expired_versions(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("worktrail.sources.stored.RETAINED_VERSIONS", 1)
    increment_df = make_df(spark, [("a", 1)], ENTRY_SCHEMA)
    with simulate_new_process():
        TotalsTable(spark, str(tmp_path)).add(increment_df, "key")
    table = TotalsTable(spark, str(tmp_path))
    earlier_run_snapshot = table.read()
    for _ in range(4):
        previous_snapshot = table.read()
        table.add(increment_df, "key")
    assert len(table.unused_folders()) == 2
    assert_rows_equal(previous_snapshot, [("a", 4)])
    table.remove_superseded(retained_versions=0)
    assert len(table.unused_folders()) == 1
    assert_rows_equal(earlier_run_snapshot.union(table.read()), [("a", 1), ("a", 5)])


def test_reading_missing_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_table(spark, str(tmp_path))


def test_relay_retains_only_latest_checkpoint(spark):
    checkpoint_dir = Path(spark.conf.get(scratch.CHECKPOINT_SETTING))
    before = set(checkpoint_dir.iterdir())
    relay = scratch.Relay()
    df = relay.advance(relay.advance(spark.range(3)).where("id > 0"))
    assert_rows_equal(df, [(1,), (2,)])
    assert (
        before < set(checkpoint_dir.iterdir())
        and len(list(checkpoint_dir.iterdir())) == len(before) + 1
    )


def test_scratch_scope_cleans_up_its_own_tables_on_failure(spark):
    outer_df = scratch.materialize(spark.range(1))
    before = get_file_mtimes(scratch.get_scratch_dir(spark))
    with pytest.raises(ZeroDivisionError), scratch.scratch_scope():
        assert scratch.materialize(outer_df).count() / 0
    assert get_file_mtimes(scratch.get_scratch_dir(spark)) == before


def test_cluster_requires_checkpoint_directory():
    session = Mock(**{"conf.get.return_value": None, "sparkContext.master": "yarn"})
    session.sparkContext.getCheckpointDir.return_value = None
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_SETTING):
        scratch.get_scratch_dir(session)

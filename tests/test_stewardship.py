"""Tests for profile consolidation, masking, compaction and erasure. All keys are dummy values."""

import hashlib
import hmac
import math
import uuid
from collections import Counter, defaultdict
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from tests.support import (
    simulate_new_process,
    assert_rows_equal,
    get_file_mtimes,
    make_df,
    job,
    get_query_plan,
    profile,
    record,
    make_records_df,
    collect_rows,
    stopped_at_publication,
    read_table_rows,
    update,
    make_updates_df,
)
from worktrail.plans import queries
from worktrail.plans.compaction import compact
from worktrail.plans.consolidation import MasterProfiles
from worktrail.plans.erasure import PeopleTables
from worktrail.plans.masking import Pseudonymiser
from worktrail.schemas import PLACEHOLDER_ID
from worktrail.sources.json_lines import read_profiles
from worktrail.sources.scratch import get_scratch_dir
from worktrail.sources.stored import YearTable

KEY = "not a real key"
COOK = job("cook", 300, "2015-01-01", location="Oslo")
CHEF_JOB = job("chef", 500, "2019-01-01", location="Oslo")
INITIAL_ROWS = [("a", 2018), *[("b", 2019)] * 25, ("c", None)]


def test_consolidation_merges_linked_ids_and_older_records_into_master_profile(
    spark, tmp_path
):
    ended_job = COOK | {"salary": 200, "toDate": date(2018, 1, 1)}
    masters = MasterProfiles(spark, str(tmp_path / "out"))
    masters.create(
        make_records_df(
            spark,
            *[record("b", COOK, None, job())] * 2,
            record("a", ended_job),
            record("b", CHEF_JOB, last=None),
            record("b", CHEF_JOB, last="Wu"),
            record("c", COOK, last="Other"),
            {"id": "d", "profile": None},
            record(None, COOK),
            record(PLACEHOLDER_ID, COOK),
        )
    )
    assert_rows_equal(
        masters.profiles(),
        [
            ("a", profile(CHEF_JOB, ended_job | {"salary": 300}, last="Wu")),
            ("c", profile(COOK, last="Other")),
            ("d", profile(first=None, last=None)),
        ],
    )
    assert_rows_equal(
        masters.mapping(), [("a", "a", 1), ("b", "a", 4), ("c", "c", 1), ("d", "d", 1)]
    )
    quarantine_df = spark.read.parquet(f"{tmp_path}/out/quarantine")
    assert_rows_equal(quarantine_df, [(None,), (PLACEHOLDER_ID,)], "id")


def expected_pseudonym(field: str, value: str | None) -> str | None:
    if value is None:
        return None
    secret = hashlib.sha256(KEY.encode()).digest()
    hex_digest = hmac.digest(secret, f"{field}:{value}".encode(), "sha256").hex()[:32]
    return str(uuid.UUID(hex_digest)) if field == "id" else hex_digest


def test_masking_changes_only_ids_names_and_rare_titles(spark, any_folder, tmp_path):
    records = read_table_rows(any_folder, "person_profiles", "id", "profile")
    ids_by_title = defaultdict(set)
    entries = [
        (person_id, entry)
        for person_id, data in records
        for entry in data and data["jobHistory"] or [None]
    ]
    for person_id, entry in entries:
        ids_by_title[entry and entry["title"]].add(person_id)
    for _, entry in entries:
        if entry and len(ids_by_title[entry["title"]] - {None}) < 5:
            entry["title"] = None
    for data in filter(None, (data for _, data in records)):
        data.update(
            {
                field: expected_pseudonym(field, data[field])
                for field in ("firstName", "lastName")
            }
        )

    result_df = queries.mask_profiles(spark, any_folder, str(tmp_path), KEY)
    assert_rows_equal(
        result_df,
        [(person_id, expected_pseudonym("id", person_id)) for person_id, _ in entries],
        "source_id",
        "id",
    )
    expected = [
        (expected_pseudonym("id", person_id), data) for person_id, data in records
    ]
    assert_rows_equal(read_profiles(spark, str(tmp_path / "masked")), expected)


def test_pseudonyms_depend_on_key_and_query_plan_does_not_leak_it(spark):
    names_df = make_df(spark, [("Kim",)], "name string")
    masked_df, other_key_df = (
        names_df.select(Pseudonymiser(spark, k).of("x", col("name")))
        for k in (KEY, "other")
    )
    assert collect_rows(masked_df) != collect_rows(other_key_df)
    assert "36363636" not in get_query_plan(masked_df) and KEY not in get_query_plan(
        masked_df
    )
    with pytest.raises(ValueError):
        Pseudonymiser(spark, "")


@pytest.fixture
def fragmented(spark, tmp_path):
    table = YearTable(spark, str(tmp_path))
    for batch_id, rows in enumerate(
        [INITIAL_ROWS, INITIAL_ROWS, INITIAL_ROWS, [("d", 2020)]]
    ):
        table.append(make_df(spark, rows, "id string, year int"), batch_id)
    return table


@pytest.mark.parametrize("after", [False, True])
def test_compaction_retry_preserves_rows_and_meets_target_file_size(
    spark, tmp_path, fragmented, after
):
    untouched_files = {
        file
        for file in get_file_mtimes(tmp_path, "*.parquet")
        if "year=2020" in str(file)
    }
    with stopped_at_publication(1, after=after):
        compact(fragmented, 10)
    assert compact(YearTable(spark, str(tmp_path)), 10) == []
    assert_rows_equal(fragmented.read(), [*INITIAL_ROWS * 3, ("d", 2020)])
    row_counts = defaultdict(list)
    for file in get_file_mtimes(tmp_path, "*.parquet"):
        row_counts[file.parent.name].append(pq.read_metadata(file).num_rows)
    assert sorted(map(sum, row_counts.values())) == [1, 3, 3, 75] and all(
        map(Path.exists, untouched_files)
    )
    assert all(
        max(counts) <= 10 and len(counts) <= math.ceil(sum(counts) / 5)
        for counts in row_counts.values()
    )

    mtimes_before = get_file_mtimes(tmp_path)
    compact(fragmented, 10)
    fragmented.append(make_df(spark, [("d", 2020)], "id string, year int"), 3)
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_compaction_reports_superseded_files_from_previous_runs_without_deleting_them(
    spark, tmp_path, fragmented
):
    mtimes_before = get_file_mtimes(tmp_path)
    with simulate_new_process():
        superseded = compact(YearTable(spark, str(tmp_path)), 100)
    assert (
        len(superseded) == 3 and mtimes_before.keys() < get_file_mtimes(tmp_path).keys()
    )


@pytest.fixture
def people(spark, tmp_path):
    records = [record("gone", COOK, CHEF_JOB)] * 2 + [
        record(person_id, COOK) for person_id in ("back", None)
    ]
    updates = [
        *[update(2, "gone", 50, deleted=True)] * 2,
        update(1, "gone", 50, profile(COOK), delay=900),
        update(3, "back", 10, deleted=True, delay=900),
        update(4, "back", 20, profile()),
        update(5, None, 20, deleted=True),
    ]
    tables = PeopleTables(spark, str(tmp_path))
    tables.create(make_records_df(spark, *records), make_updates_df(spark, *updates))
    return tables


def count_ids_on_disk(folder: Path) -> Counter:
    files = get_file_mtimes(folder, "*.parquet")
    return Counter(
        person_id
        for file in files
        for person_id in pq.ParquetFile(file).read()["id"].to_pylist()
    )


def test_erasure_reports_row_counts_and_is_idempotent(people, tmp_path):
    assert people.erase_deleted() == (
        {"profiles": 2, "jobs": 4, "best_paid": 1, "updates": 3},
        [],
    )
    mtimes_before = get_file_mtimes(tmp_path)
    assert not any(people.erase_deleted().n_erased.values())
    assert get_file_mtimes(tmp_path) == mtimes_before


@pytest.mark.parametrize(("publication", "after"), [(2, False), (3, True), (4, True)])
def test_erasure_retry_purges_deleted_person_from_disk(
    spark, people, tmp_path, publication, after
):
    scratch_mtimes = get_file_mtimes(get_scratch_dir(spark))
    with stopped_at_publication(publication, after=after):
        people.erase_deleted()
    PeopleTables(spark, str(tmp_path)).erase_deleted()
    assert_rows_equal(people.rows_per_id(), [("back", 1, 1, 1, 2), (None, 1, 1, 1, 1)])
    assert count_ids_on_disk(tmp_path) == {"back": 5, None: 4}
    assert get_file_mtimes(get_scratch_dir(spark)) == scratch_mtimes


def test_erasure_reports_folders_from_previous_runs_containing_deleted_person(
    spark, people, tmp_path
):
    with simulate_new_process():
        folders_to_delete = (
            PeopleTables(spark, str(tmp_path)).erase_deleted().left_to_delete
        )
    n_reported_rows = sum(
        count_ids_on_disk(Path(folder))["gone"] for folder in folders_to_delete
    )
    assert n_reported_rows == count_ids_on_disk(tmp_path)["gone"] == 10

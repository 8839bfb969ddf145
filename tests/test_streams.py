"""Tests for streaming jobs: per-batch publishing, late data handling and failure recovery."""

from contextlib import nullcontext
from itertools import count

import pytest

from tests.support import (
    assert_rows_equal,
    counting_rows,
    job,
    make_jobs_df,
    generate_records_df,
    timestamp_at_minute,
    profile,
    record,
    make_records_df,
    collect_rows,
    stopped_at_publication,
    update,
    write_lines,
    write_parquet,
)
from worktrail.pay.earners import best_paid_jobs
from worktrail.schemas import FLAT_JOB, RECORD, UPDATE
from worktrail.sources.arrivals import stream_parquet
from worktrail.sources.json_lines import stream_profiles
from worktrail.sources.stored import read_table
from worktrail.sources.tables import job_entries
from worktrail.streaming import arrivals, monitoring, working
from worktrail.streaming.running import run, start


class StreamHarness:
    """Write Parquet files to an input folder and restart a streaming job for each one."""

    def __init__(self, spark, folder, schema, streaming_job, *tables):
        self.path = str(folder / "table")
        self.tables = tables
        self._spark = spark
        self._inbox = folder / "inbox"
        self._schema = schema
        self._job = lambda stream_df: streaming_job(stream_df, *self.tables, self.path)
        self._numbers = count()

    def deliver(self, *rows, stop=nullcontext()):
        write_parquet(
            self._inbox / f"{next(self._numbers)}.parquet", rows, self._schema
        )
        with stop:
            run(
                self._spark,
                self._job(stream_parquet(self._spark, str(self._inbox), self._schema)),
            )

    def read(self):
        return read_table(self._spark, self.path)


@pytest.fixture(autouse=True)
def few_state_stores(spark):
    """Use two shuffle partitions, since each stream start opens one state store per partition."""
    config_key = "spark.sql.shuffle.partitions"
    original_value = spark.conf.get(config_key)
    spark.conf.set(config_key, "2")
    yield
    spark.conf.set(config_key, original_value)


@pytest.fixture(params=[False, True], ids=["before_publishing", "after_publishing"])
def stop(request):
    """Inject a failure into a micro-batch, which Spark replays on restart."""
    return stopped_at_publication(1, after=request.param)


def make_open_job_profile(title, salary=100, location="Oslo"):
    previous_job = job("clerk", 1, "2001-01-01", "2002-01-01")
    return profile(previous_job, job(title, salary, "2020-01-01", location=location))


def test_flat_jobs_ingests_each_file_once_across_restarts(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    output_path = str(tmp_path / "table")
    for person_id in ("b", "a"):
        write_lines(
            input_dir / f"{person_id}.json",
            *[record(person_id, job("cook"))] * 2,
            record("idle"),
        )
        run(
            spark,
            arrivals.flat_jobs(stream_profiles(spark, str(input_dir)), output_path),
        )
    assert_rows_equal(
        spark.read.parquet(output_path), [("a",), ("a",), ("b",), ("b",)], "id"
    )


def test_title_stats_counts_replayed_batch_once(spark, tmp_path, stop):
    harness = StreamHarness(spark, tmp_path, RECORD, arrivals.title_stats)
    harness.deliver(record("a", job("cook", 10), job("pilot")))
    assert_rows_equal(harness.read(), [("cook", 1, 10.0), ("pilot", 1, None)])
    harness.deliver(record("b", job("cook", 20)), stop=stop)
    harness.deliver(record("c", job("cook", 60), job(None, 5)))
    assert_rows_equal(
        harness.read(), [("cook", 3, 30.0), ("pilot", 1, None), (None, 0, 5.0)]
    )


def test_streaming_best_paid_jobs_match_batch_result(spark, tmp_path, awkward_folder):
    original_conf = dict(spark.conf.getAll)
    stream_df = stream_parquet(
        spark, f"{awkward_folder}/job_entries.parquet", FLAT_JOB, 1
    )
    query = start(spark, arrivals.best_paid(stream_df, str(tmp_path)))
    query.awaitTermination()
    expected = collect_rows(best_paid_jobs(job_entries(spark, awkward_folder)))
    assert_rows_equal(read_table(spark, str(tmp_path)), expected)
    assert query.lastProgress["batchId"] == 2
    assert "rocksdbPutCount" in query.lastProgress["stateOperators"][0]["customMetrics"]
    assert dict(spark.conf.getAll) == original_conf


def test_late_updates_do_not_restore_deleted_or_ended_jobs(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, UPDATE, working.current_jobs)
    harness.deliver(
        *(
            update(n, person_id, 20, make_open_job_profile("cook"))
            for n, person_id in enumerate("abc")
        )
    )
    assert working.read_current_jobs(spark, harness.path).count() == 3
    ended_job_profile = profile(job("cook", 100, "2020-01-01", "2023-01-01"))
    exit_updates = [
        update(3, "a", 30, deleted=True),
        update(4, "b", 30, ended_job_profile),
    ]
    harness.deliver(*exit_updates, stop=stopped_at_publication(1))
    harness.deliver(
        *(
            update(n, person_id, 25, make_open_job_profile("chef"))
            for n, person_id in enumerate("abc", 5)
        )
    )
    current_df = working.read_current_jobs(spark, harness.path)
    assert_rows_equal(current_df, [("c", 7, "chef")], "id", "update_id", "title")


@pytest.mark.parametrize(("publication", "after"), [(1, False), (1, True), (2, True)])
def test_location_totals_reflect_upserts_and_deletes(
    spark, tmp_path, publication, after
):
    locations = {"a": "Oslo", "b": "Oslo", "c": "Graz", None: "Graz"}
    records = [
        {"id": person_id, "profile": make_open_job_profile("cook", 100, location)}
        for person_id, location in locations.items()
    ]
    harness = StreamHarness(
        spark,
        tmp_path,
        UPDATE,
        working.working_by_location,
        make_records_df(spark, *records),
    )
    relocation = update(1, "a", 20, make_open_job_profile("cook", 300, "Lima"))
    harness.deliver(relocation)
    expected = [("Oslo", 1, 100.0), ("Lima", 1, 300.0), ("Graz", 1, 100.0)]
    assert_rows_equal(working.read_working_by_location(spark, harness.path), expected)
    updates = [
        update(2, "c", 20, deleted=True),
        update(3, "d", 20, make_open_job_profile("cook", 500, "Lima")),
    ]
    harness.deliver(*updates, stop=stopped_at_publication(publication, after=after))
    harness.deliver(
        relocation,
        update(4, "c", 10, make_open_job_profile("cook")),
        update(5, "e", 0, profile(None)),
    )
    expected = [("Oslo", 1, 100.0), ("Lima", 2, 400.0), (None, 1, None)]
    assert_rows_equal(working.read_working_by_location(spark, harness.path), expected)


def test_activity_windows_include_late_updates_and_ignore_replays(
    spark, tmp_path, stop
):
    harness = StreamHarness(spark, tmp_path, UPDATE, monitoring.update_activity)
    windows = [timestamp_at_minute(-360 * i) for i in range(4)]
    on_time = update(1, "a", 0, delay=60)
    late = update(2, None, 359, deleted=True, delay=90_000)
    harness.deliver(on_time, on_time)
    assert_rows_equal(harness.read(), [(window, 1, 0, 0) for window in windows])
    harness.deliver(late, on_time, stop=stop)
    harness.deliver(late)
    assert_rows_equal(harness.read(), [(window, 2, 1, 1) for window in windows])


def test_late_edit_merges_two_sessions(spark, tmp_path, stop):
    harness = StreamHarness(spark, tmp_path, UPDATE, monitoring.edit_sessions)
    harness.deliver(update(1, "a", 0), update(2, "a", 60), update(3, "b", 30))
    assert harness.read().count() == 3
    harness.deliver(update(4, "a", 30), stop=stop)
    harness.deliver(update(4, "a", 30), update(5, "a", 90.5))
    assert_rows_equal(
        harness.read(),
        [
            ("a", timestamp_at_minute(0), timestamp_at_minute(60), 3, 2),
            ("a", timestamp_at_minute(90.5), timestamp_at_minute(90.5), 1, 5),
            ("b", timestamp_at_minute(30), timestamp_at_minute(30), 1, 3),
        ],
    )


@pytest.mark.parametrize(
    "streaming_job", [monitoring.edit_sessions, working.working_by_location]
)
def test_single_id_batch_avoids_full_table_scan(spark, tmp_path, streaming_job):
    tables = (
        [make_records_df(spark)] if streaming_job is working.working_by_location else []
    )
    harness = StreamHarness(spark, tmp_path, UPDATE, streaming_job, *tables)
    generate_records_df(spark, 100_000, job("cook")).write.parquet(
        str(tmp_path / "inbox")
    )
    harness.deliver()
    with counting_rows(spark) as row_counts:
        harness.deliver(update(-1, "77777", 5, make_open_job_profile("chef")))
    assert 0 < row_counts["read"] < 10_000 and 0 < row_counts["written"] <= 5


def test_each_salary_outlier_is_reported_once(spark, tmp_path):
    jobs_df = make_jobs_df(spark, *[job("cook", 300)] * 10, *[job("pilot", 300)] * 9)
    harness = StreamHarness(spark, tmp_path, UPDATE, monitoring.salary_alerts, jobs_df)
    updates = [
        update(n, "a", n, make_open_job_profile("cook", salary))
        for n, salary in enumerate([99, 100, 900, 901])
    ]
    harness.deliver(*updates, stop=stopped_at_publication(1, after=True))
    harness.deliver(*updates, update(9, "b", 0, make_open_job_profile("pilot", 1)))
    harness.tables = [make_jobs_df(spark, *[job("cook", 400)] * 10)]
    harness.deliver(updates[0])
    assert_rows_equal(
        harness.read(),
        [(0, 2, "a", "cook", 99, 300.0), (3, 2, "a", "cook", 901, 300.0)],
    )

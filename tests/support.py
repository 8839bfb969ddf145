"""Test data builders and assertions that compare Spark results with expected rows or SQL."""

import io
import json
import math
import os
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from contextlib import contextmanager, redirect_stdout, suppress
from datetime import UTC, date, datetime, timedelta
from itertools import count
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from worktrail.schemas import FLAT_JOB, RECORD, UPDATE
from worktrail.sources.files import StoragePath

FEED_START = datetime(2024, 1, 1, tzinfo=UTC)


def data_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 to sf0.1", pytrace=False
        )
    return f"{os.environ['TEST_DATA_DIR']}/{name}"


def parse_date(text: str | None) -> date | None:
    return None if text is None else date.fromisoformat(text)


def timestamp_at_minute(number: float) -> datetime:
    return FEED_START + timedelta(minutes=number)


def job(
    title=None, salary=None, start=None, end=None, location=None, **person_fields
) -> dict:
    """Build a job history entry, or a flat job row if ``id`` and name fields are given."""
    job_fields = {"title": title, "location": location, "salary": salary}
    return {
        **person_fields,
        **job_fields,
        "fromDate": parse_date(start),
        "toDate": parse_date(end),
    }


def profile(*history, first="Kim", last="Vale") -> dict:
    return {"firstName": first, "lastName": last, "jobHistory": list(history)}


def record(person_id, *history, **names) -> dict:
    return {"id": person_id, "profile": profile(*history, **names)}


def update(
    update_id, person_id, minute, payload=None, *, deleted=False, delay=0
) -> dict:
    """Build an update made at the given ``minute`` of the feed, received ``delay`` minutes later."""
    return {
        "update_id": update_id,
        "id": person_id,
        "updated_at": timestamp_at_minute(minute),
        "received_at": timestamp_at_minute(minute + delay),
        "deleted": deleted,
        "profile": payload,
    }


def make_arrow_table(rows: Iterable, schema: StructType) -> pa.Table:
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(row_dicts, to_arrow_schema(schema))


def make_df(spark: SparkSession, rows: Iterable, schema: StructType | str) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def make_jobs_df(spark: SparkSession, *rows: dict) -> DataFrame:
    return make_df(spark, rows, FLAT_JOB)


def make_records_df(spark: SparkSession, *rows: dict) -> DataFrame:
    return make_df(spark, rows, RECORD)


def make_updates_df(spark: SparkSession, *rows: dict) -> DataFrame:
    return make_df(spark, rows, UPDATE)


def generate_records_df(spark: SparkSession, n_people: int, *history) -> DataFrame:
    """Generate rows with ids "0", "1", ... and the same history, usable as records or updates."""
    template = make_updates_df(spark, update(0, None, 0, profile(*history)))
    numbered = template.withColumn(
        "update_id", expr(f"explode(sequence(0L, {n_people - 1}))")
    )
    return numbered.withColumn("id", col("update_id").cast("string"))


def to_json_line(content: dict) -> str:
    return json.dumps(content, default=date.isoformat)


def write_lines(path: Path, *lines: dict | str) -> str:
    """Write a JSON Lines file from records and raw text."""
    path.parent.mkdir(parents=True, exist_ok=True)
    texts = (line if isinstance(line, str) else to_json_line(line) for line in lines)
    path.write_text(
        "".join(f"{text}\n" for text in texts), encoding="utf-8", newline=""
    )
    return str(path)


def write_parquet(path: Path, rows: Iterable, schema: StructType) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(rows, schema), path)
    return str(path)


def get_file_mtimes(root: Path | str, pattern: str = "*") -> dict[Path, int]:
    """Return the modification time of each matching file under ``root``."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(root).rglob(pattern)
        if path.is_file()
    }


@contextmanager
def recording_stages(spark: SparkSession) -> Iterator[list]:
    """Yield a list that is filled on exit with the metrics of each Spark stage run in the block."""
    jvm_context = spark.sparkContext._jsc.sc()
    stages = []
    first_stage_id = jvm_context.dagScheduler().nextStageId()
    yield stages
    jvm_context.listenerBus().waitUntilEmpty()
    for stage_id in range(first_stage_id, jvm_context.dagScheduler().nextStageId()):
        # Skipped stages may already have been evicted from the status store.
        with suppress(Py4JJavaError):
            stages.append(jvm_context.statusStore().lastStageAttempt(stage_id))


@contextmanager
def counting_rows(spark: SparkSession) -> Iterator[Counter]:
    """Count the rows ``read`` from and ``written`` to files in the block; available on exit."""
    counts = Counter()
    with recording_stages(spark) as stages:
        yield counts
    for stage in stages:
        counts.update(read=stage.inputRecords(), written=stage.outputRecords())


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def simulate_new_process():
    """Patch tables to behave as in a new process that has not written any of their directories."""
    return patch("worktrail.sources.stored._own_folders", defaultdict(dict))


@contextmanager
def stopped_at_publication(number: int, *, after: bool = False):
    """Inject a failure just before or after the ``number``-th commit and expect the job to raise."""
    original_publish = StoragePath.publish_text
    call_counter = count(1)

    def publish_or_fail(file: StoragePath, text: str) -> None:
        should_fail = next(call_counter) == number
        if after or not should_fail:
            original_publish(file, text)
        if should_fail:
            raise RuntimeError("stopped by the test")

    with patch.object(StoragePath, "publish_text", publish_or_fail):
        with pytest.raises(Exception, match="stopped by the test"):
            yield


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples in DataFrame order, with timezone-aware timestamps."""
    return _to_tuples((df.select(*columns) if columns else df).toArrow())


def _sort_key(row: tuple) -> tuple:
    strings = [str(v.astimezone(UTC) if isinstance(v, datetime) else v) for v in row]
    floats = [value for value in row if isinstance(value, float)]
    return [
        text for text, value in zip(strings, row) if not isinstance(value, float)
    ], floats


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected


def assert_rows_equal(df: DataFrame, expected: Iterable[tuple], *columns: str) -> int:
    """Assert that the rows match ``expected``, ignoring order, and return the row count."""
    actual = sorted(collect_rows(df, *columns), key=_sort_key)
    expected = list(expected)
    assert len(actual) == len(expected), (len(actual), len(expected), actual[:10])
    for row, expected_row in zip(actual, sorted(expected, key=_sort_key)):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), (row, expected_row)
    return len(actual)


def run_duckdb_query(statement: str, data_dir: str) -> pa.Table:
    """Run a SQL statement in DuckDB, with a view for each Parquet table in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(path.stem)
        return pa.table(connection.sql(statement))


def read_table_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    """Read the given columns of an input table without using Spark."""
    return fetch_sql_rows(f"SELECT {', '.join(columns)} FROM {table}", data_dir)


def read_non_null_jobs(data_dir: str, *columns: str) -> list[tuple]:
    """Read the given columns of ``job_entries``, dropping rows where any of them is null."""
    return [
        row
        for row in read_table_rows(data_dir, "job_entries", *columns)
        if None not in row
    ]


def careers(data_dir: str, field: str) -> dict[str, list]:
    """Return each id's titles or locations ordered by start date, deduplicated within each date."""
    paths = defaultdict(list)
    for person_id, _, value in sorted(
        set(read_non_null_jobs(data_dir, "id", "fromDate", field))
    ):
        paths[person_id].append(value)
    return paths


def fetch_sql_rows(statement: str, data_dir: str) -> list[tuple]:
    return _to_tuples(run_duckdb_query(statement, data_dir))


def assert_matches_sql(df: DataFrame, statement: str, data_dir: str) -> int:
    expected = run_duckdb_query(statement, data_dir)
    assert df.columns == expected.column_names, (df.columns, expected.column_names)
    return assert_rows_equal(df, _to_tuples(expected))

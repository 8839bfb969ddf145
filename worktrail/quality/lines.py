"""Validation of raw JSON lines, before the permissive reader turns invalid values into nulls."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    coalesce,
    col,
    concat,
    count,
    count_if,
    exists,
    from_json,
    get,
    inline,
    isnull,
    map_entries,
    map_keys,
    posexplode,
    size,
    sqrt,
    transform,
    try_divide,
    when,
)
from pyspark.sql.types import ArrayType, MapType, StringType, StructType

from worktrail.functions.columns import any_of
from worktrail.functions.json_text import (
    is_blank,
    is_date,
    is_integer,
    is_string,
    json_type,
    tag_strings,
    tagged_key,
    tagged_schema,
    with_parsed_json,
    strip_tag,
)
from worktrail.schemas import JOB, PROFILE, RECORD
from worktrail.sources.scratch import materialize

ERROR_TYPES = ("malformed", "missing_field", "wrong_type", "bad_salary", "bad_date")

_LEVELS = {"record": RECORD, "profile": PROFILE, "job": JOB}
_ANY_OBJECT = MapType(StringType(), StringType())
_ANY_ARRAY = ArrayType(StringType())
_HISTORY_AS_TEXT = StructType().add(
    "profile", StructType().add("jobHistory", StringType())
)


def _field(parsed: Column, *path: str) -> Column:
    return reduce(lambda value, name: value[tagged_key(name)], path, parsed)


def _if_type(tagged: Column, type_name: str) -> Column:
    return when(json_type(tagged) == type_name, tagged)


def _history_error(text: Column) -> Column:
    """Return the error type when the history in the tagged ``text`` is not an array of objects."""
    history = _field(
        from_json(text, tagged_schema(_HISTORY_AS_TEXT)), "profile", "jobHistory"
    )
    has_null_job = exists(from_json(_if_type(history, "array"), _ANY_ARRAY), isnull)
    return when(history.isNull() | has_null_job, "missing_field").otherwise(
        "wrong_type"
    )


def with_status(lines: DataFrame) -> DataFrame:
    """Add a ``status`` column with the first check that each ``line`` fails, or ``ok``.

    The checks are, in order: ``blank``; ``malformed`` (not a single JSON object); ``missing_field``
    (no id, name or history, or a null job); ``wrong_type`` (the history is not an array of objects,
    or a text field is not a string); ``bad_salary``; ``bad_date``. Unknown keys and missing job
    fields are allowed.
    """
    text = tag_strings(col("line"))
    record = col("_record")
    profile = _field(record, "profile")
    person_fields = [
        _field(record, "id"),
        _field(profile, "firstName"),
        _field(profile, "lastName"),
    ]
    jobs = _field(profile, "jobHistory")

    def any_job_fails(check: Callable[[Column], Column], *fields: str) -> Column:
        return exists(
            jobs, lambda job: any_of(~check(_field(job, name)) for name in fields)
        )

    status = (
        when(is_blank(col("line")), "blank")
        .when(record.isNull(), "malformed")
        .when(
            any_of(map(isnull, person_fields)) | exists(jobs, isnull), "missing_field"
        )
        .when(jobs.isNull(), _history_error(text))
        .when(any_of(~is_string(value) for value in person_fields), "wrong_type")
        .when(any_job_fails(is_string, "title", "location"), "wrong_type")
        .when(any_job_fails(is_integer, "salary"), "bad_salary")
        .when(any_job_fails(is_date, "fromDate", "toDate"), "bad_date")
        .otherwise("ok")
    )
    parsed = with_parsed_json(lines, "_record", text, tagged_schema(RECORD))
    return parsed.select(*lines.columns, status.alias("status"))


def delivery_health(statuses: DataFrame, max_deviations: float = 3) -> DataFrame:
    """Count non-blank lines and errors per file, from rows of ``file_name`` and ``status``.

    A file is ``suspect`` if its error count is more than ``max_deviations`` standard deviations
    above what the overall error rate predicts. This suggests a supplier issue rather than noise.
    """
    status = col("status")
    n_lines = col("n_lines")
    n_faulty = col("n_faulty")
    file_stats = materialize(
        statuses.groupBy("file_name").agg(
            count_if(status != "blank").alias("n_lines"),
            count_if(status.isin(*ERROR_TYPES)).alias("n_faulty"),
            *(count_if(status == error).alias(f"n_{error}") for error in ERROR_TYPES),
        )
    )
    error_rate = file_stats.select(try_divide(F.sum(n_faulty), F.sum(n_lines))).scalar()
    threshold = n_lines * error_rate + max_deviations * sqrt(
        n_lines * error_rate * (1 - error_rate)
    )
    return file_stats.withColumn("suspect", (n_faulty > 0) & (n_faulty > threshold))


def _members(parsed: Column) -> Column:
    """Return an object's entries, keeping the last value per key, as Spark retains duplicates."""
    keys = map_keys(parsed)
    entries = map_entries(parsed)
    deduplicated = F.filter(
        entries,
        lambda entry, i: ~array_contains(F.slice(keys, i + 2, size(keys)), entry.key),
    )
    return when(size(array_distinct(keys)) == size(keys), entries).otherwise(
        deduplicated
    )


def _member(parsed: Column, key: str) -> Column:
    return get(
        F.filter(_members(parsed), lambda entry: entry.key == tagged_key(key)), 0
    ).value


def schema_drift(lines: DataFrame) -> DataFrame:
    """Report every key and value type in the records, profiles and jobs of well-formed lines.

    ``first_file`` shows when a supplier began sending it, and ``in_schema`` whether the key is in
    the reader's schema.
    """

    def parse_object(tagged: Column) -> Column:
        return from_json(_if_type(tagged, "object"), _ANY_OBJECT)

    history = _if_type(_member(col("profile"), "jobHistory"), "array")
    # A non-object element nulls the whole-array parse, so fall back to slower per-element parsing.
    jobs = coalesce(
        from_json(history, ArrayType(_ANY_OBJECT)),
        transform(from_json(history, _ANY_ARRAY), parse_object),
        array(),
    )
    position = col("position")
    level = (
        when(position == 0, "record").when(position == 1, "profile").otherwise("job")
    )
    in_schema = any_of(
        (col("level") == name) & col("key_name").isin(schema.names)
        for name, schema in _LEVELS.items()
    )
    return (
        with_parsed_json(lines, "record", tag_strings(col("line")), _ANY_OBJECT)
        .withColumn("profile", parse_object(_member(col("record"), "profile")))
        .select(
            "file_name",
            posexplode(concat(array("record", "profile"), jobs)).alias(
                "position", "object"
            ),
        )
        .select("file_name", level.alias("level"), inline(_members(col("object"))))
        .groupBy(
            "level",
            strip_tag(col("key")).alias("key_name"),
            json_type(col("value")).alias("json_type"),
            "file_name",
        )
        .count()
        .groupBy("level", "key_name", "json_type")
        .agg(
            F.sum("count").alias("n_values"),
            count("*").alias("n_files"),
            F.min("file_name").alias("first_file"),
        )
        .withColumn("in_schema", in_schema)
    )

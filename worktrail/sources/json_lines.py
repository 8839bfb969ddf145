"""Read and write profiles as JSON Lines, using the fixed ``RECORD`` schema.

Each non-blank line is one record. A line that is not a single complete JSON object yields a record
with null fields. Unknown keys are ignored, and an invalid salary or date becomes null without
affecting the rest of the record. A number in a string field keeps its original representation.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    least,
    lit,
    monotonically_increasing_id,
    raise_error,
    regexp_replace,
    replace,
    size,
    split,
    transform,
    url_decode,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    StringType,
    StructField,
    StructType,
)

from worktrail.functions.json_text import (
    DATE_FORMAT,
    is_blank,
    quote_noncanonical_numbers,
    parse_strict_date,
    with_parsed_json,
)
from worktrail.schemas import RECORD
from worktrail.sources.arrivals import create_file_stream_reader
from worktrail.sources.files import StoragePath

_SCHEME_AND_HOST = "^[^/]*(//[^/]*)?/"


def _date_type_to_string(dtype: DataType) -> DataType:
    if isinstance(dtype, ArrayType):
        return ArrayType(_date_type_to_string(dtype.elementType))
    if isinstance(dtype, StructType):
        return StructType(
            [StructField(f.name, _date_type_to_string(f.dataType)) for f in dtype]
        )
    return StringType() if isinstance(dtype, DateType) else dtype


def parse_lines(lines: DataFrame, mode: str = "PERMISSIVE") -> DataFrame:
    """Add ``id`` and ``profile`` columns parsed from ``line``. Both are null for a blank line."""

    def parse_date(text: Column) -> Column:
        if mode != "FAILFAST":
            return parse_strict_date(text)
        parse_error = raise_error(
            concat(lit("MALFORMED_RECORD: this is no date: "), text)
        )
        return when(text.isNotNull(), coalesce(parse_strict_date(text), parse_error))

    def parse_job_dates(job: Column) -> Column:
        return job.withField("fromDate", parse_date(job.fromDate)).withField(
            "toDate", parse_date(job.toDate)
        )

    text = quote_noncanonical_numbers(col("line"), "salary")
    parsed = with_parsed_json(
        lines, "_record", text, _date_type_to_string(RECORD), mode
    )
    history = transform("_record.profile.jobHistory", parse_job_dates)
    profile = col("_record.profile").withField("jobHistory", history)
    return parsed.select(*lines.columns, "_record.id", profile.alias("profile"))


def _parse_records(lines: DataFrame, mode: str = "PERMISSIVE") -> DataFrame:
    return parse_lines(lines.select("line").where(~is_blank(col("line"))), mode).drop(
        "line"
    )


def _with_file_name(text: DataFrame, root: str) -> DataFrame:
    """Add ``file_name``: the path relative to ``root``, or the base name if ``root`` is a file."""
    segments = split(regexp_replace("_metadata.file_path", _SCHEME_AND_HOST, ""), "/")
    depth = StoragePath(text.sparkSession, root).depth()
    start = least(lit(depth + 1), size(segments))
    relative_path = array_join(F.slice(segments, start, size(segments)), "/")
    # A plus sign is literal in a URI path, so escape it to keep it from being decoded as a space.
    file_name = url_decode(replace(relative_path, lit("+"), lit("%2B")))
    return text.select(file_name.alias("file_name"), col("value").alias("line"))


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a file or directory as rows of unique ``line_id``, ``file_name`` and raw ``line``."""
    text = spark.read.text(path, lineSep="\n", recursiveFileLookup=True)
    return _with_file_name(text, path).select(
        monotonically_increasing_id().alias("line_id"), "*"
    )


def read_profiles(
    spark: SparkSession, path: str, mode: str = "PERMISSIVE"
) -> DataFrame:
    """Read nested records from a file, or recursively from a directory.

    With ``mode="FAILFAST"``, the first malformed line or type mismatch fails the job.
    """
    return _parse_records(read_lines(spark, path), mode)


def stream_lines(
    spark: SparkSession, input_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream ``file_name`` and raw ``line`` rows from the files that arrive under ``input_dir``."""
    return _with_file_name(
        create_file_stream_reader(spark, files_per_batch).text(input_dir, lineSep="\n"),
        input_dir,
    )


def stream_profiles(
    spark: SparkSession, input_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream nested records from the files that arrive under ``input_dir``."""
    return _parse_records(stream_lines(spark, input_dir, files_per_batch))


def write_profiles(records: DataFrame, path: str) -> None:
    """Write records to a new directory, omitting null fields such as an open job's end date."""
    records.write.json(
        path, dateFormat=DATE_FORMAT, ignoreNullFields=True, encoding="UTF-8"
    )


def read_written_profiles(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of ``write_profiles``, which unlike raw input needs no defensive parsing."""
    return spark.read.json(path, schema=RECORD, dateFormat=DATE_FORMAT, mode="FAILFAST")

"""Helpers for processing archive files in Spark. Each file is streamed by a single task."""

import gzip
import io
import re
import zlib
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from worktrail.llm.batches import SLICE_SIZE, prepare_workers
from worktrail.llm.storage import open_input_file

_GZIP_MAGIC = b"\x1f\x8b"
_READ_BYTES = 1 << 20
_BYTES_PER_ROW = 512
_HTTP_HEADER_END = re.compile(rb"\n\r?\n")


class CorruptArchiveError(ValueError):
    """Raised when an archive file is malformed or truncated."""


# Errors caused by corrupt content, as opposed to file system errors, which may be retryable.
CORRUPTION_ERRORS = (CorruptArchiveError, gzip.BadGzipFile, zlib.error, EOFError)


def list_archive_files(spark: SparkSession, folder: str, extension: str) -> DataFrame:
    """Recursively list URIs with this extension, with or without ``.gz``, in a ``file`` column."""
    glob_pattern = f"*.{{{extension},{extension}.gz}}"
    files_df = spark.read.load(
        folder, "binaryFile", pathGlobFilter=glob_pattern, recursiveFileLookup=True
    )
    return files_df.select(col("_metadata.file_path").alias("file"))


@contextmanager
def streamed(uri: str) -> Iterator[BinaryIO]:
    """Open a file as a binary stream, decompressing it if it is gzipped."""
    with open_input_file(uri) as file:
        stream = io.BufferedReader(file, _READ_BYTES)
        yield (
            gzip.GzipFile(fileobj=stream)
            if stream.peek(2).startswith(_GZIP_MAGIC)
            else stream
        )


def read_nonblank_line(stream: BinaryIO) -> bytes:
    """Return the next non-blank line without trailing whitespace, or empty bytes at EOF."""
    while (line := stream.readline(_READ_BYTES)).isspace():
        pass
    return line.rstrip()


def read_block(stream: BinaryIO, length: int) -> bytes:
    """Read exactly ``length`` bytes, in chunks because a corrupt length can be huge."""
    chunks, remaining = [], length
    while remaining and (chunk := stream.read(min(remaining, _READ_BYTES))):
        chunks.append(chunk)
        remaining -= len(chunk)
    if remaining:
        raise CorruptArchiveError(f"a record lacks {remaining} of its {length} bytes")
    return b"".join(chunks)


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """Split a block into its HTTP status line and headers (empty if not HTTP) and raw payload."""
    if not block.startswith(b"HTTP/"):
        return b"", block
    header_end = (
        match.end() if (match := _HTTP_HEADER_END.search(block)) else len(block)
    )
    return block[:header_end], block[header_end:]


def map_partition_rows(
    df: DataFrame, func: Callable[[Iterator[dict]], Iterable[dict]], schema: str
) -> DataFrame:
    """Apply a generator to each partition's rows, buffering only a few megabytes of output."""
    prepare_workers(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffer_bytes = [], 0
        for result in func(row for batch in batches for row in batch.to_pylist()):
            buffer.append(result)
            buffer_bytes += _BYTES_PER_ROW + len(result.get("payload") or b"")
            if buffer_bytes > SLICE_SIZE:
                yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                buffer, buffer_bytes = [], 0
        if buffer:
            yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    return df.mapInArrow(map_batches, schema)

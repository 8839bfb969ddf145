"""Direct binary file I/O from Spark tasks, using absolute URIs.

The file system must be accessible from all executors and supported by Arrow: a shared mount,
HDFS, S3, Google Cloud Storage or Azure.
"""

import posixpath
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession

from worktrail.sources.files import StoragePath, require_path_absent

_BUFFER_BYTES = 1 << 20


def create_folder(spark: SparkSession, path: str) -> str:
    """Create the folder ``path``, which must not exist, and return its URI."""
    require_path_absent(spark, path)
    folder = StoragePath(spark, path)
    folder.make_folder()
    return folder.uri()


def _resolve(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))


def open_input_file(uri: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    fs, path = _resolve(uri)
    return fs.open_input_file(path)


@contextmanager
def created(uri: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and move it to ``uri`` on success, replacing any earlier attempt's output.

    A failed task leaves at most a hidden temporary file, which readers do not list.
    """
    fs, path = _resolve(uri)
    fs.create_dir(parent := posixpath.dirname(path))
    temp_path = posixpath.join(parent, f".{uuid.uuid4().hex}.draft")
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=_BUFFER_BYTES
    ) as file:
        yield file
    fs.move(temp_path, path)

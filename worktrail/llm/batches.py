"""Helpers for applying vectorized functions to text columns in batches of a few megabytes."""

import io
import zipfile
from collections.abc import Callable, Iterator, Sequence
from functools import cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import worktrail
from worktrail.functions.columns import named, unique_column_name
from worktrail.llm.arrays import lengths_to_offsets, run_offsets
from worktrail.sources.files import OwnedFolder
from worktrail.sources.scratch import get_scratch_dir

# Intermediate arrays use tens of bytes of memory per byte of input text.
SLICE_SIZE = 2 << 20

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
# Just below a power of two, since the JVM doubles its buffers until a batch fits.
_BATCH_BYTES = "1800k"


def prepare_workers(spark: SparkSession) -> None:
    """Ship this package to the session's Python workers and limit their Arrow batch size.

    Spark's default limit suits narrow rows. It is lowered only if not explicitly configured.
    """
    _ship_library(spark.sparkContext)
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)


@cache
def _ship_library(context: SparkContext) -> None:
    package_dir = Path(worktrail.__file__).parent
    if not package_dir.is_dir():
        return  # Imported from an archive that spark-submit has already distributed.
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for source in package_dir.rglob("*.py"):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    spark = SparkSession.active()
    folder = OwnedFolder(spark, get_scratch_dir(spark), "library-")
    folder.remove_at_exit()
    zip_path = folder / f"{folder.name}.zip"
    zip_path.publish_bytes(zip_buffer.getvalue())
    context.addPyFile(zip_path.uri())


def release_memory() -> None:
    """Release unused Arrow memory to the OS, since worker processes are reused across tasks."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def slice_by_size(sizes: np.ndarray, limit: int = SLICE_SIZE) -> Iterator[slice]:
    """Split rows into contiguous slices, each of size at most ``limit`` excluding its last row."""
    offsets = run_offsets(lengths_to_offsets(sizes)[:-1] // limit)
    return (slice(start, end) for start, end in pairwise(offsets.tolist()))


def sizes_of(column: pa.Array) -> np.ndarray:
    """Return the byte length of each string, or the element count of each list."""
    length_func = (
        pc.list_value_length if pa.types.is_list(column.type) else pc.binary_length
    )
    return length_func(column).fill_null(0).to_numpy().astype(np.int64)


def to_valid_utf8(name: str) -> Column:
    """Cast the column to string, replacing invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(named(name).cast("string"))


def annotate(
    df: DataFrame,
    input_cols: Sequence[str | Column],
    schema: str,
    batch_func: Callable[..., Sequence],
    slice_size: int = SLICE_SIZE,
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``batch_func`` to Arrow arrays of ``input_cols``.

    Columns given by name are passed through ``to_valid_utf8``. There is no shuffle, and only
    ``input_cols`` are sent to Python. ``batch_func`` is broadcast, so its size must be bounded. Each
    Python worker deserializes it once and reuses it for all of its tasks in the job.
    """
    prepare_workers(df.sparkSession)
    broadcast_func = df.sparkSession.sparkContext.broadcast(batch_func)
    output_schema = StructType.fromDDL(schema)
    fields = list(to_arrow_schema(output_schema))

    def annotate_batches(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        release_memory()
        for batch in batches:
            columns = batch if isinstance(batch, tuple) else (batch,)
            for row_slice in slice_by_size(sum(map(sizes_of, columns)), slice_size):
                results = broadcast_func.value(
                    *(column[row_slice] for column in columns)
                )
                arrays = [
                    pa.array(values, field.type)
                    for values, field in zip(results, fields)
                ]
                yield pa.StructArray.from_arrays(arrays, fields=fields)
        release_memory()

    # Mark the UDF nondeterministic so the optimizer does not duplicate it in filters on its output.
    annotate_udf = arrow_udf(annotate_batches, output_schema).asNondeterministic()
    udf_args = (
        to_valid_utf8(col) if isinstance(col, str) else col for col in input_cols
    )
    result_col = unique_column_name(df, "_found")
    return (
        df.withColumn(result_col, annotate_udf(*udf_args))
        .withColumns({name: F.col(result_col)[name] for name in output_schema.names})
        .drop(result_col)
    )

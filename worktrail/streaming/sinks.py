"""Streaming sinks that write to stored tables."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.streaming import DataStreamWriter

from worktrail.sources.stored import KeyedTable, StoredTable


def _writer(stream: DataFrame, path: str) -> DataStreamWriter:
    return stream.writeStream.option("checkpointLocation", f"{path}/_checkpoint")


def build_append_writer(stream: DataFrame, path: str) -> DataStreamWriter:
    """Build a Parquet append writer. The sink's metadata log guarantees exactly-once output."""
    return _writer(stream, path).format("parquet").option("path", path)


def build_foreach_batch_writer(
    stream: DataFrame, path: str, batch_handler: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Build an update-mode writer that passes each micro-batch and its id to ``batch_handler``."""
    return _writer(stream, path).outputMode("update").foreachBatch(batch_handler)


def build_upsert_writer(
    stream: DataFrame, path: str, key: str, remove: Column | None = None
) -> DataStreamWriter:
    """Build a writer that upserts the updated rows of an aggregation into a ``KeyedTable``.

    The rows contain totals rather than deltas, so replaying a batch is idempotent.
    """
    table = KeyedTable(stream.sparkSession, path, key)
    return build_foreach_batch_writer(
        stream, path, lambda batch, _: table.upsert(batch, remove=remove)
    )


def build_idempotent_batch_writer(
    stream: DataFrame, path: str, batch_handler: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Like ``build_foreach_batch_writer``, but skip a batch already committed to ``path``."""
    table = StoredTable(stream.sparkSession, path)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        if table.has_batch(batch_id):
            # The state store is only updated if the batch is evaluated, so force a no-op write.
            batch.write.format("noop").mode("append").save()
        else:
            batch_handler(batch, batch_id)

    return build_foreach_batch_writer(stream, path, process_batch)

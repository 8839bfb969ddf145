"""Helpers for starting and running streaming queries."""

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

_ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state store's row count requires a read before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def start(
    spark: SparkSession, writer: DataStreamWriter, interval: str | None = None
) -> StreamingQuery:
    """Start a query that triggers every ``interval``, or with ``availableNow`` if none is given.

    The jobs keep one state row per person or update, which can exceed the executor heap, so the
    state store defaults to RocksDB. Existing session settings take precedence. The query copies
    the configuration at startup, after which the session's original settings are restored.
    """
    unset_keys = [
        key for key in _ROCKSDB_STATE_CONFIG if spark.conf.get(key, None) is None
    ]
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    try:
        for key in unset_keys:
            spark.conf.set(key, _ROCKSDB_STATE_CONFIG[key])
        return writer.trigger(**trigger).start()
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def run(
    spark: SparkSession, writer: DataStreamWriter, interval: str | None = None
) -> None:
    """Start the query with ``start`` and block until it terminates."""
    start(spark, writer, interval).awaitTermination()

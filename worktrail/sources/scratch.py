"""Intermediate tables in the cluster's shared checkpoint directory.

A materialized table truncates lineage, survives executor loss, and gives the optimizer accurate
size statistics, so Spark broadcasts it only if it is actually small.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from worktrail.sources.files import OwnedFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scratch_scope: ContextVar[list["Relay"]] = ContextVar("scratch_scope")


def get_scratch_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured, except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="worktrail-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the scratch directory, for use when no output path is given."""
    return f"{get_scratch_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


class Relay:
    """A rolling checkpoint of an iterative job's state: one table, replaced on each iteration."""

    def __init__(self) -> None:
        self._folder: OwnedFolder | None = None
        _scratch_scope.get([]).append(self)

    def advance(self, df: DataFrame) -> DataFrame:
        """Checkpoint ``df`` and return a scan of it. The previous checkpoint is deleted."""
        spark = df.sparkSession
        table_dir = OwnedFolder(spark, get_scratch_dir(spark), "scratch-")
        table_dir.remove_at_exit()
        df.write.parquet(str(table_dir), mode="append")
        self.release()
        self._folder = table_dir
        return spark.read.schema(df.schema).parquet(str(table_dir))

    def release(self) -> None:
        """Delete the current checkpoint, if any."""
        if self._folder is not None:
            self._folder.remove()
            self._folder = None


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a scratch table and return a scan of it.

    The result is valid until the enclosing ``scratch_scope`` exits or the application ends.
    """
    return Relay().advance(df)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch tables created in this block on exit, rather than at application shutdown.

    To keep a result, write it out inside the block or pass it to a ``Relay`` created beforehand.
    """
    checkpoints: list[Relay] = []
    token = _scratch_scope.set(checkpoints)
    try:
        yield
    finally:
        _scratch_scope.reset(token)
        for checkpoint in checkpoints:
            checkpoint.release()

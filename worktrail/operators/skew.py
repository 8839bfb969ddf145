"""Skew-aware joins and per-group operations that distribute a heavy key over many tasks.

A placeholder ID or a common title can account for a third of a table. Aggregations handle this
through partial aggregation before the shuffle, but a window or a join sends all rows of a key to
one task. ``SkewedGroups.probe`` detects such keys in a small sample, and the operators then split
them. The sample only selects the execution strategy: both strategies are exact, and without heavy
keys the standard plan is used.

The sample also estimates the table size. Spark never creates more tasks than the session has
shuffle partitions, so per-group operations request enough partitions to bound the rows per task.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    lit,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

MIN_HEAVY_ROWS_SETTING = "spark.worktrail.minHeavyKeyRows"
DEFAULT_MIN_HEAVY_ROWS = 50_000
TASK_ROWS_SETTING = "spark.worktrail.rowsPerTask"
DEFAULT_TASK_ROWS = 250_000

# The splits of a heavy key are hashed to tasks, so use several per task to balance the load.
SPLITS_PER_TASK = 4

_SAMPLED_ROWS_PER_HEAVY_KEY = 50


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _min_heavy_rows(spark: SparkSession) -> int:
    return int(spark.conf.get(MIN_HEAVY_ROWS_SETTING, str(DEFAULT_MIN_HEAVY_ROWS)))


def estimate_task_count(spark: SparkSession, n_rows: float) -> int | None:
    """Return the task count for ``n_rows``, in whole waves; None if Spark's default suffices."""
    rows_per_task = int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))
    tasks_per_wave = min(
        spark.sparkContext.defaultParallelism, shuffle_partitions(spark)
    )
    n_waves = math.ceil(n_rows / (rows_per_task * tasks_per_wave))
    return n_waves * tasks_per_wave if n_waves > 1 else None


def repartition_by_keys(df: DataFrame, *keys: str, n_rows: float) -> DataFrame:
    """Repartition ``df`` by ``keys`` into enough partitions to process ``n_rows``."""
    n_tasks = estimate_task_count(df.sparkSession, n_rows)
    return df.repartition(n_tasks, *keys) if n_tasks else df.repartition(*keys)


def repartition_across_cores(df: DataFrame) -> DataFrame:
    """Repartition a scan that would leave most cores idle, ahead of expensive per-row work.

    Spark sizes its tasks by bytes, regardless of per-row cost. A large scan is returned unchanged.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return df if 2 * df.rdd.getNumPartitions() > n_cores else df.repartition(n_cores)


@dataclass(frozen=True)
class SkewedGroups:
    """Key columns, the hashes of their heavy (skewed) values, and the splits per heavy key.

    A key is heavy if it has more rows than an average shuffle partition, and more than
    ``MIN_HEAVY_ROWS_SETTING``, so there are fewer heavy keys than shuffle partitions. Other keys
    are light. ``n_rows`` estimates the total row count, and is 0 for a table below that setting.
    """

    keys: tuple[str, ...]
    heavy: tuple[int, ...] = ()
    ways: int = 1
    n_rows: float = 0

    @classmethod
    def probe(
        cls, df: DataFrame, *keys: str, n_rows: int | None = None
    ) -> SkewedGroups:
        """Detect the heavy keys of ``df`` with one sampling job, skipped if ``n_rows`` is small.

        The job evaluates the key columns, so materialize ``df`` first if they are expensive.
        """
        min_rows = _min_heavy_rows(df.sparkSession)
        if n_rows is not None and n_rows <= min_rows:
            return cls(keys)
        fraction = min(1.0, _SAMPLED_ROWS_PER_HEAVY_KEY / min_rows)
        return cls.from_counts(
            df.sample(fraction, seed=0), *keys, size=lit(1 / fraction)
        )

    @classmethod
    def from_counts(
        cls, counts: DataFrame, *keys: str, size: Column | str
    ) -> SkewedGroups:
        """Detect heavy keys from ``counts``, where each row represents ``size`` source rows."""
        n_tasks = shuffle_partitions(counts.sparkSession)
        key_counts = dict(
            counts.withColumn("_key_hash", xxhash64(*keys))
            .rollup("_key_hash")
            .agg(F.sum(size).alias("size"))
            .where(col("size") > _min_heavy_rows(counts.sparkSession))
            .orderBy(desc("size"))
            .take(n_tasks + 1)
        )
        n_rows = key_counts.pop(None, 0)
        rows_per_task = n_rows / n_tasks
        heavy_counts = {
            key_hash: count
            for key_hash, count in key_counts.items()
            if count > rows_per_task
        }
        if not heavy_counts:
            return cls(keys, n_rows=n_rows)
        n_splits = math.ceil(
            SPLITS_PER_TASK * max(heavy_counts.values()) / rows_per_task
        )
        return cls(keys, tuple(heavy_counts), n_splits, n_rows)

    @property
    def is_heavy(self) -> Column:
        """True for rows with a heavy key."""
        return xxhash64(*self.keys).isin(*self.heavy)

    def light(self, df: DataFrame, weight: int = 1) -> DataFrame:
        """Return the rows of light groups, repartitioned by key into partitions of bounded size.

        Each row counts as ``weight`` rows, to allow for fan-out before the next shuffle.
        """
        light_df = df.where(~self.is_heavy) if self.heavy else df
        return repartition_by_keys(light_df, *self.keys, n_rows=weight * self.n_rows)

    def lookup(
        self,
        df: DataFrame,
        lookup_df: DataFrame,
        how: str = "inner",
        also: Sequence[str] = (),
    ) -> DataFrame:
        """Join ``df`` to a ``lookup_df`` with few rows per key (inner, left, semi or anti).

        Heavy keys are salted with the input partition ID, which distributes even identical rows
        and is stable across task retries. ``also`` lists additional join keys.
        """
        if not self.heavy:
            return df.join(lookup_df, [*self.keys, *also], how)
        # Equal keys of different types hash differently, so both sides use the type in ``df``.
        key_hash = xxhash64(
            *(col(k).try_cast(df.schema[k].dataType) for k in self.keys)
        )
        n_salts = when(key_hash.isin(*self.heavy), self.ways).otherwise(1)
        salted_df = df.withColumn("_salt", spark_partition_id() % n_salts)
        replicated_df = lookup_df.withColumn(
            "_salt", explode(sequence(lit(0), n_salts - 1))
        )
        return salted_df.join(replicated_df, [*self.keys, *also, "_salt"], how).drop(
            "_salt"
        )

    def with_totals(self, df: DataFrame, **aggregates: Column) -> DataFrame:
        """Add aggregates over each row's whole group as columns.

        Light groups use a window. Heavy groups avoid shuffling their rows by getting their
        aggregates from a broadcast join with one row per heavy key.
        """
        window = Window.partitionBy(*self.keys)
        window_cols = {
            name: aggregate.over(window) for name, aggregate in aggregates.items()
        }
        if not self.heavy:
            return df.withColumns(window_cols)
        heavy_df = df.where(self.is_heavy).withColumn("_group", struct(*self.keys))
        totals = heavy_df.groupBy("_group").agg(
            *(agg.alias(name) for name, agg in aggregates.items())
        )
        return (
            df.where(~self.is_heavy)
            .withColumns(window_cols)
            .unionByName(heavy_df.join(broadcast(totals), "_group").drop("_group"))
        )

    def with_timeline(
        self, df: DataFrame, day_col: str, **window_cols: Column
    ) -> DataFrame:
        """Add ``window_cols`` that depend only on the distinct values of ``day_col`` in a group.

        For heavy groups, they are computed on the distinct days, whose number is bounded by the
        date range, and then joined back to the rows.
        """
        if not self.heavy:
            return df.withColumns(window_cols)
        heavy_df = df.where(self.is_heavy).withColumn(
            "_moment", struct(*self.keys, day_col)
        )
        daily_df = (
            heavy_df.select("_moment", *self.keys, day_col)
            .distinct()
            .withColumns(window_cols)
        )
        return (
            df.where(~self.is_heavy)
            .withColumns(window_cols)
            .unionByName(
                lookup(
                    heavy_df, daily_df.select("_moment", *window_cols), "_moment"
                ).drop("_moment")
            )
        )

    def condense(
        self,
        df: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
        weight: int = 1,
    ) -> DataFrame:
        """Apply ``transform``, a multi-step group aggregation, with one shuffle for light groups.

        Light groups are repartitioned by key first, and every step reuses that partitioning. Heavy
        groups skip the repartition, so their rows are partially aggregated before each shuffle.
        """
        light_df = transform(self.light(df, weight))
        return (
            light_df.unionByName(transform(df.where(self.is_heavy)))
            if self.heavy
            else light_df
        )


def lookup(
    df: DataFrame, lookup_df: DataFrame, *keys: str, how: str = "inner"
) -> DataFrame:
    """Detect skew in ``df`` and join it to ``lookup_df``; see ``SkewedGroups.lookup``."""
    return SkewedGroups.probe(df, *keys).lookup(df, lookup_df, how)


def with_group_totals(df: DataFrame, *keys: str, **aggregates: Column) -> DataFrame:
    """Detect skew in ``df`` and add group aggregates; see ``SkewedGroups.with_totals``."""
    return SkewedGroups.probe(df, *keys).with_totals(df, **aggregates)


def condense(
    df: DataFrame,
    key: str,
    transform: Callable[[DataFrame], DataFrame],
    weight: int = 1,
) -> DataFrame:
    """Detect skew in ``df`` and aggregate it with ``transform``; see ``SkewedGroups.condense``."""
    return SkewedGroups.probe(df, key).condense(df, transform, weight)

"""Versioned Parquet tables with atomic commits for recurring jobs.

Plain Parquet does not support row updates, and a job that fails while overwriting a folder loses
data. Each write therefore goes to a new folder and is committed by publishing a small versioned
manifest that lists the active folders. Readers see either the old or the new snapshot, and a
failed job is safe to retry. Committed files are immutable. A table supports one writer at a time,
and each run deletes the folders it wrote once they fall outside the retention window.
"""

from __future__ import annotations

import json
import sys
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Collection, Sequence
from dataclasses import asdict, dataclass
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    input_file_name,
    lit,
    rank,
    regexp_extract,
    struct,
)
from pyspark.sql.types import StructType

from worktrail.functions.columns import isin_with_pushdown
from worktrail.operators.skew import SkewedGroups
from worktrail.sources.files import OwnedFolder, StoragePath

# Number of previous versions to retain, since concurrent readers may still be using them.
RETAINED_VERSIONS = 100
# Tombstone column that marks a row's key as deleted.
REMOVED = "_removed"

_FOLDER_PREFIX = "write=w"
_YEAR_PREFIX = "year="
# Compaction skips a folder that exceeds the combined size of all newer folders by this factor.
_SIZE_RATIO = 4
# Maximum number of keys to push down to the Parquet reader for page skipping.
_MAX_PUSHED_KEYS = 1_000
_ROWS_PER_PAGE = 2_000

# Per table, maps each folder written by this run to the last superseded version that references it.
_own_folders: dict[str, dict[OwnedFolder, int]] = defaultdict(dict)


def source_folder_column() -> Column:
    """Return a ``folder`` column with the manifest folder of each ``AppendTable`` row."""
    pattern = f"({_FOLDER_PREFIX}[^/]*(/{_YEAR_PREFIX}[^/]*)?)/[^/]*$"
    return regexp_extract(input_file_name(), pattern, 1).alias("folder")


def _with_parents(folders: Sequence[str]) -> set[str]:
    return {*folders, *(folder.partition("/")[0] for folder in folders)}


@dataclass(frozen=True)
class Manifest:
    """Metadata for one table version. ``batch_id`` is the micro-batch that produced it, if any."""

    version: int
    folders: list[str]
    schema: dict
    batch_id: int | None
    key: str | None
    skewed: bool


class StoredTable:
    """Manages a table's manifests and data folders. Subclasses define the write operations."""

    _key: str | None = None
    _skewed = False

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._data = StoragePath(spark, f"{path}/data")
        self._manifests = StoragePath(spark, f"{path}/_manifests")
        self._needed_until = _own_folders[self._data.uri()]

    def manifest(self) -> Manifest | None:
        """Return the current manifest, or None if the table has never been written."""
        version = self._latest_version()
        if not version:
            return None
        return Manifest(**json.loads(self._manifest_file(version).read_text()))

    def exists(self) -> bool:
        return self._manifest_file(1).exists()

    def has_batch(self, batch_id: int) -> bool:
        """Return whether this batch is committed. A restarted stream replays only its last one."""
        current = self.manifest()
        return current is not None and current.batch_id == batch_id

    def read(self) -> DataFrame:
        """Read the current snapshot. Later commits do not affect the returned DataFrame."""
        return self._scan(*self._in_force())

    def unused_folders(self) -> list[str]:
        """List folders not referenced by the current version, including those from earlier runs.

        Call only when no writer is active, since its uncommitted folders would also be listed.
        """
        current = self.manifest()
        folders = current.folders if current else []
        referenced = _with_parents(folders)
        names = self._data.names() + [
            f"{parent}/{name}"
            for parent in sorted(referenced.difference(folders))
            for name in (self._data / parent).names()
            if name.startswith(_YEAR_PREFIX)
        ]
        return [str(self._data / name) for name in names if name not in referenced]

    def remove_superseded(self, retained_versions: int = RETAINED_VERSIONS) -> None:
        """Delete folders written by this run that no retained version references."""
        if current := self.manifest():
            self._remove_older(current, retained_versions)

    def _remove_older(self, current: Manifest, retained_versions: int) -> None:
        referenced = _with_parents(current.folders)
        for folder, version in list(self._needed_until.items()):
            if (
                folder.name not in referenced
                and version < current.version - retained_versions
            ):
                self._remove(folder)

    def _remove(self, folder: OwnedFolder) -> None:
        folder.remove()
        del self._needed_until[folder]

    def _manifest_file(self, version: int) -> StoragePath:
        return self._manifests / f"{version:012d}.json"

    def _latest_version(self) -> int:
        """Binary search the contiguous versions for the latest, avoiding a full manifest listing."""

        def is_missing(version: int) -> bool:
            return not self._manifest_file(version).exists()

        upper_bound = next(filter(is_missing, (2**power for power in count())))
        return bisect_left(
            range(1, upper_bound), True, lo=upper_bound // 2, key=is_missing
        )

    def _in_force(self) -> tuple[list[str], StructType]:
        current = self.manifest()
        if current is None:
            raise FileNotFoundError(f"no manifest in {self._manifests}")
        return current.folders, StructType.fromJson(current.schema)

    def _scan(self, folders: Sequence[str], schema: StructType) -> DataFrame:
        if not folders:
            return self._spark.createDataFrame([], schema).limit(0)
        reader = self._spark.read.schema(schema).option("basePath", str(self._data))
        return reader.parquet(*(f"{self._data}/{name}" for name in folders)).select(
            *schema.names
        )

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return df.write

    def _written(self, writer: DataFrameWriter) -> OwnedFolder:
        folder = OwnedFolder(self._spark, str(self._data), _FOLDER_PREFIX)
        self._needed_until[folder] = 0
        writer.parquet(str(folder), mode="append", compression="snappy")
        return folder

    def _write(self, df: DataFrame) -> list[str]:
        """Write ``df`` and return a list with the new folder's name, or ``[]`` if it has no rows."""
        folder = self._written(self._writer(df))
        if self._scan([folder.name], df.schema).isEmpty():
            self._remove(folder)
            return []
        return [folder.name]

    def _publish(
        self,
        base: Manifest | None,
        folders: list[str],
        schema: StructType,
        batch_id: int | None,
    ) -> None:
        """Commit ``folders`` as the version after ``base``. Fails on a concurrent commit."""
        if base is not None and (folders, batch_id) == (base.folders, base.batch_id):
            return
        version = base.version + 1 if base else 1
        schema_json = schema.jsonValue()
        manifest = Manifest(
            version, folders, schema_json, batch_id, self._key, self._skewed
        )
        referenced = _with_parents(base.folders if base else [])
        self._needed_until |= {
            f: version - 1 for f in self._needed_until if f.name in referenced
        }
        self._manifest_file(version).publish_text(json.dumps(asdict(manifest)))
        self._remove_older(manifest, RETAINED_VERSIONS)


class TotalsTable(StoredTable):
    """A small table of running totals, updated incrementally."""

    def add(self, deltas: DataFrame, key: str, batch_id: int | None = None) -> None:
        """Add all non-key columns to the totals per ``key``. Skips an already committed batch."""
        if batch_id is not None and self.has_batch(batch_id):
            return
        base = self.manifest()
        df = deltas.unionByName(self.read()) if base else deltas
        totals = df.groupBy(key).agg(
            *(F.sum(c).alias(c) for c in df.columns if c != key)
        )
        self._publish(base, self._write(totals), totals.schema, batch_id)


class AppendTable(StoredTable):
    """An append-only table. Above ``max_folders``, the smaller half of its folders is compacted."""

    def __init__(self, spark: SparkSession, path: str, max_folders: int = 256):
        super().__init__(spark, path)
        self._max_folders = max_folders

    def create_if_missing(self, schema: StructType) -> None:
        """Create an empty table if none exists, so it can be read before the first append."""
        if not self.exists():
            self._publish(None, [], schema, None)

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append a batch unless it is already committed."""
        if self.has_batch(batch_id):
            return
        base = self.manifest()
        folders = (base.folders if base else []) + self._write(df)
        if len(folders) > self._max_folders:
            folders.sort(key=lambda name: (self._data / name).size(), reverse=True)
            split = self._max_folders // 2
            folders[split:] = self._write(self._scan(folders[split:], df.schema))
        self._publish(base, folders, df.schema, batch_id)

    def read(self, folders: Sequence[str] | None = None) -> DataFrame:
        """Read the current snapshot or only the given ``folders``; see ``source_folder_column``."""
        active_folders, schema = self._in_force()
        return self._scan(active_folders if folders is None else folders, schema)

    def replace(self, folders: Collection[str], df: DataFrame, **write_options) -> None:
        """Replace the contents of ``folders`` with ``df`` without rewriting other folders."""
        base = self.manifest()
        retained = [folder for folder in base.folders if folder not in folders]
        self._publish(
            base, retained + self._write(df, **write_options), df.schema, base.batch_id
        )


class YearTable(AppendTable):
    """An ``AppendTable`` partitioned by ``year``, with automatic compaction disabled."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, max_folders=sys.maxsize)

    def stored_files(self) -> DataFrame:
        """Return the ``path`` and ``year`` of every data file on disk, active or not."""
        reader = self._spark.read.format("binaryFile")
        files = reader.load(
            str(self._data), recursiveFileLookup=True, pathGlobFilter="*.parquet"
        )
        year = regexp_extract("path", f"/{_YEAR_PREFIX}([^/]*)/[^/]*$", 1).try_cast(
            "int"
        )
        return files.select("path", year.alias("year"))

    def _write(self, df: DataFrame, rows_per_file: int = 0) -> list[str]:
        """Write ``df`` by year. With ``rows_per_file``, the caller must repartition it first."""
        partitioned = df if rows_per_file else df.hint("rebalance", "year")
        writer = partitioned.write.partitionBy("year").option(
            "maxRecordsPerFile", rows_per_file
        )
        year_folders = self._written(writer).subfolders(_YEAR_PREFIX)
        self._needed_until |= dict.fromkeys(year_folders, 0)
        return [folder.name for folder in year_folders]


class KeyedTable(StoredTable):
    """A merge-on-read table whose upserts replace all rows with the same key. Null is a valid key.

    An upsert writes only the incoming rows to a delta folder, and readers resolve each key from
    the latest folder that contains it. Above ``max_changes`` delta folders, similarly sized
    folders are compacted, which keeps write amplification low.

    Set ``skewed`` if a key can have very many rows; reads then probe for hot keys first.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: str,
        *,
        skewed: bool = False,
        max_changes: int = 8,
    ):
        super().__init__(spark, path)
        self._key = key
        self._skewed = skewed
        self._max_changes = max_changes

    def upsert(
        self,
        df: DataFrame,
        *,
        remove: Column | None = None,
        batch_id: int | None = None,
    ) -> None:
        """Upsert ``df``. Rows matching ``remove`` become tombstones that delete their key."""
        base = self.manifest()
        changes = df.withColumn(REMOVED, lit(False) if remove is None else remove)
        folders = (base.folders if base else []) + self._write(changes)
        if len(folders) > 1 + self._max_changes:
            folders = self._compact(folders, changes.schema)
        self._publish(base, folders, changes.schema, batch_id)

    def read(self, key_filter: Column | str = "true") -> DataFrame:
        """Read the current snapshot, applying the ``key_filter`` predicate to every folder."""
        return (
            self._newest(*self._in_force(), key_filter)
            .where(~col(REMOVED))
            .drop(REMOVED)
        )

    def _newest(
        self,
        folders: Sequence[str],
        schema: StructType,
        key_filter: Column | str = "true",
    ) -> DataFrame:
        def scan(folder_names: Sequence[str]) -> DataFrame:
            return self._scan(folder_names, schema).where(key_filter)

        base_df = scan(folders[:1])
        if len(folders) < 2:
            return base_df
        deltas = (
            scan([folder]).withColumn("_layer", lit(index))
            for index, folder in enumerate(folders[1:])
        )
        recency_window = Window.partitionBy(self._key).orderBy(desc("_layer"))
        latest_changes = (
            reduce(DataFrame.union, deltas)
            .withColumn("_age", rank().over(recency_window))
            .where(col("_age") == 1)
            .select(*schema.names)
        )
        # Wrap the join key in a struct for null-safe equality.
        join_key = struct(self._key).alias("_key")
        base_df = base_df.select("*", join_key)
        groups = (
            SkewedGroups.probe(base_df, "_key")
            if self._skewed
            else SkewedGroups(("_key",))
        )
        unchanged = groups.lookup(
            base_df, scan(folders[1:]).select(join_key), "left_anti"
        )
        return unchanged.select(*schema.names).union(latest_changes)

    def _compact(self, folders: list[str], schema: StructType) -> list[str]:
        """Compact from the oldest folder within ``_SIZE_RATIO`` of all newer folders combined."""
        sizes = [(self._data / name).size() for name in folders]
        eligible = (
            i
            for i, size in enumerate(sizes)
            if size <= _SIZE_RATIO * sum(sizes[i + 1 :])
        )
        split = next(eligible, len(folders) - 2)
        merged = self._newest(folders[split:], schema)
        return folders[:split] + self._write(
            merged if split else merged.where(~col(REMOVED))
        )


class SortedTable(KeyedTable):
    """A ``KeyedTable`` with few rows per key, sorted by key for efficient point lookups.

    If ``partition`` is set, the data is partitioned on disk by that column.
    """

    def __init__(
        self, spark: SparkSession, path: str, key: str, partition: str | None = None
    ):
        super().__init__(spark, path, key)
        self._partitions = [partition] if partition else []

    def rows_for(self, keys_df: DataFrame) -> DataFrame:
        """Return the current rows that match the non-null keys in ``keys_df``.

        Up to ``_MAX_PUSHED_KEYS`` keys are pushed down, reading about one page per key in each
        folder. Larger lookups fall back to a full table scan.
        """
        distinct_keys = keys_df.select(self._key).dropna().distinct()
        key_values = [key for (key,) in distinct_keys.take(_MAX_PUSHED_KEYS + 1)]
        if len(key_values) > _MAX_PUSHED_KEYS:
            snapshot = self.read()
            return snapshot.join(distinct_keys, self._key, "left_semi").select(
                *snapshot.columns
            )
        return self.read(isin_with_pushdown(self._key, key_values))

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        sort_cols = [*self._partitions, self._key]
        writer = (
            df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols).write
        )
        paged_writer = writer.option("parquet.page.row.count.limit", _ROWS_PER_PAGE)
        return paged_writer.partitionBy(*self._partitions)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the current snapshot of the table at ``path``, regardless of table type."""
    table = StoredTable(spark, path)
    current = table.manifest()
    if current and current.key:
        table = KeyedTable(spark, path, current.key, skewed=current.skewed)
    return table.read()

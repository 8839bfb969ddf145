"""Store token ids in raw binary shards, with constant-time lookup by document key.

A store is a directory of little-endian files:

* ``shard-N.ids``: concatenated document token ids with no metadata, suitable for memory mapping.
* ``shard-N.len``: the token count of each document in the shard, as unsigned 32-bit integers.
* ``index-N.mph``: a minimal perfect hash over one partition of the keys; see ``key_index``.
* ``manifest.json``: the token id dtype and file metadata. It is written last.
"""

from __future__ import annotations

import hashlib
import json
import math
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import asdict, dataclass
from functools import partial
from itertools import accumulate, chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    crc32,
    lit,
    md5,
    spark_partition_id,
    unhex,
    xxhash64,
)

from worktrail.functions.columns import named
from worktrail.llm.arrays import RaggedArray, lengths_to_offsets, run_offsets
from worktrail.llm.batches import (
    prepare_workers,
    sizes_of,
    slice_by_size,
    to_valid_utf8,
)
from worktrail.llm.storage import created, create_folder, open_input_file
from worktrail.llm.tokens.encoder import IdEncoder
from worktrail.llm.tokens.key_index import (
    RUN,
    split_digests,
    find_runs,
    read_records,
    write_index,
)
from worktrail.operators.skew import shuffle_partitions
from worktrail.sources.files import StoragePath
from worktrail.sources.scratch import materialize, scratch_scope

_MANIFEST = "manifest.json"
_LENGTH = np.dtype("<u4")
_DOC_LOCATION_SCHEMA = "digest binary, shard int, row long, offset long, n_ids long"
_RUN_SCHEMA = "offset long, n_ids long, first_row long, n_rows int, shard int"

Batches = Iterator[pa.RecordBatch]


def _digest(key: Column) -> Column:
    """Return the MD5 of the key as a string. Null hashes as 0xFF, which never occurs in UTF-8."""
    return unhex(md5(coalesce(key.cast("string").cast("binary"), lit(b"\xff"))))


def _shard_file(folder: str, shard: int, extension: str) -> str:
    return f"{folder}/shard-{shard:06d}.{extension}"


def _index_file(folder: str, partition_id: int) -> str:
    return f"{folder}/index-{partition_id:06d}.mph"


def _to_run_array(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    return np.asarray(
        np.rec.fromarrays([rows[name].to_numpy() for name in RUN.names], RUN)
    )


@dataclass(frozen=True)
class TokenStore:
    """Reader for a token store. ``shard_starts[n]`` is the total token count before shard n."""

    folder: str
    id_type: str
    shard_starts: list[int]
    keys_per_part: list[int]

    @classmethod
    def open(cls, uri: str) -> TokenStore:
        """Open the store at a URI or absolute local path. No Spark session is required."""
        with open_input_file(f"{uri}/{_MANIFEST}") as file:
            return cls(uri, **json.loads(file.read()))

    def _documents(self, shard: int, runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the offset and length of each document in the given runs of a shard."""
        offsets, lengths = (
            np.repeat(runs[name], runs["n_rows"]) for name in ("offset", "n_ids")
        )
        row_offsets = lengths_to_offsets(runs["n_rows"])
        for run_idx in np.flatnonzero(runs["n_rows"] > 1):
            run = runs[run_idx]
            rows = slice(row_offsets[run_idx], row_offsets[run_idx + 1])
            with open_input_file(_shard_file(self.folder, shard, "len")) as file:
                byte_offset = int(run["first_row"]) * _LENGTH.itemsize
                lengths[rows] = read_records(
                    file, byte_offset, _LENGTH, int(run["n_rows"])
                )
            offsets[rows] += lengths_to_offsets(lengths[rows])[:-1]
        return offsets, lengths

    def _read(
        self, shard: int, offsets: np.ndarray, lengths: np.ndarray
    ) -> RaggedArray:
        """Read document token ids, coalescing adjacent reads since each may be a remote request."""
        dtype = np.dtype(self.id_type)
        bounds = lengths_to_offsets(lengths)
        byte_offsets = (offsets * dtype.itemsize).tolist()
        id_offsets = bounds.tolist()
        with open_input_file(_shard_file(self.folder, shard, "ids")) as file:
            segments = [
                read_records(
                    file,
                    byte_offsets[start],
                    dtype,
                    id_offsets[end] - id_offsets[start],
                )
                for start, end in pairwise(run_offsets(offsets - bounds[:-1]).tolist())
            ]
        return RaggedArray(np.concatenate(segments), bounds)

    def get(self, key: int | str | None) -> list[np.ndarray]:
        """Return token ids for each document with ``key``, in a few small reads at any store size."""
        digest = hashlib.md5(b"\xff" if key is None else str(key).encode()).digest()
        partition_id = zlib.crc32(digest) % len(self.keys_per_part)
        if not self.keys_per_part[partition_id]:
            return []
        with open_input_file(_index_file(self.folder, partition_id)) as file:
            runs, _ = find_runs(file, split_digests(pa.array([digest])))
        return [
            ids
            for run_idx, shard in enumerate(runs["shard"].tolist())
            for ids in self._read(
                shard, *self._documents(shard, runs[run_idx : run_idx + 1])
            )
        ]

    def _locate(self, group_key: tuple, batches: Batches) -> Batches:
        partition_id = group_key[0].as_py()
        if not self.keys_per_part[partition_id]:
            return
        with open_input_file(_index_file(self.folder, partition_id)) as file:
            index = pa.BufferReader(file.read_buffer())
        for batch in batches:
            runs, key_indices = find_runs(index, split_digests(batch["digest"]))
            fields = {name: np.ascontiguousarray(runs[name]) for name in RUN.names}
            yield pa.record_batch({"key": batch["key"].take(key_indices), **fields})

    def _load_from_shard(self, locations: pa.RecordBatch, packed: bool) -> Batches:
        shard = locations["shard"][0].as_py()
        runs = _to_run_array(locations)
        key_indices = np.repeat(np.arange(len(runs)), runs["n_rows"])
        offsets, lengths = self._documents(shard, runs)
        for rows in slice_by_size(lengths):
            stored_ids = self._read(shard, offsets[rows], lengths[rows])
            ids = RaggedArray(stored_ids.values.astype("<i4"), stored_ids.offsets)
            yield pa.record_batch(
                {
                    "key": locations["key"].take(key_indices[rows]),
                    "start": offsets[rows] + self.shard_starts[shard],
                    "n_tokens": lengths[rows],
                    "ids": (
                        ids.to_binary().cast(pa.binary()) if packed else ids.to_lists()
                    ),
                }
            )

    def _load(self, packed: bool, batches: Batches) -> Batches:
        for batch in batches:
            for start, end in pairwise(run_offsets(batch["shard"].to_numpy()).tolist()):
                yield from self._load_from_shard(batch[start:end], packed)

    def fetch(
        self, keys_df: DataFrame, key: str = "doc_id", packed: bool = False
    ) -> DataFrame:
        """Return the key, ``start``, ``n_tokens`` and ``ids`` of documents matching ``keys_df``.

        ``start`` is the document's global token offset. ``ids`` is a list, or a binary string of
        little-endian 32-bit integers if ``packed`` is set. Unknown keys produce no rows, and
        requested keys are deduplicated. Only keys and offsets are shuffled, and each shard is
        read sequentially by a single task.
        """
        prepare_workers(keys_df.sparkSession)
        distinct_keys_df = keys_df.select(named(key).alias("key")).distinct()
        key_field = f"key {distinct_keys_df.dtypes[0][1]}"
        token_fields = (
            f"start long, n_tokens long, ids {'binary' if packed else 'array<int>'}"
        )

        def lookup_locations(
            group_key: tuple[pa.Scalar, ...], batches: Batches
        ) -> Batches:
            return self._locate(group_key, batches)

        return (
            distinct_keys_df.withColumn("digest", _digest(col("key")))
            .withColumn("part", crc32("digest") % len(self.keys_per_part))
            .groupBy("part")
            .applyInArrow(lookup_locations, f"{key_field}, {_RUN_SCHEMA}")
            .repartitionById(len(self.shard_starts), "shard")
            .sortWithinPartitions("shard", "offset")
            .mapInArrow(partial(self._load, packed), f"{key_field}, {token_fields}")
            .withColumnRenamed("key", key)
        )


def _encode_batches(
    batches: Iterable[pa.RecordBatch], encoder: IdEncoder, end_id: int
) -> Iterator[tuple[pa.Array, RaggedArray]]:
    for batch in batches:
        for rows in slice_by_size(sizes_of(batch["text"])):
            ids = encoder(batch["text"][rows])
            ids_with_eos = np.insert(ids.values, ids.offsets[1:], end_id)
            yield batch["digest"][rows], RaggedArray(
                ids_with_eos, lengths_to_offsets(ids.lengths + 1)
            )


def _write_shard(
    folder: str, encoder: Broadcast, end_id: int, batches: Batches
) -> Batches:
    """Write a sorted partition as one shard and yield each document's location."""
    if (first_batch := next(batches, None)) is None:
        return
    shard = TaskContext.get().partitionId()
    n_rows = 0
    n_ids = 0
    with (
        created(_shard_file(folder, shard, "ids")) as ids_file,
        created(_shard_file(folder, shard, "len")) as lengths_file,
    ):
        for digests, ids in _encode_batches(
            chain([first_batch], batches), encoder.value, end_id
        ):
            ids_file.write(ids.values.tobytes())
            lengths_file.write(ids.lengths.astype(_LENGTH).tobytes())
            yield pa.record_batch(
                {
                    "digest": digests,
                    "shard": np.full(len(ids), shard, np.int32),
                    "row": n_rows + np.arange(len(ids)),
                    "offset": n_ids + ids.offsets[:-1],
                    "n_ids": ids.lengths,
                }
            )
            n_rows, n_ids = n_rows + len(ids), n_ids + len(ids.values)


def _write_index(locations_df: DataFrame, folder: str, n_partitions: int) -> list[int]:
    """Write one index file per non-empty key partition and return each partition's key count."""

    def write_partition(group_key: tuple[pa.Scalar, ...], runs: pa.Table) -> pa.Table:
        partition_id = group_key[0].as_py()
        digests = runs["digest"].combine_chunks()
        with created(_index_file(folder, partition_id)) as file:
            write_index(file, split_digests(digests), _to_run_array(runs))
        return pa.table({"part": [partition_id], "n_keys": [len(digests.unique())]})

    key_counts = dict(
        locations_df.groupBy("digest", "shard")
        .agg(
            F.min("offset").alias("offset"),
            F.sum("n_ids").alias("n_ids"),
            F.min("row").alias("first_row"),
            count("*").alias("n_rows"),
        )
        .withColumn("part", crc32("digest") % n_partitions)
        .groupBy("part")
        .applyInArrow(write_partition, "part long, n_keys long")
        .collect()
    )
    return [key_counts.get(partition_id, 0) for partition_id in range(n_partitions)]


def write_token_store(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    key: str = "doc_id",
    text: str = "text",
    keys_per_index_file: int = 100_000,
    docs_per_shard: int = 250_000,
) -> TokenStore:
    """Tokenise each full text, append ``end_id``, and write the ids in ascending ``key`` order.

    ``path`` must not exist. One shard is written per non-empty shuffle partition, or more if the
    average shard would otherwise exceed ``docs_per_shard`` documents.

    A null or empty text is stored as just ``end_id``. Null keys are valid and sort first.
    Documents with duplicate keys are all stored, ordered by text hash, and may span shards.
    Task retries write identical bytes, and an empty DataFrame produces an empty store.
    """
    spark = docs.sparkSession
    encoder = IdEncoder(tokenizer_path)
    if not 0 <= end_id <= np.iinfo(encoder.id_type).max:
        raise ValueError(f"the end id {end_id} does not fit the tokenizer's ids")
    folder = create_folder(spark, path)
    prepare_workers(spark)
    write_shard = partial(
        _write_shard, folder, spark.sparkContext.broadcast(encoder), end_id
    )
    n_shards = math.ceil(docs.count() / docs_per_shard)
    # Without an explicit partition count, Spark coalesces small range partitions.
    partition_args = [n_shards] if n_shards > shuffle_partitions(spark) else []
    sorted_df = (
        docs.select(named(key).alias("key"), to_valid_utf8(text).alias("text"))
        .withColumns({"tie": xxhash64("text"), "salt": spark_partition_id()})
        .repartitionByRange(*partition_args, "key", "tie", "salt")
        .sortWithinPartitions("key", "tie")
        .select(_digest(col("key")).alias("digest"), "text")
    )
    with scratch_scope():
        locations_df = materialize(
            sorted_df.mapInArrow(write_shard, _DOC_LOCATION_SCHEMA)
        )
        shard_stats = (
            locations_df.groupBy("shard").agg(F.sum("n_ids"), count("*")).collect()
        )
        n_index_parts = math.ceil(
            sum(n_rows for _, _, n_rows in shard_stats) / keys_per_index_file
        )
        keys_per_part = _write_index(locations_df, folder, max(1, n_index_parts))
    shard_sizes = {shard: n_ids for shard, n_ids, _ in shard_stats}
    starts = accumulate(
        (shard_sizes.get(n, 0) for n in range(max(shard_sizes, default=0))), initial=0
    )
    store = TokenStore(folder, encoder.id_type.str, list(starts), keys_per_part)
    manifest = {
        name: value for name, value in asdict(store).items() if name != "folder"
    }
    (StoragePath(spark, path) / _MANIFEST).publish_text(json.dumps(manifest))
    return store

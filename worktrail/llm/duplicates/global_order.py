"""Sort each text's shingles by a global order, rarest first, and split that order into fragments.

A shingle's position in the order is its *rank*: its frequency class (the logarithm of its document
frequency) followed by a serial number. Each frequency class is one *fragment*.

Ranking takes two shuffles. The first groups postings by shingle and drops shingles that occur in
only one text, which is most of them. The second regroups the remaining ranks by text. Both pack
many postings into each *message*, at eight bytes per posting, since one row per posting would be
several times the size of the corpus.
"""

import math
from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, desc, monotonically_increasing_id

from worktrail.llm.arrays import RaggedArray, mix64, lengths_to_offsets, run_offsets
from worktrail.llm.batches import (
    prepare_workers,
    release_memory,
    sizes_of,
    slice_by_size,
)
from worktrail.llm.shingles import shingle_hashes
from worktrail.operators.skew import shuffle_partitions

# Bytes of input text per bucket. A task holds one bucket at a time, using about 10x this in memory.
BUCKET_BYTES_SETTING = "spark.worktrail.shingleBucketBytes"
DEFAULT_BUCKET_BYTES = 8 << 20

PARITY_WORDS = 4

_TASKS_PER_CORE = 16
_SERIAL_BITS = 57
_COMMON_MIN_DOC_FREQ = 4_000
_COMMON_MIN_SAMPLE_COUNT = 16
_MAX_COMMON = 1_000_000

# Per-text metadata, emitted so that texts with no shared shingles still appear in the output.
_ENTRY_DTYPE = np.dtype([("node", "<i8"), ("key", "V16"), ("size", "<i8")])
_PAYLOAD_COLUMNS = ("low", "high", "entries")
_MESSAGE_SCHEMA = "bucket int, is_home boolean, low binary, high binary, entries binary"
_RANKED_SCHEMA = """
    node long, key binary, size long, n_unique long, parities array<long>,
    segments array<struct<fragment int, ranks array<long>>>
"""

Batches = Iterator[pa.RecordBatch]


def _build_messages(
    buckets: np.ndarray, is_home: bool, **payloads: np.ndarray
) -> pa.Table:
    """Build one row per bucket, containing that bucket's ``payloads`` values as raw bytes."""
    buckets = buckets.astype(np.min_scalar_type(buckets.max(initial=0)))
    order = np.argsort(buckets, kind="stable")
    offsets = run_offsets(buckets[order])
    bucket_ids = buckets[order[offsets[:-1]]].astype(np.int32)
    columns = dict.fromkeys(
        _PAYLOAD_COLUMNS, pa.nulls(len(bucket_ids), pa.binary())
    ) | {
        name: RaggedArray(values[order], offsets).to_binary().cast(pa.binary())
        for name, values in payloads.items()
    }
    return pa.table(
        {"bucket": bucket_ids, "is_home": np.full(len(bucket_ids), is_home), **columns}
    )


def _route_to_node_buckets(
    nodes: np.ndarray, n_buckets: int, **payloads: np.ndarray
) -> pa.Table:
    return _build_messages(mix64(nodes.astype(np.uint64)) % n_buckets, True, **payloads)


def _read_payload(
    messages: pa.Table, name: str, kind: np.dtype = np.dtype(np.int64)
) -> np.ndarray:
    return RaggedArray.of_bytes(messages[name].combine_chunks(), kind).values


def _pack(values: np.ndarray, nodes: np.ndarray) -> dict[str, np.ndarray]:
    """Separate the bits that vary within a message from those that compress well in the shuffle."""
    return {
        "low": values << 16 | nodes & 0xFFFF,
        "high": nodes & ~0xFFFF | values >> 48,
    }


def _unpack(messages: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    low = _read_payload(messages, "low")
    high = _read_payload(messages, "high")
    return high << 48 | low >> 16 & 2**48 - 1, high & ~0xFFFF | low & 0xFFFF


def _ranks(doc_freqs: np.ndarray, bucket: int, n_buckets: int) -> np.ndarray:
    """Compute the ranks of a bucket's shingles. Common shingles are treated as one extra bucket."""
    serials = np.arange(len(doc_freqs)) * (n_buckets + 1) + bucket
    return np.log2(doc_freqs).astype(np.int64) << _SERIAL_BITS | serials


def _list_shingles(width: int, batches: Batches) -> Batches:
    for batch in batches:
        for chunk in slice_by_size(sizes_of(batch["text"])):
            shingle_sets, _ = shingle_hashes(batch["text"][chunk], width).tally()
            yield pa.record_batch({"shingle": shingle_sets.values.view(np.int64)})


def _estimate_common_shingles(texts: DataFrame, width: int) -> pa.Table:
    """Sample the texts to find shingles that occur in thousands of rows, with estimated counts.

    These hot keys have too many postings for one task to count. Any fixed order produces the same
    similar pairs, so the estimate is used as their frequency. A shingle excluded by the list's
    size limit accounts for at most about a millionth of all postings.
    """
    fraction = _COMMON_MIN_SAMPLE_COUNT / _COMMON_MIN_DOC_FREQ
    return (
        texts.select("text")
        .sample(fraction, seed=0)
        .mapInArrow(partial(_list_shingles, width), "shingle long")
        .groupBy("shingle")
        .agg((count("*") / fraction).alias("n_texts"))
        .where(col("n_texts") >= _COMMON_MIN_DOC_FREQ)
        .orderBy(desc("n_texts"))
        .limit(_MAX_COMMON)
        .toArrow()
    )


def _route_shingles(
    width: int, n_buckets: int, common: Broadcast, batches: Batches
) -> Batches:
    """Route shingles by hash, except common ones, which are ranked map-side and routed by node."""
    common_hashes = common.value["shingle"].combine_chunks().view(pa.uint64())
    common_ranks = _ranks(common.value["n_texts"].to_numpy(), n_buckets, n_buckets)
    for batch in batches:
        batch = batch.take(pc.index_in(batch["key"].unique(), value_set=batch["key"]))
        for chunk in slice_by_size(sizes_of(batch["text"])):
            shingle_sets, _ = shingle_hashes(batch["text"][chunk], width).tally()
            keys = RaggedArray.of_bytes(batch["key"][chunk], _ENTRY_DTYPE["key"]).values
            entries = np.rec.fromarrays(
                [batch["node"][chunk], keys, shingle_sets.lengths], _ENTRY_DTYPE
            )
            yield from _route_to_node_buckets(
                entries["node"], n_buckets, entries=entries
            ).to_batches()

            nodes = np.repeat(entries["node"], shingle_sets.lengths)
            common_idx = (
                pc.index_in(shingle_sets.values, value_set=common_hashes)
                .fill_null(-1)
                .to_numpy()
            )
            ranked = _pack(
                common_ranks[common_idx[common_idx >= 0]], nodes[common_idx >= 0]
            )
            yield from _route_to_node_buckets(
                nodes[common_idx >= 0], n_buckets, **ranked
            ).to_batches()

            # 48 hash bits are enough to identify a shingle within its bucket.
            hashes = shingle_sets.values[common_idx < 0]
            unranked = _pack((hashes >> 16).view(np.int64), nodes[common_idx < 0])
            yield from _build_messages(
                hashes % n_buckets, False, **unranked
            ).to_batches()


def _rank_shared_shingles(messages: pa.Table, n_buckets: int) -> pa.Table:
    """Compute document frequencies and route the ranks of shared shingles to their node buckets."""
    shingles, nodes = _unpack(messages.filter(pc.invert(messages["is_home"])))
    order = np.argsort(shingles)
    doc_freqs = np.diff(run_offsets(shingles[order]))
    nodes = nodes[order[np.repeat(doc_freqs > 1, doc_freqs)]]
    doc_freqs = doc_freqs[doc_freqs > 1]
    ranks = np.repeat(
        _ranks(doc_freqs, messages["bucket"][0].as_py(), n_buckets), doc_freqs
    )
    node_order = np.argsort(nodes)
    shared = _route_to_node_buckets(
        nodes[node_order], n_buckets, **_pack(ranks[node_order], nodes[node_order])
    )
    return pa.concat_tables(
        [shared, messages.filter(messages["is_home"]).cast(shared.schema)]
    )


def _compute_parity_bitmaps(rank_sets: RaggedArray) -> pa.Array:
    """Build a parity bitmap for each set by toggling one hashed bit per rank."""
    words = np.zeros(len(rank_sets) * PARITY_WORDS, np.uint64)
    hashes = mix64(rank_sets.values.view(np.uint64))
    word_indices = rank_sets.owners() * PARITY_WORDS + (hashes % PARITY_WORDS).astype(
        np.int64
    )
    np.bitwise_xor.at(words, word_indices, 1 << (hashes >> 58))
    return RaggedArray(
        words.view(np.int64), np.arange(len(rank_sets) + 1) * PARITY_WORDS
    ).to_lists()


def _split_into_segments(messages: pa.Table, threshold: Fraction) -> pa.Table:
    entries = np.sort(_read_payload(messages, "entries", _ENTRY_DTYPE), order="node")
    ranks, nodes = _unpack(messages)
    rows = np.searchsorted(entries["node"], nodes)
    n_shared = np.bincount(rows, minlength=len(entries))
    can_match = (
        n_shared * threshold.denominator >= entries["size"] * threshold.numerator
    )
    eligible = np.flatnonzero(can_match[rows])
    rank_sets, _ = RaggedArray(
        ranks[eligible[np.argsort(rows[eligible])]],
        lengths_to_offsets(n_shared * can_match),
    ).tally()
    fragments = (rank_sets.values >> _SERIAL_BITS).astype(np.int32)
    segment_offsets = run_offsets(rank_sets.owners(), fragments)
    segments = pa.StructArray.from_arrays(
        [
            fragments[segment_offsets[:-1]],
            RaggedArray(rank_sets.values, segment_offsets).to_lists(),
        ],
        ["fragment", "ranks"],
    )
    text_offsets = pa.array(
        np.searchsorted(segment_offsets, rank_sets.offsets), pa.int32()
    )
    return pa.table(
        {
            "node": entries["node"].copy(),
            "key": pa.array(entries["key"].tolist(), pa.binary()),
            "size": entries["size"].copy(),
            "n_unique": entries["size"] - n_shared,
            "parities": _compute_parity_bitmaps(rank_sets),
            "segments": pa.ListArray.from_arrays(text_offsets, segments),
        }
    )


def rank_texts(
    texts: DataFrame, n_bytes: int, width: int, threshold: Fraction
) -> DataFrame:
    """Rank the shingles of ``texts``, which has ``n_bytes`` of ``text`` and a 16-byte ``key`` per row.

    Returns a row with a unique ``node`` for each key; duplicates in different batches get separate
    rows. ``size`` counts the text's distinct shingles, and ``n_unique`` counts those found in no
    other node, which sort first. ``segments`` holds the sorted ranks of the rest, grouped by
    ``fragment``, and is empty if the text has too many unique shingles to reach ``threshold``. The
    Hamming distance between two texts' ``parities`` is a lower bound on the number of ranks in
    which their segments differ.

    The bucket count scales with ``n_bytes``, so task memory does not grow with the corpus. The task
    count scales with the cluster, since the number of shuffle blocks is quadratic in it.
    """
    spark = texts.sparkSession
    prepare_workers(spark)
    bucket_bytes = int(spark.conf.get(BUCKET_BYTES_SETTING, str(DEFAULT_BUCKET_BYTES)))
    n_buckets = max(math.ceil(n_bytes / bucket_bytes), shuffle_partitions(spark))
    target_tasks = _TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    n_tasks = min(n_buckets, max(target_tasks, shuffle_partitions(spark)))
    common = spark.sparkContext.broadcast(_estimate_common_shingles(texts, width))

    def rank_bucket(messages: pa.Table) -> pa.Table:
        shared = _rank_shared_shingles(messages, n_buckets)
        release_memory()
        return shared

    def build_segments(messages: pa.Table) -> pa.Table:
        ranked = _split_into_segments(messages, threshold)
        release_memory()
        return ranked

    return (
        # Sort so that duplicates in a partition are adjacent and node ids are stable on task retry.
        texts.sortWithinPartitions("key")
        .withColumn("node", monotonically_increasing_id())
        .mapInArrow(partial(_route_shingles, width, n_buckets, common), _MESSAGE_SCHEMA)
        .repartitionById(n_tasks, "bucket")
        .groupBy("bucket")
        .applyInArrow(rank_bucket, _MESSAGE_SCHEMA)
        .repartitionById(n_tasks, "bucket")
        .groupBy("bucket")
        .applyInArrow(build_segments, _RANKED_SCHEMA)
    )

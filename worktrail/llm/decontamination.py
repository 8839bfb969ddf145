"""Detect and remove documents that contain passages from a benchmark's test items."""

import math
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_union,
    coalesce,
    col,
    collect_list,
    flatten,
    octet_length,
    pmod,
    sha2,
    size,
    sort_array,
    struct,
    xxhash64,
)

from worktrail.functions.columns import named, unique_column_name
from worktrail.llm.arrays import RaggedArray, concat_ranges
from worktrail.llm.batches import annotate, to_valid_utf8
from worktrail.llm.words import PUNCTUATION_TABLE, split_words
from worktrail.llm.wu_manber import WuManber
from worktrail.operators.skew import SkewedGroups
from worktrail.sources.scratch import materialize

WINDOW_WORDS = 13
CONTAMINATED_PERCENT = 5
BLOCK_BYTES = 4 << 20


def _deduplicate_per_row(
    rows: np.ndarray, values: np.ndarray, n_rows: int
) -> RaggedArray:
    """Return each row's sorted distinct values. Row indices and values must be below 2**31."""
    pairs = np.unique(rows.astype(np.int64) << 32 | values)
    return RaggedArray.of_owners(pairs.astype(np.int32), pairs >> 32, n_rows)


class WindowSearch:
    """Searches batches of texts for word windows (n-grams) from benchmark items.

    Words are encoded as indices into the items' vocabulary, so matching is exact. Each window length
    has its own Wu-Manber tables; otherwise one very short item would limit every shift distance.
    """

    def __init__(self, item_ids: pa.Array, texts: pa.Array, window: int):
        words = split_words(texts, PUNCTUATION_TABLE)
        self._item_ids = item_ids
        self._vocabulary = words.strings.unique()
        items = words.numbered(self._vocabulary)
        widths = np.minimum(items.lengths, window)
        self._searches = [
            self._prepare(items, np.flatnonzero(widths == width), width)
            for width in np.unique(widths[widths > 0])
        ]

    @staticmethod
    def _prepare(
        items: RaggedArray, item_indices: np.ndarray, width: int
    ) -> tuple[WuManber, RaggedArray]:
        """Build a matcher for the selected items' distinct windows and a pattern-to-items index."""
        n_windows = items.lengths[item_indices] - width + 1
        windows = items.values[
            concat_ranges(items.offsets[item_indices], n_windows)[:, None]
            + np.arange(width)
        ]
        patterns, pattern_ids = np.unique(windows, axis=0, return_inverse=True)
        items_by_pattern = _deduplicate_per_row(
            pattern_ids, np.repeat(item_indices, n_windows), len(patterns)
        )
        return WuManber(patterns), items_by_pattern

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, pa.Array, pa.Array]:
        docs = split_words(texts, PUNCTUATION_TABLE).numbered(self._vocabulary)
        is_hit = np.zeros(len(docs.values), bool)
        doc_indices = [np.zeros(0, int)]
        item_indices = [np.zeros(0, int)]
        for matcher, items_by_pattern in self._searches:
            starts, pattern_ids = matcher.search(docs.values)
            rows = docs.owners_at(starts)
            within_doc = starts + matcher.length <= docs.offsets[rows + 1]
            is_hit[starts[within_doc, None] + np.arange(matcher.length)] = True
            matched_patterns = _deduplicate_per_row(
                rows[within_doc], pattern_ids[within_doc], len(docs)
            )
            matched_items = items_by_pattern.take(matched_patterns.values)
            doc_indices.append(
                np.repeat(matched_patterns.owners(), matched_items.lengths)
            )
            item_indices.append(matched_items.values)
        hits = np.flatnonzero(is_hit)
        rows = docs.owners_at(hits)
        hit_words = RaggedArray.of_owners(
            (hits - docs.offsets[rows]).astype(np.int32), rows, len(docs)
        )
        hit_items = _deduplicate_per_row(
            np.concatenate(doc_indices), np.concatenate(item_indices), len(docs)
        )
        item_ids = pa.ListArray.from_arrays(
            pa.array(hit_items.offsets, pa.int32()),
            self._item_ids.take(hit_items.values),
        )
        return docs.lengths, hit_words.to_lists(), item_ids


def _scan(docs: DataFrame, items: DataFrame, text: str, window: int) -> DataFrame:
    block = items.toArrow()
    search = WindowSearch(
        block["item_id"].combine_chunks(), block["text"].combine_chunks(), window
    )
    schema = f"n_words long, hit_words array<int>, item_ids array<{items.dtypes[0][1]}>"
    return annotate(docs, [text], schema, search)


def _scan_in_blocks(
    docs: DataFrame, blocks: list[DataFrame], text: str, window: int
) -> DataFrame:
    """Scan the documents once per block. Passes after the first keep only rows with hits."""
    scan = partial(_scan, text=text, window=window)
    scanned = scan(docs, blocks[0])
    if len(blocks) == 1:
        return scanned
    join_key = unique_column_name(scanned, "_text_key")
    extra_col = unique_column_name(scanned, "_more")
    digest = sha2(named(text), 256).alias(join_key)
    array_cols = ("hit_words", "item_ids")
    block_hits = [
        materialize(
            scan(docs, block).where(size("hit_words") > 0).select(digest, *array_cols)
        )
        for block in blocks[1:]
    ]
    extra_hits = (
        reduce(DataFrame.union, block_hits)
        .distinct()
        .groupBy(join_key)
        .agg(
            struct(
                *(flatten(collect_list(name)).alias(name) for name in array_cols)
            ).alias(extra_col)
        )
    )
    merged_cols = {
        name: array_union(name, coalesce(col(extra_col)[name], col(name)))
        for name in array_cols
    }
    by_digest = SkewedGroups.probe(docs.select(digest), join_key)
    joined = by_digest.lookup(scanned.withColumn(join_key, digest), extra_hits, "left")
    return joined.withColumns(merged_cols).drop(join_key, extra_col)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    window: int = WINDOW_WORDS,
    percent: int = CONTAMINATED_PERCENT,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add each document's overlap with the items (``item_id``, ``text``) in ``benchmark``.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A window
    is ``window`` consecutive words of an item, or all words of a shorter item. Added columns:

    * ``n_words``, and ``hit_words``, the positions of the ``n_hit`` words covered by a match;
    * ``item_ids``: the sorted distinct ids of the items with a matching window;
    * ``contaminated``: true if there is a match and at least ``percent`` percent of words match.

    Null text in a document or an item is treated as empty. Items with a null id still match, but
    are omitted from ``item_ids``. The benchmark is broadcast in blocks of about ``block_bytes``,
    each requiring a pass over the documents; with a single block, the documents are not shuffled.
    """
    items = benchmark.select("item_id", to_valid_utf8("text").alias("text"))
    items = items.where(col("text").isNotNull()).distinct()
    n_blocks = math.ceil(
        (items.agg(F.sum(octet_length("text"))).first()[0] or 1) / block_bytes
    )
    block_id = pmod(xxhash64("item_id", "text"), n_blocks)
    blocks = [items.where(block_id == i) for i in range(n_blocks)]
    n_hit = size("hit_words").cast("long")
    return _scan_in_blocks(docs, blocks, text, window).withColumns(
        {
            "hit_words": sort_array("hit_words"),
            "item_ids": sort_array(array_distinct(array_compact("item_ids"))),
            "n_hit": n_hit,
            "contaminated": (n_hit > 0) & (100 * n_hit >= percent * col("n_words")),
        }
    )

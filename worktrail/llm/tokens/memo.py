"""Cache tokenisation results to avoid recomputing repeated text chunks."""

from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from worktrail.llm.batches import sizes_of, slice_by_size

_MAX_CACHED_CHUNK_LENGTH = 48
_BATCH_BYTES = 1 << 17


class ChunkCache:
    """Caches the results of ``compute`` for up to ``capacity`` short chunks.

    Entries are stored in two Arrow arrays, which use far less memory than a dict. On overflow,
    the newer half is evicted, because frequent chunks tend to be seen early.
    """

    def __init__(
        self,
        compute: Callable[[list[bytes]], Iterable],
        kind: pa.DataType,
        capacity: int = 300_000,
    ):
        self._compute = compute
        self._capacity = capacity
        self._chunks = pa.array([], pa.large_binary())
        self._results = pa.array([], kind)

    def _places(self, distinct_chunks: pa.Array) -> np.ndarray:
        """Return each chunk's cache index, or -1. The batch is hashed as it is the smaller side."""
        batch_indices = pc.index_in(self._chunks, value_set=distinct_chunks)
        indices = np.full(len(distinct_chunks), -1)
        indices[batch_indices.drop_null().to_numpy()] = pc.indices_nonzero(
            batch_indices.is_valid()
        ).to_numpy()
        return indices

    def _learn(self, uncached: pa.Array) -> pa.Array:
        """Compute results for uncached chunks and add the short chunks to the cache."""
        sizes = sizes_of(uncached)
        dtype = self._results.type
        chunk_list = uncached.to_numpy(zero_copy_only=False).tolist()
        batches = (
            self._compute(chunk_list[rows])
            for rows in slice_by_size(sizes, _BATCH_BYTES)
        )
        results = pa.chunked_array(
            [pa.array(batch, dtype) for batch in batches], dtype
        ).combine_chunks()
        is_cacheable = pa.array(sizes <= _MAX_CACHED_CHUNK_LENGTH)
        self._chunks = pa.concat_arrays([self._chunks, uncached.filter(is_cacheable)])
        self._results = pa.concat_arrays([self._results, results.filter(is_cacheable)])
        if len(self._chunks) > self._capacity:
            retained = slice(self._capacity // 2)
            self._chunks, self._results = (
                self._chunks[retained],
                self._results[retained],
            )
        return results

    def __call__(self, chunks: pa.Array) -> pa.Array:
        """Return the result for each element of a binary array, computing any cache misses."""
        encoded = chunks.cast(pa.large_binary()).dictionary_encode()
        cached = self._results
        indices = self._places(encoded.dictionary)
        misses = np.flatnonzero(indices < 0)
        indices[misses] = len(cached) + np.arange(len(misses))
        results = pa.concat_arrays(
            [cached, self._learn(encoded.dictionary.take(misses))]
        )
        return results.take(indices).take(encoded.indices)

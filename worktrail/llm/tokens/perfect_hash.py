"""Minimal perfect hashing using hash-and-displace: map n keys to unique slots 0 to n - 1.

Keys are hashed into buckets with an average size of two. Each bucket has a *pilot*, a seed that
maps its keys to free slots. Single-key buckets encode their slot directly as a negative pilot. A
slot lookup therefore takes one read. Each key is a digest stored as a row of two uint64 values.
"""

from itertools import count

import numpy as np

from worktrail.llm.arrays import mix64, lengths_to_offsets


def n_buckets(n_keys: int) -> int:
    return n_keys // 2 + 1


def bucket_of(keys: np.ndarray, n_keys: int) -> np.ndarray:
    return (mix64(keys[..., 0]) % n_buckets(n_keys)).astype(np.int64)


def slot_of(keys: np.ndarray, pilots: np.ndarray, n_keys: int) -> np.ndarray:
    """Return each key's slot, given its bucket's pilot. Unknown keys map to an arbitrary slot."""
    hashed = (
        mix64(mix64(keys[..., 0] + pilots.astype(np.uint64)) ^ keys[..., 1]) % n_keys
    )
    return np.where(pilots < 0, ~pilots, hashed.astype(np.int64))


def find_pilots(keys: np.ndarray) -> np.ndarray:
    """Find a pilot for each bucket. The keys must be distinct.

    Buckets are processed largest first. Each candidate pilot is tested on all pending buckets of
    the same size at once, and assigned to those whose slots are free and claimed by no other key.
    """
    n_keys = len(keys)
    buckets = bucket_of(keys, n_keys)
    keys = keys[np.argsort(buckets, kind="stable")]
    sizes = np.bincount(buckets, minlength=n_buckets(n_keys))
    bucket_offsets = lengths_to_offsets(sizes)
    pilots = np.zeros(len(sizes), np.int32)
    is_free = np.ones(n_keys, bool)
    slot_owners = np.zeros(n_keys, np.int64)
    for size in range(sizes.max(), 1, -1):
        pending = np.flatnonzero(sizes == size)
        for pilot in count(1):
            if not len(pending):
                break
            key_indices = bucket_offsets[pending, None] + np.arange(size)
            slots = slot_of(keys[key_indices], np.array([pilot]), n_keys)
            slot_owners[slots] = key_indices
            is_placed = (is_free[slots] & (slot_owners[slots] == key_indices)).all(
                axis=1
            )
            pilots[pending[is_placed]], is_free[slots[is_placed]] = pilot, False
            pending = pending[~is_placed]
    pilots[sizes == 1] = ~np.flatnonzero(is_free)
    return pilots

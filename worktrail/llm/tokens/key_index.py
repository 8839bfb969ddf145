"""Read and write token store index files, which map a key to its documents in four reads.

All numbers are little-endian. The file layout is, in order: the number of keys (8 bytes), one
``PILOT`` per perfect hash bucket, one ``SLOT`` per key, and the ``RUN`` records.

A key is identified by the MD5 digest of its text. Its slot stores the second half of the digest as a
fingerprint, used to reject keys that are not in the index. A run is the consecutive documents for
one key in one shard; a unique key has a single run of one document.
"""

import numpy as np
import pyarrow as pa

from worktrail.llm.arrays import RaggedArray, concat_ranges, run_offsets
from worktrail.llm.tokens import perfect_hash

COUNT = np.dtype("<i8")
PILOT = np.dtype("<i4")
SLOT = np.dtype([("fingerprint", "<u8"), ("first_run", "<i4"), ("n_runs", "<i4")])
RUN = np.dtype(
    [
        ("offset", "<i8"),
        ("n_ids", "<i8"),
        ("first_row", "<i8"),
        ("n_rows", "<i4"),
        ("shard", "<i4"),
    ]
)


def split_digests(digests: pa.Array) -> np.ndarray:
    return RaggedArray.of_bytes(digests, "<u8").values.reshape(-1, 2)


def write_index(file: pa.NativeFile, digests: np.ndarray, runs: np.ndarray) -> None:
    """Write an index of ``runs`` by key digest. The output does not depend on the input order."""
    order = np.lexsort((runs["shard"], *digests.T))
    digests, runs = digests[order], runs[order]
    key_offsets = run_offsets(*digests.T)
    keys = digests[key_offsets[:-1]]
    pilots = perfect_hash.find_pilots(keys)
    slot_indices = perfect_hash.slot_of(
        keys, pilots[perfect_hash.bucket_of(keys, len(keys))], len(keys)
    )
    slots = np.zeros(len(keys), SLOT)
    slots[slot_indices] = np.rec.fromarrays(
        [keys[:, 1], key_offsets[:-1], np.diff(key_offsets)], SLOT
    )
    for section in (np.array([len(keys)], COUNT), pilots.astype(PILOT), slots, runs):
        file.write(section.tobytes())


def read_records(
    file: pa.NativeFile, offset: int, dtype: np.dtype, count: int
) -> np.ndarray:
    file.seek(offset)
    return np.frombuffer(file.read_buffer(count * dtype.itemsize), dtype, count)


def _read_records_at(
    file: pa.NativeFile, section_offset: int, dtype: np.dtype, indices: np.ndarray
) -> np.ndarray:
    """Read a section's records at ``indices`` with a single range read that covers them all."""
    start, end = (
        (int(indices.min()), int(indices.max()) + 1) if len(indices) else (0, 0)
    )
    return read_records(
        file, section_offset + start * dtype.itemsize, dtype, end - start
    )[indices - start]


def find_runs(
    file: pa.NativeFile, digests: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the runs for keys found in the index, and the position of each run's key in ``digests``."""
    n_keys = int(read_records(file, 0, COUNT, 1)[0])
    slots_start = COUNT.itemsize + perfect_hash.n_buckets(n_keys) * PILOT.itemsize
    runs_start = slots_start + n_keys * SLOT.itemsize
    pilots = _read_records_at(
        file, COUNT.itemsize, PILOT, perfect_hash.bucket_of(digests, n_keys)
    )
    slots = _read_records_at(
        file, slots_start, SLOT, perfect_hash.slot_of(digests, pilots, n_keys)
    )
    n_runs = np.where(slots["fingerprint"] == digests[:, 1], slots["n_runs"], 0)
    runs = _read_records_at(
        file, runs_start, RUN, concat_ranges(slots["first_run"], n_runs)
    )
    return runs, np.repeat(np.arange(len(digests)), n_runs)

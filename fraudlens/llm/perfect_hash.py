"""Minimal perfect hashing with the hash-and-displace algorithm.

``n`` distinct 64-bit keys are hashed into ``n`` buckets, each storing one integer, its *pilot*.
For a multi-key bucket, the pilot is a seed that hashes its keys to free slots. A single-key bucket
encodes one of the remaining slots directly as a negative pilot. A lookup reads only one pilot.
"""

import numpy as np

from fraudlens.llm.arrays import mix64, lengths_to_offsets


def compute_buckets(keys: np.ndarray, size: int) -> np.ndarray:
    """Hash each key to one of ``size`` buckets."""
    return (mix64(keys) % np.uint64(size)).astype(np.int64)


def compute_slots(keys: np.ndarray, pilots: np.ndarray, size: int) -> np.ndarray:
    """Return each key's slot given its bucket's pilot. Unknown keys map to an arbitrary slot."""
    return np.where(
        pilots < 0, ~pilots, compute_buckets(mix64(keys) ^ mix64(pilots), size)
    )


def find_pilots(keys: np.ndarray) -> np.ndarray:
    """Find pilots that map distinct keys one-to-one onto ``range(len(keys))``."""
    size = len(keys)
    if len(np.unique(keys)) < size:
        raise ValueError("the keys of a perfect hash function must be distinct")
    buckets = compute_buckets(keys, size)
    bucket_sizes = np.bincount(buckets, minlength=size)
    keys = keys[np.argsort(buckets)]
    bucket_offsets = lengths_to_offsets(bucket_sizes)
    pilots = np.zeros(size, np.int32)
    occupied = np.zeros(size, bool)

    # Place the largest buckets first, vectorizing the pilot search over buckets of equal size.
    for bucket_size in range(bucket_sizes.max(initial=0), 1, -1):
        pending = np.flatnonzero(bucket_sizes == bucket_size)
        while len(pending):
            bucket_keys = keys[bucket_offsets[pending, None] + np.arange(bucket_size)]
            slots = compute_slots(bucket_keys, pilots[pending, None], size)
            _, inverse, slot_counts = np.unique(
                slots, return_inverse=True, return_counts=True
            )
            has_collision = (
                occupied[slots] | (slot_counts[inverse].reshape(slots.shape) > 1)
            ).any(axis=1)
            occupied[slots[~has_collision]] = True
            pending = pending[has_collision]
            pilots[pending] += 1
    pilots[bucket_sizes == 1] = ~np.flatnonzero(~occupied)
    return pilots

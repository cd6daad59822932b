"""Minimal perfect hashing using hash-and-displace (Belazzougui et al., 2009).

Keys are hashed into small buckets. Each bucket is assigned a pilot, a value that maps its keys to
slots without collisions. `n` keys fill exactly the slots 0 to `n - 1`, and a lookup reads one pilot.
"""

from __future__ import annotations

from itertools import count

import numpy as np

from stationflow.llm.arrays import lengths_to_offsets, splitmix64

KEYS_PER_BUCKET = 2
_PILOTS_PER_TRY = 64


def bucket_count(n_keys: int) -> int:
    return n_keys // KEYS_PER_BUCKET + 1


def assign_buckets(hashes: np.ndarray, n_keys: int) -> np.ndarray:
    """Return each key's bucket index, which selects its pilot."""
    return (splitmix64(~hashes) % bucket_count(n_keys)).astype(np.int64)


def assign_slots(hashes: np.ndarray, pilots: np.ndarray, n_keys: int) -> np.ndarray:
    """Return each key's slot. A negative pilot directly encodes the slot of a single-key bucket."""
    displaced = (splitmix64(hashes ^ splitmix64(pilots)) % n_keys).astype(np.int64)
    return np.where(pilots < 0, ~pilots, displaced)


def find_pilots(hashes: np.ndarray) -> np.ndarray:
    """Find pilots for distinct 64-bit keys, placing large buckets first while most slots are free."""
    n_keys = len(hashes)
    if len(np.unique(hashes)) < n_keys:
        raise ValueError("a perfect hash needs distinct keys")
    buckets = assign_buckets(hashes, n_keys)
    sizes = np.bincount(buckets, minlength=bucket_count(n_keys))
    bucketed_hashes = hashes[np.argsort(buckets)]
    offsets = lengths_to_offsets(sizes)
    pilots = np.zeros(len(sizes), np.int32)
    occupied = np.zeros(n_keys, bool)

    for bucket in np.argsort(-sizes, kind="stable")[: np.count_nonzero(sizes > 1)]:
        keys = bucketed_hashes[offsets[bucket] : offsets[bucket + 1]]
        for first_pilot in count(0, _PILOTS_PER_TRY):
            candidates = np.arange(first_pilot, first_pilot + _PILOTS_PER_TRY)
            slots = np.sort(assign_slots(keys, candidates[:, None], n_keys))
            collision_free = ~occupied[slots].any(axis=1) & (
                slots[:, 1:] != slots[:, :-1]
            ).all(axis=1)
            if collision_free.any():
                pilots[bucket] = candidates[collision_free.argmax()]
                occupied[slots[collision_free.argmax()]] = True
                break
    pilots[sizes == 1] = ~np.flatnonzero(~occupied)
    return pilots

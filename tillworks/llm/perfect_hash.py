"""Minimal perfect hashing with the hash-and-displace algorithm (Belazzougui, Botelho and Dietzfelbinger, 2009)."""

from dataclasses import dataclass
from itertools import count

import numpy as np

from tillworks.llm.arrays import mix64, lengths_to_offsets, sorted_distinct

KEYS_PER_BUCKET = 2
PILOTS_PER_TRY = 32


@dataclass(frozen=True)
class PerfectHash:
    """Maps each of ``size`` known 64-bit keys to a unique slot below ``size``. Unknown keys map to arbitrary slots.

    Each bucket stores a pilot value that displaces all its keys to free slots. A single-key bucket stores
    the bitwise complement of the slot instead.
    """

    size: int
    pilots: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray) -> "PerfectHash":
        if len(sorted_distinct(keys)) < len(keys):
            raise ValueError("The keys of a perfect hash must differ")
        pilots = np.zeros(len(keys) // KEYS_PER_BUCKET + 1, np.int64)
        buckets = (keys % len(pilots)).astype(np.int64)
        bucket_sizes = np.bincount(buckets, minlength=len(pilots))
        grouped_keys = keys[np.argsort(buckets)]
        offsets = lengths_to_offsets(bucket_sizes)
        occupied = np.zeros(len(keys), bool)
        for bucket in np.argsort(-bucket_sizes, kind="stable")[
            : np.count_nonzero(bucket_sizes > 1)
        ]:
            pilots[bucket], slots = _find_pilot(
                grouped_keys[offsets[bucket] : offsets[bucket + 1]], occupied
            )
            occupied[slots] = True
        pilots[bucket_sizes == 1] = ~np.flatnonzero(~occupied)
        return cls(len(keys), pilots)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        pilots = self.pilots[keys % len(self.pilots)]
        return np.where(pilots < 0, ~pilots, _displace(keys, pilots, self.size))


def _displace(keys: np.ndarray, pilots: np.ndarray, size: int) -> np.ndarray:
    return (mix64(keys ^ pilots.astype(np.uint64)) % size).astype(np.int64)


def _find_pilot(keys: np.ndarray, occupied: np.ndarray) -> tuple[int, np.ndarray]:
    """Return the smallest pilot that maps the keys to distinct free slots, along with those slots."""
    for first_pilot in count(0, PILOTS_PER_TRY):
        slots = _displace(
            keys,
            np.arange(first_pilot, first_pilot + PILOTS_PER_TRY)[:, None],
            len(occupied),
        )
        for row in np.flatnonzero(~occupied[slots].any(axis=1)):
            if len(set(slots[row].tolist())) == len(keys):
                return first_pilot + row, slots[row]

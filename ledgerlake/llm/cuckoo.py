"""A cuckoo filter for 64-bit hashes that uses two bytes per slot and supports deletion.

It has no false negatives and a false positive rate of at most about 1 in 8,000 (Fan, Andersen,
Kaminsky and Mitzenmacher, CoNEXT 2014).
"""

from random import Random
from typing import Self

import numpy as np

_SLOTS_PER_BUCKET = 4
_SLOT_TYPE = "<u2"
_EMPTY_SLOT = 0
_MAX_FINGERPRINT = 0xFFFF
_MAX_EVICTIONS = 500
_HASH_MULTIPLIER = 0x5BD1E995


class CuckooFilter:
    """Stores a 16-bit fingerprint of each key in one of two candidate buckets.

    Either bucket index can be derived from the other and the fingerprint.
    """

    def __init__(self, slots: bytes):
        self._buckets = np.frombuffer(slots, _SLOT_TYPE).reshape(-1, _SLOTS_PER_BUCKET)
        self._mask = len(self._buckets) - 1

    @classmethod
    def of(cls, keys: np.ndarray) -> Self:
        """Build a filter from distinct keys, with a load factor of at most 50%."""
        n_buckets = 1 << (2 * len(keys) // _SLOTS_PER_BUCKET).bit_length()
        while True:
            empty = cls(np.zeros((n_buckets, _SLOTS_PER_BUCKET), _SLOT_TYPE).tobytes())
            if populated := empty.with_keys(keys):
                return populated
            n_buckets *= 2

    def __bytes__(self) -> bytes:
        return self._buckets.tobytes()

    def may_contain(self, keys: np.ndarray) -> np.ndarray:
        """Return a boolean per key, where False means the key is definitely absent."""
        fingerprints, buckets = self._locate(keys)
        slots = np.hstack(
            [self._buckets[buckets], self._buckets[self._other(buckets, fingerprints)]]
        )
        return (slots == fingerprints[:, None]).any(axis=1)

    def with_keys(self, keys: np.ndarray) -> Self | None:
        """Return a copy with the new keys inserted, or None if they don't all fit."""
        buckets, rng = self._buckets.tolist(), Random(0)
        for fingerprint, bucket in self._locate(keys).T.tolist():
            for _ in range(_MAX_EVICTIONS):
                if _EMPTY_SLOT not in buckets[bucket]:
                    bucket = self._other(bucket, fingerprint)
                slots = buckets[bucket]
                slot = (
                    slots.index(_EMPTY_SLOT)
                    if _EMPTY_SLOT in slots
                    else rng.randrange(len(slots))
                )
                fingerprint, slots[slot] = slots[slot], fingerprint
                if fingerprint == _EMPTY_SLOT:
                    break
            else:
                return None
        return self._holding(buckets)

    def without_keys(self, keys: np.ndarray) -> Self:
        """Return a copy with the keys deleted.

        The keys must have been inserted, or another key's fingerprint may be removed.
        """
        buckets = self._buckets.tolist()
        for fingerprint, bucket in self._locate(keys).T.tolist():
            slots = buckets[
                (
                    bucket
                    if fingerprint in buckets[bucket]
                    else self._other(bucket, fingerprint)
                )
            ]
            slots[slots.index(fingerprint)] = _EMPTY_SLOT
        return self._holding(buckets)

    def _locate(self, keys: np.ndarray) -> np.ndarray:
        return np.stack([(keys >> 32) % _MAX_FINGERPRINT + 1, keys & self._mask])

    def _other(self, bucket, fingerprint):
        return bucket ^ ((fingerprint * _HASH_MULTIPLIER >> 8) & self._mask)

    def _holding(self, buckets: list[list[int]]) -> Self:
        return type(self)(np.array(buckets, _SLOT_TYPE).tobytes())

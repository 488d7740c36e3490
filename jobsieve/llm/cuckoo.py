"""A cuckoo filter: an approximate set of 64-bit hashes that stores two-byte fingerprints and supports deletion.

Based on Fan, Andersen, Kaminsky and Mitzenmacher, "Cuckoo Filter: Practically Better Than Bloom", 2014.
There are no false negatives, and the false positive rate is about 1 in 8,000 at full capacity.
"""

from random import Random

import numpy as np

SLOTS_PER_BUCKET = 4
MAX_EVICTIONS = 500


class CuckooFilter:
    """Stores each member's 16-bit fingerprint in one of two candidate buckets. Zero marks an empty slot."""

    def __init__(self, slots: bytes):
        self._buckets = np.frombuffer(slots, "<u2").reshape(-1, SLOTS_PER_BUCKET).copy()
        self._mask = len(self._buckets) - 1

    @classmethod
    def of(cls, hashes: np.ndarray) -> "CuckooFilter":
        """Build a filter from distinct hashes, with a load factor of at most 50%."""
        n_buckets = 1 << (2 * len(hashes) // SLOTS_PER_BUCKET).bit_length()
        while not (
            cuckoo_filter := cls(bytes(2 * SLOTS_PER_BUCKET * n_buckets))
        ).insert(hashes):
            n_buckets *= 2
        return cuckoo_filter

    def to_bytes(self) -> bytes:
        return self._buckets.tobytes()

    def contains(self, hashes: np.ndarray) -> np.ndarray:
        fingerprints, buckets = self._locate(hashes)
        slots = np.hstack(
            [
                self._buckets[buckets],
                self._buckets[self._other_bucket(buckets, fingerprints)],
            ]
        )
        return (slots == fingerprints[:, None]).any(axis=1)

    def insert(self, hashes: np.ndarray) -> bool:
        """Insert hashes. Return False if the filter is too full; it has then dropped a member and must be rebuilt."""
        rng = Random(0)
        fingerprints, buckets = self._locate(hashes)
        return all(
            self._place(fingerprint, bucket, rng)
            for fingerprint, bucket in zip(fingerprints.tolist(), buckets.tolist())
        )

    def delete(self, hashes: np.ndarray) -> None:
        """Delete previously inserted hashes. Deleting a non-member may remove a member with the same fingerprint."""
        for fingerprint, bucket in zip(*self._locate(hashes)):
            if not self._replace(
                [bucket, self._other_bucket(bucket, fingerprint)], fingerprint, 0
            ):
                raise KeyError("a hash that was never inserted cannot be deleted")

    def _locate(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return (hashes >> 32) % 0xFFFF + 1, hashes & self._mask

    def _other_bucket(self, bucket, fingerprint):
        return bucket ^ (fingerprint * 0x5BD1E995 >> 8 & self._mask)

    def _place(self, fingerprint: int, bucket: int, rng: Random) -> bool:
        for _ in range(MAX_EVICTIONS):
            alt_bucket = self._other_bucket(bucket, fingerprint)
            if self._replace([bucket, alt_bucket], 0, fingerprint):
                return True
            bucket = alt_bucket
            slot = rng.randrange(SLOTS_PER_BUCKET)
            fingerprint, self._buckets[bucket, slot] = (
                int(self._buckets[bucket, slot]),
                fingerprint,
            )
        return False

    def _replace(self, buckets: list[int], old: int, new: int) -> bool:
        for bucket in buckets:
            if old in (slots := self._buckets[bucket].tolist()):
                self._buckets[bucket, slots.index(old)] = new
                return True
        return False

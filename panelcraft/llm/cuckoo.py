"""A cuckoo filter in numpy that takes and removes many keys at once.

Keys are 64-bit hashes.  Each is kept as a 16-bit mark in one of two buckets of four slots; the
second bucket follows from the first and the mark, so marks can move and be removed without their
keys.  A key that was added is always found; others are found by chance about once in 8,000.
"""

from __future__ import annotations

import numpy as np

SLOTS = 4
FULL = 0.8
ROUNDS = 500


class CuckooFilter:
    def __init__(self, table: np.ndarray):
        self.table = table

    @classmethod
    def for_keys(cls, count: int) -> CuckooFilter:
        """An empty filter with room for ``count`` keys."""
        buckets = 1 << max(2, int(np.ceil(np.log2(max(count, 1) / (SLOTS * FULL)))))
        return cls(np.zeros((buckets, SLOTS), np.uint16))

    @classmethod
    def from_bytes(cls, data: bytes) -> CuckooFilter:
        return cls(np.frombuffer(data, np.uint16).reshape(-1, SLOTS).copy())

    def to_bytes(self) -> bytes:
        return self.table.tobytes()

    def count(self) -> int:
        return int(np.count_nonzero(self.table))

    def _places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        mark = (keys >> np.uint64(48)).astype(np.uint16)
        mark[mark == 0] = 1
        return mark, (keys & np.uint64(len(self.table) - 1)).astype(np.int64)

    def _other(self, mark: np.ndarray, bucket: np.ndarray) -> np.ndarray:
        return bucket ^ (mark.astype(np.int64) * 0x5BD1E995 & len(self.table) - 1)

    def contains(self, keys: np.ndarray) -> np.ndarray:
        mark, bucket = self._places(keys)
        found = (self.table[bucket] == mark[:, None]).any(axis=1)
        return found | (self.table[self._other(mark, bucket)] == mark[:, None]).any(axis=1)

    def add(self, keys: np.ndarray) -> bool:
        """Adds distinct keys; False, with the filter unchanged, if they find no room."""
        before = self.table.copy()
        rng = np.random.default_rng(len(keys))
        mark, bucket = self._places(keys)
        for _ in range(ROUNDS):
            if not len(mark):
                return True
            order = np.argsort(bucket, kind="stable")
            mark, bucket = mark[order], bucket[order]
            first = np.r_[True, bucket[1:] != bucket[:-1]]
            rank = np.arange(len(bucket)) - np.maximum.accumulate(np.where(first, np.arange(len(bucket)), 0))
            taken = self.table[bucket] != 0
            free = SLOTS - taken.sum(axis=1)
            fits = rank < free
            slot = np.argsort(taken[fits], axis=1, kind="stable")[np.arange(fits.sum()), rank[fits]]
            self.table[bucket[fits], slot] = mark[fits]
            # Of those without a slot, one for each bucket takes the place of a random mark; the
            # rest, and the marks put out, try their other bucket.
            evicts = rank == free
            waits = rank > free
            victim = rng.integers(0, SLOTS, evicts.sum())
            put_out = self.table[bucket[evicts], victim]
            self.table[bucket[evicts], victim] = mark[evicts]
            mark = np.concatenate([put_out, mark[waits]])
            bucket = np.concatenate([bucket[evicts], bucket[waits]])
            bucket = self._other(mark, bucket)
        self.table = before
        return False

    def remove(self, keys: np.ndarray) -> None:
        """Removes distinct keys that were added before."""
        mark, bucket = self._places(keys)
        while len(mark):
            both = np.stack([bucket, self._other(mark, bucket)], axis=1)
            hits = (self.table[both] == mark[:, None, None]).reshape(len(mark), -1)
            present = hits.any(axis=1)
            mark, bucket, both, at = mark[present], bucket[present], both[present], hits[present].argmax(axis=1)
            place = both[np.arange(len(mark)), at // SLOTS] * SLOTS + at % SLOTS
            _, winners = np.unique(place, return_index=True)
            self.table.reshape(-1)[place[winners]] = 0
            # Keys with equal marks in one bucket empty one slot each.
            rest = np.ones(len(mark), bool)
            rest[winners] = False
            mark, bucket = mark[rest], bucket[rest]

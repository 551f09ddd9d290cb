"""A cuckoo filter over numbered entries: a compact set that also forgets.

An entry is a 16-bit mark and one of two buckets in which the mark may stand; each bucket
follows from the other and the mark.  A filter answers whether an entry was added and can
remove it again, at two bytes an entry.
"""

from __future__ import annotations

import numpy as np

BUCKET_BITS = 18
SLOTS = 4
FULL = 0.9
MOST_MOVES = 500


def other_bucket(buckets: np.ndarray, marks: np.ndarray) -> np.ndarray:
    """The second place of each mark; applied twice, it gives the first one again."""
    return buckets ^ (marks * 0x5BD1E995 & (1 << BUCKET_BITS) - 1)


def entries_of(hashes: np.ndarray) -> np.ndarray:
    """The entry of each unsigned 64-bit hash: the lower of its buckets, then its mark (never 0)."""
    marks = (hashes & 0xFFFF).astype(np.int64)
    marks[marks == 0] = 1
    buckets = (hashes >> 16).astype(np.int64) & (1 << BUCKET_BITS) - 1
    return np.minimum(buckets, other_bucket(buckets, marks)) << 16 | marks


class CuckooFilter:
    """A set of entries; it adds a further table whenever the last one is full."""

    def __init__(self, data: bytes = b""):
        self.tables = list(np.frombuffer(data, "<u2").reshape(-1, 1 << BUCKET_BITS, SLOTS).copy())

    def to_bytes(self) -> bytes:
        return b"".join(t.tobytes() for t in self.tables)

    def holds(self, entries: np.ndarray) -> np.ndarray:
        """Whether each entry is in the set."""
        marks, buckets = entries & 0xFFFF, entries >> 16
        found = np.zeros(len(entries), bool)
        for table in self.tables:
            for place in (buckets, other_bucket(buckets, marks)):
                found |= (table[place] == marks[:, None]).any(1)
        return found

    def add(self, entries: np.ndarray) -> None:
        """Put in entries that are not yet there, each given once."""
        if not len(entries):
            return
        room = int(FULL * (SLOTS << BUCKET_BITS)) - np.count_nonzero(self.tables[-1]) if self.tables else 0
        if room <= 0:
            self.tables.append(np.zeros((1 << BUCKET_BITS, SLOTS), "<u2"))
            return self.add(entries)
        left_marks, left_buckets = self._place(entries[:room] & 0xFFFF, entries[:room] >> 16)
        later = np.minimum(left_buckets, other_bucket(left_buckets, left_marks)) << 16 | left_marks
        if len(later):  # no way out of full buckets
            self.tables.append(np.zeros((1 << BUCKET_BITS, SLOTS), "<u2"))
        self.add(np.concatenate([later, entries[room:]]))

    def _place(self, marks: np.ndarray, buckets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Write marks into their buckets, moving others on; returns what found no place."""
        table, random = self.tables[-1], np.random.default_rng(0)
        for _ in range(MOST_MOVES):
            if not len(marks):
                break
            here, one = np.unique(buckets, return_index=True)
            waiting = np.ones(len(marks), bool)
            waiting[one] = False
            held = table[here]
            free = held == 0
            slot = np.where(free.any(1), free.argmax(1), random.integers(0, SLOTS, len(here)))
            moved = held[np.arange(len(here)), slot].astype(np.int64)
            table[here, slot] = marks[one]
            out = moved > 0
            marks = np.concatenate([marks[waiting], moved[out]])
            buckets = np.concatenate([buckets[waiting], other_bucket(here[out], moved[out])])
        return marks, buckets

    def remove(self, entries: np.ndarray) -> None:
        """Take out entries that are there, each given once."""
        for table in self.tables:
            for second in (False, True):
                marks, place = entries & 0xFFFF, entries >> 16
                place = other_bucket(place, marks) if second else place
                hit = table[place] == marks[:, None]
                here = hit.any(1)
                table[place[here], hit[here].argmax(1)] = 0
                entries = entries[~here]

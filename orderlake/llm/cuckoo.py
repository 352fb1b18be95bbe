"""An index of live digests behind a cuckoo filter.

A digest has two possible buckets of four slots, told by its bits. A slot holds
a 16-bit mark of its digest, so most searches for an absent digest end at the
marks. Where a mark agrees, the digest stored for that slot decides. An inserted
digest that finds both buckets full moves another one to its other bucket. If
that goes on for too long, the index doubles and is filled again from the
stored digests.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from typing import Any

SLOTS = 4
MOST_MOVES = 200


class CuckooIndex:
    """Digests (at least 16 bytes, evenly spread) and a value for each."""

    def __init__(self, buckets: int = 1024):
        self._empty(buckets)
        self.count = 0

    def __len__(self) -> int:
        return self.count

    def _empty(self, buckets: int) -> None:
        self.buckets = buckets  # a power of two
        self.marks = array("H", bytes(2 * SLOTS * buckets))
        self.stored: list[tuple[bytes, Any] | None] = [None] * (SLOTS * buckets)

    def _places(self, digest: bytes) -> tuple[int, int, int]:
        """The digest's mark (never 0) and the first slots of its two buckets."""
        mark = int.from_bytes(digest[:2], "little") or 1
        bucket = int.from_bytes(digest[2:10], "little") % self.buckets
        return mark, SLOTS * bucket, SLOTS * self._other(bucket, mark)

    def _other(self, bucket: int, mark: int) -> int:
        return bucket ^ (mark * 0x5BD1E995 % self.buckets)

    def _slot(self, digest: bytes) -> int | None:
        mark, *firsts = self._places(digest)
        for first in firsts:
            for slot in range(first, first + SLOTS):
                if self.marks[slot] == mark and self.stored[slot][0] == digest:
                    return slot
        return None

    def get(self, digest: bytes) -> Any:
        """The digest's value; none if it isn't live."""
        slot = self._slot(digest)
        return None if slot is None else self.stored[slot][1]

    def insert(self, digest: bytes, value: Any) -> None:
        """Add a digest that is not live."""
        self.count += 1
        homeless = self._placed((digest, value))
        if homeless:
            self._grow([*self, homeless])

    def _grow(self, entries: list[tuple[bytes, Any]]) -> None:
        """Fill larger indexes from the stored entries until one holds them all."""
        self._empty(2 * self.buckets)
        while any(map(self._placed, entries)):
            self._empty(2 * self.buckets)

    def _placed(self, entry: tuple[bytes, Any]) -> tuple[bytes, Any] | None:
        """Store an entry, moving others; returns the one that is left without a slot, if any."""
        mark, first, other = self._places(entry[0])
        for move in range(MOST_MOVES):
            for start in (first, other):
                for slot in range(start, start + SLOTS):
                    if not self.marks[slot]:
                        self.marks[slot], self.stored[slot] = mark, entry
                        return None
            slot = other + move % SLOTS
            (self.marks[slot], self.stored[slot]), (mark, entry) = (mark, entry), (self.marks[slot], self.stored[slot])
            first, other = other, SLOTS * self._other(other // SLOTS, mark)
        return entry

    def delete(self, digest: bytes) -> Any:
        """Take a digest out and return its value; none if it isn't live."""
        slot = self._slot(digest)
        if slot is None:
            return None
        value = self.stored[slot][1]
        self.marks[slot], self.stored[slot] = 0, None
        self.count -= 1
        return value

    def __iter__(self) -> Iterator[tuple[bytes, Any]]:
        return (entry for entry in self.stored if entry)

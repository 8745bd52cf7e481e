"""A cuckoo filter: a compact set of 64-bit hashes that also forgets them.

It never denies a hash that it holds, and rarely affirms one that it doesn't.
Each hash leaves a 16-bit fingerprint in one of two buckets of four; a full
bucket moves one of its fingerprints to the other bucket of that fingerprint.
"""

from __future__ import annotations

import numpy as np

from tracklab.llm.hashing import mix

SLOTS = 4
# Moves before the table is taken to be full and doubles.
MOVES = 500


class CuckooFilter:
    """``hashes`` are numpy arrays of distinct unsigned 64-bit integers."""

    def __init__(self, expected: int = 0, table: bytes | None = None) -> None:
        if table is None:
            buckets = 1 << max(4, int(np.ceil(np.log2(max(1, expected) / SLOTS / 0.85))))
            self.table = np.zeros((buckets, SLOTS), np.uint16)
        else:
            self.table = np.frombuffer(table, np.uint16).reshape(-1, SLOTS).copy()

    def to_bytes(self) -> bytes:
        return self.table.tobytes()

    def _places(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        marks = (hashes >> np.uint64(48)).astype(np.uint16)
        marks[marks == 0] = 1
        first = (hashes & np.uint64(len(self.table) - 1)).astype(np.int64)
        return marks, first, first ^ self._jump(marks)

    def _jump(self, marks: np.ndarray) -> np.ndarray:
        return (mix(marks.astype(np.uint64)) & np.uint64(len(self.table) - 1)).astype(np.int64)

    def contains(self, hashes: np.ndarray) -> np.ndarray:
        marks, first, second = self._places(hashes)
        return ((self.table[first] == marks[:, None]) | (self.table[second] == marks[:, None])).any(1)

    def add(self, hashes: np.ndarray) -> bool:
        """Add hashes that were not added before.  False: the table is full and must be built anew."""
        table = self.table.tolist()
        jumps: dict[int, int] = {}
        full = True
        for mark, *places in zip(*(x.tolist() for x in self._places(hashes))):
            for place in places:
                if 0 in table[place]:
                    table[place][table[place].index(0)] = mark
                    break
            else:
                place = places[0]
                for move in range(MOVES):
                    slot = move % SLOTS
                    mark, table[place][slot] = table[place][slot], mark
                    if mark not in jumps:
                        jumps[mark] = int(self._jump(np.array([mark], np.uint16))[0])
                    place ^= jumps[mark]
                    if 0 in table[place]:
                        table[place][table[place].index(0)] = mark
                        break
                else:
                    full = False
                    break
        self.table = np.array(table, np.uint16)
        return full

    def remove(self, hashes: np.ndarray) -> None:
        """Forget hashes that were added before."""
        for mark, *places in zip(*(x.tolist() for x in self._places(hashes))):
            for place in places:
                held = np.flatnonzero(self.table[place] == mark)
                if len(held):
                    self.table[place, held[0]] = 0
                    break

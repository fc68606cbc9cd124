"""A run-length index of short byte strings, for finding long matches among them.

The Burrows-Wheeler transform of a repetitive collection consists of few runs
of equal bytes. Where a run begins, the index keeps a sample: the text position
there, the position before it in suffix order, and how many bytes the two have
in common. Within a run both positions move on together and the common length
falls by one per byte, so streaming over the text from sample to sample gives
every position's match without any other lookup.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

WORD = 8


@dataclass
class RunIndex:
    """Samples at the run starts, by text position: where, its neighbour in suffix order, common bytes."""

    length: int
    places: np.ndarray
    neighbours: np.ndarray
    common: np.ndarray

    @classmethod
    def build(cls, data: np.ndarray, lengths: np.ndarray) -> RunIndex:
        """Index the strings that stand in ``data`` one after the other, of ``lengths`` bytes each.

        Suffixes end with their string. They are sorted by their first eight
        bytes, then by doubling the compared length; equal ones stay in the
        order of their strings.
        """
        n = len(data)
        ends = np.repeat(np.cumsum(lengths), lengths)
        string = np.repeat(np.arange(len(lengths)), lengths)
        places = np.arange(n)
        words = np.zeros(n, np.uint64)
        for i in range(WORD):
            byte = np.zeros(n, np.uint64)
            byte[: n - i] = data[i:] + np.uint64(1)
            words = (words << np.uint64(8)) | np.where(places + i < ends, byte, np.uint64(0))
        _, rank = np.unique(words, return_inverse=True)
        ranks, width = [rank], WORD
        while width < lengths.max():
            further = np.where(places + width < ends, rank[np.minimum(places + width, n - 1)] + 1, 0)
            _, rank = np.unique(rank * (n + 1) + further, return_inverse=True)
            ranks.append(rank)
            width *= 2
        order = np.lexsort((string, rank)) if rank.max() < n - 1 else np.argsort(rank)

        before = np.where(order > 0, data[order - 1].astype(np.int16), -1)
        before[order == (ends - lengths[string])[order]] = -1  # nothing stands before a string
        starts = np.flatnonzero((before[1:] != before[:-1]) | (before[1:] < 0)) + 1
        place, neighbour = order[starts], order[starts - 1]
        common = np.zeros(len(starts), np.int64)
        for rank, width in zip(reversed(ranks), (WORD << k for k in reversed(range(len(ranks))))):
            a, b = place + common, neighbour + common
            fits = (a + width <= ends[place]) & (b + width <= ends[neighbour])
            a, b = np.minimum(a, n - 1), np.minimum(b, n - 1)
            common += np.where(fits & (rank[a] == rank[b]), width, 0)
        for _ in range(WORD - 1):
            a, b = place + common, neighbour + common
            fits = (a < ends[place]) & (b < ends[neighbour])
            same = fits & (data[np.minimum(a, n - 1)] == data[np.minimum(b, n - 1)])
            common += same
            if not same.any():
                break
        by_place = np.argsort(place)
        return cls(n, place[by_place], neighbour[by_place], common[by_place])

    def long_matches(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Positions that share ``length`` bytes or more with their neighbour in suffix order, and the neighbours."""
        until = np.append(self.places[1:], self.length)
        n = np.clip(np.minimum(self.common - length + 1, until - self.places), 0, None)
        offset = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        return np.repeat(self.places, n) + offset, np.repeat(self.neighbours, n) + offset

    def classes(self, length: int) -> np.ndarray:
        """For each position, one name for all positions with the same ``length`` bytes from there on."""
        name = np.arange(self.length)
        places, neighbours = self.long_matches(length)
        name[places] = neighbours
        while not np.array_equal(further := name[name], name):
            name = further
        return name

"""A word lexicon as a minimal acyclic transducer that can be memory-mapped.

Words share their beginnings and their endings in one automaton. Each arc
carries how many words come before those behind it, so the sum along a word's
path is the word's place in sorted order, which leads to its output: a run of
token ids. The whole lexicon is one string of bytes.
"""

from __future__ import annotations

import mmap
import struct
import tempfile
from array import array
from collections.abc import Mapping, Sequence

HEADER = struct.Struct("<5I")


def compile_lexicon(outputs: Mapping[bytes, Sequence[int]]) -> bytes:
    """The lexicon of all words in ``outputs``, built word by word in sorted order.

    As words come sorted, the states behind the last shared letter are final and
    can be replaced at once by an equal state seen before.
    """
    known: dict[tuple, int] = {}
    states: list[tuple[bool, tuple[tuple[int, int], ...]]] = []
    words_behind: list[int] = []

    def settle(final: bool, arcs: list[tuple[int, int]]) -> int:
        key = (final, tuple(arcs))
        if key not in known:
            known[key] = len(states)
            states.append(key)
            words_behind.append(final + sum(words_behind[target] for _, target in arcs))
        return known[key]

    path: list[list] = [[False, []]]
    last = b""
    ordered = sorted(outputs)
    for word in [*ordered, None]:
        shared = 0
        if word is not None:
            while shared < min(len(word), len(last)) and word[shared] == last[shared]:
                shared += 1
        while len(path) - 1 > shared:
            final, arcs = path.pop()
            path[-1][1].append((last[len(path) - 1], settle(final, arcs)))
        if word is not None:
            path += [[False, []] for _ in word[shared:]]
            path[-1][0] = True
            last = word
    root = settle(*path[0])

    first, skips, targets, labels = array("I", [0]), array("I"), array("I"), bytearray()
    for final, arcs in states:
        before = int(final)
        for label, target in arcs:
            labels.append(label)
            targets.append(target)
            skips.append(before)
            before += words_behind[target]
        first.append(len(labels))
    starts, ids = array("I", [0]), array("I")
    for word in ordered:
        ids.extend(outputs[word])
        starts.append(len(ids))
    finals = bytes(final for final, _ in states)
    parts = (first, skips, targets, starts, ids)
    return HEADER.pack(root, len(states), len(labels), len(ordered), len(ids)) + b"".join(p.tobytes() for p in parts) + bytes(labels) + finals


class Lexicon:
    """Looks words up in a compiled lexicon held in a memory-mapped file.

    The file is unlinked as soon as it is mapped, so nothing stays behind when
    the process ends.
    """

    def __init__(self, data: bytes):
        with tempfile.TemporaryFile() as file:
            file.write(data)
            file.flush()
            self._map = mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ)
        self._root, n_states, n_arcs, n_words, n_ids = HEADER.unpack_from(self._map)
        at = HEADER.size
        numbers = []
        for length in (n_states + 1, n_arcs, n_arcs, n_words + 1, n_ids):
            numbers.append(memoryview(self._map)[at : at + 4 * length].cast("I"))
            at += 4 * length
        self._first, self._skips, self._targets, self._starts, self._ids = numbers
        self._labels, self._finals = at, at + n_arcs

    def get(self, word: bytes) -> memoryview | None:
        """The ids of ``word``, or None if the lexicon doesn't hold it."""
        state, place, find, labels, first = self._root, 0, self._map.find, self._labels, self._first
        for at in range(len(word)):
            arc = find(word[at : at + 1], labels + first[state], labels + first[state + 1]) - labels
            if arc < 0:
                return None
            place += self._skips[arc]
            state = self._targets[arc]
        if not self._map[self._finals + state]:
            return None
        return self._ids[self._starts[place] : self._starts[place + 1]]

"""A word lexicon as a minimal acyclic transducer.

Words share their common beginnings and, through minimisation, their common
endings.  Words are not empty.  Each transition carries a number; the sum along a word's path is the
word's place in sorted order, which points to its token ids.  The compiled
form is a few flat arrays in one byte string, so workers map it from a file
and look up many words at once, one byte position per step.
"""

from __future__ import annotations

import mmap
import tempfile
from collections.abc import Sequence

import numpy as np

#: The arrays of a compiled lexicon, in file order.
PARTS = (("keys", np.uint64), ("targets", np.uint32), ("skips", np.uint32),
         ("final", np.uint8), ("places", np.uint32), ("ids", np.uint32))


def _minimal_states(words: Sequence[bytes]) -> list[tuple[bool, tuple[tuple[int, int], ...]]]:
    """States as (accepts, ((byte, target), ..)) of the smallest automaton that
    accepts exactly the sorted distinct ``words``; the last state is the start."""
    states: list = []
    registry: dict = {}
    path: list[list] = [[False, []]]  # unfinished states along the current word

    def close(depth: int) -> None:
        while len(path) > depth + 1:
            accepts, moves = path.pop()
            state = (accepts, tuple(moves))
            if state not in registry:
                registry[state] = len(states)
                states.append(state)
            last = path[-1][1]
            last[-1] = (last[-1][0], registry[state])

    previous = b""
    for word in words:
        shared = 0
        for a, b in zip(previous, word):
            if a != b:
                break
            shared += 1
        close(shared)
        for byte in word[shared:]:
            path[-1][1].append((byte, -1))
            path.append([False, []])
        path[-1][0] = True
        previous = word
    close(0)
    states.append((path[0][0], tuple(path[0][1])))
    return states


def compile_lexicon(entries: dict[str, list[int]]) -> bytes:
    """The compiled form of ``entries`` (word to token ids)."""
    ordered = sorted((w.encode(), ids) for w, ids in entries.items())
    states = _minimal_states([w for w, _ in ordered])
    accepted = []  # words below each state; targets always come first
    keys, targets, skips = [], [], []
    for number, (accepts, moves) in enumerate(states):
        below = int(accepts)
        for byte, target in moves:
            keys.append(number << 8 | byte)
            targets.append(target)
            skips.append(below)
            below += accepted[target]
        accepted.append(below)
    arrays = {"keys": keys, "targets": targets, "skips": skips,
              "final": [accepts for accepts, _ in states],
              "places": np.cumsum([0] + [len(ids) for _, ids in ordered]),
              "ids": [x for _, ids in ordered for x in ids]}
    made = [np.asarray(arrays[name], kind) for name, kind in PARTS]
    head = np.array([len(a) for a in made], np.uint64)
    return b"".join([head.tobytes(), *(a.tobytes() + bytes(-a.nbytes % 8) for a in made)])


class Lexicon:
    """A compiled lexicon, read in place from a memory-mapped file."""

    def __init__(self, compiled: bytes):
        with tempfile.TemporaryFile() as file:
            file.write(compiled)
            file.flush()
            data = mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ)
        at = 8 * len(PARTS)
        for (name, kind), n in zip(PARTS, np.frombuffer(data, np.uint64, len(PARTS)).tolist()):
            part = np.frombuffer(data, kind, n, at)
            setattr(self, name, part)
            at += part.nbytes + -part.nbytes % 8

    def find(self, words: list[str]) -> np.ndarray:
        """Each word's entry number, or -1."""
        coded = [w.encode() for w in words]
        length = np.fromiter(map(len, coded), np.int64, len(coded))
        text = np.frombuffer(b"".join(coded), np.uint8)
        first = np.cumsum(length) - length
        entry = np.full(len(words), -1, np.int64)
        if not len(self.keys):
            return entry
        alive = np.arange(len(words))
        state = np.full(len(words), len(self.final) - 1, np.uint64)
        number = np.zeros(len(words), np.int64)
        step = 0
        while len(alive):
            ended = length[alive] == step
            done = ended & (self.final[state] == 1)
            entry[alive[done]] = number[done]
            alive, state, number = alive[~ended], state[~ended], number[~ended]
            key = state << np.uint64(8) | text[first[alive] + step]
            at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            goes = self.keys[at] == key
            alive, at = alive[goes], at[goes]
            state, number = self.targets[at].astype(np.uint64), number[goes] + self.skips[at]
            step += 1
        return entry

    def ids_of(self, entry: int) -> list[int]:
        """Token ids of an entry."""
        return self.ids[self.places[entry]:self.places[entry + 1]].tolist()

"""Texts in Arrow batches as flat numpy arrays.

Work on words, shingles and bytes runs over all texts of a slice at once
instead of in a Python loop over words.  A slice holds whole texts up to a
byte limit, so memory stays bounded whatever the batch size; a text longer
than the limit is a slice of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 500_000

_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)
#: Odd base of the polynomial hash and its inverse modulo 2**64.
_BASE = 0x5851F42D4C957F2D
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)

_powers: dict[str, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit values one to one (the splitmix64 finaliser)."""
    x = x + _GOLDEN
    x = (x ^ (x >> np.uint64(30))) * _MIX_1
    x = (x ^ (x >> np.uint64(27))) * _MIX_2
    return x ^ (x >> np.uint64(31))


#: One random value for each symbol, so that the polynomial hash does not see
#: the small, regular byte values themselves.
_SYMBOLS = mix(np.arange(1, 65537, dtype=np.uint64))


def _power(base: int, n: int, name: str) -> np.ndarray:
    have = _powers.get(name)
    if have is None or len(have) < n:
        steps = np.full(max(n, SLICE_BYTES + 1), base, dtype=np.uint64)
        steps[0] = 1
        have = _powers[name] = np.multiply.accumulate(steps)
    return have[:n]


def prefix_hashes(symbols: np.ndarray) -> np.ndarray:
    """Running polynomial hash of ``symbols``; feeds :func:`range_hashes`."""
    out = np.zeros(len(symbols) + 1, dtype=np.uint64)
    np.cumsum(_SYMBOLS[symbols] * _power(_BASE, len(symbols), "up"), out=out[1:])
    return out


def range_hashes(prefix: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hashes of the ranges ``start:end``; equal content, equal hash."""
    down = _power(_BASE_INVERSE, len(prefix), "down")
    length = (end - start).astype(np.uint64)
    return mix((prefix[end] - prefix[start]) * down[start] ^ mix(length))


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts and where each text starts (one more at the end);
    a null text is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    wide = pa.types.is_large_string(column.type)
    _, places, data = column.buffers()
    at = np.frombuffer(places, np.int64 if wide else np.int32)
    at = at[column.offset:column.offset + len(column) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[at[0]:at[-1]], at - at[0]


def row_slices(offsets: np.ndarray, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges whose texts hold at most ``limit`` bytes together, or one row."""
    i, n = 0, len(offsets) - 1
    while i < n:
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + limit, "right")) - 1)
        yield i, min(j, n)
        i = min(j, n)


def text_slices(column: pa.Array, limit: int = SLICE_BYTES
                ) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, end row, bytes, offsets from 0) of each slice of ``column``."""
    data, offsets = utf8(column)
    for i, j in row_slices(offsets, limit):
        yield i, j, data[offsets[i]:offsets[j]], offsets[i:j + 1] - offsets[i]


def among(hashes: np.ndarray, few: np.ndarray) -> np.ndarray:
    """Which of many ``hashes`` are in ``few``; most are ruled out by their first 16 bits."""
    begins = np.zeros(65536, bool)
    begins[few >> np.uint64(48)] = True
    out = begins[hashes >> np.uint64(48)]
    at = np.flatnonzero(out)
    out[at] = np.isin(hashes[at], few)
    return out


_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def spaced_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words between ASCII white space, with A-Z lower-cased.

    Returns each word's 64-bit hash and its text's row, and per text the place
    of its first word (one more at the end).
    """
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    solid = ~_SPACE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    first = solid.copy()
    first[1:] &= ~solid[:-1] | edge[1:-1]
    last = solid.copy()
    last[:-1] &= ~solid[1:] | edge[1:-1]
    start, end = np.flatnonzero(first), np.flatnonzero(last) + 1
    hashes = range_hashes(prefix_hashes(_LOWER[data]), start, end)
    firsts = np.searchsorted(start, offsets)
    return hashes, np.repeat(np.arange(len(offsets) - 1), np.diff(firsts)), firsts


def spread(counts: np.ndarray) -> np.ndarray:
    """0, 1, .., c-1 for each count c, one after the other."""
    counts = np.asarray(counts, np.int64)
    ends = np.cumsum(counts)
    return np.arange(ends[-1] if len(ends) else 0) - np.repeat(ends - counts, counts)


def whole_groups(batches: Iterator[pa.RecordBatch], keys: int
                 ) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rows sorted by their first ``keys`` columns (64-bit integers, not null),
    cut so that no group is split: (rows, bounds of the groups in them)."""
    kept: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [np.asarray(batch.column(k)) for k in range(keys)]
        change = np.zeros(batch.num_rows, bool)
        for column in columns:
            change[1:] |= column[1:] != column[:-1]
        change[0] = last is not None and last != tuple(int(c[0]) for c in columns)
        last = tuple(int(c[-1]) for c in columns)
        cuts = np.flatnonzero(change)
        if len(cuts):
            if cuts[0]:
                kept.append(batch.slice(0, cuts[0]))
            yield from _joined(kept, keys)
            if len(cuts) > 1:
                yield from _joined([batch.slice(cuts[0], cuts[-1] - cuts[0])], keys)
            kept = [batch.slice(cuts[-1])]
        else:
            kept.append(batch)
    yield from _joined(kept, keys)


def _joined(parts: list[pa.RecordBatch], keys: int):
    if not parts:
        return
    rows = parts[0] if len(parts) == 1 else pa.Table.from_batches(parts).combine_chunks().to_batches()[0]
    change = np.zeros(rows.num_rows, bool)
    change[0] = True
    for k in range(keys):
        column = np.asarray(rows.column(k))
        change[1:] |= column[1:] != column[:-1]
    yield rows, np.append(np.flatnonzero(change), rows.num_rows)


class Sets:
    """Disjoint sets of 0..n-1, each named by its smallest member."""

    def __init__(self, n: int):
        self.parent = list(range(n))

    def find(self, i: int) -> int:
        parent = self.parent
        while parent[i] != i:
            parent[i] = i = parent[parent[i]]
        return i

    def join(self, i: int, j: int) -> None:
        i, j = self.find(i), self.find(j)
        if i != j:
            self.parent[max(i, j)] = min(i, j)

    def roots(self) -> np.ndarray:
        return np.fromiter(map(self.find, range(len(self.parent))), np.int64, len(self.parent))

"""Token ids of whole texts, word by word.

Texts are normalised and cut into words with numpy over a whole slice at once.
Every distinct word then goes through the tokenizers library (or another
resolver) once per worker, and ids are gathered from there.  This gives the
ids that encoding whole texts with the library gives, since the library also
merges within words only.

Texts that hold characters whose normal form or case depends on their
neighbours, characters outside the basic plane, or a special token's string
are encoded whole by the library, and so is everything when the tokenizer
cuts words in another way.
"""

from __future__ import annotations

import functools
import json
import os
import unicodedata
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tabreg.llm.arrays import prefix_hashes, range_hashes, spread, text_slices

DEFAULT_TOKENIZER = "word_bpe_49k.json"

#: How a tokenizer file states the normalising and word cutting done here.
WORD_NORMALIZER = {"type": "Sequence", "normalizers": [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": "\\s+"}, "content": " "},
    {"type": "Lowercase"}]}
WORD_SPLIT = "'s|'t|'re|'ve|'m|'ll|'d|[\\p{L}]+|[\\p{N}]|[^\\s\\p{L}\\p{N}]+"

SPACE, LETTER, DIGIT, OTHER, WHOLE = range(5)

#: Words kept per worker; beyond that the store starts anew.
STORE_WORDS = 2_000_000

#: Unicode ranges whose characters can be treated one at a time.
SIMPLE_RANGES = ((0x21, 0x7F), (0xA1, 0x300), (0x370, 0x530), (0x2010, 0x2028),
                 (0x2030, 0x205F), (0x20A0, 0x20C0), (0x2190, 0x2300), (0x3001, 0x3099),
                 (0x30A0, 0x3100), (0x4E00, 0x9FA6), (0xFF01, 0xFF5F))


def tokenizer_file(name: str = DEFAULT_TOKENIZER, folder: str | None = None) -> str:
    """Content of a tokenizer file in ``folder`` (default: TOKENIZER_DIR)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


@functools.cache
def character_tables() -> tuple[np.ndarray, np.ndarray]:
    """Class and lower-case form of each character of the basic plane."""
    kinds = np.full(65536, WHOLE, np.uint8)
    lower = np.arange(65536, dtype=np.uint16)
    for first, end in SIMPLE_RANGES:
        for point in range(first, end):
            char = chr(point)
            small, category = char.lower(), unicodedata.category(char)
            if (len(small) > 1 or category == "Cn" or unicodedata.combining(char)
                    or unicodedata.normalize("NFC", char) != char):
                continue
            lower[point] = ord(small)
            kinds[point] = {"L": LETTER, "N": DIGIT}.get(category[0], OTHER)
    kinds[[9, 10, 11, 12, 13, 32, 0xA0]] = SPACE
    return kinds, lower


@functools.cache
def byte_characters() -> list[str]:
    """The character that byte-level vocabularies write for each byte: itself
    where it prints, else the next one from U+0100 on."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = iter(range(256, 512))
    return [chr(b if b in shown else next(hidden)) for b in range(256)]


class Words:
    """The words of a slice of texts: hashes, places, and per text whether it
    must be encoded whole."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        kinds, lower = character_tables()
        heads = np.zeros(len(data) + 1, np.int64)
        np.cumsum((data & 0xC0) != 0x80, out=heads[1:])
        places = heads[offsets]
        points = np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le"),
                               np.uint32)
        small = np.minimum(points, 0xFFFF).astype(np.uint16)
        kind = kinds[small]
        odd = (kind == WHOLE) | (points > 0xFFFF)
        odd[:-1] |= (small[:-1] == ord("<")) & (small[1:] == ord("|"))
        self.whole = np.diff(np.concatenate(([0], np.cumsum(odd)))[places]) > 0
        points = lower[small]
        edge = np.zeros(len(points) + 1, bool)
        edge[places] = True
        begins = kind != SPACE
        begins[1:] &= (kind[1:] != kind[:-1]) | (kind[1:] == DIGIT) | edge[1:-1]
        self._contractions(points, kind, begins, edge)
        ends = np.ones(len(points), bool)
        ends[:-1] = begins[1:] | (kind[1:] == SPACE) | edge[1:-1]
        ends &= kind != SPACE
        self.start, self.end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
        self.hashes = range_hashes(prefix_hashes(points), self.start, self.end)
        self.firsts = np.searchsorted(self.start, places)
        self._points = points
        self._text: str | None = None

    @staticmethod
    def _contractions(points, kind, begins, edge) -> None:
        """An apostrophe that begins a word takes s, t, m, d, re, ve or ll along."""
        at = np.flatnonzero((points == ord("'")) & begins)
        at = at[at + 1 < len(points)]
        at = at[~edge[at + 1]]
        one = at[np.isin(points[at + 1], [ord(c) for c in "stmd"])]
        two = at[at + 2 < len(points)]
        two = two[~edge[two + 2]]
        pair = points[two + 1].astype(np.uint32) << 16 | points[two + 2]
        two = two[np.isin(pair, [ord(a) << 16 | ord(b) for a, b in ("re", "ve", "ll")])]
        for places, length in ((one, 1), (two, 2)):
            begins[places + 1] = False
            after = places + length + 1
            after = after[after < len(points)]
            begins[after] |= kind[after] != SPACE

    def word(self, i: int) -> str:
        """The ``i``-th word, lower-cased."""
        if self._text is None:
            self._text = self._points.astype("<u2").tobytes().decode("utf-16-le", "replace")
        return self._text[self.start[i]:self.end[i]]


class TextEncoder:
    """Encodes Arrow text columns; ``resolve`` gives the ids of a list of new
    words (default: the library's merges)."""

    def __init__(self, spec: str,
                 resolve: Callable[[list[str]], list[list[int]]] | None = None):
        self.tokenizer = Tokenizer.from_str(spec)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        parts = json.loads(spec)
        steps = (parts.get("pre_tokenizer") or {}).get("pretokenizers") or [{}]
        self.by_word = (parts.get("normalizer") == WORD_NORMALIZER
                        and steps[0].get("pattern") == {"Regex": WORD_SPLIT}
                        and [s.get("type") for s in steps] == ["Split", "ByteLevel"])
        self.resolve = resolve or self.merge
        self._reset()

    def _reset(self) -> None:
        self.known = np.zeros(0, np.uint64)
        self.place = np.zeros(0, np.int64)
        self.length = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def merge(self, words: list[str]) -> list[list[int]]:
        """The library's merges of single words."""
        chars, model = byte_characters(), self.tokenizer.model
        return [[t.id for t in model.tokenize(
            w if w.isascii() else "".join([chars[b] for b in w.encode()]))] for w in words]

    def _learn(self, hashes: np.ndarray, found: list[list[int]]) -> None:
        length = np.fromiter(map(len, found), np.int64, len(found))
        place = len(self.ids) + np.cumsum(length) - length
        flat = np.fromiter((x for w in found for x in w), np.uint32, int(length.sum()))
        self.ids = np.concatenate((self.ids, flat))
        at = np.searchsorted(self.known, hashes)
        self.known = np.insert(self.known, at, hashes)
        self.place = np.insert(self.place, at, place)
        self.length = np.insert(self.length, at, length)

    def _lookup(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.minimum(np.searchsorted(self.known, hashes), max(len(self.known) - 1, 0))
        return at, self.known[at] == hashes if len(self.known) else np.zeros(len(hashes), bool)

    def encode(self, column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """(first row, end row, ids, offsets of each row's ids) per slice; a null
        text is empty."""
        for i, j, data, offsets in text_slices(column):
            if not self.by_word:
                yield i, j, *self._whole(data, offsets, np.ones(j - i, bool), None, None)
                continue
            words = Words(data, offsets)
            unique, first, inverse = np.unique(words.hashes, return_index=True,
                                               return_inverse=True)
            if len(self.known) > STORE_WORDS:
                self._reset()
            _, seen = self._lookup(unique)
            if not seen.all():
                self._learn(unique[~seen], self.resolve([words.word(k) for k in first[~seen]]))
            at, _ = self._lookup(unique)
            at = at[inverse] if len(unique) else np.zeros(0, np.int64)
            length = self.length[at]
            ids = self.ids[np.repeat(self.place[at], length) + spread(length)]
            bounds = np.concatenate(([0], np.cumsum(length)))[words.firsts]
            if words.whole.any():
                ids, bounds = self._whole(data, offsets, words.whole, ids, bounds)
            yield i, j, ids, bounds

    def _whole(self, data, offsets, whole, ids, bounds) -> tuple[np.ndarray, np.ndarray]:
        """Puts the ids of texts encoded whole in their places."""
        parts = []
        for k, alone in enumerate(whole):
            if alone:
                text = data[offsets[k]:offsets[k + 1]].tobytes().decode("utf-8", "replace")
                parts.append(np.array(self.tokenizer.encode(text, add_special_tokens=False).ids,
                                      np.uint32))
            else:
                parts.append(ids[bounds[k]:bounds[k + 1]])
        counts = np.fromiter(map(len, parts), np.int64, len(parts))
        return np.concatenate(parts), np.concatenate(([0], np.cumsum(counts)))


@functools.lru_cache(maxsize=2)
def shared_encoder(spec: str) -> TextEncoder:
    """One encoder per worker process, so its words serve all its tasks."""
    return TextEncoder(spec)

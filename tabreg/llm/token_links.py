"""How the tokens of two tokenizers correspond, learned from a whole corpus.

Both tokenizers cut the same bytes.  Where both end a token, a group ends, and
each token of one is linked with each token of the other in the same group.  A
pair of tokens that is linked in many documents is a translation to rely on when
a model moves from one vocabulary to the other.

The links are kept as an inverted index.  Documents are numbered within blocks,
and each pair of tokens has one bitmap per block and binary digit of how often
each document links it (its multiplicity planes), of which only words with a
bit set are stored.  All planes of a block merged by OR hold the documents with
the pair; as blocks share no documents, the numbers of bits add up over the
corpus.  The index then returns each pair's count to the documents in its
bitmaps.
"""

from __future__ import annotations

import functools
import hashlib
import json
import os
import re
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tabreg.llm.arrays import spread, text_slices
from tabreg.llm.staging import small_batches, staged
from tabreg.llm.tokens import byte_characters, tokenizer_file
from tabreg.sources.tables import read_table

BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"

#: Documents in a block at most.  An entry of a bitmap holds the plane (6 bits), which
#: 16 documents it is about (10 bits), and these documents' bits (16).
BLOCK_DOCUMENTS = 16 << 10

#: Neither tokenizer has tokens across a single space between two words.
WORD_GAP = re.compile(r"(?<=\S) (?=\S)")
#: Characters of distinct words kept per worker, each word counting 50 more.
STORE_SIZE = 20_000_000

INDEX = ("block long, place int, doc_id long, n_a long, n_b long, n_groups long, n_links long, "
         "groups_sha256 string, pair long, held int, planes array<int>")
RESULT = ("doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, "
          "count_sum long, groups_sha256 string")


def piece_model(name: str = PIECE_MODEL, folder: str | None = None) -> bytes:
    """Content of a sentencepiece model in ``folder`` (default: TOKENIZER_DIR)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


class Vocabulary:
    """The bytes of each token, and its id as text with what can follow it."""

    def __init__(self, tokens: list[bytes], after: tuple[str, ...]):
        self.tokens = tokens
        self.length = np.fromiter(map(len, tokens), np.int64, len(tokens))
        self.shown = np.array([[f"{i}{end}".encode() for i in range(len(tokens))] for end in after], object)


class TwoTokenizers:
    """A byte-level tokenizer (A) and a sentencepiece model (B), and how they cut
    the words seen so far.

    Texts are cut at single spaces first, where both start new tokens, and each
    distinct word is encoded once.  Where a tokenizer's file doesn't say that it
    starts new tokens there, texts are encoded whole.
    """

    def __init__(self, spec: str, model: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core already
        self.a, self.b = Tokenizer.from_str(spec), SentencePieceProcessor(model_proto=model)
        self.a.encode_special_tokens = True
        self.a.no_truncation()
        self.a.no_padding()
        byte = {c: i for i, c in enumerate(byte_characters())}
        names = [self.a.id_to_token(i) or "" for i in range(self.a.get_vocab_size())]
        pieces = self.b.id_to_piece(list(range(self.b.piece_size())))
        self.a_words = Vocabulary(
            [bytes(byte[c] for c in t) if all(c in byte for c in t) else t.encode() for t in names], (",", "|"))
        self.b_words = Vocabulary(
            [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode()
             for i, p in enumerate(pieces)], (",", ";", ""))
        parts = json.loads(spec)
        splits = parts.get("pre_tokenizer") or {}
        self.by_word = (parts.get("normalizer") is None and splits.get("type") == "ByteLevel"
                        and splits.get("use_regex", True) and not any("▁" in p.lstrip("▁") for p in pieces))
        self._reset()

    def _reset(self) -> None:
        self.size, self.known, self.shown = 0, {}, []
        self.numbers = np.zeros((5, 0), np.int64)
        self.first = np.zeros(1, np.int64)
        self.pair, self.times = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def encode(self, words: list[str]) -> tuple[np.ndarray, ...]:
        """Ids of A and B, and how many each word has; none where the tokens'
        bytes are not the word after a space."""
        a = [e.ids for e in self.a.encode_batch_fast([f" {w}" for w in words], add_special_tokens=False)]
        b = self.b.encode(words, num_threads=1)
        for vocabulary, ids in ((self.a_words, a), (self.b_words, b)):
            made = [b"".join(map(vocabulary.tokens.__getitem__, i)) for i in ids]
            for i, word in enumerate(words):
                if made[i] != b" " + word.encode():
                    a[i], b[i] = [], []
        counts = [np.fromiter(map(len, x), np.int64, len(words)) for x in (a, b)]
        flat = [np.fromiter(chain.from_iterable(x), np.int64, n.sum()) for x, n in zip((a, b), counts)]
        return (*flat, *counts)

    def encode_joined(self, words: list[str]) -> tuple[np.ndarray, ...]:
        """The same for words that single spaces may join, encoded as one text; one by
        one if a tokenizer changes any of them."""
        text = " ".join(words)
        ends = np.cumsum(np.fromiter((len(w.encode()) + 1 for w in words), np.int64, len(words)))
        whole = b" " + text.encode()
        a = self.a.encode_batch_fast([f" {text}"], add_special_tokens=False)[0].ids
        pieces = self.b.encode(words, num_threads=1)
        b = list(chain.from_iterable(pieces))
        for vocabulary, ids in ((self.a_words, a), (self.b_words, b)):
            if b"".join(map(vocabulary.tokens.__getitem__, ids)) != whole:
                return self.encode(words)
        a, b = np.array(a, np.int64), np.array(b, np.int64)
        n_a = np.diff(np.searchsorted(np.cumsum(self.a_words.length[a]), ends, "right"), prepend=0)
        return a, b, n_a, np.fromiter(map(len, pieces), np.int64, len(words))

    def _learn(self, words: list[str]) -> None:
        """Adds ``words`` to the store: n_a, n_b, n_groups, n_links and whether a
        word can't be cut; its groups as text; its pairs, a * size of B + b, and
        how often it links them."""
        apart = [w for w in words if not self.by_word or w[0].isspace() or w[-1].isspace() or "▁" in w]
        alone = set(apart)
        joined = [w for w in words if w not in alone]
        words = joined + apart
        parts = [f(w) for f, w in ((self.encode_joined, joined), (self.encode, apart)) if w]
        a, b, n_a, n_b = map(np.concatenate, zip(*parts))
        ends_a, ends_b = np.cumsum(self.a_words.length[a]), np.cumsum(self.b_words.length[b])
        groups = np.intersect1d(ends_a, ends_b, assume_unique=True)
        of_a, of_b = np.searchsorted(groups, ends_a), np.searchsorted(groups, ends_b)
        in_a, in_b = (np.bincount(x, minlength=len(groups)) for x in (of_a, of_b))
        # A group belongs to the word of its first A token.
        word = np.repeat(np.arange(len(words)), n_a)[np.cumsum(in_a) - in_a]
        n_groups = np.bincount(word, minlength=len(words))
        n_links = np.zeros(len(words), np.int64)
        np.add.at(n_links, word, in_a * in_b)
        self.shown += self._groups(a, b, of_a, of_b, in_a, in_b, n_a + n_b, n_groups)
        self.numbers = np.concatenate((self.numbers, [n_a, n_b, n_groups, n_links, n_a == 0]), axis=1)
        # Tokens repeated within a group are counted before they are paired.
        keys_a, times_a = np.unique(of_a * len(self.a_words.tokens) + a, return_counts=True)
        keys_b, times_b = np.unique(of_b * len(self.b_words.tokens) + b, return_counts=True)
        group, a = np.divmod(keys_a, len(self.a_words.tokens))
        group_b, b = np.divmod(keys_b, len(self.b_words.tokens))
        in_b = np.bincount(group_b, minlength=len(groups))
        partners = in_b[group]
        one = np.repeat(np.arange(len(a)), partners)
        two = (np.cumsum(in_b) - in_b)[group[one]] + spread(partners)
        self.pair = np.concatenate((self.pair, a[one] * len(self.b_words.tokens) + b[two]))
        self.times = np.concatenate((self.times, times_a[one] * times_b[two]))
        count = np.bincount(word[group[one]], minlength=len(words))
        self.first = np.concatenate((self.first, self.first[-1] + np.cumsum(count)))
        self.known.update(zip(words, range(len(self.known), len(self.known) + len(words))))
        self.size += sum(map(len, words)) + 50 * len(words)

    def link(self, texts: list[str]) -> tuple[list[np.ndarray], tuple[np.ndarray, ...]]:
        """Per text n_a, n_b, n_groups, n_links and digest of its groups; and
        (text, pair, times linked) for all links."""
        words = [(WORD_GAP.split(t) if self.by_word else [t]) if t else [] for t in texts]
        if self.size > STORE_SIZE:
            self._reset()
        new = set().union(*words).difference(self.known)
        if new:
            self._learn(list(new))
        count = np.fromiter(map(len, words), np.int64, len(texts))
        at = np.fromiter(map(self.known.__getitem__, chain.from_iterable(words)), np.int64, count.sum())
        ends = np.concatenate(([0], np.cumsum(count)))
        sums = np.diff(np.concatenate((np.zeros((5, 1), np.int64), np.cumsum(self.numbers[:, at], axis=1)),
                                      axis=1)[:, ends], axis=1)
        whole = (sums[4] == 0) & (count > 0)
        digests = np.array([hashlib.sha256(b";".join([self.shown[k] for k in at[i:j].tolist()])).hexdigest()
                            if good else "" for i, j, good in zip(ends, ends[1:], whole)], object)
        key, often = np.unique((np.repeat(np.arange(len(texts)), count) * len(self.known) + at)[
            np.repeat(whole, count)], return_counts=True)
        text, at = np.divmod(key, max(len(self.known), 1))
        links = self.first[at + 1] - self.first[at]
        row = np.repeat(np.arange(len(at)), links)
        link = self.first[at[row]] + spread(links)
        return [*(sums[:4] * whole), digests], (text[row], self.pair[link], self.times[link] * often[row])

    def _groups(self, a, b, of_a, of_b, in_a, in_b, tokens, n_groups) -> list[bytes]:
        """Each word's groups as text: ids joined by commas, A's before a bar,
        groups joined by semicolons."""
        shown = np.empty(len(a) + len(b), object)
        until_a, until_b = np.cumsum(in_a), np.cumsum(in_b)
        last_a = np.arange(len(a)) == until_a[of_a] - 1
        shown[np.arange(len(a)) + (until_b - in_b)[of_a]] = self.a_words.shown[last_a.astype(int), a]
        end = (np.arange(len(b)) == until_b[of_b] - 1).astype(int)
        final = np.cumsum(n_groups)[n_groups > 0] - 1
        end[until_b[final] - 1] = 2
        shown[np.arange(len(b)) + until_a[of_b]] = self.b_words.shown[end, b]
        parts, ends = shown.tolist(), np.cumsum(tokens)
        return [b"".join(parts[e - n:e]) for e, n in zip(ends, tokens)]


@functools.lru_cache(maxsize=1)
def _tokenizers(spec: str, model: bytes) -> TwoTokenizers:
    return TwoTokenizers(spec, model)


def bitmaps(place: np.ndarray, pair: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, ...]:
    """The index of one block: (pairs, documents with each, planes, where each
    pair's planes begin, one more at the end)."""
    key, of = np.unique(pair * BLOCK_DOCUMENTS + place, return_inverse=True)
    total = np.zeros(len(key), np.int64)
    np.add.at(total, of, times)
    pair, place = np.divmod(key, BLOCK_DOCUMENTS)
    pairs, held = np.unique(pair, return_counts=True)
    found = []
    for plane in range(int(total.max(initial=0)).bit_length()):
        rows = np.flatnonzero(total >> plane & 1)
        cell, first = np.unique(pair[rows] * 1024 + place[rows] // 16, return_index=True)
        bits = np.add.reduceat(1 << place[rows] % 16, first) if len(rows) else cell
        found.append(np.stack((cell // 1024, plane << 26 | cell % 1024 << 16 | bits)))
    flat = np.concatenate(found, axis=1) if found else np.zeros((2, 0), np.int64)
    flat = flat[:, np.argsort(flat[0], kind="stable")]
    return pairs, held, flat[1].astype(np.uint32), np.append(np.searchsorted(flat[0], pairs), flat.shape[1])


def entries(planes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(entry, document, 2 ** plane) for each bit set in ``planes``."""
    bits = np.unpackbits((planes & 0xFFFF).astype("<u2").view(np.uint8), bitorder="little")
    at, bit = np.divmod(np.flatnonzero(bits), 16)
    planes = planes[at].astype(np.int64)
    return at, (planes >> 16 & 1023) * 16 + bit, 1 << (planes >> 26)


def build_index(docs: DataFrame, spec: str, model: bytes) -> DataFrame:
    """One row per document and one per block and pair of tokens, as in :data:`INDEX`;
    pair is null in the former, doc_id and place in the latter."""
    shared = docs.sparkSession.sparkContext.broadcast((spec, model))
    empty = pa.schema([("block", pa.int64()), ("place", pa.int32()), ("doc_id", pa.int64()),
                       *((c, pa.int64()) for c in ("n_a", "n_b", "n_groups", "n_links")),
                       ("groups_sha256", pa.string()), ("pair", pa.int64()), ("held", pa.int32()),
                       ("planes", pa.list_(pa.int32()))])

    def rows(count: int, **columns) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(columns[f.name], f.type) if f.name in columns else pa.nulls(count, f.type)
             for f in empty], schema=empty)

    def index(batches):
        tokenizers = _tokenizers(*shared.value)
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK_DOCUMENTS):
                part, links = batch.slice(start, BLOCK_DOCUMENTS), []
                for i, j, data, offsets in text_slices(part.column(1)):
                    raw = data.tobytes()
                    texts = [raw[a:b].decode("utf-8", "replace") for a, b in zip(offsets, offsets[1:])]
                    (*numbers, digests), (text, pair, times) = tokenizers.link(texts)
                    links.append((i + text, pair, times))
                    yield rows(j - i, block=np.full(j - i, block), place=np.arange(i, j),
                               doc_id=part.column(0).slice(i, j - i), groups_sha256=digests,
                               **dict(zip(("n_a", "n_b", "n_groups", "n_links"), numbers)))
                if links:
                    pairs, held, planes, begin = bitmaps(*map(np.concatenate, zip(*links)))
                    yield rows(len(pairs), block=np.full(len(pairs), block), pair=pairs, held=held,
                               planes=pa.ListArray.from_arrays(pa.array(begin, pa.int32()),
                                                               pa.array(planes.view(np.int32))))
                block += 1

    small_batches(docs.sparkSession)
    return docs.mapInArrow(index, INDEX)


def pair_counts(index: DataFrame, size: int) -> DataFrame:
    """(pair, documents, best): in how many documents the corpus over a pair is
    linked, and whether no other pair of its A token is in more.  ``size`` is the
    number of tokens of B."""
    counts = index.where("pair IS NOT NULL").groupBy("pair").agg(F.sum("held").alias("documents"))
    same_a = Window.partitionBy(F.floor(F.col("pair") / size))
    return counts.withColumn("best", F.col("documents") == F.max("documents").over(same_a))


def link_tokens(docs: DataFrame, spec: str, model: bytes, text: str = "text") -> DataFrame:
    """Scores each document's links by how usual they are in the whole corpus.

    ``docs`` needs a long column doc_id and ``text``; others are ignored.  Each row
    is a document of its own, also where doc_id is null or repeated.  Texts that are
    null or empty, or that B changes before it cuts them, have no tokens: their
    numbers are 0 and their digest is ''.

    Columns: doc_id, n_a and n_b (tokens), n_groups, n_links, n_best (links whose
    pair no other pair of its A token exceeds in documents), count_sum (of these
    documents, over all links) and groups_sha256.
    """
    index = staged(build_index(docs.select("doc_id", text), spec, model), "token-links")
    size = SentencePieceProcessor(model_proto=model).piece_size()
    scored = (index.where("pair IS NOT NULL").select(F.col("block").alias("of_block"), "pair", "planes")
              .join(pair_counts(index, size), "pair").select("of_block", "planes", "documents", "best"))

    def score(links: pa.Table, documents: pa.Table) -> pa.Table:
        planes = links["planes"].combine_chunks()
        row = np.repeat(np.arange(len(planes)), np.asarray(planes.value_lengths()))
        at, place, times = entries(np.asarray(planes.flatten()).view(np.uint32))
        sums = np.zeros((2, BLOCK_DOCUMENTS), np.int64)
        for into, column in zip(sums, ("best", "documents")):
            np.add.at(into, place, times * links[column].to_numpy().astype(np.int64)[row[at]])
        mine = sums[:, documents["place"].to_numpy()]
        return pa.table([*(documents[c] for c in ("doc_id", "n_a", "n_b", "n_groups", "n_links")),
                         pa.array(mine[0]), pa.array(mine[1]), documents["groups_sha256"]],
                        [c.split()[0] for c in RESULT.split(", ")])

    documents = index.where("pair IS NULL").drop("pair", "held", "planes")
    return scored.groupBy("of_block").cogroup(documents.groupBy("block")).applyInArrow(score, RESULT)


def document_links(spark: SparkSession, folder: str, tokenizer: str | None = None,
                   model: bytes | None = None) -> DataFrame:
    """How well the two vocabularies correspond in each of the ``documents``."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return link_tokens(docs, tokenizer or tokenizer_file(BYTE_TOKENIZER), model or piece_model())

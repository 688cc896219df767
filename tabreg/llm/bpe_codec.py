"""Encoding texts to token ids and back with a lexicon of frequent words.

The most frequent words of the corpus are merged once and compiled into a
transducer (:mod:`tabreg.llm.lexicon`).  Workers look words up there and run
the exact merges only for words it lacks, so the lexicon's size changes the
speed and never the ids.
"""

from __future__ import annotations

import functools

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tabreg.llm.arrays import spread, text_slices
from tabreg.llm.lexicon import Lexicon, compile_lexicon
from tabreg.llm.staging import small_batches
from tabreg.llm.tokens import TextEncoder, Words, tokenizer_file
from tabreg.sources.tables import read_table

#: Words in the lexicon: about 3 MB compiled, which every worker maps.
LEXICON_WORDS = 65_536


def word_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """How often each word occurs in all texts: (word, count)."""

    def count(batches):
        for batch in batches:
            for _, _, data, offsets in text_slices(batch.column(0)):
                words = Words(data, offsets)
                _, first, times = np.unique(words.hashes, return_index=True, return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([words.word(i) for i in first], pa.string()),
                     pa.array(times, pa.int64())], ["word", "count"])

    small_batches(docs.sparkSession)
    return (docs.select(text).mapInArrow(count, "word string, count long")
            .groupBy("word").agg(F.sum("count").alias("count")))


def build_lexicon(docs: DataFrame, spec: str, size: int = LEXICON_WORDS,
                  text: str = "text") -> bytes:
    """The compiled lexicon of the ``size`` most frequent words in all of ``docs``.
    A word missing there is merged where it occurs, to the same ids."""
    top = word_counts(docs, text).orderBy(F.desc("count"), "word").limit(size).toArrow()
    words = top.column("word").to_pylist()
    return compile_lexicon(dict(zip(words, TextEncoder(spec).merge(words))))


@functools.lru_cache(maxsize=2)
def _encoder(spec: str, compiled: bytes) -> TextEncoder:
    lexicon = Lexicon(compiled)

    def resolve(words: list[str]) -> list[list[int]]:
        entries = lexicon.find(words).tolist()
        merged = iter(encoder.merge([w for w, e in zip(words, entries) if e < 0]))
        return [lexicon.ids_of(e) if e >= 0 else next(merged) for e in entries]

    encoder = TextEncoder(spec, resolve)
    return encoder


@functools.lru_cache(maxsize=2)
def _token_bytes(spec: str) -> tuple[np.ndarray, np.ndarray]:
    """All tokens' strings, each with a space before it, and their places by id."""
    tokenizer = Tokenizer.from_str(spec)
    strings = [f" {tokenizer.id_to_token(i) or ''}".encode()
               for i in range(tokenizer.get_vocab_size())]
    return (np.frombuffer(b"".join(strings), np.uint8),
            np.concatenate(([0], np.cumsum([len(s) for s in strings]))))


def _binary(data: np.ndarray, offsets: np.ndarray, kind=pa.binary()) -> pa.Array:
    return pa.Array.from_buffers(kind, len(offsets) - 1, [
        None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(data))])


def encode(text: Column | str, spec: str, lexicon: bytes, spark: SparkSession) -> Column:
    """Token ids of ``text`` as little-endian unsigned 32-bit integers (binary).

    A null text is an empty one and has no ids.  The tokenizer's own special
    tokens are not added; where a text spells one out, it is that token.
    """
    shared = spark.sparkContext.broadcast((spec, lexicon))

    @F.arrow_udf("binary")
    def ids(texts: pa.Array) -> pa.Array:
        parts = [_binary(ids.astype("<u4").view(np.uint8), 4 * at)
                 for _, _, ids, at in _encoder(*shared.value).encode(texts)]
        return pa.concat_arrays(parts) if parts else pa.array([], pa.binary())

    return ids(text)


def decode(ids: Column | str, spec: str, spark: SparkSession) -> Column:
    """The text of binary ids, special tokens included.

    For tokenizers whose file names no decoder: tokens joined by one space.
    """
    if '"decoder":null' not in spec.replace(" ", "").replace("\n", ""):
        raise ValueError("only tokenizers without a decoder of their own can be decoded here")
    shared = spark.sparkContext.broadcast(spec)

    @F.arrow_udf("string")
    def texts(column: pa.Array) -> pa.Array:
        tokens, place = _token_bytes(shared.value)
        parts = []
        for _, _, data, offsets in text_slices(column.fill_null(b"")):
            ids = data.view("<u4") if data.flags.aligned else np.frombuffer(data.tobytes(), "<u4")
            length = place[ids + 1] - place[ids]
            out = tokens[np.repeat(place[ids], length) + spread(length)]
            ends = np.concatenate(([0], np.cumsum(length)))[offsets // 4]
            keep = np.ones(len(out), bool)
            keep[ends[:-1][np.diff(ends) > 0]] = False  # the space before a text's first token
            firsts = ends - np.concatenate(([0], np.cumsum(np.diff(ends) > 0)))
            parts.append(_binary(out[keep], firsts, pa.string()))
        return pa.concat_arrays(parts) if parts else pa.array([], pa.string())

    return texts(ids)


def token_round_trip(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Encodes and decodes every document, to compare tokenizer versions and
    corpora by digest.

    One row per row of ``documents``: doc_id, n_tokens, ids_sha256 (of the
    little-endian ids) and decoded_sha256 (of the decoded text in UTF-8).
    """
    spec = tokenizer or tokenizer_file()
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    lexicon = build_lexicon(docs, spec)
    coded = docs.select("doc_id", encode("text", spec, lexicon, spark).alias("ids"))
    return coded.select("doc_id", "ids", decode("ids", spec, spark).alias("decoded")).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))

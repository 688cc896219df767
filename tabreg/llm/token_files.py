"""Token ids in files of fixed-width packed blocks.

Every id takes the fewest bits that hold the vocabulary.  A file row is one
segment of whole documents: a header, the documents' ids and token counts, the
byte offset of each block, then the packed blocks.  A block starts at a byte,
so any range of ids is read by unpacking only the blocks it touches.  Segments
are rows of a Parquet table, which makes writing atomic per task on any store.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tabreg.llm.staging import small_batches
from tabreg.llm.tokens import shared_encoder, tokenizer_file
from tabreg.sources.tables import read_table
from tabreg.workspace import job_folder

BLOCK_IDS = 4096
#: A segment is closed once it holds so many ids.
SEGMENT_IDS = 500_000

SEGMENTS = ("part int, segment int, first_token long, n_tokens long, first_doc long, "
            "last_doc long, payload binary")


def pack_bits(ids: np.ndarray, bits: int) -> np.ndarray:
    """Ids in ``bits`` bits each, highest bit first; the last byte is padded."""
    wide = np.unpackbits(ids.astype(">u4").view(np.uint8).reshape(-1, 4), axis=1)
    return np.packbits(wide[:, 32 - bits:])


def unpack_bits(packed: np.ndarray, bits: int, count: int) -> np.ndarray:
    """The ``count`` ids that :func:`pack_bits` packed."""
    wide = np.zeros((count, 32), np.uint8)
    wide[:, 32 - bits:] = np.unpackbits(packed, count=count * bits).reshape(count, bits)
    return np.packbits(wide, axis=1).view(">u4").ravel().astype(np.uint32)


def pack_segment(ids: np.ndarray, doc_ids: np.ndarray, missing: np.ndarray,
                 counts: np.ndarray, bits: int) -> bytes:
    """One segment; ``missing`` marks documents without a doc_id."""
    blocks = [pack_bits(ids[i:i + BLOCK_IDS], bits) for i in range(0, len(ids), BLOCK_IDS)]
    offsets = np.cumsum([0] + [len(b) for b in blocks])
    head = np.array([bits, len(ids), len(counts), len(blocks)], "<i8")
    return b"".join([head.tobytes(), doc_ids.astype("<i8").tobytes(),
                     counts.astype("<i8").tobytes(), offsets.astype("<i8").tobytes(),
                     missing.astype(np.uint8).tobytes(), *(b.tobytes() for b in blocks)])


@dataclass
class Segment:
    """A packed segment, read in place."""

    payload: bytes

    def __post_init__(self) -> None:
        self.bits, self.n_ids, docs, blocks = np.frombuffer(self.payload, "<i8", 4).tolist()
        at = 32
        self.doc_ids = np.frombuffer(self.payload, "<i8", docs, at)
        self.counts = np.frombuffer(self.payload, "<i8", docs, at := at + 8 * docs)
        self.offsets = np.frombuffer(self.payload, "<i8", blocks + 1, at := at + 8 * docs)
        self.missing = np.frombuffer(self.payload, np.uint8, docs, at := at + 8 * (blocks + 1))
        self._data = np.frombuffer(self.payload, np.uint8, -1, at + docs)

    def ids(self, start: int = 0, end: int | None = None) -> np.ndarray:
        """Ids ``start:end``, unpacking only the blocks they lie in."""
        end = self.n_ids if end is None else min(end, self.n_ids)
        if start >= end:
            return np.zeros(0, np.uint32)
        first, last = start // BLOCK_IDS, (end - 1) // BLOCK_IDS
        out = [unpack_bits(self._data[self.offsets[b]:self.offsets[b + 1]], self.bits,
                           min(BLOCK_IDS, self.n_ids - b * BLOCK_IDS))
               for b in range(first, last + 1)]
        return np.concatenate(out)[start - first * BLOCK_IDS:end - first * BLOCK_IDS]


def write_token_files(docs: DataFrame, path: str, spec: str, end_id: int) -> None:
    """Encodes ``docs`` (doc_id, text) and writes their ids in ascending doc_id
    order, ``end_id`` after each document.

    A null text is empty.  Documents without a doc_id come first; rows that
    share one follow each other in the order of their texts.
    """
    spark = docs.sparkSession
    small_batches(spark)
    shared = spark.sparkContext.broadcast(spec)
    vocabulary = Tokenizer.from_str(spec).get_vocab_size()
    bits = max(1, int(max(vocabulary - 1, end_id)).bit_length())

    def write(batches):
        encoder = shared_encoder(shared.value)
        part, segment, written = TaskContext.get().partitionId(), 0, 0
        ids, names, missing, counts, held = [], [], [], [], 0

        def close():
            nonlocal segment, written, held
            flat, keys = np.concatenate(ids), np.concatenate(names)
            payload = pack_segment(flat, keys, np.concatenate(missing), np.concatenate(counts), bits)
            row = pa.RecordBatch.from_pylist([{
                "part": part, "segment": segment, "first_token": written, "n_tokens": len(flat),
                "first_doc": int(keys[0]), "last_doc": int(keys[-1]), "payload": payload}],
                SEGMENT_SCHEMA)
            segment, written, held = segment + 1, written + len(flat), 0
            for held_rows in (ids, names, missing, counts):
                held_rows.clear()
            return row

        for batch in batches:
            keys = batch.column(0)
            absent = np.asarray(keys.is_null())
            keys = np.asarray(keys.fill_null(0))
            for i, j, found, at in encoder.encode(batch.column(1)):
                if i == j:
                    continue
                ids.append(np.insert(found, at[1:], end_id))
                names.append(keys[i:j])
                missing.append(absent[i:j])
                counts.append(np.diff(at) + 1)
                held += len(ids[-1])
                if held >= SEGMENT_IDS:
                    yield close()
        if ids:
            yield close()

    ordered = (docs.select("doc_id", "text").repartitionByRange("doc_id")
               .sortWithinPartitions("doc_id", "text"))
    ordered.mapInArrow(write, SEGMENTS).write.parquet(path)


SEGMENT_SCHEMA = pa.schema([
    ("part", pa.int32()), ("segment", pa.int32()), ("first_token", pa.int64()),
    ("n_tokens", pa.int64()), ("first_doc", pa.int64()), ("last_doc", pa.int64()),
    ("payload", pa.binary())])


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents of token files: doc_id, start (ids of all documents before
    it), n_tokens and ids (binary, little-endian unsigned 32-bit integers)."""
    segments = spark.read.parquet(path)
    # One row per writing task, so the running sum is over a short table.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = segments.groupBy("part").agg(F.sum("n_tokens").alias("n")).select(
        "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("part_start"))

    def unpack(batches):
        for batch in batches:
            for start, payload in zip(batch.column(0).to_pylist(), batch.column(1)):
                segment = Segment(payload.as_py())
                ends = np.cumsum(segment.counts)
                places = np.concatenate(([0], ends)).astype(np.int32) * 4
                ids = segment.ids().astype("<u4")
                yield pa.RecordBatch.from_arrays([
                    pa.array(segment.doc_ids, pa.int64(), mask=segment.missing == 1),
                    pa.array(start + ends - segment.counts, pa.int64()),
                    pa.array(segment.counts, pa.int64()),
                    pa.Array.from_buffers(pa.binary(), len(ends), [
                        None, pa.py_buffer(places), pa.py_buffer(ids)])],
                    ["doc_id", "start", "n_tokens", "ids"])

    return (segments.join(parts, "part")
            .select((F.col("part_start") + F.col("first_token")).alias("start"), "payload")
            .mapInArrow(unpack, "doc_id long, start long, n_tokens long, ids binary"))


def token_file_index(spark: SparkSession, folder: str, tokenizer: str | None = None,
                     end_id: int = 1) -> DataFrame:
    """Writes all ``documents`` as token files and lists what the files hold.

    One row per row of ``documents``: doc_id, start, n_tokens (with the end id)
    and ids_crc32, a checksum of its ids for comparing copies of the files.
    """
    path = f"{job_folder(spark, 'token-files', folder)}/{uuid.uuid4().hex[:12]}"
    write_token_files(read_table(spark, folder, "documents"), path,
                      tokenizer or tokenizer_file(), end_id)
    return read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))

"""Removal of repeated passages against counting every string."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabreg.llm.repeated_passages import (anchor_hashes, anchor_runs, meeting_keys, passage_report,
                                             remove_repeats, repeated_starts, without_repeats)
from tabreg.llm.samples import common_parts
from tabreg.sources.tables import read_table

SCHEMA = "doc_id long, text string, cut int, doc string, runs string"


def made_up_rows():
    """Texts that share passages of many lengths, copies, and odd rows."""
    dice = random.Random(8)
    pool = ["".join(dice.choices("abcdeé \n", k=dice.choice([150, 198, 199, 200, 201, 260, 900])))
            for _ in range(12)]
    texts = []
    for _ in range(60):
        parts = []
        for _ in range(dice.randint(1, 4)):
            passage = dice.choice(pool)
            a = dice.randrange(60)
            parts += ["".join(dice.choices("xyzw", k=dice.randint(0, 90))), passage[a:a + dice.randint(100, 900)]]
        texts.append("".join(parts))
    texts += [None, "", "short", "short", "a" * 199, "b" * 200, "c" * 201, "ab" * 400, "é" * 150]
    rows = [(i, t, i, "x", None) for i, t in enumerate(texts)]
    return rows + rows[:2] + [(None, texts[3], None, None, None)]


@pytest.fixture(params=["made up", "table", "empty"])
def folder(request, spark, data_root, tmp_path):
    if request.param == "table":
        return f"{data_root}/odd"
    rows = made_up_rows() if request.param == "made up" else []
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    return str(tmp_path)


def test_report(spark, folder):
    rows = [(r.doc_id, (r.text or "").encode()) for r in read_table(spark, folder, "documents").collect()]
    count = Counter(hash(t[i:i + 200]) for _, t in rows for i in range(len(t) - 199))
    want = []
    for doc, text in rows:
        gone = bytearray(len(text) + 1)
        for i in range(len(text) - 199):
            if count[hash(text[i:i + 200])] > 1:
                gone[i:i + 200] = b"\1" * 200
        kept = bytes(c for c, g in zip(text, gone) if not g)
        spans = sum(gone[i] and not (i and gone[i - 1]) for i in range(len(text)))
        want.append((str(doc), len(text), sum(gone), spans, hashlib.sha256(kept).hexdigest()))
    got = [(str(r[0]), *tuple(r)[1:]) for r in passage_report(spark, folder).collect()]
    assert sorted(got) == sorted(want)


def test_other_columns_stay(spark):
    docs = spark.createDataFrame(made_up_rows(), SCHEMA)
    got = without_repeats(docs)
    assert got.columns == ["doc_id", "text", "doc", "runs", "cut"]
    assert got.count() == docs.count()


def test_many_copies_share_one_short_list(spark):
    dice = random.Random(3)
    shared, *rest = ("".join(dice.choices("abcdefgh ", k=k)) for k in (700, 1300, 900))
    texts = [(shared + rest[0],)] * 300 + [(rest[1] + shared,)]
    docs = (spark.createDataFrame(texts, "text string").repartition(6)
            .select(F.xxhash64("text").alias("doc"), F.hash("text").alias("mark"), "text"))
    rows = docs.select(F.struct("text").alias("row"), "doc", "mark")
    sizes = [len(r.starts) for r in repeated_starts(docs, rows, 200, "text").collect()]
    assert len(sizes) == 2 and max(sizes) < 100


def test_a_common_passage_does_not_meet_in_one_place():
    doc, first = np.repeat(np.arange(-500, 500), 2), np.tile([0, 90], 1000)
    shared = np.full(2000, 7, np.uint64)
    whole = np.where(np.arange(2000) < 1990, 5, np.arange(2000)).astype(np.uint64)
    keys, seen = meeting_keys(doc, first, shared, whole)
    assert seen.tolist() == [True] * 1990 + [False] * 10
    assert Counter(keys.tolist()).most_common(2)[0] == (7, 11)
    assert len(set(keys.tolist())) == 1990


def test_cuts_leave_whole_characters(spark):
    """Two made-up texts share 300 letters between characters whose inner bytes are equal."""
    shared = "".join(random.Random(7).choices("abcdefgh ", k=300))
    texts = [f"one è{shared}é end", f"two Ũ{shared}è here", f"alone {shared[:150]}è", None]
    docs = spark.createDataFrame([(i, t, len(t or "")) for i, t in enumerate(texts)],
                                 "doc_id long, text string, n_chars long")
    got = [tuple(r) for r in remove_repeats(docs).orderBy("doc_id").collect()]
    assert got == [(0, "one  end", 8), (1, "two  here", 9), (2, texts[2], 157), (3, None, 0)]


def test_a_common_line_is_no_anchor(spark):
    """A made-up line stands in all texts, each time among other letters."""
    dice = random.Random(9)
    line = "".join(dice.choices("uvwxyz", k=130))
    texts = ["".join(dice.choices("abcdefgh", k=400)) + line + "".join(dice.choices("abcdefgh", k=400))
             for _ in range(300)]
    docs = spark.createDataFrame([(t,) for t in texts], "text string").coalesce(2)
    common = common_parts(docs, "text", 1000, 50, anchor_hashes(200))
    assert len(common) == len(line) - 23
    data = np.frombuffer("".join(texts).encode(), np.uint8)
    offsets = np.arange(301) * (800 + len(line))
    inside = set(anchor_hashes(200)(np.frombuffer(line.encode(), np.uint8), np.array([0, len(line)]))[0].tolist())
    assert inside == set(common.tolist())
    assert inside.isdisjoint(anchor_runs(data, offsets, 200, common)[4].tolist())
    assert not inside.isdisjoint(anchor_runs(data, offsets, 200, common[:0])[4].tolist())

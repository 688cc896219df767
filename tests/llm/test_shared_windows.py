"""Removal of words that earlier documents hold, against comparing every window."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabreg.llm.shared_windows import SpacedTexts, seeds, window_report, without_shared_windows
from tabreg.sources.tables import read_table

SCHEMA = "doc_id long, text string, cut int, doc string, places string"


def made_up_rows():
    """Texts that share passages of many lengths, copies, and odd rows."""
    dice = random.Random(5)
    pool = [[dice.choice("abcdefghij") + dice.choice(["", "é", "x"]) for _ in range(dice.choice([11, 13, 14, 40]))]
            for _ in range(15)]
    texts = []
    for i in range(80):
        words = []
        for _ in range(dice.randint(1, 5)):
            passage = dice.choice(pool)
            a = dice.randrange(4)
            words += [f"own{i}"] * dice.randint(0, 3) + passage[a:a + dice.randint(9, 40)]
        texts.append(dice.choice([" ", "\n", " \t "]).join(words))
    texts += [None, "", " \r\n ", "one", "one", "a " * 12, "a " * 13, "a " * 60, "a\x0b" * 14, "A " * 20, " b" * 13]
    rows = [(i, t, i, "x", None) for i, t in enumerate(texts)]
    dice.shuffle(rows)
    return rows + rows[:3] + [(None, texts[3], None, None, None), (None, texts[3], 1, None, None),
                              (5, texts[9], None, None, None)]


def brute_force(rows):
    words = [(d, re.findall(r"[^\x20\x09-\x0D]+", t or "")) for d, t in rows]
    least = {}
    for d, w in words:
        for i in range(len(w) - 12):
            key = tuple(w[i:i + 13])
            least[key] = min(least.get(key, float("inf")), float("inf") if d is None else d)
    for d, w in words:
        gone = set()
        for i in range(len(w) - 12):
            if least[tuple(w[i:i + 13])] < (float("inf") if d is None else d):
                gone.update(range(i, i + 13))
        kept = " ".join(x for i, x in enumerate(w) if i not in gone)
        yield str(d), len(w), len(gone), hashlib.sha256(kept.encode()).hexdigest()


@pytest.fixture(params=["made up", "table", "odd", "empty"])
def folder(request, spark, data_root, tmp_path):
    if request.param in ("table", "odd"):
        return f"{data_root}/{'sf0.001' if request.param == 'table' else 'odd'}"
    rows = made_up_rows() if request.param == "made up" else []
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    return str(tmp_path)


def test_report(spark, folder):
    rows = [(r.doc_id, r.text) for r in read_table(spark, folder, "documents").collect()]
    got = [(str(r[0]), *tuple(r)[1:]) for r in window_report(spark, folder).collect()]
    assert sorted(got) == sorted(brute_force(rows))


@pytest.mark.parametrize("window", [1, 3, 30])
def test_other_columns_stay(spark, window):
    docs = spark.createDataFrame(made_up_rows(), SCHEMA)
    got = without_shared_windows(docs, window)
    assert got.columns == ["doc_id", "text", "doc", "places", "cut"]
    assert got.agg(F.count("*"), F.sum("cut.n_words")).first() == (
        docs.count(), sum(len((r.text or "").split()) for r in docs.collect()))


def test_seeds_depend_on_their_windows_only():
    dice = random.Random(2)
    words = " ".join(dice.choices("abcdefgh", k=60))
    common = SpacedTexts(np.frombuffer(words.encode(), np.uint8), np.array([0, len(words)])).hashes(np.arange(20), 4)
    found = []
    for before in ("", "other words ahead of it ", "a b " * 20):
        text = np.frombuffer((before + words).encode(), np.uint8)
        _, first, last, seed, _ = seeds(SpacedTexts(text, np.array([0, len(text)])), 13, common)
        ahead = len(before.split())
        found.append({i - ahead: s for a, b, s in zip(first, last, seed) for i in range(a, b + 1) if i >= ahead})
    assert found[0] == found[1] == found[2] and len(found[0]) == 48

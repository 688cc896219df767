"""The similarity join against comparing all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from tabreg.llm import similar_texts
from tabreg.llm.similar_texts import Likeness, connect, similar_classes, text_classes
from tabreg.sources.tables import read_table

SCHEMA = "doc_id long, text string, id string, component int, size string"


def made_up_rows():
    """Texts with a few words changed, shared passages, repeats and odd rows."""
    dice = random.Random(4)
    words = [f"w{i}" for i in range(900)]
    passage = dice.choices(words, k=40)
    texts = []
    for _ in range(25):
        base = dice.choices(words, k=dice.choice([5, 9, 14, 30, 80, 300]))
        if dice.random() < 0.4:
            base[3:3] = passage
        for _ in range(6):
            copy = list(base)
            for _ in range(dice.randint(0, max(1, len(base) // 40))):
                copy[dice.randrange(len(copy))] = dice.choice(words)
            texts.append(dice.choice([" ", "\n", " \t "]).join(copy))
    texts += [None, "", " \n", "one", "ONE", "one two", "one two three", "É é x y", "é é x y", "x" * 99999]
    texts += ["a b c d e"] * 30
    rows = [(7 * i - 20, t, None, i % 3, "z") for i, t in enumerate(texts)]
    return rows + rows[:2] + [(None, "one", None, None, None)]


@pytest.fixture(params=["made up", "table", "empty"])
def folder(request, spark, data_root, tmp_path):
    if request.param == "table":
        return f"{data_root}/sf0.01"
    rows = made_up_rows() if request.param == "made up" else []
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    return str(tmp_path)


def shingles(text):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {tuple(words[i:i + 4]) for i in range(max(1, len(words) - 3))} if words else set()


def test_classes(spark, folder, monkeypatch):
    monkeypatch.setattr(similar_texts, "BLOCK_DOCUMENTS", 4)
    sets = {r.doc_id: shingles(r.text) for r in read_table(spark, folder, "documents").collect()
            if r.doc_id is not None}
    least, ids = {k: k for k in sets}, sorted(sets)
    links = [(a, b) for i, a in enumerate(ids) for b in ids[i + 1:]
             if sets[a] and sets[b] and min(len(sets[a]), len(sets[b])) * 100 >= 85 * max(len(sets[a]), len(sets[b]))
             and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    for _ in range(20):
        for a, b in links:
            least[a] = least[b] = min(least[a], least[b])
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in text_classes(spark, folder).collect()}
    assert got == {k: (len(s), least[k]) for k, s in sets.items()}


@pytest.mark.parametrize("percent", [60, 80, 95])
def test_other_similarities(spark, percent):
    """Every link counts, also between sets that only just reach the similarity."""
    dice = random.Random(percent)
    texts = []
    for _ in range(40):
        base = [f"w{dice.randrange(60)}" for _ in range(dice.randint(1, 40))]
        for _ in range(5):
            copy = [w for w in base if dice.random() > (100 - percent) / 400]
            texts.append(" ".join(copy + [f"w{dice.randrange(60)}"] * dice.randint(0, 2)))
    sets = [shingles(t) for t in texts]
    least = list(range(len(sets)))
    links = [(i, j) for i, a in enumerate(sets) for j, b in enumerate(sets[:i])
             if a and b and 100 * len(a & b) >= percent * len(a | b)]
    for _ in range(20):
        for a, b in links:
            least[a] = least[b] = min(least[a], least[b])
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in similar_classes(docs, 4, percent).collect()}
    assert links and got == dict(enumerate(least))


def test_tree_finds_all_links():
    alike, dice = Likeness(85), np.random.default_rng(2)
    sets = []
    for _ in range(60):
        base = dice.integers(0, 2 ** 64, 60, dtype=np.uint64)
        sets += [np.unique(base[dice.random(60) > 0.05 * k]) for k in range(4)]
    sets.sort(key=len)
    root = connect(sets, None, alike)
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            common = len(np.intersect1d(a, b))
            if common * 100 >= 85 * (len(a) + len(b) - common):
                assert root[i] == root[j]

"""Near-duplicate classes, components and exact search against brute force."""

from __future__ import annotations

import numpy as np
import pytest

from tabreg.llm import cap_filters, top_matches
from tabreg.llm.components import components
from tabreg.sources.tables import read_table

SCHEMA = "vec_id long, embedding array<float>, n_links string, filter int, rank string"
NAN, INF = float("nan"), float("inf")


def made_up_rows():
    """Groups of near copies, exact copies and every kind of unusable vector."""
    random = np.random.default_rng(3)
    rows = []
    for group in range(12):
        centre = random.standard_normal(24)
        rows += [centre + random.standard_normal(24) * spread for spread in
                 random.uniform(0, 0.35, 25)]
    rows += [rows[0]] * 40
    out = [(3 * i + 1, [float(x) for x in np.float32(r)], None, 1, "a") for i, r in enumerate(rows)]
    bad = [None, [], [0.0] * 24, [1.0, None], [NAN] * 24, [INF] + [1.0] * 23, [2.0], [3.0, 0.0]]
    out += [(-50 * i, v, None, None, None) for i, v in enumerate(bad)]
    return out + out[:3] + [(None, [1.0] * 24, None, None, None)]


@pytest.fixture(params=["made up", "table", "empty"])
def folder(request, spark, data_root, tmp_path):
    if request.param == "table":
        return f"{data_root}/odd"
    rows = made_up_rows() if request.param == "made up" else []
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{tmp_path}/embeddings.parquet")
    return str(tmp_path)


def usable(spark, folder):
    """All ids, and the vectors that can be compared."""
    table, all_ids = {}, set()
    for r in read_table(spark, folder, "embeddings").collect():
        if r.vec_id is None:
            continue
        all_ids.add(r.vec_id)
        v = r.embedding
        if v is not None and all(x is not None and np.isfinite(x) for x in v):
            table[r.vec_id] = v
    width = max([len(v) for v in table.values()], default=1)
    return all_ids, {k: np.array(list(v) + [0.0] * (width - len(v))) for k, v in table.items()}


def test_classes(spark, folder, monkeypatch):
    monkeypatch.setattr(cap_filters, "BLOCK_VECTORS", 10)
    all_ids, table = usable(spark, folder)
    ids = sorted(k for k, v in table.items() if v.any())
    got = {r.vec_id: r for r in cap_filters.embedding_classes(spark, folder).collect()}
    assert got.keys() == all_ids
    links = {k: set() for k in all_ids}
    if ids:
        units = np.array([table[k] / np.linalg.norm(table[k]) for k in ids])
        for i, j in zip(*np.nonzero(units @ units.T >= 0.95)):
            if i != j:
                links[ids[i]].add(ids[j])
    total = sum(map(len, links.values()))
    assert all(r.n_links <= len(links[k]) for k, r in got.items())
    assert sum(r.n_links for r in got.values()) >= 0.9 * total
    least = {k: k for k in all_ids}
    for _ in all_ids:
        new = {k: min([least[k], *(least[x] for x in links[k])]) for k in all_ids}
        if new == least:
            break
        least = new
    agree = sum(got[k].component_id == least[k] for k in all_ids)
    assert agree >= 0.97 * len(all_ids)
    assert all(r.kept == (r.vec_id == r.component_id) for r in got.values())


def test_search(spark, folder, monkeypatch):
    monkeypatch.setattr(top_matches, "SHARD_VECTORS", 70)
    monkeypatch.setattr(top_matches, "BLOCK_QUERIES", 3)
    _, table = usable(spark, folder)
    scaled = {k: np.floor(v * 256).astype(int) for k, v in table.items()}
    want = []
    for q in (k for k in scaled if k % 50 == 0):
        scores = sorted((-int(scaled[q] @ v), k) for k, v in scaled.items() if k != q)
        want += [(q, i + 1, k, -s) for i, (s, k) in enumerate(scores[:5])]
    assert sorted(map(tuple, top_matches.embedding_search(spark, folder).collect())) == sorted(want)


@pytest.mark.parametrize("rows", [10_000, 60_000, 10 ** 6, 10 ** 10])
def test_close_pairs_meet_at_every_size(rows):
    """Random pairs of cosine 0.95, with the code that a table of ``rows`` vectors gets."""
    code, random = cap_filters.CapCode.for_rows(rows), np.random.default_rng(4)
    a, b = random.standard_normal((2, 1500, 64))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    b -= (a * b).sum(axis=1, keepdims=True) * a
    b = 0.95 * a + np.sqrt(1 - 0.95 ** 2) * b / np.linalg.norm(b, axis=1, keepdims=True)
    found = [code.decode(x, code.directions(64)) for x in (a, b)]
    assert np.mean([len(np.intersect1d(x, y)) > 0 for x, y in zip(*found)]) > 0.95


def test_very_large_components_do_not_overflow(spark):
    rows = spark.createDataFrame([(1, [3e38, 0.0]), (2, [3e38, 1.0]), (3, [-3e38, 0.0]), (4, [1.0, 0.0])],
                                 "vec_id long, embedding array<float>")
    got = top_matches.top_matches(rows, rows.where("vec_id = 1"), 3).orderBy("rank").collect()
    largest = int(2 ** 30 / 2 ** 0.5)
    assert [(r.vec_id, r.score) for r in got] == [(2, largest ** 2), (4, 256 * largest), (3, -largest ** 2)]


def test_components(spark):
    random = np.random.default_rng(5)
    links = [(int(a), int(b)) for a, b in random.integers(0, 300, (220, 2))]
    links += [(i, i + 1) for i in range(1000, 1060)] + [(None, 4), (5, 5)]
    least = {x: x for pair in links for x in pair if x is not None}
    for _ in range(100):
        for a, b in links:
            if a is not None:
                least[a] = least[b] = min(least[a], least[b])
    got = {r.id: r.component for r in components(
        spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {k: v for k, v in least.items() if k != v}
    assert components(spark.createDataFrame([], "a long, b long")).isEmpty()

"""Links between two tokenizers' tokens against pairing them in plain loops."""

from __future__ import annotations

import hashlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from tabreg.llm.token_links import (BYTE_TOKENIZER, TwoTokenizers, bitmaps, document_links, entries,
                                    piece_model)
from tabreg.llm.tokens import tokenizer_file
from tabreg.sources.tables import read_table

SCHEMA = "doc_id long, text string, block int, pair string"


def made_up_rows():
    """Invented texts: scripts, symbols, special tokens spelled out, long runs, odd rows."""
    texts = ["The internationalization of tokenizers", "naïve façade — 日本語テスト 🎉🎉", "<s>hi</s> <|endoftext|> <unk>",
             "a" * 3000, " " * 50, "\n\n\t x  y", "▁ literal", "zero\x00byte", "İstanbul ﬁ é", "12345678901234567890",
             "the cat sat on the mat " * 200, None, "", "word", "word", "étude", "\r\n", "한국어 문장 하나"]
    rows = [(i, t, i, "x") for i, t in enumerate(texts)]
    return rows + [rows[0], (None, texts[0], None, None), (None, None, None, None)]


def brute_force(rows):
    both = TwoTokenizers(tokenizer_file(BYTE_TOKENIZER), piece_model())
    found, holders = [], Counter()
    for doc, text in rows:
        groups, text = [], text or ""
        a = both.a.encode(" " + text, add_special_tokens=False).ids
        b = both.b.encode(text)
        bytes_a, bytes_b = ([words.tokens[i] for i in ids] for words, ids in ((both.a_words, a), (both.b_words, b)))
        if text and b"".join(bytes_a) == b"".join(bytes_b) == f" {text}".encode():
            i = j = at_a = at_b = 0
            group = ([], [])
            while i < len(a) or j < len(b):
                if at_a <= at_b:
                    group[0].append(a[i])
                    at_a, i = at_a + len(bytes_a[i]), i + 1
                else:
                    group[1].append(b[j])
                    at_b, j = at_b + len(bytes_b[j]), j + 1
                if at_a == at_b:
                    groups.append(group)
                    group = ([], [])
        links = Counter((x, y) for one, two in groups for x in one for y in two)
        holders.update(links.keys())
        found.append((doc, groups, links))
    best = defaultdict(int)
    for (x, _), count in holders.items():
        best[x] = max(best[x], count)
    for doc, groups, links in found:
        shown = ";".join(",".join(map(str, one)) + "|" + ",".join(map(str, two)) for one, two in groups)
        yield (str(doc), sum(len(g[0]) for g in groups), sum(len(g[1]) for g in groups), len(groups), links.total(),
               sum(n for p, n in links.items() if holders[p] == best[p[0]]),
               sum(n * holders[p] for p, n in links.items()),
               hashlib.sha256(shown.encode()).hexdigest() if groups else "")


@pytest.fixture(params=["made up", "table", "odd", "empty"])
def folder(request, spark, data_root, tmp_path):
    if request.param in ("table", "odd"):
        return f"{data_root}/{'sf0.001' if request.param == 'table' else 'odd'}"
    rows = made_up_rows() if request.param == "made up" else []
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    return str(tmp_path)


def test_report(spark, folder):
    rows = [(r.doc_id, r.text) for r in read_table(spark, folder, "documents").collect()]
    got = [(str(r[0]), *tuple(r)[1:]) for r in document_links(spark, folder).collect()]
    assert sorted(got) == sorted(brute_force(rows))


def test_bitmaps_keep_every_number():
    dice = np.random.default_rng(4)
    place, pair, times = (dice.integers(0, top, 5000) for top in (16384, 90, 700))
    times += 1
    want = Counter()
    for p, q, t in zip(place.tolist(), pair.tolist(), times.tolist()):
        want[q, p] += t
    pairs, held, planes, begin = bitmaps(place, pair, times)
    at, document, weight = entries(planes)
    owner = pairs[np.searchsorted(begin, at, "right") - 1]
    got = Counter()
    for q, p, w in zip(owner.tolist(), document.tolist(), weight.tolist()):
        got[q, p] += w
    assert got == want
    assert dict(zip(pairs.tolist(), held.tolist())) == Counter(q for q, _ in want)

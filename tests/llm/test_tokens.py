"""Ids gathered word by word equal the library's ids of whole texts."""

from __future__ import annotations

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tabreg.llm.tokens import TextEncoder, tokenizer_file

# Made-up texts with apostrophes, odd spaces, digits, marks and special strings.
TEXTS = [None, "", " ", "a", "Don't we'll 'tis rock'n'roll's ''s 'rest'", "d'elle l'ami 's's've",
         "12 345 ½ x²", "tab\tnew\nline\r\n\x0b\x0c end here", "é café CAFÉ", "ΣΑΣ Σ",
         "<|endoftext|> in text", "İstanbul", "emoji 😀 here", "漢字とかな", "\x00\x1c a\x85b",
         "...'s !!'ll", "x" * 5000, "Ünï_cödé__", "“quoted” – it’s", "﻿bom", "a<b|c <| d"]


@pytest.fixture(scope="module")
def encoder():
    return TextEncoder(tokenizer_file())


def encoded(encoder, texts):
    out = []
    for _, _, ids, at in encoder.encode(pa.array(texts, pa.string())):
        out += [ids[a:b].tolist() for a, b in zip(at, at[1:])]
    return out


def whole(encoder, texts):
    return [encoder.tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]


def test_odd_texts(encoder):
    for text, got, want in zip(TEXTS, encoded(encoder, TEXTS), whole(encoder, TEXTS)):
        assert got == want, text


def test_table_texts(encoder, data_root):
    texts = [r[0] for r in duckdb.sql(
        f"SELECT text FROM '{data_root}/odd/documents.parquet'").fetchall()]
    assert encoded(encoder, texts) == whole(encoder, texts)


@settings(max_examples=150, deadline=None)
@given(st.lists(st.text(st.characters(codec="utf-8", max_codepoint=0x2FFF)), max_size=4))
def test_any_texts(texts):
    encoder = test_any_texts.__dict__.setdefault("encoder", TextEncoder(tokenizer_file()))
    assert encoded(encoder, texts) == whole(encoder, texts)


def test_other_word_rules_go_through_the_library():
    encoder = TextEncoder(tokenizer_file("byte_bpe_50k.json"))
    assert not encoder.by_word
    assert encoded(encoder, TEXTS) == whole(encoder, TEXTS)
    assert np.concatenate([x[2] for x in encoder.encode(pa.array(["a b"]))]).tolist()

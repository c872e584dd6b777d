"""Encoding equals the tokenizer's own, and written token files give back every document."""

from __future__ import annotations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from aerolake.llm.encoding import TextEncoder, default_tokenizer
from aerolake.llm.tokenfiles import read_manifest, read_token_files, write_token_files

NAMES = ["byte_bpe_50k.json", "word_bpe_49k.json"]
#: Made up for the test: odd white space, contractions, accents in two forms, special tokens.
ODD = [
    "", " ", "\n\n\nA", "a  b   c \n d", "It'll they're 'stop 's", "ÉTÉ été été", "x.,### y!!\n", "<|endoftext|> a", "a <|endoftext|> b", "x  <|endoftext|><|startoftext|>\n\nB <|END",
    "a b c\x1cd\x85e", "日本語 テスト", "a_b __ c1 2²", "tail \n\n", "\r\n\tq", "İSTANBUL ΟΔΟΣ ß", "w" * 5000,
]


@pytest.fixture(scope="module", params=NAMES)
def pair(request):
    whole = Tokenizer.from_file(default_tokenizer(request.param))
    return whole, TextEncoder(default_tokenizer(request.param), keep_words=50)


def _same(pair, text):
    whole, encoder = pair
    assert np.frombuffer(encoder.encode(text), "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("text", ODD)
def test_odd_texts_encode_as_the_tokenizer_does(pair, text):
    _same(pair, text)


@settings(max_examples=300, deadline=None)
@given(text=st.lists(st.sampled_from(["<|endoftext|>", "<|startoftext|>", " ", "\n", "aB", "'s", "é"]), max_size=8).map("".join))
def test_texts_with_special_tokens_encode_as_the_tokenizer_does(pair, text):
    _same(pair, text)


@settings(max_examples=300, deadline=None)
@given(text=st.text(alphabet=st.sampled_from("aBéÉß1²'.,!#|_ \n\t́ -sre"), max_size=40))
def test_any_text_encodes_as_the_tokenizer_does(pair, text):
    _same(pair, text)


def test_files_give_back_every_document_in_order(spark, tmp_path):
    rows = [(i * 7 % 100, f"word{i} again, " * (i % 5)) for i in range(100)] + [(None, "no id"), (200, None), (3, "twice")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    path = default_tokenizer(NAMES[0])
    write_token_files(docs, str(tmp_path / "out"), path, end_id=9)
    got = sorted(read_token_files(spark, str(tmp_path / "out")).collect(), key=lambda r: r.start)
    whole, at = Tokenizer.from_file(path), 0
    want = sorted((-1 if i is None else i, tuple(whole.encode(t or "").ids) + (9,)) for i, t in rows)
    for r in got:
        assert r.start == at
        at += len(r.ids) // 4
    assert sorted((-1 if r.doc_id is None else r.doc_id, tuple(np.frombuffer(r.ids, "<u4").tolist())) for r in got) == want
    assert [r.doc_id or -1 for r in got] == sorted(r.doc_id or -1 for r in got)
    assert sum(p.tokens for p in read_manifest(str(tmp_path / "out"))) == at


def test_an_empty_corpus_gives_empty_files(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string")
    write_token_files(docs, str(tmp_path / "out"), default_tokenizer(NAMES[0]))
    assert read_token_files(spark, str(tmp_path / "out")).count() == 0

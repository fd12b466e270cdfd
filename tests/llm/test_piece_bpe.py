"""Encoding by an agenda of pairs equals the sentencepiece library, and decodes alike."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from staylens.llm import piece_bpe
from staylens.llm.piece_bpe import PieceTable, encode_documents, merge_orders
from staylens.llm.queries import tokenizer_file

PATH = tokenizer_file("piece_bpe_32k.model")
LIBRARY = SentencePieceProcessor(model_file=PATH)
TEXTS = [
    "The cat's hat, isn't it?  We'll   see\n\nthe CAT.", "", None, " ", "   ", " a", "a ", "a  ", "▁a▁ ▁", "\x00a \x00", "\t\r\n",
    "café café İstanbul ẞ ß", "<s> <unk></s><0x41>", "日本語 テスト 😀😀 12 345 ½ ²", "𓀀𓀁 \U0010ffff", "x" * 3000, "ab " * 5000, " " * 70,
    "The cat's hat, isn't it?  We'll   see\n\nthe CAT.",
]


def test_matches_the_library(documents, monkeypatch):
    monkeypatch.setattr(piece_bpe, "REMEMBERED", 5)
    docs = documents(TEXTS, ids=[*range(18), None]).withColumns({"ids": F.lit(1), "_text": F.lit(2)})
    got = encode_documents(docs, PATH, ["doc_id", "source"]).collect()
    assert len(got) == len(TEXTS)
    for r in got:
        ids = LIBRARY.encode(TEXTS[0 if r["doc_id"] is None else r["doc_id"]] or "")
        assert (r["ids"], r["decoded"]) == (ids, LIBRARY.decode(ids)), r["doc_id"]


with open(PATH, "rb") as file:
    MODEL = file.read()
TABLE = PieceTable(MODEL)


@settings(max_examples=300, deadline=None)
@given(st.text(st.one_of(st.sampled_from("  ▁aeinrst.\n0"), st.characters(exclude_categories=["Cs"])), max_size=60))
def test_any_text(text):
    ids, decoded = piece_bpe._text_encoder(MODEL)([text])
    expected = LIBRARY.encode(text)
    assert memoryview(ids[0]).cast("i").tolist() == expected and decoded[0] == LIBRARY.decode(expected)
    assert piece_bpe._merge_short(text, TABLE.orders) == piece_bpe._merge_long(text, TABLE.orders)


def test_the_best_pair_is_joined_first():
    def joined(word, scores):
        short = piece_bpe._merge_short(word, merge_orders(scores))
        assert short == piece_bpe._merge_long(word, merge_orders(scores))
        return short

    assert joined("abc", {"ab": -2.0, "bc": -1.0}) == ["a", "bc"]
    assert joined("abab", {"ab": -2.0, "ba": -2.0, "abab": -3.0}) == ["abab"]
    assert joined("aaa", {"aa": -1.0}) == ["aa", "a"]
    assert joined("", {}) == []


def test_a_difference_from_the_library_is_an_error():
    TABLE.check(["▁the", "▁"], [TABLE.encode("▁the"), TABLE.encode("▁")])
    with pytest.raises(ValueError):
        TABLE.check(["▁the"], [[1]])


def test_no_documents(documents):
    assert encode_documents(documents([]), PATH, ["doc_id"]).count() == 0

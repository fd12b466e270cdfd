"""Encoding by distinct words equals encoding whole texts, and decodes alike."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from staylens.llm import word_chunks
from staylens.llm.queries import tokenizer_file
from staylens.llm.word_bpe import encode_documents, read_definition

PATH = tokenizer_file("word_bpe_49k.json")
TEXTS = [
    "The cat's hat, isn't it?  We'll   see\n\nthe CAT.", "", None, "  ", "don't  'S 's'll 're", "a b   c\x1cd \x85 ​ x", " ",
    "café café ́x İstanbul ΣΣ ẞ ß", "<|endoftext|> a<|startoftext|>b <|ENDOFTEXT|>", "日本語 テスト 😀😀 12 345 ½ ²",
    "### !!! a#b ##", "x" * 3000, "word " * 5000, "\x00 a\x00b \x7f", "The cat's hat, isn't it?  We'll   see\n\nthe CAT.",
]


def expected(text):
    whole = Tokenizer.from_file(PATH)
    ids = whole.encode(text or "", add_special_tokens=False).ids
    return len(ids), np.array(ids, "<u4").tobytes(), whole.decode(ids, skip_special_tokens=False)


@pytest.mark.parametrize("chunk_words", [5, 2_000_000])
def test_matches_whole_texts(documents, monkeypatch, chunk_words):
    monkeypatch.setattr(word_chunks, "CHUNK_WORDS", chunk_words)
    docs = documents(TEXTS, ids=[*range(13), 13, None])
    got = encode_documents(docs, PATH, ["doc_id", "n_chars"], more=("ids", "decoded")).collect()
    assert len(got) == len(TEXTS)
    for r in got:
        n, ids, text = expected(TEXTS[14 if r["doc_id"] is None else r["doc_id"]])
        assert (r["n_tokens"], bytes(r["ids"]), r["decoded"]) == (n, ids, text), r["doc_id"]
        assert r["ids_sha256"] == hashlib.sha256(ids).hexdigest() and r["decoded_sha256"] == hashlib.sha256(text.encode()).hexdigest()


def test_only_questions_and_answers_are_shuffled(documents):
    found = encode_documents(documents(TEXTS), PATH, ["doc_id"])
    assert found.count() == len(TEXTS)
    plan = found._jdf.queryExecution().executedPlan().toString()
    left = plan[plan.index("FlatMapCoGroupsInArrow") :].split("FlatMapGroupsInArrow")[0]
    assert "Bucketed: true" in left and left.count("Exchange hashpartitioning(chunk") <= 1


def test_no_documents(documents):
    assert encode_documents(documents([]), PATH, ["doc_id"]).count() == 0
    assert [r["n_tokens"] for r in encode_documents(documents([None, ""]), PATH, ["doc_id"]).collect()] == [0, 0]


def test_tokenizers_that_keep_white_space_are_refused():
    with pytest.raises(ValueError):
        read_definition(tokenizer_file("byte_bpe_50k.json"))


def test_numbers_survive_packing():
    for values in ([], [0], [1, 2**32 - 1, 70_000, 0]):
        assert word_chunks.unpack(word_chunks.pack(np.array(values))).tolist() == values

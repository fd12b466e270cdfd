"""Round trips of the range coder and of the token files."""

from __future__ import annotations

import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from staylens.llm import token_store
from staylens.llm.queries import tokenizer_file
from staylens.llm.range_coder import decode_blocks, encode_blocks
from staylens.sources.store import work_folder

PATH = tokenizer_file("word_bpe_49k.json")


@settings(max_examples=60, deadline=None)
@given(st.lists(st.lists(st.one_of(st.integers(0, 5), st.integers(0, 2**32 - 1)), min_size=1, max_size=400), max_size=6))
def test_blocks_survive(blocks):
    blocks = [np.array(b, np.uint32) for b in blocks]
    assert [b.tolist() for b in decode_blocks(encode_blocks(blocks))] == [b.tolist() for b in blocks]


def test_repeated_ids_take_little_room():
    rng = np.random.default_rng(1)
    phrase = rng.integers(0, 49_000, 50)
    often, random = np.tile(phrase, 80).astype(np.uint32), rng.integers(0, 49_000, 4000).astype(np.uint32)
    a, b = encode_blocks([often, random])
    assert len(a) < 0.2 * len(b) and len(b) < 2.6 * len(random)
    assert encode_blocks([often]) == [a]  # whatever is coded beside it


def test_damage_is_noticed():
    [good] = encode_blocks([np.arange(1000, dtype=np.uint32) % 77])
    for at in [*range(20), *range(20, len(good) - 8, 7)]:
        for bit in (1, 128):
            with pytest.raises(ValueError):
                decode_blocks([good[:at] + bytes([good[at] ^ bit]) + good[at + 1 :]])
    for length in (0, 3, 19, 20, 21, 50, len(good) // 2):
        with pytest.raises(ValueError):
            decode_blocks([good[:length]])


@pytest.mark.parametrize("lanes,block", [(1024, 4096), (2, 5)])
def test_documents_survive(spark, documents, monkeypatch, lanes, block):
    monkeypatch.setattr(token_store, "LANES", lanes)
    monkeypatch.setattr(token_store, "BLOCK_IDS", block)
    texts = [None, "", "a ## # b", "The cat " * 900, *(f"text number {i}" for i in range(60)), "twice", "twice"]
    ids = [7, -3, 2**40, 5, *range(100, 160), 99, 99]
    folder = work_folder(spark, "tokens_test")
    token_store.write_tokens(documents(texts, ids=ids).repartition(3), PATH, folder, end=2)
    got = sorted(token_store.read_tokens(spark, folder, with_ids=True).collect(), key=lambda r: r["start"])
    whole, start = Tokenizer.from_file(PATH), 0
    assert len(got) == len(texts)
    for r, (i, t) in zip(got, sorted(zip(ids, texts), key=lambda x: x[0])):
        data = np.array(whole.encode(t or "", add_special_tokens=False).ids + [2], "<u4").tobytes()
        assert (r["doc_id"], r["start"], r["n_tokens"], bytes(r["ids"]), r["ids_crc32"]) == (i, start, len(data) // 4, data, zlib.crc32(data))
        start += len(data) // 4


def test_no_documents(spark, documents):
    folder = work_folder(spark, "tokens_test")
    token_store.write_tokens(documents([]), PATH, folder, end=2)
    assert token_store.read_tokens(spark, folder).count() == 0
    token_store.write_tokens(documents([None], ids=[None]), PATH, folder + "_null", end=2)
    assert [tuple(r)[:3] for r in token_store.read_tokens(spark, folder + "_null").collect()] == [(None, 0, 1)]

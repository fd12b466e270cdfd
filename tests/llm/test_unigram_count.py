"""Counts equal the number of tokens that the tokenizers library makes."""

from __future__ import annotations

import random

import pytest
from tokenizers import Tokenizer
from tokenizers.models import Unigram
from tokenizers.pre_tokenizers import Metaspace, Sequence, WhitespaceSplit

from staylens.llm.queries import tokenizer_file
from staylens.llm.unigram_count import count_tokens, ranked_vocabulary


def check(documents, vocabulary, texts):
    whole = Tokenizer(Unigram(vocabulary, unk_id=0))
    whole.pre_tokenizer = Sequence([WhitespaceSplit(), Metaspace()])
    got = {r["doc_id"]: r["n_tokens"] for r in count_tokens(documents(texts), vocabulary, ["doc_id"]).collect()}
    for i, t in enumerate(texts):
        assert got[i] == len(whole.encode(t or "", add_special_tokens=False).ids), repr(t)


@pytest.mark.parametrize("seed", range(3))
def test_ties_and_unknown_characters(documents, seed):
    """Few letters and few different scores give many equally good splits."""
    rng = random.Random(seed)
    pieces = {"".join(rng.choices("▁abc", k=rng.randint(1, 4))) for _ in range(25)}
    vocabulary = [("<unk>", 0.0)] + [(p, -float(rng.randint(1, 3))) for p in sorted(pieces)]
    texts = ["".join(rng.choices("aabbccd ▁", k=rng.randint(0, 40))) for _ in range(300)]
    check(documents, vocabulary, texts)


def test_public_vocabulary(documents, spark, sf001):
    odd = [None, "", " \n ", "a\x1cb c\x85d\xa0e f", "日本語 😀😀x😀", "a\u2009b\u3000c\x1cd\u1680e", "<unk> x<unk>y", "a▁b ▁▁ ▁c", "x" * 5000, "don't stop"]
    texts = odd + [r["text"] for r in spark.read.parquet(f"{sf001}/documents.parquet").limit(60).collect()]
    check(documents, ranked_vocabulary(tokenizer_file("piece_bpe_32k.model")), texts)


def test_no_documents(documents):
    assert count_tokens(documents([]), [("<unk>", 0.0)], ["doc_id"]).count() == 0

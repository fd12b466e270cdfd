"""Scores against plain counts, and the model against the base on unseen texts."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from staylens.llm import word_chunks
from staylens.llm.interpolated_lm import _learn_weights, _parts, _question, _totals, score_documents

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def tokens(text):
    return [*WORDS.findall("".join(c.lower() if c < "\x80" else c for c in text or "")), None]


def check(rows, texts, held):
    """Counts and base scores, by counting plainly."""
    counts = Counter(t for text, h in zip(texts, held) if not h for t in tokens(text))
    n, v = sum(counts.values()), len(counts)
    assert len(rows) == len(texts)
    for r in rows:
        own = tokens(texts[r["doc_id"]])
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(own), sum(counts[t] > 0 for t in own), n)
        assert r["base_score"] == pytest.approx(sum(math.log10((counts[t] + 0.1) / (n + 0.1 * (v + 1))) for t in own))
        assert math.isfinite(r["score"]) and r["score"] <= 0


@pytest.mark.parametrize("chunk_words", [3, 2_000_000])
def test_counts_and_base_score(documents, monkeypatch, chunk_words):
    monkeypatch.setattr(word_chunks, "CHUNK_WORDS", chunk_words)
    texts = ["the cat and the dog", None, "", "The CAT\x0band É é \xa0x", "unseen words here", "the cat and the dog", *(f"the cat {i}" for i in range(40))]
    held = [False, False, True, False, True, *[i % 5 == 0 for i in range(41)]]
    docs = documents(texts).withColumn("held_out", F.element_at(F.lit(held), (F.col("doc_id") + 1).cast("int"))).withColumn("score", F.lit(1))
    check(score_documents(docs, ["doc_id", "held_out"]).collect(), texts, held)


@pytest.mark.parametrize("held", [True, False, None])
def test_all_texts_on_one_side(documents, held):
    docs = documents(["a b", "b", None]).withColumn("held_out", F.lit(held).cast("boolean"))
    check(score_documents(docs, ["doc_id"]).collect(), ["a b", "b", None], [held] * 3)
    assert score_documents(docs.limit(0), ["doc_id"]).count() == 0


def test_weights_follow_what_predicts():
    """Pairs that foretell nothing get no weight; those that foretell well get most."""
    good = _learn_weights([(3, -8, -80, 90), (3, -(1 << 20), -80, 10)], 1e-6)[3]
    bad = _learn_weights([(3, -(1 << 20), -16, 100)], 1e-6)[3]
    assert good[0] == pytest.approx(0.9, abs=0.01) and bad[0] == 0 and bad[1] > 0.99


def test_an_unknown_word_is_least_likely(documents):
    train = ["a b a c", "b a", "c c a b", "a a b c"] * 5
    ask = ["a", "b", "c", "zz", ""]
    docs = documents(train + ask).withColumn("held_out", F.col("doc_id") >= len(train))
    got = {r["doc_id"] - len(train): r["score"] for r in score_documents(docs, ["doc_id"]).where("doc_id >= 20").collect()}
    assert np.isfinite(list(got.values())).all() and got[3] == min(got.values())


def test_better_than_the_base_on_held_out_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").withColumn("held_out", F.col("doc_id") % 10 == 3)
    got = score_documents(docs, ["doc_id", "held_out"]).where("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    assert got[0] > got[1]


def test_totals_beyond_32_bits():
    """Two chunks with three billion times the same word and pair."""
    key, n = np.array([7], np.uint64), np.array([3_000_000_000])
    for answer in _totals([_question([key, key], [n, n], deleted=False)] * 2):
        assert word_chunks.unpack(_parts(answer[24:])[0], np.uint64).tolist() == [6_000_000_000] * 2

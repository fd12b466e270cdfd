"""The network's gradients and coverage, and its accuracy on documents not learned from."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from staylens.llm import quality_cnn
from staylens.llm.quality_cnn import PART, WINDOW, ByteNetwork, score_quality, text_chunks, train_quality


def plain_score(n, text):
    data = (text or "\0").encode()
    padded = data + b"\0" * (WINDOW - 1)
    response = np.array([sum(n.table[256 * i + padded[t + i]] for i in range(WINDOW)) for t in range(len(data))])
    parts = [response[a : a + PART].max(axis=0) for a in range(0, len(data), PART)]
    chunks = [np.maximum(a, b) for a, b in zip(parts, parts[1:])] or parts
    score = np.mean([np.maximum(c + n.bias, 0) @ n.out + n.base[0] for c in chunks])
    return 1 / (1 + np.exp(-score))


@pytest.mark.parametrize("text", [None, "", "a", "é" * 130, "some words " * 70, "x" * PART, "y" * (2 * PART + 1)])
def test_whole_text_is_scored(text, monkeypatch):
    n = ByteNetwork(3)
    assert n.score(text) == pytest.approx(plain_score(n, text), abs=1e-4)
    monkeypatch.setattr(quality_cnn, "_STEP", PART)
    assert n.score(text) == pytest.approx(plain_score(n, text), abs=1e-4)


def test_chunks_cover_the_text():
    text = "".join(f"{i:07d} " for i in range(2000))
    found = text_chunks(text)
    assert b"".join(c[:PART] for c in found[:-1]) + found[-1] == text.encode()
    assert text_chunks(None) == [b"\0"] and text_chunks("ab") == [b"ab"]


def test_learns_from_whole_texts(spark, documents, monkeypatch):
    seen = []
    monkeypatch.setattr(ByteNetwork, "train", lambda self, texts, labels: seen.append([len(t) for t in texts]))
    docs = documents(["x" * 100 * PART, "y" * 50 * PART])
    labels = spark.createDataFrame([(0, 1), (1, 0)], "doc_id long, quality int")
    train_quality(docs, labels)
    monkeypatch.setattr(quality_cnn, "SAMPLE_BYTES", 1)
    train_quality(docs, labels)
    assert seen[0] == [99, 49] and seen[1] in ([99], [49])


def test_learns_a_pattern():
    texts = [[(b"some words " if i % 2 else b"some w#rds ") * 30] for i in range(200)]
    n = ByteNetwork()
    n.train(texts, np.array([i % 2 for i in range(200)], np.float32), epochs=40)
    assert n.score("other words " * 99) > 0.7 > 0.3 > n.score("other w#rds " * 99)


def test_odd_rows(spark, documents):
    docs = documents(["good", None, "", "x"], ids=[1, 2, None, 1]).withColumn("score", F.lit("kept apart"))
    labels = spark.createDataFrame([(1, 1), (1, 0), (2, None), (None, 1), (9, 1)], "doc_id long, quality int")
    for known in (labels, labels.limit(0)):
        got = score_quality(docs, train_quality(docs, known), ["doc_id"]).collect()
        assert len(got) == 4 and all(0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.3) for r in got)
    assert {r["score"] for r in got} == {0.5}
    assert score_quality(docs.limit(0), ByteNetwork(), ["doc_id"]).count() == 0


def test_accuracy_on_documents_not_learned_from(spark, sf001):
    docs, labels = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("documents", "labels"))
    apart = F.col("doc_id") % 3 == 1
    scored = score_quality(docs.where(apart), train_quality(docs, labels.where(~apart)), ["doc_id"]).join(labels, "doc_id")
    assert scored.select(F.avg((F.col("predicted") == F.col("quality")).cast("double"))).first()[0] > 0.9

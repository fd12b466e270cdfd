"""Benchmark passages found in documents, against a plain search."""

from __future__ import annotations

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from staylens.llm import decontamination
from staylens.llm.decontamination import contaminated_documents, without_passages


def words(text):
    lower = "".join(c.lower() if c < "\x80" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def expected(text, items, window):
    own, hit, names = words(text), set(), set()
    for item, passage in items:
        w = words(passage)
        for a in range(max(len(w) - window + 1, 1) if w else 0):
            part = w[a : a + window]
            for i in range(len(own) - len(part) + 1):
                if own[i : i + len(part)] == part:
                    hit.update(range(i, i + len(part)))
                    names.add("" if item is None else str(item))
    listed = hashlib.sha256(",".join(sorted(names)).encode()).hexdigest()
    return len(own), len(hit), len(names), listed, bool(hit)


def compare(spark, documents, texts, items, ids=None, window=10, shingle=5):
    ids = ids or [*range(len(texts))]
    got = contaminated_documents(documents(texts, ids=ids), spark.createDataFrame(items, "item_id long, text string"), window, shingle)
    plain = sorted(((i, *expected(t, items, window)) for i, t in zip(ids, texts)), key=str)
    assert sorted((tuple(r) for r in got.collect()), key=str) == plain


@pytest.mark.parametrize("seed", range(3))
@pytest.mark.parametrize("rows", [1_000_000, 0])
def test_random_passages(spark, documents, monkeypatch, seed, rows):
    monkeypatch.setattr(decontamination, "BROADCAST_ROWS", rows)
    rng = random.Random(seed)
    text = lambda n: " ".join(rng.choices(["a", "B", "c", "É", "é", "x1", "dd"], [9, 3, 2, 1, 1, 1, 1], k=n))
    items = [(i // 2, text(rng.choice([0, 1, 2, 3, 6, 12]))) for i in range(12)]
    texts = [text(rng.randrange(60)) for _ in range(20)] + [f"{text(5)} - {p}! {p}" for _, p in items]
    compare(spark, documents, texts, items, window=6, shingle=3)


def test_odd_rows(spark, documents):
    long = " ".join(f"w{i}" for i in range(25))
    items = [(7, long), (7, long), (8, long.upper()), (None, "short item"), (9, None), (10, "..."), (11, "日本語 テスト")]
    texts = [None, "", long, long.replace("w12", "other"), "A Short, item? short ITEM", f"{long} {long}", "...", "日本語 テスト", long, "nothing here"]
    compare(spark, documents, texts, items, ids=[0, 1, 2, 2, None, None, 3, 4, 2, 5])


def test_nothing_to_find(spark, documents):
    compare(spark, documents, ["a b", None], [])
    compare(spark, documents, ["a b", None], [(1, None)])
    assert contaminated_documents(documents([]), spark.createDataFrame([(1, "a")], "item_id long, text string")).count() == 0


def test_documents_without_passages_keep_all_columns(spark, documents):
    passage = "one two three four five six seven eight nine ten"
    docs = documents(["clean", None, f"a {passage} b", "clean"], ids=[1, None, 3, 1])
    for name in ("_doc_id", "_text_hash", "text_hash", "doc", "passage"):
        docs = docs.withColumn(name, F.lit(name))
    got = without_passages(docs, spark.createDataFrame([(1, passage)], "item_id long, text string"))
    assert got.columns == docs.columns
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, docs.where("doc_id is null or doc_id = 1").collect()), key=str)

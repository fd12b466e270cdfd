"""Fingerprints add up like multisets of passages, and edits follow the next document."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from staylens.llm.multiset_hash import digits, edited_documents, fingerprint, joined, likeness, removed


def test_sums_follow_passages(spark):
    rng = random.Random(4)
    parts = [f"Passage {i}." for i in range(30)]
    rows = []
    for _ in range(12):
        a, b = rng.choices(parts, k=rng.randrange(1, 40)), rng.choices(parts, k=rng.randrange(1, 20))
        both = a + b
        rng.shuffle(both)
        rows.append(("\n".join(a), " ".join(b), "\n\n".join(both)))
    a, b, both = (fingerprint(F.col(c)) for c in "abc")
    df = spark.createDataFrame(rows, "a string, b string, c string").select(a.alias("a"), b.alias("b"), both.alias("c"))
    a, b, both = map(F.col, "abc")
    got = df.select(joined(a, b) == both, removed(both, b) == a, removed(both, a) == b, a == b, likeness(both, both)).collect()
    assert {tuple(r) for r in got} == {(True, True, True, False, 1.0)}


def test_sums_wrap_around(spark):
    a, b = F.col("a"), F.col("b")
    df = spark.createDataFrame([("x\n" * 3,)], "t string").select(fingerprint(F.col("t")).alias("a")).withColumn("b", a)
    for _ in range(21):  # over 3 * 2**20 copies, more than a component holds
        df = df.withColumn("b", joined(b, b)).checkpoint()
    assert df.select(removed(joined(b, a), b) == a).first()[0]


def test_likeness_falls_with_shared_passages(spark):
    rows = [(k, "\n".join(f"{j} p{i}" for i in range(60)), "\n".join(f"{j} p{i}" if i < k else f"{j} q{i}" for i in range(60))) for k in (0, 15, 30, 45, 60) for j in range(60)]
    df = spark.createDataFrame(rows, "k int, a string, b string").select("k", fingerprint(F.col("a")).alias("a"), fingerprint(F.col("b")).alias("b"))
    got = dict(df.groupBy("k").agg(F.avg(likeness(F.col("a"), F.col("b")))).collect())
    assert all(got[k] == pytest.approx(k / 60, abs=0.08) for k in got) and got[60] == 1


def expected(rows):
    order = sorted(rows, key=lambda r: (r[0] is None, -(r[0] or 0), r[1] or ""))
    for (i, t), (_, n) in zip(order, order[1:] + order[:1]):
        t, n = t or "", n or ""
        half = len(t) // 2
        yield str(i), len(t), hashlib.sha256((t[: len(t) - half] + n[:half]).encode()).hexdigest()


@pytest.mark.parametrize("partitions", [1, 3, 40])
def test_edits(spark, documents, partitions):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        texts = ["", None, "a", "日本語 😀 text. More", "one\ntwo\nthree", "x" * 999, "one\ntwo\nthree", "three\none\ntwo", *(f"t{i} " * i for i in range(30))]
        ids = [5, 9, 2**60, -4, 0, 7, 7, None, *range(100, 160, 2)]
        got = edited_documents(documents(texts, ids=ids)).collect()
        assert sorted((str(r["doc_id"]), r["n_chars"], r["edited_sha256"]) for r in got) == sorted(expected(list(zip(ids, texts))))
        marks = {r["doc_id"]: r["fingerprint"] for r in got}
        assert marks[0] == marks[None] and marks[5] == marks[9] == "0" * len(marks[5])
        assert all(0 <= r[c] <= 1 for r in got for c in ("near_edited", "near_next"))
        assert all(r["near_edited"] == 1 for r in got if r["fingerprint"] == r["edited_fingerprint"])
        assert edited_documents(documents([])).count() == 0
        assert edited_documents(documents(["alone"])).first()["near_next"] == 1
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_digits_tell_texts_apart(spark):
    texts = ["a", "b", "a\na", "a\nb", "", "a b"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert df.select(digits(fingerprint(F.col("t")))).distinct().count() == len(texts)

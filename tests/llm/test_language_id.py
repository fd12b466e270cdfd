"""Language identification against a plain count, and its accuracy on unseen documents."""

from __future__ import annotations

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from staylens.llm.language_id import identify_language, language_profiles, ngrams

EN = "the cat and the dog went to the house with the other thing that they had there"
FR = "le chat et le chien sont dans la maison avec une autre chose que les gens ont vue"


def plain_ngrams(text):
    words = re.findall(r"[^\W\d_]+", text.lower())
    found = Counter()
    for i, w in enumerate(words):
        found.update(w)
        padded = f" {w} "
        found.update(padded[i : i + 2] for i in range(len(padded) - 1))
        found.update(padded[i : i + 3] for i in range(len(padded) - 2))
    return found


def code(gram):
    n = 0
    for c in gram:
        n = n << 21 | ord(c)
    return n


@pytest.mark.parametrize("text", [EN, "  ..Ab, c!", "É1é", "x", "a  b\n\nc 12 d'e", "日本 語", "😀 ok"])
def test_ngrams_match_a_plain_count(text):
    codes, n = ngrams(text)
    assert dict(zip(codes.tolist(), n.tolist())) == {code(g): k for g, k in plain_ngrams(text).items()}


def test_long_text_is_counted_in_steps(monkeypatch):
    whole = ngrams(EN * 9)
    monkeypatch.setattr("staylens.llm.language_id._STEP", 7)
    stepped = ngrams(EN * 9)
    assert whole[0].tolist() == stepped[0].tolist() and whole[1].tolist() == stepped[1].tolist()


def test_odd_texts(documents):
    docs = documents([EN, FR, None, "", "12 ... 34", "the dog", EN, "les gens"], ["en", "fr", "en", "fr", None, None, "en", None])
    docs = docs.withColumn("score", F.lit("kept apart")).withColumn("lang_pred", F.lit(7))
    got = {r["doc_id"]: r for r in identify_language(docs, language_profiles(docs), ["doc_id"]).collect()}
    assert [got[i]["lang_pred"] for i in range(8)] == ["en", "fr", "und", "und", "und", "en", "en", "fr"]
    assert all(0 <= r["score"] <= 1 for r in got.values())


def test_nothing_to_learn_from(documents):
    docs = documents([EN, None], [None, "en"])
    profiles = language_profiles(docs)
    assert profiles.count() == 0
    assert {r["lang_pred"] for r in identify_language(docs, profiles, ["doc_id"]).collect()} == {"und"}
    assert identify_language(docs.limit(0), profiles, ["doc_id"]).count() == 0


def test_accuracy_on_documents_not_learned_from(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    apart = F.col("doc_id") % 4 == 1
    got = identify_language(docs.where(apart), language_profiles(docs.where(~apart)), ["lang"])
    assert got.select(F.avg((F.col("lang") == F.col("lang_pred")).cast("double"))).first()[0] > 0.97

"""Filters played through mask by mask equal filters run document by document."""

from __future__ import annotations

import itertools
import random
import re

from pyspark.sql import functions as F

from staylens.llm.filter_audit import filter_interactions

LABELS = "doc_id long, quality int, toxic int"


def expected(docs, labels):
    """{(part, order, step): counts}, by running each order over all documents."""
    key = lambda i: (i is not None, i or 0)
    good = {i for i, quality, _ in labels if quality == 1 and i is not None}
    toxic = {i for i, _, bad in labels if bad == 1 and i is not None}
    failed = []
    for i, text, _ in docs:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        fails = {"A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words), "D": bool(re.search("[#$%&*|]", text or ""))}
        fails["C"] = 100 * len(re.findall("[A-Z]", text or "")) > 10 * len(text or "")
        fails["E"] = any((o or "") == (text or "") and key(j) < key(i) for j, o, _ in docs)
        failed.append({f for f, true in fails.items() if true})
    found = {}
    for part in {lang or "" for _, _, lang in docs}:
        mine = [(i, f) for (i, _, lang), f in zip(docs, failed) if (lang or "") == part]
        shapley = dict.fromkeys("ABCDE", 0)
        for order in itertools.permutations("ABCDE"):
            left = mine
            for step, name in enumerate(order, 1):
                gone = [i for i, f in left if name in f]
                failing = [f for _, f in mine if name in f]
                left = [(i, f) for i, f in left if name not in f]
                counts = len(left), len(gone), len(failing) - len(gone), sum(f == {name} for f in failing)
                found[part, "".join(order), step] = *counts, sum(i in good for i in gone), sum(i in toxic for i in gone)
                shapley[name] += len(gone)
        for (p, order, step), counts in found.items():
            if p == part:
                found[p, order, step] = *counts[:6], shapley[order[step - 1]]
    return found


def played(spark, docs, labels):
    frame = spark.createDataFrame(docs, "doc_id long, text string, lang string").withColumns({"part": F.lit(1), "good": F.lit(2), "digest": F.lit(3)})
    rows = filter_interactions(frame, spark.createDataFrame(labels, LABELS)).collect()
    found = {(r["part"], r["filter_order"], r["step"]): tuple(r)[4:] for r in rows}
    assert len(found) == len(rows)
    return found


def test_every_order_step_by_step(spark):
    draw = random.Random(5)
    word = lambda: "".join(draw.choices("abcdefghij", k=5))
    texts = [None, "", " ", "SHOUT", "a # b", "x  \x0b y\x1cz"]
    for n in (99, 100, 101, 300):
        words = [word() for _ in range(n)]
        texts += [" ".join(words), " ".join(words).upper(), " ".join(words) + " $", " ".join(words[: n // 2] * 2), " ".join(words[: n // 2] * 2).title() + "&"]
    docs = [(i, draw.choice(texts), draw.choice(["en", "de", None, ""])) for i in range(120)]
    docs += [docs[3], docs[3], (None, texts[7], "en"), (None, texts[7], "de"), (None, "only here", "xx")]
    labels = [(i, draw.choice([0, 1, None]), draw.choice([0, 1, None])) for i in range(0, 150, 2)] + [(4, 1, 1), (4, 0, 0), (None, 1, 1)]
    assert played(spark, docs, labels) == expected(docs, labels)


def test_no_documents_or_labels(spark):
    assert played(spark, [], []) == {}
    assert played(spark, [(1, None, None)], []) == expected([(1, None, None)], [])

"""The manifest equals a tree built in plain Python, and its proofs find changed rows."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from staylens.llm.merkle_manifest import folded, manifest, proof_text, row_digest


def digest(*values) -> str:
    texts = [None if v is None else str(v).encode() for v in values]
    return sha256(b"".join(b"-" if t is None else b"%d:%s" % (len(t), t) for t in texts)).hexdigest()


def tree(leaves: list[str]) -> tuple[str, list[str]]:
    """The root, and the joined siblings of each leaf from its own run upwards."""
    proofs, places = [""] * len(leaves), list(range(len(leaves)))
    while len(leaves) > 1:
        for i, at in enumerate(places):
            run = range(at // 8 * 8, min(at // 8 * 8 + 8, len(leaves)))
            proofs[i] += "".join(leaves[j] for j in run if j != at)
        leaves = [sha256("".join(leaves[i : i + 8]).encode()).hexdigest() for i in range(0, len(leaves), 8)]
        places = [at // 8 for at in places]
    return leaves[0], proofs


def expected(rows):
    """{(doc_id, digest): (subroot, root, proof)}"""
    first = lambda value: (value is not None, value if value is not None else 0)
    groups = {}
    for i, text, lang in rows:
        groups.setdefault(lang, []).append((first(i), digest(i, text), i))
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    own = {g: tree([d for _, d, _ in sorted(groups[g])]) for g in groups}
    root, above = tree([own[g][0] for g in order])
    return {(i, d): (own[g][0], root, p + up) for g, up in zip(order, above) for (_, d, i), p in zip(sorted(groups[g]), own[g][1])}


def built(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").withColumns({"at": F.lit(1), "group": F.lit(2), "root": F.lit(3)})
    leaves = docs.withColumn("leaf", row_digest(F.col("doc_id"), F.col("text")))
    return manifest(leaves, "lang", ["doc_id"], "leaf")


@pytest.mark.parametrize("sizes", [{"en": 1}, {"en": 8, None: 1}, {"en": 9, "de": 70, "": 2}, {"a": 520, "b": 64, "é": 65, "z": 1} | {str(i): 1 for i in range(9)}])
def test_equals_a_plain_tree(spark, sizes):
    langs = [lang for lang, n in sizes.items() for _ in range(n)]
    rows = [(1000 - i, None if i % 7 == 0 else f"é{i}", lang) for i, lang in enumerate(langs)] + [(None, "", "en")]
    got = built(spark, rows).withColumns({"text_of_proof": proof_text(F.col("proof")), "again": folded(F.col("leaf"), F.col("proof")), "changed": folded(F.lit("0"), F.col("proof"))}).collect()
    assert len(got) == len(rows)
    want = expected(rows)
    for r in got:
        assert (r["subroot"], r["root"], r["text_of_proof"]) == want[r["doc_id"], r["leaf"]]
        assert r["again"] == r["root"] != r["changed"] and (r["at"], r["group"]) == (1, 2)


def test_repeated_rows_and_no_rows(spark):
    rows = [(5, "same", "en")] * 20 + [(5, "other", "en")]
    got = built(spark, rows).select("leaf", "root", folded(F.col("leaf"), F.col("proof")).alias("again")).collect()
    assert len(got) == 21 and all(r["root"] == r["again"] for r in got)
    assert built(spark, []).collect() == []

"""Fingerprints, links and components against brute force."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from staylens.llm import simhash_dedup
from staylens.llm.components import connected_components
from staylens.llm.simhash_dedup import fingerprint, link, near_duplicates, near_links, without_near_duplicates


def groups(items, near):
    """The smallest item reachable from each one."""
    found = {}
    for x in sorted(items):
        if x not in found:
            found[x], edge = x, [x]
            while edge:
                y = edge.pop()
                for z in items:
                    if z not in found and near(y, z):
                        found[z] = x
                        edge.append(z)
    return found


def plain_fingerprint(text, n=3):
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if c < "\x80" else c for c in text or ""))
    if not words:
        return 0
    parts = [" ".join(words[i : i + n]) for i in range(max(1, len(words) - n + 1))]
    hashed = [xxhash.xxh64_intdigest(p.encode(), 42) for p in parts]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashed) * 2 > len(hashed))


TEXTS = [None, "", " \n", "One", "one two", "one  two\tTHREE", "a b c d", "É a\xa0b c\x1cd e f", "x y z " * 90, "w" * 999]


@pytest.mark.parametrize("text", TEXTS)
def test_fingerprint(text, monkeypatch):
    assert fingerprint(text, 3) % 2**64 == plain_fingerprint(text)
    monkeypatch.setattr(simhash_dedup, "_STEP", 7)
    assert fingerprint(text, 3) % 2**64 == plain_fingerprint(text)


def near_family(rng, n, flips):
    base = rng.getrandbits(64)
    found = set()
    while len(found) < n:
        x = base
        for _ in range(rng.randint(0, flips)):
            x ^= 1 << rng.randrange(64)
        found.add(x - 2**64 if x >= 2**63 else x)
    return found


@pytest.mark.parametrize("most", [0, 1, 2, 3, 5])
@pytest.mark.parametrize("block", [4096, 7])
def test_links_connect_what_is_near(spark, monkeypatch, most, block):
    monkeypatch.setattr(simhash_dedup, "BLOCK", block)
    rng = random.Random(most)
    bits = sorted(set().union(*(near_family(rng, n, 4) for n in (60, 25, 3, 2, 2)), (rng.getrandbits(63) for _ in range(40))))
    links = near_links(spark.createDataFrame([(b,) for b in bits], "bits long"), most).collect()
    apart = lambda a, b: ((a ^ b) % 2**64).bit_count()
    expected = groups(bits, lambda a, b: apart(a, b) <= most)
    neighbours = {}
    for r in links:
        neighbours.setdefault(r["a"], set()).add(r["b"])
        neighbours.setdefault(r["b"], set()).add(r["a"])
    assert groups(bits, lambda a, b: b in neighbours.get(a, ())) == expected


def test_link_needs_the_whole_distance():
    assert link(np.array([0, 15], np.uint64), 0, 3) == ([], [])
    assert link(np.array([0, 7], np.uint64), 0, 3) == ([7], [0])


def test_components(spark):
    rng = random.Random(1)
    pairs = [(i, i + 1) for i in range(0, 70)] + [(100, 100 + i) for i in range(1, 50)] + [(rng.randrange(200, 300), rng.randrange(200, 300)) for _ in range(60)]
    got = {r["node"]: r["root"] for r in connected_components(spark.createDataFrame(pairs + [(5, 5)], "a long, b long")).collect()}
    near = {frozenset(p) for p in pairs}
    assert got == groups({x for p in pairs if p[0] != p[1] for x in p}, lambda a, b: frozenset((a, b)) in near)
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_near_duplicates(documents):
    rng = random.Random(2)
    words = [f"w{i}" for i in range(400)]
    base = [rng.choices(words, k=300) for _ in range(3)]
    texts = list(TEXTS)
    for b in base:
        for _ in range(8):
            copy = list(b)
            copy[rng.randrange(300)] = "other"
            texts.append(" ".join(copy))
    texts += texts[5:12]
    ids = [None, *range(len(texts) - 1, 0, -1)]
    got = near_duplicates(documents(texts, ids=ids)).collect()
    marks = {i: plain_fingerprint(t) for i, t in zip(ids, texts) if i}
    near = lambda a, b: (marks[a] ^ marks[b]).bit_count() <= 3
    assert {r["doc_id"]: r["component_id"] for r in got if r["doc_id"]} == groups(list(marks), near)
    assert {r["doc_id"]: r["fingerprint"] for r in got if r["doc_id"]} == {i: f"{m:016x}" for i, m in marks.items()}
    assert near_duplicates(documents([])).count() == 0


def test_one_document_of_each_group_stays_with_all_columns(documents):
    docs = documents(["some text here", None, "some text here", "quite another one", "", "quite another one"], ids=[2, 5, 1, 7, None, 7])
    for name in ("_doc_id", "_text_hash", "text_hash", "root", "kept", "doc", "own"):
        docs = docs.withColumn(name, F.lit(name))
    got = without_near_duplicates(docs)
    assert got.columns == docs.columns
    assert sorted((r["doc_id"], r["text"], r["own"]) for r in got.collect()) == [(1, "some text here", "own"), (5, None, "own"), (7, "quite another one", "own")]

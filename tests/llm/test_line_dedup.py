"""Repeated lines against a plain comparison of all lines."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from staylens.llm import line_dedup
from staylens.llm.line_dedup import distinct_lines, edits_within, keys_apart, line_keys, pairs_apart, remove_repeated_lines, shared_keys, text_lines, with_sketches


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        old, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            old, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, old + (x != y))
    return row[-1]


def normal(line):
    return re.sub(r"[^\w]+|_", " ", line.lower()).strip()


def expected(rows):
    """What stays of each text: of connected lines the first one, by brute force."""
    places = {}
    for i, text in sorted(rows):
        for n, line in enumerate((text or "").split("\n")):
            if normal(line):
                places.setdefault(normal(line), []).append((i, n))
    lines = list(places)
    root = {x: x for x in lines}
    find = lambda x: x if root[x] == x else find(root[x])
    for i, a in enumerate(lines):
        for b in lines[:i]:
            if abs(len(a) - len(b)) <= 0.2 * max(len(a), len(b)) and distance(a, b) <= 0.2 * max(len(a), len(b)):
                root[find(a)] = find(b)
    groups = {}
    for x in lines:
        groups.setdefault(find(x), []).extend(places[x])
    gone = {p for g in groups.values() for p in g if p != min(g)}
    return {i: text and "\n".join(x for n, x in enumerate(text.split("\n")) if (i, n) not in gone) for i, text in rows}, gone


def test_matches_a_comparison_of_all_lines(documents):
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdefghijklmnop", k=rng.randrange(2, 10))) for i in range(300)]
    lines = [" ".join(rng.choices(words, k=k)) for k in (1, 3, 4, 7, 10, 12, 15, 20, 30, 45) * 3]
    for line in lines[3:]:  # one word in ten is another one
        own = line.split()
        for i in rng.sample(range(len(own)), max(1, len(own) // 10)):
            own[i] = rng.choice(words)
        lines.append(" ".join(own))
    for line in lines[:8] + [lines[0]] * 40:  # many variants of one line
        own = line.split()
        own[rng.randrange(len(own))] += rng.choice("xyz")
        lines.append(" ".join(own))
    lines += ["", "  ", "--", "Yes.", "YES!", lines[2].upper() + "!"]
    rows = [(i, "\n".join(rng.choices(lines, k=rng.randrange(1, 9)))) for i in range(40)] + [(40, None), (41, ""), (42, "only here\n\n--\n")]
    docs = documents([t for _, t in rows]).withColumn("lines_removed", F.lit("x")).withColumn("line_hash", F.lit(1)).withColumn("_doc_id", F.lit(2)).withColumn("line_nos", F.lit(3))
    got = remove_repeated_lines(docs).collect()
    texts, gone = expected(rows)
    assert {r["doc_id"]: r["text"] for r in got} == texts
    assert sum(r["lines_removed"] for r in got) == len(gone) and len(got) == len(rows)


@pytest.mark.parametrize("sizes", [{}, {"WHOLE": 8, "LONG": 8, "PASSAGE": 3, "STEP": 5}])
def test_edits_are_counted_whatever_the_lines_have_in_common(spark, monkeypatch, sizes):
    for name, size in sizes.items():
        monkeypatch.setattr(line_dedup, name, size)
    rng = random.Random(3)
    pick = lambda: rng.choice(["a", "bb", "abc", "cab", "\u00e9t\u00e9", "\u4eca\u5929"])
    rows = [("", "", 0), ("a", "", 1), ("x " * 40 + "x", "x " * 39 + "x", 1), ("x " * 40 + "x", "x " * 39 + "x", 2)]
    for _ in range(400):
        a = [pick() for _ in range(rng.choice([2, 6, 30]))]
        b = list(a)
        for _ in range(rng.randrange(4)):
            at, words = rng.randrange(len(b) + 1), rng.choice([[], [pick()], [pick(), pick()]])
            b[at : at + rng.randrange(2)] = words
        rows.append((" ".join(a), " ".join(b), rng.randrange(9)))
    got = spark.createDataFrame(rows, "a string, b string, most int").withColumn("near", edits_within(F.col("a"), F.col("b"), F.col("most")))
    for r in got.collect():
        assert r["near"] == (distance(r["a"], r["b"]) <= r["most"]), r


def test_a_long_changed_copy_is_near_by_its_parts(spark):
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdefghij", k=rng.randrange(2, 9))) for _ in range(900)]
    copy = [w for w in words if rng.random() > 0.03]
    copy[300:300] = ["words", "that", "were", "added"]
    a, b = " ".join(words), " ".join(copy)
    row = spark.createDataFrame([(a, b)], "a string, b string").select(line_dedup._edits_by_parts(F.col("a"), F.col("b")).alias("parts"), F.levenshtein("a", "b").alias("whole"))
    [found] = row.collect()
    assert found["whole"] <= found["parts"] <= 0.2 * len(a)


def test_two_lines_that_share_a_key_are_compared_once(spark):
    shared = spark.createDataFrame([(1, 3, 10, 1), (2, 3, 10, 1), (1, 3, 11, 1), (4, 3, 11, 1), (5, 3, 11, 1), (6, 3, 11, 1)], "id long, n int, key long, one long")
    groups = spark.createDataFrame([(4, 4), (6, 4)], "id long, root long")
    assert sorted(tuple(r) for r in keys_apart(shared, groups).collect()) == [(11, 3, 4, 4, 4), (11, 3, 5, 5, 4), (11, 3, 6, 4, 4)]


@pytest.mark.parametrize("texts", [[], [None, None], ["", "\n\n"], ["same line of five words\nsame line of five words"] * 2])
def test_odd_tables(documents, texts):
    rows = list(enumerate(texts))
    assert {r["doc_id"]: r["text"] for r in remove_repeated_lines(documents(texts)).collect()} == expected(rows)[0]


def test_rows_without_an_id(documents):
    got = remove_repeated_lines(documents(["a line", "a line\nb", "c"], ids=[None, 3, None])).collect()
    assert sorted(r["text"] for r in got) == ["a line", "b", "c"]


def test_words_that_differ_in_a_vowel_sign_are_not_equal(documents):
    day, poor = "\u0926\u093f\u0928", "\u0926\u0940\u0928"
    got = remove_repeated_lines(documents([day, poor, day + "!"])).collect()
    assert sorted(r["text"] for r in got) == ["", day, poor]


@pytest.mark.parametrize("line, near, other", [
    ("Click here to subscribe", "Click here to subscribe now", "Click there for the terms"),
    ("\u4eca\u5929\u5929\u6c14\u5f88\u597d\u6211\u4eec\u53bb\u516c\u56ed", "\u4eca\u5929\u5929\u6c14\u5f88\u597d\u6211\u4eec\u53bb\u5b66\u6821", "\u660e\u5929\u4f1a\u4e0b\u96e8\u8bf7\u5e26\u597d\u96e8\u4f1e"),
])
def test_short_lines_and_lines_without_spaces(documents, line, near, other):
    assert sorted(r["text"] for r in remove_repeated_lines(documents([line, near, other])).collect()) == sorted(["", line, other])


def test_only_numbers_are_shuffled_to_find_lines_that_share_keys(documents):
    texts = text_lines(documents(["one line of words", "one line of words now", "something else"])).withColumn("line_hash", F.md5("line"))
    lines = distinct_lines(texts, 0.8).localCheckpoint()
    found = shared_keys(lines)
    assert {kind for _, kind in found.dtypes} == {"bigint", "int"}
    ids = {}
    for r in line_keys(lines).collect():
        ids.setdefault(r["key"], []).append(r["id"])
    assert sorted((r["key"], r["id"], r["one"]) for r in found.collect()) == sorted((k, i, min(v)) for k, v in ids.items() if len(set(v)) > 1 for i in v)


def pairs_to_compare(documents, texts):
    """The pairs of lines from two groups that are compared when no line is linked yet."""
    lines = distinct_lines(text_lines(documents(texts)).withColumn("line_hash", F.md5("line")), 0.8).localCheckpoint()
    shared = shared_keys(lines)
    groups = lines.select("id", F.col("id").alias("root"))
    return pairs_apart(with_sketches(keys_apart(shared, groups), lines), 0.8)


def test_lines_that_only_share_a_passage_are_not_compared(documents):
    rng = random.Random(6)
    own = lambda: " ".join("".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randrange(3, 9))) for _ in range(12))
    texts = [f"all rights reserved by us {own()}" for _ in range(60)]  # 1770 pairs
    assert pairs_to_compare(documents, texts).count() < 60


def test_lines_that_share_many_keys_are_paired_once(documents):
    line = "the ferry leaves the old harbour at seven and comes back before the evening tide"
    texts = [line.replace("seven", hour) for hour in ("seven", "eight", "nine", "ten", "noon")]
    found = [tuple(r) for r in pairs_to_compare(documents, texts).collect()]
    assert len(found) == len(set(found)) and all(a < b for a, b in found) and len(found) <= 10


def test_a_line_of_the_same_words_again_and_again_has_keys(documents):
    texts = ["row your boat " * 12, "row your boat " * 11 + "row your raft ", "sing a song " * 12]
    assert sorted(r["text"] for r in remove_repeated_lines(documents(texts)).collect()) == sorted(["", texts[0], texts[2]])

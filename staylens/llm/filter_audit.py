"""What each of several filters removes, for every order in which they can run.

What happens to a document depends only on which filters it fails. So documents
are counted by that set (a mask of bits), and the orders are played through for the
counts instead of for the documents: for at most 32 masks in each part of the corpus.
A fold of SQL functions takes each mask through the array of all orders, a constant
that goes along with the tasks. This gives a struct of counts for each order
and step. Those of a part's masks are added up element by element.

The filters, by the documents that fail them:
    A  fewer than 100 words
    B  fewer than 80 % of the words are distinct
    C  more than 10 % of the characters are capital letters A-Z
    D  contains one of # $ % & * |
    E  has the same text as a document with a smaller doc_id
"""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FILTERS = "ABCDE"
ORDERS = ["".join(order) for order in itertools.permutations(FILTERS)]
COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost")


def failed_alone(text: Column, words: Column) -> Column:
    """The mask of the filters A to D, for a text and the array of its words; the lowest bit is that of A."""
    failed = [
        F.size(words) < 100,
        F.size(F.array_distinct(words)) * 100 < F.size(words) * 80,
        F.length(F.regexp_replace(text, "[^A-Z]+", "")) * 100 > F.length(text) * 10,
        text.rlike("[#$%&*|]"),
    ]
    return sum((f.cast("int") * 2**i for i, f in enumerate(failed)), F.lit(0))


def outcome_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(part, mask, documents, good, toxic): the documents of each language by the filters they fail.

    good and toxic: how many of them have a label with quality = 1 and with toxic = 1.
    """
    text = F.coalesce("text", F.lit(""))
    words = F.array_remove(F.split(text, r"[ \t-\r]+"), "")
    whole = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), text.alias("text"), words.alias("words"))
    digest = F.unhex(F.sha2("text", 256)).alias("digest")
    tested = whole.select("doc_id", "part", digest, failed_alone(F.col("text"), F.col("words")).alias("mask"))
    marks = [F.max((F.col(c) == 1).cast("long")).alias(name) for c, name in (("quality", "good"), ("toxic", "toxic"))]
    marked = tested.join(labels.groupBy("doc_id").agg(*marks), "doc_id", "left").na.fill(0, ["good", "toxic"])

    # The copies of a text shrink to a row for each language and label before they meet.
    kind = ["digest", "part", "mask", "good", "toxic"]
    rows = marked.groupBy("doc_id", *kind).agg(F.count("*").alias("n"))
    kinds = rows.groupBy(*kind).agg(F.sum("n").alias("n"), F.min(F.struct("doc_id", "n")).alias("smallest"))
    smallest = F.min("smallest.doc_id").over(Window.partitionBy("digest"))
    unnamed = F.max(F.col("smallest.doc_id").isNull()).over(Window.partitionBy("digest"))
    first = F.col("smallest.doc_id").eqNullSafe(F.when(~unnamed, smallest))
    originals = F.when(first, F.col("smallest.n")).otherwise(0)
    halves = F.array(F.struct(originals.alias("n"), F.lit(0).alias("e")), F.struct((F.col("n") - originals).alias("n"), F.lit(16).alias("e")))
    split = kinds.select("part", "mask", "good", "toxic", halves.alias("halves")).select("part", "mask", "good", "toxic", F.inline("halves"))
    counts = [F.sum("n").alias("documents"), *[F.sum(F.col("n") * F.col(c)).alias(c) for c in ("good", "toxic")]]
    return split.where("n > 0").groupBy("part", (F.col("mask") + F.col("e")).alias("mask")).agg(*counts)


def _played(cell: Column, orders: Column) -> Column:
    """An array of COUNTS, one for each order and step, for the documents of a cell (mask, documents, good, toxic)."""

    def step(state: Column, bit: Column) -> Column:
        fails, gone = cell["mask"].bitwiseAND(bit) != 0, cell["mask"].bitwiseAND(state["run"]) != 0
        when = {
            "kept": (~fails & ~gone, "documents"),
            "removed": (fails & ~gone, "documents"),
            "redundant": (fails & gone, "documents"),
            "unique_fails": (cell["mask"] == bit, "documents"),
            "good_lost": (fails & ~gone, "good"),
            "toxic_lost": (fails & ~gone, "toxic"),
        }
        counts = F.struct(*[F.when(true, cell[weight]).otherwise(0).alias(c) for c, (true, weight) in when.items()])
        return F.struct(state["run"].bitwiseOR(bit).alias("run"), F.concat(state["steps"], F.array(counts)).alias("steps"))

    none = F.array().cast(f"array<struct<{','.join(f'{c}:bigint' for c in COUNTS)}>>")
    start = F.struct(F.lit(0).alias("run"), none.alias("steps"))
    return F.flatten(F.transform(orders, lambda order: F.aggregate(order, start, step, lambda state: state["steps"])))


def filter_interactions(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(part, filter_order, step, filter, *COUNTS, shapley) for each language, order of the filters and step from 1.

    docs: doc_id, text and lang; other columns don't matter. A null text is empty, a null
    language is the part ''. Of copies, rows with the smallest doc_id pass
    E, and a null doc_id is smaller than any other. Parts come from the documents: an empty table gives no
    rows. labels: doc_id, quality and toxic; of several labels a 1 counts.

    kept, removed: documents that pass and that go at this step. redundant: those
    that fail its filter but went earlier. unique_fails: those that fail no other
    filter. good_lost, toxic_lost: removed documents with such a label. shapley:
    what the filter removes in all orders together.
    """
    orders = F.array(*[F.array(*[F.lit(1 << FILTERS.index(f)) for f in order]) for order in ORDERS])
    cells = F.collect_list(F.struct("mask", "documents", "good", "toxic"))
    parts = outcome_counts(docs, labels).groupBy("part").agg(cells.alias("cells"))
    add = lambda a, b: F.struct(*[(a[c] + b[c]).alias(c) for c in COUNTS])
    merge = lambda total, cell: F.zip_with(total, _played(cell, orders), add)
    zero = F.array_repeat(F.struct(*[F.lit(0).cast("long").alias(c) for c in COUNTS]), len(ORDERS) * len(FILTERS))
    total = parts.select("part", F.posexplode(F.aggregate("cells", zero, merge)).alias("at", "counts"))
    order = F.element_at(F.array(*map(F.lit, ORDERS)), (F.floor(F.col("at") / len(FILTERS)) + 1).cast("int"))
    named = total.select("part", order.alias("filter_order"), (F.col("at") % len(FILTERS) + 1).alias("step"), "counts.*")
    named = named.withColumn("filter", F.substring("filter_order", F.col("step"), F.lit(1)))
    shapley = F.sum("removed").over(Window.partitionBy("part", "filter"))
    return named.select("part", "filter_order", "step", "filter", *COUNTS, shapley.alias("shapley"))

"""Document fingerprints that add up: a homomorphic hash of a text's passages.

A text is taken as a multiset of passages: its paragraphs, cut at sentence ends.
Each passage is hashed to a wide vector, and the fingerprint is the sum of the
vectors, every component modulo a power of two. So the order of passages does
not matter, and passages are added to or removed from a fingerprint without the
rest of the text.

A fingerprint is an array of 26 numbers: how many passages it has; four sums of
62-bit hashes, which tell unequal multisets apart; and 63 small sums of single
hash bits, three to a number, whose differences show how many passages two texts
do not share.

Everything here is made of DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_SUMS, _SHIFTS = 4, 21
#: The lowest bit of each of three 20-bit components of a number; a free bit above each takes the carry.
_ONES = 1 | 1 << 21 | 1 << 42
_WIDTH = 20
_MASKS = [(1 << 62) - 1] * (1 + _SUMS) + [_ONES * ((1 << _WIDTH) - 1)] * _SHIFTS
_CARRIES = [1 << 62] * (1 + _SUMS) + [_ONES << _WIDTH] * _SHIFTS
#: A passage ends at a line break, or at white space after the end of a sentence.
_PASSAGE_END = r"\s*\n\s*|(?<=[.!?。！？])\s+"


def fingerprint(text: Column) -> Column:
    """The fingerprint of a text; a null text counts as an empty one, which has no passages."""
    passages = F.array_remove(F.split(F.trim(F.coalesce(text, F.lit(""))), _PASSAGE_END), "")
    hashes = F.transform(passages, lambda p: F.array(*[F.xxhash64(F.lit(i), p) for i in range(1 + _SUMS)]))

    def add(total: Column, h: Column) -> Column:
        one = [F.lit(1).cast("long")] + [h[i].bitwiseAND(_MASKS[1]) for i in range(1, 1 + _SUMS)]
        one += [F.shiftrightunsigned(h[0], i).bitwiseAND(_ONES) for i in range(_SHIFTS)]
        return F.array(*[(total[i] + x).bitwiseAND(m) for i, (x, m) in enumerate(zip(one, _MASKS))])

    return F.aggregate(hashes, F.array(*[F.lit(0).cast("long")] * len(_MASKS)), add)


def joined(a: Column, b: Column) -> Column:
    """The fingerprint of the passages of a and b together."""
    return F.array(*[(a[i] + b[i]).bitwiseAND(m) for i, m in enumerate(_MASKS)])


def removed(a: Column, b: Column) -> Column:
    """The fingerprint of a without the passages of b, all of which a must have."""
    return F.array(*[(a[i].bitwiseOR(c) - b[i]).bitwiseAND(m) for i, (m, c) in enumerate(zip(_MASKS, _CARRIES))])


def digits(a: Column) -> Column:
    """A fingerprint as text, 16 hexadecimal digits for each number."""
    return F.lower(F.array_join(F.transform(a, lambda x: F.lpad(F.hex(x), 16, "0")), ""))


def likeness(a: Column, b: Column) -> Column:
    """About the share of their passages that two texts have in common, 0 to 1; 1 for equal fingerprints.

    Read as signs, the bits of a passage not shared move each of the 63 sums by
    one step up or down, so the mean square of the differences estimates how many
    those are, with a standard error of about a fifth.
    """
    half = 1 << _WIDTH - 1

    def square(x: Column, y: Column) -> Column:
        parts = []
        for at in (0, 21, 42):
            part = lambda z: F.shiftrightunsigned(z, at).bitwiseAND(2 * half - 1)
            apart = (part(x) - part(y) + half).bitwiseAND(2 * half - 1) - half
            parts.append(F.pow(2.0 * apart - (a[0] - b[0]), F.lit(2)))
        return parts[0] + parts[1] + parts[2]

    first = 2 + _SUMS
    squares = F.zip_with(F.slice(a, first, _SHIFTS), F.slice(b, first, _SHIFTS), square)
    apart = F.aggregate(squares, F.lit(0.0), lambda total, x: total + x) / (3 * _SHIFTS)
    return F.when(a == b, 1.0).otherwise(F.greatest(F.lit(0.0), 1 - apart / F.greatest(a[0] + b[0], F.lit(1))))


def with_next(docs: DataFrame, columns: list[str]) -> DataFrame:
    """Adds `next`, a struct of the `columns` of the document with the next smaller doc_id; the last gets the first.

    The columns begin with text. Documents without a doc_id come last; those that
    share one are ordered by text. They are dealt to tasks by ranges of doc_id;
    each range also gets a copy of the document that follows it.
    """
    ranges = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shares = [i / ranges for i in range(1, ranges)]
    found = docs.agg(F.percentile_approx("doc_id", shares, 5 * ranges)).first()[0] if shares else None
    bounds = sorted(set(found or []))
    steps = [1 << i for i in reversed(range(len(bounds).bit_length()))]
    table = F.array(*[F.lit(int(b)).cast("long") for b in bounds], *[F.lit(None).cast("long")] * (sum(steps) - len(bounds)))

    def search(at: Column, step: Column) -> Column:  # how many bounds are at or below doc_id
        return F.when(F.get(table, at + step - 1) <= F.col("doc_id"), at + step).otherwise(at)

    place = F.aggregate(F.array(*map(F.lit, steps)), F.lit(0), search) if steps else F.lit(0)
    back = F.bitwise_not(F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63))))  # ascends as doc_id descends
    rows = docs.withColumns({"_range": place, "_back": back, "_guest": F.lit(False)})

    first = rows.groupBy("_range").agg(F.min(F.struct("_back", *columns)).alias("_first"))
    above = F.coalesce(F.lead("_range").over(Window.orderBy("_range")), F.min("_range").over(Window.partitionBy()))
    guests = first.select(above.alias("_range"), "_first.*", F.lit(True).alias("_guest"))  # a row for each range
    order = Window.partitionBy("_range").orderBy("_guest", "_back", "text")
    both = rows.unionByName(guests, allowMissingColumns=True)
    return both.withColumn("next", F.lead(F.struct(*columns)).over(order)).where("not _guest").drop("_range", "_back", "_guest")


def edited_documents(docs: DataFrame) -> DataFrame:
    """How the fingerprint of every text follows an edit of its second half.

    The edited text has its last floor(n_chars / 2) characters replaced by as many
    from the start of the next document's text (all of it, if that is shorter). The
    next document is the one with the next smaller doc_id, and the first for the
    last. Per document: doc_id, n_chars, edited_sha256, fingerprint,
    edited_fingerprint, near_edited and near_next (the likeness of its fingerprint
    to those of the edited text and of the next document). Null texts count as empty.
    """
    text = F.coalesce("text", F.lit(""))
    marked = docs.select("doc_id", text.alias("text")).withColumn("mark", fingerprint(F.col("text")))
    rows = with_next(marked, ["text", "mark"]).withColumn("n_chars", F.length("text").cast("long"))
    half = F.floor(F.col("n_chars") / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.col("n_chars").cast("int") - half), F.substring("next.text", F.lit(1), half))
    # The marks are made in a step of their own, since each is used several times.
    rows = rows.select("doc_id", "n_chars", "mark", F.col("next.mark").alias("next_mark"), edited.alias("edited"))
    rows = rows.withColumn("edited_mark", fingerprint(F.col("edited")))
    return rows.select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
        digits(F.col("mark")).alias("fingerprint"), digits(F.col("edited_mark")).alias("edited_fingerprint"),
        likeness(F.col("mark"), F.col("edited_mark")).alias("near_edited"), likeness(F.col("mark"), F.col("next_mark")).alias("near_next"),
    )

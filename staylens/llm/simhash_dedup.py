"""Near-duplicate documents by SimHash, with candidates filtered around the pigeonring.

A fingerprint has 64 bits, each the majority of that bit over the hashes of the
text's word shingles, so similar texts differ in few bits. Two fingerprints
that differ in at most d bits, cut into eight segments arranged in a ring, have
a segment from which every chain of l segments differs in at most l*d/8 bits.
So the first segments of that chain are equal, and the next ones differ in at
most one bit, which leaves one half of them equal. Fingerprints are brought
together by such equal parts, and pass the budgets of the chain before all their
bits are compared.

Exact copies share a fingerprint and are compared once. Where many different
fingerprints share a part, they are compared block by block in several tasks,
and only enough links to connect them are written.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField

from staylens.llm.batches import map_texts, saved
from staylens.llm.components import connected_components

_SEED = 42
_SEGMENTS, _WIDTH = 8, 8
#: Fingerprints compared with each other in one task; more are dealt out in blocks of this size.
BLOCK = 4096
_STEP = 1 << 16
_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def fingerprint(text: str | None, shingle: int) -> int:
    """The SimHash of a text's word shingles as a signed 64-bit number; 0 without words.

    A-Z count as a-z, and words are what ASCII white space separates. A text with
    fewer words than a shingle is one shingle. Repeated shingles count each time.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.r_[0, ends[:-1] + 1]
    n = max(1, len(words) - shingle + 1)
    spans = zip(starts[:n].tolist(), ends[-n:].tolist())
    hashed = np.fromiter((xxhash.xxh64_intdigest(joined[a:b], _SEED) for a, b in spans), np.uint64, n)
    places = np.arange(0, 2048, 256)
    seen = np.zeros(2048, np.int64)  # how often each byte has each value
    for a in range(0, n, _STEP):
        seen += np.bincount((hashed[a : a + _STEP].view(np.uint8).reshape(-1, 8) + places).ravel(), minlength=2048)
    ones = seen.reshape(8, 256) @ _BITS
    return int(np.packbits(ones.ravel() * 2 > n, bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, keep: list[str], shingle: int) -> DataFrame:
    """The `keep` columns and the fingerprint `bits` of every document."""
    start = lambda: lambda texts: [np.array([fingerprint(t, shingle) for t in texts], np.int64)]
    return map_texts(docs, keep, [StructField("bits", LongType())], start)


def _chain(most: int, errors: int) -> int:
    """Segments of the longest chain that may differ in at most `errors` bits."""
    return _SEGMENTS if most <= errors else min(_SEGMENTS, math.ceil(_SEGMENTS * (errors + 1) / most) - 1)


def _keys(bits: Column, most: int) -> Column:
    """For each start in the ring: the equal first segments, with either half of those that differ in one bit at most."""
    same, next_ = _WIDTH * _chain(most, 0), _WIDTH * (_chain(most, 1) - _chain(most, 0))
    found = []
    for start in range(_SEGMENTS):
        turned = F.shiftleft(bits, _WIDTH * start).bitwiseOR(F.shiftrightunsigned(bits, 64 - _WIDTH * start)) if start else bits
        part = lambda a, n: F.shiftrightunsigned(F.shiftleft(turned, a), 64 - n) if n else F.lit(0).cast("long")
        for half in range(2 if next_ else 1):
            key = F.xxhash64(F.lit(2 * start + half), part(0, same), part(same + half * (next_ // 2), next_ // 2))
            found.append(F.struct(F.lit(start).alias("start"), key.alias("key")))
    return F.explode(F.array(*found))


def link(found: np.ndarray, start: int, most: int) -> tuple[list, list]:
    """Connects fingerprints with a common key: pairs of a fingerprint and the first of its group.

    Takes out one group after another, so dense groups need few comparisons.
    """

    def near(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        apart = a[:, None] ^ b
        turned = apart << np.uint64(_WIDTH * start) | apart >> np.uint64((64 - _WIDTH * start) % 64) if start else apart
        fits = np.ones(apart.shape, bool)
        for errors in range(most):  # the budgets of the chain, before all bits count
            n = 64 - _WIDTH * _chain(most, errors)
            fits &= np.bitwise_count(turned >> np.uint64(n)) <= errors
        fits[fits] = np.bitwise_count(apart[fits]) <= most
        return fits.any(axis=0)

    members, firsts = [], []
    rest = found
    while len(rest):
        first, edge, rest = rest[0], rest[:1], rest[1:]
        while len(edge) and len(rest):
            close = np.zeros(len(rest), bool)
            for part in np.array_split(edge, len(edge) * len(rest) // 1_000_000 + 1):
                close |= near(part, rest)
            edge, rest = rest[close], rest[~close]
            members += edge.tolist()
            firsts += [int(first)] * len(edge)
    return members, firsts


def near_links(found: DataFrame, most: int) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints (column bits) with at most `most` differing bits."""
    keyed = found.select("bits", _keys(F.col("bits"), most)).select("bits", "col.*")
    shared = keyed.groupBy("key").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"), F.count("*").alias("n")).where("n > 1")
    block = F.pmod(F.xxhash64("bits"), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    rows = keyed.join(shared.drop("n"), "key").withColumn("block", block).withColumn("other", other)
    rows = rows.select("key", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"), "start", "bits")
    group = ["key", "i", "j"]

    def run(batches):
        carried = None
        for batch in batches:
            table = pa.Table.from_batches([batch]) if carried is None else pa.concat_tables([carried, pa.Table.from_batches([batch])])
            ids = np.stack([table.column(c).to_numpy().astype(np.int64) for c in group])
            starts = np.flatnonzero(np.r_[True, (ids[:, 1:] != ids[:, :-1]).any(axis=0)])
            carried = table.slice(starts[-1])  # its group may go on in the next batch
            yield linked(table, starts)
        if carried is not None:
            yield linked(carried, np.array([0, len(carried)]))

    def linked(table, starts):
        """Links within the groups that begin at the first of `starts` and end at the last."""
        bits, start = table.column("bits").to_numpy().view(np.uint64), table.column("start").to_numpy()
        a, b = [], []
        for x, y in zip(starts.tolist(), starts[1:].tolist()):
            if y - x > 1:
                members, firsts = link(bits[x:y], int(start[x]), most)
                a += members
                b += firsts
        columns = [pa.array(np.array(x, np.uint64).view(np.int64)) for x in (a, b)]
        return pa.RecordBatch.from_arrays(columns, names=["a", "b"])

    return rows.repartition(*group).sortWithinPartitions(*group).mapInArrow(run, "a long, b long").distinct()


def near_groups(docs: DataFrame, shingle: int, most: int) -> DataFrame:
    """doc_id, text_hash, bits (the fingerprint), root and component_id of every document; see near_duplicates.

    root is a fingerprint of the document's group, the same for all of it.
    """
    if not 0 <= most < _SEGMENTS:
        raise ValueError(f"most: 0 to {_SEGMENTS - 1} bits can be searched")
    hashed = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    found = saved(fingerprints(hashed, ["doc_id", "text_hash"], shingle), "fingerprints")
    first = found.groupBy("bits").agg(F.min("doc_id").alias("first_id"))
    parts = connected_components(near_links(first.select("bits"), most)).withColumnRenamed("node", "bits")
    rooted = first.join(parts, "bits", "left").withColumn("root", F.coalesce("root", "bits"))
    least = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return found.join(rooted.join(least, "root").select("bits", "root", "component_id"), "bits")


def near_duplicates(docs: DataFrame, shingle: int = 3, most: int = 3) -> DataFrame:
    """doc_id, fingerprint (16 hexadecimal digits) and component_id of every document.

    Documents whose fingerprints differ in at most `most` bits are linked;
    component_id is the smallest doc_id that links lead to, the document's own
    included. Texts without words, null ones too, have fingerprint 0. Rows that
    share a doc_id each count; a component without any doc_id has a null
    component_id.
    """
    digits = F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint")
    return near_groups(docs, shingle, most).select("doc_id", digits, "component_id")


def without_near_duplicates(docs: DataFrame, shingle: int = 3, most: int = 3) -> DataFrame:
    """The documents, all columns, with one of each group of near duplicates: the smallest doc_id, null last."""
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash")
    kept = near_groups(docs, shingle, most).groupBy("root").agg(F.min(order).alias("kept"))
    kept = kept.select("kept.doc_id", "kept.text_hash")
    rows = docs.select(F.struct(*docs.columns).alias("doc"), F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("own"))
    same = lambda other: F.col("own.doc_id").eqNullSafe(other.doc_id) & (F.col("own.text_hash") == other.text_hash)
    rows = rows.join(kept, same(kept), "left_semi")
    # A row that occurs several times is still there as often.
    again = saved(docs.groupBy("doc_id", F.xxhash64("text").alias("text_hash")).count().where("count > 1").drop("count"), "repeated_rows")
    once = rows.join(again, same(again), "left_semi").dropDuplicates(["own"])
    return rows.join(again, same(again), "left_anti").unionByName(once).select("doc.*")

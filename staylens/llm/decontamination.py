"""Finding benchmark passages in documents.

A passage leaks when a window of an item's words occurs in a document word for
word. All shingles of the window then occur there too, its rarest one included.
So the windows' shingles are ordered by how often the documents use them, and a
document's shingles are joined with the rarest one of each window only. Where
the window would lie follows from the shingle's place in it; windows that would
cross an end of the document are dropped, the others are compared in full.

Everything here is made of DataFrame functions.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staylens.llm.batches import saved

#: Words are runs of a-z, 0-9 and characters beyond ASCII, after A-Z have been lower-cased.
_BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Most benchmark shingles (16 bytes each) that are broadcast to all tasks; more are joined by a shuffle.
BROADCAST_ROWS = 1_000_000


def words_of(text: Column) -> Column:
    """The words of a text; none for a null text."""
    ascii_only = F.octet_length(text) == F.length(text)
    lower = F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase))
    return F.array_remove(F.split(F.coalesce(lower, F.lit("")), _BETWEEN_WORDS), "")


def item_windows(items: DataFrame, window: int) -> DataFrame:
    """(item, passage): each run of `window` words of an item, or all words of a shorter one."""
    words = items.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"), words_of(F.col("text")).alias("words")).where("size(words) > 0")
    first = F.explode(F.sequence(F.lit(1), F.greatest(F.size("words") - window + 1, F.lit(1))))
    return words.withColumn("first", first).select("item", F.slice("words", F.col("first"), window).alias("passage")).distinct()


def find_passages(docs: DataFrame, passages: DataFrame, window: int, shingle: int) -> DataFrame:
    """Every occurrence of a passage in a document: doc_id, text_hash, passage, start and end (in words, end excluded).

    text_hash tells apart documents that share a doc_id.
    """
    length = F.least(F.size("passage"), F.lit(shingle))
    at = F.explode(F.sequence(F.lit(0), F.size("passage") - length))
    parts = passages.withColumn("length", length).withColumn("at", at)
    parts = saved(parts.select("passage", "at", "length", F.xxhash64("length", F.slice("passage", F.col("at") + 1, F.col("length"))).alias("key")), "passage_shingles")
    keys = parts.select("key").distinct()
    lengths = sorted(r[0] for r in parts.select("length").distinct().collect())  # at most `shingle` numbers
    if keys.count() <= BROADCAST_ROWS:
        keys = F.broadcast(keys)

    texts = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), words_of(F.col("text")).alias("words"))
    spread = texts.withColumn("length", F.explode(F.array(*map(F.lit, lengths)))) if lengths else texts.withColumn("length", F.lit(1))
    spread = spread.where(F.size("words") >= F.col("length"))
    spread = spread.withColumn("place", F.explode(F.sequence(F.lit(0), F.size("words") - F.col("length"))))
    spread = spread.withColumn("key", F.xxhash64("length", F.slice("words", F.col("place") + 1, F.col("length"))))
    # The words around a benchmark shingle are kept, so that the documents needn't be read again.
    since = F.greatest(F.col("place") - (window - 1), F.lit(0))
    around = F.slice("words", since + 1, 2 * window)
    found = saved(spread.join(keys, "key").select("doc_id", "text_hash", "key", "place", since.alias("since"), around.alias("around")), "shingles_found")

    uses = found.groupBy("key").agg(F.count("*").alias("uses"))
    # A passage with a shingle that no document uses isn't in any of them.
    rarest = parts.join(uses, "key", "left").groupBy("passage").agg(F.min(F.struct(F.coalesce("uses", F.lit(0)).alias("uses"), "at", "key")).alias("rarest"))
    rarest = rarest.where("rarest.uses > 0").select("passage", "rarest.at", "rarest.key")
    start = F.col("place") - F.col("at")
    placed = found.join(rarest, "key").withColumn("start", start).where("start >= 0")
    same = F.slice("around", F.col("start") - F.col("since") + 1, F.size("passage")) == F.col("passage")
    return placed.where(same).select("doc_id", "text_hash", "passage", "start", (F.col("start") + F.size("passage")).alias("end"))


def contaminated_documents(docs: DataFrame, items: DataFrame, window: int = 10, shingle: int = 5) -> DataFrame:
    """How much of every document is benchmark text.

    docs has the columns doc_id and text, items has item_id and text. Per document:
    doc_id, n_words, n_hit (words inside an occurrence of a window), n_items (items
    with such windows), items_sha256 (of their ids, sorted as text, joined by
    commas) and contaminated (n_hit > 0). Null and empty texts have no words. An
    item without words can't be found; items that share an id count as one, and a
    null id as an empty one. Each of several rows with one doc_id gets its own result.
    """
    windows = saved(item_windows(items, window), "item_windows")
    found = saved(find_passages(docs, windows.select("passage").distinct(), window, shingle), "passages_found")
    row = ["doc_id", "text_hash"]
    # Words of overlapping occurrences count once: each adds what lies beyond the ends before it.
    spans = found.groupBy(*row, "start").agg(F.max("end").alias("end"))
    before = Window.partitionBy(*row).orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    fresh = F.greatest(F.col("end") - F.greatest("start", F.coalesce(F.max("end").over(before), F.lit(0))), F.lit(0))
    hit = spans.withColumn("fresh", fresh).groupBy(*row).agg(F.sum("fresh").alias("n_hit"))
    named = found.select(*row, "passage").distinct().join(windows, "passage").groupBy(*row).agg(F.collect_set("item").alias("items"))
    hits = hit.join(named, (hit.doc_id.eqNullSafe(named.doc_id)) & (hit.text_hash == named.text_hash)).select(hit.doc_id, hit.text_hash, "n_hit", "items")

    texts = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.size(words_of(F.col("text"))).cast("long").alias("n_words"))
    both = texts.join(hits, texts.doc_id.eqNullSafe(hits.doc_id) & (texts.text_hash == hits.text_hash), "left")
    n_hit, listed = F.coalesce("n_hit", F.lit(0)).cast("long"), F.coalesce("items", F.array().cast("array<string>"))
    return both.select(
        texts.doc_id, "n_words", n_hit.alias("n_hit"), F.size(listed).cast("long").alias("n_items"),
        F.sha2(F.array_join(F.sort_array(listed), ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"),
    )


def without_passages(docs: DataFrame, items: DataFrame, window: int = 10, shingle: int = 5) -> DataFrame:
    """The documents, all columns, that contain no window of an item's words."""
    windows = saved(item_windows(items, window).select("passage").distinct(), "item_windows")
    found = saved(find_passages(docs, windows, window, shingle).select("doc_id", "text_hash").distinct(), "documents_with_passages")
    rows = docs.select(F.struct(*docs.columns).alias("doc"))  # so that no column of theirs has the name of one of found
    same = F.col("doc.doc_id").eqNullSafe(found.doc_id) & (F.xxhash64("doc.text") == found.text_hash)
    return rows.join(found, same, "left_anti").select("doc.*")

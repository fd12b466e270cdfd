"""Removing lines that repeat, word for word or nearly, anywhere in the corpus.

Lines are normalised (case, punctuation and spacing do not count). Two lines are
nearly equal when their edit similarity is high enough. To find such pairs without
comparing all lines, each line gets a sketch: the smallest hashes of its character
n-grams. Two neighbours in that order make a key, and lines that share a key are
compared. N-grams that two lines share are neighbours in both sketches unless another
one falls between them, so the more the lines have in common, the more keys they share.
N-grams need no words, so this works for short lines and for scripts without spaces.
Of each group of connected lines the first occurrence stays.

All lines that share a key are first compared with one of them. Then only lines that
are not connected yet are compared with each other, so that a thousand variants of a
line do not give a million pairs.

Everything here is made of DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staylens.llm.batches import saved
from staylens.llm.components import connected_components

#: Keys of a line; its sketch has one hash more.
KEYS = 16
#: The n-grams of a key lie at least so many hundredths of the line apart, so lines that only share a shorter passage have no key in common.
APART = 34
#: So many of the hashes after one are tried for an n-gram that far away.
REACH = 6
#: Lines whose sketches have a smaller share in common are not compared: they share a passage, not most of the line.
LEAST_COMMON = 0.2
#: Places are counted in n-grams, not characters, so n-grams may seem to move farther than they do, by so many hundredths of the line.
SLACK = 5
#: Characters of an n-gram, by the least length of a line: an edit changes much of a short line.
NGRAMS = {0: 2, 16: 3, 32: 6, 128: 9}
#: Long lines have n-grams enough, so only those count that follow a, i, o, u, a digit or a character outside ASCII.
_BEFORE = "[^ bcdefghjklmnpqrstvwxyz]"
#: Lines with fewer characters are compared whole; longer ones first lose the words that both begin and end with.
WHOLE = 128
#: Lines that are still this long without those words are first cut at passages that both have.
LONG = 2048
#: Characters of such a passage, and from one to the next.
PASSAGE, STEP = 16, 64
#: The places of lines to compare are sent to all tasks up to this number (some 100 MB), else all lines are shuffled.
MOST_SENT = 1_000_000


def normalised(text: Column) -> Column:
    """The text in lower case, with one space for everything between words but line breaks.

    Combining marks stay: many scripts write vowels with them.
    """
    other = r"[^a-z0-9\n\p{L}\p{M}\p{N}]"
    # Most of it is single spaces already; they are not matched.
    return F.regexp_replace(F.lower(text), f" {other}+|(?! ){other}{other}*", " ")


def text_lines(docs: DataFrame) -> DataFrame:
    """(doc_id, text_hash, line_no, line) for every normalised line that has a word."""
    row = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.posexplode(F.split(normalised(F.col("text")), "\n")).alias("line_no", "line"))
    return row.withColumn("line", F.trim("line")).where("line != ''")


def _ngram(length: Column) -> Column:
    size = F.lit(None)
    for least, n in NGRAMS.items():
        size = F.when(length >= least, n).otherwise(size)
    return size


def _ngram_hashes(line: Column, ngram: Column) -> Column:
    """The hashes of the line's n-grams from its beginning to its end."""
    around = F.repeat(F.lit(" "), ngram - 1)
    padded = F.concat(around, line, around)
    ahead = F.concat(F.lit("(?=(.{"), ngram.cast("string"), F.lit("}))"))
    every = F.regexp_extract_all(padded, ahead, F.lit(1))
    some = F.regexp_extract_all(padded, F.concat(F.lit(_BEFORE), ahead), F.lit(1))
    grams = F.when(ngram < NGRAMS[max(NGRAMS)], every).otherwise(F.coalesce(F.nullif(some, F.array().cast("array<string>")), every))
    return F.transform(grams, lambda gram: F.hash(gram))


def with_sketch(rows: DataFrame, name: str, line: Column, ngram: Column) -> DataFrame:
    """Adds the line's sketch as a column, null where ngram is.

    hashes: the smallest hashes of its n-grams in ascending order. first and last: how far into the line, in
    hundredths, each of them is for the first and the last time; last is null if no n-gram of the line comes twice.
    """

    # In steps, since each is used many times by the next.
    rows = rows.withColumn("_hashes", _ngram_hashes(line, ngram)).withColumn("_distinct", F.array_distinct("_hashes"))
    rows = rows.withColumns({"_smallest": F.slice(F.sort_array("_distinct"), 1, KEYS + 1), "_back": F.when(F.size("_distinct") < F.size("_hashes"), F.reverse("_hashes"))})
    place = lambda order, hash: F.call_function("array_position", F.col(order), hash) * 100 / F.size("_hashes")
    # Written out for every hash, this runs several times as fast as a lambda does.
    first = F.array(*[place("_hashes", F.get("_smallest", F.lit(i))).cast("tinyint") for i in range(KEYS + 1)])
    last = F.when(F.col("_back").isNotNull(), F.transform("_smallest", lambda hash: (100 - place("_back", hash)).cast("tinyint")))
    sketch = F.struct(F.col("_smallest").alias("hashes"), F.slice(first, 1, F.size("_smallest")).alias("first"), last.alias("last"))
    return rows.withColumn(name, F.when(F.col("_smallest").isNotNull(), sketch)).drop("_hashes", "_distinct", "_smallest", "_back")


def distinct_lines(texts: DataFrame, similarity: float) -> DataFrame:
    """(id, line_hash, first, length, sketches) for each distinct line; first is its first place in texts.

    A line has a second sketch when lines that are nearly equal, but longer, have longer n-grams.
    """
    length = F.length("line")
    own, longer = _ngram(length), _ngram(length / similarity)
    rows = with_sketch(texts, "own", F.col("line"), own)
    rows = with_sketch(rows, "longer", F.col("line"), F.when(own != longer, longer))
    sketches = F.struct(own.alias("n"), "own", longer.alias("m"), "longer")
    place = F.struct("doc_id", "text_hash", "line_no")
    rows = rows.select("line_hash", F.struct(place.alias("first"), length.alias("length"), sketches.alias("sketches")).alias("row"))
    return rows.groupBy("line_hash").agg(F.min("row").alias("row")).select(F.monotonically_increasing_id().alias("id"), "line_hash", "row.*")


def _keys(n: Column, sketch: Column) -> Column:
    """A key for each hash of the sketch and the next one whose n-gram is elsewhere in the line."""
    hashes, first, last = sketch["hashes"], sketch["first"], F.coalesce(sketch["last"], sketch["first"])

    def key(one: Column, i: Column) -> Column:
        found = F.when((i == 0) & (F.size(hashes) == 1), F.xxhash64(n, one))
        for ahead in range(1, REACH + 1):
            other = i + ahead
            apart = F.greatest(F.get(last, other) - F.get(first, i), F.get(last, i) - F.get(first, other))
            found = found.when(apart >= APART, F.xxhash64(n, one, F.get(hashes, other)))
        return found

    return F.filter(F.transform(hashes, key), lambda key: key.isNotNull())


def line_keys(lines: DataFrame) -> DataFrame:
    """(id, n, key) for every key of the lines; n is the length of its n-grams, which tells the sketch it is from."""
    both = F.array(*[F.struct(F.col(f"sketches.{n}").alias("n"), F.col(f"sketches.{sketch}").alias("sketch")) for n, sketch in (("n", "own"), ("m", "longer"))])
    rows = lines.select("id", F.inline(both)).where("sketch is not null")
    return rows.select("id", "n", F.explode(_keys(F.col("n"), F.col("sketch"))).alias("key"))


def shared_keys(lines: DataFrame) -> DataFrame:
    """line_keys for the keys that several lines have, with the smallest id among them as `one`.

    Most keys belong to a single line. So only numbers go through the shuffle, once, and no sketches.
    """
    same = Window.partitionBy("key")
    keyed = line_keys(lines).withColumns({"one": F.min("id").over(same), "_last": F.max("id").over(same)})
    return keyed.where("one != _last").drop("_last")


def with_sketches(rows: DataFrame, lines: DataFrame, id: str = "id", prefix: str = "") -> DataFrame:
    """Adds length and sketch of the line whose id is in the column `id`; n tells which sketch."""
    own = lines.select(F.col("id").alias(id), F.col("length").alias(f"{prefix}length"), F.col("sketches").alias("_sketches"))
    sketch = F.when(F.col("n") == F.col("_sketches.n"), F.col("_sketches.own")).otherwise(F.col("_sketches.longer"))
    return rows.join(own, id).withColumn(f"{prefix}sketch", sketch).drop("_sketches")


def _may_be_near(a: str, b: str, similarity: float) -> Column:
    """Whether two lines, whose columns begin with a and b, are alike in length and sketch.

    An n-gram counts as common only if it is about as far into both lines: edits move what they leave by their own number at most.
    """
    short, long = F.least(f"{a}length", f"{b}length"), F.greatest(f"{a}length", f"{b}length")
    own, other = F.col(f"{a}sketch"), F.col(f"{b}sketch")
    least = LEAST_COMMON * F.least(F.size(own["hashes"]), F.size(other["hashes"]))

    def moved(hash: Column) -> Column:
        at = [(x, F.call_function("array_position", x["hashes"], hash).cast("int") - 1) for x in (own, other)]
        return F.greatest(*[F.get(x["first"], i) for x, i in at]) - F.least(*[F.get(F.coalesce(x["last"], x["first"]), i) for x, i in at])

    common = F.array_intersect(own["hashes"], other["hashes"])
    in_place = F.filter(common, lambda hash: moved(hash) <= 100 * (1 - similarity) + SLACK)
    return (short >= similarity * long - 1e-9) & (F.size(common) >= least) & (F.size(in_place) >= least)


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """use(value), with the value computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def _edits_by_parts(a: Column, b: Column) -> Column:
    """The edits between a and b if both are cut at common passages: at least as many as without the cuts.

    Counting edits takes the square of the length, so many short parts need far less work than a long line.
    """

    def edits(cut: Column, a_until: Column, b_until: Column) -> Column:
        parts = F.substring(a, cut["a"], a_until - cut["a"]), F.substring(b, cut["b"], b_until - cut["b"])
        return cut["edits"] + F.levenshtein(*parts)

    def after(cut: Column, at: Column) -> Column:
        passage, ahead = F.substring(a, at, F.lit(PASSAGE)), at - cut["a"]
        same = cut["b"] + ahead  # its place in b if nothing was added or left out since the last cut
        nearest = F.call_function("locate", passage, b, F.greatest(cut["b"], same - STEP))
        there = F.when(F.substring(b, same, F.lit(PASSAGE)) == passage, same).when(nearest - same <= ahead, nearest)  # farther off it is another one
        following = lambda there: F.struct(edits(cut, at, there).alias("edits"), at.alias("a"), there.alias("b"))
        return _let(there, lambda there: F.when(there > 0, following(there)).otherwise(cut))

    start = F.struct(F.lit(0).alias("edits"), F.lit(1).alias("a"), F.lit(1).alias("b"))
    places = F.sequence(F.lit(1), F.greatest(F.length(a) - PASSAGE, F.lit(1)), F.lit(STEP))
    return F.aggregate(places, start, after, lambda cut: edits(cut, F.length(a) + 1, F.length(b) + 1))


def edits_within(a: Column, b: Column, most: Column) -> Column:
    """Whether at most `most` edits of a character turn line a into line b.

    The words that both begin and end with don't count, so most copies with a changed
    word need little work. If the words between are as many in both lines, their own
    edits may already be few enough, or those of the parts between passages that both
    lines have. Only then are the parts between compared whole.
    """

    def other(x: Column, y: Column) -> Column:  # the first place where two lists differ
        return F.array_position(F.zip_with(x, y, lambda v, w: ~v.eqNullSafe(w)), True).cast("int")

    def turned(lines: Column) -> Column:  # the words from the first other one on, last word first
        since = lambda at: F.struct(*[F.reverse(F.slice(lines[x], at, F.size(lines[x]) + 1)).alias(x) for x in "ab"])
        return _let(other(lines["a"], lines["b"]), since)

    def few(parts: Column) -> Column:
        edits = F.zip_with(parts["a"], parts["b"], lambda v, w: F.when(v == w, 0).otherwise(F.levenshtein(v, w)))
        by_word = (F.size(parts["a"]) == F.size(parts["b"])) & (F.aggregate(edits, F.lit(0), lambda n, m: n + m) <= most)
        whole = F.struct(*[F.array_join(F.concat(parts[x], F.array(F.lit(""))), " ").alias(x) for x in "ab"])  # each word with its space
        return F.when(by_word, True).otherwise(_let(whole, few_between))

    def few_between(whole: Column) -> Column:
        by_parts = (F.least(F.length(whole["a"]), F.length(whole["b"])) >= LONG) & (_edits_by_parts(whole["a"], whole["b"]) <= most)
        return F.when(by_parts, True).otherwise(F.call_function("levenshtein", whole["a"], whole["b"], most) >= 0)

    words = F.struct(F.split(a, " ").alias("a"), F.split(b, " ").alias("b"))
    short = F.greatest(F.length(a), F.length(b)) < WHOLE
    return F.when(short, F.call_function("levenshtein", a, b, most) >= 0).when(a == b, True).otherwise(_let(_let(_let(words, turned), turned), few))


def similar_links(pairs: DataFrame, texts: DataFrame, distinct: DataFrame, similarity: float) -> DataFrame:
    """The pairs (a, b) of ids with at least that edit similarity: 1 - distance / length of the longer line."""
    nodes = pairs.select(F.col("a").alias("id")).union(pairs.select("b")).distinct()
    nodes = saved(distinct.select("id", "first").join(nodes, "id").select("id", "first.*"), "lines_to_compare")
    nodes = (F.broadcast(nodes) if nodes.count() <= MOST_SENT else nodes).alias("nodes")
    place = texts.doc_id.eqNullSafe(F.col("nodes.doc_id")) & (texts.text_hash == F.col("nodes.text_hash")) & (texts.line_no == F.col("nodes.line_no"))
    lines = texts.join(nodes, place).groupBy("id").agg(F.first("line").alias("line"))
    lines = saved(lines, "lines_compared")
    # Counting edits takes long for few bytes, so the number of tasks is set here.
    tasks = int(pairs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    both = pairs.join(lines.toDF("a", "a_line"), "a").repartition(tasks, "b").join(lines.toDF("b", "b_line"), "b")
    most = F.floor((1 - similarity) * F.greatest(F.length("a_line"), F.length("b_line")) + 1e-9).cast("int")
    return both.where(edits_within(F.col("a_line"), F.col("b_line"), most)).select("a", "b")


def keys_apart(shared: DataFrame, groups: DataFrame) -> DataFrame:
    """(key, n, id, root, largest) for the lines that share a key but belong to several groups (id, root).

    The line `one` of each key is left out, since it has been compared with all others;
    so a key of two lines needs nothing more. largest is the key's largest group: each
    pair from two groups has a line outside it.
    """
    left = shared.where("id != one").join(groups, "id", "left").select("key", "n", "id", F.coalesce("root", "id").alias("root"))
    sizes = left.groupBy("key", "root").count().groupBy("key").agg(F.max_by("root", "count").alias("largest"), F.count("*").alias("groups"))
    return left.join(sizes.where("groups > 1").drop("groups"), "key")


def pairs_apart(left: DataFrame, similarity: float) -> DataFrame:
    """The pairs (a, b) of lines from keys_apart, with their sketches, that share a key, belong to two groups and may be near.

    Lines with much in common share many keys; only the smallest of them gives the pair. If one of the two is the
    line `one` of that key, they have been compared.
    """
    left = left.withColumn("keys", _keys(F.col("n"), F.col("sketch")))
    a, b = (left.select("key", *[F.col(c).alias(f"{s}_{c}") for c in ("length", "sketch", "keys", "id", "root", "largest")]) for s in "ab")
    once = (F.col("a_id") < F.col("b_id")) | (F.col("b_root") == F.col("b_largest"))
    here = F.array_min(F.array_intersect("a_keys", "b_keys")) == F.col("key")
    found = a.where("a_root != a_largest").join(b, "key").where((F.col("a_root") != F.col("b_root")) & once & _may_be_near("a_", "b_", similarity) & here)
    return found.select(F.least("a_id", "b_id").alias("a"), F.greatest("a_id", "b_id").alias("b")).distinct()


def repeated_lines(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """(doc_id, text_hash, line_nos): the lines of each document that repeat an earlier one.

    Lines are numbered from 0. Earlier means a smaller doc_id (null first), then
    text_hash, then line number. Lines repeat when they are equal or have at least
    that edit similarity; some pairs with edits all over the line may be missed.
    """
    texts = saved(text_lines(docs).withColumn("line_hash", F.unhex(F.md5("line"))), "text_lines", "zstd")
    distinct = saved(distinct_lines(texts, similarity), "distinct_lines", "zstd")

    shared = saved(shared_keys(distinct), "shared_keys", "zstd")
    firsts = shared.where("id != one").select(F.col("one").alias("a"), F.col("id").alias("b"), "n").distinct()
    firsts = with_sketches(with_sketches(firsts, distinct, "a", "a_"), distinct, "b", "b_").where(_may_be_near("a_", "b_", similarity))
    firsts = saved(firsts.select("a", "b").distinct(), "first_pairs")
    links = saved(similar_links(firsts, texts, distinct, similarity), "line_links")

    groups = connected_components(links).toDF("id", "root")
    rest = pairs_apart(with_sketches(saved(keys_apart(shared, groups), "lines_apart", "zstd"), distinct), similarity)
    more = similar_links(saved(rest.join(firsts, ["a", "b"], "left_anti"), "line_pairs"), texts, distinct, similarity)

    roots = connected_components(links.union(more)).toDF("id", "root")
    placed = distinct.select("id", "line_hash", "first").join(roots, "id", "left").withColumn("root", F.coalesce("root", "id"))
    kept = placed.join(placed.groupBy("root").agg(F.min("first").alias("kept")), "root").select("line_hash", "kept")
    place = F.struct("doc_id", "text_hash", "line_no")
    repeated = texts.drop("line").join(kept, "line_hash").where(~place.eqNullSafe(F.col("kept")))
    return repeated.groupBy("doc_id", "text_hash").agg(F.collect_set("line_no").alias("line_nos"))


def remove_repeated_lines(docs: DataFrame, similarity: float = 0.8, count: str = "lines_removed") -> DataFrame:
    """The documents, all columns, without lines that repeat an earlier one; see repeated_lines.

    Adds the number of lines removed as the column `count`. Other lines stay as they are, lines without a word too. A
    document may end up without any line; its text is then empty. Null texts stay
    null. Rows with the same doc_id and text are one document and treated alike.
    """
    found = saved(repeated_lines(docs, similarity), "repeated_lines")
    rows = docs.select(F.struct(*docs.columns).alias("doc"))  # so that no column of theirs has the name of one of found
    same = F.col("doc.doc_id").eqNullSafe(found.doc_id) & (F.xxhash64("doc.text") == found.text_hash)
    kept = F.filter(F.split("doc.text", "\n"), lambda line, i: ~F.array_contains("line_nos", i))
    text = F.when(F.col("line_nos").isNull(), F.col("doc.text")).otherwise(F.array_join(kept, "\n")).alias("text")
    columns = [text if c == "text" else F.col("doc")[c].alias(c) for c in docs.columns if c != count]
    removed = F.when(F.col("line_nos").isNull(), 0).otherwise(F.size("line_nos")).cast("long").alias(count)
    return rows.join(found, same, "left").select(*columns, removed)

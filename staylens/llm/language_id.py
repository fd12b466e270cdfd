"""Language identification by rank-order n-gram profiles.

A profile lists the most frequent letter n-grams of a language, most frequent
first. A document gets a profile of the same kind, and the language whose
profile has its n-grams at the closest ranks wins: the out-of-place distance
sums the differences of the ranks, and counts an n-gram missing from the
language's profile as the full profile length. The method needs no word lists
and tolerates noise, since frequent short n-grams survive typing errors.
"""

from __future__ import annotations

import functools
import sys

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField

from staylens.llm.batches import map_texts, pieces, sum_by_key

#: Language given to texts without a letter.
UNDETERMINED = "und"
PROFILE_SIZE = 400
_CHAR_BITS = 21
#: Letters counted at once; longer texts are counted in several steps.
_STEP = 1 << 20
#: Bytes of text whose n-grams wait to be summed; they take many times as much memory.
_COUNTED = 1 << 20


@functools.cache
def _is_letter() -> np.ndarray:
    return np.fromiter((chr(i).isalpha() for i in range(sys.maxunicode + 1)), bool, sys.maxunicode + 1)


def ngrams(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Codes and counts of a text's letter n-grams (one to three characters, one space around words)."""
    chars = np.frombuffer(f" {(text or '').lower()} ".encode("utf-32-le"), np.uint32)
    letter = _is_letter()[chars]
    if not letter.any():
        return np.empty(0, np.int64), np.empty(0, np.int64)
    between = ~letter
    between[1:] &= letter[:-1]  # of several other characters the first stands for all
    between[0] = True
    chars = np.where(letter, chars, 32)[letter | between].astype(np.int64)
    found = []
    for a in range(0, len(chars), _STEP):
        c = chars[a : a + _STEP + 2]  # two more, for the n-grams that begin in this step
        own = min(_STEP, len(c))
        two = (c[:-1] << _CHAR_BITS | c[1:])[:own]
        three = (two[: len(c) - 2] << _CHAR_BITS | c[2:])[c[1:-1][:own] != 32]
        one = c[:own]
        codes = np.sort(np.concatenate([one[one != 32], two, three]))
        first = np.flatnonzero(np.r_[True, codes[1:] != codes[:-1]])
        found.append((codes[first], np.diff(np.r_[first, len(codes)])))
    if len(found) == 1:
        return found[0]
    return sum_by_key(*(np.concatenate(x) for x in zip(*found)))


def language_profiles(docs: DataFrame, size: int = PROFILE_SIZE) -> DataFrame:
    """(lang, gram, place): the `size` most frequent n-grams of each language, place 0 first.

    Counts the n-grams of all given documents (columns text, lang); rows with a
    null in either are left out. Equal counts are ordered by n-gram code.
    """

    def count(batches):
        totals: dict[str, list] = {}
        for batch in batches:
            for piece in pieces(batch, "text", _COUNTED):
                for text, lang in zip(piece.column(0).to_pylist(), piece.column(1).to_pylist()):
                    found = totals.setdefault(lang, [])
                    found.append(ngrams(text))
                for lang, found in totals.items():  # one sorted table for each language is kept
                    totals[lang] = [sum_by_key(*(np.concatenate(x) for x in zip(*found)))]
        for lang, [(grams, n)] in totals.items():
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(grams), pa.string()), grams, n], ["lang", "gram", "n"])

    known = docs.select("text", "lang").where(F.col("text").isNotNull() & F.col("lang").isNotNull())
    counts = known.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram")) - 1
    return counts.withColumn("place", place).where(F.col("place") < size).select("lang", "gram", "place")


def identify_language(docs: DataFrame, profiles: DataFrame, keep: list[str], size: int = PROFILE_SIZE) -> DataFrame:
    """The `keep` columns of every document, lang_pred and score.

    score is 1 minus the distance as a share of the largest possible one (0 to 1).
    A null text, an empty one and one without letters get `und` and score 0, as
    does every text when there are no profiles. Equal distances go to the
    language first in alphabetical order. Only text is read from the documents.

    The profiles are gathered on the driver: `size` rows for each language.
    """
    rows = profiles.orderBy("lang", "place").collect()
    langs = sorted({r["lang"] for r in rows})
    grams = np.unique(np.array([r["gram"] for r in rows], np.int64))
    places = np.full((len(grams) + 1, len(langs)), -1, np.int64)  # the last row: in no profile
    for r in rows:
        places[np.searchsorted(grams, r["gram"]), langs.index(r["lang"])] = r["place"]

    def start():
        def one(text):
            codes, n = ngrams(text)
            if not len(codes) or not langs:
                return UNDETERMINED, 0.0
            top = codes[np.argsort(-n, kind="stable")[:size]]
            at = np.searchsorted(grams, top)
            at[grams[np.minimum(at, len(grams) - 1)] != top] = len(grams)
            there = places[at]
            apart = np.where(there < 0, size, np.abs(there - np.arange(len(top))[:, None])).sum(axis=0)
            best = int(apart.argmin())
            return langs[best], 1 - apart[best] / (size * len(top))

        def work(texts):
            found = [one(t) for t in texts]
            return [f[0] for f in found], np.array([f[1] for f in found], np.float64)

        return work

    return map_texts(docs, keep, [StructField("lang_pred", StringType()), StructField("score", DoubleType())], start)

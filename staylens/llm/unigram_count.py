"""Token counts of a unigram tokenizer, without its tokens.

A unigram tokenizer splits a word into the pieces with the largest sum of
scores. To know how many there are, only the best score and its number of pieces
is carried from character to character. An Aho-Corasick automaton finds all
pieces that end at a character in one pass over the word.

Of equally good splits the tokenizer keeps the one it meets first, which has the
longer last piece. A character that no piece covers costs ten more than the worst
piece, and neighbouring unknown characters are one token.
"""

from __future__ import annotations

import functools
import math
import re

import ahocorasick
import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StructField
from sentencepiece import SentencePieceProcessor

from staylens.llm.batches import map_texts

_MARK = "▁"  # stands for the space before a word
_UNKNOWN_COST = 10.0
#: Unicode's white space, as tokenizers split at it.
_SPACES = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")
#: A word that has the mark inside is split before it.
_PARTS = re.compile(f"{_MARK}[^{_MARK}]*")
#: Words whose counts a task remembers; then it starts anew.
REMEMBERED = 500_000

Vocabulary = tuple[tuple[str, float], ...]


@functools.lru_cache(maxsize=1)
def _counter(vocabulary: Vocabulary, unknown: int):
    """A function from a word to its number of pieces, and the counts it remembers."""
    pieces = ahocorasick.Automaton()
    for i, (piece, score) in enumerate(vocabulary):
        if piece:
            pieces.add_word(piece, (len(piece), score, i == unknown))
    pieces.make_automaton()
    missing = min((score for _, score in vocabulary), default=0.0) - _UNKNOWN_COST

    def count(word: str) -> int:
        n = len(word)
        best, number, open_ = [0.0] * (n + 1), [0] * (n + 1), [False] * (n + 1)
        ending: list[list] = [[] for _ in word]
        for end, piece in pieces.iter(word):
            ending[end].append(piece)
        for end, found in enumerate(ending, 1):
            top = None
            single = False
            for size, score, is_unknown in sorted(found, key=lambda p: -p[0]):
                single |= size == 1
                total = best[end - size] + score
                if top is None or total > top:
                    top, start, unk = total, end - size, is_unknown
            if not single:
                total = best[end - 1] + missing
                if top is None or total > top:
                    top, start, unk = total, end - 1, True
            best[end], open_[end] = top, unk
            number[end] = number[start] + (not (unk and open_[start]))
        return number[n]

    return count, {}


def ranked_vocabulary(path: str) -> list[tuple[str, float]]:
    """The pieces of a sentencepiece model file as a unigram vocabulary, the unknown piece first.

    Scores follow from the pieces' order, the most useful first: the k-th has the
    log of 1 / k, as frequencies of words have by Zipf's law.
    """
    model = SentencePieceProcessor(model_file=path)
    ids = [i for i in range(model.get_piece_size()) if not (model.is_unknown(i) or model.is_control(i) or model.is_byte(i) or model.is_unused(i))]
    unknown = model.id_to_piece(model.unk_id()), 0.0
    return [unknown] + [(model.id_to_piece(i), -math.log(k)) for k, i in enumerate(ids, 1)]


def count_tokens(docs: DataFrame, vocabulary: list[tuple[str, float]], keep: list[str], unknown: int = 0) -> DataFrame:
    """The `keep` columns and n_tokens of every document.

    vocabulary: the pieces with their scores, the piece for unknown text at place
    `unknown`. Words are what white space separates, each with a mark in front. A
    null text and one without words have no tokens.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tuple((p, float(s)) for p, s in vocabulary))

    def start():
        count, known = _counter(shared.value, unknown)

        def one(word: str) -> int:
            found = known.get(word)
            if found is None:
                if len(known) >= REMEMBERED:
                    known.clear()
                marked = word if word.startswith(_MARK) else _MARK + word
                found = known[word] = sum(map(count, _PARTS.findall(marked)))
            return found

        def words(text: str | None) -> list[str]:
            if not text:
                return []
            # str.split() also splits at four control characters, which aren't white space in Unicode
            if any(c in text for c in "\x1c\x1d\x1e\x1f"):
                return [w for w in _SPACES.split(text) if w]
            return text.split()

        return lambda texts: [np.array([sum(map(one, words(t))) for t in texts], np.int64)]

    return map_texts(docs, keep, [StructField("n_tokens", LongType())], start)

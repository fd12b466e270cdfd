"""Encoding and decoding with a sentencepiece vocabulary of the merge type.

Such a vocabulary starts from single characters and joins neighbours: of all
adjacent symbols that together are a piece, the pair with the best score is
joined first, of equal ones the leftmost. The open pairs wait in an agenda (a
heap) ordered by that rule. A pair whose symbols have been joined with others in the
meantime is skipped when its turn comes. Characters without a piece become their
UTF-8 bytes.

No piece goes on past a space, so the words of a text don't influence each other. A
task encodes each word once and remembers it. The new words of every batch are
also encoded by the sentencepiece library, and a difference ends the job.
"""

from __future__ import annotations

import functools
import heapq
import re
from array import array
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType
from sentencepiece import SentencePieceProcessor

from staylens.llm.batches import pieces

SPACE = "▁"  # stands for a space in the pieces; each text gets one in front
_WORD = re.compile(f"{SPACE}+[^{SPACE}]*")
#: A task remembers the ids of at least as many words as this, the last ones it met, and at most of twice as many.
REMEMBERED = 400_000
#: Up to this length the agenda is a plain list: the best of a few pairs is found faster than a heap is kept.
SHORT = 32
_PLACE, _SIZE = 32, 8  # bits for a pair's place in the word and for its length


def merge_orders(scores: dict[str, float]) -> dict[str, int]:
    """The keys by which the agenda is sorted: the rank of each piece's score, room for a place, and its length."""
    ranks = {score: rank for rank, score in enumerate(sorted(set(scores.values()), reverse=True))}
    return {piece: ranks[score] << _PLACE + _SIZE | len(piece) for piece, score in scores.items() if 1 < len(piece) < 1 << _SIZE}


def merge_symbols(word: str, orders: dict[str, int]) -> list[str]:
    """The symbols left when no two neighbours of the word can be joined any more."""
    return _merge_short(word, orders) if len(word) <= SHORT else _merge_long(word, orders)


def _merge_short(word: str, orders: dict[str, int]) -> list[str]:
    symbols, order, never = list(word), orders.get, 1 << 62
    agenda = [order(a + b, never) for a, b in zip(word, word[1:])]
    while agenda and (key := min(agenda)) < never:
        i = agenda.index(key)
        joined = symbols[i] = symbols[i] + symbols.pop(i + 1)
        del agenda[i]
        if i < len(agenda):
            agenda[i] = order(joined + symbols[i + 1], never)
        if i:
            agenda[i - 1] = order(symbols[i - 1] + joined, never)
    return symbols


def _merge_long(word: str, orders: dict[str, int]) -> list[str]:
    n, order = len(word), orders.get
    ends = list(range(1, n + 1))  # where the symbol that starts at a place ends; 0 if none starts there
    starts = list(range(-1, n))  # where the symbol that ends at a place starts
    agenda = [key | i << _SIZE for i in range(n - 1) if (key := order(word[i : i + 2])) is not None]
    heapq.heapify(agenda)
    while agenda:
        key = heapq.heappop(agenda)
        i = key >> _SIZE & (1 << _PLACE) - 1
        middle, end = ends[i], i + (key & (1 << _SIZE) - 1)
        if not 0 < middle < n or ends[middle] != end:
            continue  # one of the two has been joined with another neighbour
        ends[i], ends[middle], starts[end] = end, 0, i
        if i and (key := order(word[starts[i] : end])) is not None:
            heapq.heappush(agenda, key | starts[i] << _SIZE)
        if end < n and (key := order(word[i : ends[end]])) is not None:
            heapq.heappush(agenda, key | i << _SIZE)
    return [word[i:end] for i, end in enumerate(ends) if end]


class PieceTable:
    """The pieces of a model file's content, with their ids and scores."""

    def __init__(self, content: bytes):
        self.library = own = SentencePieceProcessor(model_proto=content)
        every = range(own.get_piece_size())
        plain = [i for i in every if not (own.is_unknown(i) or own.is_control(i) or own.is_byte(i) or own.is_unused(i))]
        self.ids = {own.id_to_piece(i): i for i in plain}
        self.orders = merge_orders({own.id_to_piece(i): own.get_score(i) for i in plain})
        self.bytes = {int(own.id_to_piece(i)[3:5], 16): i for i in every if own.is_byte(i)}
        self.surface = [b""] * len(every)  # what each id stands for
        for piece, i in self.ids.items():
            self.surface[i] = piece.replace(SPACE, " ").encode()
        for value, i in self.bytes.items():
            self.surface[i] = bytes([value])
        if len(self.bytes) != 256:
            raise ValueError("only vocabularies with a piece for every byte are supported")
        if any(SPACE in piece.lstrip(SPACE) for piece in self.ids):
            raise ValueError("only vocabularies whose pieces end before a space are supported")

    def encode(self, word: str) -> list[int]:
        found: list[int] = []
        for symbol in merge_symbols(word, self.orders):
            known = self.ids.get(symbol)
            found += [self.bytes[b] for b in symbol.encode()] if known is None else [known]
        return found

    def decode(self, ids: list[int]) -> str:
        """The text of ids, with the space that encoding puts in front."""
        return b"".join([self.surface[i] for i in ids]).decode("utf-8", "replace")

    def check(self, words: list[str], ids: list[list[int]]) -> None:
        """Raises ValueError if the library encodes one of the words differently."""
        # The library puts the first space in front itself. It gives no ids for an empty text.
        at = [i for i, w in enumerate(words) if w != SPACE]
        for i, expected in zip(at, self.library.encode([words[i][1:] for i in at], num_threads=1)):
            if ids[i] != expected:
                raise ValueError(f"{words[i]!r} has the ids {expected} in the library, but {ids[i]} here")


@functools.lru_cache(maxsize=1)
def _text_encoder(content: bytes) -> Callable[[list], tuple[list[bytes], list[str]]]:
    """A function from texts to the ids of each (32-bit integers) and what they decode to."""
    table = PieceTable(content)
    known: dict[str, tuple[bytes, str]] = {}
    before: dict[str, tuple[bytes, str]] = {}

    def encode(texts: list) -> tuple[list[bytes], list[str]]:
        nonlocal known, before
        if len(known) >= REMEMBERED:
            known, before = {}, known
        split = [_WORD.findall(SPACE + t.replace(" ", SPACE)) if t else [] for t in texts]
        missing = {w for words in split for w in words if w not in known}
        known.update((w, before[w]) for w in missing if w in before)
        new = [w for w in missing if w not in before]
        ids = [table.encode(w) for w in new]
        table.check(new, ids)
        known.update((w, (array("i", i).tobytes(), table.decode(i))) for w, i in zip(new, ids))
        found = [[known[w] for w in words] for words in split]
        return [b"".join([f[0] for f in words]) for words in found], ["".join([f[1] for f in words])[1:] for words in found]

    return encode


def encode_documents(docs: DataFrame, path: str, keep: list[str]) -> DataFrame:
    """The `keep` columns, ids (array of int) and decoded (string) of every document.

    path: the vocabulary's model file. The ids are those of the library's
    encode(text), without marks for begin and end, and decoded is its
    decode(ids): the text itself, except that the character U+2581 comes back as a
    space. A null or empty text has no ids and decodes to an empty text. Rows
    that repeat are encoded alike, and other columns are left out.
    """
    with open(path, "rb") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())
    schema = StructType([docs.schema[c] for c in keep] + [StructField("ids", ArrayType(IntegerType())), StructField("decoded", StringType())])
    n = len(keep)

    def run(batches):
        encode = _text_encoder(model.value)
        for batch in batches:
            for piece in pieces(batch, "_text"):
                ids, decoded = encode(piece.column(n).to_pylist())
                ends = np.cumsum([0] + [len(i) // 4 for i in ids])
                lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(ids), np.int32)))
                yield pa.RecordBatch.from_arrays(piece.columns[:n] + [lists, pa.array(decoded, pa.string())], names=schema.names)

    return docs.select(*keep, docs["text"].alias("_text")).mapInArrow(run, schema)

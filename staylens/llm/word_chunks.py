"""Documents as chunks: a list of distinct words, and for each document the places of its words in that list.

A question about words ("which token ids has it?", "how often does the whole
corpus use it?") is then asked once for each chunk and distinct word, not for
each occurrence. ask_owners() deals the words to tasks by a hash, so that all
chunks ask the same task about a word, and brings the answers back to the
chunks. Neither side ever holds more than a chunk or its share of the words.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField, StructType

from staylens.llm.batches import pieces, saved, saved_by_key

#: A chunk ends with the document that brings it to this many words.
CHUNK_WORDS = 2_000_000
OWNER_BYTES = 16 << 20


def pack(values: np.ndarray, kind: type = np.uint32) -> bytes:
    """Unsigned numbers of a kind, compressed: their lowest bytes first, then the next ones."""
    width = np.dtype(kind).itemsize
    planes = np.ascontiguousarray(np.asarray(values, kind).view(np.uint8).reshape(-1, width).T)
    return len(values).to_bytes(8, "little") + (pa.compress(planes.tobytes(), "zstd", asbytes=True) if len(values) else b"")


def unpack(data: bytes, kind: type = np.uint32) -> np.ndarray:
    n, width = int.from_bytes(data[:8], "little"), np.dtype(kind).itemsize
    if not n:
        return np.empty(0, kind)
    planes = np.frombuffer(pa.decompress(data[8:], width * n, "zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(width, n).T).view(kind).ravel()


def word_chunks(docs: DataFrame, keep: list[str], lower: bool, apart: str | None = None, in_buckets: bool = False) -> DataFrame:
    """The documents in chunks, written to shared storage.

    Columns: chunk (a number, odd for documents put apart), an array of each `keep` column, n_words (packed,
    one count for each document), places (packed, one for each word) and words
    (joined by line breaks). Words are what ASCII white space separates; `lower`
    lower-cases A-Z. A null text has no words. Documents with a true and an other
    value in the boolean column `apart` get chunks of their own. With in_buckets, answers
    can come back to the chunks without a shuffle of the chunks.
    """
    schema = StructType(
        [StructField("chunk", LongType())]
        + [StructField(c, ArrayType(docs.schema[c].dataType)) for c in keep]
        + [StructField(c, BinaryType()) for c in ("n_words", "places", "words")]
    )
    n, most = len(keep), CHUNK_WORDS

    def run(batches):
        open_chunks: dict[bool, tuple] = {}

        def closed(key, kept, counts, places, number):
            whole = [pa.concat_arrays([k[i] for k in kept]) for i in range(n)]
            name = int.from_bytes(np.random.default_rng().bytes(7), "little") * 2 + key
            values = [pa.array([name])] + [pa.ListArray.from_arrays(pa.array([0, len(w)], pa.int32()), w) for w in whole]
            packed = [pack(np.array(counts)), pack(np.concatenate(places)), b"\n".join(number)]
            return pa.RecordBatch.from_arrays(values + [pa.array([x], pa.binary()) for x in packed], names=schema.names)

        for batch in batches:
            for piece in pieces(batch, "_text"):
                texts = piece.column(n).to_pylist()
                side = np.array([bool(x) for x in piece.column(n + 1).to_pylist()])
                for key in (False, True):
                    mine = np.flatnonzero(side == key)
                    if not len(mine):
                        continue
                    if key not in open_chunks:
                        number = defaultdict()
                        number.default_factory = number.__len__  # a new word gets the next place
                        open_chunks[key] = [], [], [], number
                    kept, counts, places, number = open_chunks[key]
                    kept.append([piece.column(i).take(pa.array(mine)) for i in range(n)])
                    for i in mine:
                        text = (texts[i] or "").encode()
                        words = (text.lower() if lower else text).split()
                        counts.append(len(words))
                        places.append(np.fromiter(map(number.__getitem__, words), np.uint32, len(words)))
                    if sum(map(len, places)) >= most:
                        yield closed(key, *open_chunks.pop(key))
        for key, chunk in open_chunks.items():
            yield closed(key, *chunk)

    side = docs[apart] if apart else F.lit(False)
    chunks = docs.select(*keep, docs["text"].alias("_text"), side.alias("_apart")).mapInArrow(run, schema)
    return saved_by_key(chunks, "chunk", "word_chunks") if in_buckets else saved(chunks, "word_chunks")


def dealt(keys: np.ndarray, owners: int) -> list[np.ndarray]:
    """For each owner, the places of its keys: it has an equal range of all 64-bit keys, in ascending order."""
    order = np.argsort(keys, kind="stable")
    bounds = np.array([(i << 64) // owners for i in range(1, owners)], np.uint64)
    return np.split(order, np.searchsorted(keys[order], bounds))


def word_keys(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


def number_of_owners(df: DataFrame) -> int:
    """Several for each shuffle partition, so that the partitions get about the same."""
    return 4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def owners_by_size(chunks: DataFrame) -> int:
    """Like number_of_owners, but more for so many words that an owner would get over 16 MB of them."""
    size = chunks.agg(F.sum(F.length("words"))).first()[0] or 0
    return max(number_of_owners(chunks), -(-size // OWNER_BYTES))


def ask_owners(questions: DataFrame, answer: Callable[[list], list]) -> DataFrame:
    """(chunk, owner, answer) for questions with the columns chunk, owner and question (binary).

    answer() gets all questions for one owner and returns an answer (bytes) to each.
    """

    def run(table: pa.Table) -> pa.Table:
        found = answer(table.column("question").to_pylist())
        return pa.table({"chunk": table.column("chunk"), "owner": table.column("owner"), "answer": pa.array(found, pa.binary())})

    return questions.groupBy("owner").applyInArrow(run, "chunk long, owner int, answer binary")

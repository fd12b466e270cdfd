"""Token ids of a corpus as compressed files, in the order of the documents' ids.

The files are a Parquet table, so they can lie in any store that Spark writes
to, and a lost task leaves nothing behind. A row holds some whole documents:
their ids and lengths, and the token ids in blocks of the adaptive range coder,
each with a checksum and readable by itself. Rows are numbered by the part of the
table they belong to and their first id's place in it.
"""

from __future__ import annotations

import functools
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staylens.llm.batches import pieces
from staylens.llm.range_coder import decode_blocks, encode_blocks
from staylens.llm.word_bpe import encode_words, read_definition

#: Most ids in a block; a row ends with the document that brings it to this many.
BLOCK_IDS = 4096
#: Blocks coded side by side in a task.
LANES = 1024
#: Words whose ids a task remembers; then it starts anew.
REMEMBERED = 500_000

_SCHEMA = "part int, start long, doc_ids array<long>, lengths array<int>, blocks array<binary>"


@functools.lru_cache(maxsize=1)
def _remembered(definition: str) -> dict[bytes, bytes]:
    return {}


def _encoded(texts: list[str | None], definition: str, end: int) -> Iterator[np.ndarray]:
    """The ids of each text and the end id; a word's ids do not depend on its neighbours."""
    known, last = _remembered(definition), np.uint32(end).tobytes()
    split = [(t or "").encode().split() for t in texts]
    new = list(set().union(*split).difference(known))
    if len(known) + len(new) > REMEMBERED:
        known.clear()
        new = list(set().union(*split))
    known.update(zip(new, (ids.tobytes() for ids in encode_words(new, definition))))
    for words in split:
        yield np.frombuffer(b"".join([known[w] for w in words]) + last, np.uint32)


def write_tokens(docs: DataFrame, tokenizer_path: str, folder: str, end: int) -> None:
    """Encodes every text, adds the id `end` to each, and writes the ids to `folder`.

    Documents are in ascending order of doc_id, null first; those that share one are
    ordered by a hash of their texts. A null text counts as empty. The tokenizer
    must be one that word_bpe accepts.
    """
    definition = docs.sparkSession.sparkContext.broadcast(read_definition(tokenizer_path))
    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", F.xxhash64("text"))
    most, lanes = BLOCK_IDS, LANES

    def run(batches):
        part, start = TaskContext.get().partitionId(), 0
        rows, waiting = [], 0  # of each row: documents, ids
        open_ids, open_docs = [], []

        def written():
            nonlocal start
            blocks = [np.array_split(np.concatenate(ids), -(-sum(map(len, ids)) // most)) for _, ids in rows]
            coded = iter(encode_blocks([b for own in blocks for b in own]))
            for (names, ids), own in zip(rows, blocks):
                values = [part], [start], [names], [[len(i) for i in ids]], [[next(coded) for _ in own]]
                types = pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.list_(pa.binary())
                start += sum(map(len, ids))
                yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(values, types)], names=["part", "start", "doc_ids", "lengths", "blocks"])

        for batch in batches:
            for piece in pieces(batch, "text"):
                for name, ids in zip(piece.column(0).to_pylist(), _encoded(piece.column(1).to_pylist(), definition.value, end)):
                    if open_ids and sum(map(len, open_ids)) + len(ids) > most:
                        rows.append((open_docs, open_ids))
                        waiting += -(-sum(map(len, open_ids)) // most)
                        open_ids, open_docs = [], []
                    open_ids.append(ids)
                    open_docs.append(name)
                    if waiting >= lanes:
                        yield from written()
                        rows, waiting = [], 0
        if open_ids:
            rows.append((open_docs, open_ids))
        yield from written()

    ordered.mapInArrow(run, _SCHEMA).write.parquet(folder)


def read_tokens(spark: SparkSession, folder: str, with_ids: bool = False) -> DataFrame:
    """The documents in a folder that write_tokens wrote, from their token ids.

    Per document: doc_id, start (ids of all documents before it), n_tokens,
    ids_crc32 (of its ids as little-endian unsigned 32-bit integers); with_ids adds
    them as the column ids. A damaged block raises an error.
    """
    rows, lanes = spark.read.schema(_SCHEMA).parquet(folder), LANES
    fields = ["part", "own_start", "doc_id", "n_tokens", "ids_crc32"] + ["ids"] * with_ids

    def decoded(rows):
        ids = iter(decode_blocks([b for r in rows for b in r["blocks"]]))
        found = []
        for r in rows:
            own = np.concatenate([next(ids) for _ in r["blocks"]])
            ends = np.cumsum(r["lengths"])
            for name, end, n in zip(r["doc_ids"], ends.tolist(), r["lengths"]):
                data = own[end - n : end].astype("<u4").tobytes()
                found.append((r["part"], r["start"] + end - n, name, n, zlib.crc32(data)) + (data,) * with_ids)
        types = pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary()
        return pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(zip(*found), types)], names=fields)

    def run(batches):
        waiting: list[dict] = []
        for batch in batches:
            for i in range(batch.num_rows):
                waiting += batch.slice(i, 1).to_pylist()
                if sum(len(r["blocks"]) for r in waiting) >= lanes:
                    yield decoded(waiting)
                    waiting = []
        if waiting:
            yield decoded(waiting)

    schema = "part int, own_start long, doc_id long, n_tokens long, ids_crc32 long" + ", ids binary" * with_ids
    sizes = rows.groupBy("part").agg(F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, n: a + n)).alias("size"))
    before = F.sum("size").over(Window.orderBy("part")) - F.col("size")  # a row for each written partition
    return (
        rows.mapInArrow(run, schema).join(sizes.select("part", before.alias("before")), "part")
        .select("doc_id", (F.col("before") + F.col("own_start")).alias("start"), *fields[3:])
    )

"""BPE encoding and decoding by way of a table of distinct words.

A tokenizer that drops white space encodes each word for itself. So the words
are split first, each distinct word is encoded once for the whole corpus, and
its ids go back to every position where it occurs. Natural text repeats its
words, so the tokenizer sees a small part of it. Decoding joins the ids with
the table of the vocabulary's pieces.
"""

from __future__ import annotations

import functools
import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, LongType, StringType, StructField, StructType
from tokenizers import Tokenizer

from staylens.llm.word_chunks import ask_owners, dealt, owners_by_size, pack, unpack, word_chunks, word_keys

_ENCODED_AT_ONCE = 20_000


@functools.lru_cache(maxsize=2)
def tokenizer(definition: str) -> Tokenizer:
    """The tokenizer of a definition (the text of its JSON file), without truncation and padding."""
    found = Tokenizer.from_str(definition)
    found.no_truncation()
    found.no_padding()
    return found


@functools.lru_cache(maxsize=2)
def piece_table(definition: str) -> list[bytes]:
    """The piece of each id in UTF-8, followed by a space."""
    own = tokenizer(definition)
    return [f"{own.id_to_token(i) or ''} ".encode() for i in range(max(own.get_vocab().values()) + 1)]


def read_definition(path: str) -> str:
    """The text of a tokenizer file; raises ValueError if its words can't be encoded one by one."""
    with open(path, encoding="utf-8") as file:
        definition = file.read()
    own = tokenizer(definition)
    if own.decoder is not None or own.encode("a b", add_special_tokens=False).ids != own.encode(" a\n b ", add_special_tokens=False).ids:
        raise ValueError(f"{path}: only tokenizers that drop white space and have no decoder are supported")
    return definition


def encode_words(words: list[bytes], definition: str) -> list[np.ndarray]:
    """The ids of each word; a word's ids do not depend on its neighbours."""
    own = tokenizer(definition)
    found: list[np.ndarray] = []
    for a in range(0, len(words), _ENCODED_AT_ONCE):
        texts = [w.decode() for w in words[a : a + _ENCODED_AT_ONCE]]
        found += [np.array(e.ids, np.uint32) for e in own.encode_batch_fast(texts, add_special_tokens=False)]
    return found


def encode_documents(docs: DataFrame, path: str, keep: list[str], more: tuple[str, ...] = ()) -> DataFrame:
    """The `keep` columns, n_tokens, ids_sha256 and decoded_sha256 of every document.

    path: the tokenizer's file. The ids are those of encode(text,
    add_special_tokens=False), as little-endian unsigned 32-bit integers; the
    decoded text is that of decode(ids, skip_special_tokens=False). `more` may
    name ids (binary) and decoded, to get both themselves. A null or empty text has
    no ids and decodes to an empty text.
    """
    definition = docs.sparkSession.sparkContext.broadcast(read_definition(path))
    chunks = word_chunks(docs, keep, lower=False, in_buckets=True)
    owners = owners_by_size(chunks)

    def ask(batches):
        for batch in batches:
            for chunk, words in zip(batch.column(0), batch.column(1)):
                words = words.as_py().split(b"\n")
                parts = [b"\n".join([words[i] for i in at]) for at in dealt(word_keys(words), owners)]
                asked = [i for i, p in enumerate(parts) if p]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([chunk.as_py()] * len(asked), pa.int64()), pa.array(asked, pa.int32()), pa.array([pack(np.frombuffer(parts[i], np.uint8), np.uint8) for i in asked], pa.binary())],
                    names=["chunk", "owner", "question"],
                )

    def answer(questions):
        lists = [unpack(q, np.uint8).tobytes().split(b"\n") for q in questions]
        distinct = list(set().union(*lists))
        ids = dict(zip(distinct, encode_words(distinct, definition.value)))
        # for each list: how many ids each word has, then all the ids
        return [pack(np.concatenate([[len(ids[w]) for w in words], *(ids[w] for w in words)])) for words in lists]

    schema = StructType(
        [docs.schema[c] for c in keep]
        + [StructField("n_tokens", LongType()), StructField("ids_sha256", StringType()), StructField("decoded_sha256", StringType())]
        + [StructField(c, BinaryType() if c == "ids" else StringType()) for c in more]
    )

    def join(left: pa.Table, right: pa.Table) -> pa.Table:
        words = left.column("words")[0].as_py().split(b"\n")
        pieces = piece_table(definition.value)
        ids_of, text_of = [b""] * len(words), [b""] * len(words)
        answers = dict(zip(right.column("owner").to_pylist(), right.column("answer").to_pylist()))
        for owner, at in enumerate(dealt(word_keys(words), owners)):
            if owner in answers:
                found = unpack(answers[owner])
                ends = np.cumsum(found[: len(at)])
                for i, ids in zip(at.tolist(), np.split(found[len(at) :], ends[:-1])):
                    ids_of[i] = ids.astype("<u4").tobytes()
                    text_of[i] = b"".join([pieces[k] for k in ids.tolist()])
        ends = np.cumsum(unpack(left.column("n_words")[0].as_py()), dtype=np.int64)
        rows = []
        for places in np.split(unpack(left.column("places")[0].as_py()), ends[:-1]):
            places = places.tolist()
            ids, decoded = b"".join([ids_of[i] for i in places]), b"".join([text_of[i] for i in places])[:-1]
            itself = {"ids": ids, "decoded": decoded}
            rows.append((len(ids) // 4, *(hashlib.sha256(x).hexdigest() for x in itself.values()), *(itself[c] for c in more)))
        kept = [left.column(c).combine_chunks().flatten() for c in keep]
        columns = [pa.array(v, pa.binary()).cast(pa.string()) if c == "decoded" else pa.array(v) for c, v in zip(schema.names[len(keep) :], zip(*rows))]
        return pa.table(kept + columns, names=schema.names)

    questions = chunks.select("chunk", "words").where("length(words) > 0").mapInArrow(ask, "chunk long, owner int, question binary")
    answers = ask_owners(questions, answer)
    return chunks.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(join, schema)

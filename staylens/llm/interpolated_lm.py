"""Scoring documents with a language model by deleted interpolation.

The probability of a word after another is a mixture of three estimates: the
share of the pair among the pairs that begin with the first word, the word's
share of all words, and an equal share for every word. Pairs after frequent
words are known well, those after rare ones badly, so the mixture weights
depend on how often the first word occurs. They are learned by expectation-
maximisation on a tenth of the training texts, whose own words are taken out
of the counts for that ("deleted"). The final model counts all training texts.

Words and pairs are known by 64-bit hashes; every count covers the whole corpus.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from staylens.llm.batches import saved, sum_by_key
from staylens.llm.word_chunks import ask_owners, dealt, number_of_owners, pack, unpack, word_chunks, word_keys

#: The end of a text is a token too, and the context of the next text's first word. No word has a line break.
_END = b"\n"
#: Added to each count, and to that of one unknown word, for the base score.
BASE_ADDED = 0.1
#: Steps of probabilities to a factor of two, in what the weights are learned from.
_STEPS = 8
_NEVER = -(1 << 20)


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spreads 64-bit numbers evenly over all 64-bit numbers."""
    x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return x ^ x >> np.uint64(31)


class _Tokens:
    """The tokens of a chunk, its distinct words and pairs, and where each token has them."""

    def __init__(self, places: bytes, n_words: bytes, words: bytes):
        known = [w for w in words.split(b"\n") if w]
        lengths = unpack(n_words).astype(np.int64)
        self.keys = np.r_[word_keys(known), word_keys([_END])]
        self.sizes = lengths + 1
        self.starts = np.cumsum(self.sizes) - self.sizes
        end = len(known)
        self.word = np.insert(unpack(places).astype(np.int64), np.cumsum(lengths), end)
        self.context = np.r_[end, self.word[:-1]]
        pairs, self.pair = np.unique(self.context * len(self.keys) + self.word, return_inverse=True)
        first, second = np.divmod(pairs, len(self.keys))
        self.pair_keys = _mixed(self.keys[first] * np.uint64(3) + _mixed(self.keys[second]))

    def counts(self, learned: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How often each word and each pair occurs in the documents marked in `learned`."""
        of = np.repeat(learned, self.sizes)
        return np.bincount(self.word[of], minlength=len(self.keys)), np.bincount(self.pair[of], minlength=len(self.pair_keys))


def _question(keys: list[np.ndarray], counts: list[np.ndarray], deleted: bool) -> bytes:
    steps = [pack(np.diff(k, prepend=np.uint64(0)), np.uint64) for k in keys]  # the keys are in ascending order
    parts = [*steps, pack(np.concatenate(counts))]
    return bytes([deleted]) + b"".join(len(p).to_bytes(8, "little") + p for p in parts)


def _parts(data: bytes) -> list[bytes]:
    found, at = [], 0
    while at < len(data):
        n = int.from_bytes(data[at : at + 8], "little")
        found.append(data[at + 8 : at + 8 + n])
        at += 8 + n
    return found


def _totals(questions: list[bytes]) -> list[bytes]:
    """For each question: all counts of its words, then of its pairs, and how many of each are in deleted texts.

    Each answer begins with three 8-byte numbers that are to be summed over all
    answers: distinct words, tokens, and tokens in deleted texts.
    """
    read = [_parts(q[1:]) for q in questions]
    keys = [[np.cumsum(unpack(r[i], np.uint64), dtype=np.uint64) for r in read] for i in range(2)]
    counts = [unpack(r[2]).astype(np.int64) for r in read]
    deleted = np.array([q[0] for q in questions], np.int64)
    found: list[list[np.ndarray]] = [[], []]
    summary = 0, 0, 0
    for i in range(2):
        sizes = [len(k) for k in keys[i]]
        own = np.concatenate([c[: len(k)] if i == 0 else c[len(k) :] for c, k in zip(counts, keys[0])])
        distinct, at = np.unique(np.concatenate(keys[i]), return_inverse=True)
        both = [np.bincount(at, w, len(distinct)).astype(np.int64) for w in (own, own * np.repeat(deleted, sizes))]
        if i == 0:
            summary = int((both[0] > 0).sum()), int(both[0].sum()), int(both[1].sum())
        for k, b in enumerate(both):
            found[k].append(np.split(b[at], np.cumsum(sizes)[:-1]))
    answers = []
    for q in range(len(questions)):
        answers.append(b"".join(x.to_bytes(8, "big") for x in summary) + b"".join(
            len(p).to_bytes(8, "little") + p for p in (pack(np.concatenate([words[q], pairs[q]]), np.uint64) for words, pairs in found)
        ))
        summary = 0, 0, 0
    return answers


def _learn_weights(cells: list, unknown: float) -> dict[int, np.ndarray]:
    """Mixture weights for each bucket of context frequencies, and at -1 for all buckets together.

    cells: (bucket, step of the pair estimate, step of the word estimate, tokens).
    """
    weights = {}
    table = np.array(cells, np.float64).reshape(-1, 4)
    for bucket in {-1, *table[:, 0].astype(int).tolist()}:
        own = table if bucket < 0 else table[table[:, 0] == bucket]
        estimates = np.where(own[:, 1:3] == _NEVER, 0, 2.0 ** (own[:, 1:3] / _STEPS))
        estimates = np.c_[estimates, np.full(len(own), unknown)]
        mix = np.full(3, 1 / 3)
        for _ in range(200 if len(own) else 0):
            shares = estimates * mix
            new = (own[:, 3:] * shares / shares.sum(axis=1, keepdims=True)).sum(axis=0) / own[:, 3].sum()
            done, mix = np.abs(new - mix).max() < 1e-7, new
            if done:
                break
        weights[bucket] = mix
    return weights


def score_documents(docs: DataFrame, keep: list[str], held_out: str = "held_out") -> DataFrame:
    """The `keep` columns of every document with the scores of its text.

    n_tokens counts words and the end of the text; n_known those that occur in
    training texts. train_tokens is the number of training tokens. base_score is
    the log10 probability of the tokens by their smoothed frequencies alone, score
    that of the interpolated model. Training texts are those where `held_out` is
    not true. A null or empty text has one token, the end. Exact copies of a text
    are deleted together. Without training texts every token is equally unknown.
    """
    test = F.coalesce(docs[held_out], F.lit(False))
    named = docs.select(*keep, "text", test.alias("_test"), (~test & (F.xxhash64("text") % 10 == 0)).alias("_deleted"))
    chunks = word_chunks(named, [*keep, "_test"], lower=True, apart="_deleted")
    owners = number_of_owners(docs)

    def ask(batches):
        for batch in batches:
            for chunk, places, n_words, words, test in zip(*(c.to_pylist() for c in batch.columns)):
                tokens = _Tokens(places, n_words, words)
                counts = tokens.counts(~np.array(test, bool))
                keys = tokens.keys, tokens.pair_keys
                for owner, at in enumerate(zip(*(dealt(k, owners) for k in keys))):
                    if len(at[0]) or len(at[1]):
                        data = _question([k[a] for k, a in zip(keys, at)], [c[a] for c, a in zip(counts, at)], chunk % 2)
                        yield pa.RecordBatch.from_arrays(
                            [pa.array([chunk]), pa.array([owner], pa.int32()), pa.array([data], pa.binary())], names=["chunk", "owner", "question"]
                        )

    columns = chunks.select("chunk", "places", "n_words", "words", "_test")
    answers = saved(ask_owners(columns.mapInArrow(ask, "chunk long, owner int, question binary"), _totals), "ngram_counts")
    number = lambda at: F.coalesce(F.sum(F.conv(F.hex(F.substring("answer", at, 8)), 16, 10).cast("long")), F.lit(0))
    distinct, total, deleted = answers.select(number(1), number(9), number(17)).first()
    unknown = 1 / (distinct + 1)

    def joined(left: pa.Table, right: pa.Table):
        """A chunk's tokens, and the counts of its words and pairs: all of them, and those in deleted texts."""
        tokens = _Tokens(*(left.column(c)[0].as_py() for c in ("places", "n_words", "words")))
        at = list(zip(*(dealt(k, owners) for k in (tokens.keys, tokens.pair_keys))))
        counts = np.zeros((2, len(tokens.keys)), np.int64), np.zeros((2, len(tokens.pair_keys)), np.int64)
        for owner, data in zip(right.column("owner").to_pylist(), right.column("answer").to_pylist()):
            words, pairs = at[owner]
            for k, part in enumerate(_parts(data[24:])):
                found = unpack(part, np.uint64)
                counts[0][k, words], counts[1][k, pairs] = found[: len(words)], found[len(words) :]
        return tokens, *counts

    def estimates(tokens, words, pairs, n):
        context = words[tokens.context]
        return np.frexp(context)[1], pairs[tokens.pair] / np.maximum(context, 1), words[tokens.word] / max(n, 1)

    def deleted_cells(left: pa.Table, right: pa.Table) -> pa.Table:
        tokens, words, pairs = joined(left, right)
        bucket, *shares = estimates(tokens, words[0] - words[1], pairs[0] - pairs[1], total - deleted)
        steps = [np.where(p > 0, np.rint(np.log2(np.maximum(p, 1e-300)) * _STEPS), _NEVER).astype(np.int64) for p in shares]
        cells, n = sum_by_key((steps[0] + (1 << 21) << 30) + (steps[1] + (1 << 21) << 7) + bucket, np.ones(len(bucket), np.int64))
        return pa.table({"bucket": cells & 127, "pair": (cells >> 30) - (1 << 21), "word": (cells >> 7 & (1 << 23) - 1) - (1 << 21), "n": n})

    apart = chunks.where("chunk % 2 = 1").groupBy("chunk").cogroup(answers.where("chunk % 2 = 1").groupBy("chunk"))
    # The cells are few whatever the corpus: frequencies and probabilities are rounded to powers.
    cells = apart.applyInArrow(deleted_cells, "bucket long, pair long, word long, n long").groupBy("bucket", "pair", "word").agg(F.sum("n"))
    weights = _learn_weights([tuple(r) for r in cells.collect()], unknown)
    mix = np.array([weights.get(b, weights[-1]) for b in range(66)])
    mix[0] = [0, *mix[0][1:] / mix[0][1:].sum()]  # no pair begins with a word that never occurs

    schema = StructType(
        [docs.schema[c] for c in keep]
        + [StructField(c, LongType()) for c in ("n_tokens", "n_known", "train_tokens")]
        + [StructField(c, DoubleType()) for c in ("base_score", "score")]
    )

    def scores(left: pa.Table, right: pa.Table) -> pa.Table:
        tokens, words, pairs = joined(left, right)
        bucket, pair, word = estimates(tokens, words[0], pairs[0], total)
        by_text = lambda x: np.add.reduceat(x, tokens.starts)
        seen = words[0][tokens.word]
        base = np.log10((seen + BASE_ADDED) / (total + BASE_ADDED * (distinct + 1)))
        share = mix[bucket]
        model = np.log10(share[:, 0] * pair + share[:, 1] * word + share[:, 2] * unknown) if total else np.zeros(len(seen))
        n = len(tokens.sizes)
        kept = [left.column(c).combine_chunks().flatten() for c in keep]
        values = tokens.sizes, by_text((seen > 0).astype(np.int64)), np.full(n, total), by_text(base), by_text(model)
        return pa.table([*kept, *map(pa.array, values)], names=schema.names)

    return chunks.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(scores, schema)

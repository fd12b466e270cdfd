"""A quality score from a small convolutional network over the bytes of a text.

Learned filters look at a few neighbouring bytes everywhere in the text. The
strongest response of each filter is taken in every one of the overlapping
chunks that cover the text, a chunk's responses give it a score, and the mean of
the scores gives one probability. No words or languages are built in.

The filters are tables: a weight for each byte at each place in the window, so
applying them is adding up rows. The network is trained on the driver, on whole
texts of a bounded sample of labelled documents; it is applied to whole texts.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField

from staylens.llm.batches import map_texts

FILTERS, WINDOW = 16, 7
#: A chunk has two neighbouring parts of this many bytes; the next chunk begins with the second.
PART = 256
#: Bounds of what the driver trains on: labelled documents, and bytes of their texts. The document that reaches the bytes is the last one.
SAMPLE_DOCUMENTS, SAMPLE_BYTES = 3000, 16 << 20
#: Chunks looked at together in training.
_TOGETHER = 256
_STEP = 16 * PART
_OFFSETS = 256 * np.arange(WINDOW)


class ByteNetwork:
    def __init__(self, seed: int = 0):
        rng = np.random.default_rng(seed)
        self.table = rng.normal(0, 0.3, (WINDOW * 256, FILTERS)).astype(np.float32)
        self.bias = np.zeros(FILTERS, np.float32)
        self.out = rng.normal(0, 0.3, FILTERS).astype(np.float32)
        self.base = np.zeros(1, np.float32)

    def _strongest(self, data: np.ndarray) -> np.ndarray:
        """The strongest response of each filter in each part of the text."""
        data = np.r_[data, np.zeros(WINDOW - 1, np.uint8)]
        n = len(data) - WINDOW + 1
        found, rows = [], np.empty((min(n, _STEP), FILTERS), np.float32)
        for a in range(0, n, _STEP):
            m = min(_STEP, n - a)
            own = data[a : a + m + WINDOW - 1].astype(np.intp)
            total = self.table.take(own[:m], axis=0)
            for i in range(1, WINDOW):
                total += self.table[256 * i : 256 * i + 256].take(own[i : i + m], axis=0, out=rows[:m], mode="clip")
            found.append(np.maximum.reduceat(total, np.arange(0, m, PART)))
        return np.concatenate(found)

    def score(self, text: str | None) -> float:
        """The probability of label 1; a null text counts as an empty one."""
        parts = self._strongest(np.frombuffer((text or "\0").encode(), np.uint8))
        if len(parts) > 1:
            parts = np.maximum(parts[1:], parts[:-1])
        scores = np.maximum(parts + self.bias, 0) @ self.out + self.base
        return float(1 / (1 + np.exp(-np.clip(scores.mean(), -30, 30))))

    def _places(self, data: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Where each filter responds most in each chunk; windows that begin after the chunk's end do not count."""
        width = 2 * PART
        total = self.table[data[:, :width]]
        for i in range(1, WINDOW):
            total += self.table[256 * i : 256 * i + 256][data[:, i : i + width]]
        total[np.arange(width) >= ends[:, None]] = -np.inf
        return total.argmax(axis=1)

    def train(self, texts: list[list[bytes]], labels: np.ndarray, epochs: int = 8, batch: int = 32, rate: float = 0.01, seed: int = 0) -> None:
        """Fits the network to chunks of labelled texts by Adam on the logistic loss."""
        rng = np.random.default_rng(seed)
        weights = [self.table, self.bias, self.out, self.base]
        means, squares = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
        width, step = 2 * PART, 0
        for _ in range(epochs):
            for own in np.array_split(rng.permutation(len(texts)), -(-len(texts) // batch)):
                chunks = [(k, c) for k, i in enumerate(own) for c in texts[i]]
                text = np.array([k for k, _ in chunks])
                data = np.frombuffer(b"".join(c.ljust(width + WINDOW - 1, b"\0") for _, c in chunks), np.uint8).reshape(len(chunks), -1)
                ends = np.array([max(1, min(width, len(c))) for _, c in chunks])
                at = np.concatenate([self._places(data[a : a + _TOGETHER], ends[a : a + _TOGETHER]) for a in range(0, len(data), _TOGETHER)])
                rows = np.take_along_axis(data[:, :, None], at[:, None] + np.arange(WINDOW)[:, None], axis=1) + _OFFSETS[:, None]
                strongest = self.bias + sum(self.table[rows[:, i], np.arange(FILTERS)] for i in range(WINDOW))
                hidden = np.maximum(strongest, 0)
                sizes = np.bincount(text, minlength=len(own))
                scores = np.bincount(text, hidden @ self.out + self.base, len(own)) / sizes
                wrong = ((1 / (1 + np.exp(-np.clip(scores, -30, 30))) - labels[own]) / sizes / len(own))[text].astype(np.float32)
                back = wrong[:, None] * self.out * (strongest > 0)
                table = np.zeros_like(self.table)
                np.add.at(table, (rows, np.arange(FILTERS)), back[:, None])
                step += 1
                for w, g, m, s in zip(weights, (table, back.sum(axis=0), wrong @ hidden, wrong.sum(keepdims=True)), means, squares):
                    m += 0.1 * (g - m)
                    s += 0.001 * (g * g - s)
                    w -= rate * m / (1 - 0.9**step) / (np.sqrt(s / (1 - 0.999**step)) + 1e-8)


def text_chunks(text: str | None) -> list[bytes]:
    """The overlapping chunks that cover the text, with the bytes that their last windows reach."""
    data = (text or "\0").encode()
    return [data[a : a + 2 * PART + WINDOW - 1] for a in range(0, max(1, len(data) - PART), PART)]


def train_quality(docs: DataFrame, labels: DataFrame, documents: int = SAMPLE_DOCUMENTS) -> ByteNetwork:
    """A network trained on the whole texts of labelled documents, chosen by a hash of their ids.

    These are `documents` documents, or fewer when their texts reach SAMPLE_BYTES before.
    docs has the columns doc_id and text, labels has doc_id and quality (0 or 1).
    Labels that are null or have no document are left out; of several labels for a
    document the smallest counts. Without any labels every text scores 0.5.
    """
    known = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    known = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(documents)
    # The sample has a fixed number of small rows, so it may be broadcast.
    rows = docs.select("doc_id", "text").join(F.broadcast(known), "doc_id")
    order = Window.orderBy(F.xxhash64("doc_id"), "doc_id", F.xxhash64("text")).rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum(F.octet_length("text")).over(order), F.lit(0))
    found = rows.withColumn("before", before).where(F.col("before") < SAMPLE_BYTES).select("doc_id", "quality", "text").collect()
    found.sort(key=lambda r: (r["doc_id"], r["quality"], r["text"] or ""))
    network = ByteNetwork()
    if found:
        network.train([text_chunks(r["text"]) for r in found], np.array([r["quality"] for r in found], np.float32))
    else:
        network.out[:] = 0
    return network


def score_quality(docs: DataFrame, network: ByteNetwork, keep: list[str], threshold: float = 0.3) -> DataFrame:
    """The `keep` columns of every document, its score (0 to 1) and predicted: 1 from `threshold` on, else 0."""
    start = lambda: lambda texts: [np.array([network.score(t) for t in texts], np.float64)]
    scored = map_texts(docs, keep, [StructField("score", DoubleType())], start)
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))

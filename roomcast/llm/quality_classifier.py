"""Text quality by a small convolutional network over raw bytes, in numpy.

Every byte has a learned vector. Learned filters run over overlapping chunks
that cover the whole text, the strongest answer of each filter is kept, and a
logistic unit combines them into one probability.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HALF = 8
VECTOR = 6
BATCH_BYTES = 1 << 20


@dataclass
class ByteNetwork:
    """``vectors`` (256, v); ``filters`` (2, half * v, f), one part for each half chunk."""

    vectors: np.ndarray
    filters: np.ndarray
    offsets: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    @classmethod
    def untrained(cls, filters: int, seed: int) -> ByteNetwork:
        rng = np.random.default_rng(seed)
        width = HALF * VECTOR
        arrays = (rng.normal(0, 0.5, (256, VECTOR)), rng.normal(0, width ** -0.5, (2, width, filters)),
                  np.zeros(filters), rng.normal(0, 0.1, filters), np.zeros(1))
        return cls(*(a.astype(np.float32) for a in arrays))

    def parts(self) -> list[np.ndarray]:
        return [self.vectors, self.filters, self.offsets, self.weights, self.bias]

    def answers(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Half chunks of all texts, the filters' answers to each chunk, and where texts start."""
        counts = np.array([max(2, -(-len(t) // HALF)) for t in texts])
        data = b"".join(t.ljust(n * HALF, b"\0") for t, n in zip(texts, counts, strict=True))
        halves = np.frombuffer(data, np.uint8).reshape(-1, HALF)
        inputs = self.vectors[halves].reshape(len(halves), -1)
        out = inputs[:-1] @ self.filters[0]
        out += inputs[1:] @ self.filters[1]
        out += self.offsets
        starts = np.cumsum(counts) - counts
        out[starts[1:] - 1] = -np.inf  # chunks that would join two texts
        return halves, out, starts

    def scores(self, texts: list[bytes]) -> np.ndarray:
        _, out, starts = self.answers(texts)
        best = np.maximum(np.maximum.reduceat(out, starts), 0)
        return 1 / (1 + np.exp(-(best @ self.weights + self.bias).astype(np.float64)))


def _gradients(net: ByteNetwork, texts: list[bytes], labels: np.ndarray) -> list[np.ndarray]:
    halves, out, starts = net.answers(texts)
    ends = np.append(starts[1:], len(out))
    top = np.array([s + out[s:e].argmax(0) for s, e in zip(starts, ends, strict=True)])
    best = np.take_along_axis(out, top, 0)
    active = best > 0
    best = np.where(active, best, 0)
    error = (1 / (1 + np.exp(-(best @ net.weights + net.bias))) - labels) / len(labels)
    back = error[:, None] * net.weights * active
    filters, vectors = np.zeros_like(net.filters), np.zeros_like(net.vectors)
    for part in (0, 1):
        chosen = halves[top + part]
        inputs = net.vectors[chosen].reshape(*top.shape, -1)
        filters[part] = np.einsum("tf,tfi->if", back, inputs)
        toward = np.einsum("tf,if->tfi", back, net.filters[part]).reshape(*chosen.shape, VECTOR)
        np.add.at(vectors, chosen, toward)
    return [vectors, filters, back.sum(0), best.T @ error, error.sum(keepdims=True)]


def train(texts: list[bytes], labels: list[int], filters: int = 24, steps: int = 1200,
          batch: int = 32, rate: float = 0.01, seed: int = 7) -> ByteNetwork:
    """Fit the network with Adam; batches hold both labels evenly, then the bias is set right."""
    net = ByteNetwork.untrained(filters, seed)
    marks = np.array(labels, np.float32)
    classes = [np.flatnonzero(marks == v) for v in (0, 1)]
    if not len(classes[0]) or not len(classes[1]):
        share = (len(classes[1]) + 1) / (len(marks) + 2)
        net.weights[:] = 0
        net.bias[:] = np.log(share / (1 - share))
        return net
    rng = np.random.default_rng(seed)
    means = [np.zeros_like(p) for p in net.parts()]
    squares = [np.zeros_like(p) for p in net.parts()]
    for step in range(1, steps + 1):
        chosen = np.concatenate([rng.choice(c, batch // 2) for c in classes])
        grads = _gradients(net, [texts[i] for i in chosen], marks[chosen])
        for p, g, m, s in zip(net.parts(), grads, means, squares, strict=True):
            m += 0.1 * (g - m)
            s += 0.01 * (g * g - s)
            p -= (rate * (1 - step / (steps + 1)) * (m / (1 - 0.9 ** step))
                  / (np.sqrt(s / (1 - 0.99 ** step)) + 1e-6)).astype(np.float32)
    net.bias += np.float32(np.log(len(classes[1]) / len(classes[0])))
    return net


def _in_batches(texts: Iterable[bytes]) -> Iterator[list[bytes]]:
    held, size = [], 0
    for text in texts:
        if held and size + len(text) > BATCH_BYTES:
            yield held
            held, size = [], 0
        held.append(text)
        size += len(text)
    if held:
        yield held


def fit_quality(docs: DataFrame, labels: DataFrame, usable: Column, sample_rows: int = 4000,
                sample_chars: int = 50_000) -> ByteNetwork:
    """Train on a bounded sample of the labelled rows for which ``usable`` (on ``doc_id``) holds.

    At most ``sample_rows`` labels are chosen, by the hash of their id, and only
    their texts of up to ``sample_chars`` characters are looked up and reach the
    driver. Null labels and ids are left out. With one label only, every text
    scores that label's share.
    """
    chosen = (labels.select("doc_id", "quality").where(usable & F.col("doc_id").isNotNull() & F.col("quality").isNotNull())
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows))
    rows = docs.select("doc_id", "text").where(F.length("text") <= sample_chars).join(
        F.broadcast(chosen), "doc_id").orderBy(F.xxhash64("doc_id"), "text").select("text", "quality").collect()
    return train([r["text"].encode() for r in rows], [int(r["quality"] > 0) for r in rows])


def with_quality_score(docs: DataFrame, network: ByteNetwork, name: str = "score") -> DataFrame:
    """Add the probability that a text is of good quality, over the whole of each text.

    Null and empty texts get the score of an empty input. An existing column
    ``name`` is replaced.
    """
    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            raw = ((t or "").encode() for t in texts)
            parts = [network.scores(held) for held in _in_batches(raw)]
            yield pd.Series(np.concatenate(parts) if parts else np.empty(0))

    return docs.withColumn(name, score("text"))

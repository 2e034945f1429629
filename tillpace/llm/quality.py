"""Quality classifier: a byte-level convolutional network in numpy.

Learned filters slide over the bytes of a text. The text is covered by chunks
of 256 filter positions; as filters reach beyond the last position of a chunk,
neighbouring chunks overlap. Each chunk keeps every filter's maximum, a small
dense layer reads those maxima, and the mean over all chunks gives one
probability. Whole texts are read in training and in scoring.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillpace.llm.text import blocks, utf8

CHUNK = 256
WIDTH = 4


@dataclass
class ByteConvNet:
    """Weights of the network.

    filters: (4, 256, n), the response of each place of each filter to each byte.
    hidden: (n + 1, units); its last row reads how full the chunk is.
    """

    filters: np.ndarray
    bias: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    out: np.ndarray
    out_bias: np.ndarray

    @classmethod
    def fresh(cls, seed: int = 7, n_filters: int = 24, n_hidden: int = 16) -> ByteConvNet:
        rng = np.random.default_rng(seed)

        def normal(*shape: int) -> np.ndarray:
            return rng.normal(0, 0.3, shape).astype(np.float32)

        zeros = [np.zeros(n, np.float32) for n in (n_filters, n_hidden, 1)]
        return cls(normal(WIDTH, 256, n_filters), zeros[0], normal(n_filters + 1, n_hidden), zeros[1], normal(n_hidden), zeros[2])

    def parameters(self) -> list[np.ndarray]:
        return [self.filters, self.bias, self.hidden, self.hidden_bias, self.out, self.out_bias]

    def byte_pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """Responses of the first and of the last two places of the filters to each pair of bytes."""
        a, b, c, d = self.filters
        return (a[:, None] + b).reshape(1 << 16, -1), (c[:, None] + d).reshape(1 << 16, -1)

    def pooled(self, chunks: Chunks, pairs: tuple[np.ndarray, np.ndarray], places: bool = False) -> tuple[np.ndarray, np.ndarray | None]:
        """Maximum of each filter in each chunk; with ``places`` also where it was found."""
        n = len(chunks.start)
        tops, best = np.empty((n, len(self.bias)), np.float32), np.empty((n, len(self.bias)), np.int64) if places else None
        for i in range(0, n, 64):  # a few chunks at a time stay in the processor's cache
            at = np.minimum(chunks.start[i : i + 64, None] + np.arange(CHUNK), chunks.last[i : i + 64, None])
            seen = pairs[0][chunks.pair[at]]
            seen += pairs[1][chunks.pair[at + 2]]
            if places:
                best[i : i + 64] = np.take_along_axis(at, seen.argmax(1), 1)
            while seen.shape[1] > 1:
                half = seen.shape[1] // 2
                seen = np.maximum(seen[:, :half], seen[:, half:])
            tops[i : i + 64] = seen[:, 0]
        return tops + self.bias, best

    def units(self, tops: np.ndarray, chunks: Chunks) -> tuple[np.ndarray, np.ndarray]:
        seen = np.column_stack([np.maximum(tops, 0), (chunks.last - chunks.start + 1).astype(np.float32) / CHUNK])
        return seen, np.maximum(seen @ self.hidden + self.hidden_bias, 0)

    def probability(self, data: np.ndarray, at: np.ndarray, pairs: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
        chunks = Chunks(data, at)
        units = self.units(self.pooled(chunks, pairs)[0], chunks)[1]
        score = np.bincount(chunks.owner, units @ self.out, len(at) - 1) / chunks.count + self.out_bias[0]
        return 1 / (1 + np.exp(-score))

    def gradients(self, data: np.ndarray, at: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Gradients of the mean cross-entropy of one batch of texts."""
        chunks = Chunks(data, at)
        tops, best = self.pooled(chunks, self.byte_pairs(), places=True)
        seen, units = self.units(tops, chunks)
        score = np.bincount(chunks.owner, units @ self.out, len(labels)) / chunks.count + self.out_bias[0]
        error = (1 / (1 + np.exp(-score)) - labels) / len(labels)
        by_chunk = (error / chunks.count)[chunks.owner].astype(np.float32)
        to_units = by_chunk[:, None] * self.out * (units > 0)
        to_tops = (to_units @ self.hidden.T)[:, :-1] * (tops > 0)
        n = len(self.bias)
        filters = [
            np.bincount((chunks.data[best + k].astype(np.int64) * n + np.arange(n)).ravel(), to_tops.ravel(), 256 * n).reshape(256, n)
            for k in range(WIDTH)
        ]
        return [np.stack(filters), to_tops.sum(0), seen.T @ to_units, to_units.sum(0), units.T @ by_chunk, error.sum(keepdims=True)]


class Chunks:
    """The chunks that cover some texts, each text followed by zero bytes for filters to end on."""

    def __init__(self, data: np.ndarray, at: np.ndarray):
        sizes = np.diff(at)
        begin = at[:-1] + np.arange(len(sizes)) * WIDTH
        self.data = np.zeros(len(data) + (len(sizes) + 1) * WIDTH, np.uint8)
        self.data[np.arange(len(data)) + np.repeat(np.arange(len(sizes)) * WIDTH, sizes)] = data
        self.pair = self.data.astype(np.int64)
        self.pair[:-1] = (self.pair[:-1] << 8) | self.data[1:]
        count = -(-sizes // CHUNK)
        self.owner = np.repeat(np.arange(len(sizes)), count)
        self.start = begin[self.owner] + (np.arange(len(self.owner)) - (np.cumsum(count) - count)[self.owner]) * CHUNK
        self.last = np.minimum(self.start + CHUNK, (begin + sizes)[self.owner]) - 1
        self.count = np.maximum(count, 1)


def train(texts: list[str], labels: list[int], epochs: int = 10, batch: int = 32, rate: float = 0.01, seed: int = 7) -> ByteConvNet:
    """Fit the network to whole texts with Adam; with one label only, it gives that label to every text."""
    net = ByteConvNet.fresh(seed)
    y = np.array(labels, np.float32)
    if not len(y) or y.min() == y.max():
        net.out[:] = 0
        net.out_bias[:] = -3 if len(y) and y[0] < 0.5 else 3
        return net
    rng = np.random.default_rng(seed)
    slow, square = ([np.zeros_like(p) for p in net.parameters()] for _ in range(2))
    step, steps = 0, epochs * -(-len(texts) // batch)
    for _ in range(epochs):
        order = rng.permutation(len(texts))
        for i in range(0, len(order), batch):
            rows = order[i : i + batch]
            pace = rate * min(1, 2 * (1 - step / steps))
            step += 1
            for p, g, m, v in zip(net.parameters(), net.gradients(*utf8(pa.array([texts[r] for r in rows])), y[rows]), slow, square):
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                p -= pace * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    return net


def fit_quality(docs: DataFrame, labels: DataFrame, max_rows: int = 2500, **settings) -> ByteConvNet:
    """Train on at most ``max_rows`` labelled documents, chosen by a hash of doc_id.

    docs: doc_id, text; labels: doc_id, quality (1 good, 0 bad). Labels that are null
    or of unknown documents are left out. Only the bounded sample reaches the driver.
    """
    chosen = (
        labels.where("doc_id is not null and quality in (0, 1)")
        .select("doc_id", "quality")
        .orderBy(F.xxhash64("doc_id"), "doc_id", "quality")
        .limit(max_rows)
    )
    rows = (
        docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
        .join(F.broadcast(chosen), "doc_id")
        .orderBy(F.xxhash64("doc_id"), "doc_id", "text", "quality")
        .limit(max_rows)
        .collect()
    )
    return train([r.text for r in rows], [r.quality for r in rows], **settings)


def quality_score(net: ByteConvNet, text: Column | str) -> Column:
    """Probability between 0 and 1 that a text is good; null and empty texts get the network's prior."""

    @F.arrow_udf("double")
    def score(column: pa.Array) -> pa.Array:
        data, at = utf8(column)
        pairs = net.byte_pairs()
        found = [net.probability(data[at[i] : at[j]], at[i : j + 1] - at[i], pairs) for i, j in blocks(at)]
        return pa.array(np.concatenate(found) if found else np.zeros(0), pa.float64())

    return score(text)

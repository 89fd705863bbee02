"""Document quality from raw bytes: a small convolutional network in numpy.

Every byte of a text, and a mark that says whether it repeats the byte at the
same place of the word before, goes through learned filters. Their responses are
max-pooled over overlapping chunks that cover the whole text, and the mean and
maximum over the chunks are combined into one probability.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwatch.llm.labelled import fit_on_labelled
from cardwatch.llm.text_blocks import blocks

WIDTH = 5
FILTERS = 12
STRIDE = 128


def _symbols(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Bytes (plus 256 where a byte repeats the previous word's) and the first stride of each text.

    Each text is padded with zeros to whole strides, with one filter width to spare.
    """
    raw = [t.encode("utf-8", "surrogatepass") for t in texts]
    strides = np.array([(len(r) + WIDTH) // STRIDE + 1 for r in raw], np.int64)
    first = np.cumsum(strides) - strides
    data = np.frombuffer(b"".join(r.ljust(n * STRIDE, b"\0") for r, n in zip(raw, strides)), np.uint8)
    start = np.flatnonzero((data[1:] > 32) & (data[:-1] <= 32)) + 1
    symbols = data.astype(np.int16)
    if len(start) > 1:
        at = np.arange(start[1], len(data))
        step = np.repeat(np.diff(start), np.diff(np.append(start[1:], len(data))))
        symbols[at] += np.where((data[at] == data[at - step]) & (data[at] > 32), 256, 0).astype(np.int16)
    return symbols, first


@dataclass
class ByteNetwork:
    """Filters by place and symbol, and the weights that combine pooled responses."""

    filters: np.ndarray  # WIDTH x 512 x FILTERS
    weights: np.ndarray  # 2 * FILTERS: for the mean and for the maximum over chunks
    bias: float = 0.0

    def _pooled(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Best response and its position, for each stride and filter."""
        response = self.filters[0][symbols]
        for k in range(1, WIDTH):
            response[:-k] += self.filters[k][symbols[k:]]
        response = response.reshape(-1, STRIDE, FILTERS)
        return response.max(axis=1), response

    def _forward(self, symbols: np.ndarray, first: np.ndarray):
        best, response = self._pooled(symbols)
        # A chunk is a stride and the next one of the same text; the last stride stands alone.
        last = np.append(first[1:], len(best)) - 1
        after = np.minimum(np.arange(len(best)) + 1, np.repeat(last, np.diff(np.append(first, len(best)))))
        chunk = np.tanh(np.maximum(best, best[after]))
        count = np.diff(np.append(first, len(best)))[:, None]
        mean = np.add.reduceat(chunk, first, axis=0) / count
        top = np.maximum.reduceat(chunk, first, axis=0)
        return best, response, after, chunk, count, np.hstack([mean, top])

    def score(self, texts) -> np.ndarray:
        """Probability of good quality for each text; null counts as empty."""
        out = np.zeros(len(texts))
        for at, block in blocks(texts):
            features = self._forward(*_symbols(block))[-1]
            out[at : at + len(block)] = 1 / (1 + np.exp(-np.clip(features @ self.weights + self.bias, -30, 30)))
        return out


def fit_network(texts: list[str], labels: np.ndarray, *, epochs: int = 10, seed: int = 7) -> ByteNetwork:
    """Fit by Adam on the mean log loss. Only the position that won a pool passes its gradient on."""
    rng = np.random.default_rng(seed)
    net = ByteNetwork(
        rng.normal(0, 0.15, (WIDTH, 512, FILTERS)).astype(np.float32), rng.normal(0, 0.3, 2 * FILTERS), 0.0
    )
    labels = np.asarray(labels, float)
    if not len(texts) or labels.min() == labels.max():
        prior = (labels.sum() + 0.5) / (len(labels) + 1)
        return ByteNetwork(net.filters, np.zeros(2 * FILTERS), float(np.log(prior / (1 - prior))))
    moments = [np.zeros_like(net.filters), np.zeros_like(net.filters), np.zeros(2 * FILTERS + 1), np.zeros(2 * FILTERS + 1)]
    step = 0
    for epoch in range(epochs):
        order = rng.permutation(len(texts))
        for at in range(0, len(order), 32):
            batch = order[at : at + 32]
            symbols, first = _symbols([texts[i] for i in batch])
            best, response, after, chunk, count, features = net._forward(symbols, first)
            score = 1 / (1 + np.exp(-np.clip(features @ net.weights + net.bias, -30, 30)))
            error = (score - labels[batch]) / len(batch)
            text = np.repeat(np.arange(len(batch)), count[:, 0])
            pull = (error / count[:, 0])[text][:, None] * net.weights[:FILTERS]
            pull = pull + np.where(chunk == features[text, FILTERS:], error[text][:, None] * net.weights[FILTERS:], 0)
            pull *= 1 - chunk**2
            source = np.where(best >= best[after], np.arange(len(best))[:, None], after[:, None])
            column = np.broadcast_to(np.arange(FILTERS), source.shape)
            where = source * STRIDE + response.argmax(axis=1)[source, column]
            slope = np.zeros_like(net.filters)
            for k in range(WIDTH):
                np.add.at(slope[k], (symbols[np.minimum(where + k, len(symbols) - 1)], column), pull)
            top = np.append(features.T @ error + 1e-4 * net.weights, error.sum())
            step += 1
            rate = 0.02 * (1 - epoch / epochs)
            pairs = ((moments[0], moments[1], slope), (moments[2], moments[3], top))
            moves = []
            for mean, square, value in pairs:
                mean *= 0.9
                mean += 0.1 * value
                square *= 0.99
                square += 0.01 * value * value
                moves.append(rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-6))
            net.filters -= moves[0].astype(np.float32)
            net.weights -= moves[1][:-1]
            net.bias -= float(moves[1][-1])
    return net


def train_quality_network(
    documents: DataFrame, labels: DataFrame, *, per_class: int = 800, fold: tuple[int, int] | None = None
) -> ByteNetwork:
    """Fit on at most ``per_class`` labelled documents of each class (labels.quality)."""
    return fit_on_labelled(documents, labels, "quality", fit_network, per_class=per_class, fold=fold)


def quality_score(text: Column, network: ByteNetwork) -> Column:
    """Probability that a text is of good quality. Null and empty texts get the empty text's score."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(network.score(texts.tolist()))

    return score(text)

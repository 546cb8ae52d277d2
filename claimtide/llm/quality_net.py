"""Text quality by a small convolutional network on bytes, in numpy.

Learned filters slide over the whole text's UTF-8 bytes.  Each keeps its highest
response in every chunk; chunks overlap by half.  The mean and the maximum over
a text's chunks are combined into one probability.  Beside its byte, each
position has a second input: how often the word it lies in has just been repeated.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, StructField, StructType

from claimtide.llm.labelled import labelled_texts
from claimtide.llm.textwords import Words, small_batches, text_bytes

#: Labelled documents of either class that the network is fitted on, at most.
SAMPLE_PER_CLASS = 1200

FILTERS, WIDTH, EMBEDDING = 12, 5, 8

#: Bytes of half a chunk, and the bytes convolved at once.
HALF, SLICE = 128, 1 << 17

_REPEATS = 8


@dataclass
class QualityNet:
    bytes_in: np.ndarray = field(default_factory=lambda: np.random.default_rng(5).normal(0, 0.5, (256, EMBEDDING)))
    taps: np.ndarray = field(default_factory=lambda: np.random.default_rng(6).normal(0, 0.3, (WIDTH, EMBEDDING, FILTERS)))
    repeats: np.ndarray = field(default_factory=lambda: np.random.default_rng(7).normal(0, 0.5, FILTERS))
    bias: np.ndarray = field(default_factory=lambda: np.zeros(FILTERS))
    out: np.ndarray = field(default_factory=lambda: np.zeros(2 * FILTERS + 1))

    def parts(self) -> list[np.ndarray]:
        return [self.bytes_in, self.taps, self.repeats, self.bias, self.out]


def _inputs(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """What each position sees: the bytes from it on (one row per tap, 0 past the end of its text) and repetition
    (0 to 1, at each first byte of a word); and the starts of the texts."""
    buf, starts = text_bytes(texts)
    words = Words(texts)
    same = np.zeros(len(words.hash), bool)
    same[1:] = words.hash[1:] == words.hash[:-1]
    same[words.first[:-1][words.first[:-1] < len(same)]] = False
    at = np.arange(len(same))
    run = at - np.maximum.accumulate(np.where(same, 0, at))
    repeated = np.zeros(len(buf), np.float32)
    repeated[words.start] = np.minimum(run, _REPEATS) / _REPEATS
    seen = np.zeros((WIDTH, len(buf)), np.uint8)
    for t in range(WIDTH):
        seen[t, : max(len(buf) - t, 0)] = buf[t:]
        for back in range(1, t + 1):
            at_end = starts[1:] - back
            seen[t, at_end[at_end >= starts[:-1]]] = 0
    return seen, repeated, starts


def _halves(starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First byte of every half chunk, and the first half chunk of every text."""
    counts = -(-np.diff(starts) // HALF)
    first = np.concatenate([[0], np.cumsum(counts)])
    owner = np.repeat(np.arange(len(counts)), counts)
    return starts[owner] + (np.arange(first[-1]) - first[owner]) * HALF, first


def _responses(net: QualityNet, seen: np.ndarray, repeated: np.ndarray, halves: np.ndarray, where: bool) -> tuple[np.ndarray, np.ndarray | None]:
    """Highest response of each filter in each half chunk and, if asked for, its position."""
    tables = (net.bytes_in @ net.taps).astype(np.float32)
    repeats, bias = net.repeats.astype(np.float32), net.bias.astype(np.float32)
    size = seen.shape[1]
    top = np.empty((len(halves), FILTERS), np.float32)
    place = np.empty((len(halves), FILTERS), np.int64) if where else None
    at = 0
    while at < len(halves):
        to = max(at + 1, int(np.searchsorted(halves, halves[at] + SLICE, "right")) - 1)
        if halves[-1] - halves[at] < SLICE:
            to = len(halves)
        a, b = int(halves[at]), int(halves[to]) if to < len(halves) else size
        z = repeated[a:b, None] * repeats + bias
        for t in range(WIDTH):
            z += tables[t].take(seen[t, a:b], axis=0)
        top[at:to] = np.maximum.reduceat(z, halves[at:to] - a, axis=0)
        if where:
            for k in range(at, to):
                end = int(halves[k + 1]) if k + 1 < len(halves) else size
                place[k] = halves[k] + z[halves[k] - a : end - a].argmax(axis=0)
        at = to
    return top, place


def _pooled(top: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Mean and maximum over each text's chunks (a half and the next one), with what the gradient needs."""
    n, counts = len(first) - 1, np.diff(first)
    last = np.zeros(len(top), bool)
    last[first[1:][counts > 0] - 1] = True
    after = np.where(last, np.arange(len(top)), np.arange(len(top)) + 1)
    source = np.where(top[after] > top, after[:, None], np.arange(len(top))[:, None])
    chunk = np.maximum(np.take_along_axis(top, source, axis=0), 0)
    mean, most = np.zeros((n, FILTERS)), np.zeros((n, FILTERS))
    full = np.flatnonzero(counts)
    if len(full):
        mean[full] = np.add.reduceat(chunk, first[full], axis=0) / counts[full, None]
        most[full] = np.maximum.reduceat(chunk, first[full], axis=0)
    return mean, most, source, chunk


def probabilities(net: QualityNet, texts: pa.Array) -> np.ndarray:
    seen, repeated, starts = _inputs(texts)
    halves, first = _halves(starts)
    mean, most, _, _ = _pooled(_responses(net, seen, repeated, halves, False)[0], first) if len(halves) else (np.zeros((len(texts), FILTERS)),) * 4
    z = (np.hstack([mean, most, np.ones((len(texts), 1))]) * net.out).sum(axis=1)
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def train(texts: list[str], labels: list[int], steps: int = 250, batch: int = 48, rate: float = 0.02) -> QualityNet:
    """Fit by Adam on the logistic loss; both classes weigh the same.  Only a chunk's highest response gets a gradient."""
    net = QualityNet()
    y = np.array(labels, float)
    if not len(y) or y.min() == y.max():
        net.out[-1] = 2.0 if not len(y) or y[0] else -2.0
        return net
    weight = np.where(y == 1, 0.5 / y.mean(), 0.5 / (1 - y.mean()))
    rng, step = np.random.default_rng(11), 0
    epochs = max(4, -(-steps * batch // len(y)))
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in net.parts()]
    for epoch in range(epochs):
        order = rng.permutation(len(y))
        for at in range(0, len(y), batch):
            chosen = order[at : at + batch]
            seen, repeated, starts = _inputs(pa.array([texts[i] for i in chosen], pa.large_string()))
            halves, first = _halves(starts)
            if not len(halves):
                continue
            top, place = _responses(net, seen, repeated, halves, True)
            mean, most, source, chunk = _pooled(top, first)
            x = np.hstack([mean, most, np.ones((len(chosen), 1))])
            p = 1 / (1 + np.exp(-np.clip(x @ net.out, -30, 30)))
            error = (p - y[chosen]) * weight[chosen] / len(chosen)
            counts = np.diff(first)
            owner = np.repeat(np.arange(len(chosen)), counts)
            back = error[owner, None] * (net.out[:FILTERS] / counts[owner, None] + net.out[FILTERS:-1] * (chunk == most[owner]))
            back = np.where(chunk > 0, back, 0)
            spot = np.take_along_axis(place, source, axis=0)
            grads = [np.zeros_like(q) for q in net.parts()]
            grads[2][:], grads[3][:], grads[4][:] = (back * repeated[spot]).sum(0), back.sum(0), x.T @ error + 1e-4 * net.out
            for t in range(WIDTH):
                table = np.zeros((256, FILTERS))
                np.add.at(table, (seen[t, spot], np.arange(FILTERS)[None, :]), back)
                grads[0] += table @ net.taps[t].T
                grads[1][t] = net.bytes_in.T @ table
            step += 1
            for q, g, (m, v) in zip(net.parts(), grads, moments, strict=True):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                q -= rate * (1 - epoch / epochs) * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return net


def fit_quality(docs: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS) -> QualityNet:
    """Fit on ``labels`` (doc_id, quality) and the texts of ``docs``."""
    return train(*labelled_texts(docs, labels, "quality", per_class))


def score_quality(docs: DataFrame, net: QualityNet) -> DataFrame:
    """``docs`` (text and any other columns) with ``quality_score`` (replaced if present), the probability of label 1.

    Null and empty texts get the score of a text in which no filter responds.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(probabilities(net, batch.column("text")))], [*batch.schema.names, "quality_score"])

    docs = docs.drop("quality_score")
    return docs.mapInArrow(run, StructType([*docs.schema.fields, StructField("quality_score", DoubleType())]))

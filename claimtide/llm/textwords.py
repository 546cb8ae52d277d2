"""Hashed words of whole Arrow text columns, computed on the raw UTF-8 bytes with numpy.

A word is a run of bytes other than space and the controls 0x09-0x0D, with A-Z
lower-cased.  Word hashes are polynomial hashes taken from one running sum over
the bytes, then mixed, so the cost per byte does not depend on word length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BATCH_BYTES = 4 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))

_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(1, 257, dtype=np.uint64)
_LOWER[65:91] += np.uint64(32)

_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def mix(x: np.ndarray) -> np.ndarray:
    """Finalizer of splitmix64: spreads every input bit over the output."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers_up_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers[0]) < n:
        size = max(n, BATCH_BYTES + 1)
        for k, base in enumerate((_BASE, _BASE_INVERSE)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[k] = np.cumprod(steps, dtype=np.uint64)
    return _powers[0], _powers[1]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's bytes and, for each text, where it starts (one more at the end); nulls are empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.fill_null("").cast(pa.large_string())
    n = len(texts)
    offsets = np.frombuffer(texts.buffers()[1], np.int64, n + 1, texts.offset * 8)
    data = texts.buffers()[2]
    buf = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return buf[offsets[0] : offsets[-1]], offsets - offsets[0]


def small_batches(batches: Iterator[pa.RecordBatch], text: str = "text") -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds about ``BATCH_BYTES`` of text, or one longer text."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, starts = text_bytes(batch.column(text))
        at = 0
        while at < batch.num_rows:
            to = max(at + 1, int(np.searchsorted(starts, starts[at] + BATCH_BYTES, "right")) - 1)
            yield batch.slice(at, to - at)
            at = to


class Words:
    """Hashed words of a text column: ``hash``, byte ``start`` in the column and ``first`` word of each text."""

    def __init__(self, texts: pa.Array):
        buf, self.text_start = text_bytes(texts)
        n = len(buf)
        gap = np.ones(n + 1, bool)
        gap[:n] = _IS_SPACE[buf]
        is_word = ~gap[:n]
        begins = is_word.copy()
        begins[1:] &= gap[: n - 1]
        cuts = self.text_start[:-1]
        cuts = cuts[cuts < n]
        begins[cuts] = is_word[cuts]
        ends = is_word & gap[1:]
        inner = cuts[cuts > 0] - 1
        ends[inner] = is_word[inner]
        self.start = np.flatnonzero(begins)
        stop = np.flatnonzero(ends) + 1
        up, down = _powers_up_to(n + 1)
        total = np.zeros(n + 1, np.uint64)
        np.cumsum(_LOWER[buf] * up[:n], out=total[1:])
        self.hash = mix((total[stop] - total[self.start]) * down[self.start])
        self.first = np.searchsorted(self.start, self.text_start)

    def grams(self, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Hash of the ``k`` words from each word on, and whether these lie in one text."""
        n = len(self.hash)
        out = np.zeros(n, np.uint64)
        if n >= k:
            run = self.hash[: n - k + 1].copy()
            for t in range(1, k):
                run *= _BASE
                run += self.hash[t : n - k + 1 + t]
            out[: n - k + 1] = mix(run)
        last = np.repeat(self.first[1:], np.diff(self.first))
        return out, np.arange(n) + k <= last


def shingles(words: Words, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Every shingle of ``k`` words (not yet distinct) and the number of its text, in text order.

    A text of fewer than ``k`` words gives one shingle of all its words; one without words gives none.
    """
    grams, whole = words.grams(k)
    counts = np.diff(words.first)
    owner = np.repeat(np.arange(len(counts)), counts)
    for size in range(1, k):
        short = np.flatnonzero(counts == size)
        if len(short):
            at = words.first[short]
            grams[at] = words.grams(size)[0][at] ^ np.uint64(size)
            whole[at] = True
    return grams[whole], owner[whole]


def distinct_sets(values: np.ndarray, owner: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct values of each of ``n`` texts, laid end to end, and where each text's begin."""
    bounds = np.searchsorted(owner, np.arange(n + 1))
    parts = [np.unique(values[a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
    starts = np.concatenate([[0], np.cumsum([len(p) for p in parts])]).astype(np.int64)
    return (np.concatenate(parts) if parts else values[:0]), starts

"""Fingerprints of texts from content-defined chunks.

A gear hash over the last 32 bytes sets the boundaries, with a strict condition
before the normal chunk size and a loose one after it, so that sizes stay close to it
and an edit changes only the chunks around it.  A fingerprint lists the distinct
chunks' digests and lengths; the share of the shorter text's chunks, by
length, that the other one has too measures containment.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

#: Chunk sizes in bytes.
SMALLEST, NORMAL, LARGEST = 16, 64, 256

_GEAR = np.random.default_rng(2024).integers(0, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_STRICT, _LOOSE = np.uint64(64 - 8), np.uint64(64 - 4)


def chunk_ends(data: bytes) -> list[int]:
    """Where the chunks of ``data`` end."""
    h = _GEAR[np.frombuffer(data, np.uint8)]
    for shift in (1, 2, 4, 8, 16):
        h[shift:] = h[shift:] + (h[:-shift] << np.uint64(shift))
    loose = np.flatnonzero((h >> _LOOSE) == 0) + 1
    strict = loose[(h[loose - 1] >> _STRICT) == 0].tolist()
    loose = loose.tolist()
    ends, at, n = [], 0, len(data)
    while at < n:
        k = bisect_left(strict, at + SMALLEST)
        end = strict[k] if k < len(strict) else n
        if end > at + NORMAL:
            k = bisect_left(loose, at + NORMAL)
            end = min(loose[k] if k < len(loose) else n, at + LARGEST, n)
        ends.append(end)
        at = end
    return ends


def chunk_set(text: str | None) -> dict[str, int]:
    """Digest and length of each distinct chunk."""
    data = (text or "").encode()
    at, found = 0, {}
    for end in chunk_ends(data):
        found[xxhash.xxh3_64_hexdigest(data[at:end])[:10]] = end - at
        at = end
    return found


def fingerprint(chunks: dict[str, int]) -> str:
    """Ten hex digits of digest and three of length for each chunk, in order of the digests."""
    return "".join(f"{digest}{length:03x}" for digest, length in sorted(chunks.items()))


def containment(a: dict[str, int], b: dict[str, int]) -> float:
    """How much of the text with the shorter chunks in total is in the other, from 0 to 1; two empty texts are alike."""
    if not a or not b:
        return float(not a and not b)
    return sum(length for digest, length in a.items() if digest in b) / min(sum(a.values()), sum(b.values()))


def compare_texts(texts: DataFrame, text: str, others: Mapping[str, str]) -> DataFrame:
    """Replace the columns ``text`` and ``others`` (name of a likeness column -> text column) by fingerprints.

    Every other column stays, and each likeness column holds the containment
    between ``text`` and that other text.  Null texts count as empty; an empty text has an empty fingerprint.
    """
    columns = [text, *others.values()]
    kept = [f for f in texts.schema.fields if f.name not in columns and f.name not in others]
    schema = StructType([*kept, *(StructField(c, StringType()) for c in columns), *(StructField(c, DoubleType()) for c in others)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last: dict[str, dict[str, int]] = {}  # texts often recur in the next row
        for batch in batches:
            prints: list[list] = [[] for _ in range(len(columns) + len(others))]
            for row in zip(*(batch.column(c) for c in columns), strict=True):
                row = [x.as_py() or "" for x in row]
                last = {t: last[t] if t in last else chunk_set(t) for t in row}
                sets = [last[t] for t in row]
                for out, value in zip(prints, [*map(fingerprint, sets), *(containment(sets[0], s) for s in sets[1:])], strict=True):
                    out.append(value)
            yield pa.RecordBatch.from_arrays([*(batch.column(f.name) for f in kept), *(pa.array(x, pa.string() if i < len(columns) else pa.float64()) for i, x in enumerate(prints))], schema.names)

    return texts.select(*(f.name for f in kept), *columns).mapInArrow(run, schema)

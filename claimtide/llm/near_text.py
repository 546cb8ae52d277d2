"""Near-duplicate documents by SuperMinHash signatures, banding, verification and grouping.

A document is the set of its distinct word shingles.  SuperMinHash gives every
element a random permutation of the signature's slots and a rank in each; a slot
keeps its lowest rank.  Ranks of one element are correlated, which lowers the
variance of the estimate, and a text is finished as soon as all its slots are
filled, after a few ranks for all but short texts.

1. Documents with equal sets collapse to the one with the smallest id.
2. The signature's bands put similar documents into common buckets; each bucket
   ties its members to its smallest id, and the ties' components are the groups
   within which similar documents can lie.
3. The sets of a group meet in blocks of bounded size, where every pair is
   compared exactly and union-find keeps one link for each newly joined document.
4. Links give the components.

With 32 bands of 5 a pair at similarity 0.8 shares a bucket with probability
1 - 3e-6.  The comparisons in one group of copies grow with the square of its
number of blocks; no pair of a group is left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimtide.llm.components import connected_components
from claimtide.llm.textwords import Words, distinct_sets, mix, shingles, small_batches
from claimtide.sources.tables import materialize

BANDS, ROWS = 32, 5

#: Elements (set members) of one block; a group of more than SPREAD_ELEMENTS is dealt to up to 16 blocks earlier.
BLOCK_ELEMENTS, SPREAD_ELEMENTS = 1 << 20, 1 << 15
#: Documents of one block; the table of what each two of two blocks share grows with the square.
BLOCK_DOCUMENTS = 1500

_EMPTY = np.uint64(2**64 - 1)


def superminhash(values: np.ndarray, owner: np.ndarray, n: int, slots: int) -> np.ndarray:
    """Signatures (n x slots) of ``n`` sets; ``owner`` names each value's set and repeats don't matter."""
    out = np.full(n * slots, _EMPTY)
    swaps: list[np.ndarray] = []
    for rank in range(slots):
        if not len(values):
            break
        draw = mix(values ^ np.uint64((rank + 1) * 0x9E3779B97F4A7C15 % 2**64))
        at = rank + ((draw >> np.uint64(32)) % np.uint64(slots - rank)).astype(np.int32)
        swaps.append(at)
        slot = at
        for step in range(rank - 1, -1, -1):
            slot = np.where(slot == swaps[step], np.int32(step), slot)
        np.minimum.at(out, owner * slots + slot, np.uint64(rank << 48) | (draw & np.uint64(2**48 - 1)))
        going = (out.reshape(n, slots) == _EMPTY).any(axis=1)[owner]
        if going.sum() < 0.7 * len(values):
            values, owner, swaps = values[going], owner[going], [s[going] for s in swaps]
    return out.reshape(n, slots)


def _signatures(shingle_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            n = batch.num_rows
            values, starts = distinct_sets(*shingles(Words(batch.column("text")), shingle_words), n)
            sizes = np.diff(starts)
            owner = np.repeat(np.arange(n), sizes)
            rows = superminhash(values, owner, n, BANDS * ROWS).reshape(n, BANDS, ROWS)
            keys = np.full((n, BANDS), 0, np.uint64) + np.arange(BANDS, dtype=np.uint64)
            for r in range(ROWS):
                keys = mix(keys * np.uint64(3) + rows[:, :, r])
            total = lambda x: np.diff(np.concatenate([np.zeros(1, np.uint64), np.cumsum(x, dtype=np.uint64)])[starts])
            offsets = pa.array(np.arange(n + 1, dtype=np.int32) * BANDS)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(sizes.astype(np.int64)),
                    pa.array(total(values).view(np.int64)),
                    pa.array(total(mix(values ^ np.uint64(77))).view(np.int64)),
                    pa.ListArray.from_arrays(offsets, pa.array(keys.reshape(-1).view(np.int64))),
                ],
                ["doc_id", "n_shingles", "sum1", "sum2", "bands"],
            )

    return run


def _sets(shingle_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            values, starts = distinct_sets(*shingles(Words(batch.column("text")), shingle_words), batch.num_rows)
            raw = pa.py_buffer(values.tobytes())
            sets = pa.LargeBinaryArray.from_buffers(pa.large_binary(), batch.num_rows, [None, pa.py_buffer(starts * 8), raw])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("cluster"), batch.column("blocks"), sets.cast(pa.binary())], ["doc_id", "cluster", "blocks", "members"])

    return run


def linked_pairs(ids: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """A spanning forest of the pairs with 100 * shared >= percent * united members."""
    sizes = np.array([len(s) for s in sets])
    every, column = np.unique(np.concatenate(sets), return_inverse=True)
    row = np.repeat(np.arange(len(sets)), sizes)
    shared = np.bincount(column, minlength=len(every)) > 1
    keep = shared[column]
    row, column = row[keep], (np.cumsum(shared) - 1)[column[keep]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    common = np.zeros((len(sets), len(sets)), np.float64)
    width = max(256, (1 << 23) // len(sets))
    for at in range(0, int(shared.sum()), width):
        a, b = np.searchsorted(column, [at, at + width])
        has = np.zeros((len(sets), width), np.float32)
        has[row[a:b], column[a:b] - at] = 1
        common += has @ has.T
    linked = 100 * common >= percent * (sizes[:, None] + sizes[None, :] - common)
    out, left = [], np.ones(len(sets), bool)
    for root in range(len(sets)):
        if left[root]:
            left[root], todo = False, [root]
            while todo:
                near = np.flatnonzero(linked[todo.pop()] & left)
                left[near] = False
                todo += near.tolist()
                out += [(int(ids[root]), int(ids[x])) for x in near]
    return out


def _block_links(percent: int):
    def run(block: pa.Table) -> pa.Table:
        found = linked_pairs(block.column("doc_id").to_numpy(), [np.frombuffer(x.as_buffer(), np.uint64) for x in block.column("members")], percent)
        return pa.table({"a": pa.array([a for a, _ in found], pa.int64()), "b": pa.array([b for _, b in found], pa.int64())})

    return run


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Group the documents of ``docs`` (doc_id, text; other columns are ignored).

    Returns one row per row of ``docs``: ``doc_id``, ``n_shingles``, ``component_id``
    (smallest doc_id reachable over links of at least ``percent`` per cent
    similarity) and ``kept`` (the document is the one that stands for its group).

    Texts of fewer than ``shingle_words`` words are one shingle.  Null, empty and
    blank texts have no shingles and stay alone, equal ones too.  Rows repeated
    with one doc_id get equal results; rows without a doc_id come back alone.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    signed = materialize(docs.mapInArrow(_signatures(shingle_words), "doc_id long, n_shingles long, sum1 long, sum2 long, bands array<long>"), "near-signatures")
    same = ["n_shingles", "sum1", "sum2"]
    full = signed.where("n_shingles > 0 and doc_id is not null")
    copies = materialize(full.groupBy(*same).agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("last")).where("a <> last").drop("last"), "near-copies")
    copy_links = full.select("doc_id", *same).join(copies, same).where("doc_id <> a").select("a", F.col("doc_id").alias("b"))
    copy_links = materialize(copy_links.distinct(), "near-copy-links")
    unlike = full.join(copy_links.select(F.col("b").alias("doc_id")), "doc_id", "left_anti")

    banded = unlike.select("doc_id", "n_shingles", F.explode("bands").alias("band"))
    buckets = materialize(banded.groupBy("band").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("last")).where("a <> last").drop("last"), "near-buckets")
    ties = banded.join(buckets, "band").where("doc_id <> a").select("a", F.col("doc_id").alias("b"))
    clusters = connected_components(ties).select(F.col("id").alias("doc_id"), F.col("component_id").alias("cluster"))

    sized = materialize(clusters.join(full.select("doc_id", "n_shingles").distinct(), "doc_id"), "near-clusters")
    total = F.sum("n_shingles")
    blocks = F.greatest(F.ceil(total / BLOCK_ELEMENTS), F.ceil(F.count(F.lit(1)) / BLOCK_DOCUMENTS), F.least(F.lit(16), F.ceil(total / SPREAD_ELEMENTS))).cast("int")
    blocks = materialize(sized.groupBy("cluster").agg(blocks.alias("blocks")), "near-blocks")
    members = sized.select("doc_id", "cluster").join(blocks, "cluster").join(docs, "doc_id")
    members = members.mapInArrow(_sets(shingle_words), "doc_id long, cluster long, blocks int, members binary")
    own = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    others = F.when(F.col("blocks") == 1, F.array(F.lit(0))).otherwise(F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda x: x != F.col("own")))
    dealt = members.withColumn("own", own).withColumn("other", F.explode(others))
    dealt = dealt.select("doc_id", "members", "cluster", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
    links = dealt.groupBy("cluster", "low", "high").applyInArrow(_block_links(percent), "a long, b long")

    named = connected_components(links.unionByName(copy_links)).withColumnRenamed("id", "doc_id")
    named = signed.select("doc_id", "n_shingles").join(named, "doc_id", "left")
    return named.select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))

"""Packing tokenized documents into sequences of bounded length, by bin completion.

Documents are tokenized in tasks; longer ones are cut into full pieces behind a
first piece that takes the rest.  What a packing needs to know of the pieces is
how many there are of each length, a table of as many rows as a sequence has
tokens.  On it the search runs: the longest piece left is completed by
the filling that wastes least, found by branch and bound with the best-fit
filling as incumbent, and the filling is repeated as long as its pieces last, so
there are no more fillings than lengths.  Pieces then take their
places by their rank among those of equal length, in parallel.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimtide.sources.tables import materialize

#: How the byte-level vocabularies split text before merging, and their one special token.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"

#: Pieces ranked in one group.
RANKED_TOGETHER = 20_000


def load_encoding(ranks: str) -> tiktoken.Encoding:
    """The encoding of a file of base64 tokens and ranks; the end-of-text token takes the next free id."""
    with open(ranks, "rb") as lines:
        table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("corpus", pat_str=SPLIT, mergeable_ranks=table, special_tokens={END_OF_TEXT: len(table)})


def tokenized_pieces(docs: DataFrame, ranks: str, capacity: int) -> DataFrame:
    """Pieces of the documents' tokens (each document's end with id 0): doc_id, piece, start, length, ids_crc32."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(ranks)
        for batch in batches:
            rows: list[tuple[int | None, int, int, int, int]] = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
                ids = encoding.encode(text.as_py() or "", allowed_special="all")
                ids = np.array([*ids, 0], "<u4")
                start = 0
                for piece, end in enumerate(range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)):
                    rows.append((doc_id, piece, start, end - start, zlib.crc32(ids[start:end].tobytes())))
                    start = end
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r, strict=True)) for r in rows], schema=schema)

    schema = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64())])
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, "doc_id long, piece int, start long, length long, ids_crc32 long")


def reachable_sums(free: int, lengths: list[int], counts: dict[int, int]) -> list[int]:
    """For each place in ``lengths``, the sums up to ``free`` that pieces from there on can fill, as bits of a number."""
    sums, whole = [1], (1 << (free + 1)) - 1
    for length in reversed(lengths):
        reached, left, step = sums[-1], min(counts[length], free // length), 1
        while left:
            step = min(step, left)
            reached |= (reached << (step * length)) & whole
            left -= step
            step *= 2
        sums.append(reached)
    return sums[::-1]


def complete_bin(free: int, lengths: list[int], counts: dict[int, int]) -> list[int]:
    """The filling of ``free`` tokens that wastes least, from descending ``lengths`` with their ``counts``.

    Longer pieces are tried first, so the first filling is the best-fit one.  A
    branch ends where the least waste that the remaining pieces allow does not
    beat the incumbent; a dominated filling, with room for one more piece, never does.
    """
    lengths = [x for x in lengths if x <= free]
    sums = reachable_sums(free, lengths, counts)
    waste = lambda left, at: left + 1 - (sums[at] & ((1 << (left + 1)) - 1)).bit_length()
    best, least = [], free + 1
    stack = [(free, 0, ())]
    while stack:
        left, at, chosen = stack.pop()
        if waste(left, at) >= least:
            continue
        while at < len(lengths) and lengths[at] > left:
            at += 1
        if at == len(lengths):
            best, least = [x for x, n in chosen for _ in range(n)], left
            continue
        length = lengths[at]
        for n in range(min(counts[length], left // length) + 1):
            rest = left - n * length
            if waste(rest, at + 1) < least:
                stack.append((rest, at + 1, (*chosen, (length, n)) if n else chosen))
    return best


def plan_fillings(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Fill sequences from ``counts`` pieces of each length, longest first.

    Returns places (length, first rank, number of ranks, first sequence, offset):
    the pieces of that length from that rank on go to consecutive sequences.
    """
    counts = dict(counts)
    taken = dict.fromkeys(counts, 0)
    lengths = sorted(counts, reverse=True)
    places, sequence = [], 0
    while lengths:
        longest = lengths[0]
        counts[longest] -= 1
        filling = [longest, *complete_bin(capacity - longest, [x for x in lengths if counts[x]], counts)]
        counts[longest] += 1
        times = min(counts[x] // filling.count(x) for x in filling)
        offset = 0
        for x in filling:
            places.append((x, taken[x], times, sequence, offset))
            taken[x] += times
            counts[x] -= times
            offset += x
        sequence += times
        lengths = [x for x in lengths if counts[x]]
    return places


def pack_documents(docs: DataFrame, ranks: str | None = None, capacity: int = 2048) -> DataFrame:
    """Pack ``docs`` (doc_id, text; other columns are ignored) into sequences of at most ``capacity`` tokens.

    ``ranks`` is the vocabulary's rank file, by default ``byte_bpe_50k.tiktoken``
    in the folder that TOKENIZER_DIR names.  One row per piece: ``doc_id``,
    ``piece``, ``start`` (tokens of the document before it), ``length``,
    ``ids_crc32``, ``sequence_id`` and ``offset``.  Null and empty texts are one
    piece of one token.  Repeated rows and rows without a doc_id are packed each.
    """
    ranks = ranks or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    pieces = materialize(tokenized_pieces(docs, ranks, capacity), "pack-pieces")
    counts = {r.length: r["count"] for r in pieces.groupBy("length").count().collect()}
    places = plan_fillings(counts, capacity)
    table = np.array(sorted(places), np.int64).reshape(-1, 5)

    groups = max(16, sum(counts.values()) // RANKED_TOGETHER)
    dealt = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(groups)))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    first = dealt.groupBy("length", "part").count().select("length", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("earlier"))
    first = materialize(first, "pack-ranks")
    within = F.row_number().over(Window.partitionBy("length", "part").orderBy("doc_id", "piece", "ids_crc32")) - 1
    ranked = dealt.withColumn("within", within).join(first, ["length", "part"]).withColumn("rank", F.col("earlier") + F.col("within"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        span = 1 << 40
        keys = table[:, 0] * span + table[:, 1]
        for batch in batches:
            rank = batch.column("rank").to_numpy()
            at = np.searchsorted(keys, batch.column("length").to_numpy() * span + rank, "right") - 1
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(table[at, 3] + rank - table[at, 1]), pa.array(table[at, 4])], [*batch.schema.names[:-1], "sequence_id", "offset"])

    kept = ["doc_id", "piece", "start", "length", "ids_crc32"]
    return ranked.select(*kept, F.col("rank").cast("long").alias("rank")).mapInArrow(place, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")

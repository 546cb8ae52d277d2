"""Removes text that earlier documents hold too, by matching documents against suffix automata.

1. Every window of ``min_words`` words has a seed, the smallest hash of ``SEED`` words in it.  A
   document is cut into pieces, runs of windows with one seed.  Copies of a window have the same
   seed, so a shard of the reference, all pieces with one seed, holds everything that can match.
2. Equal pieces of several documents are one row of the shard, named by the smallest doc_id.
3. In each shard the pieces are streamed in order of doc_id through the suffix automaton of the
   pieces before them.  Where the longest match reaches ``min_words``, the matched span is a repeat.
4. A seed within a line that very many documents hold would gather all their surroundings in one
   shard.  Such crowded shards are dealt out further: each window goes by the hash of all its words.

Only pieces of shards with several documents are ever shuffled as words.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimtide.llm.textwords import Words, mix, small_batches, text_bytes
from claimtide.sources.tables import materialize

#: Words of a seed.
SEED = 25
#: Windows of a piece, at most; text that repeats itself would else make pieces of any length.
PIECE_WINDOWS = 128
#: Different pieces of a shard; larger shards are dealt out by whole windows.
SHARD_PIECES = 500

_STEP = np.uint64(0x9E3779B97F4A7C15)
_WORD = re.compile(rb"[^\x20\x09-\x0D]+")


class SuffixAutomaton:
    """All runs of words that occur in the sequences added so far."""

    def __init__(self) -> None:
        self.next: list[dict[int, int]] = [{}]
        self.link = [-1]
        self.size = [0]

    def _state(self, follow: dict[int, int], link: int, size: int) -> int:
        self.next.append(follow)
        self.link.append(link)
        self.size.append(size)
        return len(self.size) - 1

    def _split(self, before: int, word: int, old: int) -> int:
        """Part the runs of state ``old`` that end ``before`` plus ``word`` from its longer ones."""
        short = self._state(dict(self.next[old]), self.link[old], self.size[before] + 1)
        self.link[old] = short
        while before >= 0 and self.next[before].get(word) == old:
            self.next[before][word] = short
            before = self.link[before]
        return short

    def add(self, words: list[int]) -> None:
        last = 0
        for word in words:
            known = self.next[last].get(word)
            if known is not None:  # an earlier sequence has this run
                last = known if self.size[known] == self.size[last] + 1 else self._split(last, word, known)
                continue
            new = self._state({}, 0, self.size[last] + 1)
            at = last
            while at >= 0 and word not in self.next[at]:
                self.next[at][word] = new
                at = self.link[at]
            if at >= 0:
                known = self.next[at][word]
                self.link[new] = known if self.size[known] == self.size[at] + 1 else self._split(at, word, known)
            last = new

    def spans(self, words: list[int], least: int) -> list[tuple[int, int]]:
        """Parts of ``words`` covered by runs of at least ``least`` words that the automaton holds, joined where they touch."""
        spans: list[tuple[int, int]] = []
        state = length = 0
        for at, word in enumerate(words):
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.size[state]
            if word in self.next[state]:
                state, length = self.next[state][word], length + 1
            if length >= least:
                start = at + 1 - length
                if spans and start <= spans[-1][1]:
                    start = min(start, spans.pop()[0])
                spans.append((start, at + 1))
        return spans


def exact_words(texts: pa.Array) -> Words:
    """The words of a text column, with hashes that tell capital letters from small ones."""
    words = Words(texts)
    buf, _ = text_bytes(texts)
    capital = np.flatnonzero((buf >= 65) & (buf <= 90))
    word = np.searchsorted(words.start, capital, "right") - 1
    places = np.zeros(len(words.hash), np.uint64)
    np.add.at(places, word, mix((capital - words.start[word] + 1).astype(np.uint64)))
    words.hash = mix(words.hash + places)
    return words


def _pieces(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            words = exact_words(batch.column("text"))
            grams, _ = words.grams(SEED)
            at = np.arange(len(grams))
            owner = np.repeat(np.arange(batch.num_rows), np.diff(words.first))
            inside = at + size <= words.first[owner + 1]
            at, owner = at[inside], owner[inside]
            if not len(at):
                continue
            low, span = grams, 1
            while span < size - SEED + 1:
                step = min(span, size - SEED + 1 - span)
                low = np.minimum(low[:-step], low[step:])
                span += step
            seed = low[at]
            begins = np.ones(len(at), bool)
            begins[1:] = (seed[1:] != seed[:-1]) | (owner[1:] != owner[:-1])
            start = np.flatnonzero(begins)
            place = np.arange(len(at)) - np.repeat(start, np.diff(np.append(start, len(at))))
            place %= PIECE_WINDOWS
            start = np.flatnonzero(place == 0)
            whole = np.zeros(len(at), np.uint64)
            for offset in (*range(0, size - SEED, SEED), size - SEED):
                whole = mix(whole + grams[at + offset])
            piece = mix(np.add.reduceat(mix(whole + place.astype(np.uint64) * _STEP), start))
            who = pa.array(owner[start])
            first = (at - words.first[owner])[start].astype(np.int32)
            windows = np.diff(np.append(start, len(at))).astype(np.int32)
            ids = [batch.column(c).take(who) for c in ("doc_id", "text_id")]
            yield pa.RecordBatch.from_arrays(
                [pa.array(seed[start].view(np.int64)), pa.array(piece.view(np.int64)), *ids, pa.array(first), pa.array(windows)],
                ["seed", "piece", "doc_id", "text_id", "first", "windows"],
            )

    return run


def _piece_words(size: int):
    """The hashed words of the pieces listed with each text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            words = exact_words(batch.column("text"))
            listed = batch.column("pieces")
            row = np.repeat(np.arange(batch.num_rows), listed.value_lengths().to_numpy())
            pieces = listed.flatten()
            first = words.first[row] + pieces.field("first").to_numpy()
            last = first + pieces.field("windows").to_numpy() + size - 1
            codes = [words.hash[a:b].tobytes() for a, b in zip(first, last, strict=True)]
            columns = [pieces.field("seed"), pieces.field("piece"), batch.column("doc_id").take(pa.array(row)), pieces.field("crowded"), pa.array(codes, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["seed", "piece", "owner", "crowded", "words"])

    return run


def _repeats(size: int):
    """Stream the pieces of each shard, sorted by owner, through the automaton of those of smaller owners."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = owner = None
        for batch in batches:
            found = []
            for seed, piece, doc_id, codes in zip(*(batch.column(c).to_pylist() for c in ("seed", "piece", "owner", "words")), strict=True):
                if seed != shard:
                    shard, owner, automaton, waiting = seed, doc_id, SuffixAutomaton(), []
                if doc_id != owner:
                    for words in waiting:
                        automaton.add(words)
                    owner, waiting = doc_id, []
                words = np.frombuffer(codes, np.int64).tolist()
                found += [(piece, a, b) for a, b in automaton.spans(words, size)]
                waiting.append(words)
            yield _spans(found)

    return run


def _spans(found: list[tuple[int, int, int]]) -> pa.RecordBatch:
    columns = np.array(found, np.int64).reshape(-1, 3).T
    return pa.RecordBatch.from_arrays([pa.array(columns[0]), *(pa.array(c.astype(np.int32)) for c in columns[1:])], ["piece", "from", "to"])


def _windows(size: int):
    """Each window of the pieces, by the hash of all its words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece, owner, codes in zip(*(batch.column(c).to_pylist() for c in ("piece", "owner", "words")), strict=True):
                words = np.frombuffer(codes, np.uint64)
                n = len(words) - size + 1
                whole = np.zeros(n, np.uint64)
                for k in range(size):
                    whole = mix(whole + words[k : k + n])
                same = [pa.array(np.full(n, v, np.int64)) for v in (piece, owner)]
                yield pa.RecordBatch.from_arrays([pa.array(whole.view(np.int64)), *same, pa.array(np.arange(n, dtype=np.int32))], ["window", "piece", "owner", "from"])

    return run


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches):
        texts, counts, removed = [], [], []
        for text, spans in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist(), strict=True):
            words = _WORD.findall((text or "").encode())
            keep = np.ones(len(words), bool)
            for span in spans or ():
                keep[span["from"] : span["to"]] = False
            counts.append(len(words))
            removed.append(len(words) - int(keep.sum()))
            left = words if not removed[-1] else [words[k] for k in np.flatnonzero(keep)]
            texts.append(b" ".join(left).decode())
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(texts, pa.string())], ["doc_id", "n_words", "n_removed", "text"])


def without_earlier_text(docs: DataFrame, min_words: int = 50, shard_pieces: int = SHARD_PIECES) -> DataFrame:
    """Remove from each text of ``docs`` (doc_id, text; others are ignored) the words that earlier documents hold too.

    A word goes if it lies in ``min_words`` consecutive words (``SEED`` at least) that a document with a smaller doc_id
    holds as well, to the letter.  What earlier documents lose themselves does not matter.  One row per row of ``docs``:
    ``doc_id``, ``n_words``, ``n_removed`` and ``text``, the words left, joined by one space.  Null and empty texts
    have no words.  Rows with the same doc_id don't cut each other; those without one stay whole.
    """
    if min_words < SEED:
        raise ValueError(f"min_words must be at least {SEED}")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("text").alias("text_id"))
    cut_up = docs.where("doc_id is not null").mapInArrow(_pieces(min_words), "seed long, piece long, doc_id long, text_id long, first int, windows int")
    pieces = materialize(cut_up, "reference-pieces")

    earliest = F.min(F.struct("doc_id", "text_id", "first", "windows")).alias("held")
    distinct = pieces.groupBy("seed", "piece").agg(earliest, F.max("doc_id").alias("latest"))
    distinct = materialize(distinct.select("seed", "piece", F.col("held.doc_id").alias("owner"), "held.text_id", "held.first", "held.windows", "latest"), "reference-distinct")
    shards = distinct.groupBy("seed").agg(F.min("owner").alias("low"), F.max("owner").alias("high"), F.count(F.lit(1)).alias("n"))
    # Written first, as a join that reads both sides from plain shuffles can split a crowded shard or a common window.
    shards = materialize(shards.where("low < high").select("seed", (F.col("n") > shard_pieces).alias("crowded")), "reference-shards")

    listed = F.collect_list(F.struct("seed", "piece", "first", "windows", "crowded")).alias("pieces")
    wanted = distinct.join(shards, "seed").groupBy(F.col("owner").alias("doc_id"), "text_id").agg(listed)
    worded = docs.join(wanted, ["doc_id", "text_id"]).mapInArrow(_piece_words(min_words), "seed long, piece long, owner long, crowded boolean, words binary")
    worded = materialize(worded, "reference-words")

    order = ["seed", "owner", "piece"]
    streamed = worded.where("not crowded").select(*order, "words").repartition("seed").sortWithinPartitions(*order)
    repeats = streamed.mapInArrow(_repeats(min_words), "piece long, from int, to int")
    windows = materialize(worded.where("crowded").mapInArrow(_windows(min_words), "window long, piece long, owner long, from int"), "reference-windows")
    lows = windows.groupBy("window").agg(F.min("owner").alias("low"), F.max("owner").alias("high")).where("low < high").select("window", "low")
    more = windows.join(materialize(lows, "reference-lows"), "window").where("low < owner").select("piece", "from", (F.col("from") + F.lit(min_words)).alias("to"))
    repeats = repeats.union(more).groupBy("piece").agg(F.collect_list(F.struct("from", "to")).alias("parts"))

    found = distinct.join(repeats, "piece", "left").where("latest > owner or parts is not null").select("piece", "owner", "parts")
    found = materialize(found, "reference-repeats")
    begin = F.col("first")
    all_of_it = F.array(F.struct(begin.alias("from"), (begin + F.col("windows") + F.lit(min_words - 1)).alias("to")))
    part_of_it = F.transform("parts", lambda s: F.struct((begin + s["from"]).alias("from"), (begin + s["to"]).alias("to")))
    spans = F.when(F.col("doc_id") > F.col("owner"), all_of_it).otherwise(part_of_it)
    cuts = pieces.join(found, "piece").select("doc_id", "text_id", F.inline(spans)).groupBy("doc_id", "text_id").agg(F.collect_list(F.struct("from", "to")).alias("spans"))
    cuts = materialize(cuts, "reference-cuts")
    return docs.join(cuts, ["doc_id", "text_id"], "left").select("doc_id", "text", "spans").mapInArrow(_cut, "doc_id long, n_words long, n_removed long, text string")

"""Passages that repeat across documents, by sparse suffix arrays of words.

1. Every window of ``min_words`` words has a seed, the ``SEED`` words in it with the smallest hash.
   Only suffixes of texts that begin with a seed are retained, each with the words before it that
   its windows reach.  Copies of a window have the same seed at the same place.
2. Suffixes whose seed occurs in one document only go.  Those that are equal as far as their windows
   reach become one, with the two smallest doc_ids that hold it, so a common passage stays small.
3. The others are sorted over the cluster, one seed in one task.  The common lengths of neighbours
   tell which suffixes agree to the right, and the words before them how far they agree to the left.
   Suffixes that agree are taken together, so no copy hides behind a nearer neighbour.
4. A seed that stands in very many surroundings, as a common line does, would make one task large.
   Its windows are dealt out by the hash of all their words instead.
5. Overlapping windows are joined into passages.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from claimtide.llm.textwords import Words, mix, small_batches, text_bytes
from claimtide.sources.tables import materialize

#: Words of a seed.
SEED = 10
#: Different suffixes compared in one group; those of larger groups are dealt out by whole windows.
GROUP_SUFFIXES = 2000

#: Stands for no second holder.
_NONE = np.iinfo(np.int64).max


def _suffixes(size: int):
    """The retained suffixes of each text: place of the seed, number of words before it, and of windows, that it stands for."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            words = Words(batch.column("text"))
            grams, _ = words.grams(SEED)
            at = np.arange(len(grams))
            owner = np.repeat(np.arange(batch.num_rows), np.diff(words.first))
            inside = at + size <= words.first[owner + 1]
            place, span = at, 1
            at, owner = at[inside], owner[inside]
            if not len(at):
                continue
            while span < size - SEED + 1:
                step = min(span, size - SEED + 1 - span)
                left, right = place[:-step], place[step:]
                place = np.where(grams[left] <= grams[right], left, right)
                span += step
            place = place[at]
            whole = np.zeros(len(at), np.uint64)
            for offset in (*range(0, size - SEED, SEED), size - SEED):
                whole = mix(whole + grams[at + offset])
            begins = np.ones(len(at), bool)
            begins[1:] = (place[1:] != place[:-1]) | (owner[1:] != owner[:-1])
            start = np.flatnonzero(begins)
            end = np.append(start[1:], len(at)) - 1
            before, windows = place[start] - at[start], end - start + 1
            suffix = mix(mix(whole[start] + (before * size + windows).astype(np.uint64)) + whole[end])
            who = pa.array(owner[start])
            numbers = [pa.array(x.astype(np.int32)) for x in (place[start] - words.first[owner[start]], before, windows)]
            ids = [batch.column(c).take(who) for c in ("doc_id", "text_id")]
            yield pa.RecordBatch.from_arrays(
                [pa.array(grams[place[start]].view(np.int64)), pa.array(suffix.view(np.int64)), *ids, *numbers],
                ["seed", "suffix", "doc_id", "text_id", "place", "before", "windows"],
            )

    return run


def _suffix_words(size: int):
    """The hashed words of the suffixes listed with each text, and those before them, the nearest first."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            words = Words(batch.column("text"))
            listed = batch.column("suffixes")
            row = np.repeat(np.arange(batch.num_rows), listed.value_lengths().to_numpy())
            suffixes = listed.flatten()
            before = suffixes.field("before").to_numpy()
            place = words.first[row] + suffixes.field("place").to_numpy()
            end = place - before + suffixes.field("windows").to_numpy() + size - 1
            after = pa.array([words.hash[a:b].tobytes() for a, b in zip(place, end, strict=True)], pa.binary())
            ahead = pa.array([words.hash[a:b][::-1].tobytes() for a, b in zip(place - before, place, strict=True)], pa.binary())
            same = ["seed", "suffix", "low", "second", "crowded"]
            yield pa.RecordBatch.from_arrays([*map(suffixes.field, same), after, ahead], [*same, "after", "ahead"])

    return run


def _matrix(column: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Words of each row side by side, and which of the places hold one."""
    rows = column.to_pylist()
    filled = np.arange(width) < np.array([len(r) // 8 for r in rows])[:, None]
    out = np.zeros(filled.shape, np.uint64)
    out[filled] = np.frombuffer(b"".join(rows), np.uint64)
    return out, filled


def _common(rows: pa.Table, size: int) -> pa.RecordBatch:
    """Windows of sorted suffixes that several documents hold, with the two smallest of these."""
    seed, suffix, low, second = (rows.column(c).to_numpy() for c in ("seed", "suffix", "low", "second"))
    after, filled = _matrix(rows.column("after"), size)
    ahead, preceding = _matrix(rows.column("ahead"), size - SEED)
    n = len(seed)

    # Neighbours' common lengths; suffixes with no shorter one between them agree to the right.
    alike = (after[1:] == after[:-1]) & filled[1:] & filled[:-1] & (seed[1:] == seed[:-1])[:, None]
    length = np.concatenate([np.zeros(1, np.int64), np.logical_and.accumulate(alike, axis=1).sum(axis=1)])
    right = np.cumsum(length[:, None] < np.arange(size + 1), axis=0).astype(np.uint64)
    left = np.zeros((n, size - SEED + 1), np.uint64)
    for k in range(size - SEED):
        left[:, k + 1] = mix(left[:, k] + ahead[:, k] + np.uint64(k + 1))

    before = preceding.sum(axis=1)
    windows = filled.sum(axis=1) + before - size + 1
    row = np.repeat(np.arange(n), windows)
    begin = np.arange(len(row)) - np.repeat(np.cumsum(windows) - windows, windows)
    reach = before[row] - begin
    key = mix(left[row, reach] + mix(right[row, size - reach] * np.uint64(size) + reach.astype(np.uint64)))

    order = np.argsort(key)
    key, mine, next_ = key[order], low[row[order]], second[row[order]]
    new = np.ones(len(key), bool)
    new[1:] = key[1:] != key[:-1]
    start, group = np.flatnonzero(new), np.cumsum(new) - 1
    lowest = np.minimum.reduceat(mine, start)
    other = np.minimum.reduceat(np.where(mine == lowest[group], next_, mine), start)
    held = np.empty((2, len(key)), np.int64)
    held[:, order] = lowest[group], other[group]

    cut = np.ones(len(row), bool)
    cut[1:] = (row[1:] != row[:-1]) | (held[:, 1:] != held[:, :-1]).any(axis=0)
    first = np.flatnonzero(cut)
    last = np.append(first[1:], len(row)) - 1
    shared = held[1, first] != _NONE
    first, last = first[shared], last[shared]
    spans = [pa.array(x.astype(np.int32)) for x in (begin[first], begin[last] + size)]
    return pa.RecordBatch.from_arrays([pa.array(suffix[row[first]]), *spans, *map(pa.array, held[:, first])], ["suffix", "from", "to", "low", "second"])


def _compare(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = None
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = pa.Table.from_batches([batch])
            rows = pa.concat_tables([waiting, rows]) if waiting else rows
            suffix = rows.column("suffix").to_numpy()
            rows = rows.filter(pa.array(np.append(True, suffix[1:] != suffix[:-1])))  # texts given twice
            seed = rows.column("seed").to_numpy()
            end = int(np.searchsorted(seed, seed[-1]))
            waiting = rows.slice(end)
            if end:
                yield _common(rows.slice(0, end), size)
        if waiting:
            yield _common(waiting, size)

    return run


def _windows(size: int):
    """Each window of the suffixes, by the hash of all its words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for suffix, low, second, after, ahead in zip(*(batch.column(c).to_pylist() for c in ("suffix", "low", "second", "after", "ahead")), strict=True):
                words = np.concatenate([np.frombuffer(ahead, np.uint64)[::-1], np.frombuffer(after, np.uint64)])
                n = len(words) - size + 1
                whole = np.zeros(n, np.uint64)
                for k in range(size):
                    whole = mix(whole + words[k : k + n])
                same = [pa.array(np.full(n, v, np.int64)) for v in (suffix, low, second)]
                yield pa.RecordBatch.from_arrays([pa.array(whole.view(np.int64)), pa.array(np.arange(n, dtype=np.int32)), *same], ["window", "from", "suffix", "low", "second"])

    return run


def two_smallest(holders: DataFrame, *keys: str) -> DataFrame:
    """The two smallest doc_ids of each key (``low``, ``second``; the largest long if there is one only), from distinct rows.

    Each task keeps two rows of a key before any are shuffled.
    """
    place = F.row_number().over(Window.partitionBy(*keys).orderBy("doc_id"))
    ranked = holders.withColumn("rank", place).where("rank <= 2")
    second = F.coalesce(F.max(F.when(F.col("rank") == 2, F.col("doc_id"))), F.lit(int(_NONE)))
    held = [F.min_by(c, "rank").alias(c) for c in holders.columns if c not in (*keys, "doc_id")]
    return ranked.groupBy(*keys).agg(F.min("doc_id").alias("low"), second.alias("second"), *held)


def repeated_passages(docs: DataFrame, min_words: int = 50, group_suffixes: int = GROUP_SUFFIXES) -> DataFrame:
    """Passages of ``min_words`` words (more than ``SEED``) or more that documents of ``docs`` (doc_id, text; others are ignored) share.

    One row per passage and document: ``doc_id``, ``first`` and ``last`` (its
    words, from 0, the last one excluded), ``n_words``, ``other_id`` (the smallest
    other doc_id that holds ``min_words`` of it), ``repeats_earlier`` (that one is smaller than
    doc_id, so this copy can go; the copy in the smallest doc_id always stays) and ``text_id`` (a
    hash of the text, which tells rows with one doc_id and different texts apart).
    Letters A-Z match in either case.  A passage that only recurs within its own
    document is not one.  Null, empty and short texts have none; rows
    repeated with one doc_id count as one document; rows without one are left out.
    """
    if min_words <= SEED:
        raise ValueError(f"min_words must be over {SEED}")
    docs = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("text").alias("text_id"))
    columns = "seed long, suffix long, doc_id long, text_id long, place int, before int, windows int"
    every = materialize(docs.mapInArrow(_suffixes(min_words), columns), "repeat-suffixes")
    seeds = every.groupBy("seed").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low <> high").select("seed")
    retained = materialize(every.join(materialize(seeds, "repeat-seeds"), "seed"), "repeat-retained")

    of_text = F.min(F.struct("text_id", "place", "before", "windows")).alias("held")
    distinct = materialize(two_smallest(retained.groupBy("seed", "suffix", "doc_id").agg(of_text), "seed", "suffix"), "repeat-distinct")
    groups = materialize(distinct.groupBy("seed").agg(F.count(F.lit(1)).alias("n")), "repeat-groups")
    grouped = distinct.join(groups, "seed").select("seed", "suffix", "low", "second", "held.*", "n")
    alone = grouped.where((F.col("n") == 1) & (F.col("second") < int(_NONE)))
    alone = alone.select("suffix", F.lit(0).alias("from"), (F.col("windows") + F.lit(min_words - 1)).alias("to"), "low", "second")

    listed = F.struct("seed", "suffix", "low", "second", "place", "before", "windows", (F.col("n") > group_suffixes).alias("crowded"))
    wanted = grouped.where("n > 1").groupBy(F.col("low").alias("doc_id"), "text_id").agg(F.collect_list(listed).alias("suffixes"))
    columns = "seed long, suffix long, low long, second long, crowded boolean, after binary, ahead binary"
    worded = materialize(docs.join(wanted, ["doc_id", "text_id"]).mapInArrow(_suffix_words(min_words), columns), "repeat-words")

    found = "suffix long, from int, to int, low long, second long"
    array = worded.where("not crowded").drop("crowded").repartition("seed").sortWithinPartitions("seed", "after", "suffix")
    windows = worded.where("crowded").mapInArrow(_windows(min_words), "window long, from int, suffix long, low long, second long")
    windows = materialize(windows, "repeat-windows")
    holders = windows.select("window", F.explode(F.array("low", "second")).alias("doc_id")).where(F.col("doc_id") < int(_NONE)).distinct()
    common = materialize(two_smallest(holders, "window").where(F.col("second") < int(_NONE)), "repeat-common")
    dealt = windows.select("window", "suffix", "from").join(common, "window").select("suffix", "from", (F.col("from") + F.lit(min_words)).alias("to"), "low", "second")
    spans = materialize(array.mapInArrow(_compare(min_words), found).unionByName(alone).unionByName(dealt), "repeat-spans")

    begin = (F.col("place") - F.col("before")).cast("long")
    other = F.when(F.col("doc_id") == F.col("low"), F.col("second")).otherwise(F.col("low"))
    matches = retained.join(spans, "suffix").select("doc_id", "text_id", (begin + F.col("from")).alias("first"), (begin + F.col("to")).alias("last"), other.alias("other"))
    return merge_spans(matches)


def merge_spans(matches: DataFrame) -> DataFrame:
    """Join overlapping spans (doc_id, text_id, first, last, other) of one text; spans to be kept and to go stay apart."""
    matches = matches.withColumn("repeats_earlier", F.col("other") < F.col("doc_id"))
    text = ["doc_id", "text_id", "repeats_earlier"]
    order = Window.partitionBy(*text).orderBy("first", "last")
    before = F.max("last").over(order.rowsBetween(Window.unboundedPreceding, -1))
    begun = matches.withColumn("new", (F.coalesce(before, F.lit(-1)) < F.col("first")).cast("int"))
    begun = begun.withColumn("passage", F.sum("new").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    joined = begun.groupBy(*text, "passage").agg(F.min("first").alias("first"), F.max("last").alias("last"), F.min("other").alias("other_id"))
    return joined.select("doc_id", "first", "last", (F.col("last") - F.col("first")).alias("n_words"), "other_id", "repeats_earlier", "text_id")


def without_repeats(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """Cut the ``passages`` that repeat an earlier document out of the texts of ``docs``, keeping all its columns.

    Other texts stay as they are, to the byte.  Documents of which no word is left go.
    """
    name = max(docs.columns, key=len) + "_cuts"  # longer than any other name, so it is new
    spans = passages.where("repeats_earlier").groupBy("doc_id", "text_id").agg(F.sort_array(F.collect_list(F.struct("first", "last"))).alias("cut_spans"))
    spans = materialize(spans, "repeat-cuts").withColumnsRenamed({"doc_id": "of", "text_id": "of_text"})
    row = F.struct(*(docs[f"`{c}`"] for c in docs.columns)).alias("row")
    marked = docs.select(row).join(spans, (F.col("row.doc_id") == F.col("of")) & (F.xxhash64("row.text") == F.col("of_text")), "left").select("row.*", F.col("cut_spans").alias(name))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            column, cuts = batch.schema.get_field_index("text"), batch.column(batch.num_columns - 1)
            texts = batch.column("text").to_pylist()
            keep = np.ones(len(texts), bool)
            changed = np.flatnonzero(cuts.is_valid())
            if len(changed):
                words = Words(batch.column("text"))
                buf, starts = text_bytes(batch.column("text"))
                for i in changed:
                    begins = np.append(words.start[words.first[i] : words.first[i + 1]], starts[i + 1])
                    at, parts, left = int(starts[i]), [], len(begins) - 1
                    for span in cuts[i].as_py():
                        parts.append(buf[at : begins[span["first"]]].tobytes())
                        at = int(begins[min(span["last"], len(begins) - 1)])
                        left -= span["last"] - span["first"]
                    texts[i] = (b"".join(parts) + buf[at : starts[i + 1]].tobytes()).decode()
                    keep[i] = left > 0
            arrays = list(batch.columns[:-1])
            arrays[column] = pa.array(texts, batch.schema.field(column).type)
            yield pa.RecordBatch.from_arrays(arrays, batch.schema.names[:-1]).filter(pa.array(keep))

    return marked.mapInArrow(run, StructType(docs.schema.fields))
